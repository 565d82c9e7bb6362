"""Runnable web-traffic jobs: read the raw event log of a data folder, run one report.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The report period
is the standard one: after 2022-10-01 and before 2023-10-01 (UTC), and one month longer
for the histograms and the purchase frequency.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import clickstream as ops
from marketlens.operators import audience, shoppers, suggestions
from marketlens.sources.events import events_load, read_web_events
from marketlens.sources.storage import default_store, materialize_table


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.session_facts(read_web_events(spark, data_dir))


def sessions_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sessions_by_browser(read_web_events(spark, data_dir))


def visitor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.visitor_mix(read_web_events(spark, data_dir))


def bounce_by_visitor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bounce_by_visitor_type(read_web_events(spark, data_dir))


def guest_bounce_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.guest_bounce_by_source(read_web_events(spark, data_dir))


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conversion_by_source(read_web_events(spark, data_dir))


def cumulative_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cumulative_conversion(read_web_events(spark, data_dir))


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_funnel(read_web_events(spark, data_dir))


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.funnel_by_source(read_web_events(spark, data_dir))


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.funnel_totals(read_web_events(spark, data_dir))


def product_views_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_views_histogram(read_web_events(spark, data_dir))


def cart_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cart_size_histogram(read_web_events(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_frequency(read_web_events(spark, data_dir))


def abandoned_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members to remind of a cart they left, with the products they had looked at."""
    return shoppers.abandoned_carts(read_web_events(spark, data_dir))


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new customers come back: buyers per month since their first purchase."""
    return shoppers.repeat_purchase_cohorts(read_web_events(spark, data_dir))


def product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to suggest on each product's page, from what the same sessions viewed."""
    return suggestions.product_suggestions(read_web_events(spark, data_dir))


def member_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products each member hasn't seen, by what they viewed last."""
    return suggestions.member_suggestions(read_web_events(spark, data_dir))


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and sessions active in trailing windows, answered from stored daily sketches."""
    sketches = audience.daily_sketches(read_web_events(spark, data_dir))
    return audience.rolling_active(materialize_table(sketches, default_store(spark, data_dir), "daily_visitors"))


def first_source_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source first brought the buying members, beside the one they bought through."""
    return audience.first_source_sales(read_web_events(spark, data_dir))


def approx_monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_monthly_sessions(read_web_events(spark, data_dir))


def approx_product_views_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_product_views_quantiles(read_web_events(spark, data_dir))


REPORTS = {
    "sessions_by_browser": lambda ev, s, e, e2: ops.sessions_by_browser(ev, s, e, distinct_ids=False),
    "visitor_mix": lambda ev, s, e, e2: ops.visitor_mix(ev, s, e, distinct_ids=False),
    "bounce_by_visitor_type": lambda ev, s, e, e2: ops.bounce_by_visitor_type(ev, s, e, distinct_ids=False),
    "guest_bounce_by_source": lambda ev, s, e, e2: ops.guest_bounce_by_source(ev, s, e, distinct_ids=False),
    "conversion_by_source": lambda ev, s, e, e2: ops.conversion_by_source(ev, s, e, distinct_ids=False),
    "cumulative_conversion": lambda ev, s, e, e2: ops.cumulative_conversion(ev, s, e, distinct_ids=False),
    "monthly_funnel": lambda ev, s, e, e2: ops.monthly_funnel(ev, s, e),
    "funnel_totals": lambda ev, s, e, e2: ops.funnel_totals(ev, s, e),
    "product_views_histogram": lambda ev, s, e, e2: ops.product_views_histogram(ev, s, e2, distinct_ids=False),
    "cart_size_histogram": lambda ev, s, e, e2: ops.cart_size_histogram(ev, s, e2, distinct_ids=False),
    "purchase_frequency": lambda ev, s, e, e2: ops.purchase_frequency(ev, s, e2, distinct_ids=False),
}


def run_reports(
    spark: SparkSession,
    data_dir: str,
    start: str = ops.DEFAULT_START,
    end: str = ops.DEFAULT_END,
    long_end: str = ops.DEFAULT_LONG_END,
) -> DataFrame:
    """Load the clean event table once, then store the eleven traffic reports for charting.

    Copies are removed once, by the load; every report then reads the stored, date
    partitioned table without another de-duplication shuffle. Each report is a small
    aggregate and is written as one file under ``reports/<name>`` in the data folder's
    store. Returns one row per report: its name, row count and location.
    """
    store = default_store(spark, data_dir)
    events = events_load(read_web_events(spark, data_dir), store)
    written = []
    for name, build in REPORTS.items():
        table = f"reports/{name}"
        store.overwrite(build(events, start, end, long_end).coalesce(1), table)
        written.append((name, table))
    summaries = [
        store.read(spark, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(store.path(table)).alias("location")
        )
        for name, table in written
    ]
    return reduce(DataFrame.unionByName, summaries)


def clickstream_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven traffic reports for the standard period, stored for charting."""
    return run_reports(spark, data_dir)


def sessions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session starts in the period per traffic source (the browser report on another dimension)."""
    return ops.sessions_by_dimension(read_web_events(spark, data_dir), dim="traffic_source")
