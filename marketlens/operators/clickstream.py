"""Web-traffic reports: sessions, bounce, conversion, funnels and histograms.

Every operator takes the event log (raw, with re-sent copies, or already clean) and an
exclusive period ``(start, end)`` of UTC dates. Four cohort rules appear, and they are kept
apart on purpose because they differ for sessions that cross a period bound:

* start rule: the session's ``sequence_number = 1`` event falls in the period;
* event rule: events are filtered to the period first, then grouped;
* earliest rule: the session's earliest event over all its events falls in the period;
* first-of-type rule: the earliest event of one type falls in the period.

Where a measure is a count of events, copies are removed by id first
(:func:`~marketlens.sources.events.event_rows`). Where it only uses minima, maxima or
"has at least one" flags, copies cannot change it, and the de-duplication shuffle is skipped.
Rates are exact ratios rounded half away from zero to 4 decimals, NULL on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    exact_ratio,
    period_start_instant,
    utc_date,
    utc_instant,
    utc_month_start,
)
from marketlens.sources.events import event_rows

DEFAULT_START = "2022-10-01"
DEFAULT_END = "2023-10-01"
# The histogram and purchase-frequency reports run one month longer.
DEFAULT_LONG_END = "2023-11-01"

FUNNEL_STEPS = ("product", "cart", "purchase")


def in_period(ts: Column | str, start: str, end: str) -> Column:
    """``start < ts < end``: both bounds excluded, bounds at 00:00 UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts > utc_instant(start)) & (ts < utc_instant(end))


def visitor_type(user_id: Column | str = "user_id") -> Column:
    """'Guest' when there is no account, else 'Member'."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.when(u.isNull(), F.lit("Guest")).otherwise(F.lit("Member"))


def _starts(events: DataFrame, start: str, end: str, columns: list[str], distinct_ids: bool) -> DataFrame:
    """Session-start events (sequence_number 1) inside the period, copies once."""
    where = (F.col("sequence_number") == 1) & in_period("created_at", start, end)
    return event_rows(events, columns, where, distinct_ids)


# ---------------------------------------------------------------------------
# Session summary


def session_sums(events: DataFrame) -> DataFrame:
    """Per session, figures that can be merged with those of other events of the session.

    ``events`` must hold each event once. ``first`` is the event with sequence number 1 (lowest
    id if several), taken with a ``min`` over a struct, so the summary is one aggregate with a
    map-side partial step.
    """
    first = F.min(F.when(F.col("sequence_number") == 1, F.struct("id", "traffic_source", "browser")))
    return events.groupBy("session_id").agg(first.alias("first"), *_session_figures())


def _session_figures() -> list[Column]:
    kinds = {f"{kind}_events": F.count_if(F.col("event_type") == kind) for kind in FUNNEL_STEPS}
    return [
        F.min("user_id").alias("user_id"),
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"), *[count.alias(name) for name, count in kinds.items()],
        F.max("sequence_number").alias("max_sequence")]


def session_parts(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """:func:`session_sums` with a row per session, source and browser, and its ``starts`` in the period.

    Few sessions have more than one such row. Only numbers and times are aggregated, so Spark
    hashes the events and doesn't sort them first.
    """
    begins = F.col("sequence_number") == 1
    parts = events.groupBy("session_id", "traffic_source", "browser").agg(
        F.min(F.when(begins, F.col("id"))).alias("_id"), F.count_if(begins).alias("_begun"),
        F.count_if(begins & in_period("created_at", start, end)).alias("starts"), *_session_figures())
    first = F.when(F.col("_begun") > 0, F.struct(F.col("_id").alias("id"), "traffic_source", "browser"))
    return parts.withColumn("first", first).drop("_id", "_begun")


def merge_session_sums(parts: DataFrame) -> DataFrame:
    """One row per session from several of :func:`session_sums`, made of different events."""
    lowest = [F.min(c).alias(c) for c in ("user_id", "first", "session_start")]
    counts = [F.sum(c).alias(c) for c in ("events", *(f"{kind}_events" for kind in FUNNEL_STEPS))]
    return parts.groupBy("session_id").agg(
        *lowest, F.max("session_end").alias("session_end"), *counts, F.max("max_sequence").alias("max_sequence"))


def facts_of(sums: DataFrame) -> DataFrame:
    """The session summary that :func:`session_sums` stand for."""
    return sums.select(
        "session_id",
        "user_id",
        visitor_type().alias("visitor_type"),
        F.col("first.traffic_source").alias("traffic_source"),
        F.col("first.browser").alias("browser"),
        "session_start",
        "session_end",
        "events",
        *(f"{kind}_events" for kind in FUNNEL_STEPS),
        "max_sequence",
        (F.col("max_sequence") == 1).alias("is_bounce"),
    )


def session_facts(events: DataFrame, distinct_ids: bool = True) -> DataFrame:
    """One row per session: visitor, source, start and end, event counts, bounce flag.

    ``traffic_source`` and ``browser`` come from the session's ``sequence_number = 1`` event
    (lowest id if several).
    """
    columns = ["session_id", "user_id", "sequence_number", "created_at", "browser", "traffic_source", "event_type"]
    return facts_of(session_sums(event_rows(events, ["id", *columns], distinct_ids=distinct_ids)))


# ---------------------------------------------------------------------------
# Start-rule reports


def sessions_by_dimension(
    events: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    dim: str = "browser",
    distinct_ids: bool = True,
) -> DataFrame:
    """Session starts in the period per value of ``dim`` (as stored, case-sensitive)."""
    starts = _starts(events, start, end, [dim], distinct_ids)
    return starts.groupBy(dim).agg(F.count(F.lit(1)).alias("total_session_count"))


def sessions_by_browser(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                        distinct_ids: bool = True) -> DataFrame:
    """Session starts in the period per browser."""
    return sessions_by_dimension(events, start, end, "browser", distinct_ids)


def visitor_mix(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                distinct_ids: bool = True) -> DataFrame:
    """Guest and member session starts, with each type's share of all starts.

    The share's denominator is a window total over the two-row aggregate, so the events
    are scanned once.
    """
    starts = _starts(events, start, end, ["user_id"], distinct_ids)
    counts = starts.groupBy(visitor_type().alias("visitor_type")).agg(
        F.count(F.lit(1)).alias("total_session_count")
    )
    total = F.sum("total_session_count").over(Window.partitionBy())
    return counts.select(
        "visitor_type",
        "total_session_count",
        exact_ratio("total_session_count", total).alias("percentage_of_total"),
    )


def conversion_by_source(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                         distinct_ids: bool = True) -> DataFrame:
    """Session starts and purchase events of those sessions per traffic source.

    Purchases are grouped by the purchase event's own source and counted as events (a
    session buying twice counts twice); the cohort link is a semi-join on ``session_id``,
    which shuffles both sides on the key rather than broadcasting a cohort that grows
    with the data. Sources without purchases keep NULL counts and rates.
    """
    starts = _starts(events, start, end, ["session_id", "traffic_source"], distinct_ids)
    totals = starts.groupBy("traffic_source").agg(F.count(F.lit(1)).alias("total_session"))
    purchased = (
        _cohort_purchases(events, starts, ["traffic_source"], distinct_ids)
        .groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("total_purchased_session"))
    )
    out = totals.join(purchased, "traffic_source", "left")
    return out.select(
        "traffic_source",
        "total_purchased_session",
        "total_session",
        exact_ratio("total_purchased_session", "total_session").alias("conversion_rate"),
    )


def _cohort_purchases(events: DataFrame, starts: DataFrame, columns: list[str], distinct_ids: bool) -> DataFrame:
    """Purchase events (copies once) whose session has a start in the cohort."""
    purchases = event_rows(
        events, ["session_id", *columns], F.col("event_type") == "purchase", distinct_ids
    )
    return purchases.join(starts.select("session_id"), "session_id", "left_semi")


def cumulative_conversion(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                          distinct_ids: bool = True, grain: str = "month") -> DataFrame:
    """Running session starts and cohort purchases per source by month, and their ratio.

    Both sides are aggregated to (source, month) before the running sums, so the windows
    run over a few rows per source instead of over raw events. A purchase falls in the
    month of its own time; a month with starts but no purchases of its own gets NULL
    purchases (no carrying forward); months without starts are dropped. ``grain`` may be
    'week' or 'day' instead of 'month'; the column keeps the name ``event_month``.
    """
    starts = _starts(events, start, end, ["session_id", "traffic_source", "created_at"], distinct_ids)
    running = Window.partitionBy("traffic_source").orderBy("event_month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sessions = (
        starts.groupBy("traffic_source", period_start_instant("created_at", grain).alias("event_month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("traffic_source", "event_month", F.sum("n").over(running).alias("running_session"))
    )
    purchases = (
        _cohort_purchases(events, starts, ["traffic_source", "created_at"], distinct_ids)
        .groupBy("traffic_source", period_start_instant("created_at", grain).alias("event_month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("traffic_source", "event_month", F.sum("n").over(running).alias("running_purchase_session"))
    )
    out = sessions.join(purchases, ["traffic_source", "event_month"], "left")
    return out.select(
        "traffic_source",
        "event_month",
        "running_session",
        "running_purchase_session",
        exact_ratio("running_purchase_session", "running_session").alias("rolling_conversion_rate"),
    )


# ---------------------------------------------------------------------------
# Event-rule report


def bounce_by_visitor_type(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                           distinct_ids: bool = True) -> DataFrame:
    """Bounce sessions and rate per visitor type over events inside the period.

    Sessions are (session, visitor type) groups of the kept events; a group bounces when
    its largest kept sequence number is 1. A maximum is unchanged by copies, so the
    de-duplication shuffle is not needed here.
    """
    ev = events.where(in_period("created_at", start, end)).select(
        "session_id", visitor_type().alias("visitor_type"), "sequence_number"
    )
    groups = ev.groupBy("session_id", "visitor_type").agg(F.max("sequence_number").alias("max_seq"))
    return _bounce_summary(groups, "visitor_type")


def _bounce_summary(groups: DataFrame, key: str) -> DataFrame:
    out = groups.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_session_count"),
        F.count_if(F.col("max_seq") == 1).alias("bounce_session_count"),
    )
    return out.select(
        key,
        "total_session_count",
        "bounce_session_count",
        exact_ratio("bounce_session_count", "total_session_count").alias("bounce_session_rate"),
    )


# ---------------------------------------------------------------------------
# Earliest-rule reports


def guest_bounce_by_source(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                           distinct_ids: bool = True) -> DataFrame:
    """Guest sessions that began in the period, and their bounces, per traffic source.

    Groups are (session, source) over guest events; a group is kept when its earliest
    event is in the period, and its later events count even past the end. Minima and
    maxima are unchanged by copies, so no de-duplication shuffle is needed.
    """
    ev = events.where(F.col("user_id").isNull()).select(
        "session_id", "traffic_source", "created_at", "sequence_number"
    )
    groups = (
        ev.groupBy("session_id", "traffic_source")
        .agg(F.min("created_at").alias("first_ts"), F.max("sequence_number").alias("max_seq"))
        .where(in_period("first_ts", start, end))
    )
    return _bounce_summary(groups, "traffic_source").orderBy(
        F.desc("total_session_count"), F.asc("traffic_source")
    )


def funnel_sessions(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per session whose earliest event is in the period: its month and one flag per step.

    Steps are independent and unordered: a flag says the session has at least one event of
    that type, at any time. Flags and minima are unchanged by copies, so re-sent events
    need no de-duplication shuffle; the one exchange is the partial aggregate on session.
    """
    ev = events.select("session_id", "created_at", "event_type")
    flags = [F.max(F.col("event_type") == s).alias(f"has_{s}") for s in steps]
    sessions = ev.groupBy("session_id").agg(F.min("created_at").alias("first_ts"), *flags)
    return sessions.where(in_period("first_ts", start, end)).withColumn(
        "month", utc_month_start("first_ts")
    )


def _funnel_measures(steps: tuple[str, ...]) -> list[Column]:
    view, cart, purchase = steps
    return [
        F.count(F.lit(1)).alias("total_session"),
        F.count_if(F.col(f"has_{view}")).alias("sessions_view_product"),
        F.count_if(F.col(f"has_{cart}")).alias("sessions_add_to_cart"),
        F.count_if(F.col(f"has_{purchase}")).alias("sessions_purchase"),
    ]


FUNNEL_RATES = (
    "add_to_cart_rate",
    "leave_product_page_rate",
    "purchase_rate",
    "cart_abandon_rate",
    "conversion_rate",
)


def _funnel_rates() -> list[Column]:
    view, cart, purchase = (
        F.col("sessions_view_product"),
        F.col("sessions_add_to_cart"),
        F.col("sessions_purchase"),
    )
    return [
        exact_ratio(cart, view).alias("add_to_cart_rate"),
        exact_ratio(view - cart, view).alias("leave_product_page_rate"),
        exact_ratio(purchase, cart).alias("purchase_rate"),
        exact_ratio(cart - purchase, cart).alias("cart_abandon_rate"),
        exact_ratio(purchase, view).alias("conversion_rate"),
    ]


FUNNEL_COUNTS = ("total_session", "sessions_view_product", "sessions_add_to_cart", "sessions_purchase")


def funnel_by_month(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Monthly funnel rows from :func:`funnel_sessions` output (month label 'yyyy-MMM')."""
    monthly = sessions.groupBy("month").agg(*_funnel_measures(steps))
    return monthly.orderBy("month").select(
        F.date_format("month", "yyyy-MMM").alias("year_mmm"), *FUNNEL_COUNTS, *_funnel_rates()
    )


def monthly_funnel(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Monthly sales funnel of sessions begun in the period, with step rates.

    Plan: pruned scan of three columns, partial aggregate, one exchange on ``session_id``,
    filter on the earliest time, then a tiny aggregate by month.
    """
    return funnel_by_month(funnel_sessions(events, start, end, steps), steps)


def funnel_by_source(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """The monthly funnel split by traffic source, for the sessions of :func:`monthly_funnel`.

    A session's source is that of its first event (sequence number 1, the smallest id if it
    has several), NULL without one. Found in the same aggregate as the steps.
    """
    first = F.when(F.col("sequence_number") == 1, F.struct("id", "traffic_source"))
    sessions = events.groupBy("session_id").agg(
        F.min("created_at").alias("first_ts"), F.min(first)["traffic_source"].alias("traffic_source"),
        *[F.max(F.col("event_type") == s).alias(f"has_{s}") for s in steps])
    kept = sessions.where(in_period("first_ts", start, end)).withColumn("month", utc_month_start("first_ts"))
    return kept.groupBy("month", "traffic_source").agg(*_funnel_measures(steps)).select(
        F.date_format("month", "yyyy-MMM").alias("year_mmm"), "traffic_source", *FUNNEL_COUNTS, *_funnel_rates())


def funnel_totals(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                  steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """The funnel's nine measures over the whole period as ``(metric, value)`` rows."""
    total = funnel_sessions(events, start, end, steps).agg(*_funnel_measures(steps))
    wide = total.select(*FUNNEL_COUNTS, *_funnel_rates())
    pairs = [
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
        for name in (*FUNNEL_COUNTS, *FUNNEL_RATES)
    ]
    return wide.select(F.inline(F.array(*pairs)))


def product_view_sessions(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_LONG_END,
                          distinct_ids: bool = True) -> DataFrame:
    """Sessions whose first product view is in the period, with their product views.

    ``product_views`` counts product events with a ``uri`` (copies once), so a session
    whose product events all lack a uri has 0.
    """
    ev = event_rows(
        events, ["session_id", "created_at", "uri"], F.col("event_type") == "product", distinct_ids
    )
    return (
        ev.groupBy("session_id")
        .agg(F.min("created_at").alias("first_view"), F.count("uri").alias("product_views"))
        .where(in_period("first_view", start, end))
    )


def product_views_histogram(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_LONG_END,
                            distinct_ids: bool = True) -> DataFrame:
    """How many sessions reached each number of product views (count of counts)."""
    per_session = product_view_sessions(events, start, end, distinct_ids)
    return (
        per_session.groupBy("product_views")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("product_views")
    )


def cart_size_histogram(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_LONG_END,
                        distinct_ids: bool = True) -> DataFrame:
    """How many sessions reached each number of cart additions, first addition in period."""
    ev = event_rows(events, ["session_id", "created_at"], F.col("event_type") == "cart", distinct_ids)
    per_session = (
        ev.groupBy("session_id")
        .agg(F.min("created_at").alias("first_cart"), F.count(F.lit(1)).alias("items"))
        .where(in_period("first_cart", start, end))
    )
    return per_session.groupBy("items").agg(F.count(F.lit(1)).alias("session")).orderBy("items")


def purchase_frequency(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_LONG_END,
                       distinct_ids: bool = True) -> DataFrame:
    """How many users made 1, 2, 3... purchases in sessions begun in the period.

    All guest purchases form one NULL-user group, which counts 0 users. Grouping by user
    is a two-phase aggregate, so a shared account holding a large share of the events is
    collapsed map-side and never concentrates in one task.
    """
    cohort = (
        events.select("session_id", "created_at")
        .groupBy("session_id")
        .agg(F.min("created_at").alias("first_ts"))
        .where(in_period("first_ts", start, end))
        .select("session_id")
    )
    purchases = event_rows(
        events, ["session_id", "user_id"], F.col("event_type") == "purchase", distinct_ids
    ).join(cohort, "session_id", "left_semi")
    per_user = purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_purchase"))
    return (
        per_user.groupBy("total_purchase")
        .agg(F.count("user_id").alias("number_of_user"))
        .orderBy("total_purchase")
    )


# ---------------------------------------------------------------------------
# Approximate monitoring


def approx_monthly_sessions(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions per (source, UTC month), by HyperLogLog++ sketches.

    The sketches merge map-side, so the cost is one small exchange whatever the number of
    sessions. A 1% relative standard deviation keeps estimates well within 5%. Copies
    change nothing, so no de-duplication is done.
    """
    return events.groupBy(
        "traffic_source", utc_month_start("created_at").alias("event_month")
    ).agg(F.approx_count_distinct("session_id", rsd=relative_sd).cast("double").alias("approx_sessions"))


def approx_product_views_quantiles(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_LONG_END,
                                   quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                   accuracy: int = 1000, distinct_ids: bool = True) -> DataFrame:
    """Approximate quantiles of product views per session, by month of the first view.

    ``percentile_approx`` keeps a mergeable sketch per month with rank error about
    ``1 / accuracy``; the returned values are observed ones.
    """
    per_session = product_view_sessions(events, start, end, distinct_ids)
    q = F.percentile_approx("product_views", list(quantiles), accuracy)
    out = per_session.groupBy(
        F.date_format(utc_month_start("first_view"), "yyyy-MM").alias("view_month")
    ).agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(
        "view_month", "sessions", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    ).orderBy("view_month")


def monthly_session_starts(events: DataFrame, distinct_ids: bool = True) -> DataFrame:
    """Session starts (sequence_number 1 events) per traffic source and UTC month."""
    ev = event_rows(events, ["traffic_source", "created_at"], F.col("sequence_number") == 1, distinct_ids)
    return ev.groupBy("traffic_source", utc_month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def daily_purchases(events: DataFrame, distinct_ids: bool = True) -> DataFrame:
    """Purchases per traffic source and UTC date, from the first to the last purchase of any source.

    Every source that ever sold has a row for each of these dates, with 0 where it sold nothing.
    The counts of a source are gathered in one map, which the calendar bounds.
    """
    where = (F.col("event_type") == "purchase") & F.col("created_at").isNotNull()
    ev = event_rows(events, ["traffic_source", "created_at"], where, distinct_ids)
    daily = ev.groupBy("traffic_source", utc_date("created_at").alias("ds")).agg(F.count(F.lit(1)).alias("purchases"))
    dates = F.sequence(daily.agg(F.min("ds")).scalar(), daily.agg(F.max("ds")).scalar())
    return (
        daily.groupBy("traffic_source")
        .agg(F.map_from_entries(F.collect_list(F.struct("ds", "purchases"))).alias("sold"))
        .select("traffic_source", "sold", F.explode(dates).alias("ds"))
        .select("traffic_source", "ds", F.coalesce(F.try_element_at("sold", "ds"), F.lit(0)).alias("purchases"))
    )
