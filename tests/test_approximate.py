"""Approximate monitoring queries stay within their stated error of the exact answer."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_month_start
from marketlens.operators import clickstream as C
from marketlens.sources.events import read_web_events


def test_distinct_sessions_within_five_percent(spark, sf001):
    ev = read_web_events(spark, sf001)
    approx = C.approx_monthly_sessions(ev)
    exact = ev.groupBy("traffic_source", utc_month_start("created_at").alias("event_month")).agg(
        F.count_distinct("session_id").alias("exact")
    )
    rows = approx.join(exact, ["traffic_source", "event_month"], "full").collect()
    assert rows and all(r["approx_sessions"] is not None and r["exact"] is not None for r in rows)
    assert all(abs(r["approx_sessions"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_view_quantiles_meet_rank_error(spark, sf001):
    ev = read_web_events(spark, sf001)
    approx = {r["view_month"]: r for r in C.approx_product_views_quantiles(ev).collect()}
    sessions = C.product_view_sessions(ev).select(
        F.date_format(utc_month_start("first_view"), "yyyy-MM").alias("m"), "product_views"
    ).collect()
    by_month: dict[str, list[int]] = {}
    for r in sessions:
        by_month.setdefault(r["m"], []).append(r["product_views"])
    assert set(by_month) == set(approx)
    for month, values in by_month.items():
        v = np.array(values)
        row = approx[month]
        assert row["sessions"] == len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = row[col]
            assert x in set(values)
            assert (v <= x).mean() >= q - 0.01
            assert (v < x).mean() <= q + 0.01
