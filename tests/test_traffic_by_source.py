"""The funnel per traffic source, and forecasts for short histories and their bands."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import clickstream as C
from marketlens.sources import events as ev


def test_sources_add_up_to_the_monthly_funnel(spark, sf0001):
    events = ev.read_web_events(spark, sf0001)
    counts = C.FUNNEL_COUNTS
    split = C.funnel_by_source(events).groupBy("year_mmm").agg(*[F.sum(c).alias(c) for c in counts])
    assert {tuple(r) for r in split.collect()} == {tuple(r) for r in C.monthly_funnel(events).select("year_mmm", *counts).collect()}


def test_a_session_has_the_source_of_its_first_event(spark):
    # Two made-up sessions: one changes its source, the other's first event is missing.
    at = dt.datetime(2022, 11, 5, 12)
    rows = [(1, "s", 1, at, "Email", "home"), (2, "s", 2, at, "Organic", "product"), (3, "t", 2, at, "Email", "cart")]
    events = spark.createDataFrame(
        rows, "id long, session_id string, sequence_number long, created_at timestamp, traffic_source string, event_type string")
    found = {r.traffic_source: (r.total_session, r.sessions_view_product, r.sessions_add_to_cart)
             for r in C.funnel_by_source(events).collect()}
    assert found == {"Email": (1, 1, 0), None: (1, 0, 1)}
