"""Semantics that small examples hide: bounds, ties, sentinels, units, time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    blank_to_null,
    exact_ratio,
    id_list,
    minute_field,
    parse_day_first,
    utc_date,
)
from marketlens.operators import clickstream as C
from marketlens.sources import orders as src
from marketlens.sources.schemas import RUNNER_ORDERS, WEB_EVENTS

UTC = dt.timezone.utc


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("v")).first()["v"]


def test_exact_ratio_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (-1, 32), (5, 0), (None, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 4)).collect()]
    assert got == [0.125, 0.0313, -0.0313, None, None, 0.6667]
    # 1.005 is a tie at 2 places; rounding the binary double would give 1.0.
    assert one(spark, exact_ratio(F.lit(201), F.lit(200), 2), 1, "x int") == 1.01


@pytest.mark.parametrize("text", [None, "", " ", "null", "NULL", " Null ", "\tnull\n"])
def test_no_change_spellings_become_null(spark, text):
    assert one(spark, blank_to_null("s"), text, "s string") is None


def test_other_values_pass_unchanged(spark):
    assert one(spark, blank_to_null("s"), " 1, 2 ", "s string") == " 1, 2 "


def test_id_lists(spark):
    assert one(spark, id_list("s"), "3, 3,42 ,,7", "s string") == [3, 3, 42, 7]
    assert one(spark, id_list("s"), None, "s string") is None


def test_day_first_parse(spark):
    assert one(spark, parse_day_first("s"), "02/01/2020 23:51:23", "s string") == dt.datetime(2020, 1, 2, 23, 51, 23)
    assert one(spark, parse_day_first("s"), "31/02/2020 10:00:00", "s string") is None
    assert one(spark, parse_day_first("s"), "2020-01-02 10:00:00", "s string") is None


def test_minute_field_is_a_field_not_elapsed(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10, 0), dt.datetime(2020, 1, 1, 11, 15, 40))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minute_field("b", "a")).first()[0] == 15


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2022, 12, 31, 23, 30, tzinfo=UTC)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert one(spark, utc_date("t"), ts, "t timestamp") == dt.date(2022, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_delivery_units_and_quarantine(spark):
    # Made-up delivery rows for the test, one per unit spelling plus bad ones.
    rows = [
        (1, 1, "01/01/2020 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "01/01/2020 19:10:54", "13.4 KM", "20 mins", "NULL"),
        (3, 1, "01/01/2020 19:10:54", "10", "15minute", " null "),
        (4, 1, "null", "null", "null", " Customer Cancellation "),
        (5, 1, "01/01/2020 19:10:54", "12,5km", "15", None),
        (6, 1, "01/01/2020 19:10:54", "5km", "ten", None),
    ]
    raw = spark.createDataFrame(rows, RUNNER_ORDERS)
    clean = {r["order_id"]: r for r in src.clean_deliveries(raw).collect()}
    assert set(clean) == {1, 2, 3, 4}
    assert (clean[2]["distance"], clean[2]["duration"], clean[2]["cancellation"]) == (13.4, 20, None)
    assert clean[3]["duration"] == 15 and clean[4]["cancellation"] == "Customer Cancellation"
    bad = {r["order_id"]: r["unparseable_fields"] for r in src.quarantined_deliveries(raw).collect()}
    assert bad == {5: "distance", 6: "duration"}


def _events(spark, rows):
    full = []
    for i, (session, seq, ts, kind, user) in enumerate(rows, start=1):
        full.append((i, user, seq, session, ts, "10.0.0.1", None, "S", None, "Chrome", "Email", "/p", kind))
    return spark.createDataFrame(full, WEB_EVENTS)


def at(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


def test_period_bounds_are_exclusive(spark):
    # Made-up sessions: one starting exactly on each bound, one inside, one crossing the end.
    ev = _events(spark, [
        ("on-start", 1, at(2022, 10, 1), "home", 1),
        ("on-end", 1, at(2023, 10, 1), "home", 1),
        ("inside", 1, at(2022, 10, 1, 0, 1), "home", None),
        ("crossing", 1, at(2023, 9, 30, 23, 59), "product", 2),
        ("crossing", 2, at(2023, 10, 1, 0, 5), "purchase", 2),
    ])
    assert {r[0]: r[1] for r in C.sessions_by_browser(ev).collect()} == {"Chrome": 2}
    funnel = C.monthly_funnel(ev).collect()
    assert [(r["year_mmm"], r["total_session"]) for r in funnel] == [("2022-Oct", 1), ("2023-Sep", 1)]
    sep = funnel[1]
    # The purchase after the end still counts for a session begun inside the period.
    assert sep["sessions_purchase"] == 1 and sep["sessions_add_to_cart"] == 0
    assert sep["purchase_rate"] is None and sep["conversion_rate"] == 1.0


def test_resent_copies_count_once(spark):
    ev = _events(spark, [("s", 1, at(2023, 1, 1), "purchase", 5), ("s", 2, at(2023, 1, 1, 1), "purchase", 5)])
    doubled = ev.unionByName(ev.where("id = 2"))
    conv = C.conversion_by_source(doubled).first()
    assert (conv["total_purchased_session"], conv["total_session"], conv["conversion_rate"]) == (2, 1, 2.0)
    freq = [tuple(r) for r in C.purchase_frequency(doubled).collect()]
    assert freq == [(2, 1)]


def test_guest_purchases_form_a_zero_user_bucket(spark):
    ev = _events(spark, [
        ("g1", 1, at(2023, 1, 1), "purchase", None),
        ("g2", 1, at(2023, 1, 2), "purchase", None),
        ("g3", 1, at(2023, 1, 3), "purchase", None),
        ("m1", 1, at(2023, 1, 4), "purchase", 9),
    ])
    assert sorted(tuple(r) for r in C.purchase_frequency(ev).collect()) == [(1, 1), (3, 0)]


def test_cumulative_conversion_does_not_carry_forward(spark):
    ev = _events(spark, [
        ("a", 1, at(2023, 1, 5), "purchase", 1),
        ("b", 1, at(2023, 2, 5), "home", 1),
    ])
    rows = {r["event_month"].month: (r["running_session"], r["running_purchase_session"])
            for r in C.cumulative_conversion(ev).collect()}
    assert rows == {1: (1, 1), 2: (2, None)}


def test_histograms_sum_to_their_cohort(spark, sf001):
    from marketlens.sources.events import read_web_events
    ev = read_web_events(spark, sf001)
    hist = C.product_views_histogram(ev)
    kept = C.product_view_sessions(ev).count()
    assert hist.agg(F.sum("sessions")).first()[0] == kept


def test_cumulative_conversion_by_week(spark):
    ev = _events(spark, [
        ("a", 1, at(2023, 1, 4), "home", 1),
        ("a", 2, at(2023, 1, 6), "purchase", 1),
        ("b", 1, at(2023, 1, 10), "home", 1),
    ])
    rows = sorted((r["event_month"].day, r["running_session"], r["running_purchase_session"])
                  for r in C.cumulative_conversion(ev, grain="week").collect())
    # 2023-01-02 and 2023-01-09 are the Mondays starting the two weeks.
    assert rows == [(2, 1, 1), (9, 2, None)]
