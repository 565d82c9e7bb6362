"""Open carts and repeat purchases, on made-up events with answers worked out by hand."""

import datetime as dt

from marketlens.operators import shoppers

SCHEMA = "id long, session_id string, user_id long, created_at timestamp, event_type string, uri string"


def _events(spark, rows):
    return spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], SCHEMA)


def _at(month, day, year=2023):
    return dt.datetime(year, month, day, 12)


def test_a_cart_is_open_until_a_later_purchase(spark):
    rows = [
        ("a", 1, _at(1, 1), "product", "/p/2?ref=mail"), ("a", None, _at(1, 1), "product", "/p/10"),
        ("a", 1, _at(1, 2), "product", "/p/2"), ("a", 1, _at(1, 3), "cart", None), ("a", 1, _at(1, 4), "cart", None),
        ("b", 1, _at(1, 2), "purchase", None),  # before the cart of session a
        ("c", 2, _at(1, 1), "cart", None), ("d", 2, _at(1, 5), "purchase", None),  # bought later
        ("e", None, _at(1, 1), "cart", None),  # a guest
        ("g", 3, _at(1, 1), "cart", None), ("f", 3, _at(1, 1), "cart", None),  # a tie
    ]
    events = _events(spark, rows)
    found = {tuple(map(str, r)) for r in shoppers.abandoned_carts(events.unionByName(events)).drop("cart_at").collect()}
    assert found == {("1", "a", "2", "['/p/10', '/p/2']"), ("3", "f", "1", "[]")}


def test_cohorts_have_no_gaps(spark):
    rows = [("a", 1, _at(11, 5, 2022), "purchase", None), ("b", 1, _at(1, 5), "purchase", None),
            ("c", 2, _at(11, 9, 2022), "purchase", None), ("d", 3, _at(1, 9), "purchase", None),
            ("e", None, _at(2, 1), "purchase", None)]
    found = sorted(tuple(r) for r in shoppers.repeat_purchase_cohorts(_events(spark, rows)).collect())
    first, second = dt.date(2022, 11, 1), dt.date(2023, 1, 1)
    assert found == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]
