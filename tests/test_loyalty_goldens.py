"""Loyalty reports on a small hand-worked example, made up for these tests.

Kim joined on 10 March and Lou on 30 March; Max isn't a member and bought one dish that the
menu lacks. Product 1 (tea) is the bonus dish.
"""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import loyalty as L

SALES = [
    ("Kim", "2022-03-02", 2), ("Kim", "2022-03-02", 3), ("Kim", "2022-03-10", 1), ("Kim", "2022-03-14", 2),
    ("Kim", "2022-03-14", 2), ("Kim", "2022-04-01", 3),
    ("Lou", "2022-03-05", 3), ("Lou", "2022-03-05", 3), ("Lou", "2022-03-28", 1), ("Lou", "2022-04-02", 2),
    ("Max", "2022-03-09", 1), ("Max", "2022-03-11", 9),
]
day = dt.date.fromisoformat


@pytest.fixture(scope="module")
def tables(spark):
    sales = spark.createDataFrame([(c, day(x), p) for c, x, p in SALES], "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame(
        [(1, "tea", Decimal("3.00")), (2, "stew", Decimal("9.50")), (3, "bread", Decimal("2.25"))],
        "product_id int, product_name string, price decimal(18,2)",
    )
    members = spark.createDataFrame(
        [("Kim", day("2022-03-10")), ("Lou", day("2022-03-30"))], "customer_id string, join_date date")
    return sales, menu, members


def by_customer(df, col):
    return {r["customer_id"]: r[col] for r in df.collect()}


def test_enriched_sales_keeps_every_row(tables):
    rows = L.enriched_sales(*tables).collect()
    assert len(rows) == 12
    assert {r["join_date"] for r in rows if r["customer_id"] == "Max"} == {None}
    assert [r["price"] for r in rows if r["product_id"] == 9] == [None]


def test_spend_and_visits(tables):
    sales, menu, _ = tables
    assert by_customer(L.customer_spend(sales, menu), "total_amount") == {"Kim": 36, "Lou": 17, "Max": 3}
    assert by_customer(L.visit_days(sales), "visited_days") == {"Kim": 4, "Lou": 3, "Max": 2}


def test_first_and_top_items(tables):
    sales, menu, _ = tables
    # Kim's first day has stew (2) and bread (3), and both sold four times: ties go to the lowest id.
    assert by_customer(L.first_item(sales, menu), "product_name") == {"Kim": "stew", "Lou": "bread", "Max": "tea"}
    assert [tuple(r) for r in L.top_item(sales, menu).collect()] == [(2, "stew", 4)]


def test_favorites(tables):
    sales, menu, _ = tables
    fav = {(r["customer_id"], r["product_name"]) for r in L.favorite_items(sales, menu).collect()}
    assert fav == {("Kim", "stew"), ("Lou", "bread"), ("Max", "tea"), ("Max", None)}
    lists = {r["customer_id"]: (r["ordered_times"], r["product_name"]) for r in L.favorite_item_lists(sales, menu).collect()}
    assert lists == {"Kim": (3, ["stew"]), "Lou": (2, ["bread"]), "Max": (1, ["tea"])}
    assert by_customer(L.favorite_item_lists(sales, menu, least=True), "product_name")["Lou"] == ["stew", "tea"]


def test_membership_picks(tables):
    def baskets(df):
        return {r["customer_id"]: (str(r["order_date"]), r["product_name"]) for r in df.collect()}

    assert by_customer(L.first_item_after_join(*tables), "product_name") == {"Kim": "stew", "Lou": "stew"}
    assert baskets(L.first_basket_since_join(*tables)) == {"Kim": ("2022-03-10", ["tea"]), "Lou": ("2022-04-02", ["stew"])}
    assert by_customer(L.item_before_join(*tables), "product_name") == {"Kim": "stew", "Lou": "bread"}
    assert by_customer(L.item_before_join(*tables, pick="latest"), "product_name") == {"Kim": "stew", "Lou": "tea"}
    # Two equal sales on one day stay two entries.
    assert baskets(L.basket_before_join(*tables)) == {
        "Kim": ("2022-03-02", ["bread", "stew"]), "Lou": ("2022-03-05", ["bread", "bread"])}
    assert baskets(L.basket_before_join(*tables, pick="latest"))["Lou"] == ("2022-03-28", ["tea"])


def test_spend_before_joining(tables):
    rows = {r["customer_id"]: (r["quantity"], r["amount"]) for r in L.pre_member_spend(*tables).collect()}
    assert rows == {"Kim": (2, Decimal("11.75")), "Lou": (3, Decimal("7.50"))}


def test_points(tables):
    sales, menu, _ = tables
    assert by_customer(L.loyalty_points(sales, menu), "total_points") == {"Kim": 390, "Lou": 200, "Max": 60}
    # Kim: 95 + 22.5 before joining, then tea and two stews doubled; Lou: two breads and a bonus tea in March.
    assert by_customer(L.promo_points(*tables), "total_point") == {"Kim": Decimal("557.5"), "Lou": 105}


def test_profile_combines_everything(tables):
    rows = {r["customer_id"]: r for r in L.customer_loyalty_profile(*tables).collect()}
    assert set(rows) == {"Kim", "Lou", "Max"}
    assert rows["Kim"]["is_member"] and not rows["Max"]["is_member"]
    assert rows["Kim"]["total_points"] == 390 and rows["Kim"]["promo_points"] == Decimal("557.5")
    assert rows["Max"]["promo_points"] is None and rows["Max"]["favorite_items"] == ["tea"]
    assert rows["Kim"]["first_item"] == "stew" and rows["Kim"]["visited_days"] == 4
