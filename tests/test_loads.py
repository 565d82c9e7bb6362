"""Load jobs store what they promise, and reruns leave the same tables."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from marketlens.operators.profile import column_profile
from marketlens.sources import events as ev
from marketlens.sources import orders as src
from marketlens.sources.schemas import CUSTOMER_ORDERS, WEB_EVENTS
from marketlens.sources.storage import Store
from marketlens.sources.tables import SchemaMismatch, check_schema, read_table


def test_events_load_is_rerunnable(spark, odd_dir, scratch):
    store = Store(scratch)
    raw = ev.read_web_events(spark, odd_dir)
    first = sorted(spark_rows(ev.events_load(raw, store)))
    again = sorted(spark_rows(ev.events_load(raw, store)))
    assert first == again
    assert len(first) == raw.select("id").distinct().count()
    assert len({r[0] for r in first}) == len(first)


def test_events_table_is_partitioned_by_utc_date(spark, sf0001, scratch):
    store = Store(scratch)
    ev.events_load(ev.read_web_events(spark, sf0001), store)
    stored = spark.read.parquet(store.path("events"))
    mismatched = stored.where(F.to_date(F.from_utc_timestamp("created_at", "UTC")) != F.col("event_date"))
    assert "event_date" in stored.columns and mismatched.count() == 0


def test_schema_is_enforced_not_coerced(spark, sf0001):
    raw = ev.read_web_events(spark, sf0001).withColumn("id", F.col("id").cast("string"))
    try:
        check_schema(raw, WEB_EVENTS, "web_events")
    except SchemaMismatch:
        return
    raise AssertionError("a changed column type was accepted")


def test_identical_lines_get_consecutive_numbers(spark, scratch):
    # Made-up order lines: three identical pizzas and one other in one order.
    rows = [(1, 7, 2, "null", "", "01/02/2021 10:00:00")] * 3 + [(1, 7, 1, "3", None, "01/02/2021 10:00:00")]
    raw = spark.createDataFrame(rows, CUSTOMER_ORDERS)
    out = src.order_lines_load(raw, Store(scratch)).orderBy("line_no").collect()
    assert [(r["line_no"], r["pizza_id"]) for r in out] == [(1, 1), (2, 2), (3, 2), (4, 2)]
    assert out[1]["exclusions"] is None and out[1]["extras"] is None


def test_ratings_ids_are_dense_in_order(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "runner_ratings")
    table = src.ratings_load(raw, Store(scratch))
    rows = table.collect()
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["order_id"] for r in rows] == sorted(r["order_id"] for r in rows)
    assert len(rows) == raw.select("order_id").distinct().count()
    again = src.ratings_load(raw, Store(scratch)).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def test_catalog_append_happens_once(spark, sf0001, scratch):
    store = Store(scratch)
    names = read_table(spark, sf0001, "pizza_names")
    recipes = read_table(spark, sf0001, "pizza_recipes")
    recipe = src.full_recipe_text(read_table(spark, sf0001, "pizza_toppings"))
    first = src.catalog_append(spark, store, names, recipes, recipe, 9, "Everything Feast").collect()
    second = src.catalog_append(spark, store, names, recipes, recipe, 9, "Everything Feast").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert store.read(spark, "pizza_names").where("pizza_id = 9").count() == 1
    added = [r for r in first if r["pizza_id"] == 9][0]
    assert added["toppings"].startswith("1, 2, 3") and added["pizza_name"] == "Everything Feast"


def test_deliveries_load_quarantines_with_raw_values(spark, odd_dir, scratch):
    store = Store(scratch)
    raw = read_table(spark, odd_dir, "runner_orders")
    clean = src.deliveries_load(raw, store)
    bad = store.read(spark, "quarantined_deliveries")
    assert clean.count() + bad.count() == raw.count()
    assert set(bad.columns) == set(raw.columns) | {"unparseable_fields"}


def test_profile_counts_add_up(spark, odd_dir):
    raw = ev.read_web_events(spark, odd_dir)
    total = raw.count()
    rows = column_profile(raw).collect()
    assert len(rows) == 13 and all(r["non_null_count"] + r["null_count"] == total for r in rows)
    assert {r["column_name"]: r["data_type"] for r in rows}["created_at"] == "timestamp"


def test_materialized_table_reads_back(spark, sf0001, scratch):
    from marketlens.sources.storage import materialize_table

    raw = read_table(spark, sf0001, "runner_orders")
    stored = materialize_table(src.clean_deliveries(raw), Store(scratch), "deliveries")
    assert sorted(spark_rows(stored)) == sorted(spark_rows(src.clean_deliveries(raw)))


def test_copies_are_dropped_in_the_shuffle_that_deals_events_by_date(spark, monkeypatch):
    # Made-up events: one hot day, one event without a time, and a copy of each.
    monkeypatch.setattr(ev, "ROWS_PER_FILE", 100)
    day = F.when(F.col("id") < 900, F.lit("2023-01-01")).when(F.col("id") < 999, F.lit("2023-01-02")).cast("timestamp")
    rows = spark.range(1000).select(
        *[F.col("id") if f.name == "id" else (day if f.name == "created_at" else F.lit(None).cast(f.dataType)).alias(f.name)
          for f in WEB_EVENTS.fields])
    clean = ev.clean_events(rows.unionByName(rows))
    assert "hashpartitioning(id" not in clean._jdf.queryExecution().executedPlan().toString()
    assert clean.count() == clean.select("id").distinct().count() == 1000
    assert {str(r.event_date): r["count"] for r in clean.groupBy("event_date").count().collect()} == {
        "2023-01-01": 900, "2023-01-02": 99, "None": 1}


def test_copies_of_stored_events_are_dropped_in_the_one_shuffle_that_deals_events(spark):
    # Made-up events: two copies of 1, a stored 2, and 3 and 4 without a time, of which 3 is stored.
    day = dt.datetime(2023, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, day, "a"), (1, day, "a"), (2, day, "b"), (3, None, "c"), (4, None, None)]
    events = spark.createDataFrame(rows, "id long, created_at timestamp, uri string")
    stored = spark.createDataFrame([(2, day.date()), (3, None), (9, day.date())], "id long, event_date date")
    new = ev.clean_events(events, stored)
    assert sorted((r.id, r.event_date, r.uri) for r in new.collect()) == [(1, day.date(), "a"), (4, None, None)]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
