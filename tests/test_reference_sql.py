"""Every job with reference SQL returns the same rows as that SQL run in DuckDB.

Run over the sf0.01 tables and over the small dirty copy (nulls, repeated rows and keys).
Jobs that store tables are run against a fresh store of their own.
"""

import os

import pytest

from compare import assert_same_rows, duck
from marketlens.operators.sql import available, reference_sql
from marketlens.plans import catalog
from marketlens.sources import events as ev
from marketlens.sources import orders as src
from marketlens.sources.storage import Store
from marketlens.sources.tables import read_table
from marketlens.streaming.ingest import EventIngest
from conftest import data_root


def _run_storing(spark, name, data_dir, root):
    store = Store(root)
    if name == "events_load":
        return ev.events_load(ev.read_web_events(spark, data_dir), store)
    if name == "order_lines_load":
        return src.order_lines_load(read_table(spark, data_dir, "customer_orders"), store)
    if name == "deliveries_load":
        return src.deliveries_load(read_table(spark, data_dir, "runner_orders"), store)
    if name == "ratings_load":
        return src.ratings_load(read_table(spark, data_dir, "runner_ratings"), store)
    if name == "catalog_append":
        recipe = src.full_recipe_text(read_table(spark, data_dir, "pizza_toppings"))
        return src.catalog_append(
            spark, store, read_table(spark, data_dir, "pizza_names"), read_table(spark, data_dir, "pizza_recipes"),
            recipe, 9, "Everything Feast",
        )
    ingest = EventIngest(store)
    ingest.run(spark, os.path.join(data_dir, "web_events.parquet"))
    if name == "events_stream_load":
        return ingest.events(spark)
    if name == "funnel_stream":
        return ingest.monthly_funnel(spark)
    if name == "session_facts_stream":
        return ingest.session_facts(spark)
    return ingest.conversion_by_source(spark)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, scratch, folder, name):
    data_dir = os.path.join(data_root(), folder)
    if name in catalog.STORING_JOBS:
        df = _run_storing(spark, name, data_dir, scratch)
    else:
        df = catalog.JOBS[name](spark, data_dir)
    assert_same_rows(df, duck(data_dir), reference_sql(name))


def test_every_sql_file_names_a_job():
    assert set(available()) <= set(catalog.JOBS)
