"""Runnable load jobs: clean a raw feed and store it, returning the stored table.

Stored tables go to the data folder's default store (see
:func:`~marketlens.sources.storage.default_store`), a stable folder under the session's
shared checkpoint location, so that reruns replace the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.profile import column_profile as profile
from marketlens.sources import events as ev
from marketlens.sources import orders as src
from marketlens.sources.storage import default_store
from marketlens.sources.tables import read_table

NEW_PIZZA_ID = 9
NEW_PIZZA_NAME = "Everything Feast"


def events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.events_load(ev.read_web_events(spark, data_dir), default_store(spark, data_dir))


def order_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.order_lines_load(read_table(spark, data_dir, "customer_orders"), default_store(spark, data_dir))


def deliveries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.deliveries_load(read_table(spark, data_dir, "runner_orders"), default_store(spark, data_dir))


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.ratings_load(read_table(spark, data_dir, "runner_ratings"), default_store(spark, data_dir))


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 'Everything Feast' pizza (every topping) to the stored catalog, once."""
    recipe = src.full_recipe_text(read_table(spark, data_dir, "pizza_toppings"))
    return src.catalog_append(
        spark,
        default_store(spark, data_dir),
        read_table(spark, data_dir, "pizza_names"),
        read_table(spark, data_dir, "pizza_recipes"),
        recipe,
        NEW_PIZZA_ID,
        NEW_PIZZA_NAME,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(ev.read_web_events(spark, data_dir))
