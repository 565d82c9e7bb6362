"""Runnable loyalty jobs over a data folder's ``diner_sales``, ``menu`` and ``members``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import loyalty as ops
from marketlens.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "diner_sales"),
        read_table(spark, data_dir, "menu"),
        read_table(spark, data_dir, "members"),
    )


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, members = _tables(spark, data_dir)
    return ops.enriched_sales(sales, menu, members)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return ops.customer_spend(sales, menu)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, _, _ = _tables(spark, data_dir)
    return ops.visit_days(sales)


def first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return ops.first_item(sales, menu)


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return ops.top_item(sales, menu)


def favorite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return ops.favorite_items(sales, menu)


def favorite_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return ops.favorite_item_lists(sales, menu)


def first_item_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_item_after_join(*_tables(spark, data_dir))


def first_basket_since_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_basket_since_join(*_tables(spark, data_dir))


def item_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_before_join(*_tables(spark, data_dir))


def basket_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.basket_before_join(*_tables(spark, data_dir))


def pre_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pre_member_spend(*_tables(spark, data_dir))


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return ops.loyalty_points(sales, menu)


def promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.promo_points(*_tables(spark, data_dir))


def customer_loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_loyalty_profile(*_tables(spark, data_dir))


def favorite_item_lists_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lowest per-dish purchase count and the dishes bought that rarely."""
    sales, menu, _ = _tables(spark, data_dir)
    return ops.favorite_item_lists(sales, menu, least=True)


def basket_before_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's last purchase day before joining, with everything bought that day."""
    return ops.basket_before_join(*_tables(spark, data_dir), pick="latest")
