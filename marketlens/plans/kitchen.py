"""Runnable delivery-kitchen jobs: order volumes, delivery performance, ingredients, revenue.

The raw feeds are cleaned inline with the same lazy functions the load jobs store
(``clean_order_lines``, ``clean_deliveries``, ``clean_ratings``), so each report reads
only the columns it needs. Line numbers, which cost a shuffle, are added only for the
reports that return them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audit, delivery, ingredients, orders, revenue as rev
from marketlens.sources import orders as src
from marketlens.sources.storage import default_store
from marketlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.clean_order_lines(read_table(spark, data_dir, "customer_orders"))


def _numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.clean_lines(read_table(spark, data_dir, "customer_orders"))


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.clean_deliveries(read_table(spark, data_dir, "runner_orders"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.clean_ratings(read_table(spark, data_dir, "runner_ratings"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_names")


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_recipes")


def _toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_toppings")


# Order volumes


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.items_ordered(_lines(spark, data_dir))


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.unique_orders(_lines(spark, data_dir))


def deliveries_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.deliveries_per_runner(_deliveries(spark, data_dir))


def delivered_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_by_item(_lines(spark, data_dir), _deliveries(spark, data_dir), _names(spark, data_dir))


def customer_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_item_counts(_lines(spark, data_dir), _names(spark, data_dir))


def max_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.max_items_per_order(_lines(spark, data_dir), _deliveries(spark, data_dir))


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.largest_order(_lines(spark, data_dir), _deliveries(spark, data_dir))


def changes_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.changes_by_customer(_lines(spark, data_dir), _deliveries(spark, data_dir))


def items_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.items_with_both_changes(_lines(spark, data_dir), _deliveries(spark, data_dir))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_hour(_lines(spark, data_dir))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_weekday(_lines(spark, data_dir))


# Delivery performance


def signups_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.signups_per_week(read_table(spark, data_dir, "runners"))


def signups_per_monday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.signups_per_monday_week(read_table(spark, data_dir, "runners"))


def pickup_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.pickup_lag(_lines(spark, data_dir), _deliveries(spark, data_dir))


def pickup_lag_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.pickup_lag_elapsed(_lines(spark, data_dir), _deliveries(spark, data_dir))


def pickup_lag_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes from order to pickup per courier, an order with many pizzas counting once."""
    return delivery.pickup_lag_elapsed(_lines(spark, data_dir), _deliveries(spark, data_dir), weight="order")


def prep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.prep_time(_lines(spark, data_dir), _deliveries(spark, data_dir))


def prep_time_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.prep_time_elapsed(_lines(spark, data_dir), _deliveries(spark, data_dir))


def distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.distance_by_customer(_lines(spark, data_dir), _deliveries(spark, data_dir))


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duration_range(_deliveries(spark, data_dir))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_speed(_deliveries(spark, data_dir))


def success_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.success_percent(_deliveries(spark, data_dir))


def success_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.success_ratio(_deliveries(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_report(_lines(spark, data_dir), _deliveries(spark, data_dir), _ratings(spark, data_dir))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.runner_scorecard(
        read_table(spark, data_dir, "runners"),
        _deliveries(spark, data_dir),
        _lines(spark, data_dir),
        _ratings(spark, data_dir),
    )


# Bill of materials


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.recipe_ingredients(_recipes(spark, data_dir), _names(spark, data_dir), _toppings(spark, data_dir))


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_extra(_lines(spark, data_dir), _toppings(spark, data_dir))


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_exclusion(_lines(spark, data_dir), _toppings(spark, data_dir))


def line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.line_labels(_numbered_lines(spark, data_dir), _names(spark, data_dir), _toppings(spark, data_dir))


def line_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.line_ingredients(
        _numbered_lines(spark, data_dir), _names(spark, data_dir), _recipes(spark, data_dir), _toppings(spark, data_dir)
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.ingredient_usage(
        _lines(spark, data_dir), _deliveries(spark, data_dir), _names(spark, data_dir),
        _recipes(spark, data_dir), _toppings(spark, data_dir),
    )


# Revenue


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revenue(_lines(spark, data_dir), _deliveries(spark, data_dir), _names(spark, data_dir))


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revenue_with_extras(_lines(spark, data_dir), _deliveries(spark, data_dir), _names(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.net_revenue(_lines(spark, data_dir), _deliveries(spark, data_dir), _names(spark, data_dir))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.catalog_listing(_names(spark, data_dir), _recipes(spark, data_dir))


def kitchen_data_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the kitchen's tables against each other and store the failing rows with the reason."""
    names = ("customer_orders", "runner_orders", "runner_ratings", "runners", "pizza_names", "pizza_toppings")
    return audit.audit({name: read_table(spark, data_dir, name) for name in names}, default_store(spark, data_dir))
