"""Order volumes over the clean order lines and clean deliveries.

Three notions of "delivered" are used, as each report defines it:

* not cancelled: keep a line unless its order has a delivery row with a cancellation
  (orders with no delivery row yet are kept) — an anti-join against cancelled orders only;
* dispatched and not cancelled: the order has a delivery row with NULL cancellation — a
  semi-join;
* complete: pickup time, distance and duration are all present (see ``delivery``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_cancelled(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order has no cancelled delivery row (undelivered orders kept)."""
    cancelled = deliveries.where(F.col("cancellation").isNotNull()).select("order_id")
    return lines.join(cancelled, "order_id", "left_anti")


def delivered(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order has a delivery row with NULL cancellation."""
    ok = deliveries.where(F.col("cancellation").isNull()).select("order_id")
    return lines.join(ok, "order_id", "left_semi")


def items_ordered(lines: DataFrame) -> DataFrame:
    """Number of pizzas ordered (lines), cancelled and undelivered ones included."""
    return lines.agg(F.count(F.lit(1)).alias("pizza_ordered_count"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return lines.agg(F.count_distinct("order_id").alias("unique_order_count"))


def deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    """Deliveries without cancellation per courier."""
    return (
        deliveries.where(F.col("cancellation").isNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_order_delivered"))
    )


def delivered_by_item(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Not-cancelled pizzas per pizza name; unknown pizzas form a NULL-named row."""
    kept = not_cancelled(lines, deliveries)
    named = kept.join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
    return named.groupBy("pizza_name").agg(F.count(F.lit(1)).alias("total_pizza_delivered"))


def customer_item_counts(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines per customer and pizza name over all lines.

    Unknown pizzas form a NULL-named row counting 0, since the count is of names.
    """
    named = lines.join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
    return (
        named.groupBy("customer_id", "pizza_name")
        .agg(F.count("pizza_name").alias("total_orders"))
        .orderBy(F.asc("customer_id"), F.desc("total_orders"), F.asc_nulls_last("pizza_name"))
    )


def _lines_per_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas"))


def max_items_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The most not-cancelled lines in any one order."""
    per_order = _lines_per_order(not_cancelled(lines, deliveries))
    return per_order.agg(F.max("pizzas").alias("max_pizza_delivered"))


def largest_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivered order with the most lines, ties to the lowest order id."""
    per_order = _lines_per_order(delivered(lines, deliveries))
    return per_order.orderBy(F.desc("pizzas"), F.asc("order_id")).limit(1)


def _changed() -> F.Column:
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def changes_by_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Not-cancelled lines per customer with at least one change, and with none."""
    kept = not_cancelled(lines, deliveries)
    return kept.groupBy("customer_id").agg(
        F.count_if(_changed()).alias("at_least_1_change"),
        F.count_if(~_changed()).alias("no_change"),
    )


def items_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Not-cancelled lines with both exclusions and extras; NULL when no line is kept."""
    kept = not_cancelled(lines, deliveries)
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return kept.agg(F.sum(F.when(both, 1).otherwise(0)).cast("long").alias("pizza_count_with_both_change"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of the (zoneless) order time."""
    return (
        lines.groupBy(F.hour("order_time").alias("hour_of_the_day"))
        .agg(F.count(F.lit(1)).alias("pizza_ordered_count"))
        .orderBy("hour_of_the_day")
    )


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per weekday, full English names, Monday to Sunday."""
    per_day = lines.groupBy(
        F.weekday("order_time").alias("weekday"), F.date_format("order_time", "EEEE").alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("pizza_ordered_count"))
    return per_day.orderBy("weekday").select("day_of_week", "pizza_ordered_count")
