"""Courier sign-ups and delivery performance over clean lines and clean deliveries.

A delivery is *complete* when pickup time, distance and duration are all present. Joins to
lines give one term per line, so orders with more pizzas weigh more in the averages;
``weight="order"`` weighs each delivery once instead.
Two readings of the order-to-pickup time exist: the minutes *field* of the interval (75
minutes reads as 15), kept for the reports defined that way, and the real elapsed time.
Speeds are computed from exact decimal quotients and never fail on a zero duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_minutes, exact_ratio, minute_field

DECIMAL = "decimal(20,6)"


def complete(deliveries: DataFrame) -> DataFrame:
    """Deliveries with pickup time, distance and duration all present."""
    return deliveries.where(
        F.col("pickup_time").isNotNull() & F.col("distance").isNotNull() & F.col("duration").isNotNull()
    )


def uncancelled(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("cancellation").isNull())


def _join_lines(lines: DataFrame, deliveries: DataFrame, weight: str = "line") -> DataFrame:
    """Deliveries joined to their lines: one row per line, or per order with ``weight="order"``.

    Per-line rows make orders with more pizzas weigh more in later averages; per-order rows
    (the order's first customer and order time) weigh each delivery once.
    """
    cols = lines.select("order_id", "customer_id", "order_time")
    if weight == "order":
        cols = cols.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"),
                                            F.min("order_time").alias("order_time"))
    elif weight != "line":
        raise ValueError("weight must be 'line' or 'order'")
    return cols.join(deliveries, "order_id", "inner")


def speed_kmph(distance: Column, duration: Column) -> Column:
    """``distance x 60 / duration`` as an exact decimal; NULL for a zero or missing duration."""
    return F.try_divide(distance.cast(DECIMAL) * F.lit(60), duration.cast(DECIMAL))


def signups_per_week(runners: DataFrame) -> DataFrame:
    """Sign-ups per 7-day block from 1 January, labelled like 'W01- 2021'."""
    week = F.floor((F.dayofyear("registration_date") - 1) / 7) + 1
    label = F.concat(F.lit("W"), F.lpad(week.cast("string"), 2, "0"), F.lit("- "), F.year("registration_date").cast("string"))
    return (
        runners.groupBy(label.alias("registration_week"))
        .agg(F.count(F.lit(1)).alias("runner_registered"))
        .orderBy("registration_week")
    )


def signups_per_monday_week(runners: DataFrame) -> DataFrame:
    """Sign-ups per Monday-based week: week 0 before the first Monday, labelled N-year, N = week + 1."""
    d = F.col("registration_date")
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7)
    label = F.concat((week + 1).cast("string"), F.lit("-"), F.year(d).cast("string"))
    return runners.groupBy(label.alias("registration_week_year")).agg(
        F.count(F.lit(1)).alias("registered_runners")
    )


def pickup_lag(lines: DataFrame, deliveries: DataFrame, weight: str = "line") -> DataFrame:
    """Per courier, the rounded (half even) mean minutes field of order-to-pickup time."""
    rows = _join_lines(lines, complete(deliveries), weight)
    return rows.groupBy("runner_id").agg(
        F.bround(F.avg(minute_field("pickup_time", "order_time")), 0).cast("double").alias(
            "average_pickup_time_in_minutes"
        )
    )


def pickup_lag_elapsed(lines: DataFrame, deliveries: DataFrame, weight: str = "line") -> DataFrame:
    """Per courier, the mean real order-to-pickup time in minutes, uncancelled orders."""
    rows = _join_lines(lines, uncancelled(deliveries), weight).where(F.col("pickup_time").isNotNull())
    return rows.groupBy("runner_id").agg(
        F.avg(elapsed_minutes("pickup_time", "order_time")).alias("pickup_time_in_minutes")
    )


def prep_time(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per complete delivery: pizzas, minutes field of the lag, and that per pizza (half even)."""
    rows = _join_lines(lines, complete(deliveries))
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas_in_orders"),
        F.avg(minute_field("pickup_time", "order_time")).alias("m"),
    )
    return per_order.select(
        "order_id",
        "pizzas_in_orders",
        F.bround("m", 0).cast("double").alias("average_pickup_time_in_minutes"),
        F.bround(F.col("m") / F.col("pizzas_in_orders"), 0).cast("double").alias("average_time_per_pizza"),
    )


def prep_time_elapsed(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per uncancelled, picked-up order: pizzas, real lag in minutes, and that per pizza."""
    rows = _join_lines(lines, uncancelled(deliveries)).where(F.col("pickup_time").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas_in_orders"),
        F.avg(elapsed_minutes("pickup_time", "order_time")).alias("e"),
    )
    return per_order.select(
        "order_id",
        "pizzas_in_orders",
        F.bround("e", 2).alias("avg_pickup_time_in_minutes"),
        F.bround(F.col("e") / F.col("pizzas_in_orders"), 2).alias("avg_time_per_pizza"),
    )


def distance_by_customer(lines: DataFrame, deliveries: DataFrame, weight: str = "line") -> DataFrame:
    """Per customer, the mean distance (one term per line) in exact decimal, 2 places."""
    rows = _join_lines(lines, complete(deliveries), weight)
    return rows.groupBy("customer_id").agg(
        F.round(F.avg(F.col("distance").cast(DECIMAL)), 2).cast("decimal(38,2)").alias("average_distance_km")
    )


def duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest duration over complete deliveries."""
    return complete(deliveries).agg(
        (F.max("duration") - F.min("duration")).cast("int").alias("delivery_time_difference_in_minutes")
    )


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Speed in km/h of each complete delivery, 2 places half away from zero."""
    return complete(deliveries).select(
        "order_id",
        "runner_id",
        F.round(speed_kmph(F.col("distance"), F.col("duration")), 2).cast("double").alias("runner_average_speed"),
    )


def success_percent(deliveries: DataFrame) -> DataFrame:
    """Whole percent of successful deliveries over distinct (courier, pickup time) pairs.

    All of a courier's deliveries without pickup merge into one pair, as do deliveries
    sharing a pickup time; this is the report's own definition (see ``success_ratio`` for
    the plain share).
    """
    pairs = deliveries.select("runner_id", "pickup_time").distinct()
    counts = pairs.groupBy("runner_id").agg(
        F.count_if(F.col("pickup_time").isNotNull()).alias("s"), F.count(F.lit(1)).alias("n")
    )
    return counts.select("runner_id", exact_ratio(F.col("s") * 100, "n", 0).alias("successful_rate"))


def success_ratio(deliveries: DataFrame) -> DataFrame:
    """Share of a courier's deliveries that were picked up (0 to 1, unrounded)."""
    return deliveries.groupBy("runner_id").agg(
        (F.count_if(F.col("pickup_time").isNotNull()) / F.count(F.lit(1))).alias("successful_rate")
    )


def delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated, uncancelled order: customer, courier, rating, times and speed.

    Lines are reduced to one row per order before the joins, so the joins see orders, not
    pizzas.
    """
    per_order = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("number_of_pizzas"),
    )
    rows = per_order.join(uncancelled(deliveries), "order_id", "inner").join(
        ratings.select("order_id", "rating"), "order_id", "inner"
    )
    return rows.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        minute_field("pickup_time", "order_time").alias("time_between_order_and_pickup"),
        F.col("duration").alias("delivery_duration"),
        F.bround(speed_kmph(F.col("distance"), F.col("duration")), 0).cast("double").alias("average_speed_kmph"),
        "number_of_pizzas",
    )


def runner_scorecard(
    runners: DataFrame, deliveries: DataFrame, lines: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per courier in runners or deliveries with every performance measure.

    Each measure is one aggregate by ``runner_id`` over deliveries, deliveries joined to
    their lines, or ratings, which count whether or not their delivery parsed; the pieces are small per-courier tables joined on the key.
    """
    d = deliveries
    per_delivery = d.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count_if(F.col("cancellation").isNull()).alias("delivered_orders"),
        (F.count_if(F.col("pickup_time").isNotNull()) / F.count(F.lit(1))).alias("success_ratio"),
        F.round(
            F.avg(
                F.when(
                    F.col("pickup_time").isNotNull() & (F.col("duration") > 0),
                    speed_kmph(F.col("distance"), F.col("duration")),
                )
            ),
            2,
        ).cast("double").alias("avg_speed_kmph"),
    )
    lag = (
        _join_lines(lines, uncancelled(d))
        .groupBy("runner_id")
        .agg(F.avg(elapsed_minutes("pickup_time", "order_time")).alias("avg_pickup_minutes"))
    )
    rated = (
        ratings.groupBy("runner_id")
        .agg(
            F.count("rating").alias("rated_orders"),
            F.round(F.avg(F.col("rating").cast(DECIMAL)), 2).cast("double").alias("avg_rating"),
        )
    )
    out = (
        runners.select("runner_id", "registration_date")
        .join(per_delivery, "runner_id", "full")
        .join(lag, "runner_id", "left")
        .join(rated, "runner_id", "left")
    )
    return out.select(
        "runner_id",
        "registration_date",
        F.coalesce("assigned_orders", F.lit(0)).alias("assigned_orders"),
        F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
        "success_ratio",
        "avg_pickup_minutes",
        "avg_speed_kmph",
        F.coalesce("rated_orders", F.lit(0)).alias("rated_orders"),
        "avg_rating",
    )
