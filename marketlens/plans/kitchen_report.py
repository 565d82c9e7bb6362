"""The delivery kitchen's monthly results, from its raw CSV files to a stored and exported table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.revenue import DEFAULT_PRICES, price_of
from marketlens.sources.files import coerce_types, csv_export, csv_ingest
from marketlens.sources.orders import clean_order_lines, clean_ratings, deliveries_load
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.storage import Store, materialize_table

RESULTS = "monthly_results"


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.csv`` with the table's columns, taken by header name; ids are typed, texts stay as they are."""
    schema = RAW_TABLES[name]
    found = csv_ingest(spark, f"{folder.rstrip('/')}/{name}.csv", schema, null_tokens=False)
    return coerce_types(found, {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))})


def monthly_results(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame, names: DataFrame, cost_per_km: float = 0.30) -> DataFrame:
    """One row per month of pickup: delivered orders, pizzas, revenue, courier pay, profit and mean rating.

    Takes the clean tables. Lines are summed per order before they meet the deliveries. Pizzas
    missing from the catalog earn nothing; deliveries without a pickup time form a month of
    their own, NULL.
    """
    known = names.select("pizza_id", F.lit(True).alias("known")).distinct()
    price = F.when(F.col("known"), price_of(F.col("pizza_id"), DEFAULT_PRICES, 10)).otherwise(0)
    orders = lines.join(known, "pizza_id", "left").groupBy("order_id").agg(F.count("*").alias("pizzas"), F.sum(price).alias("revenue"))
    delivered = deliveries.where(F.col("cancellation").isNull()).join(orders, "order_id", "left").join(
        ratings.select("order_id", "rating"), "order_id", "left")
    months = delivered.groupBy(F.trunc(F.col("pickup_time").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("delivered_orders"),
        F.coalesce(F.sum("pizzas"), F.lit(0)).alias("pizzas"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        (F.lit(cost_per_km) * F.coalesce(F.sum("distance"), F.lit(0.0))).alias("courier_pay"),
        F.avg("rating").alias("avg_rating"),
    )
    return months.withColumn("net_profit", F.col("revenue") - F.col("courier_pay")).select(
        "month", "delivered_orders", "pizzas", "revenue", "courier_pay", "net_profit", "avg_rating")


def kitchen_report(spark: SparkSession, csv_folder: str, store: Store) -> DataFrame:
    """Read the four CSV files, store and export the monthly results, and return them.

    Deliveries that fail to parse are stored apart, with their raw values. A rerun replaces all
    that an earlier one stored.
    """
    raw = {name: read_csv_table(spark, csv_folder, name) for name in ("customer_orders", "runner_orders", "runner_ratings", "pizza_names")}
    deliveries = deliveries_load(raw["runner_orders"], store)
    results = materialize_table(monthly_results(
        clean_order_lines(raw["customer_orders"]), deliveries, clean_ratings(raw["runner_ratings"]), raw["pizza_names"]), store, RESULTS)
    csv_export(results, store.export(RESULTS), single_file=True)
    return results
