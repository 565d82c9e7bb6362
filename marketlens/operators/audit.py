"""Checks of the delivery kitchen's tables against each other, before anything is reported from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import blank_to_null
from marketlens.sources.orders import clean_deliveries, clean_order_lines, clean_ratings, quarantined_deliveries
from marketlens.sources.storage import Store, materialize_table

FAILURES = "audit_failures"


def _with_unknown_toppings(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Lines that add or leave out a topping the catalog lacks.

    Only the distinct lists are split up and looked up; the same few recur on most lines.
    """
    lists = lines.withColumn("changes", F.concat_ws(",", "exclusions", "extras"))
    distinct = lists.select("changes").where("changes <> ''").distinct()
    entries = distinct.select("changes", F.explode(F.split("changes", ",")).alias("entry")).withColumn("entry", F.trim("entry")).where(
        "entry <> ''")
    known = toppings.select(F.col("topping_id").cast("long").alias("id"))
    unknown = entries.join(known, F.col("entry").try_cast("long") == F.col("id"), "left_anti").select("changes").distinct()
    return lists.join(unknown, "changes", "left_semi").drop("changes")


def failing_rows(tables: Mapping[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """Per check, the kind of row it looks at and the rows that fail it.

    ``tables`` are the raw ones by name. Identical lines each count; a line fails a check once.
    """
    dispatches, lines = tables["runner_orders"], clean_order_lines(tables["customer_orders"])
    deliveries, ratings = clean_deliveries(dispatches), clean_ratings(tables["runner_ratings"])
    ordered = lines.groupBy("order_id").agg(F.min("order_time").alias("ordered_at"))
    carried_out = dispatches.where(blank_to_null("cancellation").isNull())
    return {
        "unknown_pizza": ("line", lines.join(tables["pizza_names"], "pizza_id", "left_anti")),
        "unknown_topping": ("line", _with_unknown_toppings(lines, tables["pizza_toppings"])),
        "not_dispatched": ("line", lines.join(dispatches, "order_id", "left_anti")),
        "unreadable_delivery": ("dispatch", quarantined_deliveries(dispatches)),
        "unknown_runner": ("dispatch", dispatches.join(tables["runners"], "runner_id", "left_anti")),
        "no_lines": ("dispatch", dispatches.join(ordered, "order_id", "left_anti")),
        "early_pickup": ("delivery", deliveries.join(ordered, "order_id").where("pickup_time < ordered_at")),
        "rated_undelivered": ("rating", ratings.join(carried_out, "order_id", "left_anti")),
    }


def audit(tables: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """One row per check with the rows it looked at and those that failed.

    Every failing row is stored as JSON in ``audit_failures``, under the name of its check; the
    counts come from that table.
    """
    checks = failing_rows(tables)
    rows = [found.select(F.lit(name).alias("check_name"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
            for name, (_, found) in checks.items()]
    stored = materialize_table(reduce(DataFrame.unionByName, rows), store, FAILURES)
    kinds = {
        "line": tables["customer_orders"], "dispatch": tables["runner_orders"],
        "delivery": clean_deliveries(tables["runner_orders"]), "rating": clean_ratings(tables["runner_ratings"]),
    }
    looked_at = [
        kinds[kind].agg(F.count("*").alias("checked")).select(
            F.explode(F.array(*[F.lit(n) for n, (k, _) in checks.items() if k == kind])).alias("check_name"), "checked")
        for kind in kinds]
    failed = stored.groupBy("check_name").agg(F.count("*").alias("failed"))
    return reduce(DataFrame.unionByName, looked_at).join(failed, "check_name", "left").select(
        "check_name", "checked", F.coalesce("failed", F.lit(0)).alias("failed"))
