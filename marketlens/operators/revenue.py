"""Revenue of delivered pizzas at fixed prices, with extras and courier costs.

Each report is a single global aggregate; where two sources feed one figure they are
stacked with ``unionByName`` and summed in one pass, so no join of one-row tables is
needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import id_list
from marketlens.operators.orders import delivered

DEFAULT_PRICES: Mapping[int, int] = {1: 12}


def price_of(pizza_id: Column, prices: Mapping[int, int], default_price: int) -> Column:
    """Fixed price of a pizza: from ``prices`` by id, else ``default_price``."""
    out = F.lit(default_price)
    for pid, price in prices.items():
        out = F.when(pizza_id == pid, F.lit(price)).otherwise(out)
    return out


def _delivered_named(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered lines, each flagged whether its pizza is in the catalog."""
    flags = names.select("pizza_id", F.lit(True).alias("_named"))
    return delivered(lines, deliveries).join(flags, "pizza_id", "left")


def revenue(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
            prices: Mapping[int, int] = DEFAULT_PRICES, default_price: int = 10) -> DataFrame:
    """Sum of fixed prices over delivered lines of catalog pizzas."""
    named = delivered(lines, deliveries).join(names.select("pizza_id"), "pizza_id", "left_semi")
    return named.agg(F.sum(price_of(F.col("pizza_id"), prices, default_price)).cast("long").alias("profit"))


def revenue_with_extras(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
                        prices: Mapping[int, int] = DEFAULT_PRICES, default_price: int = 10,
                        extra_fee: int = 1) -> DataFrame:
    """Revenue plus ``extra_fee`` per listed extra id on delivered lines, in one pass.

    Extras count per listed id: repeats count, unknown ids count, and extras on pizzas
    missing from the catalog count too.
    """
    rows = _delivered_named(lines, deliveries, names)
    price = F.when(F.col("_named"), price_of(F.col("pizza_id"), prices, default_price))
    extras = F.coalesce(F.array_size(id_list("extras")), F.lit(0))
    return rows.agg(
        (F.sum(price) + F.lit(extra_fee) * F.sum(extras)).cast("long").alias("profit")
    )


def net_revenue(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
                prices: Mapping[int, int] = DEFAULT_PRICES, default_price: int = 10,
                cost_per_km: float = 0.30) -> DataFrame:
    """Revenue minus ``cost_per_km`` x distance, distance counted once per delivery."""
    named = delivered(lines, deliveries).join(names.select("pizza_id"), "pizza_id", "left_semi")
    income = named.select(
        price_of(F.col("pizza_id"), prices, default_price).cast("double").alias("income"),
        F.lit(None).cast("double").alias("km"),
    )
    km = deliveries.where(F.col("cancellation").isNull()).select(
        F.lit(None).cast("double").alias("income"), F.col("distance").alias("km")
    )
    both = income.unionByName(km)
    return both.agg(
        (F.sum("income") - F.lit(cost_per_km) * F.coalesce(F.sum("km"), F.lit(0.0))).alias("net_profit_in_dollars")
    )
