"""Shop members over time: open carts to remind them of, and repeat purchases by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import exact_ratio, utc_month_start
from marketlens.sources.events import event_rows


def abandoned_carts(events: DataFrame, distinct_ids: bool = True) -> DataFrame:
    """Members whose latest cart is still open: the cart's session and the products viewed in it.

    A cart is open if neither its session nor any later one of the same member has a purchase.
    A session's member is its smallest account id. Of carts last changed at the same time, the
    one with the smallest session id counts. Events are summed up per session, then per member
    in a two-phase aggregate, so a shared account never gathers in one task; pages are
    collected only for the sessions chosen.
    """
    kind = F.col("event_type")
    own = event_rows(events, ["session_id", "user_id", "created_at", "event_type"], distinct_ids=distinct_ids)
    sessions = own.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.max(F.when(kind == "cart", F.col("created_at"))).alias("cart_at"),
        F.count_if(kind == "cart").alias("cart_items"),
        F.max(F.when(kind == "purchase", F.col("created_at"))).alias("bought_at"),
    ).where("user_id is not null and (cart_at is not null or bought_at is not null)")
    cart = F.struct((-F.unix_micros("cart_at")).alias("age"), "session_id", "cart_at", "cart_items")
    members = sessions.groupBy("user_id").agg(
        F.min(F.when(F.col("cart_at").isNotNull() & F.col("bought_at").isNull(), cart)).alias("cart"),
        F.max("bought_at").alias("bought_at"),
    )
    chosen = members.where("cart is not null and (bought_at is null or bought_at <= cart.cart_at)").select(
        "user_id", "cart.session_id", "cart.cart_at", "cart.cart_items")
    pages = events.where((kind == "product") & F.col("uri").isNotNull()).select(
        "session_id", F.substring_index("uri", "?", 1).alias("product"))
    viewed = pages.join(chosen.select("session_id"), "session_id", "left_semi").groupBy("session_id").agg(
        F.array_sort(F.collect_set("product")).alias("viewed"))
    none = F.array().cast("array<string>")
    return chosen.join(viewed, "session_id", "left").select(
        "user_id", "session_id", "cart_at", "cart_items", F.coalesce("viewed", none).alias("viewed_products"))


def repeat_purchase_cohorts(events: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its members buy in each month since.

    Every cohort has a row for each month up to the latest with a purchase, months without
    buyers included. A member is reduced to the set of months they bought in, which the
    calendar bounds and copies don't change.
    """
    bought = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
    months = bought.groupBy("user_id").agg(F.collect_set(utc_month_start("created_at")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy(
        "cohort_month", "month").agg(F.count("*").alias("buyers"))
    # From here on there is one row per pair of months.
    latest = F.max("month").over(Window.partitionBy())
    cohorts = active.withColumn("latest", latest).where("month = cohort_month").select(
        "cohort_month", F.col("buyers").alias("cohort_users"),
        F.explode(F.sequence("cohort_month", "latest", F.expr("interval 1 month"))).alias("month"))
    buyers = F.coalesce("buyers", F.lit(0))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_users",
        buyers.alias("buyers"),
        exact_ratio(buyers, "cohort_users").alias("retention_rate"),
    )
