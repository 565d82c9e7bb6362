"""Customer loyalty reports over dine-in sales, the menu and club members.

``sales`` has one row per dish sold (identical rows are separate sales), ``menu`` one row
per product with its price, ``members`` one row per club member with the join date.

Picks such as "the first dish" or "the earliest sale after joining" are taken with ``min``
over a ``(date, product_id)`` struct inside an aggregate, not with a window: the aggregate
has a map-side partial step, so a customer holding a large share of all sales is folded
before the shuffle. Ties go to the lowest product id. Money is summed as decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _priced(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales with menu name and price; products missing from the menu get NULLs."""
    return sales.join(menu.select("product_id", "product_name", "price"), "product_id", "left")


def _name_of(picked: DataFrame, menu: DataFrame, cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Attach ``product_name`` to rows holding a ``product_id``."""
    named = picked.join(menu.select("product_id", "product_name"), "product_id", "left")
    return named.select(*cols, "product_name")


def _counted(sales: DataFrame) -> DataFrame:
    """One row per customer, day and product, with the number of equal sales in ``times``.

    Counted before any join, so a customer with a large share of all sales reaches it as a
    few rows.
    """
    return sales.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("times"))


def _member_sales(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Members' counted sales with the join date."""
    return _counted(sales).join(members.select("customer_id", "join_date"), "customer_id", "inner")


def _earliest_sale(sales: DataFrame) -> DataFrame:
    """Per customer, the product of the earliest sale, ties to the lowest product id."""
    pick = sales.groupBy("customer_id").agg(F.min(F.struct("order_date", "product_id")).alias("p"))
    return pick.select("customer_id", F.col("p.order_date").alias("order_date"), F.col("p.product_id").alias("product_id"))


def enriched_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with the customer's join date and the dish's name and price."""
    with_join = sales.join(members.select("customer_id", "join_date"), "customer_id", "left")
    return _priced(with_join, menu).select(
        "customer_id", "order_date", "product_id", "join_date", "product_name", "price"
    )


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's sales; unpriced sales add nothing."""
    return (
        _priced(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast(MONEY).alias("total_amount"))
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct order dates per customer."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visited_days"))


def first_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The dish of each customer's earliest sale (lowest product id on that date)."""
    return _name_of(_earliest_sale(sales), menu)


def product_counts(sales: DataFrame) -> DataFrame:
    """Sales per (customer, product), identical rows each counting."""
    return sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("ordered_times"))


def top_item(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` best-selling products over all customers, ties to the lowest product id.

    The sort sits immediately before the limit, so Spark runs it as a top-k per partition
    over the small per-product aggregate.
    """
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("ordered_times"))
    top = counts.orderBy(F.desc("ordered_times"), F.asc("product_id")).limit(k)
    named = top.join(menu.select("product_id", "product_name"), "product_id", "left")
    return named.select("product_id", "product_name", "ordered_times").orderBy(
        F.desc("ordered_times"), F.asc("product_id")
    )


def _favorites(sales: DataFrame, least: bool = False) -> DataFrame:
    """(customer, product, count) rows whose count is the customer's highest (or lowest).

    The window runs over the per-(customer, product) aggregate, so a customer's window
    holds one row per distinct product, however many sales they have.
    """
    counts = product_counts(sales)
    per_customer = Window.partitionBy("customer_id")
    best = F.min("ordered_times") if least else F.max("ordered_times")
    return counts.withColumn("best", best.over(per_customer)).where(
        F.col("ordered_times") == F.col("best")
    )


def favorite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most often bought product(s), one row per tie."""
    fav = _favorites(sales)
    return _name_of(fav, menu, ("customer_id", "product_id"))


def favorite_item_lists(sales: DataFrame, menu: DataFrame, least: bool = False) -> DataFrame:
    """Each customer's top count and the sorted, distinct names of products reaching it.

    ``least=True`` takes the lowest count instead. Products missing from the menu are
    left out of the list, which may then be empty.
    """
    fav = _favorites(sales, least).join(menu.select("product_id", "product_name"), "product_id", "left")
    return fav.groupBy("customer_id").agg(
        F.max("ordered_times").alias("ordered_times"),
        F.array_sort(F.collect_set("product_name")).alias("product_name"),
    )


def _pick_by_join(
    sales: DataFrame, members: DataFrame, menu: DataFrame, condition: Column
) -> DataFrame:
    """Per member, the earliest sale meeting ``condition`` (on order_date and join_date)."""
    kept = _member_sales(sales, members).where(condition).select("customer_id", "order_date", "product_id")
    return _name_of(_earliest_sale(kept), menu)


def first_item_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The first dish each member bought strictly after the join day."""
    return _pick_by_join(sales, members, menu, F.col("order_date") > F.col("join_date"))


def item_before_join(
    sales: DataFrame, menu: DataFrame, members: DataFrame, pick: str = "earliest"
) -> DataFrame:
    """One dish each member bought before joining: the earliest such sale by default.

    ``pick="latest"`` returns the last sale before joining instead (a backward as-of),
    ties still to the lowest product id.
    """
    before = F.col("order_date") < F.col("join_date")
    if pick == "earliest":
        return _pick_by_join(sales, members, menu, before)
    if pick != "latest":
        raise ValueError("pick must be 'earliest' or 'latest'")
    kept = _member_sales(sales, members).where(before)
    last = kept.groupBy("customer_id").agg(F.max("order_date").alias("order_date"))
    on_day = kept.join(last, ["customer_id", "order_date"], "left_semi")
    lowest = on_day.groupBy("customer_id").agg(F.min("product_id").alias("product_id"))
    return _name_of(lowest, menu)


def _basket_on_first_day(
    sales: DataFrame, members: DataFrame, menu: DataFrame, condition: Column, latest: bool = False
) -> DataFrame:
    """Per member, the first (or last) day meeting ``condition`` and that day's dish list.

    The day is found with an aggregate and the day's sales are joined back on
    ``(customer_id, order_date)``, so a busy customer's sales spread over many join keys.
    The list keeps one entry per sale, sorted, without products missing from the menu.
    """
    kept = _member_sales(sales, members).where(condition).select("customer_id", "order_date", "product_id", "times")
    day = F.max("order_date") if latest else F.min("order_date")
    days = kept.groupBy("customer_id").agg(day.alias("order_date"))
    basket = kept.join(days, ["customer_id", "order_date"], "left_semi")
    named = basket.join(menu.select("product_id", "product_name"), "product_id", "left")
    repeated = F.when(F.col("product_name").isNotNull(), F.array_repeat("product_name", F.col("times").cast("int")))
    return named.groupBy("customer_id", "order_date").agg(
        F.array_sort(F.flatten(F.collect_list(repeated))).alias("product_name")
    )


def first_basket_since_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's first purchase day on or after joining, with all dishes of that day."""
    return _basket_on_first_day(sales, members, menu, F.col("order_date") >= F.col("join_date"))


def basket_before_join(
    sales: DataFrame, menu: DataFrame, members: DataFrame, pick: str = "earliest"
) -> DataFrame:
    """Each member's earliest (or, with ``pick="latest"``, last) day before joining."""
    if pick not in ("earliest", "latest"):
        raise ValueError("pick must be 'earliest' or 'latest'")
    return _basket_on_first_day(
        sales, members, menu, F.col("order_date") < F.col("join_date"), latest=pick == "latest"
    )


def pre_member_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    kept = _member_sales(sales, members).where(F.col("order_date") < F.col("join_date"))
    return (
        _priced(kept, menu)
        .groupBy("customer_id")
        .agg(F.sum("times").alias("quantity"), F.sum(F.col("price") * F.col("times")).cast(MONEY).alias("amount"))
    )


def points(price: Column, doubled: Column, rate: int = 10, multiplier: int = 2) -> Column:
    """Points of one sale: ``price x rate``, times ``multiplier`` when ``doubled``."""
    return price * F.when(doubled, F.lit(rate * multiplier)).otherwise(F.lit(rate))


def loyalty_points(
    sales: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[int] = (1,),
    rate: int = 10,
    multiplier: int = 2,
) -> DataFrame:
    """Points per customer: price x 10, doubled for the bonus dishes; members or not."""
    priced = _priced(sales, menu)
    pts = points(F.col("price"), F.col("product_id").isin(*bonus_products), rate, multiplier)
    return priced.groupBy("customer_id").agg(F.sum(pts).cast(MONEY).alias("total_points"))


def promo_window(
    order_date: Column, join_date: Column, days: int = 7, cutoff: str | None = None
) -> tuple[Column, Column]:
    """(counted, in_first_week) conditions of the join-month promotion.

    A sale counts up to the last day of the join month (or up to a fixed ``cutoff``
    date), sales before joining included; the first ``days`` days from the join date
    inclusive earn double on every dish.
    """
    limit = F.last_day(join_date) if cutoff is None else F.lit(cutoff).cast("date")
    counted = order_date <= limit
    first_week = order_date.between(join_date, F.date_add(join_date, days - 1))
    return counted, first_week


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[int] = (1,),
    days: int = 7,
    cutoff: str | None = None,
    rate: int = 10,
    multiplier: int = 2,
) -> DataFrame:
    """Members' points up to the end of their join month, every dish doubled in week one.

    Multipliers do not stack: a bonus dish in the first week still earns double once.
    """
    kept = _member_sales(sales, members)
    counted, first_week = promo_window(F.col("order_date"), F.col("join_date"), days, cutoff)
    priced = _priced(kept.where(counted), menu)
    doubled = F.col("product_id").isin(*bonus_products) | first_week
    return priced.groupBy("customer_id").agg(
        F.sum(points(F.col("price") * F.col("times"), doubled, rate, multiplier)).cast(MONEY).alias("total_point")
    )


def customer_loyalty_profile(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[int] = (1,),
    days: int = 7,
    rate: int = 10,
    multiplier: int = 2,
) -> DataFrame:
    """One row per customer in sales or members with every loyalty measure.

    All per-customer measures except the favourites come from a single aggregate over
    the sales joined to menu and members; the favourites need per-product counts first and
    are joined on ``customer_id``. Members without sales appear through a full outer join.
    """
    m = members.select("customer_id", "join_date")
    rows = _priced(_counted(sales).join(m, "customer_id", "left"), menu).withColumn("paid", F.col("price") * F.col("times"))
    counted, first_week = promo_window(F.col("order_date"), F.col("join_date"), days)
    bonus = F.col("product_id").isin(*bonus_products)
    per_customer = rows.groupBy("customer_id").agg(
        F.sum("paid").cast(MONEY).alias("total_amount"),
        F.count_distinct("order_date").alias("visited_days"),
        F.min(F.struct("order_date", "product_id")).alias("first_sale"),
        F.sum(points(F.col("paid"), bonus, rate, multiplier)).cast(MONEY).alias("total_points"),
        F.sum(F.when(counted, points(F.col("paid"), bonus | first_week, rate, multiplier)))
        .cast(MONEY)
        .alias("promo_points"),
    )
    first = per_customer.join(
        menu.select(F.col("product_id").alias("first_product"), F.col("product_name").alias("first_item")),
        F.col("first_sale.product_id") == F.col("first_product"),
        "left",
    )
    favorites = favorite_item_lists(sales, menu).select(
        "customer_id", F.col("product_name").alias("favorite_items")
    )
    profile = (
        first.join(m.withColumn("is_member", F.lit(True)), "customer_id", "full")
        .join(favorites, "customer_id", "left")
    )
    return profile.select(
        "customer_id",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
        "join_date",
        "total_amount",
        F.coalesce("visited_days", F.lit(0)).cast("long").alias("visited_days"),
        "first_item",
        F.coalesce("favorite_items", F.array().cast("array<string>")).alias("favorite_items"),
        "total_points",
        F.when(F.col("is_member"), F.col("promo_points")).alias("promo_points"),
    )
