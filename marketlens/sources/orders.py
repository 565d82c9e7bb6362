"""Cleaning and storing the delivery kitchen's raw feeds.

* order lines: 'no change' spellings become NULL, day-first times are parsed, and identical
  lines get distinct numbers;
* deliveries: sentinels become NULL, units are stripped, measurements typed, and rows that
  do not parse are quarantined with their raw values;
* ratings: repeated loads are removed, ratings typed, and a dense row id assigned;
* catalog: listing and an idempotent append of a new pizza.

The ``clean_*`` functions are lazy and are what the reports build on; the ``*_load``
functions store their result and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import blank_to_null, parse_day_first, strip_space
from marketlens.sources.storage import Store, ensure_checkpoint_dir

LINE_ORDER = ("pizza_id", "exclusions", "extras")

# Trailing units accepted after a number, matched in any letter case with any spaces before.
DISTANCE_UNIT = r"(?i)\s*km$"
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"  # no exponent, NaN or type suffix
DURATION_UNIT = r"(?i)\s*(minutes|minute|mins|min)$"


# ---------------------------------------------------------------------------
# Order lines


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines with NULL for every 'no change' spelling and a parsed order time."""
    return raw.select(
        "order_id",
        "customer_id",
        "pizza_id",
        blank_to_null("exclusions").alias("exclusions"),
        blank_to_null("extras").alias("extras"),
        parse_day_first("order_time").alias("order_time"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` 1, 2, 3... within each order, by pizza, exclusions, extras.

    Identical lines are interchangeable, so they are first counted as one group each (an
    aggregate with a map-side step), numbered by a running sum over the groups of an
    order, and expanded back with ``sequence``. The window therefore holds one row per
    distinct line of an order, and an order with very many identical lines is not sorted
    row by row in one task.
    """
    keys = ["order_id", *LINE_ORDER, "customer_id", "order_time"]
    groups = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("pizza_id").asc(), F.col("exclusions").asc_nulls_first(), F.col("extras").asc_nulls_first(),
             F.col("customer_id").asc(), F.col("order_time").asc_nulls_first()]
    before = Window.partitionBy("order_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(before), F.lit(0)) + 1
    numbered = groups.withColumn("first_no", first).withColumn(
        "line_no", F.explode(F.sequence(F.col("first_no"), F.col("first_no") + F.col("n") - 1))
    )
    return numbered.select(
        "order_id",
        F.col("line_no").cast("int").alias("line_no"),
        "customer_id",
        "pizza_id",
        "exclusions",
        "extras",
        "order_time",
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean order-lines table: cleaned and numbered."""
    return number_lines(clean_order_lines(raw))


def order_lines_load(raw: DataFrame, store: Store, table: str = "clean_lines") -> DataFrame:
    """Replace the stored clean order-lines table and return it read back."""
    store.overwrite(clean_lines(raw), table)
    return store.read(raw.sparkSession, table)


# ---------------------------------------------------------------------------
# Deliveries


def _parsed_deliveries(raw: DataFrame) -> DataFrame:
    """Raw deliveries with sentinel-free text and parsed measurements side by side."""
    pickup = blank_to_null("pickup_time")
    distance = blank_to_null("distance")
    duration = blank_to_null("duration")
    kilometres = F.regexp_replace(strip_space(distance), DISTANCE_UNIT, "")
    return raw.select(
        "*",
        pickup.alias("_pickup"),
        parse_day_first(pickup).alias("_pickup_ts"),
        distance.alias("_distance"),
        F.when(kilometres.rlike(PLAIN_DECIMAL), kilometres.try_cast("double")).alias("_distance_km"),
        duration.alias("_duration"),
        F.regexp_replace(strip_space(duration), DURATION_UNIT, "").try_cast("int").alias("_duration_min"),
        strip_space(blank_to_null("cancellation")).alias("_cancellation"),
    )


_CHECKS = (
    ("pickup_time", "_pickup", "_pickup_ts"),
    ("distance", "_distance", "_distance_km"),
    ("duration", "_duration", "_duration_min"),
)


def _unparsed(text: str, value: str) -> F.Column:
    return F.col(text).isNotNull() & F.col(value).isNull()


def _is_bad() -> F.Column:
    """True when any field's text is present but does not parse (plain boolean logic,
    so the filter stays inside whole-stage code generation)."""
    out = F.lit(False)
    for _, text, value in _CHECKS:
        out = out | _unparsed(text, value)
    return out


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Accepted deliveries: typed pickup time, distance (km) and duration (whole minutes)."""
    parsed = _parsed_deliveries(raw)
    return parsed.where(~_is_bad()).select(
        "order_id",
        "runner_id",
        F.col("_pickup_ts").alias("pickup_time"),
        F.col("_distance_km").alias("distance"),
        F.col("_duration_min").alias("duration"),
        F.col("_cancellation").alias("cancellation"),
    )


def quarantined_deliveries(raw: DataFrame) -> DataFrame:
    """Rows with a present value that does not parse, raw values kept, plus the reason."""
    parsed = _parsed_deliveries(raw)
    reasons = F.concat_ws(",", *[F.when(_unparsed(text, value), F.lit(name)) for name, text, value in _CHECKS])
    return parsed.where(_is_bad()).select(*raw.columns, reasons.alias("unparseable_fields"))


def deliveries_load(
    raw: DataFrame, store: Store, table: str = "clean_deliveries", quarantine: str = "quarantined_deliveries"
) -> DataFrame:
    """Replace the stored clean deliveries and quarantine tables; return the clean one."""
    store.overwrite(clean_deliveries(raw), table)
    store.overwrite(quarantined_deliveries(raw), quarantine)
    return store.read(raw.sparkSession, table)


# ---------------------------------------------------------------------------
# Ratings


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Ratings with repeated loads removed and the rating text read as an integer.

    Repeated loads are exact copies sharing an ``order_id``, so de-duplicating on the key
    removes exactly them.
    """
    return raw.dropDuplicates(["order_id"]).select(
        "order_id",
        "customer_id",
        "runner_id",
        strip_space("rating").try_cast("int").alias("rating"),
        "rating_time",
    )


def dense_ids(df: DataFrame, order_by: list[str], id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, 3... in ``order_by`` order without gathering them in one task.

    The rows are range-partitioned and sorted, each row takes its position inside its
    partition, and a partition's offset is the running total of the row counts of the
    partitions before it. The offsets table has one row per partition, a size bounded by
    the partition count, so it is broadcast. The sorted rows are checkpointed to the
    session's reliable checkpoint folder first, so the counts and the numbering read the
    very same partitions even if executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", 33)
    pos = F.col("_mid").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select((F.col("_offset") + pos + 1).alias(id_col), *df.columns)


def ratings_table(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated ratings with a dense id in ascending ``order_id``."""
    return dense_ids(clean_ratings(raw), ["order_id"])


def ratings_load(raw: DataFrame, store: Store, table: str = "runner_ratings") -> DataFrame:
    """Drop and recreate the stored ratings table; return it read back.

    The whole table is replaced, so a rerun, or a rerun after a stop, gives the same
    table and never an appended copy.
    """
    store.overwrite(ratings_table(raw), table)
    return store.read(raw.sparkSession, table).orderBy("id")


# ---------------------------------------------------------------------------
# Catalog


def catalog_listing(names: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each pizza present in both tables with its name and stored recipe text."""
    return names.join(recipes, "pizza_id", "inner").select("pizza_id", "pizza_name", "toppings")


def full_recipe_text(toppings: DataFrame) -> DataFrame:
    """One row: every topping id in ascending order, written as text joined by ', '."""
    ids = F.array_sort(F.collect_list("topping_id"))
    return toppings.agg(F.array_join(F.transform(ids, lambda x: x.cast("string")), ", ").alias("toppings"))


def catalog_append(
    spark: SparkSession,
    store: Store,
    names: DataFrame,
    recipes: DataFrame,
    new_recipe: DataFrame,
    pizza_id: int,
    pizza_name: str,
    names_table: str = "pizza_names",
    recipes_table: str = "pizza_recipes",
) -> DataFrame:
    """Add one pizza and its recipe to the stored catalog, once; return the listing.

    The stored tables are seeded from ``names`` and ``recipes`` when they do not exist
    yet. A table already holding ``pizza_id`` gets nothing appended, so reruns, and
    restarts after a stop between the two appends, never add the pizza twice.
    ``new_recipe`` is a one-row DataFrame with the recipe text in ``toppings``.
    """
    for table, seed in ((names_table, names), (recipes_table, recipes)):
        if not store.exists(spark, table):
            store.overwrite(seed, table)
    ensure_checkpoint_dir(spark)
    key = F.lit(pizza_id).cast("int").alias("pizza_id")
    additions = {
        names_table: new_recipe.select(key, F.lit(pizza_name).alias("pizza_name")),
        recipes_table: new_recipe.select(key, F.col("toppings")),
    }
    for table, row in additions.items():
        stored = store.read(spark, table)
        missing = row.join(stored.select("pizza_id"), "pizza_id", "left_anti").checkpoint()
        missing.write.mode("append").parquet(store.path(table))
    return catalog_listing(store.read(spark, names_table), store.read(spark, recipes_table))
