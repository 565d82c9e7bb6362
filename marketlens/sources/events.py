"""The web event table: reading, de-duplicating re-sent copies, and the clean load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.sources.schemas import WEB_EVENTS
from marketlens.sources.storage import Store
from marketlens.sources.tables import read_table

EVENT_COLUMNS = [f.name for f in WEB_EVENTS.fields]
CLEAN_EVENTS = "events"
ROWS_PER_FILE = 1_000_000


def read_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log under its declared 13-column schema."""
    return read_table(spark, data_dir, "web_events")


def event_rows(
    events: DataFrame,
    columns: list[str],
    where: Column | None = None,
    distinct_ids: bool = True,
) -> DataFrame:
    """Project the event columns an operator needs, optionally filtered, copies counted once.

    Re-sent copies are whole-row duplicates sharing an id, so filtering and projecting
    before de-duplication gives the same rows as after it, while letting Spark push the
    filter and the column list into the Parquet scan. De-duplication aggregates by ``id``
    with a map-side partial step, so a heavily repeated id is collapsed before the shuffle.
    Pass ``distinct_ids=False`` for a table that is already clean (``events_load`` output).
    """
    if where is not None:
        events = events.where(where)
    cols = list(dict.fromkeys(["id", *columns])) if distinct_ids else columns
    rows = events.select(*cols)
    if distinct_ids:
        rows = rows.dropDuplicates(["id"])
    return rows


def clean_events(events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct id, all columns unchanged, plus ``event_date`` (UTC date).

    Copies share their date, so one shuffle both brings them together and deals the rows by date
    for a table partitioned by it. A date has one part per started ``ROWS_PER_FILE`` rows, each in
    one task, so a hot day is split and other days get one file. Copies of ``stored`` events, given
    by ``id`` and ``event_date``, are left out; these go through the same shuffle.
    """
    dated = events.withColumn("event_date", utc_date("created_at"))
    rows = dated if stored is None else dated.withColumn("_stored", F.lit(False)).unionByName(
        stored.select("id", "event_date", F.lit(True).alias("_stored")), allowMissingColumns=True)
    sizes = rows.groupBy(F.col("event_date").alias("_date")).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_parts"))
    dealt = rows.join(F.broadcast(sizes), F.col("event_date").eqNullSafe(F.col("_date"))).withColumn(
        "_part", F.pmod(F.xxhash64("id"), "_parts")).repartition("event_date", "_part")
    keys = ["event_date", "_part", "id"]
    if stored is None:
        return dealt.dropDuplicates(keys).select(*dated.columns)
    others = F.struct(*[c for c in dated.columns if c not in keys])
    found = dealt.groupBy(*keys).agg(F.bool_or("_stored").alias("_stored"), F.first(others).alias("_row"))
    return found.where(~F.col("_stored")).select("id", "event_date", "_row.*").select(*dated.columns)


def events_load(events: DataFrame, store: Store, table: str = CLEAN_EVENTS) -> DataFrame:
    """Store the clean event table partitioned by ``event_date`` and return it read back.

    The table is replaced as a whole, so a rerun, or a rerun after a stop mid-write,
    leaves exactly one row per distinct id.
    """
    store.overwrite(clean_events(events), table, partition_by=["event_date"])
    return read_stored_events(events.sparkSession, store, table)


def read_stored_events(spark: SparkSession, store: Store, table: str = CLEAN_EVENTS) -> DataFrame:
    """The stored clean event table with its columns in declared order."""
    return store.read(spark, table).select(*EVENT_COLUMNS, "event_date")
