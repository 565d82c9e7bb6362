"""Continuous ingest of web events, and the traffic reports kept current from it.

One Structured Streaming query reads the event files as they arrive and, per
micro-batch, maintains four tables in a store:

* ``stream_events``: the clean event table, partitioned by ``event_date`` and the
  micro-batch that delivered the rows (``ingest_batch``);
* ``funnel_sessions``: per session and batch, the earliest new event's time and one flag per
  funnel step;
* ``conversion_sessions``: per session, source and batch, the period's session starts and
  purchase events;
* ``session_sums``: per session and batch, figures of the new events from which the session's
  summary row is merged, so a late event can still change any column of it.

Exactly once. A re-sent copy carries the same id and the same ``created_at``, hence the
same ``event_date``; a batch keeps only the ids not already stored by an *earlier*
batch (a comparison restricted to earlier batches and the batch's own dates). Every
write replaces just the partitions of the current batch (dynamic partition overwrite),
so when a batch is replayed after a failure it rewrites the same rows, and the
checkpoint guarantees a replayed batch reads the same files. The state needs no
watermark: the stored table is the memory of ids seen, so copies are caught however
late they arrive.

The reports read the state tables: the funnel merges session rows with min and max,
which copies and replays cannot change, and conversion sums the per-batch counts of new
events. Each is a small aggregate over sessions, not a rescan of all events.

Small files. Every batch leaves files of its own in each date it touches.
:meth:`EventIngest.merge_event_files` writes the rows of such a date anew into few files of
``merged_events``, and a row in ``event_merges`` then makes readers take these in place of the
date's files up to that batch.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import exact_ratio, utc_date, utc_month_start
from marketlens.operators import clickstream as ops
from marketlens.sources.events import EVENT_COLUMNS, ROWS_PER_FILE, clean_events
from marketlens.sources.schemas import WEB_EVENTS
from marketlens.sources.storage import COMPRESSION, Store

EVENTS = "stream_events"
FUNNEL = "funnel_sessions"
CONVERSION = "conversion_sessions"
SESSIONS = "session_sums"
BATCH = "ingest_batch"
VERSIONS = "state_versions"
MERGED = "merged_events"
MERGES = "event_merges"
BATCH_BYTES = 8 << 30


def event_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw events from ``source``, a Parquet file or a folder of them, oldest first.

    The declared schema is imposed. A micro-batch takes files up to ``batch_bytes``, or
    ``files_per_batch`` files if that is given.
    """
    limit = ("maxBytesPerTrigger", batch_bytes) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    # Written as a pattern, since a plain stream path has to be a folder.
    pattern = f"{source[:-1]}[{source[-1]}]"
    return spark.readStream.schema(WEB_EVENTS).option("pathGlobFilter", "*.parquet").option(*limit).parquet(pattern)


def _replace_batch(df: DataFrame, store: Store, table: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(store.path(table))
    )


def _on_dates(dates: Iterable[dt.date | None]) -> Column:
    """Whether ``event_date`` is one of ``dates``, of which None stands for events without a time."""
    dates = set(dates)
    known = F.coalesce(F.col("event_date").isin(dates - {None}), F.lit(False))
    return known | F.col("event_date").isNull() if None in dates else known


class EventIngest:
    """The ingest stream of one store, with the report period its state is kept for."""

    def __init__(self, store: Store, start: str = ops.DEFAULT_START, end: str = ops.DEFAULT_END):
        self.store = store
        self.start = start
        self.end = end
        self.last_batch: int | None = None

    # -- per micro-batch -----------------------------------------------------

    def _new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        if not self.store.has_data(spark, EVENTS):
            return clean_events(batch)
        # The batch's dates as literals, a few hundred at most, prune the stored partitions.
        # Events without a time have no date and are looked for among their like.
        dates = [r.event_date for r in batch.select(utc_date("created_at").alias("event_date")).distinct().collect()]
        earlier = (F.col(BATCH) < batch_id) & _on_dates(dates)
        return clean_events(batch, self._stored_events(spark, "id", "event_date", where=earlier))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("long").alias(BATCH)
        # Kept for the two steps that use it. Recomputing it, after a lost executor, gives
        # the same rows: it reads only earlier batches' partitions, never this batch's.
        new = self._new_rows(batch, batch_id).persist()
        # One shuffle by session serves all state tables. What copies would add is there already.
        parts = ops.session_parts(new, self.start, self.end).persist()
        try:
            flags = [(F.col(f"{s}_events") > 0).alias(f"has_{s}") for s in ops.FUNNEL_STEPS]
            states = {
                FUNNEL: parts.select("session_id", F.col("session_start").alias("first_ts"), *flags),
                CONVERSION: parts.select("session_id", "traffic_source", "starts", F.col("purchase_events").alias("purchases")),
                SESSIONS: parts.drop("traffic_source", "browser", "starts"),
            }
            for table, state in states.items():
                _replace_batch(state.select("*", tag), self.store, table, [BATCH])
            # The new rows are dealt by date already, so each date gets few files per batch.
            _replace_batch(new.select("*", tag), self.store, EVENTS, ["event_date", BATCH])
        finally:
            parts.unpersist()
            new.unpersist()

    # -- running ---------------------------------------------------------------

    def run(self, spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES, files_per_batch: int | None = None,
            max_batches: int | None = None) -> None:
        """Process every file available now, then stop; resumes from the checkpoint.

        ``max_batches`` stops after that many micro-batches, as an interrupted run would.
        """
        seen = []

        def handle(batch: DataFrame, batch_id: int) -> None:
            if seen:
                # A new batch starts only after the previous one was committed.
                self.last_batch = seen[-1]
            if max_batches is not None and len(seen) >= max_batches:
                raise _Stopped()
            self.process_batch(batch, batch_id)
            seen.append(batch_id)

        query = (
            event_stream(spark, source, batch_bytes, files_per_batch)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.store.checkpoint("event_ingest"))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except Exception as err:
            if max_batches is None or "_Stopped" not in str(err):
                raise
        else:
            # Nothing was left to do, so every stored batch is a committed one.
            if seen:
                self.last_batch = seen[-1]
            elif self.store.has_data(spark, FUNNEL):
                self.last_batch = self.store.read(spark, FUNNEL).agg(F.max(BATCH)).first()[0]

    # -- compaction --------------------------------------------------------------

    def compact_state(self, spark: SparkSession, through_batch: int | None = None) -> None:
        """Fold the per-batch rows of the session-state tables into one row per session.

        The state gains a partition per micro-batch. Compaction merges the partitions of
        committed batches, up to ``through_batch`` (by default the last batch the latest
        :meth:`run` finished), with min and max for flags and times and sums for counts. The merged rows become a table of their own, and only once that
        is complete does a row in ``state_versions`` make readers use it in place of those
        partitions. A stop at any point leaves the old state in force. Run it between
        stream runs.
        """
        last = self.last_batch if through_batch is None else through_batch
        if last is None:
            return
        merges = {
            FUNNEL: lambda state: state.groupBy("session_id").agg(
                F.min("first_ts").alias("first_ts"), *[F.max(f"has_{s}").alias(f"has_{s}") for s in ops.FUNNEL_STEPS]),
            CONVERSION: lambda state: state.groupBy("session_id", "traffic_source").agg(
                F.sum("starts").alias("starts"), F.sum("purchases").alias("purchases")),
            SESSIONS: ops.merge_session_sums,
        }
        for table, merge in merges.items():
            if not self.store.has_data(spark, table):
                continue
            state = self._state(spark, table).where(F.col(BATCH) <= last)
            version = f"{table}_through_{last}"
            if self.store.exists(spark, version):
                continue
            self.store.overwrite(merge(state).withColumn(BATCH, F.lit(last).cast("long")), version)
            row = spark.createDataFrame([(table, last)], "state string, through long")
            row.write.mode("append").parquet(self.store.path(VERSIONS))

    def _state(self, spark: SparkSession, table: str) -> DataFrame:
        """The latest compacted rows of a state table and those of the batches after it."""
        state = self.store.read(spark, table)
        through = None
        if self.store.has_data(spark, VERSIONS):
            through = self.store.read(spark, VERSIONS).where(F.col("state") == table).agg(F.max("through")).first()[0]
        if through is None:
            return state
        merged = self.store.read(spark, f"{table}_through_{through}")
        return merged.unionByName(state.where(F.col(BATCH) > through).select(*merged.columns))

    def merge_event_files(self, spark: SparkSession, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Merge the small files of each date of the event table; return one row per date.

        A date that readers find in more than one file per started ``rows_per_file`` events is
        written anew from the batches that the latest :meth:`run` finished. Readers switch once
        all of it is complete, so a stop at any point leaves the old files in force, and the next
        call starts over. The old files stay on disk for readers that still use them. Run it
        between stream runs.

        Columns: ``event_date``, ``events``, ``files_before`` and ``files_after``, the files that
        a reader of the date reads before and after the merge.
        """
        # One small row per date: the calendar bounds what is collected.
        before = self._files_by_date(spark).collect()
        most = {r.event_date: -(-r.events // rows_per_file) for r in before}
        merged, last = self._merges(spark), -1 if self.last_batch is None else self.last_batch
        split = {d: most[d] for d, files in ((r.event_date, r.files) for r in before) if files > most[d] and merged.get(d, -1) < last}
        if split:
            target = spark.createDataFrame(list(split.items()), "target_date date, parts long")
            committed = self._stored_events(
                spark, *EVENT_COLUMNS, "event_date", where=_on_dates(split) & (F.col(BATCH) <= last))
            rows = committed.join(target, F.col("event_date").eqNullSafe(F.col("target_date"))).withColumn(
                "part", F.pmod(F.xxhash64("id"), "parts"))
            # Each part of a date is in one task, which writes one file for it.
            rows = rows.repartition("event_date", "part").select(
                *EVENT_COLUMNS, "event_date", F.lit(last).cast("long").alias(BATCH))
            _replace_batch(rows, self.store, MERGED, ["event_date", BATCH])
            done = spark.createDataFrame([(d, last) for d in split], "event_date date, through long")
            done.coalesce(1).write.mode("append").parquet(self.store.path(MERGES))
        old = spark.createDataFrame([(r.event_date, r.files) for r in before], "old_date date, files_before long")
        return self._files_by_date(spark).join(old, F.col("event_date").eqNullSafe(F.col("old_date"))).select(
            "event_date", "events", "files_before", F.col("files").alias("files_after"))

    def _files_by_date(self, spark: SparkSession) -> DataFrame:
        files = self._stored_events(spark, "event_date", F.col("_metadata.file_path").alias("file"))
        per_file = files.groupBy("event_date", "file").agg(F.count(F.lit(1)).alias("rows"))
        return per_file.groupBy("event_date").agg(F.sum("rows").alias("events"), F.count(F.lit(1)).alias("files"))

    def _stored_events(self, spark: SparkSession, *columns: Column | str, where: Column | None = None) -> DataFrame:
        """Columns of the stored events: merged files where a date has them, and the batches after them.

        All conditions are on partition columns, so only files in force are read.
        """
        where = F.lit(True) if where is None else where
        merges = defaultdict(list)
        for date, through in self._merges(spark).items():
            merges[through].append(date)
        streamed, merged = F.lit(True), F.lit(False)
        for through, dates in merges.items():
            streamed &= ~_on_dates(dates) | (F.col(BATCH) > through)
            merged |= _on_dates(dates) & (F.col(BATCH) == through)

        def rows(table: str, in_force: Column) -> DataFrame:
            stored = self.store.read(spark, table)
            return stored.withColumn("event_date", F.col("event_date").cast("date")).where(in_force & where).select(*columns)

        return rows(EVENTS, streamed).unionByName(rows(MERGED, merged)) if merges else rows(EVENTS, streamed)

    def _merges(self, spark: SparkSession) -> dict[dt.date | None, int]:
        """Up to which batch each date's files are merged; one small row per date."""
        if not self.store.has_data(spark, MERGES):
            return {}
        latest = self.store.read(spark, MERGES).groupBy("event_date").agg(F.max("through").alias("through"))
        return {r.event_date: r.through for r in latest.collect()}

    # -- reading the results -----------------------------------------------------

    def events(self, spark: SparkSession) -> DataFrame:
        """The clean event table built so far (one row per distinct id, plus ``event_date``)."""
        return self._stored_events(spark, *EVENT_COLUMNS, "event_date")

    def session_facts(self, spark: SparkSession) -> DataFrame:
        """The summary row of every session ingested so far."""
        return ops.facts_of(ops.merge_session_sums(self._state(spark, SESSIONS)))

    def monthly_funnel(self, spark: SparkSession) -> DataFrame:
        """The monthly funnel of everything ingested so far."""
        partials = self._state(spark, FUNNEL)
        sessions = partials.groupBy("session_id").agg(
            F.min("first_ts").alias("first_ts"), *[F.max(f"has_{s}").alias(f"has_{s}") for s in ops.FUNNEL_STEPS]
        )
        kept = sessions.where(ops.in_period("first_ts", self.start, self.end)).withColumn(
            "month", utc_month_start("first_ts")
        )
        return ops.funnel_by_month(kept)

    def conversion_by_source(self, spark: SparkSession) -> DataFrame:
        """Conversion by traffic source of everything ingested so far."""
        partials = self._state(spark, CONVERSION)
        cohort = partials.groupBy("session_id").agg(F.sum("starts").alias("s")).where(F.col("s") > 0)
        totals = (
            partials.groupBy("traffic_source")
            .agg(F.sum("starts").alias("total_session"))
            .where(F.col("total_session") > 0)
        )
        purchased = (
            partials.where(F.col("purchases") > 0)
            .join(cohort.select("session_id"), "session_id", "left_semi")
            .groupBy("traffic_source")
            .agg(F.sum("purchases").alias("total_purchased_session"))
        )
        out = totals.join(purchased, "traffic_source", "left")
        return out.select(
            "traffic_source",
            F.col("total_purchased_session").cast("long").alias("total_purchased_session"),
            F.col("total_session").cast("long").alias("total_session"),
            exact_ratio("total_purchased_session", "total_session").alias("conversion_rate"),
        )


class _Stopped(RuntimeError):
    """Raised inside a micro-batch to stop a run early, as a crash would."""
