"""The event ingest stream: exactly once across batches, restarts and late copies."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from marketlens.operators import clickstream as C
from marketlens.sources import events as ev
from marketlens.sources.storage import Store
from marketlens.streaming import ingest as module
from marketlens.streaming.ingest import EventIngest


@pytest.fixture()
def arrivals(sf0001, scratch):
    """The event file cut into four files in arrival order, as a landing folder."""
    return _land(pq.read_table(os.path.join(sf0001, "web_events.parquet")), scratch)


@pytest.fixture()
def few_dates(sf0001, scratch):
    """The same for the events of three weeks, which leave fewer files."""
    table = pq.read_table(os.path.join(sf0001, "web_events.parquet"))
    start = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    times = table["created_at"].cast(pa.timestamp("us", "UTC"))
    kept = pc.and_(pc.greater_equal(times, pa.scalar(start)), pc.less(times, pa.scalar(start + dt.timedelta(days=21))))
    return _land(table.filter(kept), scratch)


def _land(table, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    n, k = table.num_rows, 4
    for i in range(k):
        lo, hi = i * n // k, (i + 1) * n // k
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_interrupted_stream_equals_the_batch_results(spark, sf0001, scratch, arrivals):
    raw = ev.read_web_events(spark, sf0001)
    ingest = EventIngest(Store(os.path.join(scratch, "store")))
    ingest.run(spark, arrivals, files_per_batch=1, max_batches=2)
    partial = ingest.events(spark).count()
    assert 0 < partial < raw.select("id").distinct().count()
    ingest.run(spark, arrivals, files_per_batch=1)
    events = ingest.events(spark)
    assert events.count() == events.select("id").distinct().count() == raw.select("id").distinct().count()
    assert sorted(spark_rows(ingest.monthly_funnel(spark))) == sorted(spark_rows(C.monthly_funnel(raw)))
    assert sorted(spark_rows(ingest.conversion_by_source(spark)), key=repr) == sorted(
        spark_rows(C.conversion_by_source(raw)), key=repr
    )


def test_replayed_batch_changes_nothing(spark, scratch, arrivals):
    ingest = EventIngest(Store(os.path.join(scratch, "store")))
    ingest.run(spark, arrivals, files_per_batch=1)
    before = sorted(spark_rows(ingest.events(spark)))
    batch = spark.read.parquet(os.path.join(arrivals, "part-002.parquet"))
    ingest.process_batch(batch, 2)
    assert sorted(spark_rows(ingest.events(spark))) == before


def test_late_copies_in_a_new_file_are_dropped(spark, scratch, arrivals):
    ingest = EventIngest(Store(os.path.join(scratch, "store")))
    ingest.run(spark, arrivals, files_per_batch=1)
    count = ingest.events(spark).count()
    # A later file that re-sends rows from the first file.
    first = pq.read_table(os.path.join(arrivals, "part-000.parquet"))
    pq.write_table(first.slice(0, 50), os.path.join(arrivals, "part-999.parquet"))
    ingest.run(spark, arrivals, files_per_batch=1)
    assert ingest.events(spark).count() == count


def test_compacted_state_gives_the_same_results(spark, scratch, arrivals):
    store = Store(os.path.join(scratch, "store"))
    ingest = EventIngest(store)
    ingest.run(spark, arrivals, files_per_batch=1, max_batches=3)
    funnel = sorted(spark_rows(ingest.monthly_funnel(spark)))
    conversion = sorted(spark_rows(ingest.conversion_by_source(spark)), key=repr)
    ingest.compact_state(spark)
    sessions = store.read(spark, "funnel_sessions_through_2")
    assert sessions.count() == sessions.select("session_id").distinct().count() > 0
    assert sorted(spark_rows(ingest.monthly_funnel(spark))) == funnel
    assert sorted(spark_rows(ingest.conversion_by_source(spark)), key=repr) == conversion
    # The stream carries on after compaction and still matches the batch results.
    ingest.run(spark, arrivals, files_per_batch=1)
    raw = spark.read.parquet(arrivals)
    assert sorted(spark_rows(ingest.monthly_funnel(spark))) == sorted(spark_rows(C.monthly_funnel(raw)))
    assert sorted(spark_rows(ingest.conversion_by_source(spark)), key=repr) == sorted(
        spark_rows(C.conversion_by_source(raw)), key=repr
    )


def test_session_summaries_follow_late_events(spark, scratch, arrivals):
    ingest = EventIngest(Store(os.path.join(scratch, "store")))
    ingest.run(spark, arrivals, files_per_batch=1, max_batches=2)
    ingest.compact_state(spark)
    guest = ingest.session_facts(spark).where("visitor_type = 'Guest' and is_bounce").orderBy("session_id").first()
    # A made-up event of that session arrives days late: an earlier one, by a signed-in member.
    table = pq.read_table(os.path.join(arrivals, "part-000.parquet"))
    row = table.filter(pc.equal(table["session_id"], guest.session_id)).slice(0, 1).to_pylist()[0]
    row |= {"id": -1, "user_id": 77, "sequence_number": 2, "created_at": row["created_at"] - dt.timedelta(days=1)}
    pq.write_table(pa.Table.from_pylist([row], table.schema), os.path.join(arrivals, "part-900.parquet"))
    ingest.run(spark, arrivals, files_per_batch=1)
    facts = ingest.session_facts(spark)
    assert sorted(spark_rows(facts), key=repr) == sorted(spark_rows(C.session_facts(spark.read.parquet(arrivals))), key=repr)
    late = facts.where(F.col("session_id") == guest.session_id).first()
    assert (late.user_id, late.visitor_type, late.is_bounce, late.events) == (77, "Member", False, guest.events + 1)
    assert late.session_start == guest.session_start - dt.timedelta(days=1)


def test_copies_of_events_without_a_time_count_once(spark, sf0001, scratch, arrivals):
    table = pq.read_table(os.path.join(arrivals, "part-000.parquet"))
    bought = table.filter(pc.equal(table["event_type"], "purchase")).slice(0, 3)
    timeless = bought.set_column(
        bought.schema.get_field_index("created_at"), "created_at", pa.nulls(len(bought), bought.schema.field("created_at").type))
    timeless = timeless.set_column(0, "id", pa.array([-1, -2, -3], pa.int64()))
    for name in ("part-800", "part-900"):
        pq.write_table(timeless, os.path.join(arrivals, f"{name}.parquet"))
    ingest = EventIngest(Store(os.path.join(scratch, "store")))
    ingest.run(spark, arrivals, files_per_batch=1)
    raw = spark.read.parquet(arrivals)
    assert ingest.events(spark).where("created_at is null").count() == 3
    assert ingest.events(spark).count() == raw.select("id").distinct().count()
    for streamed, batch in ((ingest.conversion_by_source(spark), C.conversion_by_source(raw)),
                            (ingest.session_facts(spark), C.session_facts(raw))):
        assert sorted(spark_rows(streamed), key=repr) == sorted(spark_rows(batch), key=repr)


def test_merged_event_files_hold_the_same_events(spark, scratch, few_dates, monkeypatch):
    store = Store(os.path.join(scratch, "store"))
    ingest = EventIngest(store)
    ingest.run(spark, few_dates, files_per_batch=1, max_batches=3)
    before = sorted(spark_rows(ingest.events(spark)), key=repr)
    assert before

    # A merge that stops after it has written its files, before readers switch to them.
    write = module._replace_batch

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(module, "_replace_batch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.merge_event_files(spark)
    monkeypatch.setattr(module, "_replace_batch", write)
    assert sorted(spark_rows(ingest.events(spark)), key=repr) == before

    merged = ingest.merge_event_files(spark).collect()
    assert sorted(spark_rows(ingest.events(spark)), key=repr) == before
    assert sum(r.events for r in merged) == len(before)
    assert max(r.files_before for r in merged) > 1
    assert {r.files_after for r in merged} == {1}
    again = ingest.merge_event_files(spark).collect()
    assert {(r.event_date, r.events, 1, 1) for r in merged} == {tuple(r) for r in again}

    # The stream goes on: copies of merged events are dropped, and new files can be merged again.
    first = pq.read_table(os.path.join(few_dates, "part-000.parquet"))
    pq.write_table(first, os.path.join(few_dates, "part-999.parquet"))
    ingest.run(spark, few_dates, files_per_batch=1)
    expected = sorted(spark_rows(ev.clean_events(spark.read.parquet(few_dates))), key=repr)
    assert sorted(spark_rows(ingest.events(spark)), key=repr) == expected
    restarted = EventIngest(store)
    restarted.run(spark, few_dates, files_per_batch=1)
    assert {r.files_after for r in restarted.merge_event_files(spark).collect()} == {1}
    assert sorted(spark_rows(restarted.events(spark)), key=repr) == expected


def test_large_dates_keep_several_files(spark, scratch, few_dates):
    ingest = EventIngest(Store(os.path.join(scratch, "store")))
    ingest.run(spark, few_dates, files_per_batch=1)
    for row in ingest.merge_event_files(spark, rows_per_file=3).collect():
        assert row.files_after <= -(-row.events // 3)


def test_session_states_share_one_shuffle_and_sort_no_events(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "web_events.parquet")).dropDuplicates(["id"]).localCheckpoint()
    # Made-up sessions that change their source or browser on the way.
    mixed = raw.withColumn("browser", F.when(F.col("id") % 3 == 0, "Other").otherwise(F.col("browser"))).withColumn(
        "traffic_source", F.when(F.col("id") % 5 == 0, "Other").otherwise(F.col("traffic_source")))
    parts = C.session_parts(mixed)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan
    merged = C.merge_session_sums(parts)
    expected = C.session_sums(mixed).select(merged.columns)
    assert sorted(spark_rows(merged), key=repr) == sorted(spark_rows(expected), key=repr)


def test_stored_tables_are_packed_tightly(spark, scratch, few_dates):
    store = Store(os.path.join(scratch, "store"))
    EventIngest(store).run(spark, few_dates)
    store.overwrite(spark.range(3), "numbers")
    for table in (module.EVENTS, module.FUNNEL, module.CONVERSION, module.SESSIONS, "numbers"):
        files = [os.path.join(at, f) for at, _, names in os.walk(store.path(table)) for f in names if f.endswith(".parquet")]
        groups = [meta.row_group(k) for meta in map(pq.read_metadata, files) for k in range(meta.num_row_groups)]
        assert {group.column(0).compression for group in groups} == {"ZSTD"}
