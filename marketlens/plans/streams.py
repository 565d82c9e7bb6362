"""Runnable streaming jobs: ingest a data folder's ``web_events`` files as a stream.

All of them share one ingest stream per data folder (its checkpoint and state live in the
folder's default store): each run processes whatever files have arrived since the last
one, then returns its result from the stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.storage import default_store
from marketlens.sources.tables import table_path
from marketlens.streaming.ingest import EventIngest


def _ingest(spark: SparkSession, data_dir: str) -> EventIngest:
    ingest = EventIngest(default_store(spark, data_dir))
    ingest.run(spark, table_path(data_dir, "web_events"))
    return ingest


def events_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).events(spark)


def funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).monthly_funnel(spark)


def conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).conversion_by_source(spark)


def session_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per web session, late and re-sent events included."""
    return _ingest(spark, data_dir).session_facts(spark)
