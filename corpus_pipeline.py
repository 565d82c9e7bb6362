"""From raw documents to token ids: five stages, each over all that the one before kept.

``run`` applies them to the ``documents`` table of a data folder. Every stage's result is
written as Parquet to the session's shared folder and read again, so that a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jobs, passages, pieces, secrets, simhash, toxicity
from marketlens.sources.storage import default_store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, fitted on the labelled ones, scores below 0.5."""
    labels = jobs.read_corpus(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text"), labels)
    return toxicity.score(docs.select(COLUMNS), model).where("toxicity < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    first = groups.where("id = component_id or id is null").select("id").distinct()
    return docs.select(COLUMNS).join(first, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    items = jobs.read_corpus(spark, sf_dir, "benchmark").select("item_id", "text")
    found = passages.find_passages(docs.select("doc_id", "text"), items).select("text_id").distinct()
    return docs.select(COLUMNS).join(found, F.col("doc_id") == F.col("text_id"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    ledger = default_store(spark, sf_dir).path("pipeline_secret_ledger")
    found = secrets.find_secrets(docs.select(COLUMNS), ledger)
    masked = found.withColumn("text", secrets.mask_secrets(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the text back."""
    model = pieces.read_model(jobs.tokenizer_file("piece_bpe_32k.model"))
    rows = pieces.decode_pieces(pieces.encode_pieces(docs.select("doc_id", "text"), model), model)
    return rows.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the token ids of the documents that remain."""
    store = default_store(spark, sf_dir)
    docs, name = jobs.read_corpus(spark, sf_dir, "documents"), uuid.uuid4().hex
    for nth, (stage, apply) in enumerate(STAGES):
        folder = store.path(f"pipeline/{name}/{nth}_{stage}")
        apply(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
