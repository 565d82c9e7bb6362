"""The corpus jobs over the tables of a data folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import marketlens
from marketlens.llm import language, licenses, manifest, page_text, passages, pieces, quality, secrets, simhash, token_files, toxicity, vectors, whitening
from marketlens.sources.storage import default_store
from marketlens.sources.tables import table_path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, installed there or not."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        _shipped.add(context.applicationId)
        folder = os.path.dirname(os.path.abspath(marketlens.__file__))
        archive = os.path.join(tempfile.mkdtemp(), "marketlens_package")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table as it is stored; other columns than the jobs use may follow."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(key: Column) -> Column:
    """A fifth of the documents, by the checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it is in."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).withColumnRenamed("id", "doc_id")


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the piece ids of every document and of their decoding."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on the labelled four fifths."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels.select("doc_id", "toxic")))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ledger = default_store(spark, data_dir).path("secret_ledger")
    found = secrets.find_secrets(docs, ledger).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = listed(F.col("secrets"))
    return found.select("doc_id", *(count(r.kind) for r in secrets.RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files and report each document's place in them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    folder = default_store(spark, data_dir).path("document_tokens")
    token_files.write_token_files(docs, token_files.read_tokenizer(tokenizer_file("byte_bpe_50k.json")), folder)
    return token_files.read_token_index(spark, folder).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    items = read_corpus(spark, data_dir, "benchmark").select("item_id", "text")
    found = passages.find_passages(docs, items)
    return found.withColumnsRenamed({"text_id": "doc_id", "passage_id": "item_id"})


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates with its label, and the group it is in."""
    rows = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    return vectors.near_duplicate_vectors(rows).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents, with the share of the notice's wording present."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).withColumnRenamed("text_id", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    labels = read_corpus(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, labels.select("doc_id", "quality"))
    return scored.select(
        F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every document into a manifest, then check a copy whose line breaks were lost in half of the documents.

    Every run stores its manifest in a folder of its own and keeps it, for later copies to be
    checked against.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    flattened = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    changed = flattened.isNotNull() & F.contains("text", F.lit("\n"))
    leaves = docs.select(
        "doc_id", "source", manifest.row_hash(*fields, F.col("text")).alias("leaf"),
        F.when(changed, manifest.row_hash(*fields, flattened)).alias("changed_leaf"))
    folder = default_store(spark, data_dir).path(f"dataset_manifests/{uuid.uuid4().hex}")
    proven = manifest.write_manifest(leaves, folder, "source", "doc_id", "leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_hash(F.col("path")).alias("proof_sha256"),
        manifest.fold_path(F.coalesce("changed_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of all embeddings.

    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = whitening.whiten(rows, "vec_id", "embedding").withColumnRenamed("id", "vec_id")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a network fitted on two thirds of the documents."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    net = language.fit(docs.where(~held_out), "doc_id")
    found = language.predict(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
