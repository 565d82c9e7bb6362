"""Token ids of documents as ORC files, in the order of the document ids.

ORC stores integers run-length encoded in stripes with row indexes, and the id column gets a
Bloom filter, so readers can take stripes in parallel and skip those without their documents.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.segments import SegmentEncoder

END_ID = 0
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1_000
_SPACE_BYTE = "Ġ"  # how byte-level vocabularies write a space
# White space as Unicode defines it: byte-level vocabularies start a token before each run of it.
_BLANK = "\t-\r \x85\xa0  -     　"
# A word also ends before any ASCII punctuation, so that it is one segment with and without it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SEGMENTS = re.compile(f"[{_BLANK}]*(?:[{_LETTERS}]++(?=[!-/:-@\\[-`{{-~])|[^{_BLANK}]+)|[{_BLANK}]+")


@lru_cache(2)
def _encoder(definition: str) -> SegmentEncoder:
    """Encodes segments through the library; texts with special tokens go there whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core as it is
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith(_SPACE_BYTE)]] = True

    def split(text: str) -> list[str]:
        return [text] if any(s in text for s in special) else _SEGMENTS.findall(text)

    def apart(segments: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.int32).tobytes() for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]

    def encode(segments: list[str]) -> list[bytes]:
        """Segments whose only space is their first character go through the library as one
        text: there, each begins at a token that starts with a space."""
        joined = [s for s in segments if s.rfind(" ") == 0]
        ids = np.array(tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, np.int32)
        begins = np.flatnonzero(spaced[ids]).tolist() if joined else []
        if len(begins) != len(joined):
            return apart(segments)
        raw, edges = ids.tobytes(), [4 * at for at in [*begins, len(ids)]]
        found = dict(zip(joined, (raw[a:b] for a, b in pairwise(edges)), strict=True))
        rest = [s for s in segments if s not in found]
        found.update(zip(rest, apart(rest), strict=True))
        return [found[s] for s in segments]

    return SegmentEncoder(split, encode)


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level tokenizer, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_files(texts: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write ``folder`` anew, sorted by id over all files.

    ``texts`` is (id, text) by position. Each row becomes ``id``, ``position`` (ascending in
    the order of the files), ``ids``, the text's token ids with ``end_id`` behind them, and
    ``length``, how many these are, for readers that only count.
    Null and empty texts have the end id only; null ids come first, repeated ids stay apart.
    """
    key, body = (F.col(f"`{c}`") for c in texts.columns[:2])
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)
    last = np.array([end_id], dtype=np.int32).tobytes()

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return _encoder(shared.value).column(column, last)

    ordered = texts.select(key.cast("long").alias("id"), body.alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    rows = ordered.select("id", F.monotonically_increasing_id().alias("position"), encode("text").alias("ids"))
    rows = rows.select("id", "position", F.size("ids").alias("length"), "ids")
    rows.write.mode("overwrite").options(**{
        "orc.stripe.size": STRIPE_BYTES,
        "orc.row.index.stride": ROWS_PER_INDEX,
        "orc.bloom.filter.columns": "id",
        "orc.bloom.filter.fpp": 0.01,
        "compression": "zstd",
    }).orc(folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold per document: ``id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Sums run inside each part of the
    files and over the parts' totals, never over all rows in one task.
    """

    @F.arrow_udf("long")
    def checksum(column: pa.Array) -> pa.Array:
        values, edges = column.values.to_numpy().astype("<u4", copy=False), column.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.int64())

    rows = spark.read.orc(folder).select(
        "id", "position", F.shiftright("position", 33).alias("part"),
        F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
    totals = spark.read.orc(folder).groupBy(F.shiftright("position", 33).alias("part")).agg(F.sum("length").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("position")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(before, "part").select(
        "id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
