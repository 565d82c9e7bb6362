"""Near-duplicate texts by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has 64 bits; two texts are linked when theirs differ in a few. Around random
fingerprints a ball of 4 bits touches both sides of most splits of a tree over all 64 bits,
so that tree would prune nearly nothing. The trees here measure Hamming distance on part of
the bits instead: cut into ``BANDS`` bands, any linked pair differs little on the
``JOINED`` bands where it differs least, and one tree per choice of bands finds it there. The
triangle inequality bounds which branches can hold a partner, and a fingerprint is sent to
every leaf its ball touches. Pairs are then checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, join_groups
from marketlens.llm.terms import joined_words, slices, split_words
from marketlens.llm.xxh64 import xxh64
from marketlens.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BANDS = 6
JOINED = 2
LEAF_ROWS = 4_096
MAX_DEPTH = 11
SAMPLE_ROWS = 1 << 15


def fingerprints(column: pa.Array | pa.ChunkedArray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of the word shingles of every text, as unsigned 64-bit numbers.

    Words are lower-cased (A-Z) runs of anything but ASCII white space. A bit is set when it
    is set in over half of the shingles' XXH64 values. A text with fewer words than a shingle
    has one shingle, a null or blank text has fingerprint 0.
    """
    words = split_words(column)
    data, starts, ends = joined_words(words)
    n = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    last = np.minimum(at + size, np.repeat(words.first[1:], n)) - 1
    hashes = xxh64(data, starts[at], ends[last], SEED)
    # Eight counters of one byte fit a number, so bits are counted in runs of up to 255 hashes.
    runs = -(-n // 255)
    edges = np.concatenate([[0], np.cumsum(runs)])
    heads = (np.arange(edges[-1]) - np.repeat(edges[:-1], runs)) * 255 + np.repeat(first[:-1], runs)
    ones = np.zeros((len(n), 8, 8), dtype=np.int64)
    full = np.flatnonzero(n)
    for bit in range(8 if len(full) else 0):
        counters = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), heads)
        by_byte = counters.astype("<u8").view(np.uint8).reshape(-1, 8)
        ones[full, :, bit] = np.add.reduceat(by_byte, edges[full], axis=0, dtype=np.int64)
    bits = (2 * ones > n[:, None, None]).reshape(-1, 64)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0].astype(np.uint64)


@dataclass
class VantageTree:
    """A complete binary tree in heap order over the bits of ``mask``.

    A fingerprint within ``radii[n]`` of ``points[n]`` belongs to the left branch of node n.
    """

    mask: np.uint64
    points: np.ndarray
    radii: np.ndarray

    @staticmethod
    def grow(sample: np.ndarray, mask: np.uint64, depth: int, rng: np.random.Generator) -> VantageTree:
        """Split at the sample's median distances, so that leaves come out about even."""
        points = np.zeros((1 << depth) - 1, dtype=np.uint64)
        radii = np.full(len(points), int(mask).bit_count() // 2, dtype=np.int16)
        members = {0: sample}
        for node in range(len(points)):
            own = members.pop(node, sample[:0])
            points[node] = rng.choice(own if len(own) else sample)
            if len(own):
                far = np.bitwise_count((own ^ points[node]) & mask).astype(np.int16)
                radii[node] = np.median(far)
                members[2 * node + 1], members[2 * node + 2] = own[far <= radii[node]], own[far > radii[node]]
        return VantageTree(mask, points, radii)

    def leaves(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(fingerprint index, leaf) for every leaf within ``reach`` bits of a fingerprint."""
        rows, nodes = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
        while len(nodes) and nodes[0] < len(self.points):  # all nodes are on one level
            far = np.bitwise_count((prints[rows] ^ self.points[nodes]) & self.mask).astype(np.int16)
            near, away = far - reach <= self.radii[nodes], far + reach > self.radii[nodes]
            rows = np.concatenate([rows[near], rows[away]])
            nodes = np.concatenate([2 * nodes[near] + 1, 2 * nodes[away] + 2])
        return rows, nodes


def band_masks(bands: int, joined: int, distance: int) -> tuple[list[np.uint64], int]:
    """Masks of all choices of ``joined`` bands, and the most bits in which a pair of
    fingerprints can differ on the choice where it differs least."""
    edges = np.linspace(0, 64, bands + 1).astype(int)
    single = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [np.uint64(sum(chosen)) for chosen in combinations(single, joined)]
    each, over = divmod(distance, bands)
    return masks, each * joined + max(0, over - (bands - joined))


def spanning_links(prints: np.ndarray, keys: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within ``distance`` bits among rows of equal key.

    Returns one (row, root) link per row that isn't a root, never all pairs of a dense group.
    """
    order = np.argsort(keys, kind="stable")
    prints, keys = prints[order], keys[order]
    root, at, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while True:
        step += 1
        at = at[: np.searchsorted(at, len(prints) - step)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        a = at[root[at] != root[at + step]]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        join_groups(root, a, a + step)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return order[moved], order[root[moved]]


def _linked(prints: DataFrame, distance: int, bands: int, joined: int, leaf_rows: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints, enough to connect every group."""
    spark = prints.sparkSession
    masks, reach = band_masks(bands, joined, distance)
    count = prints.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, count) / leaf_rows)))))
    rows = prints.select("print").orderBy(F.xxhash64("print")).limit(SAMPLE_ROWS if depth else 1).collect()
    sample = np.array([r.print for r in rows], dtype=np.int64).view(np.uint64)
    rng = np.random.default_rng(5)
    trees = spark.sparkContext.broadcast([VantageTree.grow(sample, m, depth, rng) for m in masks] if len(rows) else [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids = batch.column("print").to_numpy().view(np.uint64), batch.column("id").to_numpy()
            for number, tree in enumerate(trees.value):
                at, leaf = tree.leaves(own, reach)
                shard = leaf * len(trees.value) + number
                yield pa.RecordBatch.from_pydict({"shard": shard, "print": own[at].view(np.int64), "id": ids[at]})

    placed = prints.select("print", "id").mapInArrow(place, "shard long, print long, id long")
    # A leaf that a dense group fills is cut into blocks, and each pair of blocks is one task's work.
    block_rows = 4 * leaf_rows
    large = placed.groupBy("shard").count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    dealt = (
        placed.join(large, "shard", "left")
        .select("shard", "print", "id", blocks.alias("blocks"))
        .select("shard", "print", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        own, ids = rows.column("print").to_numpy().view(np.uint64), rows.column("id").to_numpy()
        mask = masks[key[0].as_py() % len(masks)]
        a, b = spanning_links(own, own & mask if reach == 0 else np.zeros(len(own)), distance)
        return pa.table({"a": ids[a], "b": ids[b]})

    return dealt.select("shard", "low", "high", "print", "id").groupBy("shard", "low", "high").applyInArrow(
        compare, "a long, b long")


def near_duplicates(
    texts: DataFrame,
    size: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    bands: int = BANDS,
    joined: int = JOINED,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``texts``, an (id, text) table.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, exactly and
    without exception; ``component_id`` is the smallest id reachable over links, the row's
    own included. Null and blank texts share fingerprint 0 and are linked like any other.
    Rows with a null id take part in no group and get a null ``component_id``; repeated ids
    give repeated rows.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    key, body = (F.col(f"`{c}`") for c in texts.columns[:2])

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        parts = [fingerprints(part, size) for part in slices(column)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    rows = texts.select(key.cast("long").alias("id"), simhash(body).alias("print")).checkpoint()
    prints = rows.where("id is not null").groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(_linked(prints, distance, bands, joined, leaf_rows))
    known = prints.join(groups, prints.id == groups.node, "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, "print", "left").select(
        "id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
