"""Merkle manifest of a dataset: one hash that stands for every row, and a short proof for each.

Rows are hashed, put in order within their group (such as a source) and hashed upwards three
at a time to one hash per group; the groups' hashes are joined in the same way to the root.
Trees are stored as blocks: aligned subtrees of ``BLOCK_LEVELS`` levels, each in van Emde Boas
order, so a walk from a row to the root touches few places of few blocks. The blocks' roots are
the rows of the next tier of blocks, until one block holds the top. Spark deals blocks to
tasks, so neither a large group nor a large dataset gathers anywhere.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.storage import ensure_checkpoint_dir

FANOUT = 3
BLOCK_LEVELS = 7

BLOCKS = "tree string, position long, hash string, leaves int, nodes binary"
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_hash(*columns: Column) -> Column:
    """SHA-256 over the columns' values, each with its length in bytes; a null counts as ``-``."""
    values = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*sized), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's hash and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 over all hashes on the path, from the row's neighbours up."""
    steps = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def tree_size(rows: int) -> int:
    """Nodes of a full tree with that many rows of nodes."""
    return (FANOUT**rows - 1) // (FANOUT - 1)


def place(rows: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where nodes of a full tree are in van Emde Boas order.

    A tree is cut at half its height; the upper tree comes first, then the lower ones from left
    to right, each laid out the same way. ``depth`` is 0 at the root.
    """
    if rows == 1:
        return np.zeros_like(index)
    upper = rows // 2
    if depth < upper:
        return place(upper, depth, index)
    width = FANOUT ** (depth - upper)
    inside = place(rows - upper, depth - upper, index % width)
    return tree_size(upper) + index // width * tree_size(rows - upper) + inside


def _row_counts(leaves: int, levels: int) -> list[int]:
    """Nodes used in each row of a block, from the root down."""
    counts = [leaves]
    for _ in range(levels):
        counts.insert(0, -(-counts[0] // FANOUT))
    return counts


def block_levels(leaves: int, position: int, full: int) -> int:
    """Levels above the leaves of a block: ``full``, or fewer for a tree's sole block."""
    return full if position else next(k for k in range(full + 1) if FANOUT**k >= leaves)


def build_block(leaves: list[str], levels: int) -> np.ndarray:
    """All nodes over up to ``FANOUT ** levels`` hashes in stored order, 32 bytes each."""
    nodes = np.zeros((tree_size(levels + 1), 32), dtype=np.uint8)
    level = bytes.fromhex("".join(leaves))
    for depth, count in reversed(list(enumerate(_row_counts(len(leaves), levels)))):
        nodes[place(levels + 1, depth, np.arange(count))] = np.frombuffer(level, np.uint8).reshape(count, 32)
        text = level.hex().encode()
        level = b"".join(sha256(text[at : at + 64 * FANOUT]).digest() for at in range(0, len(text), 64 * FANOUT))
    return nodes


def block_steps(nodes: np.ndarray, leaves: int, levels: int) -> tuple[pa.Array, np.ndarray]:
    """The hashes beside every node of a block, and which of them each leaf passes on its way up."""
    before, after, routes = [], [], []
    for depth, count in reversed(list(enumerate(_row_counts(leaves, levels)))[1:]):
        text = nodes[place(levels + 1, depth, np.arange(count))].tobytes().hex()
        routes.append(len(before) + np.arange(leaves) // FANOUT ** (levels - depth))
        for k in range(count):
            run = k - k % FANOUT
            before.append(text[64 * run : 64 * k])
            after.append(text[64 * k + 64 : 64 * (run + FANOUT)])
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP))
    return steps, np.array(routes, dtype=np.int64).reshape(levels, leaves).T


def number_rows(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``position``, counted from 0 within each ``tree`` in the given order.

    Rows are range-partitioned and sorted, so a large tree spans many tasks. A row's position is
    the number of its tree's rows in earlier partitions plus its place in its own one.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy("tree", *order_by).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(starts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop(
        "part", "place", "shift")


def build_tree(rows: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Store all trees over ``rows`` (tree, position, hash), one table of blocks per tier.

    The last table has one block per tree, whose ``hash`` is the tree's root.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree, position = table["tree"][0].as_py(), table["position"][0].as_py() // FANOUT**levels
        height = block_levels(len(table), position, levels)
        nodes = build_block(table["hash"].to_pylist(), height)
        root = nodes[place(height + 1, 0, np.arange(1))].tobytes().hex()
        return pa.table({
            "tree": pa.array([tree], pa.string()), "position": pa.array([position], pa.int64()),
            "hash": pa.array([root], pa.string()), "leaves": pa.array([len(table)], pa.int32()),
            "nodes": pa.array([nodes.tobytes()], pa.binary())})

    tiers: list[DataFrame] = []
    while True:
        block = F.floor(F.col("position") / FANOUT**levels).alias("block")
        blocks = rows.select("tree", "position", "hash").groupBy("tree", block).applyInArrow(build, BLOCKS)
        path = f"{folder}/tier_{len(tiers)}"
        blocks.write.parquet(path)
        tiers.append(rows.sparkSession.read.schema(BLOCKS).parquet(path))
        if not tiers[-1].where("position > 0").take(1):
            return tiers
        rows = tiers[-1]


def _extend_paths(rows: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """Give each row the hashes beside its way up: through its own block, then the block's path."""
    schema = T.StructType([*rows.schema.fields, *blocks.select("path", "subroot").schema.fields])

    def extend(own: pa.Table, block: pa.Table) -> pa.Table:
        own = own.drop_columns(["block"])
        leaves, number = block["leaves"][0].as_py(), block["block"][0].as_py()
        nodes = np.frombuffer(block["nodes"][0].as_py(), np.uint8).reshape(-1, 32)
        steps, routes = block_steps(nodes, leaves, block_levels(leaves, number, levels))
        above = pa.array(block["path"][0].as_py(), _STEP)
        shared = np.broadcast_to(len(steps) + np.arange(len(above)), (leaves, len(above)))
        routes = np.hstack([routes, shared])[own["position"].to_numpy() - number * FANOUT**levels]
        taken = pa.concat_arrays([steps, above]).take(pa.array(routes.ravel()))
        offsets = pa.array(np.arange(len(own) + 1) * routes.shape[1], pa.int32())
        return own.append_column("path", pa.ListArray.from_arrays(offsets, taken)).append_column(
            "subroot", pa.array([block["subroot"][0].as_py()] * len(own), pa.string()))

    own = rows.withColumn("block", F.floor(F.col("position") / FANOUT**levels)).groupBy("tree", "block")
    others = blocks.select("tree", F.col("position").alias("block"), "leaves", "nodes", "path", "subroot")
    return own.cogroup(others.groupBy("tree", "block")).applyInArrow(extend, schema)


def find_paths(
    rows: DataFrame, tiers: list[DataFrame], above: DataFrame | None = None, levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add every row's ``path`` to the root and its tree's ``subroot``.

    ``above`` has the paths (tree, path) that lead on from the trees' roots, if any do.
    """
    top = tiers[-1].withColumn("subroot", F.col("hash"))
    blocks = top.withColumn("path", F.array().cast(PATH)) if above is None else top.join(above, "tree")
    for tier in reversed(tiers[:-1]):
        blocks = _extend_paths(tier, blocks, levels)
    return _extend_paths(rows, blocks, levels)


def write_manifest(
    rows: DataFrame, folder: str, group: str, order_by: str, leaf: str, levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Store the manifest of ``rows`` in a new folder; return the rows with their proofs.

    Every row counts, repeated ones too. Rows with a null group form the first group; within
    one, null keys come first and rows with equal keys are ordered by their hash, so input order
    never matters. ``leaf`` names the column with the rows' hashes. All columns of ``rows`` stay,
    but these three replace columns of the same name: ``path`` leads from the row to the root,
    ``subroot`` is its group's hash and ``root`` that of all rows. A table without rows has no
    root and an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(F.struct("*").alias("row"), name.alias("tree"), F.col(order_by).alias("key"), F.col(leaf).alias("hash"))
    numbered = number_rows(packed, ["key", "hash"])
    tiers = build_tree(numbered, f"{folder}/rows", levels)
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    numbered_groups = number_rows(groups, ["name"])
    upper = build_tree(numbered_groups, f"{folder}/groups", levels)
    above = find_paths(numbered_groups, upper, levels=levels).select(F.col("name").alias("tree"), "path")
    top = upper[-1].select("hash").first()
    found = find_paths(numbered.select("tree", "position", "row"), tiers, above, levels)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("path", "subroot", "root")]
    return found.select(*kept, "path", "subroot", F.lit(top.hash if top else None).cast("string").alias("root"))
