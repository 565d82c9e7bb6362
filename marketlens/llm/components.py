"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.storage import ensure_checkpoint_dir


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of rows a[i] and b[i] for every i; ``root[row]`` is a group's first row."""
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root[:] = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both).withColumn("low", F.least("a", "low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _lowest(links)
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two integer columns; direction, repeats and self-links don't matter, and
    links with a null end are ignored. The table is contracted until every node points
    straight at its component's smallest node, which takes a number of passes in the order
    of the logarithm of the longest chain. Each pass is written to the checkpoint folder, so
    a lost executor costs one pass at most. A node without links isn't in the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = stars.where(a.isNotNull() & b.isNotNull()).where("a > b").distinct().checkpoint()
    before = None
    while True:
        # Equal sums over two passes mean equal tables: nothing moved.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
