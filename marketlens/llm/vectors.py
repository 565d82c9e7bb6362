"""Near-duplicate vectors by product quantization.

Vectors are kept in coarse inverted lists around k-means centres, and in a list as codes: the
nearest codeword for each subspace of the vector's offset from the centre. A query visits its
nearest lists, reads squared distances to all codes there from small tables, and computes the
cosine for those that the code's known error leaves in reach. Searching only compares vectors
of one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, join_groups
from marketlens.sources.storage import ensure_checkpoint_dir

LEAST_COSINE = 0.93
SUBSPACES = 8
CODEWORDS = 64
PROBES = 8
MAX_LISTS = 4_096
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8_192


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    far = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return np.maximum(far, 0)


def _centres(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Lloyd's k-means from random points; an empty cluster keeps its centre."""
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(steps):
        own = _squared(points, centres).argmin(1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantizer:
    """Centres of the lists, and codewords per subspace: (subspace, codeword, dimension)."""

    width: int
    centres: np.ndarray
    codewords: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int, seed: int = 3) -> Quantizer:
        """Fit on unit vectors; ``sample`` has a column count that SUBSPACES divides."""
        rng = np.random.default_rng(seed)
        centres = _centres(sample, lists, rng)
        offsets = sample - centres[_squared(sample, centres).argmin(1)]
        parts = offsets.reshape(len(sample), SUBSPACES, sample.shape[1] // SUBSPACES).transpose(1, 0, 2)
        return Quantizer(sample.shape[1], centres, np.stack([_centres(p, CODEWORDS, rng) for p in parts]))

    def nearest_lists(self, points: np.ndarray, probes: int) -> np.ndarray:
        return np.argsort(_squared(points, self.centres), axis=1, kind="stable")[:, :probes]

    def encode(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of offsets from a centre, and how far each code is off."""
        parts = offsets.reshape(len(offsets), SUBSPACES, offsets.shape[1] // SUBSPACES)
        far = np.stack([_squared(parts[:, s], self.codewords[s]) for s in range(SUBSPACES)])
        return far.argmin(2).T, np.sqrt(far.min(2).sum(0))

    def distances(self, offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every offset to every code, summed from one table per subspace."""
        parts = offsets.reshape(len(offsets), SUBSPACES, offsets.shape[1] // SUBSPACES)
        return np.sqrt(sum(_squared(parts[:, s], self.codewords[s])[:, codes[:, s]] for s in range(SUBSPACES)))


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as unit vectors in double precision, padded with zeros to ``width``."""
    edges, values = column.offsets.to_numpy(), column.values.to_numpy().astype(np.float64)
    sizes = np.diff(edges)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(edges[:-1] - edges[0], sizes)] = values[
        edges[0] : edges[-1]]
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)  # so that squares neither vanish nor overflow
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def links_in_list(quantizer: Quantizer, number: int, rows: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the queries and the members of one list, as row numbers.

    Each link is reported once over all lists: where both ends visit the other's list, the
    end with the smaller id reports it.
    """
    points = unit_rows(rows.column("vector").combine_chunks(), quantizer.width)
    ids, home = rows.column("id").to_numpy(), rows.column("home").to_numpy()
    visits = np.array(rows.column("visits").to_pylist())
    queries, members = (np.flatnonzero(rows.column(c).to_numpy(zero_copy_only=False)) for c in ("query", "member"))
    offsets = points - quantizer.centres[number]
    codes, errors = quantizer.encode(offsets[members])
    reach = np.sqrt(2 - 2 * least) + errors + 1e-6
    found = []
    step = max(1, (1 << 21) // max(1, len(members)))
    for begin in range(0, len(queries) if len(members) else 0, step):
        block = queries[begin : begin + step]
        x, y = np.nonzero(quantizer.distances(offsets[block], codes) <= reach)
        x, y = block[x], members[y]
        x, y = x[ids[x] != ids[y]], y[ids[x] != ids[y]]
        both = (visits[y] == home[x][:, None]).any(1)
        mine = (ids[x] < ids[y]) | ~both
        x, y = x[mine], y[mine]
        close = np.concatenate([
            np.einsum("ij,ij->i", points[x[k : k + 65536]], points[y[k : k + 65536]]) for k in range(0, len(x), 65536)
        ] or [np.zeros(0)]) >= least
        found.append((x[close], y[close]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _linked(vectors: DataFrame, least: float, probes: int, sample_rows: int, block_rows: int) -> DataFrame:
    """(id, other, links) per list: a vector's partners there, and one row of its group."""
    spark = vectors.sparkSession
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow().column("vector").combine_chunks()
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // SUBSPACES) * SUBSPACES
    if not len(sample):
        return spark.createDataFrame([], "id long, other long, links long")
    if isinstance(sample, pa.ChunkedArray):
        sample = sample.chunk(0)
    lists = max(1, min(MAX_LISTS, int(count**0.5 / 4), len(sample)))
    shared = spark.sparkContext.broadcast(Quantizer.fit(unit_rows(sample, width), lists))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = shared.value.nearest_lists(unit_rows(batch.column("vector"), width), probes)
            visits = pa.array(near.tolist(), pa.list_(pa.int32()))
            for nth in range(near.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near[:, nth], pa.int32()), pa.array(near[:, 0], pa.int32()), visits],
                    names=[*batch.schema.names, "list", "home", "visits"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(
        visit, f"group string, id long, copies long, vector {kind}, list int, home int, visits array<int>")
    key = ["group", "list"]
    # Large lists are cut into blocks of members and of queries, and each task compares two blocks.
    size = placed.groupBy(*key).agg(F.count("*").alias("queries"), F.count_if(F.col("list") == F.col("home")).alias("members"))
    large = size.where(F.col("queries") > block_rows * probes).select(
        *key, F.ceil(F.col("queries") / (block_rows * probes)).alias("q"), F.greatest(F.lit(1), F.ceil(F.col("members") / block_rows)).alias("m"))
    cut = placed.join(large, key, "left").withColumns({
        "q": F.coalesce("q", F.lit(1)), "m": F.coalesce("m", F.lit(1))})
    cut = cut.withColumns({"own_q": F.pmod(F.xxhash64("id"), "q"), "own_m": F.pmod(F.xxhash64("id"), "m")})
    cut = cut.withColumn("at_q", F.explode(F.sequence(F.lit(0), F.col("q") - 1))).withColumn(
        "at_m", F.explode(F.sequence(F.lit(0), F.col("m") - 1)))
    cut = cut.withColumns({
        "query": F.col("at_q") == F.col("own_q"),
        "member": (F.col("at_m") == F.col("own_m")) & (F.col("list") == F.col("home")),
    }).where("query or member")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        a, b = links_in_list(shared.value, key[1].as_py(), rows, least)
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        join_groups(root, a, b)
        own = np.flatnonzero(links)
        return pa.table({"id": ids[own], "other": ids[root[own]], "links": links[own].astype(np.int64)})

    columns = ["group", "list", "at_q", "at_m", "id", "copies", "vector", "home", "visits", "query", "member"]
    return cut.select(*columns).groupBy("group", "list", "at_q", "at_m").applyInArrow(compare, "id long, other long, links long")


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = LEAST_COSINE,
    probes: int = PROBES,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``: (id, vector, group).

    Two vectors of one group are linked if their cosine is at least ``least``. ``n_links``
    counts a row's direct partners, ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the row with that id. Every link reported is exact; the lists visited
    bound the share of links found. Exact copies are compared once and counted in full.

    Vectors that are null, zero or hold a null, NaN or infinite component, and rows with a
    null group or id, link with nothing. Neither do vectors of different length.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    key, vector, group = (F.col(f"`{c}`") for c in vectors.columns[:3])
    rows = vectors.select(key.cast("long").alias("id"), vector.alias("vector"), group.cast("string").alias("label"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("id").isNotNull()
    # Equal vectors share two 64-bit hashes; rows that can't link have none.
    content = F.when(usable, F.struct(
        F.concat_ws(":", F.size("vector"), "label").alias("group"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")))
    rows = rows.withColumn("content", content)
    distinct = rows.where("content is not null").groupBy("content", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).select("content", "id", "copies", "vector").checkpoint()
    found = _linked(distinct.select("content.group", "id", "copies", "vector"), least, probes, sample_rows, block_rows).checkpoint()
    groups = connected_components(found.select("id", "other"))
    known = (
        distinct.select("content", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "content",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"))
    )
    return rows.select("id", "content").join(known, "content", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )
