"""Find short passages inside long texts: windowed MinHash search, exact containment check.

A passage is found in a text that holds at least ``containment`` of the passage's distinct
word shingles. Comparing a passage of thirty shingles with a text of ten thousand directly
would give MinHash almost nothing to go by, so both sides are partitioned by size: passages
fall into classes that double in length, and for each class a text is seen as overlapping
windows of twice the class length. Any stretch as long as the passage lies whole in one of
the windows, which makes the two sets alike enough for a few bands to meet. Texts that share
a band with a passage are then checked shingle by shingle, on the words themselves.

A passage with fewer words than a shingle is found where its words follow each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.terms import Words, shingle_hashes, slices, split_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
PASSAGES_PER_PASS = 20_000
_FILTER_BITS = 20


def bands_needed(containment: float, miss: float = MISS_PROBABILITY) -> int:
    """Bands of one MinHash value by which a true match is missed with at most ``miss``.

    A passage of its class has over half the class length u; a window has up to 2u shingles.
    With c of the passage inside the window, the least similarity is (c/2) / (2 + (1-c)/2).
    """
    least = (containment / 2) / (2 + (1 - containment) / 2)
    return int(np.ceil(np.log(miss) / np.log1p(-least)))


def _permutations(bands: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, size=bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(0, 2**63, size=bands, dtype=np.uint64)


@dataclass
class PassageIndex:
    """Band values of the passages by size class, and their shingles as words."""

    ids: list[int]
    shingles: list[frozenset[bytes]]
    bands: int
    classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # sorted values, passages, filter
    short: dict[int, dict[int, list[int]]]  # by number of words: passages by the hash of all their words


def _word_shingles(words: Words, row: int, size: int) -> frozenset[bytes]:
    """The distinct shingles of one text as space-joined bytes."""
    a, b = words.first[row], words.first[row + 1]
    parts = [words.data[s:e].tobytes().lower() for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)]
    if not parts:
        return frozenset()
    return frozenset(b" ".join(parts[i : i + size]) for i in range(max(1, len(parts) - size + 1)))


def build_index(ids: list[int], texts: list[str], size: int, containment: float) -> PassageIndex:
    """Index passages for ``search``; those without words can't be found and are left out."""
    words = split_words(pa.array(texts, pa.string()))
    hashes, first = shingle_hashes(words, size)
    shingles = [_word_shingles(words, k, size) for k in range(len(ids))]
    bands = bands_needed(containment)
    factors, offsets = _permutations(bands)
    by_class: dict[int, list[tuple[int, int]]] = defaultdict(list)
    short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    for k, own in enumerate(shingles):
        if 0 < words.counts[k] < size:
            whole, _ = shingle_hashes(split_words(pa.array([texts[k]], pa.string())), int(words.counts[k]))
            short[int(words.counts[k])][int(whole[0])].append(k)
        elif own:
            h = hashes[first[k] : first[k + 1]]
            span = 1 << max(0, len(h) - 1).bit_length()
            by_class[span] += [(int((h * factors[b] + offsets[b]).min()), k) for b in range(bands)]
    classes = {}
    for span, entries in by_class.items():
        entries.sort()
        values = np.array([v for v, _ in entries], dtype=np.uint64)
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[values & np.uint64((1 << _FILTER_BITS) - 1)] = True
        classes[span] = (values, np.array([k for _, k in entries]), seen)
    return PassageIndex(ids, shingles, bands, classes, {n: dict(found) for n, found in short.items()})


def short_matches(index: PassageIndex, words: Words) -> set[tuple[int, int]]:
    """(text, passage) pairs where all words of a short passage follow each other in the text."""
    found: set[tuple[int, int]] = set()
    for n, passages in index.short.items():
        hashes, first = shingle_hashes(words, n)
        at = np.flatnonzero(np.isin(hashes, np.array(list(passages), dtype=np.uint64)))
        owners = np.searchsorted(first, at, side="right") - 1
        for text, value in set(zip(owners.tolist(), hashes[at].tolist(), strict=True)):
            found.update((text, k) for k in passages[value])
    return found


def _block_minima(values: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Least value of each block of ``span`` values of a text, and each text's first block."""
    n = -(-np.diff(first) // span)
    blocks = np.concatenate([[0], np.cumsum(n)])
    at = (np.arange(blocks[-1]) - np.repeat(blocks[:-1], n)) * span + np.repeat(first[:-1], n)
    return (np.minimum.reduceat(values, at) if len(at) else values[:0]), blocks


def candidates(index: PassageIndex, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
    """(text, passage) pairs that share a band value in a window of the passage's class."""
    found: set[tuple[int, int]] = set()
    factors, offsets = _permutations(index.bands)
    low = np.uint64((1 << _FILTER_BITS) - 1)
    for band in range(index.bands if len(hashes) else 0):
        values, edges, width = hashes * factors[band] + offsets[band], first, 1
        for span in sorted(index.classes):
            # A longer class takes its minima from the blocks of the one before.
            values, edges = _block_minima(values, edges, span // width)
            width = span
            keys, owners, seen = index.classes[span]
            # Each window is two neighbouring blocks, so its minimum is one of theirs.
            for at in np.flatnonzero(seen[values & low]):
                lo, hi = np.searchsorted(keys, values[at]), np.searchsorted(keys, values[at], side="right")
                if lo < hi:
                    text = int(np.searchsorted(edges, at, side="right")) - 1
                    found.update((text, int(k)) for k in owners[lo:hi])
    return found


def _search(batches: Iterator[pa.RecordBatch], shared: Broadcast, size: int, containment: float):
    index: PassageIndex = shared.value
    for batch in batches:
        rows, begin = [], 0
        for part in slices(batch.column(1)):
            words = split_words(part)
            hits = defaultdict(list)
            for text, k in candidates(index, *shingle_hashes(words, size)):
                hits[text].append(k)
            rows += [(batch.column(0)[begin + text].as_py(), index.ids[k], 1.0) for text, k in sorted(short_matches(index, words))]
            for text in sorted(hits):
                own = _word_shingles(words, text, size)
                for k in sorted(hits[text]):
                    share = len(index.shingles[k] & own) / len(index.shingles[k])
                    if share >= containment:
                        rows.append((batch.column(0)[begin + text].as_py(), index.ids[k], share))
            begin += len(part)
        columns = list(zip(*rows, strict=True)) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            names=["text_id", "passage_id", "containment"],
        )


def find_passages(
    texts: DataFrame,
    passages: DataFrame,
    size: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    passages_per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Every (text_id, passage_id) whose text holds at least ``containment`` of the passage.

    ``texts`` and ``passages`` have an integer id and a text as their first two columns. The
    passages are the stated query set: they are indexed in blocks of ``passages_per_pass``,
    so that what is sent to the executors stays bounded, and each block is held against all
    texts in one pass without a shuffle. Null and blank texts or passages match nothing;
    repeated ids give repeated rows.
    """
    spark = texts.sparkSession
    key, body = (F.col(f"`{c}`") for c in texts.columns[:2])
    source = texts.select(key.cast("long").alias("text_id"), body.alias("text"))
    pid, ptext = (F.col(f"`{c}`") for c in passages.columns[:2])
    queries = passages.select(pid.cast("long").alias("id"), ptext.alias("text")).where(F.trim("text") != "")
    blocks = max(1, -(-queries.count() // passages_per_pass))
    out = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = build_index([r.id for r in rows], [r.text for r in rows], size, containment)
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            return _search(batches, shared, size, containment)

        part = source.mapInArrow(search, "text_id long, passage_id long, containment double")
        out = part if out is None else out.unionByName(part)
    return out
