"""Language of texts by a small convolutional network over bytes.

Filters over two, three and four neighbouring bytes slide along a window of fixed length; each
reports its strongest match, and a softmax layer weighs the matches. A text is cut into as many
windows as it needs, and their votes are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.terms import slices, utf8_column

# Number of neighbouring bytes each filter looks at: two, three or four.
FILTER_WIDTHS = np.repeat([2, 3, 4], 16)
LONGEST = 4
WINDOW = 256
STEP = WINDOW - LONGEST + 1
SPACE = 0x20
NO_LANGUAGE = "und"

# The network is fitted on at most this many texts per language, and PARTS pieces of each.
TRAINING_TEXTS = 600
PARTS = 3
# Rarer languages than this many aren't learned.
MAX_LANGUAGES = 256
EPOCHS = 6
BATCH = 128
RATE = 0.01
_BLOCK = 128


@dataclass
class Network:
    """``table[k, byte]`` is what a byte at place k of a run adds to the match of each filter."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.bias, self.weights, self.offsets]

    def pairs(self, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The table for the first two and the last two bytes of a run, by both bytes at once.

        Only for pairs of the bytes in ``seen``, if that is given.
        """
        seen = np.arange(256) if seen is None else seen
        first, second, third, fourth = self.table[:, seen]
        longer, at = int(np.searchsorted(FILTER_WIDTHS, 3)), seen[:, None] << 8 | seen
        out = np.empty((1 << 16, len(FILTER_WIDTHS)), np.float32), np.empty((1 << 16, len(FILTER_WIDTHS) - longer), np.float32)
        out[0][at] = first[:, None] + second
        out[1][at] = third[:, None, longer:] + fourth[:, longer:]
        return out

    def log_shares(self, windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Logarithm of each language's probability, one row per window."""
        best = matches(windows, pairs).max(axis=1)
        return _log_softmax(np.maximum(best + self.bias, 0) @ self.weights + self.offsets)


def matches(windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How well every place of every window matches each filter."""
    both = windows[:, :-1].astype(np.int64) << 8 | windows[:, 1:]
    found = np.take(pairs[0], both[:, :-2], axis=0, mode="clip")
    found[:, :, -pairs[1].shape[1] :] += np.take(pairs[1], both[:, 2:], axis=0, mode="clip")
    return found


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def cut_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, filled up with spaces, and the text each belongs to.

    Neighbours overlap so far that no run of bytes a filter looks for is cut.
    """
    data, rows = utf8_column(column)
    sizes = np.diff(rows)
    counts = np.maximum(1, -(-(sizes - LONGEST + 1) // STEP))
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, padded = rows[owner] + nth * STEP, np.append(data, np.full(WINDOW, SPACE, np.uint8))
    places = starts[:, None] + np.arange(WINDOW)
    windows = padded[np.minimum(places, len(padded) - 1)]
    windows[places >= rows[owner + 1][:, None]] = SPACE
    return windows, owner


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray, seen: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients of all parameters; only a filter's best match passes them on."""
    found = matches(windows, net.pairs(seen))
    at = found.argmax(axis=1)
    best = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
    active = np.maximum(best + net.bias, 0)
    wrong = np.exp(_log_softmax(active @ net.weights + net.offsets))
    wrong[np.arange(len(labels)), labels] -= 1
    wrong /= len(labels)
    back = (wrong @ net.weights.T) * (active > 0)
    size, table = back.shape[1], np.zeros_like(net.table)
    for k in range(LONGEST):
        seen = np.take_along_axis(windows, at + k, axis=1).astype(np.int64) * size + np.arange(size)
        table[k] = np.bincount(seen.ravel(), (back * (FILTER_WIDTHS > k)).ravel(), 256 * size).reshape(256, size)
    return [table, back.sum(axis=0), active.T @ wrong, wrong.sum(axis=0)]


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS) -> Network:
    """Fit the network to labelled texts with Adam; the same input gives the same network."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(0)
    size = len(FILTER_WIDTHS)
    table = rng.normal(0, 0.1, (LONGEST, 256, size)) * (np.arange(LONGEST)[:, None, None] < FILTER_WIDTHS)
    net = Network(
        languages, table.astype(np.float32), np.zeros(size, np.float32),
        rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    windows, owner = cut_windows(pa.array(texts, pa.string()))
    target = np.searchsorted(languages, labels)[owner]
    # Every other window is also learned from a short piece of it, as short texts are common too.
    short = windows[::2].copy()
    short[np.arange(WINDOW) >= rng.integers(8, WINDOW // 2, len(short))[:, None]] = SPACE
    windows, target = np.vstack([windows, short]), np.append(target, target[::2])
    kept = [np.zeros_like(p) for p in net.parameters()], [np.zeros_like(p) for p in net.parameters()]
    step, seen = 0, np.unique(windows).astype(np.int64)
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows, step = order[at : at + BATCH], step + 1
            rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, mean, square in zip(net.parameters(), _gradients(net, windows[rows], target[rows], seen), *kept, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * mean / (np.sqrt(square) + 1e-8)
    return net


def fit(docs: DataFrame, key: str = "id", text: str = "text", language: str = "lang") -> Network | None:
    """Fit to the rows with a language and a text; None if there are none.

    Takes up to ``TRAINING_TEXTS`` rows per language, chosen by a hash of their key from the
    whole table, and ``PARTS`` pieces from all over each text. Only this sample leaves Spark.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "lang is not null and text is not null")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return None
    # A little more than needed by share, so that ranking the rest is a small job.
    shares = F.create_map(*[F.lit(v) for r in counts for v in (r.lang, 1.5 * TRAINING_TEXTS / r.n + 100 / r.n)])
    draw = F.xxhash64("id")
    near = rows.where((draw / float(1 << 64) + 0.5) < F.try_element_at(shares, F.col("lang")))
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.substring(
        F.col("text"), (1 + room * i / (PARTS - 1)).cast("int"), F.lit(WINDOW)))
    first = Window.partitionBy("lang").orderBy(draw, "id", "pieces")
    sample = near.select("id", "lang", F.array_distinct(pieces).alias("pieces")).withColumn(
        "rank", F.row_number().over(first)).where(F.col("rank") <= TRAINING_TEXTS)
    found = sample.select("lang", F.explode("pieces").alias("piece")).orderBy("lang", "piece").collect()
    return train([r.piece for r in found], [r.lang for r in found])


def predict(docs: DataFrame, net: Network | None, text: str = "text") -> DataFrame:
    """Add ``language`` and its ``score`` (0 to 1) to every row, from all windows of the text.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if nothing
    was learned. Columns named like the new ones are replaced.
    """

    @F.arrow_udf("struct<language string, score double>")
    def apply(column: pa.Array) -> pa.Array:
        names, scores, pairs = [], [], net.pairs()
        for part in slices(column):
            windows, owner = cut_windows(part)
            votes = np.zeros((len(part), len(net.languages)))
            for at in range(0, len(windows), _BLOCK):
                np.add.at(votes, owner[at : at + _BLOCK], net.log_shares(windows[at : at + _BLOCK], pairs))
            shares = np.exp(_log_softmax(votes / np.bincount(owner, minlength=len(part))[:, None]))
            best = shares.argmax(axis=1)
            names += [net.languages[k] for k in best]
            scores.append(shares[np.arange(len(part)), best])
        scores = np.clip(np.concatenate([np.zeros(0), *scores]), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    # \p{L} is any letter of any script.
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if net else F.lit(False)
    found = docs.withColumn("language", apply(F.col(text))) if net else docs.withColumn(
        "language", F.lit(None).cast("struct<language string, score double>"))
    return found.withColumns({
        "score": F.when(readable, F.col("language.score")).otherwise(0.0),
        "language": F.when(readable, F.col("language.language")).otherwise(NO_LANGUAGE)})
