"""Toxicity score: a factorization machine over hashed word terms.

A text's terms are the hashed beginnings of its words at several lengths and the words
themselves. A term's value is its share of the text's words, in per cent. How far a term may
move the score depends on the evidence for it in the training texts: a term of a few toxic
texts counts a little, and one that stands in both classes alike is left out. On top of
one weight per term the model learns a short vector per term; the dot product of two vectors
is the weight of the two terms standing in one text, so an insult beside the mention of a
group can count for more than the sum of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.terms import slices, split_words

PREFIXES = (4, 5, 7, None)
BUCKET_BITS = 20
FACTORS = 4
TRAINING_ROWS = 8_000
TRAINING_BYTES = 24_000_000
# Standard errors of a term's log odds from which it is learnt at full pace.
FULL_EVIDENCE = 5.0
_SALT = 0x9E3779B97F4A7C15


@dataclass
class FactorizationMachine:
    """``slots`` maps a term bucket to its row in ``table``, or to -1 if it isn't used.

    A row of the table is the term's weight, then its interaction vector.
    """

    bias: float
    slots: np.ndarray
    table: np.ndarray

    def scores(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Probability of the positive class for every text of a column."""
        margins = [_margins(self.bias, self.table, _values(part, self.slots))[0] for part in slices(column)]
        return 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *margins])))


@dataclass
class _Values:
    """Non-zero values of the used terms: text, row of the term, share in per cent."""

    texts: int
    rows: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    def of(self, chosen: np.ndarray, first: np.ndarray) -> _Values:
        """The values of some texts, renumbered; ``first`` has each text's first value."""
        lengths = first[chosen + 1] - first[chosen]
        heads = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(first[chosen] - heads, lengths)
        return _Values(len(chosen), np.repeat(np.arange(len(chosen)), lengths), self.terms[at], self.shares[at])


def _values(column: pa.Array | pa.ChunkedArray, slots: np.ndarray) -> _Values:
    """Hash every text's words and keep the terms that ``slots`` knows."""
    words = split_words(column)
    owner = np.repeat(np.arange(len(column)), words.counts)
    keys = []
    for k, prefix in enumerate(PREFIXES):
        buckets = (words.hashes(prefix) ^ np.uint64(_SALT * (k + 1) % 2**64)) >> np.uint64(64 - BUCKET_BITS)
        terms = slots[buckets.astype(np.int64)]
        kept = np.flatnonzero(terms >= 0)
        keys.append(owner[kept] << BUCKET_BITS | terms[kept])
    pairs, times = np.unique(np.concatenate(keys), return_counts=True)
    rows = pairs >> BUCKET_BITS
    return _Values(len(column), rows, pairs & ((1 << BUCKET_BITS) - 1), 100 * times / words.counts[rows])


def _margins(bias: float, table: np.ndarray, values: _Values) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text, and its sums of interaction vectors."""
    weighted = table[values.terms] * values.shares[:, None]
    sums = np.stack([np.bincount(values.rows, column, values.texts) for column in weighted.T], axis=1)
    squares = np.bincount(values.rows, (weighted[:, 1:] ** 2).sum(axis=1), values.texts)
    return bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums[:, 1:]


def _evidence(values: _Values, labels: np.ndarray, min_texts: int) -> np.ndarray:
    """Per term, by how many standard errors its smoothed log odds differ between the classes.

    Counts texts and not shares, so that a word seen in a few texts of one class only stands out.
    """
    size, positive = 1 << BUCKET_BITS, labels[values.rows] == 1
    own, other = (np.bincount(values.terms[k], minlength=size) for k in (positive, ~positive))
    cells = [own + 0.5, labels.sum() - own + 0.5, other + 0.5, len(labels) - labels.sum() - other + 0.5]
    odds = np.log(cells[0] / cells[1]) - np.log(cells[2] / cells[3])
    return np.where(own + other >= min_texts, np.abs(odds) / np.sqrt(sum(1 / c for c in cells)), 0.0)


def train(
    column: pa.Array | pa.ChunkedArray, labels: np.ndarray, epochs: int = 30, rate: float = 0.1,
    decay: float = 3e-3, min_texts: int = 2, least_z: float = 2.0, seed: int = 11, odds: float | None = None,
) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, with terms of little evidence held back.

    ``odds`` are those of a positive label among all texts, if the given ones are a sample that
    has more of one class; the bias is then corrected for it.
    Without both classes in the labels, the model returns the (smoothed) share of positive
    labels for any text, a quarter if there are none.
    """
    rng, slots, positive = np.random.default_rng(seed), np.full(1 << BUCKET_BITS, -1, np.int32), labels.sum()
    if not 0 < positive < len(labels):
        share = (positive + 0.5) / (len(labels) + 2)
        return FactorizationMachine(float(np.log(share / (1 - share))), slots, np.zeros((0, FACTORS + 1)))
    parts, texts = [], 0
    for part in slices(column):
        own = _values(part, np.arange(1 << BUCKET_BITS, dtype=np.int32))
        parts.append((own.rows + texts, own.terms.astype(np.int32), own.shares.astype(np.float32)))
        texts += len(part)
    values = _Values(texts, *(np.concatenate(c) for c in zip(*parts, strict=True)))
    evidence = _evidence(values, labels, min_texts)
    used = np.flatnonzero(evidence >= least_z)
    pace = np.minimum(1, evidence[used] / FULL_EVIDENCE) ** 2
    slots[used] = np.arange(len(used))
    known = slots[values.terms] >= 0
    values = _Values(len(labels), values.rows[known], slots[values.terms[known]], values.shares[known])
    values.shares = values.shares * pace[values.terms]
    first = np.searchsorted(values.rows, np.arange(len(labels) + 1))
    table = rng.normal(0, 0.01, (len(used), FACTORS + 1))
    table[:, 0] = 0
    bias, bias_seen, seen = 0.0, 1e-6, np.full(table.shape, 1e-6)
    weight = np.where(labels == 1, np.sqrt(len(labels) / positive - 1), 1.0)  # lifts the rarer class halfway
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            own = values.of(chosen, first)
            margin, joint = _margins(bias, table, own)
            slope = (1 / (1 + np.exp(-margin)) - labels[chosen]) * weight[chosen] / len(chosen)
            pull = slope[own.rows] * own.shares
            grad = np.empty((len(pull), FACTORS + 1))
            grad[:, 0] = pull
            grad[:, 1:] = pull[:, None] * (joint[own.rows] - table[own.terms, 1:] * own.shares[:, None])
            terms, place = np.unique(own.terms, return_inverse=True)
            step = np.stack([np.bincount(place, g, len(terms)) for g in grad.T], axis=1) + decay * table[terms]
            seen[terms] += step**2
            table[terms] -= rate * step / np.sqrt(seen[terms])
            bias_seen += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(bias_seen)
    if odds is not None:  # the weights lift the rarer class halfway, so half of the difference remains
        bias += 0.5 * np.log(odds * (len(labels) / positive - 1))
    return FactorizationMachine(float(bias), slots, table * pace[:, None])


def fit(texts: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Train on at most ``rows`` labelled texts: as many of the rarer class as of the other, or all.

    ``texts`` is (id, text) and ``labels`` (id, 0/1 label) by position. Within a class the hash
    of the id decides. The sample is hashed and fitted in one task, which takes whole texts
    until ``TRAINING_BYTES`` are reached, so that its size is bounded for any input.
    """
    key, text = (F.col(f"`{c}`") for c in texts.columns[:2])
    other, label = (F.col(f"`{c}`") for c in labels.columns[:2])
    marked = labels.select(other.alias("id"), label.cast("int").alias("label")).where("id is not null and label in (0, 1)")
    marked = marked.groupBy("id").agg(F.max("label").alias("label"))
    totals = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    odds = totals[1] / totals[0] if len(totals) == 2 else None
    # A hash spread over 0 to 1, times the size of the class, is about the label's rank in its class.
    spread = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    rank = spread * F.when(F.col("label") == 1, totals.get(1, 0)).otherwise(totals.get(0, 0))
    chosen = marked.withColumn("rank", rank).orderBy("rank", "id").limit(rows)
    sample = texts.select(key.alias("id"), text.alias("text")).join(chosen, "id").orderBy("rank", "id", F.xxhash64("text"))

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [pa.RecordBatch.from_pydict({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})]
        for batch in batches:
            if sum(b.nbytes for b in kept) < TRAINING_BYTES:
                kept.append(batch)
        rows = pa.Table.from_batches([b.cast(kept[0].schema) for b in kept])
        model = train(rows.column("text"), rows.column("label").to_numpy(), odds=odds)
        used = np.flatnonzero(model.slots >= 0).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"bias": [model.bias], "buckets": [used.tobytes()], "table": [model.table.tobytes()]}
        )

    fitted = sample.select("text", "label").coalesce(1).mapInArrow(
        fit_all, "bias double, buckets binary, table binary").first()
    if fitted is None:  # no labelled text
        return train(pa.array([], pa.string()), np.zeros(0, np.int32))
    slots = np.full(1 << BUCKET_BITS, -1, np.int32)
    used = np.frombuffer(fitted.buckets, np.int64)
    slots[used] = np.arange(len(used))
    return FactorizationMachine(fitted.bias, slots, np.frombuffer(fitted.table).reshape(-1, FACTORS + 1))


def score(texts: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``texts`` with a ``toxicity`` score from 0 to 1 for each whole text.

    All columns and rows are kept, a column named ``toxicity`` is replaced. Null and empty
    texts get the score of a text without terms.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(column))

    return texts.withColumn("toxicity", toxicity(F.col("text")))
