"""Document quality by co-training on two views: the text itself, and the metadata beside it.

Each view has a logistic model. Over several rounds each model labels the unlabelled
documents it is sure about, all of them, and these train the other one: Spark adds up what they
contribute to each step of its fit. At the end both are calibrated on
labelled documents that neither was trained on, and their log odds are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.terms import slices, split_words, utf8_column
from marketlens.sources.storage import ensure_checkpoint_dir

LABELLED_ROWS = 10_000
ROUNDS = 5
STEPS = 2  # Newton steps per round; each is one pass over the features of all documents
SURE = 0.97
METADATA_BUCKETS = 64
CONTENT_FEATURES = 9


def _shares(marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Share of marked bytes in every text."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(rows), 1)


def content_features(column: pa.Array) -> np.ndarray:
    """Numbers that describe a text's letters, words and repetitions; zeros for an empty one."""
    data, rows = utf8_column(column)
    table = np.zeros((5, 256), dtype=bool)
    table[0, ord("A") : ord("Z") + 1] = True
    table[1, ord("a") : ord("z") + 1] = True
    table[2, ord("0") : ord("9") + 1] = True
    table[3, [ord(c) for c in "!#$%&*+/<=>@[]^_`{|}~\\"]] = True
    table[4, 128:] = True
    shares = [_shares(own[data], rows) for own in table]
    words = split_words(column)
    h, n = words.hashes(), np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(len(column)), words.counts)
    repeats = np.zeros(len(h), dtype=np.int64)
    repeats[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((h, owner))
    new = np.ones(len(h), dtype=np.int64)
    new[1:] = (h[order][1:] != h[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order], new, len(column)) / n
    length = np.bincount(owner, words.ends - words.starts, len(column)) / n
    return np.column_stack([
        *shares, np.bincount(owner, repeats, len(column)) / n, distinct, np.minimum(length, 40), np.log1p(words.counts)])


def _step_sums(x: np.ndarray, labels: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the logistic loss over rows that begin with a constant 1."""
    p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
    return x.T @ (p - labels), (x * (p * (1 - p))[:, None]).T @ x


def _logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, start: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, the constant first, by Newton steps from ``start`` with a ridge penalty."""
    x = np.column_stack([np.ones(len(rows)), rows])
    beta = start.copy()
    penalty = np.diag([1e-3, *np.full(rows.shape[1], ridge)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (p - labels)) + penalty @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty, slope)
        beta -= step
        if np.abs(step).max() < 1e-3:
            break
    return beta


@dataclass
class QualityModel:
    """Per view the scaling and coefficients; then the weights of both views' log odds."""

    centre: list[np.ndarray]
    spread: list[np.ndarray]
    coefficients: list[np.ndarray]
    joint: np.ndarray

    def scaled(self, view: int, rows: np.ndarray) -> np.ndarray:
        """A view's rows in units of the labelled ones, behind a constant 1."""
        return np.column_stack([np.ones(len(rows)), (rows - self.centre[view]) / self.spread[view]])

    def _odds(self, view: int, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.scaled(view, rows) @ self.coefficients[view], -15, 15)

    def sure_labels(self, view: int, rows: np.ndarray) -> np.ndarray:
        """Labels that a view's model is sure of, -1 for the other rows."""
        p = 1 / (1 + np.exp(-self._odds(view, rows)))
        return np.where(p >= SURE, 1, np.where(p <= 1 - SURE, 0, -1))

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        odds = self.joint[0] + self.joint[1] * self._odds(0, content) + self.joint[2] * self._odds(1, metadata)
        return 1 / (1 + np.exp(-odds))


Sums = tuple[float, np.ndarray, np.ndarray]  # number of rows, slope, curvature


def co_train(
    views: list[np.ndarray], labels: np.ndarray, lend: Callable[[QualityModel, list[np.ndarray]], list[Sums]], rounds: int = ROUNDS
) -> QualityModel:
    """Fit both views; a quarter of the labelled rows is kept for the calibration.

    ``lend`` sums up, per view, the loss of given coefficients over the unlabelled documents that
    the other view of the given model is sure of. However many these are, they weigh half
    as much as the labelled rows at most. Without both classes in the labels, any document gets
    the (smoothed) share of label 1.
    """
    model = QualityModel(
        [v.mean(0) if len(v) else np.zeros(v.shape[1]) for v in views], [v.std(0) + 1e-6 if len(v) else np.ones(v.shape[1]) for v in views],
        [np.zeros(v.shape[1] + 1) for v in views], np.zeros(3))
    apart = np.arange(len(labels)) % 4 == 0
    if len(set(labels[~apart])) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model.joint[0] = np.log(share / (1 - share))
        return model
    known, marks = [model.scaled(view, views[view][~apart]) for view in (0, 1)], labels[~apart]
    model.coefficients = [_logistic(x[:, 1:], marks, np.ones(len(marks)), b) for x, b in zip(known, model.coefficients, strict=True)]
    for _ in range(rounds - 1):
        new = [b.copy() for b in model.coefficients]
        for _ in range(STEPS):
            for view, (count, slope, curve) in enumerate(lend(model, new)):
                weight = 0.5 * min(1.0, len(marks) / max(count, 1.0))
                own_slope, own_curve = _step_sums(known[view], marks, new[view])
                penalty = np.diag([1e-3, *np.ones(len(slope) - 1)])
                new[view] = new[view] - np.linalg.solve(
                    own_curve + weight * curve + penalty, own_slope + weight * slope + penalty @ new[view])
        model.coefficients = new
    odds = np.column_stack([model._odds(v, views[v][apart]) for v in (0, 1)])
    model.joint = _logistic(odds, labels[apart], np.ones(len(odds)), model.joint)
    return model


def _lent_sums(free: DataFrame, categories: int, model: QualityModel, coefficients: list[np.ndarray]) -> list[Sums]:
    """What ``co_train`` asks for, added up by Spark over all rows of ``free``."""
    sizes = [len(b) for b in coefficients]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(1 + n + n * n for n in sizes))
        for batch in batches:
            rows = [_content_view(batch.column(0)), _metadata_view(batch.column(1), categories)]
            parts = []
            for view in (0, 1):
                lent = model.sure_labels(1 - view, rows[1 - view])
                sure = lent >= 0
                slope, curve = _step_sums(model.scaled(view, rows[view][sure]), lent[sure], coefficients[view])
                parts += [[sure.sum()], slope, curve.ravel()]
            total += np.concatenate(parts)
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = free.select("content", "metadata").mapInArrow(add_up, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values, out = np.zeros(sum(1 + n + n * n for n in sizes)), []
    for r in sums.collect():
        values[r.at] = r.value
    for n in sizes:
        out.append((values[0], values[1 : 1 + n], values[1 + n : 1 + n + n * n].reshape(n, n)))
        values = values[1 + n + n * n :]
    return out


def _with_views(documents: DataFrame, text: str, metadata: list[str], size: str) -> DataFrame:
    """``content`` and ``metadata`` feature lists beside the id and the label."""

    @F.arrow_udf("array<double>")
    def content(column: pa.Array) -> pa.Array:
        rows = np.vstack([np.zeros((0, CONTENT_FEATURES)), *(content_features(part) for part in slices(column))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    # Categories are hashed to buckets; the size enters with its logarithm.
    buckets = [F.pmod(F.xxhash64(F.lit(c), F.col(f"`{c}`")), F.lit(METADATA_BUCKETS)).cast("double") for c in metadata]
    length = F.log1p(F.greatest(F.coalesce(F.col(f"`{size}`").cast("double"), F.lit(0.0)), F.lit(0.0)))
    return documents.select("id", "label", content(F.col(f"`{text}`")).alias("content"), F.array(*buckets, length).alias("metadata"))


def _content_view(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1) if len(values) else np.zeros((0, CONTENT_FEATURES))


def _metadata_view(column: pa.Array | pa.ChunkedArray, categories: int) -> np.ndarray:
    """One column per bucket with the number of categories in it, and the size."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    own = values.flatten().to_numpy().reshape(len(values), categories + 1)
    out = np.zeros((len(own), METADATA_BUCKETS + 1))
    for k in range(categories):
        out[np.arange(len(own)), own[:, k].astype(np.int64)] += 1
    out[:, -1] = own[:, -1]
    return out


def score_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", metadata: tuple[str, ...] = ("lang", "source"),
    size: str = "n_chars", labelled_rows: int = LABELLED_ROWS,
) -> DataFrame:
    """(id, score) for every row of ``documents``; the score is the probability of label 1.

    The first column of ``documents`` is the id; ``labels`` is (id, 0/1 label). At most
    ``labelled_rows`` labels are used, picked by the hash of their id; all other documents take
    part without one, and all are scored, whole texts included. Null texts count as empty, null
    metadata as a category of its own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.withColumn("id", F.col(f"`{documents.columns[0]}`").cast("long"))
    other, label = (F.col(f"`{c}`") for c in labels.columns[:2])
    marked = labels.select(other.cast("long").alias("id"), label.cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = marked.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(labelled_rows)
    # A few numbers per document, computed once and read in every step; the labels are bounded.
    columns = [F.col(f"`{c}`") for c in dict.fromkeys([text, *metadata, size])]
    rows = _with_views(docs.select("id", *columns).join(F.broadcast(chosen), "id", "left"), text, list(metadata), size).checkpoint()
    known = rows.where("label is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").toArrow()
    views = [_content_view(known.column("content")), _metadata_view(known.column("metadata"), len(metadata))]
    free = rows.where("label is null")
    model = co_train(
        views, known.column("label").to_numpy(), lambda fitted, tried: _lent_sums(free, len(metadata), fitted, tried))

    @F.arrow_udf("double")
    def score(content: pa.Array, beside: pa.Array) -> pa.Array:
        return pa.array(model.scores(_content_view(content), _metadata_view(beside, len(metadata))))

    return rows.select("id", score("content", "metadata").alias("score"))
