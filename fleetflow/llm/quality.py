"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of transformed statistics: how much of it is
capitals, marks, digits or white space, how long its words and lines are, and how
often it repeats itself. Both classes are normal densities whose covariances are
shrunk towards their own diagonals. The score follows from the difference of the
log densities, a pair of Mahalanobis distances by Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.labelled import held_out, training_labels
from fleetflow.llm.tables import stored
from fleetflow.llm.words import blocks, words

FOLDS, FOLD = 5, 0
THRESHOLD = 0.3
SHRINKAGE = 0.1
FLOOR = 1e-3  # least variance of a statistic

_BYTE = np.arange(256)
_KINDS = [
    (_BYTE >= 65) & (_BYTE <= 90),  # capitals
    (_BYTE >= 48) & (_BYTE <= 57),  # digits
    np.isin(_BYTE, list(b".,;:'\"()-")),  # marks of plain prose
    np.isin(_BYTE, list(b"!?")),
    np.isin(_BYTE, list(b"#$%&*+/<=>@[\\]^_`{|}~")),  # other marks
    np.isin(_BYTE, list(b"\n\r")),
]


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each text of a block."""
    found = words(data, bounds)
    size = np.diff(bounds)
    count = np.diff(found.first)
    text = np.repeat(np.arange(len(size)), count)
    some, chars = np.maximum(count, 1), np.maximum(size, 1)

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(sums[at])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole + 20.0))

    columns = [share(per_text(kind[data], bounds), chars) for kind in _KINDS]
    length = found.end - found.start
    columns.append(np.log(per_text(length, found.first) / some + 1))
    columns.append(share(per_text(length > 12, found.first), some))
    columns.append(np.log1p(count))
    # Distinct words and distinct runs of four words, as shares of all.
    for run in (1, 4):
        n = max(len(found.hash) - run + 1, 0)
        hashed = sum((found.hash[j : j + n] * np.uint64(2 * j + 1) for j in range(run)), np.zeros(n, np.uint64))
        order = np.lexsort((hashed, text[:n]))
        fresh = np.ones(n, bool)
        fresh[1:] = (np.diff(hashed[order]) != 0) | (np.diff(text[:n][order]) != 0)
        distinct = np.bincount(text[:n][order][fresh], minlength=len(size))
        columns.append(share(np.maximum(some - distinct, 0), some))
    return np.column_stack(columns)


class Density(NamedTuple):
    """A normal density: its mean, inverse Cholesky factor, and log of prior over volume."""

    mean: np.ndarray
    whitener: np.ndarray
    offset: float

    def log(self, x: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * np.square((x - self.mean) @ self.whitener.T).sum(1)


def density(n: float, total: np.ndarray, products: np.ndarray, share: float) -> Density:
    """From the count, sum and sum of outer products of a class's statistics."""
    mean = total / n
    covariance = products / n - np.outer(mean, mean)
    own = np.diag(np.maximum(np.diag(covariance), FLOOR))
    factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * own + FLOOR * np.eye(len(mean)))
    return Density(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label: count, sums and products of the statistics, added up over the task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_numpy()
        x = np.column_stack([np.ones(len(labels)), np.array(batch.column(1).to_pylist())]) if len(labels) else None
        for label in np.unique(labels):
            own = x[labels == label]
            sums[int(label)] = sums.get(int(label), 0) + own.T @ own
    for label, products in sums.items():
        flat = products.ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(flat), pa.int32()), pa.array(range(len(flat)), pa.int32()), pa.array(flat)],
            names=["label", "place", "value"],
        )


def fit(found: DataFrame, labels: DataFrame) -> dict[int, Density]:
    """A density per class from ``found(doc_id, statistics)`` of all labelled documents not held out."""
    known = found.join(training_labels(labels, "quality", FOLDS, FOLD), "doc_id").select("label", "statistics")
    sums = known.mapInArrow(_moments, "label int, place int, value double").groupBy("label", "place").agg(F.sum("value"))
    by_label: dict[int, dict[int, float]] = {}
    for label, place, value in sums.collect():
        by_label.setdefault(label, {})[place] = value
    products = {k: np.array([v[i] for i in range(len(v))]).reshape(2 * [int(len(v) ** 0.5)]) for k, v in by_label.items()}
    everything = sum(p[0, 0] for p in products.values())
    return {k: density(p[0, 0], p[0, 1:], p[1:, 1:], p[0, 0] / everything) for k, p in products.items()}


def quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    ``labels(doc_id, quality)`` teaches the model; 1 is good. Null texts count as
    empty and are scored by their statistics like all others. If the labels lack
    a class, the other one is certain; without labels every score is a half.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for block in blocks(batch.column(1)) for x in statistics(*block)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    found = stored(documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>"), "statistics")
    classes = fit(found, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.array(batch.column(1).to_pylist())
            if len(classes) == 2:
                chance = 1 / (1 + np.exp(np.clip(classes[0].log(x) - classes[1].log(x), -35, 35)))
            else:
                chance = np.full(len(x), float(next(iter(classes), 0.5)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], names=["doc_id", "score"])

    return found.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
