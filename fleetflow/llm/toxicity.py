"""Toxicity by logistic regression on hashed word n-grams, learnt with FTRL-proximal.

Features are the words of a text, their beginnings (which inflected forms share),
its pairs of neighbours, and its pairs with one word left out between them. Each
counts by how often it occurs for the length of the text, up to a limit. Every feature has its own
learning rate, and the L1 penalty leaves most weights at exactly zero, so what
goes out to the executors is a short list of hashes and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.labelled import held_out, training_labels
from fleetflow.llm.words import MARKS, blocks, heads, mixed, words

FOLDS, FOLD = 3, 1
THRESHOLD = 0.7
# Learning uses at most so many labelled documents; the driver holds their features.
TRAINING_DOCUMENTS = 5_000
LEAST_DOCUMENTS = 5  # a feature of fewer training documents gets no weight
HASH_BITS = 30
HEAD_BYTES = 6
# An occurrence in so many words gives a feature its full value; shorter texts count as SHORT_TEXT words.
FULL_VALUE, SHORT_TEXT = 50, 100
EPOCHS = 10
ALPHA, BETA, L1 = 4.0, 1.0, 2.0

_U = np.uint64
_SALT = mixed(np.arange(1, 5, dtype=_U)) | _U(1)


class Weights(NamedTuple):
    """Ascending feature hashes, the weight of each, and the bias."""

    hash: np.ndarray
    weight: np.ndarray
    bias: float


class Features(NamedTuple):
    """Distinct features of a block: the text each is of, its hash, and its value from 0 to 1."""

    text: np.ndarray
    hash: np.ndarray
    value: np.ndarray


def features(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None = None) -> Features:
    """Features of a block of texts by text and hash; ``wanted`` (ascending) leaves out all others."""
    found = words(data, bounds, between=MARKS)
    h, length = found.hash, np.diff(found.first)
    text = np.repeat(np.arange(len(length)), length)
    parts, owners = [mixed(h * _SALT[0]), mixed(heads(found, HEAD_BYTES) * _SALT[1])], [text, text]
    for gap in (1, 2):
        rest = max(len(h) - gap, 0)
        same = text[gap:] == text[:rest]
        parts.append(mixed(h[:rest] * _SALT[1 + gap] + h[gap:])[same])
        owners.append(text[gap:][same])
    hashes, text = np.concatenate(parts) >> _U(64 - HASH_BITS), np.concatenate(owners)
    if wanted is not None:
        # Few features are wanted: a table of leading bits rules out most others.
        leading = np.zeros(1 << 16, bool)
        leading[wanted >> (HASH_BITS - 16)] = True
        near = np.flatnonzero(leading[hashes >> _U(HASH_BITS - 16)])
        at = np.searchsorted(wanted, hashes[near])
        near = near[wanted[np.minimum(at, len(wanted) - 1)] == hashes[near]]
        hashes, text = hashes[near], text[near]
    both, count = np.unique((text.astype(_U) << _U(HASH_BITS)) | hashes, return_counts=True)
    text = (both >> _U(HASH_BITS)).astype(np.int64)
    value = np.minimum(1.0, count * FULL_VALUE / np.maximum(length[text], SHORT_TEXT))
    return Features(text, (both & _U((1 << HASH_BITS) - 1)).astype(np.uint32), value)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label, feature hashes (as bytes) and values (in steps of 1/255, as bytes) of each text."""
    for batch in batches:
        done = 0
        for data, bounds in blocks(batch.column(1)):
            found = features(data, bounds)
            cuts = np.searchsorted(found.text, np.arange(1, len(bounds) - 1))
            steps = np.ceil(found.value * 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(done, len(bounds) - 1),
                    pa.array([x.tobytes() for x in np.split(found.hash, cuts)], pa.binary()),
                    pa.array([x.tobytes() for x in np.split(steps, cuts)], pa.binary()),
                ],
                names=["label", "hashes", "steps"],
            )
            done += len(bounds) - 1


def ftrl(examples: list[tuple[int, np.ndarray, np.ndarray]], alpha: float = ALPHA, l1: float = L1) -> Weights:
    """Weights from ``(label, hashes, values)`` examples, taken one at a time in the given order."""
    if not examples:
        return Weights(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    every, count = np.unique(np.concatenate([h for _, h, _ in examples]), return_counts=True)
    every = np.append(every[count >= LEAST_DOCUMENTS], np.uint32(0xFFFFFFFF))  # beyond all hashes: the bias
    bias = len(every) - 1
    rows = []
    for label, hashes, values in examples:
        at = np.searchsorted(every, hashes)
        known = every[at] == hashes
        rows.append((label, np.append(at[known], bias), np.append(values[known], 1.0)))
    penalty = np.full(len(every), l1)
    penalty[bias] = 0.0
    z, n = np.zeros(len(every)), np.zeros(len(every))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -shrunk * alpha / (BETA + np.sqrt(n[at]))

    for _ in range(EPOCHS):
        for label, at, x in rows:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None))
    kept = np.flatnonzero(w[:bias])
    return Weights(every[kept], w[kept], float(w[bias]))


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Weights:
    """Weights learnt from a bounded random choice of the labelled documents not held out."""
    chosen = training_labels(labels, "toxic", FOLDS, FOLD, most)
    rows = (
        documents.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("label", "text")
        .mapInArrow(_feature_sets, "label int, hashes binary, steps binary")
    )
    examples = sorted((r.label, bytes(r.hashes), bytes(r.steps)) for r in rows.toLocalIterator())
    order = np.random.Generator(np.random.PCG64(7)).permutation(len(examples))
    return ftrl(
        [
            (label, np.frombuffer(hashes, np.uint32), np.frombuffer(steps, np.uint8) / np.float32(255))
            for label, hashes, steps in (examples[i] for i in order)
        ]
    )


def scores(data: np.ndarray, bounds: np.ndarray, weights: Weights) -> np.ndarray:
    """The probability that each text of a block is toxic."""
    total = np.full(len(bounds) - 1, weights.bias)
    if len(weights.hash):
        found = features(data, bounds, weights.hash)
        given = weights.weight[np.searchsorted(weights.hash, found.hash)] * found.value
        total += np.bincount(found.text, given, len(total))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    ``labels(doc_id, toxic)`` teaches the model. Null and empty texts score what
    the bias alone gives. Without usable labels every score is a half.
    """
    weights = train(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(*block, weights) for block in blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [[]]), pa.float64())], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
