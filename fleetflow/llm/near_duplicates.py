"""Near-duplicate documents by one-permutation MinHash, star links and exact checks.

1. Each document becomes its set of five-word shingles. One hash per shingle
   fills ``BANDS * ROWS`` bins with their least value; empty bins borrow from
   filled ones chosen by a fixed hash of the bin (optimal densification).
2. Documents with equal sets form a class with one representative.
3. Representatives that agree on all rows of a band share a bucket, and stars of
   candidate links within the buckets are confirmed on the full sets.
4. Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.star_links import bucket_groups, shared_buckets
from fleetflow.llm.tables import stored, unsent
from fleetflow.llm.words import blocks, mixed, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 36, 5
BINS = BANDS * ROWS
CELLS = 1 << 18
BITS = 1 << 24

_U = np.uint64
_PLACES = mixed(np.arange(1, max(SHINGLE_WORDS, ROWS) + 1, dtype=_U)) | _U(1)
_ATTEMPTS = 2048
# For every attempt and bin, the bin to borrow from.
_LENDERS = (mixed(np.arange(_ATTEMPTS * BINS, dtype=_U) + _U(1 << 40)) % _U(BINS)).astype(np.int64).reshape(_ATTEMPTS, BINS)
_BAND_SALT = mixed(np.arange(BANDS, dtype=_U) + _U(1 << 50))


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text of a block.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has none.
    """
    found = words(data, bounds)
    n, first = len(found.hash), found.first
    last = np.repeat(first[1:], np.diff(first))  # for each word, where its text's words end
    at = np.arange(n)
    shingles = np.zeros(n, _U)
    for j in range(SHINGLE_WORDS):
        here = np.zeros(n, _U)
        here[: n - j] = found.hash[j:] * _PLACES[j]
        shingles += np.where(at + j < last, here, _U(0))
    short = last - at < SHINGLE_WORDS
    shingles = mixed(shingles + np.where(short, (last - at).astype(_U), _U(0)))
    starts = np.zeros(n, bool)
    starts[first[:-1][np.diff(first) > 0]] = True
    kept = starts | ~short
    counts = np.concatenate([[0], np.cumsum(kept)])[first]
    return [np.unique(part) for part in np.split(shingles[kept], counts[1:-1])]


def bands(shingles: np.ndarray) -> np.ndarray:
    """One value per band of a set's signature; ``shingles`` is ascending and not empty."""
    bin_of = ((shingles >> _U(32)) * _U(BINS)) >> _U(32)  # ascending as well
    start = np.flatnonzero(np.diff(bin_of, prepend=_U(BINS)))
    filled = np.zeros(BINS, bool)
    value = np.zeros(BINS, _U)
    at = bin_of[start].astype(np.int64)
    filled[at], value[at] = True, shingles[start]
    empty = np.flatnonzero(~filled)
    for tries in (8, 64, _ATTEMPTS):
        if not len(empty):
            break
        lends = filled[_LENDERS[:tries, empty]]
        attempt = lends.argmax(0)
        done = lends.any(0)
        value[empty[done]] = value[_LENDERS[attempt[done], empty[done]]]
        empty = empty[~done]
    value[empty] = shingles[0]
    rows = mixed(value).reshape(BANDS, ROWS) * _PLACES[:ROWS]
    return mixed(rows.sum(1, dtype=_U) + _BAND_SALT)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for data, bounds in blocks(batch.column(1)):
            sets = shingle_sets(data, bounds)
            halves = [
                (int(s.sum(dtype=_U)) ^ len(s), int(mixed(s ^ _U(0x5BD1E995)).sum(dtype=_U))) if len(s) else None for s in sets
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(done, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([h and b"".join(x.to_bytes(8, "little") for x in h) for h in halves], pa.binary()),
                    pa.array([bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "bands"],
            )
            done += len(sets)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose shingle sets are similar enough."""
    for batch in batches:
        sides = [
            [s for data, bounds in blocks(batch.column(k)) for s in shingle_sets(data, bounds)] for k in (2, 3)
        ]
        keep = []
        for a, b in zip(*sides, strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= SIMILAR_PERCENT * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets overlap by at least ``SIMILAR_PERCENT``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(unsent(ids), "id", "left_semi")
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(unsent(first), "a").join(unsent(second), "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _by_rarest_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """A bucket for each of the rarest shingles of every member.

    Let all sets list their shingles in one order. Sets that overlap by
    ``SIMILAR_PERCENT`` share at least that much of either one, so the first
    shingle they share comes early in both, with enough left behind it (``rest``)
    for the overlap. Any order will do; rare shingles come first, so that common
    passages bring no sets together. How often a shingle occurs is read off a table
    of ``CELLS`` counts, which shingles share by their hash.
    """
    own = texts.join(unsent(members.select("id").distinct()), "id", "left_semi").mapInArrow(_with_sets, "id long, shingles array<long>")
    own = stored(own, "sets")
    cell = F.explode(F.transform("shingles", lambda x: F.pmod(x, F.lit(CELLS))))
    counts = own.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("times")).toArrow()
    times = np.zeros(CELLS, np.int64)
    times[counts["cell"].to_numpy()] = counts["times"].to_numpy()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingles.values.to_numpy()
                n = len(found)
                reach = n - -(-SIMILAR_PERCENT * n // 100) + 1
                chosen = found[np.lexsort((found, times[found % CELLS]))][:reach]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(chosen),
                        pa.array([i] * len(chosen), pa.int64()),
                        pa.array([n] * len(chosen), pa.int32()),
                        pa.array(range(n, n - len(chosen), -1), pa.int32()),
                    ],
                    names=["bucket", "id", "n", "rest"],
                )

    return own.mapInArrow(first, "bucket long, id long, n int, rest int")


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for data, bounds in blocks(batch.column(1)) for s in shingle_sets(data, bounds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id may be in ``ids``: all that are, and few others while ``BITS`` are many to the ids.

    The table of marks has at most ``BITS / 64`` rows. It spares most other texts the
    shuffle of an exact join.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITS))
    word, mark = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    return texts.join(F.broadcast(marks), word == F.col("word")).filter(F.col("marks").bitwiseAND(mark) != 0).drop("word", "marks")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the least doc_id that links lead to and ``kept`` marks
    the row that bears it. A text without words (null, empty, blank) is linked
    with nothing. A row without doc_id takes part in no link, has a null
    component and is kept. Rows that share a doc_id must share their text.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_hash binary, bands array<long>"), "sketches"
    )
    # Equal sets: one representative each.
    held = F.struct("doc_id", F.col("n_shingles").cast("int").alias("n"), "bands")
    classes = sketches.filter("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(F.min(held).alias("held"))
    classes = stored(classes.select("set_hash", F.col("held.doc_id").alias("class_id"), "held.n", "held.bands"), "classes")
    members = classes.select(F.explode("bands").alias("bucket"), F.col("class_id").alias("id"), "n")
    shared = stored(shared_buckets(members), "buckets")
    near = _likely(texts.withColumnRenamed("doc_id", "id"), shared).join(unsent(shared.select("id").distinct()), "id")
    near = stored(near.dropDuplicates(["id"]), "near-texts")
    found = bucket_groups(shared, lambda pairs: _confirmed(pairs, near), SIMILAR_PERCENT, lambda rest: _by_rarest_shingles(rest, near))
    named = classes.select("set_hash", "class_id").join(unsent(found), F.col("class_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "class_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_hash")
        .join(unsent(named), "set_hash", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
