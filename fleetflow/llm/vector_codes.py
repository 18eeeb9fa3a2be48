"""Vectors compressed to one byte per part, with codebooks fitted by Lloyd's method on all rows.

A vector is cut into ``PARTS`` equal parts, and each part is replaced by the
nearest of ``ENTRIES`` entries of its position's codebook. All parts take part in
the fitting, so the rows stay where they are as far as possible: a part lives
with the owner of (position, entry, salt), owners sum their resident members to
move the entries, and only parts whose entry changed go to another owner. The salt
spreads an entry that holds a large share of all parts over all owners.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored
from fleetflow.llm.words import mixed

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components of this size and more could overflow a squared distance.
LIMIT = 1 << 29
# Up to this size, distances are exact in floating point.
_EXACT = 1 << 20
_BLOCK = 1 << 16

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # row ids, codebook slots (position * entries + entry), parts


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of the nearest entry, the lowest of equally near ones, and its squared distance."""
    small = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)) < _EXACT
    chosen = np.zeros(len(parts), np.int64)
    for i in range(0, len(parts), 4096):
        x = parts[i : i + 4096]
        if small:
            y = book.astype(np.float64)
            chosen[i : i + 4096] = ((y * y).sum(1) - 2 * (x.astype(np.float64) @ y.T)).argmin(1)
        else:
            distance = np.zeros((len(x), len(book)), np.int64)
            for a, b in zip(x.T, book.T, strict=True):
                distance += (a[:, None] - b) ** 2
            chosen[i : i + 4096] = distance.argmin(1)
    return chosen, ((parts - book[chosen]) ** 2).sum(1)


def _assigned(block: Block, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot that each part of a block belongs to now, and its squared distance."""
    _, slots, parts = block
    entries = books.shape[1]
    new, error = np.empty_like(slots), np.empty(len(slots), np.int64)
    for position, book in enumerate(books):
        at = np.flatnonzero(slots // entries == position)
        entry, error[at] = nearest(parts[at].astype(np.int64), book)
        new[at] = position * entries + entry
    return new, error


def _owner(slots: np.ndarray, rows: np.ndarray, owners: int) -> np.ndarray:
    salt = rows.astype(np.uint64) % np.uint64(owners)
    return (mixed(slots.astype(np.uint64) * np.uint64(owners) + salt) % np.uint64(owners)).astype(np.int64)


def _split(block: Block, by: np.ndarray) -> Iterator[tuple[int, Block]]:
    order = np.argsort(by, kind="stable")
    cuts = np.flatnonzero(np.diff(by[order])) + 1
    for at in np.split(order, cuts) if len(order) else ():
        yield int(by[at[0]]), tuple(x[at] for x in block)


def _as_key(owner: int) -> int:
    return owner


def _joined(blocks: Iterator[Block]) -> Iterator[Block]:
    """The same parts in blocks of up to about ``_BLOCK``, as small blocks keep coming in."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block[0])
        if size >= _BLOCK:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _reassign(books: np.ndarray, owners: int) -> Callable:
    def step(records: Iterator[tuple[int, tuple[bool, Block]]]) -> Iterator[tuple[int, tuple[bool, Block]]]:
        home = None

        def own() -> Iterator[Block]:
            nonlocal home
            for home, (_, block) in records:
                yield block

        for block in _joined(own()):
            slots, _ = _assigned(block, books)
            for owner, part in _split((block[0], slots, block[2]), _owner(slots, block[0], owners)):
                yield owner, (owner == home, part)

    return step


def _settled(found: RDD, owners: int) -> RDD:
    """Each part with its owner; only those that have left their owner are shuffled."""
    stay = found.filter(lambda record: record[1][0])
    stay.partitioner = found.partitioner
    return stay.union(found.filter(lambda record: not record[1][0]).partitionBy(owners, _as_key))


def _sums(records: Iterator[tuple[int, tuple[bool, Block]]]) -> Iterator[tuple[int, np.ndarray]]:
    """For each slot with members here, their number and componentwise sum."""
    total: dict[int, np.ndarray] = {}
    for block in _joined(block for _, (_, block) in records):
        for slot, (_, _, parts) in _split(block, block[1]):
            total[slot] = total.get(slot, 0) + np.append(parts.sum(0, dtype=np.int64), len(parts))
    yield from total.items()


def _moved(books: np.ndarray, sums: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Entries at the floored mean of their members; those without members stay."""
    books = books.copy()
    flat = books.reshape(-1, books.shape[2])
    for slot, total in sums:
        flat[slot] = total[:-1] // total[-1]
    return books


def _scaled(vectors: DataFrame) -> DataFrame:
    """The usable vectors with a row number and whole-number components."""
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.filter(usable).select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", scaled.alias("whole"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks that the codes refer to.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``. Rows whose
    vector is null or holds a null, NaN or infinite component are left out.
    Components count as ``floor(SCALE * x)``. The codebooks start as the parts of
    the vectors with the least vec_ids (null last, then by content), so there are
    fewer entries if there are fewer vectors. The first of these vectors sets the
    length; one that isn't a multiple of ``parts`` is filled up with zeros. Vectors
    of another length, and those with a scaled component of ``LIMIT`` or more,
    keep their row with a null code and error. Repeated rows are coded each.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance
    to the coded vector. The codebooks have the shape (parts, entries, length of a part).
    """
    spark = vectors.sparkSession
    rows = stored(_scaled(vectors), "vectors")
    fits = rows.filter(F.forall("whole", lambda x: x.between(1 - LIMIT, LIMIT - 1)))
    first = fits.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(entries).collect()
    if not first:
        nothing = F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")
        return rows.select("vec_id", "label", *nothing), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0][0])
    width = max(1, -(-length // parts))
    start = np.array([r[0] for r in first if len(r[0]) == length], np.int64)
    books = np.pad(start, ((0, 0), (0, parts * width - length))).reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    size = len(start)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy()
            whole = batch.column(1).flatten().to_numpy().reshape(len(row), length)
            cells = np.pad(whole, ((0, 0), (0, parts * width - length))).reshape(-1, width).astype(np.int32)
            block = np.repeat(row, parts), np.tile(np.arange(parts) * size, len(row)), cells
            slots, _ = _assigned(block, books)
            for owner, part in _split((block[0], slots, cells), _owner(slots, block[0], owners)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([owner], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in part)],
                    names=["owner", "rows", "slots", "parts"],
                )

    def block_of(record: tuple) -> tuple[int, tuple[bool, Block]]:
        row, slots = np.frombuffer(record[1], np.int64), np.frombuffer(record[2], np.int64)
        return record[0], (False, (row, slots, np.frombuffer(record[3], np.int32).reshape(-1, width)))

    dealt = fits.filter(F.size("whole") == length).select("row", "whole").mapInArrow(cut, "owner int, rows binary, slots binary, parts binary")
    state = dealt.rdd.map(block_of).partitionBy(owners, _as_key)
    held: list[RDD] = []
    for turn in range(rounds):
        books = _moved(books, state.mapPartitions(_sums).reduceByKey(np.add).collect())
        if turn < rounds - 1:
            found = state.mapPartitions(_reassign(books, owners), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(found)
            state = _settled(found, owners)

    def coded(records: Iterator[tuple[int, tuple[bool, Block]]]) -> Iterator[tuple[bytes, bytes, bytes]]:
        for block in _joined(block for _, (_, block) in records):
            slots, error = _assigned(block, books)
            yield block[0].tobytes(), slots.tobytes(), error.tobytes()

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row, slots, error = (np.frombuffer(x, np.int64) for x in record)
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(slots // size), pa.array(slots % size), pa.array(error)], names=["row", "position", "entry", "error"])

    blocks = spark.createDataFrame(state.mapPartitions(coded), "row binary, slots binary, error binary", verifySchema=False)
    entry = F.struct("position", F.lpad(F.lower(F.hex("entry")), 2, "0").alias("digits"))
    codes = blocks.mapInArrow(rows_of, "row long, position long, entry long, error long").groupBy("row").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["digits"]), "").alias("code"), F.sum("error").alias("error")
    )
    codes = stored(codes, "codes")
    for found in held:
        found.unpersist()
    return rows.join(codes, "row", "left").select("vec_id", "label", "code", "error"), books
