"""The trie of openings that conversations share, and the tokens that sharing them saves.

Every distinct sequence of first turns is a node. Conversations become rows of
fixed-width turn digests, so that sorting them as bytes puts equal openings next to
each other, and a node is an interval of the sorted rows. With the length of the
opening that neighbours share (LCP), the interval of an opening reaches as far to
either side as no LCP falls below its length. A sparse table of range minimums
finds both ends by binary search, for all openings at once and in any order.

Equal conversations count as one row with a weight. The sorted rows are cut into
blocks that are worked on alone; a block knows the row before and the row behind it.
Every figure is a sum or a minimum over blocks, so only the few openings that cross
a cut need to be added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import md5, sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored

DIGEST = 16
BLOCK_ROWS = 1 << 14
BLOCK_BYTES = 4 << 20
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = sha256().hexdigest()

BLOCK = (
    "part int, place int, first binary, last binary, "
    "keys array<binary>, conv_ids array<long>, members array<long>, ends array<string>, words array<long>"
)
FIGURES = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class Minimums:
    """A sparse table: minimums of all runs of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to which all values behind ``at`` are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            fits = at + 1 < len(level)
            fits[fits] = level[at[fits] + 1] >= least[fits]
            at[fits] += 1 << k
        return at

    def left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from which all values behind it up to ``at`` are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            before = at - (1 << k)
            fits = before >= 0
            fits[fits] = self.levels[k][before[fits] + 1] >= least[fits]
            at[fits] = before[fits]
        return at


def shared_turns(keys: list[bytes | None]) -> np.ndarray:
    """How many first turns each key shares with the next one; -1 beside a missing key."""
    sizes = np.array([len(k or b"") // DIGEST for k in keys])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(k or b"" for k in keys), np.uint64).reshape(-1, 2)
    least = np.minimum(sizes[:-1], sizes[1:])
    pair = np.repeat(np.arange(len(least)), least)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(least) - least, least)
    differs = np.flatnonzero((data[starts[:-1][pair] + turn] != data[starts[1:][pair] + turn]).any(1))[::-1]
    least[pair[differs]] = turn[differs]  # the first difference is written last
    return np.where([a is None or b is None for a, b in pairwise(keys)], -1, least)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _opening_ids(key: bytes, depth: int) -> list[str]:
    """An id for each opening of a key, from no turn to ``depth`` turns."""
    digest, ids = md5(), []
    for d in range(depth + 1):
        ids.append(digest.copy().hexdigest())
        digest.update(key[d * DIGEST : (d + 1) * DIGEST])
    return ids


def _block_nodes(before: bytes | None, after: bytes | None, keys: list[bytes], conv_ids: np.ndarray, members: np.ndarray, ends: list[str], words: np.ndarray) -> pa.RecordBatch:
    """The nodes of a block, with the figures that its rows add to them.

    ``id`` is set for nodes that reach into another block, ``parent_id`` for the
    children of such nodes.
    """
    size = np.array([len(k) // DIGEST for k in keys])
    shared = shared_turns([before, *keys, after])
    common = Minimums(shared[:-1])

    # Openings in preorder: those of each row that the row before doesn't have, and all of the first row.
    begins = shared[:-1] + 1
    begins[0] = 0
    first = _sums(size - begins + 1)
    row = np.repeat(np.arange(len(keys)), np.diff(first))
    depth = np.arange(first[-1]) - first[row] + begins[row]
    new = depth > shared[row]
    last = common.right(row, depth)

    parent = np.arange(-1, len(row) - 1)
    branch = np.arange(1, len(keys))
    start = common.left(branch, shared[branch])
    parent[first[branch]] = first[start] + shared[branch] - begins[start]

    text = _sums(words)
    text_start = _sums(size)
    told = text[text_start[row] + np.maximum(depth - 1, 0)]  # words before a node's last turn, and those of all rows before
    own = text[text_start[row] + depth] - told
    held, leaves = _sums(members), _sums(shared[1:] < size)
    all_words = _sums(members * np.diff(text[text_start]))
    once = _sums(own * new)
    n_convs = held[last + 1] - held[row]
    saved = all_words[last + 1] - all_words[row] - n_convs * (told - text[text_start[row]]) - (once[first[last + 1]] - once[:-1])
    least = Minimums(conv_ids).between(row, last)

    begun, goes_on = ~new, (last == len(keys) - 1) & (depth <= shared[-1])
    ids = np.full(len(row), None, object)
    ids[begun] = np.array(_opening_ids(keys[0], shared[0]), object)[depth[begun]] if begun.any() else None
    ids[goes_on] = np.array(_opening_ids(keys[-1], shared[-1]), object)[depth[goes_on]] if goes_on.any() else None
    ended = np.full(len(row), None, object)
    ended[first[1:] - 1] = ends
    top = parent < 0
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.string()),
            pa.array(np.where(top, None, ids[parent]), pa.string()),
            pa.array(least[parent], mask=top),
            *map(pa.array, (depth, least, n_convs, np.bincount(parent[new & ~top], minlength=len(row)), leaves[last + 1] - leaves[row], saved)),
            pa.array(ended, pa.string()),
        ],
        names=["id", "parent_id", "parent_conv_id", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"],
    )


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            before, after, keys, conv_ids, members, ends, words = (c[i] for c in batch.columns)
            numbers = (x.values.to_numpy() for x in (conv_ids, members))
            nodes = _block_nodes(before.as_py(), after.as_py(), keys.as_py(), *numbers, ends.as_py(), words.values.to_numpy())
            for at in range(0, nodes.num_rows, 1 << 16):
                yield nodes.slice(at, 1 << 16)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal conversations, which come in a row by ascending id, as their least id, number and digest of ids."""
    now, least, count, digest = None, None, 0, sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (least, count, digest.hexdigest())], names=["conv_id", "members", "ends"])

    for batch in batches:
        keys, ids = batch.column(0), batch.column(1).to_numpy()
        starts = [0, *(np.flatnonzero(keys.slice(1).to_numpy(False) != keys.slice(0, len(keys) - 1).to_numpy(False)) + 1).tolist(), len(ids)]
        for a, b in pairwise(starts):
            if a == b:
                continue
            if keys[a].as_py() != now:
                if count:
                    yield done()
                now, least, count, digest = keys[a].as_py(), int(ids[a]), 0, sha256()
            digest.update(("," * (count > 0) + ",".join(map(str, ids[a:b].tolist()))).encode())
            count += b - a
    if count:
        yield done()


def _packed(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks of up to ``most``, one to a row."""
    names = re.findall(r"(\w+) (?:int|binary|array<\w+>)", BLOCK)
    held: list[dict] = []
    size = place = 0

    def block() -> pa.RecordBatch:
        columns = [[TaskContext.get().partitionId()], [place], [held[0]["key"]], [held[-1]["key"]]]
        columns += [[[r[c] for r in held]] for c in ("key", "conv_id", "members", "ends")]
        columns.append([[w for r in held for w in r["words"]]])
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            size += len(row["key"])
            if len(held) >= most or size >= BLOCK_BYTES:
                yield block()
                held, size, place = [], 0, place + 1
    if held:
        yield block()


def turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows by turn: the digest of role and text and the number of words of each turn.

    Turns are ordered by ``turn``, null first, then by role and text. A null role
    or text is empty. Rows without conv_id belong to no conversation and are left
    out. A task holds some 50 bytes for each turn of one conversation, not its texts.
    """
    said = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turn = F.struct(
        F.row_number().over(order).alias("n"),
        F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("digest"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    held = said.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return held.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


def prefix_trie(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``conversations`` has one row per conversation, ``conv_id`` and ``turns`` as
    ``turns`` gives them; one without turns has an empty or null array and belongs
    to the root only. Columns: ``conv_id``, the least one among the members (the
    conversations that begin so); ``depth`` in turns; ``parent_conv_id``;
    ``n_convs``, the members; ``n_children``; ``n_leaves``, the openings at or below
    this one that nothing continues; ``saved_tokens``, the words that needn't be
    read again at or below it if each opening is read once; ``ends_sha256``, a digest
    of the ids of the conversations that end here, ascending and joined by commas.
    Without conversations there is no row.

    A SHA-256 takes its input in order, so the ids of equal conversations pass
    through one task, as a sorted stream that it never holds.
    """
    given = F.coalesce("turns", F.array().cast("array<struct<digest: string, words: bigint>>"))
    key = F.unhex(F.array_join(F.transform(given, lambda t: t["digest"]), ""))
    rows = conversations.select("conv_id", key.alias("key"), F.transform(given, lambda t: t["words"]).alias("words"))
    rows = stored(rows.select(F.md5("key").alias("same"), "*"), "openings")
    ends = rows.select("same", "conv_id").repartition("same").sortWithinPartitions("same", "conv_id")
    distinct = ends.mapInArrow(_ends, "conv_id long, members long, ends string").join(rows.drop("same"), "conv_id")
    ordered = distinct.repartitionByRange("key").sortWithinPartitions("key")
    blocks = stored(ordered.mapInArrow(partial(_packed, block_rows), BLOCK), "blocks")

    order = Window.orderBy("part", "place")  # one row per block
    beside = blocks.select("part", "place", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nodes = blocks.join(beside, ["part", "place"]).select("before", "after", "keys", "conv_ids", "members", "ends", "words")
    nodes = stored(nodes.mapInArrow(_nodes, f"id string, parent_id string, parent_conv_id long, {FIGURES}"), "nodes")

    figures = [c.split()[0] for c in FIGURES.split(", ")]
    crossing = nodes.filter("id is not null").groupBy("id").agg(
        F.max("parent_id").alias("parent_id"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in figures[2:-1]],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    below = nodes.filter("id is null and parent_id is not null").select("parent_id", *figures)
    above = crossing.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    below = below.union(crossing.select("parent_id", *figures)).join(above, "parent_id", "left")
    found = nodes.filter("id is null and parent_id is null").unionByName(below, allowMissingColumns=True)
    return found.select(
        "conv_id", "depth", "parent_conv_id", *figures[2:-1], F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
