"""Token ids of documents in compressed plane files, written and read in parallel.

A store is a folder of Parquet files, one per range of document ids. Each row is
a chunk: whole documents in ascending doc_id order, their ids cut into blocks of
``BLOCK_IDS``. The four bytes of a block's ids are split into four planes, each
compressed with zstandard; high bytes of token ids hardly vary, so theirs almost
vanish. Beside the planes a chunk holds its own index: the documents, their
lengths, and the number of ids before it in its file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.words import EXACT, FOLDED, Words, blocks, words

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CACHED_WORDS = 1_500_000
LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOP = np.isin(np.arange(256), list(b",.;:!?"))

CHUNK = (
    "shard int, first long, n_ids long, doc_ids array<long>, lengths array<int>, "
    "blocks array<struct<n_ids: int, planes: array<binary>>>"
)



class WordEncoder:
    """Encodes texts with a tokenizer that ignores case, drops white space and never joins words.

    Words are told apart by 64-bit hashes. Each distinct word goes through the
    tokenizer once and its ids are kept for the next time it occurs.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._hash = np.zeros(0, np.uint64)  # ascending
        self._start, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's end."""
        # A run of letters is one word to the tokenizer, so one call can take many.
        if new[0].isalpha():
            ids = self._ids_of([" ".join(new)])[0]
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(new):
                return ids, ends
        each = self._ids_of(new)
        return np.concatenate(each), np.cumsum([len(e) for e in each])

    def _learn(self, found: Words, at: np.ndarray) -> None:
        """Add the words at these places of a block."""
        data = found.data.tobytes()
        new = [data[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)]
        letters = np.fromiter(map(str.isalpha, new), bool, len(new))
        hashes, starts, sizes, ids = [self._hash], [self._start], [self._size], [self._ids]
        held = len(self._ids)
        for kind in (np.flatnonzero(letters), np.flatnonzero(~letters)):
            for i in range(0, len(kind), 5_000):
                part = kind[i : i + 5_000]
                got, ends = self._encoded([new[k] for k in part])
                size = np.diff(ends, prepend=0)
                hashes.append(found.hash[at[part]])
                starts.append(held + ends - size)
                sizes.append(size)
                ids.append(got)
                held += len(got)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        self._hash = hashes[order]
        self._start, self._size = np.concatenate(starts)[order], np.concatenate(sizes)[order]
        self._ids = np.concatenate(ids)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts in a row, and how many each text has."""
        # The tokenizer also splits where a letter meets the punctuation behind it.
        parted = np.zeros(len(data), bool)
        parted[1:] = LETTER[data[:-1]] & STOP[data[1:]]
        special = bool(np.any((data[:-1] == ord("<")) & (data[1:] == ord("|"))))  # there case matters
        found = words(data, bounds, parted, EXACT if special else FOLDED)
        distinct, sample, which = np.unique(found.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self._hash, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self._hash)
        known[inside] = self._hash[place[inside]] == distinct[inside]
        if not known.all():
            if len(self._hash) > CACHED_WORDS:
                self._forget()
                known[:] = False
            self._learn(found, sample[~known])
            place = np.searchsorted(self._hash, distinct)
        at = place[which]
        size = self._size[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(self._start[at] - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[found.first])


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def pack(ids: np.ndarray) -> list[dict]:
    """Blocks of byte planes of 32-bit ids."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for i in range(0, len(ids), BLOCK_IDS):
        block = ids[i : i + BLOCK_IDS].astype("<u4")
        planes = np.ascontiguousarray(block.view(np.uint8).reshape(-1, 4).T)
        blocks.append({"n_ids": len(block), "planes": [compress(p.tobytes()) for p in planes]})
    return blocks


def unpack(blocks: list[dict]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    out = [np.zeros(0, "<u4")]
    for block in blocks:
        planes = np.frombuffer(b"".join(map(decompress, block["planes"])), np.uint8)
        out.append(np.ascontiguousarray(planes.reshape(4, block["n_ids"]).T).view("<u4").ravel())
    return np.concatenate(out)


def write_store(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` to each document, and write the store to ``path``.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names. Null texts are empty documents. Null ids come first;
    rows that share an id are all kept, next to each other.
    """
    tokenizer = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {
                "shard": shard,
                "first": first,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "lengths": [len(x) for x in held],
                "blocks": pack(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema=CHUNK_ARROW)

        size = 0
        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for data, bounds in blocks(batch.column(1)):
                encoded, lengths = _encoder(tokenizer).encode(data, bounds)
                for ids in np.split(encoded, np.cumsum(lengths)[:-1]):
                    doc_ids.append(next(names))
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
                    if size >= CHUNK_IDS:
                        yield chunk()
                        first, size, doc_ids, held = first + size, 0, [], []
        if held:
            yield chunk()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK).write.option("compression", "none").parquet(path)


CHUNK_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("first", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
    ]
)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(CHUNK).parquet(path)
    # One row per file of the store.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row["blocks"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["shard", "doc_id", "start", "ids"],
                )

    found = store.mapInArrow(documents, "shard int, doc_id long, start long, ids binary")
    return found.join(shards, "shard").select("doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "ids")


def token_extents(documents: DataFrame, path: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write a store and report from its files where each document lies and a checksum of its ids."""
    write_store(documents, path, tokenizer_file)
    return read_store(documents.sparkSession, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
