"""Documents dealt into shards of nearly equal bytes, with equal texts kept together.

Texts are the indivisible groups. The largest differencing method balances them:
it starts with each piece as a partition of its own (all bytes in one shard, none in
the others) and repeatedly combines the two partitions with the largest spread, the
fullest shards of one with the emptiest of the other. Groups below a share of
1 / PIECES of all bytes are bundled by hash first, so at most 2 * PIECES pieces have
to be balanced however many documents there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored

SHARDS = 16
PIECES = 1 << 13
# Each shard is numbered in so many cells, and in one more for each so many documents.
CELLS, CELL_ROWS = 64, 1 << 18


def balanced(sizes: Sequence[int], shards: int = SHARDS) -> list[int]:
    """The shard of each piece."""
    parts = {i: (size, *[0] * (shards - 1)) for i, size in enumerate(sizes)}  # fullest first
    heap = [(-size if shards > 1 else 0, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    joins = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = [x + y for x, y in zip(parts.pop(a), reversed(parts.pop(b)), strict=True)]
        order = sorted(range(shards), key=both.__getitem__, reverse=True)
        new = len(sizes) + len(joins)
        joins.append((a, b, order))
        parts[new] = tuple(both[i] for i in order)
        heapq.heappush(heap, (parts[new][-1] - parts[new][0], new))
    place = {len(sizes) + len(joins) - 1: list(range(shards))}
    for i, (a, b, order) in reversed(list(enumerate(joins))):
        final = place.pop(len(sizes) + i)
        place[a], place[b] = [0] * shards, [0] * shards
        for part, shard in zip(order, final, strict=True):
            place[a][part] = place[b][shards - 1 - part] = shard
    return [place[i][0] for i in range(len(sizes))]


def _size(text: Column | str) -> Column:
    """Bytes of a text in a file, its end mark included; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _placed(documents: DataFrame, shards: int) -> DataFrame:
    """``document`` (all columns), ``shard`` and ``cell``."""
    spark = documents.sparkSession
    same = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    groups = documents.groupBy(same.alias("same")).agg(F.sum(_size("text")).alias("bytes"), F.count("*").alias("rows"))
    groups = stored(groups, "text-groups")
    total, rows = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    bundle = F.pmod(F.xxhash64("same"), F.lit(PIECES)).cast("int")
    large = F.col("bytes") * PIECES >= total
    # At most PIECES rows each.
    alone = groups.filter(large).select("same", "bytes").orderBy("same").collect()
    bundles = groups.filter(~large).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).orderBy("bundle").collect()
    shard = balanced([r.bytes for r in (*alone, *bundles)], shards)
    of_text = spark.createDataFrame([(r.same, s) for r, s in zip(alone, shard)], "same string, own int")
    of_bundle = spark.createDataFrame([(r.bundle, s) for r, s in zip(bundles, shard[len(alone) :], strict=True)], "bundle int, common int")
    cell = F.pmod(F.xxhash64("document.doc_id", "same"), F.lit(CELLS + rows // CELL_ROWS)).cast("int")
    return (
        documents.select(F.struct("*").alias("document"), same.alias("same"))
        .withColumn("bundle", bundle)
        .join(F.broadcast(of_text), "same", "left")
        .join(F.broadcast(of_bundle), "bundle", "left")
        .select("document", F.coalesce("own", "common").alias("shard"), cell.alias("cell"))
    )


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write every row of ``documents`` to one of ``shards`` folders under ``path``.

    Sizes count the bytes of ``text`` and one more per row. Rows of equal text share
    a shard, so a text that makes up more than a shard's part of all bytes has the
    shard almost to itself; null counts as empty. Rows are numbered within cells of a
    hash of their id, so a shard reads in mixed order.
    """
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("document.doc_id")) - 1
    placed = _placed(documents, shards).repartitionByRange("shard", "cell")
    placed.withColumn("place", place).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """``shard, slot, document`` of every row; slots count from 0 without gaps in each shard.

    ``document`` is a struct of the columns of ``documents``, the table that was written.
    """
    held = documents.select(F.struct("*").alias("document"), *[F.lit(0).alias(c) for c in ("cell", "place", "shard")])
    rows = spark.read.schema(held.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("shard", "cell").agg(F.count("*").alias("rows"))  # a row for each cell
    cells = cells.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return rows.join(cells, ["shard", "cell"]).select("shard", (F.col("first") + F.col("place")).alias("slot"), "document")


def shard_places(documents: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write the shards and report from their files where each document lies, with its size and checksum."""
    write_shards(documents, path, shards)
    text = F.col("document.text")
    return read_shards(documents.sparkSession, path, documents).select(
        "document.doc_id",
        _size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        "slot",
    )
