"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies. Of all rates that
give each source its target of words, the balanced ones stay closest to 1 (in
relative entropy, counted by words). They are exponentials of one multiplier
per source, which Newton's method finds on the convex dual. Rates then become
whole copies without moving a source's total by more than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored

BETWEEN = r"[\x20\x09-\x0D]+"  # what lies between words
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
PLACES, SLICES = 1 << 40, 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from ``sizes(source, source_size)``.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on. Together
    they are to give ``SHARE`` times all words, but none more than
    ``MOST_COPIES`` times its own; what a source can't give, the others share by
    weight. Sources fill up in the order of room per weight, so running sums in
    that order give the level at which the rest settle.
    """
    # One row per source; the order of all sources is what defines their weights.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    room = F.col("source_size") * MOST_COPIES
    weighed = sizes.select(
        "source", "source_size", room.alias("room"), F.get(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS)).alias("weight")
    )
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("room").over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(later)
    # The level rises while fuller sources are set aside and falls from the one that still has room.
    settled = F.max("level").over(everything)
    return (
        weighed.withColumn("level", level)
        .withColumn("settled", settled)
        .select(
            "source",
            "source_size",
            F.least(F.col("room").cast("double"), F.col("settled") * F.col("weight")).alias("target"),
        )
    )


def balanced_rates(sources: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add each source's ``rate`` to ``sources(source, source_size, target)``.

    A Newton step on the dual moves the multiplier of each source by its gap
    over its curvature, which both follow from the words that the present rates
    give. Steps down are at most 1, so that small targets are reached safely.
    """
    found = sources.withColumn("tilt", F.lit(0.0))
    given = F.col("source_size") * F.exp("tilt")
    open_ = (F.col("target") > 0) & (F.col("source_size") > 0)
    while True:
        found = stored(found, "tilts")
        gap = F.abs(F.col("target") / given - 1)
        if (found.filter(open_).agg(F.max(gap)).first()[0] or 0.0) <= tolerance:
            break
        for _ in range(4):
            found = found.withColumn("tilt", F.when(open_, F.col("tilt") + F.col("target") / given - 1).otherwise(F.lit(0.0)))
    return found.withColumn("rate", F.when(open_, F.exp("tilt")).otherwise(F.lit(0.0))).drop("tilt")


def _place() -> Column:
    """A fixed random place for each document, the same in every run."""
    return F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(PLACES))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size, place`` per row; ``size`` is the number of words, 0 for null texts."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN), "")
    return stored(documents.select("doc_id", "source", F.size(words).cast("long").alias("size"), _place().alias("place")), "sizes")


def copy_plan(sizes: DataFrame) -> DataFrame:
    """How each source becomes copies: ``of, source_size, target, whole, last_place``.

    All documents of a source get ``whole`` copies, the whole part of its rate.
    Those up to ``last_place`` in the fixed random order get one more, which is
    where the source comes closest to its target. Sums over slices of that order
    show in which slice this happens, and only that slice is sorted.
    """
    sliced = sizes.withColumn("slice", F.expr(f"cast(place div {PLACES // SLICES} as int)"))
    slices = stored(sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    rates = balanced_rates(source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))))
    whole = F.least(F.floor(F.col("rate") + 1e-6), F.lit(MOST_COPIES)).cast("int")
    rates = rates.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole")).withColumn(
        "extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    turns = (
        slices.withColumn("upto", F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")))
        .join(rates, same_source)
        .filter("upto > extra")
        .groupBy("source")
        .agg(F.min(F.struct("slice", F.expr("upto - slice_size").alias("before"), "extra")).alias("turn"))
        .select(F.col("source").alias("of"), "turn.*")
        .withColumnRenamed("slice", "turn")
    )
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (
        sliced.join(turns, same_source & (F.col("slice") == F.col("turn")))
        .withColumn("so_far", so_far)
        .groupBy("source")
        .agg(
            F.max(F.when(F.expr("so_far - size / 2 <= extra"), F.col("place"))).alias("last_place"),
            F.first("turn").alias("turn"),
        )
    )
    before_turn = F.col("turn").cast("long") * (PLACES // SLICES) - 1
    return stored(
        rates.join(last, same_source, "left").select(
            "of", "source_size", "target", "whole", F.coalesce("last_place", before_turn, F.lit(PLACES)).alias("last_place")
        ),
        "copy-plan",
    )


def _copies(place: Column) -> Column:
    return F.least(F.col("whole") + (place <= F.col("last_place")).cast("int"), F.lit(MOST_COPIES))


def mixed_sizes(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its size, its source's size and target, and the words the mix takes.

    Null is a source of its own. Rows that share a doc_id are treated alike.
    """
    sizes = document_sizes(documents)
    planned = sizes.join(copy_plan(sizes), F.col("source").eqNullSafe(F.col("of")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("place"))).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, in its own columns."""
    plan = copy_plan(document_sizes(documents)).select("of", "whole", "last_place")
    keys = documents.select(F.struct("*").alias("row"), F.col("source").alias("source"), _place().alias("place"))
    copies = keys.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row", F.sequence(F.lit(1), F.lit(MOST_COPIES)).alias("n"), _copies(F.col("place")).alias("copies"))
    return copies.select("row", F.explode(F.filter("n", lambda i: i <= F.col("copies")))).select("row.*")
