"""Groups of similar items from shared buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.components import components
from fleetflow.llm.tables import stored, unsent

# In buckets of at most so many members, all of them are compared.
FEW = 8
# Stars end when fewer than one in so many of their pairs is a link.
LEAST_YIELD = 200


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members(bucket, id, n)`` whose bucket has other members, and how many items each meets (``met``)."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = F.sum("size").over(Window.partitionBy("id"))
    return members.join(unsent(sizes), "bucket").select("bucket", "id", "n", met.alias("met"))


def bucket_groups(
    shared: DataFrame, confirm: Callable[[DataFrame], DataFrame], percent: int, rekey: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``node, component`` for every item that a confirmed link touches.

    ``shared(bucket bigint, id bigint, n int, met bigint)``, as ``shared_buckets``
    gives it, says which items share a bucket and how large each is; sizes further
    apart than ``percent`` can't be similar. ``confirm`` keeps the pairs ``a, b``
    that really are.

    Each member of a bucket is first compared with one other only: a star, so a
    bucket gives fewer candidates than it has members. Its hub is the member that
    meets most others in all its buckets, as the text that the others were copied
    from does. While many members of a bucket are still in different groups and stars
    keep finding links, further ones follow there, each around a member chosen at random.
    What is left apart is compared with each other, so the stars cost no link: in
    buckets of few members as they are, in others within the finer buckets that
    ``rekey`` gives. There, ``rest`` bounds how much of an item can overlap with
    others it first meets there. Without ``rekey`` the buckets stay as they are.
    """
    apart = shared.withColumns({"rest": F.col("n"), "group": F.col("id")})
    few, groups = None, None
    for turn in count():
        order = F.xxhash64(F.lit(turn), "id") if turn else F.col("met")
        hubs = apart.groupBy("bucket").agg(F.max(F.struct(order, "id", "n", "group")).alias("hub"))
        stars = apart.join(unsent(hubs), "bucket").filter("group <> hub.group")
        stars = stored(_pairs(stars, F.col("hub.id"), F.col("hub.n"), percent), "stars")
        found = stored(confirm(stars), "confirmed")
        groups = stored(components(_as_links(groups).union(found) if groups else found), "groups")
        left = stored(_still_apart(apart, groups), "apart")
        small = left.filter(F.col("size") <= FEW)
        few, apart = few.union(small) if few else small, left.filter(F.col("size") > FEW)
        if apart.isEmpty():
            break
        if found.count() * LEAST_YIELD < stars.count():
            apart = stored(_still_apart(rekey(apart), groups), "apart") if rekey else apart
            break

    apart = apart.union(_still_apart(few, groups))
    other = apart.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "group", "rest")])
    enough = f"{100 + percent} * least(rest, other_rest) >= {percent} * (n + other_n)"
    rest = apart.join(unsent(other), "bucket").filter(f"id < other_id and group <> other_group and {enough}")
    rest = _pairs(rest, F.col("other_id"), F.col("other_n"), percent)
    return components(_as_links(groups).union(confirm(rest)))


def _pairs(rows: DataFrame, other: Column, other_n: Column, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` of ``id`` and ``other`` that are close enough in size."""
    close = 100 * F.least("n", other_n) >= percent * F.greatest("n", other_n)
    return rows.filter(close).select(F.least("id", other).alias("a"), F.greatest("id", other).alias("b")).distinct()


def _as_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b"))


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their ``group`` and the bucket's ``size``, of the buckets whose members are in several groups.

    An item's group is looked up once, not for each of its buckets.
    """
    items = members.groupBy("id").agg(F.first("n").alias("n"), F.collect_list(F.struct("bucket", "rest")).alias("held"))
    placed = (
        items.join(unsent(groups), items["id"] == groups["node"], "left")
        .select("id", "n", F.coalesce("component", "id").alias("group"), F.explode("held").alias("held"))
        .select("held.bucket", "id", "n", "held.rest", "group")
    )
    split = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"))
    return placed.join(unsent(split.filter("low < high").select("bucket", "size")), "bucket")
