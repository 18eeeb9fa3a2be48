"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept aside for testing, by the checksum of its id; null ids are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def training_labels(labels: DataFrame, name: str, folds: int, fold: int, most: int | None = None) -> DataFrame:
    """``doc_id, label`` of the rows to learn from; ``most`` bounds how many, in a fixed random order."""
    usable = (
        labels.filter(~held_out(folds, fold) & F.col(name).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(name).cast("int").alias("label"))
    )
    if most is None:
        return usable
    return usable.orderBy(F.xxhash64(F.lit("train"), "doc_id"), "doc_id").limit(most)
