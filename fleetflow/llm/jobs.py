"""The operators as jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` holds ``documents.parquet`` and,
where a job needs them, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import (
    contamination,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    shards,
    token_counts,
    token_store,
    toxicity,
    vector_codes,
)
from fleetflow.llm.tables import stored
from fleetflow.session import new_run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return token_counts.count_tokens(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def document_token_extents(spark: SparkSession, root: str) -> DataFrame:
    return token_store.token_extents(_table(spark, root, "documents"), new_run_folder(spark, "token-store"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeated_lines.without_repeated_lines(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mixed_sizes(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    return contamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_table(spark, root, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in shards of nearly equal bytes, and the law that dealt them."""
    placed = shards.shard_places(_table(spark, root, "documents"), new_run_folder(spark, "shards"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
