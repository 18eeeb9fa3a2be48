"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetflow.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unsent(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that is merged and never broadcast.

    For tables that grow with the documents: even while they are small, broadcasts
    one after the other fill the driver's memory.
    """
    return df.hint("merge")
