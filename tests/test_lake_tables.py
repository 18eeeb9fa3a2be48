"""Registering lake folders as tables."""

import pytest

from fleetflow.plans import lake


def test_registration_replaces_its_own_tables_and_no_managed_one(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/lake_case")
    for _ in range(2):
        (name,) = lake.register_tables(spark, scratch, ["lake_case"])
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")

    spark.range(5).write.saveAsTable("lake_case")
    try:
        with pytest.raises(ValueError):
            lake.register_tables(spark, scratch, ["lake_case"])
        assert spark.table("lake_case").count() == 5
    finally:
        spark.sql("DROP TABLE lake_case")
