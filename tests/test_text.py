"""Trimming of text fields. The texts are made up for the test."""

import sys

from pyspark.sql import functions as F

from fleetflow.functions.text import strip_space


def test_every_unicode_space_is_trimmed_and_nothing_else(spark):
    signs = [chr(c) for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 997 == 0)]
    df = spark.createDataFrame([(f"{c}a{c}b{c}",) for c in signs], "said string")
    by_property = F.regexp_replace("said", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    assert df.filter(strip_space(F.col("said")) != by_property).isEmpty()
    assert df.filter(strip_space(F.col("said")) == F.col("said")).count() == len(signs) - 25
