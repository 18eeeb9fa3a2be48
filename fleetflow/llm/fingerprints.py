"""Document fingerprints by winnowing, as plain column expressions.

The hash of every run of ``k`` words is a candidate. Of each ``window``
consecutive candidates the smallest is kept, the rightmost on ties, together
with its word position. Two texts that share ``k + window - 1`` consecutive
words therefore always share a kept hash, wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW = 4


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The kept candidates of a text: ``array<struct<hash: bigint, back: int>>``.

    Words are runs without white space, in lower case. ``back`` is the word
    position of the gram, negated so that the smallest struct of a window is
    the rightmost of its smallest hashes. A text of fewer than ``k`` words is
    one gram; null, empty and blank texts give an empty array.
    """

    def candidates(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.least(F.size(words), F.lit(1))))
        return F.transform(
            starts,
            lambda word, i: F.struct(
                F.xxhash64(word, *[F.get(words, i + j) for j in range(1, k)]).alias("hash"), (-i).alias("back")
            ),
        )

    def minima(grams: Column) -> Column:
        starts = F.slice(grams, 1, F.greatest(F.size(grams) - (window - 1), F.least(F.size(grams), F.lit(1))))
        return F.transform(starts, lambda g, i: F.least(g, *[F.get(grams, i + j) for j in range(1, window)]))

    def changes(kept: Column) -> Column:
        # Positions never decrease from window to window, so repeats are neighbours.
        return F.filter(kept, lambda g, i: (i == 0) | (g["back"] != F.get(kept, i - 1)["back"]))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return _bind(words, lambda w: _bind(candidates(w), lambda g: _bind(minima(g), changes)))


def fingerprint_text(prints: Column) -> Column:
    """Kept candidates as text: ``position:hash`` pairs in reading order, hashes in hex."""
    return F.array_join(
        F.transform(prints, lambda g: F.concat((-g["back"]).cast("string"), F.lit(":"), F.lower(F.hex(g["hash"])))), " "
    )


def hashes(prints: Column) -> Column:
    """The set of kept hashes, without positions."""
    return F.array_distinct(F.transform(prints, lambda g: g["hash"]))


def resemblance(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two sets, from 0 to 1; two empty sets are equal."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / F.greatest(total, F.lit(1)))


def fingerprints(documents: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` text and the ``hashes`` set.

    Rows are taken as they come: repeated or null ids keep their own rows, and
    other columns are ignored whatever their names.
    """
    prints = documents.select("doc_id", winnow(F.col("text"), k, window).alias("prints"))
    return prints.select(
        "doc_id", fingerprint_text(F.col("prints")).alias("fingerprint"), hashes(F.col("prints")).alias("hashes")
    )
