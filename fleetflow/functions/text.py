"""Cleaning of free-text payload fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode White_Space character (space, tab,
# no-break space, line and paragraph separators, ...).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_space(s: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    Most text begins and ends with a visible ASCII character and is left as it is.
    """
    visible = F.ascii(s).between(33, 126) & F.ascii(F.right(s, F.lit(1))).between(33, 126)
    return F.when(visible, s).otherwise(F.regexp_replace(s, _EDGE_SPACE, ""))


def clean_text(s: Column, lower: bool = False) -> Column:
    """Trimmed (and optionally lower-cased) text; empty text becomes null."""
    t = strip_space(s)
    if lower:
        t = F.lower(t)
    return F.nullif(t, F.lit(""))


def clean_fields(df: DataFrame, fields: Mapping[str, bool]) -> DataFrame:
    """``df`` with these text fields cleaned, lower-cased where ``fields`` says so.

    Filters on the cleaned fields stay above the generator, so each text is cleaned
    once and not once per condition.
    """
    cleaned = F.struct(*[clean_text(F.col(name), lower).alias(name) for name, lower in fields.items()])
    others = [F.col(name) for name in df.columns if name not in fields]
    return df.select(*others, F.inline(F.array(cleaned))).select(*df.columns)
