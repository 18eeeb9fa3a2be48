"""Surge fare multipliers and their messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column) -> Column:
    """A double as text with one decimal: nearest value, exact ties to the even digit.

    Ties are judged on the double's exact binary value, so 0.25 goes to 0.2
    but 2.15 (stored as 2.1499999...) goes to 2.1. Java's DecimalFormat
    (``format_number`` with a pattern) rounds that way; ``round`` and
    ``bround`` round the shortest decimal form instead and differ.
    """
    return F.call_function("format_number", x, F.lit("0.0"))


def fare_multiplier_text(ride_requests: Column, active_drivers: Column) -> Column:
    """Requests over ``max(supply, 1)``, to one decimal, uncapped, in plain digits."""
    ratio = ride_requests.cast("double") / F.greatest(active_drivers, F.lit(1)).cast("double")
    return one_decimal(ratio)


def fare_multiplier(ride_requests: Column, active_drivers: Column) -> Column:
    """The multiplier as a number."""
    return fare_multiplier_text(ride_requests, active_drivers).cast("double")


def fare_message(zone: Column, multiplier_text: Column) -> Column:
    """``Surge in <zone> → <multiplier>x fares``."""
    return F.concat(F.lit("Surge in "), zone, F.lit(" → "), multiplier_text, F.lit("x fares"))
