"""Minute arithmetic on timestamps.

Durations are differences of whole epoch seconds (each side cut to the second
first), divided by 60. A null on either side gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole epoch seconds of ``later`` minus whole epoch seconds of ``earlier``."""
    return F.unix_timestamp(_as_col(later)) - F.unix_timestamp(_as_col(earlier))


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """``later ⊖ earlier``: the whole-second difference in minutes, as a double."""
    return seconds_between(later, earlier) / F.lit(60.0)


def exact_minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in minutes keeping microseconds."""
    return (F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))) / F.lit(60_000_000.0)
