"""Row hash keys.

A key is the lower-case SHA-256 hex of its parts joined by ``||``, with null
parts as ``''``. Timestamps enter as their UTC text (``YYYY-MM-DD HH:MM:SS``
plus the fraction without trailing zeros), dates as ``YYYY-MM-DD`` and
integers in decimal, which is what casting to string gives in a UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(part: str | Column) -> Column:
    return F.col(part) if isinstance(part, str) else part


def sha256_key(*parts: str | Column) -> Column:
    """SHA-256 hex of the parts joined by ``||``; null parts count as ``''``."""
    texts = [F.coalesce(_as_col(p).cast("string"), F.lit("")) for p in parts]
    return F.sha2(F.concat_ws("||", *texts), 256)
