"""Choosing how to join a side whose size depends on the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
BITMAP_WORDS = 1 << 17


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Mark a stored frame of narrow rows for broadcast if it has few (a few MB).

    Beyond that it stays as it is, and joins shuffle.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be in ``keys`` (one column), and those where it surely is not.

    No row is shuffled for it. A bitmap of fixed size (8 million bits, a few MB) stands
    for the keys, however many there are. The more there are, the more other rows are
    among the first, so these need an exact join.
    """
    def place(of: Column) -> list[Column]:
        digest = F.xxhash64(of)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(digest, 32), F.lit(64)).cast("int"))
        return [F.pmod(digest, F.lit(BITMAP_WORDS)).alias("word"), bit.alias("bit")]

    bitmap = keys.select(*place(F.col(keys.columns[0]))).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    placed = rows.select(F.struct("*").alias("row"), *place(F.col(column))).join(F.broadcast(bitmap), "word", "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    return placed.where(possible).select("row.*"), placed.where(~possible).select("row.*")
