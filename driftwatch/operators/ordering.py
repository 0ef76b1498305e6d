"""Positions in an order over all rows of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import checkpoint_dir


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, from 1, in an order over all rows, without one task for all.

    Rows are dealt out by ranges of the order; each range starts after the rows of
    those before it. ``rows`` should be stored, as it is read more than once."""
    checkpoint_dir(rows.sparkSession)
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", 33)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))  # one row per range
              .select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_start")))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("position", F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_part", "_start", "_place"))
