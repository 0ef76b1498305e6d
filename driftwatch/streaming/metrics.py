"""Drift metrics kept current while raw snapshot rows arrive, as a stream or in runs.

A late row changes its neighbours' deltas, so metrics cannot just be added up. But it
only touches its own day of its sequence. So each batch:

1. appends its rows to a raw store partitioned by day (and batch, so a replayed batch
   overwrites itself);
2. reads back the days it touched, and of those only the sequences it touched;
3. writes new summaries of these days and sequences.

Combining the latest summary of each day gives the current metrics. Neither step reads
the history of raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwatch.operators import marts as mart_ops
from driftwatch.operators.drift import metrics_of_days
from driftwatch.operators.staging import eligible_snapshots, stage_snapshots
from driftwatch.operators.summaries import SUMMARY_DAY, day_summaries
from driftwatch.plans.pipeline import METRIC_INPUT_COLUMNS
from driftwatch.schemas import RAW_COLUMNS, RAW_SCHEMA, SEQUENCE_KEY
from driftwatch.session import use_utc
from driftwatch.sources.files import _qualified


def _seq() -> F.Column:
    return F.struct(*SEQUENCE_KEY)  # null keys are equal within a struct


def _metric_inputs(raw: DataFrame, first: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    return eligible_snapshots(stage_snapshots(raw, METRIC_INPUT_COLUMNS, first))


def touched_summaries(stored: DataFrame, batch_id: int) -> DataFrame:
    """Summaries of the sequences' days that have a row of the batch, from the rows that
    are stored for these days, with their day and batch."""
    place = [*SEQUENCE_KEY, SUMMARY_DAY]

    def touched(narrow: DataFrame) -> DataFrame:
        # one shuffle serves this filter, the removal of copies and the summary
        latest = F.max("batch_id").over(Window.partitionBy(*place))
        return narrow.repartition(*place).withColumn("_latest", latest).where(F.col("_latest") == batch_id).drop("_latest", "batch_id")

    return day_summaries(_metric_inputs(stored, touched))


def add_snapshots(rows: DataFrame, store_root: str, batch_id: int) -> None:
    """Add a batch of raw rows to the store and renew the day summaries they touch.

    Adding the same batch again changes nothing. Batch ids must increase."""
    spark = rows.sparkSession
    path = f"{store_root}/raw/batch_id={batch_id}"
    (rows.select(*RAW_COLUMNS).withColumn(SUMMARY_DAY, F.to_date("ingestion_timestamp"))
     .write.mode("overwrite").partitionBy(SUMMARY_DAY).parquet(path))
    if rows.isEmpty():
        return
    days = [r[0] for r in spark.read.parquet(path).select(SUMMARY_DAY).distinct().collect()]  # a few calendar days
    stored = spark.read.parquet(f"{store_root}/raw").where(F.col(SUMMARY_DAY).isin(days) & (F.col("batch_id") <= batch_id))
    touched_summaries(stored, batch_id).write.mode("overwrite").parquet(f"{store_root}/summaries/batch_id={batch_id}")


def current_summaries(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest summary of every sequence and day."""
    path = f"{store_root}/summaries"
    if not _qualified(spark, path)[1]:
        return day_summaries(_metric_inputs(spark.createDataFrame([], RAW_SCHEMA)))
    versions = spark.read.parquet(path)
    latest = versions.groupBy(_seq().alias("_seq"), SUMMARY_DAY).agg(
        F.max_by(F.struct(*[c for c in versions.columns if c != "batch_id"]), "batch_id").alias("s"))
    return latest.select("s.*")


def stored_snapshots(spark: SparkSession, store_root: str) -> DataFrame:
    """All raw rows of the store."""
    return spark.read.parquet(f"{store_root}/raw").select(*RAW_COLUMNS)


def stream_drift_metrics(spark: SparkSession, raw_path: str, checkpoint: str, store_root: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start a stream over Parquet raw snapshot files under ``raw_path`` that
    keeps the day summaries under ``store_root`` current."""
    use_utc(spark)
    stream = (spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet").parquet(raw_path))
    writer = (stream.writeStream.foreachBatch(lambda rows, batch_id: add_snapshots(rows, store_root, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, store_root: str, computed_at: dt.datetime | None = None) -> DataFrame:
    """Drift metrics of everything that has arrived in the store."""
    return metrics_of_days(current_summaries(spark, store_root), computed_at=computed_at)


def current_route_scores(spark: SparkSession, store_root: str, colors: DataFrame,
                         computed_at: dt.datetime | None = None) -> DataFrame:
    """Route trust scores over the current metrics."""
    return mart_ops.route_scores(current_metrics(spark, store_root), colors, computed_at=computed_at)
