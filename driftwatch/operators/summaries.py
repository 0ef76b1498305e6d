"""Day summaries of prediction sequences, and their combination.

The drift of a sequence depends on the order of its observations, which may arrive
late and in any number. A summary holds what one UTC day of one sequence adds: sums,
extremes, and the first and last estimate. Ordered by day, neighbouring summaries
combine exactly, the step from one day's last estimate to the next day's first
included. So rows are read once and never joined back, no task holds a whole
sequence, and new rows only renew the summaries of their own days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.minutes import seconds_between
from driftwatch.schemas import SEQUENCE_KEY, STOP_ATTRS, UPDATE_ORDER

SUMMARY_DAY = "observed_day"


def _step(later: Column, earlier: Column, whole_seconds: bool) -> dict[str, Column]:
    """What a change of estimate adds; a missing side adds nothing."""
    seconds = seconds_between(later, earlier)
    back, ahead = (seconds < 0, seconds > 0) if whole_seconds else (later < earlier, later > earlier)
    return {"violations": F.when(back, 1).otherwise(0), "forward": F.when(ahead, seconds).otherwise(0),
            "backward": F.when(back, -seconds).otherwise(0), "movement": F.coalesce(F.abs(seconds), F.lit(0))}


def day_summaries(eligible: DataFrame, key_cols: list[str] = SEQUENCE_KEY, attrs: list[str] = STOP_ATTRS,
                  whole_seconds: bool = False) -> DataFrame:
    """One row per sequence and UTC day of observation.

    ``eligible`` holds staged rows with stop, trip, schedule and estimate. Null keys are
    equal. ``whole_seconds`` compares estimates without their fractions. Rows that have
    their ``SUMMARY_DAY`` and lie together by it and the key are not shuffled again.
    """
    order, est = F.struct(*UPDATE_ORDER), F.col("estimated_departure")
    day = Window.partitionBy(*key_cols, SUMMARY_DAY).orderBy(*UPDATE_ORDER)
    if SUMMARY_DAY not in eligible.columns:
        eligible = eligible.withColumn(SUMMARY_DAY, F.to_date("ingestion_timestamp"))
    rows = eligible.withColumn("_previous", F.lag(est).over(day))
    step = _step(est, F.col("_previous"), whole_seconds)
    offset, lead = seconds_between(est, "scheduled_departure"), seconds_between(est, "ingestion_timestamp")
    return rows.groupBy(*key_cols, SUMMARY_DAY).agg(
        F.min("ingestion_date").alias("first_date"), F.max("ingestion_date").alias("last_date"),
        F.min("ingestion_timestamp").alias("first_seen"), F.max("ingestion_timestamp").alias("last_seen"),
        *[F.max(c).alias(c) for c in attrs if c not in key_cols],
        F.min_by(F.struct("scheduled_departure", "estimated_departure"), order).alias("first"),
        F.max_by(est, order).alias("last_estimate"),
        F.min(est).alias("min_estimate"), F.max(est).alias("max_estimate"), F.count("*").alias("n"),
        F.sum(offset).alias("offset_sum"), F.sum((offset * offset).cast("decimal(38,0)")).alias("offset_squares"),
        F.min(offset).alias("min_offset"), F.max(offset).alias("max_offset"),
        F.sum(lead).alias("lead_sum"), F.min(lead).alias("min_lead"), F.max(lead).alias("max_lead"),
        F.sum(step["violations"]).alias("violations"), F.max(step["forward"]).alias("forward"),
        F.max(step["backward"]).alias("backward"), F.sum(step["movement"]).alias("movement"))


def combine_days(summaries: DataFrame, key_cols: list[str] = SEQUENCE_KEY, attrs: list[str] = STOP_ATTRS,
                 whole_seconds: bool = False) -> DataFrame:
    """One row per sequence from its day summaries, with the same columns but the day."""
    days = summaries.withColumn("_before", F.lag("last_estimate").over(Window.partitionBy(*key_cols).orderBy(SUMMARY_DAY)))
    step = _step(F.col("first.estimated_departure"), F.col("_before"), whole_seconds)

    def total(name: str) -> Column:
        return F.sum(name).alias(name)

    def least(name: str) -> Column:
        return F.min(name).alias(name)

    def most(name: str) -> Column:
        return F.max(name).alias(name)

    return days.groupBy(*key_cols).agg(
        least("first_date"), most("last_date"), least("first_seen"), most("last_seen"),
        *[most(c) for c in attrs if c not in key_cols],
        F.min_by("first", SUMMARY_DAY).alias("first"), F.max_by("last_estimate", SUMMARY_DAY).alias("last_estimate"),
        least("min_estimate"), most("max_estimate"), total("n"), total("offset_sum"), total("offset_squares"),
        least("min_offset"), most("max_offset"), total("lead_sum"), least("min_lead"), most("max_lead"),
        F.sum(F.col("violations") + step["violations"]).alias("violations"),
        F.max(F.greatest("forward", step["forward"])).alias("forward"),
        F.max(F.greatest("backward", step["backward"])).alias("backward"),
        F.sum(F.col("movement") + step["movement"]).alias("movement"))
