"""Hours in which a route's estimates slip more than they used to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.minutes import seconds_between
from driftwatch.schemas import SEQUENCE_KEY, UPDATE_ORDER

ROUTE = ["route_id", "route_short_name"]
LEAST_DEVIATION = 1e-6


def hourly_changes(eligible: DataFrame) -> DataFrame:
    """Per route and UTC hour, how many estimates changed hands and by how much on average.

    A change is the step from one observation of a sequence to the next on the same date.
    Rows without a route name are left out."""
    day = Window.partitionBy("ingestion_date", *SEQUENCE_KEY).orderBy(*UPDATE_ORDER)
    seconds = seconds_between("estimated_departure", F.lag("estimated_departure").over(day))
    changes = eligible.where(F.col("route_short_name").isNotNull()).select(
        *ROUTE, F.date_trunc("hour", "ingestion_timestamp").alias("hour_start"), seconds.alias("seconds"))
    return (changes.where(F.col("seconds").isNotNull()).groupBy(*ROUTE, "hour_start")
            .agg(F.count("*").alias("update_count"), F.sum("seconds").alias("seconds"))
            .select(*ROUTE, "hour_start", "update_count", (F.col("seconds") / F.col("update_count") / 60).alias("mean_delta_minutes")))


def detect_disruptions(eligible: DataFrame, least_score: float = 3.0) -> DataFrame:
    """Compare each hour of a route with the route's earlier hours.

    ``deviation_score`` is the distance of the hour's mean change from the mean of the
    earlier hours, in their sample standard deviations; it is null with fewer than two
    earlier hours or without any deviation. Later rows never change an earlier hour."""
    earlier = Window.partitionBy(*ROUTE).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)  # one row an hour
    mean = F.col("mean_delta_minutes")
    enough = F.count(mean).over(earlier) >= 2
    scored = hourly_changes(eligible).withColumns({
        "baseline_mean": F.when(enough, F.avg(mean).over(earlier)),
        "baseline_deviation": F.when(enough, F.stddev_samp(mean).over(earlier))})
    score = F.when(F.col("baseline_deviation") >= LEAST_DEVIATION, (mean - F.col("baseline_mean")) / F.col("baseline_deviation"))
    return scored.withColumn("deviation_score", score).withColumn(
        "disrupted", F.coalesce(F.col("deviation_score") >= least_score, F.lit(False)))
