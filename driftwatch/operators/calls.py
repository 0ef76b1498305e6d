"""Calls: one trip's departure from one stop, as the feed last saw it.

The feed has no actual departure times. A real-time estimate seen shortly before the
bus was due, or later, stands in for one; such calls are measured. All reports start
from one row per call, reduced before it is shuffled, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.minutes import seconds_between

CALL = ["stop_id", "trip_id", "scheduled_departure"]

EARLY_SECONDS, LATE_SECONDS = -60, 300
RUN_GAP_SECONDS = 3600


def _minutes(count: int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def final_sightings(raw: DataFrame) -> DataFrame:
    """One row per call with an estimate: its latest sighting that has one.

    Of sightings at one time the latest estimate counts, then real-time ones, then the
    smallest route and source stop. ``last_seen_at`` also counts sightings without an
    estimate; ``measured`` tells whether the estimate stands for the departure."""
    seen = raw.select("stop_id", "trip_id", F.col("scheduledDeparture").alias("scheduled_departure"),
                      F.col("estimatedDeparture").alias("estimated_departure"), F.col("isRealTime").alias("is_real_time"),
                      "ingestion_timestamp", "route_id", "source_stop_id").dropna(subset=CALL)
    labels = [x for c in ("route_id", "source_stop_id") for x in (F.isnull(c), F.col(c))]
    order = F.struct(-F.unix_micros("ingestion_timestamp"), -F.unix_micros("estimated_departure"),
                     F.when(F.col("is_real_time"), 0).when(~F.col("is_real_time"), 1).otherwise(2), *labels)
    final = F.struct("estimated_departure", "is_real_time", "ingestion_timestamp", "route_id", "source_stop_id")
    calls = seen.groupBy(*CALL).agg(
        F.max("ingestion_timestamp").alias("last_seen_at"),
        F.min_by(final, F.when(F.isnotnull("estimated_departure"), order)).alias("final"))
    due = F.least("scheduled_departure", "estimated_departure")
    return calls.where("final IS NOT NULL").select(*CALL, "last_seen_at", "final.*").withColumn(
        "measured", F.coalesce("is_real_time", F.lit(False)) & (F.col("ingestion_timestamp") >= due - _minutes(5)))


def schedule_adherence(raw: DataFrame) -> DataFrame:
    """Per service day and route: calls, and how many of the measured ones left more
    than a minute early, more than five minutes late, or on time."""
    late_by = F.when(F.col("measured"), seconds_between("estimated_departure", "scheduled_departure"))
    calls = final_sightings(raw).select(F.to_date("scheduled_departure").alias("service_date"), "route_id", late_by.alias("s"))
    counted = calls.groupBy("service_date", "route_id").agg(
        F.count("*").alias("call_count"), F.count("s").alias("measured_count"),
        F.count_if(F.col("s") < EARLY_SECONDS).alias("early_count"),
        F.count_if(F.col("s").between(EARLY_SECONDS, LATE_SECONDS)).alias("on_time_count"),
        F.count_if(F.col("s") > LATE_SECONDS).alias("late_count"),
        (F.avg("s") / 60).alias("mean_deviation_minutes"))
    share = F.try_divide("on_time_count", "measured_count").alias("on_time_share")
    return counted.select(*counted.columns[:-1], share, "mean_deviation_minutes")


def poll_timeline(raw: DataFrame) -> DataFrame:
    """Each stop's polls, and for each call the moments (``sign``) between which it
    may be missing from them: its last sighting (-1) and three minutes before it was due (1)."""
    horizon = F.col("estimated_departure") - _minutes(3)
    call = F.struct(*CALL, "source_stop_id", "route_id", "is_real_time", "last_seen_at", "estimated_departure")
    ends = F.explode(F.array(F.struct(F.col("last_seen_at").alias("at"), F.lit(-1).alias("sign")),
                             F.struct(horizon.alias("at"), F.lit(1).alias("sign")))).alias("end")
    moments = (final_sightings(raw).where(F.col("last_seen_at") < horizon)
               .select("source_stop_id", call.alias("call"), ends).select("source_stop_id", "call", "end.*", F.lit(0).alias("polls")))
    polls = raw.select("source_stop_id", F.col("ingestion_timestamp").alias("at")).distinct().withColumn("polls", F.lit(1))
    return polls.unionByName(moments, allowMissingColumns=True).withColumn("day", F.to_date("at"))


def vanished_departures(timeline: DataFrame, least_polls: int = 2) -> DataFrame:
    """Calls missing from at least ``least_polls`` polls of their stop that came after
    their last sighting and three minutes or more before they were due.

    ``timeline`` is a ``poll_timeline`` and is read twice. Polls up to a moment are
    counted once per stop and day; a call misses those up to its later moment less those
    up to its earlier one. So calls and polls never meet in pairs.
    """
    so_far = F.sum("polls").over(Window.partitionBy("source_stop_id", "day").orderBy("at"))  # equal times included
    earlier = Window.partitionBy("source_stop_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy("source_stop_id", "day").agg(F.sum("polls").alias("n")).select(
        "source_stop_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    missed = F.sum(F.col("sign") * (F.col("before") + F.col("so_far"))).alias("missed_polls")
    counted = (timeline.withColumn("so_far", so_far).where("call IS NOT NULL").join(days, ["source_stop_id", "day"])
               .groupBy("call").agg(missed).where(F.col("missed_polls") >= least_polls).select("call.*", "missed_polls"))
    return counted.select(*CALL, "source_stop_id", "route_id", "is_real_time", "last_seen_at",
                          F.col("estimated_departure").alias("last_estimated_departure"), "missed_polls",
                          (seconds_between("estimated_departure", "last_seen_at") / 60).alias("minutes_missing"))


def headway_regularity(raw: DataFrame) -> DataFrame:
    """Per route and stop: planned and actual gaps between buses, the mean wait of
    riders who turn up at random, and the share of buses bunched with the one before.

    Gaps count within runs, which end where the timetable pauses for over an hour.
    Actual gaps follow the order in which buses left. A gap under a quarter of the mean
    planned one is bunched."""
    place = ["route_id", "stop_id"]
    calls = final_sightings(raw).where("measured AND route_id IS NOT NULL").select(
        *place, F.col("scheduled_departure").alias("planned"), F.col("estimated_departure").alias("actual"))
    by_plan = Window.partitionBy(*place).orderBy("planned")
    gap = seconds_between("planned", F.lag("planned").over(by_plan))
    runs = (calls.withColumn("gap", gap).withColumn("starts", F.coalesce(F.col("gap") > RUN_GAP_SECONDS, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts").over(by_plan.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("planned_gap", F.when(F.col("starts") == 0, F.col("gap"))))
    in_run = Window.partitionBy(*place, "run").orderBy("actual")
    everywhere = Window.partitionBy(*place)
    gaps = runs.withColumn("actual_gap", seconds_between("actual", F.lag("actual").over(in_run))).withColumns({
        "planned_sum": F.sum("planned_gap").over(everywhere), "planned_count": F.count("planned_gap").over(everywhere)})

    def wait(name: str) -> Column:
        return F.try_divide(F.sum(F.col(name) * F.col(name)), 120 * F.sum(name))

    bunched = F.col("actual_gap") * 4 * F.col("planned_count") < F.col("planned_sum")
    found = gaps.groupBy(*place).agg(
        F.count("actual_gap").alias("headway_count"), (F.avg("planned_gap") / 60).alias("mean_scheduled_headway_minutes"),
        wait("planned_gap").alias("scheduled_wait_minutes"), wait("actual_gap").alias("actual_wait_minutes"),
        F.count_if(bunched).alias("bunched")).where("headway_count > 0")
    return found.select(*found.columns[:-1], (F.col("actual_wait_minutes") - F.col("scheduled_wait_minutes")).alias("excess_wait_minutes"),
                        (F.col("bunched") / F.col("headway_count")).alias("bunched_share"))
