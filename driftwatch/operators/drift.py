"""Per-sequence drift metrics: how far and how often an ETA moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.keys import sha256_key
from driftwatch.functions.minutes import minutes_between, seconds_between
from driftwatch.operators.sequences import ordered_sequences
from driftwatch.operators.summaries import combine_days, day_summaries
from driftwatch.schemas import METRIC_COLUMNS, SEQUENCE_KEY, UPDATE_ORDER


def run_time(computed_at: dt.datetime | None) -> Column:
    """The stamp for computed-at columns: a fixed time, or the query's start."""
    if computed_at is None:
        return F.current_timestamp()
    return F.lit(computed_at).cast("timestamp")


def _minutes(seconds: str | Column) -> Column:
    return (F.col(seconds) if isinstance(seconds, str) else seconds) / F.lit(60.0)


def drift_metrics(eligible: DataFrame, min_updates: int = 2,
                  key_cols: list[str] | None = None,
                  computed_at: dt.datetime | None = None) -> DataFrame:
    """One row per prediction sequence observed at least ``min_updates`` times.

    ``eligible`` has the staged rows of the sequences. Range drift is the latest
    minus the earliest estimate; net drift the last minus the first; total
    movement the sum of absolute changes; volatility the sample standard
    deviation of the schedule offset. Stop attributes are per-column maxima;
    ``is_station`` is true when any row says so.
    """
    key_cols = key_cols or SEQUENCE_KEY
    return metrics_of_days(day_summaries(eligible, key_cols), min_updates, key_cols, computed_at)


def metrics_of_days(summaries: DataFrame, min_updates: int = 2, key_cols: list[str] | None = None,
                    computed_at: dt.datetime | None = None) -> DataFrame:
    """``drift_metrics`` from day summaries.

    Sums are of whole seconds, so means and deviations do not depend on row order."""
    key_cols = key_cols or SEQUENCE_KEY
    n = F.col("n")
    squares = F.col("offset_squares") * n - F.col("offset_sum").cast("decimal(38,0)") * F.col("offset_sum")
    return combine_days(summaries, key_cols).where(n >= min_updates).withColumns({
        "first_ingestion_date": F.col("first_date"), "last_ingestion_date": F.col("last_date"),
        "first_ingestion_timestamp": F.col("first_seen"), "last_ingestion_timestamp": F.col("last_seen"),
        "metric_key": sha256_key("first_date", "stop_id", "trip_id", "route_id", "route_short_name"),
        "scheduled_departure": F.col("first.scheduled_departure"),
        "first_estimated_departure": F.col("first.estimated_departure"),
        "last_estimated_departure": F.col("last_estimate"),
        "min_estimated_departure": F.col("min_estimate"), "max_estimated_departure": F.col("max_estimate"),
        "avg_estimate_offset_minutes": _minutes(F.col("offset_sum") / n),
        "min_estimate_offset_minutes": _minutes("min_offset"), "max_estimate_offset_minutes": _minutes("max_offset"),
        "drift_minutes": _minutes(seconds_between("max_estimate", "min_estimate")),
        "net_drift_minutes": _minutes(seconds_between("last_estimate", "first.estimated_departure")),
        "update_count": n, "monotonicity_violation_count": F.col("violations"),
        "max_forward_jump_minutes": _minutes("forward"), "max_backward_jump_minutes": _minutes("backward"),
        "absolute_eta_movement_minutes": _minutes("movement"),
        "prediction_volatility_minutes": F.when(n > 1, _minutes(F.sqrt(squares.cast("double") / (n * (n - 1))))),
        "avg_time_to_departure_minutes": _minutes(F.col("lead_sum") / n),
        "min_time_to_departure_minutes": _minutes("min_lead"), "max_time_to_departure_minutes": _minutes("max_lead"),
        "metric_computed_at": run_time(computed_at),
    }).select(*METRIC_COLUMNS)


def drift_metrics_basic(raw: DataFrame, min_snapshots: int = 2) -> DataFrame:
    """Narrow drift metrics straight from raw rows, repeats kept.

    Rows need stop, trip, schedule and estimate; sequences are keyed and
    ordered as in ``eta_updates``. Whole seconds throughout: a violation is an
    estimate earlier than the previous one in whole seconds.
    """
    rows = raw.select("run_id", "ingestion_timestamp", "ingestion_date", "stop_id", "stop_name", "trip_id", "route_id",
                      "route_short_name", F.col("scheduledDeparture").alias("scheduled_departure"),
                      F.col("estimatedDeparture").alias("estimated_departure")).dropna(
        subset=["stop_id", "trip_id", "scheduled_departure", "estimated_departure"])
    days = day_summaries(rows, attrs=["stop_name"], whole_seconds=True)
    return combine_days(days, attrs=["stop_name"], whole_seconds=True).where(F.col("n") >= min_snapshots).select(
        "first_seen", "last_seen", "stop_id", "stop_name", "trip_id", "route_id", "route_short_name",
        F.col("first.scheduled_departure").alias("scheduledDeparture"), F.col("first.estimated_departure").alias("first_eta"),
        F.col("last_estimate").alias("last_eta"), F.col("min_estimate").alias("min_eta"), F.col("max_estimate").alias("max_eta"),
        _minutes(seconds_between("max_estimate", "min_estimate")).alias("drift_minutes"),
        F.col("n").alias("update_count"), F.col("violations").alias("monotonicity_violations"),
        _minutes("forward").alias("max_forward_jump_minutes"), _minutes("backward").alias("max_backward_jump_minutes"),
        _minutes(F.col("lead_sum") / F.col("n")).alias("avg_time_to_departure_minutes"),
        _minutes("min_lead").alias("min_time_to_departure_minutes"), _minutes("max_lead").alias("max_time_to_departure_minutes"))


SERVICE_DATE_KEY = ["ingestion_date", *SEQUENCE_KEY]


def accuracy_by_lead_time(eligible: DataFrame, step_minutes: int = 5) -> DataFrame:
    """How far estimates still are from the final one, per route and lead time.

    Every observation but the last of its sequence (split by observation date)
    counts, in whole-second minutes; lead times are rounded down to
    ``step_minutes``. Unnamed routes are left out; quantiles are exact.
    """
    seq = ordered_sequences(eligible, SERVICE_DATE_KEY, UPDATE_ORDER, lasts={"final": "estimated_departure"},
                            position_col="position", size_col="observations")
    error = minutes_between("final", "estimated_departure")
    rows = seq.where((F.col("position") < F.col("observations")) & F.col("route_short_name").isNotNull()).select(
        "route_id", "route_short_name",
        (F.floor(F.col("time_to_departure_minutes") / step_minutes) * step_minutes).cast("int").alias("lead_minutes"),
        error.alias("error"), F.abs(error).alias("size"))
    return rows.groupBy("route_id", "route_short_name", "lead_minutes").agg(
        F.count(F.lit(1)).alias("observation_count"), F.avg("error").alias("mean_error_minutes"),
        F.avg("size").alias("mean_absolute_error_minutes"),
        F.percentile("size", 0.5).alias("p50_absolute_error_minutes"),
        F.percentile("size", 0.9).alias("p90_absolute_error_minutes"),
        F.avg((F.col("size") >= 3).cast("double")).alias("share_moved_3plus"))
