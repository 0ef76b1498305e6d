"""Summary and trust marts rolled up from per-sequence drift metrics.

Every mart is a grouped aggregate over the metrics table, whose row count is
one per prediction sequence. Aggregates are partial (combined map-side) and the
three percentiles of one column come from a single ``percentile_approx`` call
with an array of fractions, so a hot route or stop is reduced before it is
shuffled. Colours are joined after aggregation, so repeated colour rows never
multiply counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.trust import trust_columns
from driftwatch.operators.colors import attach_colors_exact, attach_colors_longest_match
from driftwatch.operators.drift import run_time
from driftwatch.schemas import STOP_ATTRS

# Percentile sketch accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000

# Drift thresholds (minutes) for the share-of-trips columns.
DRIFT_SHARE_THRESHOLDS = [2, 5, 10]

PROFILE_COLUMNS = [
    "observed_trip_count", "avg_drift_minutes", "p50_drift_minutes", "p90_drift_minutes",
    "p95_drift_minutes", "avg_update_count", "avg_monotonicity_violation_count",
    "pct_trips_drift_ge_2_min", "pct_trips_drift_ge_5_min", "pct_trips_drift_ge_10_min",
]
TRUST_COLUMNS = ["eta_trust_score", "suggested_buffer_minutes", "eta_trust_label", "student_guidance"]
ROUTE_COLUMNS = ["route_id", "route_short_name", "route_group_name", "hex_color", "text_hex_color"]


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def profile_aggs(fractions=(0.5, 0.9, 0.95), shares: bool = True) -> list[Column]:
    """The drift profile: trip count, mean drift, drift percentiles (packed in
    one ``_pct`` array), mean updates and violations, and shares of trips with
    drift of at least 2, 5 and 10 minutes."""
    aggs = [
        F.count(F.lit(1)).alias("observed_trip_count"),
        F.avg("drift_minutes").alias("avg_drift_minutes"),
        F.percentile_approx("drift_minutes", list(fractions), PERCENTILE_ACCURACY).alias("_pct"),
        F.avg("update_count").alias("avg_update_count"),
        F.avg("monotonicity_violation_count").alias("avg_monotonicity_violation_count"),
    ]
    if shares:
        for t in DRIFT_SHARE_THRESHOLDS:
            aggs.append(_share(F.col("drift_minutes") >= t).alias(f"pct_trips_drift_ge_{t}_min"))
    return aggs


def _unpack_percentiles(df: DataFrame, fractions=(0.5, 0.9, 0.95)) -> DataFrame:
    names = {0.5: "p50_drift_minutes", 0.9: "p90_drift_minutes", 0.95: "p95_drift_minutes"}
    return df.withColumns({names[f]: F.col("_pct")[i] for i, f in enumerate(fractions)}).drop("_pct")


def _stop_attr_aggs(attrs: list[str] = STOP_ATTRS) -> list[Column]:
    return [F.max(c).alias(c) for c in attrs]


def daily_stop_summary(metrics: DataFrame) -> DataFrame:
    """Drift profile per (service day, boarding point) with stop attributes.
    The service day is the sequence's first observation date."""
    agg = (metrics.withColumn("service_date", F.col("first_ingestion_date"))
           .groupBy("service_date", "stop_id")
           .agg(*_stop_attr_aggs(), *profile_aggs()))
    return _unpack_percentiles(agg).select("service_date", "stop_id", *STOP_ATTRS, *PROFILE_COLUMNS)


def daily_route_summary(metrics: DataFrame, colors: DataFrame) -> DataFrame:
    """Drift profile per (service day, route id, route name) with the colours
    listed for exactly that name; routes without a name stay."""
    agg = (metrics.withColumn("service_date", F.col("first_ingestion_date"))
           .groupBy("service_date", "route_id", "route_short_name")
           .agg(*profile_aggs()))
    agg = _unpack_percentiles(agg)
    return attach_colors_exact(agg, colors).select("service_date", *ROUTE_COLUMNS, *PROFILE_COLUMNS)


def _route_profiles(metrics: DataFrame) -> DataFrame:
    agg = (metrics.where(F.col("route_short_name").isNotNull())
           .groupBy("route_id", "route_short_name")
           .agg(*profile_aggs(),
                F.avg("net_drift_minutes").alias("avg_net_drift_minutes"),
                _share(F.col("net_drift_minutes") > 0).alias("pct_trips_ran_late"),
                _share(F.col("net_drift_minutes") < 0).alias("pct_trips_ran_early")))
    agg = _unpack_percentiles(agg)
    return agg.withColumns(trust_columns(F.col("p90_drift_minutes")))


ROUTE_SCORE_COLUMNS = [
    *ROUTE_COLUMNS, *PROFILE_COLUMNS, *TRUST_COLUMNS,
    "avg_net_drift_minutes", "pct_trips_ran_late", "pct_trips_ran_early", "score_computed_at",
]


def route_scores(metrics: DataFrame, colors: DataFrame, per_name: bool = False,
                 computed_at: dt.datetime | None = None) -> DataFrame:
    """Trust score per route from the p90 of its trips' drift.

    Metrics with a route name are grouped by (route id, route name). By
    default one row is kept per route id (null ids together): the name whose
    best colour group is longest, ties by route name, group and colours. With
    ``per_name=True`` every (route id, route name) keeps its own row.
    """
    scored = _route_profiles(metrics)
    if per_name:
        colored = attach_colors_longest_match(scored, colors, per=["route_id", "route_short_name"])
    else:
        colored = attach_colors_longest_match(scored, colors, per=["route_id"],
                                              tie_cols=["route_short_name"])
    return colored.withColumn("score_computed_at", run_time(computed_at)).select(*ROUTE_SCORE_COLUMNS)


def stop_scores(metrics: DataFrame, computed_at: dt.datetime | None = None) -> DataFrame:
    """Trust score per boarding point, with stop attributes and drift profile."""
    agg = metrics.groupBy("stop_id").agg(*_stop_attr_aggs(), *profile_aggs())
    agg = _unpack_percentiles(agg).withColumns(trust_columns(F.col("p90_drift_minutes")))
    return agg.withColumn("score_computed_at", run_time(computed_at)).select(
        "stop_id", *STOP_ATTRS, *PROFILE_COLUMNS, *TRUST_COLUMNS, "score_computed_at")


HEATMAP_STOP_ATTRS = STOP_ATTRS[:7]


def route_stop_heatmap(metrics: DataFrame, computed_at: dt.datetime | None = None) -> DataFrame:
    """Trust per (route, boarding point) in long form for a heatmap: count,
    mean drift, p50 and p90, mean updates and violations, score, buffer, label."""
    agg = (metrics.where(F.col("route_short_name").isNotNull() & F.col("stop_id").isNotNull())
           .groupBy("route_id", "route_short_name", "stop_id")
           .agg(*_stop_attr_aggs(HEATMAP_STOP_ATTRS), *profile_aggs((0.5, 0.9), shares=False)))
    agg = _unpack_percentiles(agg, (0.5, 0.9))
    trust = trust_columns(F.col("p90_drift_minutes"))
    trust.pop("student_guidance")
    return agg.withColumns(trust).withColumn("score_computed_at", run_time(computed_at)).select(
        "route_id", "route_short_name", "stop_id", *HEATMAP_STOP_ATTRS,
        "observed_trip_count", "avg_drift_minutes", "p50_drift_minutes", "p90_drift_minutes",
        "avg_update_count", "avg_monotonicity_violation_count",
        "eta_trust_score", "suggested_buffer_minutes", "eta_trust_label", "score_computed_at")
