"""Exploration and dashboard reports over drift metrics and trust marts.

Every report is an aggregate, a top-k or a lookup; none brings rows to the
driver. Global orderings for a 1-based ``position`` run on results that are
bounded by the transit network (routes, stops, route × stop cells) or by a
top-k limit, never on raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.minutes import exact_minutes_between
from driftwatch.functions.trust import score_trust_display
from driftwatch.operators.marts import PERCENTILE_ACCURACY
from driftwatch.operators.sequences import ordered_sequences


def _ranked(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based place in ``order`` (use on bounded results only)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# --- exploration ------------------------------------------------------------------

def overview_kpis(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row of headline figures: measured sequences, distinct routes and
    stops, approximate median and p90 drift, raw rows and ingest runs. Fails
    when there are no metric rows."""
    m = metrics.agg(
        F.count(F.lit(1)).alias("observed_trip_metrics"),
        F.count_distinct("route_short_name").alias("observed_routes"),
        F.count_distinct("stop_id").alias("observed_stops"),
        F.percentile_approx("drift_minutes", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"),
    ).withColumn("_k", F.lit(1))
    r = raw.agg(
        F.count(F.lit(1)).alias("raw_snapshot_rows"),
        F.count_distinct("run_id").alias("ingestion_runs"),
    ).withColumn("_k", F.lit(1))
    out = m.join(r, "_k")
    # A filter stays in the plan whichever columns are read later.
    measured = F.when(F.col("observed_trip_metrics") == 0, F.raise_error(
        F.lit("no drift metrics: run the metrics job first")).cast("boolean")).otherwise(F.lit(True))
    return out.where(measured).select(
        "observed_trip_metrics", "observed_routes", "observed_stops",
        F.col("_p")[0].alias("median_drift"), F.col("_p")[1].alias("p90_drift"),
        "raw_snapshot_rows", "ingestion_runs")


def drift_histogram(metrics: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins from the smallest to the largest drift; the last bin
    also holds the maximum; empty bins appear with 0."""
    bounds = metrics.agg(F.min("drift_minutes").alias("lo"), F.max("drift_minutes").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))).withColumn("_k", F.lit(1))
    # ``bounds`` is one row, so broadcasting it is bounded by construction.
    tagged = metrics.select("drift_minutes").withColumn("_k", F.lit(1)).join(F.broadcast(bounds), "_k")
    raw_bin = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.floor((F.col("drift_minutes") - F.col("lo")) / F.col("w")).cast("int") + 1)
    # The division may round across an edge; the edges as reported decide.
    start, end = F.col("lo") + (F.col("bin") - 1) * F.col("w"), F.col("lo") + F.col("bin") * F.col("w")
    settled = (F.when(F.col("drift_minutes") < start, F.col("bin") - 1)
               .when((F.col("drift_minutes") >= end) & (F.col("w") > 0), F.col("bin") + 1).otherwise(F.col("bin")))
    counts = (tagged.withColumn("bin", raw_bin)
              .withColumn("bin", F.greatest(F.lit(1), F.least(settled, F.lit(bins))))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("trip_count")))
    grid = (metrics.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .withColumn("_k", F.lit(1)).join(F.broadcast(bounds), "_k"))
    w = F.coalesce(F.col("w"), F.lit(0.0))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * w).alias("bin_end"),
                    F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count")))


def drift_quantiles(metrics: DataFrame) -> DataFrame:
    """Exact, linearly interpolated median and 90th percentile of drift. The
    aggregation buffer holds one count per distinct drift value."""
    p = F.percentile("drift_minutes", [0.5, 0.9])
    return metrics.agg(p.alias("_p")).select(
        F.col("_p")[0].alias("median_drift"), F.col("_p")[1].alias("p90_drift"))


def top_drift_routes(metrics: DataFrame, min_trips: int = 2, top_n: int = 15) -> DataFrame:
    """Route names whose trips drift most at the 90th percentile."""
    agg = (metrics.where(F.col("route_short_name").isNotNull())
           .groupBy("route_short_name")
           .agg(F.count(F.lit(1)).alias("observed_trips"),
                F.avg("drift_minutes").alias("avg_drift_minutes"),
                F.percentile_approx("drift_minutes", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"),
                F.avg("update_count").alias("avg_update_count"))
           .where(F.col("observed_trips") >= min_trips)
           .withColumns({"p50_drift_minutes": F.col("_p")[0], "p90_drift_minutes": F.col("_p")[1]}))
    order = [F.col("p90_drift_minutes").desc(), F.col("observed_trips").desc(),
             F.col("route_short_name").asc()]
    top = agg.orderBy(*order).limit(top_n)
    return _ranked(top, order).select(
        "rank", "route_short_name", "observed_trips", "avg_drift_minutes",
        "p50_drift_minutes", "p90_drift_minutes", "avg_update_count")


def stop_label(display: str | None, name: str, stop_id: str) -> F.Column:
    """Readable stop label: first non-empty of the given columns, else 'Unknown stop'."""
    cols = [c for c in (display, name, stop_id) if c]
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in cols], F.lit("Unknown stop"))


def top_drift_stops(metrics: DataFrame, min_trips: int = 2, top_n: int = 15) -> DataFrame:
    """Boarding points whose trips drift most at the 90th percentile."""
    agg = (metrics.groupBy("stop_id", "stop_name")
           .agg(F.count(F.lit(1)).alias("observed_trips"),
                F.avg("drift_minutes").alias("avg_drift_minutes"),
                F.percentile_approx("drift_minutes", 0.9, PERCENTILE_ACCURACY).alias("p90_drift_minutes"))
           .where(F.col("observed_trips") >= min_trips))
    order = [F.col("p90_drift_minutes").desc(), F.col("observed_trips").desc(),
             F.col("stop_id").asc()]
    top = agg.orderBy(*order).limit(top_n)
    return _ranked(top, order).select(
        "rank", "stop_id", "stop_name", stop_label(None, "stop_name", "stop_id").alias("label"),
        "observed_trips", "avg_drift_minutes", "p90_drift_minutes")


def featured_trip(metrics: DataFrame, route_contains: str | None = None,
                  min_updates: int = 5) -> DataFrame:
    """The one sequence to feature: largest drift, then most updates, among
    sequences with enough updates on a matching route (case-sensitive); when
    none qualifies, the same order over all sequences."""
    candidate = F.col("update_count") >= min_updates
    if route_contains is not None:
        candidate = candidate & F.coalesce(
            F.col("route_short_name").contains(route_contains), F.lit(False))
    top = (metrics.withColumn("_cand", F.coalesce(candidate, F.lit(False)))
           .orderBy(F.col("_cand").desc(), F.col("drift_minutes").desc(),
                    F.col("update_count").desc(), F.col("metric_key").asc())
           .limit(1))
    return top.select(
        "metric_key", "stop_id", "trip_id", "route_id", "route_short_name", "drift_minutes",
        "update_count",
        F.coalesce(F.col("route_short_name"), F.lit("Unknown route")).alias("route_label"),
        F.coalesce(F.col("stop_name"), F.col("stop_id")).alias("stop_label"))


LIFECYCLE_COLUMNS = [
    "stop_id", "trip_id", "seq", "ingestion_timestamp", "estimatedDeparture",
    "scheduledDeparture", "minutesTillDeparture", "offset_from_schedule_minutes",
    "time_before_eta_minutes", "final_eta", "final_offset_minutes",
]


def trip_lifecycle(raw: DataFrame, pairs: DataFrame, stored: bool = True) -> DataFrame:
    """Time-ordered estimates for each (stop, trip) in ``pairs``, one per
    observation time (the first by estimate, schedule, run id), with offsets
    in minutes keeping microseconds and the final estimate and offset.

    The sequence step reads the kept points twice (rows and per-bucket
    summaries); by default they are stored once, so the raw scan, the semi
    join and the per-time reduction run a single time."""
    rows = (raw.where(F.col("estimatedDeparture").isNotNull())
            .join(pairs.select("stop_id", "trip_id").distinct(), ["stop_id", "trip_id"], "left_semi"))
    order = F.struct("estimatedDeparture", "scheduledDeparture", "run_id")
    kept = (rows.groupBy("stop_id", "trip_id", "ingestion_timestamp")
            .agg(F.min_by(F.struct("estimatedDeparture", "scheduledDeparture", "minutesTillDeparture"),
                          order).alias("r"))
            .select("stop_id", "trip_id", "ingestion_timestamp", "r.*"))
    kept = kept.withColumns({
        "offset_from_schedule_minutes": exact_minutes_between("estimatedDeparture", "scheduledDeparture"),
        "time_before_eta_minutes": exact_minutes_between("estimatedDeparture", "ingestion_timestamp"),
    })
    if stored:
        from driftwatch.sources.tables import store
        kept = store(kept, "lifecycle_points")
    seq = ordered_sequences(kept, ["stop_id", "trip_id"], ["ingestion_timestamp"],
                            lasts={"final_eta": "estimatedDeparture",
                                   "final_offset_minutes": "offset_from_schedule_minutes"},
                            position_col="seq")
    return seq.select(*LIFECYCLE_COLUMNS)


# --- dashboard ----------------------------------------------------------------------

def dashboard_kpis(route_scores: DataFrame) -> DataFrame:
    """Scored routes, mean trust score and buffer (1 place), mean p90 (2 places)."""
    return route_scores.agg(
        F.count(F.lit(1)).alias("scored_routes"),
        F.round(F.avg("eta_trust_score"), 1).alias("avg_route_trust_score"),
        F.round(F.avg("suggested_buffer_minutes"), 1).alias("avg_suggested_buffer_minutes"),
        F.round(F.avg("p90_drift_minutes"), 2).alias("avg_p90_drift_minutes"),
    )


def dashboard_routes(route_scores: DataFrame) -> DataFrame:
    """Route trust table, least trusted first, with rounded drift figures."""
    order = [F.col("eta_trust_score").asc(), F.col("observed_trip_count").desc(),
             F.col("route_id").asc_nulls_first()]
    return _ranked(route_scores, order, "position").select(
        "position", "route_id", "route_short_name", "route_group_name", "hex_color",
        "text_hex_color", "observed_trip_count", "eta_trust_score", "eta_trust_label",
        "student_guidance", "suggested_buffer_minutes",
        F.round("p50_drift_minutes", 2).alias("p50_drift_minutes"),
        F.round("p90_drift_minutes", 2).alias("p90_drift_minutes"),
        F.round(F.col("pct_trips_drift_ge_5_min") * 100, 1).alias("pct_trips_drift_ge_5_min"))


def route_trust_cards(route_scores: DataFrame) -> DataFrame:
    """Report-card view of route trust: each route's p90 drift as a double,
    with the display score (rounded half to even), a buffer of at least one
    minute, the trust label and its green, amber or red band colour."""
    cards = route_scores.select(
        "route_id", "route_short_name", "hex_color", "text_hex_color", "observed_trip_count",
        F.col("p90_drift_minutes").cast("double").alias("p90_drift_minutes"))
    return score_trust_display(cards)


def dashboard_stops(stop_scores: DataFrame) -> DataFrame:
    """Stop trust table, largest suggested buffer first, with readable labels."""
    order = [F.col("suggested_buffer_minutes").desc(), F.col("observed_trip_count").desc(),
             F.col("stop_id").asc()]
    return _ranked(stop_scores, order, "position").select(
        "position", "stop_id",
        F.coalesce("stop_display_name", "stop_name", "stop_id").alias("stop_label"),
        "observed_trip_count", "eta_trust_score", "eta_trust_label", "student_guidance",
        "suggested_buffer_minutes", F.round("p90_drift_minutes", 2).alias("p90_drift_minutes"))


def dashboard_heatmap(heatmap: DataFrame) -> DataFrame:
    """Labelled route × stop cells, highest rounded p90 first."""
    cells = heatmap.withColumns({
        "p90_drift_minutes": F.round("p90_drift_minutes", 2),
        "avg_drift_minutes": F.round("avg_drift_minutes", 2),
        "stop_label": F.coalesce("stop_display_name", "stop_name", "stop_id"),
    })
    order = [F.col("p90_drift_minutes").desc(), F.col("observed_trip_count").desc(),
             F.col("route_id").asc(), F.col("route_short_name").asc(), F.col("stop_id").asc()]
    return _ranked(cells, order, "position").select(
        "position", "route_id", "route_short_name", "stop_id", "stop_label",
        "observed_trip_count", "avg_drift_minutes", "p90_drift_minutes", "eta_trust_score",
        "eta_trust_label", "suggested_buffer_minutes")
