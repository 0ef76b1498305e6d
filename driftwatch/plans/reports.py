"""Exploration and dashboard jobs over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import marts as mart_ops
from driftwatch.operators import reports as R
from driftwatch.plans.pipeline import metrics_from_raw
from driftwatch.session import use_utc
from driftwatch.sources.tables import load_table, store


def _raw(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, root, "departure_snapshots")


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return store(metrics_from_raw(_raw(spark, root)), "drift_metrics")


def overview_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return R.overview_kpis(_raw(spark, root), _metrics(spark, root))


def drift_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return R.drift_histogram(_metrics(spark, root))


def drift_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return R.drift_quantiles(_metrics(spark, root))


def top_drift_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return R.top_drift_routes(_metrics(spark, root))


def top_drift_stops_job(spark: SparkSession, root: str) -> DataFrame:
    return R.top_drift_stops(_metrics(spark, root))


def featured_trip_job(spark: SparkSession, root: str) -> DataFrame:
    return R.featured_trip(_metrics(spark, root))


def trip_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    """History of every measured (stop, trip)."""
    return R.trip_lifecycle(_raw(spark, root), _metrics(spark, root))


def featured_trip_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    """History of the featured sequence's estimate."""
    return R.trip_lifecycle(_raw(spark, root), R.featured_trip(_metrics(spark, root)))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.route_scores(_metrics(spark, root), load_table(spark, root, "route_colors"))


def dashboard_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_kpis(_scores(spark, root))


def dashboard_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_routes(_scores(spark, root))


def route_trust_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return R.route_trust_cards(_scores(spark, root))


def dashboard_stops_job(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_stops(mart_ops.stop_scores(_metrics(spark, root)))


def dashboard_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_heatmap(mart_ops.route_stop_heatmap(_metrics(spark, root)))


REPORT_SCHEMA = "section string, position int, label string, value double"


def _section(df: DataFrame, section: str, position, label, value) -> DataFrame:
    return df.select(F.lit(section).alias("section"), position.cast("int").alias("position"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"))


def explore_drift_report(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """The exploration run in long form (section, position, label, value):
    headline figures, the drift histogram, exact quantiles, the worst routes
    and stops by p90 drift, and the featured trip's estimate history."""
    kpis = R.overview_kpis(raw, metrics)
    kpi_cols = kpis.columns
    kpi_long = kpis.unpivot([], kpi_cols, "label", "value").withColumn(
        "position", F.array_position(F.array(*[F.lit(c) for c in kpi_cols]), F.col("label")))
    quant = R.drift_quantiles(metrics).unpivot([], ["median_drift", "p90_drift"], "label", "value")
    hist = R.drift_histogram(metrics)
    routes = R.top_drift_routes(metrics)
    stops = R.top_drift_stops(metrics)
    life = R.trip_lifecycle(raw, R.featured_trip(metrics))
    parts = [
        _section(kpi_long, "overview", F.col("position"), F.col("label"), F.col("value")),
        _section(quant, "quantiles", F.lit(1), F.col("label"), F.col("value")),
        _section(hist, "histogram", F.col("bin"),
                 F.format_string("%.2f-%.2f", "bin_start", "bin_end"), F.col("trip_count")),
        _section(routes, "top_routes_p90", F.col("rank"), F.col("route_short_name"),
                 F.col("p90_drift_minutes")),
        _section(stops, "top_stops_p90", F.col("rank"), F.col("label"), F.col("p90_drift_minutes")),
        _section(life, "featured_trip_offset", F.col("seq"),
                 F.date_format("ingestion_timestamp", "yyyy-MM-dd HH:mm:ss"),
                 F.col("offset_from_schedule_minutes")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explore_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    return explore_drift_report(_raw(spark, root), _metrics(spark, root))


def dashboard_preview(route_scores: DataFrame, stop_scores: DataFrame,
                      heatmap: DataFrame) -> DataFrame:
    """The dashboard run in long form: headline figures, then the route,
    stop and heatmap tables keyed by their display labels and trust scores."""
    kpis = R.dashboard_kpis(route_scores)
    cols = kpis.columns
    kpi_long = kpis.unpivot([], cols, "label", "value").withColumn(
        "position", F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("label")))
    routes = R.dashboard_routes(route_scores)
    stops = R.dashboard_stops(stop_scores)
    cells = R.dashboard_heatmap(heatmap)
    parts = [
        _section(kpi_long, "kpis", F.col("position"), F.col("label"), F.col("value")),
        _section(routes, "routes", F.col("position"),
                 F.coalesce("route_short_name", "route_id"), F.col("eta_trust_score")),
        _section(stops, "stops", F.col("position"), F.col("stop_label"), F.col("eta_trust_score")),
        _section(cells, "heatmap", F.col("position"),
                 F.concat_ws(" @ ", "route_short_name", "stop_label"), F.col("p90_drift_minutes")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_preview_job(spark: SparkSession, root: str) -> DataFrame:
    metrics = _metrics(spark, root)
    colors = load_table(spark, root, "route_colors")
    return dashboard_preview(mart_ops.route_scores(metrics, colors), mart_ops.stop_scores(metrics),
                             mart_ops.route_stop_heatmap(metrics))
