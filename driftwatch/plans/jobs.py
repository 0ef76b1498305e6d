"""Jobs over a folder of feed tables.

Each job takes a session and the folder holding the feed's Parquet tables
(``departure_snapshots``, ``ingestion_audit``, ``route_colors``, ...), runs one
report or table build, and returns the result as a DataFrame. Jobs whose
output is a stored table publish it first and return it read back by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwatch.operators import colors as colour_ops
from driftwatch.operators import drift as drift_ops
from driftwatch.operators import marts as mart_ops
from driftwatch.operators import sequences as seq_ops
from driftwatch.operators import staging as staging_ops
from driftwatch.plans.pipeline import metrics_from_raw, updates_from_raw
from driftwatch.session import use_utc
from driftwatch.sources.tables import load_table, publish, store


def _raw(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, root, "departure_snapshots")


def _colors(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "route_colors")


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    """Drift metrics, stored once: marts read them in more than one branch
    (profiles and colour candidates), and one row per sequence is far smaller
    than the raw rows they come from."""
    return store(metrics_from_raw(_raw(spark, root)), "drift_metrics")


# --- staging and sequences -------------------------------------------------

def stage_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged snapshots, registered as the ``stage_snapshots`` view."""
    staged = staging_ops.stage_snapshots(_raw(spark, root))
    return publish(staged, "stage_snapshots", kind="view")


def eligible_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged snapshots that can join a prediction sequence."""
    return staging_ops.eligible_snapshots(staging_ops.stage_snapshots(_raw(spark, root)))


def stage_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged audit rows with their hash key."""
    use_utc(spark)
    return staging_ops.stage_audit(load_table(spark, root, "ingestion_audit"))


def stage_route_colors_job(spark: SparkSession, root: str) -> DataFrame:
    """The colour table as staged for the route marts."""
    return staging_ops.stage_route_colors(_colors(spark, root))


def eta_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-observation ETA updates, registered as the ``eta_updates`` view."""
    return publish(updates_from_raw(_raw(spark, root)), "eta_updates", kind="view")


def sequence_endpoints_job(spark: SparkSession, root: str) -> DataFrame:
    """First schedule, first and last estimate and size of every sequence."""
    eligible = staging_ops.eligible_snapshots(staging_ops.stage_snapshots(_raw(spark, root)))
    return seq_ops.sequence_endpoints(eligible)


# --- drift metrics ----------------------------------------------------------

def drift_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-sequence drift metrics, stored as the ``drift_metrics`` table."""
    return publish(metrics_from_raw(_raw(spark, root)), "drift_metrics")


def drift_metrics_basic_job(spark: SparkSession, root: str) -> DataFrame:
    """Narrow drift metrics straight from raw rows, stored as its own table; the
    largest drift first, then the most updates."""
    basic = drift_ops.drift_metrics_basic(_raw(spark, root))
    stored = publish(basic, "drift_metrics_basic")
    return stored.orderBy(stored.drift_minutes.desc(), stored.update_count.desc())


def drift_metrics_by_service_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift metrics whose sequences are also split by observation date."""
    return metrics_from_raw(_raw(spark, root), key_cols=drift_ops.SERVICE_DATE_KEY)


# --- marts -------------------------------------------------------------------

def daily_stop_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(mart_ops.daily_stop_summary(_metrics(spark, root)), "daily_stop_summary")


def daily_route_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(mart_ops.daily_route_summary(_metrics(spark, root), _colors(spark, root)),
                   "daily_route_summary")


def route_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(mart_ops.route_scores(_metrics(spark, root), _colors(spark, root)),
                   "route_scores")


def route_scores_per_name_job(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.route_scores(_metrics(spark, root), _colors(spark, root), per_name=True)


def stop_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(mart_ops.stop_scores(_metrics(spark, root)), "stop_scores")


def route_stop_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(mart_ops.route_stop_heatmap(_metrics(spark, root)), "route_stop_heatmap")


def attach_colors_longest_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Best-matching colours for every named route of the feed."""
    routes = (_raw(spark, root).where("route_short_name IS NOT NULL")
              .select("route_id", "route_short_name").distinct())
    out = colour_ops.attach_colors_longest_match(routes, _colors(spark, root))
    return out.select(*mart_ops.ROUTE_COLUMNS)


def attach_colors_exact_job(spark: SparkSession, root: str) -> DataFrame:
    """Exactly listed colours for every route of the feed, nulls included."""
    routes = _raw(spark, root).select("route_id", "route_short_name").distinct()
    out = colour_ops.attach_colors_exact(routes, _colors(spark, root))
    return out.select(*mart_ops.ROUTE_COLUMNS)

