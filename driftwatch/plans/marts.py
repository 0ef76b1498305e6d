"""Rebuilding the staging views, metrics table and marts, then checking them."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import marts as mart_ops
from driftwatch.operators import quality
from driftwatch.operators.calls import headway_regularity, poll_timeline, schedule_adherence, vanished_departures
from driftwatch.operators.disruptions import detect_disruptions
from driftwatch.operators.drift import accuracy_by_lead_time, drift_metrics
from driftwatch.operators.normalize import landed_json
from driftwatch.operators.ordering import numbered
from driftwatch.operators.sequences import eta_updates
from driftwatch.operators.staging import eligible_snapshots, remove_reingested_rows, stage_audit, stage_snapshots
from driftwatch.operators.stop_backfill import backfill_stop_columns
from driftwatch.plans.ingest import judge_and_store, overrides_from_config, raw_rows
from driftwatch.schemas import AUDIT_SCHEMA, SEQUENCE_KEY, UPDATE_ORDER
from driftwatch.session import scratch_path, use_utc
from driftwatch.sources.tables import DEFAULT_DATABASE, load_table, publish, qualified, store
from driftwatch.streaming.metrics import add_snapshots, current_metrics, stored_snapshots

DISRUPTION_INPUTS = ["ingestion_date", *SEQUENCE_KEY, *UPDATE_ORDER]
MART_TABLES = ["drift_metrics", "daily_stop_summary", "daily_route_summary", "route_scores",
               "stop_scores", "route_stop_heatmap"]


def refresh_marts(raw: DataFrame, audit: DataFrame, colors: DataFrame,
                  database: str | None = DEFAULT_DATABASE,
                  computed_at: dt.datetime | None = None,
                  run_checks: bool = True) -> dict[str, DataFrame]:
    """Rebuild everything downstream of the raw and audit tables.

    Sources and staging are registered as views (``departure_snapshots``,
    ``ingestion_audit``, ``stage_snapshots``, ``stage_audit``, ``eta_updates``);
    the metrics table and the five marts are replaced, and each mart reads the
    stored metrics rather than recomputing them. Late files need no special
    handling: every sequence is recomputed from the full raw table. Then the
    not-null, uniqueness and accepted-value rules run; their findings are
    returned as ``check_*`` frames.
    """
    spark = raw.sparkSession
    use_utc(spark)
    out: dict[str, DataFrame] = {}
    out["departure_snapshots"] = publish(raw, "departure_snapshots", kind="view")
    out["ingestion_audit"] = publish(audit, "ingestion_audit", kind="view")
    # De-duplication is the widest shuffle; its result is stored once and
    # read by the sequences, the uniqueness check and every later reader.
    staged = publish(store(stage_snapshots(raw), "stage_snapshots"), "stage_snapshots", kind="view")
    out["stage_snapshots"] = staged
    out["stage_audit"] = publish(stage_audit(audit), "stage_audit", kind="view")
    eligible = eligible_snapshots(staged)
    updates = publish(eta_updates(eligible), "eta_updates", kind="view")
    metrics = publish(drift_metrics(eligible, computed_at=computed_at), "drift_metrics",
                      database=database)
    out["eta_updates"], out["drift_metrics"] = updates, metrics
    out |= build_marts(metrics, colors, database, computed_at)
    if run_checks:
        out["check_not_null"] = quality.check_not_null(
            {**out, "route_colors": colors}, quality.NOT_NULL_RULES | quality.BUILT_NOT_NULL_RULES)
        out["check_unique"] = quality.check_unique(staged, metrics)
        out["check_accepted_values"] = quality.check_accepted_values(
            audit, out["route_scores"], out["stop_scores"])
    return out


def build_marts(metrics: DataFrame, colors: DataFrame, database: str | None = DEFAULT_DATABASE,
                computed_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Replace the five marts from stored metrics."""
    built = {
        "daily_stop_summary": mart_ops.daily_stop_summary(metrics),
        "daily_route_summary": mart_ops.daily_route_summary(metrics, colors),
        "route_scores": mart_ops.route_scores(metrics, colors, computed_at=computed_at),
        "stop_scores": mart_ops.stop_scores(metrics, computed_at=computed_at),
        "route_stop_heatmap": mart_ops.route_stop_heatmap(metrics, computed_at=computed_at),
    }
    return {name: publish(df, name, database=database) for name, df in built.items()}


def refresh_marts_with(new_rows: DataFrame, colors: DataFrame, store_root: str, run_number: int,
                       database: str | None = DEFAULT_DATABASE, computed_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Refresh the metrics and marts after an ingest run from that run's raw rows.

    Only the days that the rows touch are read again from the store; the marts are
    rebuilt from the current metrics. ``run_number`` must grow from run to run."""
    spark = new_rows.sparkSession
    use_utc(spark)
    add_snapshots(new_rows, store_root, run_number)
    metrics = publish(current_metrics(spark, store_root, computed_at), "drift_metrics", database=database)
    return {"stage_snapshots": stage_snapshots(stored_snapshots(spark, store_root)), "drift_metrics": metrics,
            **build_marts(metrics, colors, database, computed_at)}


def catalog_names(database: str | None = DEFAULT_DATABASE) -> dict[str, str]:
    """Catalog names of the tables and views ``refresh_marts`` publishes."""
    names = {t: qualified(t, database) for t in MART_TABLES}
    names.update({v: v for v in ["departure_snapshots", "ingestion_audit", "stage_snapshots"]})
    return names


def refresh_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all marts from the folder's tables; one row per output with its
    row count and, for checks, the number of findings."""
    use_utc(spark)
    out = refresh_marts(load_table(spark, root, "departure_snapshots"),
                        load_table(spark, root, "ingestion_audit"),
                        load_table(spark, root, "route_colors"))
    rows = [(name, int(df.count())) for name, df in out.items()]
    return spark.createDataFrame(rows, "output string, row_count long")


def health_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the marts, then run the health checks (raises on any failure)."""
    use_utc(spark)
    refresh_marts(load_table(spark, root, "departure_snapshots"),
                  load_table(spark, root, "ingestion_audit"),
                  load_table(spark, root, "route_colors"), run_checks=False)
    return quality.health_report(spark, catalog_names())


def _tables(spark: SparkSession, root: str):
    use_utc(spark)
    return (load_table(spark, root, "departure_snapshots"),
            load_table(spark, root, "ingestion_audit"),
            load_table(spark, root, "route_colors"))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    raw, audit, colors = _tables(spark, root)
    return quality.check_not_null(
        {"departure_snapshots": raw, "ingestion_audit": audit, "route_colors": colors})


def run_data_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the marts, then report every declared data test."""
    raw, audit, colors = _tables(spark, root)
    built = refresh_marts(raw, audit, colors, run_checks=False)
    return quality.data_tests({**built, "route_colors": colors})


def reconcile_ingest_runs_job(spark: SparkSession, root: str) -> DataFrame:
    raw, audit, _ = _tables(spark, root)
    return quality.reconcile_runs(raw, audit)


def remove_reingested_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw table with its distinct observations; return them."""
    raw, audit, _ = _tables(spark, root)
    return publish(remove_reingested_rows(raw, audit), "raw_departure_snapshots")


def backfill_stop_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw table with its rows' stop columns filled; return them."""
    filled = backfill_stop_columns(_tables(spark, root)[0], load_table(spark, root, "stop_payloads"))
    return publish(filled, "raw_departure_snapshots")


def schedule_adherence_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_adherence(_tables(spark, root)[0])


def find_vanished_departures_job(spark: SparkSession, root: str) -> DataFrame:
    return vanished_departures(store(poll_timeline(_tables(spark, root)[0]), "poll_timeline"))


def headway_regularity_job(spark: SparkSession, root: str) -> DataFrame:
    return headway_regularity(_tables(spark, root)[0])


def eta_accuracy_by_lead_time_job(spark: SparkSession, root: str) -> DataFrame:
    from driftwatch.plans.pipeline import eligible_from_raw
    return accuracy_by_lead_time(eligible_from_raw(_tables(spark, root)[0]))


def detect_route_disruptions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each route's hours, and whether its estimates slipped unusually far in them."""
    staged = stage_snapshots(_tables(spark, root)[0], DISRUPTION_INPUTS)
    return detect_disruptions(eligible_snapshots(staged))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    from driftwatch.plans.pipeline import metrics_from_raw
    raw, _, _ = _tables(spark, root)
    return quality.check_unique(stage_snapshots(raw), metrics_from_raw(raw))


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    from driftwatch.plans.pipeline import metrics_from_raw
    raw, audit, colors = _tables(spark, root)
    metrics = store(metrics_from_raw(raw), "drift_metrics")
    return quality.check_accepted_values(audit, mart_ops.route_scores(metrics, colors),
                                         mart_ops.stop_scores(metrics))


def feed_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    raw, _, _ = _tables(spark, root)
    return quality.feed_coverage(raw)


def recent_audit_job(spark: SparkSession, root: str) -> DataFrame:
    _, audit, _ = _tables(spark, root)
    return quality.recent_audit(audit)


def drift_metrics_incremental_equals_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed files in two runs, refresh the marts after each, and compare
    every table with one built at once from all rows."""
    use_utc(spark)
    colors, config = load_table(spark, root, "route_colors"), load_table(spark, root, "poll_config")
    landed = store(landed_json(load_table(spark, root, "landed_snapshots")), "landed")
    places = numbered(landed.select("file_path"), F.col("file_path").asc())
    half = F.col("position") <= F.ceil(F.lit(landed.count()) / 2)
    place = scratch_path(spark, f"marts-{uuid.uuid4().hex}")
    tag = uuid.uuid4().hex[:10]
    runs = []
    for number, (part, start) in enumerate([(half, dt.datetime(2026, 3, 18)), (~half, dt.datetime(2026, 3, 18, 0, 30))], 1):
        files = landed.join(places.where(part).select("file_path"), "file_path", "left_semi")
        judged = judge_and_store(files, start, overrides_from_config(config))
        runs.append(store(raw_rows(judged, f"run-{tag}-{number}"), "run_rows"))
        refreshed = refresh_marts_with(runs[-1], colors, place, number, database=f"runs_{tag}")
    audit = spark.createDataFrame([], AUDIT_SCHEMA)
    rebuilt = refresh_marts(runs[0].unionByName(runs[1]), audit, colors, database=f"batch_{tag}", run_checks=False)
    compared = [quality.compare_tables(name, df, rebuilt[name]) for name, df in refreshed.items()]
    return reduce(DataFrame.unionByName, compared)


def publish_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``drift_metrics`` table and register ``stage_snapshots`` as a
    view, then read both back by name: one row per published name and kind."""
    from driftwatch.plans.pipeline import metrics_from_raw
    raw, _, _ = _tables(spark, root)
    publish(stage_snapshots(raw), "stage_snapshots", kind="view")
    publish(metrics_from_raw(raw), "drift_metrics")
    rows = [("stage_snapshots", "view", spark.table("stage_snapshots").count()),
            (qualified("drift_metrics"), "table", spark.table(qualified("drift_metrics")).count())]
    return spark.createDataFrame(rows, "name string, kind string, row_count long").withColumn(
        "read_back", F.lit(True))
