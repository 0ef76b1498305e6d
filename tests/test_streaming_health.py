"""Streams equal batch on rows arriving late and out of order; health checks."""

import os

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import quality as Q
from driftwatch.operators import reports as R
from driftwatch.plans.pipeline import metrics_from_raw
from driftwatch.sources.tables import load_table
from driftwatch.streaming import metrics as SM
from tests.compare import assert_same_rows


def test_stream_with_late_rows_equals_batch(spark, small, scratch):
    raw = load_table(spark, small, "departure_snapshots")
    work = os.path.join(scratch, "stream-late")
    # Newest rows arrive first, the oldest last, with a restart between waves.
    cut = raw.agg(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    waves = [raw.where(F.col("ingestion_timestamp") >= cut), raw.where(F.col("ingestion_timestamp") < cut)]
    for i, wave in enumerate(waves):
        wave.write.parquet(os.path.join(work, "incoming", f"wave_{i}"))
        SM.stream_drift_metrics(spark, os.path.join(work, "incoming"), os.path.join(work, "ckpt"),
                                os.path.join(work, "store")).awaitTermination()
    # A rerun with nothing new changes nothing.
    SM.stream_drift_metrics(spark, os.path.join(work, "incoming"), os.path.join(work, "ckpt"),
                            os.path.join(work, "store")).awaitTermination()
    streamed = SM.current_metrics(spark, os.path.join(work, "store")).drop("metric_computed_at")
    batch = metrics_from_raw(raw).drop("metric_computed_at")
    assert_same_rows(streamed.toPandas()[batch.columns], batch.toPandas())


def test_health_report_fails_without_tables(spark):
    names = {t: f"missing_db_xyz.{t}" for t in Q.REQUIRED_TABLES}
    with pytest.raises(Q.HealthCheckFailed) as err:
        Q.health_report(spark, names)
    report = err.value.report
    assert all(r[1] == "fail" for r in report)
    assert {r[0] for r in report} == {f"table_exists:{t}" for t in Q.REQUIRED_TABLES}


def test_health_report_passes_and_warns(spark, small):
    from driftwatch.plans.marts import catalog_names, refresh_marts
    raw = load_table(spark, small, "departure_snapshots")
    refresh_marts(raw, load_table(spark, small, "ingestion_audit"),
                  load_table(spark, small, "route_colors"), run_checks=False)
    report = {r.check_name: r.status for r in Q.health_report(spark, catalog_names()).collect()}
    assert report["raw_rows"] == "pass" and report["metric_rows"] == "pass"
    assert len(report) == 9 + 5 + 2 + 3 and set(report.values()) == {"pass"}

    names = catalog_names()
    for table in ("drift_metrics", "route_scores"):
        spark.table(names[table]).where(F.lit(False)).createOrReplaceTempView(f"empty_{table}")
        names = names | {table: f"empty_{table}"}
    found = [(r.check_name, r.status, r.observed_value) for r in Q.health_report(spark, names).collect()]
    assert found[:3] == [("dashboard_rows:route_scores", "warn", "0"), ("metric_rows", "warn", "0"), ("metrics_with_drift", "warn", "0")]
    assert {status for _, status, _ in found[3:]} == {"pass"}


def test_overview_fails_on_empty_metrics(spark, small):
    raw = load_table(spark, small, "departure_snapshots")
    empty = metrics_from_raw(raw).where(F.lit(False))
    with pytest.raises(Exception):
        R.overview_kpis(raw, empty).collect()


def test_marts_refreshed_after_each_run_equal_those_built_at_once(spark, small):
    from driftwatch.plans.marts import drift_metrics_incremental_equals_batch_job

    rows = drift_metrics_incremental_equals_batch_job(spark, small).collect()
    assert len(rows) == 7
    assert all(r.is_equal and r.incremental_rows == r.batch_rows > 0 for r in rows)


def _shuffles(df):
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    return [line for line in text.splitlines() if "Exchange " in line]


def test_a_batch_is_shuffled_once_and_renews_only_its_sequences(spark, small):
    raw = load_table(spark, small, "departure_snapshots").where("scheduledDeparture is not null and estimatedDeparture is not null")
    rows = raw.dropna(subset=["stop_id", "trip_id"]).dropDuplicates(["trip_id"]).orderBy("trip_id").limit(2).withColumn(
        "observed_day", F.to_date("ingestion_timestamp")).localCheckpoint()
    trip = rows.agg(F.max("trip_id")).first()[0]
    stored = rows.withColumn("batch_id", F.lit(1)).unionByName(rows.where(F.col("trip_id") == trip).withColumn("batch_id", F.lit(2)))
    renewed = SM.touched_summaries(stored, 2)
    assert [(r.trip_id, r.n) for r in renewed.collect()] == [(trip, 1)]  # the copy counts once
    assert len(_shuffles(SM.touched_summaries(stored, 2))) == 1


def test_tables_are_compared_without_shuffling_their_columns(spark):
    left = spark.createDataFrame([(1, 0.1 + 0.2, None), (2, 1.0, "a"), (2, 1.0, "a")], "id long, x double, note string")
    right = spark.createDataFrame([(1, 0.3, None), (2, 1.0, "a"), (2, 1.0, None)], "id long, x double, note string")
    found = Q.compare_tables("t", left, right)
    assert found.first().asDict() == {"table_name": "t", "incremental_rows": 3, "batch_rows": 3, "differing_rows": 2, "is_equal": False}
    assert not any("note" in line for line in _shuffles(found))
