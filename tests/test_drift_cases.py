"""Hand-computed drift and trust cases on rows built by the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from driftwatch.functions.trust import score_trust, score_trust_display
from driftwatch.operators.staging import stage_snapshots
from driftwatch.plans.pipeline import metrics_from_raw, updates_from_raw
from driftwatch.schemas import RAW_SCHEMA, STAGED_COLUMNS, UPDATE_EXTRA_COLUMNS


def raw_row(observed, estimate, schedule="2026-04-13 12:30:00", stop="A:1", trip="T1",
            route="R1", name="1 Red", run="run-1", **extra):
    def ts(text):
        return None if text is None else dt.datetime.fromisoformat(text)
    row = {f.name: None for f in RAW_SCHEMA.fields}
    row.update(run_id=run, ingestion_timestamp=ts(observed), ingestion_date=None,
               source_stop_id=stop.split(":")[0], stop_id=stop, trip_id=trip, route_id=route,
               route_short_name=name, scheduledDeparture=ts(schedule),
               estimatedDeparture=ts(estimate), minutesTillDeparture=30.0, isRealTime=True)
    row.update(extra)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


@pytest.fixture(scope="module")
def one_sequence(spark):
    rows = [
        raw_row("2026-04-13 12:00:00", "2026-04-13 12:31:00"),
        raw_row("2026-04-13 12:02:00", "2026-04-13 12:35:00"),
        raw_row("2026-04-13 12:04:00", "2026-04-13 12:32:30"),
        raw_row("2026-04-13 12:06:00", "2026-04-13 12:34:00"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_updates_of_one_sequence(one_sequence):
    ups = updates_from_raw(one_sequence, stored=False).orderBy("ingestion_timestamp").collect()
    assert [u.eta_delta_minutes for u in ups] == [None, 4.0, -2.5, 1.5]
    assert [u.monotonicity_violation for u in ups] == [0, 0, 1, 0]
    assert [u.estimate_offset_minutes for u in ups] == [1.0, 5.0, 2.5, 4.0]
    assert [u.time_to_departure_minutes for u in ups] == [31.0, 33.0, 28.5, 28.0]
    assert {u.last_estimated_departure for u in ups} == {dt.datetime(2026, 4, 13, 12, 34)}


def test_metrics_of_one_sequence(one_sequence):
    m = metrics_from_raw(one_sequence).collect()
    assert len(m) == 1
    m = m[0]
    assert m.drift_minutes == 4.0
    assert m.net_drift_minutes == 3.0
    assert m.absolute_eta_movement_minutes == 8.0
    assert m.update_count == 4
    assert m.monotonicity_violation_count == 1
    assert m.max_forward_jump_minutes == 4.0
    assert m.max_backward_jump_minutes == 2.5
    assert m.avg_estimate_offset_minutes == pytest.approx(3.125)
    assert m.prediction_volatility_minutes == pytest.approx(1.75)
    assert m.avg_time_to_departure_minutes == pytest.approx(30.125)
    assert abs(m.net_drift_minutes) <= m.drift_minutes <= m.absolute_eta_movement_minutes


def test_sequences_spanning_days_keep_their_order(spark):
    """A trip id reused the next day stays one sequence; the day split inside
    the sequence step must not change previous estimates or positions."""
    rows = [
        raw_row("2026-04-13 23:58:00", "2026-04-14 00:20:00", schedule="2026-04-14 00:20:00"),
        raw_row("2026-04-14 00:02:00", "2026-04-14 00:22:00", schedule="2026-04-14 00:20:00"),
        raw_row("2026-04-15 00:02:00", "2026-04-15 00:21:00", schedule="2026-04-15 00:20:00"),
        raw_row("2026-04-15 00:04:00", "2026-04-15 00:19:00", schedule="2026-04-15 00:20:00"),
    ]
    ups = updates_from_raw(spark.createDataFrame(rows, RAW_SCHEMA), stored=False) \
        .orderBy("ingestion_timestamp").collect()
    prev = [u.previous_estimated_departure for u in ups]
    assert prev == [None, dt.datetime(2026, 4, 14, 0, 20), dt.datetime(2026, 4, 14, 0, 22),
                    dt.datetime(2026, 4, 15, 0, 21)]
    assert {u.first_estimated_departure for u in ups} == {dt.datetime(2026, 4, 14, 0, 20)}
    assert {u.last_estimated_departure for u in ups} == {dt.datetime(2026, 4, 15, 0, 19)}
    m = metrics_from_raw(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert m.update_count == 4
    assert m.drift_minutes == pytest.approx((dt.datetime(2026, 4, 15, 0, 21)
                                             - dt.datetime(2026, 4, 14, 0, 20)).total_seconds() / 60)


def test_identical_rows_count_once_and_run_ids_twice(spark):
    base = raw_row("2026-04-13 12:00:00", "2026-04-13 12:31:00")
    again = raw_row("2026-04-13 12:00:00", "2026-04-13 12:31:00", run="run-2")
    later = raw_row("2026-04-13 12:02:00", "2026-04-13 12:33:00")
    df = spark.createDataFrame([base, base, again, later], RAW_SCHEMA)
    m = metrics_from_raw(df).first()
    assert m.update_count == 3


def test_null_route_forms_its_own_sequence(spark):
    rows = [raw_row("2026-04-13 12:00:00", "2026-04-13 12:31:00", route=None, name=None),
            raw_row("2026-04-13 12:02:00", "2026-04-13 12:33:00", route=None, name=None)]
    m = metrics_from_raw(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(m) == 1 and m[0].route_id is None and m[0].update_count == 2


TRUST_CASES = [
    # p90 seconds, score, buffer, label
    (0, 100, 0, "High trust"),
    (10, 98, 1, "High trust"),
    (90, 87, 2, "High trust"),
    (120, 82, 2, "High trust"),
    (121, 82, 3, "Medium trust"),
    (300, 55, 5, "Medium trust"),
    (301, 55, 6, "Low trust"),
    (900, 10, 15, "Low trust"),
]


def test_trust_score_table(spark):
    df = spark.createDataFrame([(s / 60.0,) for s, *_ in TRUST_CASES], "p90_drift_minutes double")
    got = score_trust(df).collect()
    for row, (_, score, buffer, label) in zip(got, TRUST_CASES):
        assert (row.eta_trust_score, row.suggested_buffer_minutes, row.eta_trust_label) == (
            score, buffer, label)


def test_trust_null_p90_gives_nulls(spark):
    row = score_trust(spark.createDataFrame([(None,)], "p90_drift_minutes double")).first()
    assert row.eta_trust_score is None and row.eta_trust_label is None


def test_display_variant(spark):
    df = spark.createDataFrame([(0.0,), (1.5,), (7.0,)], "p90_drift_minutes double")
    rows = score_trust_display(df).orderBy("p90_drift_minutes").collect()
    assert [r.display_buffer_minutes for r in rows] == [1, 2, 7]
    assert [r.display_trust_score for r in rows] == [100, 86, 37]
    assert [r.display_color for r in rows] == ["#16a34a", "#16a34a", "#ef4444"]


def test_metrics_do_not_depend_on_partitioning(spark, small):
    from driftwatch.sources.tables import load_table
    raw = load_table(spark, small, "departure_snapshots")
    cols = ["metric_key", "drift_minutes", "net_drift_minutes", "update_count",
            "absolute_eta_movement_minutes"]
    a = metrics_from_raw(raw).select(*cols).orderBy("metric_key").collect()
    b = metrics_from_raw(raw.repartition(7, F.rand(3))).select(*cols) \
        .orderBy("metric_key").collect()
    assert a == b


def test_updates_shuffle_no_derived_columns(one_sequence, capsys):
    updates = updates_from_raw(one_sequence, stored=False)
    updates.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any(re.search("snapshot_key|_minutes", columns) for columns in shuffled)
    assert updates.columns == STAGED_COLUMNS + UPDATE_EXTRA_COLUMNS
    staged = {r.snapshot_key for r in stage_snapshots(one_sequence).collect()}
    assert {r.snapshot_key for r in updates.collect()} <= staged
