"""Training examples, model reports, lifecycles and table jobs, worked out by hand or in plain Python."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from driftwatch.operators import model as M
from driftwatch.operators.boosting import fit_boosted_trees
from driftwatch.operators.dimensions import normalize_stop_metadata
from driftwatch.operators.quality import check_unique, recent_audit
from driftwatch.operators.reports import trip_lifecycle
from driftwatch.operators.sequences import sequence_endpoints
from driftwatch.operators.staging import eligible_snapshots, stage_snapshots
from driftwatch.schemas import RAW_SCHEMA
from driftwatch.sources.tables import publish
from tests.test_metrics_brute_force import make_rows, minutes


def records(rows):
    return [dict(zip(RAW_SCHEMA.fieldNames(), row, strict=True)) for row in rows]


def in_order(r):
    return r["ingestion_timestamp"], r["estimatedDeparture"], r["scheduledDeparture"], r["run_id"]


def sequences(rows, *keys, needed):
    found = defaultdict(list)
    for r in rows:
        if all(r[c] is not None for c in needed):
            found[tuple(r[k] for k in keys)].append(r)
    return {key: sorted(group, key=in_order) for key, group in found.items()}


def test_training_examples(spark):
    rows = make_rows(4)
    wanted = {}
    needed = ["stop_id", "trip_id", "route_short_name", "scheduledDeparture", "estimatedDeparture"]
    for key, group in sequences(records(rows), *needed[:3], needed=needed).items():
        for place, r in enumerate(group[:-1] if len(group) >= 3 else [], start=1):
            seen, eta = r["ingestion_timestamp"], r["estimatedDeparture"]
            wanted[*key, place] = (minutes(eta, seen), minutes(eta, r["scheduledDeparture"]), 30.0, 1.0, seen.hour,
                                   seen.isoweekday() % 7 + 1, place, float(abs(minutes(group[-1]["estimatedDeparture"], eta)) >= 3))
    found = M.training_examples(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {tuple(r[c] for c in M.EXAMPLE_KEY) for r in found} == wanted.keys() and len(found) == len(wanted) > 20
    for r in found:
        assert tuple(r)[4:] == pytest.approx(wanted[tuple(r)[:4]])


def test_endpoints_of_sequences(spark):
    rows = make_rows(5)
    staged = stage_snapshots(spark.createDataFrame(rows, RAW_SCHEMA))
    groups = sequences(records(set(rows)), "stop_id", "trip_id", "route_id", "route_short_name",
                       needed=["stop_id", "trip_id", "scheduledDeparture", "estimatedDeparture"])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in sequence_endpoints(eligible_snapshots(staged)).collect()}
    assert found == {key: (g[0]["scheduledDeparture"], g[0]["estimatedDeparture"], g[-1]["estimatedDeparture"], len(g))
                     for key, g in groups.items()}


def test_lifecycle_keeps_one_estimate_for_each_time(spark):
    rows = make_rows(6)
    pairs = [("S1:1", "T1"), ("S2:1", "T2"), ("S2:1", "T2"), ("S0:1", "none")]
    wanted = []
    for (stop, trip), group in sequences(records(rows), "stop_id", "trip_id", needed=["estimatedDeparture", "trip_id"]).items():
        if (stop, trip) in pairs:
            points = list({r["ingestion_timestamp"]: r for r in reversed(group)}.values())[::-1]  # the first of each time
            last = points[-1]["estimatedDeparture"]
            for place, r in enumerate(points, start=1):
                eta, due = r["estimatedDeparture"], r["scheduledDeparture"]
                wanted.append((stop, trip, place, eta, (eta - due).total_seconds() / 60,
                               (eta - r["ingestion_timestamp"]).total_seconds() / 60, last, (last - due).total_seconds() / 60))
    found = trip_lifecycle(spark.createDataFrame(rows, RAW_SCHEMA), spark.createDataFrame(pairs, "stop_id string, trip_id string"))
    found = [(r.stop_id, r.trip_id, r.seq, r.estimatedDeparture, r.offset_from_schedule_minutes, r.time_before_eta_minutes,
              r.final_eta, r.final_offset_minutes) for r in found.collect()]
    assert len(found) == len(wanted) > 1
    for row, expected in zip(sorted(found), sorted(wanted), strict=True):
        assert all(a == (pytest.approx(b) if isinstance(b, float) else b) for a, b in zip(row, expected, strict=True))


SCORED = "route_short_name string, shaky_eta_probability double, prediction int, eta_trust_score int, actual int"


def test_evaluation(spark):
    scored = spark.createDataFrame([("1", 0.9, 1, 10, 1), ("1", 0.6, 1, 40, 0), ("2", 0.6, 1, 40, 1),
                                    ("2", 0.3, 0, 70, 1), ("2", 0.1, 0, 90, 0)], SCORED)
    # of six pairs of a positive and a negative, four are in order and one is tied
    assert dict(M.evaluate_model(scored).collect()) == pytest.approx(
        {"roc_auc": 4.5 / 6, "accuracy": 3 / 5, "tn": 1, "fp": 1, "fn": 1, "tp": 2})
    one_class = dict(M.evaluate_model(scored.where("actual = 1")).collect())
    assert one_class["roc_auc"] is None and one_class["accuracy"] == pytest.approx(2 / 3)


def test_routes_by_risk(spark):
    scored = spark.createDataFrame([("1", 0.25, 0, 75, 0), ("2", 0.5, 1, 50, 0), ("2", 0.25, 0, 74, 1), ("3", 0.9, 1, 10, 1),
                                    ("4", 0.25, 0, 75, 0)], SCORED)
    assert [tuple(r) for r in M.route_model_scores(scored, top_bands=3).orderBy("position").collect()] == [
        (1, "3", 1, 0.9, 10.0, "red"), (2, "2", 2, 0.375, 62.0, "amber"), (3, "1", 1, 0.25, 75.0, "green"), (4, "4", 1, 0.25, 75.0, None)]


def test_importances_are_ranked(spark):
    weights = [0.1, 0.3, 0.0, 0.0, 0.2, 0.1, 0.3, 0.0, 0.0]
    model = SimpleNamespace(feature_importances=lambda: weights, encoding=SimpleNamespace(stats=spark.range(1)))
    assert [tuple(r) for r in M.feature_importances(model, top_n=5).orderBy("rank").collect()] == [
        (1, "current_offset_minutes", 0.3), (2, "snapshot_number", 0.3), (3, "hour_of_day", 0.2),
        (4, "day_of_week", 0.1), (5, "time_to_departure_minutes", 0.1)]


def test_model_learns_what_decides_the_label(spark):
    """Estimates seen more than half an hour ahead shift, the others do not."""
    rows = [("S", f"T{i}", "1", 1, 5.0 * (i % 12), 0.0, 30.0, 1.0, 12.0, 2.0, 1.0, float(i % 12 > 6)) for i in range(240)]
    schema = ("stop_id string, trip_id string, route_short_name string, snapshot_number int, "
              + ", ".join(f"{c} double" for c in [*M.NUMERIC_FEATURES, M.LABEL]))
    examples = spark.createDataFrame(rows, schema)
    model = M.train_trust_model(examples, max_iter=3, max_depth=2, subsampling_rate=1.0)
    scored = M.score_snapshots(model, examples).collect()
    assert len(scored) == 240 and all(r.prediction == r.actual == (r.shaky_eta_probability >= 0.5) for r in scored)
    assert all(r.eta_trust_score == round(100 - 100 * r.shaky_eta_probability) for r in scored)
    assert M.feature_importances(model).orderBy("rank").first().feature == "time_to_departure_minutes"


def test_a_tree_splits_where_the_squared_error_falls_most(spark):
    rng = random.Random(3)
    rows = [(float(rng.randrange(20)), rng.randrange(5), rng.random()) for _ in range(300)]
    rows = [(a, b, float(a + 2 * b + 6 * noise > 16)) for a, b, noise in rows]

    def sides(feature, cut):
        found = [], []
        for row in rows:
            found[row[feature] > cut].append(2 * row[2] - 1)
        return found

    def error(side):
        return sum((v - statistics.mean(side)) ** 2 for v in side)
    feature, cut = min(((f, r[f]) for f in (0, 1) for r in rows if all(sides(f, r[f]))), key=lambda s: sum(map(error, sides(*s))))
    means = [statistics.mean(side) for side in sides(feature, cut)]
    table = spark.createDataFrame(rows, "a double, b int, label double").repartition(3)
    model = fit_boosted_trees(table, ["a", "b"], "label", rounds=1, depth=1, step=0.1, rate=1.0, seed=1)
    for row in table.withColumn("p", model.probability()).collect():
        assert row.p == pytest.approx(1 / (1 + math.exp(-2 * means[row[feature] > cut])))
    assert model.importances() == [1 - feature, feature]


def test_repeated_keys(spark):
    staged = spark.createDataFrame([("a",), ("b",), ("a",), ("a",), (None,), (None,)], "snapshot_key string")
    metrics = spark.createDataFrame([("m",), ("n",), ("n",)], "metric_key string")
    assert Counter(tuple(r) for r in check_unique(staged, metrics).collect()) == Counter(
        [("stage_snapshots", "snapshot_key", "a", 3), ("drift_metrics", "metric_key", "n", 2)])


def test_latest_audit_rows(spark):
    def at(hour):
        return dt.datetime(2026, 4, 13, hour)
    audit = spark.createDataFrame(
        [("r1", at(8), "B", "success", 3, None), ("r2", at(9), "B", "failed", 0, "unreadable"), ("r2", at(9), "A", "success", 5, None),
         ("r0", at(7), "A", "success", 1, None), ("r2", at(9), None, "success", 2, None)],
        "run_id string, ingestion_timestamp timestamp, source_stop_id string, status string, rows_extracted long, error_message string")
    assert [tuple(r) for r in recent_audit(audit, top_n=4).orderBy("position").collect()] == [
        (1, "r2", at(9), None, "success", 2, None), (2, "r2", at(9), "A", "success", 5, None),
        (3, "r2", at(9), "B", "failed", 0, "unreadable"), (4, "r1", at(8), "B", "success", 3, None)]


def test_stop_details(spark):
    bodies = [
        (1, '{"result": {"id": "A", "name": "Quay", "stopCode": 12, "isStation": true, "location": {"latitude": 1.5, "longitude": -2},'
            ' "boardingPoints": [{"id": "A:1", "subName": "North", "isAccessible": false}, "stray", {"id": "A:2", "location": null}]}}'),
        (2, '{"result": {}, "Result": {"id": "B", "city": "Ostra"}}'),
        (3, '{"result": [{"id": "C"}]}'), (4, '{"result": {"id": '), (5, None)]
    found = {r.payload_id: r for r in normalize_stop_metadata(spark.createDataFrame(bodies, "payload_id long, body string")).collect()}
    assert found.keys() == {1, 2}
    one = found[1]
    assert (one.stop_group_id, one.stop_group_name, one.stop_code, one.is_station, one.is_accessible, one.latitude, one.longitude) == (
        "A", "Quay", "12", True, None, 1.5, -2.0)
    assert [(p.id, p.sub_name, p.is_accessible, p.latitude) for p in one.boarding_points] == [("A:1", "North", False, None), ("A:2", None, None, None)]
    assert (found[2].stop_group_id, found[2].city, found[2].boarding_points) == ("B", "Ostra", [])


def test_publishing_replaces_rows_and_columns(spark):
    publish(spark.range(3), "published_values", database="publishing")
    again = publish(spark.createDataFrame([("x", 1.5)], "name string, size double"), "published_values", database="publishing")
    assert again.columns == ["name", "size"] and [tuple(r) for r in spark.table("publishing.published_values").collect()] == [("x", 1.5)]
    publish(spark.range(2), "published_view", kind="view")
    assert spark.table("published_view").count() == 2
    with pytest.raises(ValueError):
        publish(spark.range(1), "published_values", kind="file")
