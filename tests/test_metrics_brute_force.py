"""Metrics of invented sequences over several days, against plain Python."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from driftwatch.operators.drift import drift_metrics_basic
from driftwatch.plans.pipeline import metrics_from_raw
from driftwatch.schemas import RAW_SCHEMA
from tests.test_drift_cases import raw_row

START = dt.datetime(2026, 4, 13, 22)


def make_rows(seed):
    rng, rows = random.Random(seed), []
    for number in range(25):
        key = {"stop": f"S{number % 4}:1", "trip": f"T{number}", "route": rng.choice(["R1", None]), "name": rng.choice(["1", None])}
        for _ in range(rng.choice([1, 2, 9, 30])):
            seen = START + dt.timedelta(minutes=2 * rng.randrange(2000), microseconds=rng.choice([0, 7]))
            due = START + dt.timedelta(hours=3)
            eta = due + dt.timedelta(seconds=rng.randrange(-300, 900), microseconds=rng.choice([0, 400_000]))
            rows.append(raw_row(str(seen), str(eta), str(due), run=f"run-{rng.randrange(3)}", **key,
                                stop_name=rng.choice(["Quay", "Zoo", None]), is_station=rng.choice([True, False, None])))
    rows += [raw_row(str(START), None), raw_row(str(START), str(START), trip=None)]
    return rows + rows[:20]


def second(time):
    return time.replace(microsecond=0)


def minutes(later, earlier):
    return (second(later) - second(earlier)).total_seconds() / 60


def expected(rows, distinct):
    groups = defaultdict(list)
    for row in set(rows) if distinct else rows:
        r = dict(zip(RAW_SCHEMA.fieldNames(), row, strict=True))
        if None not in (r["stop_id"], r["trip_id"], r["scheduledDeparture"], r["estimatedDeparture"]):
            groups[r["stop_id"], r["trip_id"], r["route_id"], r["route_short_name"]].append(r)
    out = {}
    for key, found in groups.items():
        if len(found) < 2:
            continue
        found.sort(key=lambda r: (r["ingestion_timestamp"], r["estimatedDeparture"], r["scheduledDeparture"], r["run_id"]))
        etas = [r["estimatedDeparture"] for r in found]
        pairs = list(zip(etas[1:], etas, strict=False))
        whole = (lambda t: t) if distinct else second
        out[key] = {
            "drift_minutes": minutes(max(etas), min(etas)), "update_count": len(found),
            "violations": sum(whole(b) < whole(a) for b, a in pairs),
            "forward": max(0, *(minutes(b, a) for b, a in pairs)), "backward": max(0, *(minutes(a, b) for b, a in pairs)),
            "net": minutes(etas[-1], etas[0]), "movement": sum(abs(minutes(b, a)) for b, a in pairs),
            "volatility": statistics.stdev(minutes(r["estimatedDeparture"], r["scheduledDeparture"]) for r in found),
            "lead": statistics.mean(minutes(r["estimatedDeparture"], r["ingestion_timestamp"]) for r in found),
            "stop_name": max((r["stop_name"] for r in found if r["stop_name"]), default=None),
            "first": found[0]["estimatedDeparture"], "last": found[-1]["estimatedDeparture"]}
    return out


def key_of(row):
    return row.stop_id, row.trip_id, row.route_id, row.route_short_name


@pytest.mark.parametrize("seed", [1, 2])
def test_metrics_equal_plain_python(spark, seed):
    rows = make_rows(seed)
    found = {key_of(m): {
        "drift_minutes": m.drift_minutes, "update_count": m.update_count, "violations": m.monotonicity_violation_count,
        "forward": m.max_forward_jump_minutes, "backward": m.max_backward_jump_minutes, "net": m.net_drift_minutes,
        "movement": m.absolute_eta_movement_minutes, "volatility": m.prediction_volatility_minutes,
        "lead": m.avg_time_to_departure_minutes, "stop_name": m.stop_name, "first": m.first_estimated_departure,
        "last": m.last_estimated_departure} for m in metrics_from_raw(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    wanted = expected(rows, distinct=True)
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for name, value in values.items():
            assert found[key][name] == (pytest.approx(value) if isinstance(value, float) else value), (key, name)


def test_basic_metrics_equal_plain_python(spark):
    rows = make_rows(3)
    wanted = expected(rows, distinct=False)
    found = drift_metrics_basic(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {key_of(m) for m in found} == wanted.keys()
    for m in found:
        w = wanted[key_of(m)]
        assert (m.update_count, m.monotonicity_violations, m.stop_name, m.first_eta, m.last_eta) == (
            w["update_count"], w["violations"], w["stop_name"], w["first"], w["last"])
        assert (m.drift_minutes, m.max_forward_jump_minutes, m.max_backward_jump_minutes, m.avg_time_to_departure_minutes) == \
            pytest.approx((w["drift_minutes"], w["forward"], w["backward"], w["lead"]))
