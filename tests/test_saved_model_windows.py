"""The saved trust model, departure windows and route disruptions."""

import datetime as dt
import random
import statistics
import subprocess
import sys
from collections import defaultdict

import pytest

from driftwatch.operators import model as M
from driftwatch.operators.disruptions import detect_disruptions
from driftwatch.operators.staging import eligible_snapshots, stage_snapshots
from driftwatch.operators.windows import fit_windows, predict_windows
from driftwatch.schemas import RAW_SCHEMA
from driftwatch.sources.tables import load_table
from tests.test_drift_cases import raw_row

LOAD_AND_SCORE = """
import sys
from driftwatch.operators import model as M
from driftwatch.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
scored = M.score_departures(M.load_model(spark, sys.argv[1]), spark.read.parquet(sys.argv[2]))
scored.write.parquet(sys.argv[3])
"""


def test_another_process_scores_alike_from_the_saved_model(spark, small, tmp_path):
    raw = load_table(spark, small, "departure_snapshots")
    model = M.train_trust_model(M.training_examples(raw), max_iter=5)
    here = {tuple(r[:4]): r[4:] for r in M.score_departures(model, raw).collect()}
    M.save_model(model, f"{tmp_path}/model")
    raw.write.parquet(f"{tmp_path}/new")
    subprocess.run([sys.executable, "-c", LOAD_AND_SCORE, f"{tmp_path}/model", f"{tmp_path}/new", f"{tmp_path}/out"], check=True)
    there = {tuple(r[:4]): r[4:] for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert here == there
    scored = [r for r in here.values()]
    assert len({r[2] for r in scored}) > 1
    assert all(prediction == (p >= 0.5) and score == round(100 - 100 * p) for _, _, p, prediction, score in scored)
    needed = ["stop_id", "trip_id", "route_short_name", "scheduledDeparture", "estimatedDeparture", "minutesTillDeparture"]
    assert len(here) == raw.dropna(subset=needed).count()


def test_windows_hold_the_wanted_share_and_widen_with_lead_time(spark):
    rng, rows, start = random.Random(4), [], dt.datetime(2026, 4, 13, 8)
    for trip in range(400):
        due = start + dt.timedelta(minutes=45 + trip)
        final = rng.gauss(60, 30)
        for step in range(12):
            seen = due - dt.timedelta(minutes=44 - 4 * step)
            eta = due + dt.timedelta(seconds=round(final + rng.gauss(0, 15 * (11 - step))))
            rows.append(raw_row(str(seen), str(eta), str(due), trip=f"T{trip}"))
    observed = M.split_examples(M.unfinished(M.observations(spark.createDataFrame(rows, RAW_SCHEMA))), by_sequence=True).cache()
    test = observed.where("split = 'test'")
    found = predict_windows(fit_windows(observed.where("split = 'train'")), test).join(
        test.select(*M.EXAMPLE_KEY, "time_to_departure_minutes"), M.EXAMPLE_KEY).collect()
    assert len(found) == test.count()
    assert all(r.window_start <= r.window_end for r in found)
    trips = len({r.trip_id for r in found})
    assert abs(statistics.mean(r.window_start <= r.final_departure <= r.window_end for r in found) - 0.8) <= 0.03 + 1.6 / trips ** 0.5
    width = {far: statistics.mean((r.window_end - r.window_start).total_seconds() for r in found
                                  if (r.time_to_departure_minutes > 30 if far else r.time_to_departure_minutes < 10)) for far in (0, 1)}
    assert width[1] > 1.3 * width[0]
    with pytest.raises(M.NotTrainable):
        fit_windows(observed.limit(49))


def test_disruptions_equal_plain_python(spark):
    rng, rows, start = random.Random(8), [], dt.datetime(2026, 4, 13, 19)
    for trip in range(60):
        eta = start + dt.timedelta(minutes=rng.randrange(600))
        for seen in sorted(rng.sample(range(600), 9)):
            eta += dt.timedelta(seconds=rng.choice([0, 0, 30, -30, 900 if 300 < seen < 360 else 10]))
            rows.append(raw_row(str(start + dt.timedelta(minutes=seen)), str(eta), trip=f"T{trip}", route=[None, "R1"][trip % 2],
                                name=["1", "1 ", None][trip % 3]))
    sequences, hours = defaultdict(list), defaultdict(list)
    for r in (dict(zip(RAW_SCHEMA.fieldNames(), row, strict=True)) for row in rows):
        sequences[r["trip_id"], r["route_id"], r["route_short_name"], r["ingestion_timestamp"].date()].append(
            (r["ingestion_timestamp"], r["estimatedDeparture"]))
    for (_, route, name, _), seen in sequences.items():
        for (_, before), (time, after) in zip(sorted(seen), sorted(seen)[1:], strict=False):
            if name is not None:
                hours[route, name, time.replace(minute=0)].append((after - before).total_seconds() / 60)
    found = detect_disruptions(eligible_snapshots(stage_snapshots(spark.createDataFrame(rows, RAW_SCHEMA)))).collect()
    assert {(r.route_id, r.route_short_name, r.hour_start) for r in found} == hours.keys()
    for r in found:
        own = hours[r.route_id, r.route_short_name, r.hour_start]
        earlier = [statistics.mean(v) for (a, b, h), v in hours.items() if (a, b) == (r.route_id, r.route_short_name) and h < r.hour_start]
        assert (r.update_count, r.mean_delta_minutes) == (len(own), pytest.approx(statistics.mean(own)))
        if len(earlier) < 2:
            assert (r.baseline_mean, r.baseline_deviation, r.deviation_score, r.disrupted) == (None, None, None, False)
        else:
            mean, deviation = statistics.mean(earlier), statistics.stdev(earlier)
            assert (r.baseline_mean, r.baseline_deviation) == pytest.approx((mean, deviation), abs=1e-9)
            assert r.disrupted == (deviation >= 1e-6 and (r.mean_delta_minutes - mean) / deviation >= 3)
    assert any(r.disrupted for r in found)
