"""Marts and dashboard tables of invented metrics, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest
from pyspark.sql import types as T

from driftwatch.operators import marts, reports
from driftwatch.schemas import COLOR_SCHEMA, RAW_SCHEMA, STOP_ATTRS

SCHEMA = T.StructType([
    T.StructField("first_ingestion_date", T.DateType()),
    *[RAW_SCHEMA[c] for c in ["stop_id", *STOP_ATTRS, "route_id", "route_short_name"]],
    T.StructField("drift_minutes", T.DoubleType()), T.StructField("net_drift_minutes", T.DoubleType()),
    T.StructField("update_count", T.LongType()), T.StructField("monotonicity_violation_count", T.LongType())])

ROUTES = [("R1", "1 Red"), ("R1", "1 Rosa"), ("R2", "2"), (None, "3"), ("R4", None)]
COLORS = [("1 Red", "Red", "aa0000", "ffffff"), ("1 Red", "Red", "aa0000", "ffffff"), ("1 Rosa", "Rosa", "bb0000", None),
          ("2", None, "cc0000", "000000"), ("2", None, "dd0000", "000000")]
# group name and colours by the exact name, and by the longest group name within it
EXACT = {"1 Red": {("Red", "aa0000", "ffffff")}, "1 Rosa": {("Rosa", "bb0000", "ffffff")},
         "2": {("2", "cc0000", "000000"), ("2", "dd0000", "000000")}, "3": {("3", "808285", "ffffff")}, None: {(None, "808285", "ffffff")}}
LONGEST = {"1 Red": ("Red", "aa0000", "ffffff"), "1 Rosa": ("Rosa", "bb0000", "ffffff"),
           "2": ("2", "808285", "ffffff"), "3": ("3", "808285", "ffffff")}


def make_metrics():
    rng = random.Random(7)
    for _ in range(400):
        route_id, name = rng.choice(ROUTES)
        stop = rng.choice(["A:1", "A:2", "B:1"])
        yield dict.fromkeys(SCHEMA.fieldNames()) | {
            "first_ingestion_date": dt.date(2026, 4, rng.choice([13, 14])), "stop_id": stop,
            "stop_name": rng.choice(["Quay", "Zoo", None]), "stop_latitude": rng.choice([1.5, -2.0, None]),
            "stop_display_name": "Pier" if stop == "A:1" else None, "is_station": rng.choice([True, False, None]),
            "route_id": route_id, "route_short_name": name,
            "drift_minutes": rng.randrange({"A:1": 130, "A:2": 320, "B:1": 900}[stop]) / 60,
            "net_drift_minutes": rng.choice([0, rng.randrange(-300, 300)]) / 60,
            "update_count": rng.randrange(2, 40), "monotonicity_violation_count": rng.randrange(5)}


ROWS = list(make_metrics())


@pytest.fixture(scope="module")
def metrics(spark):
    return spark.createDataFrame([tuple(r.values()) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def colors(spark):
    return spark.createDataFrame(COLORS, COLOR_SCHEMA)


def grouped(*keys, rows=ROWS):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found


def at_rank(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def profile(rows):
    drifts = [r["drift_minutes"] for r in rows]
    return {"observed_trip_count": len(rows), "avg_drift_minutes": mean(drifts),
            **{f"p{p}_drift_minutes": at_rank(drifts, p) for p in (50, 90, 95)},
            "avg_update_count": mean(r["update_count"] for r in rows),
            "avg_monotonicity_violation_count": mean(r["monotonicity_violation_count"] for r in rows),
            **{f"pct_trips_drift_ge_{t}_min": mean(d >= t for d in drifts) for t in (2, 5, 10)}}


def rounded(value, places):
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def trust(rows):
    p90 = at_rank([r["drift_minutes"] for r in rows], 90)
    band = 0 if p90 <= 2 else 1 if p90 <= 5 else 2
    return {"eta_trust_score": min(100, max(10, int(rounded(100 - 9 * round(p90, 6), 0)))),
            "suggested_buffer_minutes": math.ceil(round(p90, 6)),
            "eta_trust_label": ["High trust", "Medium trust", "Low trust"][band],
            "student_guidance": ["Safe to trust", "Keep checking", "Add buffer"][band]}


def largest_attributes(rows, names=STOP_ATTRS):
    return {c: max((r[c] for r in rows if r[c] is not None), default=None) for c in names}


def check(found, wanted, *keys):
    """``found`` has one row for each key of ``wanted``, with its values."""
    rows = {tuple(r[k] for k in keys): r for r in found.collect()}
    assert rows.keys() == wanted.keys() and found.count() == len(wanted)
    for key, values in wanted.items():
        for name, value in values.items():
            assert rows[key][name] == (pytest.approx(value) if isinstance(value, float) else value), (key, name)


def test_daily_stops(metrics):
    wanted = {key: profile(rows) | largest_attributes(rows) for key, rows in grouped("first_ingestion_date", "stop_id").items()}
    check(marts.daily_stop_summary(metrics), wanted, "service_date", "stop_id")


def test_daily_routes_have_one_row_for_each_listed_colour(metrics, colors):
    wanted = {(day, route, name, *color): profile(rows)
              for (day, route, name), rows in grouped("first_ingestion_date", "route_id", "route_short_name").items()
              for color in EXACT[name]}
    check(marts.daily_route_summary(metrics, colors), wanted, "service_date", "route_id", "route_short_name",
          "route_group_name", "hex_color", "text_hex_color")


def route_scores():
    for (route, name), rows in grouped("route_id", "route_short_name").items():
        if name is not None:
            nets = [r["net_drift_minutes"] for r in rows]
            yield (route, name), profile(rows) | trust(rows) | {
                "avg_net_drift_minutes": mean(nets), "pct_trips_ran_late": mean(n > 0 for n in nets),
                "pct_trips_ran_early": mean(n < 0 for n in nets),
                **dict(zip(["route_group_name", "hex_color", "text_hex_color"], LONGEST[name], strict=True))}


def test_route_scores(metrics, colors):
    wanted = dict(route_scores())
    check(marts.route_scores(metrics, colors, per_name=True), wanted, "route_id", "route_short_name")
    del wanted["R1", "1 Red"]  # the other name of R1 has the longer colour group
    check(marts.route_scores(metrics, colors), wanted, "route_id", "route_short_name")


def test_stop_scores(metrics):
    wanted = {key: profile(rows) | trust(rows) | largest_attributes(rows) for key, rows in grouped("stop_id").items()}
    assert {w["eta_trust_label"] for w in wanted.values()} == {"High trust", "Medium trust", "Low trust"}
    check(marts.stop_scores(metrics), wanted, "stop_id")


def test_heatmap(metrics):
    left_out = {"p95_drift_minutes", "student_guidance", *[f"pct_trips_drift_ge_{t}_min" for t in (2, 5, 10)]}
    wanted = {key: {k: v for k, v in (profile(rows) | trust(rows) | largest_attributes(rows, STOP_ATTRS[:7])).items() if k not in left_out}
              for key, rows in grouped("route_id", "route_short_name", "stop_id").items() if key[1] is not None}
    found = marts.route_stop_heatmap(metrics)
    assert not left_out & set(found.columns)
    check(found, wanted, "route_id", "route_short_name", "stop_id")

    cells = [(-rounded(w["p90_drift_minutes"], 2), -w["observed_trip_count"], key[0] or "", key[1], key[2]) for key, w in wanted.items()]
    shown = reports.dashboard_heatmap(found).orderBy("position").collect()
    assert [(-r.p90_drift_minutes, -r.observed_trip_count, r.route_id or "", r.route_short_name, r.stop_id) for r in shown] == sorted(cells)
    assert all(r.avg_drift_minutes == rounded(wanted[r.route_id, r.route_short_name, r.stop_id]["avg_drift_minutes"], 2) for r in shown)
    assert {r.stop_label for r in shown if r.stop_id == "A:1"} == {"Pier"}


def test_dashboard_of_routes(metrics, colors):
    scores = marts.route_scores(metrics, colors, per_name=True)
    wanted = dict(route_scores())
    order = sorted(wanted, key=lambda key: (wanted[key]["eta_trust_score"], -wanted[key]["observed_trip_count"], key[0] or ""))
    shown = reports.dashboard_routes(scores).orderBy("position").collect()
    assert [(r.position, r.route_id, r.route_short_name) for r in shown] == [(i + 1, *key) for i, key in enumerate(order)]
    for r in shown:
        w = wanted[r.route_id, r.route_short_name]
        assert (r.p50_drift_minutes, r.p90_drift_minutes, r.pct_trips_drift_ge_5_min) == (
            rounded(w["p50_drift_minutes"], 2), rounded(w["p90_drift_minutes"], 2), rounded(w["pct_trips_drift_ge_5_min"] * 100, 1))
    values = list(wanted.values())
    assert tuple(reports.dashboard_kpis(scores).first()) == (
        len(values), rounded(mean(w["eta_trust_score"] for w in values), 1),
        rounded(mean(w["suggested_buffer_minutes"] for w in values), 1), rounded(mean(w["p90_drift_minutes"] for w in values), 2))


def test_dashboard_of_stops(metrics):
    shown = reports.dashboard_stops(marts.stop_scores(metrics)).orderBy("position").collect()
    assert [(r.position, r.stop_id, r.stop_label) for r in shown] == [(1, "B:1", "Zoo"), (2, "A:2", "Zoo"), (3, "A:1", "Pier")]
    for r in shown:
        rows = grouped("stop_id")[r.stop_id,]
        assert (r.observed_trip_count, r.suggested_buffer_minutes, r.eta_trust_score) == (
            len(rows), trust(rows)["suggested_buffer_minutes"], trust(rows)["eta_trust_score"])


def test_stops_that_drift_most(metrics):
    groups = grouped("stop_id", "stop_name")
    order = sorted(groups, key=lambda k: (-at_rank([r["drift_minutes"] for r in groups[k]], 90), -len(groups[k]), k[0]))[:5]
    found = reports.top_drift_stops(metrics, top_n=5).orderBy("rank").collect()
    assert [(r.rank, r.stop_id, r.stop_name, r.label) for r in found] == [
        (i + 1, stop, name, name or stop) for i, (stop, name) in enumerate(order)]
    assert [r.avg_drift_minutes for r in found] == pytest.approx([mean(r["drift_minutes"] for r in groups[k]) for k in order])


def test_overview(spark, metrics):
    raw = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "run_id string")
    drifts = [r["drift_minutes"] for r in ROWS]
    assert tuple(reports.overview_kpis(raw, metrics).first()) == (400, 4, 3, at_rank(drifts, 50), at_rank(drifts, 90), 4, 2)
