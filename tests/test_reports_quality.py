"""Reports, quality rules, colour matching and model helpers against
brute-force computations in pandas on the same small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators import colors as C
from driftwatch.operators import model as M
from driftwatch.operators import quality as Q
from driftwatch.operators import reports as R
from driftwatch.plans.pipeline import metrics_from_raw
from driftwatch.sources.tables import load_table


@pytest.fixture(scope="module")
def metrics(spark, small):
    return metrics_from_raw(load_table(spark, small, "departure_snapshots")).cache()


def test_histogram_counts_every_metric(metrics):
    hist = R.drift_histogram(metrics).orderBy("bin").collect()
    assert [h.bin for h in hist] == list(range(1, 31))
    assert sum(h.trip_count for h in hist) == metrics.count()
    drifts = [r.drift_minutes for r in metrics.select("drift_minutes").collect()]
    lo, hi = min(drifts), max(drifts)
    w = (hi - lo) / 30
    for h in hist:
        expected = sum(1 for d in drifts if h.bin_start <= d < h.bin_end or (h.bin == 30 and d == hi))
        assert h.trip_count == expected
    assert hist[0].bin_start == lo and math.isclose(hist[-1].bin_end, lo + 30 * w)


def test_exact_quantiles(metrics):
    drifts = np.array([r.drift_minutes for r in metrics.select("drift_minutes").collect()])
    q = R.drift_quantiles(metrics).first()
    assert q.median_drift == pytest.approx(np.percentile(drifts, 50))
    assert q.p90_drift == pytest.approx(np.percentile(drifts, 90))


def _rank_value(values, p):
    values = sorted(values)
    return values[max(1, math.ceil(p * len(values))) - 1]


def test_top_routes_match_brute_force(metrics):
    pdf = metrics.select("route_short_name", "drift_minutes").toPandas().dropna()
    groups = pdf.groupby("route_short_name")["drift_minutes"].apply(list)
    rows = [(name, len(v), _rank_value(v, 0.9)) for name, v in groups.items() if len(v) >= 2]
    rows.sort(key=lambda r: (-r[2], -r[1], r[0]))
    got = R.top_drift_routes(metrics).orderBy("rank").collect()
    assert [(g.route_short_name, g.observed_trips) for g in got] == [(r[0], r[1]) for r in rows[:15]]
    assert [g.rank for g in got] == list(range(1, len(got) + 1))


def test_featured_trip_prefers_enough_updates(metrics):
    f = R.featured_trip(metrics).first()
    best = (metrics.where("update_count >= 5")
            .orderBy(F.desc("drift_minutes"), F.desc("update_count"), "metric_key").first())
    assert f.metric_key == best.metric_key


def test_not_null_counts(spark, odd):
    raw = load_table(spark, odd, "departure_snapshots")
    audit = load_table(spark, odd, "ingestion_audit")
    colors = load_table(spark, odd, "route_colors")
    got = {(r.table_name, r.column_name): r.null_count for r in Q.check_not_null(
        {"departure_snapshots": raw, "ingestion_audit": audit, "route_colors": colors}).collect()}
    pdf = raw.toPandas()
    for col in Q.NOT_NULL_RULES["departure_snapshots"]:
        assert got[("departure_snapshots", col)] == int(pdf[col].isna().sum())


def test_accepted_values_find_outsiders(spark, odd):
    audit = load_table(spark, odd, "ingestion_audit")
    got = {r.bad_value: r.occurrences for r in
           Q.values_outside(audit, "ingestion_audit", "status", Q.AUDIT_STATUSES).collect()}
    pdf = audit.toPandas()
    bad = pdf[pdf.status.notna() & ~pdf.status.isin(Q.AUDIT_STATUSES)].status.value_counts()
    assert got == {k: int(v) for k, v in bad.items()}


def test_feed_coverage_top(spark, small):
    raw = load_table(spark, small, "departure_snapshots")
    got = Q.feed_coverage(raw).orderBy("position").collect()
    pdf = raw.toPandas()
    keys = ["source_stop_id", "stop_id", "stop_name", "route_short_name"]
    counts = pdf.groupby(keys, dropna=False).size().sort_values(ascending=False)
    assert [g.snapshot_rows for g in got] == list(counts.values[:25])


def test_longest_match_colours(spark):
    # Route and colour names are made up for the test.
    routes = spark.createDataFrame(
        [("R1", "3X Fern Express"), ("R2", "Fernwood"), ("R3", "9 Plum"), ("R4", "5_X Night")],
        "route_id string, route_short_name string")
    colours = spark.createDataFrame([
        ("3 Fern", "Fern", "4f7942", "ffffff"),
        ("3X Fern Express", "Fern Express", "79424f", "ffffff"),
        ("N", "", "1a1a2e", "f0f0f0"),
        ("Plum", None, "8e4585", "ffffff"),
        ("x", "5_X", "123456", None),
    ], "route_short_name string, route_group_name string, hex_color string, text_hex_color string")
    got = {r.route_id: (r.route_group_name, r.hex_color, r.text_hex_color)
           for r in C.attach_colors_longest_match(routes, colours).collect()}
    assert got["R1"] == ("Fern Express", "79424f", "ffffff")
    assert got["R2"] == ("Fern", "4f7942", "ffffff")
    assert got["R3"] == ("", "1a1a2e", "f0f0f0")  # only the empty group name matches
    assert got["R4"] == ("5_X", "123456", "ffffff")  # '_' matches any one character


def test_split_is_reproducible_and_sized(spark, small):
    ex = M.training_examples(load_table(spark, small, "departure_snapshots"))
    a = M.split_examples(ex).select(*M.EXAMPLE_KEY, "split").orderBy(*M.EXAMPLE_KEY).collect()
    b = M.split_examples(ex.repartition(5)).select(*M.EXAMPLE_KEY, "split") \
        .orderBy(*M.EXAMPLE_KEY).collect()
    assert a == b
    n = len(a)
    tests = sum(1 for r in a if r.split == "test")
    assert abs(tests - 0.25 * n) <= max(5, 4 * math.sqrt(n))
    seq = M.split_examples(ex, by_sequence=True).groupBy(*M.SEQUENCE_OF_EXAMPLE) \
        .agg(F.countDistinct("split").alias("sides")).where("sides > 1").count()
    assert seq == 0


def test_encoding_is_centred_on_train(spark, small):
    ex = M.split_examples(M.training_examples(load_table(spark, small, "departure_snapshots")))
    enc = M.encode_features(ex)
    means = enc.where("split = 'train'").agg(
        *[F.avg(f"{f}_scaled").alias(f) for f in M.NUMERIC_FEATURES]).first()
    for f in M.NUMERIC_FEATURES:
        assert abs(means[f]) < 1e-9
    assert enc.where("split = 'train' AND (route_code < 0 OR stop_code < 0)").count() == 0


def test_label_balance(spark, small):
    ex = M.training_examples(load_table(spark, small, "departure_snapshots"))
    row = M.label_balance(ex).first()
    pdf = ex.toPandas()
    assert row.training_rows == len(pdf)
    assert row.positive_rows == int((pdf[M.LABEL] == 1.0).sum())


# Score, buffer, label and colour expected for a p90 drift in minutes.
DISPLAY_CARDS = {
    None: (None, None, None, None),
    0.0: (100, 1, "High trust", "#16a34a"),
    0.5: (96, 1, "High trust", "#16a34a"),  # 95.5 goes to the even neighbour
    1.5: (86, 2, "High trust", "#16a34a"),  # and so does 86.5
    2.0: (82, 2, "High trust", "#16a34a"),
    2.01: (82, 3, "Medium trust", "#f59e0b"),
    5.0: (55, 5, "Medium trust", "#f59e0b"),
    5.2: (53, 6, "Low trust", "#ef4444"),
    10.0: (10, 10, "Low trust", "#ef4444"),
    40.0: (10, 40, "Low trust", "#ef4444"),
}


def test_route_trust_cards(spark):
    rows = [(str(i), f"R{i}", "808285", "ffffff", 3, p90) for i, p90 in enumerate(DISPLAY_CARDS)]
    df = spark.createDataFrame(rows, "route_id string, route_short_name string, hex_color string, "
                                     "text_hex_color string, observed_trip_count long, p90_drift_minutes double")
    found = {r.p90_drift_minutes: (r.display_trust_score, r.display_buffer_minutes, r.display_trust_label, r.display_color)
             for r in R.route_trust_cards(df).collect()}
    assert found == DISPLAY_CARDS


def test_histogram_of_equal_drifts_fills_the_first_bin(spark):
    rows = R.drift_histogram(spark.createDataFrame([(2.5,)] * 7, "drift_minutes double")).orderBy("bin").collect()
    assert [r.trip_count for r in rows] == [7] + [0] * 29
