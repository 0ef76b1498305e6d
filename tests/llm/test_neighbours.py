import numpy as np
from pyspark.sql import functions as F

from driftwatch.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def brute_force(rows, k=10):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q)[:k]
            for q in good if q % 100 == 0}


def search(spark, rows, **settings):
    frame = spark.createDataFrame([(i, v, "s", 1) for i, v in rows], SCHEMA)
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0, **settings).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((2500, 24))
    base[1200:1700] = base[1200]  # equal vectors tie
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(base)]
    exact = brute_force(rows)
    found = search(spark, rows, lists=16, probes=12, part_rows=150)
    assert found.keys() == exact.keys()
    hits = sum(len({i for _, i in found[q]} & {i for _, i in exact[q]}) for q in exact)
    assert hits >= 0.9 * sum(map(len, exact.values()))
    assert found[1200] == exact[1200] == [(0.0, i) for i in range(1201, 1211)]
    assert search(spark, rows, lists=1, probes=1)[100] == exact[100]


def test_odd_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (1, [1.0, 1.0]), (100, [5.0, 5.0])]
    assert search(spark, rows) == {0: [(1.0, 1), (41 ** 0.5, 100)], 100: [(32 ** 0.5, 1), (41 ** 0.5, 0)]}
    assert search(spark, []) == {}
