import random

import numpy as np
import pytest

from driftwatch.llm import toxicity as X

INSULTS = ["zorgat", "plimbus", "quenk"]  # made up for the test


def make_rows(count, seed):
    """Invented texts; a third of them insult, each by some of the three words."""
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(count):
        toxic = int(rng.random() < 1 / 3)
        words = rng.choices(plain, k=rng.choice([8, 40, 300]))
        if toxic:
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "en", "est"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = make_rows(900, 1)
    odd = [(5000, None), (5001, ""), (5002, "la " * 300_000 + "quenk "), (5003, "quenk " * 200_000), (None, "quenk"), (7, rows[7][1])]
    docs = spark.createDataFrame([(i, t, 0.5, 1) for i, t, _ in rows] + [(i, t, 0.5, 1) for i, t in odd],
                                 "doc_id long, text string, score double, toxic int").repartition(6)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(1, None), (None, 1), (3, rows[3][2])],
                                   "doc_id long, toxic int")
    scores = [(r.doc_id, r.score) for r in X.score_toxicity(docs, X.fit_toxicity(docs.where("doc_id < 600"), labels)).collect()]
    assert len(scores) == len(rows) + len(odd)
    assert all(0 <= s <= 1 for _, s in scores)
    by_id = dict(scores)
    held_out = [(by_id[i] >= 0.7, y) for i, _, y in rows if i >= 600]
    assert np.mean([guess == y for guess, y in held_out]) >= 0.97
    assert by_id[5000] == by_id[5001] < 0.5
    assert by_id[5002] < 0.1
    assert by_id[5003] > 0.9


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_without_labels_of_both_kinds_all_texts_score_alike(spark, labels):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, None)], "doc_id long, text string")
    model = X.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    share = np.mean([y for _, y in labels]) if labels else 0
    assert [r.score for r in X.score_toxicity(docs, model).collect()] == pytest.approx([share] * 3, abs=1e-6)
    assert X.score_toxicity(docs.limit(0), model).collect() == []


def test_label_model_tells_good_voters_from_bad_and_doubled_ones(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        toxic = int(rng.random() < 0.3)
        votes = sum(1 << k for k, (on, off) in enumerate([(0.8, 0.02), (0.3, 0.3), (0.6, 0.05)]) if rng.random() < (on if toxic else off))
        votes |= (votes >> 2 & 1) << 3  # the fourth voter repeats the third
        rows.append((votes if votes & ~2 else votes | 1 << X.ALL_STEMS, toxic if i < 300 else None))
    model = X.fit_label_model(spark.createDataFrame(rows, "votes long, toxic int"), 0.3)
    good, useless, third, copy = model.weights[:4]
    assert good > 2
    assert abs(useless) < 0.3
    assert third == copy
    assert 0.5 < third + copy < good
    assert model.weights[X.ALL_STEMS] < -1
