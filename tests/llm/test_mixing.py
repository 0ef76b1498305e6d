import random

import pytest
from pyspark.sql import functions as F

from driftwatch.llm.mixing import WEIGHTS_SCHEMA, leaf_budgets, mix_sources

LEVELS = ["domain", "lang"]


def share_out(leaves, weights, budget, path=()):
    """Water-filling by repeated passes over the siblings."""
    children = sorted({p[:len(path) + 1] for p in leaves if p[:len(path)] == path and len(p) > len(path)})
    if not children:
        return {path: budget}
    open_leaves = {p: n for p, n in leaves.items() if all(weights.get(p[:i], 1) > 0 for i in range(1, len(p) + 1))}
    capacity = {c: sum(n for p, n in open_leaves.items() if p[:len(c)] == c) for c in children}
    listed = [weights[c] for c in children if weights.get(c, 0) > 0]
    weight = {c: weights.get(c, sum(listed) / len(listed) if listed else 1) for c in children}
    got, active = dict.fromkeys(children, 0.0), {c for c in children if weight[c] > 0}
    while active:
        rest = budget - sum(got[c] for c in children if c not in active)
        per = rest / sum(weight[c] for c in active)
        full = {c for c in active if capacity[c] <= per * weight[c]}
        for c in full or active:
            got[c] = capacity[c] if full else per * weight[c]
        active = active - full if full else set()
    out = {}
    for c in children:
        out |= share_out(leaves, weights, got[c], c)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_budgets_equal_repeated_redistribution(spark, seed):
    rng = random.Random(seed)
    leaves = {(a, b, c): rng.choice([0, 5, 50, 900]) for a in "xyz" for b in "pq" for c in "123" if rng.random() < 0.8}
    weights = {("x",): 3.0, ("y",): 1.0, ("x", "p"): 0.2, ("x", "q"): 0.8, ("y", "p"): 0.0, ("z", "q", "1"): 5.0}
    total = sum(leaves.values())
    for share in (0.2, 0.7, 2.0):
        frame = spark.createDataFrame([(list(p), n) for p, n in leaves.items()], "path array<string>, tokens long")
        table = spark.createDataFrame([(list(p), w) for p, w in weights.items()], WEIGHTS_SCHEMA)
        found = {tuple(r.path): r.target for r in leaf_budgets(frame, table, 3, F.sum("tokens") * share).collect()}
        want = share_out(leaves, weights, total * share)
        assert found.keys() == leaves.keys()
        assert all(abs(found[p] - want.get(p, 0)) <= 1 for p in leaves)


def test_text_of_excluded_branches_is_no_capacity(spark):
    leaves = {("a", "x"): 500, ("a", "y"): 10, ("b", "x"): 900}
    frame = spark.createDataFrame([(list(p), n) for p, n in leaves.items()], "path array<string>, tokens long")
    table = spark.createDataFrame([(["a", "x"], 0.0)], WEIGHTS_SCHEMA)
    found = {tuple(r.path): r.target for r in leaf_budgets(frame, table, 2, F.lit(800)).collect()}
    assert found == {("a", "x"): 0, ("a", "y"): 10, ("b", "x"): 790}


def test_prefixes_and_epochs(spark):
    rows = [(i, " ".join("w" * (i % 7)), "big", "en", "t", 1) for i in range(600)]
    rows += [(1000 + i, "one two three", "small", None, "t", 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, path string, tokens int")
    weights = spark.createDataFrame([(["big"], 0.8), (["small"], 0.2)], WEIGHTS_SCHEMA)
    found = mix_sources(docs, LEVELS, weights, share=0.5, max_epochs=3, seed=4).toPandas()
    assert list(found.columns) == [*docs.columns, "epoch"]
    size = found.text.str.split().str.len()
    total = sum(len(r[1].split()) for r in rows)
    # the small domain has 60 tokens: three epochs of it are less than its share
    assert (found[found.domain == "small"].groupby("doc_id").epoch.apply(list).map(tuple) == (0, 1, 2)).all()
    spent = size[found.domain == "big"].sum()
    assert total * 0.5 - 180 - 7 <= spent <= total * 0.5 - 180
    assert not found.duplicated(["doc_id", "epoch"]).any()
    again = mix_sources(docs.repartition(7), LEVELS, weights, share=0.5, max_epochs=3, seed=4).toPandas()
    assert sorted(zip(found.doc_id, found.epoch)) == sorted(zip(again.doc_id, again.epoch))


def test_whole_corpus_nulls_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string, domain string, lang string"
    rows = [(1, "a b", "x", "en"), (1, "a b", "x", "en"), (None, "c", None, None), (2, None, "x", "en"), (3, "", "y", None)]
    weights = spark.createDataFrame([], WEIGHTS_SCHEMA)
    found = mix_sources(spark.createDataFrame(rows, schema), LEVELS, weights).drop("epoch").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, rows))
    assert mix_sources(spark.createDataFrame([], schema), LEVELS, weights).collect() == []
