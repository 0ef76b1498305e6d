import random
import re

import pytest

from driftwatch.llm import ngram_join
from driftwatch.llm.ngram_join import similar_groups


def brute_force(rows, words, percent):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [tuple(found[i:i + words]) for i in range(len(found) - words + 1)] or [tuple(found)] * bool(found)
        sets[key] = set(runs)
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    return {k: (len(s), component[k]) for k, s in sets.items()}


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [rng.choice(vocabulary)], [words[at], rng.choice(vocabulary)]])
        words = words or ["x"]
    return words


@pytest.mark.parametrize(("words", "percent", "block", "area_blocks", "seed"), [
    (3, 90, 500, 16, 1), (5, 80, 7, 16, 2), (1, 60, 3, 1, 3), (3, 88, 2, 1, 4)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, words, percent, block, area_blocks, seed):
    monkeypatch.setattr(ngram_join, "AREA_BLOCKS", area_blocks)
    rng = random.Random(seed)
    vocabulary = [f"W{i}" for i in range(60)] + ["É", "ß"]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "One  two\n")]
    for _ in range(14):
        base = rng.choices(vocabulary, k=rng.choice([3, 9, 12, 40, 120]))
        for _ in range(rng.choice([1, 4, 12])):
            base = edited(rng, base, rng.choice([0, 1, 1, 3]), vocabulary)
            rows.append((len(rows), " ".join(base)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(k, t, 1, "n") for k, t in rows], "doc_id long, text string, n int, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in similar_groups(docs, words, percent, block=block).collect()}
    assert found == brute_force(rows, words, percent)
    assert len({c for _, c in found.values()}) < len(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema), 3, 90).collect() == []
    twice = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (9, "a b c d"), (None, "a b c d")], schema)
    found = sorted((r.doc_id, r.component_id) for r in similar_groups(twice, 3, 90).collect())
    assert found == [(7, 7), (7, 7), (9, 7)]
