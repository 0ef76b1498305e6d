import random

import numpy as np

from driftwatch.llm import quality

SCHEMA = "doc_id long, text string, lang string, perplexity int"


def prose(rng, words, n=60):
    return " ".join(rng.choices(words, k=n)) + "."


def test_probabilities_add_up_and_follow_the_counts(spark):
    texts = ["abab abab abac", "ab\n", "", None, "Zz 9 é!"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.fit_model(frame)
    contexts = sorted({int(g) // quality.SYMBOLS for t in [*texts, "never seen"] if t for g in quality.ngrams(t.encode())})
    wanted = [(c * quality.SYMBOLS + i,) for c in contexts for i in range(quality.SYMBOLS)]
    found = {r.gram: r.chance for r in quality.chances(spark.createDataFrame(wanted, "gram long"), model).collect()}
    chances = np.array([found[g] for g, in wanted]).reshape(-1, quality.SYMBOLS)
    assert len(found) == len(wanted) and np.allclose(chances.sum(axis=1), 1, atol=1e-9)
    after_aba = chances[contexts.index(int(quality.ngrams(b"\naba?")[-1]) // quality.SYMBOLS)]
    assert after_aba.argmax() == ord("b") and after_aba[ord("c")] > after_aba[ord("d")]  # b, then c
    counts = {r.gram: r.n for r in quality.count_ngrams(frame).collect()}
    assert sum(counts.values()) == sum(len((t or "").encode()) for t in texts)


def test_every_character_counts_as_itself(spark):
    """Capitals, digits, marks and letters of other scripts differ from each other."""
    pairs = [("ABBA ABBA", "QXXQ QXXQ"), ("12 21 12", "98 89 98"), ("(a) (b)", "#a# #b#"), ("дом дома", "жук жука")]
    rows = [(i, text * 20, "en") for i, text in enumerate([t for pair in pairs for t in pair])]
    trusted = spark.createDataFrame([(i,) for i in range(0, len(rows), 2)], "doc_id long")
    found = {r.doc_id: r.perplexity for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), trusted).collect()}
    assert all(found[i + 1] > 5 * found[i] for i in range(0, len(rows), 2))


def test_common_and_other_ngrams_give_one_perplexity(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdé ", k=rng.randrange(60))), "en") for i in range(40)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = quality.fit_model(docs.where("id < 20").select("id", "text"))
    grams = {int(g) for _, text, _ in rows for g in quality.ngrams(text.encode())}
    chance = {r.gram: r.chance for r in quality.chances(spark.createDataFrame([(g,) for g in grams], "gram long"), model).collect()}
    for places in (quality.PLACES, 7):  # 7: nearly all are joined
        monkeypatch.setattr(quality, "PLACES", places)
        for r in quality.perplexities(docs, model).collect():
            logs = [np.log(chance[int(g)]) for g in quality.ngrams(rows[r.id][1].encode())]
            assert r.perplexity == (None if not logs else round(r.perplexity, 6))
            assert not logs or abs(r.perplexity - np.exp(-np.mean(logs))) < 1e-5


def test_noise_is_rejected_and_prose_kept(spark):
    rng = random.Random(3)
    words = {"en": ["the", "house", "stands", "near", "river", "and", "old", "trees"],
             "fr": ["la", "maison", "est", "près", "du", "fleuve", "et", "forêt"]}
    rows = [(i, prose(rng, words[lang]), lang, 1) for i in range(300) for lang in [rng.choice(["en", "fr"])]]
    noise = [(1000 + i, "".join(rng.choices("qxz#%$7KW", k=200)), rng.choice(["en", None, "de"]), 1) for i in range(20)]
    odd = [(2000, None, "en", 1), (2001, "", "en", 1), (None, prose(rng, words["en"]), "en", 1)]
    docs = spark.createDataFrame(rows + noise + odd, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)] + [(None,), (0,)], "doc_id long")
    found = {r.doc_id: r for r in quality.score_quality(docs, trusted, quantile=1.0).collect()}
    assert len(found) == len(rows + noise + odd)
    assert sum(found[i].keep for i in range(1, 300, 2)) >= 0.9 * 150  # not seen in training
    assert all(found[i].keep for i in range(0, 300, 2))
    assert not any(found[r[0]].keep for r in noise + odd[:2])
    assert found[2000].perplexity is None and found[None].keep


def test_nothing_trusted_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert [r.keep for r in quality.score_quality(spark.createDataFrame([(1, "a", "en", 0)], SCHEMA), none).collect()] == [True]
    assert quality.score_quality(spark.createDataFrame([], SCHEMA), none).collect() == []
