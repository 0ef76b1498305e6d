import random

from driftwatch.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int"
# Made-up sentences in five languages; Finnish stands for a language without listed relatives.
WORDS = {
    "en": "the water house with through there which would right street brother evening",
    "de": "das wasser haus mit durch dort welche würde recht straße bruder abend zeitung",
    "fr": "l'eau maison avec à travers là laquelle serait droit rue frère soirée journaux",
    "es": "agua casa con través allí cual sería derecho calle hermano noche periódicos señor",
    "fi": "vesi talo kanssa läpi siellä mikä olisi oikea katu veli ilta sanomalehti yötä",
}


def rows(rng, n, first=0):
    langs = [rng.choice(sorted(WORDS)) for _ in range(n)]
    return [(first + i, " ".join(rng.choices(WORDS[x].split(), k=12)).capitalize(), x, "s", 1) for i, x in enumerate(langs)]


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    odd = [(5000, None, "en", "s", 1), (5001, "", "en", "s", 1), (5002, "12 + 3 = 15 ! ½ ² Ⅷ", "de", "s", 1),
           (5003, rows(rng, 1)[0][1], None, "s", 1), (None, "das haus", "de", "s", 1)]
    model = language_id.fit_languages(spark.createDataFrame(rows(rng, 600) + odd, SCHEMA), rows_per_language=80)
    assert model.families.classes == ["fi", "germanic", "romance"]
    test = rows(rng, 300, 10_000)
    found = {r.doc_id: r for r in language_id.predict_languages(spark.createDataFrame(test + odd, SCHEMA), model).collect()}
    assert len(found) == 305 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[r[0]].lang_pred == r[2] for r in test) >= 0.97 * 300
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (5000, 5001, 5002))


def test_one_language_and_none(spark):
    docs = spark.createDataFrame([(i, "the house", "en", "s", 1) for i in range(5)], SCHEMA)
    only = language_id.fit_languages(docs)
    assert {r.lang_pred for r in language_id.predict_languages(docs, only).collect()} == {"en"}
    unknown = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(docs, unknown).collect()} == {"und"}
