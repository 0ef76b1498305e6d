"""Predict the language of a text in two steps: its family, then the language.

Related languages share most of their letter sequences, so one classifier for all is
weakest where it matters. Here one-versus-one linear support vector machines first
tell families apart, and others, fitted on one family's texts only, its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.words import pieces
from driftwatch.session import checkpoint_dir

FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1500
DIMENSIONS = 2048

_LETTER = regex.compile(r"\p{L}")
_CODES = np.zeros(256, np.int32)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CODES[0x80:] = np.arange(27, 155)


def letter_features(text: bytes) -> np.ndarray:
    """Square roots of hashed letter-trigram counts over the whole text, of length 1."""
    codes = _CODES[np.frombuffer(b" " + text + b" ", np.uint8)]
    if len(codes) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    slots = (codes[:-2] * 7919 + codes[1:-1] * 131 + codes[2:]) % DIMENSIONS
    counts = np.bincount(slots, minlength=DIMENSIONS)
    counts[0] = 0  # runs without letters
    return (np.sqrt(counts) / max(1.0, np.sqrt(counts.sum()))).astype(np.float32)


@dataclass
class Duels:
    """One-versus-one classifiers between ``classes``."""

    classes: list[str]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def choose(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most duels (ties: by larger margins), and how sure its
        closest duel is, from 0 to 1."""
        n = len(features)
        if len(self.classes) == 1:
            return np.zeros(n, int), np.ones(n)
        margins = features @ self.coefficients.T + self.intercepts
        wins, closest = np.zeros((n, len(self.classes))), np.full((n, len(self.classes)), np.inf)
        for margin, (a, b) in zip(margins.T, combinations(range(len(self.classes)), 2), strict=True):
            for c, m in ((a, margin), (b, -margin)):
                wins[:, c] += (m > 0) + 1e-3 * np.tanh(m)
                closest[:, c] = np.minimum(closest[:, c], m)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * closest[np.arange(n), best]))


@dataclass
class LanguageModel:
    """``families`` chooses a family, ``members`` holds each family's own duels."""

    families: Duels | None = None
    members: dict[str, Duels] = field(default_factory=dict)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text."""
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if _LETTER.search(t.decode("utf-8", "replace"))]
        if not known or self.families is None:
            return languages, scores
        features = np.stack([letter_features(texts[i]) for i in known])
        family, sure = self.families.choose(features)
        for number, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == number)
            if len(rows):
                best, member_sure = self.members[name].choose(features[rows])
                for row, choice, score in zip(rows, best, sure[rows] * member_sure, strict=True):
                    languages[known[row]] = self.members[name].classes[choice]
                    scores[known[row]] = score
        return languages, scores


def _fit_duels(rows: DataFrame, label: str, classes: list[str]) -> Duels:
    from pyspark.ml.classification import LinearSVC  # not at the top: Python workers import this module

    found = [LinearSVC(maxIter=25, regParam=1e-4, standardization=False, featuresCol="features", labelCol="label")
             .fit(rows.where(F.col(label).isin(a, b)).select("features", (F.col(label) == a).cast("double").alias("label")))
             for a, b in combinations(classes, 2)]
    return Duels(classes, np.array([m.coefficients.toArray() for m in found]), np.array([m.intercept for m in found]))


def fit_languages(docs: DataFrame, families: dict[str, tuple[str, ...]] = FAMILIES,
                  rows_per_language: int = ROWS_PER_LANGUAGE, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``rows_per_language`` documents of each language, drawn by id.

    Rows with a null language or a text without letters are left out. A language that
    no family lists is a family of its own. Without any row the model knows nothing.
    """
    from pyspark.ml.functions import array_to_vector

    checkpoint_dir(docs.sparkSession)
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel()
    family = {lang: next((f for f, own in families.items() if lang in own), lang) for lang in counts}
    chance = F.lit(0.0)
    for lang, count in counts.items():
        chance = F.when(F.col("lang") == lang, rows_per_language / count).otherwise(chance)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in pieces(batches):
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(langs, pa.string()), "family": pa.array([family[x] for x in langs], pa.string()),
                "features": pa.array([letter_features(t) for t in texts], pa.list_(pa.float32()))})

    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < chance * 1_000_000
    rows = (labelled.where(drawn).select("lang", "text").mapInArrow(featurise, "lang string, family string, features array<float>")
            .select("lang", "family", array_to_vector("features").alias("features")).checkpoint())
    groups: dict[str, list[str]] = {}
    for lang in sorted(counts):
        groups.setdefault(family[lang], []).append(lang)
    return LanguageModel(_fit_duels(rows, "family", sorted(groups)),
                         {name: _fit_duels(rows, "lang", langs) for name, langs in groups.items()})


def language_of(model: LanguageModel):
    """A column function: the text's ``lang`` and ``score`` as one struct."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        batch = pa.RecordBatch.from_arrays([texts, texts], ["", "text"])
        for _, piece in pieces(iter([batch])):
            found = model.predict(piece)
            languages += found[0]
            scores.append(found[1])
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())], ["lang", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, lang_pred, score`` for every row, from the whole text alone.

    Null text and text without letters give ``und`` and 0. Other columns are not read.
    """
    return docs.select(F.col(id_col), language_of(model)(F.col(text_col)).alias("found")).select(
        id_col, F.col("found.lang").alias("lang_pred"), "found.score")
