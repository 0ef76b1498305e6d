"""Score how likely a text is toxic, from few labels and many weak voters.

Word stems that are dense in documents labelled toxic become voters, beside patterns
of shouting and the like and a voter for finding nothing. No voter is reliable alone,
and some always speak together. A generative model of their votes over all documents
estimates how accurate and how correlated they are. Its posterior labels train a
linear classifier on the counts of many more stems, which then reads whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.resample import word_blocks
from driftwatch.llm.words import pieces
from driftwatch.session import checkpoint_dir

LABELLED_ROWS = 20_000
TRAINING_ROWS = 20_000
STEMS = 250
VOTING_STEMS = 48
SURPRISE = 8.0  # evidence for a stem, as a log likelihood ratio
STEM_BYTES = range(4, 13)
DENSE = 300  # a stem speaks if it has at least one of so many words
PASSES = 8
CORRELATED = 0.1  # less counts as chance

PATTERNS = [re.compile(p) for p in (
    rb"[A-Z]{5,}",  # shouting
    rb"[!?]{2,}",
    rb"(?<=[A-Za-z])[*@$#]+[A-Za-z]",  # masked letters
    rb"(?i)\b(?:you|your|du|dein|tu|toi|vous|usted)\b",
)]
# shares of words with any known stem: none, or at least one of so many
CROWDED = (200, 100, 50, 25)
ALL_STEMS = VOTING_STEMS + len(PATTERNS)
VOTERS = ALL_STEMS + 1 + len(CROWDED)


def stems_of(word: bytes) -> list[bytes]:
    """The word itself, marked by a space, and its beginnings."""
    return [word + b" ", *(word[:n] for n in STEM_BYTES if n <= len(word))]


def count_words(text: bytes) -> Counter:
    """How often the text has each word; letters A to Z in lower case."""
    found: Counter = Counter()
    for words in word_blocks(text):
        found.update(words)
    return found


@dataclass
class StemCounter:
    """Counts known stems in texts; of several stems of one word, the longest."""

    stems: list[bytes]

    def __post_init__(self):
        self.numbers = {stem: i for i, stem in enumerate(self.stems)}
        self.heads = {stem[:STEM_BYTES[0]] for stem in self.stems}

    def __call__(self, text: bytes) -> tuple[np.ndarray, int]:
        counts, words = np.zeros(len(self.stems), np.int64), count_words(text)
        heads, head = self.heads, STEM_BYTES[0]
        for word in [w for w in words if (w + b" ")[:head] in heads]:
            for stem in (word + b" ", *(word[:n] for n in reversed(STEM_BYTES))):
                if stem in self.numbers:
                    counts[self.numbers[stem]] += words[word]
                    break
        return counts, words.total()

    def votes(self, text: bytes, counts: np.ndarray, words: int) -> int:
        """One bit for each voter that speaks."""
        speak = np.zeros(VOTERS, bool)
        dense = counts * DENSE >= max(words, 1)
        speak[:min(len(counts), VOTING_STEMS)] = dense[:VOTING_STEMS]
        speak[VOTING_STEMS:ALL_STEMS] = [sum(1 for _ in p.finditer(text)) * DENSE / 3 > words for p in PATTERNS]
        speak[ALL_STEMS:] = [not dense.any(), *[counts.sum() * share >= max(words, 1) for share in CROWDED]]
        return sum(1 << i for i in np.flatnonzero(speak).tolist())


def _bits(votes: np.ndarray) -> np.ndarray:
    return ((votes[:, None] >> np.arange(VOTERS)) & 1).astype(float)


@dataclass
class LabelModel:
    """Weights of the voters and the log odds of a text on which none speaks."""

    prior: float
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.prior + _bits(votes) @ self.weights)))


def choose_stems(labelled: DataFrame, count: int = STEMS, least_rows: int = 3) -> list[bytes]:
    """Stems dense in more toxic documents than chance explains, strongest first.

    Of stems that begin alike, the strongest one stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for labels, texts in pieces(batches):
            for label, text in zip(labels, texts, strict=True):
                stems: Counter = Counter()
                words = count_words(text)
                for word, times in words.items():
                    for stem in stems_of(word):
                        stems[stem] += times
                found[label].update(s for s, n in stems.items() if n * DENSE >= words.total())
                found[label][b""] += 1
        keys = list(found[0].keys() | found[1].keys())
        for begin in range(0, len(keys), 50_000):
            part = keys[begin:begin + 50_000]
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(part, pa.binary()), "clean": pa.array([found[0][k] for k in part], pa.int64()),
                "toxic": pa.array([found[1][k] for k in part], pa.int64())})

    table = (labelled.select("toxic", "text").mapInArrow(run, "stem binary, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= least_rows).checkpoint())
    total = table.where(F.col("stem") == F.lit(b"")).first()
    if total is None:
        return []
    share = total.toxic / (total.toxic + total.clean)
    expected = (F.col("toxic") + F.col("clean")) * share
    surprise = F.col("toxic") * F.log(F.col("toxic") / expected) - (F.col("toxic") - expected)
    ranked = (table.where((F.col("stem") != F.lit(b"")) & (F.col("toxic") > 2 * expected) & (surprise >= SURPRISE))
              .orderBy(surprise.desc(), F.length("stem").desc(), "stem").limit(count * 40).collect())
    chosen: list[bytes] = []
    for row in ranked:
        stem = bytes(row.stem)
        if len(chosen) < count and not any(c.startswith(stem.rstrip()) or stem.startswith(c.rstrip()) for c in chosen):
            chosen.append(stem)
    return chosen


def fit_label_model(votes: DataFrame, share: float, passes: int = PASSES) -> LabelModel:
    """Estimate the voters from ``votes`` and known labels (``toxic``, may be null).

    Equal votes are grouped first, and each pass sums the groups in Spark, so the
    driver only sees sums for each pair of voters. Silence says nothing by itself, but
    in all, a ``share`` of the texts is to be toxic. Known labels together weigh as much
    as all other texts, so that the estimate does not drift away from them."""
    groups = votes.groupBy("votes", "toxic").agg(F.count("*").alias("n")).checkpoint()
    known_rows, rows = groups.agg(F.sum(F.when(F.col("toxic").isNotNull(), F.col("n"))), F.sum("n")).first()
    anchor = max((rows - known_rows) / known_rows, 1.0)
    prior = wanted = float(np.log(share / (1 - share)))
    model = LabelModel(prior, np.zeros(VOTERS))

    def sums(model: LabelModel | None) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, VOTERS + 1, VOTERS + 1))
            for batch in batches:
                said, n = batch["votes"].to_numpy(), batch["n"].to_numpy().astype(float)
                label = batch["toxic"].to_numpy(zero_copy_only=False).astype(float)
                known = ~np.isnan(label)
                n = np.where(known, n * anchor, n)
                p = np.where(known, np.nan_to_num(label), 0 if model is None else model.posterior(said))
                spoke = np.hstack([_bits(said), np.ones((len(said), 1))])
                for side, weight in enumerate(((1 - p) * n, p * n)):
                    total[side] += (spoke * (weight * (known if model is None else 1))[:, None]).T @ spoke
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size)), "total": pa.array(total.ravel())})

        rows = groups.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
        out = np.zeros(2 * (VOTERS + 1) ** 2)
        for row in rows:
            out[row.cell] = row.total
        return out.reshape(2, VOTERS + 1, VOTERS + 1)

    for number in range(passes):
        both = sums(model if number else None)  # the first pass reads known labels only
        size = np.maximum(both[:, -1, -1], 1)
        prior += wanted - float(np.log(size[1] / size[0])) if number else 0.0
        rates = (both[:, :-1, -1] + 0.1) / (size[:, None] + 0.2)
        joint = both[:, :-1, :-1] / size[:, None, None]
        mix = size / size.sum()
        within = np.einsum("s,sjk->jk", mix, joint - rates[:, :, None] * rates[:, None, :])
        spread = np.sqrt(np.maximum(np.einsum("s,sj->j", mix, rates * (1 - rates)), 1e-12))
        correlation = np.clip(within / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 0)
        correlation[correlation < CORRELATED] = 0
        model = LabelModel(prior, np.log(rates[1] / rates[0]) / (1 + correlation.sum(axis=1)))
    return model


@dataclass
class ToxicityModel:
    """Stems to count and their weights; without stems all texts get ``share``."""

    stems: list[bytes]
    weights: np.ndarray
    intercept: float


def linear_features(counts: np.ndarray, words: int) -> np.ndarray:
    """Counts and length such that a weighted sum compares rates, at an even scale."""
    return np.append(counts, words / DENSE) / np.sqrt(max(words, 1) / DENSE + 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``docs``, of which ``labels`` marks some as toxic (1) or not (0).

    Stems come from about ``labelled_rows`` labelled documents at most, the linear
    classifier from those and about ``training_rows`` others, all drawn by id. The votes
    are modelled over all documents. A document with several labels counts as toxic if
    one says so; null labels count as none. Without labels of both kinds nothing can be
    learned, and every text gets the share of toxic ones, or 0.
    """
    from pyspark.ml.classification import LogisticRegression  # not at the top: Python workers import this module
    from pyspark.ml.functions import array_to_vector

    checkpoint_dir(docs.sparkSession)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    size = known.count()
    known = known.where(drawn < 1_000_000 * labelled_rows / max(size, 1)).checkpoint()
    # at most about labelled_rows rows of two numbers
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id", "left")
    labelled = rows.where("toxic is not null").checkpoint()
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    stems = choose_stems(labelled) if 0 < toxic < total else []
    if not stems:
        share = toxic / total if total else 0.0
        return ToxicityModel([], np.zeros(1), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    count = StemCounter(stems)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in pieces(batches):
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array(labels, pa.int32()), "votes": pa.array([count.votes(t, *count(t)) for t in texts], pa.int64())})

    votes = rows.select("toxic", "text").mapInArrow(vote, "toxic int, votes long")
    model = fit_label_model(votes, toxic / total)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in pieces(batches):
            counted = [count(t) for t in texts]
            votes = np.array([count.votes(t, *c) for t, c in zip(texts, counted, strict=True)], np.int64)
            yield pa.RecordBatch.from_pydict({
                "posterior": pa.array([float(p if known is None else known) for known, p in zip(labels, model.posterior(votes), strict=True)]),
                "features": pa.array([linear_features(*c) for c in counted], pa.list_(pa.float64()))})

    others = rows.where("toxic is null").where(drawn < 1_000_000 * training_rows / F.lit(max(docs.count(), 1))).select("toxic", "text")
    training = (labelled.select("toxic", "text").unionByName(others).mapInArrow(examples, "posterior double, features array<double>")
                .select(array_to_vector("features").alias("features"), F.explode(F.array(
                    F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")),
                    F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight")))).alias("side"))
                .select("features", "side.label", "side.weight").checkpoint())
    linear = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False, weightCol="weight").fit(training)
    return ToxicityModel(stems, linear.coefficients.toArray(), float(linear.intercept))


def toxicity_of(model: ToxicityModel):
    """A column function: how likely a text is toxic, from 0 to 1."""
    count = StemCounter(model.stems)

    def score(text: bytes) -> float:
        margin = model.intercept + float(linear_features(*count(text)) @ model.weights)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, texts], ["", "text"])
        return pa.array([score(t) for _, piece in pieces(iter([batch])) for t in piece], pa.float64())

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, score`` for every row, from the whole text alone.

    Null and empty texts get the score of a text without words. Long texts are counted
    in blocks; repeated rows are all returned. Other columns are not read.
    """
    return docs.select(id_col, toxicity_of(model)(F.col(text_col)).alias("score"))
