"""Judge text quality by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of the last few bytes, each byte
a symbol of its own. It grows with the trusted text: the tables of its orders stay
distributed and are joined on n-grams, contexts and endings. Most of a text consists of
few n-grams. Tasks hold the chances of those, in a table of fixed size, and add them up
as they read; only the other n-grams are joined with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.joins import broadcast_if_few, split_by_keys
from driftwatch.llm.words import pieces
from driftwatch.session import checkpoint_dir

SYMBOLS = 256
ORDER = 5
QUANTILE = 0.995
PLACES = 4_194_301  # a prime, so that n-grams spread over all places
COUNTED_BYTES = 4_000_000


def ngrams(text: bytes) -> np.ndarray:
    """The text's n-grams of bytes as numbers, one for each byte; it starts after a line end."""
    codes = np.frombuffer(b"\n" * (ORDER - 1) + text, np.uint8).astype(np.int64)
    grams = codes[:len(text)].copy()
    for i in range(1, ORDER):
        grams = grams * SYMBOLS + codes[i:len(text) + i]
    return grams


def _counted(texts: DataFrame) -> DataFrame:
    """``gram, n`` for each few megabytes of a frame of ids and texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, piece in pieces(batches, COUNTED_BYTES):
            seen, n = np.unique(np.concatenate([ngrams(t) for t in piece]), return_counts=True)
            for start in range(0, len(seen), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_pydict({"gram": pa.array(seen[part], pa.int64()), "n": pa.array(n[part], pa.int64())})

    return texts.mapInArrow(run, "gram long, n long")


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over a frame of ids and texts."""
    return _counted(texts).groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for counts of 1, 2 and more, from how many n-grams have which count."""
    row = counts.agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(int(x), 1) for x in row)
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), i - 0.05) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]


@dataclass
class Order:
    """One order of the model: what is left of each seen n-gram's count (``gram, own``),
    and each context's counts and what was taken from them (``context, total, given``)."""

    grams: DataFrame
    contexts: DataFrame


def fit_model(trusted: DataFrame) -> list[Order]:
    """The model's orders, lowest first, from ids and texts.

    The highest order uses counts, lower orders the number of different symbols seen
    before an n-gram.
    """
    tables = [count_ngrams(trusted).checkpoint()]
    for order in range(ORDER - 1, 0, -1):
        tables.append(tables[-1].groupBy((F.col("gram") % SYMBOLS ** order).alias("gram")).agg(F.count("*").alias("n")).checkpoint())
    model = []
    for table in reversed(tables):
        one, two, more = _discounts(table)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        contexts = table.groupBy(F.expr(f"gram div {SYMBOLS}").alias("context")).agg(
            F.sum("n").alias("total"), F.sum(discount).alias("given"))
        model.append(Order(table.select("gram", (F.col("n") - discount).alias("own")), contexts.checkpoint()))
    return model


def chances(grams: DataFrame, model: list[Order]) -> DataFrame:
    """``gram, chance`` of each n-gram's last symbol after the others, for distinct n-grams.

    Every order gives a part of its mass to the next lower one, and the lowest to all
    symbols alike. A context that was never seen gives all of it.
    """
    if not model:
        return grams.select("gram", F.lit(1 / SYMBOLS).alias("chance"))
    ending = (F.col("gram") % SYMBOLS ** (len(model) - 1)).alias("ending")
    lower = chances(grams.select(ending.alias("gram")).distinct(), model[:-1]).toDF("ending", "lower")
    found = (grams.select("gram", ending, F.expr(f"gram div {SYMBOLS}").alias("context"))
             .join(lower, "ending").join(model[-1].contexts, "context", "left").join(model[-1].grams, "gram", "left"))
    own, given = F.coalesce(F.col("own") / F.col("total"), F.lit(0.0)), F.coalesce(F.col("given") / F.col("total"), F.lit(1.0))
    return found.select("gram", (own + given * F.col("lower")).alias("chance"))


def _common_chances(texts: DataFrame, model: list[Order]) -> tuple[np.ndarray, np.ndarray]:
    """Common n-grams and the logarithms of their chances.

    Each n-gram has a place, its remainder. Of those with one place the commonest in
    ``texts`` has it, so their number is limited. Those seen once in some megabytes do not compete."""
    common = _counted(texts).where("n > 1").groupBy("gram").agg(F.sum("n").alias("n"))
    held = common.groupBy(F.col("gram") % PLACES).agg(F.max(F.struct("n", "gram")).getField("gram").alias("gram"))
    rows = chances(held.select("gram").checkpoint(), model).toArrow()
    return rows["gram"].to_numpy(), np.log(rows["chance"].to_numpy())


def perplexities(rows: DataFrame, model: list[Order]) -> DataFrame:
    """``id, lang, perplexity`` for each row of ``id, text, lang``; null without text."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind, id_type = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)
    common = rows.sparkSession.sparkContext.broadcast(_common_chances(rows.select("id", "text"), model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, logs = np.full(PLACES, -1, np.int64), np.zeros(PLACES)
        held[common.value[0] % PLACES], logs[common.value[0] % PLACES] = common.value
        for keys, texts in pieces(batches):
            grams = np.concatenate([ngrams(t) for t in texts])
            sizes = np.array([len(t) for t in texts])
            text, place = np.repeat(np.arange(len(texts)), sizes), grams % PLACES
            known = held[place] == grams
            others = np.bincount(text[~known], minlength=len(texts))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([k["id"] for k in keys], id_type), "lang": pa.array([k["lang"] for k in keys], pa.string()),
                "size": pa.array(sizes, pa.int64()),
                "known": pa.array(np.bincount(text[known], logs[place[known]], len(texts)), pa.float64()),
                "others": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(others)]).astype(np.int32), grams[~known])})

    read = (rows.select(F.struct("id", "lang").alias("key"), "text")
            .mapInArrow(run, f"id {kind}, lang string, size long, known double, others array<long>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    others = read.select("row", F.explode("others").alias("gram"))
    found = chances(others.select("gram").distinct().checkpoint(), model)
    late = others.join(found, "gram").groupBy("row").agg(F.sum(F.log("chance")).alias("late"))
    mean = (F.col("known") + F.coalesce("late", F.lit(0.0))) / F.col("size")
    # rounded, so that copies of a text are alike in whatever order the logarithms were added
    return read.join(late, "row", "left").select("id", "lang", F.when(F.col("size") > 0, F.round(F.exp(-mean), 6)).alias("perplexity"))


def score_quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Return ``id_col, perplexity, limit, trusted, keep`` for every row.

    ``trusted`` has the ids of trusted documents. The model reads all of their text. A
    language's ``limit`` is the ``quantile`` of its trusted documents' perplexity; a
    language without any, null included, takes the quantile of all. ``keep`` holds for
    documents up to their limit, and for all if none is trusted.

    Null and empty texts have no perplexity and are not kept. Repeated rows are all
    returned and counted. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = trusted.select(F.col(trusted.columns[0]).alias("id")).where("id is not null").distinct()
    # both sides may be of any size: a merge join behaves alike for all
    texts = split_by_keys(rows.select("id", "text"), "id", known)[0].join(known.hint("merge"), "id", "left_semi")
    scored = (perplexities(rows, fit_model(texts))
              .join(known.withColumn("trusted", F.lit(True)), "id", "left")
              .withColumn("trusted", F.coalesce("trusted", F.lit(False))).checkpoint())
    cut = F.percentile_approx("perplexity", quantile, 10_000).alias("limit")
    limits = scored.where("trusted and lang is not null").groupBy("lang").agg(cut).checkpoint()
    general = scored.where("trusted").agg(cut.alias("general"))
    limit = F.coalesce("limit", "general")
    return (scored.join(broadcast_if_few(limits), "lang", "left").crossJoin(F.broadcast(general))  # one row
            .select(F.col("id").alias(id_col), "perplexity", limit.alias("limit"), "trusted",
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= limit, F.lit(True))).alias("keep")))
