"""Draw documents that resemble a target collection, by importance weights.

Words and their runs are features, hashed into a fixed number of buckets. A bucket
that is commoner in the target than in the documents has a gain, a document's weight
is the sum of its features' gains, and seeded Gumbel noise on the weights turns the
highest scores into a sample without replacement in proportion to importance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.words import pieces
from driftwatch.operators.ordering import numbered
from driftwatch.session import checkpoint_dir

BUCKETS = 10_000
BLOCK_BYTES = 500_000
# lower-cases A to Z, keeps digits, letters and all bytes beyond ASCII, and blanks the rest
WORD_TABLE = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of a bounded size, however long the text is."""
    data, begin = text.translate(WORD_TABLE), 0
    while begin < len(data):
        end = data.find(b" ", begin + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def features(text: bytes, longest: int) -> Iterator[list[int]]:
    """crc32 of all runs of up to ``longest`` words, joined by a space, in lists of
    which the first of each ``longest`` has the single words."""
    tail: list[bytes] = []
    for new in word_blocks(text):
        words, old = tail + new, len(tail)
        hashes = list(map(crc32, words))
        yield hashes[old:]
        for size in range(2, longest + 1):  # the hash of a run is the seed of the next longer one
            hashes = [crc32(b" " + word, seed) for seed, word in zip(hashes, words[size - 1:], strict=False)]
            yield hashes[max(old - size + 1, 0):]
        tail = words[len(words) - longest + 1:] if longest > 1 else []


def _in_buckets(hashes: Counter, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.fromiter(hashes.keys(), np.int64, len(hashes)) % buckets,
            np.fromiter(hashes.values(), np.int64, len(hashes)))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket's features occur in a column of text. Each task sends a
    bucket once, so no more than ``buckets`` rows reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, piece in pieces(batches):
            for text in piece:
                for hashes in features(text, longest):
                    np.add.at(total, *_in_buckets(Counter(hashes), buckets))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    text = F.col(texts.columns[0])
    rows = texts.select(F.lit(0), text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, s_all, t_all = float(len(source)), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def seeded_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the row's key."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
             buckets: int = BUCKETS, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, n_features, weight, score, rank`` for every row of ``docs``.

    Features are all runs of up to ``longest`` words, repeats counted. ``target`` has its
    texts in the column ``text_col`` too. Of the documents with ``least_words`` or more,
    ``percent`` of 100 are drawn: those with the highest scores, ties to the smaller id.
    ``rank`` counts the drawn ones from 1 and is null for all others.

    Null and empty texts have no features and weight 0. A null id counts as an empty
    one and comes first among ties; repeated rows are drawn one by one. Without target
    texts weights only favour rare features; without documents the result is empty.
    Long texts are split into blocks of words. Other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs.select(text_col), longest, buckets),
                         bucket_counts(target.select(text_col), longest, buckets))
    kind, id_type = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)

    def weigh(text: bytes) -> tuple[int, int, int]:
        words = count = weight = 0
        for number, hashes in enumerate(features(text, longest)):
            at, times = _in_buckets(Counter(hashes), buckets)
            words += 0 if number % longest else len(hashes)
            count += len(hashes)
            weight += int(gains[at] @ times)
        return words, count, weight

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in pieces(batches):
            words, count, weight = zip(*map(weigh, texts), strict=True)
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, id_type), "words": pa.array(words, pa.int64()),
                                              "n_features": pa.array(count, pa.int64()), "weight": pa.array(weight, pa.int64())})

    key = F.coalesce(F.col("id").cast("string"), F.lit(""))
    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(run, f"id {kind}, words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + seeded_noise(key, seed))
              .withColumn("enough", F.col("words") >= least_words).checkpoint())
    drawn = scored.where("enough").count() * percent // 100
    return numbered(scored, F.col("enough").desc(), F.col("score").desc(), F.col("id").asc()).select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
