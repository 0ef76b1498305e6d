"""Approximate nearest neighbours by Euclidean distance.

Vectors are rotated at random and dealt to lists around centroids; a query looks at
the lists nearest to it. There, distances grow by one block of columns at a time.
After a random rotation each block holds an even sample of the whole distance, so a
test after each block tells which candidates are, almost surely, too far: they are
dropped before their other columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import checkpoint_dir

LISTS = 64
PROBES = 48
SAMPLE_ROWS = 20_000
BLOCK_COLUMNS = 16
DOUBT = 2.1
PART_ROWS = 50_000
QUERY_ROWS = 2_000


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """An orthogonal matrix drawn from ``seed``."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def fit_centroids(sample: np.ndarray, lists: int, seed: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of a sample; fewer if it has fewer rows."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(1) - 2 * sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def scan_list(query: np.ndarray, vectors: np.ndarray, k: int, block: int = BLOCK_COLUMNS, doubt: float = DOUBT,
              chunk: int = 2000) -> np.ndarray:
    """Positions of the likely ``k`` nearest of ``vectors``, and of some others."""
    dimensions, best, kept = len(query), np.empty(0), [(np.empty(0, int), np.empty(0))]
    for begin in range(0, len(vectors), chunk):
        rows = np.arange(begin, min(begin + chunk, len(vectors)))
        partial = np.zeros(len(rows))
        limit = best[k - 1] if len(best) >= k else np.inf
        for column in range(0, dimensions, block):
            partial += ((vectors[rows, column:column + block] - query[column:column + block]) ** 2).sum(axis=1)
            seen = min(column + block, dimensions)
            slack = (1 + doubt / np.sqrt(seen)) ** 2 if seen < dimensions else 1 + 1e-5
            alive = partial * (dimensions / seen) <= limit * slack
            rows, partial = rows[alive], partial[alive]
        best = np.sort(np.concatenate([best, partial]))[:k]
        kept.append((rows, partial))
    rows, partial = (np.concatenate(c) for c in zip(*kept, strict=True))
    return rows[partial <= (best[-1] * (1 + 1e-5) if len(best) else 0)]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, lists: int = LISTS, probes: int = PROBES,
                       sample_rows: int = SAMPLE_ROWS, seed: int = 0, part_rows: int = PART_ROWS,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, <id_col>, score`` for the rows that ``is_query`` names.

    The candidates are all rows but those with the query's own id; ``score`` is the
    Euclidean distance of the vectors as given, in double precision. Ranks start at 1;
    of equal distances the smaller id comes first. A query gets all candidates if there
    are fewer than ``k``: it looks at ``probes`` lists, and at more while they hold
    too few rows.

    The centroids are fitted on about ``sample_rows`` vectors; every vector is indexed.
    Vectors that are null, zero or hold null or non-finite components take no part, nor
    do rows without an id or of another length than most. Repeated ids count once, with
    their nearest vector. Lists and queries are dealt out in parts of bounded size.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    result = f"query_id long, {id_col} long, score double"
    values = F.col("vector")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                   & F.exists(values, lambda x: x != 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), id_col, "score")
    rows = rows.where(F.size("vector") == sizes["size"])
    share = min(1.0, sample_rows / sizes["count"])
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000).select("vector")
    sampled = np.array([r.vector for r in sample.limit(2 * sample_rows).collect()] or [rows.first().vector])
    rotation = random_rotation(sizes["size"], seed)
    centres = fit_centroids(sampled @ rotation, lists, seed)

    def place(batches):
        for batch in batches:
            if len(batch):
                rotated = np.stack(batch["vector"].to_numpy(zero_copy_only=False)) @ rotation
                order = np.argsort((centres ** 2).sum(1) - 2 * rotated @ centres.T, axis=1, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], batch["asks"], pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))],
                    ["id", "vector", "asks", "lists"])

    placed = rows.mapInArrow(place, "id long, vector array<double>, asks boolean, lists array<int>").checkpoint()
    held = {r["list"]: r["count"] for r in placed.groupBy(F.col("lists")[0].alias("list")).count().collect()}
    asking = placed.where("asks").count()
    parts = F.array(*[F.lit(-(-held.get(i, 0) // part_rows)) for i in range(len(centres))])
    blocks = max(1, -(-asking // QUERY_ROWS))
    # lists to look at: `probes`, then on until k other rows are surely among them
    counts = F.array(*[F.lit(held.get(i, 0)) for i in range(len(centres))])
    enough = F.filter(F.sequence(F.lit(1), F.lit(len(centres))), lambda n: F.aggregate(
        F.slice("lists", F.lit(1), n), F.lit(0).cast("long"), lambda a, i: a + F.get(counts, i)) > k)
    looks = F.greatest(F.lit(min(probes, len(centres))), F.coalesce(F.get(enough, F.lit(0)), F.lit(len(centres))))

    def numbered(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))

    stored = (placed.select("id", "vector", F.lit(False).alias("asks"), F.col("lists")[0].alias("list"))
              .withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts, F.col("list"))).cast("int"))
              .withColumn("block", F.explode(numbered(F.lit(blocks)))))
    asked = (placed.where("asks").select("id", "vector", "asks", F.explode(F.slice("lists", F.lit(1), looks)).alias("list"))
             .withColumn("part", F.explode(numbered(F.get(parts, F.col("list")))))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))

    def search(group: pa.Table) -> pa.Table:
        vectors_, ids = np.stack(group["vector"].to_numpy()), group["id"].to_numpy()
        asks = group["asks"].to_numpy()
        known, known_ids = vectors_[~asks], ids[~asks]
        turned = known @ rotation
        found = []
        for query, own in zip(vectors_[asks], ids[asks], strict=True):
            others = np.flatnonzero(known_ids != own) if own in known_ids else slice(None)
            near = scan_list(query @ rotation, turned[others], k)
            near = np.arange(len(known))[others][near]
            distance = np.sqrt(((known[near] - query) ** 2).sum(axis=1))
            best = np.lexsort([known_ids[near], distance])[:k]
            found.append((np.full(len(best), own), known_ids[near][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", id_col, "score"])

    found = (stored.unionByName(asked).groupBy("list", "part", "block").applyInArrow(search, result)
             .groupBy("query_id", id_col).agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
