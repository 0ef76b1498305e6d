"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns of one orderable type (any names); direction does
    not matter. Edges with a null end and self-loops are ignored, repeated edges
    count once, and no edges give an empty result. Returns ``node`` and
    ``component``.

    Each round rewires every node to the smallest node in its neighbourhood,
    first through its larger and then through its smaller neighbours. The number
    of rounds grows with the logarithm of the longest path. Minima are partial
    aggregates and the joins can be split, so a node with very many edges does
    not land in one task. A round's edges are checkpointed, so that a lost
    executor does not replay the earlier rounds.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    state = _fingerprint(links)
    for _ in range(max_rounds):
        if not state[0]:
            break
        links = _small_star(_large_star(links)).distinct().checkpoint()
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row.n, int(row.h or 0)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v")))
