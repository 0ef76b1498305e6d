"""Select documents so that a corpus meets target weights at every level of a tree.

The budget flows down from the root (say domain, language, source). Siblings share
their parent's budget by weight. One that has too little text takes what it has, and
its siblings share the rest; only what none of them can use stays with the ancestors'
other branches. Each leaf then takes documents in a seeded order, as often as epochs
allow, until its budget is spent. DataFrame functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.joins import broadcast_if_few
from driftwatch.session import checkpoint_dir

WEIGHTS_SCHEMA = "path array<string>, weight double"
BUCKET_BITS = 12


def count_tokens(text: Column) -> Column:
    """Runs of characters other than white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, weights: DataFrame, depth: int, budget: Column, max_epochs: int = 1) -> DataFrame:
    """Share a budget out over ``leaves`` (``path``, ``tokens``): adds ``target``.

    ``weights`` gives ``path`` prefixes a weight relative to their siblings. One
    that is not listed gets its listed siblings' mean, or 1. A weight of 0 or less
    excludes the branch and does not enter that mean. ``budget`` is an aggregate over ``leaves``.
    """
    shares = weights.groupBy("path").agg(F.max("weight").alias("weight"))
    parents = leaves.agg(budget.cast("double").alias("budget")).select(
        F.array().cast("array<string>").alias("parent"), "budget")
    # text below an excluded branch is no capacity of those above it
    excluded = F.lit(False)
    for row in shares.where("weight <= 0").select("path").collect():  # as many as were stated
        excluded |= F.slice("path", 1, max(len(row.path), 1)) == F.array(*map(F.lit, row.path))
    room = leaves.withColumn("tokens", F.when(excluded, 0).otherwise(F.col("tokens")))
    for level in range(1, depth + 1):
        nodes = room.groupBy(F.slice("path", 1, level).alias("path")).agg(
            (F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        siblings = Window.partitionBy("parent")
        nodes = (nodes.join(shares, "path", "left")
                 .withColumn("parent", F.slice("path", 1, level - 1)).join(parents, "parent")
                 .withColumn("weight", F.greatest(F.lit(0.0), F.coalesce(
                     "weight", F.avg(F.when(F.col("weight") > 0, F.col("weight"))).over(siblings), F.lit(1.0)))))
        # those that run out first have the least text for their weight
        open_nodes = nodes.where("weight > 0").withColumn("ratio", F.col("capacity") / F.col("weight"))
        earlier = siblings.orderBy("ratio", "path").rowsBetween(Window.unboundedPreceding, -1)
        spent = F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
        left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
        parents = (open_nodes.withColumn("full", spent + F.col("ratio") * left <= F.col("budget"))
                   .withColumn("rest", F.col("budget") - F.coalesce(
                       F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0)))
                   .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
                   .select(F.col("path").alias("parent"),
                           F.when(F.col("full"), F.col("capacity"))
                           .otherwise(F.col("rest") * F.col("weight") / F.col("open")).alias("budget")))
    return (leaves.join(parents.withColumnRenamed("parent", "path"), "path", "left")
            .withColumn("target", F.floor(F.coalesce("budget", F.lit(0.0)) + 1e-6)).drop("budget"))


def mix_sources(docs: DataFrame, levels: list[str | Column], weights: DataFrame, share: float = 1.0,
                max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the selected rows of ``docs`` with all their columns and ``epoch``.

    ``levels`` are columns or expressions for the tree's levels, root first; null counts as the
    empty name. The budget is ``share`` of all tokens, or what the weights allow if
    less. A leaf takes whole epochs, then a prefix of the next one, in an order drawn
    from ``seed``, the epoch and the id; it stops before the document that would
    exceed its budget. So a document may come back once for each epoch, numbered from
    0 in ``epoch`` (which replaces a column of that name).

    Documents without tokens go with their place in the order. Rows with one id, null
    included, have one place and are taken or left together. An empty table gives an
    empty result.
    """
    checkpoint_dir(docs.sparkSession)
    path = F.array(*[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in levels])
    doc_id = F.col(f"`{id_col}`")
    counted = docs.select(doc_id.alias("id"), path.alias("path"),
                          count_tokens(F.col(f"`{text_col}`")).alias("tokens")).checkpoint()
    leaves = counted.groupBy("path").agg(F.sum("tokens").alias("tokens")).checkpoint()
    plan = (leaf_budgets(leaves, weights, len(levels), F.sum("tokens") * share, max_epochs)
            .withColumn("whole", F.when(F.col("tokens") > 0, F.expr("target div tokens")).otherwise(0))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("tokens"))
            .select("path", "whole", "rest").checkpoint())

    def place(of: Column) -> Column:
        return F.xxhash64(of, F.lit(seed), F.col("whole"))

    # where each leaf's last epoch ends: first the range of places, then the place in it
    bucket = F.shiftrightunsigned("place", 64 - BUCKET_BITS)
    placed = counted.join(broadcast_if_few(plan), "path").withColumn("place", place(F.col("id"))).withColumn("bucket", bucket)
    running = Window.partitionBy("path").orderBy("bucket")
    ranges = (placed.groupBy("path", "rest", "bucket").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
              .where(F.col("before") + F.col("tokens") > F.col("rest"))
              .groupBy("path").agg(F.min(F.struct("bucket", "before")).alias("end"))
              .select("path", F.col("end.bucket").alias("bucket"), F.col("end.before").alias("before")))
    within = Window.partitionBy("path").orderBy("place")
    last = (placed.join(ranges, ["path", "bucket"]).groupBy("path", "rest", "before", "place")
            .agg(F.sum("tokens").alias("tokens"))
            .where(F.col("before") <= F.col("rest"))
            .withColumn("after", F.col("before") + F.sum("tokens").over(within))
            .where(F.col("after") <= F.col("rest")).groupBy("path").agg(F.max("place").alias("last")))
    ends = (plan.join(ranges.select("path", F.col("bucket").alias("end")), "path", "left").join(last, "path", "left")
            .select("path", "whole", "end", "last").checkpoint())

    chosen = (docs.select(F.struct("*").alias("doc"), path.alias("path"), doc_id.alias("id")).join(broadcast_if_few(ends), "path")
              .withColumn("place", place(F.col("id"))).withColumn("bucket", bucket))
    partly = (F.col("end").isNull() & (F.col("whole") == 0) | (F.col("bucket") < F.col("end"))
              | (F.col("bucket") == F.col("end")) & (F.col("place") <= F.col("last")))
    copies = F.col("whole") + F.coalesce(partly, F.lit(False)).cast("long")
    return (chosen.withColumn("copies", copies).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))).alias("epoch"))
            .select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "epoch"], "epoch"))
