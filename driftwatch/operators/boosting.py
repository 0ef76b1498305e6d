"""Gradient-boosted trees for a yes-or-no label, grown from histograms.

Each feature is cut once into bins of about equal size, so a row takes one byte for each
feature. Every tree level is one Spark job: tasks add up their rows by node, feature and
bin, and only these sums reach the driver, which picks the splits.

A tree is complete: node ``k`` has the children ``2k + 1`` and ``2k + 2``. Where a branch
ends early, its rows go left.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import checkpoint_dir

BINS = 64
# Rows added up at a time, few enough for a processor's cache.
CHUNK = 1 << 15
BLOCK_ROWS = 1 << 18
# Fewer rows are not worth a task of their own.
TASK_ROWS = 100_000
# Each tree's rows build on those of the tree before: cut that chain now and then.
TREES_PER_CHECKPOINT = 25

TREE_TABLE = "tree int, node int, feature int, threshold double, gain double, value double"


@dataclasses.dataclass
class Tree:
    """Splits of the inner nodes (right where the feature exceeds the cut) and leaf values."""
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def nodes(self, number: int) -> list[tuple]:
        """The rows of the tree's table."""
        inner = zip(self.feature.tolist(), self.cut.tolist(), self.gain.tolist(), strict=True)
        return ([(number, k, *split, None) for k, split in enumerate(inner)]
                + [(number, len(self.cut) + k, None, None, None, v) for k, v in enumerate(self.value.tolist())])


def positions(features: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Which node of level ``depth``, from the left, each column of ``features`` reaches."""
    reached = [np.ones(features.shape[1], dtype=bool)]
    for node in range(2 ** depth - 1):
        right = features[feature[node]] > cut[node]
        reached += [reached[node] & ~right, reached[node] & right]
    place = np.zeros(features.shape[1], dtype=np.uint8)
    for i, here in enumerate(reached[2 ** depth - 1:]):
        place += here * np.uint8(i)
    return place


def _candidate_cuts(rows: DataFrame, inputs: list[str]) -> list[np.ndarray]:
    found = rows.approxQuantile(inputs, [i / BINS for i in range(BINS)], 0.1 / BINS)
    return [np.unique(np.array(values, dtype=float)) for values in found]


def _sums(bins: np.ndarray, residual: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Number of rows and sum of residuals by feature, node of level ``depth`` and bin."""
    total = np.zeros((2, len(bins), 2 ** depth * (BINS + 1)))
    for low in range(0, bins.shape[1], CHUNK):
        part, left = bins[:, low:low + CHUNK], residual[low:low + CHUNK]
        start = positions(part, feature, cut, depth).astype(np.intp) * (BINS + 1)
        for f, column in enumerate(part):
            slot = start + column
            total[0, f] += np.bincount(slot, minlength=total.shape[2])
            total[1, f] += np.bincount(slot, left, minlength=total.shape[2])
    return total


def _best_splits(total: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """For each node the feature, bin and gain of the split that lowers the squared error
    most, and the mean residual on either side. Without such a split all rows go left."""
    count, residual = total.reshape(2, total.shape[1], 2 ** depth, BINS + 1).transpose(0, 2, 1, 3)
    left_n, left = count.cumsum(axis=2), residual.cumsum(axis=2)
    all_n, every = left_n[:, :, -1:], left[:, :, -1:]
    right_n, right = all_n - left_n, every - left

    def explained(total, n):
        return total ** 2 / np.maximum(n, 1)
    gain = np.where((left_n > 0) & (right_n > 0),
                    explained(left, left_n) + explained(right, right_n) - explained(every, all_n), 0.0)
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    feature, cut = np.divmod(best, BINS + 1)
    node = np.arange(len(gain))
    split = flat[node, best] > 1e-9 * np.maximum(all_n[:, 0, 0], 1)
    mean = (every / np.maximum(all_n, 1))[:, 0, 0]
    lower = np.where(split, (left / np.maximum(left_n, 1))[node, feature, cut], mean)
    upper = np.where(split, (right / np.maximum(right_n, 1))[node, feature, cut], mean)
    return (np.where(split, feature, 0), np.where(split, cut, BINS), np.where(split, flat[node, best], 0.0),
            np.column_stack([lower, upper]).ravel())


@dataclasses.dataclass
class BoostedTrees:
    """Fitted trees over ``inputs``, their cuts in the features' own units."""
    inputs: list[str]
    trees: list[Tree]

    def probability(self) -> F.Column:
        """The probability of label 1 of a row with the input columns."""
        trees = self.trees
        depth = len(trees[0].value).bit_length() - 1

        @F.pandas_udf("double")
        def score(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in columns:
                features = np.array([c.to_numpy(dtype=float, na_value=np.nan) for c in batch])
                features[np.isnan(features)] = np.inf
                margin = np.zeros(features.shape[1])
                for tree in trees:
                    margin += tree.value[positions(features, tree.feature, tree.cut, depth)]
                yield pd.Series(1.0 / (1.0 + np.exp(-2.0 * margin)))
        return score(*self.inputs)

    def importances(self) -> list[float]:
        """Each input's share of the squared error that all splits took away."""
        gain = sum(np.bincount(t.feature, t.gain, minlength=len(self.inputs)) for t in self.trees)
        return list(gain / gain.sum() if gain.sum() else gain)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per node; leaves have a value only."""
        return spark.createDataFrame([row for i, t in enumerate(self.trees) for row in t.nodes(i)], TREE_TABLE)

    @classmethod
    def from_table(cls, inputs: list[str], table: DataFrame) -> BoostedTrees:
        trees: dict[int, list] = {}
        for row in sorted(table.collect(), key=lambda r: (r["tree"], r["node"])):
            trees.setdefault(row["tree"], []).append(row)
        return cls(inputs, [
            Tree(*[np.array([r[c] for r in nodes if r["value"] is None]) for c in ("feature", "threshold", "gain")],
                 np.array([r["value"] for r in nodes if r["value"] is not None])) for nodes in trees.values()])


def _packed(cuts: list[np.ndarray]):
    """A task's rows as blocks of bins by feature and row, and labels as -1 and 1."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, signs, size = [], [], 0
        for batch in batches:
            *columns, label = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]
            bins.append(np.array([np.searchsorted(c, x) for c, x in zip(cuts, columns, strict=True)], dtype=np.uint8))
            signs.append((2 * label - 1).astype(np.int8))
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield _block(bins, signs)
                bins, signs, size = [], [], 0
        if size:
            yield _block(bins, signs)
    return pack


def _block(bins: list[np.ndarray], signs: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"bins": [np.concatenate(bins, axis=1).tobytes()], "signs": [np.concatenate(signs).tobytes()]})


def _unpacked(part: int, rows: Iterator) -> Iterator[tuple]:
    """Blocks with a number of their own and the sum of all trees so far for each row."""
    for i, row in enumerate(rows):
        signs = np.frombuffer(row["signs"], np.int8)
        yield (part, i), np.frombuffer(row["bins"], np.uint8).reshape(-1, len(signs)), signs, np.zeros(len(signs), np.float32)


def _level(feature: np.ndarray, cut: np.ndarray, depth: int, rate: float, seed: int, number: int):
    """The sums of a task's blocks over the sample that tree ``number`` draws."""
    def add_up(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = None
        for place, bins, signs, margin in blocks:
            drawn = np.random.default_rng((seed, number, *place)).random(len(signs), np.float32) < rate
            sign = signs[drawn].astype(float)
            # the first tree fits the labels, the others what log loss leaves of them
            residual = 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin[drawn])) if number else sign
            found = _sums(bins[:, drawn], residual, feature, cut, depth)
            total = found if total is None else total + found
        if total is not None:
            yield total
    return add_up


def _with_tree(tree: Tree, depth: int):
    def add(block: tuple) -> tuple:
        place, bins, signs, margin = block
        return place, bins, signs, margin + tree.value.astype(np.float32)[positions(bins, tree.feature, tree.cut, depth)]
    return add


def fit_boosted_trees(rows: DataFrame, inputs: list[str], label: str, rounds: int, depth: int, step: float,
                      rate: float, seed: int) -> BoostedTrees:
    """Fit ``rounds`` trees of ``depth`` levels, each on a fresh share ``rate`` of all rows.
    All trees but the first count by ``step``."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    cuts = _candidate_cuts(rows, inputs)
    tasks = min(spark.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)
    packed = rows.select(*inputs, label).repartition(tasks).mapInArrow(_packed(cuts), "bins binary, signs binary")
    blocks = packed.rdd.mapPartitionsWithIndex(_unpacked).persist(StorageLevel.MEMORY_AND_DISK)
    trees, before = [], None
    for number in range(rounds):
        feature, cut, gain = np.empty(0, int), np.empty(0, int), np.empty(0)
        for level in range(depth):
            total = sum(blocks.mapPartitions(_level(feature, cut, level, rate, seed, number)).collect())
            if before:  # that job has stored the blocks that follow
                before.unpersist()
                before = None
            *splits, value = _best_splits(total, level)
            feature, cut, gain = [np.append(a, b) for a, b in zip((feature, cut, gain), splits, strict=True)]
        tree = Tree(feature, cut, gain, value * (step if number else 1.0))
        # a cut at the last bin or beyond sends every row left
        ends = np.array([cuts[f][c] if c < len(cuts[f]) else np.inf for f, c in zip(feature, cut, strict=True)])
        trees.append(dataclasses.replace(tree, cut=ends))
        if number + 1 < rounds:
            before, blocks = blocks, blocks.map(_with_tree(tree, depth)).persist(StorageLevel.MEMORY_AND_DISK)
            if (number + 1) % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    blocks.unpersist()
    return BoostedTrees(inputs, trees)
