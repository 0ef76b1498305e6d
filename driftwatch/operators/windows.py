"""Time windows around estimates that hold the final estimate with a given chance.

A regression tree finds groups of estimates that miss by similar amounts, and each
group's quantiles make a first window. Sequences that the tree has not seen then
say by how much all windows must grow or shrink for the wanted coverage.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.minutes import seconds_between
from driftwatch.operators.model import (
    EXAMPLE_KEY, MODEL_INPUTS, SEQUENCE_OF_EXAMPLE, FeatureEncoding, NotTrainable, fit_encoding)
from driftwatch.sources.tables import store

COVERAGE = 0.8


@dataclasses.dataclass
class WindowModel:
    """Quantiles of the error in seconds for each leaf, and what is added on both sides."""

    encoding: FeatureEncoding
    tree: PipelineModel
    quantiles: DataFrame
    margin: int

    def bounds(self, observed: DataFrame) -> DataFrame:
        """Add ``_low`` and ``_high``, the window's ends in seconds from the estimate."""
        found = self.tree.transform(self.encoding.transform(observed)).join(self.quantiles, "_leaf")
        low, high = F.col("_q")[0] - self.margin, F.col("_q")[1] + self.margin
        return found.withColumns({"_low": F.least(low, high), "_high": F.greatest(low, high)})


def _error() -> F.Column:
    return seconds_between("final_departure", "estimated_departure")


def fit_windows(train: DataFrame, coverage: float = COVERAGE, min_rows: int = 50, max_depth: int = 6, seed: int = 42) -> WindowModel:
    """Fit on unfinished observations; a third of their sequences only calibrates.

    Fewer than ``min_rows`` observations are refused with ``NotTrainable``."""
    chance = F.pmod(F.xxhash64(F.lit(seed), *SEQUENCE_OF_EXAMPLE), F.lit(3))
    rows = store(train.withColumn("_calibrates", chance == 0), "window_examples")
    count = rows.count()
    if count < min_rows:
        raise NotTrainable(f"refusing to train: {count} rows (need >= {min_rows})")
    fitting = rows.where(~F.col("_calibrates"))
    encoding = fit_encoding(fitting).stored()
    encoded = encoding.transform(fitting).withColumn("_miss", F.least(F.abs(_error()), F.lit(3600)).cast("double"))
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="_miss", leafCol="_leaf", maxDepth=max_depth,
                                 minInstancesPerNode=max(20, count // 500), seed=seed)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="keep"), tree]).fit(encoded)
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    quantiles = store(pipeline.transform(encoded).groupBy("_leaf").agg(F.percentile_approx(_error(), tails, 10_000).alias("_q")), "quantiles")
    model = WindowModel(encoding, pipeline, quantiles, 0)
    beyond = F.greatest(F.col("_low") - _error(), _error() - F.col("_high"))
    held_back = rows.where("_calibrates")
    margin = model.bounds(held_back).agg(F.percentile_approx(beyond, coverage, 10_000)).first()[0]
    return dataclasses.replace(model, margin=int(margin or 0))


def predict_windows(model: WindowModel, observed: DataFrame) -> DataFrame:
    """The window of each observation, beside its estimate and the final one."""

    def moved(seconds: str) -> F.Column:
        return F.timestamp_micros(F.unix_micros("estimated_departure") + F.col(seconds).cast("long") * 1_000_000)

    # the final estimate may have another fraction of a second
    return model.bounds(observed).select(
        *EXAMPLE_KEY, "estimated_departure", "final_departure", moved("_low").alias("window_start"), moved("_high").alias("window_end"))
