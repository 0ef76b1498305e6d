"""ETA confidence model: will an estimate still move 3 minutes or more?

Training examples are built with windows over raw prediction sequences, split
by a seeded hash (no driver collect), encoded with statistics fitted on the
training rows, and fed to a distributed gradient-boosted tree classifier.
Scoring and evaluation stay DataFrame operations.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions.minutes import seconds_between
from driftwatch.operators.boosting import BoostedTrees, fit_boosted_trees
from driftwatch.operators.sequences import ordered_sequences
from driftwatch.schemas import RAW_UPDATE_ORDER
from driftwatch.sources.tables import store

EXAMPLE_KEY = ["stop_id", "trip_id", "route_short_name", "snapshot_number"]
SEQUENCE_OF_EXAMPLE = ["stop_id", "trip_id", "route_short_name"]
NUMERIC_FEATURES = [
    "time_to_departure_minutes", "current_offset_minutes", "minutesTillDeparture",
    "isRealTimeFlag", "hour_of_day", "day_of_week", "snapshot_number_feature",
]
LABEL = "will_shift_3plus_minutes"
# Feature names as reported by importance, in model input order.
FEATURE_NAMES = [
    "time_to_departure_minutes", "current_offset_minutes", "minutesTillDeparture",
    "isRealTimeFlag", "hour_of_day", "day_of_week", "snapshot_number",
    "route_short_name", "stop_id",
]


# Rows tied in the documented order can differ in these two features only.
EXAMPLE_ORDER = RAW_UPDATE_ORDER + ["minutesTillDeparture", "isRealTime"]
EXAMPLE_INPUTS = SEQUENCE_OF_EXAMPLE + EXAMPLE_ORDER


def observations(raw: DataFrame) -> DataFrame:
    """Every observation of a sequence with its place, features and final estimate.

    Sequences are raw rows (repeats kept) sharing stop, trip and route name
    (route id ignored), ordered by observation time, estimate, schedule and run
    id. Windows run first; only then are rows without minutes-till-departure dropped.
    """
    rows = raw.select(*EXAMPLE_INPUTS).where(
        F.col("stop_id").isNotNull() & F.col("trip_id").isNotNull()
        & F.col("route_short_name").isNotNull() & F.col("scheduledDeparture").isNotNull()
        & F.col("estimatedDeparture").isNotNull())
    seq = ordered_sequences(rows, SEQUENCE_OF_EXAMPLE, EXAMPLE_ORDER,
                            lasts={"final_departure": "estimatedDeparture"},
                            position_col="snapshot_number", size_col="sequence_size")
    return seq.where(F.col("minutesTillDeparture").isNotNull()).select(
        *EXAMPLE_KEY,
        (seconds_between("estimatedDeparture", "ingestion_timestamp") / F.lit(60.0))
        .alias("time_to_departure_minutes"),
        (seconds_between("estimatedDeparture", "scheduledDeparture") / F.lit(60.0))
        .alias("current_offset_minutes"),
        F.col("minutesTillDeparture"),
        F.when(F.col("isRealTime"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("isRealTimeFlag"),
        F.hour("ingestion_timestamp").cast("double").alias("hour_of_day"),
        F.dayofweek("ingestion_timestamp").cast("double").alias("day_of_week"),
        F.col("snapshot_number").cast("double").alias("snapshot_number_feature"),
        F.col("ingestion_timestamp").alias("observed_at"), F.col("estimatedDeparture").alias("estimated_departure"),
        "final_departure", "sequence_size")


def unfinished(observed: DataFrame) -> DataFrame:
    """Observations of sequences of at least 3 that have a later one."""
    return observed.where((F.col("sequence_size") >= 3) & (F.col("snapshot_number") < F.col("sequence_size")))


def training_examples(raw: DataFrame, shift_minutes: float = 3.0) -> DataFrame:
    """Label each unfinished observation by whether its estimate is at least
    ``shift_minutes`` from the sequence's final estimate."""
    shift = F.abs(seconds_between("final_departure", "estimated_departure")) / F.lit(60.0)
    return unfinished(observations(raw)).select(
        *EXAMPLE_KEY, *NUMERIC_FEATURES, F.when(shift >= shift_minutes, F.lit(1.0)).otherwise(F.lit(0.0)).alias(LABEL))


def label_balance(examples: DataFrame, min_rows: int = 50) -> DataFrame:
    """Training rows, positive rows, and whether training may go ahead."""
    agg = examples.agg(F.count(F.lit(1)).alias("training_rows"),
                       F.coalesce(F.sum(F.col(LABEL).cast("long")), F.lit(0)).alias("positive_rows"))
    return agg.withColumn("trainable", (F.col("training_rows") >= min_rows)
                          & (F.col("positive_rows") > 0)
                          & (F.col("positive_rows") < F.col("training_rows")))


class NotTrainable(ValueError):
    """Too few training rows, or a single class."""


def require_trainable(examples: DataFrame, min_rows: int = 50) -> int:
    """Raise ``NotTrainable`` unless training may go ahead; the row count."""
    row = label_balance(examples, min_rows).first()
    if not row["trainable"]:
        raise NotTrainable(f"refusing to train: {row['training_rows']} rows, "
                           f"{row['positive_rows']} positive (need >= {min_rows} and two classes)")
    return int(row["training_rows"])


def _unit_hash(seed: int, cols: list[str]) -> F.Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0)


def split_examples(examples: DataFrame, test: float = 0.25, seed: int = 42,
                   by_sequence: bool = False) -> DataFrame:
    """Add ``split`` ('train'/'test'): a seeded hash of the example key (or of
    its sequence), so the split is reproducible whatever the partitioning."""
    cols = SEQUENCE_OF_EXAMPLE if by_sequence else EXAMPLE_KEY
    return examples.withColumn(
        "split", F.when(_unit_hash(seed, cols) < test, F.lit("test")).otherwise(F.lit("train")))


@dataclasses.dataclass
class FeatureEncoding:
    """Statistics fitted on training rows: means and population standard
    deviations of the numeric features, and sorted route and stop codes."""
    stats: DataFrame
    route_codes: DataFrame
    stop_codes: DataFrame

    def stored(self) -> FeatureEncoding:
        """The same encoding, computed once and not again for each prediction."""
        return FeatureEncoding(*[store(f, "encoding") for f in (self.stats, self.route_codes, self.stop_codes)])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_scaled`` columns, ``route_code`` and ``stop_code``;
        unseen routes and stops get -1."""
        out = df.withColumn("_k", F.lit(1)).join(F.broadcast(self.stats), "_k").drop("_k")
        scaled = {}
        for f in NUMERIC_FEATURES:
            centred = F.col(f) - F.col(f"_mean_{f}")
            sd = F.col(f"_sd_{f}")
            scaled[f"{f}_scaled"] = F.when((sd == 0) | sd.isNull(), centred).otherwise(centred / sd)
        out = out.withColumns(scaled).drop(*[c for c in self.stats.columns if c != "_k"])
        out = out.join(self.route_codes, "route_short_name", "left").join(self.stop_codes, "stop_id", "left")
        return out.withColumns({"route_code": F.coalesce("route_code", F.lit(-1)).cast("int"),
                                "stop_code": F.coalesce("stop_code", F.lit(-1)).cast("int")})


def _codes(train: DataFrame, column: str, name: str) -> DataFrame:
    # One row per distinct route or stop: bounded by the size of the network.
    values = train.select(column).where(F.col(column).isNotNull()).distinct()
    return values.withColumn(name, (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))


def fit_encoding(train: DataFrame) -> FeatureEncoding:
    aggs = []
    for f in NUMERIC_FEATURES:
        aggs += [F.avg(f).alias(f"_mean_{f}"), F.stddev_pop(f).alias(f"_sd_{f}")]
    stats = train.agg(*aggs).withColumn("_k", F.lit(1))
    return FeatureEncoding(stats, _codes(train, "route_short_name", "route_code"),
                           _codes(train, "stop_id", "stop_code"))


def encode_features(examples_with_split: DataFrame) -> DataFrame:
    """Standardise the numeric features and code route and stop, fitted on
    the train rows only, applied to all rows."""
    train = examples_with_split.where(F.col("split") == "train")
    enc = fit_encoding(train)
    out = enc.transform(examples_with_split)
    return out.select(*EXAMPLE_KEY, "split", *[f"{f}_scaled" for f in NUMERIC_FEATURES],
                      "route_code", "stop_code")


MODEL_INPUTS = [f"{f}_scaled" for f in NUMERIC_FEATURES] + ["route_code", "stop_code"]


@dataclasses.dataclass
class TrustModel:
    """Fitted encoding plus the gradient-boosted trees."""
    encoding: FeatureEncoding
    trees: BoostedTrees

    def predict(self, examples: DataFrame) -> DataFrame:
        """Adds ``shaky_eta_probability`` (probability of label 1)."""
        return self.encoding.transform(examples).withColumn("shaky_eta_probability", self.trees.probability())

    def feature_importances(self) -> list[float]:
        return self.trees.importances()


def save_model(model: TrustModel, path: str) -> None:
    """Write the model with its feature encoding to a new folder that any session can read."""
    model.trees.table(model.encoding.stats.sparkSession).write.parquet(f"{path}/trees")
    for field in dataclasses.fields(FeatureEncoding):
        getattr(model.encoding, field.name).write.parquet(f"{path}/encoding/{field.name}")


def load_model(spark: SparkSession, path: str) -> TrustModel:
    """The model that ``save_model`` wrote."""
    encoding = {f.name: spark.read.parquet(f"{path}/encoding/{f.name}") for f in dataclasses.fields(FeatureEncoding)}
    return TrustModel(FeatureEncoding(**encoding), BoostedTrees.from_table(MODEL_INPUTS, spark.read.parquet(f"{path}/trees")))


def train_trust_model(train: DataFrame, max_iter: int = 200, max_depth: int = 4,
                      step_size: float = 0.1, subsampling_rate: float = 0.8,
                      seed: int = 42) -> TrustModel:
    """Fit the encoding on ``train`` and a gradient-boosted tree classifier on
    the encoded rows (route and stop codes enter as ordinal numbers)."""
    encoding = fit_encoding(train).stored()
    return TrustModel(encoding, fit_boosted_trees(encoding.transform(train), MODEL_INPUTS, LABEL, rounds=max_iter, depth=max_depth,
                                                  step=step_size, rate=subsampling_rate, seed=seed))


def trust_columns() -> list[F.Column]:
    """The shift probability, the class (p >= 0.5) and a 0-100 trust score (100 - 100p
    rounded half to even)."""
    p = F.col("shaky_eta_probability")
    return [p, F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
            F.bround(F.lit(100.0) - p * 100, 0).cast("int").alias("eta_trust_score")]


def score_snapshots(model: TrustModel, examples: DataFrame) -> DataFrame:
    """How likely each example is to shift, with its label."""
    return model.predict(examples).select(*EXAMPLE_KEY, *trust_columns(), F.col(LABEL).cast("int").alias("actual"))


def score_departures(model: TrustModel, raw: DataFrame) -> DataFrame:
    """How likely the estimate of each newly landed row is to shift. Sequences are those
    of the new rows alone; last and single sightings are scored too."""
    return model.predict(observations(raw)).select(*EXAMPLE_KEY, "observed_at", "estimated_departure", *trust_columns())


def evaluate_model(scored: DataFrame, probability: str = "shaky_eta_probability") -> DataFrame:
    """ROC AUC (ties count one half; null with one class), accuracy and the
    confusion counts, one row per metric. AUC comes from Spark's exact,
    distributed ROC computation (no down-sampling)."""
    spark = scored.sparkSession
    counts = scored.groupBy("actual", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()
    cell = {(r["actual"], r["prediction"]): r["n"] for r in counts}
    tn, fp = cell.get((0, 0), 0), cell.get((0, 1), 0)
    fn, tp = cell.get((1, 0), 0), cell.get((1, 1), 0)
    total = tn + fp + fn + tp
    positives, negatives = fn + tp, tn + fp
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability, labelCol="_label", metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.withColumn("_label", F.col("actual").cast("double"))))
    rows = [("roc_auc", auc), ("accuracy", (tp + tn) / total if total else None),
            ("tn", float(tn)), ("fp", float(fp)), ("fn", float(fn)), ("tp", float(tp))]
    return spark.createDataFrame(rows, "metric string, value double")


def feature_importances(model: TrustModel, top_n: int = 12) -> DataFrame:
    """Model features ranked by importance (largest first, ties by name)."""
    spark = model.encoding.stats.sparkSession
    values = model.feature_importances()
    ranked = sorted(zip(FEATURE_NAMES, values), key=lambda kv: (-kv[1], kv[0]))[:top_n]
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def route_model_scores(scored: DataFrame, top_bands: int = 15) -> DataFrame:
    """Per route: scored rows, mean probability and mean score (3 places,
    half to even), riskiest first; the top routes are banded by score."""
    agg = scored.groupBy("route_short_name").agg(
        F.count(F.lit(1)).alias("scored_snapshots"),
        F.bround(F.avg("shaky_eta_probability"), 3).alias("avg_shaky_eta_probability"),
        F.bround(F.avg("eta_trust_score"), 3).alias("avg_eta_trust_score"))
    # One row per route: bounded by the network, so one ordered partition is fine.
    ranked = agg.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("avg_shaky_eta_probability").desc(), F.col("route_short_name").asc())))
    score = F.col("avg_eta_trust_score")
    band = (F.when(F.col("position") > top_bands, F.lit(None).cast("string"))
            .when(score >= 75, F.lit("green")).when(score >= 50, F.lit("amber")).otherwise(F.lit("red")))
    return ranked.select("position", "route_short_name", "scored_snapshots",
                         "avg_shaky_eta_probability", "avg_eta_trust_score", band.alias("band"))
