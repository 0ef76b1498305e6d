"""Model jobs over a folder of feed tables: examples, split, fit, score, report."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import model as M
from driftwatch.operators.board import trust_board
from driftwatch.operators.marts import route_scores, route_stop_heatmap
from driftwatch.operators.windows import fit_windows, predict_windows
from driftwatch.plans.ingest import judge_and_store, new_run, overrides_from_config, raw_rows
from driftwatch.plans.pipeline import metrics_from_raw
from driftwatch.session import scratch_path, use_utc
from driftwatch.sources.tables import load_table, path_exists, store

# Fitted models of this process, by what they were fitted on, kept for scoring jobs.
_FITTED: dict[tuple, tuple[M.TrustModel, DataFrame]] = {}


def examples_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return M.training_examples(load_table(spark, root, "departure_snapshots"))


def label_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return M.label_balance(examples_job(spark, root))


def split_examples_job(spark: SparkSession, root: str) -> DataFrame:
    return M.split_examples(examples_job(spark, root)).select(*M.EXAMPLE_KEY, "split")


def split_examples_by_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    return M.split_examples(examples_job(spark, root), by_sequence=True).select(*M.EXAMPLE_KEY, "split")


def encode_features_job(spark: SparkSession, root: str) -> DataFrame:
    return M.encode_features(store(M.split_examples(examples_job(spark, root)), "training_examples"))


def _state(raw: DataFrame) -> tuple:
    """Row count and digest of the data a model is fitted on."""
    return tuple(raw.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first())


def fitted_model(spark: SparkSession, root: str) -> tuple[M.TrustModel, DataFrame]:
    """Train once per state of the data in this process: examples are stored and
    checked for number and balance, then the model is fitted on the training side.
    Rows added to or changed in the folder give a new model. Returns the model and
    the stored examples with their split."""
    raw = load_table(spark, root, "departure_snapshots").select(*M.EXAMPLE_INPUTS)
    key = (id(spark), root, *_state(raw))
    if key not in _FITTED:
        examples = store(M.split_examples(examples_job(spark, root)), "training_examples")
        M.require_trainable(examples)
        _FITTED[key] = (M.train_trust_model(examples.where(F.col("split") == "train")), examples)
    return _FITTED[key]


def train_trust_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the model and report ROC AUC, accuracy and confusion counts on
    the held-out rows."""
    model, examples = fitted_model(spark, root)
    scored = M.score_snapshots(model, examples.where(F.col("split") == "test"))
    return M.evaluate_model(scored)


def score_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    model, examples = fitted_model(spark, root)
    return M.score_snapshots(model, examples.where(F.col("split") == "test"))


def feature_importances_job(spark: SparkSession, root: str) -> DataFrame:
    model, _ = fitted_model(spark, root)
    return M.feature_importances(model)


def route_model_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-route model trust over the held-out rows."""
    model, examples = fitted_model(spark, root)
    test = examples.where(F.col("split") == "test")
    scored = M.score_snapshots(model, test).join(
        test.select(*M.EXAMPLE_KEY), M.EXAMPLE_KEY)
    return M.route_model_scores(scored)


def saved_model(spark: SparkSession, root: str) -> M.TrustModel:
    """The model for the folder's data as it is now, read from storage.

    The first call trains and saves it under ``spark.checkpoint.dir``; later calls, in
    this or any other session, only load it."""
    raw = load_table(spark, root, "departure_snapshots").select(*M.EXAMPLE_INPUTS)
    count, digest = _state(raw)
    catalog = scratch_path(spark, "boosted-trust-models")
    known = "data_rows long, digest string, path string, saved_at timestamp"

    def latest() -> str | None:
        if not path_exists(spark, catalog):
            return None
        row = (spark.read.schema(known).parquet(catalog).where((F.col("data_rows") == count) & (F.col("digest") == str(digest)))
               .agg(F.max_by("path", "saved_at")).first())
        return row[0]

    if latest() is None:
        path = scratch_path(spark, f"trust-model-{uuid.uuid4().hex}")
        M.save_model(fitted_model(spark, root)[0], path)
        entry = spark.createDataFrame([(count, str(digest), path)], "data_rows long, digest string, path string")
        entry.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(catalog)  # only once it is whole
    return M.load_model(spark, latest())


def landed_rows(spark: SparkSession, root: str, run_ts: dt.datetime) -> DataFrame:
    """Raw rows of the landed files, not yet in the raw table."""
    files, config = load_table(spark, root, "landed_snapshots"), load_table(spark, root, "poll_config")
    return raw_rows(judge_and_store(files, run_ts, overrides_from_config(config)), new_run()[0])


def score_new_departures_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the landed departures with the saved model."""
    use_utc(spark)
    return M.score_departures(saved_model(spark, root), landed_rows(spark, root, dt.datetime(2026, 3, 18)))


def departure_trust_board_job(spark: SparkSession, root: str) -> DataFrame:
    """Board of the landed departures, trusted as far as past ones of their route were."""
    use_utc(spark)
    metrics = store(metrics_from_raw(load_table(spark, root, "departure_snapshots")), "drift_metrics")
    return trust_board(landed_rows(spark, root, dt.datetime(2026, 3, 18)), route_stop_heatmap(metrics),
                       route_scores(metrics, load_table(spark, root, "route_colors")))


def predict_departure_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Windows for the held-out sequences, learned from all others."""
    use_utc(spark)
    observed = M.unfinished(M.observations(load_table(spark, root, "departure_snapshots")))
    examples = store(M.split_examples(observed, by_sequence=True), "observations")
    if examples.count() < 50:
        raise M.NotTrainable("refusing to train: fewer than 50 examples")
    model = fit_windows(examples.where(F.col("split") == "train"), min_rows=1)
    return predict_windows(model, examples.where(F.col("split") == "test"))
