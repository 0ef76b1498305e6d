"""The transform chain from raw snapshots to metrics and marts.

raw -> staged (distinct, keyed) -> eligible -> eta updates -> drift metrics
-> daily stop / daily route / route scores / stop scores / heatmap
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from driftwatch.operators.drift import drift_metrics
from driftwatch.operators.sequences import eta_updates
from driftwatch.operators.staging import DERIVED_COLUMNS, eligible_snapshots, stage_snapshots, with_derived
from driftwatch.schemas import SEQUENCE_KEY, STAGED_COLUMNS, STOP_ATTRS, UPDATE_EXTRA_COLUMNS
from driftwatch.sources.tables import store


def eligible_from_raw(raw: DataFrame, stored: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Raw snapshots to staged rows eligible for sequences.

    Staging de-duplicates whole rows, the widest shuffle of the chain. The
    sequence step reads its input twice (rows and per-bucket summaries), so by
    default the eligible rows are stored once and both branches scan them.
    ``keep`` narrows the result to some staged columns.
    """
    eligible = eligible_snapshots(stage_snapshots(raw, keep))
    return store(eligible, "eligible_snapshots") if stored else eligible


def updates_from_raw(raw: DataFrame, key_cols: list[str] | None = None,
                     stored: bool = True) -> DataFrame:
    """Raw snapshots to per-observation ETA updates.

    Columns derived from others of their row are added last, not shuffled with it."""
    own = [c for c in STAGED_COLUMNS if c not in DERIVED_COLUMNS]
    updates = with_derived(eta_updates(eligible_from_raw(raw, stored, own), key_cols=key_cols))
    return updates.select(*STAGED_COLUMNS, *UPDATE_EXTRA_COLUMNS)


# Staged columns the metrics need: key, order, times, minutes and stop attributes.
METRIC_INPUT_COLUMNS = [
    "run_id", "ingestion_timestamp", "ingestion_date", *SEQUENCE_KEY, *STOP_ATTRS,
    "scheduled_departure", "estimated_departure",
]


def metrics_from_raw(raw: DataFrame, key_cols: list[str] | None = None,
                     computed_at: dt.datetime | None = None, min_updates: int = 2) -> DataFrame:
    """Raw snapshots to per-sequence drift metrics.

    Staging carries only the columns the metrics use, and the rows are read once.
    """
    key_cols = key_cols or SEQUENCE_KEY
    eligible = eligible_snapshots(stage_snapshots(raw, METRIC_INPUT_COLUMNS + key_cols))
    return drift_metrics(eligible, min_updates=min_updates, key_cols=key_cols, computed_at=computed_at)
