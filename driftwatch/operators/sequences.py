"""Prediction sequences: the rows of one (stop, trip, route) ordered in time.

Previous values, positions and sequence endpoints need the rows of a sequence
in order. A plain window partitioned by the sequence key would put a whole
sequence in one task, and a sequence can grow without bound (a trip id reused
every day, or files re-ingested under many run ids). Here each sequence is cut
into time buckets (one UTC day by default): the window runs per (sequence,
bucket), and a small per-bucket summary, ordered by a second window over at
most one row per bucket, carries the previous bucket's last row, the running
count and the whole-sequence endpoints back to every row. The join back uses
the same (sequence, bucket) partitioning as the window, so the large side is
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.minutes import minutes_between
from driftwatch.schemas import FULL_UPDATE_ORDER, SEQUENCE_KEY, STAGED_COLUMNS, UPDATE_ORDER

DAY_MICROS = 86_400_000_000


def ordered_sequences(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    *,
    lags: dict[str, str] | None = None,
    firsts: dict[str, str] | None = None,
    lasts: dict[str, str] | None = None,
    position_col: str | None = None,
    size_col: str | None = None,
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Add per-row sequence context to ``df``.

    Rows sharing ``key_cols`` (nulls equal) form a sequence ordered by
    ``order_cols``; the first order column must be a timestamp.

    - ``lags``: output name -> column; the value on the previous row (null on
      the first row).
    - ``firsts`` / ``lasts``: output name -> column; the value on the first or
      last row of the whole sequence.
    - ``position_col``: 1-based place in the sequence; ``size_col``: its length.

    ``df`` is read twice (rows and bucket summaries); when it is expensive to
    recompute, store it first (see ``driftwatch.plans.pipeline``).
    """
    lags, firsts, lasts = dict(lags or {}), dict(firsts or {}), dict(lasts or {})
    work = df.withColumns({
        # A struct key compares nulls as equal, so null route ids form one key.
        "_seq": F.struct(*[F.col(c) for c in key_cols]),
        "_bucket": F.floor(F.unix_micros(F.col(order_cols[0])) / F.lit(bucket_micros)),
    })
    in_bucket = Window.partitionBy("_seq", "_bucket").orderBy(*[F.col(c) for c in order_cols])
    row_cols = {"_pos_in": F.row_number().over(in_bucket)}
    for i, src in enumerate(lags.values()):
        row_cols[f"_lag{i}"] = F.lag(F.col(src)).over(in_bucket)
    work = work.withColumns(row_cols)

    # Bucket summaries are partial aggregates: combined map-side, they shuffle
    # one row per bucket and partition instead of the rows themselves.
    # One first and one last row serve all columns, and each carries its order columns along.
    # Rows tied up to the last order column that is asked for do not differ in any of these.
    asked = [*lags.values(), *firsts.values(), *lasts.values()]
    reach = max(map(order_cols.index, asked), default=0) + 1 if set(asked) <= set(order_cols) else len(order_cols)
    order_struct = F.struct(*[F.col(c) for c in order_cols[:reach]])
    per_bucket = [F.count(F.lit(1)).alias("_n")]
    if firsts:
        per_bucket.append(F.min_by(F.struct(*[F.col(src).alias(f"first{i}") for i, src in enumerate(firsts.values())]),
                                   order_struct).alias("_low"))
    ends = [F.col(src).alias(f"lag{i}") for i, src in enumerate(lags.values())]
    ends += [F.col(src).alias(f"last{i}") for i, src in enumerate(lasts.values())]
    if ends:
        per_bucket.append(F.max_by(F.struct(*ends), order_struct).alias("_high"))
    buckets = work.groupBy("_seq", "_bucket").agg(*per_bucket)

    across = Window.partitionBy("_seq").orderBy("_bucket")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    bounds = [F.col("_seq"), F.col("_bucket"),
              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
              F.sum("_n").over(whole).alias("_size")]
    for i in range(len(lags)):
        bounds.append(F.lag(f"_high.lag{i}").over(across).alias(f"_bprev{i}"))
    for i in range(len(firsts)):
        bounds.append(F.first(f"_low.first{i}").over(whole).alias(f"_sfirst{i}"))
    for i in range(len(lasts)):
        bounds.append(F.last(f"_high.last{i}").over(whole).alias(f"_slast{i}"))
    bucket_bounds = buckets.select(*bounds)

    joined = work.join(bucket_bounds, ["_seq", "_bucket"], "inner")
    out_cols = {}
    for i, name in enumerate(lags):
        out_cols[name] = F.when(F.col("_pos_in") == 1, F.col(f"_bprev{i}")).otherwise(F.col(f"_lag{i}"))
    for i, name in enumerate(firsts):
        out_cols[name] = F.col(f"_sfirst{i}")
    for i, name in enumerate(lasts):
        out_cols[name] = F.col(f"_slast{i}")
    if position_col:
        out_cols[position_col] = (F.col("_pos_in") + F.col("_before")).cast("int")
    if size_col:
        out_cols[size_col] = F.col("_size").cast("long")
    result = joined.withColumns(out_cols)
    return result.select(*df.columns, *out_cols.keys())


def eta_updates(eligible: DataFrame, key_cols: list[str] | None = None,
                order_cols: list[str] | None = None) -> DataFrame:
    """Follow each prediction sequence over time.

    Every eligible row keeps its staged columns and gains the previous
    estimate, the sequence's first schedule and first and last estimates, the
    signed change in whole-second minutes, a backward-move flag (full
    timestamps compared) and the forward and backward jump sizes.

    Rows are ordered by observation time, estimate, schedule and run id, then
    by every other column present, so distinct rows tied on those four are
    ordered the same way on every run. Aggregates over the updates do not
    depend on how such ties fall, so a narrower ``order_cols`` may be given
    together with a narrower ``eligible`` frame.
    """
    key_cols = key_cols or SEQUENCE_KEY
    columns = [c for c in STAGED_COLUMNS if c in eligible.columns] + [
        c for c in eligible.columns if c not in STAGED_COLUMNS]
    order_cols = order_cols or [c for c in FULL_UPDATE_ORDER if c in columns]
    seq = ordered_sequences(
        eligible.select(*columns), key_cols, order_cols,
        lags={"previous_estimated_departure": "estimated_departure"},
        firsts={"first_scheduled_departure": "scheduled_departure",
                "first_estimated_departure": "estimated_departure"},
        lasts={"last_estimated_departure": "estimated_departure"},
    )
    est, prev = F.col("estimated_departure"), F.col("previous_estimated_departure")
    delta = minutes_between(est, prev)
    return seq.withColumns({
        "eta_delta_minutes": delta,
        "monotonicity_violation": F.when(est < prev, F.lit(1)).otherwise(F.lit(0)),
        "forward_jump_minutes": F.when(est > prev, delta).otherwise(F.lit(0.0)),
        "backward_jump_minutes": F.when(est < prev, -delta).otherwise(F.lit(0.0)),
    })


def sequence_endpoints(eligible: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """One row per sequence, single sightings included: first schedule, first
    and last estimate, and the number of observations. A plain grouped
    aggregate, combined map-side, so a huge sequence never lands in one task
    before it is reduced."""
    key_cols = key_cols or SEQUENCE_KEY
    order = F.struct(*[F.col(c) for c in UPDATE_ORDER])
    return eligible.groupBy(*key_cols).agg(
        F.min_by("scheduled_departure", order).alias("first_scheduled_departure"),
        F.min_by("estimated_departure", order).alias("first_estimated_departure"),
        F.max_by("estimated_departure", order).alias("last_estimated_departure"),
        F.count(F.lit(1)).alias("observation_count"),
    )
