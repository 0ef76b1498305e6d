"""Staging: typed, renamed and keyed views of the raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.keys import sha256_key
from driftwatch.functions.minutes import minutes_between
from driftwatch.schemas import AUDIT_COLUMNS, COLOR_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS, STAGED_RENAMES


SNAPSHOT_KEY_SOURCE = ["run_id", "ingestion_timestamp", "source_stop_id", "stop_id", "trip_id", "estimatedDeparture"]


def _derived(names: dict[str, str]) -> dict[str, tuple[list[str], Column]]:
    """Columns that follow from others of the same row: their raw sources, and how.
    ``names`` has the present names of renamed raw columns."""
    def at(*columns: str) -> list[str]:
        return [names.get(c, c) for c in columns]

    return {
        "snapshot_key": (SNAPSHOT_KEY_SOURCE, sha256_key(*at(*SNAPSHOT_KEY_SOURCE))),
        "estimate_offset_minutes": (["estimatedDeparture", "scheduledDeparture"],
                                    minutes_between(*at("estimatedDeparture", "scheduledDeparture"))),
        "time_to_departure_minutes": (["estimatedDeparture", "ingestion_timestamp"],
                                      minutes_between(*at("estimatedDeparture", "ingestion_timestamp"))),
    }


DERIVED_COLUMNS = ["snapshot_key", "estimate_offset_minutes", "time_to_departure_minutes"]


def with_derived(staged: DataFrame) -> DataFrame:
    """Add ``DERIVED_COLUMNS`` to staged rows that were kept without them, so that they
    need not be shuffled or stored."""
    return staged.withColumns({name: how for name, (_, how) in _derived(STAGED_RENAMES).items()})


def distinct_snapshots(raw: DataFrame, columns: list[str], first: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``columns`` of the rows that differ in any of the 27 raw columns. A 256-bit
    digest stands for the other columns, so wide ones, such as the raw JSON, are
    not shuffled.

    ``first`` is applied to these narrow rows before copies are removed. It sees all
    columns beside the raw ones too, and those that it leaves stay in the result."""
    others = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS if c not in columns]
    digest = [F.unhex(F.sha2(F.to_json(F.struct(*others)), 256)).alias("_others")] if others else []
    if first is None:
        return raw.select(*columns, *digest).distinct().select(*columns)
    return first(raw.select(*columns, *digest, *[c for c in raw.columns if c not in RAW_COLUMNS])).distinct().drop("_others")


def stage_snapshots(raw: DataFrame, keep: list[str] | None = None,
                    first: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per distinct raw snapshot row, with snake-case names.

    Rows equal in all 27 raw columns count once (the same departure re-ingested
    under another run id stays, since the run id differs). Adds ``snapshot_key``,
    backfills ``ingestion_date`` from the UTC observation time, and derives the
    estimate's offset from the schedule and its lead time, in whole-second
    minutes. ``keep`` narrows the result to some staged columns; for ``first`` see
    ``distinct_snapshots``.
    """
    derived = _derived({}) | {
        "ingestion_date": (["ingestion_date", "ingestion_timestamp"],
                           F.coalesce(F.col("ingestion_date"), F.to_date("ingestion_timestamp"))),
    }
    renamed = {STAGED_RENAMES.get(name, name): name for name in RAW_COLUMNS}
    kept = [c for c in STAGED_COLUMNS if keep is None or c in keep]
    sources = {s for c in kept for s in (derived[c][0] if c in derived else [renamed[c]])}
    rows = distinct_snapshots(raw, [c for c in RAW_COLUMNS if c in sources], first)
    return rows.select(*[(derived[c][1] if c in derived else F.col(renamed[c])).alias(c) for c in kept],
                       *[c for c in rows.columns if c not in RAW_COLUMNS])


def remove_reingested_rows(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per distinct observation: rows equal in all columns but the run id are
    copies, and the earliest run keeps them. A run is as early as its first audit row;
    runs without one come last, and of equally early runs the smallest id wins."""
    runs = audit.groupBy("run_id").agg(F.min("ingestion_timestamp").alias("started"))
    observed = [c for c in RAW_COLUMNS if c != "run_id"]
    order = F.struct(F.col("started").isNull(), "started", "run_id")
    return (raw.join(runs, "run_id", "left").groupBy(*observed).agg(F.min(order).getField("run_id").alias("run_id"))
            .select(*RAW_COLUMNS))


def eligible_snapshots(staged: DataFrame) -> DataFrame:
    """Staged rows that can join a prediction sequence: stop, trip, schedule and
    estimate all present. Null routes and non-real-time rows stay."""
    return staged.where(
        F.col("stop_id").isNotNull()
        & F.col("trip_id").isNotNull()
        & F.col("scheduled_departure").isNotNull()
        & F.col("estimated_departure").isNotNull()
    )


def stage_audit(audit: DataFrame) -> DataFrame:
    """Audit rows with a backfilled date and an ``audit_key``; every row kept.

    The key is not unique: identical audit rows (one stop giving two files with
    equal counts in one run) share it.
    """
    cols = [
        sha256_key("run_id", "ingestion_timestamp", "source_stop_id", "status",
                   "rows_extracted", "error_message").alias("audit_key")
    ]
    for name in AUDIT_COLUMNS:
        if name == "ingestion_date":
            cols.append(F.coalesce(F.col("ingestion_date"), F.to_date("ingestion_timestamp"))
                        .alias("ingestion_date"))
        else:
            cols.append(F.col(name))
    return audit.select(*cols)


def stage_route_colors(colors: DataFrame) -> DataFrame:
    """The colour table's four columns, unchanged, repeats kept."""
    return colors.select(*COLOR_COLUMNS)


# --- The same staging, stated in SQL (DuckDB dialect) over a
# ``departure_snapshots`` view; used to cross-check the DataFrame version. ---

def _sql_ts_text(col: str) -> str:
    """UTC text of a timestamp as it enters keys: trailing fraction zeros cut."""
    return (f"coalesce(regexp_replace(strftime(timezone('UTC', {col}), "
            f"'%Y-%m-%d %H:%M:%S.%f'), '\\.?0+$', ''), '')")


def _sql_minutes(later: str, earlier: str) -> str:
    return f"(floor(epoch({later})) - floor(epoch({earlier}))) / 60.0"


STAGED_SNAPSHOTS_CTE = f"""
raw_distinct AS (SELECT DISTINCT * FROM departure_snapshots),
staged AS (
  SELECT
    sha256(concat_ws('||', coalesce(run_id, ''), {_sql_ts_text('ingestion_timestamp')},
      coalesce(source_stop_id, ''), coalesce(stop_id, ''), coalesce(trip_id, ''),
      {_sql_ts_text('estimatedDeparture')})) AS snapshot_key,
    run_id, ingestion_timestamp,
    coalesce(ingestion_date, CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS ingestion_date,
    source_stop_id, stop_id, stop_name, stop_display_name, stop_group_id, stop_group_name,
    boarding_point_id, boarding_point_name, boarding_point_sub_name, stop_code, stop_city,
    stop_latitude, stop_longitude, is_station, trip_id, route_id, route_short_name,
    scheduledDeparture AS scheduled_departure, estimatedDeparture AS estimated_departure,
    recordedTime AS recorded_time, minutesTillDeparture AS minutes_till_departure,
    isRealTime AS is_real_time, response_time, raw_departure_json,
    {_sql_minutes('estimatedDeparture', 'scheduledDeparture')} AS estimate_offset_minutes,
    {_sql_minutes('estimatedDeparture', 'ingestion_timestamp')} AS time_to_departure_minutes
  FROM raw_distinct
),
eligible AS (
  SELECT * FROM staged
  WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL
    AND scheduled_departure IS NOT NULL AND estimated_departure IS NOT NULL
)"""

STAGED_SNAPSHOTS_SQL = f"WITH {STAGED_SNAPSHOTS_CTE}\nSELECT * FROM staged"

ELIGIBLE_SNAPSHOTS_SQL = f"WITH {STAGED_SNAPSHOTS_CTE}\nSELECT * FROM eligible"

STAGED_AUDIT_SQL = f"""
SELECT
  sha256(concat_ws('||', coalesce(run_id, ''), {_sql_ts_text('ingestion_timestamp')},
    coalesce(source_stop_id, ''), coalesce(status, ''),
    coalesce(CAST(rows_extracted AS VARCHAR), ''), coalesce(error_message, ''))) AS audit_key,
  run_id, ingestion_timestamp,
  coalesce(ingestion_date, CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS ingestion_date,
  source_stop_id, request_url, status, http_status_code, rows_extracted, duration_seconds,
  error_message
FROM ingestion_audit"""

STAGED_ROUTE_COLORS_SQL = """
SELECT route_short_name, route_group_name, hex_color, text_hex_color FROM route_colors"""
