"""Ingest jobs: landed poll files to raw snapshot and audit rows.

The landed files are given as a table of ``(file_path, body)`` — what
``sources.files.read_snapshot_files`` returns for a folder of files — and the
poller settings as the ``poll_config`` table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import normalize as N
from driftwatch.schemas import AUDIT_SCHEMA, RAW_SCHEMA
from driftwatch.session import use_utc
from driftwatch.sources.tables import (
    DEFAULT_DATABASE, append_table, ensure_table, load_table, qualified, store,
)

RAW_TABLE = "raw_departure_snapshots"
AUDIT_TABLE = "departure_ingestion_audit"


def new_run() -> tuple[str, dt.datetime]:
    """A fresh run id and the run's UTC start time."""
    return str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def overrides_from_config(poll_config: DataFrame, config_id: int = 1) -> dict[str, str]:
    return N.parse_stop_name_overrides(N.config_row(poll_config, config_id).get("stop_name_overrides"))


def spread(files: DataFrame) -> DataFrame:
    """Parsing and typing files is CPU-heavy per byte, and input splits may hold
    many files: deal the files out by path, to as many tasks as shuffles have."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_path")


def judge_and_store(files: DataFrame, run_ts: dt.datetime, overrides: dict[str, str]) -> DataFrame:
    """Parse and judge every file once, keeping only typed columns, and store
    the result so the raw and audit outputs do not parse the files twice."""
    judged = N.judged_files(spread(files), run_ts, overrides)
    typed = judged.select(
        "file_path", "fetch_timestamp", "stop_id", "_is_obj", "_status", "_error", "_rows",
        "_deps", "_resp")
    typed = typed.withColumn(
        "_response_time", N.V.parse_time(N.V.get(F.col("_resp"), "$.time"))[0]).drop("_resp")
    return store(typed, "judged_files")


def ingest_files(files: DataFrame, poll_config: DataFrame, input_path: str,
                 database: str | None = DEFAULT_DATABASE, run_id: str | None = None,
                 run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest landed files into the raw and audit tables (created when absent,
    missing nullable stop columns added) and return this run's rows of both.
    Appends refuse any schema change.

    A run that failed can be repeated over the same files under its ``run_id``:
    a table that already holds rows of the run is left as it is, since an append
    is committed as a whole."""
    spark = files.sparkSession
    use_utc(spark)
    fresh_id, fresh_ts = new_run()
    repeatable = run_id is not None
    run_id, run_ts = run_id or fresh_id, run_ts or fresh_ts
    overrides = overrides_from_config(poll_config)
    judged = judge_and_store(files, run_ts, overrides)
    new_raw = raw_rows(judged, run_id)
    new_audit = N.ingestion_audit(files, run_id, run_ts, input_path, judged=judged)
    raw_table, audit_table = qualified(RAW_TABLE, database), qualified(AUDIT_TABLE, database)
    ensure_table(spark, raw_table, RAW_SCHEMA)
    ensure_table(spark, audit_table, AUDIT_SCHEMA, add_columns=[])
    columns = spark.table(raw_table).columns
    # only the order may differ; append_table refuses any other difference
    new_raw = new_raw.select(*columns) if set(columns) == set(new_raw.columns) else new_raw
    for rows, table in ((new_raw, raw_table), (new_audit, audit_table)):
        # each data file holds one run, so its footer tells whether to read it
        if not repeatable or spark.table(table).where(F.col("run_id") == run_id).isEmpty():
            append_table(rows, table)
    return (spark.table(raw_table).where(F.col("run_id") == run_id),
            spark.table(audit_table).where(F.col("run_id") == run_id))


def raw_rows(judged: DataFrame, run_id: str) -> DataFrame:
    """The 27 raw columns for every departure of every good file of a stored
    ``judge_and_store`` result."""
    good = judged.where(F.col("_status") == "success")
    rows = good.select("fetch_timestamp", "stop_id", "_response_time",
                       F.explode(F.col("_deps")).alias("d"))
    fixed = {
        "run_id": F.lit(run_id),
        "ingestion_timestamp": F.col("fetch_timestamp"),
        "ingestion_date": F.to_date("fetch_timestamp"),
        "source_stop_id": F.col("stop_id"),
        "response_time": F.col("_response_time"),
    }
    return rows.select(*[
        (fixed[f.name] if f.name in fixed else F.col("d")[f.name]).cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields])


# --- jobs over a folder of tables --------------------------------------------------

def _files(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, root, "landed_snapshots")


def _overrides(spark: SparkSession, root: str) -> dict[str, str]:
    return overrides_from_config(load_table(spark, root, "poll_config"))


def ingest_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed file into the raw and audit tables; this run's raw rows."""
    raw, _ = ingest_files(_files(spark, root), load_table(spark, root, "poll_config"),
                          input_path=f"{root.rstrip('/')}/landed_snapshots")
    return raw


def ingestion_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per landed file for a fresh run."""
    run_id, run_ts = new_run()
    return N.ingestion_audit(spread(_files(spark, root)), run_id, run_ts,
                             f"{root.rstrip('/')}/landed_snapshots", _overrides(spark, root))


def parse_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    """Envelope fields of every landed file, with this run's time as fallback."""
    return N.parse_envelopes(_files(spark, root), new_run()[1])


def apply_stop_name_overrides_job(spark: SparkSession, root: str) -> DataFrame:
    """Envelope stop names filled from configuration 1's overrides."""
    return N.apply_stop_name_overrides(_files(spark, root), _overrides(spark, root))


def explode_departures_job(spark: SparkSession, root: str) -> DataFrame:
    return N.explode_departures(spread(_files(spark, root)))


def resolve_field_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    return N.resolve_field_aliases(spread(_files(spark, root)))


def coerce_departure_types_job(spark: SparkSession, root: str) -> DataFrame:
    return N.coerce_departure_types(spread(_files(spark, root)))


def resolve_stop_context_job(spark: SparkSession, root: str) -> DataFrame:
    return N.resolve_stop_context(spread(_files(spark, root)), _overrides(spark, root))
