"""Catalog tables: load, create, append and publish.

Sinks default to Parquet; pass ``fmt`` to use another table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftwatch.schemas import LATE_STOP_COLUMNS, RAW_SCHEMA

DEFAULT_DATABASE = "transit"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def qualified(name: str, database: str | None = DEFAULT_DATABASE) -> str:
    return name if "." in name or not database else f"{database}.{name}"


def _ensure_database(spark: SparkSession, table: str) -> None:
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")


def table_location(spark: SparkSession, table: str) -> str:
    """Where a table of this name lives: a fixed folder under its database."""
    db, short = table.split(".", 1) if "." in table else ("default", table)
    return spark.catalog.getDatabase(db).locationUri.rstrip("/") + "/" + short


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _register_existing(spark: SparkSession, table: str, fmt: str) -> bool:
    """Register table files left at the table's location (a catalog that does
    not outlive the session forgets them). Returns whether there were any."""
    location = table_location(spark, table)
    if not path_exists(spark, location):
        return False
    try:
        schema = spark.read.format(fmt).load(location).schema
    except Exception:
        return False
    spark.catalog.createTable(table, path=location, source=fmt, schema=schema)
    return True


def publish(df: DataFrame, name: str, kind: str = "table",
            database: str | None = DEFAULT_DATABASE, fmt: str = "parquet") -> DataFrame:
    """Replace a table and its schema (``kind="table"``), or register a temporary
    view (``kind="view"``), and return the result read back by name.

    Writing the table also cuts the plan's lineage: later steps read the stored
    result instead of recomputing it, and survive the loss of executors.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"unknown publish kind: {kind!r}")
    table = qualified(name, database)
    _ensure_database(spark, table)
    # Tables live at a fixed place under their database, so a catalog that
    # does not outlive the session (the default in-memory one) can replace
    # files left by an earlier session.
    location = table_location(spark, table)
    (df.write.mode("overwrite").format(fmt)
     .option("overwriteSchema", "true").option("path", location).saveAsTable(table))
    return spark.table(table)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType = RAW_SCHEMA,
                 add_columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Create the database and an empty table with ``schema`` when absent;
    otherwise add the listed nullable columns the table lacks, at the end, in
    their listed order. Existing columns and rows are unchanged. Idempotent."""
    _ensure_database(spark, name)
    if not spark.catalog.tableExists(name) and not _register_existing(spark, name, fmt):
        (spark.createDataFrame([], schema).write.format(fmt).mode("ignore")
         .option("path", table_location(spark, name)).saveAsTable(name))
        return spark.table(name)
    add_columns = LATE_STOP_COLUMNS if add_columns is None else add_columns
    present = set(spark.table(name).columns)
    fields = {f.name: f for f in schema.fields}
    missing = [c for c in add_columns if c not in present]
    if missing:
        spec = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({spec})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


class SchemaMismatch(ValueError):
    """A frame's columns, order or types differ from the table it targets."""


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to an existing table, refusing any schema change.

    Column names, order and types must equal the table's; schemas are never
    merged. A refused frame leaves the table unchanged.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in target.fields]
    if got != want:
        raise SchemaMismatch(
            f"refusing to append to {name}: frame schema "
            f"{[(n, t.simpleString()) for n, t in got]} differs from table schema "
            f"{[(n, t.simpleString()) for n, t in want]}")
    df.write.format(fmt).mode("append").saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a table: 1-based position, name and Spark type."""
    rows = [(i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(spark.table(name).schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the shared checkpoint
    folder (``spark.checkpoint.dir``) and return it read back.

    Used where a costly intermediate feeds several branches of one plan: each
    branch then scans the stored columns it needs instead of recomputing the
    shuffle that produced them, and the lineage is cut, so a lost executor
    does not replay the upstream stages.
    """
    import uuid

    from driftwatch.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
