"""Data-quality rules and the pipeline health report.

Each rule set is one aggregate per table (a single scan), unpivoted into one
row per rule. Findings of uniqueness and accepted-value rules are grouped
aggregates, so only offending keys and values are returned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.trust import TRUST_LABELS
from driftwatch.operators.reports import _ranked

# Columns each source table declares required.
NOT_NULL_RULES = {
    "departure_snapshots": ["run_id", "ingestion_timestamp", "ingestion_date", "source_stop_id"],
    "ingestion_audit": ["run_id", "ingestion_timestamp", "ingestion_date", "source_stop_id"],
    "route_colors": ["route_short_name"],
}

# Columns that staging, metrics and marts fill on every row.
SNAPSHOT_KEYS = ["run_id", "ingestion_timestamp", "ingestion_date", "source_stop_id"]
SCORES = ["observed_trip_count", "eta_trust_score"]
BUILT_NOT_NULL_RULES = {
    "stage_snapshots": ["snapshot_key", *SNAPSHOT_KEYS],
    "eta_updates": ["snapshot_key", "run_id", "stop_id", "trip_id", "estimated_departure", "scheduled_departure"],
    "drift_metrics": ["metric_key", "first_ingestion_date", "last_ingestion_date", "stop_id", "trip_id",
                      "drift_minutes", "update_count"],
    "daily_stop_summary": ["service_date", "stop_id"],
    "daily_route_summary": ["service_date"],
    "route_scores": ["route_short_name", *SCORES, "suggested_buffer_minutes"],
    "stop_scores": ["stop_id", *SCORES, "suggested_buffer_minutes"],
    "route_stop_heatmap": ["route_short_name", "stop_id", *SCORES],
}

# Allowed audit statuses.
AUDIT_STATUSES = ["success", "failed"]


def check_not_null(tables: Mapping[str, DataFrame],
                   rules: Mapping[str, list[str]] = NOT_NULL_RULES) -> DataFrame:
    """One row per (table, column) rule: nulls counted ('' is not null)."""
    parts = []
    for table, columns in rules.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        long = counts.unpivot([], columns, "column_name", "null_count")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name",
                                 F.col("null_count").cast("long").alias("null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_count") == 0)


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("key_value"), "occurrences"))


def check_unique(staged: DataFrame, metrics: DataFrame) -> DataFrame:
    """Repeated staged snapshot keys and metric keys (no rows: both unique)."""
    return repeated_values(staged, "stage_snapshots", "snapshot_key").unionByName(
        repeated_values(metrics, "drift_metrics", "metric_key"))


def data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared test over the sources and all that is built from them: one
    row per table, column and test with its failures. Null rules count rows; the
    others count distinct values. A failing test does not stop the report."""
    nulls = check_not_null(tables, NOT_NULL_RULES | BUILT_NOT_NULL_RULES).select(
        "table_name", "column_name", F.lit("not_null").alias("test"), F.col("null_count").alias("failures"))
    value_rules = [
        (check_unique(tables["stage_snapshots"], tables["drift_metrics"]), "unique",
         [("stage_snapshots", "snapshot_key"), ("drift_metrics", "metric_key")]),
        (check_accepted_values(tables["ingestion_audit"], tables["route_scores"], tables["stop_scores"]), "accepted_values",
         [("ingestion_audit", "status"), ("route_scores", "eta_trust_label"), ("stop_scores", "eta_trust_label")]),
    ]
    out = nulls
    for found, test, rules in value_rules:
        counted = found.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
        declared = found.sparkSession.createDataFrame(rules, "table_name string, column_name string")
        out = out.unionByName(declared.join(counted, ["table_name", "column_name"], "left").select(
            "table_name", "column_name", F.lit(test).alias("test"), F.coalesce("failures", F.lit(0)).alias("failures")))
    return out.withColumn("passed", F.col("failures") == 0)


def reconcile_runs(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """What each run reported for a stop against the raw rows it left: lost or
    surplus rows show as a difference. A side without rows counts 0."""
    key = ["run_id", "source_stop_id"]
    reported = audit.select(*key, F.lit(1).alias("files"), (F.col("status") == "failed").cast("int").alias("failed"),
                            F.col("rows_extracted").alias("reported"), F.lit(0).alias("stored"))
    stored = raw.select(*key, F.lit(0).alias("files"), F.lit(0).alias("failed"), F.lit(0).cast("long").alias("reported"),
                        F.lit(1).alias("stored"))
    difference = F.col("row_difference")
    return (reported.unionByName(stored).groupBy(*key).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
            ("files", "audited_files"), ("failed", "failed_files"), ("reported", "reported_rows"), ("stored", "stored_rows"))])
        .withColumn("row_difference", F.col("stored_rows") - F.col("reported_rows"))
        .withColumn("outcome", F.when(difference == 0, "match").when(difference < 0, "lost").otherwise("surplus")))


def values_outside(df: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
    """Distinct non-null values outside ``allowed`` (exact match) with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("bad_value"), "occurrences"))


def check_accepted_values(audit: DataFrame, route_scores: DataFrame,
                          stop_scores: DataFrame) -> DataFrame:
    """Audit statuses and trust labels outside their allowed sets."""
    return (values_outside(audit, "ingestion_audit", "status", AUDIT_STATUSES)
            .unionByName(values_outside(route_scores, "route_scores", "eta_trust_label", TRUST_LABELS))
            .unionByName(values_outside(stop_scores, "stop_scores", "eta_trust_label", TRUST_LABELS)))


def feed_coverage(raw: DataFrame, top_n: int = 25) -> DataFrame:
    """The stops and routes the feed covers most: rows, first and last sighting."""
    keys = ["source_stop_id", "stop_id", "stop_name", "route_short_name"]
    agg = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("snapshot_rows"),
                                 F.min("ingestion_timestamp").alias("first_seen"),
                                 F.max("ingestion_timestamp").alias("last_seen"))
    order = [F.col("snapshot_rows").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    top = agg.orderBy(*order).limit(top_n)
    return _ranked(top, order, "position").select("position", *keys, "snapshot_rows",
                                                  "first_seen", "last_seen")


def recent_audit(audit: DataFrame, top_n: int = 25) -> DataFrame:
    """The most recent audit rows with status, row count and error."""
    order = [F.col("ingestion_timestamp").desc()] + [
        F.col(c).asc_nulls_first() for c in ["source_stop_id", "status", "rows_extracted", "error_message"]]
    top = audit.orderBy(*order).limit(top_n)
    return _ranked(top, order, "position").select(
        "position", "run_id", "ingestion_timestamp", "source_stop_id", "status", "rows_extracted",
        "error_message")


# --- health report --------------------------------------------------------------

HEALTH_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed_value", T.StringType()),
    T.StructField("details", T.StringType()),
])

REQUIRED_TABLES = [
    "departure_snapshots", "ingestion_audit", "stage_snapshots", "drift_metrics",
    "daily_stop_summary", "daily_route_summary", "route_scores", "stop_scores",
    "route_stop_heatmap",
]
DASHBOARD_TABLES = ["route_scores", "stop_scores", "route_stop_heatmap"]
STATUS_ORDER = {"fail": 0, "warn": 1, "pass": 2}


class HealthCheckFailed(RuntimeError):
    """At least one health check failed; ``report`` holds every check."""

    def __init__(self, report: list[tuple]):
        failed = [r[0] for r in report if r[1] == "fail"]
        super().__init__(f"pipeline health checks failed: {', '.join(failed)}")
        self.report = report


def health_checks(spark: SparkSession, names: Mapping[str, str], min_raw_rows: int = 1) -> list[tuple]:
    """Run the checks over tables found by name in the catalog. ``names`` maps
    each logical table to its catalog name. Returns (check, status, value,
    details) tuples; only a handful of counts reach the driver."""
    report: list[tuple] = []
    exists = {}
    for t in REQUIRED_TABLES:
        exists[t] = spark.catalog.tableExists(names.get(t, t))
        report.append((f"table_exists:{t}", "pass" if exists[t] else "fail", t,
                       "present" if exists[t] else f"missing: {names.get(t, t)}"))
    if not exists["departure_snapshots"]:
        return _sorted(report)
    raw = spark.table(names.get("departure_snapshots", "departure_snapshots"))
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("stop_name").alias("rows_with_stop_name"),
        F.count("trip_id").alias("rows_with_trip_id"),
        F.count("estimatedDeparture").alias("rows_with_eta"),
        F.count("scheduledDeparture").alias("rows_with_schedule"),
    ).first().asDict()
    n = counts.pop("raw_rows")
    report.append(("raw_rows", "pass" if n >= min_raw_rows else "fail", str(n),
                   f"at least {min_raw_rows} raw rows expected"))
    for name, value in counts.items():
        report.append((name, "pass" if value > 0 else "fail", str(value), "non-null count"))
    if exists["drift_metrics"]:
        m = spark.table(names.get("drift_metrics", "drift_metrics")).agg(
            F.count(F.lit(1)).alias("rows"), F.count("drift_minutes").alias("with_drift")).first()
        report.append(("metric_rows", "pass" if m["rows"] > 0 else "warn", str(m["rows"]),
                       "drift metric rows"))
        report.append(("metrics_with_drift", "pass" if m["with_drift"] > 0 else "warn",
                       str(m["with_drift"]), "metric rows with a drift value"))
    for t in DASHBOARD_TABLES:
        if exists[t]:
            rows = spark.table(names.get(t, t)).count()
            report.append((f"dashboard_rows:{t}", "pass" if rows > 0 else "warn", str(rows),
                           "rows for the dashboard"))
    return _sorted(report)


def _sorted(report: list[tuple]) -> list[tuple]:
    return sorted(report, key=lambda r: (STATUS_ORDER[r[1]], r[0]))


def health_report(spark: SparkSession, names: Mapping[str, str], min_raw_rows: int = 1,
                  raise_on_fail: bool = True) -> DataFrame:
    """The health checks as a DataFrame sorted by status and name; raises
    ``HealthCheckFailed`` after building the report when any check fails."""
    report = health_checks(spark, names, min_raw_rows)
    if raise_on_fail and any(r[1] == "fail" for r in report):
        raise HealthCheckFailed(report)
    return spark.createDataFrame(report, HEALTH_SCHEMA)


def compare_tables(name: str, incremental: DataFrame, batch: DataFrame) -> DataFrame:
    """Row counts of two versions of a table, and how many rows of either side have no
    equal partner on the other, repeats counted. Nulls are equal, floats are compared
    to ten digits, and computed-at columns are left out."""

    def side(df: DataFrame, own: int) -> DataFrame:
        columns = {f.name: F.format_string("%.9e", F.col(f.name) + 0.0) if f.dataType.typeName() in ("double", "float")
                   else F.col(f.name)
                   for f in sorted(batch.schema.fields, key=lambda f: f.name) if not f.name.endswith("computed_at")}
        # a 256-bit digest stands for the row, so wide columns are not shuffled
        texts = F.struct(*[c.cast("string").alias(name) for name, c in columns.items()])
        return df.select(F.unhex(F.sha2(F.to_json(texts), 256)).alias("_row"), F.lit(own).alias("_own"))

    both = side(incremental, 1).unionByName(side(batch, 0))
    grouped = both.groupBy("_row").agg(
        F.sum("_own").alias("left"), F.sum(1 - F.col("_own")).alias("right"))

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    differing = total(F.abs(F.col("left") - F.col("right")))
    return grouped.agg(total(F.col("left")).alias("incremental_rows"), total(F.col("right")).alias("batch_rows"),
                       differing.alias("differing_rows")).select(
        F.lit(name).alias("table_name"), "*", (F.col("differing_rows") == 0).alias("is_equal"))
