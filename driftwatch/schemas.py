"""Table schemas and column groups of the departure feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 stop attribute columns carried from raw rows into metrics and marts.
STOP_ATTRS = [
    "stop_name", "stop_display_name", "stop_group_id", "stop_group_name",
    "boarding_point_id", "boarding_point_name", "boarding_point_sub_name",
    "stop_code", "stop_city", "stop_latitude", "stop_longitude", "is_station",
]

# The 11 stop columns after stop_name; older raw tables lack them.
LATE_STOP_COLUMNS = STOP_ATTRS[1:]

RAW_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("source_stop_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("stop_display_name", T.StringType()),
    T.StructField("stop_group_id", T.StringType()),
    T.StructField("stop_group_name", T.StringType()),
    T.StructField("boarding_point_id", T.StringType()),
    T.StructField("boarding_point_name", T.StringType()),
    T.StructField("boarding_point_sub_name", T.StringType()),
    T.StructField("stop_code", T.StringType()),
    T.StructField("stop_city", T.StringType()),
    T.StructField("stop_latitude", T.DoubleType()),
    T.StructField("stop_longitude", T.DoubleType()),
    T.StructField("is_station", T.BooleanType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("route_short_name", T.StringType()),
    T.StructField("scheduledDeparture", T.TimestampType()),
    T.StructField("estimatedDeparture", T.TimestampType()),
    T.StructField("recordedTime", T.TimestampType()),
    T.StructField("minutesTillDeparture", T.DoubleType()),
    T.StructField("isRealTime", T.BooleanType()),
    T.StructField("response_time", T.TimestampType()),
    T.StructField("raw_departure_json", T.StringType()),
])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("source_stop_id", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("error_message", T.StringType()),
])
AUDIT_COLUMNS = AUDIT_SCHEMA.fieldNames()

COLOR_SCHEMA = T.StructType([
    T.StructField("route_short_name", T.StringType()),
    T.StructField("route_group_name", T.StringType()),
    T.StructField("hex_color", T.StringType()),
    T.StructField("text_hex_color", T.StringType()),
])
COLOR_COLUMNS = COLOR_SCHEMA.fieldNames()

# Raw camelCase columns and their staged snake_case names.
STAGED_RENAMES = {
    "scheduledDeparture": "scheduled_departure",
    "estimatedDeparture": "estimated_departure",
    "recordedTime": "recorded_time",
    "minutesTillDeparture": "minutes_till_departure",
    "isRealTime": "is_real_time",
}

STAGED_COLUMNS = (
    ["snapshot_key"]
    + [STAGED_RENAMES.get(c, c) for c in RAW_COLUMNS]
    + ["estimate_offset_minutes", "time_to_departure_minutes"]
)

# A prediction sequence: one stop, trip and route, followed over time.
SEQUENCE_KEY = ["stop_id", "trip_id", "route_id", "route_short_name"]

# Total order of observations within a sequence.
UPDATE_ORDER = ["ingestion_timestamp", "estimated_departure", "scheduled_departure", "run_id"]
RAW_UPDATE_ORDER = ["ingestion_timestamp", "estimatedDeparture", "scheduledDeparture", "run_id"]

# Tie-breakers after the documented order: every other column, so that distinct
# rows observed at the same instant with the same estimate (for example one
# with and one without its raw JSON) are ordered the same way on every run.
FULL_UPDATE_ORDER = UPDATE_ORDER + [
    c for c in STAGED_COLUMNS
    if c not in UPDATE_ORDER + ["snapshot_key", "estimate_offset_minutes", "time_to_departure_minutes"]
]

UPDATE_EXTRA_COLUMNS = [
    "previous_estimated_departure", "first_scheduled_departure",
    "first_estimated_departure", "last_estimated_departure",
    "eta_delta_minutes", "monotonicity_violation",
    "forward_jump_minutes", "backward_jump_minutes",
]

METRIC_COLUMNS = [
    "metric_key", "first_ingestion_date", "last_ingestion_date",
    "first_ingestion_timestamp", "last_ingestion_timestamp", "stop_id",
    *STOP_ATTRS,
    "trip_id", "route_id", "route_short_name", "scheduled_departure",
    "first_estimated_departure", "last_estimated_departure",
    "min_estimated_departure", "max_estimated_departure",
    "avg_estimate_offset_minutes", "min_estimate_offset_minutes", "max_estimate_offset_minutes",
    "drift_minutes", "net_drift_minutes", "update_count", "monotonicity_violation_count",
    "max_forward_jump_minutes", "max_backward_jump_minutes",
    "absolute_eta_movement_minutes", "prediction_volatility_minutes",
    "avg_time_to_departure_minutes", "min_time_to_departure_minutes",
    "max_time_to_departure_minutes", "metric_computed_at",
]

# Default colours for routes with no colour row (grey background, white text).
DEFAULT_HEX_COLOR = "808285"
DEFAULT_TEXT_HEX_COLOR = "ffffff"
