"""Dimensions from the operator's API: route colours, stop details, stop lists.

Route-group, stop-detail and stop-list responses are parsed with Spark's JSON
functions and unnested with ``explode``; choosing the stops to poll is a
grouped minimum over (payload, position) followed by an ordered top-N over the
distinct stop groups, whose number is bounded by the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions import variant as V
from driftwatch.schemas import COLOR_COLUMNS, DEFAULT_HEX_COLOR, DEFAULT_TEXT_HEX_COLOR


# --- route colours --------------------------------------------------------------

def _result_array(body: F.Column) -> F.Column:
    """The array under ``result``, else under ``Result``; null when neither."""
    v = F.try_parse_json(body)
    a, b = V.get(v, "$.result"), V.get(v, "$.Result")
    chosen = F.when(V.is_array(a), a).when(V.is_array(b), b)
    return F.try_variant_get(chosen, "$", "array<variant>")


def flatten_route_colors(payload: DataFrame) -> DataFrame:
    """One colour row per group, route entry and GTFS route name (repeats
    kept): empty group names become '', empty colours the defaults."""
    groups = payload.select(F.explode(_result_array(F.col("body"))).alias("g"))

    def txt(v: F.Column, path: str) -> F.Column:
        return F.try_variant_get(v, path, "string")

    routes = groups.select(
        txt(F.col("g"), "$.routeGroupName").alias("_group"),
        txt(F.col("g"), "$.color").alias("_color"),
        txt(F.col("g"), "$.textColor").alias("_text"),
        F.explode(F.try_variant_get(F.col("g"), "$.routes", "array<variant>")).alias("r"))
    names = routes.select("_group", "_color", "_text",
                          F.explode(F.try_variant_get(F.col("r"), "$.gtfsRoutes", "array<string>"))
                          .alias("route_short_name"))

    def default(c: str, value: str) -> F.Column:
        return F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(value)).otherwise(F.col(c))

    return names.select(
        "route_short_name",
        default("_group", "").alias("route_group_name"),
        default("_color", DEFAULT_HEX_COLOR).alias("hex_color"),
        default("_text", DEFAULT_TEXT_HEX_COLOR).alias("text_hex_color"),
    ).where(F.col("route_short_name").isNotNull())


def newest_readable_payload(payloads: DataFrame) -> DataFrame:
    """The route-group payload with the latest ``fetched_at`` (then highest
    id) whose body parses and holds an array under ``result`` or ``Result``."""
    readable = payloads.where(_result_array(F.col("body")).isNotNull())
    return readable.agg(F.max_by(F.struct("payload_id", "fetched_at", "body"),
                                 F.struct("fetched_at", "payload_id")).alias("p")).select("p.*") \
        .where(F.col("payload_id").isNotNull())


def refresh_route_colors(payloads: DataFrame, current: DataFrame) -> tuple[DataFrame, bool]:
    """Colour rows from the newest readable payload, or ``current`` unchanged
    when no payload is readable. Returns the rows and whether they are new."""
    newest = newest_readable_payload(payloads)
    if newest.limit(1).count() == 0:
        return current.select(*COLOR_COLUMNS), False
    return flatten_route_colors(newest), True


# --- stop details -----------------------------------------------------------------

BOARDING_POINT_TYPE = ("array<struct<id:string,name:string,sub_name:string,stop_code:string,"
                       "url:string,is_accessible:boolean,latitude:double,longitude:double>>")


def normalize_stop_metadata(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stop-detail responses reshaped into group attributes and an array of
    boarding points; payloads whose result is not an object give no row. Columns
    of the payloads to ``keep`` follow their id."""
    v = F.try_parse_json(F.col("body"))
    a, b = V.get(v, "$.result"), V.get(v, "$.Result")
    res = F.when(V.truthy(a), a).otherwise(b)
    df = payloads.select("payload_id", *(keep or []), res.alias("r")).where(V.is_object(F.col("r")))

    def s(path: str, typ: str = "string", col: F.Column = F.col("r")) -> F.Column:
        return F.try_variant_get(col, path, typ)

    points = F.try_variant_get(F.col("r"), "$.boardingPoints", "array<variant>")
    point_structs = F.transform(
        F.filter(F.coalesce(points, F.array().cast("array<variant>")), lambda p: V.is_object(p)),
        lambda p: F.struct(
            s("$.id", col=p).alias("id"), s("$.name", col=p).alias("name"),
            s("$.subName", col=p).alias("sub_name"), s("$.stopCode", col=p).alias("stop_code"),
            s("$.url", col=p).alias("url"),
            s("$.isAccessible", "boolean", p).alias("is_accessible"),
            s("$.location.latitude", "double", p).alias("latitude"),
            s("$.location.longitude", "double", p).alias("longitude")))
    return df.select(
        "payload_id", *(keep or []),
        s("$.id").alias("stop_group_id"), s("$.name").alias("stop_group_name"),
        s("$.stopCode").alias("stop_code"), s("$.url").alias("url"), s("$.city").alias("city"),
        s("$.isStation", "boolean").alias("is_station"),
        s("$.isAccessible", "boolean").alias("is_accessible"),
        s("$.location.latitude", "double").alias("latitude"),
        s("$.location.longitude", "double").alias("longitude"),
        point_structs.cast(BOARDING_POINT_TYPE).alias("boarding_points"))


# --- stop lists ---------------------------------------------------------------------

STOP_LIST_KEYS = ["result", "results", "routes", "stops", "data"]


def _stop_list_items(body: F.Column) -> F.Column:
    """Items of a stop-list response as JSON texts, in text order: the first
    candidate key holding an array, else the values of the first holding an
    object."""
    top = F.from_json(body, "struct<" + ",".join(f"{k}:string" for k in STOP_LIST_KEYS) + ">")
    texts = [F.trim(top[k]) for k in STOP_LIST_KEYS]
    arrays = [F.when(t.startswith("["), F.from_json(t, "array<string>")) for t in texts]
    objects = [F.when(t.startswith("{"), F.map_values(F.from_json(t, "map<string,string>")))
               for t in texts]
    return F.coalesce(*arrays, *objects)


def discover_stop_groups(payloads: DataFrame, max_stops: int | None = 150) -> DataFrame:
    """Distinct stop groups found in stop-list responses, in order of first
    appearance (payload id, then position), at most ``max_stops``. A group is
    an item's ``stop_id`` (else ``id``) up to its first ':'."""
    items = payloads.select("payload_id", F.posexplode(_stop_list_items(F.col("body")))
                            .alias("pos", "item"))
    ids = F.from_json(F.col("item"), "struct<stop_id:string,id:string>")
    item_id = F.coalesce(F.nullif(ids["stop_id"], F.lit("")), F.nullif(ids["id"], F.lit("")))
    groups = (items.where(F.trim(F.col("item")).startswith("{"))
              .select("payload_id", "pos", F.substring_index(item_id, ":", 1).alias("stop_group_id"))
              .where(F.col("stop_group_id").isNotNull())
              .groupBy("stop_group_id").agg(F.min(F.struct("payload_id", "pos")).alias("first")))
    # One row per stop group: bounded by the network, so one ordered partition is fine.
    ranked = groups.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("first.payload_id"), F.col("first.pos"))).cast("int"))
    if max_stops is not None:
        ranked = ranked.where(F.col("position") <= max_stops)
    return ranked.select("stop_group_id", "position")


def explicit_stops(spark: SparkSession, stop_ids: list[str]) -> DataFrame:
    """Configured stops with their 1-based configured order."""
    return spark.createDataFrame([(s, i + 1) for i, s in enumerate(stop_ids)],
                                 "stop_group_id string, position int")


def merge_stop_lists(explicit: DataFrame, discovered: DataFrame) -> DataFrame:
    """Configured stops, plus discovered groups not already configured (exact
    match); each stop once."""
    extra = discovered.select("stop_group_id").join(explicit.select("stop_group_id"),
                                                    "stop_group_id", "left_anti")
    return (explicit.select("stop_group_id", F.lit("explicit").alias("source"))
            .unionByName(extra.select("stop_group_id", F.lit("discovered").alias("source"))))


def choose_poll_stops(explicit: DataFrame, discovered: DataFrame) -> DataFrame:
    """Configured stops first in their order, then discovered groups (in
    discovery order) not already configured; ``position`` is the overall
    1-based place."""
    extra = discovered.join(explicit.select("stop_group_id"), "stop_group_id", "left_anti")
    both = (explicit.select("stop_group_id", F.lit(0).alias("_tier"), "position",
                            F.lit("explicit").alias("source"))
            .unionByName(extra.select("stop_group_id", F.lit(1).alias("_tier"), "position",
                                      F.lit("discovered").alias("source"))))
    ordered = both.withColumn("position", F.row_number().over(
        Window.orderBy("_tier", "position")).cast("int"))
    return ordered.select("stop_group_id", "position", "source")
