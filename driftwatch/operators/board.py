"""A departure board: what is due, how far to trust it, and when to be there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPARTURE = ["stop_id", "trip_id", "scheduled_departure"]
LABELS = ["route_id", "route_short_name", "stop_display_name"]
TRUST = ["observed_trip_count", "eta_trust_score", "suggested_buffer_minutes", "eta_trust_label"]


def current_departures(rows: DataFrame) -> DataFrame:
    """The latest sighting of every departure in raw rows that name its stop, trip,
    schedule and estimate. Of sightings at one time the latest estimate counts, then
    the smallest labels, nulls last."""
    seen = rows.select("stop_id", "trip_id", F.col("scheduledDeparture").alias("scheduled_departure"),
                       F.col("ingestion_timestamp").alias("observed_at"),
                       F.col("estimatedDeparture").alias("estimated_departure"), *LABELS)
    times = ["observed_at", "estimated_departure"]
    order = F.struct(*[-F.unix_micros(t) for t in times], *[x for c in LABELS for x in (F.isnull(c), F.col(c))])
    latest = seen.dropna(subset=[*DEPARTURE, "estimated_departure"]).groupBy(*DEPARTURE).agg(
        F.min_by(F.struct(*times, *LABELS), order).alias("latest"))
    return latest.select(*DEPARTURE, "latest.*")


def trust_board(rows: DataFrame, heatmap: DataFrame, routes: DataFrame) -> DataFrame:
    """Current departures with the trust figures of their route at their stop, else
    of their route, else none; ``trust_source`` tells which. ``be_at_stop_by`` is the
    estimate less the suggested buffer."""
    here = heatmap.select("route_id", "route_short_name", "stop_id", F.struct(*TRUST).alias("here"))
    anywhere = routes.select("route_id", F.struct(*TRUST).alias("anywhere"))
    board = (current_departures(rows).join(here, ["route_id", "route_short_name", "stop_id"], "left")
             .join(anywhere, "route_id", "left").withColumn("trust", F.coalesce("here", "anywhere")))
    source = F.when(F.isnotnull("here"), "route_stop").when(F.isnotnull("anywhere"), "route").otherwise("none")
    buffer = F.make_dt_interval(mins=F.col("trust.suggested_buffer_minutes"))
    return board.select(*DEPARTURE, "observed_at", "estimated_departure", *LABELS, source.alias("trust_source"),
                        "trust.*", (F.col("estimated_departure") - buffer).alias("be_at_stop_by"))
