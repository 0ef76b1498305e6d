"""Filling stop columns that raw rows lack from stop-detail responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.dimensions import normalize_stop_metadata
from driftwatch.operators.normalize import STOP_CONTEXT_COLUMNS, file_context, stop_context


def latest_stop_details(payloads: DataFrame) -> DataFrame:
    """Each stop group's newest usable response, as the ``details`` that
    ``stop_context`` looks boarding points up in. Groups without an id are left out."""
    groups = normalize_stop_metadata(payloads, keep=["fetched_at"]).where("stop_group_id IS NOT NULL")
    described = [c for c in groups.columns if c not in ("payload_id", "fetched_at")]
    newest = groups.groupBy(F.col("stop_group_id").alias("source_stop_id")).agg(
        F.max_by(F.struct(*described), F.struct("fetched_at", "payload_id")).alias("newest"))
    return newest.select("source_stop_id", F.col("newest.stop_group_name").alias("group_name"),
                         file_context(F.to_variant_object("newest"), F.lit(None).cast("string")).alias("details"))


def backfill_stop_columns(raw: DataFrame, payloads: DataFrame) -> DataFrame:
    """Raw rows with their null stop columns derived from their stop group's details.

    Present values stay, empty texts included, and so do rows whose group has no usable
    response. Repeats are kept. Filling filled rows again changes nothing.
    """
    found = raw.join(latest_stop_details(payloads), "source_stop_id", "left")
    stop_name = F.coalesce("stop_name", "group_name")
    details = F.col("details").withField("group_name", F.coalesce(F.col("details.group_name"), stop_name))
    derived = stop_context(F.col("stop_id"), stop_name, details)
    filled = {c: F.coalesce(F.col(c), F.when(F.col("details").isNotNull(), derived[c]))
              for c in STOP_CONTEXT_COLUMNS if c != "stop_name"}
    return found.withColumns({**filled, "stop_name": stop_name}).select(*raw.columns)
