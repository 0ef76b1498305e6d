"""Dimension and polling jobs over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from driftwatch.operators import dimensions as D
from driftwatch.operators import normalize as N
from driftwatch.session import scratch_path, use_utc
from driftwatch.sources.files import land_snapshots
from driftwatch.sources.tables import load_table, publish


def refresh_route_colors_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the colour table from the newest readable route-group payload
    and replace the stored table; keep the current table when none is usable."""
    rows, fresh = D.refresh_route_colors(load_table(spark, root, "route_group_payloads"),
                                         load_table(spark, root, "route_colors"))
    return publish(rows, "route_colors") if fresh else rows


def normalize_stop_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_stop_metadata(load_table(spark, root, "stop_payloads"))


def discover_stop_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return D.discover_stop_groups(load_table(spark, root, "stop_list_payloads"))


def _explicit(spark: SparkSession, root: str, config_id: int = 1) -> DataFrame:
    cfg = N.config_row(load_table(spark, root, "poll_config"), config_id)
    return D.explicit_stops(spark, N.parse_stop_list(cfg.get("explicit_stop_ids")))


def merge_stop_lists_job(spark: SparkSession, root: str) -> DataFrame:
    discovered = D.discover_stop_groups(load_table(spark, root, "stop_list_payloads"), max_stops=None)
    return D.merge_stop_lists(_explicit(spark, root), discovered)


def choose_poll_stops_job(spark: SparkSession, root: str) -> DataFrame:
    discovered = D.discover_stop_groups(load_table(spark, root, "stop_list_payloads"), max_stops=150)
    return D.choose_poll_stops(_explicit(spark, root), discovered)


def land_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Land every polled response as a one-line JSON text under a fresh folder
    (one sub-folder per fetch date) in the shared checkpoint area."""
    use_utc(spark)
    out = scratch_path(spark, f"landed-{uuid.uuid4().hex}")
    return land_snapshots(load_table(spark, root, "poll_responses"), out)
