"""Landed files, landing, route colours and stop lists on inputs the tests build."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from driftwatch.operators import dimensions as D
from driftwatch.sources.tables import ensure_table, table_columns


def test_route_colours_from_newest_readable(spark):
    # Payloads below are made up for the test.
    good_old = {"result": [{"routeGroupName": "Red", "color": "cc0000", "textColor": "ffffff",
                            "routes": [{"gtfsRoutes": ["1 Red", "1 Red"]}]}]}
    good_new = {"Result": [{"routeGroupName": "", "color": "", "routes": [{"gtfsRoutes": ["9 Night"]},
                                                                          {"noRoutes": 1}]},
                           {"color": "00ff00"}]}
    rows = [(1, dt.datetime(2026, 4, 1), json.dumps(good_old)),
            (2, dt.datetime(2026, 4, 2), json.dumps(good_new)),
            (3, dt.datetime(2026, 4, 3), '{"result": [')]
    payloads = spark.createDataFrame(rows, "payload_id long, fetched_at timestamp, body string")
    current = spark.createDataFrame([("old", "g", "000000", "ffffff")],
                                    "route_short_name string, route_group_name string, "
                                    "hex_color string, text_hex_color string")
    got, fresh = D.refresh_route_colors(payloads, current)
    assert fresh
    assert [tuple(r) for r in got.collect()] == [("9 Night", "", "808285", "ffffff")]
    none_ok = payloads.where("payload_id = 3")
    kept, fresh = D.refresh_route_colors(none_ok, current)
    assert not fresh and [tuple(r) for r in kept.collect()] == [("old", "g", "000000", "ffffff")]


def test_discover_and_choose_stops(spark):
    # Stop lists below are made up for the test.
    rows = [(2, dt.datetime(2026, 4, 1), json.dumps({"stops": [{"stop_id": "B:1"}, "bare", {"id": "A:2"}, {}]})),
            (1, dt.datetime(2026, 4, 1), json.dumps({"data": {"x": {"id": "C"}, "y": {"stop_id": "B:9"}}})),
            (3, dt.datetime(2026, 4, 1), json.dumps({"results": [{"stop_id": "", "id": "D"}]}))]
    payloads = spark.createDataFrame(rows, "payload_id long, fetched_at timestamp, body string")
    found = [(r.stop_group_id, r.position) for r in
             D.discover_stop_groups(payloads).orderBy("position").collect()]
    assert found == [("C", 1), ("B", 2), ("A", 3), ("D", 4)]
    capped = D.discover_stop_groups(payloads, max_stops=2).count()
    assert capped == 2
    explicit = D.explicit_stops(spark, ["A", "Z"])
    chosen = [(r.stop_group_id, r.position, r.source) for r in
              D.choose_poll_stops(explicit, D.discover_stop_groups(payloads)).orderBy("position").collect()]
    assert chosen == [("A", 1, "explicit"), ("Z", 2, "explicit"), ("C", 3, "discovered"),
                      ("B", 4, "discovered"), ("D", 5, "discovered")]
    merged = {r.stop_group_id: r.source for r in
              D.merge_stop_lists(explicit, D.discover_stop_groups(payloads, None)).collect()}
    assert merged == {"A": "explicit", "Z": "explicit", "C": "discovered", "B": "discovered",
                      "D": "discovered"}


def test_ensure_table_creates_full_schema(spark):
    name = "ensure_test.raw_departure_snapshots"
    ensure_table(spark, name)
    ensure_table(spark, name)
    cols = table_columns(spark, name).orderBy("position").collect()
    assert len(cols) == 27 and cols[0].column_name == "run_id"
    assert spark.table(name).where(F.lit(True)).count() == 0
