"""Ingest of landed envelopes built by the test, including malformed ones."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from driftwatch.functions import variant
from driftwatch.plans import ingest
from driftwatch.plans.ingest import ingest_files, judge_and_store, raw_rows
from driftwatch.schemas import RAW_SCHEMA

RUN_TS = dt.datetime(2026, 4, 13, 13, 0, 0)

# All stops, trips and names below are made up for the test.
META = {
    "stop_group_id": "A", "stop_group_name": "Alder Square", "stop_code": "100",
    "city": "Easton", "is_station": True, "latitude": 40.0, "longitude": -88.0,
    "boarding_points": [
        {"id": "A:1", "name": None, "sub_name": "Bay 1", "stop_code": "101",
         "latitude": 40.1, "longitude": -88.1},
    ],
}


def departure(**over):
    d = {"stopId": "A:1", "trip": {"tripId": "T1"}, "route": {"id": "R1", "shortName": "1 Red"},
         "scheduledDeparture": "2026-04-13T12:30:00Z", "estimatedDeparture": "2026-04-13T12:31:00Z",
         "recordedTime": "2026-04-13T11:59:50Z", "minutesTillDeparture": 31, "isRealTime": True}
    d.update(over)
    return d


def envelope(departures=None, key="result", stop_id="A", stop_name="Alder Square",
             metadata=None, fetch="2026-04-13T12:00:00+00:00", response=True):
    env = {"fetch_timestamp": fetch, "stop_id": stop_id, "stop_name": stop_name,
           "stop_metadata": META if metadata is None else metadata}
    if response:
        resp = {"time": "2026-04-13T07:00:00-05:00"}
        if key == "result.departures":
            resp["result"] = {"departures": departures}
        elif key == "data.departures":
            resp["data"] = {"departures": departures}
        else:
            resp[key] = departures
        env["api_response"] = resp
    else:
        env["api_response"] = None
    return json.dumps(env)


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        ("good.json", envelope([departure()])),
        ("legacy.json", envelope([{"stop": {"id": "A:2"}, "trip_id": "T2", "route_id": "R2",
                                   "headsign": "Downtown", "route": {"shortName": "2 Blue"},
                                   "scheduled": 1776083400, "expected": "2026-04-13T12:32:00",
                                   "mins": 0, "is_monitored": False}], key="departures",
                                 metadata={}, stop_name="")),
        ("nested.json", envelope([departure(isRealTime="maybe")], key="result.departures")),
        ("empty.json", envelope([], key="Result")),
        ("badtime.json", envelope([departure(), departure(estimatedDeparture="soon")])),
        ("badmins.json", envelope([departure(minutesTillDeparture="n/a")])),
        ("nullresp.json", envelope(response=False)),
        ("broken.json", '{"fetch_timestamp": "2026-04-13T12:00:00Z", "stop_id": '),
        ("badfetch.json", envelope([departure()], fetch="13/04/2026")),
        ("nofetch.json", envelope([departure(trip={"tripId": "T9"})], fetch=None)),
        ("skip.json.tmp", envelope([departure()])),
    ]
    return spark.createDataFrame(rows, "file_path string, body string")


def test_good_file_row(files):
    raw = raw_rows(judge_and_store(files, RUN_TS, {}), "run").where("trip_id = 'T1'").collect()
    assert len(raw) == 2  # good.json and nested.json
    row = [r for r in raw if r.isRealTime][0]
    assert row.stop_display_name == "Alder Square (Bay 1)"
    assert row.stop_code == "101"
    assert row.boarding_point_id == "A:1"
    assert row.stop_latitude == 40.1 and row.stop_city == "Easton" and row.is_station is True
    assert row.route_short_name == "1 Red"
    assert row.estimatedDeparture == dt.datetime(2026, 4, 13, 12, 31)
    assert row.response_time == dt.datetime(2026, 4, 13, 12, 0)
    assert row.ingestion_timestamp == dt.datetime(2026, 4, 13, 12, 0)
    assert json.loads(row.raw_departure_json) == departure()
    flag = [r for r in raw if not r.isRealTime][0]
    assert flag.isRealTime is False  # 'maybe' reads as false


def test_legacy_fields_and_overrides(files):
    raw = raw_rows(judge_and_store(files, RUN_TS, {"A": "Override Name"}), "run").where("trip_id = 'T2'").collect()
    assert len(raw) == 1
    r = raw[0]
    assert r.stop_id == "A:2"
    assert r.route_short_name == "Downtown"  # headsign wins over route.shortName
    assert r.minutesTillDeparture == 0.0 and r.isRealTime is False
    assert r.scheduledDeparture == dt.datetime(2026, 4, 13, 12, 30)
    assert r.estimatedDeparture == dt.datetime(2026, 4, 13, 12, 32)
    assert r.stop_name == "Override Name" and r.stop_group_name == "Override Name"
    assert r.boarding_point_id == "A:2"


def test_missing_fetch_time_uses_run_time(files):
    raw = raw_rows(judge_and_store(files, RUN_TS, {}), "run").where("trip_id = 'T9'").collect()
    assert [r.ingestion_timestamp for r in raw] == [RUN_TS]


def test_typing_rules(spark):
    cases = {  # value: (time, minutes) as typed, or an error
        '"2026-04-13"': (dt.datetime(2026, 4, 13), "error"), '"  "': (None, "error"), '"5d"': ("error", "error"),
        '" 7.5 "': ("error", 7.5), "true": (dt.datetime(1970, 1, 1, 0, 0, 1), 1.0), "253402300800": ("error", 253402300800.0),
        '"2026-04-13T25:00:00Z"': ("error", "error"), "null": (None, None), '""': (None, None),
    }
    v = F.parse_json(F.col("value"))
    (when, bad_time), (minutes, bad_minutes) = variant.parse_time(v), variant.parse_number(v)
    rows = spark.createDataFrame([(c,) for c in cases], "value string").select(
        "value", F.coalesce(bad_time, F.lit(False)).alias("bad_time"), when.alias("time"),
        F.coalesce(bad_minutes, F.lit(False)).alias("bad_minutes"), minutes.alias("minutes")).collect()
    assert {r["value"]: ("error" if r.bad_time else r.time, "error" if r.bad_minutes else r.minutes) for r in rows} == cases


def test_a_table_that_lacks_a_column_is_refused(spark, files):
    config = spark.createDataFrame([(1, None, None)], "config_id long, explicit_stop_ids string, stop_name_overrides string")
    spark.sql("CREATE DATABASE IF NOT EXISTS narrow")
    files.sparkSession.createDataFrame([], RAW_SCHEMA).drop("route_id").write.saveAsTable("narrow.raw_departure_snapshots")
    with pytest.raises(ValueError, match="refusing"):
        ingest_files(files, config, "landing", database="narrow")
    assert spark.table("narrow.raw_departure_snapshots").count() == 0


def test_a_repeated_run_completes_both_tables(spark, files, monkeypatch):
    config = spark.createDataFrame([(1, None, None)], "config_id long, explicit_stop_ids string, stop_name_overrides string")
    append, written = ingest.append_table, []

    def fail_after_first(rows, table):
        if written:
            raise OSError("lost")
        written.append(table)
        return append(rows, table)

    wanted = [t.count() for t in ingest_files(files, config, "landing", database="whole")]
    assert min(wanted) > 0
    monkeypatch.setattr(ingest, "append_table", fail_after_first)
    with pytest.raises(OSError):
        ingest_files(files, config, "landing", database="repeated", run_id="r1")
    monkeypatch.undo()
    for run in ("r1", "r1", "r2"):
        assert [t.count() for t in ingest_files(files, config, "landing", database="repeated", run_id=run)] == wanted
    assert [spark.table(f"repeated.{t}").count() for t in (ingest.RAW_TABLE, ingest.AUDIT_TABLE)] == [2 * n for n in wanted]
