"""Filled stop columns and the departure board, over made-up stops and trips."""

import datetime as dt
import json

import pytest

from driftwatch.operators.board import trust_board
from driftwatch.plans.model import departure_trust_board_job
from driftwatch.schemas import RAW_SCHEMA
from driftwatch.sources.tables import load_table

NOON = dt.datetime(2026, 4, 13, 12)


def raw_rows(spark, *rows):
    given = {"run_id": "r", "ingestion_timestamp": NOON, "source_stop_id": "A"}
    return spark.createDataFrame([tuple({**given, **row}.get(name) for name in RAW_SCHEMA.names) for row in rows], RAW_SCHEMA)


def details(name, **more):
    return json.dumps({"result": {
        "id": "A", "name": name, "stopCode": "100", "city": "Easton", "isStation": True,
        "location": {"latitude": 40.0, "longitude": -88.0},
        "boardingPoints": [{"id": "A:1", "subName": "Bay 1", "stopCode": "101", "location": {"latitude": 40.1, "longitude": -88.1}},
                           {"id": "A:2", "name": "Alder East"}], **more}})


def test_board_takes_latest_sightings_and_closest_trust(spark):
    def seen(trip, minute, route, name="1 Red", estimate=30, **more):
        return {"trip_id": trip, "stop_id": "A:1", "route_id": route, "route_short_name": name, "scheduledDeparture": NOON,
                "ingestion_timestamp": NOON - dt.timedelta(minutes=60 - minute),
                "estimatedDeparture": NOON + dt.timedelta(minutes=estimate), **more}

    rows = raw_rows(spark, seen("t1", 1, "R1", estimate=50), seen("t1", 2, "R1", estimate=5), seen("t1", 2, "R1", estimate=7),
                    seen("t1", 2, None, estimate=7), seen("t2", 1, "R1", name="1 red"), seen("t3", 1, None), seen("t4", 1, "R9"),
                    {**seen("t5", 1, "R1"), "estimatedDeparture": None}, {**seen("t6", 1, "R1"), "stop_id": None})
    trust = "route_id string, route_short_name string, observed_trip_count long, eta_trust_score int, " \
            "suggested_buffer_minutes int, eta_trust_label string"
    heatmap = spark.createDataFrame([("R1", "1 Red", 4, 80, 3, "good", "A:1"), (None, "1 Red", 9, 10, 9, "bad", "A:1")],
                                    trust + ", stop_id string")
    routes = spark.createDataFrame([("R1", "1 Red", 40, 60, 5, "fair"), (None, "1 Red", 9, 10, 9, "bad")], trust)
    board = {r.trip_id: r for r in trust_board(rows, heatmap, routes).collect()}
    assert {trip: (r.trust_source, r.observed_trip_count, r.eta_trust_label) for trip, r in board.items()} == {
        "t1": ("route_stop", 4, "good"), "t2": ("route", 40, "fair"), "t3": ("none", None, None), "t4": ("none", None, None)}
    assert board["t1"].estimated_departure == NOON + dt.timedelta(minutes=7)
    assert board["t1"].be_at_stop_by == NOON + dt.timedelta(minutes=4)
    assert board["t2"].be_at_stop_by == NOON + dt.timedelta(minutes=25) and board["t3"].be_at_stop_by is None


def test_board_has_one_row_for_each_landed_departure(spark, small):
    board = departure_trust_board_job(spark, small).toPandas()
    assert len(board) and not board.duplicated(["stop_id", "trip_id", "scheduled_departure"]).any()
    assert {"route_stop", "route"} & set(board.trust_source)
