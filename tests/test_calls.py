"""Reports over calls equal plain Python that looks at every row, on given and odd tables."""

import datetime as dt
from collections import defaultdict

import pytest

from driftwatch.operators import calls
from driftwatch.sources.tables import load_table
from tests.compare import assert_same_rows

MINUTE = dt.timedelta(minutes=1)


def seconds(later, earlier):
    return int(later.replace(microsecond=0).timestamp()) - int(earlier.replace(microsecond=0).timestamp())


def last(value):
    return (value is None, value or "")


def find_calls(rows):
    """Final sighting of each call, when it was last seen, and whether it is measured."""
    groups = defaultdict(list)
    for r in rows:
        if None not in (r.stop_id, r.trip_id, r.scheduledDeparture):
            groups[r.stop_id, r.trip_id, r.scheduledDeparture].append(r)
    for key, seen in groups.items():
        timed = [r for r in seen if r.estimatedDeparture]
        if timed:
            newest = max((r.ingestion_timestamp, r.estimatedDeparture) for r in timed)
            final = min((r for r in timed if (r.ingestion_timestamp, r.estimatedDeparture) == newest),
                        key=lambda r: ([True, False, None].index(r.isRealTime), last(r.route_id), last(r.source_stop_id)))
            due = min(final.estimatedDeparture, final.scheduledDeparture)
            yield (key, final, max(r.ingestion_timestamp for r in seen),
                   final.isRealTime is True and final.ingestion_timestamp >= due - 5 * MINUTE)


def adherence(rows):
    groups = defaultdict(list)
    for key, final, _, measured in find_calls(rows):
        groups[key[2].date(), final.route_id].append(seconds(final.estimatedDeparture, key[2]) / 60 if measured else None)
    for key, found in groups.items():
        m = [x for x in found if x is not None]
        early, late = sum(x < -1 for x in m), sum(x > 5 for x in m)
        on_time = len(m) - early - late
        yield *key, len(found), len(m), early, on_time, late, on_time / len(m) if m else None, sum(m) / len(m) if m else None


def vanished(rows):
    polls = defaultdict(set)
    for r in rows:
        polls[r.source_stop_id].add(r.ingestion_timestamp)
    for key, f, seen, _ in find_calls(rows):
        missed = sum(seen < p <= f.estimatedDeparture - 3 * MINUTE for p in polls[f.source_stop_id])
        if missed >= 2:
            yield (*key, f.source_stop_id, f.route_id, f.isRealTime, seen, f.estimatedDeparture, missed,
                   seconds(f.estimatedDeparture, seen) / 60)


def headways(rows):
    places = defaultdict(list)
    for key, f, _, measured in find_calls(rows):
        if measured and f.route_id is not None:
            places[f.route_id, key[0]].append((key[2], f.estimatedDeparture))
    for place, times in places.items():
        runs = []
        for planned, actual in sorted(times):
            if not runs or seconds(planned, runs[-1][-1][0]) > 3600:
                runs.append([])
            runs[-1].append((planned, actual))
        plan, real = ([seconds(b, a) / 60 for run in runs for t in [sorted(x[i] for x in run)] for a, b in zip(t, t[1:])]
                      for i in (0, 1))
        if plan:
            mean = sum(plan) / len(plan)
            waits = [sum(g * g for g in gaps) / (2 * sum(gaps)) if sum(gaps) else None for gaps in (plan, real)]
            yield (*place, len(plan), mean, *waits, None if None in waits else waits[1] - waits[0],
                   sum(g < mean / 4 - 1e-9 for g in real) / len(real))


def find_vanished(raw):
    return calls.vanished_departures(calls.poll_timeline(raw))


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("report, expected", [(calls.schedule_adherence, adherence), (find_vanished, vanished),
                                              (calls.headway_regularity, headways)])
def test_report_equals_plain_python(spark, request, tables, report, expected):
    raw = load_table(spark, request.getfixturevalue(tables), "departure_snapshots")
    got = report(raw.unionByName(raw.limit(50)))  # repeated rows change nothing
    want = spark.createDataFrame(list(expected(raw.collect())), got.schema)
    assert_same_rows(got.toPandas(), want.toPandas())
    assert not got.isEmpty()
