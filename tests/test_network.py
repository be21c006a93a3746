"""Reports across roads and sources against plain-Python versions on small rows."""

import json
import math
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from roadpulse.operators import network
from roadpulse.operators import responses as resp
from roadpulse.plans import reports

T0 = datetime(2024, 3, 1, 8, 50)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_closure_needs_the_json_value_true(spark):
    values = ["true", "false", "null", '"true"', "1", None]
    rows = [(i, json.dumps({"flowSegmentData": {"currentSpeed": 5, "freeFlowSpeed": 9}})[:-2]
             + (f', "roadClosure": {v}' if v else "") + "}}") for i, v in enumerate(values)]
    got = resp.parse_flow(spark.createDataFrame(rows, "id int, body string")).orderBy("id").collect()
    assert [r.road_closed for r in got] == [True] + [False] * 5
    assert all(r.raw_speed == 5 for r in got)


def test_closure_periods(spark):
    # road 1: closed across an hour's edge, open, closed to the end; ties by msg_id; road 2 never closes
    states = [(1, 0, 0), (2, 5, 1), (3, 15, 1), (4, 90, 1), (5, 95, 0), (6, 95, 1), (7, 200, 0), (8, 201, 0), (9, 300, 1)]
    rows = [(1, m, at(t), bool(c)) for m, t, c in states] + [(2, 20, at(1), False)]
    df = spark.createDataFrame(rows, "location_id long, msg_id long, poll_ts timestamp, road_closed boolean")
    got = sorted(tuple(r) for r in network.closure_periods(df).collect())
    assert got == [(1, 2, at(5), at(90), at(95), 90.0, 3), (1, 6, at(95), at(95), at(200), 105.0, 1),
                   (1, 9, at(300), at(300), None, None, 1)]
    assert network.closure_periods(df.limit(0)).count() == 0


def test_speed_by_class(spark):
    w = spark.createDataFrame([(i, at(0), at(5), n, v) for i, n, v in [(1, 1, 10.0), (2, 9, 40.0), (3, 2, 70.0), (4, 1, 5.0), (5, 3, 33.3)]],
                              "location_id long, window_start timestamp, window_end timestamp, n long, avg_speed double")
    roads = spark.createDataFrame([(1, "FRC1", 100), (2, "FRC1", 300), (3, "FRC1", 0), (4, "FRC2", None), (5, None, 70)],
                                  "location_id long, frc string, segment_m int")
    got = {r.frc: (r.roads, r.n, r.total_m, r.avg_speed) for r in network.speed_by_class(w, roads).collect()}
    assert got.keys() == {"FRC1", None}
    assert got["FRC1"] == (2, 10, 400, 32.5) and got[None] == (1, 3, 70, pytest.approx(33.3))


def test_nearby_roads_across_date_line_and_pole(spark):
    points = [(1, 10.0, 179.99), (2, 10.0, -179.99), (3, 89.99, 0.0), (4, 89.99, 180.0), (5, 10.03, 179.99), (6, 11.0, 179.99), (7, None, 1.0)]
    df = spark.createDataFrame(points, "location_id long, lat double, lon double")

    def km(a, b):
        (p, q), (r, s) = [[math.radians(x) for x in v[1:]] for v in (a, b)]
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    want = {(a[0], b[0]): km(a, b) for a in points[:6] for b in points[:6] if a[0] != b[0] and km(a, b) <= 5}
    got = {(r.from_id, r.to_id): r.distance_km for r in network.nearby_roads(df, 5.0).collect()}
    assert len(want) == 8 and got == pytest.approx(want, abs=1e-4)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feed_and_spillover_match_plain_rules(spark, folder):
    root = data_dir(folder)
    speeds = [(r.location_id, r.poll_ts, r.speed) for r in reports.readings(spark, root).collect()]
    incidents = reports.incident_timeline(spark, root).collect()
    spans = [(r.location_id, r.window_start, r.window_end, 1) for r in reports.congestion_alerts(spark, root).collect()]
    spans += [(r.location_id, r.prev_poll_ts, r.poll_ts, 0) for r in reports.accident_alerts(spark, root).collect()]
    events = []
    for road, s, e, c in sorted(spans):
        if events and events[-1][0] == road and s <= events[-1][2] + timedelta(minutes=10):
            events[-1][2] = max(events[-1][2], e)
            events[-1][3 + (not c)] += 1
        else:
            events.append([road, s, e, c, 1 - c])
    want = {(road, s): (e, c, a, min(v for i, t, v in speeds if i == road and s <= t <= e),
                        sorted(x.incident_id for x in incidents if x.location_id == road and s <= x.reported_ts <= e))
            for road, s, e, c, a in events}
    got = {(r.location_id, r.event_start): (r.event_end, r.congestion_count, r.accident_count, r.min_speed, r.incident_ids)
           for r in reports.alert_feed(spark, root).collect()}
    assert want and got == want

    starts = {}
    for r in reports.congestion_episodes(spark, root).collect():
        starts.setdefault(r.location_id, []).append(r.episode_start)
    for r in reports.congestion_spillover(spark, root).collect():
        first = [min((b - a for b in starts.get(r.to_id, []) if timedelta(0) < b - a <= timedelta(minutes=30)), default=None)
                 for a in starts[r.from_id]]
        delays = [d.total_seconds() / 60 for d in first if d is not None]
        assert (r.episodes, r.spread) == (len(first), len(delays)) and r.spread_share == len(delays) / len(first)
        assert r.avg_delay_min == (pytest.approx(sum(delays) / len(delays)) if delays else None)
