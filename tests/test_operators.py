"""Sequence and quantile operators against brute force, on a hot key."""

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from roadpulse.operators.quantiles import lower_quantile
from roadpulse.operators.sequence import fill_forward, time_bucket, with_previous


def _events(n=3000, seed=3):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)  # key 1 holds half the rows
        ts = base + timedelta(seconds=rnd.randint(0, 3 * 86400))
        rows.append((key, ts, i, rnd.randint(-5, 120), rnd.choice([None, i, None, None])))
    return rows


def test_with_previous_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long, v long, mark long")
    got = {r.id: (r.prev_v, r.prev_ts) for r in
           with_previous(df, ["k"], ["ts", "id"], ["v", "ts"], time_bucket("ts", "1 hour")).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for r in seq:
            want[r[2]] = (prev[3], prev[1]) if prev else (None, None)
            prev = r
    assert got == want


def test_fill_forward_matches_brute_force(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long, v long, mark long")
    got = {r.id: r.last_mark for r in
           fill_forward(df, ["k"], ["ts", "id"], "mark", time_bucket("ts", "2 hours"), "last_mark").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            last = r[4] if r[4] is not None else last
            want[r[2]] = last
    assert got == want


def test_lower_quantile_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = [(g, rnd.randint(-10**12, 10**12) if g % 2 else rnd.randint(0, 40))
            for g in range(5) for _ in range(rnd.randint(1, 900))]
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "g long, v long")
    for num, den in [(1, 2), (95, 100), (1, 1)]:
        got = {r.g: (r.n, r.q) for r in lower_quantile(df, ["g"], "v", num, den, "q").collect()}
        for g in range(5):
            vals = sorted(v for gg, v in rows if gg == g)
            assert got[g] == (len(vals), vals[math.ceil(len(vals) * num / den) - 1])
        assert g in got and 9 not in got


def test_bucketed_incident_join_equals_plain_range_join(spark):
    from conftest import data_dir
    from roadpulse.operators import incidents
    from roadpulse.operators import responses as resp
    from roadpulse.sources.tables import read_table
    root = data_dir("odd")
    r = resp.readings(resp.classify(read_table(spark, root, "flow_responses"), read_table(spark, root, "road_points")))
    tl = incidents.timeline(read_table(spark, root, "incident_log"))
    got = {row.incident_id: tuple(row) for row in incidents.speed_impact(tl, r).collect()}
    inc = tl.where("cleared_ts is not null").collect()
    rows = r.select("location_id", "poll_ts", "speed").collect()
    for i in inc:
        before_start = i.reported_ts - timedelta(minutes=60)
        during = [x.speed for x in rows if x.location_id == i.location_id and i.reported_ts <= x.poll_ts < i.cleared_ts]
        before = [x.speed for x in rows if x.location_id == i.location_id and before_start <= x.poll_ts < i.reported_ts]
        g = got[i.incident_id]
        assert g[2] == len(during) and g[4] == len(before)
        if during:
            assert abs(g[3] - sum(during) / len(during)) < 1e-9
        if before:
            assert abs(g[5] - sum(before) / len(before)) < 1e-9


def test_travel_time_index(spark):
    from datetime import datetime as dt
    from roadpulse.operators.reports import travel_time_index_daily
    rows = [(1, dt(2026, 3, 2, 1), 20, 10), (1, dt(2026, 3, 2, 2), 30, 10), (1, dt(2026, 3, 2, 3), None, 10),
            (1, dt(2026, 3, 2, 4), 5, 0), (2, dt(2026, 3, 3, 1), 10, 10)]
    df = spark.createDataFrame(rows, "location_id long, poll_ts timestamp, travel_time long, free_flow_travel_time long")
    got = sorted(map(tuple, travel_time_index_daily(df).collect()))
    assert got == [(1, dt(2026, 3, 2).date(), 2, 2.5, 3.0), (2, dt(2026, 3, 3).date(), 1, 1.0, 1.0)]



def test_impact_with_clearance_logged_before_report(spark):
    from datetime import datetime as dt
    from roadpulse.operators.incidents import speed_impact
    # made-up incident whose cleared revision was logged before its first revision
    tl = spark.createDataFrame([(1, 5, dt(2026, 3, 2, 10), dt(2026, 3, 2, 8))],
                               "incident_id long, location_id long, reported_ts timestamp, cleared_ts timestamp")
    r = spark.createDataFrame([(5, dt(2026, 3, 2, 9, 30), 40), (5, dt(2026, 3, 2, 10, 30), 10), (6, dt(2026, 3, 2, 9, 30), 1)],
                              "location_id long, poll_ts timestamp, speed long")
    got = speed_impact(tl, r).collect()[0]
    assert (got.during_n, got.during_avg_speed, got.before_n, got.before_avg_speed, got.impact_ratio) == (0, None, 1, 40.0, None)
