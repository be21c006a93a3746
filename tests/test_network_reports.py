"""Jams, routes, lasting changes, reliability, thresholds and adaptive cells
against plain-Python versions of their rules."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from conftest import data_dir
from roadpulse.operators import alerts, cells, jams, reliability, shifts
from roadpulse.plans import reports

T0 = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def odd(spark):
    df = reports.readings(spark, data_dir("odd")).checkpoint()
    return df, df.collect()


def km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in v] for v in (a, b)]
    return 6371 * 2 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def test_cells_against_recursion(odd):
    df, rows = odd

    def split(rows, depth, limit):
        by_cell = defaultdict(list)
        for r in rows:
            by_cell[math.floor(r.lat * 2 ** depth), math.floor(r.lon * 2 ** depth)].append(r)
        for (y, x), inside in by_cell.items():
            if len(inside) > limit and depth < 10:
                yield from split(inside, depth + 1, limit)
            else:
                yield depth, y, x, len(inside), len({r.location_id for r in inside}), sum(r.speed for r in inside) / len(inside)

    days = defaultdict(list)
    for r in rows:
        if r.lat is not None and r.lon is not None:
            days[r.poll_ts.date()].append(r)
    for limit in (40, 1000):
        want = {(day, d, y, x): (n, k, v) for day, own in days.items() for d, y, x, n, k, v in split(own, 0, limit)}
        got = {tuple(r)[:4]: tuple(r)[4:] for r in cells.adaptive_heatmap(df, limit).collect()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert cells.adaptive_heatmap(df.limit(0)).count() == 0


def test_cuts_against_all_segmentations():
    rng = np.random.default_rng(3)
    for n, shortest in [(1, 3), (5, 3), (6, 3), (9, 3), (11, 2), (12, 4)]:
        for penalty in (0.5, 1.0):
            y = rng.choice([0.0, 0.0, 0.25, -0.5, 1.0], n)
            options = []
            for k in range(n):
                for inner in itertools.combinations(range(1, n), k):
                    edges = [0, *inner, n]
                    spans = list(zip(edges, edges[1:]))
                    if k and min(b - a for a, b in spans) < shortest:
                        continue
                    cost = sum(penalty + np.abs(y[a:b] - np.median(y[a:b])).sum() for a, b in spans)
                    options.append((cost, len(edges), edges))
            assert shifts.best_cuts(y, shortest, penalty) == min(options)[2]


def test_roadworks_are_told_from_a_jam(spark):
    # ten days of hours: slower by a third from day 4 to day 7, and one jam of three hours on day 9
    rows = [(road, T0 + timedelta(hours=h), 20 if h in (200, 201, 202) else 60 if road == 1 and 96 <= h < 168 else 90, 100)
            for road in (1, 2) for h in range(240)]
    df = spark.createDataFrame(rows, "location_id long, poll_ts timestamp, speed long, free_flow_speed long")
    got = sorted(tuple(r) for r in shifts.lasting_changes(df).collect())
    day = timedelta(days=1)
    assert [(g[0], g[1], g[2], g[3]) for g in got] == [
        (1, T0, T0 + 4 * day, 96), (1, T0 + 4 * day, T0 + 7 * day, 72), (1, T0 + 7 * day, T0 + 10 * day, 72), (2, T0, T0 + 10 * day, 240)]
    assert [g[5] for g in got] == [None, pytest.approx(-0.3), pytest.approx(0.3), None]


def test_reliability_from_stored_days(spark, odd, scratch):
    df, rows = odd
    times = defaultdict(list)
    for r in rows:
        if r.travel_time is not None:
            times[r.location_id, r.poll_ts.hour, r.poll_ts.date()].append(r.travel_time)
    days = sorted({k[2] for k in times})
    for day in days:  # one load per day, the first one twice
        reliability.store_summaries(df.where(f"to_date(poll_ts) = '{day}'"), scratch)
    reliability.store_summaries(df.where(f"to_date(poll_ts) = '{days[0]}'"), scratch)
    for first, last in [(None, None), (days[0], days[0]), (days[-1], None)]:
        want = defaultdict(list)
        for (road, hour, day), own in times.items():
            if (first is None or day >= first) and (last is None or day <= last):
                want[road, hour] += own
        got = {(r.location_id, r.hour): r for r in reliability.travel_time_reliability(reliability.read_summaries(spark, scratch), first, last).collect()}
        assert got.keys() == want.keys()
        for key, own in want.items():
            r, own = got[key], sorted(own)
            assert r.n == len(own) and r.p50_s <= r.p95_s
            for value, share in ((r.p50_s, 0.5), (r.p95_s, 0.95)):
                ranks = [i + 1 for i, x in enumerate(own) if x == value]
                assert min(abs(i - share * r.n) for i in ranks) <= 1 + 0.01 * r.n
            assert r.buffer_index == (pytest.approx((r.p95_s - r.p50_s) / r.p50_s) if r.p50_s > 0 else None)


def test_threshold_sweep(spark, odd):
    df, rows = odd
    w = reports.windows.speed_windows(df).checkpoint()
    timeline = reports.incident_timeline(spark, data_dir("odd"))
    got = {(r.alert_kind, r.level, r.ratio_pct): r for r in alerts.threshold_sweep(df, w, timeline).collect()}
    assert len(got) == 35
    known = alerts.alert_precision_recall(alerts.accident_alerts(df), alerts.congestion_alerts(w), timeline).collect()
    for r in known:
        mine = got[r.alert_kind, 30 if r.alert_kind == "accident" else 3, 50]
        assert r.alerts and [mine[c] for c in r.asDict()] == list(r)
    by_road = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.poll_ts, r.msg_id)):
        by_road[r.location_id].append(r)
    steps = [(a, b) for own in by_road.values() for a, b in zip(own, own[1:]) if b.poll_ts - a.poll_ts <= timedelta(minutes=5)]
    for (kind, level, pct), r in got.items():
        if kind == "accident":
            assert r.alerts == sum(a.speed - b.speed >= level and 100 * b.speed <= pct * a.speed for a, b in steps)
        else:
            assert r.alerts == sum(x.n >= level and x.sum_free_flow is not None and 100 * x.sum_speed < pct * x.sum_free_flow for x in w.collect())


def test_jams_against_union_of_links(spark, odd):
    df, _ = odd
    w = reports.windows.speed_windows(df).checkpoint()
    points = reports.tables(spark, data_dir("odd")).road_points
    at = {r.location_id: (r.lat, r.lon) for r in points.collect() if r.lat is not None and r.lon is not None}
    for reach, ratio in ((3.0, 0.5), (40.0, 0.8)):
        found = alerts.congestion_alerts(w, ratio).checkpoint()
        rows = found.collect()
        near = {(a, b) for a in at for b in at if km(at[a], at[b]) <= reach}
        root = list(range(len(rows)))

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for i, a in enumerate(rows):
            for j, b in enumerate(rows[:i]):
                if abs(a.window_start - b.window_start) <= timedelta(minutes=5) and (a.location_id == b.location_id or (a.location_id, b.location_id) in near):
                    root[top(i)] = top(j)
        groups = defaultdict(list)
        for i, r in enumerate(rows):
            groups[top(i)].append(r)
        want = set()
        for own in groups.values():
            start, road = min((r.window_start, r.location_id) for r in own)
            at_once = Counter(r.window_start for r in own)
            peak = min(at_once, key=lambda t: (-at_once[t], t))
            want.add((start, road, max(r.window_end for r in own), len(own), tuple(sorted({r.location_id for r in own})), peak,
                      at_once[peak], min(r.speed_ratio for r in own)))
        got = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in jams.network_jams(found, points, reach).collect()]
        assert len(got) == len(want) and set(got) == want
    assert any(len(x[4]) > 1 for x in want)
