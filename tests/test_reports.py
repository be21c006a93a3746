"""Reports over the odd tables' readings against plain-Python aggregations."""

import math
from collections import defaultdict

import pytest

from conftest import data_dir
from roadpulse.operators import alerts, reports, windows
from roadpulse.operators import responses as resp
from roadpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark):
    root = data_dir("odd")
    points = read_table(spark, root, "road_points")
    r = resp.readings(resp.classify(read_table(spark, root, "flow_responses"), points)).cache()
    return r, [x.asDict() for x in r.collect()], points


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_hourly_profile(odd):
    r, rows, _ = odd
    acc = defaultdict(list)
    for x in rows:
        acc[(x["location_id"], x["poll_ts"].hour)].append(x)
    got = {(g.location_id, g.hour): g for g in windows.hourly_profile(r).collect()}
    assert set(got) == set(acc)
    for k, xs in acc.items():
        g = got[k]
        assert g.n == len(xs) and close(g.avg_speed, sum(x["speed"] for x in xs) / len(xs))
        assert close(g.avg_vehicle_count, sum(x["vehicle_count"] for x in xs) / len(xs))


def test_heatmap_cells(odd):
    r, rows, _ = odd
    acc = defaultdict(list)
    for x in rows:
        if x["lat"] is None or x["lon"] is None:
            continue
        ts = x["poll_ts"]
        start = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        acc[(math.floor(x["lat"] * 10.0), math.floor(x["lon"] * 10.0), start)].append(x["speed"])
    got = {(g.cell_lat, g.cell_lon, g.window_start): g for g in windows.heatmap(r).collect()}
    assert set(got) == set(acc)
    for k, s in acc.items():
        assert got[k].n == len(s) and close(got[k].avg_speed, sum(s) / len(s))


def test_speed_histogram(odd):
    r, rows, _ = odd
    acc, total = defaultdict(int), defaultdict(int)
    for x in rows:
        acc[(x["location_id"], 10 * math.floor(x["speed"] / 10))] += 1
        total[x["location_id"]] += 1
    got = {(g.location_id, g.bucket_start): (g.readings, g.share) for g in reports.speed_histogram(r).collect()}
    assert got.keys() == acc.keys()
    for k, c in acc.items():
        assert got[k][0] == c and close(got[k][1], c / total[k[0]])


def test_congestion_alerts(odd):
    r, rows, _ = odd
    acc = defaultdict(lambda: [0, 0, 0])
    for x in rows:
        ts = x["poll_ts"]
        k = (x["location_id"], ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0))
        acc[k][0] += 1
        if x["free_flow_speed"] is not None:
            acc[k][1] += x["speed"]
            acc[k][2] += x["free_flow_speed"]
    has_ff = defaultdict(bool)
    for x in rows:
        ts = x["poll_ts"]
        has_ff[(x["location_id"], ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0))] |= \
            x["free_flow_speed"] is not None
    want = {k for k, (n, s, f) in acc.items() if n >= 3 and has_ff[k] and s < 0.5 * f}
    got = {(g.location_id, g.window_start) for g in alerts.congestion_alerts(windows.speed_windows(r)).collect()}
    assert got == want


def test_district_rollup(odd):
    r, rows, points = odd
    district = {p.location_id: p.district for p in points.collect()}

    def tidy(d):
        d = None if d is None else d.strip(" ").lower()
        return "unknown" if not d else d

    acc = defaultdict(list)
    for x in rows:
        d = tidy(district.get(x["location_id"]))
        day = x["poll_ts"].date()
        acc[("district_date", d, day)].append(x["speed"])
        acc[("district", d, None)].append(x["speed"])
        acc[("all", None, None)].append(x["speed"])
    got = {(g.level, g.district, g.date): g for g in reports.district_daily_rollup(r, points).collect()}
    assert set(got) == set(acc)
    for k, s in acc.items():
        assert got[k].readings == len(s) and close(got[k].avg_speed, sum(s) / len(s))


def by_road_and_day(rows):
    days = defaultdict(list)
    for x in rows:
        days[(x["location_id"], x["poll_ts"].date())].append(x)
    return days


def test_slowest_roads_daily(odd):
    r, rows, _ = odd
    ranked = defaultdict(list)
    for (road, day), xs in by_road_and_day(x for x in rows if x["free_flow_speed"] is not None).items():
        free = sum(x["free_flow_speed"] for x in xs)
        if len(xs) >= 5 and free > 0:
            ranked[day].append((sum(x["speed"] for x in xs) / free, road, len(xs)))
    want = {(day, i + 1, road, n) for day, xs in ranked.items() for i, (_, road, n) in enumerate(sorted(xs)[:3])}
    got = reports.slowest_roads_daily(r, top=3, min_readings=5).collect()
    assert want and {(g.date, g["rank"], g.location_id, g.readings) for g in got} == want


def test_travel_times_and_confidence_by_day(odd):
    r, rows, _ = odd
    times = {k: sorted(x["travel_time"] for x in xs)
             for k, xs in by_road_and_day(x for x in rows if x["travel_time"] is not None).items()}
    got = {(g.location_id, g.date): g for g in reports.travel_time_daily(r).collect()}
    assert got.keys() == times.keys()
    for k, t in times.items():
        assert (got[k].n, got[k].p95_travel_time, got[k].max_travel_time) == (len(t), t[-(-95 * len(t) // 100) - 1], t[-1])
    low = {k: (len(xs), sum(x["confidence"] < 0.5 for x in xs))
           for k, xs in by_road_and_day(x for x in rows if x["confidence"] is not None).items()}
    assert {(g.location_id, g.date): (g.rated, g.low) for g in reports.low_confidence_share(r).collect()} == low


def test_free_flow_changes(odd):
    r, rows, _ = odd
    last, want = {}, set()
    for x in sorted((x for x in rows if x["free_flow_speed"] is not None), key=lambda x: (x["poll_ts"], x["msg_id"])):
        old = last.get(x["location_id"], x["free_flow_speed"])
        if old != x["free_flow_speed"]:
            want.add((x["msg_id"], old, x["free_flow_speed"]))
        last[x["location_id"]] = x["free_flow_speed"]
    assert {(g.msg_id, g.old_free_flow, g.new_free_flow) for g in reports.free_flow_changes(r).collect()} == want
