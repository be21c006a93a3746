"""Reports over the odd rows against plain-Python statements of their rules."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from roadpulse.plans import core, reports


@pytest.fixture(scope="module")
def rows(spark):
    return core.enrich_responses(spark, data_dir("odd")).collect()


@pytest.fixture(scope="module")
def bad(spark):
    return core.response_rejects(spark, data_dir("odd")).collect()


def grouped(items):
    out = defaultdict(list)
    for key, value in items:
        out[key].append(value)
    return out


def mean(values):
    values = list(values)
    return pytest.approx(sum(values) / len(values))


def check(df, keys, want):
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == want[k] for k in want)


def test_sliding_windows(spark, rows):
    step = timedelta(minutes=5)
    starts = ((r, r.poll_ts - (r.poll_ts - datetime(1970, 1, 1)) % step - k * step) for r in rows for k in range(3))
    want = {(road, s, s + 3 * step): (len(own), mean(r.speed for r in own), mean(r.vehicle_count for r in own))
            for (road, s), own in grouped(((r.location_id, s), r) for r, s in starts).items()}
    check(core.sliding_window_speed(spark, data_dir("odd")), 3, want)


def test_daily_heatmap(spark, rows):
    cells = grouped(((math.floor(r.lat * 10), math.floor(r.lon * 10), r.poll_ts.date()), r) for r in rows if r.lat is not None and r.lon is not None)
    check(reports.heatmap_daily(spark, data_dir("odd")), 3,
          {k: (len(own), len({r.location_id for r in own}), mean(r.speed for r in own)) for k, own in cells.items()})


def test_peak_hours(spark, rows):
    hours = grouped(((r.location_id, r.poll_ts.hour), r.speed) for r in rows)
    slowest = {}
    for (road, hour), own in sorted(hours.items()):
        if road not in slowest or sum(own) / len(own) < slowest[road][0]:
            slowest[road] = sum(own) / len(own), hour, len(own)
    check(reports.peak_hour_per_road(spark, data_dir("odd")), 1, {(road,): (hour, pytest.approx(v), n) for road, (v, hour, n) in slowest.items()})


def test_weekdays_and_weekends(spark, rows):
    kinds = grouped(((r.location_id, "weekend" if r.poll_ts.weekday() > 4 else "weekday", r.poll_ts.hour), r.speed) for r in rows)
    check(reports.weekday_weekend_profile(spark, data_dir("odd")), 3, {k: (len(own), mean(own)) for k, own in kinds.items()})


def test_reject_rates(spark, rows, bad):
    days = grouped([((r.location_id, r.poll_ts.date()), 0) for r in rows] + [((r.location_id, r.poll_ts.date()), 1) for r in bad])
    check(reports.reject_rate_by_road_day(spark, data_dir("odd")), 2,
          {k: (len(own), len(own) - sum(own), sum(own), mean(own)) for k, own in days.items()})


def test_failure_streaks(spark, rows, bad):
    roads = grouped([(r.location_id, (r.poll_ts, r.msg_id, None)) for r in rows] + [(r.location_id, (r.poll_ts, r.msg_id, r.reason)) for r in bad])
    want = {}
    for road, own in roads.items():
        run = []
        for x in [*sorted(own, key=lambda x: x[:2]), (None, None, None)]:
            if x[2]:
                run.append(x)
                continue
            if len(run) >= 3:
                want[road, run[0][1]] = (run[0][0], run[-1][0], len(run), sorted({r[2] for r in run}))
            run = []
    check(reports.failure_streaks(spark, data_dir("odd")), 2, want)
