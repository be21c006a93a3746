"""Hand-made vectors for every branch of the reading rules, the JSON checks,
hub payload decoding and legacy CSV line parsing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import traffic
from roadpulse.operators import hub, legacy
from roadpulse.operators import responses as resp

# raw speed, free flow, speed noise, count noise -> speed, vehicle_count
ARITHMETIC = [
    (60, 60, 0, 0, 60, 20), (30, 60, 2, -3, 32, 34), (45, 60, 0, 0, 45, 26), (6, 60, -2, 3, 4, 303),
    (5, 60, 2, 0, 5, 240), (1, 60, -2, 0, 1, 1200), (0, 60, 2, 3, 0, 100), (-1, 60, 2, 3, -1, 100),
    (100, 5, 0, -3, 100, 2), (40, 0, 0, -3, 40, 3),
]


def test_arithmetic_vectors(spark):
    df = spark.createDataFrame([a[:4] for a in ARITHMETIC], "raw long, ff long, sn long, cn long")
    speed = traffic.jitter_speed(F.col("raw"), F.col("sn"))
    got = df.select(speed.alias("s"), traffic.jitter_count(F.col("ff"), speed, F.col("cn")).alias("c")).collect()
    assert [(r.s, r.c) for r in got] == [(a[4], a[5]) for a in ARITHMETIC]


def test_plain_decimal(spark):
    vals = [0.0005, 12.649, 0.0, -0.0005, 1e-05, 41.8398, 1e7, 123456789.5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double")
           .select(traffic.plain_decimal(F.col("x"))).collect()]
    assert got == ["0.0005", "12.649", "0.0", "-0.0005", "0.00001", "41.8398", "10000000.0", "123456789.5"]


# Made-up API bodies for the test: (status, body, expected reason or None)
BODIES = [
    (200, '{"flowSegmentData":{"currentSpeed":42,"freeFlowSpeed":60,"x":1}}', None),
    (204, None, "http_status"), (503, '{"flowSegmentData":{"currentSpeed":42,"freeFlowSpeed":60}}', "http_status"),
    (None, None, "transport_error"), (200, None, "malformed_json"), (200, "", "malformed_json"),
    (200, '{"flowSegmentData":{"currentSp', "malformed_json"), (200, "{'flowSegmentData':{'currentSpeed':1}}", "malformed_json"),
    (200, "null", "malformed_json"), (200, "<html><body>Gateway Timeout</body></html>", "malformed_json"),
    (200, '{"a":1}', "bad_field"), (200, '{"flowSegmentData":{"currentSpeed":0}}', "bad_field"),
    (200, '{"flowSegmentData":{"currentSpeed":null,"freeFlowSpeed":60}}', "bad_field"),
    (200, '{"flowSegmentData":{"currentSpeed":"42","freeFlowSpeed":60}}', "bad_field"),
    (200, '{"flowSegmentData":{"currentSpeed":42,"freeFlowSpeed":null}}', "bad_field"),
    (200, '{"flowSegmentData":{"currentSpeed":0,"freeFlowSpeed":null}}', None),
    (200, '{"flowSegmentData":{"currentSpeed":42.5,"freeFlowSpeed":60}}', "bad_field"),
    (200, '{"flowSegmentData":{"currentSpeed":42.0,"freeFlowSpeed":60}}', "bad_field"),
    (200, '{"flowSegmentData":{"currentSpeed":42,"freeFlowSpeed":60}}junk\n', None),
    (200, ' \n{ "flowSegmentData" : { "freeFlowSpeed" : 97 , "currentSpeed" : 97 } }', None),
    (200, '{"flowSegmentData":null}', "bad_field"), (200, '{"flowSegmentData":"x"}', "bad_field"),
    (200, '{}}', "bad_field"), (200, '{"flowSegmentData":{"currentSpeed":NaN,"freeFlowSpeed":60}}', "malformed_json"),
]


def test_response_reasons(spark):
    ts = datetime(2026, 3, 2, 8, 0, 0)
    rows = [(i, 1, ts, st, body, "c", i, ts) for i, (st, body, _) in enumerate(BODIES)]
    rows.append((len(BODIES), 99, ts, 200, BODIES[0][1], "c", 0, ts))  # unknown road point
    rows.append((0, 1, ts, BODIES[0][0], BODIES[0][1], "c", 0, ts))    # a redelivered copy
    schema = ("msg_id long, location_id long, poll_ts timestamp, status_code int, body string, "
              "collector_id string, cycle_seq long, landed_ts timestamp")
    points = spark.createDataFrame([(1, "Road", 41.9, 12.5)], "location_id long, name string, lat double, lon double")
    c = resp.classify(spark.createDataFrame(rows, schema), points)
    got = {r.msg_id: r.reason for r in c.collect()}
    want = {i: b[2] for i, b in enumerate(BODIES)}
    want[len(BODIES)] = "unknown_location"
    assert got == want
    zero = resp.readings(c).where("msg_id = 15").first()
    assert (zero.speed, zero.vehicle_count, zero.free_flow_speed) == (0, 100, None)


def test_missing_poll_time_takes_cycle_time(spark):
    t0, landed = datetime(2026, 3, 2, 8, 0, 0), datetime(2026, 3, 2, 8, 1, 0)
    body = '{"flowSegmentData":{"currentSpeed":42,"freeFlowSpeed":60}}'
    rows = [(1, 1, t0, 200, body, "a", 7, landed), (2, 1, None, 200, body, "a", 7, landed),
            (3, 1, None, 200, body, "b", 9, landed)]
    schema = ("msg_id long, location_id long, poll_ts timestamp, status_code int, body string, "
              "collector_id string, cycle_seq long, landed_ts timestamp")
    points = spark.createDataFrame([(1, "Road", 41.9, 12.5)], "location_id long, name string, lat double, lon double")
    got = {r.msg_id: r.poll_ts for r in resp.readings(resp.classify(spark.createDataFrame(rows, schema), points)).collect()}
    assert got == {1: t0, 2: t0, 3: landed}


# Made-up hub payloads for the test: (payload, reason)
PAYLOADS = [
    ('{"timestamp":"2026-03-03 23:01:43.135438","location_id":7,"location_name":"A","coordinates":"1.0, 2.0","speed":101,"vehicle_count":19}', None),
    ('{"timestamp":"2026-03-03T12:09:18.600Z","location_id":7,"speed":84,"vehicle_count":23,"extra":1}', None),
    ('{"timestamp":"2026-03-03 12:09:18","location_id":7,"speed":84,"vehicle_count":23}', None),
    ('{"timestamp":"2026-03-03 12:09:18.1234567","location_id":7,"speed":84,"vehicle_count":23}', "bad_field"),
    ('{"timestamp":"2026-03-03T12:09:18Z","location_id":7,"speed":84,"vehicle_count":23}', "bad_field"),
    ('{"timestamp":null,"location_id":7,"speed":84,"vehicle_count":23}', "bad_field"),
    ('{"timestamp":"2026-03-03 12:09:18","location_id":7,"speed":"84","vehicle_count":23}', "bad_field"),
    ('{"timestamp":"2026-03-03 12:09:18","location_id":7,"speed":84}', "bad_field"),
    ('{"timestamp":"2026-03-03 12:09:18","location_id":7,"sp', "malformed_json"),
    # text after the object, some of it made to look like its end
    *[('{"timestamp":"2026-03-03 12:09:18","location_id":7,"speed":84,"vehicle_count":23}' + tail, reason) for tail, reason in [
        (" \n", None), ("]", "malformed_json"), ("] and more", "malformed_json"), ("}", "malformed_json"), (" {}", "malformed_json"),
        (',"_behind":0} more', "malformed_json"), (',"_behind":0', "malformed_json"), ("x", "malformed_json")]],
]


def test_hub_payloads(spark):
    rows = [(i, 0, "7", p, datetime(2026, 3, 3, 13, 0)) for i, (p, _) in enumerate(PAYLOADS)]
    rows.append((0, 0, "7", PAYLOADS[0][0], datetime(2026, 3, 3, 13, 0)))  # redelivered copy
    df = spark.createDataFrame(rows, "sequence_number long, hub_partition int, msg_key string, payload string, enqueued_ts timestamp")
    got = {r.sequence_number: r.reason for r in hub.decode(df).collect()}
    assert got == {i: r for i, (_, r) in enumerate(PAYLOADS)}
    first = hub.hub_readings(hub.decode(df)).where("sequence_number = 1").first()
    assert first.reading_ts == datetime(2026, 3, 3, 12, 9, 18, 600000) and first.location_name is None


def test_publish_round_trip(spark):
    # made-up names with quotes, commas and non-ASCII letters
    rows = [(1, datetime(2026, 3, 2, 1, 2, 3, 450000), 'Šafár "Bridge", east', "41.98, 12.609", 90, 21),
            (2, datetime(2026, 3, 2, 1, 2, 3), "Plain", None, -1, 100)]
    df = spark.createDataFrame(rows, "location_id long, poll_ts timestamp, location_name string, coordinates string, speed long, vehicle_count long")
    back = hub.from_messages(hub.to_messages(df))
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))


LINES = [
    ("timestamp,location_name,coordinates,speed,vehicle_count", "skip"), ("", "skip"),
    ('2026-01-05 01:03:57.648346,Name,"41.9, 12.4",32,34', "reading"),
    ('2026-01-05 01:03:57.648,"Tamar ""Old"" Bridge, north","41.9, 12.4",32.0,34', "reading"),
    ('2026-01-05 01:03:57,Name,"41.9, 12.4",-1,0', "reading"),
    ('2026-01-05 01:03:57,Name,"41.9, 12.4",32.5,34', "reject"),
    ('2026-01-05 01:03:57,Name,"41.9, 12.4",32', "reject"),
    ('2026-01-05 01:03:57,Name,"41.9, 12.', "reject"),
    ('2026-01-05T01:03:57,Name,"41.9, 12.4",32,34', "reject"),
    ('2026-01-05 01:03:57,,"41.9, 12.4",32,34', "reject"),
    ('2026-01-05 01:03:57,Name,"41.9, 12.4",32,-3', "reject"),
]


def test_legacy_lines(spark):
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, (l, _) in enumerate(LINES)], "file_name string, line_no long, line string")
    c = legacy.classify_lines(df)
    assert [r.kind for r in c.orderBy("line_no").collect()] == [k for _, k in LINES]
    quoted = legacy.legacy_readings(c).where("line_no = 4").first()
    assert (quoted.location_name, quoted.speed, quoted.timestamp) == (
        'Tamar "Old" Bridge, north', 32, datetime(2026, 1, 5, 1, 3, 57, 648000))
