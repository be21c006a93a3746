"""The response transform against a plain-Python statement of its rules."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from plain_rules import classify as brute_classify
from roadpulse.operators import responses as resp
from roadpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_readings_and_rejects_match_plain_rules(spark, folder):
    root = data_dir(folder)
    fr = read_table(spark, root, "flow_responses")
    rp = read_table(spark, root, "road_points")
    points = {r.location_id: (r.name, r.lat, r.lon) for r in rp.collect()}
    expected = brute_classify([r.asDict() for r in fr.collect()], points)

    c = resp.classify(fr, rp)
    readings = {r.msg_id: r for r in resp.readings(c).collect()}
    rejects = {r.msg_id: r for r in resp.rejects(c).collect()}
    assert len(readings) + len(rejects) == fr.select("msg_id").distinct().count()
    for m, exp in expected.items():
        if exp[0] == "reject":
            got = rejects[m]
            assert (got.reason, got.poll_ts) == (exp[1], exp[2].replace(tzinfo=None)), m
        else:
            got = readings[m]
            values = (got.location_id, got.poll_ts, got.location_name, got.lat, got.lon, got.coordinates,
                      got.raw_speed, got.free_flow_speed, got.speed, got.vehicle_count, got.travel_time,
                      got.confidence)
            want = (exp[1][0], exp[1][1].replace(tzinfo=None), *exp[1][2:])
            assert values == want, m


def test_repartitioning_changes_nothing(spark):
    root = data_dir("sf0.001")
    fr = read_table(spark, root, "flow_responses")
    rp = read_table(spark, root, "road_points")
    a = resp.readings(resp.classify(fr, rp)).collect()
    b = resp.readings(resp.classify(fr.repartition(13, "body"), rp)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_noise_in_range_and_counts_non_negative(spark):
    root = data_dir("sf0.01")
    r = resp.readings(resp.classify(read_table(spark, root, "flow_responses"), read_table(spark, root, "road_points")))
    bad = r.where(((F.col("raw_speed") > 5) & (F.abs(F.col("speed") - F.col("raw_speed")) > 2))
                  | ((F.col("raw_speed") <= 5) & (F.col("speed") != F.col("raw_speed")))
                  | (F.col("vehicle_count") < 0))
    assert bad.count() == 0
