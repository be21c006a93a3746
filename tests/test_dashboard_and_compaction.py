"""The star schema keeps its keys over runs; compaction keeps the lake's rows."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from roadpulse.operators import registry, windows
from roadpulse.plans import reports
from roadpulse.sources import dashboard


def test_star_schema_over_two_runs(spark, scratch):
    root = data_dir("odd")
    t = reports.tables(spark, root)
    versions = registry.registry_versions(t.road_points, t.point_changes)
    w = windows.speed_windows(reports.readings(spark, root)).checkpoint()
    middle = w.agg(F.timestamp_micros(F.avg(F.unix_micros("window_start")).cast("long"))).first()[0]
    dashboard.load_star_schema(spark, w.where(F.col("window_start") < F.date_trunc("day", F.lit(middle))), versions.where("version = 1"), scratch)
    before = rows_of(spark.read.parquet(f"{scratch}/dim_road").select("road_key", "location_id", "name"))
    for _ in range(2):
        dashboard.load_star_schema(spark, w, versions, scratch)
    roads = spark.read.parquet(f"{scratch}/dim_road")
    assert set(before) <= set(rows_of(roads.select("road_key", "location_id", "name")))
    assert roads.count() == roads.select("road_key").distinct().count() == versions.count() + 1
    assert spark.read.parquet(f"{scratch}/dim_slot").count() == 288
    got = dashboard.read_star_schema(spark, scratch)
    assert rows_of(got, ["location_id", "window_start", "n", "avg_speed"]) == rows_of(w, ["location_id", "window_start", "n", "avg_speed"])
    want = registry.readings_with_version(w.select(F.lit(0).alias("msg_id"), "location_id", F.col("window_start").alias("poll_ts"), F.col("n").alias("speed")),
                                          versions)
    assert rows_of(got, ["location_id", "window_start", "version", "name"]) == rows_of(want, ["location_id", "poll_ts", "version", "name_then"])
