"""Inputs that arrive late, in many files, or broken in one record."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from roadpulse.functions import traffic
from roadpulse.operators import hub, legacy
from roadpulse.plans import core, streams
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    root = data_dir("odd")
    for name in ("flow_responses", "road_points"):
        read_table(spark, root, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = core.enrich_responses(spark, root)
    assert rows_of(streams.stream_readings(spark, scratch), want.columns) == rows_of(want)


def test_message_far_behind_the_newest_is_kept_and_copies_are_not(spark, scratch):
    start = datetime(2026, 3, 2)
    seen = jobs.SeenIds(f"{scratch}/seen", "msg_id", "landed_ts")
    first = spark.createDataFrame([(1, start + timedelta(hours=9)), (2, start)], "msg_id long, landed_ts timestamp")
    seen.write(seen.new_rows(first, 0), 0)
    late = spark.createDataFrame([(3, start + timedelta(hours=1)), (2, start), (3, start + timedelta(hours=1))], first.schema)
    assert [r.msg_id for r in seen.new_rows(late, 1).collect()] == [3]


def test_hub_payload_is_one_object_and_nothing_else(spark):
    ok = '{"timestamp":"2026-03-02 00:00:00","location_id":1,"speed":30,"vehicle_count":4}'
    payloads = [ok, ok + " junk", ok + ok, ok + "," + ok, ok.replace("00:00:00", "00:00:00\\n")]  # made up for this test
    rows = spark.createDataFrame([(i, 0, "1", p, datetime(2026, 3, 2)) for i, p in enumerate(payloads)],
                                 "sequence_number long, hub_partition int, msg_key string, payload string, enqueued_ts timestamp")
    got = {r.sequence_number: r.reason for r in hub.decode(rows).collect()}
    assert got == {0: None, 1: "malformed_json", 2: "malformed_json", 3: "malformed_json", 4: "bad_field"}


def test_legacy_line_ends_and_very_long_fields(spark):
    good = '2026-01-05 01:03:57,Name,"41.9, 12.4",32,34'
    lines = [good, good + "\r", good + "\n", good.replace("Name", '"' + 'a""' * 50_000 + '"'), '"' + "b" * 100_000]
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.line_no: r.kind for r in legacy.classify_lines(rows).select("line_no", "kind").collect()}
    assert got == {0: "reading", 1: "reject", 2: "reject", 3: "reading", 4: "reject"}


def test_largest_speeds_do_not_overflow(spark):
    top = (1 << 63) - 1
    rows = spark.createDataFrame([(top, top), (1, top), (60, 60)], "speed long, free long")
    noised = traffic.jitter_speed(F.col("speed"), F.lit(2).cast("long"))
    count = traffic.jitter_count(F.col("free"), F.col("speed"), F.lit(3).cast("long"))
    assert [tuple(r) for r in rows.select(noised, count).collect()] == [(top, 23), (1, 10**18 + 3), (62, 23)]
