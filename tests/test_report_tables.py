"""Report tables that a stream keeps current, against the batch reports, with
readings that arrive in any order and stops between batches."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from roadpulse.operators import alerts, windows
from roadpulse.operators import responses as resp
from roadpulse.schemas import FLOW_RESPONSES
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs
from roadpulse.streaming.reports import ReportTables, start_reports

T0 = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def response(msg, seconds, speed, cycle, landed=None, location=1):
    """A made-up response; without ``seconds`` it carries no poll time."""
    body = f'{{"flowSegmentData":{{"currentSpeed":{speed},"freeFlowSpeed":80}}}}'
    at = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return msg, location, at, 200, body, "c", cycle, T0 + dt.timedelta(seconds=landed if landed is not None else (seconds or 0) + 5)


def points(spark):
    return spark.createDataFrame([(1, "Bridge", 30.05, 31.23), (2, "Square", None, None)],
                                 "location_id long, name string, lat double, lon double")


def run_batches(spark, scratch, batches, road_points, reports_after=()):
    """Feed the landing folder one file a batch; the stream stops after each."""
    store, reports = jobs.EnrichmentTables(f"{scratch}/out"), None
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/landing/flow_responses.parquet")
        jobs.start_enrichment(spark, f"{scratch}/landing", road_points, f"{scratch}/out", available_now=True).awaitTermination()
        if i in reports_after:
            reports = reports or ReportTables(spark, f"{scratch}/out")
            start_reports(spark, store, reports, available_now=True).awaitTermination()
    return store, reports


def test_a_released_row_is_written_once(spark, scratch):
    rows = [[response(1, None, 50, 7, landed=5), response(2, 0, 60, 6)], [response(3, 1, 50, 7), response(1, None, 50, 7, landed=5)],
            [response(4, 120, 50, 8)], [response(5, 180, 50, 9), response(6, None, 50, 99, landed=200)]]
    store, _ = run_batches(spark, scratch, [spark.createDataFrame(r, FLOW_RESPONSES) for r in rows], points(spark))
    held = [r.held_rows for r in store.metrics.read(spark).orderBy("batch_id").collect()]
    assert held == [1, 0, 0, 1]
    jobs.settle(spark, store, points(spark))
    got = sorted((r.msg_id, r.poll_ts.timestamp() - T0.timestamp()) for r in store.readings.read(spark).collect())
    assert got == [(1, 1), (2, 0), (3, 1), (4, 120), (5, 180), (6, 200)]
    metrics = store.metrics.read(spark).orderBy("batch_id").collect()
    assert [(r.input_rows, r.readings, r.rejects, r.held_rows) for r in metrics] == [
        (2, 1, 0, 1), (2, 2, 0, 0), (1, 1, 0, 0), (2, 1, 0, 1), (0, 1, 0, 0)]
    assert [r.max_delay_s for r in metrics] == [5, 5, 5, 5, 0] and all(r.duration_ms >= 0 for r in metrics)


def test_late_readings_withdraw_alerts(spark, scratch):
    first = [response(i, 60 * i, 80, i) for i in (1, 2)] + [response(4, 200, 10, 4), response(5, 215, 10, 5), response(6, 230, 10, 6)]
    late = [response(10 + i, 190 + i, s, 10 + i) for i, s in enumerate((35, 79, 79, 79, 35))]
    frames = [spark.createDataFrame(r, FLOW_RESPONSES) for r in (first, late)]
    _, reports = run_batches(spark, scratch, frames[:1], points(spark), reports_after=(0,))
    assert [r.msg_id for r in reports.accident_alerts.read(spark).collect()] == [4]
    frames[1].coalesce(1).write.mode("append").parquet(f"{scratch}/landing/flow_responses.parquet")
    store = jobs.EnrichmentTables(f"{scratch}/out")
    jobs.start_enrichment(spark, f"{scratch}/landing", points(spark), f"{scratch}/out", available_now=True).awaitTermination()
    start_reports(spark, store, reports, available_now=True).awaitTermination()
    assert [r.msg_id for r in reports.accident_alerts.read(spark).orderBy("msg_id").collect()] == [10, 14]


def test_report_tables_equal_batch_reports_in_any_order(spark, scratch):
    root = data_dir("odd")
    responses, road_points = read_table(spark, root, "flow_responses"), read_table(spark, root, "road_points")
    dealt = responses.withColumn("part", F.pmod(F.xxhash64("msg_id"), F.lit(3)))
    store, reports = run_batches(spark, scratch, [dealt.where(F.col("part") == i).drop("part") for i in range(3)], road_points,
                                 reports_after=(0, 1))
    jobs.settle(spark, store, road_points)
    start_reports(spark, store, reports, available_now=True).awaitTermination()
    readings = resp.readings(resp.classify(responses, road_points)).cache()
    speeds = windows.speed_windows(readings)
    wanted = {"windowed_speed": speeds, "heatmap": windows.heatmap(readings), "hourly_profile": windows.hourly_profile(readings),
              "congestion_alerts": alerts.congestion_alerts(speeds), "accident_alerts": alerts.accident_alerts(readings)}
    for name, want in wanted.items():
        assert rows_of(getattr(reports, name).read(spark), want.columns) == rows_of(want), name
    assert rows_of(store.readings.read(spark), readings.columns) == rows_of(readings)
