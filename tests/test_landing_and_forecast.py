"""JSON-lines landing files, load counts, incident labels and speed forecasts."""

import datetime as dt
import json
import os
from collections import defaultdict

from conftest import data_dir, rows_of
from plain_rules import classify as plain_classify
from roadpulse.operators import forecast, windows
from roadpulse.operators import responses as resp
from roadpulse.plans import reports
from roadpulse.sources.tables import read_json_lines, read_table
from roadpulse.streaming import jobs

UTC = dt.timezone.utc


def test_json_lines_give_the_same_readings_as_the_table(spark, scratch):
    responses, points = (read_table(spark, data_dir("odd"), t) for t in ("flow_responses", "road_points"))
    rows = responses.limit(3000).collect()
    os.makedirs(f"{scratch}/json")
    for part in range(3):  # every file breaks off in its last line
        lines = [json.dumps({k: v.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else v
                             for k, v in r.asDict().items() if v is not None}, ensure_ascii=part == 0) for r in rows[part::3]]
        with open(f"{scratch}/json/{part}.json", "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join([*lines, "", lines[-1][:40]]))
    landed, bad = read_json_lines(spark, f"{scratch}/json", "flow_responses")
    same = spark.createDataFrame(rows, responses.schema)
    assert rows_of(landed) == rows_of(same)
    assert sorted(len(r.line) for r in bad.collect()) == [40, 40, 40]
    want = resp.readings(resp.classify(same, points))
    assert rows_of(resp.readings(resp.classify(landed, points))) == rows_of(want)
    jobs.start_enrichment(spark, f"{scratch}/json", points, f"{scratch}/out", available_now=True, json_lines=True).awaitTermination()
    tables = jobs.EnrichmentTables(f"{scratch}/out")
    jobs.settle(spark, tables, points)
    assert rows_of(tables.readings.read(spark), want.columns) == rows_of(want)


def test_load_audit_counts_readings_of_each_cycle(spark):
    root = data_dir("odd")
    rows = [r.asDict() for r in read_table(spark, root, "flow_responses").collect()]
    points = {r.location_id: (r.name, r.lat, r.lon) for r in read_table(spark, root, "road_points").collect()}
    accepted = {i: r[1][1] for i, r in plain_classify(rows, points).items() if r[0] == "reading"}
    want = defaultdict(list)
    for r in {r["msg_id"]: r for r in rows}.values():
        if r["msg_id"] in accepted:
            want[r["collector_id"], r["cycle_seq"]].append(accepted[r["msg_id"]])
    got = {(r.collector_id, r.cycle_seq): (r.poll_ts, r.rows_written) for r in reports.load_audit(spark, root).collect()}
    assert {k: n for k, (_, n) in got.items()} == {k: len(v) for k, v in want.items()}
    assert {k: t.astimezone(UTC) for k, (t, _) in got.items()} == {k: min(v).astimezone(UTC) for k, v in want.items()}


def test_forecasts_beat_the_current_speed_and_use_no_later_readings(spark):
    readings = resp.readings(resp.classify(*(read_table(spark, data_dir("sf0.01"), t) for t in ("flow_responses", "road_points"))))
    speeds = windows.speed_windows(readings).cache()
    got, errors = forecast.forecast_speeds(speeds)
    assert errors["model_rmse"] <= 0.95 * errors["baseline_rmse"]
    rows = got.collect()
    known = {(r.location_id, r.window_start): r.avg_speed for r in speeds.collect()}
    assert len(rows) == len(known) and all(r.forecast_speed == r.forecast_speed for r in rows)
    assert all(r.actual_speed == known.get((r.location_id, r.target_start)) for r in rows)
    cut = sorted(r.window_start for r in rows)[len(rows) // 2]
    inputs = ["location_id", "window_start", *forecast.FEATURES]
    whole, early = (forecast.with_features(w).where(f"window_start <= '{cut}'") for w in (speeds, speeds.where(f"window_start <= '{cut}'")))
    assert rows_of(whole, inputs) == rows_of(early, inputs)
    one, none = forecast.forecast_speeds(speeds.limit(1))
    assert one.first().forecast_speed == one.first().avg_speed and none["model_rmse"] is None
