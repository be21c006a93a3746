"""Streaming jobs over a landing folder that receives files in landing order,
with stops and restarts from the checkpoint between files."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from roadpulse.operators import alerts, incidents, windows
from roadpulse.operators import responses as resp
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs, slowdown
from roadpulse.streaming.tables import read_parquet_or_empty

N_FILES = 4


def land(spark, rows, folder, name, ts_col):
    """Write ``rows`` as N_FILES files in ``ts_col`` order, one job per file so
    each lands after the previous one."""
    os.makedirs(folder, exist_ok=True)
    ranked = rows.withColumn("_q", F.ntile(N_FILES).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(ts_col))).cache()
    paths = []
    for q in range(1, N_FILES + 1):
        part = f"{folder}/_stage{q}"
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(part)
        f = [p for p in os.listdir(part) if p.endswith(".parquet")][0]
        paths.append((f"{part}/{f}", f"{folder}/{name}-{q:02d}.parquet"))
    return paths


def release(paths, upto):
    for src, dst in paths[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)


def enrich_in_steps(spark, scratch, root):
    landing = f"{scratch}/landing"
    fr = read_table(spark, root, "flow_responses")
    paths = land(spark, fr, landing, "flow_responses", "landed_ts")
    points = read_table(spark, root, "road_points")
    out = f"{scratch}/silver"
    for step in (1, 3, N_FILES):  # stop after each step, restart from the checkpoint
        release(paths, step)
        q = jobs.start_enrichment(spark, landing, points, out, available_now=True, max_files=1)
        q.awaitTermination()
    jobs.settle(spark, jobs.EnrichmentTables(out), points)
    return jobs.EnrichmentTables(out), fr, points


def test_enrichment_stream_equals_batch_after_restarts(spark, scratch):
    root = data_dir("odd")
    tables, fr, points = enrich_in_steps(spark, scratch, root)
    got = tables.readings.read(spark).select(*resp.readings(resp.classify(fr, points)).columns)
    want = resp.readings(resp.classify(fr, points))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got_rej = tables.rejects.read(spark).select("msg_id", "reason")
    want_rej = resp.rejects(resp.classify(fr, points)).select("msg_id", "reason")
    assert sorted(map(tuple, got_rej.collect())) == sorted(map(tuple, want_rej.collect()))


def test_replayed_batch_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    fr = read_table(spark, root, "flow_responses")
    points = read_table(spark, root, "road_points")
    tables = jobs.EnrichmentTables(f"{scratch}/silver")
    run = jobs.enrichment_batch(spark, tables, resp.road_dimension(points), True)
    batch = resp.narrow(fr).dropDuplicates(["msg_id"])
    run(batch, 0)
    first = sorted(map(tuple, tables.readings.read(spark).collect()))
    run(batch, 0)
    assert sorted(map(tuple, tables.readings.read(spark).collect())) == first


def test_window_stream_follows_lateness_rule(spark, scratch):
    root = data_dir("sf0.001")
    tables, fr, points = enrich_in_steps(spark, scratch, root)
    readings = tables.readings.read(spark)
    # windows: counted readings only, closed windows only
    stream = jobs.window_stream(tables.readings.stream(spark))
    q = jobs.start_append(stream, f"{scratch}/w", f"{scratch}/w_ck", available_now=True)
    q.awaitTermination()
    got = read_parquet_or_empty(spark, f"{scratch}/w", stream.schema)
    last = readings.agg(F.max("poll_ts")).first()[0]
    want = (windows.speed_windows(jobs.counted(readings))
            .where(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 10 MINUTES")))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_slowdowns_and_their_incidents_whichever_comes_first(spark, scratch):
    root = data_dir("odd")
    fr, points, log = (read_table(spark, root, t) for t in ("flow_responses", "road_points", "incident_log"))
    paths = {name: land(spark, rows, f"{scratch}/{name}", name, order) for name, rows, order in
             (("flow_responses", fr, "landed_ts"), ("incident_log", log, "logged_ts"))}
    store, tables = jobs.EnrichmentTables(f"{scratch}/silver"), slowdown.ConfirmationTables(spark, f"{scratch}/gold")
    for responses, entries in ((1, 4), (4, 4)):  # the log runs ahead, then the responses follow after a restart
        release(paths["flow_responses"], responses)
        release(paths["incident_log"], entries)
        jobs.start_enrichment(spark, f"{scratch}/flow_responses", points, f"{scratch}/silver", available_now=True).awaitTermination()
        slowdown.start_confirmation(spark, f"{scratch}/incident_log", store, tables, available_now=True).awaitTermination()
    readings = slowdown.used(resp.readings_with_landing(resp.classify(fr, points))).cache()
    want = alerts.accident_alerts(readings).cache()
    assert rows_of(tables.alerts.read(spark), want.columns) == rows_of(want)
    rows = {(r.incident_id, r.revision): r for r in log.collect()}.values()
    for r in tables.confirmed.read(spark).collect():
        near = {}
        for e in rows:
            if e.location_id == r.location_id and timedelta(hours=-6) <= e.logged_ts - r.poll_ts <= timedelta(minutes=30):
                near.setdefault(e.incident_id, []).append(e)
        explaining = [(min(e.logged_ts for e in es), -i) for i, es in near.items()
                      if not any(e.status.strip().lower() == "cleared" and e.logged_ts < r.poll_ts for e in es)]
        first, incident = max(explaining, default=(None, None))
        assert (r.first_logged_ts, r.incident_id, r.confirmed) == (first, None if incident is None else -incident, bool(explaining))
    assert tables.confirmed.read(spark).count() == want.count()


def test_incident_state_stream(spark, scratch):
    root = data_dir("odd")
    log = read_table(spark, root, "incident_log")
    landing = f"{scratch}/landing"
    paths = land(spark, log, landing, "incident_log", "logged_ts")
    table = jobs.incident_table(f"{scratch}/inc")
    for step in (2, N_FILES):
        release(paths, step)
        jobs.start_incident_state(spark, landing, table, f"{scratch}/inc_ck", available_now=True).awaitTermination()
    got = table.read(spark)
    want = incidents.current_state(log)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_snapshot_and_hub_window_streams(spark, scratch):
    from roadpulse.operators import hub as hubops
    from roadpulse.plans import streams
    from roadpulse.streaming.tables import KeyedTable
    root = data_dir("odd")
    # road status snapshot: latest reading per road by (poll_ts, msg_id)
    tables, fr, points = enrich_in_steps(spark, scratch, root)
    probe = jobs.latest_per_road(tables.readings.read(spark).limit(0))
    table = KeyedTable(f"{scratch}/snap", probe.schema, ["location_id"], order=["poll_ts", "msg_id"])
    jobs.start_keyed(tables.readings.stream(spark), table, f"{scratch}/snap_ck", mode="append",
                     available_now=True, per_batch=jobs.latest_per_road).awaitTermination()
    want = jobs.latest_per_road(resp.readings(resp.classify(fr, points)))
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(map(tuple, want.select(*probe.columns).collect()))
    # hub windows: counted readings only, closed windows only
    got = streams.stream_hub_windowed_speed(spark, root)
    hr = hubops.hub_readings(hubops.decode(read_table(spark, root, "hub_messages")))
    end = F.window("reading_ts", "5 minutes").getField("end")
    kept = hr.where(F.unix_micros("enqueued_ts") <= F.unix_micros(end) + F.lit(600_000_000))
    last = hr.agg(F.max("reading_ts")).first()[0]
    want_w = windows.hub_windows(kept).where(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 10 MINUTES"))
    assert sorted(map(tuple, got.select(*want_w.columns).collect())) == sorted(map(tuple, want_w.collect()))
