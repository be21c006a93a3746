"""Plans of the streaming jobs, run to completion over a landing folder.

Each plan starts its streams with the ``availableNow`` trigger (every file
present is processed, then the query stops), waits, and returns the sink as
a table. Production runs use the same jobs with a 60-second trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse import session
from roadpulse.operators import alerts, incidents
from roadpulse.schemas import ENRICHED_COLUMNS, HUB_READINGS
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs, slowdown
from roadpulse.streaming.reports import ReportTables, start_reports
from roadpulse.streaming.tables import KeyedTable, read_parquet_or_empty


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def enrich_landing(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> jobs.EnrichmentTables:
    """Run the enrichment stream over the landing folder ``root``."""
    session.prepare(spark)
    points, tables = read_table(spark, root, "road_points"), jobs.EnrichmentTables(out)
    _run(jobs.start_enrichment(spark, root, points, out, available_now=True, max_files=max_files))
    jobs.settle(spark, tables, points)
    return tables


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings table written by the checkpointed enrichment stream."""
    out = session.run_folder(spark, "stream_readings")
    return enrich_landing(spark, root, out).readings.read(spark).select(*ENRICHED_COLUMNS)


def _downstream(spark: SparkSession, root: str, name: str, build, schema_of=None) -> DataFrame:
    out = session.run_folder(spark, name)
    tables = enrich_landing(spark, root, out)
    stream = build(tables.readings.stream(spark))
    _run(jobs.start_append(stream, f"{out}/{name}", f"{out}/{name}_checkpoint", available_now=True))
    return read_parquet_or_empty(spark, f"{out}/{name}", stream.schema)


def stream_windowed_speed(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute windows, each appended once by the windows stream."""
    return _downstream(spark, root, "windows", jobs.window_stream)


def stream_congestion_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _downstream(spark, root, "congestion", jobs.congestion_stream)


def stream_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Heatmap cells kept current in update mode; the table keeps the latest
    version of each cell and window."""
    out = session.run_folder(spark, "stream_heatmap")
    tables = enrich_landing(spark, root, out)
    stream = jobs.heatmap_stream(tables.readings.stream(spark))
    table = KeyedTable(f"{out}/heatmap", stream.schema, ["cell_lat", "cell_lon", "window_start"])
    _run(jobs.start_keyed(stream, table, f"{out}/heatmap_checkpoint", mode="update", available_now=True))
    return table.read(spark)


def road_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading per road; a late reading replaces it only when newer."""
    out = session.run_folder(spark, "road_status_snapshot")
    tables = enrich_landing(spark, root, out)
    stream = tables.readings.stream(spark)
    probe = jobs.latest_per_road(tables.readings.read(spark).limit(0))
    table = KeyedTable(f"{out}/snapshot", probe.schema, ["location_id"], order=["poll_ts", "msg_id"])
    _run(jobs.start_keyed(stream, table, f"{out}/snapshot_checkpoint", mode="append", available_now=True,
                          per_batch=jobs.latest_per_road))
    return table.read(spark)


def stream_accident_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sudden slowdowns of readings that landed in time, kept current by the stream."""
    out = session.run_folder(spark, "stream_accident_alerts")
    tables, table = enrich_landing(spark, root, out), slowdown.alert_table(spark, f"{out}/alerts")
    _run(slowdown.start_alerts(spark, tables, table, f"{out}/alerts_checkpoint", available_now=True))
    return table.read(spark)


def stream_alert_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Sudden slowdowns and the logged incident that explains each, if any."""
    out = session.run_folder(spark, "stream_alert_confirmation")
    store, tables = enrich_landing(spark, root, out), slowdown.ConfirmationTables(spark, out)
    _run(slowdown.start_confirmation(spark, root, store, tables, available_now=True))
    return tables.confirmed.read(spark)


def consume_hub_messages(spark: SparkSession, root: str) -> DataFrame:
    """Hub readings decoded and deduplicated by the checkpointed hub stream."""
    session.prepare(spark)
    out = session.run_folder(spark, "consume_hub_messages")
    _run(jobs.start_hub_consumer(spark, root, out, available_now=True))
    return jobs.HubTables(out).readings.read(spark)


def stream_hub_windowed_speed(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    out = session.run_folder(spark, "stream_hub_windowed_speed")
    _run(jobs.start_hub_consumer(spark, root, out, available_now=True))
    stream = jobs.hub_window_stream(jobs.HubTables(out).readings.stream(spark))
    _run(jobs.start_append(stream, f"{out}/hub_windows", f"{out}/hub_windows_checkpoint", available_now=True))
    return read_parquet_or_empty(spark, f"{out}/hub_windows", stream.schema)


def stream_incident_state(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    out = session.run_folder(spark, "stream_incident_state")
    table = jobs.incident_table(f"{out}/incidents")
    _run(jobs.start_incident_state(spark, root, table, f"{out}/incidents_checkpoint", available_now=True))
    return table.read(spark)


def refresh_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings and rejects and the report tables kept current from
    them: the rows of each, and the readings they stand for."""
    out = session.run_folder(spark, "refresh_report_tables")
    store, reports = enrich_landing(spark, root, out), ReportTables(spark, out)
    _run(start_reports(spark, store, reports, available_now=True))
    published = {"enrich_responses": store.readings, "response_rejects": store.rejects, "windowed_speed": reports.windowed_speed,
                 "hourly_profile": reports.hourly_profile, "heatmap": reports.heatmap,
                 "congestion_alerts": reports.congestion_alerts, "accident_alerts": reports.accident_alerts}
    totals = [t.read(spark).agg(F.count(F.lit(1)).alias("row_count"),
                                (F.coalesce(F.sum("n"), F.lit(0)) if "n" in t.schema.fieldNames() else F.count(F.lit(1))).alias("records"))
              .select(F.lit(name).alias("table_name"), "*") for name, t in published.items()]
    return reduce(DataFrame.union, totals)


def stream_batch_metrics(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """What each batch of the enrichment stream read, wrote and held back, with
    at most ``max_files`` landed files in a batch."""
    out = session.run_folder(spark, "stream_batch_metrics")
    return enrich_landing(spark, root, out, max_files).metrics.read(spark)
