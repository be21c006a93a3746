"""Report tables kept current from the stored readings.

The enrichment stream stores each reading once. This stream follows that store:
every batch of new readings names what it changes, such as the 5-minute windows
of its roads, and only those rows are computed again, by the operators of the
batch reports, from the stored readings of the dates concerned. So a reading
that lands days late corrects the reports it belongs to, an alert that it
disproves is withdrawn, and a batch that runs twice changes nothing.

Hourly profiles span the whole history. They are summed up from one stored row
per road, date and hour, never from the readings again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadpulse.operators import alerts, windows
from roadpulse.schemas import READINGS_TABLE
from roadpulse.streaming.jobs import TRIGGER, EnrichmentTables, _trigger
from roadpulse.streaming.slowdown import alert_table, dates_around, refresh_alerts, replace_rows
from roadpulse.streaming.tables import KeyedTable


def start_of(size: str, time: Column | str = "poll_ts") -> Column:
    return F.window(time, size).getField("start")


def hourly_sums(readings: DataFrame) -> DataFrame:
    """One row per road, date and hour: what profiles are summed up from."""
    return readings.groupBy("location_id", start_of("1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("sum_speed"), F.sum("vehicle_count").alias("sum_vehicle_count"))


def profile_of(sums: DataFrame) -> DataFrame:
    """The hourly profile (UTC) from ``hourly_sums``."""
    n = F.sum("n")
    return sums.groupBy("location_id", F.hour("hour_start").cast("int").alias("hour")).agg(
        n.alias("n"), F.try_divide(F.sum("sum_speed"), n).alias("avg_speed"),
        F.try_divide(F.sum("sum_vehicle_count"), n).alias("avg_vehicle_count"))


class ReportTables:
    """The published tables; each is read with ``read``."""

    def __init__(self, spark: SparkSession, out: str):
        readings = spark.createDataFrame([], READINGS_TABLE)
        speeds = windows.speed_windows(readings)

        def table(name: str, like: DataFrame, keys: list[str], date_of: str | None = None) -> KeyedTable:
            return KeyedTable(f"{out}/{name}", StructType(like.schema.fields), keys, date_of=date_of)

        self.windowed_speed = table("windowed_speed", speeds, ["location_id", "window_start"], "window_start")
        self.heatmap = table("heatmap", windows.heatmap(readings), ["cell_lat", "cell_lon", "window_start"], "window_start")
        self.hourly_sums = table("hourly_sums", hourly_sums(readings), ["location_id", "hour_start"], "hour_start")
        self.hourly_profile = table("hourly_profile", profile_of(hourly_sums(readings)), ["location_id", "hour"])
        self.congestion_alerts = table("congestion_alerts", alerts.congestion_alerts(speeds), ["location_id", "window_start"],
                                       "window_start")
        self.accident_alerts = alert_table(spark, f"{out}/accident_alerts")
        self.checkpoint = f"{out}/reports_checkpoint"


def report_batch(spark: SparkSession, store: EnrichmentTables, reports: ReportTables) -> Callable[[DataFrame, int], None]:
    """The function run on each batch of newly stored readings."""

    def run(batch: DataFrame, batch_id: int) -> None:
        dates = dates_around(batch, "poll_ts", "-20 MINUTES", "20 MINUTES")
        if not dates:
            return
        new = batch.select("location_id", "poll_ts", "lat", "lon").persist()
        readings = store.readings.read(spark, dates=dates)

        def changed(size: str, name: str, *keys: str | Column) -> DataFrame:
            return new.select(*keys, start_of(size).alias(name)).distinct()

        spans = changed(windows.WINDOW, "window_start", "location_id").persist()
        in_spans = readings.withColumn("window_start", start_of(windows.WINDOW)).join(spans, ["location_id", "window_start"], "left_semi")
        reports.windowed_speed.write(windows.speed_windows(in_spans), batch_id)
        replace_rows(spark, reports.congestion_alerts, alerts.congestion_alerts(reports.windowed_speed.read_batch(spark, batch_id)),
                     lambda known: known.join(spans, ["location_id", "window_start"], "left_semi"), dates, batch_id)

        cell = {"cell_lat": windows.grid_cell(F.col("lat")), "cell_lon": windows.grid_cell(F.col("lon"))}
        cells = changed(windows.WINDOW, "window_start", *[c.alias(k) for k, c in cell.items()])
        in_cells = readings.withColumns(cell | {"window_start": start_of(windows.WINDOW)}).join(
            cells, [*cell, "window_start"], "left_semi")
        reports.heatmap.write(windows.heatmap(in_cells), batch_id)

        hours = changed("1 hour", "hour_start", "location_id").persist()
        in_hours = readings.withColumn("hour_start", start_of("1 hour")).join(hours, ["location_id", "hour_start"], "left_semi")
        reports.hourly_sums.write(hourly_sums(in_hours), batch_id)
        of_day = hours.select("location_id", F.hour("hour_start").alias("hour")).distinct()
        sums = reports.hourly_sums.read(spark).withColumn("hour", F.hour("hour_start")).join(of_day, ["location_id", "hour"], "left_semi")
        reports.hourly_profile.write(profile_of(sums), batch_id)

        refresh_alerts(spark, reports.accident_alerts, readings, new, dates, batch_id)
        for held in (new, spans, hours):
            held.unpersist()

    return run


def start_reports(spark: SparkSession, store: EnrichmentTables, reports: ReportTables, available_now: bool = False,
                  every: str = TRIGGER) -> StreamingQuery:
    """Follow the stored readings and keep the report tables current."""
    writer = (store.readings.stream(spark).writeStream.foreachBatch(report_batch(spark, store, reports))
              .option("checkpointLocation", reports.checkpoint))
    return _trigger(writer, available_now, every).start()
