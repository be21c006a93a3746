"""Sudden-slowdown alerts on a stream, and the incidents that explain them.

An alert compares a reading with the road's one before it. What a road did
before is in the stored readings, so new readings are compared there: they
decide on their own alerts and on those of the readings up to 5 minutes after
them, and only these time slots are looked at again. Alerts are shown at once,
and corrected or withdrawn when a reading that lands later changes them. A hot
road's backlog spreads over its slots, and idle roads hold no state; neither
a late time nor a restart can find that state was dropped too early.

Alerts and incident log are matched the same way: whichever comes later looks
up the other side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadpulse.operators import alerts
from roadpulse.schemas import INCIDENT_LOG, READINGS_TABLE
from roadpulse.sources.tables import stream_table
from roadpulse.streaming.jobs import LATENESS_MICROS, TRIGGER, EnrichmentTables, _trigger
from roadpulse.streaming.tables import BatchFolders, KeyedTable

#: An alert depends on readings of the 5 minutes before it, so on those of its
#: own slot and of the slot before.
SLOT = "10 minutes"
MAX_GAP = "INTERVAL 5 MINUTES"


def used(readings: DataFrame) -> DataFrame:
    """Readings that landed at most 10 minutes after their poll time."""
    return readings.where(F.unix_micros("landed_ts") <= F.unix_micros("poll_ts") + F.lit(LATENESS_MICROS))


def dates_around(rows: DataFrame, time: str, *offsets: str) -> list:
    """The dates of a time column moved by each offset: one entry per date."""
    moved = [F.to_date(F.col(time) + F.expr(f"INTERVAL {o}")) for o in ("0 MINUTES", *offsets)]
    return [r[0] for r in rows.select(F.explode(F.array(*moved))).distinct().collect()]


def replace_rows(spark: SparkSession, table: KeyedTable, fresh: DataFrame, stale: Callable[[DataFrame], DataFrame],
                 dates: list, batch_id: int) -> None:
    """Write the rows computed again; those that ``stale`` finds in the table
    and that were not found again are withdrawn."""
    table.write(fresh, batch_id)
    known = table.read(spark, with_batch=True, dates=dates).where(F.col("batch") < batch_id)
    table.withdraw(stale(known).join(table.read_batch(spark, batch_id), table.keys, "left_anti").select(*table.keys), batch_id)


def refresh_alerts(spark: SparkSession, table: KeyedTable, readings: DataFrame, new: DataFrame, dates: list, batch_id: int) -> None:
    """Bring the alerts that new readings may change up to date. ``readings``
    are the stored ones of the dates around."""
    def slot(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", F.window("poll_ts", SLOT).getField("start"))

    affected = F.explode(F.array("poll_ts", F.col("poll_ts") + F.expr(MAX_GAP)))
    slots = slot(new.select("location_id", affected.alias("poll_ts"))).select("location_id", "slot").distinct().persist()
    needed = slots.select("location_id", F.explode(F.array("slot", F.col("slot") - F.expr(f"INTERVAL {SLOT}"))).alias("slot")).distinct()

    def within(rows: DataFrame, chosen: DataFrame) -> DataFrame:
        return slot(rows).join(chosen, ["location_id", "slot"], "left_semi")

    replace_rows(spark, table, within(alerts.accident_alerts(within(readings, needed)), slots), lambda known: within(known, slots),
                 dates, batch_id)
    slots.unpersist()


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = alerts.accident_alerts(spark.createDataFrame([], READINGS_TABLE)).schema
    return KeyedTable(path, StructType(schema.fields), ["msg_id"], date_of="poll_ts")


class ConfirmationTables:
    """Alerts of used readings, the incident log as received, and the alerts
    with the incident that explains each."""

    def __init__(self, spark: SparkSession, out: str):
        self.alerts = alert_table(spark, f"{out}/alerts")
        self.log = BatchFolders(f"{out}/incident_log", INCIDENT_LOG, "logged_ts")
        like = alerts.confirm_alerts(spark.createDataFrame([], self.alerts.schema), spark.createDataFrame([], INCIDENT_LOG))
        self.confirmed = KeyedTable(f"{out}/confirmed", StructType(like.schema.fields), ["msg_id"], date_of="poll_ts")
        self.checkpoint = f"{out}/alerts_checkpoint"


def _update_alerts(spark: SparkSession, store: EnrichmentTables, table: KeyedTable, new: DataFrame, batch_id: int) -> None:
    dates = dates_around(new, "poll_ts", "-20 MINUTES", "20 MINUTES")
    refresh_alerts(spark, table, used(store.readings.read(spark, dates=dates)), new, dates, batch_id)


def start_alerts(spark: SparkSession, store: EnrichmentTables, table: KeyedTable, checkpoint: str,
                 available_now: bool = False, every: str = TRIGGER) -> StreamingQuery:
    """Keep the slowdown alerts of used readings current."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _update_alerts(spark, store, table, batch, batch_id)

    writer = used(store.readings.stream(spark)).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def start_confirmation(spark: SparkSession, landing: str, store: EnrichmentTables, tables: ConfirmationTables,
                       available_now: bool = False, every: str = TRIGGER) -> StreamingQuery:
    """Keep the alerts and their explaining incidents current from two streams:
    the stored readings and the incident log. Either may run ahead."""
    reading = used(store.readings.stream(spark)).select(F.struct("location_id", "poll_ts").alias("reading"),
                                                        F.lit(None).cast(INCIDENT_LOG).alias("entry"))
    entry = stream_table(spark, landing, "incident_log").select(F.lit(None).cast(reading.schema["reading"].dataType).alias("reading"),
                                                               F.struct("*").alias("entry"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new, log = (batch.where(F.col(c).isNotNull()).select(f"{c}.*") for c in ("reading", "entry"))
        _update_alerts(spark, store, tables.alerts, new, batch_id)
        tables.log.write(log, batch_id)
        # alerts that new log rows may explain, and the log around them and around new alerts
        dates = dates_around(log, "logged_ts", "-30 MINUTES", "6 HOURS")
        hours = F.sequence(F.date_trunc("hour", F.col("logged_ts") - F.expr(alerts.CONFIRM_AFTER)),
                           F.date_trunc("hour", F.col("logged_ts") + F.expr(alerts.CONFIRM_BEFORE)), F.expr("INTERVAL 1 HOUR"))
        near = log.select("location_id", F.explode(hours).alias("hour")).distinct()
        named = tables.alerts.read(spark, dates=dates).withColumn("hour", F.date_trunc("hour", "poll_ts")).join(
            near, ["location_id", "hour"], "left_semi").drop("hour")
        changed = tables.alerts.read_batch(spark, batch_id).unionByName(named).dropDuplicates(["msg_id"]).persist()
        known = tables.log.read(spark, dates=dates_around(changed, "poll_ts", "-6 HOURS", "30 MINUTES"))
        tables.confirmed.write(alerts.confirm_alerts(changed, known), batch_id)
        tables.confirmed.withdraw(tables.alerts.withdrawn.read_batch(spark, batch_id), batch_id)
        changed.unpersist()
        batch.unpersist()

    writer = reading.union(entry).writeStream.foreachBatch(run).option("checkpointLocation", tables.checkpoint)
    return _trigger(writer, available_now, every).start()
