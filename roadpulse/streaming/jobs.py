"""The streaming jobs.

Enrichment (landing zone -> readings and rejects) runs as ``foreachBatch``:
each micro-batch is parsed, stamped against the cycle times seen so far,
joined to the static registry and written to its own batch folder. Redelivered
copies are identical, so a message is dropped only if its id is already stored
with the same landing time, however late the copy comes. A row without
``poll_ts`` whose cycle has no time yet stays pending and is released once, when
a later batch brings its cycle's time; ``settle`` releases what is left, with
the landing time as its stamp, when no more input will come.

Downstream jobs read the readings table as a file stream and keep
Spark-managed state: windows with a watermark on ``poll_ts`` (append mode),
the heatmap in update mode, and per-road sudden-slowdown state.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from roadpulse.operators import hub as hubops
from roadpulse.operators import incidents, windows
from roadpulse.operators import responses as resp
from roadpulse.operators.dims import is_small
from roadpulse.schemas import (BATCH_METRICS, CYCLES, HUB_READINGS, HUB_REJECTS, INCIDENT_STATE, PENDING, READINGS_TABLE,
                               REJECTS_TABLE)
from roadpulse.sources.tables import stream_json_lines, stream_table
from roadpulse.streaming.tables import BatchFolders, KeyedTable

TRIGGER = "60 seconds"
END_OF_INPUT = 1 << 62          # the batch that ``settle`` writes, after all others
LATENESS = "10 minutes"
LATENESS_MICROS = 10 * 60 * 1_000_000


def _trigger(writer, available_now: bool, every: str = TRIGGER):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


# -- enrichment ---------------------------------------------------------------

class SeenIds(BatchFolders):
    """Ids already taken in, with their arrival times. A batch looks only into
    the dates on which its own rows arrived."""

    def __init__(self, path: str, key: str, arrival: str):
        super().__init__(path, StructType([StructField(key, LongType()), StructField(arrival, TimestampType())]), arrival)
        self.key, self.arrival = key, arrival

    def arrivals(self, batch: DataFrame) -> tuple[list, int]:
        """The dates on which the batch's rows arrived, and how many there are."""
        return tuple(batch.agg(F.collect_set(F.to_date(self.arrival)), F.count(F.lit(1))).first())

    def new_rows(self, batch: DataFrame, batch_id: int, dates: list | None = None) -> DataFrame:
        """The batch's rows that no earlier batch had. Callers that know the
        ``dates`` of their arrival save a pass over them."""
        known = self._rows(batch.sparkSession, self.arrivals(batch)[0] if dates is None else dates).where(F.col("batch") < batch_id)
        return batch.dropDuplicates([self.key]).join(known.select(self.key), self.key, "left_anti").select(*batch.columns)


class EnrichmentTables:
    """What the enrichment stream writes. Each message is in ``readings`` or
    ``rejects`` once; a batch that is run again leaves their files as they are,
    so streams that follow them see no row twice."""

    def __init__(self, out: str):
        self.readings = BatchFolders(f"{out}/readings", READINGS_TABLE, "poll_ts")
        self.rejects = BatchFolders(f"{out}/rejects", REJECTS_TABLE)
        self.pending = BatchFolders(f"{out}/pending", PENDING)
        self.cycles = BatchFolders(f"{out}/cycles", CYCLES)
        self.seen = SeenIds(f"{out}/seen", "msg_id", "landed_ts")
        self.metrics = BatchFolders(f"{out}/metrics", BATCH_METRICS)
        self.checkpoint = f"{out}/checkpoint"

    def still_pending(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before this one left waiting."""
        return self.pending.read_batch(spark, max((b for b in self.pending.batches(spark) if b < batch_id), default=None))

    def write_results(self, spark: SparkSession, classified: DataFrame, batch_id: int, **known: int) -> None:
        """Append a batch's readings and rejects, and what the batch did."""
        is_reading = F.col("reason").isNull()
        for table, rows in ((self.readings, classified.where(is_reading)), (self.rejects, classified.where(~is_reading))):
            if not table.written(spark, batch_id):
                table.write(rows, batch_id)
        delay = (F.unix_micros("landed_ts") - F.unix_micros("poll_ts")) / 1_000_000
        started = known.pop("started_ms")
        counts = classified.agg(F.count(F.when(is_reading, 1)).alias("readings"), F.count(F.when(~is_reading, 1)).alias("rejects"),
                                F.max(F.when(is_reading, delay)).alias("max_delay_s"))
        self.metrics.write(counts.select(
            F.lit(batch_id).alias("batch_id"), "*", *[F.lit(v).cast("long").alias(k) for k, v in known.items()],
            F.greatest(F.unix_millis(F.current_timestamp()) - started, F.lit(0)).alias("duration_ms")).coalesce(1), batch_id)


def enrichment_batch(spark: SparkSession, tables: EnrichmentTables, dimension: DataFrame,
                     broadcast_dimension: bool | None = None, seed: int | None = resp.noise.DEFAULT_SEED):
    """The function run on each micro-batch of parsed landed responses. Unless
    told, it checks for each batch whether the registry is small enough to broadcast."""

    def run(batch: DataFrame, batch_id: int) -> None:
        started = int(time.time() * 1000)
        dates, landed = tables.seen.arrivals(batch)
        if not landed:  # pending rows can only resolve when new cycle times arrive with new rows
            return
        rows = tables.seen.new_rows(batch, batch_id, dates).persist()
        small = is_small(dimension) if broadcast_dimension is None else broadcast_dimension
        batch_cycles = resp.cycle_times(rows)
        candidates = rows.unionByName(tables.still_pending(spark, batch_id))
        named = candidates.where("poll_ts is null").select("collector_id", "cycle_seq").distinct()
        known = (tables.cycles.read_before(spark, batch_id).unionByName(batch_cycles)
                 .join(named, ["collector_id", "cycle_seq"], "left_semi")
                 .groupBy("collector_id", "cycle_seq").agg(F.min("_cycle_ts").alias("_cycle_ts")))
        stamped = resp.stamp_from(candidates, known).persist()
        waiting = stamped.where("stamped_late").withColumn("poll_ts", F.lit(None).cast("timestamp"))
        tables.pending.write(waiting, batch_id)
        tables.cycles.write(batch_cycles, batch_id)
        tables.seen.write(rows, batch_id)
        out = resp.finish(stamped.where(~F.col("stamped_late")), dimension, seed, small).persist()
        tables.write_results(spark, out, batch_id, input_rows=landed, held_rows=waiting.count(), started_ms=started)
        out.unpersist()
        stamped.unpersist()
        rows.unpersist()

    return run


def settle(spark: SparkSession, tables: EnrichmentTables, road_points: DataFrame,
           seed: int | None = resp.noise.DEFAULT_SEED) -> None:
    """Release the rows whose cycle never got a time. For the end of an input."""
    started = int(time.time() * 1000)
    dimension = resp.road_dimension(road_points)
    stamped = resp.stamp_from(tables.still_pending(spark, END_OF_INPUT), tables.cycles.read(spark).limit(0))
    out = resp.finish(stamped, dimension, seed, is_small(dimension)).persist()
    tables.write_results(spark, out, END_OF_INPUT, input_rows=0, held_rows=0, started_ms=started)
    out.unpersist()


def start_enrichment(spark: SparkSession, landing: str, road_points: DataFrame, out: str,
                     available_now: bool = False, max_files: int | None = None,
                     every: str = TRIGGER, json_lines: bool = False) -> StreamingQuery:
    """Start the landing-zone enrichment stream writing under ``out``. With
    ``json_lines``, ``landing`` is a folder of responses as JSON lines."""
    tables = EnrichmentTables(out)
    dimension = resp.road_dimension(road_points)
    # the body is parsed and dropped in the scan tasks, so batches carry narrow rows only
    source = resp.narrow((stream_json_lines if json_lines else stream_table)(spark, landing, "flow_responses", max_files))
    writer = (source.writeStream.foreachBatch(enrichment_batch(spark, tables, dimension))
              .option("checkpointLocation", tables.checkpoint))
    return _trigger(writer, available_now, every).start()


# -- windows, heatmap and alerts over the readings stream -----------------------

def counted(readings: DataFrame, size: str = windows.WINDOW) -> DataFrame:
    """Readings that landed at most 10 minutes after their window closed. Set
    the watermark first: late readings still move it."""
    end = F.window("poll_ts", size).getField("end")
    return readings.where(F.unix_micros("landed_ts") <= F.unix_micros(end) + F.lit(LATENESS_MICROS))


def window_stream(readings: DataFrame) -> DataFrame:
    """Closed 5-minute windows per road, each emitted once in append mode."""
    return windows.speed_windows(counted(readings.withWatermark("poll_ts", LATENESS)))


def congestion_stream(readings: DataFrame) -> DataFrame:
    from roadpulse.operators.alerts import congestion_alerts
    return congestion_alerts(window_stream(readings))


def heatmap_stream(readings: DataFrame) -> DataFrame:
    return windows.heatmap(counted(readings.withWatermark("poll_ts", LATENESS)))


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                 every: str = TRIGGER) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start(path)


def start_keyed(df: DataFrame, table: KeyedTable, checkpoint: str, mode: str = "update",
                available_now: bool = False, every: str = TRIGGER, per_batch=None) -> StreamingQuery:
    """Merge each micro-batch into a keyed table (one folder per batch)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table.write(per_batch(batch) if per_batch else batch, batch_id)

    writer = df.writeStream.outputMode(mode).foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def latest_per_road(batch: DataFrame) -> DataFrame:
    cols = ["location_id", "location_name", "poll_ts", "msg_id", "speed", "free_flow_speed", "vehicle_count"]
    best = F.max_by(F.struct(*cols), F.struct("poll_ts", "msg_id"))
    return batch.groupBy("location_id").agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


# -- hub and incident log -------------------------------------------------------

class HubTables:
    def __init__(self, out: str):
        self.readings = KeyedTable(f"{out}/hub_readings", HUB_READINGS, ["sequence_number"])
        self.rejects = KeyedTable(f"{out}/hub_rejects", HUB_REJECTS, ["sequence_number"])
        self.seen = SeenIds(f"{out}/hub_seen", "sequence_number", "enqueued_ts")
        self.checkpoint = f"{out}/hub_checkpoint"


def start_hub_consumer(spark: SparkSession, landing: str, out: str, available_now: bool = False,
                       every: str = TRIGGER) -> StreamingQuery:
    """Decode hub messages into readings and quarantined rejects."""
    tables = HubTables(out)
    source = stream_table(spark, landing, "hub_messages")

    def run(batch: DataFrame, batch_id: int) -> None:
        dates, landed = tables.seen.arrivals(batch)
        if not landed:
            return
        decoded = hubops.decode(tables.seen.new_rows(batch, batch_id, dates), deduplicate=False).persist()
        tables.readings.write(hubops.hub_readings(decoded), batch_id)
        tables.rejects.write(hubops.hub_rejects(decoded), batch_id)
        tables.seen.write(decoded, batch_id)
        decoded.unpersist()

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", tables.checkpoint)
    return _trigger(writer, available_now, every).start()


def hub_window_stream(hub_readings: DataFrame, size: str = windows.WINDOW) -> DataFrame:
    end = F.window("reading_ts", size).getField("end")
    kept = hub_readings.withWatermark("reading_ts", LATENESS).where(F.unix_micros("enqueued_ts") <= F.unix_micros(end) + F.lit(LATENESS_MICROS))
    return windows.hub_windows(kept, size)


def start_incident_state(spark: SparkSession, landing: str, table: KeyedTable, checkpoint: str,
                         available_now: bool = False, every: str = TRIGGER) -> StreamingQuery:
    """Merge the incident log into one current row per incident."""
    source = stream_table(spark, landing, "incident_log")
    return start_keyed(source, table, checkpoint, mode="append", available_now=available_now, every=every,
                       per_batch=incidents.current_state)


def incident_table(path: str) -> KeyedTable:
    return KeyedTable(path, INCIDENT_STATE, ["incident_id"], order=["revision"])
