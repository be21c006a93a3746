"""Readings exchanged with the message hub as JSON payloads.

Decoding is strict: one complete JSON object, integer literals for ids,
speeds and counts, and a timestamp in one of the two formats edge units send
(``yyyy-MM-dd HH:mm:ss[.f..ffffff]`` or ``yyyy-MM-ddTHH:mm:ss.fffZ``), both UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadpulse.functions import jsontext
from roadpulse.operators.responses import BAD_FIELD, MALFORMED_JSON, dedupe_by

PAYLOAD = StructType([
    StructField("timestamp", StringType()), StructField("location_id", LongType()),
    StructField("location_name", StringType()), StructField("coordinates", StringType()),
    StructField("speed", LongType()), StructField("vehicle_count", LongType()),
])

TS_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
TS_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"
PUBLISH_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def reading_time(text) -> F.Column:
    """The payload timestamp as a UTC instant, null unless in a known format."""
    ok = text.rlike(TS_PLAIN) | text.rlike(TS_ISO_Z)
    return F.when(ok, F.expr("try_cast(_ts_text as timestamp)"))


def decode(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Messages with decoded fields and ``reason`` (null for a reading)."""
    rows = dedupe_by(messages, "sequence_number") if deduplicate else messages
    p, ok = jsontext.parse_checked(F.col("payload"), PAYLOAD)
    out = (rows.withColumn("_p", p)
           .withColumn("_ok", ok & jsontext.nothing_after_object(F.col("payload")))
           .withColumn("_ts_text", F.col("_p.timestamp"))
           .withColumn("reading_ts", reading_time(F.col("_ts_text"))))
    bad = (F.col("reading_ts").isNull() | F.col("_p.location_id").isNull()
           | F.col("_p.speed").isNull() | F.col("_p.vehicle_count").isNull())
    reason = F.when(~F.col("_ok"), F.lit(MALFORMED_JSON)).when(bad, F.lit(BAD_FIELD))
    return out.select(
        "sequence_number", "msg_key", "payload", "enqueued_ts", "reading_ts", reason.alias("reason"),
        F.col("_p.location_id").alias("location_id"), F.col("_p.location_name").alias("location_name"),
        F.col("_p.coordinates").alias("coordinates"), F.col("_p.speed").alias("speed"),
        F.col("_p.vehicle_count").alias("vehicle_count"))


HUB_READING_COLUMNS = ["sequence_number", "location_id", "reading_ts", "location_name", "coordinates",
                       "speed", "vehicle_count", "enqueued_ts"]


def hub_readings(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*HUB_READING_COLUMNS)


def hub_rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("sequence_number", "msg_key", "payload", "reason")


def to_messages(readings: DataFrame) -> DataFrame:
    """``msg_key, payload`` per reading; nulls are written as JSON null."""
    body = F.struct(F.date_format("poll_ts", PUBLISH_TS_FORMAT).alias("timestamp"), "location_id",
                    "location_name", "coordinates", "speed", "vehicle_count")
    return readings.select(F.col("location_id").cast("string").alias("msg_key"),
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def from_messages(messages: DataFrame) -> DataFrame:
    """Decode published payloads back into reading columns (the inverse of
    ``to_messages``)."""
    p = F.from_json("payload", PAYLOAD, jsontext.STRICT)
    return messages.select(
        F.to_timestamp(p.getField("timestamp"), PUBLISH_TS_FORMAT).alias("poll_ts"),
        p.getField("location_id").alias("location_id"), p.getField("location_name").alias("location_name"),
        p.getField("coordinates").alias("coordinates"), p.getField("speed").alias("speed"),
        p.getField("vehicle_count").alias("vehicle_count"))


def lateness(hub: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per reading date: messages, late ones, lower-median and largest lag."""
    from roadpulse.operators.quantiles import lower_quantile
    rows = hub.withColumn("date", F.to_date("reading_ts")) \
        .withColumn("_lag", F.unix_micros("enqueued_ts") - F.unix_micros("reading_ts"))
    med = lower_quantile(rows, ["date"], "_lag", 1, 2, "_m",
                         extra=[F.count(F.lit(1)).alias("messages"),
                                F.count(F.when(F.col("_v") > late_seconds * 1_000_000, 1)).alias("late"),
                                (F.max("_v") / F.lit(1e6)).alias("max_lag_s")])
    return med.select("date", "messages", "late", (F.col("_m") / F.lit(1e6)).alias("median_lag_s"), "max_lag_s")
