"""Explicit schemas of the landed tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType, TimestampNTZType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ROAD_POINTS = _s(
    ("location_id", LongType()), ("name", StringType()), ("lat", DoubleType()),
    ("lon", DoubleType()), ("district", StringType()), ("frc", StringType()),
    ("speed_limit", LongType()), ("segment_m", IntegerType()),
    ("installed_ts", TimestampType()),
)

FLOW_RESPONSES = _s(
    ("msg_id", LongType()), ("location_id", LongType()), ("poll_ts", TimestampType()),
    ("status_code", IntegerType()), ("body", StringType()), ("collector_id", StringType()),
    ("cycle_seq", LongType()), ("landed_ts", TimestampType()),
)

HUB_MESSAGES = _s(
    ("sequence_number", LongType()), ("hub_partition", IntegerType()),
    ("msg_key", StringType()), ("payload", StringType()), ("enqueued_ts", TimestampType()),
)

LEGACY_CSV_LINES = _s(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

POINT_CHANGES = _s(
    ("change_id", LongType()), ("location_id", LongType()), ("changed_ts", TimestampType()),
    ("op", StringType()), ("name", StringType()), ("lat", DoubleType()),
    ("lon", DoubleType()), ("district", StringType()),
)

INCIDENT_LOG = _s(
    ("incident_id", LongType()), ("revision", IntegerType()), ("location_id", LongType()),
    ("logged_ts", TimestampType()), ("status", StringType()), ("kind", StringType()),
    ("severity", IntegerType()), ("note", StringType()),
)

ROUTE_POINTS = _s(("route_id", LongType()), ("position", IntegerType()), ("location_id", LongType()))

EVENTS = _s(
    ("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
    ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()),
)

TABLES = {
    "road_points": ROAD_POINTS,
    "flow_responses": FLOW_RESPONSES,
    "hub_messages": HUB_MESSAGES,
    "legacy_csv_lines": LEGACY_CSV_LINES,
    "point_changes": POINT_CHANGES,
    "incident_log": INCIDENT_LOG,
    "route_points": ROUTE_POINTS,
    "events": EVENTS,
}

# Fields of flowSegmentData that the transform reads. Parsing them as integer
# types makes Spark's JSON reader accept only integer literals: 42.0, 42.5 and
# the string "42" come back as null while the other fields of the row survive.
FLOW_SEGMENT = StructType([
    StructField("flowSegmentData", StructType([
        StructField("currentSpeed", LongType()),
        StructField("freeFlowSpeed", LongType()),
        StructField("currentTravelTime", LongType()),
        StructField("freeFlowTravelTime", LongType()),
        StructField("confidence", DoubleType()),
        StructField("roadClosure", BooleanType()),
    ])),
])

ENRICHED_COLUMNS = [
    "msg_id", "location_id", "poll_ts", "location_name", "lat", "lon", "coordinates",
    "raw_speed", "free_flow_speed", "speed", "vehicle_count", "travel_time", "confidence",
]

REJECT_COLUMNS = ["msg_id", "location_id", "poll_ts", "location_name", "status_code", "reason"]

READING_CSV_COLUMNS = ["timestamp", "location_name", "coordinates", "speed", "vehicle_count"]

READING_CSV = _s(
    ("timestamp", TimestampType()), ("location_name", StringType()),
    ("coordinates", StringType()), ("speed", LongType()), ("vehicle_count", LongType()),
)


ENRICHED = _s(
    ("msg_id", LongType()), ("location_id", LongType()), ("poll_ts", TimestampType()),
    ("location_name", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("coordinates", StringType()), ("raw_speed", LongType()), ("free_flow_speed", LongType()),
    ("speed", LongType()), ("vehicle_count", LongType()), ("travel_time", LongType()),
    ("confidence", DoubleType()),
)

LANDING_EXTRA = [("landed_ts", TimestampType()), ("collector_id", StringType()), ("cycle_seq", LongType())]

# Readings as stored by the enrichment stream: enriched columns plus landing time.
READINGS_TABLE = _s(*[(f.name, f.dataType) for f in ENRICHED.fields], *LANDING_EXTRA)

REJECTS_TABLE = _s(
    ("msg_id", LongType()), ("location_id", LongType()), ("poll_ts", TimestampType()),
    ("location_name", StringType()), ("status_code", IntegerType()), ("reason", StringType()),
    *LANDING_EXTRA,
)

# Parsed landing rows still waiting for their cycle's time.
PENDING = _s(
    ("msg_id", LongType()), ("location_id", LongType()), ("poll_ts", TimestampType()),
    ("status_code", IntegerType()), ("collector_id", StringType()), ("cycle_seq", LongType()),
    ("landed_ts", TimestampType()), ("json_ok", BooleanType()), ("segment_ok", BooleanType()),
    ("has_free_flow_key", BooleanType()),
    ("raw_speed", LongType()), ("free_flow_speed", LongType()), ("travel_time", LongType()),
    ("free_flow_travel_time", LongType()), ("confidence", DoubleType()), ("road_closed", BooleanType()),
)

CYCLES = _s(("collector_id", StringType()), ("cycle_seq", LongType()), ("_cycle_ts", TimestampType()))

# What each batch of the enrichment stream read, wrote and held back.
BATCH_METRICS = _s(
    ("batch_id", LongType()), ("input_rows", LongType()), ("readings", LongType()), ("rejects", LongType()),
    ("held_rows", LongType()), ("max_delay_s", DoubleType()), ("duration_ms", LongType()),
)

HUB_READINGS = _s(
    ("sequence_number", LongType()), ("location_id", LongType()), ("reading_ts", TimestampType()),
    ("location_name", StringType()), ("coordinates", StringType()), ("speed", LongType()),
    ("vehicle_count", LongType()), ("enqueued_ts", TimestampType()),
)

HUB_REJECTS = _s(("sequence_number", LongType()), ("msg_key", StringType()), ("payload", StringType()),
                 ("reason", StringType()))

INCIDENT_STATE = _s(
    ("incident_id", LongType()), ("location_id", LongType()), ("revision", IntegerType()),
    ("logged_ts", TimestampType()), ("status", StringType()), ("kind", StringType()),
    ("severity", IntegerType()), ("note", StringType()),
)
