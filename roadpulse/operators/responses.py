"""From landed API responses to validated readings and rejects.

The pipeline, in Spark terms:

1. parse each body once, map-side, into a few narrow columns and drop the
   body, so no shuffle ever carries the 1-2 KB response text;
2. drop redelivered copies by ``msg_id`` (copies are identical rows, so any
   copy may stand for the message);
3. stamp the cycle time: a row without ``poll_ts`` takes the time of another
   row of its polling cycle ``(collector_id, cycle_seq)``, else ``landed_ts``;
   only those rows join the small per-cycle table;
4. attach the road point (name, lat, lon, formatted coordinates) from the
   registry, broadcast when proven small;
5. give each response the first reason it fails, or none, and compute the
   noised speed and the vehicle estimate.

``classify`` returns one row per distinct message with every column needed
by both outputs; ``readings`` and ``rejects`` are two filters of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadpulse.functions import jsontext, noise, traffic
from roadpulse.operators.dims import join_dimension
from roadpulse.schemas import ENRICHED_COLUMNS, FLOW_SEGMENT, REJECT_COLUMNS

# Reasons, in the order they are tested.
TRANSPORT_ERROR = "transport_error"
HTTP_STATUS = "http_status"
MALFORMED_JSON = "malformed_json"
BAD_FIELD = "bad_field"
UNKNOWN_LOCATION = "unknown_location"
REASONS = [TRANSPORT_ERROR, HTTP_STATUS, MALFORMED_JSON, BAD_FIELD, UNKNOWN_LOCATION]

OK_STATUS = 200


def parse_flow(responses: DataFrame, body: str = "body", keep_body: bool = False,
               with_keys: bool = False) -> DataFrame:
    """Parse ``flowSegmentData`` into typed columns.

    Adds ``json_ok`` (the body begins with one complete JSON object),
    ``segment_ok`` (flowSegmentData is an object), ``has_free_flow_key``,
    ``raw_speed``, ``free_flow_speed``, ``travel_time``, ``confidence`` and
    ``road_closed`` (roadClosure is the JSON value true),
    plus ``segment_keys`` (the object's key names) when ``with_keys``.
    Speeds and travel time are integer literals or null; confidence is a
    JSON number or null. The key list is only extracted where it decides
    something: when freeFlowSpeed parsed as null (missing and null differ).
    """
    parsed, ok = jsontext.parse_checked(F.col(body), FLOW_SEGMENT)
    keys = F.json_object_keys(F.get_json_object(F.col(body), "$.flowSegmentData"))
    out = (responses
           .withColumn("_p", parsed)
           .withColumn("json_ok", ok)
           .withColumn("_seg", F.col("_p.flowSegmentData"))
           .withColumn("segment_ok", F.col("json_ok") & F.col("_seg").isNotNull())
           .withColumn("has_free_flow_key", F.when(~F.col("segment_ok"), F.lit(False))
                       .when(F.col("_seg.freeFlowSpeed").isNotNull(), F.lit(True))
                       .otherwise(F.coalesce(F.array_contains(keys, "freeFlowSpeed"), F.lit(False))))
           .withColumn("raw_speed", F.when(F.col("segment_ok"), F.col("_seg.currentSpeed")))
           .withColumn("free_flow_speed", F.when(F.col("segment_ok"), F.col("_seg.freeFlowSpeed")))
           .withColumn("travel_time", F.when(F.col("segment_ok"), F.col("_seg.currentTravelTime")))
           .withColumn("free_flow_travel_time", F.when(F.col("segment_ok"), F.col("_seg.freeFlowTravelTime")))
           .withColumn("confidence", F.when(F.col("segment_ok"),
                       jsontext.finite_or_null(F.col("_seg.confidence"))))
           .withColumn("road_closed", F.col("segment_ok") & F.coalesce("_seg.roadClosure", F.lit(False))))
    if with_keys:
        out = out.withColumn("segment_keys", F.when(F.col("segment_ok"), keys))
    out = out.drop("_seg", "_p")
    return out if keep_body else out.drop(body)


def dedupe_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep one row per key; used where redelivered copies are identical rows."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def cycle_times(responses: DataFrame, only_for: DataFrame | None = None) -> DataFrame:
    """Per polling cycle, the time shared by its rows that carry one;
    restricted to the cycles listed in ``only_for`` when given."""
    timed = responses.where(F.col("poll_ts").isNotNull())
    if only_for is not None:
        timed = timed.join(only_for, ["collector_id", "cycle_seq"], "left_semi")
    return (timed.groupBy("collector_id", "cycle_seq")
            .agg(F.min("poll_ts").alias("_cycle_ts")))


def stamp_from(responses: DataFrame, cycles: DataFrame) -> DataFrame:
    """Fill a missing ``poll_ts`` from its cycle in ``cycles`` (collector_id,
    cycle_seq, _cycle_ts), else from ``landed_ts``; ``stamped_late`` marks the
    rows that fell back to ``landed_ts``.

    Rows that carry a time pass through without a join; only the few rows
    missing one are joined to the per-cycle table.
    """
    has_ts = responses.where(F.col("poll_ts").isNotNull()).withColumn("stamped_late", F.lit(False))
    missing = responses.where(F.col("poll_ts").isNull())
    filled = (missing.join(cycles, ["collector_id", "cycle_seq"], "left")
              .withColumn("stamped_late", F.col("_cycle_ts").isNull())
              .withColumn("poll_ts", F.coalesce("_cycle_ts", "landed_ts"))
              .drop("_cycle_ts")
              .select(*responses.columns, "stamped_late"))
    return has_ts.unionByName(filled)


def stamp_cycle(responses: DataFrame) -> DataFrame:
    """Fill a missing ``poll_ts`` from its cycle, else from ``landed_ts``.

    Only cycles that have a row without a time are aggregated: the few such
    cycles semi-join the timed rows before the per-cycle minimum.
    """
    wanted = responses.where(F.col("poll_ts").isNull()).select("collector_id", "cycle_seq").distinct()
    return stamp_from(responses, cycle_times(responses, wanted)).drop("stamped_late")


def road_dimension(road_points: DataFrame) -> DataFrame:
    """Registry columns readings carry, with coordinates formatted once per point."""
    return road_points.select(
        "location_id", F.col("name").alias("location_name"), "lat", "lon",
        traffic.format_coordinates(F.col("lat"), F.col("lon")).alias("coordinates"),
        F.lit(True).alias("_known"))


def reason_column() -> F.Column:
    status = F.col("status_code")
    raw, ff = F.col("raw_speed"), F.col("free_flow_speed")
    bad_field = (~F.col("segment_ok") | raw.isNull() | ~F.col("has_free_flow_key")
                 | ((raw > 0) & ff.isNull()))
    return (F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
            .when(status != OK_STATUS, F.lit(HTTP_STATUS))
            .when(~F.col("json_ok"), F.lit(MALFORMED_JSON))
            .when(bad_field, F.lit(BAD_FIELD))
            .when(F.col("_known").isNull(), F.lit(UNKNOWN_LOCATION)))


def with_reading_values(df: DataFrame, seed: int | None = noise.DEFAULT_SEED) -> DataFrame:
    """Noised ``speed`` and ``vehicle_count`` from raw and free-flow speed."""
    loc, ts = F.col("location_id"), F.col("poll_ts")
    speed_noise = noise.keyed_noise(seed, noise.SPEED_SALT, noise.SPEED_SPREAD, loc, ts)
    count_noise = noise.keyed_noise(seed, noise.COUNT_SALT, noise.COUNT_SPREAD, loc, ts)
    df = df.withColumn("speed", traffic.jitter_speed(F.col("raw_speed"), speed_noise))
    return df.withColumn("vehicle_count", F.when(
        F.col("reason").isNull(),
        traffic.jitter_count(F.col("free_flow_speed"), F.col("speed"), count_noise)))


NARROW_INPUT = ["msg_id", "location_id", "poll_ts", "status_code", "body", "collector_id", "cycle_seq", "landed_ts"]


def narrow(responses: DataFrame) -> DataFrame:
    """Landing rows with the body parsed into narrow columns and dropped."""
    return parse_flow(responses.select(*NARROW_INPUT))


def finish(stamped: DataFrame, dimension: DataFrame, seed: int | None = noise.DEFAULT_SEED,
           broadcast_dimension: bool | None = None) -> DataFrame:
    """Attach the road point, give the reject reason and the reading values."""
    if broadcast_dimension is None:
        joined = join_dimension(stamped, dimension, "location_id", "left")
    else:
        joined = stamped.join(F.broadcast(dimension) if broadcast_dimension else dimension, "location_id", "left")
    with_reason = joined.withColumn("reason", reason_column())
    return with_reading_values(with_reason, seed)


def classify(responses: DataFrame, road_points: DataFrame, seed: int | None = noise.DEFAULT_SEED,
             deduplicate: bool = True) -> DataFrame:
    """One row per distinct ``msg_id`` with ``reason`` (null for a reading)
    and all reading and reject columns."""
    # Stamp first, on the raw columns, so the poll_ts filters reach the scan;
    # then parse each body once and drop it; then drop redelivered copies,
    # which are identical rows and so stamp and parse identically.
    stamped = stamp_cycle(responses.select(*NARROW_INPUT))
    rows = parse_flow(stamped)
    if deduplicate:
        rows = dedupe_by(rows, "msg_id")
    return finish(rows, road_dimension(road_points), seed)


def readings(classified: DataFrame) -> DataFrame:
    """The enriched readings table."""
    return classified.where(F.col("reason").isNull()).select(*ENRICHED_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    """The rejects table: every response without a reading, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def readings_with_travel_times(classified: DataFrame) -> DataFrame:
    """Readings with both the current and the free-flow travel time."""
    return classified.where(F.col("reason").isNull()).select(*ENRICHED_COLUMNS, "free_flow_travel_time")


def readings_with_closure(classified: DataFrame) -> DataFrame:
    """Readings and whether the road was reported closed."""
    return classified.where(F.col("reason").isNull()).select(*ENRICHED_COLUMNS, "road_closed")


def readings_with_landing(classified: DataFrame) -> DataFrame:
    """Readings plus the landing columns some reports need."""
    return classified.where(F.col("reason").isNull()).select(
        *ENRICHED_COLUMNS, "landed_ts", "collector_id", "cycle_seq")
