"""Data-quality and fleet-operations reports over the landing table.

All of them are aggregations with map-side combine, keyed so that no single
road or collector lands in one task: per-key sequences use the bucketed
operators of ``sequence``, medians the radix quantile of ``quantiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadpulse.operators import responses as resp
from roadpulse.operators.quantiles import lower_quantile
from roadpulse.operators.sequence import fill_forward, time_bucket, with_previous

MICROS = 1_000_000


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(later) - F.unix_micros(earlier)


def minutes_between(later, earlier) -> Column:
    return micros_between(later, earlier) / F.lit(60.0 * MICROS)


def hour_start(ts: str = "poll_ts") -> Column:
    return F.date_trunc("hour", F.col(ts))


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Every landed message exactly once, all columns as stored."""
    return resp.dedupe_by(responses, "msg_id")


def reject_rate_by_road_day(classified: DataFrame) -> DataFrame:
    is_reading = F.col("reason").isNull()
    return (classified.groupBy("location_id", F.to_date("poll_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(is_reading, 1)).alias("readings"),
                 F.count(F.when(~is_reading, 1)).alias("rejected"))
            .withColumn("reject_rate", F.col("rejected") / F.col("responses")))


def status_breakdown_hourly(classified: DataFrame) -> DataFrame:
    return (classified.groupBy(
                hour_start().alias("hour_start"),
                F.coalesce(F.col("reason"), F.lit("reading")).alias("outcome"),
                F.coalesce(F.col("status_code").cast("string"), F.lit("none")).alias("status"))
            .agg(F.count(F.lit(1)).alias("responses")))


def _timed_unique(responses: DataFrame) -> DataFrame:
    narrow = responses.select("msg_id", "collector_id", "poll_ts", "status_code", "landed_ts")
    return resp.dedupe_by(narrow, "msg_id").where(F.col("poll_ts").isNotNull())


def collector_health_hourly(responses: DataFrame) -> DataFrame:
    rows = _timed_unique(responses).withColumn("hour_start", hour_start()) \
        .withColumn("_lag", micros_between("landed_ts", "poll_ts"))
    failed = F.col("status_code").isNull() | (F.col("status_code") != resp.OK_STATUS)
    keys = ["collector_id", "hour_start"]
    med = lower_quantile(rows.withColumn("_failed", failed), keys, "_lag", 1, 2, "_median", carry=["_failed"],
                         extra=[F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("_failed"), 1)).alias("failed"),
                                (F.max("_v") / F.lit(float(MICROS))).alias("max_lag_s")])
    return med.select(*keys, "responses", "failed",
                      (F.col("_median") / F.lit(float(MICROS))).alias("median_lag_s"), "max_lag_s")


LAG_BUCKETS = [  # (label, upper bound in seconds, exclusive)
    ("<1m", 60), ("1m-15m", 15 * 60), ("15m-1h", 3600), ("1h-6h", 6 * 3600), ("6h-1d", 86400),
]


def lag_bucket(lag_us: Column) -> Column:
    expr = None
    for label, bound in LAG_BUCKETS:
        cond = lag_us < F.lit(bound * MICROS)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(">=1d"))


def landing_lag_report(responses: DataFrame) -> DataFrame:
    rows = _timed_unique(responses)
    counts = (rows.groupBy(F.to_date("poll_ts").alias("date"),
                           lag_bucket(micros_between("landed_ts", "poll_ts")).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("responses")))
    day_total = F.sum("responses").over(Window.partitionBy("date"))
    return counts.withColumn("share", F.col("responses") / day_total)


def cycle_completeness(classified: DataFrame) -> DataFrame:
    expected = (classified.groupBy("collector_id")
                .agg(F.countDistinct("location_id").alias("expected_points")))
    cycles = (classified.groupBy("collector_id", "cycle_seq")
              .agg(F.min("poll_ts").alias("poll_ts"),
                   F.count(F.lit(1)).alias("responses"),
                   F.count(F.when(F.col("reason").isNull(), 1)).alias("readings"),
                   F.countDistinct("location_id").alias("points_seen")))
    return (cycles.join(expected, "collector_id", "left")
            .withColumn("missing_points", F.col("expected_points") - F.col("points_seen"))
            .select("collector_id", "cycle_seq", "poll_ts", "responses", "readings",
                    "points_seen", "expected_points", "missing_points"))


def polling_gaps(readings: DataFrame, max_gap_minutes: float = 10.0) -> DataFrame:
    rows = with_previous(readings.select("location_id", "poll_ts", "msg_id"),
                         ["location_id"], ["poll_ts", "msg_id"], ["poll_ts"], time_bucket("poll_ts"))
    gap = minutes_between("poll_ts", "prev_poll_ts")
    return (rows.where(F.col("prev_poll_ts").isNotNull() & (gap > max_gap_minutes))
            .select("location_id", F.col("prev_poll_ts").alias("gap_start"),
                    F.col("poll_ts").alias("gap_end"), gap.alias("gap_min")))


def failure_streaks(classified: DataFrame, min_failures: int = 3) -> DataFrame:
    """Maximal runs of rejects of one road with no reading between them."""
    # two chained sequence passes read these rows several times: materialize them once
    rows = classified.select("location_id", "poll_ts", "msg_id", "reason") \
        .withColumn("_fail", F.col("reason").isNotNull()).checkpoint(eager=True)
    bucket = time_bucket("poll_ts")
    keyed = with_previous(rows, ["location_id"], ["poll_ts", "msg_id"], ["_fail"], bucket)
    starts = keyed.withColumn("_start", F.when(
        F.col("_fail") & (F.col("prev__fail").isNull() | ~F.col("prev__fail")), F.col("msg_id")))
    marked = fill_forward(starts, ["location_id"], ["poll_ts", "msg_id"], "_start", bucket, "_streak")
    return (marked.where(F.col("_fail"))
            .groupBy("location_id", F.col("_streak").alias("first_msg_id"))
            .agg(F.min("poll_ts").alias("first_ts"), F.max("poll_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("failures"),
                 F.array_sort(F.collect_set("reason")).alias("reasons"))
            .where(F.col("failures") >= min_failures)
            .select("location_id", "first_msg_id", "first_ts", "last_ts", "failures", "reasons"))


def redelivery_report(responses: DataFrame) -> DataFrame:
    per_msg = (responses.groupBy(F.to_date("landed_ts").alias("date"), "msg_id")
               .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_msg.groupBy("date")
            .agg(F.sum("_copies").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_msgs"),
                 F.count(F.when(F.col("_copies") > 1, 1)).alias("redelivered_msgs"))
            .withColumn("extra_copies", F.col("landed_rows") - F.col("distinct_msgs"))
            .select("date", "landed_rows", "distinct_msgs", "extra_copies", "redelivered_msgs"))


def body_key_profile(responses: DataFrame) -> DataFrame:
    parsed = resp.parse_flow(responses.select("msg_id", "body", "landed_ts"), with_keys=True)
    unique = resp.dedupe_by(parsed, "msg_id").where(F.col("segment_ok"))
    key_set = F.array_join(F.array_sort(F.array_distinct("segment_keys")), ",")
    return (unique.groupBy(key_set.alias("key_set"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.min("landed_ts").alias("first_landed"), F.max("landed_ts").alias("last_landed")))


def cycles(responses: DataFrame) -> DataFrame:
    """One row per polling cycle with a time: the smallest non-null poll_ts.
    Redelivered copies cannot change a minimum, so no dedupe is needed."""
    return (responses.where(F.col("poll_ts").isNotNull())
            .groupBy("collector_id", "cycle_seq").agg(F.min("poll_ts").alias("cycle_ts")))


def collector_outages(responses: DataFrame, max_gap_minutes: float = 5.0) -> DataFrame:
    c = with_previous(cycles(responses), ["collector_id"], ["cycle_ts", "cycle_seq"],
                      ["cycle_ts", "cycle_seq"], time_bucket("cycle_ts"))
    gap = minutes_between("cycle_ts", "prev_cycle_ts")
    return (c.where(F.col("prev_cycle_ts").isNotNull() & (gap > max_gap_minutes))
            .select("collector_id", F.col("prev_cycle_ts").alias("outage_start"),
                    F.col("cycle_ts").alias("outage_end"), gap.alias("outage_min"),
                    (F.col("cycle_seq") - F.col("prev_cycle_seq") - 1).alias("missed_cycles")))


def cycle_cadence(responses: DataFrame) -> DataFrame:
    c = cycles(responses)
    nxt = c.select("collector_id", (F.col("cycle_seq") - 1).alias("cycle_seq"),
                   F.col("cycle_ts").alias("_next_ts"))
    intervals = (c.join(nxt, ["collector_id", "cycle_seq"], "inner")
                 .select("collector_id", (micros_between("_next_ts", "cycle_ts") / F.lit(float(MICROS))).alias("_iv"))
                 .groupBy("collector_id")
                 .agg(F.avg("_iv").alias("mean_interval_s"), F.max("_iv").alias("max_interval_s")))
    per = (c.groupBy("collector_id")
           .agg(F.count(F.lit(1)).alias("cycles"),
                (F.max("cycle_seq") - F.min("cycle_seq") + 1).alias("_span")))
    return (per.join(intervals, "collector_id", "left")
            .select("collector_id", "cycles", "mean_interval_s", "max_interval_s",
                    (F.col("_span") - F.col("cycles")).alias("missing_cycles")))


def unknown_location_report(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("_known").isNull())
            .groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("responses"), F.min("poll_ts").alias("first_poll"),
                 F.max("poll_ts").alias("last_poll"),
                 F.countDistinct("collector_id").alias("collectors")))
