"""The operator incident log: current state, timeline and speed impact.

Revisions may arrive late and twice; every result here depends only on the
set of distinct (incident_id, revision) rows, never on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.responses import dedupe_by

INCIDENT_COLUMNS = ["incident_id", "location_id", "revision", "logged_ts", "status", "kind", "severity", "note"]


def tidy(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def distinct_revisions(log: DataFrame) -> DataFrame:
    return dedupe_by(log, ["incident_id", "revision"])


def current_state(log: DataFrame) -> DataFrame:
    """One row per incident: the values of its highest revision."""
    latest = F.max_by(F.struct(*[F.col(c) for c in INCIDENT_COLUMNS if c != "incident_id"]), F.col("revision"))
    return (distinct_revisions(log).groupBy("incident_id").agg(latest.alias("_r"))
            .select("incident_id", "_r.location_id", "_r.revision", "_r.logged_ts",
                    F.lower(F.trim("_r.status")).alias("status"), F.lower(F.trim("_r.kind")).alias("kind"),
                    "_r.severity", "_r.note"))


def assumed_spans(log: DataFrame, most_hours: int = 6) -> DataFrame:
    """``location_id, reported_ts, end_ts`` of every incident that lasted: until
    it was cleared, else until its last revision, and ``most_hours`` at most."""
    last = distinct_revisions(log).groupBy("incident_id").agg(F.max("logged_ts").alias("last_ts"))
    end = F.least(F.coalesce("cleared_ts", "last_ts"), F.col("reported_ts") + F.expr(f"INTERVAL {most_hours} HOURS"))
    return (timeline(log).join(last, "incident_id").select("location_id", "reported_ts", end.alias("end_ts"))
            .where("end_ts > reported_ts"))


def timeline(log: DataFrame) -> DataFrame:
    """Per incident: road, kind, reported and cleared time, duration, worst severity."""
    rows = distinct_revisions(log)
    cleared = tidy("status") == "cleared"
    agg = rows.groupBy("incident_id").agg(
        F.max_by("location_id", "revision").alias("location_id"),
        F.max_by(tidy("kind"), F.when(F.col("kind").isNotNull(), F.col("revision"))).alias("kind"),
        F.min_by("logged_ts", "revision").alias("reported_ts"),
        F.max(F.when(cleared, F.col("logged_ts"))).alias("cleared_ts"),
        F.max("severity").alias("max_severity"),
        F.count(F.lit(1)).alias("revisions"))
    duration = (F.unix_micros("cleared_ts") - F.unix_micros("reported_ts")) / F.lit(60_000_000.0)
    return agg.select("incident_id", "location_id", "kind", "reported_ts", "cleared_ts",
                      duration.alias("duration_min"), "max_severity", "revisions")


def speed_impact(tl: DataFrame, readings: DataFrame, before_minutes: int = 60) -> DataFrame:
    """Mean speed during each cleared incident against the hour before it.

    A range join done as an equi-join on (road, hour): each incident is
    listed once per hour its interval touches, so a reading is compared only
    with incidents of its own road and hour, never with all of the road's.
    """
    start_us = F.unix_micros("reported_ts") - F.lit(before_minutes * 60 * 1_000_000)
    # the joined span covers the hour before and the incident itself; a late
    # "cleared" revision can even precede the first report, leaving only the hour before
    end = F.greatest("reported_ts", "cleared_ts")
    inc = (tl.where(F.col("cleared_ts").isNotNull())
           .select("incident_id", F.col("location_id").alias("_loc"), "reported_ts", "cleared_ts",
                   start_us.alias("_start_us"), end.alias("_end"))
           .withColumn("_hour", F.explode(F.sequence(
               F.date_trunc("hour", F.timestamp_micros("_start_us")), F.date_trunc("hour", "_end"),
               F.expr("INTERVAL 1 HOUR")))))
    r = readings.select("location_id", "poll_ts", "speed", F.date_trunc("hour", "poll_ts").alias("_rhour"))
    cond = ((F.col("location_id") == F.col("_loc")) & (F.col("_rhour") == F.col("_hour"))
            & (F.unix_micros("poll_ts") >= F.col("_start_us")) & (F.col("poll_ts") < F.col("_end")))
    pairs = join_dimension(r, inc, cond, "inner")
    during = (F.col("poll_ts") >= F.col("reported_ts")) & (F.col("poll_ts") < F.col("cleared_ts"))
    before = F.col("poll_ts") < F.col("reported_ts")
    per = pairs.groupBy("incident_id").agg(
        F.count(F.when(during, 1)).alias("during_n"), F.avg(F.when(during, F.col("speed"))).alias("during_avg_speed"),
        F.count(F.when(before, 1)).alias("before_n"), F.avg(F.when(before, F.col("speed"))).alias("before_avg_speed"))
    out = (tl.where(F.col("cleared_ts").isNotNull()).select("incident_id", "location_id")
           .join(per, "incident_id", "left"))
    ratio = F.when((F.col("before_avg_speed") != 0), F.col("during_avg_speed") / F.col("before_avg_speed"))
    return out.select("incident_id", "location_id",
                      F.coalesce("during_n", F.lit(0)).cast("long").alias("during_n"), "during_avg_speed",
                      F.coalesce("before_n", F.lit(0)).cast("long").alias("before_n"), "before_avg_speed",
                      ratio.alias("impact_ratio"))
