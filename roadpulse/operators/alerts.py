"""Congestion and sudden-slowdown alerts, and their scoring against incidents.

Alerts are heuristics over speeds, not proof of an incident; the incident log
serves as labels to measure how often they are right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.sequence import time_bucket, with_previous

WINDOW_MICROS = 5 * 60 * 1_000_000
CONFIRM_BEFORE, CONFIRM_AFTER = "INTERVAL 6 HOURS", "INTERVAL 30 MINUTES"
MATCH_LEAD_US = 30 * 60 * 1_000_000  # an incident may be logged up to 30 minutes after it began


def congestion_alerts(windows: DataFrame, ratio: float = 0.5, min_readings: int = 3) -> DataFrame:
    """Windows with enough readings whose speed sum is below ``ratio`` of the
    free-flow sum."""
    return (windows.where((F.col("n") >= min_readings) & F.col("sum_free_flow").isNotNull()
                          & (F.col("sum_speed") < F.lit(ratio) * F.col("sum_free_flow")))
            .withColumn("speed_ratio", F.try_divide(F.col("sum_speed").cast("double"), F.col("sum_free_flow"))))


def accident_alerts(readings: DataFrame, min_drop: int = 30, ratio: float = 0.5,
                    max_gap_minutes: int = 5) -> DataFrame:
    """Readings that fall sharply from the road's previous reading."""
    rows = readings.select("msg_id", "location_id", "poll_ts", "speed")
    prev = with_previous(rows, ["location_id"], ["poll_ts", "msg_id"], ["poll_ts", "speed"],
                         time_bucket("poll_ts"))
    gap_ok = (F.unix_micros("poll_ts") - F.unix_micros("prev_poll_ts")) <= F.lit(max_gap_minutes * 60_000_000)
    drop = F.col("prev_speed") - F.col("speed")
    return (prev.where(F.col("prev_poll_ts").isNotNull() & gap_ok & (drop >= min_drop)
                       & (F.col("speed") <= F.lit(ratio) * F.col("prev_speed")))
            .select("msg_id", "location_id", "poll_ts", "speed", "prev_poll_ts", "prev_speed", drop.alias("drop")))


def confirm_alerts(slowdowns: DataFrame, log: DataFrame) -> DataFrame:
    """Slowdown alerts and the incident that explains each, if one is logged.

    An incident counts by its log rows from 6 hours before to 30 minutes after
    the alert, unless one of those from before the alert has cleared it; the one
    whose first such row is latest wins. Both sides meet by road and hour.
    """
    rows = log.dropDuplicates(["incident_id", "revision"]).select(
        "incident_id", "location_id", "logged_ts", (F.lower(F.trim("status")) == "cleared").alias("cleared"),
        F.date_trunc("hour", "logged_ts").alias("_hour"))
    first, last = F.col("poll_ts") - F.expr(CONFIRM_BEFORE), F.col("poll_ts") + F.expr(CONFIRM_AFTER)
    hours = F.sequence(F.date_trunc("hour", first), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))
    met = (slowdowns.select("msg_id", "location_id", "poll_ts", F.explode(hours).alias("_hour"))
           .join(rows, ["location_id", "_hour"]).where(F.col("logged_ts").between(first, last)))
    explaining = (met.groupBy("msg_id", "incident_id")
                  .agg(F.min("logged_ts").alias("first_logged_ts"),
                       F.max(F.col("cleared") & (F.col("logged_ts") < F.col("poll_ts"))).alias("over")).where("not over"))
    best = F.max_by(F.struct("incident_id", "first_logged_ts"), F.struct("first_logged_ts", -F.col("incident_id")))
    chosen = explaining.groupBy("msg_id").agg(best.alias("_i")).select("msg_id", "_i.*")
    return (slowdowns.select("msg_id", "location_id", "poll_ts", "speed", "prev_poll_ts").join(chosen, "msg_id", "left")
            .withColumn("confirmed", F.col("incident_id").isNotNull()))


def congestion_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of alert windows of one road, each starting 5 minutes after the
    previous. Alert windows are at most one per road and 5 minutes, so a
    per-road window over them is bounded by the time span, not by traffic."""
    w = Window.partitionBy("location_id").orderBy("window_start")
    island = F.unix_micros("window_start") - F.row_number().over(w).cast("long") * F.lit(WINDOW_MICROS)
    return (alerts.withColumn("_island", island)
            .groupBy("location_id", "_island")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"), F.min("speed_ratio").alias("min_speed_ratio"),
                 F.sum("n").alias("readings"))
            .drop("_island"))


def _us(c: str) -> F.Column:
    return F.unix_micros(F.col(c))


def _covering(alerts: DataFrame, timeline: DataFrame) -> DataFrame:
    inc = timeline.select("incident_id", F.col("location_id").alias("_loc"), "reported_ts", "cleared_ts")
    cond = ((F.col("location_id") == F.col("_loc"))
            & (_us("reported_ts") - F.lit(MATCH_LEAD_US) <= _us("poll_ts"))
            & (F.col("cleared_ts").isNull() | (F.col("poll_ts") <= F.col("cleared_ts"))))
    return join_dimension(alerts, inc, cond, "left")


def alert_incident_match(alerts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each alert with the covering incident of latest report, if any."""
    pairs = _covering(alerts.select("msg_id", "location_id", "poll_ts"), timeline)
    best = F.max_by(F.struct("incident_id", "reported_ts"),
                    F.struct(F.col("reported_ts"), -F.col("incident_id")))
    picked = pairs.groupBy("msg_id", "location_id", "poll_ts").agg(best.alias("_b"))
    lead = (F.unix_micros("_b.reported_ts") - F.unix_micros("poll_ts")) / F.lit(60_000_000.0)
    return picked.select("msg_id", "location_id", "poll_ts", F.col("_b.incident_id").alias("incident_id"),
                         lead.alias("lead_min"))


def _score(kind: str, alerts: DataFrame, pairs: DataFrame, alert_key: list[str], incidents: DataFrame) -> DataFrame:
    n_alerts = alerts.agg(F.count(F.lit(1)).alias("alerts"))
    matched = (pairs.where(F.col("incident_id").isNotNull()).select(*alert_key).distinct()
               .agg(F.count(F.lit(1)).alias("matched_alerts")))
    detected = (pairs.where(F.col("incident_id").isNotNull()).select("incident_id").distinct()
                .agg(F.count(F.lit(1)).alias("detected")))
    n_inc = incidents.agg(F.count(F.lit(1)).alias("incidents"))
    one = F.lit(1)
    row = (n_alerts.withColumn("_one", one).join(matched.withColumn("_one", one), "_one")
           .join(n_inc.withColumn("_one", one), "_one").join(detected.withColumn("_one", one), "_one"))
    return row.select(
        F.lit(kind).alias("alert_kind"), "alerts", "matched_alerts", "incidents", "detected",
        F.when(F.col("alerts") > 0, F.col("matched_alerts") / F.col("alerts")).alias("precision"),
        F.when(F.col("incidents") > 0, F.col("detected") / F.col("incidents")).alias("recall"))


def _overlapping(congestion: DataFrame, timeline: DataFrame) -> DataFrame:
    """Congestion windows with the incidents of their road that they overlap."""
    inc = timeline.select("incident_id", F.col("location_id").alias("_loc"), "reported_ts", "cleared_ts")
    overlap = ((F.col("location_id") == F.col("_loc"))
               & (_us("reported_ts") - F.lit(MATCH_LEAD_US) < _us("window_end"))
               & (F.col("cleared_ts").isNull()
                  | ((F.col("window_start") <= F.col("cleared_ts"))
                     & (_us("reported_ts") - F.lit(MATCH_LEAD_US) <= _us("cleared_ts")))))
    return join_dimension(congestion, inc, overlap, "left")


def alert_precision_recall(accidents: DataFrame, congestion: DataFrame, timeline: DataFrame) -> DataFrame:
    """Precision and recall of both alert kinds against the incident log."""
    acc = accidents.select("msg_id", "location_id", "poll_ts")
    cong = congestion.select("location_id", "window_start", "window_end")
    return (_score("accident", acc, _covering(acc, timeline), ["msg_id"], timeline)
            .unionByName(_score("congestion", cong, _overlapping(cong, timeline), ["location_id", "window_start"], timeline)))


RATIOS_PCT = (30, 40, 50, 60, 70)
MIN_DROPS = (10, 20, 30, 40)
MIN_READINGS = (1, 3, 5)


def _met(levels: tuple[int, ...], level: F.Column, below: F.Column, of: F.Column, strict: bool) -> F.Column:
    """The (level, ratio_pct) settings under which a row is an alert."""
    def holds(pct: int) -> F.Column:
        return 100 * below < pct * of if strict else 100 * below <= pct * of

    return F.array_compact(F.array(*[F.when((level >= x) & holds(pct), F.struct(F.lit(x).cast("long").alias("level"), F.lit(pct).cast("long").alias("ratio_pct")))
                                     for x in levels for pct in RATIOS_PCT]))


def threshold_sweep(readings: DataFrame, windows: DataFrame, timeline: DataFrame) -> DataFrame:
    """Precision, recall and F1 of both alert rules under every setting of their
    thresholds.

    An alert of the loosest setting meets the incidents once and carries the
    settings under which it is raised; alerts and incidents are summed by these
    before the settings are listed, so the grid multiplies only small rows.
    """
    drops = accident_alerts(readings, min_drop=min(MIN_DROPS), ratio=1.0)
    drops = drops.select("msg_id", "location_id", "poll_ts", _met(MIN_DROPS, F.col("drop"), F.col("speed"), F.col("prev_speed"), False).alias("met"))
    slow = windows.select("location_id", "window_start", "window_end",
                          _met(MIN_READINGS, F.col("n"), F.col("sum_speed"), F.col("sum_free_flow"), True).alias("met"))
    pairs = _covering(drops.where(F.size("met") > 0), timeline).select(
        F.lit("accident").alias("alert_kind"), F.struct("location_id", F.col("poll_ts").alias("ts"), "msg_id").alias("alert"), "met", "incident_id").union(
        _overlapping(slow.where(F.size("met") > 0), timeline).select(
            F.lit("congestion"), F.struct("location_id", "window_start", F.lit(0).cast("long")), "met", "incident_id")).checkpoint()
    setting = ["alert_kind", "level", "ratio_pct"]

    def per_setting(rows: DataFrame, *sums: F.Column) -> DataFrame:
        return rows.select("*", F.inline("met")).groupBy(*setting).agg(*sums)

    raised = pairs.groupBy("alert_kind", "alert", "met").agg(F.max(F.col("incident_id").isNotNull().cast("int")).alias("hit")).groupBy(
        "alert_kind", "met").agg(F.count(F.lit(1)).alias("alerts"), F.sum("hit").alias("hits"))
    found = pairs.where(F.col("incident_id").isNotNull()).select("alert_kind", "incident_id", "met").distinct()
    grid = readings.sparkSession.createDataFrame(
        [(kind, x, pct) for kind, levels in (("accident", MIN_DROPS), ("congestion", MIN_READINGS)) for x in levels for pct in RATIOS_PCT],
        "alert_kind string, level long, ratio_pct long")
    total = timeline.count()
    scored = (grid.join(per_setting(raised, F.sum("alerts").alias("alerts"), F.sum("hits").alias("matched_alerts")), setting, "left")
              .join(per_setting(found, F.count_distinct("incident_id").alias("detected")), setting, "left")
              .fillna(0, ["alerts", "matched_alerts", "detected"])
              .withColumn("incidents", F.lit(total).cast("long"))
              .withColumn("precision", F.try_divide("matched_alerts", "alerts")).withColumn("recall", F.try_divide("detected", "incidents")))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return scored.select(*setting, "alerts", "matched_alerts", "incidents", "detected", "precision", "recall", f1.alias("f1"))
