"""Lasting changes of a road's speed, as roadworks cause them, told from jams.

A road's hourly speed ratios, less what is usual at their hour of day, are cut
into periods of one level each. A further period costs as much as it may save,
so a jam of a few hours never makes one, but a small change that lasts does.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

PERIODS = "location_id long, period_start timestamp, period_end timestamp, hours long, level double, change double"


def best_cuts(y: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Edges of the periods, each of ``shortest`` values or more, with the least
    sum of distances to the periods' medians plus ``penalty`` per period. Ties
    go to fewer periods, then to earlier cuts.

    Works backwards: for every possible level of the period that starts at a
    value it keeps the least cost from there on, and where that period stops.
    A median is one of the values, so these levels suffice. Costs are whole
    numbers, which makes ties exact; a period adds one to them.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0, n]
    most = n // shortest + 1
    room = 2.0 ** 60 / (most * (n * (np.ptp(y) + 1) + penalty * most + most))
    unit = 2.0 ** min(40, math.floor(math.log2(room)))
    values = np.rint(y * unit).astype(np.int64) * most
    period, never = round(penalty * unit) * most + 1, 1 << 61
    levels = np.unique(values)
    ahead = np.zeros(len(levels), np.int64)  # cost of the next ``shortest`` values
    cost, stop = np.full(len(levels), never), np.zeros(len(levels), np.int64)
    best, first_stop = np.full(n + 1, never), np.zeros(n + 1, np.int64)
    best[n] = 0
    for i in range(n - 1, -1, -1):
        away = np.abs(values[i] - levels)
        ahead += away
        cost += away
        j = i + shortest
        if j < n:
            ahead -= np.abs(values[j] - levels)
        if j <= n and best[j] < never:
            fresh = best[j] + period + ahead
            sooner = fresh <= cost
            cost[sooner], stop[sooner] = fresh[sooner], j
        best[i] = cost.min()
        first_stop[i] = stop[cost == best[i]].min()
    edges = [0]
    while edges[-1] < n:
        edges.append(int(first_stop[edges[-1]]))
    return edges


def hourly_deviation(readings: DataFrame) -> DataFrame:
    """Per road and hour ``y``: the speed ratio less the road's median ratio at
    that hour of day. Hours without a positive free-flow sum are left out."""
    hours = (readings.where(F.col("free_flow_speed").isNotNull())
             .groupBy("location_id", F.date_trunc("hour", "poll_ts").alias("hour"))
             .agg(F.sum("speed").alias("speed"), F.sum("free_flow_speed").alias("free_flow")).where("free_flow > 0")
             .select("location_id", "hour", (F.col("speed") / F.col("free_flow")).alias("ratio"), F.hour("hour").alias("of_day")))
    usual = hours.groupBy("location_id", "of_day").agg(F.expr("percentile_disc(0.5) within group (order by ratio)").alias("usual"))
    return hours.join(usual, ["location_id", "of_day"]).select("location_id", "hour", (F.col("ratio") - F.col("usual")).alias("y"))


def lasting_changes(readings: DataFrame, min_hours: int = 24, penalty: float = 1.0) -> DataFrame:
    """One row per road and period of one speed level, with the change from the
    level before. A task holds one road's hours, however often it is polled."""

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        y, hours = rows["y"].to_numpy(), rows["hour"].to_numpy()
        edges = best_cuts(y, min_hours, penalty)
        spans = list(zip(edges[:-1], edges[1:]))
        levels = pd.Series([np.sort(y[a:b])[(b - a - 1) // 2] for a, b in spans])
        return pd.DataFrame({
            "location_id": rows["location_id"].iloc[0], "period_start": [hours[a] for a, _ in spans],
            "period_end": [hours[b - 1] + np.timedelta64(1, "h") for _, b in spans], "hours": [b - a for a, b in spans],
            "level": levels, "change": levels.diff()})

    return hourly_deviation(readings).groupBy("location_id").applyInPandas(periods, PERIODS).select(
        "location_id", "period_start", "period_end", "hours", "level", F.nanvl("change", F.lit(None)).alias("change"))
