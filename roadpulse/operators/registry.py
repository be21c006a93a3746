"""The road-point registry: validation, change-feed merge, dated versions
and the as-of join of readings to the version in force.

The registry and its change feed are dimensions (hundreds of rows per unit of
scale), so per-point windows over them are cheap; readings only ever meet
them through size-checked broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.responses import dedupe_by


def untidy_name(name: Column) -> Column:
    return name.rlike(rf"(?U)^\s|\s$") | name.contains("  ")


def name_key(name: Column) -> Column:
    """Name compared after trimming, collapsing inner white space and
    case-folding: upper case then lower case folds forms such as the sharp s
    and ligatures. The empty concat keeps the optimizer from collapsing
    lower(upper(x)) into lower(x), which would skip that folding."""
    collapsed = F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(F.concat(F.upper(collapsed), F.lit("")))


def registry_issues(points: DataFrame) -> DataFrame:
    """One row per point and issue; the registry itself is left unchanged."""
    keyed = points.withColumn("_key", name_key(F.col("name")))
    dup_keys = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    flagged = keyed.join(dup_keys, "_key", "left")
    issues = F.array_compact(F.array(
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null_coords")),
        F.when((F.abs("lat") < 1) & (F.abs("lon") < 1), F.lit("near_zero")),
        F.when(untidy_name(F.col("name")), F.lit("untidy_name")),
        F.when(F.col("_c").isNotNull(), F.lit("duplicate_name"))))
    return flagged.select("location_id", F.explode(issues).alias("issue"), "name")


APPLY_OPS = ("insert", "update")
DELETE_OP = "delete"


def clean_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes with the op normalised; unknown ops are not applied."""
    return (dedupe_by(changes, "change_id")
            .withColumn("op", F.lower(F.trim("op")))
            .where(F.col("op").isin(*APPLY_OPS, DELETE_OP)))


def current_registry(points: DataFrame, changes: DataFrame) -> DataFrame:
    """Registry after applying the change feed in (changed_ts, change_id) order.

    Every change sets or removes the whole state of its point, so the last
    change of a point decides its final state.
    """
    last = (clean_changes(changes).groupBy("location_id")
            .agg(F.max_by(F.struct("op", "name", "lat", "lon", "district", "changed_ts"),
                          F.struct("changed_ts", "change_id")).alias("_c")))
    base = points.select("location_id", "name", "lat", "lon", "district", "frc", "segment_m", "installed_ts")
    merged = base.join(last, "location_id", "full_outer")
    changed = F.col("_c").isNotNull()
    present = (~changed & F.col("installed_ts").isNotNull()) | F.col("_c.op").isin(*APPLY_OPS)

    def pick(c: str) -> Column:
        return F.when(changed, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c)

    return merged.where(present).select(
        "location_id", pick("name"), pick("lat"), pick("lon"), pick("district"), "frc", "segment_m",
        F.when(changed, F.col("_c.changed_ts")).otherwise(F.col("installed_ts")).alias("updated_ts"))


def registry_versions(points: DataFrame, changes: DataFrame) -> DataFrame:
    """The history with the change that made each version (null: the snapshot)."""
    snap = points.select("location_id", F.lit(0).alias("_src"), F.col("installed_ts").alias("_ts"),
                         F.lit(None).cast("long").alias("change_id"), F.lit("snapshot").alias("op"),
                         "name", "lat", "lon", "district")
    ch = clean_changes(changes).select("location_id", F.lit(1).alias("_src"), F.col("changed_ts").alias("_ts"),
                                       "change_id", "op", "name", "lat", "lon", "district")
    events = snap.unionByName(ch)
    w = Window.partitionBy("location_id").orderBy("_src", "_ts", "change_id")
    with_next = events.withColumn("valid_to", F.lead("_ts").over(w))
    starts = with_next.where(F.col("op") != DELETE_OP)
    wv = Window.partitionBy("location_id").orderBy("_src", "_ts", "change_id")
    return starts.select(
        "location_id", F.row_number().over(wv).cast("int").alias("version"), "name", "lat", "lon", "district",
        F.col("_ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), "change_id")


def registry_history(points: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions of each point: version 1 from the snapshot, then one per
    insert or update; a version ends at the point's next change of any kind."""
    return registry_versions(points, changes).drop("change_id")


def in_force(facts: DataFrame, versions: DataFrame, at: str, columns: dict[str, str]) -> DataFrame:
    """As-of join: each fact with the named ``columns`` (new name: column) of its
    point's version in force at the time ``at``, null where there is none.

    Versions of a point are consecutive half-open intervals, so at most one
    qualifies; the versions are a dimension and are broadcast when proven small.
    """
    v = versions.select(F.col("location_id").alias("_loc"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                        *[F.col(c).alias(name) for name, c in columns.items()])
    holds = ((F.col("location_id") == F.col("_loc")) & (F.col("_from") <= F.col(at))
             & (F.col("_to").isNull() | (F.col(at) < F.col("_to"))))
    return join_dimension(facts, v, holds, "left").drop("_loc", "_from", "_to")


def readings_with_version(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading with the version of its point in force at its poll time."""
    return in_force(readings.select("msg_id", "location_id", "poll_ts", "speed"), history, "poll_ts",
                    {"version": "version", "name_then": "name", "district_then": "district"})
