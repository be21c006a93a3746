"""Lines of the old units' CSV history files, parsed into typed readings.

A record is exactly five fields split at commas outside double quotes; a
quoted field loses its outer quotes and has doubled quotes made single.
Header lines and empty lines are neither readings nor rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HEADER = "timestamp,location_name,coordinates,speed,vehicle_count"
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
RECORD = "^" + ",".join([_FIELD] * 5) + r"\z"
TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
SPEED = r"^-?\d+(\.0+)?\z"
COUNT = r"^\d+\z"


def unquote(field: Column) -> Column:
    return F.when(field.startswith('"'), F.regexp_replace(
        F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``kind`` ('skip', 'reading' or 'reject') and typed fields."""
    line = F.col("line")
    fields = [unquote(F.regexp_extract(line, RECORD, i)) for i in range(1, 6)]
    rows = (lines.withColumn("_m", line.rlike(RECORD))
            .select("file_name", "line_no", "line", "_m", *[f.alias(f"_f{i}") for i, f in enumerate(fields)]))
    ts = F.when(F.col("_f0").rlike(TS), F.expr("try_cast(_f0 as timestamp)"))
    speed = F.when(F.col("_f3").rlike(SPEED), F.expr("try_cast(regexp_extract(_f3, '^(-?[0-9]+)', 1) as bigint)"))
    count = F.when(F.col("_f4").rlike(COUNT), F.expr("try_cast(_f4 as bigint)"))
    typed = rows.select("file_name", "line_no", "line", "_m", ts.alias("timestamp"),
                        F.col("_f1").alias("location_name"), F.col("_f2").alias("coordinates"),
                        speed.alias("speed"), count.alias("vehicle_count"))
    valid = (F.col("_m") & F.col("timestamp").isNotNull() & (F.length("location_name") > 0)
             & (F.length("coordinates") > 0) & F.col("speed").isNotNull() & F.col("vehicle_count").isNotNull())
    kind = (F.when((F.col("line") == HEADER) | (F.col("line") == ""), F.lit("skip"))
            .when(valid, F.lit("reading")).otherwise(F.lit("reject")))
    return typed.withColumn("kind", kind).drop("_m")


def legacy_readings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "reading").select(
        "file_name", "line_no", "timestamp", "location_name", "coordinates", "speed", "vehicle_count")


def legacy_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "reject").select("file_name", "line_no", "line")
