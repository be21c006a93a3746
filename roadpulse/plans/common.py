"""Inputs most plans share: the classified responses and the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse import session
from roadpulse.operators import responses as resp
from roadpulse.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, root)


def classified(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return resp.classify(t.flow_responses, t.road_points)


def readings(spark: SparkSession, root: str) -> DataFrame:
    return resp.readings(classified(spark, root))


def rejects(spark: SparkSession, root: str) -> DataFrame:
    return resp.rejects(classified(spark, root))
