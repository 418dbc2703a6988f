"""Check-in reports over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import attendance
from turnstile.plans import EXPORT_AS_OF, tables

# Inclusive local date range the check-in reports cover by default: the export's last quarter.
DATE_FROM, DATE_TO = "2024-10-01", "2024-12-31"


def attendance_kpis(spark: SparkSession, root: str) -> DataFrame:
    return attendance.attendance_kpis(tables(spark, root), DATE_FROM, DATE_TO)


def attendance_by_day(spark: SparkSession, root: str) -> DataFrame:
    return attendance.attendance_by_day(tables(spark, root), None, None)


def attendance_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return attendance.attendance_heatmap(tables(spark, root), None, None)


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return attendance.peak_hour(tables(spark, root), DATE_FROM, DATE_TO)


def recent_checkins(spark: SparkSession, root: str) -> DataFrame:
    return attendance.recent_checkins(tables(spark, root), "2024-12-31T22:00:00+00:00", n=20)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return attendance.approx_daily_visitors(tables(spark, root))


def member_visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    return attendance.member_visit_frequency(tables(spark, root), EXPORT_AS_OF)
