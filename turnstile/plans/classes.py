"""Class and booking reports over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import classes
from turnstile.plans import EXPORT_AS_OF, tables


def class_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_occupancy(tables(spark, root), class_date=None)


def instructor_day_load(spark: SparkSession, root: str) -> DataFrame:
    return classes.instructor_day_load(tables(spark, root), "2024-12-31T15:00:00+00:00")


def class_attendee_lists(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_attendee_lists(tables(spark, root), class_date=None)


def weekly_timetable(spark: SparkSession, root: str) -> DataFrame:
    return classes.weekly_timetable(tables(spark, root))


def class_roster(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_roster(tables(spark, root), include_cancelled=False)


def upcoming_classes(spark: SparkSession, root: str) -> DataFrame:
    return classes.upcoming_classes(tables(spark, root), EXPORT_AS_OF)


def booking_timeline(spark: SparkSession, root: str) -> DataFrame:
    return classes.booking_timeline(tables(spark, root), EXPORT_AS_OF)


def member_recent_activity(spark: SparkSession, root: str) -> DataFrame:
    return classes.member_recent_activity(tables(spark, root))


def no_show_rates(spark: SparkSession, root: str) -> DataFrame:
    return classes.no_show_rates(tables(spark, root))


def class_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_fill_rates(tables(spark, root), EXPORT_AS_OF, days=90)


def coach_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return classes.coach_utilisation(tables(spark, root), EXPORT_AS_OF)
