"""Coaching content and notifications over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import accounts, content
from turnstile.plans import tables
from turnstile.session import new_run_dir
from turnstile.sources.sinks import write_table


def workout_calendar(spark: SparkSession, root: str) -> DataFrame:
    return content.workout_calendar(tables(spark, root), year=2024, month=12)


def training_assignments(spark: SparkSession, root: str) -> DataFrame:
    return content.training_assignments(tables(spark, root))


def notification_inbox(spark: SparkSession, root: str) -> DataFrame:
    return accounts.notification_inbox(tables(spark, root))


def workout_publishing(spark: SparkSession, root: str) -> DataFrame:
    out = content.publish_workouts(tables(spark, root))
    run = new_run_dir(spark, "workout_publishing")
    write_table(out["wods"], f"{run}/wods")
    write_table(out["refused"], f"{run}/refused_workouts")
    return out["published"]
