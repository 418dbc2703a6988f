"""Monthly closing reports over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import closing
from turnstile.plans import EXPORT_AS_OF, tables


def deferred_revenue(spark: SparkSession, root: str) -> DataFrame:
    return closing.deferred_revenue(tables(spark, root), EXPORT_AS_OF)


def member_movements(spark: SparkSession, root: str) -> DataFrame:
    return closing.member_movements(tables(spark, root), EXPORT_AS_OF)
