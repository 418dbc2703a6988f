"""Member analytics over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import analytics
from turnstile.plans import EXPORT_AS_OF, tables


def membership_spells(spark: SparkSession, root: str) -> DataFrame:
    return analytics.membership_spells(tables(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.retention_cohorts(tables(spark, root))


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    scores, _ = analytics.churn_risk_scores(tables(spark, root), EXPORT_AS_OF)
    return scores


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.member_lifetime_value(tables(spark, root))
