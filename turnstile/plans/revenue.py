"""Revenue reports over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import revenue
from turnstile.plans import EXPORT_AS_OF, tables
from turnstile.session import new_run_dir


def revenue_by_method(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_method(tables(spark, root), EXPORT_AS_OF, period="month")


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue(tables(spark, root), EXPORT_AS_OF)


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.weekly_revenue(tables(spark, root), EXPORT_AS_OF)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_method_mix(tables(spark, root), "2024-12-31T23:00:00+00:00")


def takings_today(spark: SparkSession, root: str) -> DataFrame:
    return revenue.takings_today(tables(spark, root), EXPORT_AS_OF)


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_growth(tables(spark, root), EXPORT_AS_OF)


def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_ledger(tables(spark, root), "2024-10-01", "2024-12-31", method=None,
                                  status="pagado")


def approx_payment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_payment_quantiles(tables(spark, root))


def revenue_report_export(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return revenue.export_revenue_report(t, EXPORT_AS_OF, new_run_dir(spark, "revenue_report_export"))


def platform_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.platform_daily_revenue(tables(spark, root), EXPORT_AS_OF, days=30)


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_plan(tables(spark, root))
