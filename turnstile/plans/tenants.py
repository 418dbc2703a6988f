"""Tenant dashboards, platform figures, quotas, catalogues and staff reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import staff, tenants
from turnstile.plans import EXPORT_AS_OF, tables


def front_desk_kpis(spark: SparkSession, root: str) -> DataFrame:
    return tenants.front_desk_kpis(tables(spark, root), EXPORT_AS_OF)


def platform_kpis(spark: SparkSession, root: str) -> DataFrame:
    return tenants.platform_kpis(tables(spark, root), "2024-12-31T23:00:00+00:00")


def tenant_overview(spark: SparkSession, root: str) -> DataFrame:
    return tenants.tenant_overview(tables(spark, root), EXPORT_AS_OF)


def tenant_performance(spark: SparkSession, root: str) -> DataFrame:
    return tenants.tenant_performance(tables(spark, root), "2024-12-31T23:00:00+00:00")


def tenant_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return tenants.tenant_subscriptions(tables(spark, root), EXPORT_AS_OF)


def plan_usage(spark: SparkSession, root: str) -> DataFrame:
    return tenants.plan_usage(tables(spark, root))


def admin_kpis(spark: SparkSession, root: str) -> DataFrame:
    return tenants.admin_kpis(tables(spark, root), EXPORT_AS_OF)


def tenant_scope(spark: SparkSession, root: str) -> DataFrame:
    return tenants.tenant_scope(tables(spark, root), slugs=None)


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    return tenants.catalog_listing(tables(spark, root), "public")


def primary_role(spark: SparkSession, root: str) -> DataFrame:
    return staff.primary_role(tables(spark, root))


def staff_roster(spark: SparkSession, root: str) -> DataFrame:
    return staff.staff_roster(tables(spark, root), EXPORT_AS_OF)


def instructor_roster(spark: SparkSession, root: str) -> DataFrame:
    return staff.instructor_roster(tables(spark, root), EXPORT_AS_OF)


def access_matrix(spark: SparkSession, root: str) -> DataFrame:
    return staff.access_matrix(tables(spark, root))


def admin_roster(spark: SparkSession, root: str) -> DataFrame:
    return staff.admin_roster(tables(spark, root))
