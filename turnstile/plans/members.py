"""Member reports over a whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import members
from turnstile.plans import EXPORT_AS_OF, tables


def client_list(spark: SparkSession, root: str) -> DataFrame:
    return members.client_list(tables(spark, root))


def active_membership(spark: SparkSession, root: str) -> DataFrame:
    return members.active_membership(tables(spark, root), EXPORT_AS_OF)


def member_roster(spark: SparkSession, root: str) -> DataFrame:
    return members.member_roster(tables(spark, root), EXPORT_AS_OF)


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    return members.membership_history(tables(spark, root))


def latest_membership(spark: SparkSession, root: str) -> DataFrame:
    return members.latest_membership(tables(spark, root), EXPORT_AS_OF, state="expired")


def display_membership(spark: SparkSession, root: str) -> DataFrame:
    return members.display_membership(tables(spark, root), EXPORT_AS_OF)


def expiring_memberships(spark: SparkSession, root: str) -> DataFrame:
    return members.expiring_memberships(tables(spark, root), EXPORT_AS_OF, days=7)


def member_search(spark: SparkSession, root: str) -> DataFrame:
    return members.member_search(tables(spark, root), "ar", include_email=True)


def birthdays(spark: SparkSession, root: str) -> DataFrame:
    return members.birthdays(tables(spark, root), EXPORT_AS_OF, window="week")


def membership_ledger(spark: SparkSession, root: str) -> DataFrame:
    return members.membership_ledger(tables(spark, root))


def memberships_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return members.memberships_by_plan(tables(spark, root))


def daily_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return members.daily_subscriptions(tables(spark, root), EXPORT_AS_OF)


def membership_state_filter(spark: SparkSession, root: str) -> DataFrame:
    return members.membership_state_filter(tables(spark, root), EXPORT_AS_OF, state="expiring")


def membership_terms(spark: SparkSession, root: str) -> DataFrame:
    return members.membership_terms(tables(spark, root))


def autopay_status(spark: SparkSession, root: str) -> DataFrame:
    return members.autopay_status(tables(spark, root))


def member_roster_pages(spark: SparkSession, root: str) -> DataFrame:
    return members.member_roster_pages(tables(spark, root), page_size=50)
