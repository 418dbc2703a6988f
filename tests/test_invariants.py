"""Invariants that tie reports together and make reruns safe."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from turnstile.operators import attendance, billing, maintenance, revenue, tenants
from turnstile.plans import EXPORT_AS_OF
from turnstile.sources.tables import Tables


def test_daily_revenue_sums_to_month_total(spark, sf001):
    t = Tables(spark, sf001)
    month = {r.gym_id: r.total for r in revenue.revenue_by_method(t, EXPORT_AS_OF).collect()}
    days = {r.gym_id: r.s for r in revenue.daily_revenue(t, EXPORT_AS_OF).groupBy("gym_id").agg(F.sum("total").alias("s")).collect()}
    assert all(month[g] == days.get(g, Decimal("0.00")) for g in month) and sum(month.values()) > 0


def test_tenant_revenue_sums_to_platform_revenue(spark, sf001):
    t = Tables(spark, sf001)
    at = "2024-12-31T23:00:00+00:00"
    per_gym = sum(r.month_revenue for r in tenants.tenant_performance(t, at).collect())
    assert per_gym == tenants.platform_kpis(t, at).first().month_revenue > 0


def test_day_and_heatmap_counts_sum_to_checkins(spark, sf001):
    t = Tables(spark, sf001)
    kpis = {r.gym_id: r.checkins for r in attendance.attendance_kpis(t).collect()}
    days = {r.gym_id: r.n for r in attendance.attendance_by_day(t).groupBy("gym_id").agg(F.sum("checkins").alias("n")).collect()}
    cells = {r.gym_id: r.n for r in attendance.attendance_heatmap(t).groupBy("gym_id").agg(F.sum("checkins").alias("n")).collect()}
    assert all(kpis[g] == days.get(g, 0) == cells.get(g, 0) for g in kpis) and sum(kpis.values()) > 0


def test_admission_never_exceeds_seats(spark, sf001):
    t = Tables(spark, sf001)
    start = dt.datetime(2024, 12, 25, tzinfo=dt.timezone.utc)
    req = t.bookings.filter(F.col("created_at") >= F.lit(start)).select(
        F.col("id").alias("request_id"), F.col("created_at").alias("requested_at"), "gym_id", "user_id",
        "class_instance_id")
    before = t.bookings.filter(F.col("created_at") < F.lit(start))
    _, nxt = maintenance.admit_bookings(t, req, EXPORT_AS_OF, current=before)
    held = before.filter(F.col("status") == "confirmed").groupBy("class_instance_id").agg(F.count(F.lit(1)).alias("h"))
    confirmed = nxt.filter(F.col("status") == "confirmed").groupBy("class_instance_id").agg(F.count(F.lit(1)).alias("n"))
    caps = t.class_instances.select(F.col("id").alias("class_instance_id"), "max_capacity")
    rows = confirmed.join(caps, "class_instance_id").join(held, "class_instance_id", "left").collect()
    assert all(r.n <= max(r.max_capacity, r.h or 0) for r in rows)


def test_intent_sweep_and_settlement_reruns_change_nothing(spark, sf001):
    t = Tables(spark, sf001)
    changes, nxt = maintenance.expire_payment_intents(t, EXPORT_AS_OF)
    assert changes.count() > 0
    nxt = nxt.cache()
    again, _ = maintenance.expire_payment_intents(t.with_table("payment_intents", nxt), EXPORT_AS_OF)
    assert again.count() == 0
    approve = '{"transactionStatus":"Approved","statusCode":3,"transactionId":"tx-%d"}'
    open_intents = nxt.filter(F.col("status").isin("pending", "expired")).select(
        "id", "user_id", "client_transaction_id").collect()
    # made-up gateway confirmations, for the test
    conf = spark.createDataFrame(
        [(r.id, dt.datetime(2025, 1, 1, 0, 5, tzinfo=dt.timezone.utc), r.user_id, r.client_transaction_id,
          f"card-{r.user_id}", approve % r.id) for r in open_intents],
        "request_id long, requested_at timestamp, user_id long, client_transaction_id string, card_token string, "
        "response string")
    first = billing.settle_payment_intents(t.with_table("payment_intents", nxt), conf, EXPORT_AS_OF)
    assert {r.decision for r in first["decisions"].collect()} == {"completed"}
    t2 = (t.with_table("payment_intents", first["intents"].cache())
          .with_table("payments", t.payments.unionByName(first["payments"]).cache()))
    second = billing.settle_payment_intents(t2, conf, EXPORT_AS_OF)
    assert {r.decision for r in second["decisions"].collect()} == {"already_settled"}
    assert second["payments"].count() == 0
