"""Jobs: idempotent reruns, restartable writes, admission order, cipher laws."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from tests.tiny import tables
from turnstile.operators import maintenance
from turnstile.plans import EXPORT_AS_OF
from turnstile.sources import schemas
from turnstile.sources.sinks import append_new
from turnstile.sources.tables import Tables

D = dt.date


def TS(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def test_nightly_expiry_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    changes, nxt = maintenance.expire_memberships(t, EXPORT_AS_OF)
    assert changes.count() > 0
    nxt = nxt.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else nxt.cache()
    again, _ = maintenance.expire_memberships(t.with_table("memberships", nxt), EXPORT_AS_OF)
    assert again.count() == 0
    assert nxt.count() == t.memberships.count()


def test_expiry_boundaries(spark):
    rows = [{"id": i, "user_id": i, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 1, 1),
             "end_date": e, "status": "active"} for i, e in enumerate([D(2024, 3, 29), D(2024, 3, 30), D(2024, 4, 6)])]
    t = tables(spark, gyms=[{"id": 1, "slug": "a", "name": "a", "timezone": "America/Guayaquil"}], memberships=rows)
    changes, _ = maintenance.expire_memberships(t, "2024-03-30T18:00:00")
    assert [r.membership_id for r in changes.collect()] == [0]


def test_intent_expiry_is_strictly_older_than_fifteen_minutes(spark):
    t = tables(spark, payment_intents=[
        {"id": 1, "client_transaction_id": "a", "user_id": 1, "gym_id": 1, "membership_type_id": 1,
         "amount": Decimal("1"), "status": "pending", "created_at": TS("2024-03-30T17:45:00")},
        {"id": 2, "client_transaction_id": "b", "user_id": 1, "gym_id": 1, "membership_type_id": 1,
         "amount": Decimal("1"), "status": "pending", "created_at": TS("2024-03-30T17:44:59")}])
    changes, _ = maintenance.expire_payment_intents(t, "2024-03-30T18:00:00")
    assert [r.intent_id for r in changes.collect()] == [2]


def test_reminders_and_calendar_add_nothing_on_rerun(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-")
    first = append_new(maintenance.expiry_reminders(t, EXPORT_AS_OF), f"{out}/notifications", ["notification_id"])
    second = append_new(maintenance.expiry_reminders(t, EXPORT_AS_OF), f"{out}/notifications", ["notification_id"])
    assert first.count() > 0 and second.count() == 0
    gen = maintenance.generate_class_instances(t, EXPORT_AS_OF)
    added = append_new(gen, f"{out}/classes", ["class_id"])
    assert added.count() == gen.count() and append_new(gen, f"{out}/classes", ["class_id"]).count() == 0
    nxt = t.class_instances.unionByName(maintenance.class_rows(added))
    assert maintenance.generate_class_instances(t.with_table("class_instances", nxt), EXPORT_AS_OF).count() == 0


def _admission_tables(spark, capacity=2):
    gyms = [{"id": 1, "slug": "a", "name": "a", "timezone": "America/Guayaquil"}]
    ci = [{"id": 10, "gym_id": 1, "schedule_id": 1, "session_id": 1, "class_date": D(2024, 4, 1), "start_time": 0,
           "end_time": 1, "max_capacity": capacity, "status": "scheduled"}]
    ms = [{"id": u, "user_id": u, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 1, 1),
           "end_date": D(2024, 3, 1) if u == 1 else D(2024, 5, 1), "status": "active"} for u in (1, 2, 3, 4)]
    held = [{"id": 99, "gym_id": 1, "user_id": 4, "class_instance_id": 10, "status": "confirmed"}]
    return tables(spark, gyms=gyms, class_instances=ci, memberships=ms, bookings=held)


def test_admission_in_request_order(spark):
    t = _admission_tables(spark)
    req = spark.createDataFrame(
        [(1, TS("2024-03-30T10:00:00"), 1, 1, 10), (2, TS("2024-03-30T10:01:00"), 1, 2, 10),
         (3, TS("2024-03-30T10:02:00"), 1, 3, 10), (4, TS("2024-03-30T10:03:00"), 1, 2, 10),
         (5, TS("2024-03-30T10:04:00"), 1, 2, 11)],
        "request_id long, requested_at timestamp, gym_id long, user_id long, class_instance_id long")
    decisions, nxt = maintenance.admit_bookings(t, req, "2024-03-30T18:00:00")
    got = {r.request_id: r.decision for r in decisions.collect()}
    assert got == {1: "no_membership", 2: "admitted", 3: "full", 4: "full", 5: "no_class"}
    confirmed = nxt.filter(F.col("status") == "confirmed").groupBy("class_instance_id").count().collect()
    assert [(r.class_instance_id, r["count"]) for r in confirmed] == [(10, 2)]


def _one_by_one(requests, live, classes, taken, holders):
    """Reference: process requests one at a time in (requested_at, request_id) order."""
    seats = {c: cap - taken.get(c, 0) for c, (cap, _, _) in classes.items()}
    holding = set(holders)
    out = {}
    for rid, at, gym, user, cls in sorted(requests, key=lambda r: (r[1], r[0])):
        info = classes.get(cls)
        if info is None or (info[1], user) not in live:
            out[rid] = "no_membership"
        elif info[2] == "cancelled":
            out[rid] = "no_class"
        elif seats[cls] <= 0:
            out[rid] = "full"
        elif (cls, user) in holding:
            out[rid] = "duplicate"
        else:
            out[rid] = "admitted"
            seats[cls] -= 1
            holding.add((cls, user))
    return out


def test_admission_matches_one_by_one_processing(spark, sf001):
    t = Tables(spark, sf001)
    start = TS("2024-12-25T00:00:00")
    req = t.bookings.filter((F.col("created_at") >= start) & (F.col("created_at") < TS(EXPORT_AS_OF[:19])))
    req = req.select(F.col("id").alias("request_id"), F.col("created_at").alias("requested_at"), "gym_id", "user_id",
                     "class_instance_id")
    before = t.bookings.filter(F.col("created_at") < start)
    decisions, _ = maintenance.admit_bookings(t, req, EXPORT_AS_OF, current=before)
    got = {r.request_id: r.decision for r in decisions.collect()}
    from turnstile.operators import common
    live = {(r.gym_id, r.user_id) for r in common.live_memberships(t, EXPORT_AS_OF).select("gym_id", "user_id").collect()}
    classes = {r.id: (r.max_capacity, r.gym_id, r.status) for r in t.class_instances.collect()}
    classes3 = {k: (v[0], v[1]) for k, v in classes.items()}
    held = before.filter(F.col("status") == "confirmed").collect()
    taken = {}
    for r in held:
        taken[r.class_instance_id] = taken.get(r.class_instance_id, 0) + 1
    rows = [tuple(r) for r in req.collect()]
    want = _one_by_one(rows, live, {k: (v[0], v[1], classes[k][2]) for k, v in classes3.items()}, taken,
                       [(r.class_instance_id, r.user_id) for r in held])
    assert len(rows) > 50 and got == want


def test_declared_schemas_cover_every_column(spark, sf001):
    for name in schemas.RAW_TABLES:
        assert Tables(spark, sf001)[name].columns == schemas.columns(name)
