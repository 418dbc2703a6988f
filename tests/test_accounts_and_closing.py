"""Linked accounts, pseudonyms, checkouts, closing reports and database ranges on small hand-built tables."""

import datetime as dt
import itertools
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tiny import frame, tables
from turnstile.operators import billing, closing, export, linking
from turnstile.sources import schemas
from turnstile.sources.tables import range_predicates
from turnstile.streaming import streams

D = dt.date
GYM = {"id": 1, "slug": "a", "name": "a", "timezone": "UTC", "is_active": True}


def at(*when):
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def user(id, **more):
    return {"id": id, "cedula": str(id), "name": f"n{id}", **more}


def test_links_carry_over_long_chains(spark):
    # made-up contacts: person i shares a phone with i + 1 if i is even, else an e-mail
    chain = [user(i, phone=f"+593 9{i // 2:08d}", email=f" Box{(i + 1) // 2}@x.test\t") for i in range(1, 40)]
    chain[20]["lost_recurring_discount"] = True
    alone = [user(100, phone="1234"), user(101, phone="1234"), user(102, email=" "), user(103, email=""), user(104)]
    pair = [user(200, phone="0987654321"), user(201, phone="987-654-321", email="BOX@y.test")]
    got = linking.linked_accounts(tables(spark, users=chain + alone + pair)).collect()
    assert {r.user_id: (r.group_id, r.group_size, r.lost_discount) for r in got} == {
        **{i: (1, 39, True) for i in range(1, 40)}, 200: (200, 2, False), 201: (200, 2, False)}


def test_pseudonyms_join_and_hide(spark):
    t = tables(spark, gyms=[GYM], users=[user(i, email="secret-mail", birth_date=D(1990, 5, 1)) for i in (-5, 1, 2**62)],
               payments=[{"id": 1, "gym_id": 1, "user_id": 2**62, "amount": Decimal("1"), "method": "efectivo",
                          "registered_by": None, "notes": "secret-note"}],
               attendance=[{"id": 1, "gym_id": 1, "user_id": 1, "validated_by": -5}] * 2)
    out, again, other = (export.pseudonymised_tables(t, s) for s in (b"one", b"one", b"two"))
    assert set(out) == set(schemas.RAW_TABLES)
    keys = [r.person_key for r in out["users"].orderBy("created_at", "person_key").collect()]
    assert len(set(keys)) == 3 and sorted(keys) == sorted(r.person_key for r in again["users"].collect())
    assert not set(keys) & {r.person_key for r in other["users"].collect()}
    assert out["payments"].first().user_id in keys and out["payments"].first().registered_by is None
    assert out["attendance"].count() == 2 and out["attendance"].first().validated_by in keys
    assert not any("secret" in str(r) for df in out.values() for r in df.collect())


def test_checkout_decisions_and_prices(spark):
    gyms = [{**GYM, "payphone_enabled": True, "payphone_token": "made up", "payphone_store_id": "s"},
            {**GYM, "id": 2, "payphone_enabled": True, "payphone_token": "", "payphone_store_id": "s"}, {**GYM, "id": 3}]
    plan = {"gym_id": 1, "name": "p", "duration_value": 1, "duration_unit": "months", "price": Decimal("10.01")}
    t = tables(spark, gyms=gyms, users=[user(1), user(2, lost_recurring_discount=True)], membership_types=[
        {**plan, "id": 1, "is_active": True, "recurring_discount": Decimal("12.50")}, {**plan, "id": 2, "is_active": None}])
    req = spark.createDataFrame([(1, 1, 1, 1, True), (2, 2, 1, 1, True), (3, 1, 1, 1, False), (4, 1, 1, 2, True),
                                 (5, 1, 2, 1, True), (6, 1, 3, 1, True), (7, 1, 9, 1, None)],
                                "request_id long, user_id long, gym_id long, plan_id long, recurring boolean")
    decisions, intents = billing.open_checkouts(t, req, "2025-01-01")
    rows = {r.request_id: (r.decision, r.charged_cents) for r in decisions.collect()}
    assert rows == {1: ("created", 876), 2: ("created", 1001), 3: ("created", 1001), 4: ("no_plan", None),
                    5: ("no_credentials", None), 6: ("gateway_off", None), 7: ("gateway_off", None)}
    made = intents.collect()
    assert len({r.client_transaction_id for r in made}) == 3 and all(len(r.client_transaction_id) <= 50 for r in made)
    assert {(r.status, r.amount) for r in made} == {("pending", Decimal("10.01"))}


def test_revenue_is_earned_over_the_term(spark):
    pay = {"gym_id": 1, "user_id": 1, "method": "efectivo", "status": "pagado"}
    term = {"user_id": 1, "gym_id": 1, "membership_type_id": 1, "status": "cancelled"}
    t = tables(spark, gyms=[GYM], memberships=[
        {**term, "id": 1, "start_date": D(2024, 1, 31), "end_date": D(2024, 3, 1)},
        {**term, "id": 2, "start_date": D(2024, 5, 2), "end_date": D(2024, 5, 1)}], payments=[
        {**pay, "id": 1, "membership_id": 1, "amount": Decimal("31.00"), "created_at": at(2024, 2, 10)},
        {**pay, "id": 2, "membership_id": 2, "amount": Decimal("5.00"), "created_at": at(2024, 5, 3)},
        {**pay, "id": 3, "membership_id": 1, "amount": Decimal("-0.31"), "created_at": at(2024, 1, 1)},
        {**pay, "id": 4, "amount": Decimal("9.00"), "created_at": at(2024, 5, 21)}])
    got = [tuple(map(str, r[1:])) for r in closing.deferred_revenue(t, "2024-05-20").orderBy("month").collect()]
    assert got == [("2024-01-01", "-0.31", "-0.01", "-0.30"), ("2024-02-01", "31.00", "29.71", "0.99"),
                   ("2024-03-01", "0.00", "0.99", "0.00"), ("2024-04-01", "0.00", "0.00", "0.00"),
                   ("2024-05-01", "5.00", "5.00", "0.00")]


def test_members_join_leave_and_return(spark):
    term = {"gym_id": 1, "membership_type_id": 1, "status": "expired"}
    spans = [(1, D(2024, 1, 5), D(2024, 2, 28)), (1, D(2024, 4, 1), D(2024, 4, 30)), (2, D(2024, 1, 1), D(2024, 1, 9)),
             (2, D(2024, 2, 9), D(2123, 2, 9)), (2, D(2024, 2, 9), D(2024, 3, 9))]
    t = tables(spark, gyms=[GYM], memberships=[{**term, "id": i, "user_id": u, "start_date": s, "end_date": e}
                                               for i, (u, s, e) in enumerate(spans)])
    got = [tuple(r[2:]) for r in closing.member_movements(t, "2024-05-20").orderBy("month").collect()]
    assert got == [(0, 1, 0, 0, 1), (1, 0, 1, 1, 1), (1, 0, 0, 0, 1), (1, 0, 1, 0, 2)]


def test_class_seats_do_not_depend_on_arrival(spark):
    booking = {"gym_id": 1, "user_id": 1}
    changes = [{**booking, "id": i, "class_instance_id": k, "status": s, "updated_at": u} for i, k, s, u in (
        (1, 1, "confirmed", None), (1, 1, "cancelled", at(2024, 1, 2)), (1, 1, "confirmed", at(2024, 1, 1)),
        (2, 1, "confirmed", at(2023, 1, 1)), (3, 2, "no_show", None), (4, 9, "confirmed", None))] * 2
    times = {"class_date": D(2024, 1, 1), "start_time": 0, "end_time": 1, "max_capacity": 5, "schedule_id": 1, "session_id": 1}
    t = tables(spark, class_instances=[{"id": i, "gym_id": 1, **times} for i in (1, 2, 3)])
    random.Random(3).shuffle(changes)
    work = tempfile.mkdtemp(prefix="run-")
    for part in range(4):  # the stream stops and starts again after each file
        frame(spark, "bookings", changes[part::4]).coalesce(1).write.mode("append").parquet(os.path.join(work, "in"))
        source = streams.table_stream(spark, os.path.join(work, "in"), "bookings", 1)
        streams.start_class_occupancy(source, f"{work}/out", f"{work}/checkpoint", available_now=True).awaitTermination()
    assert {r.class_instance_id: r.confirmed for r in streams.class_occupancy_result(t, f"{work}/out").collect()} == {1: 1, 2: 0}


def test_database_ranges_match_every_row_once(spark):
    ids = spark.createDataFrame([(i,) for i in [None, -3, 0, 5, 6, 2**40, 2**62]], "id long")
    for starts in ([], [5], [0, 5, 2**40]):
        reads = [ids.filter(F.expr(p)).collect() for p in range_predicates("id", starts)]
        assert len(reads) == len(starts) + 1 and all(reads)
        assert sorted(str(r.id) for r in itertools.chain(*reads)) == sorted(str(r.id) for r in ids.collect())
