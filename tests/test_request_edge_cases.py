"""Hand-worked cases for the request-driven jobs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tiny import tables
from turnstile.operators import billing, changes, maintenance, tenants
from turnstile.sources import schemas
from turnstile.sources.tables import Tables

D = dt.date


def TS(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


GYM = {"id": 1, "slug": "a", "name": "A", "timezone": "America/Guayaquil", "is_active": True}


def test_coach_marks_allowed_up_to_one_hour_after_start(spark):
    # class at 07:00 local Guayaquil (12:00 UTC)
    t = tables(spark, gyms=[GYM],
               class_instances=[{"id": 5, "gym_id": 1, "schedule_id": 1, "session_id": 1, "class_date": D(2024, 3, 30),
                                 "start_time": 7 * 3600, "end_time": 8 * 3600, "max_capacity": 9}],
               bookings=[{"id": b, "gym_id": 1, "user_id": b, "class_instance_id": 5, "status": "confirmed"} for b in (1, 2)])
    marks = spark.createDataFrame(
        [(1, TS("2024-03-30T13:00:00"), 9, "instructor", 1, True), (2, TS("2024-03-30T13:00:01"), 9, "instructor", 2, True),
         (3, TS("2024-03-31T13:00:01"), 8, "admin", 2, False)],
        "request_id long, requested_at timestamp, actor_id long, actor_role string, booking_id long, attended boolean")
    decisions, nxt = changes.mark_attendance(t, marks, "2024-03-31T18:00:00")
    assert {r.request_id: r.decision for r in decisions.collect()} == {1: "marked", 2: "outside_window", 3: "marked"}
    assert {r.id: r.status for r in nxt.collect()} == {1: "attended", 2: "no_show"}


def test_booking_cancellation_must_precede_start(spark):
    t = tables(spark, gyms=[GYM],
               class_instances=[{"id": 5, "gym_id": 1, "schedule_id": 1, "session_id": 1, "class_date": D(2024, 3, 30),
                                 "start_time": 7 * 3600, "end_time": 8 * 3600, "max_capacity": 9}],
               bookings=[{"id": b, "gym_id": 1, "user_id": b, "class_instance_id": 5, "status": "confirmed"} for b in (1, 2, 3)])
    req = spark.createDataFrame(
        [(1, TS("2024-03-30T11:59:59"), 1, 1), (2, TS("2024-03-30T12:00:00"), 2, 2), (3, TS("2024-03-30T10:00:00"), 1, 3)],
        "request_id long, requested_at timestamp, user_id long, booking_id long")
    decisions, _ = changes.cancel_bookings(t, req, "2024-03-30T18:00:00")
    assert {r.request_id: r.decision for r in decisions.collect()} == {1: "cancelled", 2: "too_late", 3: "not_owner"}


def test_replayed_approval_on_expired_intent_posts_once(spark):
    t = tables(spark, gyms=[GYM],
               users=[{"id": 7, "cedula": "7", "name": "x", "payphone_consent_signed": True}],
               membership_types=[{"id": 3, "gym_id": 1, "name": "Mes", "duration_value": 1, "duration_unit": "months",
                                  "price": Decimal("35.00")}],
               payment_intents=[{"id": 1, "client_transaction_id": "ct-1", "user_id": 7, "gym_id": 1, "membership_type_id": 3,
                                 "amount": Decimal("35.00"), "status": "expired", "created_at": TS("2024-03-30T10:00:00")}])
    # made-up gateway answers, for the test
    resp = '{"transactionStatus":"Approved","statusCode":3,"transactionId":"tx-9"}'
    conf = spark.createDataFrame([(1, TS("2024-03-30T11:00:00"), 7, "ct-1", "card-7", resp),
                                  (2, TS("2024-03-30T11:01:00"), 7, "ct-1", "card-7", resp)],
                                 "request_id long, requested_at timestamp, user_id long, client_transaction_id string, "
                                 "card_token string, response string")
    out = billing.settle_payment_intents(t, conf, "2024-03-30T18:00:00")
    assert {r.request_id: r.decision for r in out["decisions"].collect()} == {1: "completed", 2: "already_settled"}
    assert out["payments"].count() == 1 and out["memberships"].filter(F.col("status") == "active").count() == 1
    assert out["intents"].first().status == "completed"
    user = out["users"].first()
    assert user.payphone_token == "card-7" and user.lost_recurring_discount is False


def test_third_declined_renewal_stops_auto_renew(spark):
    t = tables(spark, gyms=[GYM], users=[{"id": 7, "cedula": "7", "name": "x"}],
               memberships=[{"id": 4, "user_id": 7, "gym_id": 1, "membership_type_id": 3, "start_date": D(2024, 2, 1),
                             "end_date": D(2024, 3, 1), "status": "active", "auto_renew": True,
                             "recurring_failed_attempts": 2}])
    outcomes = spark.createDataFrame([(4, '{"status":"Declined","statusCode":2}')], "membership_id long, response string")
    out = billing.apply_renewal_outcomes(t, outcomes, "2024-03-02T13:00:00")
    m = out["memberships"].first()
    assert (m.recurring_failed_attempts, m.auto_renew) == (3, False)
    assert out["users"].first().lost_recurring_discount is True


def test_replayed_renewal_outcome_posts_nothing(spark):
    t = tables(spark, gyms=[GYM], users=[{"id": 7, "cedula": "7", "name": "x"}],
               membership_types=[{"id": 3, "gym_id": 1, "name": "Mes", "duration_value": 1, "duration_unit": "months",
                                  "price": Decimal("35.00")}],
               memberships=[{"id": i, "user_id": 7, "gym_id": 1, "membership_type_id": 3, "start_date": D(2024, 2, 1),
                             "end_date": D(2024, 3, 1), "status": "active", "auto_renew": True} for i in (4, 5)])
    # made-up gateway answers, for the test
    yes, no = '{"status":"Approved","statusCode":3,"transactionId":"tx-1"}', '{"status":"Declined","statusCode":2}'
    outcomes = spark.createDataFrame([(4, no), (4, yes), (5, no)], "membership_id long, response string")
    first = billing.apply_renewal_outcomes(t, outcomes, "2024-03-02T13:00:00")
    assert sorted((r.membership_id, r.decision) for r in first["decisions"].collect()) == [
        (4, "renewed"), (4, "repeated"), (5, "declined")]
    assert first["payments"].count() == 1 and first["memberships"].count() == 3
    after = Tables(spark, "/nonexistent", {**{n: t[n] for n in schemas.RAW_TABLES}, "memberships": first["memberships"]})
    again = billing.apply_renewal_outcomes(after, outcomes, "2024-03-02T15:00:00")
    assert {r.decision for r in again["decisions"].collect()} == {"not_due"}
    assert again["payments"].count() == 0
    assert sorted(again["memberships"].collect()) == sorted(first["memberships"].collect())


def test_tenant_payments_fold_with_overflow(spark):
    t = tables(spark, gyms=[{**GYM, "saas_next_payment": D(2023, 1, 31)}])
    pays = spark.createDataFrame([(1, TS("2023-01-20T00:00:00"), 1, Decimal("10")), (1, TS("2023-02-20T00:00:00"), 1, Decimal("10"))],
                                 "gym_id long, paid_at timestamp, months int, amount decimal(10,2)")
    per_gym, nxt, rows = maintenance.apply_tenant_payments(t, pays)
    r = per_gym.first()
    assert (r.saas_next_payment, r.saas_status, r.months_paid) == (D(2023, 4, 3), "active", 2)
    assert nxt.first().saas_next_payment == D(2023, 4, 3) and rows.count() == 2


def test_quote_discount_in_exact_cents(spark):
    t = tables(spark, users=[{"id": 1, "cedula": "1", "name": "a"}, {"id": 2, "cedula": "2", "name": "b",
                                                                      "lost_recurring_discount": True}],
               membership_types=[{"id": 3, "gym_id": 1, "name": "Mes", "duration_value": 1, "duration_unit": "months",
                                  "price": Decimal("35.00"), "is_active": True, "recurring_discount": Decimal("10.00")}])
    q = spark.createDataFrame([(1, 1, 3, True), (2, 1, 3, True), (1, 1, 3, False)],
                              "user_id long, gym_id long, plan_id long, recurring boolean")
    got = sorted((r.user_id, r.charged_cents, r.amount) for r in tenants.price_quotes(t, q).collect())
    assert got == [(1, 3150, Decimal("35.00")), (1, 3500, Decimal("35.00")), (2, 3500, Decimal("35.00"))]


def test_front_desk_cancellation_rules(spark):
    roles = [{"id": 1, "user_id": 50, "gym_id": 1, "role": "recepcionista", "is_active": True}]
    ms = [{"id": m, "user_id": m, "gym_id": 1, "membership_type_id": 3, "start_date": D(2024, 3, 1),
           "end_date": D(2024, 4, 1), "status": "active"} for m in (1, 2, 3, 4)]
    pays = [{"id": 11, "gym_id": 1, "user_id": 1, "membership_id": 1, "amount": Decimal("1"), "method": "efectivo",
             "status": "pagado", "registered_by": 50, "created_at": TS("2024-03-30T15:00:00")},
            {"id": 12, "gym_id": 1, "user_id": 2, "membership_id": 2, "amount": Decimal("1"), "method": "payphone",
             "status": "pagado", "created_at": TS("2024-03-30T15:00:00")},
            {"id": 13, "gym_id": 1, "user_id": 3, "membership_id": 3, "amount": Decimal("1"), "method": "efectivo",
             "status": "pagado", "registered_by": 51, "created_at": TS("2024-03-30T15:00:00")},
            {"id": 14, "gym_id": 1, "user_id": 4, "membership_id": 4, "amount": Decimal("1"), "method": "efectivo",
             "status": "pagado", "registered_by": 50, "created_at": TS("2024-03-28T15:00:00")}]
    t = tables(spark, gyms=[GYM], user_gym_roles=roles, memberships=ms, payments=pays)
    req = spark.createDataFrame([(m, TS("2024-03-30T18:00:00"), 1, 50, "recepcionista", m, None) for m in (1, 2, 3, 4, 9)],
                                "request_id long, requested_at timestamp, gym_id long, actor_id long, actor_role string, "
                                "membership_id long, refund_ok boolean")
    decisions, nxt_m, nxt_p = changes.cancel_memberships(t, req, "2024-03-30T18:00:00")
    got = {r.request_id: r.decision for r in decisions.collect()}
    assert got == {1: "cancelled", 2: "gateway_payment", 3: "other_registrar", 4: "other_day", 9: "not_found"}
    assert {r.id: r.status for r in nxt_p.collect()}[11] == "anulado"
    assert {r.id: (r.status, r.auto_renew) for r in nxt_m.collect()}[1] == ("cancelled", False)


def test_a_due_renewal_is_charged_and_stamped(spark):
    person = {"phone": "0991234567", "name": "Ana Paz", "email": "a@x.test", "payphone_token": "card", "payphone_consent_signed": True}
    gym = {**GYM, "payphone_enabled": True, "payphone_token": "t", "payphone_coding_password": "p"}  # made-up values, for the test
    term = {"gym_id": 1, "membership_type_id": 3, "start_date": D(2024, 3, 1), "status": "active", "auto_renew": True, "updated_at": TS("2024-03-01T00:00:00")}
    t = tables(spark, gyms=[gym], users=[{"id": 7, **person}, {"id": 8, **person, "payphone_token": None}],
               membership_types=[{"id": 3, "gym_id": 1, "price": Decimal("35.50"), "duration_value": 1, "duration_unit": "months"}],
               memberships=[{**term, "id": 1, "user_id": 7, "end_date": D(2024, 3, 30)}, {**term, "id": 2, "user_id": 7, "end_date": D(2024, 3, 26)},
                            {**term, "id": 3, "user_id": 8, "end_date": D(2024, 3, 30)},
                            {**term, "id": 4, "user_id": 7, "end_date": D(2024, 3, 27), "recurring_failed_attempts": 2},
                            {**term, "id": 5, "user_id": 7, "end_date": D(2024, 3, 29), "recurring_failed_attempts": 3},
                            {**term, "id": 6, "user_id": 7, "end_date": D(2024, 3, 29), "last_charge_attempt": D(2024, 3, 30)}])
    charges, after = maintenance.renewal_charge_requests(t, "2024-03-30T18:00:00")
    assert sorted((r.membership_id, r.amount_cents, r.first_name, r.reference) for r in charges.collect()) == [
        (1, 3550, "Ana", "renewal-1-20240330"), (4, 3550, "Ana", "renewal-4-20240330")]
    changed = {r.id for r in after.collect() if r.updated_at.timestamp() == TS("2024-03-30T18:00:00").timestamp()}
    assert changed == {1, 4} == {r.id for r in after.collect() if r.last_charge_attempt == D(2024, 3, 30)} - {6}
    again = t.with_table("memberships", after)
    assert maintenance.renewal_charge_requests(again, "2024-03-30T20:00:00")[0].count() == 0


def test_paginate_and_period_filter(spark):
    from turnstile.operators import common
    t = tables(spark, gyms=[GYM], payments=[
        {"id": i, "gym_id": 1, "user_id": 1, "amount": Decimal("1"), "method": "efectivo", "status": "pagado",
         "created_at": TS(s)} for i, s in enumerate(["2024-03-01T04:59:59", "2024-03-01T05:00:00", "2024-03-30T17:00:00"])])
    month = common.period_filter(t.payments, t, "created_at", "2024-03-30T18:00:00", "month")
    assert sorted(r.id for r in month.collect()) == [1, 2]
    today = common.period_filter(t.payments, t, "created_at", "2024-03-30T18:00:00", "today")
    assert [r.id for r in today.collect()] == [2]
    page = common.paginate(t.payments, [F.col("id").asc()], page=2, limit=2)
    assert [(r.id, r.position, r.total, r.pages) for r in page.collect()] == [(2, 2, 3, 2)]


def test_admin_gateway_cancellation_needs_refund(spark):
    ms = [{"id": m, "user_id": m, "gym_id": 1, "membership_type_id": 3, "start_date": D(2024, 3, 1),
           "end_date": D(2024, 4, 1), "status": "active", "auto_renew": True} for m in (1, 2)]
    pays = [{"id": 10 + m, "gym_id": 1, "user_id": m, "membership_id": m, "amount": Decimal("1"), "method": "payphone",
             "status": "pagado", "created_at": TS("2024-03-01T15:00:00")} for m in (1, 2)]
    t = tables(spark, gyms=[GYM], memberships=ms, payments=pays)
    req = spark.createDataFrame([(1, TS("2024-03-30T18:00:00"), 1, 99, "admin", 1, False),
                                 (2, TS("2024-03-30T18:00:00"), 1, 99, "admin", 2, True)],
                                "request_id long, requested_at timestamp, gym_id long, actor_id long, actor_role string, "
                                "membership_id long, refund_ok boolean")
    decisions, _, nxt_p = changes.cancel_memberships(t, req, "2024-03-30T18:00:00")
    assert {r.request_id: r.decision for r in decisions.collect()} == {1: "refund_failed", 2: "cancelled"}
    assert {r.id: r.status for r in nxt_p.collect()} == {11: "pagado", 12: "anulado"}


def test_autopay_consent_revoke_and_stop(spark):
    users = [{"id": u, "cedula": str(u), "name": "x", "payphone_token": "tok", "payphone_consent_signed": u == 2}
             for u in (1, 2, 3)]
    ms = [{"id": 2, "user_id": 2, "gym_id": 1, "membership_type_id": 3, "start_date": D(2024, 3, 1),
           "end_date": D(2024, 4, 1), "status": "active", "auto_renew": True}]
    t = tables(spark, gyms=[GYM], users=users, memberships=ms)
    req = spark.createDataFrame([(1, TS("2024-03-30T10:00:00"), 1, 1, "consent", "198.51.100.1", "v2", None),
                                 (2, TS("2024-03-30T10:00:00"), 2, 1, "revoke", None, None, None),
                                 (3, TS("2024-03-30T10:00:00"), 3, 1, "stop_renewal", None, None, None)],
                                "request_id long, requested_at timestamp, user_id long, gym_id long, kind string, "
                                "consent_ip string, consent_version string, signature_url string")
    out = billing.apply_autopay_changes(t, req, "2024-03-30T18:00:00")
    assert {r.request_id: r.decision for r in out["decisions"].collect()} == {1: "applied", 2: "applied", 3: "nothing_to_stop"}
    u = {r.id: r for r in out["users"].collect()}
    assert u[1].payphone_consent_signed is True and u[1].consent_ip == "198.51.100.1"
    assert u[2].payphone_token is None and u[2].payphone_consent_signed is False
    assert out["memberships"].first().auto_renew is False


def test_strangers_confirmation_and_two_approvals(spark):
    intent = {"user_id": 7, "gym_id": 1, "membership_type_id": 3, "amount": Decimal("35.00"), "status": "pending", "created_at": TS("2024-03-30T10:00:00")}
    t = tables(spark, gyms=[GYM], users=[{"id": 7, "cedula": "7", "name": "x"}],
               membership_types=[{"id": 3, "gym_id": 1, "name": "Mes", "duration_value": 1, "duration_unit": "months", "price": Decimal("35.00")}],
               payment_intents=[intent | {"id": i, "client_transaction_id": f"ct-{i}"} for i in (1, 2)])
    # made-up gateway answers, for the test
    said = '{"transactionStatus":"Approved","statusCode":3,"transactionId":"tx-%d"}'
    conf = spark.createDataFrame([(i, TS(f"2024-03-30T11:0{i}:00"), user, f"ct-{ct}", None, said % i) for i, user, ct in ((1, 66, 1), (2, 7, 1), (3, 7, 2))],
                                 "request_id long, requested_at timestamp, user_id long, client_transaction_id string, card_token string, response string")
    out = billing.settle_payment_intents(t, conf, "2024-03-30T18:00:00")
    assert {r.request_id: r.decision for r in out["decisions"].collect()} == {1: "foreign_intent", 2: "completed", 3: "completed"}
    assert sorted(r.status for r in out["memberships"].collect()) == ["active", "expired"]


def test_admission_keeps_every_other_booking(spark):
    t = tables(spark, gyms=[GYM], memberships=[{"id": 1, "gym_id": 1, "user_id": 1, "status": "active", "end_date": D(2024, 5, 1)}],
               class_instances=[{"id": 5, "gym_id": 1, "class_date": D(2024, 3, 30), "max_capacity": 1, "status": "scheduled"}],
               bookings=[{"id": b, "gym_id": 1, "user_id": b, "class_instance_id": 5, "status": s} for b, s in ((2, "cancelled"), (3, "no_show"))])
    asked = spark.createDataFrame([(9, TS("2024-03-30T09:00:00"), 1, 1, 5)],
                                  "request_id long, requested_at timestamp, gym_id long, user_id long, class_instance_id long")
    decisions, nxt = maintenance.admit_bookings(t, asked, "2024-03-30T18:00:00", current=t.bookings.limit(0), into=t.bookings)
    assert [r.decision for r in decisions.collect()] == ["admitted"]
    assert sorted((r.user_id, r.status) for r in nxt.collect()) == [(1, "confirmed"), (2, "cancelled"), (3, "no_show")]


def test_daily_jobs_add_nothing_when_run_again(spark, sf001):
    from turnstile.plans import jobs

    for job, key in ((jobs.expiry_reminder_run, "notification_id"), (jobs.class_calendar_generation, "class_id")):
        first, second = ([r[key] for r in job(spark, sf001).collect()] for _ in range(2))
        assert sorted(first) == sorted(second) == sorted(set(second))
        assert first or job is jobs.class_calendar_generation  # the export may hold the coming classes already


def _enrolments(spark, rows):
    return spark.createDataFrame(
        [(i, TS(f"2024-03-30T10:{i:02d}:00"), 1, "recepcionista", kind, user, ced, "Ana", None, None, "user") for i, (kind, user, ced) in enumerate(rows)],
        "request_id long, requested_at timestamp, gym_id long, actor_role string, kind string, user_id long, "
        "cedula string, name string, email string, phone string, role string")


def test_a_seat_given_back_can_be_booked_at_once(spark):
    classes = [{"id": 1, "gym_id": 1, "class_date": dt.date(2024, 3, 30), "start_time": 36_000, "max_capacity": 1}]  # 15:00 UTC
    t = tables(spark, gyms=[GYM], class_instances=classes)
    log = [  # booking, action, gym, person, class, time
        (1, "book", 1, 10, 1, "08:00"), (2, "book", 1, 11, 1, "09:00"), (2, "cancel", 1, 11, 1, "09:30"), (1, "cancel", 1, 10, 1, "10:00"),
        (3, "book", 1, 12, 1, "10:00"), (4, "book", 1, 12, 1, "10:01"), (3, "cancel", 1, 12, 1, "15:00"), (5, "book", 1, 13, 1, "15:01"),
        (6, "book", 2, 13, 1, "08:00"), (7, "book", 1, 14, 1, None)]
    rows = spark.createDataFrame([(*r[:5], TS(f"2024-03-30T{r[5]}:00") if r[5] else None) for r in log],
                                 "booking_id long, action string, gym_id long, user_id long, class_instance_id long, requested_at timestamp")
    decide = lambda df: {(r.booking_id, r.action): r.decision for r in changes.replay_booking_log(t, df).collect()}
    got = decide(rows.where("booking_id <> 7"))
    # Booking 3 asks at the moment booking 1 is given back; bookings of one moment come first, so it is too early.
    assert got == {(1, "book"): "accepted", (2, "book"): "full", (2, "cancel"): "no_booking", (1, "cancel"): "accepted", (3, "book"): "full",
                   (4, "book"): "accepted", (3, "cancel"): "no_booking", (5, "book"): "started", (6, "book"): "no_class"}
    assert decide(rows)[7, "book"] == "accepted" and decide(rows)[1, "book"] == "full"  # an unknown time comes first
    roomy = tables(spark, gyms=[GYM], class_instances=[{**classes[0], "max_capacity": 5}])
    got = {(r.booking_id, r.action): r.decision for r in changes.replay_booking_log(roomy, rows).collect()}
    assert got[4, "book"] == "duplicate" and got[3, "cancel"] == "started"


def test_a_gateway_transaction_pays_once(spark):
    intents = [{"id": i, "client_transaction_id": f"c{i}", "user_id": 1, "gym_id": 1, "membership_type_id": 1, "amount": Decimal("30"), "status": "pending"}
               for i in (1, 2, 3)]
    t = tables(spark, gyms=[GYM], users=[{"id": 1, "is_active": True}], payment_intents=intents,
               membership_types=[{"id": 1, "gym_id": 1, "duration_value": 1, "duration_unit": "months", "price": Decimal("30")}])
    # made-up gateway answers, for the test
    answer = '{"transactionStatus":"%s","statusCode":%d,"transactionId":"%s"}'
    sent = [("c1", answer % ("Canceled", 2, "t1")), ("c2", answer % ("Approved", 3, "t1")), ("c3", answer % ("Approved", 3, "t1")),
            ("c2", answer % ("Approved", 3, "t2")), ("c3", answer % ("Approved", 3, "t2"))]
    rows = spark.createDataFrame([(i, TS(f"2024-03-30T10:0{i}:00"), 1, c, None, r) for i, (c, r) in enumerate(sent)],
                                 "request_id long, requested_at timestamp, user_id long, client_transaction_id string, card_token string, response string")
    out = billing.settle_payment_intents(t, rows, "2024-03-30T18:00:00")
    # A cancelled answer uses up no transaction; c2's second answer settles nothing, so t2 is still free for c3.
    assert [r.decision for r in out["decisions"].orderBy("request_id").collect()] == ["failed", "completed", "replay", "already_settled", "completed"]
    assert sorted(r.payphone_transaction_id for r in out["payments"].collect()) == ["t1", "t2"]
