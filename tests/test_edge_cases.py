"""Edge cases worked out by hand for single operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tiny import tables
from turnstile.functions import timecols as tc
from turnstile.operators import attendance, classes, members, revenue, tenants

D = dt.date


def TS(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def gym(i, **kw):
    row = {"id": i, "slug": f"g{i}", "name": f"G{i}", "is_active": True, "timezone": "America/Guayaquil"}
    row.update(kw)
    return row


def test_month_overflow(spark):
    df = spark.createDataFrame([(D(2023, 1, 31), 1), (D(2024, 1, 31), 1), (D(2024, 2, 29), 12)], "d date, m int")
    got = [r[0] for r in df.select(tc.add_months_overflow("d", F.col("m"))).collect()]
    assert got == [D(2023, 3, 3), D(2024, 3, 2), D(2025, 3, 1)]


def test_revenue_by_method_splits_and_zero_fills(spark):
    at = "2024-03-15T12:00:00"
    pays = [("efectivo", "10.00", "pagado"), ("tarjeta", "20.00", "pagado"), ("transferencia", "5.00", "pagado"),
            ("payphone", "7.00", "pagado"), ("cortesia", "3.00", "pagado"), ("efectivo", "99.00", "anulado")]
    t = tables(spark, gyms=[gym(1), gym(2)], payments=[
        {"id": i, "gym_id": 1, "user_id": 1, "amount": Decimal(a), "method": m, "status": s, "created_at": TS(at)}
        for i, (m, a, s) in enumerate(pays)])
    rows = {r.gym_id: r for r in revenue.revenue_by_method(t, "2024-03-20T00:00:00").collect()}
    assert (rows[1].efectivo, rows[1].tarjeta_transfer, rows[1].payphone, rows[1].total) == (
        Decimal("10.00"), Decimal("25.00"), Decimal("7.00"), Decimal("45.00"))
    assert rows[2].total == Decimal("0.00")


def test_growth_uses_current_month_and_exact_rounding(spark):
    t = tables(spark, gyms=[gym(1)], payments=[
        {"id": 1, "gym_id": 1, "user_id": 1, "amount": Decimal("200.00"), "method": "efectivo", "status": "pagado",
         "created_at": TS("2024-02-10T15:00:00")},
        {"id": 2, "gym_id": 1, "user_id": 1, "amount": Decimal("150.00"), "method": "efectivo", "status": "pagado",
         "created_at": TS("2024-03-10T15:00:00")}])
    r = revenue.revenue_growth(t, "2024-03-20T00:00:00").collect()[0]
    assert (r.current_total, r.previous_total, r.growth_pct) == (Decimal("150.00"), Decimal("200.00"), Decimal("-25.00"))


def test_local_day_and_hour_in_guayaquil(spark):
    t = tables(spark, gyms=[gym(1)], attendance=[
        {"id": 1, "gym_id": 1, "user_id": 1, "check_in_time": TS("2024-01-01T02:00:00")}])
    r = attendance.attendance_heatmap(t).collect()[0]
    assert (r.weekday, r.hour, r.checkins) == (0, 21, 1)
    assert attendance.attendance_by_day(t).collect()[0].local_date == D(2023, 12, 31)


def test_peak_hour_ties_to_lowest_and_placeholder(spark):
    times = ["2024-01-02T12:00:00", "2024-01-02T12:30:00", "2024-01-02T23:00:00", "2024-01-02T23:10:00"]
    t = tables(spark, gyms=[gym(1), gym(2)], attendance=[
        {"id": i, "gym_id": 1, "user_id": 1, "check_in_time": TS(s)} for i, s in enumerate(times)])
    rows = {r.gym_id: r.peak for r in attendance.peak_hour(t).collect()}
    assert rows == {1: "7:00", 2: "--:--"}


def test_plan_usage_statuses(spark):
    limits = {1: 50, 2: 50, 3: 50, 4: 50, 5: 5, 6: 0, 7: 40}
    clients = {1: 39, 2: 40, 3: 50, 4: 55, 5: 5, 6: 3, 7: 23}
    roles, users, uid = [], [], 0
    for g, n in clients.items():
        for _ in range(n):
            uid += 1
            users.append({"id": uid, "cedula": str(uid), "name": "x", "is_active": True})
            roles.append({"id": uid, "user_id": uid, "gym_id": g, "role": "user", "is_active": True})
    t = tables(spark, gyms=[gym(g, saas_max_users=lim) for g, lim in limits.items()], users=users,
               user_gym_roles=roles)
    rows = {r.gym_id: r for r in tenants.plan_usage(t).collect()}
    assert [rows[g].status for g in range(1, 8)] == ["ok", "warning", "over", "blocked", "blocked", "unlimited", "ok"]
    assert rows[7].pct == 58 and rows[6].hard_limit is None and rows[1].hard_limit == 55


def test_client_of_one_gym_and_coach_of_another(spark):
    t = tables(spark, user_gym_roles=[
        {"id": 1, "user_id": 7, "gym_id": 1, "role": "user", "is_active": True},
        {"id": 2, "user_id": 7, "gym_id": 2, "role": "user", "is_active": True},
        {"id": 3, "user_id": 7, "gym_id": 1, "role": "instructor", "is_active": True}])
    assert [(r.gym_id, r.user_id) for r in members.client_list(t).collect()] == [(2, 7)]


def test_birthday_week_spans_new_year_and_leap_day(spark):
    users = [{"id": 1, "cedula": "1", "name": "a", "birth_date": D(1990, 1, 2)},
             {"id": 2, "cedula": "2", "name": "b", "birth_date": D(1992, 2, 29)}]
    roles = [{"id": i, "user_id": i, "gym_id": 1, "role": "user", "is_active": True} for i in (1, 2)]
    t = tables(spark, gyms=[gym(1)], users=users, user_gym_roles=roles)
    got = [r.user_id for r in members.birthdays(t, "2024-12-31T18:00:00", "week").collect()]
    assert got == [1]


def test_occupancy_counts_each_status(spark):
    t = tables(spark, class_instances=[{"id": 1, "gym_id": 1, "schedule_id": 1, "session_id": 1,
                                        "class_date": D(2024, 1, 1), "start_time": 0, "end_time": 1, "max_capacity": 9}],
               bookings=[{"id": i, "gym_id": 1, "user_id": i, "class_instance_id": 1, "status": s}
                         for i, s in enumerate(["confirmed", "cancelled", "attended", "no_show"])])
    r = classes.class_occupancy(t).collect()[0]
    assert (r.confirmed, r.not_cancelled, r.confirmed_or_attended, r.attended) == (1, 3, 2, 1)


def test_membership_history_latest_payment_any_status(spark):
    t = tables(spark, memberships=[{"id": 1, "user_id": 1, "gym_id": 1, "membership_type_id": 1,
                                    "start_date": D(2024, 1, 1), "end_date": D(2024, 2, 1), "status": "active"}],
               payments=[{"id": 5, "gym_id": 1, "user_id": 1, "membership_id": 1, "amount": Decimal("1"),
                          "method": "efectivo", "status": "pagado", "created_at": TS("2024-01-01T00:00:00")},
                         {"id": 6, "gym_id": 1, "user_id": 1, "membership_id": 1, "amount": Decimal("1"),
                          "method": "efectivo", "status": "anulado", "created_at": TS("2024-01-02T00:00:00")}])
    r = members.membership_history(t).collect()[0]
    assert (r.payment_id, r.payment_status, r.by_staff) == (6, "anulado", False)


def test_positions_equal_a_plain_window(spark, sf001):
    from pyspark.sql import Window

    from turnstile.operators.ranking import positions_within
    from turnstile.sources.tables import Tables

    t = Tables(spark, sf001)
    roster = members.client_list(t).join(t.users.select(F.col("id").alias("user_id"), "name"), "user_id", "left")
    order = [F.col("name").asc_nulls_last(), F.col("user_id").asc()]
    got = {(r.gym_id, r.user_id): (r.position, r.total) for r in positions_within(roster, "gym_id", order, ["name", "user_id"]).collect()}
    plain = roster.select("gym_id", "user_id", (F.row_number().over(Window.partitionBy("gym_id").orderBy(*order)) - 1).alias("p"),
                          F.count("*").over(Window.partitionBy("gym_id")).alias("n"))
    assert got == {(r.gym_id, r.user_id): (r.p, r.n) for r in plain.collect()} and len(got) > 1000


def test_gym_profiles_hold_no_secrets(spark, sf001):
    from turnstile.sources.tables import Tables
    from turnstile.operators import tenants

    t = Tables(spark, sf001)
    cols = members.gym_profiles(t).columns
    assert not any(s in c for c in cols for s in ("token", "secret", "password"))
    cat = tenants.session_catalog(t).collect()
    per_gym = {}
    for r in cat:
        per_gym.setdefault(r.gym_id, []).append((r.position, r.name, r.session_id))
    assert all([p for p, _, _ in sorted(v)] == list(range(1, len(v) + 1)) for v in per_gym.values())
    kinds = {r.kind for r in classes.member_recent_activity(t, with_gateway=True).select("kind").distinct().collect()}
    assert kinds == {"membership", "booking", "payment", "gateway_payment"}


def test_paid_and_free_members_ignore_payment_status(spark):
    ms = [{"id": m, "user_id": m, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 3, 1),
           "end_date": D(2024, 4, 30), "status": "active"} for m in (1, 2, 3)]
    pays = [{"id": 10, "gym_id": 1, "user_id": 1, "membership_id": 1, "amount": Decimal("5"), "method": "efectivo",
             "status": "anulado", "created_at": TS("2024-03-01T12:00:00")},
            {"id": 11, "gym_id": 1, "user_id": 2, "membership_id": 2, "amount": Decimal("0"), "method": "beca",
             "status": "pagado", "created_at": TS("2024-03-01T12:00:00")}]
    t = tables(spark, gyms=[gym(1)], memberships=ms, payments=pays)
    r = tenants.admin_kpis(t, "2024-03-30T18:00:00").first()
    assert (r.paid_members, r.free_members, r.active_members) == (1, 2, 3)


def test_renewed_member_listed_as_active_and_expired(spark):
    ms = [{"id": 1, "user_id": 7, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 1, 1),
           "end_date": D(2024, 2, 1), "status": "expired", "created_at": TS("2024-01-01T00:00:00")},
          {"id": 2, "user_id": 7, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 2, 2),
           "end_date": D(2024, 5, 1), "status": "active", "created_at": TS("2024-02-02T00:00:00")}]
    t = tables(spark, gyms=[gym(1)], memberships=ms)
    active = [r.membership_id for r in members.latest_membership(t, "2024-03-30T18:00:00", "active").collect()]
    expired = [r.membership_id for r in members.latest_membership(t, "2024-03-30T18:00:00", "expired").collect()]
    assert (active, expired) == ([2], [1])


def test_tenant_revenue_not_multiplied_by_other_rows(spark):
    roles = [{"id": i, "user_id": i, "gym_id": 1, "role": "user", "is_active": True} for i in (1, 2)]
    ms = [{"id": i, "user_id": 1, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 3, 1),
           "end_date": D(2024, 4, 30), "status": "active"} for i in (1, 2, 3)]
    att = [{"id": i, "gym_id": 1, "user_id": 1, "check_in_time": TS("2024-03-29T12:00:00")} for i in range(4)]
    pays = [{"id": 1, "gym_id": 1, "user_id": 1, "amount": Decimal("10.00"), "method": "efectivo", "status": "pagado",
             "created_at": TS("2024-03-10T12:00:00")}]
    t = tables(spark, gyms=[gym(1)], user_gym_roles=roles, memberships=ms, attendance=att, payments=pays)
    r = tenants.tenant_performance(t, "2024-03-30T18:00:00").first()
    assert (r.members, r.live_memberships, r.checkins_30d, r.month_revenue) == (2, 3, 4, Decimal("10.00"))


def test_command_line_runs_a_report(spark, sf0001):
    import os
    import tempfile

    from turnstile import cli

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    assert cli.main(["tenant_overview", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.find_plan("revenue_by_method").__name__ == "revenue_by_method"


def test_reports_do_not_depend_on_the_session_zone(spark, sf001):
    from turnstile.sources.tables import Tables

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        t = Tables(spark, sf001)
        tokyo = sorted(tuple(r) for r in attendance.attendance_heatmap(t).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(tuple(r) for r in attendance.attendance_heatmap(Tables(spark, sf001)).collect())
    assert tokyo == utc


def test_scoped_rows_follow_tenant_state(spark):
    t = tables(spark, gyms=[gym(1), gym(2, saas_status="suspended"), gym(3, is_active=False), gym(4, saas_status=None)],
               payments=[{"id": i, "gym_id": i, "user_id": 1, "amount": Decimal("1"), "method": "efectivo"} for i in (1, 2, 3, 4)])
    assert sorted(r.gym_id for r in tenants.scoped(t.payments, t).collect()) == [1, 4]
    assert [r.gym_id for r in tenants.scoped(t.payments, t, ["g4"]).collect()] == [4]


def test_birthday_today_and_month(spark):
    users = [{"id": 1, "cedula": "1", "name": "a", "birth_date": D(1990, 12, 31)},
             {"id": 2, "cedula": "2", "name": "b", "birth_date": D(1991, 12, 5)},
             {"id": 3, "cedula": "3", "name": "c", "birth_date": D(1992, 1, 1)}]
    roles = [{"id": i, "user_id": i, "gym_id": 1, "role": "user", "is_active": True} for i in (1, 2, 3)]
    t = tables(spark, gyms=[gym(1)], users=users, user_gym_roles=roles)
    at = "2024-12-31T18:00:00"
    assert [r.user_id for r in members.birthdays(t, at, "today").collect()] == [1]
    assert sorted(r.user_id for r in members.birthdays(t, at, "month").collect()) == [1, 2]
    try:
        members.birthdays(t, at, "year")
        raise AssertionError("an unknown window must be refused")
    except ValueError:
        pass
