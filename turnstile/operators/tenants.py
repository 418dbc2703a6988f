"""Tenant dashboards, platform figures, quotas and catalogues.

Every figure is aggregated on its own table first and only then joined to
``gyms`` on the key, so no count is multiplied by another table's rows and a
gym without facts still gets zeros.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.operators.classes import dated_near
from turnstile.operators.revenue import MONEY_SUM, zero_money, exact_div_half_up, paid_since
from turnstile.sources.tables import Tables


def _count0(col: str):
    return F.coalesce(F.col(col), F.lit(0)).cast("long")


def _per_gym(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("gym_id").agg(F.count(F.lit(1)).alias(name))


def front_desk_kpis(t: Tables, as_of) -> DataFrame:
    """Per gym: clients, check-ins today, scheduled classes today, paid total today."""
    clients = _per_gym(c.clients(t), "clients")
    a = t.attendance.filter(
        (F.col("check_in_time") <= tc.lit_instant(as_of))
        & tc.padded_since("check_in_time", tc.earliest_local_anchor(as_of, "today"), days=1))
    clock = tc.gym_clock(t.gyms, as_of).select("gym_id", "today", "today_utc")
    a = a.join(clock, "gym_id", "inner").filter(F.col("check_in_time") >= F.col("today_utc"))
    checkins = a.groupBy("gym_id").agg(F.countDistinct("id").alias("checkins_today"))
    ci = c.with_clock(t.class_instances.filter(dated_near(as_of)), t, as_of)
    classes = _per_gym(ci.filter((F.col("class_date") == F.col("today")) & (F.col("status") == "scheduled")),
                       "classes_today")
    paid = paid_since(t, as_of, "today").groupBy("gym_id").agg(F.sum("amount").alias("paid_today"))
    out = (t.gyms.select(F.col("id").alias("gym_id")).join(clients, "gym_id", "left")
           .join(checkins, "gym_id", "left").join(classes, "gym_id", "left").join(paid, "gym_id", "left"))
    return out.select("gym_id", _count0("clients").alias("clients"),
                      _count0("checkins_today").alias("checkins_today"),
                      _count0("classes_today").alias("classes_today"),
                      F.coalesce("paid_today", zero_money()).cast(MONEY_SUM).alias("paid_today"))


def _utc_month_revenue(t: Tables, as_of) -> DataFrame:
    p = c.paid_payments(t).filter(
        (F.col("created_at") >= tc.lit_instant(tc.month_start_utc(as_of)))
        & (F.col("created_at") <= tc.lit_instant(as_of)))
    return p


def _utc_live(t: Tables, as_of) -> DataFrame:
    return t.memberships.filter((F.col("status") == "active") & (F.col("end_date") >= F.lit(tc.utc_date(as_of))))


def platform_kpis(t: Tables, as_of) -> DataFrame:
    """One platform row: active gyms, member-role holders, live memberships, month revenue.

    The four one-row aggregates are stacked with a union and folded, which keeps
    the plan free of joins.
    """
    parts = [
        t.gyms.filter(c.is_true("is_active")).agg(F.count(F.lit(1)).alias("active_gyms")),
        c.role_holders(t, "user").agg(F.countDistinct("user_id").alias("members")),
        _utc_live(t, as_of).agg(F.count(F.lit(1)).alias("live_memberships")),
        _utc_month_revenue(t, as_of).agg(F.sum("amount").alias("month_revenue")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    folded = stacked.agg(*[F.max(k).alias(k) for k in ("active_gyms", "members", "live_memberships", "month_revenue")])
    return folded.select(_count0("active_gyms").alias("active_gyms"), _count0("members").alias("members"),
                         _count0("live_memberships").alias("live_memberships"),
                         F.coalesce("month_revenue", zero_money()).cast(MONEY_SUM).alias("month_revenue"))


def tenant_overview(t: Tables, as_of) -> DataFrame:
    """Every gym with its distinct active member-role holders and live memberships (UTC today)."""
    members = c.role_holders(t, "user").groupBy("gym_id").agg(F.countDistinct("user_id").alias("members"))
    live = _per_gym(_utc_live(t, as_of), "live_memberships")
    out = t.gyms.select(F.col("id").alias("gym_id"), "slug").join(members, "gym_id", "left").join(
        live, "gym_id", "left")
    return out.select("gym_id", "slug", _count0("members").alias("members"),
                      _count0("live_memberships").alias("live_memberships"))


def tenant_performance(t: Tables, as_of) -> DataFrame:
    """Every gym with member-role holders, live memberships, 30-day check-ins and month revenue."""
    r = t.user_gym_roles.filter(F.col("role") == "user")
    members = r.groupBy("gym_id").agg(F.countDistinct("user_id").alias("members"))
    live = _per_gym(_utc_live(t, as_of), "live_memberships")
    end = tc.instant(as_of)
    a = t.attendance.filter((F.col("check_in_time") > tc.lit_instant(end - dt.timedelta(days=30)))
                            & (F.col("check_in_time") <= tc.lit_instant(end)))
    checkins = a.groupBy("gym_id").agg(F.countDistinct("id").alias("checkins_30d"))
    revenue = _utc_month_revenue(t, as_of).groupBy("gym_id").agg(F.sum("amount").alias("month_revenue"))
    out = (t.gyms.select(F.col("id").alias("gym_id")).join(members, "gym_id", "left")
           .join(live, "gym_id", "left").join(checkins, "gym_id", "left").join(revenue, "gym_id", "left"))
    return out.select("gym_id", _count0("members").alias("members"),
                      _count0("live_memberships").alias("live_memberships"),
                      _count0("checkins_30d").alias("checkins_30d"),
                      F.coalesce("month_revenue", zero_money()).cast(MONEY_SUM).alias("month_revenue"))


def tenant_subscriptions(t: Tables, as_of) -> DataFrame:
    """Active gyms with platform plan, price, user limit, client count and days to payment."""
    clients = _per_gym(c.clients(t), "clients")
    g = t.gyms.filter(c.is_true("is_active")).select(
        F.col("id").alias("gym_id"), "saas_plan_id", "saas_price", "saas_max_users", "saas_status",
        "saas_next_payment")
    out = g.join(clients, "gym_id", "left")
    return out.select(
        "gym_id", "saas_plan_id", "saas_price", "saas_max_users", "saas_status",
        _count0("clients").alias("clients"),
        F.datediff("saas_next_payment", F.lit(tc.utc_date(as_of))).cast("int").alias("days_to_payment"))


def plan_usage(t: Tables) -> DataFrame:
    """Per gym, clients with active accounts against the platform user limit.

    A NULL or 0 limit is unlimited.  The hard limit is 110% of the limit rounded
    down; percent and status use exact integer arithmetic.
    """
    current = _per_gym(c.clients(t, active_users_only=True), "current")
    g = t.gyms.select(F.col("id").alias("gym_id"), F.col("saas_max_users").alias("max_users"))
    out = g.join(current, "gym_id", "left").withColumn("current", _count0("current"))
    limit = F.col("max_users").cast("long")
    limited = F.col("max_users").isNotNull() & (F.col("max_users") != 0)
    hard = ((limit * 11 - (limit * 11) % 10) / 10).cast("long")
    cur = F.col("current")
    status = (F.when(~limited, F.lit("unlimited"))
              .when(cur >= hard, F.lit("blocked"))
              .when(cur >= limit, F.lit("over"))
              .when(cur * 10 >= limit * 8, F.lit("warning"))
              .otherwise(F.lit("ok")))
    return out.select(
        "gym_id", "current", "max_users",
        F.when(limited, hard).cast("int").alias("hard_limit"),
        F.when(limited, F.greatest(F.lit(0).cast("long"), hard - cur)).cast("int").alias("grace_left"),
        F.when(limited, exact_div_half_up(cur * 100, limit)).cast("int").alias("pct"),
        status.alias("status"))


def admin_kpis(t: Tables, as_of, expiring_days: int = 7) -> DataFrame:
    """Per gym dashboard: clients, active members, paid and free members, today's bookings, expiring.

    ``total_users`` counts clients with active accounts; ``active_members`` counts
    live memberships of non-staff.  ``paid_members``/``free_members`` split live
    memberships (staff included) by whether a non-complimentary payment of any
    status exists for them.  ``reservas_hoy`` counts confirmed bookings of
    today's classes and ``por_vencer`` active terms ending within the window.
    """
    total_users = _per_gym(c.clients(t, active_users_only=True), "total_users")
    live = c.live_memberships(t, as_of)
    active_members = _per_gym(live.join(c.staff_keys(t), ["gym_id", "user_id"], "left_anti"), "active_members")
    paying = (t.payments.filter(~F.col("method").isin("cortesia", "beca") & F.col("membership_id").isNotNull())
              .select(F.col("membership_id").alias("id")).distinct().withColumn("_paid", F.lit(True)))
    flagged = live.join(paying, "id", "left")
    split = flagged.groupBy("gym_id").agg(
        F.count_if(c.is_true("_paid")).alias("paid_members"),
        F.count_if(~c.is_true("_paid")).alias("free_members"))
    ci = c.with_clock(t.class_instances, t, as_of).filter(F.col("class_date") == F.col("today"))
    booked = t.bookings.filter(F.col("status") == "confirmed").join(
        ci.select(F.col("id").alias("class_instance_id")), "class_instance_id", "left_semi")
    reservas = _per_gym(booked, "reservas_hoy")
    m = c.with_clock(t.memberships.filter(F.col("status") == "active"), t, as_of)
    expiring = _per_gym(m.filter(F.col("end_date").between(F.col("today"), F.date_add("today", expiring_days))),
                        "por_vencer")
    out = t.gyms.select(F.col("id").alias("gym_id"))
    for part in (total_users, active_members, split, reservas, expiring):
        out = out.join(part, "gym_id", "left")
    return out.select("gym_id", *[_count0(k).alias(k) for k in (
        "total_users", "active_members", "paid_members", "free_members", "reservas_hoy", "por_vencer")])


def tenant_scope(t: Tables, slugs: list[str] | None = None) -> DataFrame:
    """Gyms that are active and not suspended, optionally only those with the given slugs."""
    g = t.gyms.filter(c.is_true("is_active") & ~F.coalesce(F.col("saas_status") == "suspended", F.lit(False)))
    if slugs is not None:
        g = g.filter(F.col("slug").isin(list(slugs)))
    return g.select(F.col("id").alias("gym_id"), "slug", "timezone")


def scoped(df: DataFrame, t: Tables, slugs: list[str] | None = None, gym_col: str = "gym_id") -> DataFrame:
    """Rows of ``df`` that belong to active, not suspended gyms (optionally only the named ones)."""
    keep = tenant_scope(t, slugs).select(F.col("gym_id").alias("_scope_gym"))
    return df.join(keep, df[gym_col] == keep["_scope_gym"], "left_semi")


def catalog_listing(t: Tables, listing: str = "public") -> DataFrame:
    """Plans of each gym ('all', 'active' or 'public') with their position by price, from 1."""
    plans = t.membership_types
    if listing == "active":
        plans = plans.filter(c.is_true("is_active"))
    elif listing == "public":
        plans = plans.filter(c.is_true("is_active") & c.is_true("is_public"))
    elif listing != "all":
        raise ValueError("listing must be 'all', 'active' or 'public'")
    ranked = c.top_n(plans, ["gym_id"], [F.col("price").asc_nulls_last(), F.col("id").asc()],
                     n=2**31 - 1, rank_col="position")
    return ranked.select(F.col("id").alias("plan_id"), "gym_id", "name", "price",
                         F.col("position").cast("int").alias("position"))


def session_catalog(t: Tables, active_only: bool = False) -> DataFrame:
    """Class types of each gym with their position by name (binary order, ties by id), from 1."""
    s = t.sessions.filter(c.is_true("is_active")) if active_only else t.sessions
    ranked = c.top_n(s, ["gym_id"], [F.col("name").asc(), F.col("id").asc()], n=2**31 - 1, rank_col="position")
    return ranked.select(F.col("id").alias("session_id"), "gym_id", "name", "max_capacity", "duration_minutes",
                         "difficulty", F.col("position").cast("int").alias("position"))


def charged_cents() -> Column:
    """Cents to charge for a plan's ``price``: less its percentage discount for ``recurring`` billing,
    unless the member has lost the discount."""
    discount = F.coalesce(F.col("recurring_discount"), F.lit(Decimal("0")))
    applies = c.is_true("recurring") & ~c.is_true("lost_recurring_discount") & (discount > 0)
    # price x 100 x (1 - d/100) = price x (100 - d): exact decimal product, rounded half up
    discounted = F.round(F.col("price") * (F.lit(Decimal("100")) - discount), 0)
    return F.when(applies, discounted).otherwise(F.col("price") * 100).cast("long")


def price_quotes(t: Tables, quotes: DataFrame) -> DataFrame:
    """Price quote requests (user_id, gym_id, plan_id, recurring) in cents; ``amount`` is the list price."""
    plans = t.membership_types.filter(c.is_true("is_active")).select(
        F.col("id").alias("plan_id"), "gym_id", "price", "recurring_discount")
    users = t.users.select(F.col("id").alias("user_id"), "lost_recurring_discount")
    q = quotes.join(plans, ["plan_id", "gym_id"], "inner").join(users, "user_id", "left")
    return q.select("user_id", "plan_id", "gym_id", F.col("price").alias("amount"), charged_cents().alias("charged_cents"))
