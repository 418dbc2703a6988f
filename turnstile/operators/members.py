"""Member-facing relations: rosters, membership state, search, birthdays, ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.sources.tables import Tables

NO_PLAN_LABEL = "Sin membresía"  # roster label for a client without a live plan


def client_list(t: Tables, active_users_only: bool = False) -> DataFrame:
    """Per gym, the people with an active member role who are not staff there."""
    return c.clients(t, active_users_only)


def active_membership(t: Tables, as_of) -> DataFrame:
    """Per (gym, member), the live membership that ends last (ties: lowest id)."""
    live = c.live_memberships(t, as_of)
    picked = c.pick_one(
        live, ["gym_id", "user_id"], [F.col("end_date"), -F.col("id")],
        ["id", "membership_type_id", "start_date", "end_date", "auto_renew", "today"])
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"),
                                      F.col("name").alias("plan_name"))
    out = picked.join(plans, "membership_type_id", "left")
    return out.select(
        "gym_id", "user_id", F.col("id").alias("membership_id"), "plan_name", "start_date",
        "end_date", "auto_renew",
        F.datediff("end_date", "today").cast("int").alias("days_remaining"))


def member_roster(t: Tables, as_of) -> DataFrame:
    """Every client of each gym, ``active`` with its current plan or ``inactive``."""
    current = active_membership(t, as_of).select("gym_id", "user_id", "plan_name", "end_date")
    names = t.users.select(F.col("id").alias("user_id"), "name")
    out = c.clients(t).join(current, ["gym_id", "user_id"], "left")
    out = out.withColumn("_live", F.col("end_date").isNotNull())
    out = out.join(names, "user_id", "left")
    return out.select(
        "gym_id", "user_id", "name",
        F.when(F.col("_live"), F.lit("active")).otherwise(F.lit("inactive")).alias("status"),
        F.when(F.col("_live"), F.col("plan_name")).otherwise(F.lit(NO_PLAN_LABEL)).alias("plan_name"),
        "end_date")


def _latest_payment(payments: DataFrame) -> DataFrame:
    """Per membership, the payment with the greatest ``created_at`` (ties: highest id)."""
    p = payments.filter(F.col("membership_id").isNotNull())
    return c.pick_one(p, ["membership_id"], [F.col("created_at"), F.col("id")],
                      ["id", "amount", "method", "status", "registered_by"])


def membership_history(t: Tables) -> DataFrame:
    """Every membership with its plan, latest payment of any status and registrar."""
    m = t.memberships
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"),
                                      F.col("name").alias("plan_name"))
    pay = _latest_payment(t.payments).select(
        F.col("membership_id").alias("id"), F.col("id").alias("payment_id"), "amount", "method",
        F.col("status").alias("payment_status"), "registered_by")
    registrars = t.users.select(F.col("id").alias("registered_by"), F.col("name").alias("registrar_name"))
    out = (m.join(plans, "membership_type_id", "left").join(pay, "id", "left")
           .join(registrars, "registered_by", "left"))
    return out.select(
        F.col("id").alias("membership_id"), "gym_id", "user_id", "plan_name", "start_date",
        "end_date", "status", "payment_id", "amount", "method", "payment_status",
        "registrar_name",
        (F.col("payment_id").isNotNull() & F.col("registered_by").isNotNull()).alias("by_staff"))


def latest_membership(t: Tables, as_of, state: str = "all") -> DataFrame:
    """Per non-staff member, the newest membership in ``state`` and its latest paid payment.

    The state filter runs before the newest term is picked, so a renewed member
    can be listed both as active and as expired.
    """
    m = c.with_clock(t.memberships, t, as_of).filter(c.membership_state(state))
    m = m.join(c.staff_keys(t), ["gym_id", "user_id"], "left_anti")
    newest = c.pick_one(m, ["gym_id", "user_id"], [F.col("created_at"), -F.col("id")],
                        ["id", "end_date", "status"])
    pay = _latest_payment(c.paid_payments(t)).select(
        F.col("membership_id").alias("id"), F.col("id").alias("payment_id"), "registered_by")
    out = newest.join(pay, "id", "left")
    return out.select(
        "gym_id", "user_id", F.col("id").alias("membership_id"), "end_date", "status",
        "payment_id",
        (F.col("payment_id").isNotNull() & F.col("registered_by").isNotNull()).alias("by_staff"))


def display_membership(t: Tables, as_of) -> DataFrame:
    """Per (gym, member), the active or expired term ending last, as shown at home."""
    m = t.memberships.filter(F.col("status").isin("active", "expired"))
    m = c.with_clock(m, t, as_of)
    picked = c.pick_one(m, ["gym_id", "user_id"], [F.col("end_date"), -F.col("id")],
                        ["id", "status", "end_date", "today", "recurring_failed_attempts"])
    return picked.select(
        "gym_id", "user_id", F.col("id").alias("membership_id"), "status", "end_date",
        F.datediff("end_date", "today").cast("int").alias("days_remaining"),
        F.coalesce("recurring_failed_attempts", F.lit(0)).cast("int").alias("failed_attempts"))


def expiring_memberships(t: Tables, as_of, days: int = 7) -> DataFrame:
    """Active memberships ending within ``days`` days, with contact details."""
    m = c.with_clock(t.memberships.filter(F.col("status") == "active"), t, as_of)
    m = m.filter(F.col("end_date").between(F.col("today"), F.date_add("today", days)))
    users = t.users.select(F.col("id").alias("user_id"), "name", "email", "phone")
    out = m.join(users, "user_id", "inner")
    return out.select(
        F.col("id").alias("membership_id"), "gym_id", "user_id", "end_date",
        F.datediff("end_date", "today").cast("int").alias("days_remaining"), "name", "email", "phone")


def member_search(t: Tables, term: str, include_email: bool = True) -> DataFrame:
    """Member-role holders whose name, cedula or e-mail contains ``term``, ignoring case.

    ``%`` and ``_`` in the term match any run or any single character.
    """
    pattern = f"%{term}%"
    u = t.users
    match = u.name.ilike(pattern) | u.cedula.ilike(pattern)
    if include_email:
        match = match | u.email.ilike(pattern)
    hits = u.filter(F.coalesce(match, F.lit(False))).select(
        F.col("id").alias("user_id"), "name", "cedula")
    return c.role_holders(t, "user").join(hits, "user_id", "inner").select(
        "gym_id", "user_id", "name", "cedula")


BIRTHDAY_WINDOWS = ("today", "week", "month")


def birthdays(t: Tables, as_of, window: str = "week") -> DataFrame:
    """Clients whose birthday falls today, in this Monday-to-Sunday week, or this month."""
    if window not in BIRTHDAY_WINDOWS:
        raise ValueError(f"window must be one of {BIRTHDAY_WINDOWS}, not {window!r}")
    r = c.role_holders(t, "user").join(c.staff_keys(t), ["gym_id", "user_id"], "left_anti")
    r = c.with_clock(r, t, as_of)
    users = t.users.filter(F.col("birth_date").isNotNull()).select(
        F.col("id").alias("user_id"), "name", "birth_date")
    out = r.join(users, "user_id", "inner")
    b, today = F.col("birth_date"), F.col("today")
    if window == "today":
        hit = (F.month(b) == F.month(today)) & (F.dayofmonth(b) == F.dayofmonth(today))
    elif window == "month":
        hit = F.month(b) == F.month(today)
    else:
        monday = F.date_sub(today, F.weekday(today))
        week = F.sequence(monday, F.date_add(monday, 6))
        hit = F.exists(week, lambda d: (F.month(d) == F.month(b)) & (F.dayofmonth(d) == F.dayofmonth(b)))
    return out.filter(hit).select(
        "gym_id", "user_id", "name", F.month(b).alias("month"), F.dayofmonth(b).alias("day"))


def membership_ledger(t: Tables) -> DataFrame:
    """Every membership with plan, price and member name; unknown plans or users drop."""
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"),
                                      F.col("name").alias("plan_name"), "price")
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("member_name"))
    out = t.memberships.join(plans, "membership_type_id", "inner").join(users, "user_id", "inner")
    return out.select(
        F.col("id").alias("membership_id"), "gym_id", "user_id", "member_name", "plan_name",
        "price", "start_date", "end_date", "status")


def memberships_by_plan(t: Tables) -> DataFrame:
    """Per gym and plan name, how many memberships have status active (end date unchecked)."""
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"),
                                      F.col("name").alias("plan_name"))
    m = t.memberships.filter(F.col("status") == "active").join(plans, "membership_type_id", "inner")
    return m.groupBy("gym_id", "plan_name").agg(F.count(F.lit(1)).alias("active_count"))


def daily_subscriptions(t: Tables, as_of) -> DataFrame:
    """Memberships created per UTC date in the 30 days up to ``as_of``, any status."""
    end = tc.instant(as_of)
    m = t.memberships.filter(
        (F.col("created_at") > tc.lit_instant(end - dt.timedelta(days=30)))
        & (F.col("created_at") <= tc.lit_instant(end)))
    created = F.to_date(F.col("created_at").cast("timestamp_ntz"))
    return m.groupBy(created.alias("created_date")).agg(F.count(F.lit(1)).alias("new_memberships"))


def membership_state_filter(t: Tables, as_of, state: str) -> DataFrame:
    """Memberships in a requested state relative to the tenant's today."""
    m = c.with_clock(t.memberships, t, as_of).filter(c.membership_state(state))
    return m.select(F.col("id").alias("membership_id"), "gym_id", "user_id", "status", "end_date")


def membership_terms(t: Tables) -> DataFrame:
    """Each membership's end date recomputed from start and plan length, with month overflow."""
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"),
                                      "duration_value", "duration_unit")
    m = t.memberships.join(plans, "membership_type_id", "inner")
    computed = tc.plan_end("start_date", "duration_value", "duration_unit")
    return m.select(
        F.col("id").alias("membership_id"), "start_date", computed.alias("computed_end"),
        F.col("end_date").alias("stored_end"), (computed == F.col("end_date")).alias("matches"))


def lookup_profiles(t: Tables, keys: DataFrame) -> DataFrame:
    """Non-secret profile columns for (gym_id, user_id) keys where the person holds a role there."""
    held = t.user_gym_roles.select(F.col("gym_id").alias("_g"), F.col("user_id").alias("_u")).distinct()
    k = keys.select("gym_id", "user_id").distinct()
    k = k.join(held, k["gym_id"].eqNullSafe(held["_g"]) & (k["user_id"] == held["_u"]), "left_semi")
    users = t.users.select(F.col("id").alias("user_id"), "cedula", "name", "email", "phone",
                           "birth_date", "qr_code")
    return k.join(users, "user_id", "inner").select(
        "gym_id", "user_id", "cedula", "name", "email", "phone", "birth_date", "qr_code")


def autopay_status(t: Tables) -> DataFrame:
    """Per person: stored card, consent, their dates, and whether renewal can run."""
    u = t.users
    has_card = u.payphone_token.isNotNull()
    consent = c.is_true("payphone_consent_signed")
    return u.select(
        F.col("id").alias("user_id"), has_card.alias("has_card"), consent.alias("consent"),
        F.col("payphone_token_date").alias("token_date"),
        F.col("payphone_consent_date").alias("consent_date"),
        (has_card & consent).alias("auto_renew_active"))


def member_roster_pages(t: Tables, page_size: int = 50) -> DataFrame:
    """Each gym's client roster cut into pages of ``page_size`` by name (binary order)."""
    from turnstile.operators.ranking import positions_within

    names = t.users.select(F.col("id").alias("user_id"), "name")
    roster = c.clients(t).join(names, "user_id", "left")
    ranked = positions_within(roster, "gym_id", [F.col("name").asc_nulls_last(), F.col("user_id").asc()],
                              ["name", "user_id"])
    return ranked.select(
        "gym_id", "user_id",
        (F.floor(F.col("position") / page_size) + 1).cast("int").alias("page"),
        "position", "total",
        F.ceil(F.col("total") / page_size).cast("int").alias("pages"))


GYM_PROFILE_COLUMNS = ["id", "slug", "name", "logo_url", "email", "phone", "address", "primary_color",
                       "secondary_color", "theme", "booking_advance_days", "is_active", "timezone"]


def gym_profiles(t: Tables, slugs: list[str] | None = None) -> DataFrame:
    """Public profile columns of gyms; gateway tokens, secrets and passwords are never selected."""
    g = t.gyms if slugs is None else t.gyms.filter(F.col("slug").isin(list(slugs)))
    return g.select(*GYM_PROFILE_COLUMNS).withColumnRenamed("id", "gym_id")
