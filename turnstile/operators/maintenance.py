"""Table maintenance as set-based batch transforms.

Each job is a function of the current tables, an ``as_of`` instant and (where
it takes requests) a request table.  It returns the rows it changes or adds
and, where the job rewrites a table, the next version of that table.  Ids of
generated rows are derived from their natural key, so a rerun or a retried
task produces the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import text
from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.operators.ranking import positions_within
from turnstile.session import pin
from turnstile.sources import schemas
from turnstile.sources.tables import Tables


def stable_id(*cols: str | Column) -> Column:
    """A positive 60-bit id from the md5 of a natural key, the same on every run."""
    parts = [F.col(x) if isinstance(x, str) else x for x in cols]
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _same_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(col).cast(typ).alias(col) for col, typ in schemas.TABLE_COLUMNS[table]])


# ---------------------------------------------------------------- memberships

def expire_memberships(t: Tables, as_of, renewal_grace_days: int = 0) -> tuple[DataFrame, DataFrame]:
    """Active memberships whose end date has passed become ``expired``.

    Returns ``(changes, next_memberships)``.  ``renewal_grace_days`` keeps terms
    active that many days after their end so that renewal retries can reach them.
    A second run with the same ``as_of`` changes nothing.
    """
    m = c.with_clock(t.memberships, t, as_of)
    due = F.coalesce((F.col("status") == "active")
                     & (F.col("end_date") < F.date_sub("today", renewal_grace_days)), F.lit(False))
    m = m.withColumn("_due", due)
    stamp = tc.lit_instant(as_of)
    changes = m.filter("_due").select(
        F.col("id").alias("membership_id"), "gym_id", "user_id", "end_date",
        F.col("status").alias("old_status"), F.lit("expired").alias("new_status"), stamp.alias("updated_at"))
    nxt = (m.withColumn("status", F.when(F.col("_due"), F.lit("expired")).otherwise(F.col("status")))
           .withColumn("updated_at", F.when(F.col("_due"), stamp).otherwise(F.col("updated_at"))))
    return changes, _same_columns(nxt, "memberships")


REMINDER_TITLE = "Tu membresía está por vencer"
REMINDER_MESSAGE = "Tu plan %s vence en %d día(s)."


def expiry_reminders(t: Tables, as_of, days: int = 3) -> DataFrame:
    """One ``membership`` notification per active term ending within ``days`` days.

    ``notification_id`` comes from (membership_id, end_date), so a term already
    reminded for the same end date gets the same id and can be skipped on rerun.
    """
    m = c.with_clock(t.memberships.filter(F.col("status") == "active"), t, as_of)
    m = m.filter(F.col("end_date").between(F.col("today"), F.date_add("today", days)))
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), F.col("name").alias("plan_name"))
    m = m.join(plans, "membership_type_id", "left")
    days_left = F.datediff("end_date", "today").cast("int")
    return m.select(
        stable_id("id", "end_date").alias("notification_id"), F.col("id").alias("membership_id"),
        "user_id", "gym_id", "plan_name", days_left.alias("days_left"), F.lit("membership").alias("type"),
        F.lit(REMINDER_TITLE).alias("title"),
        F.format_string(REMINDER_MESSAGE, F.coalesce("plan_name", F.lit("")), days_left).alias("message"),
        F.lit(False).alias("is_read"), tc.lit_instant(as_of).alias("created_at"))


# ---------------------------------------------------------------- gateway billing

def expire_payment_intents(t: Tables, as_of, minutes: int = 15) -> tuple[DataFrame, DataFrame]:
    """Pending intents strictly older than ``minutes`` become ``expired``."""
    cutoff = tc.lit_instant(tc.instant(as_of) - dt.timedelta(minutes=minutes))
    p = t.payment_intents
    due = F.coalesce((F.col("status") == "pending") & (F.col("created_at") < cutoff), F.lit(False))
    p = p.withColumn("_due", due)
    stamp = tc.lit_instant(as_of)
    changes = p.filter("_due").select(
        F.col("id").alias("intent_id"), "client_transaction_id", "created_at",
        F.lit("expired").alias("new_status"), stamp.alias("updated_at"))
    nxt = (p.withColumn("status", F.when(F.col("_due"), F.lit("expired")).otherwise(F.col("status")))
           .withColumn("updated_at", F.when(F.col("_due"), stamp).otherwise(F.col("updated_at"))))
    return changes, _same_columns(nxt, "payment_intents")


def renewal_candidates(t: Tables, as_of) -> DataFrame:
    """Active auto-renew terms due for a gateway charge today.

    The term ended within the last three days, has failed fewer than three
    times and was not tried today; the member has a stored card and consent;
    the gym has the gateway enabled with a token and a coding password.
    """
    m = c.with_clock(t.memberships, t, as_of)
    failed = F.coalesce("recurring_failed_attempts", F.lit(0))
    m = m.filter(
        (F.col("status") == "active") & c.is_true("auto_renew")
        & F.col("end_date").between(F.date_sub("today", 3), F.col("today"))
        & (failed < 3)
        & (F.col("last_charge_attempt").isNull() | (F.col("last_charge_attempt") != F.col("today"))))
    users = t.users.filter(F.col("payphone_token").isNotNull() & c.is_true("payphone_consent_signed")).select(
        F.col("id").alias("user_id"))
    gyms = t.gyms.filter(c.is_true("payphone_enabled") & F.col("payphone_token").isNotNull()
                         & F.col("payphone_coding_password").isNotNull()).select(F.col("id").alias("gym_id"))
    m = m.join(users, "user_id", "left_semi").join(gyms, "gym_id", "left_semi")
    return m.select(F.col("id").alias("membership_id"), "gym_id", "user_id", "end_date",
                    failed.cast("int").alias("failed_attempts"), "membership_type_id", "today")


def renewal_charge_requests(t: Tables, as_of) -> tuple[DataFrame, DataFrame]:
    """One gateway charge request per renewal candidate, at the plan's list price.

    Returns ``(charges, next_memberships)``; the next table stamps
    ``last_charge_attempt`` with the tenant's today, and ``updated_at``, on every candidate.
    """
    cand = renewal_candidates(t, as_of)
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), "price")
    users = t.users.select(F.col("id").alias("user_id"), "phone", "name", "email")
    ch = cand.join(plans, "membership_type_id", "inner").join(users, "user_id", "inner")
    name = text.strip_outer(F.col("name"))
    charges = ch.select(
        "membership_id", "user_id", "gym_id", "membership_type_id",
        (F.col("price") * 100).cast("long").alias("amount_cents"),
        text.gateway_phone(F.col("phone")).alias("phone"),
        text.first_name(name).alias("first_name"), text.last_name(name).alias("last_name"), "email",
        F.concat(F.lit("renewal-"), F.col("membership_id").cast("string"), F.lit("-"),
                 F.date_format("today", "yyyyMMdd")).alias("reference"))
    stamp = cand.select(F.col("membership_id").alias("id"), F.col("today").alias("_stamp"))
    nxt = t.memberships.join(stamp, "id", "left").withColumns({
        "last_charge_attempt": F.coalesce("_stamp", "last_charge_attempt"),
        "updated_at": F.when(F.col("_stamp").isNotNull(), tc.lit_instant(as_of)).otherwise(F.col("updated_at"))})
    return charges, _same_columns(nxt, "memberships")


# ---------------------------------------------------------------- classes

def generate_class_instances(t: Tables, as_of, days: int = 7) -> DataFrame:
    """Dated classes for active slots of active gyms over today..today+days not yet present.

    ``class_id`` derives from (schedule_id, class_date), so reruns add nothing.
    """
    gyms = t.gyms.filter(c.is_true("is_active")).select(F.col("id").alias("gym_id"))
    clock = tc.gym_clock(t.gyms, as_of).select("gym_id", "today").join(gyms, "gym_id", "left_semi")
    s = t.schedules.filter(c.is_true("is_active")).withColumnRenamed("id", "schedule_id")
    s = s.join(clock, "gym_id", "inner")
    s = s.withColumn("class_date", F.explode(F.sequence(F.col("today"), F.date_add("today", days))))
    s = s.filter((F.dayofweek("class_date") - 1) == F.col("day_of_week"))
    existing = t.class_instances.select("schedule_id", "class_date")
    s = s.join(existing, ["schedule_id", "class_date"], "left_anti")
    sessions = t.sessions.select(F.col("id").alias("session_id"), "max_capacity")
    s = s.join(sessions, "session_id", "inner")
    return s.select(
        stable_id("schedule_id", "class_date").alias("class_id"), "gym_id", "schedule_id", "session_id",
        "instructor_id", "class_date", "start_time", "end_time", "max_capacity",
        F.lit("scheduled").alias("status"), tc.lit_instant(as_of).alias("created_at"))


def class_rows(generated: DataFrame) -> DataFrame:
    """Generated classes in the ``class_instances`` layout."""
    return _same_columns(generated.withColumnRenamed("class_id", "id"), "class_instances")


def admit_bookings(t: Tables, requests: DataFrame, as_of, current: DataFrame | None = None,
                   into: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Admit booking requests per class in (requested_at, request_id) order.

    ``requests``: request_id, requested_at, gym_id, user_id, class_instance_id.
    ``current`` is the bookings table before the requests (default ``t.bookings``);
    its confirmed rows hold seats.  ``into`` is the table that admitted requests
    join (default ``current``).  Decisions, checked in order: no_membership (no
    live term in the request's gym), no_class (not in that gym, or cancelled), full (no seat
    left at that point), duplicate (the user already holds the seat), admitted.
    Seats go to first requests by their position within the class (computed
    without gathering a hot class in one task), and a repeated request is full
    once the class's last seat went to an earlier request.  This gives the same
    result as processing the requests one at a time.

    Returns ``(decisions, next_bookings)``; an admitted request reconfirms the
    person's existing booking row for the class or adds one.
    """
    current = t.bookings if current is None else current
    into = current if into is None else into
    live = c.live_memberships(t, as_of).select("gym_id", "user_id").distinct().withColumn("_live", F.lit(True))
    classes = t.class_instances.select(F.col("id").alias("class_instance_id"), F.col("gym_id").alias("_class_gym"),
                                       F.col("status").alias("_class_status"), "max_capacity")
    held = current.filter(F.col("status") == "confirmed")
    taken = held.groupBy("class_instance_id").agg(F.count(F.lit(1)).alias("_taken"))
    holders = held.select("class_instance_id", "user_id").distinct().withColumn("_holder", F.lit(True))
    r = (requests.join(classes, "class_instance_id", "left").join(live, ["gym_id", "user_id"], "left")
         .join(taken, "class_instance_id", "left").join(holders, ["class_instance_id", "user_id"], "left"))
    seats = F.col("max_capacity") - F.coalesce("_taken", F.lit(0))
    class_ok = F.coalesce((F.col("_class_gym") == F.col("gym_id")) & (F.col("_class_status") != "cancelled"), F.lit(False))
    r = r.withColumn("_eligible", c.is_true("_live") & class_ok).withColumn("_seats", seats)
    order = [F.col("requested_at").asc(), F.col("request_id").asc()]
    per_user = Window.partitionBy("class_instance_id", "user_id", "_eligible").orderBy(*order)
    r = r.withColumn("_first", F.col("_eligible") & (F.row_number().over(per_user) == 1) & ~c.is_true("_holder"))
    # Seat claims are the positions of first requests within their class; a hot
    # class is spread over many tasks (see ``positions_within``).
    firsts = r.filter("_first").select("class_instance_id", "request_id", "requested_at", "_seats")
    claims = positions_within(firsts, "class_instance_id", order, ["request_id", "requested_at", "_seats"])
    claims = claims.select("request_id", (F.col("position") + 1).alias("_claims"),
                           "class_instance_id", "requested_at", "_seats")
    # The class is full from the request that takes its last seat on.
    filled = claims.filter(F.col("_claims") == F.col("_seats")).select(
        "class_instance_id", F.col("requested_at").alias("_fill_at"), F.col("request_id").alias("_fill_id"))
    r = r.join(claims.select("request_id", "_claims"), "request_id", "left").join(filled, "class_instance_id", "left")
    after_fill = F.col("_fill_at").isNotNull() & (
        (F.col("requested_at") > F.col("_fill_at"))
        | ((F.col("requested_at") == F.col("_fill_at")) & (F.col("request_id") > F.col("_fill_id"))))
    no_seat = (F.col("_seats") <= 0) | after_fill
    decision = (F.when(~c.is_true("_live"), F.lit("no_membership"))
                .when(~class_ok, F.lit("no_class"))
                .when(F.col("_first") & (F.col("_claims") <= F.col("_seats")), F.lit("admitted"))
                .when(F.col("_first"), F.lit("full"))
                .when(no_seat, F.lit("full"))
                .otherwise(F.lit("duplicate")))
    # decided once, then shared by the returned decisions and the next bookings table
    decisions = pin(r.select("request_id", "user_id", "class_instance_id", decision.alias("decision"),
                             "gym_id", "requested_at"))
    admitted = decisions.filter(F.col("decision") == "admitted")
    stamp = tc.lit_instant(as_of)
    existing = into.join(admitted.select("user_id", "class_instance_id", F.lit(True).alias("_again")),
                            ["user_id", "class_instance_id"], "left")
    updated = (existing.withColumn("status", F.when(c.is_true("_again"), F.lit("confirmed")).otherwise(F.col("status")))
               .withColumn("updated_at", F.when(c.is_true("_again"), stamp).otherwise(F.col("updated_at"))))
    added = admitted.join(into.select("user_id", "class_instance_id"), ["user_id", "class_instance_id"],
                          "left_anti").select(
        stable_id("user_id", "class_instance_id").alias("id"), "gym_id", "user_id", "class_instance_id",
        F.lit("confirmed").alias("status"), F.col("user_id").alias("booked_by"),
        F.lit("user").alias("booked_by_role"), F.col("requested_at").alias("created_at"),
        stamp.alias("updated_at"))
    nxt = _same_columns(updated, "bookings").unionByName(_same_columns(added, "bookings"))
    return decisions.select("request_id", "user_id", "class_instance_id", "decision"), nxt


# ---------------------------------------------------------------- door entry

def person_codes(t: Tables) -> DataFrame:
    """(gym_id, code) -> user_id for people with an active role: their QR code and cedula.

    When one code names several people in a gym, the lowest id wins.
    """
    roles = t.user_gym_roles.filter(c.is_true("is_active")).select("gym_id", "user_id").distinct()
    users = t.users.select(F.col("id").alias("user_id"), "qr_code", "cedula")
    codes = roles.join(users, "user_id", "inner").select(
        "gym_id", "user_id", F.explode(F.array("qr_code", "cedula")).alias("code"))
    codes = codes.filter(F.col("code").isNotNull())
    return codes.groupBy("gym_id", "code").agg(F.min("user_id").alias("user_id"))


def latest_active_terms(t: Tables) -> DataFrame:
    """Per (gym, person) the active membership ending last (ties: lowest id).

    A scan is valid on a date exactly when this term has not ended by then, so
    scans only need an equi-join with it.
    """
    m = t.memberships.filter(F.col("status") == "active")
    return c.pick_one(m, ["gym_id", "user_id"], [F.col("end_date"), -F.col("id")], ["id", "end_date"]).select(
        "gym_id", "user_id", F.col("id").alias("membership_id"), F.col("end_date").alias("_term_end"))


def decide_entries(t: Tables, scans: DataFrame) -> DataFrame:
    """Door decisions from equi-joins with static lookups only (usable on a stream).

    Codes meet their owner's term first, so that the scans, by far the most rows, are matched once.
    """
    holders = person_codes(t).join(latest_active_terms(t), ["gym_id", "user_id"], "left")
    zones = t.gyms.select(F.col("id").alias("gym_id"), tc.zone("timezone").alias("tz"))
    matched = scans.join(holders, ["gym_id", "code"], "left").join(zones, "gym_id", "left")
    day = F.to_date(tc.to_local("requested_at", F.coalesce("tz", F.lit(tc.DEFAULT_ZONE))))
    out = matched.withColumn("_day", day)
    ok = F.col("_term_end").isNotNull() & (F.col("_term_end") >= F.col("_day"))
    result = (F.when(F.col("user_id").isNull(), F.lit("unknown"))
              .when(ok, F.lit("valid")).otherwise(F.lit("no_membership")))
    return out.select("scan_id", "gym_id", "user_id", result.alias("result"),
                      F.when(ok, F.col("membership_id")).alias("membership_id"), "requested_at")


def validate_entries(t: Tables, scans: DataFrame) -> DataFrame:
    """Decide door scans: unknown, no_membership or valid with the live membership.

    ``scans``: scan_id, gym_id, code, requested_at.  The code matches a QR code
    or cedula exactly, among people with an active role in the gym.  The
    membership must be active and not ended on the scan's local date; the one
    ending last wins, ties to the lowest id.
    """
    return decide_entries(t, scans)


def entry_attendance_rows(decisions: DataFrame) -> DataFrame:
    """One ``qr`` attendance row per valid scan, id derived from the scan."""
    v = decisions.filter(F.col("result") == "valid")
    rows = v.select(stable_id(F.lit("scan"), "scan_id").alias("id"), "gym_id", "user_id", "membership_id",
                    F.lit(None).cast("long").alias("booking_id"), F.col("requested_at").alias("check_in_time"),
                    F.lit("qr").alias("method"), F.lit(None).cast("long").alias("validated_by"),
                    F.lit(None).cast("string").alias("notes"))
    return _same_columns(rows, "attendance")


# ---------------------------------------------------------------- tenants

def apply_tenant_payments(t: Tables, payments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold each gym's platform payments in (paid_at, gym) order into its next due date.

    ``payments``: gym_id, paid_at (timestamp), months (NULL means 1), amount.
    Each payment covers ``months`` from the current due date (``saas_next_payment``,
    or the first payment's date when NULL), with short months overflowing, and
    reactivates the gym.  Returns ``(per_gym, next_gyms, payment_rows)``.
    """
    p = payments.withColumn("months", F.coalesce("months", F.lit(1)).cast("int"))
    g = t.gyms.select(F.col("id").alias("gym_id"), "saas_next_payment")
    per = p.groupBy("gym_id").agg(
        F.sort_array(F.collect_list(F.struct("paid_at", "months"))).alias("_seq"),
        F.sum("months").cast("int").alias("months_paid"), F.max("paid_at").alias("_paid"))
    per = per.join(g, "gym_id", "inner")
    start = F.coalesce("saas_next_payment", F.to_date(F.col("_seq")[0]["paid_at"].cast("timestamp_ntz")))
    due = F.aggregate("_seq", start, lambda acc, x: tc.add_months_overflow(acc, x["months"]))
    per = per.select("gym_id", due.alias("saas_next_payment"), F.lit("active").alias("saas_status"), "months_paid", "_paid")
    upd = per.select("gym_id", F.col("saas_next_payment").alias("_due"), "_paid")
    per = per.drop("_paid")
    nxt = (t.gyms.join(upd, t.gyms["id"] == upd["gym_id"], "left")
           .withColumn("saas_next_payment", F.coalesce("_due", "saas_next_payment"))
           .withColumn("updated_at", F.coalesce("_paid", "updated_at"))
           .withColumn("saas_status", F.when(F.col("_due").isNotNull(), F.lit("active")).otherwise(F.col("saas_status"))))
    nxt = _same_columns(nxt, "gyms")
    rows = p.select(stable_id("gym_id", "paid_at", "months").alias("id"), "gym_id", "amount", "months",
                    "paid_at", F.col("months").alias("months_covered"))
    return per, nxt, rows
