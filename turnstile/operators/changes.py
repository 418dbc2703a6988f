"""Request-driven changes: sales, cancellations, bookings, marks and class cancellations.

Every job takes the current tables and a table of requests, and returns a
decision with a reason per request plus the next version of each table it
touches (or the rows it adds).  Requests carry ``request_id`` and
``requested_at`` and are applied in (requested_at, request_id) order; where
order matters the job ranks requests per key instead of looping.  Within one
batch, cancellations should be applied before admissions or sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.operators.classes import class_start_local
from turnstile.operators.maintenance import _same_columns, stable_id
from turnstile.operators.occupancy import ACCEPTED, INSIDE, decide_occupancy
from turnstile.session import pin
from turnstile.sources.tables import Tables

def request_order() -> list[Column]:
    """Requests apply in (requested_at, request_id) order."""
    return [F.col("requested_at").asc(), F.col("request_id").asc()]


def _decide(*rules: tuple[Column, str], otherwise: str) -> Column:
    """The first rule that holds names the decision."""
    expr = F.lit(otherwise)
    for cond, name in reversed(rules):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def _after_first(valid: Column, key: str | list[str]) -> Column:
    """Whether an earlier request for the same ``key`` was ``valid`` and so has already taken effect.

    A request that is refused leaves the way free for the next one.
    """
    order = F.struct("requested_at", "request_id")
    return order > F.min(F.when(F.coalesce(valid, F.lit(False)), order)).over(Window.partitionBy(key))


def _holds(*conditions: Column) -> Column:
    """Whether any of the conditions is true; unknown ones are not."""
    out = F.lit(False)
    for cond in conditions:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def _update(table: DataFrame, changes: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """``table`` with ``columns`` replaced from ``changes`` (``key`` + ``new_<col>``) where a change exists."""
    ch = changes.withColumn("_hit", F.lit(True))
    out = table.join(ch, key, "left")
    for col in columns:
        out = out.withColumn(col, F.when(F.col("_hit"), F.col(f"new_{col}")).otherwise(F.col(col)))
    return _same_columns(out, name)


# ---------------------------------------------------------------- membership sales

def activate_memberships(t: Tables, purchases: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Post membership purchases: expire the member's active terms, add the new term and a paid payment.

    ``purchases``: request_id, requested_at, gym_id, actor_id, actor_role,
    user_id, membership_type_id, start_date, method, amount, notes.  Admins may
    sell inactive plans and override the amount (0 or NULL means the list
    price); the front desk sells active plans at list price.  Unused days of the
    replaced term are lost.  When one member buys twice in a batch only the
    last term stays active.  Returns ``(decisions, next_memberships, new_payments)``.
    """
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), F.col("gym_id").alias("_plan_gym"),
                                      "duration_value", "duration_unit", "price", F.col("is_active").alias("_plan_on"))
    p = c.with_clock(purchases, t, as_of).join(plans, "membership_type_id", "left")
    admin = F.col("actor_role") == "admin"
    decision = _decide((F.col("_plan_gym").isNull() | (F.col("_plan_gym") != F.col("gym_id")), "no_plan"),
                       (~admin & ~c.is_true("_plan_on"), "inactive_plan"), otherwise="posted")
    p = pin(p.withColumn("decision", decision))
    ok = p.filter(F.col("decision") == "posted")
    last = Window.partitionBy("gym_id", "user_id").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    ok = ok.withColumn("_last", F.row_number().over(last) == 1)
    start = F.coalesce("start_date", "today")
    stamp = tc.lit_instant(as_of)
    new_terms = ok.select(
        stable_id(F.lit("membership"), "request_id").alias("id"), "user_id", "gym_id", "membership_type_id",
        start.alias("start_date"), tc.plan_end(start, F.col("duration_value"), F.col("duration_unit")).alias("end_date"),
        F.when(F.col("_last"), F.lit("active")).otherwise(F.lit("expired")).alias("status"),
        F.lit(False).alias("auto_renew"), F.col("requested_at").alias("created_at"), stamp.alias("updated_at"),
        F.lit(0).alias("recurring_failed_attempts"), F.lit(None).cast("date").alias("last_charge_attempt"))
    buyers = ok.select("gym_id", "user_id").distinct().withColumn("_buyer", F.lit(True))
    m = t.memberships.join(buyers, ["gym_id", "user_id"], "left")
    replaced = c.is_true("_buyer") & (F.col("status") == "active")
    m = (m.withColumn("updated_at", F.when(replaced, stamp).otherwise(F.col("updated_at")))
         .withColumn("status", F.when(replaced, F.lit("expired")).otherwise(F.col("status"))))
    nxt = _same_columns(m, "memberships").unionByName(_same_columns(new_terms, "memberships"))
    amount = F.when(admin, F.coalesce(F.when(F.col("amount") != 0, F.col("amount")), F.col("price"))).otherwise(
        F.col("price"))
    payments = ok.select(
        stable_id(F.lit("payment"), "request_id").alias("id"), "gym_id", "user_id",
        stable_id(F.lit("membership"), "request_id").alias("membership_id"), "membership_type_id",
        amount.alias("amount"), F.coalesce("method", F.lit("efectivo")).alias("method"),
        F.lit("pagado").alias("status"), "notes", F.col("actor_id").alias("registered_by"),
        F.lit(None).cast("string").alias("payphone_transaction_id"),
        F.lit(None).cast("string").alias("payphone_response"), F.col("requested_at").alias("created_at"))
    decisions = p.select("request_id", "gym_id", "user_id", "decision",
                         F.when(F.col("decision") == "posted", stable_id(F.lit("membership"), "request_id"))
                         .alias("membership_id"))
    return decisions, nxt, _same_columns(payments, "payments")


# ---------------------------------------------------------------- membership cancellation

def cancel_memberships(t: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cancel memberships, clear auto-renew and void the latest paid payment.

    ``requests``: request_id, requested_at, gym_id, actor_id, actor_role,
    membership_id, refund_ok.  The front desk is refused for gateway payments,
    payments another person registered, or payments of another local day.  An
    admin cancelling a gateway payment needs ``refund_ok``.  Returns
    ``(decisions, next_memberships, next_payments)``.
    """
    m = t.memberships.select(F.col("id").alias("membership_id"), F.col("gym_id").alias("_m_gym"),
                             F.col("status").alias("_m_status"))
    paid = c.paid_payments(t).filter(F.col("membership_id").isNotNull())
    latest = c.pick_one(paid, ["membership_id"], [F.col("created_at"), F.col("id")],
                        ["id", "method", "registered_by", "created_at"]).select(
        "membership_id", F.col("id").alias("payment_id"), F.col("method").alias("_pay_method"),
        F.col("registered_by").alias("_registrar"), F.col("created_at").alias("_paid_at"))
    r = c.with_clock(requests.join(m, "membership_id", "left").join(latest, "membership_id", "left"), t, as_of)
    desk = F.col("actor_role") != "admin"
    gateway = F.col("_pay_method") == "payphone"
    paid_day = F.to_date(tc.to_local("_paid_at", F.col("tz")))
    not_found = F.col("_m_gym").isNull() | (F.col("_m_gym") != F.col("gym_id"))
    cancelled = F.col("_m_status") == "cancelled"
    refused = [
        (desk & gateway, "gateway_payment"),
        (desk & F.col("payment_id").isNotNull() & ~F.col("_registrar").eqNullSafe(F.col("actor_id")), "other_registrar"),
        (desk & F.col("payment_id").isNotNull() & (paid_day != F.col("today")), "other_day"),
        (~desk & gateway & ~c.is_true("refund_ok"), "refund_failed")]
    valid = ~_holds(not_found, cancelled, *[cond for cond, _ in refused])
    decision = _decide((not_found, "not_found"), (_holds(cancelled, _after_first(valid, "membership_id")), "already_cancelled"),
                       *refused, otherwise="cancelled")
    r = pin(r.withColumn("decision", decision))
    done = r.filter(F.col("decision") == "cancelled")
    stamp = tc.lit_instant(as_of)
    mem_changes = done.select(F.col("membership_id").alias("id"), F.lit("cancelled").alias("new_status"),
                              F.lit(False).alias("new_auto_renew"), stamp.alias("new_updated_at"))
    nxt_m = _update(t.memberships, mem_changes, "id", ["status", "auto_renew", "updated_at"], "memberships")
    pay_changes = done.filter(F.col("payment_id").isNotNull()).select(
        F.col("payment_id").alias("id"), F.lit("anulado").alias("new_status"))
    nxt_p = _update(t.payments, pay_changes, "id", ["status"], "payments")
    decisions = r.select("request_id", "membership_id", "decision",
                         F.when(F.col("decision") == "cancelled", F.col("payment_id")).alias("voided_payment_id"))
    return decisions, nxt_m, nxt_p


# ---------------------------------------------------------------- bookings

def _booking_context(t: Tables, requests: DataFrame) -> DataFrame:
    b = t.bookings.select(F.col("id").alias("booking_id"), F.col("user_id").alias("_owner"),
                          F.col("status").alias("_b_status"), "class_instance_id", F.col("gym_id").alias("_b_gym"))
    ci = t.class_instances.select(F.col("id").alias("class_instance_id"), "class_date", "start_time")
    out = requests.join(b, "booking_id", "left").join(ci, "class_instance_id", "left")
    out = c.with_clock(out, t, "1970-01-01", gym_col="_b_gym", cols=("tz",))
    return out.withColumn("_local_req", tc.to_local("requested_at", F.col("tz"))).withColumn(
        "_start", class_start_local())


def cancel_bookings(t: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Members cancel their own confirmed bookings strictly before the class's local start.

    ``requests``: request_id, requested_at, user_id, booking_id.
    Returns ``(decisions, next_bookings)``.
    """
    r = _booking_context(t, requests)
    not_found, foreign = F.col("_owner").isNull(), F.col("_owner") != F.col("user_id")
    closed, late = F.col("_b_status") != "confirmed", F.col("_start").isNull() | (F.col("_local_req") >= F.col("_start"))
    valid = ~_holds(not_found, foreign, closed, late)
    decision = _decide((not_found, "not_found"), (foreign, "not_owner"),
                       (_holds(closed, _after_first(valid, "booking_id")), "not_confirmed"), (late, "too_late"),
                       otherwise="cancelled")
    r = pin(r.withColumn("decision", decision))
    ch = r.filter(F.col("decision") == "cancelled").select(
        F.col("booking_id").alias("id"), F.lit("cancelled").alias("new_status"), tc.lit_instant(as_of).alias("new_updated_at"))
    return (r.select("request_id", "booking_id", "user_id", "decision"),
            _update(t.bookings, ch, "id", ["status", "updated_at"], "bookings"))


def mark_attendance(t: Tables, marks: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Set bookings to attended or no_show from coach or admin marks, whatever the prior status.

    ``marks``: request_id, requested_at, actor_id, actor_role, booking_id,
    attended.  Coaches may mark only from the class's local start to one hour
    after it; admins at any time.  The last accepted mark per booking wins.
    """
    r = _booking_context(t, marks)
    coach = F.col("actor_role") != "admin"
    late = F.col("_local_req") > F.timestamp_add("HOUR", F.lit(1), F.col("_start"))
    early = F.col("_local_req") < F.col("_start")
    decision = _decide((F.col("_owner").isNull(), "not_found"), (coach & (early | late), "outside_window"),
                       otherwise="marked")
    r = pin(r.withColumn("decision", decision))
    ok = r.filter(F.col("decision") == "marked")
    last = Window.partitionBy("booking_id").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    ok = ok.withColumn("_rn", F.row_number().over(last)).filter(F.col("_rn") == 1)
    ch = ok.select(F.col("booking_id").alias("id"),
                   F.when(c.is_true("attended"), F.lit("attended")).otherwise(F.lit("no_show")).alias("new_status"),
                   tc.lit_instant(as_of).alias("new_updated_at"))
    return (r.select("request_id", "booking_id", "decision"),
            _update(t.bookings, ch, "id", ["status", "updated_at"], "bookings"))


CLASS_CANCEL_TITLE = "Clase cancelada"
CLASS_CANCEL_MESSAGE = "Tu clase del %s fue cancelada."


def cancel_classes(t: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Cancel one class (``class_instance_id``) or a gym's whole day (``class_date``).

    ``requests``: request_id, requested_at, gym_id, class_instance_id, class_date.
    The classes' confirmed bookings are cancelled and each booked member gets a
    ``class`` notification.  Returns ``(report, next_classes, next_bookings,
    notifications)``; the report counts classes and bookings per request.
    """
    ci = t.class_instances.filter(F.col("status") == "scheduled").select(
        F.col("id").alias("_class"), F.col("gym_id").alias("_gym"), F.col("class_date").alias("_date"))
    one = requests.filter(F.col("class_instance_id").isNotNull())
    day = requests.filter(F.col("class_instance_id").isNull() & F.col("class_date").isNotNull())
    hit = one.join(ci, (one["class_instance_id"] == ci["_class"]) & (one["gym_id"] == ci["_gym"]), "inner").unionByName(
        day.join(ci, (day["gym_id"] == ci["_gym"]) & (day["class_date"] == ci["_date"]), "inner"))
    first = Window.partitionBy("_class").orderBy(*request_order())
    hit = pin(hit.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1))
    booked = t.bookings.filter(F.col("status") == "confirmed").select(
        F.col("id").alias("_booking"), F.col("class_instance_id").alias("_class"), "user_id")
    dropped = hit.join(booked, "_class", "inner")
    stamp = tc.lit_instant(as_of)
    classes_next = _update(t.class_instances, hit.select(F.col("_class").alias("id"), F.lit("cancelled").alias("new_status")),
                           "id", ["status"], "class_instances")
    bookings_next = _update(t.bookings, dropped.select(F.col("_booking").alias("id"), F.lit("cancelled").alias("new_status"),
                                                       stamp.alias("new_updated_at")),
                            "id", ["status", "updated_at"], "bookings")
    notes = dropped.select(
        stable_id(F.lit("class-cancel"), "_booking").alias("notification_id"), "user_id", F.col("_gym").alias("gym_id"),
        F.lit(CLASS_CANCEL_TITLE).alias("title"),
        F.format_string(CLASS_CANCEL_MESSAGE, F.date_format("_date", "d/M/yyyy")).alias("message"),
        F.lit("class").alias("type"), F.lit(False).alias("is_read"), stamp.alias("created_at"))
    counts = hit.groupBy("request_id").agg(F.count(F.lit(1)).alias("classes_cancelled")).join(
        dropped.groupBy("request_id").agg(F.count(F.lit(1)).alias("bookings_cancelled")), "request_id", "left")
    report = requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce("classes_cancelled", F.lit(0)).cast("long").alias("classes_cancelled"),
        F.coalesce("bookings_cancelled", F.lit(0)).cast("long").alias("bookings_cancelled"))
    return report, classes_next, bookings_next, notes


def replay_booking_log(t: Tables, requests: DataFrame) -> DataFrame:
    """Decide bookings and cancellations of classes in one order, from empty classes on.

    ``requests``: booking_id, action ('book', 'cancel'), gym_id, user_id, class_instance_id and
    requested_at, at most one of each action for a booking.  Requests apply by time (unknown times
    first), bookings before cancellations.  A seat that is given back can be booked by the very next
    request.  The first reason that holds refuses a booking: ``no_class`` in that gym, class
    ``started``, ``full``, or ``duplicate`` if the person has a seat there; and a cancellation:
    ``no_booking`` if that booking holds no seat, or ``started``.  Memberships aren't checked.
    """
    classes = t.class_instances.select(F.col("id").alias("class_instance_id"), "gym_id", "class_date", "start_time", "max_capacity", F.lit(True).alias("_class"))
    r = c.with_clock(requests.join(classes, ["class_instance_id", "gym_id"], "left"), t, "1970-01-01", cols=("tz",))
    books, local = F.col("action") == "book", tc.to_local("requested_at", F.col("tz"))
    started = F.when(books, local > class_start_local()).otherwise(local >= class_start_local())
    r = r.withColumn("_request", F.concat_ws(" ", "action", "booking_id"))
    r = pin(r.withColumn("_started", c.is_true("_class") & F.coalesce(started, F.lit(False))).withColumn("_books", books)
            .select("_request", "booking_id", "action", "class_instance_id", "requested_at", "user_id", "max_capacity", "_class", "_started", "_books"))
    asks = r.where(c.is_true("_class") & ~F.col("_started"))
    outcomes = decide_occupancy(asks.select(
        F.col("_request").alias("request"), F.col("class_instance_id").alias("place"),
        F.coalesce(F.col("user_id").cast("string"), F.concat(F.lit("booking "), "booking_id")).alias("person"), F.col("booking_id").alias("seat"),
        F.col("_books").alias("enters"), F.col("max_capacity").cast("long").alias("room"), F.lit(False).alias("was_inside"), F.lit(False).alias("once"),
        "requested_at", (~F.col("_books")).alias("_then"), "booking_id"), ["requested_at", "_then", "booking_id"])
    out = r.join(outcomes.select(F.col("request").alias("_request"), "outcome"), "_request", "left")
    # Past the start a seat stays taken; whether this booking has one is told by its own request.
    own = Window.partitionBy("booking_id")
    booked_at = F.max(F.when(F.col("_books") & (F.col("outcome") == ACCEPTED), F.struct("requested_at"))).over(own)
    holds = F.coalesce(booked_at <= F.struct("requested_at"), F.lit(False))
    decision = (F.when(~F.col("_books"), F.when(~holds, "no_booking").when(F.col("_started"), "started").otherwise("accepted"))
                .when(~c.is_true("_class"), "no_class").when(F.col("_started"), "started")
                .when(F.col("outcome") == INSIDE, "duplicate").otherwise(F.col("outcome")))
    return out.select("booking_id", "action", "class_instance_id", "requested_at", decision.alias("decision"))
