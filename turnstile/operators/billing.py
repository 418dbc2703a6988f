"""Gateway billing changes: settling confirmations, renewal outcomes, autopay preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.operators.changes import _after_first, _decide, _holds, _update
from turnstile.operators.claims import first_claims
from turnstile.operators.maintenance import _same_columns, stable_id
from turnstile.operators.tenants import charged_cents
from turnstile.session import pin
from turnstile.sources.tables import Tables

RESPONSE_SCHEMA = "transactionStatus string, status string, statusCode int, transactionId string"


def _approved(resp) -> object:
    status = F.coalesce(resp["transactionStatus"], resp["status"])
    return (status == "Approved") & (resp["statusCode"] == 3)


def _notes(df: DataFrame, key: str, kind: str, title: str, message, as_of) -> DataFrame:
    return df.select(stable_id(F.lit(kind), key).alias("notification_id"), "user_id", "gym_id",
                     F.lit(title).alias("title"), message.alias("message"), F.lit("payment").alias("type"),
                     F.lit(False).alias("is_read"), tc.lit_instant(as_of).alias("created_at"))


def settle_payment_intents(t: Tables, confirmations: DataFrame, as_of) -> dict[str, DataFrame]:
    """Settle gateway confirmations of checkout intents.

    ``confirmations``: request_id, requested_at, user_id, client_transaction_id,
    card_token, response (JSON with transactionStatus, statusCode,
    transactionId).  Unknown or another member's intents are rejected;
    completed or failed intents are skipped; a transaction id already on a
    payment, or sent for another intent in the same batch, is a replay and
    changes nothing.  Approval (``Approved`` and code 3)
    adds the membership term and a gateway payment, stores the card, completes
    the intent and, with consent and a card, turns on auto-renew and restores
    the recurring discount.  Anything else fails the intent.  An expired intent
    can still be settled.  Returns a dict of ``decisions``, ``intents`` (next),
    ``memberships`` (next), ``payments`` (added), ``users`` (next), ``notifications``.
    """
    intents = t.payment_intents.select(
        F.col("id").alias("intent_id"), "client_transaction_id", F.col("user_id").alias("_owner"),
        F.col("gym_id"), "membership_type_id", "amount", F.col("status").alias("_i_status"))
    used = t.payments.filter(F.col("payphone_transaction_id").isNotNull()).select(
        F.col("payphone_transaction_id").alias("_tx")).distinct().withColumn("_used", F.lit(True))
    r = confirmations.withColumn("_r", F.from_json("response", RESPONSE_SCHEMA))
    r = r.withColumn("_tx", F.col("_r.transactionId"))
    r = r.join(intents, "client_transaction_id", "left").join(used, "_tx", "left")
    unknown, foreign = F.col("intent_id").isNull(), F.col("_owner") != F.col("user_id")
    closed = F.col("_i_status").isin("completed", "failed")
    valid = ~_holds(unknown, foreign, closed, c.is_true("_used"))
    # An intent is settled once, and a gateway transaction pays for one intent only.
    accepted = first_claims(r.where(valid).select(
        F.col("request_id").alias("request"), F.col("intent_id").alias("one"), F.col("_tx").alias("other"),
        F.coalesce(_approved(F.col("_r")), F.lit(False)).alias("keeps_other"), "requested_at", "request_id"), ["requested_at", "request_id"])
    r = r.join(accepted.select(F.col("request").alias("request_id"), F.lit(True).alias("_accepted")), "request_id", "left")
    decision = _decide((unknown, "unknown_intent"), (foreign, "foreign_intent"),
                       (_holds(closed, _after_first(F.col("_accepted"), "client_transaction_id")), "already_settled"),
                       (~c.is_true("_accepted"), "replay"),
                       (_approved(F.col("_r")), "completed"), otherwise="failed")
    r = pin(c.with_clock(r.withColumn("decision", decision), t, as_of))
    stamp = tc.lit_instant(as_of)
    settled = r.filter(F.col("decision").isin("completed", "failed"))
    nxt_intents = _update(t.payment_intents, settled.select(
        F.col("intent_id").alias("id"), F.col("decision").alias("new_status"), F.col("_tx").alias("new_payphone_transaction_id"),
        F.col("response").alias("new_payphone_response"), stamp.alias("new_updated_at")),
        "id", ["status", "payphone_transaction_id", "payphone_response", "updated_at"], "payment_intents")
    won = settled.filter(F.col("decision") == "completed")
    users = t.users.select(F.col("id").alias("user_id"), c.is_true("payphone_consent_signed").alias("_consent"))
    won = won.join(users, "user_id", "left")
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), "duration_value", "duration_unit")
    won = won.join(plans, "membership_type_id", "left")
    renew = c.is_true("_consent") & F.col("card_token").isNotNull()
    # Of several terms bought by one person, the last one replaces the others.
    latest = Window.partitionBy("gym_id", "user_id").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    won = won.withColumn("_term", F.when(F.row_number().over(latest) == 1, "active").otherwise("expired"))
    new_terms = won.select(
        stable_id(F.lit("membership"), "client_transaction_id").alias("id"), "user_id", "gym_id", "membership_type_id",
        F.col("today").alias("start_date"), tc.plan_end(F.col("today"), F.col("duration_value"), F.col("duration_unit")).alias("end_date"),
        F.col("_term").alias("status"), (renew & (F.col("_term") == "active")).alias("auto_renew"), stamp.alias("created_at"),
        stamp.alias("updated_at"), F.lit(0).alias("recurring_failed_attempts"), F.lit(None).cast("date").alias("last_charge_attempt"))
    buyers = won.select("gym_id", "user_id").distinct().withColumn("_buyer", F.lit(True))
    m = t.memberships.join(buyers, ["gym_id", "user_id"], "left")
    replaced = c.is_true("_buyer") & (F.col("status") == "active")
    m = (m.withColumn("updated_at", F.when(replaced, stamp).otherwise(F.col("updated_at")))
         .withColumn("status", F.when(replaced, F.lit("expired")).otherwise(F.col("status"))))
    nxt_m = _same_columns(m, "memberships").unionByName(_same_columns(new_terms, "memberships"))
    pays = won.select(
        stable_id(F.lit("payment"), "client_transaction_id").alias("id"), "gym_id", "user_id",
        stable_id(F.lit("membership"), "client_transaction_id").alias("membership_id"), "membership_type_id", "amount",
        F.lit("payphone").alias("method"), F.lit("pagado").alias("status"), F.lit(None).cast("string").alias("notes"),
        F.lit(None).cast("long").alias("registered_by"), F.col("_tx").alias("payphone_transaction_id"),
        F.col("response").alias("payphone_response"), stamp.alias("created_at"))
    card = won.select("user_id", "card_token", renew.alias("_renew"), "requested_at").groupBy("user_id").agg(
        F.max_by(F.struct("card_token", "_renew"), "requested_at").alias("_c"))
    u = t.users.join(card, F.col("id") == card["user_id"], "left").drop(card["user_id"])
    hit = F.col("_c").isNotNull()
    u = (u.withColumn("updated_at", F.when(hit, stamp).otherwise(F.col("updated_at")))
         .withColumn("payphone_token", F.when(hit, F.coalesce("_c.card_token", "payphone_token")).otherwise(F.col("payphone_token")))
         .withColumn("payphone_token_date", F.when(hit & F.col("_c.card_token").isNotNull(), stamp).otherwise(F.col("payphone_token_date")))
         .withColumn("lost_recurring_discount", F.when(hit & F.col("_c._renew"), F.lit(False)).otherwise(F.col("lost_recurring_discount"))))
    notes = _notes(won, "client_transaction_id", "settled", "Pago aprobado",
                   F.lit("Tu pago fue aprobado y tu membresía está activa."), as_of)
    return {"decisions": r.select("request_id", "client_transaction_id", "decision"), "intents": nxt_intents,
            "memberships": nxt_m, "payments": _same_columns(pays, "payments"), "users": _same_columns(u, "users"),
            "notifications": notes}


def apply_renewal_outcomes(t: Tables, outcomes: DataFrame, as_of) -> dict[str, DataFrame]:
    """Apply gateway outcomes of renewal charges (``membership_id``, ``response`` JSON or NULL).

    Approved: the old term expires and loses auto-renew; a new auto-renew term
    starts today with a gateway payment at list price.  Declined: one more
    failure and today's attempt date; the third failure turns auto-renew off and
    forfeits the member's recurring discount.  Both notify.  A NULL response
    (request error) changes nothing.  Nor does an outcome for a term that is not
    active, not set to renew or already tried today (``not_due``), so outcomes
    can be replayed; of several for one term, an approval counts first and the
    others are ``repeated``.
    """
    m = t.memberships.select(F.col("id").alias("membership_id"), "user_id", "gym_id", "membership_type_id",
                             "recurring_failed_attempts", "last_charge_attempt",
                             ((F.col("status") == "active") & c.is_true("auto_renew")).alias("_renews"))
    o = outcomes.join(m, "membership_id", "inner").withColumn("_r", F.from_json("response", RESPONSE_SCHEMA))
    o = c.with_clock(o, t, as_of)
    tried = F.coalesce(F.col("last_charge_attempt") == F.col("today"), F.lit(False))
    approved_first = Window.partitionBy("membership_id").orderBy(
        c.is_true(_approved(F.col("_r"))).desc(), F.col("response").asc_nulls_last())
    o = o.withColumn("_nth", F.row_number().over(approved_first))
    decision = _decide((F.col("response").isNull(), "error"), (~c.is_true("_renews") | tried, "not_due"),
                       (F.col("_nth") > 1, "repeated"), (_approved(F.col("_r")), "renewed"), otherwise="declined")
    o = pin(o.withColumn("decision", decision).withColumn(
        "_fails", F.coalesce("recurring_failed_attempts", F.lit(0)) + F.when(F.col("decision") == "declined", 1).otherwise(0)))
    stamp = tc.lit_instant(as_of)
    renewed = o.filter(F.col("decision") == "renewed")
    declined = o.filter(F.col("decision") == "declined")
    ch = renewed.select(F.col("membership_id").alias("id"), F.lit("expired").alias("new_status"), F.lit(False).alias("new_auto_renew"),
                        F.col("recurring_failed_attempts").alias("new_recurring_failed_attempts"),
                        F.col("today").alias("new_last_charge_attempt"), stamp.alias("new_updated_at")).unionByName(
        declined.join(t.memberships.select(F.col("id").alias("membership_id"), F.col("status").alias("_s"),
                                           F.col("auto_renew").alias("_ar")), "membership_id").select(
            F.col("membership_id").alias("id"), F.col("_s").alias("new_status"),
            F.when(F.col("_fails") >= 3, F.lit(False)).otherwise(F.col("_ar")).alias("new_auto_renew"),
            F.col("_fails").cast("int").alias("new_recurring_failed_attempts"), F.col("today").alias("new_last_charge_attempt"),
            stamp.alias("new_updated_at")))
    nxt = _update(t.memberships, ch, "id", ["status", "auto_renew", "recurring_failed_attempts", "last_charge_attempt",
                                           "updated_at"], "memberships")
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), "duration_value", "duration_unit", "price")
    rn = renewed.join(plans, "membership_type_id", "left")
    terms = rn.select(
        stable_id(F.lit("renewal"), "membership_id", "today").alias("id"), "user_id", "gym_id", "membership_type_id",
        F.col("today").alias("start_date"), tc.plan_end(F.col("today"), F.col("duration_value"), F.col("duration_unit")).alias("end_date"),
        F.lit("active").alias("status"), F.lit(True).alias("auto_renew"), stamp.alias("created_at"), stamp.alias("updated_at"),
        F.lit(0).alias("recurring_failed_attempts"), F.lit(None).cast("date").alias("last_charge_attempt"))
    nxt = nxt.unionByName(_same_columns(terms, "memberships"))
    pays = rn.select(
        stable_id(F.lit("renewal-payment"), "membership_id", "today").alias("id"), "gym_id", "user_id",
        stable_id(F.lit("renewal"), "membership_id", "today").alias("membership_id"), "membership_type_id",
        F.col("price").alias("amount"), F.lit("payphone").alias("method"), F.lit("pagado").alias("status"),
        F.lit(None).cast("string").alias("notes"), F.lit(None).cast("long").alias("registered_by"),
        F.col("_r.transactionId").alias("payphone_transaction_id"), F.col("response").alias("payphone_response"),
        stamp.alias("created_at"))
    lost = declined.filter(F.col("_fails") >= 3).select("user_id").distinct().withColumn("_lost", F.lit(True))
    u = t.users.join(lost, F.col("id") == lost["user_id"], "left").drop(lost["user_id"])
    u = u.withColumn("lost_recurring_discount", F.when(c.is_true("_lost"), F.lit(True)).otherwise(F.col("lost_recurring_discount")))
    u = u.withColumn("updated_at", F.when(c.is_true("_lost"), stamp).otherwise(F.col("updated_at")))
    notes = _notes(renewed, "membership_id", "renewed", "Membresía renovada",
                   F.lit("Tu membresía se renovó automáticamente."), as_of).unionByName(
        _notes(declined, "membership_id", "declined", "Pago rechazado",
               F.format_string("No pudimos cobrar tu renovación (intento %d de 3).", F.col("_fails")), as_of))
    return {"decisions": o.select("membership_id", "decision", F.col("_fails").cast("int").alias("failed_attempts")),
            "memberships": nxt, "payments": _same_columns(pays, "payments"), "users": _same_columns(u, "users"),
            "notifications": notes}


def apply_autopay_changes(t: Tables, requests: DataFrame, as_of) -> dict[str, DataFrame]:
    """Apply consent, revocation and stop-renewal requests to card and auto-renew settings.

    ``requests``: request_id, requested_at, user_id, gym_id, kind ('consent',
    'revoke', 'stop_renewal'), consent_ip, consent_version, signature_url.
    Consent records date, IP, version and signature.  Revoking clears the card
    and consent and turns off auto-renew on the member's active terms in that
    gym.  Stopping renewal only turns off auto-renew, and is refused when none
    is on.  Per member the last request wins.
    """
    live_auto = (t.memberships.filter((F.col("status") == "active") & c.is_true("auto_renew"))
                 .select("gym_id", "user_id").distinct().withColumn("_auto", F.lit(True)))
    r = requests.join(live_auto, ["gym_id", "user_id"], "left")
    decision = _decide((~F.col("kind").isin("consent", "revoke", "stop_renewal"), "unknown_kind"),
                       ((F.col("kind") == "stop_renewal") & ~c.is_true("_auto"), "nothing_to_stop"), otherwise="applied")
    r = pin(r.withColumn("decision", decision))
    ok = r.filter(F.col("decision") == "applied")
    last = Window.partitionBy("user_id").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    per_user = ok.filter(F.col("kind").isin("consent", "revoke")).withColumn(
        "_rn", F.row_number().over(last)).filter(F.col("_rn") == 1)
    u = t.users.join(per_user.select(F.col("user_id").alias("_uid"), "kind", "requested_at",
                                     F.col("consent_ip").alias("_ip"), F.col("consent_version").alias("_version"),
                                     "signature_url"), F.col("id") == F.col("_uid"), "left")
    consent, revoke = F.col("kind") == "consent", F.col("kind") == "revoke"
    u = (u.withColumn("payphone_consent_signed", F.when(consent, F.lit(True)).when(revoke, F.lit(False)).otherwise(F.col("payphone_consent_signed")))
         .withColumn("payphone_consent_date", F.when(consent, F.col("requested_at")).when(revoke, F.lit(None)).otherwise(F.col("payphone_consent_date")))
         .withColumn("consent_date", F.when(consent, F.col("requested_at")).otherwise(F.col("consent_date")))
         .withColumn("consent_ip", F.when(consent, F.col("_ip")).otherwise(F.col("consent_ip")))
         .withColumn("consent_version", F.when(consent, F.col("_version")).otherwise(F.col("consent_version")))
         .withColumn("consent_signature_url", F.when(consent, F.col("signature_url")).otherwise(F.col("consent_signature_url")))
         .withColumn("payphone_token", F.when(revoke, F.lit(None)).otherwise(F.col("payphone_token")))
         .withColumn("payphone_token_date", F.when(revoke, F.lit(None)).otherwise(F.col("payphone_token_date"))))
    stamp = tc.lit_instant(as_of)
    u = u.withColumn("updated_at", F.when(F.col("kind").isNotNull(), stamp).otherwise(F.col("updated_at")))
    off = ok.filter(F.col("kind").isin("revoke", "stop_renewal")).select("gym_id", "user_id").distinct().withColumn("_off", F.lit(True))
    m = t.memberships.join(off, ["gym_id", "user_id"], "left")
    hit = c.is_true("_off") & (F.col("status") == "active") & c.is_true("auto_renew")
    m = m.withColumn("auto_renew", F.when(hit, F.lit(False)).otherwise(F.col("auto_renew"))).withColumn(
        "updated_at", F.when(hit, stamp).otherwise(F.col("updated_at")))
    notes = _notes(ok.filter(F.col("kind") == "stop_renewal"), "request_id", "stop-renewal", "Renovación detenida",
                   F.lit("La renovación automática de tu membresía fue desactivada."), as_of)
    return {"decisions": r.select("request_id", "user_id", "kind", "decision"), "users": _same_columns(u, "users"),
            "memberships": _same_columns(m, "memberships"), "notifications": notes}


def open_checkouts(t: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Turn checkout requests (request_id, user_id, gym_id, plan_id, recurring) into pending gateway intents.

    Decisions, checked in order: gateway_off, no_credentials, no_plan (not an active plan of that
    gym), created.  Returns ``(decisions, intents)``.  A request always gets the same transaction
    text, a digest of its id, so intents of a repeated run can be told from new ones.
    """
    has = lambda name: F.coalesce(F.col(name) != "", F.lit(False))
    gyms = t.gyms.select(F.col("id").alias("gym_id"), "payphone_enabled",
                         (has("payphone_token") & has("payphone_store_id")).alias("_credentials"))
    plans = t.membership_types.filter(c.is_true("is_active")).select(
        F.col("id").alias("plan_id"), "gym_id", "price", "recurring_discount")
    users = t.users.select(F.col("id").alias("user_id"), "lost_recurring_discount")
    r = (requests.join(gyms, "gym_id", "left").join(plans, ["plan_id", "gym_id"], "left").join(users, "user_id", "left"))
    decision = (F.when(~c.is_true("payphone_enabled"), "gateway_off").when(~c.is_true("_credentials"), "no_credentials")
                .when(F.col("price").isNull(), "no_plan").otherwise("created"))
    r = r.withColumn("decision", decision)
    if_created = lambda value: F.when(F.col("decision") == "created", value)
    text = F.concat(F.lit("checkout-"), F.left(F.sha2(F.col("request_id").cast("string"), 256), F.lit(40)))
    r = r.select("request_id", "decision", if_created(F.col("price")).alias("amount"),
                 if_created(charged_cents()).alias("charged_cents"), if_created(text).alias("client_transaction_id"),
                 "user_id", "gym_id", "plan_id")
    stamp = tc.lit_instant(as_of)
    intents = r.filter("decision = 'created'").select(
        stable_id(F.lit("checkout"), "request_id").alias("id"), "client_transaction_id", "user_id", "gym_id",
        F.col("plan_id").alias("membership_type_id"), "amount", F.lit("pending").alias("status"),
        F.lit(None).alias("payphone_transaction_id"), F.lit(None).alias("payphone_response"),
        stamp.alias("created_at"), stamp.alias("updated_at"))
    return r.drop("user_id", "gym_id", "plan_id"), _same_columns(intents, "payment_intents")
