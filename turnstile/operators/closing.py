"""Monthly closing reports: revenue still owed as service, and how the member base moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.sources.tables import Tables


def months(first: Column, last: Column) -> Column:
    """First days of the months from ``first`` to ``last``; empty if ``last`` comes earlier."""
    every = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))
    return F.when(F.trunc(first, "MM") <= F.trunc(last, "MM"), every).otherwise(F.array().cast("array<date>"))


def earned_cents(day: Column) -> Column:
    """Cents of a payment earned by the end of ``day``: its share of the term's days, half cents away from zero."""
    days = F.col("term_days")
    so_far = F.least(F.greatest(F.datediff(day, "start_date") + 1, F.lit(0)), days).cast("long")
    share = F.expr("abs(cents)") * so_far
    # whole-number division keeps the rounding exact
    rounded = F.call_function("div", share * 2 + days, days.cast("long") * 2) * F.signum("cents").cast("long")
    return F.when(day < F.col("paid_on"), F.lit(0)).when(days.isNull(), F.col("cents")).otherwise(rounded)


def deferred_revenue(t: Tables, as_of) -> DataFrame:
    """Per gym and month: revenue billed, earned over the membership terms, and still owed as service.

    A payment is earned day by day over its term, but nothing before it is paid; without a known
    term it is earned when paid.  The last month runs to ``as_of``.  Every month from the gym's
    first payment on has a row, and deferred = previous deferred + billed - earned.

    Each payment becomes one row per month in which it can earn something, and those rows are
    summed before the shuffle, so a gym of any size arrives as one row per month and task.
    """
    p = c.paid_payments(t).filter(F.col("created_at") <= tc.lit_instant(as_of))
    p = c.with_clock(p.select("id", "gym_id", "membership_id", "amount", "created_at"), t, as_of)
    terms = t.memberships.filter(F.col("end_date") >= F.col("start_date")).select(
        F.col("id").alias("term_id"), "start_date", "end_date")
    # sales without a term get keys of their own, which spreads them over the join's tasks
    key = F.coalesce(F.col("membership_id").cast("string"), F.concat(F.lit("sale "), "id"))
    p = p.withColumn("term_key", key).join(terms.withColumn("term_key", F.col("term_id").cast("string")), "term_key", "left")
    p = p.select("gym_id", "today", "start_date", F.to_date(tc.to_local("created_at", F.col("tz"))).alias("paid_on"),
                 (F.col("amount") * 100).cast("long").alias("cents"), "end_date",
                 (F.datediff("end_date", "start_date") + 1).alias("term_days"))
    last = F.least("today", F.greatest("paid_on", F.coalesce("end_date", "paid_on")))
    m = p.withColumn("month", F.explode(months(F.col("paid_on"), last)))
    until = earned_cents(F.least(F.last_day("month"), "today"))
    billed = F.when(F.trunc("paid_on", "MM") == F.col("month"), F.col("cents")).otherwise(0)
    sums = m.groupBy("gym_id", "month").agg(F.sum(billed).alias("billed"),
                                            F.sum(until - earned_cents(F.date_sub("month", 1))).alias("earned"))
    span = c.with_clock(sums.groupBy("gym_id").agg(F.min("month").alias("first")), t, as_of)
    grid = span.select("gym_id", F.explode(months(F.col("first"), F.col("today"))).alias("month"))
    so_far = Window.partitionBy("gym_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(sums, ["gym_id", "month"], "left").fillna(0, ["billed", "earned"])
    out = out.withColumn("deferred", F.sum(F.col("billed") - F.col("earned")).over(so_far))
    money = [(F.col(name).cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias(name) for name in ("billed", "earned", "deferred")]
    return out.select("gym_id", "month", *money)


def member_movements(t: Tables, as_of) -> DataFrame:
    """Per gym and closed month: members at its start, joined, returned, lost, and members at its end.

    A member holds an active or expired term that covers the day.  Someone without a term at the
    end of the month before has joined if this month saw their first term start, else returned.
    """
    terms = t.memberships.filter(F.col("status").isin("active", "expired")).select("gym_id", "user_id", "start_date", "end_date")
    terms = c.with_clock(terms, t, as_of).withColumn("closed", F.add_months(F.trunc("today", "MM"), -1))
    reach = months(F.col("start_date"), F.least("end_date", "closed"))
    covered = F.filter(reach, lambda m: F.last_day(m) <= F.col("end_date"))
    # one row per person and month end held; a term that covers none still tells when the person first came
    held = terms.withColumn("month", F.explode_outer(covered)).groupBy("gym_id", "user_id", "month").agg(
        F.min("start_date").alias("first_start"))
    person = Window.partitionBy("gym_id", "user_id")
    by_month = person.orderBy("month")
    held = held.select("gym_id", "month", F.min("first_start").over(person).alias("first_start"),
                       F.lag("month").over(by_month).alias("before"), F.lead("month").over(by_month).alias("after"))
    new = F.coalesce(F.col("before") != F.add_months("month", -1), F.lit(True))
    first = F.trunc("first_start", "MM") == F.col("month")
    leaves = F.coalesce(F.col("after") != F.add_months("month", 1), F.lit(True))
    sums = held.filter("month is not null").groupBy("gym_id", "month").agg(
        F.count(F.lit(1)).alias("closing"), F.count_if(new & first).alias("joined"),
        F.count_if(new & ~first).alias("returned"), F.count_if(leaves).alias("leaving"))
    span = terms.groupBy("gym_id").agg(F.min("start_date").alias("first"), F.max("closed").alias("closed"))
    grid = span.select("gym_id", F.explode(months(F.col("first"), F.col("closed"))).alias("month"))
    out = grid.join(sums, ["gym_id", "month"], "left").fillna(0)
    gym = Window.partitionBy("gym_id").orderBy("month")
    return out.select("gym_id", "month", F.lag("closing", 1, 0).over(gym).alias("opening"), "joined", "returned",
                      F.lag("leaving", 1, 0).over(gym).alias("lost"), "closing")
