"""Door check-in reports: counts, visitors, heatmaps, peak hour, latest entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.sources.tables import Tables

NO_PEAK = "--:--"  # shown when a gym has no check-ins


def _peak_label(hour_col: str):
    return F.coalesce(F.concat(F.col(hour_col).cast("string"), F.lit(":00")), F.lit(NO_PEAK))


def peak_hours(checkins: DataFrame) -> DataFrame:
    """Per gym, the local hour with most check-ins; ties go to the lowest hour."""
    per_hour = checkins.groupBy("gym_id", "local_hour").agg(F.count(F.lit(1)).alias("_n"))
    return c.pick_one(per_hour, ["gym_id"], [F.col("_n"), -F.col("local_hour")], ["local_hour"])


def attendance_kpis(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Per gym: check-ins, distinct visitors, distinct memberships and the peak hour."""
    a = c.local_checkins(t, date_from=date_from, date_to=date_to)
    agg = a.groupBy("gym_id").agg(
        F.count(F.lit(1)).alias("checkins"), F.countDistinct("user_id").alias("visitors"),
        F.countDistinct("membership_id").alias("memberships"))
    peak = peak_hours(a)
    out = t.gyms.select(F.col("id").alias("gym_id")).join(agg, "gym_id", "left").join(peak, "gym_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("gym_id", *[F.coalesce(k, zero).alias(k) for k in ("checkins", "visitors", "memberships")],
                      _peak_label("local_hour").alias("peak_hour"))


def attendance_by_day(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Check-ins per gym and local date."""
    a = c.local_checkins(t, date_from=date_from, date_to=date_to, dedupe=False)
    return a.groupBy("gym_id", "local_date").agg(F.countDistinct("id").alias("checkins"))


def attendance_heatmap(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Check-ins per gym, local weekday (Sunday = 0) and local hour."""
    a = c.local_checkins(t, date_from=date_from, date_to=date_to, dedupe=False)
    weekday = (F.dayofweek("local_ts") - 1).alias("weekday")
    return a.groupBy("gym_id", weekday, F.col("local_hour").alias("hour")).agg(
        F.countDistinct("id").alias("checkins"))


def peak_hour(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Per gym, the local hour with most check-ins as 'H:00', or '--:--' with none."""
    peak = peak_hours(c.local_checkins(t, date_from=date_from, date_to=date_to))
    out = t.gyms.select(F.col("id").alias("gym_id")).join(peak, "gym_id", "left")
    return out.select("gym_id", _peak_label("local_hour").alias("peak"))


def recent_checkins(t: Tables, as_of, n: int = 20) -> DataFrame:
    """Per gym, today's latest ``n`` check-ins up to ``as_of`` with name, cedula and method."""
    a = t.attendance.filter(
        (F.col("check_in_time") <= tc.lit_instant(as_of))
        & tc.padded_since("check_in_time", tc.earliest_local_anchor(as_of, "today"), days=1))
    a = a.dropDuplicates(["id"])
    a = c.with_clock(a, t, as_of, cols=("tz", "today"))
    a = a.filter(F.to_date(tc.to_local("check_in_time", F.col("tz"))) == F.col("today"))
    top = c.top_n(a, ["gym_id"], [F.col("check_in_time").desc(), F.col("id").desc()], n)
    users = t.users.select(F.col("id").alias("user_id"), "name", "cedula")
    return top.join(users, "user_id", "left").select(
        "gym_id", F.col("id").alias("attendance_id"), "user_id", "check_in_time", "name", "cedula", "method")


def approx_daily_visitors(t: Tables, lg_k: int = 12) -> DataFrame:
    """Approximate distinct visitors per gym and local date.

    Uses mergeable HLL sketches (``hll_sketch_agg``): a sketch holds exact
    coupons while a group is small and switches to ``2^lg_k`` registers as it
    grows, so memory per group stays bounded whatever the tenant's size, and
    day sketches could be merged into weeks or months without rescanning.
    """
    a = c.local_checkins(t, dedupe=False)
    agg = a.groupBy("gym_id", "local_date").agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"))
    return agg.select("gym_id", "local_date", F.hll_sketch_estimate("_s").cast("long").alias("visitors_est"))


def member_visit_frequency(t: Tables, as_of) -> DataFrame:
    """Per member with a live term, check-ins per week since the term started.

    The term is the live one ending last; visits count local check-in dates from
    its start up to today (or its end, if earlier).  Weeks are elapsed days / 7,
    at least one day.
    """
    from turnstile.operators.members import active_membership

    live = active_membership(t, as_of).select("gym_id", "user_id", "membership_id", "start_date", "end_date")
    live = c.with_clock(live, t, as_of).withColumn("_until", F.least("end_date", "today"))
    a = c.local_checkins(t).select("gym_id", "user_id", "local_date")
    hits = a.join(live.select("gym_id", "user_id", "start_date", "_until"), ["gym_id", "user_id"], "inner").filter(
        F.col("local_date").between(F.col("start_date"), F.col("_until")))
    visits = hits.groupBy("gym_id", "user_id").agg(F.count(F.lit(1)).alias("visits"))
    out = live.join(visits, ["gym_id", "user_id"], "left")
    days = F.greatest(F.datediff("_until", "start_date") + 1, F.lit(1))
    return out.select("gym_id", "user_id", "membership_id", F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
                      days.cast("int").alias("days"),
                      (F.coalesce("visits", F.lit(0)) * 7.0 / days).cast("double").alias("visits_per_week"))
