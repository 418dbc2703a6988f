"""Classes and bookings: occupancy, timetables, rosters, member calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.sources.tables import Tables


def booking_counts(bookings: DataFrame) -> DataFrame:
    """One pass over bookings: per class the four status counts used by occupancy views."""
    s = F.col("status")
    return bookings.groupBy("class_instance_id").agg(
        F.count_if(s == "confirmed").alias("confirmed"),
        F.count_if(~F.coalesce(s == "cancelled", F.lit(False))).alias("not_cancelled"),
        F.count_if(s.isin("confirmed", "attended")).alias("confirmed_or_attended"),
        F.count_if(s == "attended").alias("attended"))


def _classes_on(t: Tables, class_date=None) -> DataFrame:
    ci = t.class_instances
    if class_date is not None:
        ci = ci.filter(F.col("class_date") == F.lit(tc.instant(class_date).date()))
    return ci


def dated_near(as_of, back: int = 0) -> object:
    """Classes that can be dated today, or up to ``back`` days before, in any zone: a bound for the scan."""
    day = tc.utc_date(as_of)
    return F.col("class_date").between(F.lit(day - dt.timedelta(days=back + 1)), F.lit(day + dt.timedelta(days=1)))


def _bookings_of(bookings: DataFrame, classes: DataFrame) -> DataFrame:
    """Bookings of the given classes only, so that the rest is dropped before any grouping."""
    return bookings.join(classes.select(F.col("id").alias("class_instance_id")), "class_instance_id", "left_semi")


def class_occupancy(t: Tables, class_date=None) -> DataFrame:
    """Every class of a date (all dates when None) with session, coach, capacity and counts."""
    ci = _classes_on(t, class_date)
    sessions = t.sessions.select(F.col("id").alias("session_id"), F.col("name").alias("session_name"))
    bookings = t.bookings if class_date is None else _bookings_of(t.bookings, ci)
    counts = booking_counts(bookings).withColumnRenamed("class_instance_id", "id")
    out = ci.join(sessions, "session_id", "left").join(counts, "id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        F.col("id").alias("class_instance_id"), "gym_id", "class_date", "start_time", "session_name",
        "instructor_id", "max_capacity",
        *[F.coalesce(k, zero).alias(k) for k in ("confirmed", "not_cancelled", "confirmed_or_attended", "attended")])


def instructor_day_load(t: Tables, as_of) -> DataFrame:
    """Per coach: today's classes of any status and the confirmed bookings on them."""
    ci = c.with_clock(t.class_instances.filter(F.col("instructor_id").isNotNull() & dated_near(as_of)), t, as_of)
    today = ci.filter(F.col("class_date") == F.col("today")).select("id", "instructor_id")
    confirmed = (_bookings_of(t.bookings.filter(F.col("status") == "confirmed"), today)
                 .groupBy(F.col("class_instance_id").alias("id")).agg(F.count(F.lit(1)).alias("_b")))
    per_class = today.join(confirmed, "id", "left")
    return per_class.groupBy("instructor_id").agg(
        F.count(F.lit(1)).alias("classes"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("confirmed_bookings"))


def class_attendee_lists(t: Tables, class_date=None) -> DataFrame:
    """Per class with a coach, its confirmed or attended students sorted by name, then id."""
    ci = _classes_on(t, class_date).filter(F.col("instructor_id").isNotNull()).select(
        F.col("id").alias("class_instance_id"), "instructor_id")
    users = t.users.select(F.col("id").alias("user_id"), "name")
    b = (t.bookings.filter(F.col("status").isin("confirmed", "attended"))
         .join(users, "user_id", "inner")
         .join(ci.select("class_instance_id"), "class_instance_id", "left_semi"))
    lists = b.groupBy("class_instance_id").agg(
        F.sort_array(F.collect_list(F.struct("name", "user_id", "status"))).alias("_s"))
    out = ci.join(lists, "class_instance_id", "left")
    students = F.transform(F.coalesce("_s", F.array()), lambda s: F.struct(
        s["user_id"].alias("user_id"), s["name"].alias("name"), s["status"].alias("status")))
    empty = F.array().cast("array<struct<user_id:bigint,name:string,status:string>>")
    return out.select("class_instance_id", "instructor_id",
                      F.when(F.col("_s").isNull(), empty).otherwise(students).alias("students"))


def weekly_timetable(t: Tables) -> DataFrame:
    """Active weekly slots with session name, capacity, duration and optional coach."""
    sessions = t.sessions.select(F.col("id").alias("session_id"), F.col("name").alias("session_name"),
                                 "max_capacity", "duration_minutes")
    s = t.schedules.filter(c.is_true("is_active")).join(sessions, "session_id", "inner")
    return s.select(F.col("id").alias("schedule_id"), "gym_id", "day_of_week", "start_time", "end_time",
                    "session_name", "max_capacity", "duration_minutes", "instructor_id")


def class_roster(t: Tables, include_cancelled: bool = False) -> DataFrame:
    """Booked people per class with name and birth date; cancelled bookings on request."""
    b = t.bookings
    if not include_cancelled:
        b = b.filter(~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
    users = t.users.select(F.col("id").alias("user_id"), "name", "birth_date")
    return b.join(users, "user_id", "inner").select(
        F.col("id").alias("booking_id"), "class_instance_id", "user_id", "name", "birth_date", "status")


def _booked_classes(t: Tables) -> DataFrame:
    ci = t.class_instances.select(F.col("id").alias("class_instance_id"), "class_date", "start_time",
                                  "session_id", "instructor_id", F.col("gym_id").alias("class_gym_id"))
    return t.bookings.join(ci, "class_instance_id", "inner")


def upcoming_classes(t: Tables, as_of, n: int = 5) -> DataFrame:
    """Each member's next ``n`` confirmed bookings dated today or later."""
    earliest = F.lit(tc.utc_date(as_of) - dt.timedelta(days=1))  # of today in any zone; reaches the scan
    b = _booked_classes(t).filter((F.col("status") == "confirmed") & (F.col("class_date") >= earliest))
    b = c.with_clock(b, t, as_of)
    b = b.filter(F.col("class_date") >= F.col("today"))
    top = c.top_n(b, ["gym_id", "user_id"],
                  [F.col("class_date").asc(), F.col("start_time").asc(), F.col("id").asc()], n)
    sessions = t.sessions.select(F.col("id").alias("session_id"), F.col("name").alias("session_name"))
    return top.join(sessions, "session_id", "left").select(
        F.col("id").alias("booking_id"), "gym_id", "user_id", "class_date", "start_time", "session_name",
        "instructor_id")


def booking_timeline(t: Tables, as_of) -> DataFrame:
    """Bookings with class date, an attended flag and a bucket: cancelled, upcoming or past."""
    b = c.with_clock(_booked_classes(t), t, as_of)
    s = F.col("status")
    bucket = (F.when(s == "cancelled", F.lit("cancelled"))
              .when((s == "confirmed") & (F.col("class_date") >= F.col("today")), F.lit("upcoming"))
              .otherwise(F.lit("past")))
    return b.select(F.col("id").alias("booking_id"), "user_id", "class_instance_id", "class_date",
                    c.is_true(s == "attended").alias("attended"), bucket.alias("bucket"))


def class_start_local(date_col: str = "class_date", seconds_col: str = "start_time"):
    """Local wall-clock start of a class: its date plus seconds since local midnight."""
    return F.timestamp_add("SECOND", F.col(seconds_col), F.col(date_col).cast("timestamp_ntz"))


def bookable_classes(t: Tables, as_of, requests: DataFrame) -> DataFrame:
    """For each (gym_id, user_id) request, the scheduled classes of the coming days not yet started.

    The window is ``booking_advance_days`` (NULL or 0 means 7) days after the
    local today; a class counts while its local start is after local now.
    """
    g = tc.gym_clock(t.gyms, as_of).join(
        t.gyms.select(F.col("id").alias("gym_id"), "booking_advance_days"), "gym_id", "inner")
    days = F.coalesce(F.when(F.col("booking_advance_days") != 0, F.col("booking_advance_days")), F.lit(7))
    g = g.select("gym_id", "today", "local_now", F.date_add("today", days).alias("_last"))
    earliest = F.lit(tc.utc_date(as_of) - dt.timedelta(days=1))
    ci = t.class_instances.filter((F.col("status") == "scheduled") & (F.col("class_date") >= earliest)).join(g, "gym_id", "inner")
    ci = ci.filter(F.col("class_date").between(F.col("today"), F.col("_last"))
                   & (class_start_local() > F.col("local_now")))
    confirmed = _bookings_of(t.bookings.filter(F.col("status") == "confirmed"), ci)
    counts = confirmed.groupBy(F.col("class_instance_id").alias("id")).agg(
        F.count(F.lit(1)).alias("booked_count"))
    ci = ci.join(counts, "id", "left").select(
        F.col("id").alias("class_instance_id"), "gym_id",
        F.coalesce("booked_count", F.lit(0)).cast("long").alias("booked_count"))
    mine = confirmed.select("user_id", "class_instance_id").distinct().withColumn("is_booked", F.lit(True))
    live = c.live_memberships(t, as_of).select("gym_id", "user_id").distinct().withColumn(
        "has_membership", F.lit(True))
    members = requests.select("gym_id", "user_id").distinct().join(live, ["gym_id", "user_id"], "left")
    out = members.join(ci, "gym_id", "inner").join(mine, ["user_id", "class_instance_id"], "left")
    return out.select("user_id", "class_instance_id", "gym_id", "booked_count",
                      c.is_true("is_booked").alias("is_booked"), c.is_true("has_membership").alias("has_membership"))


def member_recent_activity(t: Tables, with_gateway: bool = False) -> DataFrame:
    """Per (gym, member): the last 10 memberships, 5 bookings by class date and 10 payments.

    With ``with_gateway`` also the last 10 gateway payments (kind ``gateway_payment``).
    """
    keys = ["gym_id", "user_id"]
    newest = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    m = c.top_n(t.memberships, keys, newest, 10)
    b = c.top_n(_booked_classes(t), keys,
                [F.col("class_date").desc_nulls_last(), F.col("start_time").desc_nulls_last(), F.col("id").desc()], 5)
    p = c.top_n(t.payments, keys, newest, 10)
    parts = [(m, "membership"), (b, "booking"), (p, "payment")]
    if with_gateway:
        parts.append((c.top_n(t.payments.filter(F.col("method") == "payphone"), keys, newest, 10), "gateway_payment"))
    out = None
    for df, kind in parts:
        part = df.select(F.lit(kind).alias("kind"), F.col("id").alias("item_id"), "gym_id", "user_id",
                         F.col("rank").cast("int").alias("rank"))
        out = part if out is None else out.unionByName(part)
    return out


def no_show_rates(t: Tables) -> DataFrame:
    """Per (gym, member), the share of marked bookings that were no-shows."""
    b = t.bookings.filter(F.col("status").isin("attended", "no_show"))
    agg = b.groupBy("gym_id", "user_id").agg(
        F.count(F.lit(1)).alias("marked"), F.count_if(F.col("status") == "no_show").alias("no_shows"))
    return agg.withColumn("rate", (F.col("no_shows") / F.col("marked")).cast("double"))


def class_fill_rates(t: Tables, as_of, days: int = 90) -> DataFrame:
    """Per weekly slot, the share of offered seats taken over the classes of the last ``days`` days.

    Classes dated in [today - days, today) in the gym's zone that were not
    cancelled count; a seat is taken by a confirmed or attended booking.
    """
    held = ~F.coalesce(F.col("status") == "cancelled", F.lit(False))
    ci = c.with_clock(t.class_instances.filter(held & dated_near(as_of, back=days)), t, as_of)
    ci = ci.filter((F.col("class_date") >= F.date_sub("today", days)) & (F.col("class_date") < F.col("today")))
    taken = booking_counts(_bookings_of(t.bookings, ci)).select(F.col("class_instance_id").alias("id"), "confirmed_or_attended")
    per_class = ci.join(taken, "id", "left")
    agg = per_class.groupBy("schedule_id", "gym_id").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("max_capacity").cast("long").alias("seats_offered"),
        F.coalesce(F.sum("confirmed_or_attended"), F.lit(0)).cast("long").alias("seats_taken"))
    return agg.withColumn("fill_rate", (F.col("seats_taken") / F.col("seats_offered")).cast("double"))


def coach_utilisation(t: Tables, as_of) -> DataFrame:
    """Per gym, coach and Monday-start week before today: classes taught, seats offered and seats taken.

    Confirmed and attended bookings take a seat; cancelled classes do not count as taught.
    """
    k = t.class_instances.filter(F.col("instructor_id").isNotNull() & ~c.is_true(F.col("status") == "cancelled"))
    k = c.with_clock(k.select("id", "gym_id", "instructor_id", "class_date", "max_capacity"), t, as_of, cols=("today",))
    k = k.filter(F.col("class_date") < F.col("today"))
    taken = t.bookings.filter(F.col("status").isin("confirmed", "attended")).groupBy(
        F.col("class_instance_id").alias("id")).agg(F.count(F.lit(1)).alias("taken"))
    weeks = k.join(taken, "id", "left").groupBy(
        "gym_id", "instructor_id", F.to_date(F.date_trunc("week", "class_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("classes"), F.sum("max_capacity").alias("seats_offered"),
        F.coalesce(F.sum("taken"), F.lit(0)).alias("seats_taken"))
    coaches = t.instructors.select(F.col("id").alias("instructor_id"), F.col("name").alias("coach_name"))
    return weeks.join(coaches, "instructor_id", "left").select(
        "gym_id", "instructor_id", "week_start", "coach_name", "classes", "seats_offered", "seats_taken")
