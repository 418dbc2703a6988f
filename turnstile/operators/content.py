"""Coaching content: workouts of the day and assigned training routines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators import common as c
from turnstile.session import pin
from turnstile.sources import schemas
from turnstile.sources.tables import Tables

WORKOUT_TEXTS = ["title", "description", "warmup", "workout", "cooldown", "notes", "difficulty"]


def workout_calendar(t: Tables, year: int, month: int) -> DataFrame:
    """A month's published workouts of the day per gym, with the author's name when known."""
    first = dt.date(year, month, 1)
    after = dt.date(year + (month == 12), month % 12 + 1, 1)
    w = t.wods.filter((F.col("wod_date") >= F.lit(first)) & (F.col("wod_date") < F.lit(after)) & ~c.is_true("is_pending"))
    authors = t.users.select(F.col("id").alias("created_by"), F.col("name").alias("created_by_name"))
    return w.join(authors, "created_by", "left").select(
        F.col("id").alias("wod_id"), "gym_id", "wod_date", *WORKOUT_TEXTS, "created_by_name")


def training_assignments(t: Tables) -> DataFrame:
    """Per coach, the routines given to students of the coach's gym, ended ones included."""
    coaches = t.instructors.select(F.col("id").alias("instructor_id"), "gym_id")
    students = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("student_name"), "cedula")
    a = t.training_plan_assignments.join(coaches, ["instructor_id", "gym_id"], "left_semi").join(students, "user_id")
    return a.select(F.col("id").alias("assignment_id"), "instructor_id", "gym_id", "plan_name", "user_id",
                    "student_name", "cedula", "assigned_at", "expires_at")


def workout_editors(t: Tables) -> DataFrame:
    """(gym_id, created_by) that may publish in a gym: its admins and its active head coaches."""
    heads = t.instructors.filter(c.is_true("is_head_coach") & c.is_true("is_active") & F.col("user_id").isNotNull())
    return c.role_holders(t, "admin").unionByName(heads.select("gym_id", "user_id")).distinct().select(
        "gym_id", F.col("user_id").alias("created_by"))


def publish_workouts(t: Tables) -> dict[str, DataFrame]:
    """Publish the workouts that wait in ``wods``, in the order they were sent in.

    The first one for a gym and date without a workout creates it; each later one replaces all its
    texts but never its author.  Returns ``published`` (one row per gym and date that changed),
    ``wods`` (the next table, nothing waiting) and ``refused`` (submissions with a reason: no_date,
    gym_closed or no_right).  A second run over the next table finds nothing to publish.
    """
    waiting = c.is_true("is_pending")
    current = t.wods.filter(~waiting)
    open_gyms = t.gyms.filter(c.is_true("is_active")).select(F.col("id").alias("gym_id"), F.lit(True).alias("_open"))
    editors = workout_editors(t).withColumn("_editor", F.lit(True))
    owners = t.users.filter(c.is_true("is_super_admin")).select(F.col("id").alias("created_by"), F.lit(True).alias("_owner"))
    sent = (t.wods.filter(waiting).join(open_gyms, "gym_id", "left").join(editors, ["gym_id", "created_by"], "left")
            .join(owners, "created_by", "left"))
    reason = (F.when(F.col("wod_date").isNull(), "no_date").when(~c.is_true("_open"), "gym_closed")
              .when(~(c.is_true("_editor") | c.is_true("_owner")), "no_right"))
    sent = pin(sent.withColumn("reason", reason).drop("_open", "_editor", "_owner"))

    order = F.struct("created_at", "id")  # unknown times come first
    texts = F.struct(*WORKOUT_TEXTS[:-1], F.coalesce(F.nullif("difficulty", F.lit("")), F.lit("rx")).alias("difficulty"))
    accepted = sent.filter("reason is null").groupBy("gym_id", "wod_date").agg(
        F.min_by(F.struct("id", "created_by", "created_at"), order).alias("first"),
        F.max_by(texts, order).alias("texts"), F.max(order)["created_at"].alias("changed_at"))
    before = current.groupBy("gym_id", "wod_date").agg(F.min_by(F.struct("id", "created_by"), "id").alias("old"))
    changed = pin(accepted.join(before, ["gym_id", "wod_date"], "left").select(
        "gym_id", "wod_date", "texts.*", F.col("old").isNull().alias("is_new"),
        F.when(F.col("old").isNull(), F.col("first.created_by")).otherwise(F.col("old.created_by")).alias("created_by"),
        F.coalesce("old.id", "first.id").alias("id"), F.col("first.created_at").alias("created_at"),
        F.col("changed_at").alias("updated_at")))

    replaced = changed.filter(~F.col("is_new")).select(
        "id", F.struct(*WORKOUT_TEXTS, "updated_at").alias("new"))
    kept = current.join(replaced, "id", "left")
    for name in [*WORKOUT_TEXTS, "updated_at"]:
        kept = kept.withColumn(name, F.when(F.col("new").isNotNull(), F.col(f"new.{name}")).otherwise(F.col(name)))
    added = changed.filter("is_new").withColumn("is_pending", F.lit(False))
    layout = schemas.columns("wods")
    return {
        "published": changed.select("gym_id", "wod_date", *WORKOUT_TEXTS, "created_by", "is_new", "updated_at"),
        "wods": kept.select(*layout).unionByName(added.select(*layout)),
        "refused": sent.filter("reason is not null"),
    }
