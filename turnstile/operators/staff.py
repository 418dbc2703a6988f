"""Roles, staff rosters and entitlements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators import common as c
from turnstile.sources.tables import Tables

# Rank of each role when picking a person's primary role (lower wins); others rank 5.
ROLE_RANK = {"super_admin": 0, "admin": 1, "recepcionista": 2, "instructor": 3, "user": 4}


def role_rank(col: str = "role"):
    expr = F.lit(5)
    for role, rank in reversed(list(ROLE_RANK.items())):
        expr = F.when(F.col(col) == role, F.lit(rank)).otherwise(expr)
    return expr


def primary_role(t: Tables) -> DataFrame:
    """Per (person, gym): active roles ranked, the first one, and whether there are several."""
    r = t.user_gym_roles.filter(c.is_true("is_active")).select("user_id", "gym_id", "role").distinct()
    ranked = r.groupBy("user_id", "gym_id").agg(
        F.sort_array(F.collect_list(F.struct(role_rank().alias("rank"), F.col("role")))).alias("_r"))
    roles = F.transform("_r", lambda s: s["role"])
    return ranked.select("user_id", "gym_id", roles.alias("roles"), roles[0].alias("primary"),
                         (F.size("_r") > 1).alias("multi_role"))


def admin_roster(t: Tables) -> DataFrame:
    """Admin grants of every gym, revoked ones included, with the grant time and person."""
    r = t.user_gym_roles.filter(F.col("role") == "admin")
    names = t.users.select(F.col("id").alias("user_id"), "name", "email")
    return r.join(names, "user_id", "left").select(
        "gym_id", "user_id", "name", "email", c.is_true("is_active").alias("is_active"),
        F.col("created_at").alias("granted_at"))


def staff_roster(t: Tables, as_of, role: str = "recepcionista") -> DataFrame:
    """Active holders of a staff role with their member-role and live-membership flags."""
    holders = c.role_holders(t, role)
    users = c.role_holders(t, "user").withColumn("has_user_role", F.lit(True))
    live = c.live_memberships(t, as_of).select("gym_id", "user_id").distinct().withColumn(
        "has_active_membership", F.lit(True))
    names = t.users.select(F.col("id").alias("user_id"), "name")
    out = (holders.join(users, ["gym_id", "user_id"], "left").join(live, ["gym_id", "user_id"], "left")
           .join(names, "user_id", "left"))
    return out.select("gym_id", "user_id", "name", c.is_true("has_user_role").alias("has_user_role"),
                      c.is_true("has_active_membership").alias("has_active_membership"))


def instructor_roster(t: Tables, as_of) -> DataFrame:
    """Every coach, inactive ones included, with the number of active weekly slots.

    Cedula and the member-role and live-membership flags are those of the
    coach's account; a coach without one has no cedula and false flags.
    """
    slots = t.schedules.filter(c.is_true("is_active")).groupBy("instructor_id").agg(
        F.count(F.lit(1)).alias("schedule_count"))
    coaches = t.instructors.select(F.col("id").alias("instructor_id"), "gym_id", "user_id", "name",
                                   c.is_true("is_active").alias("is_active"), c.is_true("is_head_coach").alias("is_head_coach"))
    accounts = t.users.select(F.col("id").alias("user_id"), "cedula")
    members = c.role_holders(t, "user").withColumn("has_user_role", F.lit(True))
    live = c.live_memberships(t, as_of).select("gym_id", "user_id").distinct().withColumn(
        "has_active_membership", F.lit(True))
    out = (coaches.join(slots, "instructor_id", "left").join(accounts, "user_id", "left")
           .join(members, ["gym_id", "user_id"], "left").join(live, ["gym_id", "user_id"], "left"))
    return out.select(
        "gym_id", "instructor_id", "name", "cedula", "is_active", "is_head_coach",
        F.coalesce("schedule_count", F.lit(0)).cast("long").alias("schedule_count"),
        c.is_true("has_user_role").alias("has_user_role"),
        c.is_true("has_active_membership").alias("has_active_membership"))


AREAS = ["admin", "reception", "member", "coach", "edit_workouts", "read_workouts"]


def access_matrix(t: Tables) -> DataFrame:
    """Per active user and gym, the application areas they may use.

    Admins reach the admin, front-desk, member and coach areas; front-desk staff
    the front desk; coaches the coach area; members the member area.  Admins and
    active head coaches edit workouts, and any staff reads them.  Super admins
    reach every area, shown on their platform row (gym NULL) whether or not they
    hold a role.
    """
    users = t.users.filter(c.is_true("is_active")).select(
        F.col("id").alias("user_id"), c.is_true("is_super_admin").alias("_super"))
    held = t.user_gym_roles.filter(c.is_true("is_active")).select("user_id", "gym_id", "role")
    heads = t.instructors.filter(c.is_true("is_active") & c.is_true("is_head_coach") & F.col("user_id").isNotNull()).select(
        "user_id", "gym_id", F.lit("head_coach").alias("role"))
    platform = t.users.filter(c.is_true("is_super_admin")).select(
        F.col("id").alias("user_id"), F.lit(None).cast("long").alias("gym_id"), F.lit("super_admin").alias("role"))
    r = held.unionByName(heads).unionByName(platform).join(users, "user_id", "inner")
    role = F.col("role")
    sup = (role == "super_admin") | F.col("_super")
    grants = {
        "admin": sup | (role == "admin"),
        "reception": sup | role.isin("admin", "recepcionista"),
        "member": sup | role.isin("admin", "user"),
        "coach": sup | role.isin("admin", "instructor", "head_coach"),
        "edit_workouts": sup | role.isin("admin", "head_coach"),
        "read_workouts": sup | role.isin(*c.STAFF_ROLES, "head_coach"),
    }
    return r.groupBy("user_id", "gym_id").agg(
        *[F.bool_or(expr).alias(f"can_{area}") for area, expr in grants.items()],
        F.bool_or(sup).alias("is_super_admin"))
