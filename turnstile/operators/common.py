"""Relations most reports reuse: clients, staff, live memberships, top-n picks.

Conventions that hold across the package:

* ``gym_id`` and ``user_id`` are grouping keys; one tenant is just a filter.
* ``as_of`` is a UTC instant; "today" is its date in the tenant's zone.
* Picks of one row per key use ``max_by`` over an ordering struct, which Spark
  aggregates partially on the map side, so a hot key never gathers its rows in
  one task.  Top-n with n > 1 uses ``row_number`` filters, which Spark turns
  into a map-side ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.sources.tables import Tables

STAFF_ROLES = ["admin", "instructor", "recepcionista"]


def is_true(col: str | Column) -> Column:
    """``col = TRUE`` where NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def pick_one(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` struct; returns ``keys`` + ``cols``.

    Put ``-id`` in ``order`` for "ties to the lowest id".  NULL order fields rank
    lowest, which matches ``ORDER BY ... DESC NULLS LAST``.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per ``keys`` by ``order``, with the rank in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def staff_keys(t: Tables) -> DataFrame:
    """(gym_id, user_id) holding an active admin, instructor or front-desk role."""
    r = t.user_gym_roles
    return (r.filter(r.role.isin(STAFF_ROLES) & is_true("is_active"))
            .select("gym_id", "user_id").distinct())


def role_holders(t: Tables, role: str = "user") -> DataFrame:
    """Distinct (gym_id, user_id) with an active ``role``."""
    r = t.user_gym_roles
    return r.filter((r.role == role) & is_true("is_active")).select("gym_id", "user_id").distinct()


def clients(t: Tables, active_users_only: bool = False) -> DataFrame:
    """People with an active member role in a gym who are not staff of that gym.

    A person can be a client of one gym and staff of another.  With
    ``active_users_only`` the person's account must be active too.
    """
    out = role_holders(t, "user").join(staff_keys(t), ["gym_id", "user_id"], "left_anti")
    if active_users_only:
        active = t.users.filter(is_true("is_active")).select(F.col("id").alias("user_id"))
        out = out.join(active, "user_id", "left_semi")
    return out.select("gym_id", "user_id")


def with_clock(df: DataFrame, t: Tables, as_of, gym_col: str = "gym_id",
               cols: tuple[str, ...] = ("tz", "today")) -> DataFrame:
    """``df`` plus the tenant clock columns; tenants missing from ``gyms`` use the default zone."""
    clock = tc.gym_clock(t.gyms, as_of).select(F.col("gym_id").alias("_clock_gym"), *cols)
    out = df.join(clock, df[gym_col] == clock["_clock_gym"], "left").drop("_clock_gym")
    fallback = tc.default_clock(as_of)
    for c in cols:
        if c in fallback:
            out = out.withColumn(c, F.coalesce(F.col(c), fallback[c]))
    return out


def live_memberships(t: Tables, as_of) -> DataFrame:
    """Memberships with status active that have not ended by the tenant's today.

    ``start_date`` is not checked, so a term starting later already counts.
    """
    m = t.memberships.filter(F.col("status") == "active")
    m = with_clock(m, t, as_of)
    return m.filter(F.col("end_date") >= F.col("today"))


def local_checkins(t: Tables, as_of=None, date_from=None, date_to=None, dedupe: bool = True) -> DataFrame:
    """Check-ins with local time columns ``local_ts``, ``local_date`` and ``local_hour``.

    Exact repeated rows (same id) collapse to one; repeat scans with new ids stay.
    Rows without a check-in time are dropped.  ``date_from``/``date_to`` are
    inclusive local dates; a padded constant bound also reaches the parquet scan.
    """
    # only the columns reports use travel through the dedupe shuffle (notes can be long)
    a = t.attendance.select("id", "gym_id", "user_id", "membership_id", "check_in_time", "method")
    a = a.filter(F.col("check_in_time").isNotNull())
    if date_from is not None:
        a = a.filter(tc.padded_since("check_in_time", tc.instant(date_from).date()))
    if date_to is not None:
        bound = tc.instant(date_to) + dt.timedelta(days=2)
        a = a.filter(F.col("check_in_time") < tc.lit_instant(bound))
    if dedupe:
        a = a.dropDuplicates(["id"])
    a = with_clock(a, t, as_of or "1970-01-01", cols=("tz",))
    a = a.withColumn("local_ts", tc.to_local("check_in_time", F.col("tz")))
    a = a.withColumn("local_date", F.to_date("local_ts")).withColumn("local_hour", F.hour("local_ts"))
    if date_from is not None:
        a = a.filter(F.col("local_date") >= F.lit(tc.instant(date_from).date()))
    if date_to is not None:
        a = a.filter(F.col("local_date") <= F.lit(tc.instant(date_to).date()))
    return a


def paid_payments(t: Tables) -> DataFrame:
    return t.payments.filter(F.col("status") == "pagado")


def membership_state(state: str | None) -> Column:
    """Predicate for a requested membership state relative to ``today``.

    active: live; expired: status expired, or active with a past end date;
    expiring: active and ending within five days; cancelled: by status; any
    other value keeps every row.
    """
    status, end, today = F.col("status"), F.col("end_date"), F.col("today")
    if state == "active":
        return (status == "active") & (end >= today)
    if state == "expired":
        return (status == "expired") | ((status == "active") & (end < today))
    if state == "expiring":
        return (status == "active") & end.between(today, F.date_add(today, 5))
    if state == "cancelled":
        return status == "cancelled"
    return F.lit(True)


PERIODS = ("today", "month", "year", "last_30_days")


def period_filter(df: DataFrame, t: Tables, ts_col: str, as_of, period: str | None = None,
                  date_from=None, date_to=None) -> DataFrame:
    """Rows whose local ``ts_col`` falls in a period ending at ``as_of``, or in inclusive local dates.

    ``period``: today, this month or this year in the tenant's zone, or the 30
    days before ``as_of``; ``date_from``/``date_to`` bound local dates and may be
    combined with it.  A padded constant bound also reaches the parquet scan.
    """
    if period is not None and period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    out = df
    if period is not None:
        out = out.filter(F.col(ts_col) <= tc.lit_instant(as_of))
        if period == "last_30_days":
            out = out.filter(F.col(ts_col) > tc.lit_instant(tc.instant(as_of) - dt.timedelta(days=30)))
        else:
            anchor = {"today": "today", "month": "month_start", "year": "year_start"}[period]
            out = out.filter(tc.padded_since(ts_col, tc.earliest_local_anchor(as_of, anchor), days=1))
            clock = tc.gym_clock(t.gyms, as_of).select(F.col("gym_id").alias("_pg"), F.col(f"{anchor}_utc").alias("_from"))
            out = out.join(clock, out["gym_id"] == clock["_pg"], "inner").filter(F.col(ts_col) >= F.col("_from"))
            out = out.drop("_pg", "_from")
    if date_from is not None or date_to is not None:
        out = with_clock(out, t, as_of or "1970-01-01", cols=("tz",)).withColumnRenamed("tz", "_ptz")
        local = F.to_date(tc.to_local(ts_col, F.col("_ptz")))
        if date_from is not None:
            out = out.filter(local >= F.lit(tc.instant(date_from).date()))
        if date_to is not None:
            out = out.filter(local <= F.lit(tc.instant(date_to).date()))
        out = out.drop("_ptz")
    return out


def paginate(df: DataFrame, order: list[Column], page: int = 1, limit: int = 50, group: str | None = None,
             order_columns: list[str] | None = None) -> DataFrame:
    """One page (from 1) of ``limit`` rows of a sorted list, per ``group`` when given.

    Adds ``position`` (from 0), ``total`` and ``pages``.  ``order`` must end
    with a unique column so that pages do not overlap.
    """
    from turnstile.operators.ranking import positions_within

    key = group or "_all"
    base = df if group else df.withColumn("_all", F.lit(0))
    keep = [c for c in base.columns if c != key]
    ranked = positions_within(base, key, order, keep)
    out = ranked.filter((F.col("position") >= (page - 1) * limit) & (F.col("position") < page * limit))
    out = out.withColumn("pages", F.ceil(F.col("total") / limit).cast("int"))
    return out.drop("_all") if not group else out
