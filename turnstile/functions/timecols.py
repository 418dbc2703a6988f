"""Clock and calendar expressions.

Every "today", "this month" or local hour is computed per tenant from one
``as_of`` instant and the tenant's IANA zone, as native column expressions
(no Python per row).  Instants are UTC ``timestamp`` values; local wall-clock
values are ``timestamp_ntz``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zone of a tenant whose ``timezone`` is NULL.
DEFAULT_ZONE = "America/Guayaquil"


def instant(as_of: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse ``as_of`` into an aware UTC datetime; naive input is read as UTC."""
    if isinstance(as_of, dt.datetime):
        value = as_of
    elif isinstance(as_of, dt.date):
        value = dt.datetime(as_of.year, as_of.month, as_of.day)
    else:
        value = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def lit_instant(as_of) -> Column:
    """``as_of`` as a timestamp literal (folded into every plan as a constant)."""
    return F.lit(instant(as_of).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")


def lit_utc_wall(as_of) -> Column:
    """``as_of`` as a UTC wall-clock ``timestamp_ntz`` literal."""
    return F.lit(instant(as_of).replace(tzinfo=None)).cast("timestamp_ntz")


def utc_date(as_of) -> dt.date:
    return instant(as_of).date()


def zone(col: str | Column = "timezone") -> Column:
    """The tenant's zone, defaulting NULL to ``DEFAULT_ZONE``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(DEFAULT_ZONE))


def to_local(ts: str | Column, tz: Column) -> Column:
    """Local wall-clock ``timestamp_ntz`` of a UTC instant in zone ``tz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), tz, c.cast("timestamp_ntz"))


def to_utc(local: Column, tz: Column) -> Column:
    """UTC instant of a local wall-clock ``timestamp_ntz`` in zone ``tz``."""
    return F.convert_timezone(tz, F.lit("UTC"), local).cast("timestamp")


def add_months_overflow(d: str | Column, months: Column | int) -> Column:
    """``d`` plus ``months`` calendar months, overflowing short months.

    The day of month is kept and any excess spills into the next month:
    2023-01-31 + 1 month = 2023-03-03, 2024-02-29 + 12 months = 2025-03-01.
    """
    c = F.col(d) if isinstance(d, str) else d
    m = F.lit(months) if isinstance(months, int) else months
    return F.date_add(F.add_months(F.trunc(c, "MM"), m), F.dayofmonth(c) - 1)


def plan_end(start: str | Column, value: str | Column, unit: str | Column) -> Column:
    """End date of a term of ``value`` ``unit`` (days, weeks, months, years) from ``start``."""
    s = F.col(start) if isinstance(start, str) else start
    v = F.col(value) if isinstance(value, str) else value
    u = F.col(unit) if isinstance(unit, str) else unit
    return (
        F.when(u == "days", F.date_add(s, v))
        .when(u == "weeks", F.date_add(s, v * 7))
        .when(u == "months", add_months_overflow(s, v))
        .when(u == "years", add_months_overflow(s, v * 12))
    )


def gym_clock(gyms: DataFrame, as_of) -> DataFrame:
    """One row per tenant with its zone and calendar anchors at ``as_of``.

    Columns: ``gym_id``, ``tz``, ``local_now`` (timestamp_ntz), ``today``,
    ``tomorrow``, ``month_start``, ``year_start``, ``prev_month_start`` (dates)
    and, for each date, ``<name>_utc``: the instant of its local midnight.
    """
    out = gyms.select(
        F.col("id").alias("gym_id"),
        zone("timezone").alias("tz"),
    ).withColumn("local_now", to_local(lit_instant(as_of), F.col("tz")))
    out = out.withColumn("today", F.to_date("local_now"))
    out = out.withColumn("month_start", F.trunc("today", "MM")).withColumn(
        "year_start", F.trunc("today", "YEAR")).withColumn(
        "prev_month_start", F.add_months(F.trunc("today", "MM"), -1)).withColumn(
        "tomorrow", F.date_add("today", 1))
    for name in ("today", "tomorrow", "month_start", "year_start", "prev_month_start"):
        out = out.withColumn(
            f"{name}_utc", to_utc(F.col(name).cast("timestamp_ntz"), F.col("tz")))
    return out


def default_clock(as_of) -> dict[str, Column]:
    """Calendar anchors in ``DEFAULT_ZONE`` for rows of a tenant missing from ``gyms``."""
    tz = F.lit(DEFAULT_ZONE)
    local_now = to_local(lit_instant(as_of), tz)
    today = F.to_date(local_now)
    return {"tz": tz, "local_now": local_now, "today": today}


def padded_since(ts_col: str, start_utc_date: dt.date, days: int = 2) -> Column:
    """Literal lower bound on a UTC instant column, padded by ``days``.

    Per-tenant local bounds cannot be pushed into a parquet scan; this padded
    constant bound can, and the exact per-tenant filter runs after it.
    """
    bound = dt.datetime(start_utc_date.year, start_utc_date.month, start_utc_date.day) - dt.timedelta(days=days)
    return F.col(ts_col) >= F.lit(bound).cast("timestamp_ntz").cast("timestamp")


def month_start_utc(as_of) -> dt.date:
    d = utc_date(as_of)
    return dt.date(d.year, d.month, 1)


def earliest_local_anchor(as_of, anchor: str) -> dt.date:
    """Earliest date any zone's ``anchor`` can be at ``as_of``.

    Zone offsets lie within a day of UTC, so every tenant's today is on or
    after the UTC date minus one; its month, year and previous month follow.
    """
    d = utc_date(as_of) - dt.timedelta(days=1)
    if anchor == "today":
        return d
    if anchor == "month_start":
        return d.replace(day=1)
    if anchor == "year_start":
        return d.replace(month=1, day=1)
    if anchor == "prev_month_start":
        return (d.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    raise ValueError(anchor)
