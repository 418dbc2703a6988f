"""Revenue reports: takings by method, day, week and month, growth, ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.sources.tables import Tables

MONEY_SUM = "decimal(20,2)"


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY_SUM)


def paid_since(t: Tables, as_of, anchor: str = "month_start", until: str | None = None) -> DataFrame:
    """Paid payments of known gyms from the tenant's local ``anchor`` midnight up to ``as_of``.

    ``anchor`` is one of today, month_start, year_start, prev_month_start.  With
    ``until`` (another anchor) the range ends before that local midnight instead.
    A padded constant bound reaches the parquet scan; the exact per-tenant bound
    is applied after the join with the tenant clock.  Adds ``tz`` and ``local_ts``.
    """
    p = c.paid_payments(t).filter(
        (F.col("created_at") <= tc.lit_instant(as_of))
        & tc.padded_since("created_at", tc.earliest_local_anchor(as_of, anchor), days=1))
    extra = [f"{until}_utc"] if until else []
    clock = tc.gym_clock(t.gyms, as_of).select("gym_id", "tz", f"{anchor}_utc", *extra)
    p = p.join(clock, "gym_id", "inner").filter(F.col("created_at") >= F.col(f"{anchor}_utc"))
    if until:
        p = p.filter(F.col("created_at") < F.col(f"{until}_utc"))
    return p.withColumn("local_ts", tc.to_local("created_at", F.col("tz")))


def _money(col: Column) -> Column:
    return F.coalesce(col, zero_money()).cast(MONEY_SUM)


def _gym_ids(t: Tables) -> DataFrame:
    return t.gyms.select(F.col("id").alias("gym_id"))


def revenue_by_method(t: Tables, as_of, period: str = "month") -> DataFrame:
    """Per gym, paid revenue since the local start of the month (or year), by method."""
    if period not in ("month", "year"):
        raise ValueError("period must be 'month' or 'year'")
    p = paid_since(t, as_of, "month_start" if period == "month" else "year_start")
    m, amount = F.col("method"), F.col("amount")
    agg = p.groupBy("gym_id").agg(
        F.sum(F.when(m == "efectivo", amount)).alias("efectivo"),
        F.sum(F.when(m.isin("tarjeta", "transferencia"), amount)).alias("tarjeta_transfer"),
        F.sum(F.when(m == "payphone", amount)).alias("payphone"),
        F.sum(amount).alias("total"))
    out = _gym_ids(t).join(agg, "gym_id", "left")
    return out.select("gym_id", *[_money(F.col(k)).alias(k)
                                  for k in ("efectivo", "tarjeta_transfer", "payphone", "total")])


REPORT_CONCEPTS = [  # exported row labels, in report order
    ("Efectivo", "efectivo"),
    ("Tarjeta/Transferencia", "tarjeta_transfer"),
    ("PayPhone", "payphone"),
    ("TOTAL", "total"),
]


def revenue_report(t: Tables, as_of) -> DataFrame:
    """Month-to-date revenue as four labelled rows per gym (gym_id, concept, amount)."""
    wide = revenue_by_method(t, as_of, "month")
    pairs = ", ".join(f"'{label}', {col}" for label, col in REPORT_CONCEPTS)
    return wide.selectExpr("gym_id", f"stack({len(REPORT_CONCEPTS)}, {pairs}) AS (concept, amount)")


def export_revenue_report(t: Tables, as_of, path: str) -> DataFrame:
    """Write the four-row report as CSV partitioned by gym under ``path``; returns the rows."""
    report = revenue_report(t, as_of)
    report.write.mode("errorifexists").partitionBy("gym_id").option("header", True).csv(path)
    return report


def daily_revenue(t: Tables, as_of) -> DataFrame:
    """Paid total per gym and local date for the current local month; empty days absent."""
    p = paid_since(t, as_of, "month_start")
    return p.groupBy("gym_id", F.to_date("local_ts").alias("local_date")).agg(
        F.sum("amount").alias("total"))


def platform_daily_revenue(t: Tables, as_of, days: int = 30) -> DataFrame:
    """Platform-wide paid total per UTC date over the trailing ``days`` days."""
    end = tc.instant(as_of)
    p = c.paid_payments(t).filter(
        (F.col("created_at") > tc.lit_instant(end - dt.timedelta(days=days)))
        & (F.col("created_at") <= tc.lit_instant(end)))
    return p.groupBy(F.to_date(F.col("created_at").cast("timestamp_ntz")).alias("date")).agg(
        F.sum("amount").alias("total"))


def weekly_revenue(t: Tables, as_of) -> DataFrame:
    """This local month's paid total per gym and Monday-start week."""
    p = paid_since(t, as_of, "month_start")
    local_date = F.to_date("local_ts")
    week = F.date_sub(local_date, F.weekday(local_date))
    return p.groupBy("gym_id", week.alias("week_start")).agg(F.sum("amount").alias("total"))


def payment_method_mix(t: Tables, as_of) -> DataFrame:
    """Platform-wide count and total of this UTC month's paid payments per method."""
    start = tc.month_start_utc(as_of)
    p = c.paid_payments(t).filter(
        (F.col("created_at") >= tc.lit_instant(start)) & (F.col("created_at") <= tc.lit_instant(as_of)))
    return p.groupBy("method").agg(F.count(F.lit(1)).alias("payment_count"),
                                   F.sum("amount").alias("total"))


def takings_today(t: Tables, as_of) -> DataFrame:
    """Per gym, sum and mean of today's paid payments (0.00 when none)."""
    p = paid_since(t, as_of, "today")
    agg = p.groupBy("gym_id").agg(F.sum("amount").alias("total_dia"), F.count(F.lit(1)).alias("_n"))
    out = _gym_ids(t).join(agg, "gym_id", "left")
    mean_cents = exact_div_half_up(_cents(F.col("total_dia")), F.col("_n"))
    mean = mean_cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    return out.select(
        "gym_id", _money(F.col("total_dia")).alias("total_dia"),
        F.coalesce(mean, F.lit(Decimal("0.00"))).cast("decimal(14,2)").alias("promedio"))


def _cents(col: Column) -> Column:
    return (col * 100).cast("long")


def exact_div_half_up(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, for longs, without floating-point error."""
    mag = F.abs(num) * 2 + F.abs(den)
    twice = F.abs(den) * 2
    whole = F.call_function("div", mag, twice)
    return F.when(den != 0, F.signum(num).cast("long") * F.signum(den).cast("long") * whole)


def growth_percent(current: Column, previous: Column) -> Column:
    """round((current - previous) / previous * 100, 2), half up and exact; NULL on a zero base."""
    cur, prev = _cents(current), _cents(previous)
    hundredths = exact_div_half_up((cur - prev) * 10000, prev)
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)")


def revenue_growth(t: Tables, as_of) -> DataFrame:
    """Per gym, this local month's paid total and percent growth over the whole previous month."""
    clock = tc.gym_clock(t.gyms, as_of).select("gym_id", "month_start", "month_start_utc")
    paid = paid_since(t, as_of, "prev_month_start").join(clock, "gym_id", "inner")
    this_month = F.col("created_at") >= F.col("month_start_utc")
    totals = paid.groupBy("gym_id").agg(F.sum(F.when(this_month, F.col("amount"))).alias("current_total"),
                                        F.sum(F.when(~this_month, F.col("amount"))).alias("previous_total"))
    out = clock.join(totals, "gym_id", "left")
    out = out.withColumn("current_total", _money(F.col("current_total"))).withColumn(
        "previous_total", _money(F.col("previous_total")))
    return out.select(
        "gym_id", "month_start", "current_total", "previous_total",
        growth_percent(F.col("current_total"), F.col("previous_total")).alias("growth_pct"))


def payment_ledger(t: Tables, date_from=None, date_to=None, method: str | None = None,
                   status: str | None = "pagado") -> DataFrame:
    """Payments in an inclusive UTC date range with client, optional plan and registrar."""
    p = t.payments
    if date_from is not None:
        p = p.filter(F.col("created_at") >= tc.lit_instant(tc.instant(date_from)))
    if date_to is not None:
        p = p.filter(F.col("created_at") < tc.lit_instant(tc.instant(date_to) + dt.timedelta(days=1)))
    if method not in (None, "todos"):
        p = p.filter(F.col("method") == method)
    if status not in (None, "todos"):
        p = p.filter(F.col("status") == status)
    clients = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("client_name"))
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), F.col("name").alias("plan_name"))
    registrars = t.users.select(F.col("id").alias("registered_by"), F.col("name").alias("registrar_name"))
    out = (p.join(clients, "user_id", "inner").join(plans, "membership_type_id", "left")
           .join(registrars, "registered_by", "left"))
    return out.select(F.col("id").alias("payment_id"), "gym_id", "created_at", "amount", "method",
                      "status", "client_name", "plan_name", "registrar_name")


def approx_payment_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of paid amounts per gym and local month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost does not
    grow with the number of payments in a hot tenant; ``accuracy`` bounds the
    rank error at 1/accuracy of the group size.
    """
    p = c.paid_payments(t).filter(F.col("created_at").isNotNull())
    p = c.with_clock(p, t, "1970-01-01", cols=("tz",))
    month = F.trunc(F.to_date(tc.to_local("created_at", F.col("tz"))), "MM")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    agg = p.groupBy("gym_id", month.alias("month_start")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("payments"))
    return agg.select("gym_id", "month_start",
                      F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(10,2)").alias("p90"), "payments")


def revenue_by_plan(t: Tables) -> DataFrame:
    """Paid revenue and payment count per gym, plan and local month; loose sales have plan NULL."""
    p = c.paid_payments(t).filter(F.col("created_at").isNotNull())
    p = c.with_clock(p, t, "1970-01-01", cols=("tz",))
    month = F.trunc(F.to_date(tc.to_local("created_at", F.col("tz"))), "MM")
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), F.col("name").alias("plan_name"))
    agg = p.groupBy("gym_id", "membership_type_id", month.alias("month_start")).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments"))
    return agg.join(plans, "membership_type_id", "left").select(
        "gym_id", "membership_type_id", "plan_name", "month_start", "total", "payments")
