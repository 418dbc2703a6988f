"""Structured Streaming versions of the live counters and door checks.

Rows may arrive days or months late and still count, so no stream keeps state that expires.  Each
micro-batch appends its slim rows under its batch id, partitioned by event date; a replayed batch
after a restart finds its output committed and skips it.  Repeated ids are collapsed when a result is
read, which also makes a half-written and repeated batch harmless.  Check-in counts and revenue have
running totals (``turnstile.streaming.totals``): fold them now and then, and results no longer read
the rows of dates that stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.operators import maintenance
from turnstile.sources import schemas
from turnstile.sources.sinks import write_table
from turnstile.sources.tables import Tables
from turnstile.streaming.totals import Running, current, fold, quarter_hour


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one raw table's rows from the parquet files arriving under ``path`` (folder or glob)."""
    reader = spark.readStream.schema(schemas.ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(rows: DataFrame, time_col: str | None, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append every micro-batch of ``rows`` under ``out_dir``, by batch id and, if given, date of ``time_col``."""
    by_date = ["event_date"] if time_col else None

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{out_dir}/batch_id={batch_id}", partition_by=by_date)

    if time_col:
        rows = rows.withColumn("event_date", F.to_date(time_col))
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- check-ins

def start_attendance_counts(checkins: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    rows = checkins.filter(F.col("check_in_time").isNotNull()).select("id", "gym_id", "check_in_time")
    return _start(rows, "check_in_time", out_dir, checkpoint, available_now)


CHECKINS = Running(
    "id bigint, gym_id bigint, check_in_time timestamp", "check_in_time",
    merge=lambda rows: rows.dropDuplicates(["id"]),  # copies of a check-in have its time
    total=lambda rows: rows.groupBy("gym_id", quarter_hour("check_in_time").alias("quarter")).agg(
        F.count(F.lit(1)).alias("checkins")))


def fold_attendance_counts(spark: SparkSession, out_dir: str) -> set[str]:
    return fold(spark, CHECKINS, out_dir)


def attendance_counts_result(t: Tables, out_dir: str) -> DataFrame:
    """Current check-ins per gym, local date and local hour from the stream's output."""
    counts = c.with_clock(current(t.spark, CHECKINS, out_dir), t, "1970-01-01", cols=("tz",))
    local = tc.to_local("quarter", F.col("tz"))
    return counts.groupBy("gym_id", F.to_date(local).alias("local_date"), F.hour(local).alias("hour")).agg(
        F.sum("checkins").alias("checkins"))


# ---------------------------------------------------------------- revenue

def start_daily_revenue(payments: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """``payments`` may hold each payment's current state or every change of it, in any order."""
    rows = payments.filter(F.col("created_at").isNotNull()).select("id", "gym_id", "created_at", "status", "amount")
    return _start(rows, "created_at", out_dir, checkpoint, available_now)


def _merged_payments(rows: DataFrame) -> DataFrame:
    """One row per payment: voided if any of its rows says so, else paid if any does."""
    state = F.when(F.bool_or(F.col("status") == "anulado"), "anulado").when(F.bool_or(F.col("status") == "pagado"), "pagado")
    return rows.groupBy("id", "gym_id", "created_at").agg(
        state.alias("status"), F.max(F.when(F.col("status") == "pagado", F.col("amount"))).alias("amount"))


PAYMENTS = Running(
    f"id bigint, gym_id bigint, created_at timestamp, status string, amount {dict(schemas.TABLE_COLUMNS['payments'])['amount']}",
    "created_at", merge=_merged_payments,
    total=lambda rows: rows.filter("status = 'pagado' AND amount IS NOT NULL").groupBy(
        "gym_id", quarter_hour("created_at").alias("quarter")).agg(F.sum("amount").alias("total")))


def fold_daily_revenue(spark: SparkSession, out_dir: str) -> set[str]:
    return fold(spark, PAYMENTS, out_dir)


def daily_revenue_result(t: Tables, out_dir: str) -> DataFrame:
    """Current paid total per gym and local date from the stream's output.

    A payment counts once, on the date it was made, unless any of its rows says it was voided.
    """
    totals = c.with_clock(current(t.spark, PAYMENTS, out_dir), t, "1970-01-01", cols=("tz",))
    local = F.to_date(tc.to_local("quarter", F.col("tz")))
    return totals.groupBy("gym_id", local.alias("local_date")).agg(F.sum("total").cast("decimal(20,2)").alias("total"))


# ---------------------------------------------------------------- class seats

def start_class_occupancy(bookings: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """``bookings`` may hold each booking's current state or every change of it, in any order."""
    rows = bookings.select("id", "class_instance_id", "status", "updated_at")
    return _start(rows, None, out_dir, checkpoint, available_now)


def class_occupancy_result(t: Tables, out_dir: str) -> DataFrame:
    """Current confirmed seats of every class that was ever booked, by each booking's latest state."""
    latest = t.spark.read.parquet(out_dir).groupBy("id").agg(
        F.max(F.struct("updated_at", "status", "class_instance_id")).alias("b"))  # unknown times are oldest
    seats = latest.groupBy(F.col("b.class_instance_id").alias("class_instance_id")).agg(
        F.count_if(F.col("b.status") == "confirmed").alias("confirmed"))
    classes = t.class_instances.select(F.col("id").alias("class_instance_id"), "gym_id", "class_date", "start_time",
                                       "max_capacity")
    return classes.join(seats, "class_instance_id")


# ---------------------------------------------------------------- door entry

def entry_decisions(t: Tables, scans: DataFrame) -> DataFrame:
    """Door decisions for a stream of scans (scan_id, gym_id, code, requested_at).

    Every lookup is a stream-static equi-join, so a late scan is decided like any other.
    """
    return maintenance.decide_entries(t, scans)


def start_entry_validation(t: Tables, scans: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    return _start(entry_decisions(t, scans), "requested_at", out_dir, checkpoint, available_now)


def entry_validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """One decision per scan: the first, if a scan was sent repeatedly."""
    rows = spark.read.parquet(out_dir).drop("event_date")
    kept = [name for name in rows.columns if name not in ("scan_id", "batch_id")]
    first = rows.groupBy("scan_id").agg(F.min_by(F.struct(*kept), "batch_id").alias("first"))
    return first.select("scan_id", "first.*")


# ---------------------------------------------------------------- gateway intents

INTENT_EVENT_SCHEMA = ("client_transaction_id string, event_time timestamp, kind string, "
                       "transaction_status string, status_code int, transaction_id string")
INTENT_EXPIRY = "INTERVAL 15 MINUTES"


def start_intent_lifecycle(events: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Keep created and confirmation events of gateway intents as they arrive."""
    return _start(events.filter(F.col("event_time").isNotNull()), "event_time", out_dir, checkpoint, available_now)


def intent_lifecycle_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """State of each decided intent: completed, failed, or expired 15 minutes after creation.

    The earliest confirmation decides, however late it arrives; replays and later ones change
    nothing.  Intents count as expired by the clock of the newest event seen.
    """
    events = spark.read.parquet(out_dir)
    confirmed = F.col("kind") == "confirmation"
    approved = F.coalesce((F.col("transaction_status") == "Approved") & (F.col("status_code") == 3), F.lit(False))
    intents = events.groupBy("client_transaction_id").agg(
        F.min(F.when(~confirmed, F.col("event_time"))).alias("created_at"),
        F.min(F.when(confirmed, F.struct("event_time", "transaction_id", approved.alias("approved")))).alias("first"))
    newest = events.agg(F.max("event_time").alias("t")).first()["t"]
    expires = F.col("created_at") + F.expr(INTENT_EXPIRY)
    state = (F.when(F.col("first.approved"), "completed").when(F.col("first").isNotNull(), "failed")
             .when(expires < F.lit(newest), "expired"))
    return intents.select("client_transaction_id", state.alias("state"),
                          F.coalesce("first.event_time", expires).alias("decided_at")).filter("state is not null")


# ---------------------------------------------------------------- request limits

RATE_RULES = [  # (rule, window, limit, which requests count)
    ("api_requests", "15 minutes", 1000, "all"),
    ("failed_logins", "15 minutes", 100, "failed_login"),
    ("payment_calls", "1 minute", 10, "payment"),
]


def request_rate_breaches(log: DataFrame) -> DataFrame:
    """Clients over a request limit in a clock-aligned window (batch or stream input).

    ``log``: ts, client, path, status_code.  Failed logins are login calls
    answered 401; payment calls are gateway paths.
    """
    kinds = {
        "all": F.lit(True),
        "failed_login": F.col("path").contains("/auth/login") & (F.col("status_code") == 401),
        "payment": F.col("path").contains("/payphone"),
    }
    parts = []
    for rule, size, limit, kind in RATE_RULES:
        counted = log.filter(kinds[kind]).groupBy("client", F.window("ts", size).alias("w")).agg(
            F.count(F.lit(1)).alias("requests"))
        parts.append(counted.filter(F.col("requests") > limit).select(
            F.lit(rule).alias("rule"), "client", F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"), "requests", F.lit(limit).alias("limit")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
