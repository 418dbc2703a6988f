"""Streams fed in several micro-batches, with a late copy and a restart, equal the batch result."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common
from turnstile.sources.tables import Tables
from turnstile.streaming import streams


def _split(spark, df, folder, parts):
    """Write ``df`` in file order as ``parts`` numbered files, like a log arriving over time."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    total = ordered.count()
    edges = [round(total * i / parts) for i in range(parts + 1)]
    ranked = ordered.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)
    for i in range(parts):
        chunk = ranked.filter((F.col("_rank") >= edges[i]) & (F.col("_rank") < edges[i + 1])).drop("_pos", "_rank")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return [os.path.join(folder, f"part-{i:03d}") for i in range(parts)]


def test_attendance_stream_with_restart_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-")
    staged = _split(spark, t.attendance, os.path.join(work, "staged"), 6)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def feed(paths):
        for p in paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))

    feed(staged[:3])
    streams.start_attendance_counts(streams.table_stream(spark, source, "attendance", 1), out, ckpt,
                                    available_now=True).awaitTermination()
    feed(staged[3:])
    streams.start_attendance_counts(streams.table_stream(spark, source, "attendance", 1), out, ckpt,
                                    available_now=True).awaitTermination()
    got = {(r.gym_id, r.local_date, r.hour): r.checkins for r in streams.attendance_counts_result(t, out).collect()}
    want = {(r.gym_id, r.local_date, r.local_hour): r.n for r in common.local_checkins(t)
            .groupBy("gym_id", "local_date", "local_hour").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
    assert len(os.listdir(out)) >= 6


def test_revenue_stream_equals_batch_daily_totals(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-")
    staged = _split(spark, t.payments, os.path.join(work, "staged"), 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = streams.start_daily_revenue(streams.table_stream(spark, os.path.join(work, "staged", "part-*"), "payments", 1),
                                    out, ckpt, available_now=True)
    q.awaitTermination()
    got = {(r.gym_id, r.local_date): r.total for r in streams.daily_revenue_result(t, out).collect()}
    p = common.with_clock(common.paid_payments(t), t, "1970-01-01", cols=("tz",))
    want = {(r.gym_id, r.d): r.s for r in p.groupBy("gym_id", F.to_date(tc.to_local("created_at", F.col("tz"))).alias("d"))
            .agg(F.sum("amount").alias("s")).collect()}
    assert got == want
    assert len(staged) == 4


def test_entry_validation_stream_restart_has_no_duplicates(spark, sf001):
    from turnstile.operators import maintenance

    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-")
    staged = _split(spark, t.attendance, os.path.join(work, "staged"), 4)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    users = t.users.select(F.col("id").alias("user_id"), "qr_code", "cedula")

    def scans():
        a = streams.table_stream(spark, source, "attendance", 1).join(users, "user_id", "left")
        code = F.when(F.col("method") == "qr", F.col("qr_code")).otherwise(F.col("cedula"))
        return a.select(F.col("id").alias("scan_id"), "gym_id", code.alias("code"),
                        F.col("check_in_time").alias("requested_at"))

    for batch in (staged[:2], staged[2:]):
        for p in batch:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))
        streams.start_entry_validation(t, scans(), out, ckpt, available_now=True).awaitTermination()
    got = streams.entry_validation_result(spark, out)
    assert got.count() == got.select("scan_id").distinct().count() == t.attendance.select("id").distinct().count()
    batch_scans = t.checkins().join(users, "user_id", "left").select(
        F.col("id").alias("scan_id"), "gym_id",
        F.when(F.col("method") == "qr", F.col("qr_code")).otherwise(F.col("cedula")).alias("code"),
        F.col("check_in_time").alias("requested_at"))
    want = {(r.scan_id, r.result, r.membership_id) for r in maintenance.validate_entries(t, batch_scans).collect()}
    assert {(r.scan_id, r.result, r.membership_id) for r in got.collect()} == want


def test_revenue_change_feed_subtracts_voids_from_original_date(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-")
    p = t.payments
    # every voided payment appears first as paid, then as its void, in time order as a change feed sends it
    paid_first = p.filter(F.col("status") == "anulado").withColumn("status", F.lit("pagado"))
    feed = paid_first.unionByName(p).orderBy("created_at", F.when(F.col("status") == "pagado", 0).otherwise(1), "id")
    staged = _split(spark, feed, os.path.join(work, "staged"), 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    streams.start_daily_revenue(streams.table_stream(spark, os.path.join(work, "staged", "part-*"), "payments", 1),
                                out, ckpt, available_now=True).awaitTermination()
    got = {(r.gym_id, r.local_date): r.total for r in streams.daily_revenue_result(t, out).collect() if r.total != 0}
    paid = common.with_clock(common.paid_payments(t), t, "1970-01-01", cols=("tz",))
    want = {(r.gym_id, r.d): r.s for r in paid.groupBy("gym_id", F.to_date(tc.to_local("created_at", F.col("tz"))).alias("d"))
            .agg(F.sum("amount").alias("s")).collect()}
    # a voided day nets to zero in the feed; complimentary payments make zero days too
    want = {k: v for k, v in want.items() if v != 0}
    assert got == want and len(staged) == 3


def test_rows_of_any_lateness_count(spark, odd):
    """The shuffled tables hold rows up to a year late; fed in four batches with a restart, none is lost."""
    t = Tables(spark, odd)
    work = tempfile.mkdtemp(prefix="run-")
    staged = _split(spark, t.attendance.orderBy(F.xxhash64("id")), os.path.join(work, "staged"), 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for parts in ("part-00[01]", "part-*"):
        source = streams.table_stream(spark, os.path.join(work, "staged", parts), "attendance", 1)
        streams.start_attendance_counts(source, out, ckpt, available_now=True).awaitTermination()
    counted = streams.attendance_counts_result(t, out).agg(F.sum("checkins")).first()[0]
    timed = t.attendance.filter("check_in_time is not null")
    assert counted == timed.select("id").distinct().count() and len(staged) == 4


def test_late_confirmation_decides_an_expired_intent(spark):
    work = tempfile.mkdtemp(prefix="run-")
    events = [("a", "2024-01-01 10:00", "created", None, None, None), ("b", "2024-01-01 10:00", "created", None, None, None),
              ("c", "2024-03-01 10:00", "created", None, None, None),
              ("a", "2024-01-01 10:05", "confirmation", "Approved", 3, "t1"), ("a", "2024-01-02 10:05", "confirmation", "Canceled", 2, "t2")]
    schema = streams.INTENT_EVENT_SCHEMA
    for i, event in enumerate([events[2], events[4], events[0], events[1], events[3]]):  # the deciding one comes months late
        row = spark.createDataFrame([event], schema.replace("timestamp", "string"))
        row.withColumn("event_time", F.to_timestamp("event_time")).write.parquet(f"{work}/in/part-{i}")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in/part-*")
    streams.start_intent_lifecycle(source, f"{work}/out", f"{work}/ckpt", available_now=True).awaitTermination()
    assert {(r.client_transaction_id, r.state) for r in streams.intent_lifecycle_result(spark, f"{work}/out").collect()} == {
        ("a", "completed"), ("b", "expired")}
