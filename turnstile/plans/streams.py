"""Streaming jobs replayed over a whole export.

Each run streams the export's table file through the streaming job with an
``availableNow`` trigger (every row, in file order, then stop), writes to a
new run folder, and returns the job's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.plans import tables
from turnstile.session import new_run_dir
from turnstile.streaming import streams


def export_file_glob(root: str, table: str) -> str:
    """A glob naming exactly the export's ``<table>.parquet`` (a stream source needs a folder or glob)."""
    return f"{root.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def stream_attendance_counts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    run = new_run_dir(spark, "stream_attendance_counts")
    src = streams.table_stream(spark, export_file_glob(root, "attendance"), "attendance")
    streams.start_attendance_counts(src, f"{run}/out", f"{run}/checkpoint", available_now=True
                                    ).awaitTermination()
    return streams.attendance_counts_result(t, f"{run}/out")


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    run = new_run_dir(spark, "stream_daily_revenue")
    src = streams.table_stream(spark, export_file_glob(root, "payments"), "payments")
    streams.start_daily_revenue(src, f"{run}/out", f"{run}/checkpoint", available_now=True
                                ).awaitTermination()
    return streams.daily_revenue_result(t, f"{run}/out")


def stream_class_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    run = new_run_dir(spark, "stream_class_occupancy")
    src = streams.table_stream(spark, export_file_glob(root, "bookings"), "bookings")
    streams.start_class_occupancy(src, f"{run}/out", f"{run}/checkpoint", available_now=True).awaitTermination()
    return streams.class_occupancy_result(t, f"{run}/out")
