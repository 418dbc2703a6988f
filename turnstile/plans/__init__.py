"""Runnable reports and jobs: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per raw table.  Reports
run as of ``EXPORT_AS_OF``, the instant the platform export was taken, with
each report's documented default parameters, so that reruns over the same
export give the same answer.  Where a report has a reference statement, it
sits beside the module as ``<report>.sql`` (DuckDB dialect, one view per table).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from turnstile.session import prepare
from turnstile.sources.tables import Tables

# The export instant the reports are computed at (UTC).
EXPORT_AS_OF = "2025-01-01T00:00:00+00:00"

SQL_DIR = Path(__file__).parent


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(prepare(spark), root)


def reference_sql(name: str) -> str:
    """The reference statement of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
