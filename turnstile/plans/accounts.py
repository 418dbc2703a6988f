"""People's accounts over a whole export: linked accounts and the export without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import export, linking
from turnstile.plans import tables
from turnstile.session import new_run_dir
from turnstile.sources.sinks import write_table

# Session setting with the secret that person keys are made with.
EXPORT_SECRET = "spark.turnstile.exportSecret"


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return linking.linked_accounts(tables(spark, root))


def pseudonymised_export(spark: SparkSession, root: str) -> DataFrame:
    """Without a secret in the session's settings, the run makes one and forgets it."""
    secret = spark.conf.get(EXPORT_SECRET, None) or secrets.token_hex(32)
    run = new_run_dir(spark, "pseudonymised_export")
    for name, df in export.pseudonymised_tables(tables(spark, root), secret.encode()).items():
        write_table(df, f"{run}/{name}")
    people = spark.read.parquet(f"{run}/users")
    return people.select("person_key", "birth_year", "is_active",
                         F.to_date(F.trunc("created_at", "MM")).alias("created_month"))
