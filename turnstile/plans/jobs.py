"""Daily and periodic jobs over a whole export.

Each run writes its tables into a new folder under the session's shared
checkpoint folder and returns the rows it changed or added.  Reminders and
generated classes go to a lasting table per export instead: a rerun adds
nothing to it and returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.timecols import lit_instant
from turnstile.operators import maintenance
from turnstile.plans import EXPORT_AS_OF, tables
from turnstile.session import lasting_dir, new_run_dir
from turnstile.sources.sinks import append_new, write_table


def nightly_membership_expiry(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes, nxt = maintenance.expire_memberships(t, EXPORT_AS_OF, renewal_grace_days=0)
    write_table(nxt, f"{new_run_dir(spark, 'nightly_membership_expiry')}/memberships")
    return changes


def intent_expiry_sweep(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes, nxt = maintenance.expire_payment_intents(t, EXPORT_AS_OF)
    write_table(nxt, f"{new_run_dir(spark, 'intent_expiry_sweep')}/payment_intents")
    return changes


def expiry_reminder_run(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    rows = maintenance.expiry_reminders(t, EXPORT_AS_OF, days=3)
    append_new(rows, f"{lasting_dir(spark, root)}/reminders", ["notification_id"])
    return spark.read.parquet(f"{lasting_dir(spark, root)}/reminders").where(F.col("created_at") == lit_instant(EXPORT_AS_OF))


def class_calendar_generation(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    new = maintenance.generate_class_instances(t, EXPORT_AS_OF, days=7)
    path = f"{lasting_dir(spark, root)}/class_instances"
    append_new(maintenance.class_rows(new), path, ["id"])
    return spark.read.parquet(path).where(F.col("created_at") == lit_instant(EXPORT_AS_OF)).withColumnRenamed("id", "class_id")


def autopay_renewal_run(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    charges, nxt = maintenance.renewal_charge_requests(t, EXPORT_AS_OF)
    run = new_run_dir(spark, "autopay_renewal_run")
    write_table(charges, f"{run}/charge_requests")
    write_table(nxt, f"{run}/memberships")
    return spark.read.parquet(f"{run}/charge_requests")


def renewal_candidates(spark: SparkSession, root: str) -> DataFrame:
    cand = maintenance.renewal_candidates(tables(spark, root), EXPORT_AS_OF)
    return cand.select("membership_id", "gym_id", "user_id", "end_date", "failed_attempts")
