"""Writing job outputs.

Jobs never delete or overwrite: every table goes to a new location, and a
table whose write has been committed (Spark's ``_SUCCESS`` marker) is not
written again, so a job restarted after a stop picks up where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.session import path_exists, pin


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet at a new ``path`` unless a committed copy is already there."""
    spark = df.sparkSession
    if committed(spark, path):
        return path
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_new(df: DataFrame, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    Returns the rows that were added.  Running it again with the same rows adds
    nothing, which makes reruns of a daily job safe.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        existing = read_table(spark, path, schema).select(*key)
        fresh = df.join(existing, key, "left_anti")
    # The new rows are pinned in the shared checkpoint folder before they are
    # written, so the returned frame does not re-run the anti join against the
    # table it has just been appended to.
    fresh = pin(fresh)
    fresh.write.mode("append").parquet(path)
    return fresh
