"""Positions within groups, without sending a very large group to one task.

``row_number().over(partitionBy(g))`` sorts each group inside a single task, so a tenant holding a
third of all rows becomes one straggler.  ``positions_within`` deals rows out by ranges of (group,
order), numbers each group's rows within a range, and adds the counts of its earlier ranges.  Only a
count per range and group is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import pin


def positions_within(df: DataFrame, group: str, order: list[Column], keep: list[str]) -> DataFrame:
    """``df`` restricted to ``group`` + ``keep`` columns, plus ``position`` (from 0) and ``total``.

    ``order`` must be a total order within a group (end it with a unique column)
    so that positions are deterministic across task retries.
    """
    cols = [group] + [k for k in keep if k != group]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds come from a sample, so the split is written once and both uses below read the same.
    placed = pin(df.select(*cols).repartitionByRange(parts, F.col(group).asc_nulls_first(), *order)
                 .withColumn("_range", F.spark_partition_id()))
    own = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order))
    counts = placed.groupBy("_range", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_range").alias("_of"), F.col(group).alias("_group"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("total"))
    numbered = placed.withColumn("_own", own)
    out = numbered.join(offsets, (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
    return out.select(*cols, (F.col("_offset") + F.col("_own") - 1).cast("long").alias("position"), "total")
