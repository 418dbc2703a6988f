"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import pin, pin_for_now

__all__ = ["id_remainder", "labelled_sample", "pin", "pin_for_now", "table"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: Column, parts: int = 5) -> Column:
    """CRC-32 of the id's decimal text modulo ``parts``: a fold that any tool can recompute."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int, per_class: bool = True) -> DataFrame:
    """text and label (0 or 1) of at most ``most`` labelled documents, of each class or in all.

    Only rows of the training folds count (``id_remainder`` is not 0).  The choice is random but
    repeatable.  Rows without an id or a label are left out.
    """
    rows = (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & (id_remainder(F.col("doc_id")) != 0))
            .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(column).cast("int").alias("label"))
            .withColumn("lot", F.xxhash64("labelled_id")))
    first = lambda df: df.orderBy("lot").limit(most)
    chosen = first(rows.where("label = 1")).union(first(rows.where("label = 0"))) if per_class else first(rows)
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("text", "label")
