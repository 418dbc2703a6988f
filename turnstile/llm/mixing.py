"""Mixing sources to target weights, in distributed prefix sums over hash-random keys.

Every document gets a random but repeatable 64-bit key.  Within a source, documents lie in key order
and a source's budget of words is cut from the front of that order.  No window ever holds a whole
source: words are first summed per source and key range (4,096 ranges), the prefix sums of those
few rows find the range in which the budget ends, and only that range is then ordered row by row.
What comes out is one small row per source with the key at which the source is cut.  The document in
which the budget ends is taken whole or not at all, whichever ends nearer the budget.

Null and empty texts hold no words and are never taken.  A null source is a source of its own, last
in order.  Identical rows share one key; if the cut falls on them, as many are taken as fit best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import pin
from turnstile.llm.words import WORD_PATTERN

RANGE_BITS = 12
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(F.lit("mix"), doc_id, text)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words) and the random key of every document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       _key(F.col("doc_id"), F.col("text")).alias("key"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words wanted of each source: source, source_size -> also target.

    Sources take the weights in turn, in code-point order.  All sources together get as many words
    as they hold.  None gets over three times its own size; what it can't take goes to the others
    by weight.  With sources ordered by size per weight, that level is the largest of
    (words left when the smaller sources are full) / (weight of the rest).
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    full = MOST_REPEATS * F.col("source_size")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight).withColumn("room", full / F.col("weight"))
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(full.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def source_cuts(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: source_size, target, whole passes over it, and where the last pass ends.

    ``docs`` is the result of ``sized``.  The last pass takes documents with a key below
    ``cut_key``, and ``cut_rows`` of the ``ties`` documents at that key.
    """
    span = F.shiftright("key", 64 - RANGE_BITS)
    ranges = pin(docs.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words")))
    plan = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    budget = F.round("target").cast("long")
    plan = pin(plan.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
               .withColumn("rest", budget - F.col("passes") * F.col("source_size")))

    def ending(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in whose words its budget ends; ``rest`` becomes what it still takes."""
        w = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("words").over(w), F.lit(0))
        return (rows.withColumn("rest", F.col("rest") - before)
                .where((F.col("rest") > 0) & (F.col("rest") <= F.col("words"))))

    rest = plan.select(F.col("source").alias("s"), "rest")
    last_range = pin(ending(ranges.join(rest, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "span"))
    there = last_range.select(F.col("source").alias("s"), F.col("span").alias("last_span"), "rest")
    keys = (docs.join(there, F.col("source").eqNullSafe(F.col("s")) & (span == F.col("last_span")))
            .groupBy("source", "key", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("ties")))
    cut = ending(keys, "key").select(F.col("source").alias("s"), F.col("key").alias("cut_key"),
                                     F.round(F.col("rest") * F.col("ties") / F.col("words")).cast("long").alias("cut_rows"), "ties")
    return pin(plan.drop("rest").join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))


def _with_times(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (with source and key) joined with their source's cut, and how many ``times`` each is taken."""
    joined = rows.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    before = F.coalesce(F.col("key") < F.col("cut_key"), F.lit(False))
    at_cut = F.coalesce(F.col("key") == F.col("cut_key"), F.lit(False))
    some = F.col("cut_rows").between(1, F.col("ties") - 1)
    times = lambda also: F.col("passes") + (before | also).cast("long")
    if cuts.where(some).isEmpty():
        return joined.withColumn("times", times(at_cut & (F.col("cut_rows") > 0)))
    # Only some of several identical rows are taken: number these few.
    tied = at_cut & F.coalesce(some, F.lit(False))
    nth = F.row_number().over(Window.partitionBy("source").orderBy("key"))
    return (joined.where(~tied).withColumn("times", times(at_cut & (F.col("cut_rows") > 0)))
            .unionByName(joined.where(tied).withColumn("times", times(nth <= F.col("cut_rows")))))


def mix_amounts(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """doc_id, size, source, source_size, target and taken (words, repeats counted) per document."""
    slim = pin(sized(docs))
    return _with_times(slim, source_cuts(slim, weights)).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("times") * F.col("size")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out as the budgets say.

    All columns of ``docs`` stay as they are, whatever their names.
    """
    cuts = source_cuts(pin(sized(docs)), weights)
    rows = docs.where(docs["text"].rlike(WORD_PATTERN)).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"], _key(docs["doc_id"], docs["text"]).alias("key"))
    taken = _with_times(rows, cuts).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])
