"""Balanced shards by label propagation over links between documents.

Documents with a common link (here: equal texts) should share a shard, so that few links are cut,
while all shards hold as many rows as each other, one more or less.  Every row starts in a random
shard, and the rows of a link take the shard in which most of them lie.  Shards with too many rows
then pass whole links on to shards with room, the largest links being placed first.  A link larger
than a shard is cut into parts of a shard's size.  Rows without a link come last and fill the
gaps.  Only links for which no shard has room in one piece are dealt out row by row.

How many links of each size lie in each shard is all that is planned with: links of one size are
interchangeable, and there are few different sizes (their sum is at most the number of rows).
Positions come from counts per key range, never from a window over a whole shard.  A null text
counts as empty, and its size is that of no bytes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import pin

ROW_BYTES = 16


def numbered(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, in the order of the random long ``key``."""
    rows = rows.withColumn("__range", F.shiftright(key, 52))
    counts = rows.groupBy(group, "__range").agg(F.count("*").alias("__count"))
    before = F.sum("__count").over(Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select(group, "__range", F.coalesce(before, F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy(group, "__range").orderBy(key))
    return (rows.withColumn("__own", own).join(firsts, [group, "__range"])
            .withColumn(name, F.col("__before") + F.col("__own") - 1).drop("__range", "__own", "__before"))


def _listed(values: list, kind: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")


def packed(wishes: dict[tuple[int, int], int], quotas: list[int]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Shards for links that are counted by (rows, wished shard): a list of (shard, links) for each.

    Links stay where they wish while there is room, then go to the emptiest shards.  Those that fit
    nowhere in one piece are missing from the lists.
    """
    room, plan = list(quotas), {}
    by_rows: dict[int, list[int]] = {}
    for n, shard in sorted(wishes):
        by_rows.setdefault(n, []).append(shard)
    for n in sorted(by_rows, reverse=True):
        for shard in by_rows[n]:
            stay = min(wishes[n, shard], room[shard] // n)
            room[shard] -= stay * n
            plan[n, shard] = [(shard, stay)] if stay else []
        for shard in by_rows[n]:
            left = wishes[n, shard] - sum(links for _, links in plan[n, shard])
            while left and (most := max(room)) >= n:
                to = room.index(most)
                go = min(left, (most // n + 1) // 2)  # by halves, so that shards fill evenly
                room[to] -= go * n
                left -= go
                plan[n, shard].append((to, go))
    return plan


def _parted(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with links of more than ``most`` rows cut into parts that are links of their own."""
    large = [r["link"] for r in rows.groupBy("link").count().where(F.col("count") > most).collect()]  # fewer than there are shards
    if not large:
        return rows
    parts = numbered(rows.where(F.col("link").isin(large)), "link", "key", "__place")
    parts = parts.withColumn("link", F.xxhash64("link", F.floor(F.col("__place") / most)))
    return pin(rows.where(~F.col("link").isin(large)).unionByName(parts.select(*rows.columns)))


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place in the shard, from 0) for every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    rows = pin(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                           F.xxhash64(text).alias("link"), F.xxhash64(F.lit("row"), "doc_id", text).alias("key"))
               .withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")))
    total = rows.count()
    quotas = [total // shards + (j < total % shards) for j in range(shards)]
    rows = _parted(rows, max(1, total // shards))
    cells = rows.groupBy("link", "shard").agg(F.count("*").alias("here"))
    links = pin(cells.groupBy("link").agg(F.sum("here").alias("n"), F.max(F.struct("here", F.xxhash64("link", "shard"), "shard"))["shard"].alias("wish"))
                .withColumn("kind", F.col("n") * shards + F.col("wish")))
    wishes = {(r["n"], r["wish"]): r["count"] for r in links.groupBy("n", "wish").count().collect()}
    plan = packed(wishes, quotas)
    listed = [(n * shards + wish, list(accumulate(links for _, links in to)), [shard for shard, _ in to]) for (n, wish), to in plan.items()]
    planned = docs.sparkSession.createDataFrame(listed, "kind long, ends array<long>, shards array<int>")
    nth = F.size(F.filter("ends", lambda end: end <= F.col("nth")))
    homes = (numbered(links, "kind", "link", "nth").join(F.broadcast(planned), "kind")
             .select(F.col("link").alias("of"), F.get("shards", nth).alias("to")))  # null past the last end
    placed = pin(rows.drop("shard").join(homes, F.col("link") == F.col("of")).withColumnRenamed("to", "shard").drop("of"))
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}  # a row per shard
    whole = placed.where("shard is not null")
    if None in held:
        ends = list(accumulate(q - held.get(j, 0) for j, q in enumerate(quotas)))
        dealt = numbered(placed.where("shard is null").withColumn("all", F.lit(0)), "all", "key", "place")
        whole = whole.unionByName(dealt.withColumn("shard", F.size(F.filter(_listed(ends, "long"), lambda end: end <= F.col("place")))).select(*whole.columns))
    return numbered(whole, "shard", "key", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
