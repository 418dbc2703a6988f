"""Requests that each lay claim to two things, first come, first served.

A request is accepted if nothing it claims went to an earlier accepted request.  Whether an earlier
rival was accepted may depend on yet another one, so requests are settled in rounds: those that come
first on both of their claims are accepted, those behind an accepted one are refused, and the rest
wait for the next round.  Rivals only meet in sums per claim, so one that is very common does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import pin


def first_claims(requests: DataFrame, order: list[str]) -> DataFrame:
    """``request`` of every accepted row of ``requests``.

    ``requests``: request (unique), one and other (what it claims; null claims nothing), keeps_other
    (else it is refused if the other claim is gone, but leaves it to later requests), and the columns
    of ``order``, a total order.
    """
    rows = pin(requests.select("request", "one", "other", "keeps_other", F.struct(*order).alias("_at")).withColumn("_won", F.lit(None).cast("boolean")))
    while not rows.where("_won is null").isEmpty():
        rivals = rows.where(F.coalesce("_won", F.lit(True)))

        def firsts(claim: str, of: DataFrame) -> DataFrame:
            return of.where(F.col(claim).isNotNull()).groupBy(claim).agg(
                F.min("_at").alias(f"_{claim}_first"), F.min(F.when(F.col("_won"), F.col("_at"))).alias(f"_{claim}_won"))

        seen = rows.join(firsts("one", rivals), "one", "left").join(firsts("other", rivals.where("keeps_other")), "other", "left")
        behind = lambda place: F.coalesce(F.col("_at") > F.col(place), F.lit(False))
        won = (F.when(F.col("_won").isNotNull(), F.col("_won")).when(behind("_one_won") | behind("_other_won"), False)
               .when(~behind("_one_first") & ~behind("_other_first"), True))
        rows = pin(seen.select("request", "one", "other", "keeps_other", "_at", won.alias("_won")))
    return rows.where("_won").select("request")
