"""Places taken and freed in one order: who gets in, and who finds a place full.

Requests to enter and to leave a place (a class, a gym) are decided as if handled one at a time: a
place that someone leaves can be taken by the very next request.  Requests are dealt out by ranges of
(place, time), and each range is gone through once in order, so a place with a great share of all
requests spreads over many tasks.

Only a place that continues from an earlier range needs more: its free seats and the people inside at
the start of a range follow from the decisions in earlier ranges.  These places, at most one for each
border between ranges, are decided again from the last round's decisions until none changes.
Decisions depend on earlier requests only, so those that agree with each other are the ones a plain
loop makes, and a round settles at least one more range.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import pin

ACCEPTED, FULL, INSIDE, ABSENT = "accepted", "full", "inside", "absent"


def decide_occupancy(requests: DataFrame, order: list[str], range_rows: int = 50_000) -> DataFrame:
    """``request``, ``outcome`` and ``was_in`` of every row of ``requests``.

    ``requests``: request (unique, a number or text), place, person, seat (what is given back: a booking, or the person),
    enters (else leaves), room (free seats before the first request; negative if over the limit, null
    without limit), was_inside (the person holds a seat from before), once (an entry that is no way back:
    whoever was let in before counts as inside, even after leaving), and the columns of ``order``, which
    must be a total order within a place.

    An entry is ``full`` without a free seat, ``inside`` if the person has one already, else
    ``accepted``.  Leaving is ``absent`` if the person doesn't hold that seat, else ``accepted``; a seat
    from before is given back whatever its name.  ``was_in`` tells whether the person had a seat when
    asking, also where the place was full.  A range holds about ``range_rows`` requests, or more where
    there are over ``spark.sql.shuffle.partitions`` of them.
    """
    rows = pin(requests.select(
        "request", F.col("place").cast("string").alias("place"), F.col("person").cast("string").alias("person"),
        F.col("seat").cast("string").alias("seat"), "enters", "room", "was_inside", "once", F.struct(*order).alias("_at")))
    ranges = min(rows.count() // range_rows + 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    at_first = {"_free": F.col("room").cast("double"), "_holds": F.col("was_inside"), "_seat": F.lit(None).cast("string")}
    if ranges == 1:
        return _gone_through(rows.withColumns(at_first | {"_range": F.lit(0)})).drop("place")
    # Range bounds come from a sample, so the split is written once.
    ranged = pin(rows.repartitionByRange(ranges, "place", "_at").withColumn("_range", F.spark_partition_id()))
    decided = pin(_gone_through(ranged.withColumns(at_first)))
    split = pin(ranged.groupBy("place").agg(F.min("_range").alias("a"), F.max("_range").alias("b")).where("a < b").select("place"))
    if split.isEmpty():
        return decided.drop("place")
    whole = decided.join(split, "place", "left_anti").drop("place")
    rest = ranged.join(split, "place", "left_semi")
    last = decided.select("request", "outcome")
    while True:
        new = pin(_gone_through(_with_starts(rest.join(last, "request"))).drop("place"))
        if new.join(last.withColumnRenamed("outcome", "_old"), "request").where("outcome <> _old").isEmpty():
            return whole.unionByName(new)
        last = new.select("request", "outcome")


def _with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` with the free seats of the place and the state of the person when the row's range begins."""
    ok = F.col("outcome") == ACCEPTED
    earlier = Window.partitionBy("place").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    taken = (rows.groupBy("place", "_range").agg(F.sum(F.when(ok, F.when(F.col("enters"), 1).otherwise(-1)).otherwise(0)).alias("n"))
             .select("place", "_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_taken")))
    own = Window.partitionBy("place", "person").orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_last", F.max(F.when(ok, F.struct("_at", "enters", "seat"))).over(own)).join(taken, ["place", "_range"])
    return rows.withColumns({"_free": (F.col("room") - F.col("_taken")).cast("double"), "_holds": F.coalesce("_last.enters", "was_inside"),
                             "_seat": F.col("_last.seat")})


def _gone_through(rows: DataFrame) -> DataFrame:
    """Every range's requests decided one after the other."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["place", "_nth"])
        free, held, outcomes, inside = {}, {}, [], []
        for place, person, seat, enters, once, at_first, holds, held_seat in zip(
                *[frame[c].tolist() for c in ("place", "person", "seat", "enters", "once", "_free", "_holds", "_seat")]):
            left = free.setdefault(place, at_first)
            holds, held_seat = held.setdefault((place, person), (holds, held_seat))  # the seat stays known after leaving
            if enters:
                holds = holds or (once and held_seat is not None)
                outcome = FULL if left <= 0 else INSIDE if holds else ACCEPTED  # no limit is NaN, which is never <= 0
            else:
                outcome = ACCEPTED if holds and held_seat in (None, seat) else ABSENT
            if outcome == ACCEPTED:
                held[place, person] = (enters, seat)
                free[place] = left + (-1 if enters else 1)
            outcomes.append(outcome)
            inside.append(bool(holds))
        return pd.DataFrame({"request": frame["request"], "place": frame["place"], "outcome": outcomes, "was_in": inside})

    nth = F.row_number().over(Window.partitionBy("_range").orderBy("place", "_at"))
    slim = rows.withColumn("_nth", nth).select("_range", "_nth", "request", "place", "person", "seat", "enters", "once", "_free", "_holds", "_seat")
    kind = slim.schema["request"].dataType.simpleString()
    return slim.groupBy("_range").applyInPandas(run, f"request {kind}, place string, outcome string, was_in boolean")
