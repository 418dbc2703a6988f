"""Running totals of streams whose rows may arrive at any lateness.

A stream appends its rows batch by batch.  ``fold`` takes the batches that ended since it last ran,
merges them with the known rows of the dates they touch, and publishes these dates anew: one compact
copy of their rows and their totals.  Other dates keep their folders.  ``current`` reads the totals
of untouched dates and the rows of touched ones, so a result costs what changed, not all history.

The number of the last batch folded is published in the same step as the totals.  A fold that stops
half-way is repeated as a whole, and no batch counts twice or is left out.  A date's rows have one
entry per id, so a repeated row changes nothing however late it comes.  Folded batches aren't read
again and may be archived.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import list_folder, path_exists
from turnstile.sources import versions

FOLDED = "folded through batch"


class Running(NamedTuple):
    """What a stream keeps and counts."""

    schema: str                             # columns of its rows
    time: str                               # the column whose UTC date a row belongs to
    merge: Callable[[DataFrame], DataFrame]   # one row per id, same columns; merging merged rows with more is allowed
    total: Callable[[DataFrame], DataFrame]   # totals of merged rows; none may span two UTC dates


def quarter_hour(time: str) -> Column:
    """Start of the quarter of an hour that ``time`` lies in.

    Zones are whole quarters apart, so totals by quarter can be put into any zone's hours and dates.
    """
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 900) * 900)


def _totals_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}-totals"


def _new_batches(spark: SparkSession, out_dir: str, after: int) -> dict[int, str]:
    """Folders of the batches written to their end, by number."""
    found = {int(name.partition("=")[2]): f"{out_dir.rstrip('/')}/{name}"
             for name in list_folder(spark, out_dir) if name.startswith("batch_id=")}
    return {n: path for n, path in sorted(found.items()) if n > after and path_exists(spark, f"{path}/_SUCCESS")}


def _read(spark: SparkSession, schema: str, paths: list[str], base: str | None = None) -> DataFrame:
    """Rows in ``paths``; ``base`` is the folder above them if they hold folders by date."""
    empty = spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(*paths).select(*empty.columns) if paths else empty


def _changed(spark: SparkSession, running: Running, out_dir: str) -> tuple[dict[str, str], int, set[str], DataFrame]:
    """Published folders, the last ended batch, dates touched since the last fold, and all merged rows of these dates."""
    known = versions.current(spark, _totals_dir(out_dir))
    through = int(known.pop(FOLDED, -1))
    batches = _new_batches(spark, out_dir, through)
    fresh = _read(spark, running.schema, list(batches.values()), out_dir)
    dates = {str(r.day) for r in fresh.select(F.to_date(running.time).alias("day")).distinct().collect()} if batches else set()
    before = [f"{_totals_dir(out_dir)}/{known[f'rows/{d}']}" for d in sorted(dates) if f"rows/{d}" in known]
    rows = running.merge(fresh.unionByName(_read(spark, running.schema, before)) if before else fresh)
    return known, max(batches, default=through), dates, rows


def fold(spark: SparkSession, running: Running, out_dir: str) -> set[str]:
    """Bring the published totals up to the last ended batch; returns the UTC dates that were redone."""
    path = _totals_dir(out_dir)
    _, last, dates, rows = _changed(spark, running, out_dir)
    if dates:
        day = F.to_date(running.time).alias("day")
        kept = versions.write_slices(rows.select("*", day), path, "rows", "day")
        merged = _read(spark, running.schema, [f"{path}/{folder}" for folder in kept.values()])
        counted = running.total(merged)
        totals = versions.write_slices(counted.select("*", F.to_date("quarter").alias("day")), path, "totals", "day")
        # A date whose rows all cancel out has no totals: the old ones must not stay.
        gone = {f"totals/{d}": None for d in dates}
        versions.commit(spark, path, {**gone, **kept, **totals, FOLDED: str(last)})
    return dates


def current(spark: SparkSession, running: Running, out_dir: str) -> DataFrame:
    """Totals over every ended batch, folded or not."""
    known, _, dates, rows = _changed(spark, running, out_dir)
    fresh = running.total(rows)
    settled = [f"{_totals_dir(out_dir)}/{folder}" for name, folder in known.items()
               if name.startswith("totals/") and name.partition("/")[2] not in dates]
    return fresh.unionByName(spark.read.schema(fresh.schema).parquet(*settled)) if settled else fresh
