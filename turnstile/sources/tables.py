"""Typed scans of the platform's tables.

``load_table`` reads one parquet table with its declared schema; ``Tables`` is a
lazy, cached set of them rooted at one folder.  Nothing is read until a plan
built on the frames is executed, so Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in schemas.TABLE_COLUMNS:
        reader = reader.schema(schemas.ddl(name))
    return reader.parquet(table_path(root, name))


def range_predicates(column: str, starts: list[int]) -> list[str]:
    """Conditions that together match every row once, cut at the sorted ``starts`` of all ranges but the first."""
    if not starts:
        return ["1 = 1"]
    first = [f"{column} < {starts[0]} OR {column} IS NULL"]
    middle = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(starts, starts[1:])]
    return first + middle + [f"{column} >= {starts[-1]}"]


def load_jdbc(spark: SparkSession, url: str, name: str, key: str = "id", reads: int = 64,
              properties: dict | None = None) -> DataFrame:
    """Scan a table held in a relational database with ``reads`` queries of about equal size at once.

    Ids may lie far apart in clusters, so even strides between the lowest and highest would leave
    most reads empty.  The database itself names the id at which each of the equal parts begins (one
    pass over the key's index); columns are then cast to the declared schema.
    """
    parts = f"SELECT {key} AS k, NTILE({reads}) OVER (ORDER BY {key}) AS part FROM {name} WHERE {key} IS NOT NULL"
    starts = spark.read.jdbc(url, f"(SELECT MIN(k) AS k FROM ({parts}) p GROUP BY part) s", properties=properties or {})
    cuts = sorted({int(row[0]) for row in starts.collect()})[1:]
    df = spark.read.jdbc(url, name, predicates=range_predicates(key, cuts), properties=properties or {})
    if name not in schemas.TABLE_COLUMNS:
        return df
    return df.selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in schemas.TABLE_COLUMNS[name]])


class Tables:
    """Lazily loaded tables under one root folder; ``t.gyms``, ``t["payments"]``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        # instants and local times are computed assuming a UTC session zone
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set where ``name`` is replaced by ``df``."""
        merged = dict(self._cache)
        merged[name] = df
        return Tables(self.spark, self.root, merged)

    def checkins(self, columns: list[str] | None = None) -> DataFrame:
        """The door log with exact repeated rows (same id) collapsed to one.

        Repeated rows are exact copies, so only the needed ``columns`` (with
        ``id``) are shuffled for the collapse.
        """
        a = self["attendance"]
        if columns:
            a = a.select(*dict.fromkeys(["id", *columns]))
        return a.dropDuplicates(["id"])
