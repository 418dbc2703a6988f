"""Small hand-built tables in the declared schemas."""

from __future__ import annotations

from turnstile.sources import schemas
from turnstile.sources.tables import Tables


def frame(spark, table: str, rows: list[dict]):
    cols = schemas.columns(table)
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ddl(table))


def tables(spark, **rows_by_table) -> Tables:
    """A table set where every known table exists (empty unless rows are given)."""
    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in schemas.TABLE_COLUMNS}
    return Tables(spark, "/nonexistent", frames)
