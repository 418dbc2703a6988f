"""Source divergences against the SQL statement and on odd rows."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pytest

from turnstile.llm import divergence, queries

SQL = Path(divergence.__file__).with_name("source_divergences.sql").read_text()
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


@pytest.fixture
def text_root():
    return os.environ["TEST_DATA_DIR"]


def in_order(rows):
    return sorted(tuple(r[c] for c in COLUMNS) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_statement(spark, text_root, folder):
    con = duckdb.connect()
    con.sql(f"create view documents as select * from '{text_root}/{folder}/documents.parquet'")
    want = con.sql(SQL).to_df()[COLUMNS]
    got = in_order(queries.source_divergence(spark, f"{text_root}/{folder}").collect())
    assert got == sorted(want.itertuples(index=False, name=None))


def test_stripes_passed_on_early_change_nothing(spark, text_root, monkeypatch):
    docs = spark.read.parquet(f"{text_root}/sf0.001/documents.parquet").repartition(5)
    whole = in_order(divergence.source_divergences(docs, 5).collect())
    fold = divergence._fold
    monkeypatch.setattr(divergence, "_fold", lambda batches: (stripe for batch in batches for i in range(len(batch)) for stripe in fold(iter([batch.slice(i, 1)]))))
    assert in_order(divergence.source_divergences(docs, 5).collect()) == whole


def test_odd_rows(spark):
    ddl = "text string, lang string, source string, term string, value long"
    rows = [("Ab-AB ab\U0001f642", None, "x", "t", 1), ("ab ab", "", "y", None, 2), (None, "", None, None, None), ("", "fr", "only", None, None)]
    got = in_order(divergence.source_divergences(spark.createDataFrame(rows, ddl), least_docs=2).collect())
    # "ab" is the one kept term of the empty language, so each source that has it has it in full.
    assert [r for r in got if r[2] == "term"] == []
    assert {(r[1], r[3]) for r in got} == {(a, b) for a in ("", "x", "y") for b in ("", "x", "y") if a != b}
    assert all(r[4] == 0 for r in got)
    assert divergence.source_divergences(spark.createDataFrame([], ddl)).count() == 0


def test_billionths_are_exact_for_large_counts():
    part, whole = np.array([10**15 // 3, 7, 5 * 10**14]), np.array([10**15, 9, 10**15 - 1])
    assert divergence.billionths(part, whole).tolist() == [1 + 10**9 * int(a) // int(b) for a, b in zip(part, whole)]
