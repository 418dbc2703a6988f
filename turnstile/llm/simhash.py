"""SimHash near-duplicates: 64-bit fingerprints linked when they differ in few bits.

A fingerprint bit is set if it is set in over half of the XXH64 hashes (seed 42) of the text's word
shingles, repeats included.  Texts shorter than a shingle hash as they are; texts without words have
fingerprint zero and link like any other.

Search uses an inverted index over positional bytes.  Two fingerprints that differ in at most two
bits share at least six of their eight bytes in place, so lists are kept per set of six shared
bytes: members of a list have reached the guaranteed minimum of matches, and each list holds at
most 65,536 distinct fingerprints however large the corpus is.  Single-byte lists would hold a
256th of the corpus each.  The bit distance of every pair in a list is then checked.  Equal
fingerprints are one entry, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import pin
from turnstile.operators.linking import connected_components

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()  # bytes: lower-cases A-Z, splits at U+0009-000D and space
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        cut = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[cut], ends[cut])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and its fingerprint (a signed long with the 64 bits) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints ``fp`` that differ in at most ``max_bits`` (0 to 7) bits."""
    masks = [sum(0xFF << (8 * p) for p in range(8) if p not in out) for out in combinations(range(8), max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = (prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])))
             .groupBy("pos", "col").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))
    pairs = lists.select("fps", F.explode("fps").alias("a")).select("a", F.explode("fps").alias("b"))
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fp, component_id (smallest doc_id reachable over links) and part for every row of ``docs``.

    ``part`` numbers the groups, which ids can't do where unlike texts share one.
    Rows without a doc_id get a fingerprint; their component is the smallest known id, if any.
    """
    found = pin(fingerprints(docs, shingle_words))
    groups = pin(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(close_pairs(groups.select("fp"), max_bits))
    named = groups.join(parts, groups["fp"] == parts["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("part"))
    named = pin(named)
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "part").select(F.col("fp").alias("f"), "component_id", "part")
    return found.join(members, found["fp"] == members["f"]).select("doc_id", "fp", "component_id", "part")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest doc_id.

    Exact repeats of a row stay once.  Unlike texts that share a doc_id are judged each by its own
    group.  Rows without a doc_id can't be told apart by it and all stay.
    """
    found = pin(near_duplicates(docs, shingle_words, max_bits))
    repeated = pin(found.groupBy(F.col("doc_id").alias("__id")).count().where("count > 1 and __id is not null").select("__id"))
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__id")).union(repeated).distinct()
    kept = docs.join(dropped, docs["doc_id"] == F.col("__id"), "left_anti")

    print_of = F.pandas_udf(lambda texts: pd.Series(
        np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)), "long")
    groups = found.where("doc_id = component_id").select(F.col("doc_id").alias("__id"), F.col("fp").alias("__fp"), F.col("part").alias("__part")).distinct()
    shared = docs.join(repeated, docs["doc_id"] == F.col("__id"), "left_semi").withColumn("__print", print_of("text"))
    once = shared.join(groups, (F.col("doc_id") == F.col("__id")) & (F.col("__print") == F.col("__fp"))).dropDuplicates(["__id", "__part"])
    return kept.unionByName(once.select(*docs.columns))
