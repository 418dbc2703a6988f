"""Document fingerprints from spot signatures.

A spot is a common word; its signature is that word with the next two content words.  Common words
are spread all over running text but rare in lists, menus and the like, so the set of signatures
tells which text it is and changes little when a small part changes.  The start of a text is a spot
too, so every text with a word has a signature; texts without words are told apart by their bytes.
Punctuation and case don't matter.  A null text counts as empty.

Sets are compared by Jaccard likeness.  A pair of at least likeness t has set sizes within a factor
t, so a search looks only at sets of a length partition and the next one, and only at pairs that
share one of the few signatures at the front of both sorted sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import pin
from turnstile.llm.words import BLOCK_BYTES, blocks, mixed, split_words, text_bytes

#: Common words of English, German, French and Spanish.
SPOTS = """a an and are as at be by for from has he in is it of on or that the this to was were which will with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au ce dans du est et la le les ne pas pour que qui sur un une
al con del el en es las lo los no para por se su y""".split()
CHAIN = 2

_DROPPED = np.zeros(256, bool)
_DROPPED[33:127] = True
for span in ((48, 58), (65, 91), (97, 123)):
    _DROPPED[slice(*span)] = False
_EMPTY = np.uint64(0x5BD1E995)


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.unique(split_words(*text_bytes(pa.array(words))).hash)


_SPOT_HASHES = _word_hashes(SPOTS)


def signatures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit signatures of each text, ascending, one text after the other, and where each text's begin."""
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    kept = ~_DROPPED[data]
    words = split_words(data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets])
    n = len(words.hash)
    spot = _SPOT_HASHES[np.minimum(np.searchsorted(_SPOT_HASHES, words.hash), len(_SPOT_HASHES) - 1)] == words.hash
    first = np.diff(words.text, prepend=-1) > 0
    content = np.flatnonzero(~spot)
    after = np.concatenate([[0], np.cumsum(~spot)])  # content words before each position
    of_text = np.append(words.text[content], [-1] * CHAIN)
    hashes = np.append(words.hash[content], [_EMPTY] * CHAIN)
    found = []
    for at, head in ((np.flatnonzero(spot), None), (np.flatnonzero(first), _EMPTY)):
        value = words.hash[at] if head is None else np.full(len(at), head, np.uint64)
        next_content = after[at + 1] if head is None else after[at]
        for i in range(CHAIN):
            same = of_text[next_content + i] == words.text[at]
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + np.where(same, hashes[next_content + i], _EMPTY))
        found.append((words.text[at], value >> np.uint64(32)))
    bare = np.flatnonzero(np.bincount(words.text, minlength=len(texts)) == 0)
    found.append((bare, np.array([int.from_bytes(hashlib.sha256(texts[i].encode()).digest()[:4], "big") for i in bare.tolist()], np.uint64)))
    text, value = (np.concatenate(x) for x in zip(*found))
    pairs = np.unique((text.astype(np.uint64) << np.uint64(32)) | value)
    return (pairs & np.uint64(0xFFFFFFFF)).astype(">u4"), np.searchsorted(pairs >> np.uint64(32), np.arange(len(texts) + 1))


def as_text(values: np.ndarray, ends: np.ndarray) -> list[str]:
    """Each set as hexadecimal digits, eight for each signature."""
    digits = values.tobytes().hex()
    return [digits[8 * a : 8 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


def jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Likeness of the i-th set of ``a`` and the i-th of ``b``."""
    n = len(a[1]) - 1
    keyed = [np.repeat(np.arange(n, dtype=np.uint64) << np.uint64(32), np.diff(ends)) | values.astype(np.uint64) for values, ends in (a, b)]
    shared = np.bincount((np.intersect1d(*keyed, assume_unique=True) >> np.uint64(32)).astype(np.int64), minlength=n)
    return shared / (np.diff(a[1]) + np.diff(b[1]) - shared)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in blocks(text_bytes(batch["text"])[1]):
                part = batch.slice(at, to - at)
                texts = [t or "" for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(as_text(*signatures(texts)))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def similar_fingerprints(found: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints with a Jaccard likeness of at least ``least``.

    Copies share a fingerprint and so count once.
    """
    sets = pin(found.select("fingerprint").distinct().withColumn("size", F.length("fingerprint") / 8))
    part = F.floor(F.log("size") / -math.log(least) + 1e-9)
    shared_at_least = F.ceil(F.col("size") * least - 1e-9)
    front = F.sequence(F.lit(0), (F.col("size") - shared_at_least).cast("int"))
    keys = sets.withColumn("part", part).withColumn("at", F.explode(front)).select(
        "fingerprint", "size", "part", F.substring("fingerprint", F.col("at") * 8 + 1, F.lit(8)).alias("key"))
    near = keys.withColumn("part", F.explode(F.array("part", F.col("part") + 1)))
    left, right = near.alias("x"), keys.alias("y")
    pairs = (left.join(right, ["part", "key"])
             .where((F.col("x.fingerprint") != F.col("y.fingerprint"))
                    & (F.least("x.size", "y.size") >= least * F.greatest("x.size", "y.size")))
             .select(F.least("x.fingerprint", "y.fingerprint").alias("a"), F.greatest("x.fingerprint", "y.fingerprint").alias("b")).distinct())
    split = lambda c: F.regexp_extract_all(c, F.lit("(.{8})"))
    shared = F.size(F.array_intersect(split("a"), split("b")))
    return (pairs.withColumn("likeness", shared / (F.length("a") / 8 + F.length("b") / 8 - shared)).where(F.col("likeness") >= least))


def _ranges(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` (doc_id, text) with ``range``: about ``parts`` ranges of ascending doc_id, null first."""
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place")
    return (Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="range")
            .transform(docs.select("doc_id", "text", place)).drop("place")) if cuts else docs.withColumn("range", F.lit(0.0))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How alike each text is to the next document's, and to itself with its second half replaced.

    The last floor(n/2) characters give way to as many first ones of the next document by ascending
    doc_id (ties by text; the first follows the last).  Documents are dealt out by ranges of doc_id.
    Each range also gets the first document of the next one, so no range waits for another.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _ranges(docs, parts)
    firsts = placed.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("first"))
    in_order = Window.orderBy("range")
    following = pin(firsts.select(
        F.col("range").alias("to"), F.coalesce(F.lead("first").over(in_order), F.first("first").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))["doc_id"].alias("next_id")))
    borrowed = docs.join(following, docs["doc_id"].eqNullSafe(F.col("next_id"))).select("doc_id", "text", F.col("to").alias("range"), F.lit(1).alias("borrowed"))
    dealt = placed.withColumn("borrowed", F.lit(0)).unionByName(borrowed)
    dealt = dealt.repartition("range").sortWithinPartitions("range", "borrowed", "doc_id", "text")

    def compared(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        """Results for all rows but the last, which only follows."""
        texts = [text for _, text in rows]
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
        own, new = signatures(texts), signatures(edited)
        ids, shown = [i for i, _ in rows[:-1]], as_text(*own)
        mine, after = (own[0][: own[1][-2]], own[1][:-1]), (own[0][own[1][1] :], own[1][1:] - own[1][1])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()), pa.array(shown[:-1], pa.string()),
             pa.array(as_text(*new), pa.string()), pa.array(jaccard(mine, new)), pa.array(jaccard(mine, after))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, here, closed = [], 0, None, True
        for batch in batches:
            for doc_id, text, at, extra in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "range", "borrowed"))):
                if at != here:
                    held, size, here, closed = [], 0, at, False
                if closed:
                    continue  # the next range's first id is repeated
                held.append((doc_id, text))
                size += len(text)
                closed = extra == 1
                if closed or size > BLOCK_BYTES and len(held) > 1:
                    yield compared(held)
                    held, size = held[-1:], len(text)

    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
