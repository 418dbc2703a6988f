"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines and connected components.

Each table hashes a vector to the signs of its products with a few random hyperplanes.  Similar
vectors likely share a bucket in at least one table; hash length and table count follow from the
number of vectors and the wanted recall.  Within a bucket every cosine is computed in double
precision, block against block: a bucket of any size is cut into chunks, and each task gets two
chunks.  Tasks don't emit pairs.  They return each vector's number of links, counting a pair only in
the first table where it meets, and the smallest member of its linked set there.  Identical vectors
are compared once and counted with their number.

Null or empty vectors, zero vectors and those with null or non-finite components link with nothing.
Vectors of different lengths never link.

Vectors link by what they hold, never by their ids.  Rows without an id are compared and counted like
any other, and a component is named by its smallest known id (null if it has none).  Different
vectors that share an id stay apart unless they are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import pin
from turnstile.operators.linking import connected_components

BUCKET_ROWS = 256
CHUNK_ROWS = 2000


def plan_tables(vectors: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """Bits per hash and number of tables that find a pair at the threshold with probability ``recall``."""
    bits = max(1, round(math.log2(max(2, vectors / BUCKET_ROWS))))
    same = (1 - math.acos(least_cosine) / math.pi) ** bits
    return min(bits, 30), math.ceil(math.log(1 - recall) / math.log(1 - same))


def signs(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """Hash of each vector in each table."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (above * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)


def linked(vectors: np.ndarray, hashes: np.ndarray, table: int, copies: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector counted here, and the first index of its linked set.

    Rows ``left`` are compared with rows ``right``; if they are the same, each pair counts once.
    """
    counts, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    pairs = []
    for a in range(0, len(left), 512):
        i, j = np.nonzero(vectors[left[a : a + 512]] @ vectors[right].T >= least)
        i, j = left[a + i], right[j]
        keep = i < j if left is right else i != j
        i, j = i[keep], j[keep]
        pairs.append((i, j))
        for b in range(0, len(i), 1 << 18):
            x, y = i[b : b + (1 << 18)], j[b : b + (1 << 18)]
            new = ~(hashes[x, :table] == hashes[y, :table]).any(axis=1)
            counts += np.bincount(x[new], copies[y[new]], len(vectors)).astype(np.int64) + np.bincount(y[new], copies[x[new]], len(vectors)).astype(np.int64)
    i, j = (np.concatenate(x) for x in zip(*pairs)) if pairs else (root[:0], root[:0])
    while len(i):
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all():
            break
    return counts, root


def near_duplicates(table: DataFrame, least_cosine: float = 0.9, recall: float = 0.999, seed: int = 11) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``table`` (vec_id, embedding)."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                        & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = table.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("vector"))
    keyed = rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json(F.struct("vector")), 256)))
    distinct = pin(keyed.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
        .withColumn("id", F.monotonically_increasing_id()))  # numbers the vectors; fixed once written
    bits, tables = plan_tables(distinct.count(), least_cosine, recall)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                values = np.stack(part["vector"]).astype(float)
                values /= np.abs(values).max(axis=1, keepdims=True)  # or squares could overflow
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                hashes = signs(values, bits, tables, seed)
                yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "size": size, "unit": [v.tobytes() for v in values],
                                    "hashes": [h.tobytes() for h in hashes], "bucket": list(hashes)})

    prints = pin(distinct.select("id", "copies", "vector").mapInPandas(hashed, "id long, copies long, size int, unit binary, hashes binary, bucket array<int>"))
    entries = prints.select("id", "size", F.posexplode("bucket").alias("tab", "bucket"))
    chunks = pin(entries.groupBy("size", "tab", "bucket").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks")).where("chunks > 1"))
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(F.least(c, F.col("own")).alias("x"), F.greatest(c, F.col("own")).alias("y")))
    dealt = (prints.select("id", "copies", "size", "unit", "hashes", F.posexplode("bucket").alias("tab", "bucket"))
             .join(chunks, ["size", "tab", "bucket"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("own", own).withColumn("cell", F.explode(cells))
             .select("id", "copies", "size", "unit", "hashes", "tab", "bucket", "own", F.col("cell.x").alias("x"), F.col("cell.y").alias("y")))

    def compared(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, tab, _, x, y = key
        frame = frame.sort_values("id", ignore_index=True)
        n = len(frame)
        units = np.frombuffer(b"".join(frame["unit"]), np.float64).reshape(n, -1)
        hashes = np.frombuffer(b"".join(frame["hashes"]), np.int32).reshape(n, -1)
        of = frame["own"].to_numpy()
        left = np.flatnonzero(of == x)
        right = left if x == y else np.flatnonzero(of == y)
        counts, root = linked(units, hashes, tab, frame["copies"].to_numpy(), left, right, least_cosine)
        ids = frame["id"].to_numpy()
        told = (counts > 0) | (root != np.arange(n))
        return pd.DataFrame({"id": ids[told], "links": counts[told], "root": ids[root[told]]})

    found = pin(dealt.groupBy("size", "tab", "bucket", "x", "y").applyInPandas(compared, "id long, links long, root long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = pin(distinct.select("same", "copies", "id", "first_id").join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
                .select("same", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("part")))
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "part").select(F.col("same").alias("s"), "links", "component_id")
    out = keyed.select("vec_id", "same").join(named, F.col("same") == F.col("s"), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
