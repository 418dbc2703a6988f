"""How the sources of a language differ in the words they use.

Every partition folds whole documents into stripes: for each language and term, the number of
documents with it and its occurrences by source.  Stripes are passed on whenever many have been
gathered, so memory stays bounded, and are merged by (language, term).  A merged stripe holds all
there is to know about its term, so divergences are summed straight from the stripes.  A term of
every document costs one stripe per task, not one row per occurrence.

Terms are runs of letters A-Z and of characters beyond ASCII; only A-Z are lower-cased.  Shares are
smoothed by ``SMOOTHING`` occurrences, given in billionths and computed in integers.  Nulls in text,
language or source count as empty strings.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import pin

SMOOTHING = 5
#: Stripe cells (term and source) that a task gathers before it passes them on.
MOST_CELLS = 1 << 20

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_STRIPE = pa.schema([("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64()),
                     ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
_STRIPE_DDL = "lang string, term string, docs long, sources array<string>, counts array<long>"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _lists(owner: np.ndarray, groups: int, sources: pa.Array, counts: np.ndarray) -> list[pa.Array]:
    """Source and count lists of ``groups`` stripes from cells that are sorted by ``owner``."""
    ends = pa.array(np.searchsorted(owner, np.arange(groups + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, sources), pa.ListArray.from_arrays(ends, pa.array(counts))]


def _stripes(lang: str, folded: dict[str | None, Counter]) -> pa.RecordBatch:
    """Stripes of one language; ``folded`` has term counts by source, and documents per term at None."""
    docs = folded.pop(None)
    place = {term: i for i, term in enumerate(docs)}
    owner = np.concatenate([np.fromiter(map(place.__getitem__, counts), np.int64, len(counts)) for counts in folded.values()])
    counts = np.concatenate([np.fromiter(counts.values(), np.int64, len(counts)) for counts in folded.values()])
    source = np.repeat(np.arange(len(folded)), [len(counts) for counts in folded.values()])
    order = np.argsort(owner, kind="stable")
    sources = pa.array(list(folded), pa.string()).take(pa.array(source[order]))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(docs), pa.string()), pa.array(list(docs), pa.binary()).cast(pa.string()), pa.array(np.fromiter(docs.values(), np.int64, len(docs))),
         *_lists(owner[order], len(docs), sources, counts[order])], schema=_STRIPE)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    langs: dict[str, dict[str | None, Counter]] = defaultdict(lambda: defaultdict(Counter))
    cells = 0
    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
            found = terms(text.as_py())
            if not found:
                continue
            known = langs[lang][source]
            cells -= len(known)
            known.update(found)
            cells += len(known)
            langs[lang][None].update(set(found))
            if cells > MOST_CELLS:
                yield from (_stripes(*item) for item in langs.items())
                langs.clear()
                cells = 0
    yield from (_stripes(*item) for item in langs.items())


def _summed(stripes: pa.Table) -> pa.RecordBatch:
    """One stripe for each run of rows with the same language and term."""
    lang, term = (stripes[c].combine_chunks() for c in ("lang", "term"))
    new = np.ones(len(term), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    lengths = stripes["counts"].combine_chunks().value_lengths().to_numpy()
    source = stripes["sources"].combine_chunks().flatten().dictionary_encode()
    key = np.repeat(np.cumsum(new) - 1, lengths) * len(source.dictionary) + source.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    cell = np.flatnonzero(np.diff(key, prepend=-1))
    counts = np.add.reduceat(stripes["counts"].combine_chunks().flatten().to_numpy()[order], cell)
    owner, code = np.divmod(key[cell], len(source.dictionary))
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(first)), term.take(pa.array(first)), pa.array(np.add.reduceat(stripes["docs"].to_numpy(), first)),
         *_lists(owner, len(first), source.dictionary.take(pa.array(code)), counts)], schema=_STRIPE)


def merged_stripes(docs: DataFrame, least_docs: int) -> DataFrame:
    """lang, term, docs, sources and counts of every term in at least ``least_docs`` documents of its language."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = _STRIPE.empty_table()
        for batch in batches:
            if len(batch):
                rows = _summed(pa.concat_tables([last, pa.Table.from_batches([batch.cast(_STRIPE)])]))
                yield rows.slice(0, len(rows) - 1)  # the last term may go on
                last = pa.Table.from_batches([rows.slice(len(rows) - 1)])
        yield from last.to_batches()

    return (docs.mapInArrow(_fold, _STRIPE_DDL).repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(merge, _STRIPE_DDL).where(F.col("docs") >= least_docs))


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * part / whole) in integers, for 0 <= part <= whole < 2**53."""
    share, rest = np.divmod(part * 1000, whole)
    for _ in range(2):
        more, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + more
    return share + 1


def source_divergences(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language.

    Part ``pair`` has the summed difference in term shares to each other source.  Part ``term`` has
    the ``most_terms`` terms that stand out most over the language as a whole.  Only terms in at
    least ``least_docs`` documents of the language count.  A source without such terms still has its
    pairs.  The result holds every pair of sources of a language, so their number is small enough to
    send totals per source to every task.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = pin(merged_stripes(docs, least_docs))
    groups = docs.select("lang", "source").distinct()
    cells = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    sums = cells.groupBy("lang", F.col("cell.sources").alias("source")).agg(F.sum("cell.counts").alias("n"))
    groups = pin(groups.join(sums, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")))
    kinds = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.orderBy("lang", "source").collect():
        totals[r["lang"]][r["source"]] = r["n"]
    shared = docs.sparkSession.sparkContext.broadcast((kinds, dict(totals)))

    def told(lang: str, source: np.ndarray, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        names = pa.array(list(shared.value[1][lang]), pa.string())
        same = lambda text: pa.array([text] * len(value), pa.string())
        return pa.RecordBatch.from_arrays([same(lang), names.take(pa.array(source)), same(part), item, pa.array(value)],
                                          ["lang", "source", "part", "item", "value"])

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, totals = shared.value
        apart: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                place = {source: i for i, source in enumerate(totals[lang])}
                size = np.array(list(totals[lang].values()), np.int64)
                count = np.zeros((len(rows), len(place)), np.int64)
                owner = np.repeat(np.arange(len(rows)), rows["counts"].value_lengths().to_numpy())
                count[owner, [place[s] for s in rows["sources"].flatten().to_pylist()]] = rows["counts"].flatten().to_numpy()
                extra = SMOOTHING * kinds[lang]
                share = billionths(count + SMOOTHING, size + extra)
                sums = apart.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                for i in range(len(place)):
                    sums[i] += np.abs(share - share[:, i : i + 1]).sum(axis=0)
                lead = share - billionths(count.sum(axis=1) + SMOOTHING, size.sum() + extra)[:, None]
                lead[count == 0] = 0
                if len(lead) > most_terms:  # of each source, lesser ones can't be among the first
                    lead[lead < np.partition(lead, -most_terms, axis=0)[-most_terms]] = 0
                term, source = np.nonzero(lead > 0)
                yield told(lang, source, "term", rows["term"].take(pa.array(term)), lead[term, source])
        for lang, sums in apart.items():
            source, other = np.nonzero(~np.eye(len(sums), dtype=bool))
            yield told(lang, source, "pair", pa.array(list(totals[lang]), pa.string()).take(pa.array(other)), sums[source, other])

    found = kept.select("lang", "term", "sources", "counts").mapInArrow(diverge, "lang string, source string, part string, item string, value long")
    pairs = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    found = found.unionByName(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= most_terms)))
