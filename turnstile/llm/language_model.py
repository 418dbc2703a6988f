"""Scores of texts under a hierarchical Pitman-Yor language model.

Every word is a customer of the restaurant of its context, the word before it.  A customer who opens
a new table sends one to the shared parent restaurant, whose own parent gives every word the same
chance.  Seatings are sampled in sweeps: given how many tables each context has in all and each
word's chance in the parent, the customers of different pairs (context, word) are independent, so
each sweep reseats all pairs in parallel.  A pair seen once always has one table.  The last sweep
averages several seatings, and all chances come from these averages: in each context those of all
words and of an unknown one add up to one.

Counts cover every pair of the training texts and stay distributed.  A word's id is its hash; the most
frequent words (a fixed number, so a bounded table) have short ids instead, and what is known of them is
looked up where it is needed.  A pair with a rarer word is kept where that word is, any other by itself.

A word's chance is that of the parent, times the context's weight of the parent, times a factor above
one if the pair was seen.  To score, each text's rarer words and pairs are sent to where their counts
are, many in a row of arrays, and the logarithms found there are added up per text.

A text's tokens are its lower-cased words and one end.  A null text counts as empty: only an end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import pin, pin_for_now
from turnstile.llm.words import Words, mixed, word_blocks

HEAD_TERMS = 1 << 16
MERGE_ROWS = 1 << 21
PART_TOKENS = 1 << 21
START, END = np.uint64(0x57A), np.uint64(0xE0D)

DISCOUNT, STRENGTH = 0.8, 20.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 20.0
SWEEPS, SEATINGS = 3, 4

NEAR_USES, PAIR_USES, WORD_USES, WORDS, NEAR_PAIRS, PAIRS, TEXTS = range(7)
SENT = {"near": pa.int32(), "a": pa.int64(), "b": pa.int64(), "c": pa.int64(), "d": pa.int64(), "x": pa.float64(), "y": pa.float64()}
SENT_SCHEMA = "part int, kind int, near array<int>, a array<long>, b array<long>, c array<long>, d array<long>, x array<double>, y array<double>"


class Model(NamedTuple):
    head: np.ndarray    # sorted hashes of the most frequent words, whose ids are their places here
    words: DataFrame    # w (id), count, follow, tables, shared (chance in the parent), backoff (weight of the parent after this word)
    seats: DataFrame    # u (id of the context), w, n, more (tables beyond the first)
    unknown: float      # a new word's chance in the parent
    tokens: int
    types: int

    @property
    def pairs(self) -> DataFrame:
        """u, w, n, own (chance of its own), shared and backoff of every pair."""
        contexts = self.words.select(F.col("w").alias("u"), "follow", "backoff")
        own = (F.col("n") - DISCOUNT * (1 + F.col("more"))) / (STRENGTH + F.col("follow"))
        return (self.seats.join(contexts, "u").join(self.words.select("w", "shared"), "w")
                .select("u", "w", "n", own.alias("own"), "shared", "backoff"))


class Head(NamedTuple):
    """What is known of the most frequent words, by id."""
    count: np.ndarray
    tables: np.ndarray
    shared: np.ndarray
    backoff: np.ndarray


def tokens(words: Words, texts: int, start: np.uint64 = START, end: np.uint64 = END) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, context (the word before) and word of every token; the ends come last."""
    before = np.concatenate([[start], words.hash[:-1]])[: len(words.hash)].astype(np.uint64)
    before[np.flatnonzero(np.diff(words.text, prepend=-1))] = start
    last = np.full(texts, start, np.uint64)
    last[words.text] = words.hash  # of equal indices, the last one stays
    return (np.concatenate([words.text, np.arange(texts)]), np.concatenate([before, last]),
            np.concatenate([words.hash, np.full(texts, end, np.uint64)]))


def _ids(head: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(head, hashes), len(head) - 1)
    return np.where(head[place] == hashes, place.astype(np.uint64), hashes)


def _id_tokens(head: np.ndarray, words: Words, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tokens(words._replace(hash=_ids(head, words.hash)), texts, *_ids(head, np.array([START, END])))


def _pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(mixed(context + np.uint64(1)) ^ (word * np.uint64(3)))


def _near_key(context: np.ndarray, word: np.ndarray, known: int) -> np.ndarray:
    """A short key of pairs of frequent words, whose ids have 16 bits."""
    return (context * np.uint64(known) + word).astype(np.uint32)


def _part(place: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(place ^ np.uint64(0xA5A5A5A5)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)


def _lists(part: np.ndarray, columns: list[np.ndarray | pa.Array]) -> list[pa.Array]:
    """The parts that occur, and for each column a list of its values in each of them."""
    order = np.argsort(part, kind="stable")
    part = part[order].astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    places = pa.array(np.append(first, len(part)).astype(np.int32))
    put = lambda c: c.take(pa.array(order)) if isinstance(c, pa.Array) else pa.array(c[order])
    return [pa.array(part[first].astype(np.int32)), *[pa.ListArray.from_arrays(places, put(c)) for c in columns]]


def _sent(kind: int, part: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    parts, *lists = _lists(part, list(columns.values()))
    held = dict(zip(columns, lists))
    return pa.RecordBatch.from_arrays(
        [parts, pa.array(np.full(len(parts), kind, np.int32)), *[held.get(c, pa.nulls(len(parts), pa.list_(t))) for c, t in SENT.items()]],
        ["part", "kind", *SENT])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in table[column].chunks] or [pa.array([], table[column].type.value_type)]).to_numpy(zero_copy_only=False)


def word_counts(docs: DataFrame) -> DataFrame:
    """Per word (hash ``w``): how often it occurs (``count``) and is a context (``follow``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(held: list[np.ndarray], texts: int) -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            none = [0]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([word, [START, END]]).astype(np.uint64).view(np.int64)),
                 pa.array(np.concatenate([n, none, [texts]])), pa.array(np.concatenate([n, [texts], none]))], ["w", "count", "follow"])

        held, rows, seen = [], 0, 0
        for batch in batches:
            for at, to, words in word_blocks(batch["text"]):
                held.append(words.hash)
                rows, seen = rows + len(words.hash), seen + to - at
                if rows > MERGE_ROWS:
                    yield told(held, seen)
                    held, rows, seen = [], 0, 0
        if held:
            yield told(held, seen)

    return (docs.select("text").mapInArrow(run, "w long, count long, follow long")
            .groupBy("w").agg(F.sum("count").alias("count"), F.sum("follow").alias("follow")))


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Each pair once with the sum of its ``n``, by context."""
    key = _pair_key(context, word)
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    n = np.add.reduceat(n[order], first) if len(first) else n
    context, word = context[order[first]], word[order[first]]
    order = np.argsort(context)
    return [context[order], word[order], n[order]]


def pair_counts(docs: DataFrame, head: np.ndarray, parts: int) -> DataFrame:
    """How often (``n``) the word with id ``w`` follows the one with id ``u``."""
    known = len(head)
    shared_head = docs.sparkSession.sparkContext.broadcast(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(held: list[list[np.ndarray]]) -> pa.RecordBatch:
            context, word = (np.concatenate(x) for x in zip(*held))
            context, word, n = _summed(context, word, np.ones(len(word), np.int64))
            place = np.where(context >= known, context, np.where(word >= known, word, _pair_key(context, word)))  # equal ids lie together
            part = _part(place, parts)
            return pa.RecordBatch.from_arrays(_lists(part, [context.view(np.int64), word.view(np.int64), n.astype(np.int32)]), ["part", "u", "w", "n"])

        held, rows = [], 0
        for batch in batches:
            for at, to, words in word_blocks(batch["text"]):
                held.append(_id_tokens(shared_head.value, words, to - at)[1:])
                rows += len(held[-1][0])
                if rows > MERGE_ROWS:
                    yield told(held)
                    held, rows = [], 0
        if held:
            yield told(held)

    def add(table: pa.Table) -> pa.Table:
        context, word, n = _summed(_flat(table, "u").view(np.uint64), _flat(table, "w").view(np.uint64), _flat(table, "n").astype(np.int64))
        return pa.table({"u": context.view(np.int64), "w": word.view(np.int64), "n": n})

    return (docs.select("text").mapInArrow(run, "part int, u array<long>, w array<long>, n array<int>")
            .groupBy("part").applyInArrow(add, "u long, w long, n long"))


def seated(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of one dish take, where ``new`` is the pull of a new table.

    The first few come one by one, later ones in groups of a quarter of those seated.
    """
    tables, at = np.minimum(customers, 1), np.minimum(customers, 1)
    left = np.flatnonzero(at < customers)
    while len(left):
        here, t = at[left], tables[left]
        group = np.minimum(customers[left] - here, np.maximum(1, here // 4))
        tables[left] = t + rng.binomial(group, new[left] / (new[left] + here - discount * t))
        at[left] = here + group
        left = left[at[left] < customers[left]]
    return tables


def _rng(batch: pa.RecordBatch, sweep: int) -> np.random.Generator:
    return np.random.default_rng([sweep, batch["w"][0].as_py() & 0xFFFFFFFF, len(batch)])  # a repeated task draws the same


def _by_word(pairs: DataFrame, value: Column) -> DataFrame:
    """Per word: the sums of ``value`` over the pairs it is the context of, and over those it ends."""
    none = F.lit(0.0)
    sides = pairs.withColumn("value", value.cast("double")).select(F.explode(F.array(
        F.struct(F.col("u").alias("w"), F.col("value").alias("as_context"), none.alias("as_word")),
        F.struct("w", none.alias("as_context"), F.col("value").alias("as_word")))).alias("side")).select("side.*")
    return sides.groupBy("w").agg(F.sum("as_context").alias("as_context"), F.sum("as_word").alias("as_word"))


def _with_chances(words: DataFrame, types: int, root_tables: float, sweep: int) -> tuple[DataFrame, float, float, Callable[[], None]]:
    """``words`` with shared and backoff, a new word's chance, the tables of the parent, and what removes these words."""
    each = (ROOT_STRENGTH + ROOT_DISCOUNT * root_tables) / (types + 1)

    def root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                seen = np.rint(batch["seen"].to_numpy()).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seated(seen, np.full(len(seen), each), ROOT_DISCOUNT, _rng(batch, sweep)))], [*batch.schema.names, "root"])

    words, remove = pin_for_now(words.mapInArrow(root, "w long, count long, follow long, tables double, seen double, root long"))
    sums = words.agg(F.sum("seen").alias("seen"), F.sum("root").alias("root")).first()
    guests, root_tables = ROOT_STRENGTH + (sums["seen"] or 0), float(sums["root"] or 0)
    each = (ROOT_STRENGTH + ROOT_DISCOUNT * root_tables) / (types + 1)
    return (words.withColumn("shared", (F.col("seen") - ROOT_DISCOUNT * F.col("root") + each) / guests)
            .withColumn("backoff", (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("follow")))), each / guests, root_tables, remove


def _rare(word: str, known: int) -> Column:
    return ~F.col(word).between(0, known - 1)


def _head(words: DataFrame, known: int, unknown: float) -> Head:
    rows = words.where(~_rare("w", known)).select("w", "count", "tables", "shared", "backoff").toPandas()
    head = Head(np.zeros(known, np.int64), np.zeros(known), np.full(known, unknown), np.ones(known))
    for column, values in zip(head, (rows["count"], rows["tables"], rows["shared"], rows["backoff"])):
        column[rows["w"].to_numpy(np.int64)] = values
    return head


def _both_rare(pairs: DataFrame, words: DataFrame, known: int) -> DataFrame:
    """``pairs`` with the word's chance in the parent if both words are rarer ones, else 0."""
    both = _rare("u", known) & _rare("w", known)
    found = pairs.where(both).join(words.where(_rare("w", known)).select("w", "shared"), "w")
    return pairs.where(~both).withColumn("shared", F.lit(0.0)).unionByName(found)


def _pull(head: Head, context: np.ndarray, word: np.ndarray, tables: np.ndarray, at: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The pull of a new table for each pair.

    ``tables`` and ``at`` are the tables and the chance of the rarer word the pair is kept with,
    ``shared`` is the word's chance if both are rarer ones.
    """
    known = np.uint64(len(head.count))
    near, near_word = context < known, word < known
    tables = np.where(near, head.tables[np.where(near, context, 0).astype(np.int64)], tables)
    shared = np.where(near_word, head.shared[np.where(near_word, word, 0).astype(np.int64)], np.where(near, at, shared))
    return (STRENGTH + DISCOUNT * tables) * shared


def _reseated(pairs: DataFrame, words: DataFrame, head: Head, sweep: int) -> DataFrame:
    """``pairs`` with the tables each takes beyond the first, given ``words``."""
    known = len(head.count)
    shared_head = pairs.sparkSession.sparkContext.broadcast(head)
    draws = SEATINGS if sweep == SWEEPS - 1 else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rng, n = _rng(batch, sweep), batch["n"].to_numpy()
                pull = _pull(shared_head.value, *(batch[c].to_numpy().view(np.uint64) for c in ("u", "w")),
                             *(batch[c].to_numpy() for c in ("tables", "at_shared", "shared")))
                more = sum(seated(n, pull, DISCOUNT, rng) for _ in range(draws)) / draws - 1
                yield pa.RecordBatch.from_arrays([batch["u"], batch["w"], batch["n"], pa.array(more)], ["u", "w", "n", "more"])

    rare = _rare("u", known) | _rare("w", known)
    place = F.when(_rare("u", known), F.col("u")).otherwise(F.col("w"))
    at = words.where(_rare("w", known)).select(F.col("w").alias("at"), "tables", F.col("shared").alias("at_shared"))
    far = _both_rare(pairs.where(rare), words, known).join(at, place == F.col("at")).drop("at")
    none = {c: F.lit(0.0) for c in ("shared", "tables", "at_shared")}
    return far.unionByName(pairs.where(~rare).withColumns(none)).select("u", "w", "n", "tables", "at_shared", "shared").mapInArrow(
        run, "u long, w long, n long, more double")


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` and sample the seatings."""
    counts, remove_last = pin_for_now(word_counts(docs))
    tokens, types = counts.agg(F.sum("count"), F.count(F.when(F.col("count") > 0, 1))).first()
    top = counts.orderBy(F.greatest("count", "follow").desc(), "w").limit(HEAD_TERMS - 2).select("w").toPandas()["w"].to_numpy(np.int64)
    head = np.unique(np.concatenate([[START, END], top.view(np.uint64)]).astype(np.uint64))
    pairs = pin(pair_counts(docs, head, _parts(tokens)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_ids(head, batch["w"].to_numpy().view(np.uint64)).view(np.int64)), *batch.columns[1:]], batch.schema.names)

    recurring, remove_recurring = pin_for_now(pairs.where("n > 1"))
    spared = lambda side: F.coalesce(side, F.lit(0.0))
    # With one table for each pair, a word has as many as its customers less the repeated ones.
    once = counts.mapInArrow(number, "w long, count long, follow long").join(_by_word(recurring, F.col("n") - 1), "w", "left").select(
        "w", "count", "follow", (F.col("follow") - spared("as_context")).alias("tables"), (F.col("count") - spared("as_word")).alias("seen"))
    words, unknown, root_tables, remove_once = _with_chances(once, types, float(types), 0)
    once = words.select("w", "count", "follow", "tables", "seen")
    for sweep in range(SWEEPS):
        seats = _reseated(recurring, words, _head(words, len(head), unknown), sweep)
        if sweep == SWEEPS - 1:
            seats = pin(seats)
        reseated = once.join(_by_word(seats.where("more > 0"), F.col("more")), "w", "left").select(
            "w", "count", "follow", (F.col("tables") + spared("as_context")).alias("tables"), (F.col("seen") + spared("as_word")).alias("seen"))
        words, unknown, root_tables, remove_words = _with_chances(reseated, types, root_tables, sweep + 1)
        remove_last()
        remove_last = remove_words
    remove_recurring()
    remove_once()
    return Model(head, words, pairs.where("n = 1").withColumn("more", F.lit(0.0)).unionByName(seats), unknown, int(tokens or 0), types)


def _parts(tokens: int | None) -> int:
    return 1 + (tokens or 0) // PART_TOKENS


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and the places of these."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return found, place[found]


def _sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(of, values, n).astype(float)  # without values, counts are whole numbers


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    ``score`` is the text's log10 probability; ``base_score`` that of single words by their counts.
    """
    known, parts, unknown = len(model.head), _parts(model.tokens), model.unknown
    all_tokens = model.tokens + 0.5 * (model.types + 1)
    head = _head(model.words, known, unknown)
    top = (model.seats.where(~_rare("u", known) & ~_rare("w", known)).orderBy(F.col("n").desc(), "u", "w").limit(HEAD_TERMS).toPandas())
    u, w = (top[c].to_numpy(np.int64).view(np.uint64) for c in ("u", "w"))
    none = np.zeros(len(u))
    factor = np.log10(1 + (top["n"].to_numpy(float) - DISCOUNT * (1 + top["more"].to_numpy(float))) / _pull(head, u, w, none, none, none))
    key = _near_key(u, w, known)
    order = np.argsort(key)
    told = docs.sparkSession.sparkContext.broadcast((model.head, head, key[order], factor[order]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, head, frequent, factor = told.value
        base_of, shared, backoff = np.log10((head.count + 0.5) / all_tokens), np.log10(head.shared), np.log10(head.backoff)
        near_pairs, pairs, rare, rows = [], [], [], 0

        def sent() -> Iterator[pa.RecordBatch]:
            row, key = (np.concatenate(x) for x in zip(*near_pairs))
            yield _sent(NEAR_USES, _part(key.astype(np.uint64), parts), a=row, near=key.view(np.int32))
            row, key, part = (np.concatenate(x) for x in zip(*pairs))
            yield _sent(PAIR_USES, part, a=row, b=key.view(np.int64))
            row, word = (np.concatenate(x) for x in zip(*rare))
            yield _sent(WORD_USES, _part(word, parts), a=row, b=word.view(np.int64))

        for batch in batches:
            for at, to, words in word_blocks(batch["text"]):
                texts, row = to - at, batch["row"].to_numpy()[at:to]
                text, context, word = _id_tokens(hashes, words, texts)
                near, near_word = context < known, word < known
                t, w = text[near_word], word[near_word].astype(np.int64)
                value = _sums(t, shared[w], texts) + _sums(text[near], backoff[context[near].astype(np.int64)], texts)
                both = np.flatnonzero(near & near_word)
                key = _near_key(context[both], word[both], known)
                found, place = _found(frequent, key)
                value += _sums(text[both[found]], factor[place], texts)
                near_pairs.append([row[text[both[~found]]], key[~found]])
                far = ~(near & near_word)
                pairs.append([row[text[far]], _pair_key(context[far], word[far]), _part(np.where(near[far], word[far], context[far]), parts)])
                rare.append([row[text[~near_word]], word[~near_word]])
                rows += len(text)
                yield _sent(TEXTS, _part(row.astype(np.uint64), parts), a=row, b=batch["doc_id"].slice(at, texts), c=np.bincount(text, minlength=texts),
                            d=np.bincount(t[head.count[w] > 0], minlength=texts), x=_sums(t, base_of[w], texts), y=value)
                if rows > MERGE_ROWS:
                    yield from sent()
                    near_pairs, pairs, rare, rows = [], [], [], 0
        if pairs:
            yield from sent()

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _sent(WORDS, _part(batch["w"].to_numpy().view(np.uint64), parts), a=batch["w"], b=batch["count"], x=batch["tables"], y=batch["shared"])

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, w = (batch[c].to_numpy().view(np.uint64) for c in ("u", "w"))
            near = (u < known) & (w < known)
            key, far = _near_key(u[near], w[near], known), ~near
            own, shared = batch["own"].to_numpy(), batch["shared"].to_numpy()
            yield _sent(NEAR_PAIRS, _part(key.astype(np.uint64), parts), near=key.view(np.int32), x=own[near])
            yield _sent(PAIRS, _part(np.where(u >= known, u, w)[far], parts), a=u[far].view(np.int64), b=w[far].view(np.int64), x=own[far], y=shared[far])

    def add(table: pa.Table) -> pa.Table:
        kinds = table["kind"].to_numpy()
        of = lambda kind, *columns: [_flat(table.filter(pa.array(kinds == kind)), c) for c in columns]
        head = told.value[1]
        word, count, tables, shared = of(WORDS, "a", "b", "x", "y")
        order = np.argsort(word.view(np.uint64))
        word, count, tables, shared = word.view(np.uint64)[order], count[order], tables[order], shared[order]

        u, w, own, own_shared = of(PAIRS, "a", "b", "x", "y")
        u, w = u.view(np.uint64), w.view(np.uint64)
        found, place = _found(word, np.where(u >= known, u, w))
        at_tables, at_shared = np.zeros(len(u)), np.zeros(len(u))
        at_tables[found], at_shared[found] = tables[place], shared[place]
        factor = np.log10(1 + own / _pull(head, u, w, at_tables, at_shared, own_shared))
        key = _pair_key(u, w)
        order = np.argsort(key)
        pair_row, wanted = of(PAIR_USES, "a", "b")
        found, place = _found(key[order], wanted.view(np.uint64))
        pair_row, pair_value = pair_row[found], factor[order[place]]

        near, own = of(NEAR_PAIRS, "near", "x")
        order = np.argsort(near.view(np.uint32))
        near, own = near.view(np.uint32)[order], own[order]
        near_row, wanted = of(NEAR_USES, "a", "near")
        found, place = _found(near, wanted.view(np.uint32))
        none = np.zeros(len(near))
        factor = np.log10(1 + own / _pull(head, *(x.astype(np.uint64) for x in np.divmod(near, known)), none, none, none))
        pair_row, pair_value = np.concatenate([pair_row, near_row[found]]), np.concatenate([pair_value, factor[place]])

        word_row, wanted = of(WORD_USES, "a", "b")
        found, place = _found(word, wanted.view(np.uint64))
        times, value = np.zeros(len(wanted), np.int64), np.full(len(wanted), np.log10(unknown))
        times[found] = count[place]
        value[found] = np.log10(shared[place] * (STRENGTH + DISCOUNT * tables[place]) / (STRENGTH + count[place]))

        rows, at = np.unique(np.concatenate([pair_row, word_row]), return_inverse=True)
        at_word = at[len(pair_row):]
        sums = pa.table({
            "row": rows, "doc_id": pa.nulls(len(rows), pa.int64()), "n": np.zeros(len(rows), np.int64), "known": np.bincount(at_word[times > 0], minlength=len(rows)),
            "base": _sums(at_word, np.log10((times + 0.5) / all_tokens), len(rows)), "value": _sums(at, np.concatenate([pair_value, value]), len(rows))})
        texts = table.filter(pa.array(kinds == TEXTS))
        whole = pa.table([pa.chunked_array([c.flatten() for c in texts[name].chunks], SENT[name]) for name in "abcdxy"], sums.schema.names)
        return pa.concat_tables([whole, sums])

    own = F.col("n") - DISCOUNT * (1 + F.col("more"))
    uses = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(look_up, SENT_SCHEMA)
    words = model.words.where(_rare("w", known)).select("w", "count", "tables", "shared").mapInArrow(send_words, SENT_SCHEMA)
    pairs = _both_rare(model.seats.select("u", "w", own.alias("own")), model.words, known).select("u", "w", "own", "shared").mapInArrow(send_pairs, SENT_SCHEMA)
    return (uses.unionByName(words).unionByName(pairs).groupBy("part").applyInArrow(add, "row long, doc_id long, n long, known long, base double, value double")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
                                F.lit(model.tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("value").alias("score"))
            .drop("row"))
