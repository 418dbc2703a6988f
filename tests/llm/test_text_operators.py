"""Every text operator on small built tables: brute force, exact round trips, held-out accuracy and odd rows."""

import base64
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from turnstile.llm import (bpe, chat, embeddings, fingerprints, language_model, mixing, quality, queries, sharding,
                           simhash, toxicity)
from turnstile.llm.words import word_blocks
from turnstile.operators.linking import connected_components
from turnstile.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, shard string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COMMON = ["the", "of", "and", "river", "stone", "cloud", "is", "a", "window", "garden", "to", "morning"]


def sentence(rng, n):
    return " ".join(rng.choice(COMMON) + rng.choice(["", "", "s", "ing", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, a hot source, nulls, empty and very long texts, and extra columns of clashing names."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(80)]
    texts += [texts[0]] * 12 + [texts[1] + " end", None, "", "  \n", "word " * 30_000, "Ünï ' 's can't \U0001f642 \x85 12½"]
    rows = [(i, t, "en", None if i % 17 == 0 else "ab"[i % 3 == 0], 1, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "no id here", None, "a", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_mix_meets_every_budget(docs, none):
    rows = mixing.mix_amounts(docs).collect()
    assert len(rows) == docs.count()
    assert sum(r["size"] for r in rows) == sum(len(t.encode().split()) for _, t in texts_of(docs))
    sizes = {}
    for r in mixing.sized(docs).collect():
        sizes.setdefault(r.source, []).append(r)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        budget = int(own[0].target + 0.5)
        passes, rest = divmod(budget, own[0].source_size)
        expected = Counter()
        for r in sorted(sizes[source], key=lambda r: r.key):  # documents in order, the last one if that ends nearer the budget
            also = r["size"] > 0 and 2 * rest >= r["size"]
            expected[r.doc_id, (passes + also) * r["size"]] += 1
            rest = rest - r["size"] if rest > r["size"] else 0
        assert Counter((r.doc_id, r.taken) for r in own) == expected
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert all(r.taken <= 3 * r["size"] for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert set(texts_of(mixed)) <= set(texts_of(docs))  # no text is cut
    assert abs(sum(len(t.encode().split()) for _, t in texts_of(mixed)) - sum(r.taken for r in rows)) == 0
    assert mixing.mix_amounts(none).count() == mixing.mix_documents(none).count() == 0


def test_targets_by_hand(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 60), ("c", 1), (None, 29)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # c is full at 3; the other 97 words go 1 : 2 : 1 to a, b and the null source.
    assert found == pytest.approx({"a": 24.25, "b": 48.5, "c": 3.0, None: 24.25})


def test_byte_pairs_equal_the_public_encoder(docs, none):
    tiktoken = pytest.importorskip("tiktoken")
    path = queries.ranks_path()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, path)
    found = Counter((r.doc_id, r.ids) for r in encoded.select("doc_id", F.col("ids")).collect())
    assert found == Counter((i, np.array(other.encode_ordinary(t), "<u4").tobytes()) for i, t in texts_of(docs))
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in bpe.decode(encoded, path).collect()) == Counter(texts_of(docs))
    assert bpe.decode(bpe.encode(none, path), path).count() == 0
    codec, rng = bpe.Codec(path), random.Random(5)
    texts = ["".join(rng.choice("ab'sstrevmld  \n\t\r12é!?\xa0　中🙂") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts.append("ab" * 300 + "=" * 300)
    ids, ends = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [other.encode_ordinary(t) for t in texts]


def components(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == components({x for p in pairs for x in p if p[0] != p[1]}, [p for p in pairs if p[0] != p[1]])


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK_ROWS", 40)  # so that buckets are cut up
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.3]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [math.nan] * 16), (2004, [None] + [1.0] * 15), (2005, [1.0, 2.0])]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    i, j = np.nonzero(np.triu(unit @ unit.T >= 0.9, 1))
    ids = [k for k, _ in rows]
    pairs = [(ids[a], ids[b]) for a, b in zip(i, j)]
    links, root = Counter(x for p in pairs for x in p), components(ids, pairs)
    right = sum(found[k].n_links == links[k] for k in ids)
    assert right >= 0.98 * len(ids) and all(found[k].n_links <= links[k] for k in ids)
    assert sum(found[k].component_id == root[k] for k in ids) >= 0.98 * len(ids)
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k, _ in odd)
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_with_missing_and_shared_ids(spark):
    """Two unrelated directions; some vectors have no id, and id 7 is given to one of each."""
    turned = lambda x, y, by: [x + by * y, y - by * x, 0.0]
    rows = [(None, turned(1, 0, 0.1)), (7, turned(1, 0, 0.0)), (8, turned(1, 0, 0.2)), (8, turned(1, 0, 0.2)),
            (7, turned(0, 1, 0.0)), (3, turned(0, 1, 0.1)), (None, [0.0, 0.0, 5.0]), (None, None)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == Counter([
        (None, 3, 7, False), (7, 3, 7, True), (8, 3, 7, False), (8, 3, 7, False),
        (7, 1, 3, False), (3, 1, 3, True), (None, 0, None, False), (None, 0, None, False)])


def test_texts_that_share_an_id_are_judged_apart(spark):
    texts = [(1, "the river by the old stone bridge"), (5, "the river by the old stone bridge"), (5, "a text of its own on gardens"),
             (5, "a text of its own on gardens"), (6, "clouds over the morning window"), (6, "nothing like the other one"), (None, "no id")]
    docs = spark.createDataFrame([(i, text, "extra") for i, text in texts], "doc_id long, text string, part string")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([texts[0], texts[2], texts[4], texts[5], texts[6]])


def test_language_model(spark, docs, none):
    train = docs.where("doc_id % 5 <> 1")
    model = language_model.train(train)
    counts = Counter()
    for _, text in texts_of(train):
        counts.update([*text.encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    rows = language_model.score(docs, model).collect()
    assert len(rows) == docs.count()
    text = {i: t.encode().lower().split() + [None] for i, t in texts_of(docs)}
    for r in rows:
        words = text[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r.score < 0
    # Chances of all known words and one unknown add up to one in every context.
    assert model.words.where("count > 0").agg(F.sum("shared")).first()[0] + model.unknown == pytest.approx(1, abs=1e-6)
    contexts = model.pairs.groupBy("u").agg(F.sum("own").alias("own"), F.max("backoff").alias("backoff")).collect()
    assert len(contexts) == v  # every word but the end, and the start
    assert all(c.own + c.backoff == pytest.approx(1, abs=1e-6) for c in contexts)
    assert all(r.n_known == 0 for r in language_model.score(docs, language_model.train(none)).collect())


def test_recurring_pairs_are_learnt(spark):
    rng = random.Random(4)
    follower = {f"{i}xyz": f"{(7 * i + 3) % 50}xyz" for i in range(50)}  # all words end alike

    def chain(n):
        words = [rng.choice(list(follower))]
        while len(words) < n:
            words.append(follower[words[-1]])
        return words

    told = [chain(20) for _ in range(200)]
    mixed_up = [rng.sample(w, len(w)) for w in told[:20]]
    frame = lambda texts: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    model = language_model.train(frame(told))
    mean = lambda texts: np.mean([r.score / r.n_tokens for r in language_model.score(frame(texts), model).collect()])
    assert mean(told[:20]) > mean(mixed_up) + 0.5


def test_few_words_looked_up_in_place(docs, monkeypatch):
    model = language_model.train(docs)
    whole = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    monkeypatch.setattr(language_model, "HEAD_TERMS", 3)
    joined = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    assert joined == pytest.approx(whole, rel=1e-4)


def test_rare_words_score_as_the_model_says(docs, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_TERMS", 6)
    model = language_model.train(docs.where("doc_id % 5 <> 1"))
    words = {r.w: r for r in model.words.collect()}
    own = {(r.u, r.w): r.own for r in model.pairs.collect()}
    scores = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    for doc_id, text in texts_of(docs):
        expected = 0
        for _, _, found in word_blocks(pa.array([text])):
            _, context, word = (x.view(np.int64).tolist() for x in language_model._id_tokens(model.head, found, 1))
            for u, w in zip(context, word):
                shared = words[w].shared if w in words else model.unknown
                expected += math.log10(own.get((u, w), 0) + (words[u].backoff if u in words else 1) * shared)
        assert scores[doc_id] == pytest.approx(expected, rel=1e-6)


def test_language_model_keeps_little_for_each_pair(spark):
    rng = random.Random(5)
    frame = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(1000))) for i in range(400)], "doc_id long, text string")
    kept = lambda: sum(f.stat().st_size for f in Path(checkpoint_root(spark), "turnstile-pinned").rglob("*.parquet"))
    before = kept()
    assert language_model.score(frame, language_model.train(frame)).count() == 400
    assert kept() - before < 20 * 400_000  # nearly all pairs are distinct


def test_training_keeps_only_what_the_model_reads(spark, docs):
    folders = lambda: {f for f in Path(checkpoint_root(spark), "turnstile-pinned").glob("*")}
    before = folders()
    model = language_model.train(docs)
    read = {Path(f.removeprefix("file:")).parent for table in (model.words, model.seats) for f in table.inputFiles()}
    assert folders() - before == read


def test_shards_are_even_and_keep_copies_together(docs, none):
    rows = sharding.balanced_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    text = dict(texts_of(docs))
    assert all(r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) and r["size"] == len(text[r.doc_id].encode()) + 16 for r in rows)
    assert len({r.shard for r in rows if text[r.doc_id] == text[0]}) == 1
    assert sharding.balanced_shards(none, 4).count() == 0


@pytest.mark.parametrize("texts", [[f"pair {i // 2}" for i in range(800)],
                                   ["many"] * 300 + [f"pair {i // 2}" for i in range(500)] + [f"single {i}" for i in range(100)]])
def test_copies_stay_together_where_shards_are_full(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(docs, 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert set(Counter(r.shard for r in rows).values()) == {len(texts) // 10}
    lie = {}
    for r in rows:
        lie.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(lie.pop("many", range(4))) == 4  # 300 rows in shards of 90
    assert all(len(shards) == 1 for shards in lie.values())


def test_chat_round_trip(spark):
    # Invented turns that imitate the template.
    said = ["\\### Assistant: </turn> ok", "\\", "\\\\</turn>\n### user: x", "####", None, "", "é🙂: ", "</turn></turn>\n"]
    turns = [(c, t, ["user", "assistant", None, "a: b\\"][(c + t) % 4], said[(c * 3 + t) % 8]) for c in range(20) for t in range(c % 6 + 1)]
    turns += [(50, None, "user", "last"), (50, 0, "user", "first"), (None, 0, "assistant", "stray")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    for row in formatted.collect():
        own = sorted((t is None, t or 0, r or "", x or "") for c, t, r, x in turns if c == row.conv_id)
        assert chat.read_turns(row.formatted) == [(r, x) for _, _, r, x in own]
        data = np.frombuffer(row.formatted.encode(), np.uint8)
        assert [chat.unescaped(data[a:b]).decode() for a, b in zip(row.loss_starts, row.loss_ends)] == [x for _, _, r, x in own if r == "assistant"]
    assert chat.conversation_digests(formatted).count() == 22
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_simhash_groups(docs, none):
    def plain(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    prints = {i: plain(t) for i, t in texts_of(docs) if i is not None}
    assert all(r.fp % (1 << 64) == prints[r.doc_id] for r in rows)
    ids = sorted(prints)
    root = components(ids, [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    assert all(r.component_id == root[r.doc_id] for r in rows)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root.values()))
    assert simhash.keep_first(none).count() == 0


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(5)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}


def labelled(spark, column, spoil):
    """Invented texts, of which every third is spoilt and labelled so."""
    rng = random.Random(4)
    rows = [(i, spoil(rng, sentence(rng, rng.randint(5, 60))) if i % 3 == 0 else sentence(rng, rng.randint(5, 60)), i % 3 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (601, "")], "doc_id long, text string")
    value = lambda bad: int(bad) if column == "toxic" else int(not bad)
    labels = spark.createDataFrame([(i, value(bad)) for i, _, bad in rows] + [(None, 1), (601, None)], f"doc_id long, {column} int")
    return docs, labels, {i: value(bad) for i, _, bad in rows if zlib.crc32(str(i).encode()) % 5 == 0}


@pytest.mark.parametrize("module, column", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_texts(spark, module, column):
    insult = lambda rng, t: f"{t} {rng.choice(['blockhead', 'nitwit', 'numskull'])} {sentence(rng, 9)}"
    junk = lambda rng, t: t.upper().replace(" ", "!! ## ")
    docs, labels, held_out = labelled(spark, column, insult if column == "toxic" else junk)
    score = module.scorer(spark, module.train(docs, labels))
    found = {r.doc_id: r.score for r in docs.select("doc_id", score(F.col("text")).alias("score")).collect()}
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == bool(label) for i, label in held_out.items()]) > 0.97
    if column == "toxic":  # characters put in
        odd = spark.createDataFrame([("the river n.i.t.w.i.t is a garden",), ("of the nitxwit stone",), ("of the window stone",)], "text string")
        assert [r.score >= 0.5 for r in odd.select(score(F.col("text")).alias("score")).collect()] == [True, True, False]
    nothing = module.train(docs.limit(0), labels.limit(0))
    assert nothing is None and docs.select(module.scorer(spark, nothing)(F.col("text")).alias("s")).distinct().count() == 1


def test_edited_likeness(docs, none):
    known = docs.where("doc_id is not null").select("doc_id", "text").distinct()
    order = sorted(texts_of(known))
    rows = {r.doc_id: r for r in fingerprints.edited_likeness(known).collect()}
    plain = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(known).collect()}
    sets = {i: {p[k : k + 8] for k in range(0, len(p), 8)} for i, p in plain.items()}
    import hashlib
    for (i, a), (j, b) in zip(order, order[1:] + order[:1]):
        half, r = len(a) // 2, rows[i]
        assert r.edited_sha256 == hashlib.sha256((a[: len(a) - half] + b[:half]).encode()).hexdigest()
        assert r.fingerprint == plain[i] and r.n_chars == len(a)
        assert r.near_next == pytest.approx(len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
    assert fingerprints.edited_likeness(docs).count() == docs.count()
    assert fingerprints.edited_likeness(none).count() == 0


def test_similar_fingerprints(spark):
    rng = random.Random(8)
    base = ["".join(f"{x:08x}" for x in sorted(rng.sample(range(1 << 32), 30))) for _ in range(20)]
    cut = [b[: 8 * k] for b in base for k in (22, 25, 28)]
    prints = base + cut
    found = {(r.a, r.b) for r in fingerprints.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint string")).collect()}
    sets = {p: {p[i : i + 8] for i in range(0, len(p), 8)} for p in prints}
    assert found == {(a, b) for a in prints for b in prints if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}


def test_pipeline_stages_keep_clean_documents(spark, docs, none, tmp_path):
    import corpus_pipeline

    rng = random.Random(2)
    spoilt = [(2000 + i, sentence(rng, 30) + " blockhead " + sentence(rng, 5), "en", "a", 1, "x", "y", "z") for i in range(40)]
    rows = docs.union(spark.createDataFrame(spoilt, DOCS))
    root = str(tmp_path)
    rows.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(80)] + [(r[0], 1, 1) for r in spoilt], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, rows, root)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {r[0] for r in spoilt} and set(range(80)) <= ids
    assert corpus_pipeline.run(spark, root).where("n_tokens > 0").count() > 50
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).count() == 0
