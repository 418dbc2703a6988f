"""Packing: ids against the tokenizer's own, an exact round trip through the sequences, and how few there are."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from turnstile.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DDL = "doc_id long, text string, length int, offset int"


def best_fit_decreasing(histogram, capacity):
    rooms = []
    for size in sorted(Counter(histogram).elements(), reverse=True):
        fitting = [r for r in rooms if r >= size]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return len(rooms)


@pytest.mark.parametrize("low, high, n", [(1, 1024, 700), (250, 700, 900), (1, 60, 2000), (1024, 1024, 5), (600, 600, 9)])
def test_plan_places_every_piece_once(low, high, n):
    rng = random.Random(n)
    histogram = Counter(rng.randint(low, high) for _ in range(n))
    shelves, sequences = packing.plan(histogram, 1024)
    numbers, filled = defaultdict(list), defaultdict(list)
    for s in shelves:
        numbers[s.length] += range(s.first, s.first + s.repeats)
        for i in range(s.repeats):
            filled[s.sequence + i].append((s.offset, s.length))
    assert {size: sorted(v) for size, v in numbers.items()} == {size: list(range(k)) for size, k in histogram.items()}
    assert len(filled) == sequences
    for parts in filled.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sequences <= best_fit_decreasing(histogram, 1024) * 1.005 + 1


def test_round_trip_and_odd_rows(spark):
    rng = random.Random(4)
    words = ["river", "don't", "Übermut", "x1", "\n\n", "  ", "!?", "雨が降る", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 900))) for _ in range(60)] + [None, "", " " * 120_000 + "end", "word " * 20_000]
    rows = [(i, t, 7, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7, 7), (None, "no id", 7, 7)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, DDL).repartition(3), PATH).cache()
    own = Tokenizer.from_file(PATH)
    own.encode_special_tokens = True
    want = Counter((i, tuple(own.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t, *_ in rows)
    packed = packing.pack(pieces).cache()
    built = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    assert max(r.length for r in built.values()) <= 1024
    assert sum(r.length for r in built.values()) == sum(len(ids) * n for (_, ids), n in want.items())
    found, texts_of = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(built[r.sequence_id].ids, "<u4")[r.offset : r.offset + r.length]
        assert ids.tobytes() == bytes(r.ids)
        found[r.doc_id].append((r.piece, r.start, r.length, ids))
        assert r.length == 1024 or r.piece == 0
    for (doc_id, ids), n in want.items():
        for piece, start, length, own_ids in found[doc_id]:
            assert start + length <= len(ids) and own_ids.tolist() == list(ids[start : start + length])
        assert sum(length for _, _, length, _ in found[doc_id]) == n * len(ids)
    empty = packing.pack(packing.token_pieces(spark.createDataFrame([], DDL), PATH))
    assert empty.count() == packing.sequences(empty).count() == 0
