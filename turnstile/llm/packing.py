"""Packing documents into as few token sequences of a fixed length as possible.

Documents end with an end token; longer ones than a sequence are cut, the first piece taking what is
left over from whole sequences.  What is planned with is the histogram of piece lengths, which has
no more entries than a sequence has tokens, however many documents there are.

The plan is a configuration linear program: each pattern is a set of lengths that fits a sequence,
and the fewest patterns are wanted that cover the histogram.  It is solved by multiplicative weights:
lengths that lag behind weigh more, a knapsack over the weights (dynamic programming) prices all
patterns at once, and the best ones are used a little.  Rounding takes the whole part of a share of
each pattern's use, fullest patterns first, and packs what that leaves by best fit; of several
shares, the one with the fewest sequences wins.  Pieces are then numbered within their length, and
each number has its place in the plan.

Null texts count as empty and hold only the end token.  The strings of special tokens are ordinary
text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm.sharding import numbered
from turnstile.llm.tables import pin

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space this long exhausts the fast encoder's stack.
LONG_BLANK = re.compile(r"\s{50000}")
END_TOKEN = 2
#: Pieces a batch holds at most.
MOST_PIECES = 1 << 12
#: How far the covered share of a length may grow in a round, and how strongly lagging lengths count.
STEP, LEAN = 0.2, 6.0
#: Shares of the fractional solution that are tried in rounding.
SHARES = (1.0, 0.9, 0.75, 0.5, 0.25)


@cache
def _encoders(vocabulary: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    """A fast encoder built from a tokenizer file's vocabulary, and the file's own for texts too odd for it."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; others follow from 256
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    parts = json.loads(vocabulary)
    special = {t["content"] for t in parts["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in special}
    own = Tokenizer.from_str(vocabulary)
    own.encode_special_tokens = True
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), own


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    fast, own = _encoders(vocabulary)
    if LONG_BLANK.search(text):
        return np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)
    return np.array(fast.encode_ordinary(text), np.uint32)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """doc_id, piece, start, length and ids of the pieces of every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``tokenizer_path`` names a byte-level BPE file
    of the tokenizers library.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*held), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                                              ["doc_id", "piece", "start", "length", "ids"])

        held = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(text.as_py() or "", vocabulary.value), np.uint32(END_TOKEN)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    held.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    if len(held) == MOST_PIECES:
                        yield told()
                        held = []
        if held:
            yield told()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length int, ids binary")


def knapsack(weights: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity``, the best weight that fits, and the index of a length to begin with (-1: none)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        k = fitting[room]
        if k:
            gains = (best[room - lengths[:k]] + weights[:k])[::-1]
            i = int(gains.argmax())
            best[room], choice[room] = gains[i], k - 1 - i
    return best, choice


def patterns(first: np.ndarray, lengths: np.ndarray, choice: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """The best pattern that holds each length of ``first``: indices of its lengths."""
    step, size = choice.tolist(), lengths.tolist()
    found = {}
    for i in first.tolist():
        pattern, room = [i], capacity - size[i]
        while (i := step[room]) >= 0:
            pattern.append(i)
            room -= size[i]
        found[tuple(sorted(pattern))] = None
    return list(found)


def fractional_cover(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Patterns and their uses that cover ``counts`` pieces of each length, by multiplicative weights."""
    uses: dict[tuple[int, ...], float] = {}
    cover = np.zeros(len(lengths))  # share of each length's pieces that is covered
    while (cover < 1).any():
        lag = np.exp(-LEAN * (cover - cover.min()))
        weights = lengths * lag  # a tie goes to the longest, which leaves short ones for the gaps
        best, choice = knapsack(weights, lengths, capacity)
        behind = np.flatnonzero(cover < min(1.0, cover.min() + STEP))
        worth = weights[behind] + best[capacity - lengths[behind]]
        limit = cover + STEP
        for pattern in patterns(behind[worth >= (1 - STEP) * worth.max()], lengths, choice, capacity):
            which, times = np.unique(pattern, return_counts=True)
            more = ((limit[which] - cover[which]) * counts[which] / times).min()
            if more > 0:
                uses[pattern] = uses.get(pattern, 0.0) + more
                cover[which] += more * times / counts[which]
    return uses


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeats that hold ``counts`` pieces of each length: longest first, each where it fits tightest."""
    open_: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]  # by room left
    open_[capacity][()] = int(counts.sum())
    for i in range(len(lengths) - 1, -1, -1):
        left, room, size = int(counts[i]), int(lengths[i]), int(lengths[i])
        while left:
            if not open_[room]:
                room += 1
                continue
            pattern, repeats = open_[room].popitem()
            times = min(left, room // size)  # a piece fits tightest beside others of its length
            used = min(left // times, repeats)
            if repeats > used:
                open_[room][pattern] = repeats - used
            fuller = (i,) * times + pattern
            open_[room - times * size][fuller] = open_[room - times * size].get(fuller, 0) + used
            left -= used * times
    return [item for group in open_[:capacity] for item in group.items()]


def rounded(uses: dict[tuple[int, ...], float], share: float, lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Whole repeats of patterns that hold ``counts`` pieces: a ``share`` of each one's use, fullest first, then best fit."""
    left, found = np.ceil(share * counts).astype(np.int64), []
    rest = counts - left
    fill = {pattern: int(lengths[list(pattern)].sum()) for pattern in uses}
    for pattern in sorted(uses, key=lambda p: (-fill[p], -uses[p])):
        which, times = np.unique(pattern, return_counts=True)
        if repeats := int(min(share * uses[pattern], (left[which] / times).min())):
            left[which] -= repeats * times
            found.append((pattern, repeats))
    return found + best_fit(lengths, left + rest, capacity)


class Shelf(NamedTuple):
    """``repeats`` pieces of one length, numbered from ``first``, that begin at ``offset`` in sequences from ``sequence`` on."""
    length: int
    first: int
    repeats: int
    sequence: int
    offset: int


def plan(histogram: dict[int, int], capacity: int) -> tuple[list[Shelf], int]:
    """Places for all pieces of a histogram (pieces by length), and the number of sequences."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths], np.int64)
    uses = fractional_cover(lengths, counts, capacity) if len(lengths) else {}
    chosen = min((rounded(uses, share, lengths, counts, capacity) for share in SHARES), key=lambda found: sum(n for _, n in found))
    shelves, placed, sequences = [], np.zeros(len(lengths), np.int64), 0
    for pattern, repeats in chosen:
        offset = 0
        for i in pattern:
            shelves.append(Shelf(int(lengths[i]), int(placed[i]), repeats, sequences, offset))
            placed[i] += repeats
            offset += int(lengths[i])
        sequences += repeats
    return shelves, sequences


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with sequence_id and offset.

    Every piece gets a place of its own, and the pieces of a sequence follow each other without gaps.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    shelves, _ = plan(histogram, capacity)
    shelves.sort()
    firsts = np.array([(s.length << 48) + s.first for s in shelves], np.int64)
    starts = np.array([s.sequence - s.first for s in shelves], np.int64)
    offsets = np.array([s.offset for s in shelves], np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast((firsts, starts, offsets))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        firsts, starts, offsets = shared.value
        number = nth.to_numpy()
        shelf = np.searchsorted(firsts, (length.to_numpy().astype(np.int64) << 48) + number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(starts[shelf] + number), pa.array(offsets[shelf])], ["sequence_id", "offset"])

    keyed = pieces.withColumn("__key", F.xxhash64("doc_id", "piece", F.lit("pack")))
    return (numbered(keyed, "length", "__key", "__nth").withColumn("__place", place(F.col("length"), F.col("__nth")))
            .select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, length and ids of every packed sequence; ``packed`` has the pieces' ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: F.hex(part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.unhex(F.array_join(parts, "")).alias("ids"))
