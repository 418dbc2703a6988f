"""Byte-level BPE encoding and decoding over whole text columns.

Texts are split into pieces without a regular expression.  Every character gets a symbol from its
class and that of its neighbours; a symbol is a transition function over a few automaton states.
Functions compose associatively, so a batch is cut into equal strips whose functions are composed
side by side, a short scan over strips yields each strip's first state, and a second pass reads off
where pieces begin.  The split is that of the public pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each distinct piece is merged once by ascending rank and cached; batches of tokens are then put
together by gathers.  Null texts count as empty.  No special tokens are recognised.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import blocks, text_bytes

CACHED_PIECES = 400_000

# Automaton states: what the last character was.
BREAK, SPACES, GLUE, LETTERS, DIGITS, OTHERS, QUOTE, SHORT = range(8)
# Symbols.  LEAD is a blank that joins the piece after it; LAST another white space before a piece;
# ONE and TWO are letters that begin a contraction of one or two letters after an apostrophe.
S_EDGE, S_SPACE, S_LEAD, S_LAST, S_LETTER, S_ONE, S_TWO, S_DIGIT, S_OTHER, S_QUOTE = range(10)
_STATE_AFTER = {S_EDGE: BREAK, S_SPACE: SPACES, S_LEAD: GLUE, S_LAST: BREAK, S_LETTER: LETTERS,
                S_ONE: LETTERS, S_TWO: LETTERS, S_DIGIT: DIGITS, S_OTHER: OTHERS, S_QUOTE: OTHERS}
_CONTINUES = {S_SPACE: {SPACES}, S_LETTER: {LETTERS, GLUE, SHORT}, S_ONE: {LETTERS, GLUE, SHORT, QUOTE},
              S_TWO: {LETTERS, GLUE, SHORT, QUOTE}, S_DIGIT: {DIGITS, GLUE}, S_OTHER: {OTHERS, GLUE, QUOTE},
              S_QUOTE: {OTHERS, GLUE, QUOTE}}


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    begins = state not in _CONTINUES.get(symbol, ())
    if symbol == S_QUOTE and begins:
        return QUOTE, True
    if state == QUOTE and symbol in (S_ONE, S_TWO):
        return (BREAK if symbol == S_ONE else SHORT), False
    if state == SHORT and symbol in (S_LETTER, S_ONE, S_TWO):
        return BREAK, False
    return _STATE_AFTER[symbol], begins


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The functions that symbols generate: each symbol's, compositions, values, and piece begins."""
    first = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(10)]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *first]))}
    queue = list(known)
    for f in queue:
        for g in first:
            if (h := tuple(g[x] for x in f)) not in known:
                known[h] = len(known)
                queue.append(h)
    then = np.array([[known[tuple(g[x] for x in f)] for g in first] for f in queue], np.uint16)
    begins = np.array([[_step(state, symbol)[1] for symbol in range(10)] for state in range(8)])
    return then, np.array(queue, np.uint8), np.array(first, np.uint8).T.copy(), begins


@cache
def _classes() -> np.ndarray:
    """Per code point: 0 other, 1 white space, 2 letter, 3 number."""
    major = np.fromiter((" LN".find(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)), np.int8, sys.maxunicode + 1)
    out = np.where(major > 0, major + 1, 0).astype(np.uint8)
    out[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 1
    return out


def _symbols(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Symbols of code points; ``edge`` marks the separators put before each text."""
    kind = _classes()[points]
    kind[edge] = 9
    following = np.append(kind[1:], 9)
    out = np.array([S_OTHER, S_SPACE, S_LETTER, S_DIGIT, 0, 0, 0, 0, 0, S_EDGE], np.uint8)[kind]
    before_piece = (kind == 1) & (following != 1) & (following != 9)
    out[before_piece] = np.where(points[before_piece] == 32, S_LEAD, S_LAST)
    quotes = np.flatnonzero((points == 39) & (kind == 0))
    out[quotes] = S_QUOTE
    a = quotes[quotes + 1 < len(points)] + 1
    a = a[kind[a] == 2]
    one, two = points[a], points[np.minimum(a + 1, len(points) - 1)]
    out[a[np.isin(one, [ord(c) for c in "stmd"])]] = S_ONE
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    out[a[pair]] = S_TWO
    return out


def piece_starts(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin, separators left out."""
    then, values, step, begins = _functions()
    symbols = _symbols(points, edge)
    n = len(symbols)
    width = max(1, int(np.sqrt(n)) // 4)
    strips = -(-n // width)
    grid = np.full(strips * width, S_EDGE, np.uint8)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(strips, width).T)
    whole = np.zeros(strips, np.uint16)  # the identity
    for column in grid:
        whole = then[whole, column]
    state = np.empty(strips, np.uint8)
    now = BREAK
    for i, f in enumerate(whole.tolist()):
        state[i] = now
        now = values[f, now]
    starts = np.empty(grid.shape, bool)
    for i, column in enumerate(grid):
        starts[i] = begins[state, column]
        state = step[state, column]
    found = starts.T.reshape(-1)[:n]
    found[edge] = False
    return np.flatnonzero(found)


class Codec:
    """Ranks of one vocabulary, with the pieces merged so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        parts = [b""] * size
        for part, rank in self.ranks.items():
            parts[rank] = part
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.places = np.concatenate([[0], np.cumsum(self.lengths)])
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.merged: list[int] = []
        self.ends = [0]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the adjacent pair of lowest rank is joined until none is left."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        if len(piece) > 100:
            return self._merge_long(piece)
        cuts = list(range(len(piece) + 1))
        none = len(ranks) + 1
        pairs = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(piece[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = ranks.get(piece[cuts[i - 1] : cuts[i + 1]], none)
        return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """As ``merge``, with the pairs in a heap: time grows with n log n."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapify(heap)
        alive = bytearray(b"\1" * n)
        while heap:
            _, i, end = heappop(heap)
            j = after[i]
            if not alive[i] or j >= n or after[j] != end:
                continue  # one of the two has grown or gone since
            alive[j] = 0
            after[i] = end
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if (k := before[i]) >= 0 and (r := ranks.get(piece[k:end])) is not None:
                heappush(heap, (r, k, end))
        return [ranks[piece[i : after[i]]] for i in range(n) if alive[i]]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin (one more at the end)."""
        joined = "\0" + "\0".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.array([len(t) for t in texts], np.int64)
        edges = np.cumsum(sizes + 1) - sizes - 1
        edge = np.zeros(len(points), bool)
        edge[edges] = True
        starts = piece_starts(points, edge)
        stops = np.append(starts[1:], len(points))
        text = np.searchsorted(edges, starts, "right") - 1
        stops = np.minimum(stops, np.append(edges[1:], len(points))[text])
        if len(self.numbers) > CACHED_PIECES:
            self._forget()
        numbers = self.numbers
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        codes = [numbers.get(p, -1) for p in pieces]
        if -1 in codes:
            for i, code in enumerate(codes):
                if code < 0:
                    if (code := numbers.get(p := pieces[i], -1)) < 0:
                        code = numbers[p] = len(numbers)
                        self.merged += self.merge(p.encode())
                        self.ends.append(len(self.merged))
                    codes[i] = code
        codes = np.array(codes, np.int64)
        used, local = np.unique(codes, return_inverse=True)
        counts = np.array([self.ends[c + 1] - self.ends[c] for c in used.tolist()], np.int64)
        flat = np.array([x for c in used.tolist() for x in self.merged[self.ends[c] : self.ends[c + 1]]], np.uint32)
        ids = gathered(flat, (np.cumsum(counts) - counts)[local], counts[local])
        per_text = np.bincount(text, counts[local], len(texts)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_text)])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens, one after the other."""
        return gathered(self.bytes, self.places[ids], self.lengths[ids])


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Slices of ``values`` put one after the other."""
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])]


@cache
def _codec(name: str) -> Codec:
    return Codec(SparkFiles.get(name))


def _shipped(df: DataFrame, ranks_path: str) -> str:
    """Send the rank file to every executor; its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A large binary column over one buffer, cut at ``ends``."""
    places = np.ascontiguousarray(ends, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, ids and token_ends for every row of ``docs``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.  ``token_ends`` holds, in
    the same form, the byte of the UTF-8 text at which each token ends.
    """
    name = _shipped(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for at, to in blocks(offsets):
                texts = [t or "" for t in batch["text"].slice(at, to - at).to_pylist()]
                ids, ends = codec.encode(texts)
                grown = np.concatenate([[0], np.cumsum(codec.lengths[ids])])
                token_ends = grown[1:] - np.repeat(grown[ends[:-1]], np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, to - at), pa.array(np.diff(ends)), _binary(ids.astype("<u4"), ends * 4),
                     _binary(token_ends.astype("<u4"), ends * 4)], ["doc_id", "n_tokens", "ids", "token_ends"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary, token_ends binary"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the decoded bytes as ``decoded``."""
    name = _shipped(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            column = batch["ids"].cast(pa.large_binary()).fill_null(b"")
            ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            for at, to in blocks(ends - ends[0]):
                ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[at] : ends[to]].view("<u4")
                grown = np.concatenate([[0], np.cumsum(codec.lengths[ids])])
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_tokens"], part["ids"], _binary(codec.decode(ids), grown[(ends[at : to + 1] - ends[at]) // 4])],
                                                 ["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
