"""Chat formatting by columnar byte assembly.

A conversation becomes one string of turns,

    ### role: text</turn>

with a line break after each.  A backslash before a character takes it literally: texts get one
before every backslash and before each start of a control string, roles also before every colon, so
the original turns can always be read back.  Texts of assistant turns are under the loss mask.

All turns of an Arrow batch are put together at once: segment lengths give cumulative offsets, and
every byte is copied to its place in one buffer that becomes the output column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import text_bytes

HEAD, COLON, TAIL = b"### ", b": ", b"</turn>\n"
_MARKS = (b"###", b"</turn>")
_BACKSLASH = 0x5C


def _found(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Whether ``mark`` stands at each byte."""
    out = np.zeros(len(data), bool)
    if len(data) >= len(mark):
        n = len(data) - len(mark) + 1
        at = np.flatnonzero(data[:n] == mark[0])
        for i in range(1, len(mark)):
            at = at[data[at + i] == mark[i]]
        out[at] = True
    return out


def escaped(data: np.ndarray, offsets: np.ndarray, also: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Texts with backslashes put in, and their new offsets."""
    needs = data == _BACKSLASH
    for mark in _MARKS:
        needs |= _found(data, mark)
    for char in also:
        needs |= data == char
    added = np.cumsum(needs)
    out = np.full(len(data) + int(added[-1] if len(data) else 0), _BACKSLASH, np.uint8)
    out[np.arange(len(data)) + added] = data
    return out, offsets + np.concatenate([[0], added])[offsets]


def assemble(segments: list[tuple[np.ndarray, np.ndarray]], turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Copy segment columns (bytes, offsets) turn by turn into one buffer; each segment's start in it.

    A column with a single segment is repeated for every turn.
    """
    lengths = np.stack([np.broadcast_to(np.diff(offsets), turns) for _, offsets in segments], axis=1)
    ends = np.cumsum(lengths.reshape(-1)).reshape(lengths.shape)
    starts = ends - lengths
    buffer = np.empty(int(ends[-1, -1]) if turns else 0, np.uint8)
    for column, (data, offsets) in enumerate(segments):
        to = starts[:, column]
        if len(offsets) == 2 and turns != 1:
            buffer[to[:, None] + np.arange(len(data))] = data
        else:
            buffer[np.repeat(to - offsets[:-1], lengths[:, column]) + np.arange(len(data))] = data
    return buffer, np.concatenate([starts, ends[:, -1:]], axis=1)


def _fixed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(text, np.uint8), np.array([0, len(text)])


def _lists(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten()


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted``, and ``loss_starts`` and ``loss_ends`` of its loss mask in UTF-8 bytes.

    ``turns`` holds conv_id, turn, role and text.  Turns go by ``turn``, those without one last, ties
    by role and text; repeated rows are repeated turns.  A null role or text counts as empty, and
    rows without conv_id form one conversation.  A conversation is one output row, so its turns have
    to fit in memory.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNull().alias("open"), "turn", text("role"), text("text"))))
    grouped = (turns.groupBy("conv_id").agg(ordered.alias("turns"))
               .select(F.col("conv_id").cast("long"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, roles = _lists(batch["roles"])
            texts = _lists(batch["texts"])[1]
            n = len(roles)
            role_data, role_offsets = text_bytes(roles)
            buffer, starts = assemble([_fixed(HEAD), escaped(role_data, role_offsets, b":"), _fixed(COLON),
                                       escaped(*text_bytes(texts)), _fixed(TAIL)], n)
            places = np.append(starts[:, 0], len(buffer))[bounds]
            spoken = np.array(roles.to_pylist(), object) == "assistant"
            loss = np.concatenate([[0], np.cumsum(spoken)])[bounds].astype(np.int32)
            first = np.repeat(places[:-1], np.diff(bounds))
            spans = [pa.ListArray.from_arrays(pa.array(loss), pa.array((starts[:, i] - first)[spoken])) for i in (3, 4)]
            formatted = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(buffer)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], formatted, *spans], ["conv_id", "formatted", "loss_starts", "loss_ends"])

    return grouped.mapInArrow(run, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>")


def _escapes(data: np.ndarray) -> np.ndarray:
    """Backslashes that act on the next byte: every other one of a row of them."""
    slash = data == _BACKSLASH
    begins = slash.copy()
    begins[1:] &= ~slash[:-1]
    at = np.arange(len(data))
    return slash & ((at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0)


def unescaped(data: np.ndarray) -> bytes:
    return data[~_escapes(data)].tobytes()


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    data = np.frombuffer(formatted.encode(), np.uint8)
    live = np.ones(len(data), bool)
    live[1:] = ~_escapes(data)[:-1]
    ends = np.flatnonzero(_found(data, TAIL) & live)
    starts = np.concatenate([[0], ends[:-1] + len(TAIL)]) if len(ends) else ends
    colons = np.flatnonzero(_found(data, COLON) & live)
    split = colons[np.searchsorted(colons, starts)] if len(ends) else ends
    return [(unescaped(data[a + len(HEAD) : c]).decode(), unescaped(data[c + len(COLON) : b]).decode())
            for a, c, b in zip(starts.tolist(), split.tolist(), ends.tolist())]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read back from the strings and their loss masks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                data = np.frombuffer(row["formatted"].encode(), np.uint8)
                loss = b"".join(unescaped(data[a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"]))
                said = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": hashlib.sha256(said).hexdigest(),
                             "loss_chars": len(loss.decode()), "loss_sha256": hashlib.sha256(loss).hexdigest(),
                             "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
