"""Text quality by a factorisation machine.

Features of a text are its hashed words (square roots of their shares), structure statistics and its
length, the statistics also as steps so that pairs of them can interact.  Besides a weight, every
feature has a short vector, and each pair of features counts by the product of their vectors.  All
pairs together cost linear time: half of (the square of the sum minus the sum of squares).

The machine is trained on a bounded sample of labelled texts; whole texts are scored.  A null text
counts as empty and gets the score of its statistics alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import labelled_sample
from turnstile.llm.words import blocks, split_words, text_bytes

WORD_FEATURES = 1 << 13
STEPS = 12
STATISTICS = 16
FEATURES = WORD_FEATURES + STATISTICS * (STEPS + 1) + 1
RANK = 8


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _statistics(data: np.ndarray, offsets: np.ndarray, words) -> np.ndarray:
    """Per text, numbers from 0 to 1 on its make-up."""
    n, sizes = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    of_byte = np.zeros((256, 11), bool)
    for column, chars in enumerate([range(97, 123), range(65, 91), range(48, 58), range(128, 256), (32,), (10,), b".,;:", b"!?",
                                    b"#$%&*@^~+=", b"|<>{}[]\\/_", b"\"'()-"]):
        of_byte[list(chars), column] = True
    ends = offsets[1:], offsets[:-1]
    shares = []
    for column in of_byte.T:
        so_far = np.concatenate([[0], np.cumsum(column[data])])
        shares.append((so_far[ends[0]] - so_far[ends[1]]) / sizes)
    count = np.bincount(words.text, minlength=n)
    least = np.maximum(count, 1)
    length = np.bincount(words.text, words.end - words.start, n) / least
    distinct = _distinct(words, n)
    upper = shares[1] / np.maximum(shares[0] + shares[1], 1e-9)
    return np.clip(np.column_stack([*shares, upper, length / 20, distinct / least, np.log1p(count) / 12, np.log1p(np.diff(offsets)) / 16]), 0, 1)


def _distinct(words, n: int) -> np.ndarray:
    pair = np.sort(words.hash & np.uint64(0xFFFFFFFFFF) | (words.text.astype(np.uint64) << np.uint64(40)))
    new = np.flatnonzero(np.diff(pair, prepend=np.uint64(1 << 63)))
    return np.bincount((pair[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse features, block by block: first row, row past the last, and each entry's text, feature and value."""
    data, offsets = text_bytes(column)
    for at, to in blocks(offsets):
        part, ends = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        words, n = split_words(part, ends), to - at
        code, times = np.unique(words.text * WORD_FEATURES + (words.hash % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
        text, word = code // WORD_FEATURES, code % WORD_FEATURES
        value = np.sqrt(times / np.maximum(np.bincount(words.text, minlength=n), 1)[text])
        statistics = _statistics(part, ends, words)
        row, column_ = np.indices(statistics.shape)
        step = np.minimum((np.sqrt(statistics) * STEPS).astype(np.int64), STEPS - 1)
        first = WORD_FEATURES
        yield at, to, np.concatenate([text, row.ravel(), row.ravel()]), np.concatenate(
            [word, (first + column_ * STEPS + step).ravel(), (first + STATISTICS * STEPS + column_).ravel()]), np.concatenate(
            [value, np.full(row.size, 0.25), statistics.ravel()]).astype(np.float32)


def _sums(model: Model, text: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's output before the logistic function, and the sum of its vectors.  ``text`` is in order."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    vectors = model.vectors[feature] * value[:, None]
    total, squares = np.zeros((n, RANK), np.float32), np.zeros(n)
    line = np.bincount(text, model.weights[feature] * value, n)
    if len(first):
        total[text[first]] = np.add.reduceat(vectors, first)
        squares[text[first]] = np.add.reduceat((vectors ** 2).sum(1), first)
    return model.bias + line + 0.5 * ((total ** 2).sum(1) - squares), total


def _in_order(text, feature, value):
    order = np.argsort(text, kind="stable")
    return text[order], feature[order], value[order]


def predict(model: Model, column: pa.Array) -> np.ndarray:
    out = np.empty(len(column))
    for at, to, *entries in features(column):
        out[at:to] = _sums(model, *_in_order(*entries), to - at)[0]
    return 1 / (1 + np.exp(-out.clip(-50, 50)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, steps: int = 240, rate: float = 0.02, seed: int = 7) -> Model:
    """Logistic loss, batches of 256, step sizes by Adam; few texts are gone over more often."""
    rng = np.random.default_rng(seed)
    both = np.column_stack([np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK))]).astype(np.float32)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    mean, spread, step = np.zeros_like(both), np.zeros_like(both), 0
    for _ in range(-(-steps // -(-len(y) // 256))):
        order = rng.permutation(len(y))
        for a in range(0, len(y), 256):
            rows = order[a : a + 256]
            text = np.repeat(np.arange(len(rows)), [len(texts[r][0]) for r in rows])
            feature = np.concatenate([texts[r][0] for r in rows]).astype(np.int64)
            value = np.concatenate([texts[r][1] for r in rows])
            out, total = _sums(Model(bias, both[:, 0], both[:, 1:]), text, feature, value, len(rows))
            error = ((1 / (1 + np.exp(-out.clip(-50, 50))) - y[rows]) / len(rows)).astype(np.float32)
            push = (error[text] * value)[:, None]
            slope = np.column_stack([push, push * (total[text] - both[feature, 1:] * value[:, None])])
            gradient = np.stack([np.bincount(feature, c, FEATURES) for c in slope.T], axis=1).astype(np.float32) + 1e-5 * both
            step += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient ** 2 - spread)
            both -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
            bias -= rate * float(error.sum())
    return Model(bias, both[:, 0].copy(), both[:, 1:].copy())


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 6000) -> Model | None:
    """Fit on at most ``most_texts`` labelled texts; None if there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, *entries in features(batch["text"]):
                text, feature, value = _in_order(*entries)
                ends = np.searchsorted(text, np.arange(to - at + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (feature.astype(np.int32), value)]
                yield pa.RecordBatch.from_arrays([batch["label"].slice(at, to - at), *lists], ["label", "feature", "value"])

    sample = labelled_sample(docs, labels, "quality", most_texts, per_class=False)
    known = sample.mapInArrow(run, "label int, feature array<int>, value array<float>").toPandas()
    if not len(known):
        return None
    return fit(list(zip(known["feature"], known["value"])), known["label"].to_numpy(float))


def scorer(spark: SparkSession, model: Model | None) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1 (higher: better).  Without a model it is 0.5."""
    if model is None:
        return lambda text: F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(text: pa.Array) -> pa.Array:
        return pa.array(predict(shared.value, text))

    return quality
