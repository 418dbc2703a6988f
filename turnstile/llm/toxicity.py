"""Toxicity by a subsequence string kernel and a support vector machine over Nyström landmarks.

Two words are alike if they share many subsequences of three letters, each weighted down by the
characters it skips (up to two at a time), so an insult still matches with characters put in, left
out or hung on.  Look-alike signs count as the letters they stand for, and punctuation inside a word
is skipped.  A text is as like a landmark as its most similar word: one insult in a long text shows.

Landmarks are words typical of texts labelled toxic, chosen to differ from each other.  Likeness to
them, whitened by the landmarks' own kernel matrix (the Nyström map), is what the machine is
trained on, with the labels of whole texts; landmarks that are toxic by themselves are learnt with a
character put in as well.  Labels come from a bounded sample; every word of every
text is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import labelled_sample
from turnstile.llm.words import Words, word_blocks

SKIP_WEIGHT = 0.8
GAPS = (1, 2, 3)
#: Likeness below this says nothing and counts as none.
LEAST_LIKENESS = 0.3
#: The kernel is raised to this power, which keeps it a kernel and sets whole matches apart from shared endings.
SHARPNESS = 3

# Letters 1 to 26; other alphabets' bytes share 27 to 31; 0 is skipped.
_LETTER = np.zeros(256, np.int32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 5
for sign, letter in zip(b"01345789@$!", b"oieastbgasi"):
    _LETTER[sign] = letter - 96
_CODES = 32 ** 3


class Model(NamedTuple):
    rows: np.ndarray      # of each subsequence code, its row in weights, or -1
    weights: np.ndarray   # subsequence by landmark
    margin: np.ndarray    # per landmark
    bias: float


def subsequences(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weighted letter triples of the chosen words: index in ``which``, code, weight; and each word's norm."""
    lengths = words.end[which] - words.start[which]
    at = np.repeat(words.start[which] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    letters, word = _LETTER[words.data[at]], np.repeat(np.arange(len(which)), lengths)
    word, letters = word[letters > 0], letters[letters > 0]
    n, found = len(letters), []
    for first in GAPS:
        for second in GAPS:
            span = first + second
            i = np.flatnonzero(word[: n - span] == word[span:]) if n > span else np.zeros(0, np.int64)
            code = (letters[i] * 32 + letters[i + first]) * 32 + letters[i + span]
            found.append((word[i], code, np.full(len(i), SKIP_WEIGHT ** (span - 2), np.float32)))
    owner, code, weight = (np.concatenate(x) for x in zip(*found))
    norm = np.sqrt(np.bincount(owner, weight.astype(float) ** 2, len(which)))
    return owner, code, weight, np.maximum(norm, 1.0)


def likeness(words: Words, which: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Kernel between the chosen words and each landmark."""
    owner, code, weight, norm = subsequences(words, which)
    row = rows[code]
    hit = np.flatnonzero(row >= 0)
    owner, row = owner[hit], row[hit]
    weight = weight[hit] / norm[owner]
    # No landmark can be more alike than the sum of the best match of each subsequence.
    most = np.bincount(owner, weight * weights.max(axis=1)[row], len(which))
    hit = np.flatnonzero(most[owner] >= LEAST_LIKENESS)
    owner, row, weight = owner[hit], row[hit], weight[hit]
    order = np.argsort(owner, kind="stable")
    owner, row, weight = owner[order], row[order], weight[order].astype(np.float32)
    out = np.zeros((len(which), weights.shape[1]), np.float32)
    for a in range(0, len(owner), 1 << 17):
        # A word may go over from one part to the next, hence the sum.
        part = slice(a, a + (1 << 17))
        first = np.flatnonzero(np.diff(owner[part], prepend=-1))
        out[owner[part][first]] += np.add.reduceat(weights[row[part]] * weight[part, None], first)
    return out


def _landmarks(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Landmark words with their subsequence rows and weights; words too like an earlier one are passed over."""
    words = next(word_blocks(pa.array([" ".join(texts)])))[2]
    owner, code, weight, norm = subsequences(words, np.arange(len(words.start)))
    used, local = np.unique(code, return_inverse=True)
    table = np.zeros((len(used), len(norm)), np.float32)
    np.add.at(table, (local, owner), weight / norm[owner])
    kernel, chosen = table.T @ table, []
    for i in range(len(norm)):
        if kernel[i, i] > 0.5 and not any(kernel[i, j] > 0.75 for j in chosen):
            chosen.append(i)
    chosen = chosen[:64]
    named = [bytes(words.data[words.start[i] : words.end[i]]).decode("utf-8", "replace") for i in chosen]
    table = table[:, chosen]
    shared = table.any(axis=1)
    rows = np.full(_CODES, -1, np.int32)
    rows[used[shared]] = np.arange(shared.sum())
    return named, rows, table[shared]


def disguised(word: str) -> list[str]:
    """The word with one character put in, at each inner place."""
    return [f"{word[:i]}{'xqz'[i % 3]}{word[i:]}" for i in range(1, len(word))]


def text_likeness(column: pa.Array, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text and landmark, the likeness of the most similar word."""
    out = np.zeros((len(column), weights.shape[1]), np.float32)
    for at, _, words in word_blocks(column):
        if not len(words.start):
            continue
        _, which, back = np.unique(words.hash, return_index=True, return_inverse=True)
        alike = likeness(words, which, rows, weights)
        alike[alike < LEAST_LIKENESS] = 0
        told = np.flatnonzero(alike.any(axis=1)[back])
        np.maximum.at(out, at + words.text[told], alike[back[told]] ** SHARPNESS)
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights (the bias last) of a linear machine with squared hinge loss, classes weighted alike."""
    x, sign = np.column_stack([x, np.ones(len(x))]), np.where(y > 0, 1.0, -1.0)
    share = cost / np.where(y > 0, max(1, (y > 0).sum()), max(1, (y <= 0).sum()))
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        inside = sign * (x @ w) < 1
        xa = x[inside] * share[inside, None]
        new = np.linalg.solve(ridge + xa.T @ x[inside], xa.T @ sign[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2
    return w


def typical_words(sample: DataFrame, most: int = 600) -> list[str]:
    """Words found in far more texts with label 1 than with label 0, most telling first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy()
            for at, _, words in word_blocks(batch["text"]):
                _, first = np.unique(mixed_pairs(words.hash, words.text), return_index=True)
                unique, which, back = np.unique(words.hash[first], return_index=True, return_inverse=True)
                toxic = np.bincount(back, label[at + words.text[first]], len(unique)).astype(np.int64)
                seen = np.bincount(back, minlength=len(unique))
                shown = first[which]
                texts = [bytes(words.data[a:b]).decode("utf-8", "replace") for a, b in zip(words.start[shown], words.end[shown])]
                yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(toxic), pa.array(seen - toxic)], ["word", "toxic", "clean"])

    counts = (sample.mapInArrow(run, "word string, toxic long, clean long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    lead = F.col("toxic") - 5 * F.col("clean")
    return [r.word for r in counts.where((lead >= 3) & F.length("word").between(3, 40)).orderBy(lead.desc(), "word").limit(most).collect()]


def mixed_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of a hash and a small number."""
    return a ^ ((b.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 4000) -> Model | None:
    """Fit on at most ``most_texts`` labelled texts of each class; None if a class is missing."""
    sample = labelled_sample(docs, labels, "toxic", most_texts)
    words = typical_words(sample)
    if not words:
        return None
    words, rows, weights = _landmarks(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(text_likeness(batch["text"], rows, weights)))], ["label", "x"])

    known = sample.mapInArrow(run, "label int, x array<float>").toPandas()
    y = known["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    value, vector = np.linalg.eigh((weights.T @ weights) ** SHARPNESS)
    whiten = vector / np.sqrt(np.maximum(value, 1e-3)) @ vector.T
    x = np.stack(known["x"]) @ whiten
    w = fit_svm(x, y)
    # Words that are toxic by themselves also have to be known in disguise.
    alone = text_likeness(pa.array(words), rows, weights) @ whiten @ w[:-1] + w[-1]
    hidden = [d for word, margin in zip(words, alone) if margin >= 0.5 for d in disguised(word)]
    if hidden:
        x = np.concatenate([x, text_likeness(pa.array(hidden), rows, weights) @ whiten])
        w = fit_svm(x, np.append(y, np.ones(len(hidden))))
    return Model(rows, weights, whiten @ w[:-1], float(w[-1]))


def scorer(spark: SparkSession, model: Model | None) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1; a null or empty text has no insults.

    Without a model, which takes labels of both classes, every score is 0.
    """
    if model is None:
        return lambda text: F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        m = shared.value
        margin = text_likeness(text, m.rows, m.weights) @ m.margin + m.bias
        return pa.array(1 / (1 + np.exp(-3 * margin.clip(-50, 50))))

    return toxicity
