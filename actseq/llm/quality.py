"""Quality classifier: a factorisation machine over words, structure and metadata.

A document's features are its hashed words (each occurrence weighs one over their
number), one level for each structure statistic (such as the share of capitals) and
one for each numeric metadata column. The score is logistic in a bias, a weight per
feature and an inner product of low-rank vectors for each pair of features. The sum
over all pairs takes linear time, because it is half of the squared sum of the
vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actseq.llm.samples import bounded_sample
from actseq.llm.textstats import SPACE, buffer_of, hashed_words, row_slices

BUCKETS = 1 << 16
LEVELS = 24
CLASSES = ["other", "capitals", "digits", "marks", "bars", "line ends", "white space"]
STATISTICS = [*CLASSES[1:], "word length", "distinct words", "repeats of the word before", "words"]


def _byte_class(byte: int) -> int:
    char = chr(byte)
    if byte > 126 or char.islower() or char in ".,;:'\"-()":
        return 0
    if char.isupper():
        return 1
    if char.isdigit():
        return 2
    if char == "|":
        return 4
    if char == "\n":
        return 5
    return 6 if SPACE[byte] else 3


_CLASS = np.array([_byte_class(b) for b in range(256)], np.uint8)


def _levels(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Per row the level of each statistic and metadata column, and the pieces of hashed words."""
    data, offsets = buffer_of(texts)
    kinds, n = _CLASS[data], len(texts)
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    counts = np.array([np.bincount(kinds[a:b], minlength=len(CLASSES)) for a, b in bounds]).reshape(n, len(CLASSES))
    size = np.maximum(np.diff(offsets), 1)
    pieces = list(hashed_words(data, offsets))
    rows = np.concatenate([np.array([], np.int64), *(p[0] for p in pieces)])
    hashes = np.concatenate([np.array([], np.uint64), *(p[1] for p in pieces)])
    words = np.maximum(np.bincount(rows, minlength=n), 1)
    again = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    pairs = np.unique((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=n)
    found = [
        *(np.sqrt(counts[:, 1:].T / size) * LEVELS),
        np.log2(1 + (size - counts[:, 5] - counts[:, 6]) / words) * 4,
        distinct / words * LEVELS,
        np.sqrt(np.bincount(again, minlength=n) / words) * LEVELS,
        np.log2(words),
    ]
    levels = np.clip(np.column_stack(found), 0, LEVELS - 1).astype(np.int64)
    known = np.isfinite(metadata)
    extra = np.clip(np.log2(1 + np.abs(np.where(known, metadata, 0))), 0, LEVELS - 2).astype(np.int64) + 1
    levels = np.column_stack([levels, np.where(known, extra, 0)])
    return levels + BUCKETS + np.arange(levels.shape[1]) * LEVELS, pieces


@dataclass
class FactorisationMachine:
    """Bias, weights and low-rank vectors; the first column of ``table`` holds the weights."""

    bias: float
    table: np.ndarray

    def logits(self, texts: pa.Array, metadata: np.ndarray) -> np.ndarray:
        """One logit per text; ``metadata`` has a row per text, NaN where unknown."""
        parts = [self._part_logits(texts[rows], metadata[rows]) for rows in row_slices(texts)]
        return np.concatenate([np.zeros(0), *parts])

    def _part_logits(self, texts: pa.Array, metadata: np.ndarray) -> np.ndarray:
        levels, pieces = _levels(texts, metadata)
        sums = np.zeros((len(texts), self.table.shape[1]))
        squares = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for rows, hashes, _ in pieces:
            picked = self.table[(hashes % BUCKETS).astype(np.int64)]
            cuts = np.flatnonzero(np.diff(rows, prepend=-1))
            sums[rows[cuts]] += np.add.reduceat(picked, cuts, axis=0)
            squares[rows[cuts]] += np.add.reduceat(np.square(picked[:, 1:]).sum(1), cuts)
            count += np.bincount(rows, minlength=len(texts))
        share = 1 / np.maximum(count, 1)
        fixed = self.table[levels]
        sums = sums * share[:, None] + fixed.sum(1)
        squares = squares * share**2 + np.square(fixed[..., 1:]).sum((1, 2))
        return self.bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(1) - squares) / 2


def train(
    texts: pd.Series,
    metadata: np.ndarray,
    labels: np.ndarray,
    rank: int = 6,
    epochs: int = 8,
    rate: float = 0.1,
    decay: float = 2e-4,
    seed: int = 7,
) -> FactorisationMachine:
    """Fit by stochastic gradient steps with a step size per parameter."""
    rng = np.random.default_rng(seed)
    levels, pieces = _levels(pa.array(texts, pa.string()), metadata)
    order = [np.concatenate([p[i] for p in pieces]) if pieces else np.array([], np.int64) for i in (0, 1)]
    words = np.split((order[1] % BUCKETS).astype(np.int64), np.searchsorted(order[0], np.arange(1, len(texts))))
    table = rng.normal(0, 0.05, (BUCKETS + levels.shape[1] * LEVELS, rank + 1))
    table[:, 0] = 0
    mean = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    bias, seen = float(np.log(mean / (1 - mean))), np.full(table.shape, 1e-2)
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            own, counts = np.unique(words[i], return_counts=True)
            index = np.concatenate([own, levels[i]])
            x = np.concatenate([counts / max(len(words[i]), 1), np.ones(levels.shape[1])])[:, None]
            picked = table[index]
            sums = (picked * x).sum(0)
            logit = bias + sums[0] + (np.square(sums[1:]) - np.square(picked[:, 1:] * x).sum(0)).sum() / 2
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i]
            slope = np.concatenate([x, x * (sums[1:] - picked[:, 1:] * x)], 1) * error + decay * picked
            seen[index] += slope**2
            table[index] = picked - rate * slope / np.sqrt(seen[index])
            bias -= rate * 0.05 * error
    return FactorisationMachine(bias, table.astype(np.float32))


def learn(
    labelled: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata_cols: tuple[str, ...] = ("n_chars",),
    sample_rows: int = 4000,
    longest: int = 20_000,
) -> FactorisationMachine:
    """Learn from a bounded sample of about ``sample_rows`` labelled rows.

    Rows with a null label or text are left out. Without any labelled row every text
    gets the same score of one half.
    """
    picked = labelled.select(
        F.col(key).alias("key"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata_cols)],
    ).where("label is not null and text is not null")
    rows = bounded_sample(picked, "key", sample_rows, longest)
    metadata = rows[[f"m{i}" for i in range(len(metadata_cols))]].to_numpy(float)
    return train(rows["text"], metadata, rows["label"].to_numpy(float))


def scorer(model: FactorisationMachine) -> Callable[..., Column]:
    """A column function of the text and the metadata columns; a score from 0 to 1.

    Null and empty texts are scored by their structure alone; null metadata counts as
    unknown.
    """

    def score(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        known = [m.cast(pa.float64()).to_numpy(zero_copy_only=False) for m in metadata]
        columns = np.column_stack(known) if known else np.empty((len(texts), 0))
        return pa.array(1 / (1 + np.exp(-np.clip(model.logits(texts, columns), -30, 30))), pa.float64())

    return F.arrow_udf(score, "double")
