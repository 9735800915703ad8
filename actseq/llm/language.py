"""Language identification by averaged subword embeddings and a linear softmax.

A text's subwords are its byte n-grams, lower-cased in ASCII, with one blank for every
mark, digit or space. Their hashed embeddings are averaged over the whole text and a
linear layer turns the average into one logit per language. Embeddings and layer are
learned together by stochastic gradient descent. A temperature fitted on rows left out
of the training calibrates the probabilities. Texts less certain than nearly all of those
rows are rejected, as are texts of subwords that are rarer in the training than theirs:
a softmax alone is certain of texts in no language at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actseq.llm.samples import bounded_sample
from actseq.llm.textstats import buffer_of

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (2, 4)
PIECE = 1 << 18
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint32)


def _subwords(data: np.ndarray) -> np.ndarray:
    """Hashed n-grams that start at each byte but the last three; one row per size."""
    folded = _FOLD[data]
    n = max(len(data) - max(SIZES) + 1, 0)
    found = []
    for size in SIZES:
        packed = np.zeros(n, np.uint32)
        for i in range(size):
            packed |= folded[i : i + n] << np.uint32(8 * i)
        packed = (packed + np.uint32(size)) * np.uint32(2654435761)
        found.append((packed >> np.uint32(17)).astype(np.int64))
    return np.stack(found)


#: Blanks around each text, so that its subwords never reach into another text.
_BEFORE, _AFTER = " ", " " * (max(SIZES) - 1)


def _padded(text: str) -> np.ndarray:
    return np.frombuffer(f"{_BEFORE}{text}{_AFTER}".encode(), np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Logits that each subword adds, its embedding times the linear layer; last, how common it is.
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    #: How common subwords are on average, at least, and how much chance adds or takes for a single one.
    common: float = -np.inf
    spread: float = 0.0

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One row of calibrated probabilities per text, and how common its subwords may be."""
        before, after, none = (pa.scalar(s, pa.large_string()) for s in (_BEFORE, _AFTER, ""))
        texts = texts.cast(pa.large_string()).fill_null("")
        data, offsets = buffer_of(pc.binary_join_element_wise(before, texts, after, none))
        sums = np.zeros((len(texts), self.table.shape[1]))
        over = (offsets[1:, None] - np.arange(1, len(_AFTER) + 1)).ravel()  # subwords here would leave their text
        over.sort()
        for at in range(0, len(data), PIECE):
            to = min(at + PIECE, len(data))
            part = np.concatenate([data[at : to + len(_AFTER)], np.full(max(0, to + len(_AFTER) - len(data)), 32, np.uint8)])
            picked = self.table[_subwords(part)].sum(0)
            picked[over[np.searchsorted(over, at) : np.searchsorted(over, to)] - at] = 0
            first, last = np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, to, "left")
            rows = np.flatnonzero(np.diff(np.clip(offsets[first : last + 1], at, to))) + first
            sums[rows] += np.add.reduceat(picked, np.maximum(offsets[rows], at) - at, axis=0)
        count = (np.diff(offsets) - len(_AFTER)) * len(SIZES)
        means = sums / count[:, None]
        logits = (self.bias + means[:, :-1]) / self.temperature
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True), means[:, -1] + self.spread / np.sqrt(count)


def train(
    texts: pd.Series, languages: pd.Series, width: int = 12, epochs: int = 6, rate: float = 4.0, seed: int = 3
) -> LanguageModel:
    """Fit on nine tenths of the rows and calibrate on the rest."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 2), np.float32), np.zeros(1))
    target = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, width))
    layer, bias = rng.normal(0, 0.1, (width, len(names))), np.zeros(len(names))
    order = rng.permutation(len(texts))
    kept, held = order[len(order) // 10 :], order[: len(order) // 10]
    bags = {i: np.unique(_subwords(_padded(texts[i])), return_counts=True) for i in kept}
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(kept):
            index, counts = bags[i]
            weights = counts / counts.sum()
            mean = weights @ embeddings[index]
            odds = np.exp((logits := mean @ layer + bias) - logits.max())
            error = odds / odds.sum()
            error[target[i]] -= 1
            back = layer @ error
            layer -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.01 * error
            embeddings[index] -= step * np.outer(weights, back)
    met = np.ones(BUCKETS)
    for index, counts in bags.values():
        met[index] += counts / counts.sum()  # a long text counts no more than a short one
    rarity = np.log(met / met.sum())
    table = np.column_stack([embeddings @ layer, rarity]).astype(np.float32)
    model = LanguageModel(names, table, bias, spread=3 * float(np.sqrt(np.cov(rarity, aweights=met))))
    if len(held):
        _calibrate(model, pa.array(texts.iloc[held], pa.string()), target[held])
    return model


def _calibrate(model: LanguageModel, texts: pa.Array, target: np.ndarray) -> None:
    """Fit the temperature and the bounds of certainty and commonness that nearly all rows keep."""
    logs = np.log(np.maximum(model.judge(texts)[0], 1e-300))
    doubt = 1 / (len(target) + 2)  # rows that are all right don't prove that no other is wrong

    def loss(temperature: float) -> float:
        scaled = logs / temperature
        top = scaled.max(1, keepdims=True)
        own = (1 - doubt) * scaled[np.arange(len(target)), target] + doubt * scaled.mean(1)
        return float(np.mean(top[:, 0] + np.log(np.exp(scaled - top).sum(1)) - own))

    model.temperature = float(min(np.geomspace(0.01, 10, 90), key=loss))
    chances, common = model.judge(texts)
    even = 1 / len(model.languages)
    model.threshold = even + (float(np.quantile(chances.max(1), 0.001)) - even) / 3
    # Few or uniform rows say little about the rarest text, so five deviations and subwords
    # of six tenths of the usual frequency (half a unit of the logarithm) always pass.
    model.common = min(float(np.quantile(common, 0.001)), float(np.median(common) - max(5 * np.std(common), 0.5)))


def learn(
    labelled: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    sample_rows: int = 4000,
    longest: int = 20_000,
) -> LanguageModel:
    """Learn from a bounded sample of about ``sample_rows`` rows with a text and a language."""
    picked = labelled.select(
        F.col(key).alias("key"), F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")
    ).where("label is not null and text is not null")
    rows = bounded_sample(picked, "key", sample_rows, longest)
    return train(rows["text"], rows["label"])


def identifier(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function of the text: struct<lang, score, accepted>.

    Null texts and texts without a letter get ``und``, the score 0 and are rejected.
    """
    kinds = "struct<lang: string, score: double, accepted: boolean>"

    def identify(texts: pa.Array) -> pa.Array:
        chances, common = model.judge(texts)
        lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
        best = np.array(model.languages, object)[chances.argmax(1)]
        score = np.where(lettered, chances.max(1), 0.0)
        columns = [
            pa.array(np.where(lettered, best, UNKNOWN), pa.string()),
            pa.array(score, pa.float64()),
            pa.array(lettered & (score >= model.threshold) & (common >= model.common)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    return F.arrow_udf(identify, kinds)
