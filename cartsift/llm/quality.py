"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own features, those of its neighbours, and the states beside it. The marginal
probabilities of the lines, from forward and backward products, are averaged by length and calibrated to a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.llm import words as w

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 2000
STEPS = 100
_UPPER, _DIGIT, _SYMBOL, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x41:0x5B] = _UPPER
_KIND[0x30:0x3A] = _DIGIT
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = _SYMBOL


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, length and text of every line that has words."""
    features, sizes, owners = [np.zeros((0, 13))], [np.zeros(0)], [np.zeros(0, np.int64)]
    for a, b in w.slices(texts):
        words = w.split(texts[a:b])
        if not len(words.starts):
            continue
        breaks = words.data == 0x0A
        breaks[words.begins[1:] - 1] = True
        before = np.cumsum(breaks)
        word_line = before[words.starts]
        first = np.flatnonzero(w.runs(word_line))
        line = np.cumsum(w.runs(word_line)) - 1
        n = np.diff(np.append(first, len(word_line)))
        size = (words.ends - words.starts).astype(float)
        kinds = np.bincount(before * 4 + _KIND[words.data], minlength=4 * (before[-1] + 1)).reshape(-1, 4)[word_line[first]]
        again = np.zeros(len(line))
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
        length = np.bincount(line, weights=size)
        owner = np.searchsorted(words.first, first, side="right") - 1
        own = np.stack([kinds[:, _UPPER] / length, kinds[:, _DIGIT] / length, np.sqrt(kinds[:, _SYMBOL] / length), np.bincount(line, weights=again) / n, length / n / 10], axis=1)
        same = (owner[1:] == owner[:-1])[:, None]
        around = np.zeros_like(own)
        around[1:] += own[:-1] * same
        around[:-1] += own[1:] * same
        features.append(np.column_stack([own, around / 2, np.log1p(length) / 10, own[:, 2] > 0.2, np.ones(len(own))]))
        sizes.append(length)
        owners.append(a + owner)
    return np.concatenate(features), np.concatenate(sizes), np.concatenate(owners)


def _products(steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Scaled product of each chain's 2 x 2 matrices up to each place, by doubling; ``first``: the chain's first place."""
    steps, reach, here = steps.copy(), 1, np.arange(len(steps))
    while True:
        at = np.flatnonzero(here - reach >= first)
        if not len(at):
            return steps
        one, two = steps[at - reach], steps[at]
        joined = one[:, :, :1] * two[:, :1, :] + one[:, :, 1:] * two[:, 1:, :]
        steps[at] = joined / joined.sum(axis=(1, 2), keepdims=True)
        reach *= 2


def _marginals(logits: np.ndarray, moves: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each line is good; the same for each pair of neighbours' states, and the pairs' second lines."""
    good = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    own = np.stack([1 - good, good], axis=1)
    new = w.runs(owner)
    steps = np.where(new[:, None, None], 1.0, moves) * own[:, None, :]
    here = np.arange(len(owner))
    first = np.maximum.accumulate(np.where(new, here, 0))
    last = len(owner) - 1 - np.maximum.accumulate(np.where(w.runs(owner[::-1]), here, 0))[::-1]
    ahead = _products(steps, first).sum(axis=1)
    # products after each place, on the reversed chain with transposed matrices
    after = np.ones((len(owner), 2))
    turned = _products(steps[::-1].transpose(0, 2, 1), (len(owner) - 1 - last)[::-1])[::-1]
    inner = np.flatnonzero(~new)
    after[inner - 1] = turned[inner].sum(axis=1)
    after /= after.sum(axis=1, keepdims=True)
    both = ahead * after
    pairs = ahead[inner - 1][:, :, None] * steps[inner] * after[inner][:, None, :]
    return both[:, 1] / both.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True), inner


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, log weights of state pairs, and slope and offset of the calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def share(self, features: np.ndarray, sizes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Length-weighted mean probability of good lines; one half for a text without lines."""
        if not len(owner):
            return np.full(texts, 0.5)
        good, _, _ = _marginals(features @ self.weights, np.exp(self.moves), owner)
        total = np.bincount(owner, weights=sizes, minlength=texts)
        return np.where(total > 0, np.bincount(owner, weights=sizes * good, minlength=texts) / np.maximum(total, 1), 0.5)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        share = self.share(*line_features(texts), len(texts))
        return 1 / (1 + np.exp(-(self.slope * (share - 0.5) + self.offset)))


def _adam(start: np.ndarray, gradient, rate: float, steps: int = STEPS) -> np.ndarray:
    """Minimise by gradient steps with adapted sizes."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * m / (1 - 0.9**i) / (np.sqrt(v / (1 - 0.999**i)) + 1e-8)
    return x


def fit_lines(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Fit on whole texts; each line starts out with its document's label (1 good, 0 bad)."""
    features, sizes, owner = line_features(texts)
    labels = np.asarray(labels, float)
    d = features.shape[1]
    if not len(owner) or labels.min() == labels.max():
        return QualityModel(np.zeros(d), np.zeros((2, 2)), 1.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    state = labels[owner].astype(int)
    per_line = 1 / np.bincount(owner)[owner]  # a long document counts as much as a short one

    def gradient(x: np.ndarray) -> np.ndarray:
        good, pairs, second = _marginals(features @ x[:d], np.exp(x[d:].reshape(2, 2)), owner)
        moved = np.zeros((len(second), 2, 2))
        moved[np.arange(len(second)), state[second - 1], state[second]] = 1
        of_moves = ((pairs - moved) * per_line[second][:, None, None]).sum(axis=0).ravel()
        return np.concatenate([features.T @ ((good - state) * per_line), of_moves]) / len(labels) + 1e-4 * x

    x = _adam(np.zeros(d + 4), gradient, 0.2)
    model = QualityModel(x[:d], x[d:].reshape(2, 2), 1.0, 0.0)
    share = model.share(features, sizes, owner, len(labels)) - 0.5

    def calibration(x: np.ndarray) -> np.ndarray:
        off = 1 / (1 + np.exp(-(x[0] * share + x[1]))) - labels
        return np.array([(off * share).mean(), off.mean()]) + 1e-4 * x

    slope, offset = _adam(np.array([4.0, 0.0]), calibration, 0.2)
    return QualityModel(model.weights, model.moves, float(slope), float(offset))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids. Null ids and labels are left out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, "id").orderBy("id", "text").toArrow()
    return fit_lines(rows["text"].cast(pa.binary()).to_pylist(), rows["label"].to_numpy() if rows.num_rows else np.zeros(1))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` and ``score_col``: how likely each whole text is good, from 0 to 1.

    A text without words, null included, gets the score of a text whose lines are undecided. A column named like
    ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t.encode() if t else b"" for t in texts]))

    return docs.withColumn(score_col, score(F.col(text_col)))
