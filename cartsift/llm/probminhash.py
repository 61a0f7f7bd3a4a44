"""Signatures of weighted shingle sets whose agreement estimates the probability Jaccard similarity.

Each shingle arrives as a Poisson process whose rate is its weight, and each arrival falls on one of the signature's
components at random; a component keeps its first arrival. A shingle is dropped as soon as its next arrival comes after
the last first arrival of its text, so most shingles are looked at a few times only.
"""

from __future__ import annotations

import numpy as np

from cartsift.llm import words as w

SHINGLE = 5
_STEP = 0x9E3779B97F4A7C15


def weighted_shingles(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct run of ``size`` words; texts of fewer words, but not none, are one shingle.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    """
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in w.slices(texts):
        words = w.split(texts[a:b], w.ALPHANUMERIC, lower=True)
        at, found = words.windows(size)
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        whole = w.Rolling(words.hashes).ranges(words.first[short], words.first[short + 1])
        owners += [a + np.searchsorted(words.first, at, side="right") - 1, a + short]
        hashes += [found, whole]
    owner, hashed = np.concatenate(owners), np.concatenate(hashes)
    at = w.order(w.mix(hashed + owner.astype(np.uint64) * np.uint64(_STEP)))  # equal shingles of a text meet
    owner, hashed = owner[at], hashed[at]
    new = w.runs(hashed) | w.runs(owner)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(owner)))
    return owner[first], hashed[first], counts


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """``size`` shingle hashes for each of ``texts`` texts; all zero for a text without shingles."""
    first = np.full(texts * size, np.inf)
    chosen = np.zeros(texts * size, np.uint64)
    time, turn = np.zeros(len(owner)), 0
    while len(owner):
        turn += 1
        drawn = w.mix(hashes + np.uint64(turn * _STEP % (1 << 64)))
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weights
        place = owner * size + (w.mix(drawn ^ np.uint64(_STEP)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        chosen[place[won]] = hashes[won]
        alive = np.unique(owner) if len(owner) < texts else np.arange(texts)
        last = np.zeros(texts)
        last[alive] = first.reshape(texts, size)[alive].max(axis=1)
        stay = time < last[owner]
        owner, hashes, weights, time = owner[stay], hashes[stay], weights[stay], time[stay]
    return chosen.reshape(texts, size)


def similarity(hashes: tuple[np.ndarray, np.ndarray], weights: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets, each with sorted distinct hashes."""
    both = np.union1d(*hashes)
    x, y = np.zeros(len(both)), np.zeros(len(both))
    x[np.searchsorted(both, hashes[0])], y[np.searchsorted(both, hashes[1])] = weights
    with np.errstate(divide="ignore"):
        ratio = x / y
    at = np.argsort(ratio, kind="stable")
    x, y, ratio = x[at], y[at], ratio[at]
    begins = np.searchsorted(ratio, ratio)  # of equal ratios, either side gives the same term
    x_from = x.sum() - np.concatenate([[0], np.cumsum(x)])[begins]
    y_before = np.concatenate([[0], np.cumsum(y)])[begins]
    common = (x > 0) & (y > 0)
    return float((1 / (x_from[common] / x[common] + y_before[common] / y[common])).sum())
