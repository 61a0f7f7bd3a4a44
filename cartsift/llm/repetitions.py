"""Periodic runs of words inside texts, found by block convolution.

A run is a maximal stretch of words that repeats itself with some period. At every dyadic scale, a text is cut into
blocks; the squared differences between a block and all places of the words that follow it come from one convolution, a
number-theoretic transform over integers, so they are exact. Where they are zero the block occurs again, and the
distance is a period to try: the match is extended word by word to both sides. A run of at least three periods holds a
whole block of its scale and the block's next occurrence, so none is missed.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.llm import words as w

#: Words of a run at least, and periods of a run at least.
LEAST, PERIODS = 24, 3
#: Words of the smallest blocks; a run of ``LEAST`` words holds one and its next occurrence.
SMALLEST = 8
#: A prime below 2**31 with roots of unity for transforms of up to 2**27 words, and a generator of its group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
_P = np.uint64(PRIME)
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half`` - 1 of a root of unity of order ``2 * half``, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers[:, None]


@cache
def _negated(size: int) -> np.ndarray:
    """Where a transform of ``size`` holds frequency -k, for each place that holds k."""
    k = np.arange(size)
    order = np.zeros(size, np.int64)
    for bit in range(size.bit_length() - 1):
        order = order << 1 | (k >> bit) & 1
    return order[-order % size]


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


def _sum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    total = x + y
    return np.minimum(total, total - _P)  # the difference wraps round where the sum is below the prime


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column; its frequencies are in bit-reversed order."""
    size, n = columns.shape
    half = size // 2
    while half:
        x = columns.reshape(-1, 2, half, n)
        columns = np.stack([_sum(x[:, 0], x[:, 1]), _reduced((x[:, 0] + (_P - x[:, 1])) * _roots(half, False))], axis=1)
        half //= 2
    return columns.reshape(size, n)


def restored(columns: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    size, n = columns.shape
    half = 1
    while half < size:
        x = columns.reshape(-1, 2, half, n)
        other = _reduced(x[:, 1] * _roots(half, True))
        columns = np.stack([_sum(x[:, 0], other), _sum(x[:, 0], _P - other)], axis=1)
        half *= 2
    return _reduced(columns.reshape(size, n) * np.uint64(pow(size, -1, PRIME)))


def recurrences(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the aligned blocks of ``block`` words that occur again, and at which distance, by distance and start.

    Distances are ``block`` to ``2 * block``, and for the smallest blocks 1 to ``2 * block``.
    """
    n = -(-len(hashes) // block)
    # small numbers stand for words, such that no sum over a block reaches the prime
    values = np.zeros((n + 2) * block, np.int64)
    values[: len(hashes)] = (hashes & np.uint64((1 << (30 - block.bit_length() + 1) // 2) - 1)).astype(np.int64)
    padded = np.zeros((2 * block, n + 2), np.uint64)
    padded[:block] = values.reshape(n + 2, block).T
    frequencies = transform(padded)
    own = frequencies[_negated(2 * block), :n]
    squares = np.concatenate([[0], np.cumsum(values * values)])
    starts = np.arange(n) * block
    found = []
    for skipped in (0, 1) if block == SMALLEST else (1,):
        following = frequencies[:, skipped : n + skipped].copy()
        second = frequencies[:, skipped + 1 : n + skipped + 1]
        following[:block] = _sum(following[:block], second[:block])  # even frequencies
        following[block:] = _sum(following[block:], _P - second[block:])  # odd ones: a shift by half turns their sign
        products = restored(_reduced(own * following))[: block + 1].astype(np.int64)
        places = np.minimum(starts + skipped * block + np.arange(block + 1)[:, None], len(values) - block)
        differences = squares[starts + block] - squares[starts] + squares[places + block] - squares[places] - 2 * products
        distance, at = np.nonzero(differences == 0)
        distance += skipped * block
        inside = (distance > 0) & (at * block + distance + block <= len(hashes))
        found.append((at[inside] * block, distance[inside]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _matching(hashes: np.ndarray, start: int, distance: int, step: int) -> int:
    """Number of words from ``start`` on, forwards or backwards, that equal the word at ``distance`` behind them."""
    done, size = 0, 32
    while True:
        a = start + done if step > 0 else max(0, start - done - size + 1)
        b = min(a + size, len(hashes) - distance) if step > 0 else start - done + 1
        if b <= a:
            return done
        differ = np.flatnonzero(hashes[a:b] != hashes[a + distance : b + distance])
        if len(differ):
            return done + int(differ[0] if step > 0 else b - a - 1 - differ[-1])
        done, size = done + b - a, 2 * size


def runs(hashes: np.ndarray, longest: list[int]) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of all runs in texts that lie end to end, the longest first, with a word that
    occurs nowhere else after each; ``longest`` has their numbers of words."""
    ends = np.cumsum(np.array(longest, np.int64) + 1)
    covered = np.zeros(len(hashes), np.int64)  # how far a known run reaches that holds the word
    found: dict[tuple[int, int], int] = {}
    block = SMALLEST
    while True:
        texts = int(np.searchsorted(-np.array(longest), -max(LEAST, PERIODS * block), side="right"))
        if not texts:
            return [(a, b, period) for (a, b), period in found.items()]
        starts, distances = recurrences(hashes[: ends[texts - 1]], block)
        known = covered[starts] >= starts + distances + block
        starts, distances = starts[~known], distances[~known]
        last = (0, 0)
        later = []
        for start, distance in zip(starts.tolist(), distances.tolist()):
            if last[0] == distance and start < last[1] or covered[start] >= start + distance + block:
                continue
            ahead = _matching(hashes, start, distance, 1)
            if not ahead:
                continue
            a = start + 1 - _matching(hashes, start, distance, -1)
            last = (distance, start + ahead)
            b = start + ahead + distance
            if b - a >= max(LEAST, PERIODS * distance):
                found.setdefault((a, b), distance)
                if distance <= block:  # a block that holds a whole period only recurs at its multiples
                    covered[a:b] = np.maximum(covered[a:b], b)
                else:
                    later.append((a, b))
        for a, b in later:
            covered[a:b] = np.maximum(covered[a:b], b)
        block *= 2


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of words in each whole text, and the text with each run cut down to its first period.

    Words are runs of anything but ASCII white space, numbered from 0. A run is a stretch whose words equal those one
    period later, has its smallest such period, ``LEAST`` words and ``PERIODS`` periods at least, and can't be extended.
    Returns for every row ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and ``period``, in this order) and
    ``text``: the words left, joined by one space. Other columns are dropped. A null text has no words and gives an
    empty text; rows may repeat; an empty table gives no rows.
    """

    def look(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            counts, places, left = [], [], []
            for a, b in w.slices(texts):
                words = w.split(texts[a:b])
                order = np.argsort(-words.counts, kind="stable")
                sizes = words.counts[order].tolist()
                begins = np.cumsum([0] + [n + 1 for n in sizes])
                hashes = w.mix(np.arange(begins[-1], dtype=np.uint64))  # stays where texts end
                for i, begin, n in zip(order.tolist(), begins.tolist(), sizes):
                    hashes[begin : begin + n] = words.hashes[words.first[i] : words.first[i + 1]]
                own: list[list[tuple[int, int, int]]] = [[] for _ in range(b - a)]
                for start, end, period in runs(hashes, sizes):
                    k = int(np.searchsorted(begins, start, side="right")) - 1
                    own[order[k]].append((start - int(begins[k]), end - start, period))
                counts.append(words.counts)
                places += [sorted(o) for o in own]
                for text, its in zip(texts[a:b], own):
                    kept = text.split()  # at the same white space
                    if its:
                        keep = np.ones(len(kept), bool)
                        for start, length, period in its:
                            keep[start + period : start + length] = False
                        kept = [kept[i] for i in np.flatnonzero(keep).tolist()]
                    left.append(b" ".join(kept))
            flat = np.array([r for p in places for r in p], np.int64).reshape(-1, 3)
            items = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(p) for p in places]), pa.int32()), items)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), lists, pa.array(left, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "runs", "text"],
            )

    source = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col))
    return source.mapInArrow(look, f"`{id_col}` long, n_words long, runs {_RUNS}, text string")
