"""Vectorised tokenising and hashing of UTF-8 texts with numpy, for use inside Spark tasks.

Texts are handled in slices of about ``SLICE`` bytes: the texts of a slice are joined with one space after
each, so that no word crosses a text, and every step is a numpy operation over the slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_returns = False
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: ``[^\x20\x09-\x0D]+``: runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``: digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64; kept and grown by doubling."""
    global _powers
    up, down = _powers
    while len(up) <= n:
        k = len(up)
        up = np.concatenate([up, up * np.uint64(pow(_BASE, k, 1 << 64))])
        down = np.concatenate([down, down * np.uint64(pow(_INVERSE, k, 1 << 64))])
    _powers = up, down
    return up, down


def return_memory() -> None:
    """Let this worker give large arrays back to the system as soon as they are freed, where its C library can."""
    global _returns
    if _returns:
        return
    _returns = True
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)
    if mallopt:
        mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD
    pa.set_memory_pool(pa.system_memory_pool())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


class Rolling:
    """Rabin-Karp hashes modulo 2**64 of any ranges of a sequence, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each run of ``size`` neighbours, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n]) if n else np.zeros(0, np.uint64)


def byte_rolling(data: np.ndarray) -> Rolling:
    return Rolling(_BYTES[data])


def slices(texts: list[bytes], limit: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` bytes; a longer text is a slice of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with one space after each, and where each begins, with the end last."""
    return_memory()
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    return data, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)


@dataclass
class Words:
    """The words of some texts: place in ``data``, hash, and the first word of each text (the end last)."""

    data: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words that lie in one text."""
        hashes = Rolling(self.hashes).windows(size)
        fits = np.repeat(self.first[1:], self.counts)[: len(hashes)] >= np.arange(len(hashes)) + size
        at = np.flatnonzero(fits)
        return at, hashes[at]


def split(texts: list[bytes], kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words of one slice of texts; ``kind`` marks the bytes that words are made of."""
    data, begins = joined(texts)
    if lower:
        data = _LOWER[data]
    inside = kind[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # a text ends with a space, so edges come in pairs
    starts, ends = edges[::2], edges[1::2]
    return Words(data, begins, starts, ends, byte_rolling(data).ranges(starts, ends), np.searchsorted(starts, begins))


def order(keys: np.ndarray) -> np.ndarray:
    """Stable argsort of well mixed 64-bit keys, several times as fast as numpy's: it sorts the keys' upper bits
    together with their places, and then sets right the few that only differ below."""
    bits = np.uint64(max(1, len(keys)).bit_length())
    packed = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    at = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[at]
    if (found[1:] < found[:-1]).any():
        at = at[np.argsort(found, kind="stable")]
    return at


def runs(ordered: np.ndarray) -> np.ndarray:
    """True where a run of equal values begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return new


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys."""
    keys = np.sort(keys)
    return keys[runs(keys)]
