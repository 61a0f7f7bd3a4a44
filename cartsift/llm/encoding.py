"""Token ids of whole texts, from a public tokenizer's file, with a memory for words already encoded.

Byte-level tokenizers split a text before every run of white space that follows another character, so such pieces
can be encoded one by one. Each worker encodes a distinct piece once and looks it up afterwards.
"""

from __future__ import annotations

import os

import numpy as np

from cartsift.llm import words as w

#: Distinct pieces that a worker remembers (about 30 bytes each); beyond them it starts afresh.
REMEMBERED = 2_000_000
END_ID = 2
_encoders: dict[str, Encoder] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes with the byte-level tokenizer in ``path``; special tokens in a text count as ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.array([len(i) for i in ids], np.int64)
        starts = len(self._pool) + np.cumsum(sizes) - sizes
        self._pool = np.concatenate([self._pool, np.array([x for i in ids for x in i], np.uint32)])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._starts, self._sizes = (np.insert(a, at, b) for a, b in ((self._keys, keys), (self._starts, starts), (self._sizes, sizes)))

    def _slice(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts, end to end, and the number of ids of each text."""
        data, begins = w.joined(texts)
        space = ~w.NOT_SPACE[data]
        before, third = np.roll(data, 1), np.roll(data, 2)
        # not behind white space beyond ASCII: only after ASCII and two-byte characters other than U+0080..U+00BF
        plain = (before < 0x80) | ((third >= 0xC3) & (third < 0xE0))
        cut = space & ~np.roll(space, 1) & plain
        cut[begins[:-1]] = True
        cut[begins[1:] - 1] = True  # the space after a text is no part of it
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        text_of = np.searchsorted(begins, starts, side="right") - 1
        inside = starts != begins[text_of + 1] - 1
        starts, ends, text_of = starts[inside], ends[inside], text_of[inside]
        hashes = w.byte_rolling(data).ranges(starts, ends)
        at = w.order(hashes)
        new = w.runs(hashes[at])
        run = np.empty(len(at), np.int64)
        run[at] = np.cumsum(new) - 1
        keys, sample = hashes[at][new], at[new]
        if len(self._keys) > REMEMBERED:
            self._forget()
        place = np.minimum(np.searchsorted(self._keys, keys), max(0, len(self._keys) - 1))
        unknown = self._keys[place] != keys if len(self._keys) else np.ones(len(keys), bool)
        if unknown.any():
            raw = data.tobytes()
            self._learn(keys[unknown], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[sample[unknown]], ends[sample[unknown]])])
            place = np.searchsorted(self._keys, keys)
        of_chunk = place[run]
        sizes = self._sizes[of_chunk]
        first = np.cumsum(sizes) - sizes
        ids = self._pool[np.repeat(self._starts[of_chunk] - first, sizes) + np.arange(sizes.sum())]
        return ids, np.bincount(text_of, weights=sizes, minlength=len(texts)).astype(np.int64)

    def encode(self, texts: list[bytes], end_id: int = END_ID) -> list[np.ndarray]:
        """Each text's ids with ``end_id`` after them, as unsigned 32-bit integers."""
        out = []
        for a, b in w.slices(texts, 2 * w.SLICE):
            ids, sizes = self._slice(texts[a:b])
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id)
            out += np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])
        return out


def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``, made once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
