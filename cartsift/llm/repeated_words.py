"""Removal of word sequences that repeat an earlier place of the corpus.

Rabin-Karp hashes of every window of ``window`` words are counted over the corpus; windows seen before are merged
into maximal runs of words, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartsift.llm import blocks
from cartsift.llm import words as w


def _windows(texts: list[bytes], window: int) -> tuple[list[tuple[int, int, w.Words, np.ndarray]], np.ndarray]:
    """By slice its range of texts, words and window starts; the hashes of all windows in order."""
    parts, hashes = [], [np.zeros(0, np.uint64)]
    for a, b in w.slices(texts):
        words = w.split(texts[a:b])
        at, found = words.windows(window)
        parts.append((a, b, words, at))
        hashes.append(found)
    return parts, np.concatenate(hashes)


def _seen_before(shard: int, keys: np.ndarray, begins: np.ndarray, extra: list[bytes]) -> list[bytes]:
    """For each block one bit per key: whether a block before it has the key."""
    at = w.order(keys)
    again = np.empty(len(keys), bool)
    again[at] = ~w.runs(keys[at])
    return [np.packbits(again[a:b]).tobytes() for a, b in zip(begins, begins[1:])]


def _kept_text(words: w.Words, i: int, keep: np.ndarray) -> str:
    a, b = words.first[i], words.first[i + 1]
    inside = np.zeros(words.begins[i + 1] - words.begins[i] + 1, np.int8)
    starts, ends = words.starts[a:b][keep] - words.begins[i], words.ends[a:b][keep] - words.begins[i]
    data = words.data[words.begins[i] : words.begins[i + 1]].copy()
    data[ends] = 0x20
    inside[starts] += 1
    inside[ends + 1] -= 1  # the white space after a word joins it to the next
    return data[np.cumsum(inside[:-1]).astype(bool)].tobytes()[:-1].decode("utf-8", "replace")


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove each word covered by a window of ``window`` words whose sequence also starts earlier.

    Earlier means a smaller id, or the same document and an earlier start; windows are judged on the input. Words are
    runs of anything but ASCII white space. Returns for every row ``id_col``, ``text`` (the words kept, joined by one
    space), ``n_words`` and ``n_removed``; other columns are dropped. A null text has no words and gives an empty text;
    rows with the same id are ordered by text, and rows without an id come last. An empty table gives no rows.
    """
    rows, n_blocks, size = blocks.in_blocks(docs.select(id_col, text_col), id_col, text_col)
    shards = blocks.shard_count(size // 6)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes = _windows(blocks.texts_of(table)[1], window)
        return blocks.sent(blocks.dealt(key[0].as_py(), w.distinct(hashes), shards))

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table, texts = blocks.texts_of(table)
        parts, hashes = _windows(texts, window)
        at = w.order(hashes)
        new = w.runs(hashes[at])
        run = np.cumsum(new) - 1
        keys = hashes[at][new]
        cuts = np.searchsorted(keys, np.array([(i << 64) // shards for i in range(1, shards)], np.uint64))
        sizes = [n for n in np.diff([0, *cuts, len(keys)]) if n]
        known = [np.unpackbits(np.frombuffer(r, np.uint8), count=n) for r, n in zip(blocks.replies_of(replies), sizes, strict=True)]
        known = np.concatenate([np.zeros(0, np.uint8), *known]).astype(bool)
        again = np.empty(len(hashes), bool)
        again[at] = ~new | known[run]
        kept, n_words, n_removed, done = [], [], [], 0
        for a, b, words, starts in parts:
            hit = starts[again[done : done + len(starts)]]
            done += len(starts)
            cover = np.bincount(hit, minlength=len(words.starts) + 1) - np.bincount(hit + window, minlength=len(words.starts) + 1)
            keep = np.cumsum(cover)[: len(words.starts)] == 0
            gone = np.concatenate([[0], np.cumsum(~keep)])
            n_words += words.counts.tolist()
            n_removed += (gone[words.first[1:]] - gone[words.first[:-1]]).tolist()
            kept += [_kept_text(words, i, keep[words.first[i] : words.first[i + 1]]) for i in range(b - a)]
        return pa.table({id_col: table["id"], "text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    asked = rows.groupBy("block").applyInArrow(ask, blocks.SENT)
    replies = blocks.answers(asked, _seen_before)
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        remove, f"`{id_col}` long, text string, n_words long, n_removed long"
    )
