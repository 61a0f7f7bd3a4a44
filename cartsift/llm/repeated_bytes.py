"""Removal of byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus is out of reach, and needless: each ``length``-byte window names one of its places,
its anchor, by content alone (the smallest hash of the shorter strings within), so equal windows name equal places.
Only suffixes at anchors are compared, and only where the string at an anchor occurs again:

1. Blocks of documents ask shards of the hash space which anchors' strings recur. Equal surroundings answer the
   question at once, for all windows of an anchor.
2. Where surroundings differ, they are sent to one place, once for each distinct text of a block. There they are
   sorted forwards from the anchor and backwards before it; windows are equal where both common prefixes reach far enough.
3. Windows of anchors with very many different surroundings are counted by their hashes instead, so that no task
   gathers them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartsift.llm import blocks
from cartsift.llm import words as w
from cartsift.llm.suffixes import sort_groups

LENGTH = 400
#: Different surroundings of one anchor that are sorted together; beyond them windows are counted.
SORTED = 4096
#: Window starts of one text that are looked at together.
_PART = 1 << 22
_PLACE_BITS = np.uint64(24)
ONCE, REPEATED, COMPARE, REPEATED_AND_COMPARED, COUNT = range(5)


class Anchors:
    """Anchors of a slice of texts: ``low`` and ``high`` are the first and last window that name ``place``; ``keys``
    hash the string at the anchor, and ``around`` all the bytes of its windows."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.inner = length, length // 2
        self.data, self.begins = w.joined(texts)
        span = length - self.inner + 1
        rolling = w.byte_rolling(self.data)
        hashes = rolling.windows(self.inner)
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[: max(0, len(least) - (span - reach))], least[span - reach :])
        inside = np.zeros(len(self.data) + 1, np.int8)
        fits = np.diff(self.begins) - 1 >= length
        inside[self.begins[:-1][fits]] += 1
        inside[self.begins[1:][fits] - length] -= 1
        at = np.flatnonzero(np.cumsum(inside[: len(least)], dtype=np.int8)) if fits.any() else np.zeros(0, np.int64)
        place = (least[at] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = w.runs(place)  # an anchor lies in one text, so its windows are neighbours
        first = np.flatnonzero(new)
        self.low, self.place = at[first], place[first]
        self.high = at[np.append(first[1:], len(at)) - 1] if len(at) else self.low
        self.keys = w.mix(hashes[self.place])  # the smallest hashes lie close together, and keys are dealt by range
        ahead = (self.place - self.low).astype(np.uint64)
        self.around = w.mix(rolling.ranges(self.low, self.high + length) + ahead) & ~np.uint64(1)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of some anchors; hashed afresh, as few anchors need it."""
        if not len(which):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sizes = self.high[which] - self.low[which] + 1
        starts = np.repeat(self.low[which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return starts, w.byte_rolling(self.data).ranges(starts, starts + self.length)


def _parts(texts: list[bytes], length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts cut into parts that overlap by all but one byte of a window; each part's text and place there."""
    cut = [(t[a : a + _PART + length - 1], i, a) for i, t in enumerate(texts) for a in range(0, max(1, len(t) - length + 1), _PART)]
    return [c[0] for c in cut], np.array([c[1] for c in cut], np.int64), np.array([c[2] for c in cut], np.int64)


def _anchored(texts: list[bytes], length: int):
    parts, owner, place = _parts(texts, length)
    for a, b in w.slices(parts):
        yield Anchors(parts[a:b], length), owner[a:b], place[a:b]


def _distinct_pairs(keys: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, then surroundings; where a pair begins; and the pair of each anchor."""
    at = np.lexsort((around, keys))
    new = w.runs(keys[at]) | w.runs(around[at])
    pair = np.empty(len(at), np.int64)
    pair[at] = np.cumsum(new) - 1
    return at, new, pair


def _recur(keys: np.ndarray, around: np.ndarray, most: int) -> np.ndarray:
    """What to do with each sent pair of key and surroundings; the lowest bit of ``around`` marks one that a block has
    more than once."""
    plain = around & ~np.uint64(1)
    at, new, pair = _distinct_pairs(keys, plain)
    first = np.flatnonzero(new)
    copies = np.bincount(pair, weights=1 + (around & np.uint64(1)), minlength=len(first))
    group = np.cumsum(w.runs(keys[at][first])) - 1
    kinds, alone = np.bincount(group)[group], np.bincount(group, weights=copies == 1)[group]
    code = np.where(copies > 1, np.where(alone > 0, REPEATED_AND_COMPARED, REPEATED), np.where(kinds > 1, COMPARE, ONCE))
    code[(kinds > most) & ((code == COMPARE) | (code == REPEATED_AND_COMPARED))] = COUNT
    out = code[pair]
    again = np.ones(len(at), bool)
    again[at[first]] = False
    out[again & (out == REPEATED_AND_COMPARED)] = REPEATED  # one block sends the text
    return out.astype(np.uint8)


def _compare(keys: np.ndarray, texts: list[bytes], ahead: np.ndarray, length: int) -> list[bytes]:
    """For each text around an anchor, a bit for each of its windows: whether another text has it.

    ``ahead`` is the place of the anchor in each text.
    """
    n, inner = len(keys), length // 2
    groups = np.unique(keys, return_inverse=True)[1]
    right, right_prefix = sort_groups(groups, [t[a:] for t, a in zip(texts, ahead.tolist())], inner)
    left, left_prefix = sort_groups(groups, [t[:a][::-1] for t, a in zip(texts, ahead.tolist())])
    apart_right, apart_left = w.runs(groups[right]), w.runs(groups[left])
    windows = np.array([len(t) for t in texts], np.int64) - length + 1
    found = np.zeros((n, length - inner + 1), bool)
    one, two = np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(length - inner + 1):
        holds = np.flatnonzero((ahead >= back) & (ahead - back < windows))
        if len(holds) < 2:
            continue
        one[right] = np.cumsum(apart_right | (right_prefix < length - back))
        two[left] = np.cumsum(apart_left | (left_prefix < back))
        both = one[holds] * (n + 1) + two[holds]
        at = np.argsort(both, kind="stable")
        same = ~w.runs(both[at])
        same[:-1] |= same[1:]
        hit = holds[at[same]]
        found[hit, ahead[hit] - back] = True
    return [np.packbits(f[:k]).tobytes() for f, k in zip(found, windows.tolist())]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, as_text: bool = True, sorted_together: int = SORTED) -> DataFrame:
    """Remove each byte of the UTF-8 texts covered by a string of ``length`` bytes that also starts anywhere else.

    Matches lie within documents, and are judged on the input; every copy goes, the first too. Returns all columns of
    ``docs`` with the rest of the text in ``text_col`` (characters cut in two are dropped; if ``as_text`` is false,
    the bytes as they are), and ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes), which replace
    columns of these names. Null texts count as empty; an empty table gives no rows. ``length`` is 16 at least.
    Anchors with more than ``sorted_together`` different surroundings have their windows counted.
    """
    rows, _, size = blocks.in_blocks(docs.drop("n_bytes", "n_removed", "n_spans"), id_col, text_col)
    shards = blocks.shard_count(size // (length // 4))
    text_shards = max(1, size // (8 << 20))
    window_shards = blocks.shard_count(size)  # a byte starts one window at most

    def pairs_of(texts: list[bytes]):
        found = list(_anchored(texts, length))
        keys, around = (np.concatenate([np.zeros(0, np.uint64), *(getattr(f[0], x) for f in found)]) for x in ("keys", "around"))
        return found, keys, around, *_distinct_pairs(keys, around)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        _, keys, around, at, new, pair = pairs_of(blocks.texts_of(table)[1])
        many = (np.bincount(pair) > 1).astype(np.uint64)
        return blocks.sent(blocks.dealt(key[0].as_py(), keys[at][new], shards, around[at][new] | many if len(at) else around))

    def answer(shard: int, keys: np.ndarray, begins: np.ndarray, extra: list[bytes]) -> list[bytes]:
        codes = _recur(keys, np.frombuffer(b"".join(extra), np.uint64), sorted_together)
        return [codes[a:b].tobytes() for a, b in zip(begins, begins[1:])]

    def codes_of(replies: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(blocks.replies_of(replies)), np.uint8)

    def chosen(found: list, code: np.ndarray, new_at: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
        """Anchors whose texts are compared (slice and number, one for each pair), their keys; hashes of counted windows."""
        sizes = np.cumsum([0] + [len(f[0].keys) for f in found])
        to_send = new_at[(code == COMPARE) | (code == REPEATED_AND_COMPARED)]
        part = np.searchsorted(sizes, to_send, side="right") - 1
        return list(zip(part.tolist(), (to_send - sizes[part]).tolist())), to_send, sizes

    def send(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        found, keys, _, at, new, pair = pairs_of(blocks.texts_of(table)[1])
        code, block = codes_of(replies), key[0].as_py()
        places, to_send, sizes = chosen(found, code, at[new])
        out, shard_of = [], (keys[to_send] % np.uint64(text_shards)).astype(int)
        for shard in np.unique(shard_of).tolist():
            own = np.flatnonzero(shard_of == shard)
            anchors = [(found[places[i][0]][0], places[i][1]) for i in own.tolist()]
            heads = np.array([(a.high[j] - a.low[j] + length, a.place[j] - a.low[j]) for a, j in anchors], np.uint32)
            texts = b"".join(a.data[a.low[j] : a.high[j] + length].tobytes() for a, j in anchors)
            out.append((block, shard, keys[to_send[own]].tobytes(), heads.tobytes() + texts))
        hashes = counted(found, code, pair, sizes)
        own = np.sort(hashes)
        first = np.flatnonzero(w.runs(own))
        many = np.diff(np.append(first, len(own))) > 1
        return blocks.sent(out + (blocks.dealt(block, own[first], window_shards, many, text_shards) if len(own) else []))

    def counted(found: list, code: np.ndarray, pair: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(f[0].windows(np.flatnonzero(code[pair[a:b]] == COUNT))[1] for f, a, b in zip(found, sizes, sizes[1:]))])

    def judge(shard: int, keys: np.ndarray, begins: np.ndarray, extra: list[bytes]) -> list[bytes]:
        if shard >= text_shards:
            own = w.distinct(keys)
            place = np.searchsorted(own, keys)
            many = np.bincount(place, weights=1 + np.frombuffer(b"".join(extra), np.uint8), minlength=len(own)) > 1
            return [np.packbits(many[place[a:b]]).tobytes() for a, b in zip(begins, begins[1:])]
        texts, ahead = [], []
        for packed, n in zip(extra, np.diff(begins).tolist()):
            heads = np.frombuffer(packed, np.uint32, count=2 * n).reshape(-1, 2)
            ends = 8 * n + np.cumsum(heads[:, 0].astype(np.int64))
            texts += [packed[b - s : b] for b, s in zip(ends.tolist(), heads[:, 0].tolist())]
            ahead.append(heads[:, 1].astype(np.int64))
        bits = _compare(keys, texts, np.concatenate(ahead), length)
        return [b"".join(bits[a:b]) for a, b in zip(begins, begins[1:])]

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table, texts = blocks.texts_of(table)
        found, keys, _, at, new, pair = pairs_of(texts)
        shard = replies["shard"].to_numpy() if replies.num_rows else np.zeros(0, np.int32)
        code = codes_of(replies.filter(pa.array(shard < 0)).set_column(1, "shard", pa.array(shard[shard < 0] + shards + 1)))
        places, to_send, sizes = chosen(found, code, at[new])
        shard_of = keys[to_send] % np.uint64(text_shards)
        later = {s: r for s, r in zip(shard.tolist(), replies["reply"].to_pylist()) if s >= 0}
        bits: dict[int, np.ndarray] = {}
        for s in np.unique(shard_of).tolist():
            packed, done = np.frombuffer(later[s], np.uint8), 0
            for i in np.flatnonzero(shard_of == s).tolist():
                a, j = found[places[i][0]][0], places[i][1]
                n = int(a.high[j] - a.low[j]) + 1
                bits[int(pair[to_send[i]])] = np.unpackbits(packed[done : done + (n + 7) // 8], count=n).astype(bool)
                done += (n + 7) // 8
        own = w.distinct(counted(found, code, pair, sizes))
        ends = np.array([(i << 64) // window_shards for i in range(1, window_shards)], np.uint64) if len(own) else []
        cuts = [0, *np.searchsorted(own, ends).tolist(), len(own)]
        many = [np.unpackbits(np.frombuffer(later[text_shards + s], np.uint8), count=b - a) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        many = np.concatenate([np.zeros(0, np.uint8), *many]).astype(bool)

        cover = [np.zeros(len(t) + 1, np.int32) for t in texts]
        for (anchors, owner, place), first, last in zip(found, sizes, sizes[1:]):
            its = pair[first:last]
            codes = code[its]
            hit = np.zeros(len(anchors.data), bool)
            edge = np.zeros(len(anchors.data) + 1, np.int32)
            full = (codes == REPEATED) | (codes == REPEATED_AND_COMPARED)
            np.add.at(edge, anchors.low[full], 1)
            np.add.at(edge, anchors.high[full] + 1, -1)
            hit |= np.cumsum(edge[:-1]) > 0
            for j in np.flatnonzero(codes == COMPARE).tolist():
                hit[anchors.low[j] : anchors.high[j] + 1] = bits[int(its[j])]
            starts, hashes = anchors.windows(np.flatnonzero(codes == COUNT))
            hit[starts[many[np.searchsorted(own, hashes)]]] = True
            starts = np.flatnonzero(hit)
            part = np.searchsorted(anchors.begins, starts, side="right") - 1
            offset = starts - anchors.begins[part] + place[part]
            for k in np.unique(part).tolist():
                mine = offset[part == k]
                cover[owner[k]][mine] += 1
                cover[owner[k]][mine + length] -= 1
        kept, n_removed, n_spans = [], [], []
        for text, edges in zip(texts, cover):
            gone = np.cumsum(edges[:-1]) > 0
            n_removed.append(int(gone.sum()))
            n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if n_removed[-1] else text)
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        return pa.table({
            "id": table["id"], "text": pa.array(kept, pa.string() if as_text else pa.binary()), "rest": table["rest"],
            "n_bytes": pa.array([len(t) for t in texts], pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
        })

    asked = rows.groupBy("block").applyInArrow(ask, blocks.SENT)
    codes = blocks.answers(asked, answer)
    texts = rows.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(send, blocks.SENT)
    judged = blocks.answers(texts, judge)
    known = codes.withColumn("shard", F.col("shard") - shards - 1).union(judged)
    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    text_type = T.StringType() if as_text else T.BinaryType()
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", text_type), T.StructField("rest", rows.schema["rest"].dataType), *counts])
    done = rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(remove, schema)
    named = {id_col: "id", text_col: "text"}
    columns = [F.col(named[c]).alias(c) if c in named else F.col(f"rest.`{c}`").alias(c) for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans")]
    return done.select(*columns, "n_bytes", "n_removed", "n_spans")
