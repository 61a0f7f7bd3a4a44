"""Language-model scores of texts by prediction by partial matching over bytes.

The model is a trie of byte contexts with symbol counts from the texts it learns from. A byte is predicted in the
longest context of at most ``order`` bytes that was seen; if it never followed there, the model escapes to the next
shorter context and excludes the symbols of the longer one. Escapes are estimated by method D: a context with ``t``
occurrences of ``d`` symbols gives a symbol seen ``n`` times (2n - 1) / 2t, and the escape d / 2t. A text ends with a
symbol of its own, so the probabilities of all texts sum to one.

At scale, each block of documents counts its distinct (context, symbol) pairs. The trie is cut into shards by the
two bytes before a symbol: all contexts of two bytes or more that end in them lie in one shard, which answers each
block with the log probability of every pair that occurs there. Shorter contexts fill one small table of fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.llm import blocks
from cartsift.llm import words as w

#: Symbol for the end of a text, and context before its start; this byte never occurs in UTF-8.
EDGE = 0xFF
ORDER = 5
BLOCK_BYTES = 8 << 20
_SCRAMBLE = 0x9E37 | 1
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 1 << 16)


def _padded(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with ``order`` edges before each and after the last; places of all symbols and their texts."""
    edge = bytes([EDGE]) * order
    data = np.frombuffer(edge + edge.join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = order + np.cumsum(sizes + order - 1) - (sizes + order - 1)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    return data, np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()), text_of


def grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every symbol a key, in the low 8 * (order + 1) bits: the bytes before it, nearest first, then the symbol;
    and the symbol's text. The nearest two bytes are scrambled, so that keys spread evenly over shards."""
    data, at, text_of = _padded(texts, order)
    near = data[at - 1].astype(np.uint64) << np.uint64(8) | data[at - 2]
    key = (near * np.uint64(_SCRAMBLE)) & np.uint64(0xFFFF)
    for k in range(3, order + 1):
        key = key << np.uint64(8) | data[at - k]
    return key << np.uint64(8) | data[at], text_of


def pair_counts(texts: list[bytes]) -> np.ndarray:
    """How often each symbol follows each byte: 256 x 256."""
    data, at, _ = _padded(texts, 2)
    return np.bincount(data[at - 1].astype(np.int64) << 8 | data[at], minlength=1 << 16).reshape(256, 256)


def _escaped(seen_below: np.ndarray, total: np.ndarray, kinds: np.ndarray, further: np.ndarray) -> np.ndarray:
    """Log10 probability of a symbol after an escape to a context where it was seen ``seen_below`` times, out of
    ``total`` occurrences of ``kinds`` symbols that are not excluded; ``further``: its value after one more escape."""
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.log10((2 * seen_below - 1) / (2 * total))
        missed = np.where(total > 0, np.log10(kinds / (2 * total)), 0) + further
    return np.where(seen_below > 0, found, missed)


def _short_contexts(pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each symbol after an escape from each one-byte context; 256 x 256."""
    single = pairs.sum(axis=0).astype(float)
    seen = pairs > 0
    rest = np.log10(1 / max(1, 256 - (single > 0).sum()))
    total = single.sum() - (seen * single).sum(axis=1)
    kinds = (single > 0).sum() - seen.sum(axis=1)
    return _escaped(np.broadcast_to(single, pairs.shape), total[:, None], kinds[:, None], rest)


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int) -> np.ndarray:
    """Log10 probability of the symbol of each key in its context.

    ``keys`` are sorted and distinct, and hold all keys of their nearest two bytes; ``counts`` says how often each was
    learned, and ``pairs`` the same for one-byte contexts in the whole corpus.
    """
    levels = [(keys, counts.astype(float), np.zeros(0, np.int64))]  # keys, counts, place of each in the next level
    for _ in range(order - 2):
        longer, n, _ = levels[-1]
        shorter = (longer >> np.uint64(16)) << np.uint64(8) | (longer & np.uint64(0xFF))
        own = w.distinct(shorter)
        up = np.searchsorted(own, shorter)
        levels[-1] = (longer, n, up)
        levels.append((own, np.bincount(up, weights=n, minlength=len(own)), np.zeros(0, np.int64)))
    own, n, _ = levels[-1]
    near = ((own >> np.uint64(8)) * np.uint64(_UNSCRAMBLE)) & np.uint64(0xFFFF)
    up = ((near >> np.uint64(8)) << np.uint64(8) | (own & np.uint64(0xFF))).astype(np.int64)
    levels[-1] = (own, n, up)
    below, below_value, below_context = pairs.ravel().astype(float), _short_contexts(pairs).ravel(), np.repeat(np.arange(256), 256)
    for own, n, up in reversed(levels):
        begins = w.runs(own >> np.uint64(8))
        context = np.cumsum(begins) - 1
        total_below = np.bincount(below_context, weights=below)
        kinds_below = np.bincount(below_context, weights=below > 0)
        parent = below_context[up[begins]] if len(own) else np.zeros(0, np.int64)
        seen = n > 0
        total = total_below[parent] - np.bincount(context, weights=seen * below[up], minlength=len(parent))
        kinds = kinds_below[parent] - np.bincount(context, weights=seen, minlength=len(parent))
        below_value = _escaped(below[up], total[context], kinds[context], below_value[up])
        below, below_context = n, context
    total, kinds = np.bincount(below_context, weights=below), np.bincount(below_context, weights=below > 0)
    return _escaped(below, total[below_context], kinds[below_context], below_value)


def _learned(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and how many of each are learned from."""
    own = w.distinct(keys)
    taught = np.sort(keys[learn])
    return own, (np.searchsorted(taught, own, side="right") - np.searchsorted(taught, own)).astype(np.uint32)


def _merged(keys: np.ndarray, extra: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a shard, their learned counts, and the place of each sent key."""
    own = w.distinct(keys)
    place = np.searchsorted(own, keys)
    return own, np.bincount(place, weights=np.frombuffer(b"".join(extra), np.uint32), minlength=len(own)), place


def score_texts(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score every whole text with a model of the rows whose boolean ``learn_col`` is true.

    Returns for every row ``id_col``, ``learn_col``, ``score`` (log10 probability of the text under the model), and for
    a baseline of single words, white space apart and A-Z in lower case: ``n_tokens`` (words and one end), ``n_known``
    (those learned), ``train_tokens`` (all learned tokens) and ``base_score`` (log10 probability, one added to each
    count). A null text counts as empty, a null in ``learn_col`` as false; an empty table gives no rows. ``order`` is 3 to 5.
    """
    docs = docs.select(id_col, text_col, F.coalesce(F.col(learn_col), F.lit(False)).alias("learn"))
    rows, _, size = blocks.in_blocks(docs, id_col, text_col, BLOCK_BYTES)

    def count(batches):
        pairs, taught = np.zeros((256, 256), np.int64), 0
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            taught += len(texts)
            for a, b in w.slices(texts):
                pairs += pair_counts(texts[a:b])
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array([*at, -1], pa.int32()), pa.array([*pairs.ravel()[at], taught], pa.int64())], ["pair", "n"])

    found = docs.where("learn").select(text_col).mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = {r["pair"]: r["n"] for r in found.collect()}
    taught = found.pop(-1, 0)
    pairs = np.zeros(1 << 16, np.int64)
    pairs[[*found]] = [*found.values()]
    pairs = pairs.reshape(256, 256)
    word_shards = blocks.shard_count(size // 20)
    gram_shards = min(1 << 16, 1 << (blocks.shard_count(size // 8) - 1).bit_length())
    spare = np.uint64(64 - 8 * (order + 1))

    def keys_of_block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys and texts of all words, keys and texts of all symbols; the number of words by text."""
        parts = [(a, w.split(texts[a:b], lower=True), grams(texts[a:b], order)) for a, b in w.slices(texts)]
        sizes = np.concatenate([p.counts for _, p, _ in parts])
        return np.concatenate([p.hashes for _, p, _ in parts]), np.repeat(np.arange(len(texts)), sizes), np.concatenate([g for _, _, (g, _) in parts]), np.concatenate([a + t for a, _, (_, t) in parts]), sizes

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        table, texts = blocks.texts_of(table)
        learn = np.array(table["rest"].combine_chunks().field("learn"))
        word, word_text, gram, gram_text, _ = keys_of_block(texts)
        word, word_counts = _learned(word, learn[word_text])
        gram, gram_counts = _learned(gram, learn[gram_text])
        block = key[0].as_py()
        return blocks.sent(blocks.dealt(block, word, word_shards, word_counts) + blocks.dealt(block, gram << spare, gram_shards, gram_counts, word_shards))

    def answer(shard: int, keys: np.ndarray, begins: np.ndarray, extra: list[bytes]) -> list[bytes]:
        own, counts, place = _merged(keys, extra)
        values = np.log10(counts + 1) if shard < word_shards else log_probabilities(own >> spare, counts, pairs, order)
        return [values[place[a:b]].tobytes() for a, b in zip(begins, begins[1:])]

    def tally(table: pa.Table) -> pa.Table:
        n = kinds = 0
        if table["shard"][0].as_py() < word_shards:
            _, counts, _ = _merged(blocks.keys_of(table)[0], table["extra"].to_pylist())
            n, kinds = int(counts.sum()), int((counts > 0).sum())
        return pa.table({"n": pa.array([n], pa.int64()), "kinds": pa.array([kinds], pa.int64())})

    def score(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table, texts = blocks.texts_of(table)
        word, word_text, gram, gram_text, sizes = keys_of_block(texts)
        values = np.frombuffer(b"".join(blocks.replies_of(replies)))
        at = w.order(word)
        new = w.runs(word[at])
        counted = values[: new.sum()][np.cumsum(new) - 1]
        base = np.bincount(word_text[at], weights=counted, minlength=len(texts))
        known = np.bincount(word_text[at], weights=counted > 0, minlength=len(texts)).astype(np.int64)
        own = w.distinct(gram)
        values = values[new.sum() :]
        total = np.zeros(len(texts))
        firsts = np.searchsorted(gram_text, np.arange(0, len(texts) + (1 << 16), 1 << 16))
        for k, (a, b) in enumerate(zip(firsts, firsts[1:])):  # a text's number takes 16 bits beside its key
            packed = np.sort(gram[a:b] << np.uint64(16) | (gram_text[a:b] - (k << 16)).astype(np.uint64))
            new = w.runs(packed >> np.uint64(16))
            value = values[np.searchsorted(own, packed[new] >> np.uint64(16))][np.cumsum(new) - 1]
            part = np.bincount((packed & np.uint64(0xFFFF)).astype(np.int64), weights=value)
            total[k << 16 : (k << 16) + len(part)] += part
        return pa.table({id_col: table["id"], learn_col: table["rest"].combine_chunks().field("learn"), "n_tokens": pa.array(sizes + 1), "n_known": pa.array(known + (taught > 0)), "counted": pa.array(base + np.log10(taught + 1)), "score": pa.array(total)})

    asked = rows.groupBy("block").applyInArrow(ask, blocks.SENT)
    replies = blocks.answers(asked, answer)
    scored = rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, f"`{id_col}` long, `{learn_col}` boolean, n_tokens long, n_known long, counted double, score double"
    )
    sums = asked.groupBy("shard").applyInArrow(tally, "n long, kinds long").agg(F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds")))
    scored = scored.withColumn("_sums", sums.scalar())
    tokens, kinds = F.col("_sums.n") + taught, F.col("_sums.kinds") + int(taught > 0)
    return scored.select(
        id_col, learn_col, "n_tokens", "n_known", tokens.alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * F.log10(tokens + kinds + 1)).alias("base_score"), "score",
    )
