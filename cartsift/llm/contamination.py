"""Benchmark items that occur in a corpus, found by a prefix-filtered set join of word shingles.

An item's windows must occur whole, so one shingle of each window has to be found first, and the rarest is the
cheapest to look for. Documents look up their shingles in a filter of those rarest ones; where one is found, the
windows around it that respect its position and the window's length are candidates; and a join on the words
themselves decides. The filters have a fixed largest size, and the join is Spark's, so the items may be many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.llm import words as w

WINDOW = 10
SHINGLE = 3
#: Bits of a filter: 64 for each entry, between these bounds.
FILTER_BITS = (20, 26)
#: Copies of each item window, over which the documents that hold it are dealt: a passage may be in very many of them.
SPREAD = 32


def _shingles(words: w.Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, as a signed integer; runs that cross texts are in it too."""
    found = w.Rolling(words.hashes).windows(size)
    return np.concatenate([found, np.zeros(len(words.starts) - len(found), np.uint64)]).view(np.int64)


def _bits(column: str, count: int) -> int:
    return 1 << min(FILTER_BITS[1], max(FILTER_BITS[0], (64 * max(1, count) - 1).bit_length()))


def _filter(frame: DataFrame, column: str, count: int) -> np.ndarray:
    """A boolean for each remainder of the hashes in ``column``."""
    size = _bits(column, count)
    found = frame.select(F.col(column).bitwiseAND(size - 1).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    bits = np.zeros(size, bool)
    bits[found] = True
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bits[hashes & (len(bits) - 1)]


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _window_words(words: w.Words, start: int, size: int) -> str:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start : start + size], words.ends[start : start + size])).decode("utf-8", "replace")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Each item's runs of ``window`` words: ``item``, ``size``, ``words``, ``whole`` (their hash) and ``shingles``.

    An item of fewer words, but not none, is one window.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                words = w.split([text], w.ALPHANUMERIC, lower=True)
                size = min(window, len(words.starts))
                step = min(SHINGLE, size)
                if size:
                    parts, whole = _shingles(words, step), _shingles(words, size)
                    rows += [(item, size, _window_words(words, i, size), int(whole[i]), parts[i : i + size - step + 1].tolist()) for i in range(len(words.starts) - size + 1)]
            types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)], ["item", "size", "words", "whole", "shingles"])

    source = items.select(F.col(id_col).cast("long"), text_col)
    return source.mapInArrow(cut, "item long, size int, words string, whole long, shingles array<long>")


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Which items occur in each document, and how many of its words they cover.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Returns for every row
    ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of an item's window), ``items`` (sorted distinct ids)
    and ``spans`` (first word and end of each occurrence). Null texts have no words; without items nothing is hit.
    """
    source = docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
    wanted = item_windows(items, item_id_col, item_text_col, window).persist()
    sizes = {r["size"]: r["count"] for r in wanted.groupBy("size").count().collect()}
    total = sum(sizes.values())
    steps = sorted({min(SHINGLE, s) for s in sizes})
    shingles = wanted.select(F.explode("shingles").alias("shingle")).distinct()
    any_shingle = _filter(shingles, "shingle", total)

    def count(batches):
        found = [np.zeros(0, np.int64)]
        for batch in batches:
            texts = _texts(batch.column(0))
            for a, b in w.slices(texts):
                words = w.split(texts[a:b], w.ALPHANUMERIC, lower=True)
                for step in steps:
                    hashes = _shingles(words, step)
                    found.append(hashes[_passes(any_shingle, hashes)])
            if sum(map(len, found)) > 1 << 20:
                yield tallied(found)
                found = found[:1]
        yield tallied(found)

    def tallied(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(found))
        first = np.flatnonzero(w.runs(hashes)) if len(hashes) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(np.diff(np.append(first, len(hashes))))], ["shingle", "n"])

    frequency = source.select(text_col).mapInArrow(count, "shingle long, n long").join(shingles, "shingle", "left_semi").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = wanted.select("whole", F.explode("shingles").alias("shingle")).join(frequency, "shingle", "left").groupBy("whole").agg(F.min_by("shingle", F.struct(F.coalesce("n", F.lit(0)), "shingle")).alias("shingle"))
    prefixes, wholes = _filter(rarest, "shingle", total), _filter(wanted, "whole", total)

    def look(batches):
        for batch in batches:
            texts = _texts(batch.column(1))
            counts, found = [], []
            for a, b in w.slices(texts):
                words = w.split(texts[a:b], w.ALPHANUMERIC, lower=True)
                counts.append(words.counts)
                own: list[list[dict]] = [[] for _ in range(b - a)]
                for size in sizes:
                    step = min(SHINGLE, size)
                    at = np.flatnonzero(_passes(prefixes, _shingles(words, step)))
                    starts = np.unique((at[:, None] - np.arange(size - step + 1)).ravel())
                    text_of = np.searchsorted(words.first, starts, side="right") - 1
                    inside = (starts >= 0) & (starts + size <= words.first[np.minimum(text_of + 1, b - a)])
                    starts, text_of = starts[inside], text_of[inside]
                    hit = _passes(wholes, _shingles(words, size)[starts])
                    for s, t in zip(starts[hit].tolist(), text_of[hit].tolist()):
                        own[t].append({"start": s - int(words.first[t]), "size": size, "words": _window_words(words, s, size)})
                found += own
            places = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("words", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.array(found, places)], [id_col, "n_words", "places"])

    looked = source.mapInArrow(look, f"`{id_col}` long, n_words long, places array<struct<start int, size int, words string>>")
    places = looked.withColumn("_row", F.monotonically_increasing_id()).select("_row", id_col, "n_words", F.explode_outer("places").alias("place"))
    dealt = F.when(F.col("place").isNull(), F.col("_row")).otherwise(F.col("_row") % SPREAD)
    by_words = wanted.groupBy("words").agg(F.collect_set("item").alias("own")).withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    matched = places.withColumn("_dealt", dealt).join(by_words, (F.col("place.words") == F.col("words")) & (F.col("_dealt") == F.col("_copy")), "left")
    span = F.when(F.col("words").isNotNull(), F.struct(F.col("place.start").alias("start"), (F.col("place.start") + F.col("place.size")).alias("end")))
    hits = matched.groupBy("_row", id_col, "n_words").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("own")))).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct((done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("n"), F.greatest(done["end"], s["end"]).alias("end")),
        lambda done: done["n"].cast("long"),
    )
    return hits.select(id_col, "n_words", covered.alias("n_hit"), "items", "spans")
