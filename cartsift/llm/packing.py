"""Packing of documents into training sequences of a fixed length, with as little padding as possible.

How well pieces fit depends on their lengths alone, and there are at most ``size`` different lengths however large the
corpus is. So the packing is planned on the table of lengths: for each length, largest first, a single length, a
pair or a triple that fills the gap exactly is looked up and used as often as all of its lengths are in stock. What
finds no exact complement is placed by best fit, in one of two ways: the largest piece that fits goes in and the rest of
the gap is looked up again, or a part of the stock is held back and best fit deals with it at the end. The plan with the
fewest sequences is used. Spark then numbers the pieces of each length and gives each its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsift.llm.encoding import END_ID, encoder
from cartsift.session import new_run_dir

SEQUENCE = 1024
#: Pieces that are numbered together.
NUMBERED = 4096
#: Quarters of each length's pieces that are held back from exact filling for best fit; each is tried.
HELD = (2, 3)


def _complement(stock: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three lengths in stock that sum to ``gap``, the largest first; none for a gap of 0."""
    if gap == 0:
        return ()
    if stock[gap]:
        return (gap,)
    pair = _pair(stock, gap, gap)
    if pair:
        return pair
    for a in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if stock[a]:
            stock[a] -= 1
            pair = _pair(stock, gap - a, a)
            stock[a] += 1
            if pair:
                return (a, *pair)
    return None


def _pair(stock: np.ndarray, total: int, most: int) -> tuple[int, int] | None:
    """Two lengths in stock, neither above ``most``, that sum to ``total``; the largest first length."""
    low, high = (total + 1) // 2, min(total - 1, most)
    if high < low:
        return None
    fits = (stock[low : high + 1] > 0) & (stock[total - high : total - low + 1][::-1] > 0)
    if total == 2 * low and stock[low] < 2:
        fits[0] = False
    found = np.flatnonzero(fits)
    return (low + int(found[-1]), total - low - int(found[-1])) if len(found) else None


def _filled(stock: np.ndarray, size: int, again: bool) -> list[tuple[tuple[int, ...], int]]:
    """Take combinations out of ``stock`` that fill sequences exactly. A gap without a complement ends its length, or,
    with ``again``, takes the largest piece that fits and is looked up again, which uses up the stock."""
    made: list[tuple[tuple[int, ...], int]] = []
    for length in range(size, 0, -1):
        while stock[length]:
            lengths, gap = [length], size - length
            stock[length] -= 1
            while (rest := _complement(stock, gap)) is None and again:
                fits = np.flatnonzero(stock[: gap + 1])
                if not len(fits):
                    rest = ()
                    break
                lengths.append(int(fits[-1]))
                stock[fits[-1]] -= 1
                gap -= lengths[-1]
            for x in lengths:
                stock[x] += 1
            if rest is None:
                break
            uses = Counter((*lengths, *rest))
            times = min(int(stock[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                stock[x] -= n * times
            made.append(((*lengths, *rest), times))
    return made


def plan_packing(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, and how many sequences get each, that use up ``counts`` pieces of every length."""
    stock = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        stock[length] = n
    plans = []
    for quarters in HELD:
        held = -(-stock * quarters // 4)
        held[size] = 0
        used = stock - held
        plans.append(_filled(used, size, again=False) + _best_fit(used + held, size))
    return min(_filled(stock, size, again=True), *plans, key=lambda plan: sum(n for _, n in plan))


def _best_fit(stock: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Largest lengths first, each into the open sequences with the smallest gap that holds it."""
    gaps: list[int] = []
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = size - sum(lengths)
        if gap not in open_:
            open_[gap] = []
            insort(gaps, gap)
        open_[gap].append((lengths, times))

    for length in range(size, 0, -1):
        left = int(stock[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = size // length
                if left >= each:
                    put((length,) * each, left // each)
                    left %= each
                else:
                    put((length,) * left, 1)
                    left = 0
                continue
            gap = gaps[at]
            lengths, times = open_[gap].pop()
            if not open_[gap]:
                del open_[gap]
                gaps.pop(at)
            used = min(times, left)
            put((*lengths, length), used)
            if times > used:
                put(lengths, times - used)
            left -= used
    return [x for found in open_.values() for x in found]


def cut_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Pieces of at most ``size`` ids of every whole text and its end id: ``id_col``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (unsigned 32-bit little-endian). Only longer documents are cut, and only
    the first piece of one may be shorter. A null text counts as empty."""

    def cut(batches):
        own = encoder(tokenizer)
        for batch in batches:
            rows = []
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), own.encode(texts, end_id)):
                ends = range(len(ids) - (len(ids) - 1) // size * size, len(ids) + 1, size)
                for k, end in enumerate(ends):
                    start = 0 if k == 0 else end - size
                    part = ids[start:end].astype("<u4").tobytes()
                    rows.append((doc, k, start, end - start, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                [id_col, "piece", "start", "length", "ids_crc32", "ids"],
            )

    source = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col))
    pieces = source.mapInArrow(cut, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


def pack_sequences(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Every piece of ``cut_documents`` with its place: ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    The pieces are written to a work folder under the session's checkpoint folder first, so texts are encoded once.
    Rows that share an id are packed each on its own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "pieces")
    cut_documents(docs, tokenizer, size, id_col, text_col, end_id, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = max(1, pieces.count() // NUMBERED)
    pieces = pieces.withColumn("_group", F.pmod(F.hash(id_col, "piece", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "_group").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    places, taken, sequence = [], Counter(), 0
    for lengths, times in plan_packing(counts, size):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    firsts = (places[:, 0] << 48) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        at = np.searchsorted(firsts, (length.to_numpy() << 48) + number, side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + number - places[at, 1], "offset": places[at, 3]})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(id_col, "piece", "ids_crc32")
    numbered = pieces.withColumn("_number", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
    found = numbered.withColumn("_place", place("length", (F.col("_number") + F.col("_before")).cast("long")))
    names = [id_col, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return found.select(*names, "_place.sequence_id", "_place.offset")
