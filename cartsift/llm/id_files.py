"""Token ids of a corpus as files: every id in the fewest bits that hold the vocabulary.

The files are a Parquet dataset, so that any store Spark reaches can hold them. Each row is a segment of neighbouring
documents: their ids bit by bit in ``bits``, the place of each document's first id in ``offsets`` (the end last),
and ``segment_start``, the ids of the block before the segment. Id ``i`` of a segment lies at bit ``i * width``, so a
document, or any range of ids, is read without the rest, and numpy unpacks it in one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsift.llm import blocks
from cartsift.llm.encoding import END_ID, encoder

SEGMENT_IDS = 1 << 18
_SCHEMA = "block int, segment int, segment_start long, width int, doc_ids array<long>, offsets array<long>, bits binary"


def width_of(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as ``width`` bits each, lowest bit first."""
    if width % 8 == 0:
        return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : width // 8]).tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(bits: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of packed ids, without unpacking what lies before them."""
    first = start * width // 8
    data = np.frombuffer(bits, np.uint8, count=(end * width + 7) // 8 - first, offset=first)
    at = np.arange(start, end, dtype=np.int64) * width - 8 * first
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    value = np.zeros(end - start, np.uint64)
    for k in range((width + 14) // 8):
        value |= padded[at // 8 + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> (at % 8).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.uint32)


def write_ids(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text, with ``end_id`` after it, and write the ids to the new folder ``path`` in order of ids.

    A null text counts as empty and gives the end id alone. Rows that share an id are ordered by text; rows without an
    id come last. An empty table gives an empty dataset.
    """
    rows, _, _ = blocks.in_blocks(docs.select(id_col, text_col), id_col, text_col)

    def segments(key: tuple, table: pa.Table) -> pa.Table:
        table, texts = blocks.texts_of(table)
        own = encoder(tokenizer)
        width, names, out, start = width_of(max(own.vocabulary, end_id + 1)), table["id"].to_pylist(), [], 0
        ids = own.encode(texts, end_id)
        ends = np.cumsum([len(i) for i in ids])
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(ends, start + SEGMENT_IDS, side="right")))
            offsets = np.concatenate([[start], ends[first:last]]) - start
            out.append((key[0].as_py(), len(out), start, width, names[first:last], offsets.tolist(), pack(np.concatenate(ids[first:last]), width)))
            first, start = last, int(ends[last - 1])
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], [x.split()[0] for x in _SCHEMA.split(", ")])

    rows.groupBy("block").applyInArrow(segments, _SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (unsigned 32-bit little-endian integers, end to end)."""
    stored = spark.read.schema(_SCHEMA).parquet(path)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("block").agg(F.sum(F.element_at("offsets", -1)).alias("n"))
    starts = sizes.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("block_start"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["offsets"], np.int64)
                ids = unpack(row["bits"], row["width"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * (len(ends) - 1), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + row["segment_start"], pa.int64()),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.array([i.astype("<u4").tobytes() for i in np.split(ids, ends[1:-1])], pa.binary()),
                    ],
                    ["block", "doc_id", "start", "n_tokens", "ids"],
                )

    found = stored.mapInArrow(documents, "block int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(starts, "block").select("doc_id", (F.col("start") + F.col("block_start")).alias("start"), "n_tokens", "ids")
