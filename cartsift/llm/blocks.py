"""Corpus-wide lookups of hashes that are computed per block of documents.

A block holds the documents of one range of ids, about ``block_bytes`` of text. To learn something about each of
its keys from the whole corpus, a block sends its sorted distinct keys, packed, to shards of the key space; a
shard answers every block; and the answers meet the block's documents again. A block sends a key once however often
it occurs, so a very common key costs a shard no more than the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20
#: Keys that one shard holds at a time.
SHARD_KEYS = 1 << 20
SENT = "block int, shard int, keys binary, extra binary"


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int, int]:
    """Columns ``block``, ``id``, ``text`` and ``rest`` (a struct of all other columns); the number of blocks and of bytes.

    Blocks follow the order of ids: a smaller block number means smaller ids. Rows without an id come last.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    ends = []
    if n > 1:
        parts = F.percentile_approx(id_col, [i / n for i in range(1, n)], max(10_000, 20 * n))
        ends = docs.agg(parts).first()[0] or []
    ends = np.unique(np.array(ends, np.int64))
    last = len(ends)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        return pd.Series(np.where(known, np.searchsorted(ends, ids.fillna(0).astype("int64"), side="left"), last).astype("int32"))

    fields = [T.StructField(f.name, f.dataType) for f in docs.schema if f.name not in (id_col, text_col)]
    rest = F.struct(*[F.col(f"`{f.name}`") for f in fields] or [F.lit(0).alias("_")])
    rows = docs.select(
        block_of(F.col(id_col).cast("long")).alias("block"),
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        rest.cast(T.StructType(fields or [T.StructField("_", T.IntegerType())])).alias("rest"),  # every field may be null
    )
    return rows, last + 1, size


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python a thousand at a time: texts are long, and every task holds a batch on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def texts_of(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A block's rows in the order of ids, then texts, and their texts as bytes."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    return table, table["text"].cast(pa.binary()).to_pylist()


def dealt(block: int, keys: np.ndarray, shards: int, extra: np.ndarray | None = None, first_shard: int = 0) -> list[tuple]:
    """Rows for the shards from a block's sorted distinct keys; ``extra`` has one item for each key."""
    bounds = np.searchsorted(keys, np.array([(i << 64) // shards for i in range(1, shards)], np.uint64))
    cuts = [0, *bounds.tolist(), len(keys)]
    return [
        (block, first_shard + s, keys[a:b].tobytes(), b"" if extra is None else extra[a:b].tobytes())
        for s, (a, b) in enumerate(zip(cuts, cuts[1:]))
        if b > a
    ]


def sent(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["block", "shard", "keys", "extra"])


def shard_count(keys: int) -> int:
    return max(1, math.ceil(keys / SHARD_KEYS))


def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all rows, end to end, and where each row's begin (the end last)."""
    packed = table["keys"].to_pylist()
    return np.frombuffer(b"".join(packed), np.uint64), np.concatenate([[0], np.cumsum([len(p) // 8 for p in packed])]).astype(np.int64)


def answers(asked: DataFrame, answer: Callable[[int, np.ndarray, np.ndarray, list[bytes]], list[bytes]]) -> DataFrame:
    """Let each shard answer all blocks. ``answer`` gets the shard, the keys of all blocks, by block number,
    where each block's keys begin (the end last), and the blocks' extra bytes; it returns bytes for each block."""

    def of_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        back = answer(table["shard"][0].as_py(), *keys_of(table), table["extra"].to_pylist())
        return pa.table({"block": table["block"], "shard": table["shard"], "reply": pa.array(back, pa.binary())})

    return asked.groupBy("shard").applyInArrow(of_shard, "block int, shard int, reply binary")


def replies_of(table: pa.Table) -> list[bytes]:
    """A block's replies in the order of shards, which is the order of its keys."""
    return table.sort_by("shard")["reply"].to_pylist()
