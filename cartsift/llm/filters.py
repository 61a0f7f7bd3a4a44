"""A filter of fixed size that drops most rows before a join, so that their texts are not shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; as bitmaps of ``_BITMAP`` bits they take 4 MB however many members there are.
BITS = 1 << 25
_BITMAP = 1 << 15


def likely_members(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """The rows whose value in ``column`` is one of the ``members``', and a few others that share a bit with one.

    The more members there are, the more other rows stay: about one in a thousand for every 30,000 members.
    """

    slot = F.pmod(F.xxhash64(column), F.lit(BITS))
    held = members.select(slot.alias("_slot")).selectExpr(f"_slot div {_BITMAP} AS _bitmap", f"_slot % {_BITMAP} AS _bit")
    bitmaps = held.repartition("_bitmap").groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    met = rows.withColumn("_slot", slot).join(F.broadcast(bitmaps), F.expr(f"_slot div {_BITMAP} = _bitmap"))
    byte = f"CAST(conv(hex(substring(_bits, CAST(_slot % {_BITMAP} div 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    return met.where(f"shiftright({byte}, CAST(_slot % 8 AS INT)) % 2 = 1").select(*rows.columns)
