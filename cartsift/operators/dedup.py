"""Keep-first deduplication and its audit.

"First" is the row with the smallest position column, which makes the result
independent of partitioning and read order. The plan is a ``row_number`` over
the key with a ``= 1`` filter: Catalyst turns that into a ``WindowGroupLimit``
that keeps one row per key in each map task *before* the shuffle, so a hot key
sends at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CHUNK_COLUMN = "chunk_id"


def chunk_of(position: Column | str, chunk_rows: int) -> Column:
    """Read chunk of a dense 0-based position: floor(position / chunk_rows)."""
    p = F.col(position) if isinstance(position, str) else position
    return F.floor(p / F.lit(chunk_rows)).cast("long")


def dedup_partition(
    keys: Sequence[str], position: str, chunk_rows: int | None = None, scope: Sequence[str] = ()
) -> list[Column]:
    """Window partition of the deduplication: the key, scope columns and the chunk (if any)."""
    part = [F.col(f"`{c}`") for c in (*keys, *scope)]
    if chunk_rows:
        part.append(chunk_of(position, chunk_rows))
    return part


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    chunk_rows: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the smallest ``position`` per key (nulls compare equal).

    ``chunk_rows`` adds floor(position / chunk_rows) to the key, reproducing
    chunk-local deduplication; ``scope`` adds columns such as a micro-batch id.
    With no key column present the input is returned unchanged.
    """
    keys = [k for k in keys if k in df.columns]
    if not keys:
        return df
    # Sorting is fastest if its first column differs in most rows, so text, often a category, and the scope come last.
    text = [k for k in keys if isinstance(df.schema[k].dataType, StringType)]
    keys = [k for k in keys if k not in text] + text
    w = Window.partitionBy(*dedup_partition(keys, position, chunk_rows, scope)).orderBy(F.col(position))
    return df.withColumn("_keep_rank", F.row_number().over(w)).where("_keep_rank = 1").drop("_keep_rank")


def duplicate_groups(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """One row per key held by two or more rows: the key, ``rows`` and ``kept_pos``.

    A plain aggregate: partial aggregation collapses hot keys map-side.
    """
    keys = [k for k in keys if k in df.columns]
    return (
        df.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.count(F.lit(1)).alias("rows"), F.min(position).alias("kept_pos"))
        .where("rows > 1")
    )
