"""Readers for cart exports: whole tables, and tables cut into position ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartsift.spec import CleanSpec


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows round-robin over ``partitions`` tasks; without a number, leave them as they are read.

    Worth its shuffle only for an export in a few row groups, which few tasks would clean otherwise.
    """
    return df.repartition(partitions) if partitions else df


def as_raw_text(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Cast the declared columns present to text, as a transactional export hands them over.

    Columns are addressed by ordinal, so a differently cased twin of a declared
    name is never picked up by Spark's case-insensitive resolution.
    """
    present = set(spec.present(df.columns))
    cols = []
    for i, name in enumerate(df.columns):
        c = df[i]
        if name in present and not isinstance(df.schema[i].dataType, StringType):
            c = c.cast("string").alias(name)
        cols.append(c)
    return df.select(*cols)


def position_ranges(lo: int, hi: int, n: int) -> list[tuple[int, int]]:
    """Cut [lo, hi] into min(n, span) contiguous half-open ranges [start, end) of near-equal span."""
    if n <= 0:
        raise ValueError("the number of ranges must be positive")
    span = hi - lo + 1
    n = min(n, span)
    bounds = [lo + (span * i) // n for i in range(n + 1)]
    return [(bounds[i], bounds[i + 1]) for i in range(n)]


def read_position_ranges(df: DataFrame, position: str, ranges: int) -> DataFrame:
    """Read a table in ``ranges`` partitions, one per contiguous position range, without a shuffle.

    The bounds come from one min/max aggregate. Each range is a filter on the position that reaches the scan, so files
    and row groups outside it are skipped. Rows without a position belong to the first range.
    """
    # else a union of single partitions is one partition again
    df.sparkSession.conf.set("spark.sql.unionOutputPartitioning", "false")
    lo, hi = df.agg(F.min(position), F.max(position)).first()
    if lo is None:
        return df.coalesce(1)
    at = F.col(position)
    parts = [df.where((at >= start) & (at < end)) for start, end in position_ranges(int(lo), int(hi), ranges)]
    parts[0] = df.where(at.isNull() | (at < position_ranges(int(lo), int(hi), ranges)[0][1]))
    return reduce(DataFrame.unionAll, [part.coalesce(1) for part in parts])
