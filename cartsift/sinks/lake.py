"""Hive-partitioned Parquet datasets of the data lake.

Writes replace the dataset in full (static overwrite), so partitions that the
new run does not produce disappear too. An empty input still replaces the
dataset, leaving an empty one that reads back with an explicit schema; the
``skip_empty`` option keeps the old dataset instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

# A partition folder can't tell '' from null, so the files note in a column of this prefix where '' was meant.
BLANK_PREFIX = "_blank_"


def with_blank_marks(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add a column per partition column that is true where its value is '', and null elsewhere."""
    return df.withColumns({BLANK_PREFIX + c: F.when(F.col(f"`{c}`").cast("string") == "", F.lit(True)) for c in partition_by if c in df.columns})


def restore_blanks(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Give marked rows their '' back and drop the marks."""
    marked = [c for c in partition_by if BLANK_PREFIX + c in df.columns]
    restored = {c: F.when(F.col(f"`{BLANK_PREFIX}{c}`"), F.lit("")).otherwise(F.col(f"`{c}`")) for c in marked if dict(df.dtypes)[c] == "string"}
    return df.withColumns(restored).drop(*[BLANK_PREFIX + c for c in marked]) if marked else df


def stored_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """The schema of a dataset's files, marks of '' included."""
    return StructType([*schema.fields, *(StructField(BLANK_PREFIX + c, BooleanType()) for c in partition_by if c in schema.names)])


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    compression: str = "snappy",
    skip_empty: bool = False,
    rebalance: bool = False,
) -> bool:
    """Replace the dataset at ``path``; returns False when skipped because the input was empty.

    Partition columns that the frame lacks are ignored. ``rebalance`` adds a
    rebalance hint on the partition columns so adaptive execution splits hot
    partitions into evenly sized files (worth a shuffle for small outputs that
    would otherwise scatter into many tiny files).
    """
    parts = [c for c in partition_by if c in df.columns]
    if skip_empty and df.isEmpty():
        return False
    out = df.hint("rebalance", *parts) if rebalance else df
    writer = (
        out.write.mode("overwrite")
        .option("compression", compression)
        .option("partitionOverwriteMode", "static")
    )
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return True


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with its schema, so partition values stay text and an emptied dataset still reads.

    The default partition (written for null and '' values) reads back as null.
    Columns come back in schema order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f"`{f.name}`" for f in schema.fields])
