"""Row accounting: rejects per stage, counts per read chunk, and the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.operators.dedup import chunk_of
from cartsift.spec import REASON_COLUMN, STAGE_COLUMN, CleanSpec

SUMMARY_SCHEMA = "total_in bigint, total_out bigint, quarantined bigint, duplicates bigint"


def stage_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per (stage, reason) present."""
    return rejects.groupBy(STAGE_COLUMN, REASON_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def tagged_counts(tagged: DataFrame) -> tuple[int, int]:
    """(rows in, rows rejected) of a tagged relation, from one aggregate."""
    row = tagged.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(REASON_COLUMN).isNotNull()).alias("q"),
    ).first()
    return int(row["n"]), int(row["q"])


def chunk_counts(tagged: DataFrame, kept: DataFrame, position: str, chunk_rows: int) -> DataFrame:
    """Rows in, out, rejected and dropped as duplicates per read chunk.

    ``kept`` holds the positions that survived deduplication. Both sides are
    reduced to one row per chunk before they meet, so the join is tiny.
    """
    per_chunk = tagged.groupBy(chunk_of(position, chunk_rows).alias("chunk_id")).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(REASON_COLUMN).isNotNull()).alias("quarantined"),
    )
    out = kept.groupBy(chunk_of(position, chunk_rows).alias("chunk_id")).agg(
        F.count(F.lit(1)).alias("rows_out")
    )
    return (
        per_chunk.join(out, "chunk_id", "left")
        .select(
            "chunk_id",
            "rows_in",
            F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
            "quarantined",
            (F.col("rows_in") - F.col("quarantined") - F.coalesce("rows_out", F.lit(0))).cast("long").alias(
                "duplicates"
            ),
        )
    )


def summary_counts(tagged: DataFrame, spec: CleanSpec) -> DataFrame:
    """Rows in, out, rejected and dropped as duplicates, in one pass without deduplicating rows.

    Keep-first deduplication keeps exactly one row per distinct key among valid
    rows, so rows out is that distinct count. Spark plans it as a partial
    aggregate on the key before the shuffle, so hot keys collapse map-side.
    """
    keys = [F.col(f"`{k}`") for k in spec.dedup_key if k in tagged.columns]
    if spec.chunk_rows:
        keys.append(chunk_of(spec.position_column, spec.chunk_rows))
    valid = F.col(REASON_COLUMN).isNull()
    out = F.count_distinct(F.when(valid, F.struct(*keys))) if keys else F.count_if(valid)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("total_in"),
        out.alias("total_out"),
        F.count_if(~valid).alias("quarantined"),
    )
    return counts.select(
        "total_in", "total_out", "quarantined",
        (F.col("total_in") - F.col("total_out") - F.col("quarantined")).alias("duplicates"),
    )


def reconcile(written: DataFrame, expected: DataFrame, batches: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per batch, how many rows were written and expected, and how many are ``missing`` or ``surplus``.

    Rows match if all columns are equal, nulls included, and each matches at most one other, so a row written twice
    counts once as surplus. ``batches`` names the batches to report, those without rows included.
    """
    cols = expected.columns
    sides = written.select(*cols, F.lit(1).alias("w"), F.lit(0).alias("e")).unionAll(expected.select(*cols, F.lit(0), F.lit(1)))
    rows = sides.groupBy(*cols).agg(F.sum("w").alias("w"), F.sum("e").alias("e")).select(batch, "w", "e")
    rows = rows.unionAll(batches.select(batch).distinct().select(batch, F.lit(0).cast("long"), F.lit(0).cast("long")))
    return rows.groupBy(batch).agg(
        F.sum("w").alias("stream_rows"), F.sum("e").alias("batch_rows"),
        F.sum(F.greatest(F.col("e") - F.col("w"), F.lit(0))).alias("missing"), F.sum(F.greatest(F.col("w") - F.col("e"), F.lit(0))).alias("surplus"),
    )
