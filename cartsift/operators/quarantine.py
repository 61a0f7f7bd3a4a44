"""Reject relations: tagging for storage, masked copies, compaction, trends and replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.hashing import hmac_sha256_hex
from cartsift.functions.text import strip_ws
from cartsift.operators.rules import raw_name, rejected_rows, tag_rows
from cartsift.spec import BATCH_ERROR_PREFIX, REASON_COLUMN, STAGE_COLUMN, TS_COLUMN, CleanSpec


def _raw_or_null(df: DataFrame, column: str) -> Column:
    name = raw_name(column)
    if name in df.columns:
        return F.col(f"`{name}`").alias(column)
    return F.lit(None).cast("string").alias(column)


def quarantine_rows(tagged: DataFrame, spec: CleanSpec, run_ts: str, *, keep_position: bool = True,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows of a tagged relation, raw, in storage column order.

    Every declared column appears; one the source lacks is null. ``extra``
    columns (such as a batch id) are carried in front.
    """
    rej = rejected_rows(tagged)
    cols = [F.col(c) for c in extra]
    if keep_position:
        cols.append(F.col(spec.position_column))
    cols += [_raw_or_null(rej, c) for c in spec.declared]
    cols += [F.col(REASON_COLUMN), F.col(STAGE_COLUMN), F.lit(run_ts).alias(TS_COLUMN)]
    return rej.select(*cols)


def mask_quarantine(rows: DataFrame, spec: CleanSpec) -> DataFrame:
    """Replace the personal columns of stored rejects by digests of their trimmed raw text.

    Rejected dates may not parse, so the raw text is hashed; null stays null and
    '' is hashed like any text.
    """
    present = [c for c in spec.pii if c in rows.columns]
    return rows.withColumns({c: hmac_sha256_hex(strip_ws(F.col(f"`{c}`")), spec.pii_key) for c in present})


def compact(history: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (nulls equal) into one, with the number of ``copies``."""
    cols = [F.col(f"`{c}`") for c in history.columns]
    return history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def reason_kind(reason: Column) -> Column:
    """The reason up to its first ':' (the whole reason when it has none)."""
    return F.substring_index(reason, ":", 1)


def quarantine_day(ts_text: Column) -> Column:
    """UTC calendar day of an ISO-8601 timestamp text with an offset."""
    # seconds since the epoch identify the instant whatever the session time zone
    seconds = F.unix_seconds(F.try_to_timestamp(ts_text))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def trend(history: DataFrame) -> DataFrame:
    """Stored rejects per UTC day of ``_quarantine_ts`` and reason kind."""
    return (
        history.groupBy(
            quarantine_day(F.col(TS_COLUMN)).alias("quarantine_day"),
            reason_kind(F.col(REASON_COLUMN)).alias("reason_kind"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unusual_days(daily: DataFrame, times: float = 5.0) -> DataFrame:
    """Mark days with far more rejects of a kind than usual: above the median by over ``times`` the median deviation.

    ``daily`` is the result of ``trend``. Medians stay put however high the bad days are. A deviation below 1 counts as 1.
    """
    kind = Window.partitionBy("reason_kind")
    known = daily.withColumn("median_rows", F.median("rows").over(kind))
    known = known.withColumn("deviation", F.median(F.abs(F.col("rows") - F.col("median_rows"))).over(kind))
    limit = F.col("median_rows") + times * F.greatest("deviation", F.lit(1.0))
    return known.select("quarantine_day", "reason_kind", "rows", "median_rows", "deviation", (F.col("rows") > limit).alias("is_unusual"))


def replay_failed_batches(history: DataFrame, spec: CleanSpec) -> DataFrame:
    """Run stored rows of failed batches through the rules again, once per distinct raw row.

    ``fate`` is 'clean' when the row passes, else the reason of its first failed rule.
    """
    raw_cols = [c for c in spec.declared if c in history.columns]
    failed = history.where(F.col(REASON_COLUMN).startswith(BATCH_ERROR_PREFIX + ":"))
    distinct_rows = failed.select(*[F.col(f"`{c}`") for c in raw_cols]).distinct()
    tagged = tag_rows(distinct_rows, spec)
    return tagged.select(
        *[F.col(f"`{raw_name(c)}`").alias(c) for c in raw_cols],
        F.coalesce(F.col(REASON_COLUMN), F.lit("clean")).alias("fate"),
    )
