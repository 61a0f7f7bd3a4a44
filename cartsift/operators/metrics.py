"""The abandoned flag and the metrics built on it.

All metrics are hash aggregates with partial (map-side) aggregation, so a hot
department or session is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsift.spec import FLAG_COLUMN, CleanSpec


def flag_abandoned(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Add ``is_abandoned``: the normalised status equals the configured value; never null."""
    if spec.status_column not in df.columns:
        return df.withColumn(FLAG_COLUMN, F.lit(False))
    status = F.col(f"`{spec.status_column}`")
    return df.withColumn(FLAG_COLUMN, F.coalesce(status == F.lit(spec.abandoned_value), F.lit(False)))


def abandoned_counts(events: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Abandoned rows per group; null is its own group and groups without abandoned rows are absent."""
    missing = [g for g in group_by if g not in events.columns]
    if missing:
        raise ValueError(f"metric group key columns absent: {missing}")
    return (
        events.where(F.col(FLAG_COLUMN))
        .groupBy(*[F.col(f"`{g}`") for g in group_by])
        .agg(F.count(F.lit(1)).alias("abandoned_count"))
    )


def abandonment_rate(events: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Events rows, abandoned rows and their share per group, for every group with an events row."""
    return (
        events.groupBy(*[F.col(f"`{g}`") for g in group_by])
        .agg(
            F.count(F.lit(1)).alias("events_rows"),
            F.count_if(F.col(FLAG_COLUMN)).alias("abandoned_count"),
        )
        .withColumn("abandoned_share", F.col("abandoned_count") / F.col("events_rows"))
    )


def abandoned_by_session(events: DataFrame, session: str, department: str) -> DataFrame:
    """Abandoned rows and distinct departments per (masked) session.

    Two aggregates instead of ``count(DISTINCT ...)``: the first collapses
    (session, department) pairs map-side, so a session holding a tenth of all
    rows reaches the second stage as a handful of rows. Null is a department.
    """
    pairs = (
        events.where(F.col(FLAG_COLUMN))
        .groupBy(session, department)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy(session).agg(
        F.sum("n").cast("long").alias("abandoned_count"),
        F.count(F.lit(1)).alias("departments"),
    )


def approx_sessions(events: DataFrame, session: str, department: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per department among abandoned rows.

    The sketch is a fixed-size buffer per group, so memory does not grow with the
    number of sessions; ``rsd`` 0.01 keeps estimates well inside a 5% error.
    """
    return (
        events.where(F.col(FLAG_COLUMN))
        .groupBy(department)
        .agg(F.approx_count_distinct(session, rsd).cast("double").alias("approx_sessions"))
    )


def cart_recovery(valid: DataFrame, cart: str, group: str, status: str, date: str, abandoned: str = "ABANDONED", completed: str = "COMPLETED") -> DataFrame:
    """Per group, the abandoned carts and how many of them were completed later, in whatever group.

    A cart is one ``cart`` id within one group. The first aggregate leaves a row per cart, so repeated actions collapse
    before the shuffle, and only the few groups of a cart meet in the window.
    """
    at = F.col(date)
    carts = valid.groupBy(cart, group).agg(
        F.max(F.when(F.col(status) == abandoned, at)).alias("left_at"), F.max(F.when(F.col(status) == completed, at)).alias("done_at")
    )
    done = F.max("done_at").over(Window.partitionBy(cart))
    left = carts.withColumn("done_at", done).where("left_at IS NOT NULL")
    counts = left.groupBy(group).agg(F.count(F.lit(1)).alias("abandoned_carts"), F.count_if(F.col("done_at") > F.col("left_at")).alias("recovered_carts"))
    return counts.withColumn("recovery_rate", F.col("recovered_carts") / F.col("abandoned_carts"))


#: Registers of a daily summary, as a power of two: estimates err by less than 1 % as a rule.
SKETCH_SIZE = 14


def daily_sessions(rows: DataFrame, session: str, department: str, at: str) -> DataFrame:
    """A summary of the distinct sessions for each department and UTC day: a sketch of hashes, of 16 KB at most."""
    return rows.groupBy(F.to_date(at).alias("order_day"), department).agg(F.hll_sketch_agg(session, F.lit(SKETCH_SIZE)).alias("sessions"))


def sessions_of_days(summaries: DataFrame, department: str, start: str, end: str) -> DataFrame:
    """Estimated distinct sessions for each department over the days ``start`` to ``end``, from daily summaries."""
    chosen = summaries.where(F.col("order_day").between(start, end))
    return chosen.groupBy(department).agg(F.hll_sketch_estimate(F.hll_union_agg("sessions")).cast("double").alias("approx_sessions"))


def sessions_of_last_days(summaries: DataFrame, department: str, days: int) -> DataFrame:
    """The same for each day and department with a summary, over that day and the ``days`` - 1 before it."""
    recent = Window.partitionBy(department).orderBy(F.unix_date("order_day")).rangeBetween(1 - days, 0)
    joined = F.hll_union_agg("sessions").over(recent)
    return summaries.select("order_day", department, F.hll_sketch_estimate(joined).cast("double").alias("approx_sessions"))
