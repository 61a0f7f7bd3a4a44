"""Carts that went idle without being completed, reported once each from the running stream.

A cart's actions form visits: each action follows the one before within ``gap``. Actions older than ``oldest`` when they
arrive are ignored, so a visit is final once the newest arrival lies more than ``oldest`` and ``gap`` after its last
action. Final visits are reported if nothing was completed in them, and forgotten. What a micro-batch leaves open is
stored as one row for each visit and read by the next, so memory and state follow the open visits, not the stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsift.operators.rules import tag_rows, valid_rows
from cartsift.session import path_exists, remove_path
from cartsift.streaming.ingest import EPOCH, CartStream, StreamPaths, overwrite_partitions

_VISIT = "order_id long, first_action timestamp_ntz, last_action timestamp_ntz, completed boolean"


def joined_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Join each cart's visits that lie at most ``gap`` apart. Visits that begin on the same day are joined before the
    shuffle, so a cart with very many actions has one row a day there."""
    ends = (F.min("first_action").alias("first_action"), F.max("last_action").alias("last_action"), F.max("completed").alias("completed"))
    daily = visits.groupBy("order_id", F.to_date("first_action").alias("day")).agg(*ends).drop("day")
    before = Window.partitionBy("order_id").orderBy("first_action", "last_action")
    reached = F.max("last_action").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_action") > reached + F.lit(gap), F.lit(True)).cast("int")
    numbered = daily.withColumn("apart", apart).withColumn("visit", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("order_id", "visit").agg(*ends).drop("visit")


@dataclass
class IdleCarts(CartStream):
    """The stream of rows in the order of their arrival, read for idle carts; it writes nothing but these."""

    gap: timedelta = timedelta(hours=24)
    oldest: timedelta = timedelta(days=30)
    completed: str = "COMPLETED"
    _own: set[int] = field(default_factory=set)

    def process(self, micro_batch: DataFrame, epoch_id: int) -> None:
        spark, root = micro_batch.sparkSession, self.paths.root
        rows = micro_batch.persist()
        try:
            newest = rows.agg(F.max(F.col("arrived_at").cast("timestamp_ntz"))).first()[0]
            if newest is None:
                return
            clock = f"{root}/_clock"
            last = None
            if path_exists(spark, clock):
                seen = spark.read.schema(f"newest timestamp_ntz, {EPOCH} long").parquet(clock).where(F.col(EPOCH) < epoch_id)
                last = seen.orderBy(F.desc(EPOCH)).first()
            newest = max(newest, last["newest"]) if last else newest

            tagged = tag_rows(rows.select("arrived_at", self.spec.position_column, *self.spec.present(rows.columns)), self.spec, carry=("arrived_at",))
            at = F.col("order_date").cast("timestamp_ntz")
            recent = valid_rows(tagged).where(at >= F.col("arrived_at").cast("timestamp_ntz") - F.lit(self.oldest))
            visits = recent.select("order_id", at.alias("first_action"), at.alias("last_action"), F.coalesce(F.col("order_status") == self.completed, F.lit(False)).alias("completed"))
            if last and path_exists(spark, f"{root}/_open/{EPOCH}={last[EPOCH]}"):
                visits = visits.union(spark.read.schema(_VISIT).parquet(f"{root}/_open/{EPOCH}={last[EPOCH]}"))
            visits = joined_visits(visits, self.gap).withColumn(EPOCH, F.lit(epoch_id).cast("long")).persist()
            final = F.col("last_action") + F.lit(self.oldest + timedelta(days=1)) < F.lit(newest).cast("timestamp_ntz")
            overwrite_partitions(visits.where(final & ~F.col("completed")).drop("completed"), f"{root}/idle", [EPOCH], self.spec.compression)
            overwrite_partitions(visits.where(~final), f"{root}/_open", [EPOCH], self.spec.compression)
            visits.unpersist()
            now = spark.createDataFrame([(newest, epoch_id)], f"newest timestamp_ntz, {EPOCH} long")
            overwrite_partitions(now, clock, [EPOCH], self.spec.compression)
        finally:
            rows.unpersist()
        for old in [e for e in self._own if last and e < last[EPOCH]]:  # a replay needs the state of the epoch before
            remove_path(spark, f"{root}/_open/{EPOCH}={old}")
            self._own.remove(old)
        self._own.add(epoch_id)


def idle_carts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All visits reported so far: ``order_id``, ``first_action`` and ``last_action``."""
    schema = f"order_id long, first_action timestamp_ntz, last_action timestamp_ntz, {EPOCH} long"
    path = f"{paths.root}/idle"
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)).drop(EPOCH)
