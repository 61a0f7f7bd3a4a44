"""The cart stream with short-lived raw arrivals, merged outputs and a rule for deliveries that come too late.

A batch is open for a fixed time after its first row arrived. Rows on time are cleaned as in ``CartStream``. When the
newest arrival shows that a batch has closed, its raw rows are deleted, clear session ids included, and only its row
positions are kept. A row that comes later either repeats such a position, and is ignored, or is new, and goes to a
quarantine of its own, raw; it never changes events.

Each micro-batch leaves small files. Once enough of them hold closed batches, these are written again together, under
an output number of their own. Readers take every batch from its latest output, so they see each event once at any
time. Outputs that nobody needs any more are removed at the next merge, which leaves readers time to finish.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.session import path_exists, remove_path
from cartsift.spec import CleanSpec
from cartsift.streaming.ingest import (
    BATCH,
    EPOCH,
    CartStream,
    StreamPaths,
    latest_outputs,
    overwrite_partitions,
    read_stream_events,
    read_stream_quarantine,
)

_TIMES = f"{BATCH} long, first_at timestamp, last_at timestamp, {EPOCH} long"


def _times(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """When the first and the last row of each batch arrived."""
    stored = spark.read.schema(_TIMES).parquet(f"{paths.root}/_arrival_times")
    return stored.groupBy(BATCH).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def _positions(spark: SparkSession, paths: StreamPaths, spec: CleanSpec) -> DataFrame:
    """The (batch, position) pairs of all rows on time, each once."""
    path = f"{paths.root}/_positions"
    schema = f"{BATCH} long, {spec.position_column} long, {EPOCH} long"
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return stored.select(BATCH, spec.position_column).distinct()


def late_rows(spark: SparkSession, paths: StreamPaths, spec: CleanSpec) -> DataFrame:
    """Rows that came after their batch had closed. New ones are raw; of repeats only the position is kept."""
    text = ", ".join(f"{c} string" for c in spec.declared)
    schema = f"{BATCH} long, {spec.position_column} long, is_new boolean, {text}, arrived_at timestamp, {EPOCH} long"
    path = f"{paths.root}/late"
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)).drop(EPOCH)


@dataclass
class RetainedStream(CartStream):
    """A ``CartStream`` that forgets raw arrivals once their batch has been open for ``open_for``.

    Outputs of a micro-batch have even numbers, merged ones odd numbers. ``merge_at`` outputs with closed batches are
    merged together. Outputs are only removed by the run that wrote them; those of a run before a restart stay unread.
    """

    open_for: timedelta = timedelta(hours=12)
    merge_at: int = 16
    _own: set[int] = field(default_factory=set)
    _superseded: set[int] = field(default_factory=set)

    def process(self, micro_batch: DataFrame, epoch_id: int) -> None:
        spark, number = micro_batch.sparkSession, 2 * epoch_id
        rows = micro_batch.persist()
        try:
            times = rows.groupBy(BATCH).agg(F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
            self._store(times, "_arrival_times", number)
            dated = rows.join(_times(spark, self.paths).select(BATCH, "first_at"), BATCH)
            in_time = F.col("arrived_at") <= F.col("first_at") + F.lit(self.open_for)
            on_time = dated.where(in_time).select(*rows.columns)
            self._store(on_time.select(BATCH, self.spec.position_column).distinct(), "_positions", number)
            self._set_aside(dated.where(~in_time).select(*rows.columns), number)
            super().process(on_time, number)
            self._own.add(number)
        finally:
            rows.unpersist()
        times = _times(spark, self.paths)
        newest = times.agg(F.max("last_at")).first()[0]
        closed = times.where(F.col("first_at") + F.lit(self.open_for) < F.lit(newest)).select(BATCH)
        self._forget_arrivals(spark, closed)
        self._merge(spark, closed, number + 1)

    def _store(self, rows: DataFrame, name: str, number: int) -> None:
        overwrite_partitions(rows.withColumn(EPOCH, F.lit(number).cast("long")), f"{self.paths.root}/{name}", [EPOCH], self.spec.compression)

    def _set_aside(self, late: DataFrame, number: int) -> None:
        at = [BATCH, self.spec.position_column]
        known = _positions(late.sparkSession, self.paths, self.spec).withColumn("known", F.lit(True))
        judged = late.join(known, at, "left").withColumn("is_new", F.col("known").isNull())
        raw = [F.when(F.col("is_new"), F.col(c)).alias(c) for c in self.spec.declared if c in late.columns]
        self._store(judged.select(*at, "is_new", *raw, "arrived_at"), "late", number)

    def _forget_arrivals(self, spark: SparkSession, closed: DataFrame) -> None:
        """Write the folders that hold rows of closed batches again without them; a row of nulls marks that each is done."""
        if not path_exists(spark, self.paths.arrivals):
            return
        kept, folder = spark.read.parquet(self.paths.arrivals), ["batch_group", EPOCH]
        changed = kept.join(closed, BATCH, "left_semi").select(*folder).distinct().persist()
        if not changed.isEmpty():
            left = kept.join(closed, BATCH, "left_anti").join(changed, folder, "left_semi").where(F.col(BATCH).isNotNull())
            overwrite_partitions(left.unionByName(changed, allowMissingColumns=True), self.paths.arrivals, folder, self.spec.compression)
        changed.unpersist()

    def _merge(self, spark: SparkSession, closed: DataFrame, number: int) -> None:
        """Write the closed batches of many outputs as one, and remove what the merge before made superfluous."""
        if not path_exists(spark, self.paths.ledger):
            return
        latest = latest_outputs(spark, self.paths)
        small = latest.where(F.col(EPOCH) % 2 == 0).join(closed, BATCH, "left_semi").collect()  # at most the batches of ``merge_at`` triggers
        if len({r[EPOCH] for r in small}) < self.merge_at:
            return
        batches = [r[BATCH] for r in small]
        chosen = F.col(BATCH).isin(batches)
        events = read_stream_events(spark, self.paths, self.spec, self.spec.declared).where(chosen)
        rejects = read_stream_quarantine(spark, self.paths, self.spec).where(chosen)
        parts = spark.read.parquet(self.paths.metric_parts).join(latest, [BATCH, EPOCH], "left_semi").where(chosen).drop(EPOCH)
        self._write(spark, number, events, rejects, parts, batches)
        for old in self._superseded:
            self._remove(spark, old)
        self._own.add(number)
        self._own -= self._superseded
        used = {r[0] for r in latest_outputs(spark, self.paths).select(EPOCH).distinct().collect()}
        self._superseded = self._own - used

    def _remove(self, spark: SparkSession, number: int) -> None:
        """Remove an output that this run has written."""
        for pattern in (f"{self.paths.events}/*", self.paths.quarantine, self.paths.metric_parts):
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/{EPOCH}={number}")
            for found in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []:
                remove_path(spark, found.getPath().toString())


def retention_account(spark: SparkSession, paths: StreamPaths, spec: CleanSpec) -> DataFrame:
    """Per batch: distinct rows on time, events written, and late rows that repeat one on time or are new."""
    rows = _positions(spark, paths, spec).groupBy(BATCH).agg(F.count("*").alias("rows_in"))
    events = read_stream_events(spark, paths, spec, spec.declared).groupBy(BATCH).agg(F.count("*").alias("events"))
    late = late_rows(spark, paths, spec).groupBy(BATCH).agg(F.count_if(~F.col("is_new")).alias("late_repeats"), F.count_if("is_new").alias("late_new"))
    found = rows.join(events, BATCH, "left").join(late, BATCH, "left")
    return found.select(BATCH, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_in", "events", "late_repeats", "late_new")))
