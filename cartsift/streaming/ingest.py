"""Structured Streaming ingestion of cart rows arriving as micro-batches.

Every logical batch (one ``batch_id``) is cleaned on its own, exactly as the
batch job cleans a table: typing, the validation rules, masking, and keep-first
deduplication with the batch id added to the key, so equal keys in different
batches all survive. No state store or watermark is needed: no batch's result
depends on another's, and late rows are processed like any other.

Exactly-once output comes from idempotent writes rather than from the sink:

* a redelivered batch repeats ``(batch_id, _source_pos)`` pairs; rows are
  collapsed to the smallest ``delivery_id`` first;
* every output of a micro-batch is written under its ``epoch_id`` with
  *dynamic* partition overwrite, so replaying a micro-batch after a crash
  replaces what the crashed attempt wrote instead of adding to it;
* a batch may arrive in any number of files and micro-batches: raw arrivals are
  kept, and whenever rows of a batch arrive, all of its rows are cleaned again and
  written under the current epoch; a ledger names each epoch's batches, and readers
  take every batch from its latest epoch;
* progress lives in the query checkpoint under the shared checkpoint folder,
  so a restarted query resumes after the last committed micro-batch.

Events are partitioned by department and epoch, so each epoch adds one file
per department: file sizes grow with the trigger, not with the batch count.

If cleaning a micro-batch raises anything but a storage error, each logical
batch in it is retried on its own and only the failing ones are quarantined
whole, raw, with reason ``unhandled_batch_error:<message>`` and stage
``batch_<id>``. Write errors are raised, so the query stops and resumes later.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cartsift.operators.dedup import keep_first
from cartsift.operators.masking import mask_columns
from cartsift.operators.metrics import abandoned_counts, flag_abandoned
from cartsift.operators.quarantine import quarantine_rows
from cartsift.operators.rules import raw_name, tag_rows, valid_rows
from cartsift.plans.events import events_schema
from cartsift.plans.job import error_summary
from cartsift.session import path_exists, tune_codegen, utc_now_iso
from cartsift.sinks.lake import restore_blanks, stored_schema, with_blank_marks
from cartsift.spec import BATCH_ERROR_PREFIX, FLAG_COLUMN, REASON_COLUMN, STAGE_COLUMN, TS_COLUMN, CleanSpec

log = logging.getLogger(__name__)

BATCH = "batch_id"
DELIVERY = "delivery_id"
EPOCH = "epoch_id"
#: Neighbouring batches whose raw arrivals share a folder.
BATCHES_PER_GROUP = 64
#: Whether Spark may merge small shuffle partitions of rows that are persisted; read when ``persist`` is called.
_RESIZE_KEPT = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class BatchFailure(RuntimeError):
    """Raised for a logical batch whose processing is forced to fail (fault drills)."""


def arrival_schema(spec: CleanSpec) -> StructType:
    """Schema of delivered rows: ids, position, declared columns as text, arrival time."""
    return StructType(
        [StructField(DELIVERY, LongType()), StructField(BATCH, LongType()), StructField(spec.position_column, LongType())]
        + [StructField(c, StringType()) for c in spec.declared]
        + [StructField("arrived_at", TimestampType())]
    )


@dataclass(frozen=True)
class StreamPaths:
    """Output layout of one stream under a root folder on shared storage."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def metric_parts(self) -> str:
        return f"{self.root}/abandoned_metric_parts"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_batch_ledger"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/_arrivals"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def distinct_deliveries(rows: DataFrame, spec: CleanSpec) -> DataFrame:
    """One row per (batch_id, position): the copy with the smallest delivery id."""
    return keep_first(rows, [spec.position_column, BATCH], DELIVERY)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], compression: str, *, rebalance: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; large partition folders are split over several tasks.

    Without ``rebalance`` the rows are written by the tasks that have them, which saves a shuffle but may give more files.
    """
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_by)
        .parquet(path)
    )


#: Exceptions of the JVM, and error classes of Spark, that mean that data could not be read or written.
_STORAGE_EXCEPTIONS = ("java.io.IOException", "java.io.UncheckedIOException")
_STORAGE_CONDITIONS = ("FAILED_READ_FILE", "PATH_NOT_FOUND", "TASK_WRITE_FAILED")


def is_storage_error(error: BaseException) -> bool:
    """Whether reading or writing failed, rather than the processing of rows: judged by the classes of all causes."""
    if isinstance(error, OSError):
        return True
    condition = getattr(error, "getCondition", lambda: None)() or ""
    if condition.startswith(_STORAGE_CONDITIONS):
        return True
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        kind = cause.getClass()
        while kind is not None:
            if kind.getName() in _STORAGE_EXCEPTIONS:
                return True
            kind = kind.getSuperclass()
        cause = cause.getCause()
    return False


@dataclass
class CartStream:
    """The micro-batch cleaning job; ``process`` is the ``foreachBatch`` function."""

    spec: CleanSpec
    paths: StreamPaths
    run_ts: str = field(default_factory=utc_now_iso)
    fail_batches: frozenset[int] = frozenset()
    after_events: Callable[[int], None] | None = None

    # --- arrivals ---------------------------------------------------------
    def _all_rows(self, rows: DataFrame, epoch_id: int) -> tuple[DataFrame, list[int]]:
        """The micro-batch's rows with those of the same batches that came in earlier epochs, and the ids of these batches.

        The rows are stored first and then read back, so the source is read once and nothing of it is held in memory.
        Arrivals are stored by groups of neighbouring batches. Only the folders of the groups at hand are listed and read,
        so a micro-batch costs the same however much has arrived before.
        """
        spark, root = rows.sparkSession, self.paths.arrivals
        group = F.floor(F.col(BATCH) / BATCHES_PER_GROUP).cast("long")
        stored = rows.withColumn("batch_group", group).withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        overwrite_partitions(stored, root, ["batch_group", EPOCH], self.spec.compression, rebalance=False)
        own = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_group=*/{EPOCH}={epoch_id}")
        if not own.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(own):
            return rows, []
        reader = spark.read.schema(stored.schema).option("basePath", root)
        # The logical batches in one trigger are few (bounded by maxFilesPerTrigger).
        batch_ids = sorted(r[0] for r in reader.parquet(own.toString()).select(BATCH).distinct().collect())
        groups = sorted({b // BATCHES_PER_GROUP for b in batch_ids})
        kept = reader.parquet(*(f"{root}/batch_group={g}" for g in groups))
        return kept.where((F.col(EPOCH) <= epoch_id) & F.col(BATCH).isin(batch_ids)).select(*rows.columns), batch_ids

    # --- cleaning ---------------------------------------------------------
    def _clean(self, rows: DataFrame) -> DataFrame:
        """Events and rejects of a set of delivered rows (any number of batches) in one relation, told apart by the reason.

        Each row is read and typed once for both. A reject goes through the deduplication under its own position, so
        it is always kept; it carries its raw text, and an event its typed values.
        """
        spec = self.spec
        present = spec.present(rows.columns)
        projected = distinct_deliveries(rows, spec).select(BATCH, spec.position_column, *present)
        tagged = tag_rows(projected, spec, carry=(BATCH,))
        rejected = F.col(REASON_COLUMN).isNotNull()
        typed = [F.when(~rejected, F.col(c)).alias(c) for c in present]
        raw = [F.when(rejected, F.col(raw_name(c))).alias(raw_name(c)) for c in present]
        own = F.when(rejected, F.col(spec.position_column)).alias("_rejected_at")
        judged = tagged.select(BATCH, spec.position_column, *typed, *raw, REASON_COLUMN, STAGE_COLUMN, own)
        keys = [k for k in spec.dedup_key if k in present]
        kept = keep_first(judged, [*keys, "_rejected_at"] if keys else [], spec.position_column, spec.chunk_rows, (BATCH,))
        return flag_abandoned(mask_columns(kept.drop("_rejected_at"), spec), spec)

    def _outputs(self, cleaned: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Events, rejects and metric parts of cleaned rows."""
        spec = self.spec
        events = valid_rows(cleaned).select(BATCH, spec.position_column, *spec.present(cleaned.columns), FLAG_COLUMN)
        return events, quarantine_rows(cleaned, spec, self.run_ts, extra=(BATCH,)), self._metric_parts(events)

    def _metric_parts(self, events: DataFrame) -> DataFrame:
        return abandoned_counts(events, [BATCH, *[g for g in self.spec.group_by if g in events.columns]])

    def _check_injected(self, batch_ids: Iterable[int]) -> None:
        forced = sorted(set(batch_ids) & self.fail_batches)
        if forced:
            raise BatchFailure(f"forced failure of batch {forced[0]}")

    def _write(self, spark: SparkSession, epoch_id: int, events: DataFrame, rejects: DataFrame,
               parts: DataFrame, batch_ids: list[int]) -> None:
        spec = self.spec
        epoch = F.lit(epoch_id).cast("long").alias(EPOCH)
        parts_by = [*[p for p in spec.partition_by if p in events.columns], EPOCH]
        overwrite_partitions(with_blank_marks(events, spec.partition_by).select("*", epoch), self.paths.events, parts_by, spec.compression)
        if self.after_events is not None:
            self.after_events(epoch_id)
        overwrite_partitions(rejects.select("*", epoch), self.paths.quarantine, [EPOCH], spec.compression)
        overwrite_partitions(parts.select("*", epoch), self.paths.metric_parts, [EPOCH], spec.compression)
        ledger = spark.createDataFrame([(b,) for b in batch_ids], f"{BATCH} long").select("*", epoch)
        overwrite_partitions(ledger, self.paths.ledger, [EPOCH], spec.compression)

    def _failed_batch_rows(self, rows: DataFrame, failed: dict[int, str]) -> DataFrame:
        """Raw rows of failed batches, once per (batch_id, position), with the batch's error."""
        spec = self.spec
        messages = F.create_map(*[x for b, m in failed.items() for x in (F.lit(b), F.lit(m))])
        raw = distinct_deliveries(rows.where(F.col(BATCH).isin(list(failed))), spec)
        cols = [F.col(BATCH), F.col(spec.position_column)]
        cols += [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in spec.declared]
        cols += [
            F.concat(F.lit(f"{BATCH_ERROR_PREFIX}:"), messages[F.col(BATCH)]).alias(REASON_COLUMN),
            F.concat(F.lit("batch_"), F.col(BATCH).cast("string")).alias(STAGE_COLUMN),
            F.lit(self.run_ts).alias(TS_COLUMN),
        ]
        return raw.select(*cols)

    # --- foreachBatch -----------------------------------------------------
    def process(self, micro_batch: DataFrame, epoch_id: int) -> None:
        spark = micro_batch.sparkSession
        held = []
        try:
            fresh, batch_ids = self._all_rows(micro_batch, epoch_id)
            if not batch_ids:
                return
            try:
                self._check_injected(batch_ids)
                events, rejects, parts = self._outputs(self._hold(self._clean(fresh), held))
            except Exception as error:
                if is_storage_error(error):
                    raise
                log.warning("micro-batch %s failed (%s); isolating its logical batches", epoch_id, error)
                events, rejects, parts = self._clean_each(fresh, batch_ids, held)
            self._write(spark, epoch_id, events, rejects, parts, batch_ids)
        finally:
            for df in held:
                df.unpersist()

    @staticmethod
    def _hold(cleaned: DataFrame, held: list[DataFrame]) -> DataFrame:
        """Compute cleaned rows now, so that their errors show before anything is written, and keep them for all outputs.

        They are kept in as many partitions as their size needs. Spark would otherwise keep one for every shuffle
        partition, and each output would run as many small tasks.
        """
        conf = cleaned.sparkSession.conf
        before = conf.get(_RESIZE_KEPT, "false")
        conf.set(_RESIZE_KEPT, "true")
        try:
            held.append(cleaned.persist(StorageLevel.MEMORY_AND_DISK))
        finally:
            conf.set(_RESIZE_KEPT, before)
        cleaned.count()
        return cleaned

    def _clean_each(self, rows: DataFrame, batch_ids: list[int], held: list[DataFrame]):
        """Find the logical batches that fail on their own; clean the rest.

        Groups of batches are cleaned by bisection, each in its own job, so f
        failing batches among n cost about 2 f log2(n) attempts. The rows of a
        group that succeeds are kept, not computed again. Failing batches are
        quarantined whole, raw, with their own error message.
        """
        failed: dict[int, str] = {}
        kept: list[DataFrame] = []

        def probe(ids: list[int]) -> None:
            # bisect: a group that cleans is done; a failing group is split until single batches remain
            try:
                self._check_injected(ids)
                kept.append(self._hold(self._clean(rows.where(F.col(BATCH).isin(ids))), held))
            except Exception as error:
                if is_storage_error(error):
                    raise
                if len(ids) > 1:
                    probe(ids[: len(ids) // 2])
                    probe(ids[len(ids) // 2:])
                    return
                log.warning("batch %s quarantined whole: %s", ids[0], error)
                failed[ids[0]] = error_summary(error)

        if len(batch_ids) > 1:
            probe(batch_ids[: len(batch_ids) // 2])
            probe(batch_ids[len(batch_ids) // 2:])
        else:
            probe(batch_ids)
        events, rejects, parts = self._outputs(reduce(DataFrame.unionByName, kept) if kept else self._clean(rows.limit(0)))
        if failed:
            rejects = rejects.unionByName(self._failed_batch_rows(rows, failed))
        return events, rejects, parts

    # --- running ----------------------------------------------------------
    def start(self, spark: SparkSession, source: str, *, max_files_per_trigger: int = 8,
              available_now: bool = True) -> StreamingQuery:
        """Start the query over Parquet files arriving under ``source``."""
        tune_codegen(spark)
        stream = (
            spark.readStream.schema(arrival_schema(self.spec))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source)
        )
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.paths.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_available(self, spark: SparkSession, source: str, **kwargs) -> None:
        """Process everything available now, then stop; errors of the query are raised."""
        query = self.start(spark, source, available_now=True, **kwargs)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream stopped with an error: {query.exception()}")


def latest_outputs(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The last epoch that wrote each batch."""
    ledger = spark.read.schema(f"{BATCH} long, {EPOCH} long").parquet(paths.ledger)
    return ledger.groupBy(BATCH).agg(F.max(EPOCH).alias(EPOCH))


def _latest(spark: SparkSession, paths: StreamPaths, rows: DataFrame) -> DataFrame:
    """Rows of each batch from the last epoch that wrote it."""
    return rows.join(latest_outputs(spark, paths), [BATCH, EPOCH], "left_semi") if path_exists(spark, paths.ledger) else rows


def read_stream_events(spark: SparkSession, paths: StreamPaths, spec: CleanSpec, present: Iterable[str]) -> DataFrame:
    """The events the stream has written, read back with their schema."""
    schema = events_schema(spec, tuple(present), scope=[(BATCH, LongType())])
    names = [f.name for f in schema.fields]
    files = stored_schema(schema, spec.partition_by).add(EPOCH, LongType())
    stored = restore_blanks(spark.read.schema(files).parquet(paths.events), spec.partition_by)
    return _latest(spark, paths, stored).select(*names)


def read_stream_quarantine(spark: SparkSession, paths: StreamPaths, spec: CleanSpec) -> DataFrame:
    """The rows the stream has rejected; none if it rejected nothing."""
    text = [*spec.declared, REASON_COLUMN, STAGE_COLUMN, TS_COLUMN]
    fields = [StructField(BATCH, LongType()), StructField(spec.position_column, LongType()), *(StructField(c, StringType()) for c in text)]
    schema = StructType([*fields, StructField(EPOCH, LongType())])
    stored = spark.read.schema(schema).parquet(paths.quarantine) if path_exists(spark, paths.quarantine) else spark.createDataFrame([], schema)
    return _latest(spark, paths, stored).drop(EPOCH)


def stream_metric(spark: SparkSession, paths: StreamPaths, spec: CleanSpec) -> DataFrame:
    """Abandoned rows per group over everything written so far, summed from per-batch parts."""
    parts = _latest(spark, paths, spark.read.parquet(paths.metric_parts))
    keys = [g for g in spec.group_by if g in parts.columns]
    return parts.groupBy(*keys).agg(F.sum("abandoned_count").cast("long").alias("abandoned_count"))
