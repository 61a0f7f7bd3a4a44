"""The end-to-end cleaning job.

The source is projected to the declared columns (pruning undeclared ones at the
scan) and tagged in one narrow stage. It is read twice, and nothing of it is kept
in between:

1. the quarantine is written (first, so a later failure cannot lose it), and the
   rows read and rejected are counted on the way;
2. valid rows are deduplicated, masked, flagged and written as a new part of
   ``events/``, Hive-partitioned by the partition columns;
3. the abandoned metric is counted from the stored events and written as a new
   part of ``abandoned_metrics/``, with the same partition column;
4. both parts become the lake's next version, which replaces the one before for
   readers; a run that stops earlier leaves that one as it was;
5. the run summary is assembled from the counts.

Key columns for grouping and partitioning are checked before anything is
written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartsift.operators.audit import SUMMARY_SCHEMA
from cartsift.operators.metrics import abandoned_counts
from cartsift.operators.quarantine import quarantine_rows
from cartsift.operators.rules import tag_rows
from cartsift.operators.schema import SchemaReport, project_declared, schema_report
from cartsift.plans.events import events_from_tagged, events_schema, metric_schema
from cartsift.session import new_run_id, remove_path, tune_codegen, utc_now_iso
from cartsift.sinks.lake import read_dataset, restore_blanks, stored_schema, with_blank_marks, write_dataset
from cartsift.sinks.quarantine import write_quarantine
from cartsift.sinks.versions import EVENTS, METRICS, Version, VersionedLake
from cartsift.spec import REASON_COLUMN, CleanSpec

log = logging.getLogger(__name__)


class MissingKeyColumns(ValueError):
    """A metric group key or partition key column is absent from the source."""


class LakeWriteFailed(RuntimeError):
    """Writing events or the metric failed; the quarantine of the run was already written."""

    def __init__(self, message: str, quarantine_path: str | None, counts: dict[str, int]) -> None:
        super().__init__(message)
        self.quarantine_path = quarantine_path
        self.counts = counts


@dataclass(frozen=True)
class JobResult:
    """Where a run wrote its outputs, what it found, and its row accounting."""

    summary: DataFrame
    counts: dict[str, int]
    events: DataFrame
    events_path: str
    metrics_path: str
    quarantine_path: str | None
    report: SchemaReport
    run_id: str
    run_ts: str
    events_schema: object
    metrics_schema: object
    lake: VersionedLake
    version: Version | None


def error_summary(error: BaseException) -> str:
    """The whole message of an error; of its innermost cause when Spark wraps one from the JVM."""
    cause = getattr(error, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return (cause.toString() if cause is not None else str(error)).strip() or type(error).__name__


def check_keys(columns: Sequence[str], spec: CleanSpec) -> None:
    present = set(spec.present(columns))
    absent = [c for c in (*spec.group_by, *spec.partition_by) if c not in present]
    if absent:
        raise MissingKeyColumns(f"group or partition key columns absent from the source: {sorted(set(absent))}")


def run_clean_job(
    spark: SparkSession,
    source: DataFrame,
    spec: CleanSpec,
    lake_root: str,
    quarantine_root: str,
    *,
    run_ts: str | None = None,
    run_id: str | None = None,
    masked: Sequence[str] | None = None,
    rebalance_output: bool = False,
) -> JobResult:
    """Clean one export and write quarantine, events and abandoned metric; return the summary.

    ``source`` must carry the position column and the raw declared columns.
    The summary's law always holds: total_in = total_out + quarantined + duplicates.
    ``events`` of the result reads the stored version, also after later runs. With ``skip_empty``, a run that
    keeps no row adds no version, and ``version`` is the one that stays current, if any.
    """
    if not spec.pii_key and (spec.pii if masked is None else masked):
        raise ValueError("a hashing key is required to mask personal columns")
    report = schema_report(source.columns, spec)
    if report.extra:
        log.warning("undeclared columns dropped: %s", list(report.extra))
    if report.absent:
        log.warning("declared columns absent: %s", list(report.absent))
    check_keys(source.columns, spec)
    tune_codegen(spark)
    run_ts = run_ts or utc_now_iso()
    run_id = run_id or new_run_id()
    present = spec.present(source.columns)

    tagged = tag_rows(project_declared(source, spec, warn=False), spec)
    seen = Observation()
    counted = tagged.observe(seen, F.count(F.lit(1)).alias("total_in"), F.count_if(F.col(REASON_COLUMN).isNotNull()).alias("quarantined"))
    q_path = write_quarantine(quarantine_rows(counted, spec, run_ts, keep_position=False), quarantine_root, spec, run_id)
    total_in, quarantined = seen.get.get("total_in", 0), seen.get.get("quarantined", 0)
    if not quarantined and not spec.quarantine_append:
        remove_path(spark, q_path)  # this run's own folder, which holds no row
        q_path = None

    e_schema = events_schema(spec, present, masked)
    m_schema = metric_schema(spec, present, e_schema)
    lake = VersionedLake(spark, lake_root)
    events_path, metrics_path = lake.path(EVENTS, run_id), lake.path(METRICS, run_id)
    try:
        events = with_blank_marks(events_from_tagged(tagged, spec, masked=masked), spec.partition_by)
        written = write_dataset(events, events_path, spec.partition_by, compression=spec.compression,
                                skip_empty=spec.skip_empty, rebalance=rebalance_output)
        if written:
            stored = read_dataset(spark, events_path, stored_schema(e_schema, spec.partition_by))
            events = restore_blanks(stored, spec.partition_by)
        else:
            events = spark.createDataFrame([], e_schema)
        total_out = events.count()
        if written:
            metrics = abandoned_counts(events, [g for g in spec.group_by if g in present])
            write_dataset(metrics, metrics_path, spec.partition_by, compression=spec.compression)
            version = lake.add([run_id], run_id)
        else:
            version = lake.current()
    except Exception as error:
        log.error("lake write failed in run %s; quarantine kept at %s", run_id, q_path)
        raise LakeWriteFailed(f"lake write failed: {error_summary(error)}", q_path,
                              {"total_in": total_in, "quarantined": quarantined}) from error

    counts = {
        "total_in": total_in,
        "total_out": total_out,
        "quarantined": quarantined,
        "duplicates": total_in - quarantined - total_out,
    }
    summary = spark.createDataFrame([tuple(counts.values())], SUMMARY_SCHEMA)
    log.info("run %s complete: %s", run_id, counts)
    return JobResult(
        summary=summary,
        counts=counts,
        events=events,
        events_path=events_path,
        metrics_path=metrics_path,
        quarantine_path=q_path,
        report=report,
        run_id=run_id,
        run_ts=run_ts,
        events_schema=e_schema,
        metrics_schema=m_schema,
        lake=lake,
        version=version,
    )
