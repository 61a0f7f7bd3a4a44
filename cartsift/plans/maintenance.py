"""Upkeep of stored datasets: safe replacement, compaction, erasure of sessions and loads of new batches."""

from __future__ import annotations

import hashlib
import hmac
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cartsift.functions.hashing import hmac_sha256_hex, is_hex_digest
from cartsift.functions.text import strip_ws
from cartsift.operators.dedup import keep_first
from cartsift.operators.masking import digest_of, mask_columns
from cartsift.operators.metrics import abandoned_counts, flag_abandoned
from cartsift.operators.quarantine import compact, quarantine_rows
from cartsift.operators.rules import tag_rows, valid_rows
from cartsift.plans.job import JobResult, error_summary
from cartsift.session import new_run_id, path_exists, remove_path, utc_now_iso
from cartsift.sinks.lake import read_dataset, restore_blanks, stored_schema, with_blank_marks, write_dataset
from cartsift.sinks.quarantine import quarantine_columns, read_quarantine, write_quarantine_frame
from cartsift.sinks.versions import EVENTS, METRICS, Version
from cartsift.spec import CleanSpec


class ReplacementInterrupted(RuntimeError):
    """A dataset could not be replaced in full; ``copy`` holds all of its new rows."""

    def __init__(self, message: str, copy: str) -> None:
        super().__init__(message)
        self.copy = copy


def replace_dataset(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the dataset at ``path`` by ``rows``, which may be read from it.

    The rows are first written in full beside the dataset, so at any moment one of the two is complete. The copy goes
    once the dataset is replaced; if that fails, it stays, and the error names it.
    """
    copy = f"{path.rstrip('/')}_replacement_{uuid.uuid4().hex}"
    write_dataset(rows, copy)
    try:
        write_dataset(read_dataset(spark, copy, rows.schema), path, partition_by)
    except Exception as error:
        raise ReplacementInterrupted(f"replacing {path} failed; its rows are kept at {copy}: {error_summary(error)}", copy) from error
    remove_path(spark, copy)


def compact_standing_quarantine(spark: SparkSession, path: str, spec: CleanSpec) -> DataFrame:
    """Replace the standing Parquet quarantine at ``path`` by its distinct rows with ``copies``, and read it back."""
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    cols = [c for c in quarantine_columns(spec) if c in stored.columns]
    if "copies" in stored.columns:
        # already compacted once: weigh each stored row by its copies
        weighted = stored.groupBy(*cols).agg(F.sum(F.coalesce("copies", F.lit(1))).cast("long").alias("copies"))
    else:
        weighted = compact(stored.select(*cols))
    replace_dataset(spark, weighted, path)
    return spark.read.parquet(path).select(*cols, "copies")


def erase_sessions(spark: SparkSession, run: JobResult, spec: CleanSpec, quarantine_path: str, sessions: Sequence[str],
                   column: str = "session_id") -> DataFrame:
    """Remove all rows of the given clear session ids from every version of the lake and from the standing Parquet quarantine.

    The lake knows sessions by their digests, the quarantine by their trimmed text. Each version's abandoned metric is
    counted anew from the events left. Returns one row per dataset with its rows before, removed and left, in the
    current version; for the metric these are sums of its counts. Parts without such rows are not rewritten.
    """
    lake, parts = run.lake, spec.partition_by
    digests = [hmac.new(spec.pii_key, s.encode(), hashlib.sha256).hexdigest() for s in sessions]
    by_digest = F.coalesce(F.col(column).isin(digests), F.lit(False))
    by_text = F.coalesce(strip_ws(column).isin(list(sessions)), F.lit(False))
    current, schema = lake.current(), stored_schema(_with_origin(run), parts)
    stored = read_quarantine(spark, quarantine_path, spec, "parquet")

    def counts(rows: DataFrame, listed: Column) -> tuple[int, int]:
        return tuple(rows.agg(F.count(F.lit(1)), F.count_if(listed)).first())

    def abandoned() -> int:
        return lake.read(METRICS, [current.metrics], run.metrics_schema).agg(F.sum("abandoned_count")).first()[0] or 0

    events, rejects, metric = counts(lake.read(EVENTS, current.events, schema), by_digest), counts(stored, by_text), abandoned()
    if rejects[1]:
        replace_dataset(spark, stored.where(~by_text), quarantine_path)
    changed = set()
    for part in sorted({p for v in lake.versions() for p in v.events}):
        rows = lake.read(EVENTS, [part], schema)
        if not rows.where(by_digest).isEmpty():
            replace_dataset(spark, rows.where(~by_digest), lake.path(EVENTS, part), parts)
            changed.add(part)
    for version in {v.metrics: v for v in lake.versions() if changed & set(v.events)}.values():
        replace_dataset(spark, _metric(run, spec, version.events), lake.path(METRICS, version.metrics), parts)
    left = abandoned()
    receipt = [(name, before, gone, before - gone) for name, (before, gone) in
               {"events": events, "quarantine": rejects, "abandoned_metrics": (metric, metric - left)}.items()]
    return spark.createDataFrame(receipt, "dataset string, rows_before bigint, rows_removed bigint, rows_left bigint")


def _with_origin(run: JobResult) -> StructType:
    """The schema of the run's events with the table and the batch that a row came from."""
    origin = [StructField("source_table", StringType()), StructField("batch_id", LongType())]
    return StructType([*origin, *run.events_schema.fields])


def _metric(run: JobResult, spec: CleanSpec, parts: Sequence[str]) -> DataFrame:
    """The abandoned metric of all events in some parts."""
    events = run.lake.read(EVENTS, parts, stored_schema(run.events_schema, spec.partition_by))
    return abandoned_counts(restore_blanks(events, spec.partition_by), [g for g in spec.group_by if g in events.columns])


def loaded_events(run: JobResult, first_source: str) -> DataFrame:
    """All events of the current version with the table and the batch that each came from; the first run's have no batch."""
    stored = run.lake.read(EVENTS, run.lake.current().events, _with_origin(run))
    return stored.withColumn("source_table", F.coalesce("source_table", F.lit(first_source)))


def load_batches(spark: SparkSession, run: JobResult, rows: DataFrame, spec: CleanSpec, source: str, quarantine_path: str) -> Version:
    """Add the events of newly arrived batches to the lake of ``run`` as a new part, and return the version with them.

    ``rows`` holds each (batch_id, position) once. An event is added if no stored event has its deduplication key and it
    is the first new one with that key, by batch and position. Rejects join the Parquet dataset ``quarantine_path``, each
    (batch_id, position) once. Loading the same batches again adds nothing, also after a load that stopped halfway. If
    another run finishes meanwhile, the load raises ``VersionConflict``, and can be repeated.
    """
    lake, current, part = run.lake, run.lake.current(), new_run_id()
    at = ["batch_id", spec.position_column]
    tagged = tag_rows(rows.select(*at, *spec.present(rows.columns)), spec, carry=("batch_id",))
    rejects = quarantine_rows(tagged, spec, utc_now_iso(), extra=("batch_id",))
    if path_exists(spark, quarantine_path):
        rejects = rejects.join(spark.read.parquet(quarantine_path).select(*at), at, "left_anti")
    write_quarantine_frame(rejects, quarantine_path, "parquet", append=True)

    keys = [k for k in spec.dedup_key if k in tagged.columns]
    first = keep_first(valid_rows(tagged).withColumn("_order", F.struct(*at)), keys, "_order")
    events = flag_abandoned(mask_columns(first, spec), spec).select("batch_id", *run.events_schema.names)
    stored = lake.read(EVENTS, current.events, run.events_schema).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    known = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
    new = events.join(stored, known, "left_anti") if keys else events
    new = with_blank_marks(new.withColumn("source_table", F.lit(source)), spec.partition_by)
    write_dataset(new, lake.path(EVENTS, part), spec.partition_by, compression=spec.compression)
    if lake.read(EVENTS, [part], run.events_schema).isEmpty():
        return current
    parts = [*current.events, part]
    write_dataset(_metric(run, spec, parts), lake.path(METRICS, part), spec.partition_by, compression=spec.compression)
    return lake.add(parts, part, after=current)


def rotate_key(spark: SparkSession, run: JobResult, spec: CleanSpec, new: CleanSpec, clear: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Mask the lake with the key of ``new`` in place of that of ``spec``, whose key has leaked.

    ``clear`` holds typed clear values of masked columns, as far as they are at hand. Their digests become those of the
    new key; of any other digest, the new key's digest is taken, so equal digests stay equal and different ones different.
    The events become a new version, and all earlier parts are emptied, as their digests can be guessed. A rotation
    that stopped halfway can be repeated: a part's name tells by which key it is masked.

    The files note for each masked column whether its clear value was at hand. Returns the events with these notes, as
    ``_translated_<column>``, and by column the number of distinct digests without a clear value.
    """
    lake, current, schema = run.lake, run.lake.current(), _with_origin(run)
    masked = [c for c in spec.pii if c in schema.names]
    mark = hmac.new(new.pii_key, b"part", hashlib.sha256).hexdigest()[:12]

    done = [p for p in current.events if p.endswith(mark)]
    if not done:
        rows = lake.read(EVENTS, current.events, stored_schema(schema, spec.partition_by))
        done = [f"{new_run_id()}-{mark}"]
        write_dataset(_translated(rows, masked, spec, new, clear), lake.path(EVENTS, done[0]), spec.partition_by, compression=spec.compression)
        current = lake.add(done, current.metrics, after=current)
    for part in sorted({p for v in lake.versions() for p in v.events} - set(current.events)):
        write_dataset(spark.createDataFrame([], schema), lake.path(EVENTS, part))
    noted = StructType([*schema.fields, *(StructField(_TRANSLATED + c, BooleanType()) for c in masked)])
    rows = lake.read(EVENTS, current.events, noted)
    missing = {c: rows.where(~F.col(_TRANSLATED + c)).select(c).distinct().count() for c in masked}
    return rows, missing


#: Prefix of the columns that note whether a digest was made from a clear value.
_TRANSLATED = "_translated_"


def _translated(rows: DataFrame, masked: Sequence[str], spec: CleanSpec, new: CleanSpec, clear: DataFrame) -> DataFrame:
    """Events with the digests of the new key. Between the joins, a row carries its clear value or else its old digest as
    32 bytes, as digests in hex don't compress. Rows of equal digests end up side by side, so that the files hold them briefly."""
    names = rows.columns
    not_masked = F.raise_error(F.lit("a masked column holds a value that is no digest"))
    rows = rows.withColumns({c: F.when(F.col(c).isNull() | is_hex_digest(c), F.unhex(c)).otherwise(not_masked) for c in masked})
    for c in reversed(masked):
        values = clear.select(c).where(F.col(c).isNotNull()).distinct()
        known = values.select(F.unhex(digest_of(values, c, spec.pii_key)).alias("_old"), F.col(c).alias(f"_clear_{c}"))
        rows = rows.join(known, F.col(c) == F.col("_old"), "left").drop("_old")
        rows = rows.withColumn(c, F.when(F.col(f"_clear_{c}").isNull(), F.col(c)))
    old = {c: hmac_sha256_hex(F.lower(F.hex(c)), new.pii_key) for c in masked}
    digests = [F.coalesce(digest_of(rows, f"_clear_{c}", new.pii_key), old[c]).alias(c) for c in masked]
    notes = [F.when(F.col(f"_clear_{c}").isNotNull() | F.col(c).isNotNull(), F.col(f"_clear_{c}").isNotNull()).alias(_TRANSLATED + c) for c in masked]
    found = rows.select(*(n for n in names if n not in masked), *digests, *notes)
    return found.sortWithinPartitions(*(p for p in spec.partition_by if p in names), *masked)


def version_counts(run: JobResult, group: str = "product_department") -> DataFrame:
    """Events and abandoned events by version of the lake and ``group``."""
    lake, schema = run.lake, run.events_schema
    found = [lake.read(EVENTS, v.events, schema).select(F.lit(v.number).alias("version"), group, "is_abandoned") for v in lake.versions()]
    counted = [f.groupBy("version", group).agg(F.count("*").alias("rows"), F.count_if("is_abandoned").alias("abandoned_rows")) for f in found]
    return reduce(DataFrame.unionAll, counted)
