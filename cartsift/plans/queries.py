"""Ready-made jobs over an export folder.

Each function takes a session and a folder holding the shop's Parquet tables
(``cart_export``, ``cart_export_legacy``, ``cart_batches``,
``quarantine_history``, ``column_spec``, ...) and returns a DataFrame. They cover
the day-to-day questions of the cleaning job: its outputs, each rule on its
own, audits of deduplication and masking, profiles that help configure an
export, and the lake and quarantine sinks with their read-back.

Jobs that write put their output in a fresh folder under the session's shared
checkpoint folder. Masking uses the key from the ``cartsift.pii.key`` setting
or the variable ``CARTSIFT_PII_KEY``.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.functions.datetimes import date_format_class, parse_timestamp_format, parse_timestamp_mixed
from cartsift.functions.hashing import hmac_sha256_hex, is_hex_digest
from cartsift.functions.numbers import to_double_strict, to_long_exact
from cartsift.functions.text import strip_ws
from cartsift.operators import audit, dedup, metrics, profile
from cartsift.operators import quarantine as qops
from cartsift.operators.masking import mask_columns
from cartsift.operators.repair import repair_candidates
from cartsift.operators.rules import rejected_rows, tag_rows, valid_rows
from cartsift.operators.schema import drift_frame, project_declared
from cartsift.plans.events import events_from_tagged, events_schema, output_types_frame
from cartsift.plans.job import run_clean_job
from cartsift.plans.maintenance import compact_standing_quarantine, erase_sessions, load_batches, loaded_events, rotate_key
from cartsift.session import new_run_dir, new_run_id, tune_codegen, utc_now_iso
from cartsift.sinks.lake import read_dataset
from cartsift.sinks.quarantine import quarantine_schema, read_quarantine, write_quarantine_frame
from cartsift.sinks.versions import EVENTS
from cartsift.sources.export import as_raw_text, read_position_ranges, read_table, spread
from cartsift.spec import (
    MASK_FAILED_PREFIX,
    MISMATCH,
    MISSING,
    NEGATIVE,
    REASON_COLUMN,
    STAGE_COLUMN,
    CleanSpec,
    cart_spec,
    partner_spec,
    spec_from_table,
)

log = logging.getLogger(__name__)

EXPORT = "cart_export"
LEGACY = "cart_export_legacy"
BATCHES = "cart_batches"
HISTORY = "quarantine_history"
REGIONAL = "quarantine_regional"
PARTNER = "partner_carts"
RULES = "column_spec"

CHUNK_ROWS = 5000


def configured_key(spark: SparkSession) -> str:
    """The key for personal data: the session's ``cartsift.pii.key``, or the variable CARTSIFT_PII_KEY."""
    key = spark.conf.get("cartsift.pii.key", None) or os.environ.get("CARTSIFT_PII_KEY")
    if not key:
        raise ValueError("set cartsift.pii.key or CARTSIFT_PII_KEY: without a secret key, hashed values can be guessed")
    return key


def configured_spec(spark: SparkSession, **overrides) -> CleanSpec:
    """The shop preset with the configured key; also keeps the session's generated code JIT-friendly."""
    tune_codegen(spark)
    key = configured_key(spark)
    return cart_spec(key, **overrides)


def export(spark: SparkSession, folder: str, name: str = EXPORT, spec: CleanSpec | None = None) -> DataFrame:
    """An export's rows with the declared columns as text, over ``cartsift.input.partitions`` tasks if that is set."""
    partitions = int(spark.conf.get("cartsift.input.partitions", "0"))
    return as_raw_text(spread(read_table(spark, folder, name), partitions), spec or configured_spec(spark))


def tagged(spark: SparkSession, folder: str, name: str = EXPORT, spec: CleanSpec | None = None) -> DataFrame:
    spec = spec or configured_spec(spark)
    return tag_rows(project_declared(export(spark, folder, name, spec), spec, warn=False), spec)


def events(spark: SparkSession, folder: str, name: str = EXPORT, spec: CleanSpec | None = None,
           masked=None) -> DataFrame:
    spec = spec or configured_spec(spark)
    return events_from_tagged(tagged(spark, folder, name, spec), spec, masked=masked)


# --- schema ---------------------------------------------------------------

def schema_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy export reduced to the declared columns it has, in declared order."""
    spec = configured_spec(spark)
    return project_declared(read_table(spark, folder, LEGACY), spec)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-but-absent and undeclared-but-present columns of both exports."""
    spec = configured_spec(spark)
    tables = [(name, read_table(spark, folder, name).columns) for name in (EXPORT, LEGACY)]
    return drift_frame(spark, tables, spec)


# --- typing ---------------------------------------------------------------

def coerce_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Integer columns parsed exactly to nullable longs."""
    src = export(spark, folder)
    return src.select("_source_pos", to_long_exact("order_id").alias("order_id"),
                      to_long_exact("cart_action_count").alias("cart_action_count"))


def coerce_float(spark: SparkSession, folder: str) -> DataFrame:
    """item_price parsed strictly to a nullable double."""
    return export(spark, folder).select("_source_pos", to_double_strict("item_price").alias("item_price"))


def coerce_timestamp_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """order_date parsed from any accepted form to a UTC timestamp."""
    return export(spark, folder).select("_source_pos", parse_timestamp_mixed("order_date").alias("order_date"))


def configured_date_format(spark: SparkSession, folder: str) -> str:
    """The fixed date format carried by the rules table (its first non-null one)."""
    spec = spec_from_table(read_table(spark, folder, RULES))
    formats = list(spec.datetime_formats.values())
    if not formats:
        raise ValueError("the rules table carries no date format")
    return formats[0]


def coerce_timestamp_format(spark: SparkSession, folder: str) -> DataFrame:
    """order_date parsed with the rules table's fixed format only."""
    fmt = configured_date_format(spark, folder)
    return export(spark, folder).select(
        "_source_pos", parse_timestamp_format("order_date", fmt).alias("order_date")
    )


def coerce_other(spark: SparkSession, folder: str) -> DataFrame:
    """Declared text columns carried through typing unchanged."""
    return export(spark, folder).select("_source_pos", "session_id", "product_department", "order_status")


def type_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose non-null raw value failed its declared type."""
    t = tagged(spark, folder)
    return t.where(F.col(REASON_COLUMN) == MISMATCH[0]).select("_source_pos", REASON_COLUMN, STAGE_COLUMN)


def mismatch_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column, how many raw values failed their type (all four columns listed)."""
    spec = configured_spec(spark)
    src = project_declared(export(spark, folder, spec=spec), spec, warn=False)
    t = tag_rows(src, spec)
    names = [c for c in spec.declared if c in t.columns and not spec.is_text(c)]
    counts = t.agg(*[
        F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(c) for c in names
    ])
    return counts.unpivot([], names, "column_name", "mismatch_count")


def output_types(spark: SparkSession, folder: str) -> DataFrame:
    """Names, order and Spark types of the events dataset."""
    spec = configured_spec(spark)
    present = spec.present(read_table(spark, folder, EXPORT).columns)
    return output_types_frame(spark, events_schema(spec, present))


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per accepted date form in each export."""
    frames = [
        read_table(spark, folder, name)
        .groupBy(date_format_class("order_date").alias("format_class"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("source_table"), "format_class", "rows")
        for name in (EXPORT, LEGACY)
    ]
    return frames[0].unionByName(frames[1])


# --- normalisation --------------------------------------------------------

def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Declared text columns with surrounding white space removed."""
    src = export(spark, folder)
    return src.select("_source_pos", *[strip_ws(c).alias(c) for c in ("session_id", "product_department", "order_status")])


def upper_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category columns trimmed and upper-cased."""
    src = export(spark, folder)
    return src.select("_source_pos", *[F.upper(strip_ws(c)).alias(c) for c in ("product_department", "order_status")])


def department_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw department spelling, its normalised value and its row count."""
    src = export(spark, folder)
    return (
        src.groupBy(F.col("product_department").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_value", F.upper(strip_ws("raw_value")).alias("normalised"), "rows")
    )


def schema_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """A type for every column of the exports, judged by their values alone."""
    tune_codegen(spark)
    found = [profile.propose_types(read_table(spark, folder, name), name, skip=("_source_pos",)) for name in (PARTNER, EXPORT, LEGACY)]
    return reduce(DataFrame.unionAll, found)


def category_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Rare departments and statuses that are probably misspellings of common ones."""
    return profile.misspelt_values(upper_categories(spark, folder), ("product_department", "order_status"))


# --- validation -------------------------------------------------------------

def tagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with typed, normalised values and the reason of its first failed rule."""
    t = tagged(spark, folder)
    spec = configured_spec(spark)
    return t.select("_source_pos", *[c for c in spec.declared if c in t.columns], REASON_COLUMN, STAGE_COLUMN)


def missing_identifier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-clean rows lacking order_id, session_id or order_date."""
    t = tagged(spark, folder)
    return t.where(F.col(REASON_COLUMN) == MISSING[0]).select("_source_pos", REASON_COLUMN, STAGE_COLUMN)


def negative_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing type and identifier rules whose price or action count is below zero."""
    t = tagged(spark, folder)
    return t.where(F.col(REASON_COLUMN) == NEGATIVE[0]).select("_source_pos", REASON_COLUMN, STAGE_COLUMN)


def quarantine_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """The run's quarantine: each rejected row once, raw, with reason, stage and run time."""
    spec = configured_spec(spark)
    return qops.quarantine_rows(tagged(spark, folder, spec=spec), spec, utc_now_iso())


def mask_failure_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows whose personal value could not be hashed."""
    spec = configured_spec(spark)
    rows = qops.quarantine_rows(tagged(spark, folder, spec=spec), spec, utc_now_iso())
    return rows.where(F.col(REASON_COLUMN).startswith(MASK_FAILED_PREFIX + ":"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per stage and reason."""
    return audit.stage_counts(rejected_rows(tagged(spark, folder)))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, written, quarantined and dropped as duplicates, from one aggregate."""
    spec = configured_spec(spark)
    return audit.summary_counts(tagged(spark, folder, spec=spec), spec)


def reject_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Departments, statuses, sessions, clients and their combinations, with how often their rows are rejected."""
    spec = configured_spec(spark)
    rows = tag_rows(export(spark, folder, spec=spec).select("_source_pos", "user_agent", *spec.declared), spec, carry=("user_agent",))
    attributes = ("product_department", "order_status", "session_id", "user_agent")
    judged = rows.select("product_department", "order_status", "session_id", strip_ws("user_agent").alias("user_agent"), F.col(REASON_COLUMN).isNotNull().alias("rejected"))
    found = profile.reject_drivers(judged, attributes, "rejected")
    return found.withColumn("session_id", hmac_sha256_hex("session_id", spec.pii_key))


def chunk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, out, rejected and dropped as duplicates per read chunk of 5,000 positions."""
    spec = configured_spec(spark)
    t = tagged(spark, folder, spec=spec)
    # the kept row of each key is its smallest position: an aggregate, so hot keys collapse map-side
    keys = [k for k in spec.dedup_key if k in t.columns]
    kept = valid_rows(t).groupBy(*keys).agg(F.min("_source_pos").alias("_source_pos")).select("_source_pos")
    return audit.chunk_counts(t, kept, "_source_pos", CHUNK_ROWS)


# --- masking ----------------------------------------------------------------

def hmac_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-hash token per distinct trimmed session_id."""
    spec = configured_spec(spark)
    values = export(spark, folder).select(strip_ws("session_id").alias("value")).where("value IS NOT NULL").distinct()
    return values.select("value", hmac_sha256_hex("value", spec.pii_key).alias("digest"))


def mask_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows (before deduplication) with session_id and order_date replaced by digests."""
    spec = configured_spec(spark)
    v = valid_rows(tagged(spark, folder, spec=spec)).select("_source_pos", "session_id", "order_date")
    return mask_columns(v, spec)


def quarantine_masked(spark: SparkSession, folder: str) -> DataFrame:
    """The run's rejects with personal columns hashed from their trimmed raw text."""
    spec = configured_spec(spark)
    rows = qops.quarantine_rows(tagged(spark, folder, spec=spec), spec, utc_now_iso())
    return qops.mask_quarantine(rows, spec).select("_source_pos", "session_id", "order_date", REASON_COLUMN)


def pii_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """Events rows checked for malformed digests and for clear identifiers of the input.

    Events are first reduced to one row per session digest (a hot session is one
    row, not a tenth of the table), and only those distinct digests meet the
    distinct clear values in the join.
    """
    spec = configured_spec(spark)
    raw = read_table(spark, folder, EXPORT)
    values = F.explode(F.array("session_id", strip_ws("session_id"), "customer_email"))
    clear = raw.select(values.alias("v")).where("v IS NOT NULL").distinct().withColumn("hit", F.lit(True))
    per_session = events(spark, folder, spec=spec).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~(is_hex_digest("session_id") & is_hex_digest("order_date"))).alias("bad"),
    )
    joined = per_session.join(clear, per_session["session_id"] == clear["v"], "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_digest"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)), F.lit(0)).alias("clear_matches"),
    )


# --- deduplication ----------------------------------------------------------

def _first_positions(spark: SparkSession, folder: str, keys: list[str], *scope) -> DataFrame:
    """The smallest position of each key among validated rows, with personal columns masked.

    Only the key is wanted of the kept row, so an aggregate does, and a hot key is one row per task before the shuffle.
    """
    spec = configured_spec(spark)
    valid = valid_rows(tagged(spark, folder, spec=spec))
    first = valid.groupBy(*scope, *keys).agg(F.min("_source_pos").alias("_source_pos"))
    return mask_columns(first, spec).select("_source_pos", *[c for c in first.columns if c != "_source_pos"])


def dedup_global(spark: SparkSession, folder: str) -> DataFrame:
    """First validated row per (status, date) over the whole table."""
    return _first_positions(spark, folder, ["order_status", "order_date"])


def dedup_per_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """First validated row per key within each read chunk of 5,000 positions."""
    chunk = dedup.chunk_of("_source_pos", CHUNK_ROWS).alias("chunk_id")
    return _first_positions(spark, folder, ["order_status", "order_date"], chunk)


def dedup_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """First validated row per (session, status, date): repeated actions of one session."""
    return _first_positions(spark, folder, ["session_id", "order_status", "order_date"])


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys shared by two or more validated rows, with their size and kept position."""
    spec = configured_spec(spark)
    v = valid_rows(tagged(spark, folder, spec=spec))
    groups = dedup.duplicate_groups(v, spec.dedup_key, "_source_pos")
    return mask_columns(groups, spec, ["order_date"]).select("order_status", "order_date", "rows", "kept_pos")


# Chunk sizes compared by the chunk sweep; 0 means the whole table is one chunk.
SWEEP_CHUNK_ROWS = (2, 5000, 100000, 0)


def dedup_chunk_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by chunk-local deduplication for several chunk sizes.

    Rows kept for chunk size c equal the distinct (chunk, key) pairs, so every
    size is answered by one pass: each valid row is paired with the four sizes
    (a fixed fan-out), and two aggregates count the distinct pairs per size.
    """
    spec = configured_spec(spark)
    v = valid_rows(tagged(spark, folder, spec=spec)).select("_source_pos", *spec.dedup_key)
    sizes = F.explode(F.array(*[F.lit(s).cast("long") for s in SWEEP_CHUNK_ROWS])).alias("chunk_rows")
    fanned = v.select(sizes, "_source_pos", *spec.dedup_key)
    chunk = F.when(F.col("chunk_rows") == 0, F.lit(0).cast("long")).otherwise(
        F.floor(F.col("_source_pos") / F.col("chunk_rows")).cast("long"))
    pairs = fanned.groupBy("chunk_rows", chunk.alias("chunk_id"), *spec.dedup_key).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("chunk_rows").agg(F.count(F.lit(1)).alias("rows_out"))


# --- flag and metrics -------------------------------------------------------

def abandoned_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each events row with its abandoned flag."""
    return events(spark, folder).select("_source_pos", "is_abandoned")


def abandoned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Events rows flagged abandoned: the input of the abandoned metric."""
    return events(spark, folder).where("is_abandoned").select("_source_pos", "product_department", "order_status")


def abandoned_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned cart rows per normalised department after cleaning and deduplication."""
    return metrics.abandoned_counts(events(spark, folder), ["product_department"])


def abandoned_by_department_price(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned rows per department and unit price."""
    return metrics.abandoned_counts(events(spark, folder), ["product_department", "item_price"])


def abandonment_rate_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Events rows, abandoned rows and their share per department."""
    return metrics.abandonment_rate(events(spark, folder), ["product_department"])


def abandoned_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned rows per UTC day and department, with the date kept in clear."""
    ev = events(spark, folder, masked=("session_id",))
    return metrics.abandoned_counts(ev.withColumn("order_day", F.to_date("order_date")),
                                    ["order_day", "product_department"])


def abandoned_sessions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct masked sessions per department among abandoned rows."""
    return metrics.approx_sessions(events(spark, folder), "session_id", "product_department")


def abandoned_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned rows and distinct departments per masked session."""
    return metrics.abandoned_by_session(events(spark, folder), "session_id", "product_department")


def abandoned_by_department_chunked(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned rows per department with chunk-local deduplication of 5,000 positions."""
    spec = configured_spec(spark, chunk_rows=CHUNK_ROWS)
    return metrics.abandoned_counts(events(spark, folder, spec=spec), ["product_department"])


def abandoned_cart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned carts per department and how many were completed later, to tell lost carts from postponed ones."""
    valid = valid_rows(tagged(spark, folder))
    return metrics.cart_recovery(valid, "order_id", "product_department", "order_status", "order_date")


def abandoning_sessions_28_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions that abandoned a cart in the 28 days up to each day, from stored daily summaries."""
    abandoned = valid_rows(tagged(spark, folder)).where(F.col("order_status") == configured_spec(spark).abandoned_value)
    path = f"{new_run_dir(spark, 'daily_sessions')}/daily_sessions"
    metrics.daily_sessions(abandoned, "session_id", "product_department", "order_date").write.parquet(path)
    return metrics.sessions_of_last_days(spark.read.parquet(path), "product_department", 28)


# --- quarantine history -----------------------------------------------------

def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rejects per UTC day and reason kind."""
    return qops.trend(read_table(spark, folder, HISTORY))


def unusual_reject_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which far more stored rows than usual were rejected, per reason kind."""
    return qops.unusual_days(quarantine_trend(spark, folder))


def quarantine_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rejects collapsed to distinct rows with their number of copies (read back after replacing)."""
    spec = configured_spec(spark, quarantine_format="parquet", quarantine_append=True)
    root = new_run_dir(spark, "quarantine_compact")
    standing = f"{root}/{spec.quarantine_name}.parquet"
    write_quarantine_frame(read_table(spark, folder, HISTORY), standing, "parquet", append=True)
    return compact_standing_quarantine(spark, standing, spec)


def replay_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of failed batches replayed through the rules."""
    return qops.replay_failed_batches(read_table(spark, folder, HISTORY), configured_spec(spark))


def quarantine_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rejects of both shops that pass once numbers are written plainly and dates month first."""
    spec = configured_spec(spark)
    both = [read_table(spark, folder, name).select(*spec.declared) for name in (HISTORY, REGIONAL)]
    return repair_candidates(both[0].unionAll(both[1]), spec)


def union_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """History, this run's rejects of both exports, in one relation by column name."""
    spec = configured_spec(spark)
    run_ts = utc_now_iso()
    current = qops.quarantine_rows(tagged(spark, folder, EXPORT, spec), spec, run_ts, keep_position=False)
    legacy = qops.quarantine_rows(tagged(spark, folder, LEGACY, spec), spec, run_ts, keep_position=False)
    history = read_table(spark, folder, HISTORY)
    cols = current.columns
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [history.select(*[c for c in cols if c in history.columns]), current, legacy]).select(*cols)


def union_clean_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the current and the legacy export in one relation, by column name."""
    spec = configured_spec(spark)
    cur = events(spark, folder, EXPORT, spec).withColumn("source_table", F.lit(EXPORT))
    leg = events(spark, folder, LEGACY, spec).withColumn("source_table", F.lit(LEGACY))
    cols = ["source_table", *cur.columns[:-1]]
    return cur.unionByName(leg, allowMissingColumns=True).select(*cols)


# --- sources ----------------------------------------------------------------

SCAN_RANGES = 16


def source_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole export read as 16 contiguous position ranges, one partition each, all text."""
    return read_position_ranges(read_table(spark, folder, EXPORT), "_source_pos", SCAN_RANGES)


# --- the job and its sinks --------------------------------------------------

def _run(spark: SparkSession, folder: str, name: str, spec: CleanSpec, label: str, root: str | None = None,
         **kwargs):
    root = root or new_run_dir(spark, label)
    src = export(spark, folder, name, spec)
    return run_clean_job(spark, src, spec, f"{root}/lake", f"{root}/quarantine", **kwargs)


def cart_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job on the current export; return its events rows."""
    return _run(spark, folder, EXPORT, configured_spec(spark), "cart_clean_job").events


def cart_clean_job_chunked(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job with chunk-local deduplication of 5,000 positions."""
    spec = configured_spec(spark, chunk_rows=CHUNK_ROWS)
    return _run(spark, folder, EXPORT, spec, "cart_clean_job_chunked").events


def legacy_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job on the older export whose schema drifted."""
    return _run(spark, folder, LEGACY, configured_spec(spark), "legacy_clean_job").events


def spec_driven_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job with its rules read from the rules table."""
    key = configured_key(spark)
    spec = spec_from_table(read_table(spark, folder, RULES), key)
    return _run(spark, folder, EXPORT, spec, "spec_driven_clean").events


def partner_cart_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job on the partner shop's table, under that shop's own columns, types and rules."""
    tune_codegen(spark)
    return _run(spark, folder, PARTNER, partner_spec(configured_key(spark)), "partner_cart_clean").events


def lake_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the micro-batches into the lake of the current export; all stored events with their origin."""
    spec = configured_spec(spark)
    root = new_run_dir(spark, "lake_incremental_load")
    run = _run(spark, folder, EXPORT, spec, "", root=root)
    load_batches(spark, run, batch_rows(spark, folder), spec, BATCHES, f"{root}/quarantine/{BATCHES}.parquet")
    return loaded_events(run, EXPORT)


def pseudonym_key_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Mask the lake with the next key, from ``cartsift.pii.next.key`` or CARTSIFT_NEXT_PII_KEY; all events, and whether
    their session and date were translated from clear values of the export."""
    spec = configured_spec(spark)
    key = spark.conf.get("cartsift.pii.next.key", None) or os.environ.get("CARTSIFT_NEXT_PII_KEY")
    if not key:
        raise ValueError("set cartsift.pii.next.key or CARTSIFT_NEXT_PII_KEY")
    root = new_run_dir(spark, "pseudonym_key_rotation")
    run = _run(spark, folder, EXPORT, spec, "", root=root)
    load_batches(spark, run, batch_rows(spark, folder), spec, BATCHES, f"{root}/quarantine/{BATCHES}.parquet")
    found, missing = rotate_key(spark, run, spec, cart_spec(key), tagged(spark, folder, spec=spec))
    log.info("distinct digests without a clear value: %s", missing)
    flags = {"session_translated": "_translated_session_id", "date_translated": "_translated_order_date"}
    found = found.withColumns({"source_table": F.coalesce("source_table", F.lit(EXPORT)), **{f: F.coalesce(c, F.lit(False)) for f, c in flags.items()}})
    return found.select("source_table", "batch_id", *run.events_schema.names, *flags)


#: A load test's session, which no shopper is behind.
LOAD_TEST_SESSION = "sess-9e1f0b7c4a2d6e85"


def session_erasure(spark: SparkSession, folder: str, sessions: tuple[str, ...] = (LOAD_TEST_SESSION,)) -> DataFrame:
    """Erase sessions from the lake and the standing quarantine; the receipt of what was removed."""
    spec = configured_spec(spark, quarantine_format="parquet", quarantine_append=True)
    root = new_run_dir(spark, "session_erasure")
    write_quarantine_frame(read_table(spark, folder, HISTORY), f"{root}/quarantine/{spec.quarantine_name}.parquet", "parquet", append=True)
    run = _run(spark, folder, EXPORT, spec, "", root=root)
    return erase_sessions(spark, run, spec, run.quarantine_path, sessions)


def lake_write_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events written as Hive-partitioned Parquet and read back with their schema."""
    res = _run(spark, folder, EXPORT, configured_spec(spark), "lake_write_events")
    return read_dataset(spark, res.events_path, res.events_schema)


def abandoned_metrics_write(spark: SparkSession, folder: str) -> DataFrame:
    """The abandoned metric written as its own partitioned dataset and read back."""
    res = _run(spark, folder, EXPORT, configured_spec(spark), "abandoned_metrics_write")
    return read_dataset(spark, res.metrics_path, res.metrics_schema)


def lake_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events rows per partition of the written dataset."""
    res = _run(spark, folder, EXPORT, configured_spec(spark), "lake_partition_counts")
    ev = read_dataset(spark, res.events_path, res.events_schema)
    return ev.groupBy("product_department").agg(F.count(F.lit(1)).alias("rows"))


EVENTS_DEPARTMENT = "TOYS"


def events_for_department(spark: SparkSession, folder: str, department: str = EVENTS_DEPARTMENT) -> DataFrame:
    """Events of one department read back from the lake; only its partition is read."""
    res = _run(spark, folder, EXPORT, configured_spec(spark), "events_for_department")
    ev = read_dataset(spark, res.events_path, res.events_schema)
    return ev.where(F.col("product_department") == F.lit(department))


def lake_overwrite_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy run then current run into one lake: only the second run's rows remain."""
    spec = configured_spec(spark)
    root = new_run_dir(spark, "lake_overwrite_rerun")
    _run(spark, folder, LEGACY, spec, "", root=root)
    res = _run(spark, folder, EXPORT, spec, "", root=root)
    ev = res.lake.read(EVENTS, res.lake.current().events, res.events_schema)
    return ev.groupBy("product_department").agg(F.count(F.lit(1)).alias("rows"))


def empty_input_run(spark: SparkSession, folder: str) -> DataFrame:
    """An empty source run after a normal run, with skip-empty and with the default overwrite."""
    spec = configured_spec(spark)
    root = new_run_dir(spark, "empty_input_run")
    first = _run(spark, folder, EXPORT, spec, "", root=root)
    empty = export(spark, folder, EXPORT, spec).limit(0)
    rows = []
    for mode, s in (("skip_empty", spec.with_options(skip_empty=True)), ("overwrite", spec)):
        res = run_clean_job(spark, empty, s, f"{root}/lake", f"{root}/quarantine")
        after = first.lake.read(EVENTS, first.lake.current().events, first.events_schema).count()
        rows.append((mode, res.counts["total_in"], res.counts["total_out"], after))
    return spark.createDataFrame(rows, "mode string, total_in bigint, total_out bigint, lake_rows_after bigint")


def _quarantine_run(spark: SparkSession, folder: str, label: str, fmt: str, append: bool) -> DataFrame:
    spec = configured_spec(spark, quarantine_format=fmt, quarantine_append=append)
    root = new_run_dir(spark, label)
    if append:
        standing = f"{root}/quarantine/{spec.quarantine_name}.{fmt}"
        write_quarantine_frame(read_table(spark, folder, HISTORY), standing, fmt, append=True)
    res = _run(spark, folder, EXPORT, spec, label, root=root)
    if res.quarantine_path is None:
        return spark.createDataFrame([], quarantine_schema(spec))
    return read_quarantine(spark, res.quarantine_path, spec, fmt)


def quarantine_csv_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """This run's rejects as a new CSV dataset named by run, read back."""
    return _quarantine_run(spark, folder, "quarantine_csv_per_run", "csv", False)


def quarantine_parquet_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """This run's rejects as a new Parquet dataset named by run, read back."""
    return _quarantine_run(spark, folder, "quarantine_parquet_per_run", "parquet", False)


def quarantine_csv_append(spark: SparkSession, folder: str) -> DataFrame:
    """History plus this run's rejects in the standing CSV quarantine, read back."""
    return _quarantine_run(spark, folder, "quarantine_csv_append", "csv", True)


def quarantine_parquet_append(spark: SparkSession, folder: str) -> DataFrame:
    """History plus this run's rejects in the standing Parquet quarantine, read back."""
    return _quarantine_run(spark, folder, "quarantine_parquet_append", "parquet", True)


def quarantine_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rejects written as CSV and read back unchanged."""
    spec = configured_spec(spark)
    path = f"{new_run_dir(spark, 'quarantine_csv_roundtrip')}/{spec.quarantine_name}_{new_run_id()}"
    history = read_table(spark, folder, HISTORY)
    write_quarantine_frame(history, path, "csv", append=False)
    return read_quarantine(spark, path, spec, "csv").select(*history.columns)


# --- micro-batches, computed as one batch job --------------------------------

def batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered micro-batch rows, one per (batch_id, position): redeliveries collapsed."""
    from cartsift.streaming.ingest import distinct_deliveries

    spec = configured_spec(spark)
    return distinct_deliveries(as_raw_text(read_table(spark, folder, BATCHES), spec), spec)


def batch_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events the micro-batch stream keeps, computed over the whole table at once.

    Deduplication is keyed by batch id as well, so each batch is deduplicated on
    its own exactly as the stream does; useful to reconcile the stream's output.
    """
    spec = configured_spec(spark)
    rows = batch_rows(spark, folder)
    present = spec.present(rows.columns)
    tagged_batches = tag_rows(rows.select("batch_id", "_source_pos", *present), spec, carry=("batch_id",))
    return events_from_tagged(tagged_batches, spec, scope=("batch_id",))


def stream_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: deliveries, distinct rows, rejects, duplicates and rows written.

    One pass over the tagged rows: within-batch keep-first deduplication keeps
    one row per distinct key, so rows written per batch is a distinct count (a
    partial aggregate), and no row is deduplicated here. The per-batch
    delivery counts join a relation of one row per batch.
    """
    spec = configured_spec(spark)
    delivered = read_table(spark, folder, BATCHES).groupBy("batch_id").agg(F.count(F.lit(1)).alias("deliveries"))
    rows = batch_rows(spark, folder)
    present = spec.present(rows.columns)
    t = tag_rows(rows.select("batch_id", "_source_pos", *present), spec, carry=("batch_id",))
    valid = F.col(REASON_COLUMN).isNull()
    keys = [F.col(k) for k in spec.dedup_key if k in present]
    per_batch = t.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~valid).alias("quarantined"),
        (F.count_distinct(F.when(valid, F.struct(*keys))) if keys else F.count_if(valid)).alias("rows_out"),
    )
    out = delivered.join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id", "deliveries", "rows_in", "quarantined",
        (F.col("rows_in") - F.col("quarantined") - F.col("rows_out")).alias("duplicates"),
        "rows_out",
    )
