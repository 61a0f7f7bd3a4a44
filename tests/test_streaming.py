"""The micro-batch stream on small made-up deliveries: per-batch dedup, redelivery, restart, failure."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartsift.spec import cart_spec
from cartsift.streaming import ingest
from cartsift.streaming.ingest import CartStream, StreamPaths, read_stream_events, read_stream_quarantine, stream_metric

SPEC = cart_spec("test-salt")
COLS = ["delivery_id", "batch_id", "_source_pos", *SPEC.declared, "arrived_at"]
T0 = dt.datetime(2024, 3, 6)


def _row(delivery, batch, pos, status="abandoned", date="2024-03-05 10:00:00", price="1", order="1"):
    # cart rows made up for the test
    return (delivery, batch, pos, order, f"s{pos}", "toys", price, "1", status, date, T0 + dt.timedelta(minutes=delivery))


BATCHES = {
    # batch 0: rows 1 and 2 share a key, row 3 is rejected (negative price)
    0: [_row(1, 0, 0), _row(2, 0, 1), _row(3, 0, 2, price="-1")],
    # batch 1: same key as batch 0 survives here too; row 5 lacks an order id
    1: [_row(4, 1, 3), _row(5, 1, 4, order=None, date="2024-03-05 11:00:00")],
    # batch 2: completed row
    2: [_row(6, 2, 5, status="completed")],
}


def _write_delivery(spark, folder, rows):
    spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        COLS, ["long", "long", "long"] + ["string"] * 7 + ["timestamp"]))).coalesce(1).write.parquet(folder)


def _stream(spark, scratch, fail=frozenset(), redeliver=True):
    incoming = f"{scratch}/incoming"
    for b, rows in BATCHES.items():
        _write_delivery(spark, f"{incoming}/d{b}", rows)
    if redeliver:
        again = [(r[0] + 100, *r[1:10], r[10] + dt.timedelta(hours=1)) for r in BATCHES[0]]
        _write_delivery(spark, f"{incoming}/d9", again)
    paths = StreamPaths(f"{scratch}/out")
    job = CartStream(SPEC, paths, fail_batches=frozenset(fail))
    job.run_available(spark, f"{incoming}/*/*.parquet", max_files_per_trigger=2)
    return job, paths


def test_per_batch_dedup_and_redelivery(spark, scratch):
    job, paths = _stream(spark, scratch)
    events = read_stream_events(spark, paths, SPEC, SPEC.declared)
    assert sorted((r["batch_id"], r["_source_pos"]) for r in events.collect()) == [(0, 0), (1, 3), (2, 5)]
    q = read_stream_quarantine(spark, paths, SPEC)
    assert sorted((r["batch_id"], r["_source_pos"], r["_quarantine_reason"]) for r in q.collect()) == [
        (0, 2, "negative_numeric_value"), (1, 4, "missing_required_identifier")]
    metric = {r["product_department"]: r["abandoned_count"] for r in stream_metric(spark, paths, SPEC).collect()}
    assert metric == {"TOYS": 2}


def test_restart_adds_nothing(spark, scratch):
    job, paths = _stream(spark, scratch)
    before = sorted(tuple(r) for r in read_stream_events(spark, paths, SPEC, SPEC.declared).collect())
    CartStream(SPEC, paths).run_available(spark, f"{scratch}/incoming/*/*.parquet")
    after = sorted(tuple(r) for r in read_stream_events(spark, paths, SPEC, SPEC.declared).collect())
    assert before == after


def test_failed_batch_is_quarantined_whole(spark, scratch):
    job, paths = _stream(spark, scratch, fail={1})
    q = read_stream_quarantine(spark, paths, SPEC)
    failed = [r for r in q.collect() if r["batch_id"] == 1]
    assert sorted(r["_source_pos"] for r in failed) == [3, 4]
    assert all(r["_quarantine_reason"].startswith("unhandled_batch_error:") and r["_quarantine_stage"] == "batch_1"
               for r in failed)
    events = read_stream_events(spark, paths, SPEC, SPEC.declared)
    assert sorted(r["batch_id"] for r in events.collect()) == [0, 2]


def test_batch_in_several_files_and_triggers(spark, scratch):
    incoming, paths = f"{scratch}/incoming", StreamPaths(f"{scratch}/out")
    # the late part holds the smaller position of a shared key, which replaces the row kept before
    _write_delivery(spark, f"{incoming}/d0", [_row(1, 7, 5), _row(2, 7, 6, date="2024-03-05 12:00:00")])
    CartStream(SPEC, paths).run_available(spark, f"{incoming}/*/*.parquet", max_files_per_trigger=1)
    _write_delivery(spark, f"{incoming}/d1", [_row(3, 7, 4), _row(4, 7, 8, date="2024-03-05 13:00:00")])
    _write_delivery(spark, f"{incoming}/d2", [_row(5, 7, 5)])
    CartStream(SPEC, paths).run_available(spark, f"{incoming}/*/*.parquet", max_files_per_trigger=1)
    events = read_stream_events(spark, paths, SPEC, SPEC.declared)
    assert sorted(r["_source_pos"] for r in events.collect()) == [4, 6, 8]
    assert read_stream_quarantine(spark, paths, SPEC).count() == 0


def test_storage_errors_stop_the_stream(spark, scratch):
    paths = StreamPaths(f"{scratch}/out")
    _write_delivery(spark, f"{scratch}/in", BATCHES[0])
    rows = spark.read.parquet(f"{scratch}/in")
    for part in rows.inputFiles():
        os.remove(part.removeprefix("file://"))
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not exist|FileNotFound"):
        CartStream(SPEC, paths).process(rows, 0)
    assert read_stream_quarantine(spark, paths, SPEC).count() == 0


def test_arrivals_are_not_held_in_memory(spark, scratch):
    _write_delivery(spark, f"{scratch}/in", BATCHES[0])
    held = []

    def count(_epoch_id=None):
        held.append(spark.sparkContext._jsc.getPersistentRDDs().size())

    count()
    CartStream(SPEC, StreamPaths(f"{scratch}/out"), after_events=count).process(spark.read.parquet(f"{scratch}/in"), 0)
    assert held[1] - held[0] == 1  # the events


def _count_cleaned(spark, monkeypatch):
    """An accumulator of the rows that are cleaned, each time that they are."""
    seen, distinct = spark.sparkContext.accumulator(0), ingest.distinct_deliveries

    def counted(rows, spec):
        def see(_batch):
            seen.add(1)
            return True

        return distinct(rows, spec).where(F.udf(see, "boolean").asNondeterministic()("batch_id"))

    monkeypatch.setattr(ingest, "distinct_deliveries", counted)
    return seen


def test_rows_are_cleaned_once_for_events_and_rejects(spark, scratch, monkeypatch):
    _write_delivery(spark, f"{scratch}/in", [r for rows in BATCHES.values() for r in rows])
    seen, paths = _count_cleaned(spark, monkeypatch), StreamPaths(f"{scratch}/out")
    CartStream(SPEC, paths).process(spark.read.parquet(f"{scratch}/in"), 0)
    assert seen.value == 6
    assert sorted(r["_source_pos"] for r in read_stream_events(spark, paths, SPEC, SPEC.declared).collect()) == [0, 3, 5]
    rejects = read_stream_quarantine(spark, paths, SPEC).select("_source_pos", "order_id", "item_price").collect()
    assert sorted(tuple(r) for r in rejects) == [(2, "1", "-1"), (4, None, "1")]


def test_rejects_with_equal_keys_are_all_kept(spark, scratch):
    rows = [_row(1, 0, 0, price="-1"), _row(2, 0, 1, price="-1"), _row(3, 0, 2), _row(4, 0, 3)]
    _write_delivery(spark, f"{scratch}/in", rows)
    paths = StreamPaths(f"{scratch}/out")
    CartStream(SPEC, paths).process(spark.read.parquet(f"{scratch}/in"), 0)
    assert sorted(r["_source_pos"] for r in read_stream_quarantine(spark, paths, SPEC).collect()) == [0, 1]
    assert [r["_source_pos"] for r in read_stream_events(spark, paths, SPEC, SPEC.declared).collect()] == [2]


def test_events_of_good_batches_are_computed_once_beside_a_failing_one(spark, scratch, monkeypatch):
    _write_delivery(spark, f"{scratch}/in", [r for rows in BATCHES.values() for r in rows])
    seen = _count_cleaned(spark, monkeypatch)
    CartStream(SPEC, StreamPaths(f"{scratch}/out"), fail_batches=frozenset({1})).process(spark.read.parquet(f"{scratch}/in"), 0)
    assert seen.value == 4 + 2  # four good rows, once for events and rejects, and two failed ones


def test_few_cleaned_rows_are_kept_in_few_partitions(spark, scratch):
    _write_delivery(spark, f"{scratch}/in", [r for rows in BATCHES.values() for r in rows])
    job, held = CartStream(SPEC, StreamPaths(f"{scratch}/out")), []
    try:
        kept = job._hold(job._clean(spark.read.parquet(f"{scratch}/in")), held)
        assert kept.count() == 5  # six rows, of which two share a key
        assert kept.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for df in held:
            df.unpersist()
