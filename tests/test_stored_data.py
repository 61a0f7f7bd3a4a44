"""Loads, erasure, compaction, repair and other jobs on stored data, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hmac

import pytest
from pyspark.sql import functions as F

from cartsift.operators.audit import reconcile
from cartsift.operators.metrics import cart_recovery
from cartsift.operators.repair import repair_candidates
from cartsift.operators.rules import tag_rows
from cartsift.plans import maintenance, queries
from cartsift.plans.job import run_clean_job
from cartsift.sinks.quarantine import read_quarantine
from cartsift.sinks.versions import VersionConflict
from cartsift.spec import CleanSpec, cart_spec, partner_spec

SPEC = cart_spec("test-salt", quarantine_format="parquet", quarantine_append=True)
RAW = "_source_pos long, " + ", ".join(f"{c} string" for c in SPEC.declared)


def cart(pos, session="s1", department="toys", price="1", status="abandoned", date="2024-03-05 10:00:00", order="1"):
    return (pos, order, session, department, price, "1", status, date)


@pytest.fixture()
def lake(spark, scratch):
    rows = [cart(0), cart(1, "s2", "", date="2024-03-05 11:00:00"), cart(2, "s2", None, date="2024-03-05 12:00:00"), cart(3, " s1 ", price="-1")]
    return run_clean_job(spark, spark.createDataFrame(rows, RAW), SPEC, f"{scratch}/lake", f"{scratch}/q")


def test_job_keeps_blank_departments_and_no_copies(lake):
    assert sorted((r[0], r["product_department"]) for r in lake.events.collect()) == [(0, "TOYS"), (1, ""), (2, None)]
    assert lake.counts == {"total_in": 4, "total_out": 3, "quarantined": 1, "duplicates": 0}


def test_load_adds_only_new_keys_and_only_once(spark, lake, scratch):
    rows = [(7, *cart(5)), (7, *cart(6, "s3", date="2024-03-06")), (8, *cart(1, "s4", date="2024-03-06")), (8, *cart(2, status=None)), (8, *cart(3, order="x"))]
    batch = spark.createDataFrame(rows, "batch_id long, " + RAW)
    for _ in range(2):
        maintenance.load_batches(spark, lake, batch, SPEC, "more", f"{scratch}/q/more.parquet")
        stored = maintenance.loaded_events(lake, "first").collect()
        assert sorted((r["source_table"], r["batch_id"] or 0, r["_source_pos"]) for r in stored) == [
            ("first", 0, 0), ("first", 0, 1), ("first", 0, 2), ("more", 7, 6), ("more", 8, 2)]
        assert [r["order_id"] for r in spark.read.parquet(f"{scratch}/q/more.parquet").collect()] == ["x"]
    assert [len(v.events) for v in lake.lake.versions()] == [1, 2]
    assert lake.lake.read("abandoned_metrics", [lake.lake.current().metrics], lake.metrics_schema).agg(F.sum("abandoned_count")).first()[0] == 4


def test_stopped_run_leaves_the_lake_as_it_was(spark, lake, scratch, monkeypatch):
    from cartsift.plans import job

    write = job.write_dataset

    def failing(rows, path, *args, **kwargs):
        if "abandoned_metrics" in path:
            raise OSError("made-up storage failure")
        return write(rows, path, *args, **kwargs)

    monkeypatch.setattr(job, "write_dataset", failing)
    with pytest.raises(job.LakeWriteFailed):
        run_clean_job(spark, spark.createDataFrame([cart(9)], RAW), SPEC, f"{scratch}/lake", f"{scratch}/q")
    assert lake.lake.current() == lake.version
    assert sorted(r["_source_pos"] for r in maintenance.loaded_events(lake, "first").collect()) == [0, 1, 2]


def test_versions_stay_and_come_back(spark, lake, scratch):
    second = run_clean_job(spark, spark.createDataFrame([cart(9, department=None)], RAW), SPEC, f"{scratch}/lake", f"{scratch}/q")
    again = lake.lake.restore(1)
    assert (again.number, again.events, lake.lake.current()) == (3, lake.version.events, again)
    counts = {tuple(r) for r in maintenance.version_counts(lake).collect()}
    assert counts == {(2, None, 1, 1), *((v, d, n, n) for v in (1, 3) for d, n in (("TOYS", 1), (None, 2)))}
    with pytest.raises(VersionConflict):
        lake.lake.add(["x"], "x", after=second.version)


def test_erasure_removes_every_trace_and_repeats_as_nothing(spark, lake):
    first = {r[0]: tuple(r)[1:] for r in maintenance.erase_sessions(spark, lake, SPEC, lake.quarantine_path, ["s1"]).collect()}
    assert first == {"events": (3, 1, 2), "quarantine": (1, 1, 0), "abandoned_metrics": (3, 1, 2)}
    again = {r[0]: tuple(r)[1:] for r in maintenance.erase_sessions(spark, lake, SPEC, lake.quarantine_path, ["s1"]).collect()}
    assert again == {"events": (2, 0, 2), "quarantine": (0, 0, 0), "abandoned_metrics": (2, 0, 2)}
    assert read_quarantine(spark, lake.quarantine_path, SPEC).count() == 0


def test_erasure_reaches_earlier_versions(spark, lake, scratch):
    run_clean_job(spark, spark.createDataFrame([cart(9, "s2")], RAW), SPEC, f"{scratch}/lake", f"{scratch}/q")
    maintenance.erase_sessions(spark, lake, SPEC, lake.quarantine_path, ["s1"])
    assert {tuple(r) for r in maintenance.version_counts(lake).collect()} == {(1, None, 2, 2), (2, "TOYS", 1, 1)}


def test_rotation_leaves_no_old_digest_and_repeats_as_nothing(spark, lake):
    new = cart_spec("next-salt")
    old = {r["session_id"] for r in lake.events.collect()}
    clear = spark.createDataFrame([("s1", None)], "session_id string, order_date timestamp_ntz")
    found = []
    for _ in range(2):
        assert maintenance.rotate_key(spark, lake, SPEC, new, clear)[1] == {"session_id": 1, "order_date": 3}
        found.append(sorted((r["_source_pos"], r["product_department"], r["session_id"]) for r in maintenance.loaded_events(lake, "first").collect()))
    assert found[0] == found[1] and len({r[2] for r in found[0]}) == 2
    assert found[0][0][2] == hmac.new(b"next-salt", b"s1", "sha256").hexdigest()
    assert not old & {r["session_id"] for v in lake.lake.versions() for r in lake.lake.read("events", v.events, lake.events_schema).collect()}


def test_rotation_notes_which_values_were_at_hand(spark, lake):
    clear = spark.createDataFrame([("s1", None)], "session_id string, order_date timestamp_ntz")
    for _ in range(2):
        events = maintenance.rotate_key(spark, lake, SPEC, cart_spec("next-salt"), clear)[0].collect()
        s1 = hmac.new(b"next-salt", b"s1", "sha256").hexdigest()
        assert len(events) == 3 and all(r["_translated_session_id"] == (r["session_id"] == s1) for r in events)
        assert not any(r["_translated_order_date"] for r in events)


def test_interrupted_compaction_keeps_every_reject(spark, lake, monkeypatch):
    write = maintenance.write_dataset

    def failing(rows, path, *args):
        if path == lake.quarantine_path:
            raise OSError("made-up storage failure")
        return write(rows, path, *args)

    monkeypatch.setattr(maintenance, "write_dataset", failing)
    with pytest.raises(maintenance.ReplacementInterrupted) as stopped:
        maintenance.compact_standing_quarantine(spark, lake.quarantine_path, SPEC)
    assert spark.read.parquet(stopped.value.copy).select("order_id", "copies").collect() == [("1", 1)]


def test_repair_candidates(spark):
    rows = [
        cart(0, price="$ 1,299.00"), cart(0, price="$ 1,299.00"), cart(1, price="12,50"), cart(2, price="1,29.00"), cart(3, date="28/03/2024 9:05"),
        cart(4, date="31/02/2024"), cart(5, price="£5", date="13/03/2024"), cart(6, price="$-5"), cart(7), cart(8, price="€5", order=None),
    ]
    found = repair_candidates(spark.createDataFrame(rows, RAW).drop("_source_pos"), SPEC).collect()
    got = {(r["item_price"], r["order_date"]): (r["number_fix"], r["date_fix"], r["copies"]) for r in found}
    assert got == {
        ("$ 1,299.00", "2024-03-05 10:00:00"): (True, False, 2), ("1", "28/03/2024 9:05"): (False, True, 1), ("£5", "13/03/2024"): (True, True, 1)}


def test_reconcile_finds_lost_and_doubled_rows(spark):
    schema = "batch_id long, v string"
    expected = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], schema)
    written = spark.createDataFrame([(1, None), (1, None), (2, "b")], schema)
    batches = spark.createDataFrame([(1,), (2,), (3,)], "batch_id long")
    got = sorted(tuple(r) for r in reconcile(written, expected, batches).collect())
    assert got == [(1, 2, 2, 1, 1), (2, 1, 1, 0, 0), (3, 0, 0, 0, 0)]


def test_recovery_needs_a_later_completion(spark):
    rows = [(1, "A", "ABANDONED", 5), (1, "B", "COMPLETED", 6), (2, "A", "ABANDONED", 5), (2, "A", "COMPLETED", 5), (3, None, "ABANDONED", 1), (4, "C", "COMPLETED", 1)]
    valid = spark.createDataFrame(rows, "cart long, dept string, status string, at int")
    got = {r[0]: tuple(r)[1:] for r in cart_recovery(valid, "cart", "dept", "status", "at").collect()}
    assert got == {"A": (2, 1, 0.5), None: (1, 0, 0.0)}


def test_declared_types(spark):
    spec = CleanSpec(columns=(("a", "int8"), ("b", "int32"), ("c", "bool"), ("d", "date"), ("e", "float32")))
    rows = [(0, "127", "3.0", " YES ", "2024-03-05 23:30:00-01:00", "1.5"), (1, "128", "2147483648", "on", "2024-02-30", "1e39"), (2, None, "-1", "0", "3/5/2024", "-inf")]
    got = [tuple(r) for r in tag_rows(spark.createDataFrame(rows, "_source_pos long, a string, b string, c string, d string, e string"), spec).select("a", "b", "c", "d", "e").collect()]
    assert got == [(127, 3, True, dt.date(2024, 3, 6), 1.5), (None,) * 5, (None, -1, False, dt.date(2024, 3, 5), float("-inf"))]


def test_partner_table(spark, small):
    events = queries.partner_cart_clean(spark, small)
    assert dict(events.dtypes)["item_count"] == "smallint" and dict(events.dtypes)["opened_on"] == "date"
    assert events.schema.names == ["_source_pos", *partner_spec().declared, "is_abandoned"] and events.count() > 0


def test_text_that_is_not_utf8_cannot_be_masked(spark):
    rows = spark.createDataFrame([cart(0), cart(1)], RAW)
    broken = F.when(F.col("_source_pos") == 1, F.lit(bytearray(b"s\xff")).cast("string")).otherwise(F.col("session_id"))  # deliberately corrupt
    tagged = tag_rows(rows.withColumn("session_id", broken), SPEC)
    got = {r[0]: (r[1], r[2]) for r in tagged.select("_source_pos", "_quarantine_reason", "_quarantine_stage").collect()}
    assert got == {0: (None, None), 1: ("pii_masking_failed:session_id:invalid UTF-8 text", "mask_pii")}
