"""End to end on a small hand-made table whose every row has a known fate."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartsift.operators.audit import tagged_counts
from cartsift.operators.metrics import abandoned_counts
from cartsift.operators.rules import tag_rows
from cartsift.plans.events import events_from_tagged
from cartsift.plans.job import MissingKeyColumns, run_clean_job
from cartsift.sinks.lake import read_dataset
from cartsift.sinks.quarantine import read_quarantine
from cartsift.spec import cart_spec

COLUMNS = ["_source_pos", "order_id", "session_id", "product_department", "item_price", "cart_action_count",
           "order_status", "order_date"]
# Cart rows made up for the test; the comment on each row is its expected fate.
GOLDEN = [
    (0, "1", "s1", "electronics", "19.99", "2", "abandoned", "2024-03-05 10:00:00"),  # clean, abandoned
    (1, "2", " s2 ", " Toys ", "5", "1", "Completed ", "2024-03-05 10:00:00"),  # clean, normalised
    (2, "3", "s3", "toys", "7.5", "1", " ABANDONED", "2024-03-05T10:00:00"),  # duplicate of 0
    (3, "4", "s4", None, "0", "0", "abandoned", "2024-03-05 11:00:00"),  # clean, abandoned, null group
    (4, "5", "s5", "toys", None, "3", "abandoned", "3/5/2024 12:00"),  # clean, abandoned
    (5, "6", "s6", "toys", "1", "1", None, "2024-03-05 13:00:00"),  # clean, not abandoned
    (6, "7", "s7", "toys", "1", "1", None, "2024-03-05 13:00:00"),  # duplicate of 5: null keys equal
    (7, "x", "s8", "toys", "1", "1", "abandoned", "2024-03-05 14:00:00"),  # mismatch
    (8, "9", "s9", "toys", "free", "1", "abandoned", "2024-03-05 15:00:00"),  # mismatch
    (9, "10", "s10", "toys", "1", "1", "abandoned", ""),  # mismatch
    (10, None, "s11", "toys", "1", "1", "abandoned", "2024-03-05 16:00:00"),  # missing identifier
    (11, "12", "   ", "toys", "-1", "1", "abandoned", "2024-03-05 17:00:00"),  # missing identifier first
    (12, "13", "s13", "toys", "1", "1", "abandoned", None),  # missing identifier
    (13, "14", "s14", "toys", "-0.01", "1", "abandoned", "2024-03-05 18:00:00"),  # negative
    (14, "15", "s15", "toys", "1", "-1", "abandoned", "2024-03-05 19:00:00"),  # negative
    (15, "16", "s16", "toys", "1", "3.0", "abandoned", "2024-03-05 19:00:00"),  # clean: 14 claims no key
    (16, "17", "s17", "toys", "1", None, "abandoned", "2024-03-05 20:00:00"),  # clean: null passes
]
REASONS = {7: "schema_dtype_mismatch", 8: "schema_dtype_mismatch", 9: "schema_dtype_mismatch",
           10: "missing_required_identifier", 11: "missing_required_identifier", 12: "missing_required_identifier",
           13: "negative_numeric_value", 14: "negative_numeric_value"}
SPEC = cart_spec("test-salt")


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, ", ".join(f"{c} {'long' if c == '_source_pos' else 'string'}" for c in COLUMNS))


def test_fates(golden):
    tagged = tag_rows(golden, SPEC)
    reasons = {r["_source_pos"]: r["_quarantine_reason"] for r in tagged.collect()}
    assert {k: v for k, v in reasons.items() if v} == REASONS
    kept = sorted(r["_source_pos"] for r in events_from_tagged(tagged, SPEC).collect())
    assert kept == [0, 1, 3, 4, 5, 15, 16]


def test_metric_and_counts(golden):
    tagged = tag_rows(golden, SPEC)
    events = events_from_tagged(tagged, SPEC)
    metric = {r[0]: r[1] for r in abandoned_counts(events, ["product_department"]).collect()}
    assert metric == {"ELECTRONICS": 1, "TOYS": 3, None: 1}
    assert tagged_counts(tagged) == (17, 8)


def test_chunk_local_dedup_keeps_more(golden):
    spec = SPEC.with_options(chunk_rows=2)
    kept = sorted(r["_source_pos"] for r in events_from_tagged(tag_rows(golden, spec), spec).collect())
    assert kept == [0, 1, 2, 3, 4, 5, 6, 15, 16]


def test_events_are_masked_and_typed(golden):
    ev = events_from_tagged(tag_rows(golden, SPEC), SPEC)
    row = ev.where("_source_pos = 0").first()
    assert row["session_id"] == "5d69d4e360bd627d07b66565455228def5d93560a3ae16a4f4df848e2c71044e"
    assert row["order_date"] == "1553fdbbe8c6a3718bc9f604b98b47c120fbb0727132e34bcf7f7788120755b0"
    assert row["order_id"] == 1 and row["item_price"] == 19.99 and row["is_abandoned"] is True
    assert ev.where("_source_pos = 15").first()["cart_action_count"] == 3


def test_job_writes_everything(spark, golden, scratch):
    res = run_clean_job(spark, golden, SPEC, f"{scratch}/lake", f"{scratch}/q", run_ts="2024-01-01T00:00:00+00:00")
    assert res.counts == {"total_in": 17, "total_out": 7, "quarantined": 8, "duplicates": 2}
    assert res.summary.collect()[0].asDict() == res.counts
    events = read_dataset(spark, res.events_path, res.events_schema)
    assert events.count() == 7
    metric = {r[0]: r[1] for r in read_dataset(spark, res.metrics_path, res.metrics_schema).collect()}
    assert metric == {"ELECTRONICS": 1, "TOYS": 3, None: 1}
    rejects = read_quarantine(spark, res.quarantine_path, SPEC)
    assert rejects.count() == 8
    # rejects are stored raw: the blank session id keeps its spaces
    assert rejects.where(F.col("order_id") == "12").first()["session_id"] == "   "


def test_absent_group_key_stops_before_writing(spark, golden, scratch):
    with pytest.raises(MissingKeyColumns):
        run_clean_job(spark, golden.drop("product_department"), SPEC, f"{scratch}/lake", f"{scratch}/q")
    for path in (f"{scratch}/lake", f"{scratch}/q"):
        with pytest.raises(AnalysisException):
            spark.read.parquet(path).count()


def test_absent_status_column(golden):
    no_status = golden.drop("order_status")
    ev = events_from_tagged(tag_rows(no_status, SPEC), SPEC)
    assert "order_status" not in ev.columns
    assert ev.where("is_abandoned").count() == 0
    # deduplication falls back to the date alone
    dates = [r["order_date"] for r in ev.collect()]
    assert len(dates) == len(set(dates))
