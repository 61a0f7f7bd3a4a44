"""Lake datasets and the quarantine: layout, replacement, emptiness, append and lossless CSV."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartsift.operators.quarantine import compact
from cartsift.sinks.lake import read_dataset, write_dataset
from cartsift.sinks.quarantine import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_quarantine, write_quarantine
from cartsift.spec import cart_spec

SCHEMA = "id long, product_department string"


def test_partition_values_round_trip(spark, scratch):
    rows = [(1, None), (2, ""), (3, "OFFICE/SCHOOL"), (4, "HOME & GARDEN"), (5, "007"), (6, "TOYS")]
    df = spark.createDataFrame(rows, SCHEMA)
    write_dataset(df, f"{scratch}/ds", ["product_department"])
    back = {r["id"]: r["product_department"] for r in read_dataset(spark, f"{scratch}/ds", df.schema).collect()}
    assert back == {1: None, 2: None, 3: "OFFICE/SCHOOL", 4: "HOME & GARDEN", 5: "007", 6: "TOYS"}


def test_overwrite_removes_stale_partitions(spark, scratch):
    path = f"{scratch}/ds"
    write_dataset(spark.createDataFrame([(1, "OLD"), (2, "KEEP")], SCHEMA), path, ["product_department"])
    write_dataset(spark.createDataFrame([(3, "KEEP")], SCHEMA), path, ["product_department"])
    back = read_dataset(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert [tuple(r) for r in back.collect()] == [(3, "KEEP")]
    assert not [f for f in back.inputFiles() if "OLD" in f]


def test_empty_overwrite_and_skip_empty(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    path = f"{scratch}/ds"
    write_dataset(spark.createDataFrame([(1, "A")], SCHEMA), path, ["product_department"])
    assert write_dataset(spark.createDataFrame([], schema), path, ["product_department"], skip_empty=True) is False
    assert read_dataset(spark, path, schema).count() == 1
    write_dataset(spark.createDataFrame([], schema), path, ["product_department"])
    assert read_dataset(spark, path, schema).count() == 0


def test_csv_is_lossless(spark, scratch):
    # values made up for the test: surrounding white space, '', null, quotes, newlines, \N-like text
    values = [" a ", "", None, 'say "hi"', "line1\nline2", "\tx ", "　y", "comma, inside", "\\"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = f"{scratch}/csv"
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)
    back = spark.read.options(**CSV_READ_OPTIONS).schema("i int, v string").csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def _rejects(spark, spec, n, reason="schema_dtype_mismatch"):
    cols = spec.declared
    rows = [tuple(f"{c}-{i}" for c in cols) + (reason, "validate_schema", "2024-01-01T00:00:00+00:00") for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*cols, "_quarantine_reason",
                                                                         "_quarantine_stage", "_quarantine_ts")))


def test_quarantine_per_run_and_append(spark, scratch):
    for fmt in ("csv", "parquet"):
        per_run = cart_spec("k", quarantine_format=fmt)
        a = write_quarantine(_rejects(spark, per_run, 3), f"{scratch}/{fmt}", per_run, "run1")
        b = write_quarantine(_rejects(spark, per_run, 2), f"{scratch}/{fmt}", per_run, "run2")
        assert a != b and read_quarantine(spark, a, per_run).count() == 3
        appending = cart_spec("k", quarantine_format=fmt, quarantine_append=True)
        p1 = write_quarantine(_rejects(spark, appending, 3), f"{scratch}/{fmt}", appending, "run3")
        p2 = write_quarantine(_rejects(spark, appending, 3), f"{scratch}/{fmt}", appending, "run4")
        assert p1 == p2 and p1.endswith(f"null_product_ids.{fmt}")
        back = read_quarantine(spark, p1, appending)
        assert back.count() == 6 and back.where(F.col("order_id") == "order_id").count() == 0


def test_parquet_append_reads_missing_column_as_null(spark, scratch):
    spec = cart_spec("k", quarantine_format="parquet", quarantine_append=True)
    old = _rejects(spark, spec, 2).drop("product_department")
    old.write.parquet(f"{scratch}/q/null_product_ids.parquet")
    write_quarantine(_rejects(spark, spec, 1), f"{scratch}/q", spec, "r")
    back = read_quarantine(spark, f"{scratch}/q/null_product_ids.parquet", spec)
    assert back.count() == 3 and back.where("product_department IS NULL").count() == 2


def test_compact_counts_copies(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", ""), ("A", None)], "x string, y string")
    got = {(r["x"], r["y"]): r["copies"] for r in compact(df).collect()}
    assert got == {("a", None): 2, ("a", ""): 1, ("A", None): 1}
    assert sum(got.values()) == df.count()
