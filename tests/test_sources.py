"""Readers: position ranges and SQLite export files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartsift.sources.export import position_ranges, read_position_ranges


def test_position_ranges_cover_exactly():
    for lo, hi, n in [(0, 99, 16), (5, 9, 16), (0, 0, 3), (3, 1000, 7)]:
        cuts = position_ranges(lo, hi, n)
        assert cuts[0][0] == lo and cuts[-1][1] == hi + 1
        assert all(a[1] == b[0] for a, b in zip(cuts, cuts[1:]))


def test_range_scan_one_partition_per_range(spark, small):
    src = spark.read.parquet(f"{small}/cart_export.parquet")
    df = read_position_ranges(src, "_source_pos", 16)
    assert df.rdd.getNumPartitions() == 16
    spans = df.groupBy(F.spark_partition_id().alias("p")).agg(F.min("_source_pos"), F.max("_source_pos"), F.count("*"))
    spans = sorted(tuple(r) for r in spans.collect())
    assert [s[0] for s in spans] == list(range(16))
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    assert sorted(df.collect()) == sorted(src.collect())
