"""Closing of batches in the cart stream, on rows made up for the tests: late rows, raw arrivals and merged outputs."""

from __future__ import annotations

import datetime as dt

from cartsift.session import path_exists
from cartsift.spec import cart_spec
from cartsift.streaming.ingest import StreamPaths, arrival_schema, is_storage_error, read_stream_events
from cartsift.streaming.retention import RetainedStream, late_rows, retention_account

SPEC = cart_spec("test-salt")
START = dt.datetime(2024, 3, 5)


def _rows(spark, *rows):
    """Rows of (delivery, batch, position, hours since the start)."""
    made = [(d, b, p, str(p), f"clear-{p}", "toys", "1", "1", "abandoned", f"2024-03-05 10:00:{p:02}", START + dt.timedelta(hours=h)) for d, b, p, h in rows]
    return spark.createDataFrame(made, arrival_schema(SPEC))


def _events(spark, paths):
    return sorted((r["batch_id"], r["_source_pos"]) for r in read_stream_events(spark, paths, SPEC, SPEC.declared).collect())


def test_closed_batches_are_forgotten_and_merged(spark, scratch):
    paths = StreamPaths(scratch)
    job = RetainedStream(SPEC, paths, merge_at=2)
    job.process(_rows(spark, (0, 1, 0, 0), (1, 1, 1, 1)), 0)
    job.process(_rows(spark, (2, 1, 2, 12), (3, 2, 5, 12)), 1)  # the last moment of batch 1
    assert _events(spark, paths) == [(1, 0), (1, 1), (1, 2), (2, 5)]
    arrivals = lambda: {r["session_id"] for r in spark.read.parquet(paths.arrivals).collect()} - {None}
    assert arrivals() == {"clear-0", "clear-1", "clear-2", "clear-5"}

    late = _rows(spark, (4, 1, 1, 30), (5, 1, 9, 30), (6, 3, 7, 30))
    for _ in range(2):  # a micro-batch that is replayed changes nothing
        job.process(late, 2)
        assert _events(spark, paths) == [(1, 0), (1, 1), (1, 2), (2, 5), (3, 7)] and arrivals() == {"clear-7"}
        found = {(r["_source_pos"], r["is_new"], r["session_id"]) for r in late_rows(spark, paths, SPEC).collect()}
        assert found == {(1, False, None), (9, True, "clear-9")}

    for k in range(3, 7):
        job.process(_rows(spark, (10 + k, k + 1, 10 + k, 20 * k)), k)
    assert _events(spark, paths) == [(1, 0), (1, 1), (1, 2), (2, 5), (3, 7), *((k + 1, 10 + k) for k in range(3, 7))]
    left = {k for k in range(14) if path_exists(spark, f"{paths.quarantine}/epoch_id={k}") or path_exists(spark, f"{paths.events}/product_department=TOYS/epoch_id={k}")}
    assert len(left) < 7 and not left & {2, 4} and any(k % 2 for k in left)  # outputs of the closed batches were merged
    account = {r[0]: tuple(r)[1:] for r in retention_account(spark, paths, SPEC).collect()}
    assert account[1] == (3, 3, 1, 1) and account[2] == (1, 1, 0, 0)


def test_storage_errors_are_told_by_their_class(spark, scratch):
    quoted = None
    for broken in ("SELECT raise_error('java.io.IOException: made up')", f"SELECT * FROM parquet.`{scratch}/none`"):
        try:
            spark.sql(broken).collect()
        except Exception as error:
            quoted = (*(quoted or ()), is_storage_error(error))
    assert quoted == (False, True)
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{scratch}/lost")
    rows = spark.read.parquet(f"{scratch}/lost")
    for file in spark.sparkContext._jvm.java.io.File(f"{scratch}/lost").listFiles():
        file.delete()
    try:
        rows.collect()
    except Exception as error:
        assert is_storage_error(error)
    else:
        raise AssertionError("reading deleted files was expected to fail")
