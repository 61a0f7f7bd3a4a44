"""Ready-made jobs without reference SQL, checked against brute-force versions or exact round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartsift.plans import queries
from tests.compare import same

QUARANTINE_COLUMNS = ["order_id", "session_id", "product_department", "item_price", "cart_action_count",
                      "order_status", "order_date", "_quarantine_reason", "_quarantine_stage"]


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_approx_sessions_within_five_percent(spark, small):
    approx = {r[0]: r[1] for r in queries.abandoned_sessions_approx(spark, small).collect()}
    ev = queries.events(spark, small).where("is_abandoned")
    exact = {r[0]: r[1] for r in ev.groupBy("product_department").agg(F.countDistinct("session_id")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_schema_drift_report(spark, small):
    got = set(rows(queries.schema_drift_report(spark, small)))
    assert got == {
        ("cart_export", "customer_email", "extra"), ("cart_export", "user_agent", "extra"),
        ("cart_export", "cart_note", "extra"), ("cart_export_legacy", "order_status", "absent"),
        ("cart_export_legacy", "Order_Status", "extra"), ("cart_export_legacy", "coupon_code", "extra"),
        ("cart_export_legacy", "channel", "extra"),
    }


def test_output_types(spark, small):
    assert rows(queries.output_types(spark, small)) == [
        (1, "_source_pos", "bigint"), (2, "order_id", "bigint"), (3, "session_id", "string"),
        (4, "product_department", "string"), (5, "item_price", "double"), (6, "cart_action_count", "bigint"),
        (7, "order_status", "string"), (8, "order_date", "string"), (9, "is_abandoned", "boolean")]


def test_empty_input_run(spark, small):
    summary = queries.run_summary(spark, small).first()
    got = {r["mode"]: tuple(r)[1:] for r in queries.empty_input_run(spark, small).collect()}
    assert got == {"overwrite": (0, 0, 0), "skip_empty": (0, 0, summary["total_out"])}


def test_quarantine_sinks_round_trip(spark, small):
    tagged = queries.quarantine_tagging(spark, small)
    want = rows(tagged, QUARANTINE_COLUMNS)
    for job in (queries.quarantine_csv_per_run, queries.quarantine_parquet_per_run):
        back = job(spark, small)
        assert same(rows(back, QUARANTINE_COLUMNS), want)
        assert back.select("_quarantine_ts").distinct().count() == 1


def test_quarantine_append_keeps_history(spark, small):
    history = spark.read.parquet(f"{small}/quarantine_history.parquet")
    run_rejects = queries.quarantine_tagging(spark, small).count()
    for job in (queries.quarantine_csv_append, queries.quarantine_parquet_append):
        back = job(spark, small)
        assert back.count() == history.count() + run_rejects
        assert same(rows(back.join(history.select("_quarantine_ts").distinct(), "_quarantine_ts", "left_semi"),
                         history.columns), rows(history))


def test_row_count_laws(spark, small):
    history = spark.read.parquet(f"{small}/quarantine_history.parquet").count()
    current = queries.quarantine_tagging(spark, small).count()
    legacy_rejects = queries.tagged(spark, small, queries.LEGACY).where("_quarantine_reason IS NOT NULL").count()
    assert queries.union_rejects(spark, small).count() == history + current + legacy_rejects
    union = queries.union_clean_sources(spark, small)
    assert union.count() == queries.cart_clean_job(spark, small).count() + queries.legacy_clean_job(spark, small).count()
    profile = queries.date_format_profile(spark, small)
    for table in ("cart_export", "cart_export_legacy"):
        total = profile.where(F.col("source_table") == table).agg(F.sum("rows")).first()[0]
        assert total == spark.read.parquet(f"{small}/{table}.parquet").count()


def test_range_scan_is_the_table(spark, small):
    scan = queries.source_range_scan(spark, small)
    table = spark.read.parquet(f"{small}/cart_export.parquet")
    assert scan.columns == table.columns and same(rows(scan), rows(table))


def test_no_masking_failures_on_valid_text(spark, small):
    assert queries.mask_failure_quarantine(spark, small).count() == 0
