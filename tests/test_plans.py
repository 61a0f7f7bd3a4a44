"""Plan shapes that matter at scale: pruning, map-side dedup limits, partition pruning, no Python UDF."""

from __future__ import annotations

import re

from cartsift.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_the_shuffle(spark, small):
    plan = plan_text(queries.events(spark, small))
    assert plan.count("WindowGroupLimit") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_declared_columns(spark, small):
    df = queries.abandoned_by_department(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "cart_note" not in plan and "user_agent" not in plan and "customer_email" not in plan


def test_metric_aggregates_map_side(spark, small):
    plan = plan_text(queries.abandoned_by_session(spark, small))
    assert plan.count("HashAggregate") >= 4


def test_department_read_prunes_partitions(spark, small):
    df = queries.events_for_department(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and re.search(r"product_department#\d+ = TOYS", filters.group(1))
    assert df.count() > 0


def test_range_scan_does_not_shuffle(spark, small):
    plan = plan_text(queries.source_range_scan(spark, small))
    assert "Exchange" not in plan and "GreaterThanOrEqual(_source_pos" in plan
