"""Every ready-made job agrees with its DuckDB reference SQL, on the smallest tables and on the odd ones."""

from __future__ import annotations

import pytest

from cartsift.plans import queries
from cartsift.plans.reference_sql import BY_JOB, SESSIONS_28_DAYS_SQL
from tests.compare import diff, duck_rows, same

# Jobs checked on the table copy with nulls, repeated rows and repeated keys as well.
ODD_JOBS = ["tagged_rows", "cart_clean_job", "legacy_clean_job", "abandoned_by_department", "chunk_counts",
            "duplicate_groups", "quarantine_compact", "replay_failed_batches", "pii_leak_check", "mask_pii",
            "lake_incremental_load", "unusual_reject_days", "pseudonym_key_rotation"]


def _check(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(folder, BY_JOB[name])
    assert df.columns == cols
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sessions_of_28_days_are_close_to_exact_counts(spark, data_root, tables):
    found = queries.abandoning_sessions_28_days(spark, f"{data_root}/{tables}")
    cols, rows = duck_rows(f"{data_root}/{tables}", SESSIONS_28_DAYS_SQL)
    exact = {r[:2]: r[2] for r in rows}
    got = {tuple(r)[:2]: r[2] for r in found.collect()}
    assert found.columns == cols and got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
