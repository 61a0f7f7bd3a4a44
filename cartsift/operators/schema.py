"""Schema projection and drift reporting against the declared columns.

Names are matched exactly and case-sensitively, whatever Spark's own
``spark.sql.caseSensitive`` setting: the comparison is done on the driver over
the DataFrame's column list, which is metadata, not data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.spec import CleanSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaReport:
    """Declared columns a source lacks and undeclared columns it carries."""

    absent: tuple[str, ...]
    extra: tuple[str, ...]


def schema_report(columns: Sequence[str], spec: CleanSpec) -> SchemaReport:
    """Compare a source's column names with the declared ones; the position column is never reported."""
    own = {spec.position_column}
    declared = set(spec.declared)
    absent = tuple(c for c in spec.declared if c not in set(columns))
    extra = tuple(c for c in columns if c not in declared and c not in own)
    return SchemaReport(absent, extra)


def _col(name: str):
    # backquote so names with dots or spaces resolve as one column
    return F.col(f"`{name}`")


def project_declared(df: DataFrame, spec: CleanSpec, *, warn: bool = True) -> DataFrame:
    """Keep the position column and the declared columns present, in declared order.

    Absent declared columns are skipped, not added; undeclared ones are dropped.
    Dropping them here lets Catalyst prune them from the scan.
    """
    report = schema_report(df.columns, spec)
    if warn and report.extra:
        log.warning("dropping undeclared columns: %s", list(report.extra))
    if warn and report.absent:
        log.warning("declared columns absent from the source: %s", list(report.absent))
    keep = []
    if spec.position_column in df.columns:
        keep.append(spec.position_column)
    keep += list(spec.present(df.columns))
    return df.select(*[_col(c) for c in keep])


def drift_frame(spark: SparkSession, tables: Sequence[tuple[str, Sequence[str]]], spec: CleanSpec) -> DataFrame:
    """One row per (table, column) that is declared but absent or present but undeclared."""
    rows = []
    for name, columns in tables:
        report = schema_report(columns, spec)
        rows += [(name, c, "absent") for c in report.absent]
        rows += [(name, c, "extra") for c in report.extra]
    return spark.createDataFrame(rows, "source_table string, column_name string, status string")
