"""The quarantine sink: rejected rows, raw, with reason, stage and run time.

Four modes, as configured in the spec:

* per run (default): a new directory ``<name>_<run id>`` under the root, never
  touching earlier runs;
* append: one standing dataset ``<name>.<csv|parquet>`` that each run adds
  files to, without rewriting old rows.

CSV uses options that round-trip every value exactly: surrounding white space
is kept, ``''`` differs from null (written as ``\\N``), and quotes and newlines
survive inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.spec import REASON_COLUMN, STAGE_COLUMN, TS_COLUMN, CleanSpec

# Writer and reader options that make the CSV form lossless.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def quarantine_columns(spec: CleanSpec) -> list[str]:
    """Column order of stored rejects: the declared columns, then reason, stage and time."""
    return [*spec.declared, REASON_COLUMN, STAGE_COLUMN, TS_COLUMN]


def quarantine_schema(spec: CleanSpec) -> str:
    return ", ".join(f"`{c}` string" for c in quarantine_columns(spec))


def quarantine_path(root: str, spec: CleanSpec, run_id: str) -> str:
    ext = "parquet" if spec.quarantine_format == "parquet" else "csv"
    if spec.quarantine_append:
        return f"{root.rstrip('/')}/{spec.quarantine_name}.{ext}"
    return f"{root.rstrip('/')}/{spec.quarantine_name}_{run_id}"


def write_quarantine_frame(df: DataFrame, path: str, fmt: str, *, append: bool) -> None:
    """Write rejects to ``path`` as CSV or Parquet; append adds files, otherwise the path must be new."""
    writer = df.write.mode("append" if append else "errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.options(**CSV_WRITE_OPTIONS).csv(path)


def write_quarantine(df: DataFrame, root: str, spec: CleanSpec, run_id: str) -> str:
    """Store one run's rejects (already in quarantine column order) and return where they went."""
    path = quarantine_path(root, spec, run_id)
    write_quarantine_frame(df.select(*quarantine_columns(spec)), path, spec.quarantine_format,
                           append=spec.quarantine_append)
    return path


def read_quarantine(spark: SparkSession, path: str, spec: CleanSpec, fmt: str | None = None) -> DataFrame:
    """Read stored rejects back by column name; columns missing from older files read as null."""
    fmt = fmt or spec.quarantine_format
    cols = quarantine_columns(spec)
    if fmt == "parquet":
        df = spark.read.option("mergeSchema", "true").parquet(path)
        return df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
                           for c in cols])
    return spark.read.options(**CSV_READ_OPTIONS).schema(quarantine_schema(spec)).csv(path)
