"""The declarative spec that drives a cleaning run.

A spec names the declared columns and their types, the rule lists (required,
personal, upper-case, deduplication key, non-negative, metric group key,
partition key), the status value to flag and the output options. It is an
immutable value built on the driver; operators read it while building plans.

The hashing key is held outside ``repr`` so that it does not leak into logs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

# Declared types understood by the typing step, as named in configurations, and the Spark types they give.
INTEGER_TYPES = {"int64": LongType(), "int": LongType(), "int32": IntegerType(), "int16": ShortType(), "int8": ByteType()}
FLOAT_TYPES = {"float64": DoubleType(), "float": DoubleType(), "float32": FloatType()}
BOOLEAN_TYPES = {"bool": BooleanType(), "boolean": BooleanType()}
DATE_TYPES = {"date": DateType()}
DATETIME_TYPES = {"datetime64[ns]": TimestampNTZType(), "datetime64[us]": TimestampNTZType(), "datetime64": TimestampNTZType()}
TEXT_TYPES = {"object": StringType(), "string": StringType(), "str": StringType(), "category": StringType()}
KNOWN_TYPES = INTEGER_TYPES | FLOAT_TYPES | BOOLEAN_TYPES | DATE_TYPES | DATETIME_TYPES | TEXT_TYPES

POSITION_COLUMN = "_source_pos"
FLAG_COLUMN = "is_abandoned"
REASON_COLUMN = "_quarantine_reason"
STAGE_COLUMN = "_quarantine_stage"
TS_COLUMN = "_quarantine_ts"

# Reason and stage strings written to the quarantine, one pair per rule, in rule order.
MISMATCH = ("schema_dtype_mismatch", "validate_schema")
MISSING = ("missing_required_identifier", "check_missing_identifiers")
NEGATIVE = ("negative_numeric_value", "check_negative_values")
MASK_FAILED_PREFIX = "pii_masking_failed"
MASK_STAGE = "mask_pii"
BATCH_ERROR_PREFIX = "unhandled_batch_error"


@dataclass(frozen=True)
class CleanSpec:
    """Everything a cleaning run needs to know about the export and its outputs."""

    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    pii: tuple[str, ...] = ()
    uppercase: tuple[str, ...] = ()
    dedup_key: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    group_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    datetime_formats: Mapping[str, str] = field(default_factory=lambda: MappingProxyType({}))
    status_column: str = "order_status"
    abandoned_value: str = "ABANDONED"
    pii_key: bytes = field(default=b"", repr=False)
    position_column: str = POSITION_COLUMN
    chunk_rows: int | None = None
    compression: str = "snappy"
    quarantine_format: str = "csv"
    quarantine_append: bool = False
    quarantine_name: str = "null_product_ids"
    skip_empty: bool = False

    def __post_init__(self) -> None:
        declared = [c for c, _ in self.columns]
        if len(set(declared)) != len(declared):
            raise ValueError("declared column names must be unique")
        for name, dtype in self.columns:
            if dtype not in KNOWN_TYPES:
                raise ValueError(f"column {name!r} has unsupported declared type {dtype!r}")
        numeric = {c for c, t in self.columns if t in INTEGER_TYPES | FLOAT_TYPES}
        bad = [c for c in self.non_negative if c in declared and c not in numeric]
        if bad:
            raise ValueError(f"non-negative rule applies to numeric columns only, not {bad}")
        if self.chunk_rows is not None and self.chunk_rows <= 0:
            raise ValueError("chunk_rows must be positive")
        object.__setattr__(self, "datetime_formats", MappingProxyType(dict(self.datetime_formats)))

    # --- derived views -------------------------------------------------
    @property
    def declared(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    def dtype(self, column: str) -> str:
        return dict(self.columns)[column]

    def spark_type(self, column: str) -> DataType:
        return KNOWN_TYPES[self.dtype(column)]

    def is_number(self, column: str) -> bool:
        return self.dtype(column) in INTEGER_TYPES | FLOAT_TYPES

    def is_text(self, column: str) -> bool:
        return self.dtype(column) in TEXT_TYPES

    def present(self, available: Sequence[str]) -> tuple[str, ...]:
        """Declared columns found under exactly their name, in declared order."""
        have = set(available)
        return tuple(c for c in self.declared if c in have)

    def with_key(self, key: bytes | str) -> CleanSpec:
        """Copy with the hashing key; a string key is used as its UTF-8 bytes, never hex-decoded."""
        raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
        if not raw:
            raise ValueError("the hashing key must be non-empty")
        return replace(self, pii_key=raw)

    def with_options(self, **changes) -> CleanSpec:
        return replace(self, **changes)


def cart_spec(key: bytes | str = b"", **overrides) -> CleanSpec:
    """The shop's default preset: seven declared cart columns and their rules."""
    spec = CleanSpec(
        columns=(
            ("order_id", "int64"),
            ("session_id", "object"),
            ("product_department", "object"),
            ("item_price", "float64"),
            ("cart_action_count", "int64"),
            ("order_status", "object"),
            ("order_date", "datetime64[ns]"),
        ),
        required=("order_id", "session_id", "order_date"),
        pii=("session_id", "order_date"),
        uppercase=("order_status", "product_department"),
        dedup_key=("order_status", "order_date"),
        non_negative=("item_price", "cart_action_count"),
        group_by=("product_department",),
        partition_by=("product_department",),
        # The configured fixed format names a column no export has, so dates use mixed parsing.
        datetime_formats={"order_timestamp": "%Y-%m-%d %H:%M:%S%z"},
    )
    if key:
        spec = spec.with_key(key)
    return spec.with_options(**overrides) if overrides else spec


def partner_spec(key: bytes | str = b"", **overrides) -> CleanSpec:
    """The preset of the partner shop's cart table, which has columns and types of its own."""
    spec = CleanSpec(
        columns=(
            ("cart_ref", "int64"),
            ("shopper", "object"),
            ("store", "object"),
            ("cart_total", "float64"),
            ("item_count", "int16"),
            ("is_gift", "bool"),
            ("state", "object"),
            ("opened_on", "date"),
        ),
        required=("cart_ref", "shopper", "opened_on"),
        pii=("shopper",),
        uppercase=("store", "state"),
        dedup_key=("cart_ref", "state"),
        non_negative=("cart_total", "item_count"),
        group_by=("store",),
        partition_by=("store",),
        status_column="state",
    )
    if key:
        spec = spec.with_key(key)
    return spec.with_options(**overrides) if overrides else spec


def spec_from_table(rules: DataFrame, key: bytes | str = b"", **overrides) -> CleanSpec:
    """Build a spec from a rules table (one row per column, flags as booleans).

    Expected columns: column_name, position, declared_type, is_required, is_pii,
    is_uppercase, is_dedup_key, is_non_negative, is_group_key, is_partition_key,
    datetime_format. Rows without a declared type only carry rules. The table is
    a handful of rows, so it is collected once on the driver.
    """
    rows = rules.orderBy(F.col("position").asc_nulls_last(), "column_name").collect()

    def flagged(name: str) -> tuple[str, ...]:
        return tuple(r["column_name"] for r in rows if r[name])

    columns = tuple(
        (r["column_name"], r["declared_type"]) for r in rows if r["declared_type"] is not None
    )
    formats = {r["column_name"]: r["datetime_format"] for r in rows if r["datetime_format"]}
    spec = CleanSpec(
        columns=columns,
        required=flagged("is_required"),
        pii=flagged("is_pii"),
        uppercase=flagged("is_uppercase"),
        dedup_key=flagged("is_dedup_key"),
        non_negative=flagged("is_non_negative"),
        group_by=flagged("is_group_key"),
        partition_by=flagged("is_partition_key"),
        datetime_formats=formats,
    )
    if key:
        spec = spec.with_key(key)
    return spec.with_options(**overrides) if overrides else spec
