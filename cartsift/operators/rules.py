"""Typing, normalisation and validation of raw rows in one projection.

Instead of splitting frames rule by rule, every source row is *tagged*: raw
values and typed, normalised values sit side by side, and one ``CASE WHEN``
names the first rule the row fails. Clean rows, rejects and all counts are
filters or aggregates of this one relation, so the rules are applied in a
single narrow stage with no shuffle, and a row can never be both clean and
rejected.

Rule order: type mismatch, missing identifier, negative value, masking
failure. Each rule only matters for rows that passed the ones before, which
the ``CASE`` order expresses directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, IntegerType, ShortType

from cartsift.functions.booleans import to_boolean_strict
from cartsift.functions.datetimes import parse_timestamp_format, parse_timestamp_mixed
from cartsift.functions.numbers import to_double_strict, to_long_exact
from cartsift.functions.text import bind, strip_ws
from cartsift.spec import (
    BOOLEAN_TYPES,
    DATE_TYPES,
    DATETIME_TYPES,
    FLOAT_TYPES,
    INTEGER_TYPES,
    MASK_FAILED_PREFIX,
    MASK_STAGE,
    MISMATCH,
    MISSING,
    NEGATIVE,
    REASON_COLUMN,
    STAGE_COLUMN,
    CleanSpec,
)

RAW_PREFIX = "_raw_"
_LARGEST_FLOAT = 3.4028234663852886e38
_LARGEST = {IntegerType(): 2**31 - 1, ShortType(): 2**15 - 1, ByteType(): 2**7 - 1}


def raw_name(column: str) -> str:
    return RAW_PREFIX + column


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _within(value: Column, narrower: DataType) -> Column:
    """A long as another integer type, null beyond its range; compared first, as Spark's cast is slow to refuse a value."""
    if narrower not in _LARGEST:
        return value
    largest = _LARGEST[narrower]
    return bind(value, lambda n: F.when(n.between(-largest - 1, largest), n.cast(narrower)))


def typed_value(raw: Column, column: str, spec: CleanSpec) -> Column:
    """Coerce one raw text column to its declared type; unparseable values become null."""
    dtype = spec.dtype(column)
    if dtype in INTEGER_TYPES:
        return _within(to_long_exact(raw), spec.spark_type(column))
    if dtype == "float32":
        return bind(to_double_strict(raw), lambda d: F.when((F.abs(d) <= _LARGEST_FLOAT) | (F.abs(d) == float("inf")), d.cast("float")))
    if dtype in FLOAT_TYPES:
        return to_double_strict(raw)
    if dtype in BOOLEAN_TYPES:
        return to_boolean_strict(raw)
    if dtype in DATE_TYPES:
        return parse_timestamp_mixed(raw).cast("date")
    if dtype in DATETIME_TYPES:
        fmt = spec.datetime_formats.get(column)
        return parse_timestamp_format(raw, fmt) if fmt else parse_timestamp_mixed(raw)
    return raw.cast("string")


def normalised_value(typed: Column, column: str, spec: CleanSpec) -> Column:
    """Trim text columns; upper-case the category columns after trimming."""
    if not spec.is_text(column):
        return typed
    trimmed = strip_ws(typed)
    return F.upper(trimmed) if column in spec.uppercase else trimmed


def typed_columns(df: DataFrame, spec: CleanSpec, *, normalise: bool = False) -> dict[str, Column]:
    """Typed (optionally normalised) expression per declared column present in ``df``."""
    out = {}
    for column in spec.present(df.columns):
        value = typed_value(_c(column), column, spec)
        out[column] = normalised_value(value, column, spec) if normalise else value
    return out


def _any(conditions: list[Column]) -> Column:
    result = F.lit(False)
    for cond in conditions:
        result = result | F.coalesce(cond, F.lit(False))
    return result


def tag_rows(df: DataFrame, spec: CleanSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tag each row of a projected source with typed values and its first failed rule.

    Output: the position column, ``_raw_<name>`` for every declared column present
    (text exactly as read), ``<name>`` typed and normalised, then
    ``_quarantine_reason`` and ``_quarantine_stage`` (null for rows that pass).
    ``carry`` columns (such as a micro-batch id) are passed through in front.

    The typed values are computed in a plain projection and then passed through
    a one-row generator (``inline`` of a one-element array of structs).
    Catalyst never pushes a filter below a generator, so a later ``where`` on
    the reason is evaluated over the typed columns already computed, instead of
    inlining every parser into the predicate and parsing each value twice.
    """
    present = spec.present(df.columns)
    typed = typed_columns(df, spec, normalise=True)
    cols = [_c(c) for c in carry]
    cols += [_c(spec.position_column)] if spec.position_column in df.columns else []
    computed = df.select(*cols, *[_c(c).alias(raw_name(c)) for c in present], *[typed[c].alias(c) for c in present])
    step1 = computed.select(F.inline(F.array(F.struct(*[_c(c) for c in computed.columns]))))

    def raw(c: str) -> Column:
        return _c(raw_name(c))

    flags = {
        "_f_mismatch": _any([raw(c).isNotNull() & _c(c).isNull() for c in present if not spec.is_text(c)]),
        "_f_missing": _any(
            [_c(c).isNull() | ((_c(c) == "") if spec.is_text(c) else F.lit(False))
             for c in spec.required if c in present]
        ),
        "_f_negative": _any([_c(c) < 0 for c in spec.non_negative if c in present]),
    }
    masked = [c for c in spec.pii if c in present]
    for c in masked:
        # Hashing needs the value's UTF-8 bytes; text that is not valid UTF-8 cannot be hashed faithfully.
        flags[f"_f_mask_{c}"] = raw(c).isNotNull() & ~F.is_valid_utf8(raw(c).cast("string"))
    step2 = step1.withColumns(flags)

    rules = [("_f_mismatch", *MISMATCH), ("_f_missing", *MISSING), ("_f_negative", *NEGATIVE)]
    rules += [(f"_f_mask_{c}", f"{MASK_FAILED_PREFIX}:{c}:invalid UTF-8 text", MASK_STAGE) for c in masked]
    reason = stage = None
    for flag, why, where in rules:
        reason = F.when(F.col(flag), F.lit(why)) if reason is None else reason.when(F.col(flag), F.lit(why))
        stage = F.when(F.col(flag), F.lit(where)) if stage is None else stage.when(F.col(flag), F.lit(where))
    step3 = step2.withColumns({REASON_COLUMN: reason, STAGE_COLUMN: stage})
    return step3.drop(*flags)


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows that passed every rule: the input of deduplication."""
    return tagged.where(F.col(REASON_COLUMN).isNull())


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REASON_COLUMN).isNotNull())
