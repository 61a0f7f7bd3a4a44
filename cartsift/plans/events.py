"""From a tagged relation to the cleaned events rows.

Valid rows are deduplicated on their typed key *before* masking, so the keyed
hash runs only on kept rows; the digest of a typed value is a one-to-one
function of it, so the kept rows are the same as when deduplicating digests.
Only the typed columns travel through the deduplication shuffle; raw text,
reasons and undeclared columns are pruned before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cartsift.operators.dedup import keep_first
from cartsift.operators.masking import mask_columns
from cartsift.operators.metrics import flag_abandoned
from cartsift.operators.rules import valid_rows
from cartsift.spec import FLAG_COLUMN, CleanSpec


def kept_rows(tagged: DataFrame, spec: CleanSpec, *, scope: Sequence[str] = (),
              dedup_key: Sequence[str] | None = None) -> DataFrame:
    """Valid rows that survive keep-first deduplication, typed and unmasked."""
    present = [c for c in spec.declared if c in tagged.columns]
    valid = valid_rows(tagged).select(*scope, spec.position_column, *present)
    keys = spec.dedup_key if dedup_key is None else tuple(dedup_key)
    return keep_first(valid, keys, spec.position_column, spec.chunk_rows, scope)


def events_from_tagged(
    tagged: DataFrame,
    spec: CleanSpec,
    *,
    scope: Sequence[str] = (),
    masked: Sequence[str] | None = None,
) -> DataFrame:
    """The events rows: position, declared columns present (typed, masked) and ``is_abandoned``.

    ``masked`` overrides the spec's personal-column list (for instance to keep
    dates in clear for time analysis); ``scope`` columns such as a micro-batch
    id are carried in front and partition the deduplication.
    """
    present = [c for c in spec.declared if c in tagged.columns]
    kept = kept_rows(tagged, spec, scope=scope)
    out = mask_columns(kept, spec, masked)
    out = flag_abandoned(out, spec)
    return out.select(*scope, spec.position_column, *present, FLAG_COLUMN)


def events_schema(spec: CleanSpec, present: Sequence[str], masked: Sequence[str] | None = None,
                  scope: Sequence[tuple[str, DataType]] = ()) -> StructType:
    """Schema of the events dataset for the declared columns present."""
    masked = spec.pii if masked is None else masked
    fields = [StructField(n, t) for n, t in scope]
    fields.append(StructField(spec.position_column, LongType()))
    fields += [StructField(c, StringType() if c in masked else spec.spark_type(c)) for c in spec.declared if c in present]
    fields.append(StructField(FLAG_COLUMN, BooleanType()))
    return StructType(fields)


def metric_schema(spec: CleanSpec, present: Sequence[str], events: StructType) -> StructType:
    fields = [events[g] for g in spec.group_by if g in present]
    return StructType([*fields, StructField("abandoned_count", LongType())])


def output_types_frame(spark, schema: StructType) -> DataFrame:
    """Position, name and Spark simple type name of each events column."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, spark_type string")
