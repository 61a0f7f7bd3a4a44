"""Pseudonymisation of personal columns with the keyed hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from cartsift.functions.datetimes import render_timestamp
from cartsift.functions.hashing import hmac_sha256_hex
from cartsift.spec import CleanSpec


def digest_of(df: DataFrame, column: str, key: bytes) -> Column:
    """Digest of a typed column's text form; timestamps hash as 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    field = df.schema[column]
    c = F.col(f"`{column}`")
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        c = render_timestamp(c)
    return hmac_sha256_hex(c, key)


def mask_columns(df: DataFrame, spec: CleanSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each listed personal column present in ``df`` by its digest (a string)."""
    targets = spec.pii if columns is None else tuple(columns)
    present = [c for c in targets if c in df.columns]
    if not present:
        return df
    if not spec.pii_key:
        raise ValueError("a hashing key is required to mask personal columns")
    return df.withColumns({c: digest_of(df, c, spec.pii_key) for c in present})
