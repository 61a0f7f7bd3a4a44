"""Column-level building blocks: trimming, strict parsing, timestamp forms and keyed hashing."""

from cartsift.functions.datetimes import (
    compile_strftime,
    date_format_class,
    parse_timestamp_format,
    parse_timestamp_mixed,
    render_timestamp,
)
from cartsift.functions.hashing import hmac_sha256_hex, is_hex_digest
from cartsift.functions.numbers import to_double_strict, to_long_exact
from cartsift.functions.text import WHITESPACE, is_blank, strip_ws, upper_text

__all__ = [
    "WHITESPACE",
    "compile_strftime",
    "date_format_class",
    "hmac_sha256_hex",
    "is_blank",
    "is_hex_digest",
    "parse_timestamp_format",
    "parse_timestamp_mixed",
    "render_timestamp",
    "strip_ws",
    "to_double_strict",
    "to_long_exact",
    "upper_text",
]
