"""Keyed hashing (HMAC-SHA256, RFC 2104) with built-in Spark functions.

Spark has no HMAC function, but HMAC reduces to two SHA-256 calls over the key
XOR-ed with fixed pads: ``sha256(opad || sha256(ipad || message))``. The pads
are computed once on the driver and enter the plan as binary literals, so the
whole digest runs inside whole-stage code generation.

The pads are equivalent to the key and show up in ``explain()`` output and in
the SQL tab of an event log; treat plans of masking jobs as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytearray, bytearray]:
    if not key:
        raise ValueError("the hashing key must be non-empty")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def hmac_sha256_hex(col: Column | str, key: bytes) -> Column:
    """HMAC-SHA256 of the value's UTF-8 bytes as 64 lower-case hex digits; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    ipad, opad = _pads(key)
    inner = F.sha2(F.concat(F.lit(ipad), F.encode(c.cast("string"), "UTF-8")), 256)
    return F.sha2(F.concat(F.lit(opad), F.unhex(inner)), 256)


def is_hex_digest(col: Column | str) -> Column:
    """True for exactly 64 characters from 0-9a-f."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^[0-9a-f]{64}$"), F.lit(False))
