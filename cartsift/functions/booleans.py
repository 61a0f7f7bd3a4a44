"""Strict truth values of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartsift.functions.text import strip_ws

TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def to_boolean_strict(col: Column | str) -> Column:
    """True or false for the accepted words, trimmed and in any case; null for any other text."""
    s = F.lower(strip_ws(col))
    return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))
