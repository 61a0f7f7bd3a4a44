"""Stored rejects that a known fix of their text would save.

Shops write some numbers with a currency sign or grouped digits, and some dates day first. Strict typing refuses both.
A fix rewrites only values that failed their type, and the rules then judge the whole row again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.text import bind, strip_ws
from cartsift.operators.rules import raw_name, tag_rows
from cartsift.spec import DATETIME_TYPES, MISMATCH, REASON_COLUMN, CleanSpec

_GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE][^,]*)?$"
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/"


def plain_number(value: Column) -> Column:
    """Drop one leading currency sign, and the commas between groups of three digits."""
    amount = strip_ws(F.regexp_replace(strip_ws(value), "^[$£€]", ""))
    return bind(amount, lambda a: F.when(a.rlike(_GROUPED), F.replace(a, F.lit(","), F.lit(""))).otherwise(a))


def month_first(value: Column) -> Column:
    """Turn 'd/M/yyyy ...' into 'M/d/yyyy ...'."""
    return F.regexp_replace(strip_ws(value), _DAY_FIRST, "$2/$1/")


def repair_candidates(rejects: DataFrame, spec: CleanSpec) -> DataFrame:
    """Distinct rejects, as stored, that fail the rules but pass them all once fixed.

    ``number_fix`` and ``date_fix`` say which fixes were needed, and ``copies`` how many stored rows the reject stands for.
    """
    declared = [F.col(f"`{c}`") for c in spec.declared]
    stored = rejects.groupBy(*declared).agg(F.count(F.lit(1)).alias("copies"))
    failed = tag_rows(stored, spec, carry=("copies",)).where(F.col(REASON_COLUMN) == MISMATCH[0])

    dates = [c for c in spec.declared if spec.dtype(c) in DATETIME_TYPES]
    numbers = [c for c in spec.declared if spec.is_number(c)]

    def wrong(column: str) -> Column:
        return F.col(f"`{raw_name(column)}`").isNotNull() & F.col(f"`{column}`").isNull()

    def any_wrong(columns: list[str]) -> Column:
        return F.greatest(F.lit(False), F.lit(False), *(wrong(c) for c in columns))

    def fixed(column: str) -> Column:
        raw = F.col(f"`{raw_name(column)}`")
        if column in numbers:
            return F.when(wrong(column), plain_number(raw)).otherwise(raw)
        return F.when(wrong(column), month_first(raw)).otherwise(raw) if column in dates else raw

    kept = F.struct(*[F.col(f"`{raw_name(c)}`").alias(c) for c in spec.declared]).alias("stored")
    retried = failed.select(
        kept, "copies", any_wrong(numbers).alias("number_fix"), any_wrong(dates).alias("date_fix"), *[fixed(c).alias(c) for c in spec.declared]
    )
    passed = tag_rows(retried, spec, carry=("stored", "number_fix", "date_fix", "copies")).where(F.col(REASON_COLUMN).isNull())
    return passed.select("stored.*", "number_fix", "date_fix", "copies")
