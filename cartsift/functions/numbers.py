"""Strict numeric parsing of raw text, expressed with built-in Spark functions.

Both parsers accept one grammar: an optional sign, digits with an optional
fraction (or a point and digits), and an optional exponent. Anything else
(hex, thousands separators, currency signs, Java's ``d``/``f`` suffixes, NaN)
is refused, so a non-null raw value that does not parse becomes null and the
row can be flagged as a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartsift.functions.text import bind, groups_of, strip_ws

# Decimal number grammar shared by the integer and float parsers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same grammar with groups: sign, integer digits, fraction digits (two alternatives), exponent.
_NUMBER_GROUPS = r"^([+-]?)(?:([0-9]+)\.?([0-9]*)|\.([0-9]+))(?:[eE]([+-]?[0-9]+))?$"
# Numbers that may be whole: without an exponent, the fraction has no digit but 0.
_MAYBE_WHOLE_PATTERN = r"^[+-]?(?:[0-9]+\.?0*|\.0+|[0-9]*\.?[0-9]*[eE][+-]?[0-9]+)$"
# The usual whole numbers. Spark's cast is slow to refuse text, so only these are cast.
_PLAIN_PATTERN = r"^[+-]?[0-9]+(?:\.0*)?$"
_INFINITY_PATTERN = r"^[+-]?inf(inity)?$"
_LONG_DIGITS = 19


def _long_of_parts(parts: Column) -> Column:
    """The long made of sign, integer, fraction and exponent text; null if it isn't whole or out of range."""
    sign, int_part, frac_part, exp_text = (F.get(parts, F.lit(i)) for i in range(4))
    # an exponent beyond the int range can't give a whole number in the long range, as texts are shorter than that
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("int")).cast("long")
    digits = F.concat(int_part, frac_part)
    significant = F.ltrim(digits, F.lit("0"))
    leading_zeros = F.length(digits) - F.length(significant)
    # number of digits of `significant` that lie before the decimal point
    int_digits = F.length(int_part).cast("long") + exponent - leading_zeros
    whole = F.length(F.rtrim(significant, F.lit("0"))) <= int_digits
    integer_text = F.concat(sign, F.rpad(significant, int_digits.cast("int"), "0"))
    return (
        F.when(significant == "", F.lit(0).cast("long"))
        .when(exponent.isNull() | (int_digits > _LONG_DIGITS) | ~whole, F.lit(None).cast("long"))
        .otherwise(integer_text.try_cast("long"))
    )


def to_long_exact(col: Column | str) -> Column:
    """Parse text to a nullable long, exactly.

    The exact decimal value must be a whole number within the long range, so
    '3.0' and '1e3' parse, '2.5' and '9223372036854775808' do not. The check is
    done on the digit string itself (no rounding through double or a bounded
    decimal), so very long fractions or exponents are judged exactly. Plain
    digits, the usual case, are cast at once, with or without a fraction of
    zeros; text that can't be a whole number is not taken apart.
    """
    s = strip_ws(col)
    exact = bind(groups_of(s, _NUMBER_GROUPS, "$1", "$2", "$3$4", "$5"), _long_of_parts)
    plain = F.substring_index(s, ".", 1).try_cast("long")
    return F.when(s.rlike(_PLAIN_PATTERN), plain).when(s.rlike(_MAYBE_WHOLE_PATTERN), exact)


def to_double_strict(col: Column | str) -> Column:
    """Parse text to a nullable double: nearest double, infinities allowed, never NaN."""
    s = strip_ws(col)
    lowered = F.lower(s)
    return (
        F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .when(lowered.rlike(_INFINITY_PATTERN) & lowered.startswith("-"), F.lit(float("-inf")))
        .when(lowered.rlike(_INFINITY_PATTERN), F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )
