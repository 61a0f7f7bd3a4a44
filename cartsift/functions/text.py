"""Text normalisation as JVM-side column expressions.

Trimming must remove the same characters as Python's ``str.strip()``; Spark's
``trim`` only removes spaces, so the character set is spelled out and handed to
``btrim``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000
# (the 29 characters Python's str.isspace accepts). U+200B is not among them.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null, blanks become ''.

    Trimming a character set is slow, so text that begins and ends with a visible ASCII character is left as it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    visible = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def upper_text(col: Column | str) -> Column:
    """Trim, then upper-case with full Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(strip_ws(col))


def is_blank(col: Column | str) -> Column:
    """True when the value is '' after trimming; null for null input."""
    return strip_ws(col) == F.lit("")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


_SEPARATOR = "\u0001"


def groups_of(text: Column, pattern: str, *groups: str) -> Column:
    """The ``groups`` ('$1', '$2$3', ...) of a match of the whole text, as an array; null if it doesn't match.

    One regex pass: the match is rewritten to its groups and split. A group that took no part gives ''. ``pattern``
    must not match the separator (U+0001), so that a rewrite always differs from its text.
    """
    rewritten = F.regexp_replace(text, pattern, _SEPARATOR.join(groups))
    return F.split(bind(rewritten, lambda r: F.when(r != text, r)), _SEPARATOR)
