"""Timestamp parsing of raw text into UTC wall-clock ``timestamp_ntz`` values.

Every accepted form is matched as a whole value by a regular expression, its
fields are extracted, and ``try_make_timestamp_ntz`` builds the value, so an
impossible calendar date gives null instead of an error. Offsets are applied
arithmetically, which keeps the result independent of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartsift.functions.text import bind, groups_of, strip_ws

# English month abbreviations, January first, as accepted in 'Mon d, yyyy'.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Field fragments; ranges are checked by the patterns, the calendar by try_make_timestamp_ntz.
_HH = r"([01][0-9]|2[0-3])"
_MM = r"([0-5][0-9])"
_SS = r"([0-5][0-9])"
# 'Z', '+HH:MM' or '+HHMM', captured as sign, hours, minutes (all absent for 'Z').
_OFFSET = r"(?:Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))"

# Form (a): yyyy-MM-dd, optional time after ' ' or 'T', optional offset after the time.
ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]" + _HH + ":" + _MM + "(?::" + _SS + r"(?:\.([0-9]{1,6}))?)?" + _OFFSET + "?)?$"
)
# Form (a) with its offset present.
ISO_OFFSET_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?" + _OFFSET + "$"
)
# Form (b): M/d/yyyy, month first, optional ' H:mm' or ' H:mm:ss'.
MONTH_FIRST_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([01]?[0-9]|2[0-3]):" + _MM + "(?::" + _SS + ")?)?$"
)
# Form (c): 'Mon d, yyyy'.
MONTH_NAME_PATTERN = r"^(?i)(" + "|".join(MONTH_ABBREVIATIONS) + r") ([0-9]{1,2}), ([0-9]{4})$"

# Form (a) without an offset, in the layouts that Spark's own parser reads in full.
_PLAIN_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]" + _HH + ":" + _MM + ":" + _SS + r"(?:\.[0-9]{1,6})?)?$"


def _from_fields(s: Column, pattern: str, n: int, build: Callable[[list[Column]], Column]) -> Column:
    """``build`` applied to the ``n`` groups of a whole-value match; null if the pattern doesn't match."""
    parts = groups_of(s, pattern, *(f"${i}" for i in range(1, n + 1)))
    built = bind(parts, lambda p: build([F.get(p, F.lit(i)) for i in range(n)]))
    return F.when(s.rlike(pattern), built)  # most other text is not worth taking apart


def _or_zero(field: Column | None) -> Column:
    """A time field that may be absent ('' or not in the pattern) counts as zero."""
    if field is None:
        return F.lit("0")
    return F.when(field == "", F.lit("0")).otherwise(field)


def build_timestamp(
    year: Column,
    month: Column,
    day: Column,
    hour: Column | None = None,
    minute: Column | None = None,
    second: Column | None = None,
    fraction: Column | None = None,
    offset: tuple[Column, Column, Column] | None = None,
) -> Column:
    """Assemble a UTC ``timestamp_ntz`` from matched text fields; null for an impossible date.

    The fields are laid out as 'y-M-d H:m:s.ffffff' and cast with Spark's own
    timestamp parser, which rejects impossible calendar dates. ``offset`` is
    (sign, hours, minutes) text; values without one are taken as UTC already,
    and only values with one pay for the time arithmetic.
    """
    frac = F.lit("") if fraction is None else F.coalesce(fraction, F.lit(""))
    text = F.concat(
        year, F.lit("-"), month, F.lit("-"), day, F.lit(" "),
        _or_zero(hour), F.lit(":"), _or_zero(minute), F.lit(":"), _or_zero(second),
        F.lit("."), F.rpad(frac, 6, "0"),
    )
    local = text.try_cast("timestamp_ntz")
    if offset is None:
        return local
    sign, off_h, off_m = offset
    east = F.concat(sign, F.lit("1")).try_cast("int") * (off_h.try_cast("int") * 60 + off_m.try_cast("int"))
    return F.when(F.coalesce(sign, F.lit("")) == "", local).otherwise(F.timestamp_add("MINUTE", -east, local))


def _month_number(abbrev: Column) -> Column:
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(str(i))]
    return F.create_map(*pairs)[F.upper(abbrev)]


def _iso(f: list[Column]) -> Column:
    return build_timestamp(*f[:7], offset=tuple(f[7:]))


def _month_first(f: list[Column]) -> Column:
    return build_timestamp(f[2], f[0], f[1], *f[3:])


def _month_name(f: list[Column]) -> Column:
    return build_timestamp(f[2], _month_number(f[0]), f[1])


def parse_timestamp_mixed(col: Column | str) -> Column:
    """Parse any accepted date form (ISO with optional offset, M/d/yyyy, 'Mon d, yyyy').

    The usual ISO layout is recognised by one regex and read by Spark's own parser. Of the other forms, a look at
    the separator tells which one to try.
    """
    s = strip_ws(col)
    return (
        F.when(s.rlike(_PLAIN_ISO_PATTERN), s.try_cast("timestamp_ntz"))
        .when(F.substring(s, 5, 1) == "-", _from_fields(s, ISO_PATTERN, 10, _iso))
        .when(F.contains(s, F.lit("/")), _from_fields(s, MONTH_FIRST_PATTERN, 6, _month_first))
        .otherwise(_from_fields(s, MONTH_NAME_PATTERN, 3, _month_name))
    )


def date_format_class(col: Column | str) -> Column:
    """Name the accepted form a raw date uses: iso, iso_offset, month_first, month_name, invalid or null."""
    s = strip_ws(col)
    parsed = parse_timestamp_mixed(col)
    has_offset = s.rlike(ISO_OFFSET_PATTERN)
    return (
        F.when(F.col(col).isNull() if isinstance(col, str) else col.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(s.rlike(ISO_PATTERN) & has_offset, F.lit("iso_offset"))
        .when(s.rlike(ISO_PATTERN), F.lit("iso"))
        .when(s.rlike(MONTH_FIRST_PATTERN), F.lit("month_first"))
        .otherwise(F.lit("month_name"))
    )


# strftime directives supported by configured fixed formats: field names and regex fragment.
_STRFTIME_FIELDS = {
    "Y": (("year",), r"([0-9]{4})"),
    "m": (("month",), r"([0-9]{2})"),
    "d": (("day",), r"([0-9]{2})"),
    "H": (("hour",), _HH),
    "M": (("minute",), _MM),
    "S": (("second",), _SS),
    "f": (("fraction",), r"([0-9]{1,6})"),
    "z": (("off_sign", "off_h", "off_m"), _OFFSET),
    "b": (("month_name",), r"(?i)(" + "|".join(MONTH_ABBREVIATIONS) + r")(?-i)"),
}


@dataclass(frozen=True)
class FixedFormat:
    """A strftime format compiled to a whole-value regex and its field groups (1-based)."""

    pattern: str
    groups: dict[str, int]

    @property
    def group_count(self) -> int:
        return len(self.groups)


def compile_strftime(fmt: str) -> FixedFormat:
    """Translate a strftime format such as '%Y-%m-%d %H:%M:%S%z' into a whole-value regex."""
    out, groups, i = ["^"], {}, 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            d = fmt[i + 1]
            i += 2
            if d == "%":
                out.append("%")
                continue
            if d not in _STRFTIME_FIELDS:
                raise ValueError(f"unsupported strftime directive %{d} in {fmt!r}")
            names, frag = _STRFTIME_FIELDS[d]
            if names[0] in groups:
                raise ValueError(f"directive %{d} appears twice in {fmt!r}")
            for name in names:
                groups[name] = len(groups) + 1
            out.append(frag)
        else:
            out.append(re.escape(ch))
            i += 1
    out.append("$")
    if not {"year", "day"} <= groups.keys() or not ({"month", "month_name"} & groups.keys()):
        raise ValueError(f"format {fmt!r} needs a year, a month and a day")
    return FixedFormat("".join(out), groups)


def parse_timestamp_format(col: Column | str, fmt: str) -> Column:
    """Parse text with one configured strftime format; every other form gives null."""
    spec = compile_strftime(fmt)

    def build(fields: list[Column]) -> Column:
        def g(name: str) -> Column | None:
            idx = spec.groups.get(name)
            return fields[idx - 1] if idx else None

        month = g("month") if "month" in spec.groups else _month_number(g("month_name"))
        offset = (g("off_sign"), g("off_h"), g("off_m")) if "off_sign" in spec.groups else None
        return build_timestamp(g("year"), month, g("day"), g("hour"), g("minute"), g("second"), g("fraction"), offset)

    return _from_fields(strip_ws(col), spec.pattern, spec.group_count, build)


def render_timestamp(col: Column | str) -> Column:
    """Text form hashed for a timestamp: 'yyyy-MM-dd HH:mm:ss', plus '.ffffff' when micros are non-zero."""
    ts = F.col(col) if isinstance(col, str) else col
    base = F.substring(ts.cast("string"), 1, 19)
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
