"""Column functions on edge cases: parsing, trimming, upper-casing and keyed hashing."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cartsift.functions import (
    hmac_sha256_hex,
    parse_timestamp_format,
    parse_timestamp_mixed,
    render_timestamp,
    strip_ws,
    to_double_strict,
    to_long_exact,
    upper_text,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_integer_parsing(spark):
    values = ["3", " 3 ", "3.0", "1e3", "9007199254740993", "9223372036854775807", "-9223372036854775808",
              "2.5", "NaN", "inf", "0x10", "1,000", "ORD-1", "", "   ", "9223372036854775808", "-0", "+7",
              "125e-1", "1250e-1", "5.", ".5", "1.0000000000000000000000001", "0e999999999999999999", None]
    expected = [3, 3, 3, 1000, 9007199254740993, 9223372036854775807, -9223372036854775808,
                None, None, None, None, None, None, None, None, None, 0, 7,
                None, 125, 5, None, None, 0, None]
    assert one_col(spark, values, to_long_exact) == expected


def test_float_parsing(spark):
    values = ["2.5", "1e3", "inf", "-Infinity", "+INF", "NaN", "nan", "1d", "1f", "12.5d", "1,299.00",
              "$9.99", "free", "N/A", "", "-0.00", "1e400", None]
    got = one_col(spark, values, to_double_strict)
    assert got[:5] == [2.5, 1000.0, float("inf"), float("-inf"), float("inf")]
    assert got[5:15] == [None] * 10
    assert got[15] == 0.0 and str(got[15]) == "-0.0"
    assert got[16] == float("inf") and got[17] is None


MIXED = [
    ("2024-03-05 10:00:00+08:00", dt.datetime(2024, 3, 5, 2, 0)),
    ("2024-03-05 10:00:00+0800", dt.datetime(2024, 3, 5, 2, 0)),
    ("2024-03-05T10:00:00Z", dt.datetime(2024, 3, 5, 10, 0)),
    ("2024-12-31 23:30:00-0100", dt.datetime(2025, 1, 1, 0, 30)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("03/05/2024", dt.datetime(2024, 3, 5)),
    ("3/5/2024 12:00", dt.datetime(2024, 3, 5, 12, 0)),
    ("1/12/2024 17:47:05", dt.datetime(2024, 1, 12, 17, 47, 5)),
    ("Mar 5, 2024", dt.datetime(2024, 3, 5)),
    ("2024-03-05 10:00", dt.datetime(2024, 3, 5, 10, 0)),
    ("2024-03-05T10:00:00.12", dt.datetime(2024, 3, 5, 10, 0, 0, 120000)),
    ("　 2024-03-05 10:00:00\t", dt.datetime(2024, 3, 5, 10, 0)),
    ("2024-02-30", None), ("10:00:00", None), ("2024-03-05 10:00:00 junk", None), ("", None),
    ("13/05/2024", None), ("0000-00-00 00:00:00", None), ("NULL", None), ("2024-03-05 24:00:00", None),
    ("not-a-date", None), (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_mixed_timestamps_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one_col(spark, [v for v, _ in MIXED], parse_timestamp_mixed)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [e for _, e in MIXED]


def test_fixed_format(spark):
    values = ["2024-03-05 10:00:00+0800", "2024-03-05 10:00:00+08:00", "2024-03-05 10:00:00Z",
              "2024-03-05 10:00:00", "2024-03-05T10:00:00+08:00", "2024-03-05 10:00:00.5+08:00",
              "2024-02-30 10:00:00+00:00", "3/5/2024 10:00", None]
    got = one_col(spark, values, lambda c: parse_timestamp_format(c, "%Y-%m-%d %H:%M:%S%z"))
    assert got == [dt.datetime(2024, 3, 5, 2), dt.datetime(2024, 3, 5, 2), dt.datetime(2024, 3, 5, 10),
                   None, None, None, None, None, None]


def test_trim_and_upper(spark):
    # white space made up for the test: tab, newline, U+00A0, U+3000, U+2009 and a leading U+200B
    values = ["\ta\n", " a\u3000", "\u00a0 b\u2009", "\u200ba", "", "   ", None, "straße", "é"]
    assert one_col(spark, values, strip_ws) == ["a", "a", "b", "\u200ba", "", "", None, "straße", "é"]
    assert one_col(spark, values, upper_text)[-2:] == ["STRASSE", "É"]


def test_trim_agrees_with_python_at_either_end(spark):
    inner = ["a", "~", "!", "a b", "é", "~~", "\u200b"]
    values = [left + text + right for text in inner for left in ("", " ", "\u3000") for right in ("", "\t", "\u00a0")]
    assert one_col(spark, values, strip_ws) == [v.strip() for v in values]


def test_hmac_vectors(spark):
    assert one_col(spark, ["what do ya want for nothing?"], lambda c: hmac_sha256_hex(c, b"Jefe")) == [
        "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"]
    got = one_col(spark, ["s1", "2024-03-05 10:00:00", "2024-03-05 10:00:00.120000", None],
                  lambda c: hmac_sha256_hex(c, b"test-salt"))
    assert got == ["5d69d4e360bd627d07b66565455228def5d93560a3ae16a4f4df848e2c71044e",
                   "1553fdbbe8c6a3718bc9f604b98b47c120fbb0727132e34bcf7f7788120755b0",
                   "3ca9be201f8761bebfc077ec5d356a50c5679f096164ac04f6a5880197c147db", None]


@pytest.mark.parametrize("key", [b"k" * 4, b"k" * 64, bytes(range(131)) + b"x"])
def test_hmac_matches_python(spark, key):
    messages = ["", "héllo wörld", "straße", "​x", "a" * 500]
    got = one_col(spark, messages, lambda c: hmac_sha256_hex(c, key))
    assert got == [hmac.new(key, m.encode(), hashlib.sha256).hexdigest() for m in messages]


def test_render_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 0),), (dt.datetime(2024, 3, 5, 10, 0, 0, 120000),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(render_timestamp("t")).collect()] == [
        "2024-03-05 10:00:00", "2024-03-05 10:00:00.120000"]


def test_extreme_exponents_are_no_integers(spark):
    texts = ["1e9223372036854775807", "0.001e-9223372036854775808", "1e2147483647", "1e-2147483648", "0e99999999999"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(to_long_exact("t")).collect()] == [None, None, None, None, 0]


def test_only_fractions_of_zeros_are_whole(spark):
    texts = ["12.50", "+12.000", "-0.0", "9223372036854775807.0", "9223372036854775808.0", ".0", "12.5e1", "7e", "2020-01-31", "s-12"]
    assert one_col(spark, texts, to_long_exact) == [None, 12, 0, 9223372036854775807, None, 0, 125, None, None, None]
