"""Properties: parsers against exact Python references, and laws of the cleaning relation."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartsift.functions import strip_ws, to_double_strict, to_long_exact
from cartsift.operators.rules import tag_rows
from cartsift.plans.events import events_from_tagged
from cartsift.spec import cart_spec

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = "\t\n \u3000\u00a0"


def exact_long(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


digits = st.text(alphabet="0123456789", min_size=0, max_size=22)
numbers = st.builds(
    lambda ws1, sign, a, dot, b, e, ws2: f"{ws1}{sign}{a}{dot}{b}{e}{ws2}",
    st.sampled_from(["", " ", "\t", "　"]), st.sampled_from(["", "+", "-"]), digits,
    st.sampled_from(["", "."]), digits,
    st.one_of(st.just(""), st.builds(lambda s, x: f"e{s}{x}", st.sampled_from(["", "+", "-"]),
                                     st.integers(0, 40).map(str))),
    st.sampled_from(["", " ", "\n"]),
)
texts = st.one_of(numbers, st.text(alphabet="0123456789.eE+-xX, $dfna", max_size=12), st.none())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_integer_parser_is_exact(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(to_long_exact("v")).collect()]
    assert got == [exact_long(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_float_parser_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(to_double_strict("v")).collect()]
    want = [float(v.strip()) if v is not None and NUMBER.fullmatch(v.strip()) else None for v in values]
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=WS + "ab\u200b", max_size=6), min_size=1, max_size=20))
def test_trim_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(strip_ws("v").alias("v"))
    assert once.select(strip_ws("v")).collect() == once.collect()


def test_laws_hold_under_any_partitioning(spark, small):
    spec = cart_spec("test-salt")
    src = spark.read.parquet(f"{small}/cart_export.parquet").select("_source_pos", *spec.declared)
    results = []
    for parts in (1, 3, 17):
        tagged = tag_rows(src.repartition(parts), spec)
        events = events_from_tagged(tagged, spec)
        total_in = tagged.count()
        rejected = tagged.where(F.col("_quarantine_reason").isNotNull()).count()
        valid = tagged.where(F.col("_quarantine_reason").isNull()).count()
        assert total_in == src.count() and rejected + valid == total_in
        rows = sorted(tuple(r) for r in events.collect())
        results.append(rows)
        # deduplication is idempotent: deduplicating the kept rows again removes nothing
        again = events_from_tagged(tag_rows(tagged.where("_quarantine_reason IS NULL")
                                            .join(events.select("_source_pos"), "_source_pos")
                                            .select("_source_pos", *[F.col(f"_raw_{c}").alias(c) for c in spec.declared]),
                                            spec), spec)
        assert again.count() == len(rows)
    assert results[0] == results[1] == results[2]
