"""Proposed types, misspelt categories and reject drivers against brute force, and idle carts on made-up visits."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cartsift.operators.profile import misspelt_values, propose_types, reject_drivers
from cartsift.plans import queries
from cartsift.spec import partner_spec
from cartsift.streaming.idle import joined_visits


def test_proposal_gives_the_partner_table_its_declared_types(spark, data_root):
    found = {(r[0], r[1]): r[2:] for r in map(tuple, queries.schema_proposal(spark, f"{data_root}/sf0.01").collect())}
    declared = dict(partner_spec().columns)
    assert {c: found["partner_carts", c][0] for c in declared} == declared
    assert found["cart_export", "order_date"][0] == "datetime64[ns]" and found["cart_export_legacy", "Order_Status"][0] == "object"


def test_proposal_counts_values_and_mismatches(spark):
    rows = [("1", "1", " ", None), ("0", "300", "", "2024-03-05"), (" yes ", "x", None, "2024-03-05 10:00"), ("no", "-5", None, "3/5/2024")]
    found = propose_types(spark.createDataFrame(rows, "a string, `b.c` string, d string, E string"), "t", share=0.7)
    assert sorted(tuple(r) for r in found.collect()) == [("t", "E", "date", 3, 0), ("t", "a", "bool", 4, 0), ("t", "b.c", "int16", 4, 1), ("t", "d", "object", 0, 0)]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_match_brute_force(spark):
    common = {"GARDEN": 60, "GARDENS": 40, "TOYS": 200, "ÉPICERIE": 50, "A": 100, "ABC": 90}
    rare = ["GARDEM", "GRADEN", "ARDEN", "XXGARDEN", "GARDNES", "TOYS​", "TOYSX!", "TOY", "EPICERIE", "ÉPICRIEE", "OFFICE", "ABCDE", "GARDENAB", "GAXXEN"]
    counts = Counter(common) + Counter(rare)
    rows = [(v, None if i % 2 else "") for v, n in counts.items() for i in range(n)]
    want = set()
    for value, n in counts.items():
        near = [(_distance(value, o), -m, o) for o, m in counts.items() if m >= 20 * n and 1 <= _distance(value, o) <= 2]
        if len(value) >= 5 and near:
            distance, m, other = min(near)
            want.add(("v", value, other, distance, n, -m))
    assert {tuple(r) for r in misspelt_values(spark.createDataFrame(rows, "v string, w string"), ("v", "w")).collect()} == want and len(want) > 8


@pytest.mark.parametrize("faulty", [True, False])
def test_drivers_match_brute_force(spark, faulty):
    rows = [(f"a{i % 3}" if i % 7 else None, f"b{i % 40}", f"c{i}" if i % 5 else "", faulty and (i % 3, i % 40 % 2) == (1, 1)) for i in range(400)]
    held: dict[tuple, list[bool]] = defaultdict(list)
    for *values, bad in rows:
        own = [(k, v) for k, v in enumerate(values) if v]
        for n in (1, 2, 3):
            for some in combinations(own, n):
                held[tuple(dict(some).get(k) for k in range(3))].append(bad)
    share = sum(r[3] for r in rows) / len(rows)
    want = {(*k, len(v), sum(v)): sum(v) / len(v) / share if faulty else None for k, v in held.items() if len(v) >= 8}
    found = reject_drivers(spark.createDataFrame(rows, "a string, b string, c string, bad boolean"), ("a", "b", "c"), "bad", share=0.02).collect()
    assert {tuple(r)[:5]: r["lift"] for r in found} == pytest.approx(want) and len(found) == len(want)


def test_drivers_read_their_rows_twice(spark):
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(f"a{i % 3}", f"b{i}", i % 2 == 0) for i in range(300)], 2).map(lambda row: (read.add(1), row)[1])
    found = reject_drivers(spark.createDataFrame(rows, "a string, b string, bad boolean"), ("a", "b"), "bad")
    assert len(found.collect()) == 3 and read.value == 600


def test_visits_are_joined_across_days_and_parts(spark):
    at = lambda hours: dt.datetime(2024, 3, 5) + dt.timedelta(hours=hours)
    rows = [(1, at(0), at(0), False), (1, at(24), at(24), True), (1, at(48.1), at(48.1), False), (1, at(60), at(90), False), (1, at(70), at(71), False), (2, at(0), at(0), False)]
    visits = spark.createDataFrame(rows, "order_id long, first_action timestamp_ntz, last_action timestamp_ntz, completed boolean")
    found = sorted(tuple(r) for r in joined_visits(visits, dt.timedelta(hours=24)).collect())
    assert found == [(1, at(0), at(24), True), (1, at(48.1), at(90), False), (2, at(0), at(0), False)]
