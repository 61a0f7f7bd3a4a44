"""Periodic runs, manifests with proofs and exact top scores against brute force, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartsift.llm import repetitions, top_scores
from cartsift.llm.manifest import digest_of, folded, hex_of, manifest
from cartsift.llm.repetitions import find_runs
from cartsift.llm.top_scores import highest_products, scaled


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """By definition: for each period, the longest stretches whose words equal those one period later."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _periodic_texts() -> list[str | None]:
    r = random.Random(4)
    word = lambda kinds: f"w{r.randrange(kinds)}"
    texts: list[str | None] = [None, "", " \n", "a " * 23, "a " * 24, "a\tb\x0bc " * 8, "ab " * 5000]
    for n in range(60):
        period, kinds = r.choice([1, 2, 7, 8, 9, 15, 16, 17, 31, 33, 100, 257]), r.choice([2, 3, 10**6])
        part = [word(kinds) for _ in range(period)]
        run = (part * 9)[: r.choice([max(24, 3 * period) - 1, max(24, 3 * period), 5 * period + 3])]
        texts.append(" ".join([*(word(kinds) for _ in range(n)), *run, *(word(kinds) for _ in range(60 - n)), *(run if n % 3 else [])]))
    a, b = "a", "b"  # each word of this sequence is the two before it, end to end: runs inside runs
    for _ in range(12):
        a, b = b, b + a
    return [*texts, " ".join(b), " ".join(b[:200] * 4)]


@pytest.mark.parametrize("slice_bytes", [1 << 19, 2000])
def test_runs_match_their_definition(spark, monkeypatch, slice_bytes):
    texts = _periodic_texts()
    monkeypatch.setattr(repetitions.w.slices, "__defaults__", (slice_bytes,))
    want = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want[i] = (len(words), runs, b" ".join(x for k, x in enumerate(words) if k not in gone).decode())
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in find_runs(frame).collect()}
    assert got == want and sum(len(v[1]) for v in want.values()) > 100
    assert find_runs(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 16, 512])
def test_transform_multiplies_exactly(size):
    r = np.random.default_rng(size)
    x, y = r.integers(0, repetitions.PRIME, (2, size, 3)).astype(np.uint64)
    own = repetitions.transform(x)
    assert (repetitions.restored(own) == x).all()
    found = repetitions.restored(own * repetitions.transform(y) % np.uint64(repetitions.PRIME))
    want = [sum(int(x[i, 1]) * int(y[(k - i) % size, 1]) for i in range(size)) % repetitions.PRIME for k in range(size)]
    assert found[:, 1].tolist() == want


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over hex digests, and the digests beside each leaf's path."""
    beside: list[list[str]] = [[] for _ in leaves]
    level = [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[a : a + 3] for a in range(0, len(level), 3)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for i in members:
                    beside[i] += [d for j, (d, _) in enumerate(run) if j != k]
        level = [(_sha("".join(d for d, _ in run)), [i for _, m in run for i in m]) for run in runs]
    return level[0][0], beside


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_manifest_matches_direct_version(spark):
    rows = [(i, f"s{i % 2}" if i % 5 else None, f"täxt {i}") for i in range(700)]
    rows += [(1000, "alone", None), (None, "s1", "x"), (3, "s1", "again"), (3, "s1", "again"), (5, "é", "")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("clash"))
    groups = defaultdict(list)
    for i, source, text in rows:
        leaf = _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        groups[source].append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[s])]) for s in names]
    root, above = _tree([t[0] for t in trees])
    want = sorted((leaf, subroot, root, "".join(own + top)) for s, (subroot, beside), top in zip(names, trees, above) for (*_, leaf), own in zip(sorted(groups[s]), beside))
    received = digest_of("doc_id", F.when(~F.col("doc_id").eqNullSafe(7), F.col("text")))  # one text got lost
    found = manifest(frame.withColumn("received", received), ("doc_id", "text"), carried=("received",)).persist()
    assert sorted(tuple(r) for r in found.select(*(hex_of(c) for c in ("leaf", "subroot", "root", "beside"))).collect()) == want
    back = found.withColumn("ok", folded("received", "shape", "beside", F.length("shape")) == F.col("root"))
    assert [r["doc_id"] for r in back.where("not ok").collect()] == [7]


def test_manifests_of_no_row_and_of_one(spark):
    frame = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    row = manifest(frame, ("text",)).first()
    assert row["leaf"] == row["subroot"] == row["root"] == hashlib.sha256(b"1:x").digest() and row["beside"] == b""
    assert manifest(frame.limit(0), ("text",)).count() == 0


@pytest.mark.parametrize("large", [1, 2**20])
def test_products_match_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(top_scores, "LEAST_PART", 64)
    r = np.random.default_rng(9)
    vectors = [(i, v.tolist()) for i, v in enumerate(r.normal(size=(500, 6)).astype(np.float32) * large)]
    same = [(600 + i, vectors[3][1]) for i in range(80)]  # ties
    odd = [(800, None), (850, [float("inf")] * 6), (900, [None] * 6), (None, vectors[0][1]), (950, [1.0]), vectors[50], (1000, [0.0] * 6)]
    frame = spark.createDataFrame([*vectors, *same, *odd], "vec_id long, vector array<float>").withColumn("score", F.lit("clash"))
    data = {i: [math.floor(256 * x) for x in v] for i, v in [*vectors, *same, odd[-1]]}
    want = []
    for q in (i for i in data if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(data[q], v)), i) for i, v in data.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    scale = frame.withColumn("vector", scaled(F.col("vector")))
    assert sorted(tuple(x) for x in highest_products(scale, F.col("vec_id") % 50 == 0).collect()) == sorted(want)
    assert highest_products(scale.where("vec_id in (50, 51)"), F.col("vec_id") == 50).count() == 1
    assert highest_products(scale.limit(0), F.lit(True)).count() == 0
