"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartsift.llm import html_examples, suffixes
from cartsift.llm.components import components
from cartsift.llm.contamination import find_items
from cartsift.llm.encoding import tokenizer_file
from cartsift.llm.html_tree import Page
from cartsift.llm.id_files import pack, read_ids, unpack, write_ids
from cartsift.llm.main_text import extract_main_text
from cartsift.llm.near_duplicates import near_duplicates
from cartsift.llm.nearest import nearest_vectors
from cartsift.llm.packing import pack_sequences, plan_packing
from cartsift.llm.ppm import ORDER, score_texts
from cartsift.llm.quality import fit_quality, score_quality
from cartsift.llm.repeated_bytes import Anchors, remove_repeated_bytes
from cartsift.llm.repeated_words import remove_repeated_words

SCHEMA = "doc_id long, text string, block string, n_removed int"  # the last two clash with names used inside


def _sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, repeats inside a text, nulls, repeated ids and rows."""
    r = random.Random(5)
    shared, long = _sentence(r, 70), _sentence(r, 900)
    words = long.split()
    own = [_sentence(r, r.randint(1, 120)) for _ in range(25)]
    found = [*own, own[3], own[3], re.sub("[a-z]+", lambda m: m[0].upper(), own[4]), "", None, " \n ", "a " * 300, long, " ".join([*words[:500], "zzz", *words[501:]])]
    found += [f"{_sentence(r, 20)} {shared}\n{_sentence(r, 9)}" for _ in range(4)] + [f"{shared} x {shared}"]
    return [*enumerate(found), (0, own[0]), (0, own[1]), (None, own[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _in_order(texts):
    return sorted(((i, t or "") for i, t in texts), key=lambda x: (x[0] is None, x[0] or 0, x[1].encode()))


def _same(got, want) -> bool:
    return Counter(map(tuple, got)) == Counter(map(tuple, want))


def test_repeated_words_match_brute_force(docs, texts, empty):
    seen, want = set(), []
    for i, text in _in_order(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    assert _same(remove_repeated_words(docs).collect(), want) and any(w[3] for w in want)
    assert remove_repeated_words(empty).count() == 0


@pytest.mark.parametrize("together", [4096, 2])
def test_repeated_bytes_match_brute_force(docs, texts, empty, together):
    raw = [(i, (t or "").encode()) for i, t in texts]
    count = Counter(t[k : k + 100] for _, t in raw for k in range(len(t) - 99))
    want = []
    for i, text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if count[text[k : k + 100]] > 1:
                gone[k : k + 100] = b"\1" * 100
        want.append((i, bytes(b for b, g in zip(text, gone) if not g), "x", len(text), sum(gone), len(re.findall(rb"\x01+", bytes(gone)))))
    got = remove_repeated_bytes(docs, length=100, as_text=False, sorted_together=together)
    assert _same([(r[0], bytes(r[1]), *r[2:]) for r in got.collect()], want) and any(w[4] for w in want)
    assert remove_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize("length", [16, 100, 400])
def test_every_window_of_a_lone_text_has_an_anchor(length):
    for size in range(2 * length + 1):
        found = Anchors([b"x" * size], length)
        assert (found.high - found.low + 1).sum() == max(0, size - length + 1)


def test_anchor_keys_are_spread_over_their_range():
    keys = Anchors([random.Random(2).randbytes(200_000)], 400).keys
    assert len(keys) > 500 and np.bincount((keys >> np.uint64(61)).astype(int), minlength=8).max() < len(keys) / 4


def test_short_passages_are_cut_out(spark, scratch):
    r = random.Random(11)
    passage, own = _sentence(r, 60)[:300], [_sentence(r, 60) for _ in range(4)]
    docs = spark.createDataFrame([(1, own[0] + "|" + passage + "|" + own[1], 0), (2, own[2] + "#" + passage + "#" + own[3], 0)], "doc_id long, text string, n_chars long")
    want = [own[0] + "||" + own[1], own[2] + "##" + own[3]]
    assert _same(corpus_pipeline.drop_repeated_passages(spark, docs, scratch).collect(), [(i + 1, t, len(t)) for i, t in enumerate(want)])


def test_table_of_one_text_shorter_than_a_window(spark):
    rows = remove_repeated_bytes(spark.createDataFrame([(1, "x" * 380)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, "x" * 380, 380, 0, 0)]


def test_suffix_order_and_common_prefixes():
    r = random.Random(1)
    strings = [b"a" * r.randint(0, 60) + bytes(r.choices(b"ab", k=r.randint(0, 9))) for _ in range(300)]
    groups = np.array([r.randint(0, 4) for _ in strings])
    order, prefixes = suffixes.sort_groups(groups, strings)
    found = [(groups[i], strings[i]) for i in order]
    assert found == sorted(found)
    for (g, a), (h, b), n in zip(found, found[1:], prefixes[1:]):
        assert n == (next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b))) if g == h else 0)


def test_near_copies_share_a_group(docs, texts, empty):
    groups = defaultdict(set)
    for i, g in near_duplicates(docs).collect():
        groups[i].add(g)
    assert groups[25] == groups[26] == groups[3] == {3} and groups[27] == {4}  # copies, and one in capitals
    assert groups[32] == groups[33] == {32}  # one word of 900 differs
    assert groups[None] == {None} and groups[7] == {7}
    assert near_duplicates(empty).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(50, 99, 7)] + [(200, 201), (201, 202), (202, 200), (7, 7), (200, 201)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 10 for k in range(10, 41)} | {k: 50 for k in [100, *range(50, 99, 7)]} | {k: 200 for k in (200, 201, 202)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("part", [1024, 4])
def test_near_copies_match_brute_force(spark, part):
    """Copies of copies, each with a few more words changed: the first and the last have little in common."""
    r = random.Random(11)
    rows = []
    for _ in range(3):
        words = [f"w{r.randrange(10**6)}" for _ in range(300)]
        for _ in range(25):
            rows.append((len(rows), " ".join(words)))
            for _ in range(r.choice([1, 2, 9])):
                words[r.randrange(300)] = f"w{r.randrange(10**6)}"
    sets = [{tuple(t.split()[k : k + 5]) for k in range(296)} for _, t in rows]
    want = list(range(len(rows)))
    for j, two in enumerate(sets):
        for i, one in enumerate(sets[:j]):
            if want[i] != want[j] and len(one & two) / len(one | two) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if g == high else g for g in want]
    got = dict(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), part=part).collect())
    assert [got[i] for i in range(len(rows))] == want and 3 < len(set(want)) < len(rows)


def test_items_match_brute_force(spark, docs, texts, empty):
    r = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = [(1, texts[5][1]), (2, "Zzz"), (3, None), (1, texts[8][1]), (4, "..."), (5, "unheard of")]
    lower = lambda t: r.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in own:
        words = lower(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(item)
    want = []
    for i, text in texts:
        words, hit, items = lower(text), set(), set()
        for window, found in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= found
        want.append((i, len(words), len(hit), tuple(sorted(items))))
    items = spark.createDataFrame(own, "item_id long, text string")
    assert _same([(*r[:3], tuple(r[3])) for r in find_items(docs, items).collect()], want) and any(w[2] for w in want)
    assert find_items(empty, items).count() == 0
    assert find_items(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_texts_that_share_an_id_are_dropped_one_by_one(spark, scratch):
    r = random.Random(8)
    a, b, item = (_sentence(r, 60) for _ in range(3))
    docs = spark.createDataFrame([(3, a), (7, a), (7, b), (9, b), (9, b)], "doc_id long, text string")
    assert _same(corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect(), [(3, a), (7, b)])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(3, a), (3, item), (None, item), (None, b), (4, None)], "doc_id long, text string")
    assert _same(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect(), [(3, a), (None, b), (4, None)])


def _direct_score(learned: list[bytes], text: bytes) -> float:
    """The same model, walked context by context."""
    edge, total = b"\xff", 0.0
    pad = lambda t: edge * ORDER + t + edge
    for i in range(ORDER, len(pad(text))):
        barred: set[int] = set()
        for k in range(ORDER, -1, -1):
            context = pad(text)[i - k : i]
            seen = Counter(p[j] for p in map(pad, learned) for j in range(ORDER, len(p)) if p[j - k : j] == context)
            left = {s: n for s, n in seen.items() if s not in barred}
            if pad(text)[i] in left:
                total += math.log10((2 * left[pad(text)[i]] - 1) / (2 * sum(left.values())))
                break
            total += math.log10(len(left) / (2 * sum(left.values()))) if left else 0
            barred |= set(seen)
        else:
            total -= math.log10(256 - len(barred))
    return total


def test_byte_model_matches_direct_version(spark, empty):
    rows = [(1, "the cat sat", True), (2, "the hat", True), (3, "that hät", False), (4, None, None), (5, "", True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    learned = [(t or "").encode() for _, t, use in rows if use]
    found = {r["doc_id"]: r for r in score_texts(frame, "learned").collect()}
    for i, text, _ in rows:
        assert found[i]["score"] == pytest.approx(_direct_score(learned, (text or "").encode()))
    assert found[3]["n_tokens"] == 3 and found[3]["n_known"] == 1 and found[3]["train_tokens"] == 8
    assert score_texts(empty.withColumn("learned", F.lit(True)), "learned").count() == 0


def test_ids_survive_the_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_file())
    write_ids(docs, tokenizer_file(), scratch)
    want, start = [], 0
    for i, text in _in_order(texts):
        ids = own.encode(text, add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert _same([(*r[:3], bytes(r[3])) for r in read_ids(spark, scratch).collect()], want)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packed_ids_are_read_from_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    bits = pack(ids, width)
    assert len(bits) == (1000 * width + 7) // 8
    assert all((unpack(bits, width, a, b) == ids[a:b]).all() for a, b in ((0, 1000), (3, 4), (999, 1000), (500, 500)))


def test_sequences_are_gapless_and_complete(docs, texts, empty):
    from tokenizers import Tokenizer

    rows = pack_sequences(docs, tokenizer_file(), size=64).collect()
    own, want = Tokenizer.from_file(tokenizer_file()), []
    for i, text in texts:
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 64 or 64
        for k, start in enumerate([0, *range(first, len(ids), 64)]):
            part = np.array(ids[start : start + 64 if k else first], "<u4")
            want.append((i, k, start, len(part), zlib.crc32(part.tobytes()), part.tobytes()))
    assert _same([(*r[:5], bytes(r["ids"])) for r in rows], want)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack_sequences(empty, tokenizer_file()).count() == 0


def test_packing_uses_all_pieces_and_fills_exactly():
    counts = {10: 5, 6: 5, 4: 5, 3: 10, 2: 2, 1: 1}
    plan = plan_packing(counts, 10)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 10
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert used == counts and sum(t for _, t in plan) == 14  # 135 ids


@pytest.mark.parametrize("low, high, n", [(1, 1024, 20_000), (300, 1024, 20_000), (1, 1024, 900), (1, 200, 5_000), (500, 520, 999)])
def test_packing_needs_no_more_sequences_than_best_fit(low, high, n):
    lengths = np.random.default_rng(n + low).integers(low, high + 1, n)
    plan = plan_packing(dict(zip(*np.unique(lengths, return_counts=True))))
    assert sorted(x for own, times in plan for x in own * times) == sorted(lengths)
    gaps: list[int] = []  # of the open sequences, smallest first
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else 1024
        insort(gaps, gap - length)
    assert all(sum(own) <= 1024 for own, _ in plan) and sum(times for _, times in plan) <= len(gaps)


def test_quality_is_learned_from_lines(spark, empty):
    r = random.Random(3)  # made-up texts: good ones are plain, bad ones are full of signs
    rows = [(i, "\n".join(_sentence(r, 12) if i % 3 else _sentence(r, 12).replace(" ", "$$ ") for _ in range(r.randint(1, 6))), int(i % 3 > 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(frame.select("doc_id", "text"), frame.where("doc_id < 150").select("doc_id", "quality"))
    scored = score_quality(frame, model)
    assert scored.where("doc_id >= 150 and (score >= 0.7) != (quality = 1)").count() == 0
    odd = score_quality(spark.createDataFrame([(1, None), (2, ""), (3, "\n" * 9)], "doc_id long, text string"), model)
    assert odd.where("score between 0 and 1").count() == 3 and score_quality(empty, model).count() == 0


def test_main_text_of_pages(spark):
    page = '<nav><a href="/">Home</a></nav><article><h1>A  title</h1><p>Some&nbsp;text &amp; <b>more</b><br>of it.<p>The end</article><div class="comments"><p>I agree with this</p></div><footer>&copy; me</footer>'
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<a \"<<p")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}
    assert found[1] == "A title\n\nSome text & more of it.\n\nThe end" and found[2] == found[3] == "" and found[4] is not None


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><meta name=a>\n<body><p>Seen</p></body></html>",
    "<head><title>T</title><p>Seen",
    "<head><head><title>T</title><div><p>Seen",
    "<head><title>T</title><style>p{}</style>Seen",
    "<head><noscript><img src=x></noscript><title>T</title></head><body>Seen",
    "<p><svg class='icon' /><math/>Seen</p>",
    "<p><svg><title>T</title><path d='M0'/><text>T</text></svg>Seen</p>",
])
def test_text_behind_a_head_or_picture_is_seen(html):
    assert "".join(t for _, _, t in Page(html).pieces).strip() == "Seen"


def test_main_text_of_unseen_layouts(spark):
    pages = [(i, html_examples.example_page(10_000 + i)) for i in range(100)]
    found = {r[0]: r[2] for r in extract_main_text(spark.createDataFrame(pages, "page_id int, html string")).collect()}
    right = whole = 0
    for i, html in pages:
        kept = {b for _, b, t in Page(html).pieces if html_examples.MARK in t}
        want = {" ".join("".join(t for _, c, t in Page(html).pieces if c == b).split()) for b in kept}
        got = set(found[i].split("\n\n")) - {""}
        right, whole = right + len(want & got), whole + len(want | got)
    assert right / whole > 0.95


def test_nearest_vectors_are_exact_for_small_tables(spark):
    r = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(r.normal(size=(200, 8)).astype(np.float32))]
    odd = [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] * 8), (None, vectors[0][1]), (380, [1.0])]
    frame = spark.createDataFrame([*vectors, (201, vectors[20][1]), *odd], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for row in nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append(row["vec_id"])
    data = [*vectors, (201, vectors[20][1])]
    for q in range(0, 200, 20):
        scores = sorted((-(np.array(v, float) * np.array(vectors[q][1], float)).sum(), i) for i, v in data if i != q)
        assert got[q] == [i for _, i in scores[:5]]
    assert set(got) == set(range(0, 200, 20))
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
