"""Groups of documents that are near copies of each other: ProbMinHash signatures, banding and exact comparison.

Documents with the same words are one text from the start. Distinct texts meet in buckets, one for each band of their
signatures; in a bucket, pairs whose signatures agree well enough are compared by their shingles, unless they are
already connected. A large bucket is cut into parts that share one text, which connects most groups of copies whole.
Only texts that stay apart from the bucket's largest group then meet all its parts, so a group of very many near copies
costs as much as its size, not the square of it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.llm import words as w
from cartsift.llm.components import components
from cartsift.llm.filters import likely_members
from cartsift.llm.probminhash import SHINGLE, signatures, similarity, weighted_shingles
from cartsift.session import new_run_dir

THRESHOLD = 0.8
BANDS, ROWS = 26, 5
#: Texts of one part of a bucket; two parts at most are compared in one place.
PART = 1024
#: Texts that are signed at a time.
_BATCH = 2048


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _columns(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")]


def _signed(texts: list[bytes], size: int):
    """By batch: number of texts, their shingles' texts, hashes and counts, and signatures."""
    for a in range(0, len(texts), _BATCH):
        part = texts[a : a + _BATCH]
        owner, hashes, counts = weighted_shingles(part, size)
        yield len(part), owner, hashes, counts, signatures(owner, hashes, counts.astype(float), len(part), BANDS * ROWS)


def _prints(texts: list[bytes]) -> np.ndarray:
    """A hash of each text's words in order, or of its bytes if it has none."""
    found = [np.zeros(0, np.uint64)]
    for a, b in w.slices(texts):
        words = w.split(texts[a:b], w.ALPHANUMERIC, lower=True)
        raw = w.byte_rolling(words.data).ranges(words.begins[:-1], words.begins[1:])
        found.append(np.where(words.counts > 0, w.Rolling(words.hashes).ranges(words.first[:-1], words.first[1:]), raw))
    return np.concatenate(found).view(np.int64)


def _links(roots: np.ndarray, signs: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest to every other root that pairs of texts of at least ``threshold`` connect."""
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / signs.shape[1])
    tops, top_at = np.unique(roots, return_index=True)
    group = np.searchsorted(tops, roots)
    sizes = np.array([len(h) for h, _ in sets])
    plain = np.array([(c == 1).all() for _, c in sets])
    names = np.unique(np.concatenate([h for h, _ in sets]), return_inverse=True)[1]
    own = np.split(names, np.cumsum(sizes)[:-1])
    held = np.zeros(len(names), np.int32)
    for i in range(len(roots) - 1):
        apart = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if not len(apart):
            continue
        agree = (signs[apart] == signs[i]).mean(axis=1)
        near = np.flatnonzero(agree >= least)
        near = apart[near[np.argsort(-agree[near], kind="stable")]]
        if not len(near):
            continue
        held[own[i]] = 1
        common = np.add.reduceat(held[np.concatenate([own[j] for j in near])], np.cumsum(sizes[near]) - sizes[near])
        held[own[i]] = 0
        counted = ~(plain[near] & plain[i])  # without repeated shingles the similarity is that of plain sets
        close = counted | (common / (sizes[i] + sizes[near] - common) >= threshold)
        for j, weighted in zip(near[close].tolist(), counted[close].tolist()):
            if group[i] != group[j] and (not weighted or similarity((sets[i][0], sets[j][0]), (sets[i][1], sets[j][1])) >= threshold - 1e-12):
                group[group == group[j]] = group[i]
    _, first, where = np.unique(group[top_at], return_index=True, return_inverse=True)
    smallest = tops[first][where]
    joined = smallest != tops
    return smallest[joined], tops[joined]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, shingle: int = SHINGLE, part: int = PART, key_col: str | None = None) -> DataFrame:
    """``id_col`` and ``group_id`` of every row: the smallest id among the documents it is connected with.

    Two documents are linked if the probability Jaccard similarity of their counted runs of ``shingle`` words is at
    least ``threshold`` (without repeated runs, that is the Jaccard similarity). Case and punctuation don't count. A
    shorter text is one run; texts without words are compared as they are, a null like an empty one. Rows without an id
    get no group. An empty table gives no rows. Buckets of more than ``part`` texts are compared in parts.
    ``key_col`` names a column of whole numbers to return as well, which tells apart rows that share an id.
    """
    spark = docs.sparkSession
    source = docs.select(*_columns(id_col, text_col))
    keyed = source if key_col is None else docs.select(*_columns(id_col, text_col), F.col(key_col).cast("long").alias("key"))

    def sign(batches):
        for batch in batches:
            texts, bands = _texts(batch.column(1)), []
            for n, owner, _, _, signs in _signed(texts, shingle):
                folded = np.zeros((n, BANDS), np.uint64)
                for k in range(ROWS):
                    folded = w.mix(folded + signs[:, k::ROWS])
                some = np.bincount(owner, minlength=n) > 0
                bands += [f if has else [] for f, has in zip(folded.view(np.int64), some)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_prints(texts)), pa.array(bands, pa.list_(pa.int64())), *batch.columns[2:]], ["id", "print", "bands", "key"][: 1 + batch.num_columns])

    folder = new_run_dir(spark, "signatures")
    keyed.mapInArrow(sign, "id long, print long, bands array<long>" + (", key long" if key_col else "")).write.parquet(folder)
    signed = spark.read.parquet(folder)
    texts = signed.where("id is not null").groupBy("print").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"))

    places = texts.select("id", "print", F.posexplode("bands").alias("band", "key"))
    buckets = places.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("print").cast("decimal(38,0)")).alias("members"), F.min("print").alias("least")).where("n > 1")
    # bands that bring the same texts together need one comparison
    buckets = buckets.groupBy("n", "members", "least").agg(F.min(F.struct("band", "key")).alias("at")).select("at.*", "n")
    parts = F.ceil(F.col("n") / part).cast("int")
    folder = new_run_dir(spark, "buckets")
    places.join(buckets, ["band", "key"]).select("band", "key", "id", "print", parts.alias("parts")).write.parquet(folder)
    met = spark.read.parquet(folder).withColumn("part", F.pmod(F.xxhash64("print"), "parts").cast("int"))

    def describe(batches):
        for batch in batches:
            texts, rows = _texts(batch.column(1)), []
            for n, owner, hashes, counts, signs in _signed(texts, shingle):
                at = np.lexsort((hashes, owner))
                owner, hashes, counts = owner[at], hashes[at], counts[at]
                ends = np.searchsorted(owner, np.arange(n + 1))
                short = signs.astype(np.uint16)
                hashes = (hashes >> np.uint64(32)).astype(np.uint32)  # enough to tell the shingles of two texts apart
                rows += [(short[i].tobytes(), hashes[a:b].tobytes(), b"" if (counts[a:b] == 1).all() else counts[a:b].astype(np.uint32).tobytes()) for i, (a, b) in enumerate(zip(ends, ends[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(_prints(texts)), *(pa.array(c, pa.binary()) for c in list(zip(*rows)) or [[]] * 3)], ["print", "signs", "hashes", "counts"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("print")
        table = table.filter(pa.array(w.runs(table["print"].to_numpy())))  # rows that repeat an id come more than once
        signs = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint16).reshape(table.num_rows, -1)
        sets = [(np.frombuffer(h, np.uint32), np.frombuffer(c, np.uint32) if c else np.ones(len(h) // 4, np.uint32)) for h, c in zip(table["hashes"].to_pylist(), table["counts"].to_pylist())]
        return pa.table([pa.array(c, pa.int64()) for c in _links(table["root"].to_numpy(), signs, sets, threshold)], ["a", "b"])

    def linked(cells: DataFrame, members: DataFrame) -> DataFrame:
        """Links in each cell (``band``, ``key``, ``one``, ``two``) of texts with their ``print`` and ``root``."""
        # texts that pass without being members meet no cell
        described = likely_members(source, members, "id").mapInArrow(describe, "print long, signs binary, hashes binary, counts binary")
        return cells.join(described, "print").groupBy("band", "key", "one", "two").applyInArrow(compare, "a long, b long")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    large = met.where("parts > 1")
    shared = large.groupBy("band", "key", "parts").agg(F.min("print").alias("print")).select("band", "key", each("parts").alias("part"), "print")
    cells = met.select("band", "key", "part", "print").union(shared)
    roots = components(linked(cells.select("band", "key", F.col("part").alias("one"), F.lit(0).alias("two"), "print", F.col("print").alias("root")), met))

    large = large.join(roots.withColumnRenamed("id", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = large.groupBy("band", "key", "root").agg(F.count("*").alias("n")).groupBy("band", "key")
    split = groups.agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
    open_ = large.join(split.withColumn("others", F.ceil(F.col("apart") / part).cast("int")), ["band", "key"])
    if not open_.isEmpty():
        other = F.pmod(F.xxhash64("print", F.lit(1)), "others").cast("int")
        apart = open_.where("root != main").select("band", "key", other.alias("one"), each("parts").alias("two"), "print", "root")
        cells = apart.union(open_.select("band", "key", each("others").alias("one"), F.col("part").alias("two"), "print", "root"))
        roots = components(roots.toDF("a", "b").union(linked(cells, open_)))
    grouped = texts.join(roots.withColumnRenamed("id", "print"), "print", "left").select("print", "id", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("group_id"))
    group_of = grouped.join(smallest, "root").select("print", "group_id")
    keys = [F.col("key").alias(key_col)] if key_col else []
    return signed.join(group_of, "print", "left").select(F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.col("group_id")).alias("group_id"), *keys)
