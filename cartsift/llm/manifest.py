"""A manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to it.

Each row's digest is a leaf. The leaves of a group, in the order of ids, form a tree in which every ``FAN`` neighbours
make one node; the groups' trees hang in the same way below one root. A proof holds the digests beside the path from a
leaf to the root, so anyone with a row, its proof and the root can check the row without the dataset.

Proofs come from pointer jumping: every node starts with the digests beside it and a pointer to its parent. A join of
the nodes with themselves appends to each node's digests those of the node it points to, and moves its pointer to where
that one points. Distances double with each join, so a few joins reach the root from every leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cartsift.session import new_run_dir, remove_path

#: Neighbours that make one node.
FAN = 3
#: Levels of a tree that are built in one task.
LEVELS = 7
#: A pointer that spans more levels than this may lead to one node from very many; that node is copied.
SPREAD_FROM = 5
#: A node's number: that of its first leaf, and in the lowest bits its height.
_HEIGHT_BITS = 6
_BUILT = "id long, up long, shape binary, beside binary, digest binary, tree long, at long, rest {rest}, size long"


def levels_of(leaves: int) -> int:
    """Levels of a tree above its leaves."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else as its number of UTF-8 bytes, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _joined(digests: Sequence[bytes]) -> bytes:
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def hex_of(digest: str | Column) -> Column:
    return F.lower(F.hex(digest))


def _fold(leaf: bytes, shape: bytes, beside: bytes, levels: int) -> bytes:
    digest, done = leaf, 0
    for code in shape[:levels]:
        left, right = divmod(code, FAN)
        run = [beside[32 * i : 32 * (i + 1)] for i in range(done, done + left + right)]
        digest = _joined([*run[:left], digest, *run[left:]])
        done += left + right
    return digest


@F.pandas_udf(BinaryType())  # a type, as the module may be imported before a session exists
def folded(leaf: pd.Series, shape: pd.Series, beside: pd.Series, levels: pd.Series) -> pd.Series:
    """The digest that ``leaf`` and the first ``levels`` levels of its proof lead to."""
    return pd.Series([_fold(*row) for row in zip(leaf, shape, beside, levels)], dtype=object)


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """With ``first`` (the leaf's number in the dataset), ``at`` (in its group), ``size`` of the group, and ``tree``, the
    group's number. Ranges of the order are sorted side by side; only counts by range and group are put together."""
    spark = leaves.sparkSession
    ranged = leaves.withColumn("copy", F.monotonically_increasing_id())  # lets a range end between rows that are the same
    order = ["group", "id", "leaf", "copy"]
    ranged = ranged.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    place = F.monotonically_increasing_id()
    ranged.withColumn("place", place).withColumn("range", F.shiftright("place", 33)).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    leaves.groupBy("range", "group").agg(F.count("*").alias("n"), F.min("place").alias("least")).write.parquet(f"{folder}/ranges")
    parts = spark.read.parquet(f"{folder}/ranges")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    begins = parts.groupBy("range").agg(F.sum("n").alias("rows"))
    groups = parts.groupBy("group").agg(F.sum("n").alias("size"), F.min("least").alias("least"), F.min("range").alias("range"))
    begins = begins.join(groups.groupBy("range").agg(F.count("*").alias("groups")), "range", "left")
    begins = begins.select("range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("rows", "groups")))
    own = Window.partitionBy("range").orderBy("least")
    start = F.col("rows") + F.col("least") - F.shiftleft(F.col("range"), 33)
    groups = groups.withColumn("nth", F.row_number().over(own) - 1).join(begins, "range")
    groups = groups.select("group", "size", (F.col("groups") + F.col("nth")).alias("tree"), start.alias("start"))
    known = parts.select("range", "group").join(begins.select("range", "rows"), "range").alias("p")
    known = known.join(groups.alias("g"), F.col("p.group").eqNullSafe(F.col("g.group"))).select("p.range", "p.group", "rows", "size", "tree", "start").alias("k")
    found = leaves.alias("l").join(known, (F.col("l.range") == F.col("k.range")) & F.col("l.group").eqNullSafe(F.col("k.group")))
    first = F.col("rows") + F.col("place") - F.shiftleft(F.col("l.range"), 33)
    return found.select("l.group", "l.id", "leaf", "rest", first.alias("first"), (first - F.col("start")).alias("at"), "size", "tree")


def _built(nodes: DataFrame, folder: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``nodes`` (``id``, ``digest``, ``tree``, ``at``, ``size``, ``rest``), of ``most`` leaves at
    most. Returns all nodes below the top ones, with the digests beside them and their parents, and the top ones."""
    spark = nodes.sparkSession
    schema = _BUILT.format(rest=nodes.schema["rest"].dataType.simpleString())

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, size, at = table["tree"][0].as_py(), table["size"][0].as_py(), table["at"][0].as_py()
        level = [(i, d, r) for i, d, r in zip(*(table[c].to_pylist() for c in ("id", "digest", "rest")))]
        out = []
        for _ in range(LEVELS):
            if size == 1:
                break
            above = []
            for a in range(0, len(level), FAN):
                run = level[a : a + FAN]
                height = 1 + max(i & (1 << _HEIGHT_BITS) - 1 for i, _, _ in run)
                up = (run[0][0] >> _HEIGHT_BITS << _HEIGHT_BITS) + height
                digests = [d for _, d, _ in run]
                for k, (i, _, own) in enumerate(run):
                    out.append((i, up, bytes([k * FAN + len(run) - 1 - k]), b"".join(digests[:k] + digests[k + 1 :]), None, tree, None, own, None))
                above.append((up, _joined(digests), None))
            level, size, at = above, -(-size // FAN), at // FAN
        out += [(i, None, b"", b"", d, tree, at + k, own, size) for k, (i, d, own) in enumerate(level)]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), table.schema.field("rest").type, pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], ["id", "up", "shape", "beside", "digest", "tree", "at", "rest", "size"])

    paths = [f"{folder}/{step}" for step in range(max(1, -(-levels_of(most) // LEVELS)))]
    for path in paths:
        block = F.floor(F.col("at") / FAN**LEVELS)
        nodes.groupBy("tree", block.alias("block")).applyInArrow(climb, schema).write.parquet(path)
        nodes = spark.read.schema(schema).parquet(path).where("digest is not null")
    return spark.read.schema(schema).parquet(*paths).where("digest is null"), nodes


def manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id", carried: Sequence[str] = ()) -> DataFrame:
    """The digest of every row and its proof; ``columns`` are what a digest is made of, in this order.

    Returns for every row ``id_col``, the columns ``carried``, and as bytes ``leaf``, ``subroot`` (the top of its group's
    tree), ``root``, and the proof: ``beside``, the digests beside the path, from the leaf upwards and left to right, and
    ``shape``, a byte for each level (``FAN`` times the number of digests on the left, plus that on the right);
    ``levels`` says how many of them lie below the subroot. ``folded`` leads a leaf and its proof to the root.

    Groups are ordered by their bytes, null first; rows of a group by id, null first, then by digest. Nulls have a
    digest of their own, and rows may repeat. The only leaf of a group is its subroot, and the only subroot is the root.
    An empty table gives no rows. Work files lie below the session's checkpoint folder, and hold digests and ``carried``.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "manifest")
    names = [f"c{i}" for i in range(len(carried))]
    rest = F.struct(F.col(id_col).cast("long").alias("id"), *(F.col(f"`{c}`").alias(n) for c, n in zip(carried, names)))
    leaves = docs.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).cast("long").alias("id"), digest_of(*(F.col(f"`{c}`") for c in columns)).alias("leaf"), rest.alias("rest"))
    leaves = _numbered(leaves, folder)
    counts = spark.read.parquet(f"{folder}/ranges").groupBy("group").agg(F.sum("n").alias("n")).agg(F.max("n"), F.count("*")).first()
    largest, groups = counts[0] or 0, counts[1]

    levels = sum((F.col("size") > F.lit(FAN**k)).cast("int") for k in range(40))
    rest = F.struct(*(F.col(f"rest.{n}").alias(n) for n in ("id", *names)), F.col("leaf").alias("leaf"), levels.alias("levels"))
    nodes = leaves.select(F.shiftleft("first", _HEIGHT_BITS).alias("id"), F.col("leaf").alias("digest"), "tree", "at", "size", rest.alias("rest"))
    below, tops = _built(nodes, f"{folder}/trees", largest)
    tops = tops.select("id", "digest", F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups).cast("long").alias("size"), "rest")
    above, top = _built(tops, f"{folder}/top", groups)
    root = top.select("digest").first()
    height = levels_of(largest) + levels_of(groups)

    state = below.unionByName(above).unionByName(top).select("id", "up", "shape", "beside", "rest")
    distance = 1
    while distance < height:
        state = _jumped(state, distance)
        distance *= 2
        if distance < height:  # the last join's rows are the result
            state.write.parquet(f"{folder}/distance={distance}")
            if distance > 2:
                remove_path(spark, f"{folder}/distance={distance // 2}")
            state = spark.read.parquet(f"{folder}/distance={distance}")
    leaf = F.col("rest.leaf")
    found = state.where("rest is not null").select(
        F.col("rest.id").alias(id_col), *(F.col(f"rest.{n}").alias(c) for n, c in zip(names, carried)), leaf.alias("leaf"),
        F.lit(root["digest"] if root else None).cast("binary").alias("root"), "shape", "beside", F.col("rest.levels").alias("levels"),
    )
    return found.withColumn("subroot", folded("leaf", "shape", "beside", "levels"))


def _jumped(state: DataFrame, distance: int) -> DataFrame:
    """Every node with the digests up to twice the ``distance``, by a join with the nodes that pointers lead to."""
    copies = FAN ** max(0, distance - SPREAD_FROM)  # at most FAN ** distance pointers lead to one node
    height = F.col("id").bitwiseAND((1 << _HEIGHT_BITS) - 1)
    targets = state.where(height >= distance).select(
        F.col("id").alias("to"), F.col("up").alias("next"), F.col("shape").alias("more"), F.col("beside").alias("further"),
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
    )
    # a node that has reached the root looks for a number that no node has
    asking = state.withColumn("to", F.coalesce("up", -F.col("id") - 1)).withColumn("copy", F.pmod(F.hash("id"), F.lit(copies)))
    met = asking.join(targets, ["to", "copy"], "left")
    return met.select(
        "id", F.col("next").alias("up"), F.concat("shape", F.coalesce("more", F.lit(b""))).alias("shape"),
        F.concat("beside", F.coalesce("further", F.lit(b""))).alias("beside"), "rest",
    )
