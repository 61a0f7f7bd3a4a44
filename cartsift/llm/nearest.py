"""Approximate search for the largest inner products with a permutation index.

Every vector is described by its pivots in order of nearness. It is posted in the inverted files of its nearest few
pivots; a query looks into those of its own nearest pivots, ranks the vectors there by the footrule distance between
the two orders, and compares the best of them exactly. Vectors of unequal length get one more coordinate that brings
them all to the largest length, which makes the nearest vector the one with the largest inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots at most; fewer for small tables, down to one for every ``PER_PIVOT`` vectors.
PIVOTS, PER_PIVOT = 256, 32
POSTED, PROBED = 8, 32
#: Vectors of an inverted file that are handled together; longer files are dealt over several tasks.
PART = 4096
#: The share of each part that is compared exactly, and the least number.
COMPARED, LEAST_COMPARED = 0.1, 256


def _usable(vector: Column) -> Column:
    """A vector with a direction: not null, every component finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _ranks(nearness: np.ndarray) -> np.ndarray:
    """The place of each pivot in each vector's order, nearest first."""
    order = np.argsort(-nearness, axis=1, kind="stable")
    ranks = np.empty(nearness.shape, np.uint8)
    np.put_along_axis(ranks, order, np.arange(nearness.shape[1], dtype=np.uint8)[None], axis=1)
    return ranks


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors found to have the largest inner product with each query, the query's own row left out.

    ``is_query`` marks the rows to search for. Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``id_col`` and ``score``, the inner product in double precision. Rows take no part if their id or vector is null,
    if a component is null or not finite, if all are zero, or if the vector has another size than most. Rows that repeat
    an id and its vector count once. With few vectors the search is exact, and may find fewer than ``k``.
    """
    flagged = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    flagged = flagged.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("size", F.size("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sizes = flagged.groupBy("size").agg(F.count("*").alias("n"), F.max(square).alias("square")).orderBy(F.desc("n"), "size").first()
    size, count, largest = sizes or (0, 0, 0.0)
    flagged = flagged.where(F.col("size") == size)
    pivots = flagged.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, max(1, count // PER_PIVOT))).select("vector").collect()
    pivots = np.array([r["vector"] for r in pivots], np.float64).reshape(len(pivots), size)

    def lift(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, largest - (x * x).sum(axis=1)))

    def nearness(x: np.ndarray, asks: bool) -> np.ndarray:
        near = x @ pivots.T
        return near if asks else near + np.outer(lift(x), lift(pivots))

    def choose(asks: bool):
        width = PROBED if asks else POSTED

        def places(batches):
            for batch in batches:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                near = np.argsort(-nearness(x, asks), axis=1, kind="stable")[:, :width].astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(near), pa.list_(pa.int32()))], ["id", "vector", "near"])

        kind = flagged.schema["vector"].dataType.simpleString()
        source = flagged.where("asks") if asks else flagged
        chosen = source.select("id", "vector").mapInArrow(places, f"id long, vector {kind}, near array<int>")
        return chosen.select("id", "vector", F.explode("near").alias("pivot"))

    posted = choose(False)
    parts = {r["pivot"]: -(-r["count"] // PART) for r in posted.groupBy("pivot").count().collect()}
    number = F.element_at(F.create_map(*[F.lit(x) for p in parts.items() for x in p]), F.col("pivot")) if parts else F.lit(1)
    posted = posted.withColumn("part", F.pmod(F.xxhash64("id"), number).cast("int"))
    asked = choose(True).where(number.isNotNull()).withColumn("part", F.explode(F.sequence(F.lit(0), number.cast("int") - 1)))

    def compare(table: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if table.num_rows and queries.num_rows:
            table = table.sort_by("id")
            (ids, x), (query_ids, q) = ((t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)) for t in (table, queries))
            ranks, query_ranks = _ranks(nearness(x, False)), _ranks(nearness(q, True))
            most = max(LEAST_COMPARED, math.ceil(COMPARED * len(ids)))
            for query, vector, order in zip(query_ids, q, query_ranks):
                footrule = (np.maximum(ranks, order) - np.minimum(ranks, order)).sum(axis=1, dtype=np.uint32)
                near = np.argsort(footrule, kind="stable")[: most + 1]
                near = np.sort(near[ids[near] != query])
                scores = (x[near] * vector).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[: 2 * k]
                found.append((np.full(len(best), query), ids[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", id_col, "score"])

    near = posted.groupBy("pivot", "part").cogroup(asked.groupBy("pivot", "part")).applyInArrow(compare, f"query_id long, `{id_col}` long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")
