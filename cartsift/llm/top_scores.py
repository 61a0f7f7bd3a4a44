"""Exact search for the highest inner products by sorted lists that are only read in sequence.

Every component has a list of all vectors in its order. A query reads the lists from the end that its own component
favours, all equally deep. What it has read of a vector, and how far each list has come, bound the vector's score from
below and above; once few enough vectors can still be among the best, the rest of theirs is read and settles it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that share sorted lists, and queries that are answered from them in one task.
PART = 1 << 16
#: Tables of over ``LEAST_PART`` vectors have this many parts at least, so that a cluster's cores share the work.
PARTS, LEAST_PART = 16, 1 << 11
#: How deep the lists are read at each step, as shares of their length.
DEPTHS = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
#: Bounds that are held at a time.
_BOUNDS = 1 << 22


def scaled(vector: Column, scale: float = 256.0) -> Column:
    """Each component times ``scale``, rounded down to a whole number; null unless all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_scores(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its id, and ids and scores of its ``k`` best vectors (ties: smaller id), those with its own id left out."""
    most = max(1, vectors.shape[1]) * int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0))
    kind = np.float64 if most < 2**53 else object  # whole numbers below 2**53 add up exactly as doubles, and faster
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    lists = np.sort(vectors, axis=0)
    count, found = len(ids), []
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    open_ = np.arange(len(queries))
    for depth in DEPTHS:
        read = min(count, max(1, math.ceil(depth * count)))
        high, low = lists[count - read], lists[read - 1]
        # an unread component is at most where its list stands, and at least where the list ends
        upper_high, upper_low = np.maximum(vectors, high).T, np.minimum(vectors, low).T
        lower_high, lower_low = np.where(vectors >= high, vectors, lists[0]).T, np.where(vectors <= low, vectors, lists[-1]).T
        left = []
        step = max(1, _BOUNDS // count)
        for some in (open_[a : a + step] for a in range(0, len(open_), step)):
            other = ids != query_ids[some, None]
            lower = np.where(other, rising[some] @ lower_high + falling[some] @ lower_low, -math.inf)
            upper = rising[some] @ upper_high + falling[some] @ upper_low
            enough = np.partition(lower, count - k, axis=1)[:, count - k, None] if count > k else np.full((len(some), 1), -math.inf)
            able = other & (upper >= enough)
            settled = able.sum(axis=1) <= 16 * k if read < count else np.ones(len(some), bool)
            left.append(some[~settled])
            for query, its in zip(some[settled].tolist(), able[settled]):
                at = np.flatnonzero(its)
                scores = vectors[at] @ queries[query]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_ids[query]), ids[at[best]], scores[best]))
        open_ = np.concatenate([np.zeros(0, np.int64), *left])
    return found


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly; rows with the query's own id left out.

    ``vector_col`` holds arrays of whole numbers (``scaled`` makes them), and ``is_query`` marks the rows to search for.
    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``id_col`` and ``score``. Rows take no part if
    their id or vector is null, if a component is null, or if the vector has another size than most. Rows that repeat
    an id and its vector count once. With fewer than ``k`` other vectors all are returned; an empty table gives no rows.

    Every query meets every part of the table, as an exact answer needs. Queries and vectors are dealt over a grid of
    tasks, ``PART`` of each to a task, and a task returns ``k`` rows for a query.
    """
    vector = F.col(vector_col).cast("array<bigint>")
    usable = F.col(id_col).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"))
    size, count, asked = sizes.orderBy(F.desc("n"), "size").first() or (0, 0, 0)
    rows = rows.where(F.size("vector") == size).groupBy("id", "vector").agg(F.max("asks").alias("asks"))
    parts = max(1, math.ceil(count / PART), min(PARTS, count // LEAST_PART))
    groups = max(1, math.ceil(asked / PART))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    held = rows.select("id", "vector", dealt(parts).alias("part"), each(groups).alias("group"))
    asking = rows.where("asks").select("id", "vector", each(parts).alias("part"), dealt(groups).alias("group"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, size)

    def search(table: pa.Table, queries: pa.Table) -> pa.Table:
        found = best_scores(*matrix(table), *matrix(queries), k) if table.num_rows and queries.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", id_col, "score"])

    near = held.groupBy("part", "group").cogroup(asking.groupBy("part", "group")).applyInArrow(search, f"query_id long, `{id_col}` long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")
