"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartsift.session import new_run_dir, remove_path


def _written(edges: DataFrame) -> tuple[DataFrame, str, dict]:
    """The edges read back from a folder of their own, that folder, and a digest taken while they were written."""
    spark, digest = edges.sparkSession, Observation()
    folder = new_run_dir(spark, "components")
    seen = edges.observe(digest, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    seen.write.parquet(folder)
    return spark.read.schema(edges.schema).parquet(folder), folder, digest.get


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id it is connected with) of every id in ``links`` (columns ``a`` and ``b``).

    Alternates large-star and small-star steps: each node's neighbours are linked to the smallest of them, until every
    component is a star. No step gathers a node's neighbours, so a node may have any number of them. Links that are
    stars already take a single step. Every step is written under the session's checkpoint folder, which cuts its
    lineage, and the one before it is removed.
    """
    spark = links.sparkSession
    edges, folder, state = _written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before, last = folder, state
        edges, folder, state = _written(small.union(low.select("a", F.col("m").alias("b"))).distinct())
        remove_path(spark, before)
        if state == last:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
