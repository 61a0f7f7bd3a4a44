"""From raw documents to packed training sequences: five stages, each written as Parquet and read by the next.

Every stage is a function of the session, the documents so far and the folder of tables, and decides over all documents
that the one before kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsift.llm.blocks import small_batches
from cartsift.llm.contamination import find_items
from cartsift.llm.encoding import tokenizer_file
from cartsift.llm.near_duplicates import near_duplicates
from cartsift.llm.packing import pack_sequences
from cartsift.llm.quality import fit_quality, score_quality
from cartsift.llm.repeated_bytes import remove_repeated_bytes
from cartsift.session import new_run_dir

#: Least quality score of a document that stays.
QUALITY = 0.7
#: Bytes of the shortest passage that is cut out where it repeats: fifty words, even short ones, are longer.
PASSAGE = 200


def _keyed(docs: DataFrame) -> DataFrame:
    """With ``_key``, a hash of id and text: rows may share an id and hold different texts, which are judged apart."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look bad, by a model of the labelled ones."""
    small_batches(spark)
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model, score_col="_score").where(F.col("_score") >= QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows that repeat it."""
    docs, columns = _keyed(docs), docs.columns
    copies = near_duplicates(docs, key_col="_key").where("doc_id != group_id").select("doc_id", "_key").distinct()
    repeated = Window.partitionBy("doc_id", "_key", "text").orderBy("doc_id")  # on the join's partitioning
    kept = docs.join(copies, ["doc_id", "_key"], "left_anti").withColumn("_row", F.row_number().over(repeated))
    return kept.where("_row = 1").select(*columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out every long string that occurs more than once, and count the characters anew."""
    cleaned = remove_repeated_bytes(docs, length=PASSAGE).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    leaked = find_items(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="_key").where("n_hit > 0").select("_key").distinct()
    return keyed.join(leaked, "_key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents' token ids into training sequences."""
    return pack_sequences(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; the packed pieces with their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
