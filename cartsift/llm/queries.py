"""Jobs over a folder of tables: each applies one operator to its whole table and digests the result for audits.

Each job is a function of the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartsift.llm.blocks import small_batches
from cartsift.llm.contamination import find_items
from cartsift.llm.encoding import tokenizer_file
from cartsift.llm.id_files import read_ids, write_ids
from cartsift.llm.main_text import extract_main_text
from cartsift.llm.near_duplicates import near_duplicates
from cartsift.llm.nearest import nearest_vectors
from cartsift.llm.packing import pack_sequences
from cartsift.llm.ppm import score_texts
from cartsift.llm.quality import fit_quality, score_quality
from cartsift.llm.repeated_bytes import remove_repeated_bytes
from cartsift.llm.repeated_words import remove_repeated_words
from cartsift.llm.top_scores import highest_products, scaled
from cartsift.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


@F.pandas_udf(LongType())  # a type, as the module may be imported before a session exists
def _crc32(values: pd.Series) -> pd.Series:
    return values.map(zlib.crc32)


def _remainder(column: str, modulus: int) -> Column:
    """CRC-32 of a value's text form, modulo ``modulus``: deals rows into fixed folds."""
    return F.crc32(F.col(column).cast("string")) % modulus


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a byte model and a word model; a seventh of them is never learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))).alias("learned"))
    scored = score_texts(docs, "learned")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and a digest of those items' ids."""
    found = find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = _table(spark, folder, "documents")
    return pack_sequences(docs, tokenizer_file(), with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model that never learns from a quarter of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from the written id files."""
    path = new_run_dir(spark, "ids")
    write_ids(_table(spark, folder, "documents"), tokenizer_file(), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", _crc32("ids").alias("ids_crc32"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document, what was removed from it as repeated, and a digest of the bytes that are left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_bytes(docs, as_text=False)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words, of removed words, and a digest of what is left of each document."""
    cleaned = remove_repeated_words(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, and its number of characters."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in 256ths rounded down."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 50 == 0)
