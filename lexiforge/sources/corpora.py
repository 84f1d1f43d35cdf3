"""The corpora the jobs read, each with its record order and text column.

A corpus is returned as a DataFrame plus the names of its order columns;
the text column is always ``text`` and a NULL text reads as ''.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """Records in order: ``df`` has the ``order`` columns and ``text``.

    ``unique`` says the order key has no repeats (no copies to collapse).
    """

    df: DataFrame
    order: tuple[str, ...]
    unique: bool = False


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ad_corpus(ad_posts: DataFrame, *extra: str) -> Corpus:
    """Ad fetches in (post_id, fetched_at) order; rows equal in both are
    identical copies and each copy is a record."""
    return Corpus(ad_posts.select("post_id", "fetched_at", *extra, F.col("body").alias("text")), ("post_id", "fetched_at"))


def book_corpus(book_lines: DataFrame) -> Corpus:
    """Book lines in (book_id, line_no) order, the stored value as text."""
    return Corpus(book_lines.select("book_id", "line_no", F.col("value").alias("text")), ("book_id", "line_no"), unique=True)


def documents_corpus(documents: DataFrame) -> Corpus:
    """Documents in doc_id order; a document with line breaks is one record."""
    return Corpus(documents.select("doc_id", F.col("text").alias("text")), ("doc_id",), unique=True)


def top_level_category(ad_posts: DataFrame, ad_categories: DataFrame) -> DataFrame:
    """Ad rows with ``top_category``: the parent of their category, or the
    category itself when it is top-level.  Rows whose category is NULL or
    unknown are dropped.  The category tree is a small fixed dimension."""
    cats = ad_categories.select(
        F.col("category_id").alias("_cat"), F.coalesce("parent_id", "category_id").alias("top_category")
    )
    return ad_posts.join(F.broadcast(cats), ad_posts["category_id"] == cats["_cat"], "inner").drop("_cat")
