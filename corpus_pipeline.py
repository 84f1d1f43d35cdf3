"""Prepare a corpus for training: from raw documents to a weighted mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. run()
writes it as Parquet and reads it again for the next stage, so that a lost
executor costs one stage at most. All stages but the last keep the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm import decontamination, line_crf, ngram_join, source_mix, suffix_dedup
from lexiforge.llm.queries import words_in
from lexiforge.session import scratch_path
from lexiforge.sources.corpora import table

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3

#: Rows that travel to Python tasks together, in bytes. Their copies on both sides add up in an executor's memory.
BATCH_BYTES = 4 << 20

#: Bytes that must repeat for a passage to be cut.
REPEATED_BYTES = 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose lines look good to a model learnt from the labels table."""
    model, usual = line_crf.learn(docs, table(spark, tables_dir, "labels"))
    return line_crf.classify(docs, model, usual).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-copy group, the one with the smallest id."""
    groups = ngram_join.link_documents(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has. Broken characters at the edges of a cut go; documents left blank go too."""
    kept = suffix_dedup.remove_repeated_strings(docs, REPEATED_BYTES)
    # What a cut leaves of a character becomes U+FFFD first, which has no place in a text.
    whole = F.regexp_replace(F.make_valid_utf8(F.col("text").cast("string")), "\uFFFD", "")
    text = F.when(F.col("n_removed") == 0, F.col("text").cast("string")).otherwise(whole)
    kept = kept.withColumn("text", text).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Say how many words of each document the training mix takes."""
    return source_mix.mix(docs.withColumn("size", words_in("text")), F.col("size"))


def _in_small_batches(stage):
    """The stage, with Arrow batches of bounded size."""

    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, tables_dir)

    return run_stage


STAGES = [
    ("quality classifier", _in_small_batches(drop_low_quality)),
    ("n-gram Jaccard join", _in_small_batches(drop_near_copies)),
    ("suffix-array dedup", _in_small_batches(cut_repeated_passages)),
    ("benchmark decontamination", _in_small_batches(drop_leaks)),
    ("mixing sources to target weights", _in_small_batches(mix_sources)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
