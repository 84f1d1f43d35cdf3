"""Whole jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm import decontamination, html_extraction, line_crf, ngram_join, quality_rules, source_mix, substring_dedup, suffix_dedup, toxicity, whitening
from lexiforge.session import checkpoint_root
from lexiforge.sources.corpora import table


def words_in(text: str) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document has, as digests."""
    kept = suffix_dedup.remove_repeated_strings(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def source_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with target weights takes from each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", words_in("text").alias("size"))
    return source_mix.mix(docs, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule inputs of each document, and whether it stays."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = quality_rules.judge(table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"), failed)
    return judged.drop("lang", "source", "n_lines")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by a model that never saw the held-out fifth's labels."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    held_out = lambda column: F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(5)) == 0
    model, usual = line_crf.learn(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = line_crf.classify(docs, model, usual)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    checkpoint_root(spark)
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract(pages, html_extraction.learn(pages)).withColumn("n_chars", F.length("text").cast("long"))


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of each document."""
    return ngram_join.link_documents(table(spark, tables_dir, "documents"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 20-word windows that occur earlier, as digests."""
    kept = substring_dedup.remove_repeated_windows(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the four leading components, in steps of 1/256 and scaled to unit variance."""
    vectors = whitening.on_grid(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding", 256)
    distinct = whitening.distinct_vectors(vectors, "x")
    model = whitening.fit(distinct, 4)
    error = whitening.identity_error(distinct, model)
    found = whitening.whiten(vectors.select("vec_id", "x"), "x", model)
    return found.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document by a lexicon that never saw the held-out third's labels."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scored = toxicity.score(docs, toxicity.learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
