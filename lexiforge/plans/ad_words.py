"""Word discovery over the ad corpus, stage by stage and end to end.

The ad corpus is every ad_posts row (each fetch, copies included) in
(post_id, fetched_at) order, the body as text.  Each function returns the
output of one stage of the blocked job with the default parameters, so a
data team can inspect why a string is or is not a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions.text import clean_col
from lexiforge.operators.blocking import block_rows
from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.lexicon import rank_words, top_words
from lexiforge.params import DRAFT_PARAMS, WordParams
from lexiforge.session import scratch_path, tune
from lexiforge.sources.corpora import ad_corpus, table
from lexiforge.sources.text_files import parse_lexicon_lines, read_lexicon_lines, write_lexicon

SCORE_DIGITS = 6


def ad_discovery(
    spark: SparkSession, tables_dir: str, params: WordParams = WordParams(), whole_corpus: bool = False
) -> WordDiscovery:
    tune(spark)
    c = ad_corpus(table(spark, tables_dir, "ad_posts"))
    return WordDiscovery(c.df, c.order, params, whole_corpus=whole_corpus)


def _r(col: str):
    return F.round(F.col(col), SCORE_DIGITS).alias(col)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad row's body cleaned to ASCII letters, digits and U+4E00-U+9FA5."""
    ads = table(spark, tables_dir, "ad_posts")
    return ads.select("post_id", "fetched_at", clean_col("body").alias("clean"))


def assign_blocks(spark: SparkSession, tables_dir: str, block_bytes: int = WordParams().block_bytes) -> DataFrame:
    """The block of each ad row under the size rule."""
    wd = ad_discovery(spark, tables_dir, WordParams(block_bytes=block_bytes))
    return block_rows(wd.pieces, ["post_id", "fetched_at"])


def block_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block: records, characters and the MD5 of the block text.

    The block text is assembled only to be hashed; a block is bounded by
    the block size, so this never gathers more than one block in a row.
    """
    wd = ad_discovery(spark, tables_dir)
    parts = wd.pieces.select(
        "block_id",
        "block_copies",
        (F.col("n_chars") * F.col("block_copies")).alias("n"),
        F.struct("post_id", "fetched_at", F.expr("repeat(clean, CAST(block_copies AS INT))").alias("t")).alias("s"),
    )
    g = parts.groupBy("block_id").agg(
        F.sum("block_copies").cast("long").alias("n_records"),
        F.sum("n").cast("long").alias("n_chars"),
        F.array_join(F.sort_array(F.collect_list("s")).getField("t"), "").alias("_t"),
    )
    return g.select("block_id", "n_records", "n_chars", F.md5(F.encode("_t", "UTF-8")).alias("text_md5"))


def ngram_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gram of length 1..8 in each block text with its neighbours."""
    wd = ad_discovery(spark, tables_dir)
    return wd.public(wd.occurrences(with_position=True)).select("block_id", "pos", "gram", "left_char", "right_char")


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every gram per block."""
    wd = ad_discovery(spark, tables_dir)
    return wd.counts.select("block_id", "gram", "freq")


def frequent_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grams occurring at least min_count times in their block."""
    wd = ad_discovery(spark, tables_dir)
    return wd.frequent.select("block_id", "gram", "freq")


def cohesion_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohesion of every frequent gram of length >= 2."""
    wd = ad_discovery(spark, tables_dir)
    return wd.cohesion.select("block_id", "gram", "freq", _r("cohesion"))


def cohesive_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent grams whose cohesion reaches min_cohesion."""
    wd = ad_discovery(spark, tables_dir)
    return wd.candidates.select("block_id", "gram", "freq", _r("cohesion"))


def right_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of the character after each candidate."""
    wd = ad_discovery(spark, tables_dir)
    return wd.entropies.select("block_id", "gram", _r("right_entropy"))


def left_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of the character before each candidate."""
    wd = ad_discovery(spark, tables_dir)
    return wd.entropies.select("block_id", "gram", _r("left_entropy"))


def freedom_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smaller of each candidate's two neighbour entropies."""
    wd = ad_discovery(spark, tables_dir)
    return wd.freedom.select("block_id", "gram", _r("freedom"))


def block_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each block with their block counts."""
    wd = ad_discovery(spark, tables_dir)
    return wd.block_words.select("block_id", "word", "freq")


def discover_words(spark: SparkSession, tables_dir: str, params: WordParams = WordParams()) -> DataFrame:
    """The blocked lexicon of the ads: ``word, freq``."""
    return ad_discovery(spark, tables_dir, params).lexicon


def merge_lexicons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-block words merged into one lexicon."""
    return discover_words(spark, tables_dir)


def run_discover_words(spark: SparkSession, tables_dir: str, output_path: str, params: WordParams = WordParams()) -> DataFrame:
    """The flagship job with its sink: writes '(freq,word)' part files into
    the new folder ``output_path`` (an existing folder is an error) and
    returns the lexicon."""
    write_lexicon(discover_words(spark, tables_dir, params), output_path)
    return parse_lexicon_lines(read_lexicon_lines(spark, output_path))


def rank_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blocked lexicon ranked by freq, ties by word."""
    return rank_words(discover_words(spark, tables_dir))


def top_words_job(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The k most frequent words of the blocked lexicon."""
    return top_words(discover_words(spark, tables_dir), k)


def discover_words_global(spark: SparkSession, tables_dir: str, params: WordParams = WordParams()) -> DataFrame:
    """Words of the ad corpus taken as one text."""
    return ad_discovery(spark, tables_dir, params, whole_corpus=True).lexicon


def top_words_global(spark: SparkSession, tables_dir: str, k: int = 1000, params: WordParams = DRAFT_PARAMS) -> DataFrame:
    """The draft's top list: whole corpus, draft thresholds, first k words."""
    return top_words(discover_words_global(spark, tables_dir, params), k)


def ngram_counts_global(spark: SparkSession, tables_dir: str, max_len: int = 8) -> DataFrame:
    """Counts of every gram of the whole ad corpus as one text."""
    wd = ad_discovery(spark, tables_dir, WordParams(max_len=max_len), whole_corpus=True)
    return wd.counts.select("gram", "freq")


def ngram_scores(spark: SparkSession, tables_dir: str, params: WordParams = WordParams()) -> DataFrame:
    """Every frequent gram of length >= 2 with all its scores and verdict."""
    wd = ad_discovery(spark, tables_dir, params)
    s = wd.entropies_of(wd.cohesion).withColumn("freedom", F.least("left_entropy", "right_entropy"))
    verdict = (F.col("cohesion") >= F.lit(float(params.min_cohesion))) & (F.col("freedom") > F.lit(float(params.min_freedom)))
    return s.select(
        "block_id", "gram", "freq", _r("cohesion"), _r("left_entropy"), _r("right_entropy"), _r("freedom"),
        verdict.alias("is_word"),
    )


def block_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block: records, characters and the rows surviving each stage."""
    wd = ad_discovery(spark, tables_dir)
    base = wd.placed.groupBy("block_id").agg(
        F.sum("block_copies").cast("long").alias("n_records"),
        F.sum(F.col("n_chars") * F.col("block_copies")).cast("long").alias("n_chars"),
    )
    grams = wd.distinct().groupBy("block_id").agg(F.sum("n_grams").alias("n_grams"))
    frequent = wd.frequent.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_frequent"))
    cands = wd.freedom.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(F.col("freedom") > wd.params.min_freedom, True)).alias("n_words"),
    )
    out = base.join(grams, "block_id", "left").join(frequent, "block_id", "left").join(cands, "block_id", "left")
    return out.select(
        "block_id", "n_records", "n_chars",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_grams", "n_frequent", "n_candidates", "n_words")],
    )


def write_lexicon_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the blocked lexicon as '(freq,word)' part files into a new
    folder under the checkpoint folder and read the lines back in order."""
    out = scratch_path(spark, "lexicon-files")
    write_lexicon(discover_words(spark, tables_dir), out)
    return read_lexicon_lines(spark, out)
