"""Reports around a lexicon: character audits, profiles, sweeps, and how
discovered words spread over ads, dealers and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.functions.text import ALLOWED_CLASS, clean_col, code_point_col, script_of_char, script_of_word
from lexiforge.operators.blocking import collapse_copies
from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.ngrams import record_grams
from lexiforge.params import WordParams
from lexiforge.plans.ad_words import ad_discovery, discover_words, discover_words_global
from lexiforge.session import tune
from lexiforge.sources.corpora import ad_corpus, table


def char_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each character that survives cleaning, with its class."""
    ads = table(spark, tables_dir, "ad_posts")
    chars = ads.select(F.explode(F.split(clean_col("body"), "")).alias("char")).where(F.col("char") != "")
    g = chars.groupBy("char").agg(F.count(F.lit(1)).alias("freq"))
    return g.select("char", code_point_col("char").alias("code_point"), script_of_char("char").alias("script"), "freq")


def removed_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each code point that cleaning deletes from bodies."""
    ads = table(spark, tables_dir, "ad_posts").where(F.col("body").isNotNull())
    gone = F.regexp_replace("body", f"[{ALLOWED_CLASS}]", "")
    chars = ads.select(F.explode(F.split(gone, "")).alias("char")).where(F.col("char") != "")
    g = chars.groupBy("char").agg(F.count(F.lit(1)).alias("freq"))
    return g.select(code_point_col("char").alias("code_point"), "char", "freq")


def lexicon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blocked lexicon by word length and script."""
    lex = discover_words(spark, tables_dir)
    return lex.groupBy(F.length("word").alias("length"), script_of_word("word").alias("script")).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("freq").cast("long").alias("sum_freq")
    )


def _grid_lexicons(wd: WordDiscovery, pairs: list[tuple[float, float]]) -> DataFrame:
    """``min_cohesion, min_freedom, word, freq`` for every threshold pair,
    from one run whose candidates use the lowest cohesion of the grid."""
    grid = F.array(*[F.struct(F.lit(float(c)).alias("min_cohesion"), F.lit(float(f)).alias("min_freedom")) for c, f in pairs])
    fr = wd.freedom.select(*wd.stat_scope, "gram", "freq", "cohesion", "freedom", F.explode(grid).alias("_g"))
    ok = fr.where((F.col("cohesion") >= F.col("_g.min_cohesion")) & (F.col("freedom") > F.col("_g.min_freedom")))
    return ok.groupBy(F.col("_g.min_cohesion").alias("min_cohesion"), F.col("_g.min_freedom").alias("min_freedom"), F.col("gram").alias("word")).agg(
        F.sum("freq").cast("long").alias("freq")
    )


def _grid_frame(spark: SparkSession, pairs):
    return spark.createDataFrame([(float(c), float(f)) for c, f in pairs], "min_cohesion double, min_freedom double")


# Threshold pairs the project's code and notes use.
SWEEP_COHESION = (40.0, 50.0, 60.0)
SWEEP_FREEDOM = (1.5, 1.9, 2.0, 2.1)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon size for each cohesion/freedom pair."""
    pairs = [(c, f) for c in SWEEP_COHESION for f in SWEEP_FREEDOM]
    wd = ad_discovery(spark, tables_dir, WordParams(min_cohesion=min(SWEEP_COHESION)))
    lex = _grid_lexicons(wd, pairs)
    agg = lex.groupBy("min_cohesion", "min_freedom").agg(F.count(F.lit(1)).alias("n_words"), F.sum("freq").cast("long").alias("sum_freq"))
    out = _grid_frame(spark, pairs).join(agg, ["min_cohesion", "min_freedom"], "left")
    return out.select("min_cohesion", "min_freedom", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
                      F.coalesce("sum_freq", F.lit(0)).cast("long").alias("sum_freq"))


# Block sizes compared by the sweep, in bytes.
SWEEP_BLOCK_BYTES = (524_288, 1_048_576, 4_444_444, 16_777_216)


def block_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon size and block count for each block size."""
    parts = []
    for bb in SWEEP_BLOCK_BYTES:
        wd = ad_discovery(spark, tables_dir, WordParams(block_bytes=bb))
        blocks = wd.pieces.select(F.col("n_blocks"), F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("freq"))
        words = wd.lexicon.select(F.lit(None).cast("long").alias("n_blocks"), "word", "freq")
        both = blocks.unionByName(words).agg(
            F.max("n_blocks").alias("n_blocks"), F.count("word").alias("n_words"), F.sum("freq").alias("sum_freq")
        )
        parts.append(
            both.select(
                F.lit(bb).cast("long").alias("block_bytes"),
                F.coalesce("n_blocks", F.lit(1)).cast("long").alias("n_blocks"),
                F.col("n_words").cast("long").alias("n_words"),
                F.coalesce("sum_freq", F.lit(0)).cast("long").alias("sum_freq"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nested_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lexicon words where one is a proper substring of the other."""
    lex = discover_words(spark, tables_dir)
    subs = lex.select(
        "word", F.col("freq").alias("word_freq"), F.split("word", "").alias("_ch"), F.length("word").alias("_n")
    ).where(F.col("_n") >= 3)
    subs = subs.select("*", F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("_p"))
    subs = subs.select("*", F.explode(F.sequence(F.lit(2), F.least(F.col("_n") - 1, F.col("_n") - F.col("_p") + 1))).alias("_k"))
    subs = subs.select("word", "word_freq", F.array_join(F.slice("_ch", F.col("_p"), F.col("_k")), "").alias("inner")).distinct()
    inner = lex.select(F.col("word").alias("inner"), F.col("freq").alias("inner_freq"))
    return subs.join(inner, "inner").select("word", "inner", "word_freq", "inner_freq")


def _word_hits(records: DataFrame, lexicon: DataFrame, keep: list[str], max_len: int) -> DataFrame:
    """``keep, copies, word, hits``: overlapping occurrences of lexicon words
    inside each record's cleaned text.  ``records`` has one row per distinct
    record with its ``copies`` and ``clean`` columns."""
    grams = record_grams(records, [*keep, "copies"], 2, max_len)
    words = lexicon.select(F.col("word").alias("gram"))
    hits = grams.join(words, "gram", "inner")
    return hits.groupBy(*keep, "copies", F.col("gram").alias("word")).agg(F.count(F.lit(1)).alias("hits"))


def _ad_records(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    ads = table(spark, tables_dir, "ad_posts")
    c = ad_corpus(ads, *extra)
    rec = collapse_copies(c.df, [*c.order, *extra])
    return rec.withColumn("clean", clean_col("text")).drop("text")


def word_ad_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each blocked-lexicon word: rows, posts and occurrences within single records."""
    lex = discover_words(spark, tables_dir)
    hits = _word_hits(_ad_records(spark, tables_dir), lex, ["post_id", "fetched_at"], WordParams().max_len)
    agg = hits.groupBy("word").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.countDistinct("post_id").alias("n_posts"),
        F.sum(F.col("copies") * F.col("hits")).cast("long").alias("occurrences"),
    )
    out = lex.select("word").join(agg, "word", "left")
    return out.select("word", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_posts", "occurrences")])


def word_dealer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each blocked-lexicon word: the dealer whose rows hold it most, and that dealer's share."""
    lex = discover_words(spark, tables_dir)
    hits = _word_hits(_ad_records(spark, tables_dir, "dealer_id"), lex, ["post_id", "fetched_at", "dealer_id"], WordParams().max_len)
    per_dealer = hits.groupBy("word", "dealer_id").agg(F.sum("copies").cast("long").alias("rows"))
    totals = per_dealer.groupBy("word").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.max(F.when(F.col("dealer_id").isNotNull(), F.struct(F.col("rows"), (-F.col("dealer_id")).alias("neg_id")))).alias("_top"),
    )
    out = lex.select("word").join(totals, "word", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    top_rows = F.coalesce(F.col("_top.rows"), F.lit(0)).cast("long")
    return out.select(
        "word",
        n_rows.alias("n_rows"),
        (-F.col("_top.neg_id")).cast("long").alias("top_dealer_id"),
        top_rows.alias("top_rows"),
        F.when(n_rows > 0, top_rows / n_rows).otherwise(F.lit(0.0)).cast("double").alias("top_share"),
    )


def word_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly occurrences of each whole-corpus word in ad bodies."""
    lex = discover_words_global(spark, tables_dir)
    ads = table(spark, tables_dir, "ad_posts").withColumn("month", F.trunc(F.to_date("posted_at"), "month"))
    c = ad_corpus(ads, "month")
    rec = collapse_copies(c.df, [*c.order, "month"]).withColumn("clean", clean_col("text")).drop("text")
    hits = _word_hits(rec, lex, ["post_id", "fetched_at", "month"], WordParams().max_len)
    return hits.groupBy("month", "word").agg(
        F.sum(F.col("copies") * F.col("hits")).cast("long").alias("occurrences"),
        F.sum("copies").cast("long").alias("n_rows"),
    )


def blocking_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked against whole-corpus counts for every word in either lexicon."""
    b = discover_words(spark, tables_dir).withColumnRenamed("freq", "blocked_freq")
    g = discover_words_global(spark, tables_dir).withColumnRenamed("freq", "global_freq")
    return b.join(g, "word", "full_outer").select("word", "blocked_freq", "global_freq")


def corpus_quality_report(spark: SparkSession, tables_dir: str, block_bytes: int = WordParams().block_bytes) -> DataFrame:
    """Record counts, missing and emptied texts, sizes and block counts of both sources."""
    def profile(df: DataFrame, col: str, name: str) -> DataFrame:
        clean = clean_col(col)
        agg = df.agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col(col).isNull(), True)).alias("n_null"),
            F.count(F.when(clean == "", True)).alias("n_empty_clean"),
            F.coalesce(F.sum(F.octet_length(F.col(col))), F.lit(0)).cast("long").alias("raw_bytes"),
            F.coalesce(F.sum(F.length(clean)), F.lit(0)).cast("long").alias("clean_chars"),
        )
        return agg.select(
            F.lit(name).alias("source"), "*",
            (F.floor((F.col("raw_bytes") + F.col("n_records")) / F.lit(int(block_bytes))) + 1).cast("long").alias("n_blocks"),
        )
    ads = profile(table(spark, tables_dir, "ad_posts"), "body", "ad_posts")
    books = profile(table(spark, tables_dir, "book_lines"), "value", "book_lines")
    return ads.unionByName(books)


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str, max_len: int = 8, rsd: float = 0.01) -> DataFrame:
    """Estimate of distinct grams per block and length, by marked hash slots."""
    wd = ad_discovery(spark, tables_dir, WordParams(max_len=max_len))
    return wd.distinct(rsd).select("block_id", "k", F.col("n_grams").alias("approx_distinct"))


def approx_frequent_ngrams(spark: SparkSession, tables_dir: str, max_len: int = 8, phi: float = 0.0001, eps: float = 0.00001) -> DataFrame:
    """Grams of each length making up at least ``phi`` of that length's
    positions in the whole ad corpus.

    Counts are exact (partial aggregation, then a shuffle by gram), which
    meets the ``eps`` error bound with no error at all.
    """
    wd = ad_discovery(spark, tables_dir, WordParams(max_len=max_len), whole_corpus=True)
    c = wd.counts.withColumn("k", F.length("gram"))
    m = F.col("n_text") - F.col("k") + 1
    return c.where(F.col("freq") >= F.lit(float(phi)) * m).select("gram", F.col("k").cast("int").alias("k"), F.col("freq").alias("est_freq"))
