"""Judging lexicons against labelled strings, and tuning thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.params import WordParams
from lexiforge.plans.ad_words import ad_discovery, discover_words
from lexiforge.plans.reports import _grid_lexicons
from lexiforge.sources.corpora import table


def latest_labels(known_words: DataFrame) -> DataFrame:
    """One label per word trimmed of white space: the latest labelling wins,
    ties going to ``is_word`` 0.  An aggregation, not a window, so a word
    labelled many times never gathers in one sorted partition."""
    w = F.regexp_replace("word", r"(?U)^\s+|\s+$", "")
    return known_words.select(w.alias("word"), "labeled_at", "is_word").groupBy("word").agg(
        F.max_by("is_word", F.struct("labeled_at", (F.lit(1) - F.col("is_word")))).alias("label")
    )


def _confusion(lexicon: DataFrame, labels: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: n_lexicon, n_labeled, tp, fp, fn, from one full outer
    join of lexicon words with labelled words on (keys, word)."""
    lex = lexicon.select(*keys, "word", F.lit(True).alias("_in"))
    j = lex.join(labels, [*keys, "word"], "full_outer")
    in_lex = F.col("_in").isNotNull()
    return j.groupBy(*keys).agg(
        F.count(F.when(in_lex, True)).alias("n_lexicon"),
        F.count(F.when(in_lex & F.col("label").isNotNull(), True)).alias("n_labeled"),
        F.count(F.when(in_lex & (F.col("label") == 1), True)).alias("tp"),
        F.count(F.when(in_lex & (F.col("label") == 0), True)).alias("fp"),
        F.count(F.when(~in_lex & (F.col("label") == 1), True)).alias("fn"),
    )


def evaluate_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the blocked ad lexicon over labelled words."""
    c = _confusion(discover_words(spark, tables_dir), latest_labels(table(spark, tables_dir, "known_words")), [])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(
        *[F.col(x).cast("long").alias(x) for x in ("n_lexicon", "n_labeled", "tp", "fp", "fn")],
        F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"),
    )


# Threshold grid tried when tuning against labels.
TUNE_COHESION = (20.0, 40.0, 50.0, 60.0, 80.0, 100.0)
TUNE_FREEDOM = (1.0, 1.5, 1.9, 2.0, 2.1, 2.5)


def tune_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of every threshold pair against the labels; the best pair is chosen."""
    pairs = [(c, f) for c in TUNE_COHESION for f in TUNE_FREEDOM]
    grid = F.array(*[F.struct(F.lit(c).alias("min_cohesion"), F.lit(f).alias("min_freedom")) for c, f in pairs])
    labels = latest_labels(table(spark, tables_dir, "known_words"))
    labels = labels.select("word", "label", F.inline(grid))
    wd = ad_discovery(spark, tables_dir, WordParams(min_cohesion=min(TUNE_COHESION)))
    lex = _grid_lexicons(wd, pairs).select("min_cohesion", "min_freedom", "word")
    c = _confusion(lex, labels, ["min_cohesion", "min_freedom"])
    # A pair without any word or label has a row of zeros.
    c = spark.range(1).select(F.inline(grid)).join(c, ["min_cohesion", "min_freedom"], "left")
    scored = c.select("min_cohesion", "min_freedom", *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("tp", "fp", "fn")])
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = scored.withColumn("f1", F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0)).cast("double"))
    # The grid is a fixed 36 rows, so one window over it is bounded.
    best = Window.orderBy(F.col("f1").desc(), F.col("min_cohesion").desc(), F.col("min_freedom").desc())
    return scored.withColumn("chosen", F.row_number().over(best) == 1)
