"""From scored grams to words, lexicons and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiforge.operators.prefix import running_totals


def select_words(freedom: DataFrame, scope: Sequence[str], min_freedom: float) -> DataFrame:
    """Candidates whose freedom is strictly above ``min_freedom``:
    ``scope, word, freq``."""
    return freedom.where(F.col("freedom") > F.lit(float(min_freedom))).select(
        *scope, F.col("gram").alias("word"), "freq"
    )


def merge_lexicons(block_words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum each word's block counts over the blocks where it qualified:
    ``keys, word, freq`` (64-bit)."""
    return block_words.groupBy(*keys, "word").agg(F.sum("freq").cast("long").alias("freq"))


def rank_words(lexicon: DataFrame) -> DataFrame:
    """``rank, word, freq`` in the order freq descending, then word ascending
    by code point; rank is 1-based and distinct.

    The rank is a running count over that order, computed range by range
    rather than in one window over the whole lexicon.
    """
    ranked = running_totals(
        lexicon.select("word", "freq"),
        order=[-F.col("freq"), F.col("word")],
        values={"rows": F.lit(1)},
    )
    return ranked.select((F.col("before_rows") + 1).alias("rank"), "word", "freq")


def top_words(lexicon: DataFrame, k: int) -> DataFrame:
    """The first ``k`` words of :func:`rank_words`: ``rank, word, freq``.

    Planned as a per-partition top-k merged on the driver side of the
    shuffle (TakeOrderedAndProject), so only ``k`` rows per task move.
    """
    top = lexicon.select("word", "freq").orderBy(F.col("freq").desc(), F.col("word").asc()).limit(int(k))
    w = Window.orderBy(F.col("freq").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "word", "freq")


def top_words_per(lexicon: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` words of each ``keys`` group: ``keys, rank, word, freq``.

    The rank filter is pushed below the shuffle as a per-group limit."""
    w = Window.partitionBy(*keys).orderBy(F.col("freq").desc(), F.col("word").asc())
    return (
        lexicon.select(*keys, "word", "freq", F.row_number().over(w).cast("long").alias("rank"))
        .where(F.col("rank") <= int(k))
        .select(*keys, "rank", "word", "freq")
    )


def inner_words(lexicon: DataFrame) -> DataFrame:
    """``word, inner, offset``: every place (from 0) at which a lexicon word lies inside a longer one."""
    n = F.length("word")
    cuts = lexicon.where(n >= 3).select("word", F.explode(F.sequence(F.lit(0), n - 2)).alias("offset"))
    cuts = cuts.select("word", "offset", F.explode(F.sequence(F.lit(2), n - F.col("offset"))).alias("_k")).where(F.col("_k") < n)
    cuts = cuts.select("word", F.substring("word", F.col("offset") + 1, F.col("_k")).alias("inner"), "offset")
    return cuts.join(lexicon.select(F.col("word").alias("inner")), "inner").select("word", "inner", "offset")
