"""Counts, cohesion and neighbour entropy of n-grams within a scope.

``scope`` lists the columns that identify one text: ``[..., 'block_id']``
for per-block statistics, or just the corpus keys for a whole-corpus text.

    freq(g)     = positions at which g starts, overlaps counted
    cohesion(w) = min over i of freq(w) * N / (freq(w[:i]) * freq(w[i:]))
    H_side(w)   = sum over neighbours c of (m_c / freq) * ln(freq / m_c)

Cohesion is scored from the frequent table alone: every part of a frequent
gram is at least as frequent, so the lookup is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cohesion_scores(frequent: DataFrame, scope: Sequence[str], wanted: Column | None = None) -> DataFrame:
    """``scope, n_text, gram, freq, cohesion`` for the ``wanted`` (default: all) frequent grams of length >= 2.

    ``frequent`` holds ``scope, n_text, gram, freq`` (``n_text`` is the
    text length N).

    Where a text was counted in one task (the blocked mode), each gram comes with
    ``likeliest_split``, the greatest product of the counts of its two parts.
    That decides its cohesion, so no row moves and further columns stay.

    In a whole-corpus text, each gram asks, per split point, for the counts of its
    two parts.  They come from a join, whose large keys Spark can split.
    One-character parts, the most common ones, are at most one row per allowed
    character, and are broadcast if there is a single text.
    """
    scope = list(scope)
    wanted = F.lit(True) if wanted is None else wanted
    ratio = lambda product: F.col("freq").cast("double") * F.col("n_text").cast("double") / product
    if "likeliest_split" in frequent.columns:
        scored = frequent.where(wanted & (F.length("gram") >= 2))
        return scored.withColumn("cohesion", ratio(F.col("likeliest_split").cast("double"))).drop("likeliest_split")
    parts = F.expr(
        "CASE WHEN _wanted AND length(gram) >= 2 THEN flatten(transform(sequence(1, length(gram) - 1), i -> array("
        "named_struct('key', substring(gram, 1, i), 'role', 1, 'i', i), "
        "named_struct('key', substring(gram, i + 1), 'role', 2, 'i', i)))) "
        "ELSE array() END"
    )
    asked = frequent.withColumn("_wanted", wanted).select(*scope, "n_text", "gram", "freq", F.inline(parts))
    counts = frequent.select(*scope, F.col("gram").alias("key"), F.col("freq").alias("key_freq"))
    one, more = F.length("key") == 1, F.length("key") > 1
    need = asked.where(one).join(F.broadcast(counts.where(one)), [*scope, "key"]).unionByName(
        asked.where(more).join(counts.where(more), [*scope, "key"])
    )
    splits = need.groupBy(*scope, "n_text", "gram", "freq", "i").agg(
        F.max(F.when(F.col("role") == 1, F.col("key_freq"))).alias("_fp"),
        F.max(F.when(F.col("role") == 2, F.col("key_freq"))).alias("_fs"),
    )
    return splits.groupBy(*scope, "n_text", "gram", "freq").agg(F.min(ratio(F.col("_fp").cast("double") * F.col("_fs").cast("double"))).alias("cohesion"))


def cohesive_candidates(scores: DataFrame, min_cohesion: float) -> DataFrame:
    """Grams whose cohesion reaches ``min_cohesion`` (inclusive)."""
    return scores.where(F.col("cohesion") >= F.lit(float(min_cohesion)))


def neighbour_entropies(known: DataFrame, grams: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``grams`` with their ``left_entropy`` and ``right_entropy`` from ``known``, the counted grams of the same texts.

    Every occurrence counts and an edge of the text is one neighbour symbol of
    its own.  The form ``(m / f) * ln(f / m)`` is never negative.
    """
    return grams.join(known.select(*scope, "gram", "left_entropy", "right_entropy"), [*scope, "gram"])


def freedom_scores(entropies: DataFrame) -> DataFrame:
    """Adds ``freedom``: the smaller of the two neighbour entropies."""
    return entropies.withColumn("freedom", F.least("left_entropy", "right_entropy"))
