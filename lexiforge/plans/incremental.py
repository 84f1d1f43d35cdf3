"""A stored ad lexicon kept up to date batch by batch, with every earlier version readable.

Batches are the UTC fetch dates of ad_posts.  Each batch is its own corpus,
and its words are stored as a part of their own.  The lexicon as of a date is
the sum of the parts up to that date, so later merges never change it.

Which parts count is one small state file, replaced after the parts are
written: a stop at any point leaves either the old or the new state, a restart
resumes at the first unmerged batch, and no batch is ever added twice.  Fetches
that arrive late, for a date that was merged before, replace that date's part.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.lexicon import merge_lexicons
from lexiforge.params import WordParams
from lexiforge.session import scratch_path, tune
from lexiforge.sources.corpora import ad_corpus, table
from lexiforge.streaming.state import JsonState

PART_SCHEMA = "word string, freq long"


def batch_words(ad_posts: DataFrame, params: WordParams = WordParams()) -> DataFrame:
    """``batch_date, word, freq``: each fetch date's lexicon, computed for
    all dates in one job (the date is a scope column)."""
    ads = ad_posts.withColumn("batch_date", F.to_date("fetched_at"))
    c = ad_corpus(ads, "batch_date")
    wd = WordDiscovery(c.df, c.order, params, groups=["batch_date"])
    return wd.lexicon


def _state(spark: SparkSession, store_root: str) -> JsonState:
    return JsonState(spark, f"{store_root.rstrip('/')}/_parts.json")


def update_lexicon(
    spark: SparkSession, store_root: str, ad_posts: DataFrame, params: WordParams = WordParams(), max_batches: int | None = None
) -> dict:
    """Merge the fetch dates of ``ad_posts`` that are new, or have more rows than when they were merged.

    ``ad_posts`` holds all fetches so far of each date it has any of.
    ``max_batches`` bounds how many dates one call takes (in date order); call
    again to continue.  Returns the state: for each merged date its number of rows and
    the folder of its part, null for a date without words.
    """
    tune(spark)
    state = _state(spark, store_root)
    parts = state.load({})
    # One row per fetch date: a small, bounded list.
    rows = ad_posts.groupBy(F.to_date("fetched_at").cast("string").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()
    todo = sorted((r.d, r.n) for r in rows if r.n > parts.get(r.d, {"rows": 0})["rows"])[:max_batches]
    if not todo:
        return parts
    dates = [d for d, _ in todo]
    # A fresh folder for each attempt: one that stopped half-way never blocks the next.
    run = f"run-{uuid.uuid4().hex[:12]}"
    words = batch_words(ad_posts.where(F.to_date("fetched_at").cast("string").isin(dates)), params)
    folder = f"{store_root.rstrip('/')}/{run}"
    words.repartition("batch_date").write.partitionBy("batch_date").parquet(folder)
    found = {r.d for r in spark.read.schema(f"{PART_SCHEMA}, batch_date string").parquet(folder).select(F.col("batch_date").alias("d")).distinct().collect()}
    parts |= {d: {"rows": n, "part": f"{run}/batch_date={d}" if d in found else None} for d, n in todo}
    state.save(parts)
    return parts


def read_lexicon(spark: SparkSession, store_root: str, as_of: dt.date | None = None) -> DataFrame:
    """``word, freq``: the stored lexicon with the fetch dates up to ``as_of`` (default: all). Without any it is empty."""
    parts = _state(spark, store_root).load({})
    chosen = [p["part"] for d, p in sorted(parts.items()) if p["part"] and (as_of is None or d <= as_of.isoformat())]
    if not chosen:
        return spark.createDataFrame([], PART_SCHEMA)
    return merge_lexicons(spark.read.schema(PART_SCHEMA).parquet(*[f"{store_root.rstrip('/')}/{part}" for part in chosen]))


def compare_versions(spark: SparkSession, store_root: str, old: dt.date, new: dt.date) -> DataFrame:
    """``word, change, old_freq, new_freq``: words gained, lost or changed in count between two dates."""
    before = read_lexicon(spark, store_root, old).withColumnRenamed("freq", "old_freq")
    after = read_lexicon(spark, store_root, new).withColumnRenamed("freq", "new_freq")
    both = before.join(after, "word", "full_outer").where(~F.col("old_freq").eqNullSafe(F.col("new_freq")))
    change = F.when(F.col("old_freq").isNull(), "gained").when(F.col("new_freq").isNull(), "lost").otherwise("changed")
    return both.select("word", change.alias("change"), "old_freq", "new_freq")


def _fresh_store(spark: SparkSession, tables_dir: str) -> str:
    root = scratch_path(spark, "ad-lexicon")
    update_lexicon(spark, root, table(spark, tables_dir, "ad_posts"))
    return root


def incremental_lexicon_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a fresh stored lexicon from every fetch date and return it."""
    return read_lexicon(spark, _fresh_store(spark, tables_dir))


def lexicon_diff(
    spark: SparkSession, tables_dir: str, old: dt.date = dt.date(2023, 12, 31), new: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """What a year of fetches changed in the stored ad lexicon."""
    return compare_versions(spark, _fresh_store(spark, tables_dir), old, new)
