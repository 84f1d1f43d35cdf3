"""The streaming jobs run over a folder of tables, as bounded streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiforge.session import scratch_path
from lexiforge.streaming.daily_words import run_stream_daily_words
from lexiforge.streaming.running_lexicon import run_stream_lexicon


def stream_daily_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting day's lexicon from the ad fetches read as a stream."""
    root = scratch_path(spark, "daily-words")
    return run_stream_daily_words(spark, tables_dir, f"{root}/out", f"{root}/checkpoint", glob="ad_posts.parquet")


def stream_lexicon_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running lexicon of the ad fetches read as a stream."""
    root = scratch_path(spark, "running-lexicon")
    return run_stream_lexicon(spark, tables_dir, f"{root}/out", f"{root}/checkpoint", glob="ad_posts.parquet")
