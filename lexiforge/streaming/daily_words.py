"""Streaming: each posting day's lexicon, emitted once the day is complete.

Ads arrive as files of fetches.  A fetch more than ``late_hours`` after its
posting is late: it is written unchanged to a quarantine table and not
counted.  On-time fetches are staged by posting day.  An on-time fetch of
day D arrives no later than D + 1 day + ``late_hours``, so once the stream
has seen fetches past that point (less ``disorder_hours`` for fetches that
arrive slightly out of order) the day is complete and its lexicon is
computed from the staged rows and emitted exactly once.  When a bounded
run has read its input, its result also has the days that are still open, as
they stand; they stay open for later runs.

Every write is keyed by the micro-batch id and overwrites on retry, and the
progress (last batch, latest fetch seen, days emitted) is committed atomically
after the writes.  A batch that comes again after that is skipped, so a restart
from the checkpoint neither loses nor double counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.params import WordParams
from lexiforge.session import tune
from lexiforge.sources.corpora import ad_corpus
from lexiforge.streaming.state import JsonState


def late_condition(late_hours: float) -> F.Column:
    return F.col("fetched_at") > F.col("posted_at") + F.expr(f"INTERVAL {int(late_hours * 3600)} SECONDS")


def day_lexicons(rows: DataFrame, params: WordParams) -> DataFrame:
    """``day, word, freq`` for on-time rows carrying a ``day`` column."""
    c = ad_corpus(rows, "day")
    return WordDiscovery(c.df, c.order, params, groups=["day"]).lexicon.select("day", "word", "freq")


class DailyWords:
    START = {"batch": -1, "max_fetched": None, "emitted": [], "days": []}

    def __init__(self, spark: SparkSession, out_root: str, params: WordParams, late_hours: float, disorder_hours: float):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.params = params
        self.late_hours = late_hours
        self.disorder_hours = disorder_hours
        self.state = JsonState(spark, f"{self.root}/_progress.json")

    def _complete_days(self, max_fetched: str | None, staged_days: list[str], emitted: set[str]) -> list[str]:
        pending = sorted(d for d in staged_days if d not in emitted)
        if max_fetched is None:
            return []
        horizon = dt.datetime.fromisoformat(max_fetched) - dt.timedelta(hours=self.disorder_hours)
        done = []
        for d in pending:
            day_end = dt.datetime.fromisoformat(d) + dt.timedelta(days=1, hours=self.late_hours)
            if day_end <= horizon:
                done.append(d)
        return done

    def _emit(self, days: list[str]) -> None:
        """Write the lexicon of each day to a folder of its own, so that a
        retry replaces it and other days stay."""
        if not days:
            return
        staged = self.spark.read.parquet(f"{self.root}/staging").where(F.col("day").cast("string").isin(days))
        words = day_lexicons(staged, self.params)
        words.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.root}/words")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state.load(self.START)
        if batch_id <= st["batch"]:
            return
        # A day that was emitted is closed: its stragglers are set aside too.
        late = late_condition(self.late_hours) | F.to_date("posted_at").cast("string").isin(list(st["emitted"]))
        batch.where(late).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        on_time = batch.where(~late).withColumn("day", F.to_date("posted_at"))
        on_time.write.mode("overwrite").parquet(f"{self.root}/staging/batch={batch_id}")
        # One row per posting day and one maximum: small results.
        summary = on_time.groupBy("day").count().collect()
        top = batch.agg(F.max("fetched_at").alias("m")).collect()[0].m
        days = sorted(set(st["days"]) | {r.day.isoformat() for r in summary})
        max_fetched = st["max_fetched"]
        if top is not None:
            cand = top.replace(tzinfo=None).isoformat()
            max_fetched = cand if max_fetched is None or cand > max_fetched else max_fetched
        emitted = set(st["emitted"])
        ready = self._complete_days(max_fetched, days, emitted)
        self._emit(ready)
        self.state.save({"batch": batch_id, "max_fetched": max_fetched, "emitted": sorted(emitted | set(ready)), "days": days})

    def result(self, with_open_days: bool = False) -> DataFrame:
        """``day, word, freq`` of the emitted days, or of all days so far."""
        st = self.state.load(self.START)
        words = self.spark.createDataFrame([], "day date, word string, freq long")
        if st["emitted"]:
            words = self.spark.read.schema("word string, freq long, day date").parquet(f"{self.root}/words").select("day", "word", "freq")
        if with_open_days and set(st["days"]) - set(st["emitted"]):
            staged = self.spark.read.parquet(f"{self.root}/staging")
            words = words.unionByName(day_lexicons(staged.where(~F.col("day").cast("string").isin(st["emitted"])), self.params))
        return words


def run_stream_daily_words(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    checkpoint: str,
    params: WordParams = WordParams(),
    late_hours: float = 48.0,
    disorder_hours: float = 24.0,
    files_per_trigger: int = 1,
    bounded: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Run the stream over the Parquet fetch files in the folder
    ``source_path`` (only names matching ``glob`` when given).

    With ``bounded`` the query processes what is available, and the result has
    the lexicons of all days so far; otherwise of the emitted ones.
    """
    tune(spark)
    schema = spark.read.parquet(source_path if glob is None else f"{source_path.rstrip('/')}/{glob}").schema
    job = DailyWords(spark, out_root, params, late_hours, disorder_hours)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime="1 minute")
    q = writer.start()
    q.awaitTermination()
    return job.result(with_open_days=bounded)
