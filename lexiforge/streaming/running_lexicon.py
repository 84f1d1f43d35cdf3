"""Streaming: a running lexicon where each micro-batch of ads is one block.

Each micro-batch's rows, in (post_id, fetched_at) order, form one text; its
words are added into a stored running lexicon.  The words of a batch are
written under its batch id (overwritten on retry) and the batch is recorded
as merged in an atomically replaced progress file, so a restart neither
loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.lexicon import merge_lexicons
from lexiforge.params import WordParams
from lexiforge.session import tune
from lexiforge.sources.corpora import ad_corpus
from lexiforge.streaming.state import JsonState


def run_stream_lexicon(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    checkpoint: str,
    params: WordParams = WordParams(),
    files_per_trigger: int = 1,
    bounded: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Process the fetch files in the folder ``source_path`` (only names
    matching ``glob`` when given); returns ``word, freq``."""
    tune(spark)
    root = out_root.rstrip("/")
    state = JsonState(spark, f"{root}/_progress.json")
    schema = spark.read.parquet(source_path if glob is None else f"{source_path.rstrip('/')}/{glob}").schema

    def process(batch: DataFrame, batch_id: int) -> None:
        st = state.load({"batches": []})
        if batch_id in st["batches"]:
            return
        c = ad_corpus(batch)
        words = WordDiscovery(c.df, c.order, params, whole_corpus=True).lexicon
        words.write.mode("overwrite").parquet(f"{root}/words/batch={batch_id}")
        st["batches"] = sorted(set(st["batches"]) | {batch_id})
        state.save(st)

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime="1 minute")
    q = writer.start()
    q.awaitTermination()
    merged = state.load({"batches": []})["batches"]
    if not merged:
        return spark.createDataFrame([], "word string, freq bigint")
    words = spark.read.parquet(f"{root}/words").where(F.col("batch").isin(merged))
    return merge_lexicons(words.select("word", "freq"))
