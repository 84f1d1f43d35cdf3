"""The line-file job: read text files, discover words block by block, and
write the sorted lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.params import WordParams
from lexiforge.session import tune
from lexiforge.sources.text_files import parse_lexicon_lines, read_lexicon_lines, read_text_corpus, write_lexicon


def discover_words_from_files(
    spark: SparkSession, input_path: str, output_path: str, params: WordParams = WordParams()
) -> DataFrame:
    """Every line under ``input_path`` in (file name, line) order is a
    record; its size for blocking is its UTF-8 length + 1.  Writes the
    lexicon to the new folder ``output_path`` and returns it."""
    tune(spark)
    lines = read_text_corpus(spark, input_path)
    wd = WordDiscovery(lines, ["file_name", "line_no"], params, copies_possible=False)
    write_lexicon(wd.lexicon, output_path)
    # Read the written lines back rather than recompute the job.
    return parse_lexicon_lines(read_lexicon_lines(spark, output_path))
