"""Each query against its DuckDB statement, on the smallest tables.

The statements restate the word test directly over whole block texts, so
agreement checks the piece/context design, the round-robin block placement
and the prefix sums against a plain formulation.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from lexiforge.plans import ad_words, evaluation, incremental, reports
from lexiforge.plans.reference_sql import all_sql
from tests.helpers import bag

QUERIES = {
    "clean_text": ad_words.clean_text,
    "assign_blocks": ad_words.assign_blocks,
    "block_texts": ad_words.block_texts,
    "ngram_counts": ad_words.ngram_counts,
    "frequent_ngrams": ad_words.frequent_ngrams,
    "cohesion_scores": ad_words.cohesion_scores,
    "cohesive_candidates": ad_words.cohesive_candidates,
    "right_entropy": ad_words.right_entropy,
    "left_entropy": ad_words.left_entropy,
    "freedom_scores": ad_words.freedom_scores,
    "block_words": ad_words.block_words,
    "discover_words": ad_words.discover_words,
    "rank_words": ad_words.rank_words_job,
    "top_words": ad_words.top_words_job,
    "ngram_scores": ad_words.ngram_scores,
    "block_funnel": ad_words.block_funnel,
    "discover_words_global": ad_words.discover_words_global,
    "ngram_counts_global": ad_words.ngram_counts_global,
    "top_words_global": ad_words.top_words_global,
    "write_lexicon_files": ad_words.write_lexicon_files,
    "lexicon_profile": reports.lexicon_profile,
    "char_frequencies": reports.char_frequencies,
    "removed_characters": reports.removed_characters,
    "corpus_quality_report": reports.corpus_quality_report,
    "blocking_loss_report": reports.blocking_loss_report,
    "nested_words": reports.nested_words,
    "incremental_lexicon_update": incremental.incremental_lexicon_update,
    "approx_frequent_ngrams": reports.approx_frequent_ngrams,
    "threshold_sweep": reports.threshold_sweep,
    "block_size_sweep": reports.block_size_sweep,
    "evaluate_lexicon": evaluation.evaluate_lexicon,
    "tune_thresholds": evaluation.tune_thresholds,
}


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect(config={"memory_limit": "3GB"})
    c.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(tables, "*.parquet")):
        c.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return c


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, con, tables, name):
    got = QUERIES[name](spark, tables).collect()
    want = con.execute(all_sql()[name]).fetchall()
    assert bag(got) == bag(want)


def test_threshold_sweep_matches_runs(spark, tables):
    sweep = {(r.min_cohesion, r.min_freedom): (r.n_words, r.sum_freq) for r in reports.threshold_sweep(spark, tables).collect()}
    from lexiforge.params import WordParams

    for c, f in [(60.0, 1.5), (40.0, 2.1)]:
        lex = ad_words.discover_words(spark, tables, WordParams(min_cohesion=c, min_freedom=f)).collect()
        assert sweep[(c, f)] == (len(lex), sum(r.freq for r in lex))


def test_evaluation_consistent_with_tuning(spark, tables):
    ev = evaluation.evaluate_lexicon(spark, tables).collect()[0]
    tune = {(r.min_cohesion, r.min_freedom): r for r in evaluation.tune_thresholds(spark, tables).collect()}
    assert len(tune) == 36 and sum(r.chosen for r in tune.values()) == 1
    d = tune[(60.0, 1.5)]
    assert (d.tp, d.fp, d.fn) == (ev.tp, ev.fp, ev.fn)


ODD_QUERIES = ["discover_words", "assign_blocks"]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_odd_tables_match_sql(spark, data_dir, name):
    # Nulls, repeated rows and repeated keys: copies must count as records.
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    c = duckdb.connect(config={"memory_limit": "3GB"})
    c.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(odd, "*.parquet")):
        c.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    assert bag(QUERIES[name](spark, odd).collect()) == bag(c.execute(all_sql()[name]).fetchall())
