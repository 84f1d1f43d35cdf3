"""Segmentation, keywords, key terms and fragments against direct Python versions. All ad texts here are invented."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.text_labels import suggest_labels
from lexiforge.params import WordParams
from lexiforge.plans import ad_words, evaluation
from lexiforge.session import tune
from tests.helpers import corpus


def cut(text, words):
    pieces, at = [], 0
    while at < len(text):
        n = max((n for n in range(2, min(8, len(text) - at) + 1) if text[at : at + n] in words), default=1)
        pieces.append(text[at : at + n])
        at += n
    return pieces


@pytest.fixture(scope="module")
def tables(data_dir):
    # Nulls, repeated rows and repeated keys.
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def words(spark, tables):
    return {r.word for r in ad_words.discover_words(spark, tables).collect()}


@pytest.fixture(scope="module")
def clean_of(spark, tables):
    return {(r.post_id, r.fetched_at): r.clean for r in ad_words.clean_text(spark, tables).collect()}


def most_related(sets, min_count, k):
    spread = Counter(t for s in sets for t in s)
    both, found = Counter(p for s in sets for p in permutations(s, 2)), defaultdict(list)
    for (term, other), n in both.items():
        score = Fraction(n * len(sets), spread[term] * spread[other])
        if n >= min_count and score > 1:
            found[term].append((-score, -n, other))
    return {(t, rank + 1): (o, -n, pytest.approx(float(-s))) for t, rows in found.items() for rank, (s, n, o) in enumerate(sorted(rows)[:k])}


def test_labels_without_examples(spark):
    rows = spark.createDataFrame([(1, "ab", 7), (2, "", 7), (3, "b", None)], "id long, clean string, label long")
    known = lambda condition: {r.id: r.label for r in suggest_labels(rows.where(condition), rows, "clean", "label").collect()}
    assert known("label is null") == {1: None, 2: None, 3: None}
    assert known("true") == {1: 7, 2: None, 3: 7}


def test_evaluation_without_words(spark, tmp_path):
    ads(spark, tmp_path, [None, ""])
    spark.createDataFrame([], "word string, is_word int, annotator string, labeled_at timestamp").write.parquet(f"{tmp_path}/known_words.parquet")
    assert [tuple(r) for r in evaluation.evaluate_lexicon(spark, str(tmp_path)).collect()] == [(0, 0, 0, 0, 0, None, None)]
    rows = evaluation.tune_thresholds(spark, str(tmp_path)).collect()
    assert len(rows) == 36 and sum(r.chosen for r in rows) == 1 and {(r.tp, r.fp, r.fn, r.f1) for r in rows} == {(0, 0, 0, 0.0)}


def ads(spark, folder, bodies):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(i, day, b) for i, b in enumerate(bodies)], "post_id long, fetched_at timestamp, body string").write.parquet(f"{folder}/ad_posts.parquet")
    return str(folder)


def test_occurrences_of_given_words(spark):
    tune(spark)
    texts = ["abab", "cab", "", "bcabab"]
    run = WordDiscovery(corpus(spark, texts), ["doc_id"], WordParams(max_len=4, block_bytes=6))
    blocks = defaultdict(str)
    for r in run.pieces.orderBy("doc_id").collect():
        blocks[r.block_id] += r.clean
    want = {(b, i + 1, w) for b, t in blocks.items() for w in ("ab", "bab", "ca") for i in range(len(t)) if t.startswith(w, i)}
    assert len(blocks) > 1
    assert {(r.block_id, r.pos, r.word) for r in run.find(spark.createDataFrame([("ab",), ("bab",), ("ca",), ("zz",)], "word string")).collect()} == want


def test_words_are_found_where_a_block_lies(spark):
    run = WordDiscovery(corpus(spark, ["abab", "ab急", None]), ["doc_id"], WordParams(max_len=4))
    words = spark.createDataFrame([("ab",), ("abab",), ("b急",), ("zz",)], "word string")
    assert {r.word: r.n for r in run.uses(words).collect()} == {"ab": 3, "abab": 2, "b急": 1}
    assert "_chunk" not in run.find(words)._jdf.queryExecution().toString()
