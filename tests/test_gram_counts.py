"""Counting grams by sorted positions, and how often the text is worked on."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.gram_counts import count_grams
from lexiforge.params import WordParams
from tests.helpers import corpus
from tests.test_properties import random_texts


def plan(frame) -> str:
    return frame._jdf.queryExecution().toString()


def test_positions_count_as_often_as_they_occur():
    text = "急abab急ab"
    chars = np.frombuffer(f"\0{text}\0".encode("utf-16-le"), np.uint16)
    twice = np.full(len(text), 2)
    found = {g: f for part in count_grams(chars, np.arange(1, len(text) + 1), twice, 3, 4) for g, f in zip(part["gram"].to_pylist(), part["freq"].to_pylist())}
    every = Counter(text[i : i + k] for k in (1, 2, 3) for i in range(len(text) - k + 1))
    assert found == {g: 2 * f for g, f in every.items() if f >= 2}


def test_only_cohesive_grams_leave_the_count():
    text = "".join(random_texts(5, 60)).replace(",", "").replace(" ", "")
    chars, every = np.frombuffer(f"\0{text}\0".encode("utf-16-le"), np.uint16), np.arange(1, len(text) + 1)
    rows = lambda **limit: [row for part in count_grams(chars, every, None, 4, 2, splits=True, **limit) for row in pa.table(part).to_pylist()]
    reached = [r for r in rows() if len(r["gram"]) > 1 and r["freq"] * len(text) / r["likeliest_split"] >= 2]
    assert reached and rows(min_cohesion=2.0) == reached


def test_records_are_cleaned_once(spark):
    run = WordDiscovery(corpus(spark, random_texts(3, 20)), ["doc_id"], WordParams(block_bytes=30))
    assert "regexp_replace" not in plan(run.pieces)


@pytest.mark.parametrize("whole", [False, True])
def test_no_gram_is_a_row_before_it_is_counted(spark, whole):
    texts = random_texts(3, 20)
    run = WordDiscovery(corpus(spark, texts), ["doc_id"], WordParams(max_len=4, block_bytes=30 if whole else 4_000_000), whole_corpus=whole)
    assert "_chunk" not in plan(run.counts)
    text = "".join(texts).replace(",", "").replace(" ", "")
    every = Counter(text[i : i + k] for k in range(1, 5) for i in range(len(text) - k + 1))
    assert {r.gram: r.freq for r in run.counts.collect()} == every


def test_grams_of_a_block_are_judged_where_they_were_counted(spark):
    run = WordDiscovery(corpus(spark, random_texts(3, 20)), ["doc_id"], WordParams(max_len=4, min_count=2))
    assert "Exchange" not in plan(run.freedom)


def test_candidates_are_the_same_after_all_frequent_grams_were_asked_for(spark):
    runs = [WordDiscovery(corpus(spark, random_texts(3, 40)), ["doc_id"], WordParams(max_len=4, min_count=2, min_cohesion=2.0)) for _ in range(2)]
    assert runs[0].frequent.count() > runs[0].candidates.count() > 0
    found = [{(r.gram, r.freq, r.cohesion, r.left_entropy, r.right_entropy) for r in run.candidates.collect()} for run in runs]
    assert found[0] == found[1]


def test_different_grams_are_counted_without_a_row_for_each(spark):
    texts = random_texts(3, 20)
    run = WordDiscovery(corpus(spark, texts), ["doc_id"], WordParams(max_len=4))
    text = "".join(texts).replace(",", "").replace(" ", "")
    want = {k: len({text[i : i + k] for i in range(len(text) - k + 1)}) for k in range(1, 5)}
    exact, rough = run.distinct(), run.distinct(rsd=0.01)
    assert {r.k: r.n_grams for r in exact.collect()} == want
    assert all(abs(r.n_grams - want[r.k]) <= max(1, 0.01 * want[r.k]) for r in rough.collect())
    assert "_chunk" not in plan(rough) and "gram#" not in plan(exact)


def test_a_text_shorter_than_the_longest_gram(spark):
    run = WordDiscovery(corpus(spark, ["ab", None]), ["doc_id"], WordParams(max_len=4))
    for found in (run.distinct(), run.distinct(rsd=0.01)):
        assert sorted((r.k, r.n_grams) for r in found.collect()) == [(1, 2), (2, 1)]
