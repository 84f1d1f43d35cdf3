"""Randomised comparison with a brute-force word test, and invariants."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.params import WordParams
from tests.helpers import brute_force_words, corpus


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["ab", "abc", "ca", "b", "cab", "a"]
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(words) + rng.choice(["", ",", " "]) for _ in range(rng.randint(0, 6))))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_whole_text(spark, seed):
    texts = random_texts(seed, 12)
    p = WordParams(max_len=4, min_count=2, min_cohesion=1.0, min_freedom=0.2)
    want = brute_force_words([t.replace(",", "").replace(" ", "") for t in texts], 4, 2, 1.0, 0.2)
    blocked = WordDiscovery(corpus(spark, texts), ["doc_id"], p, copies_possible=False)
    whole = WordDiscovery(corpus(spark, texts), ["doc_id"], p.with_(block_bytes=7), whole_corpus=True)
    assert {r.word: r.freq for r in blocked.lexicon.collect()} == want
    assert {r.word: r.freq for r in whole.lexicon.collect()} == want


def test_blocks_match_brute_force_per_block(spark):
    texts = random_texts(7, 20)
    p = WordParams(max_len=3, min_count=2, min_cohesion=1.0, min_freedom=0.1, block_bytes=30)
    wd = WordDiscovery(corpus(spark, texts), ["doc_id"], p, copies_possible=False)
    blocks = {}
    for r in wd.pieces.select("doc_id", "block_id", "clean").collect():
        blocks.setdefault(r.block_id, []).append((r.doc_id, r.clean))
    want: dict[str, int] = {}
    for b, recs in blocks.items():
        for w, f in brute_force_words([c for _, c in sorted(recs)], 3, 2, 1.0, 0.1).items():
            want[w] = want.get(w, 0) + f
    assert {r.word: r.freq for r in wd.lexicon.collect()} == want


def test_invariant_to_partitioning_and_order(spark):
    texts = random_texts(11, 30)
    df = corpus(spark, texts)
    p = WordParams(max_len=3, min_count=2, min_cohesion=1.0, min_freedom=0.1, block_bytes=40)
    base = {r.word: r.freq for r in WordDiscovery(df, ["doc_id"], p).lexicon.collect()}
    shuffled = df.repartition(5).orderBy(F.rand(3))
    other = {r.word: r.freq for r in WordDiscovery(shuffled, ["doc_id"], p, n_buckets=3).lexicon.collect()}
    assert base == other


def test_single_characters_sum_to_text_length(spark):
    texts = random_texts(5, 10)
    wd = WordDiscovery(corpus(spark, texts), ["doc_id"], WordParams(max_len=3, min_count=1, block_bytes=20))
    per_block = {r.block_id: r.n for r in wd.counts.where(F.length("gram") == 1).groupBy("block_id").agg(F.sum("freq").alias("n")).collect()}
    sizes = {r.block_id: r.n for r in wd.pieces.groupBy("block_id").agg(F.sum(F.col("n_chars") * F.col("block_copies")).alias("n")).collect()}
    assert per_block == {b: n for b, n in sizes.items() if n > 0}


def test_entropy_bounds_and_monotone_thresholds(spark):
    texts = random_texts(9, 25)
    p = WordParams(max_len=3, min_count=2, min_cohesion=1.0, min_freedom=0.1, block_bytes=50)
    wd = WordDiscovery(corpus(spark, texts), ["doc_id"], p)
    for r in wd.entropies.collect():
        import math

        for h in (r.left_entropy, r.right_entropy):
            assert 0.0 <= h <= math.log(r.freq) + 1e-12
    base = set(r.word for r in wd.lexicon.collect())
    for change in ({"min_count": 3}, {"min_cohesion": 1.5}, {"min_freedom": 0.5}):
        stricter = set(r.word for r in WordDiscovery(corpus(spark, texts), ["doc_id"], p.with_(**change)).lexicon.collect())
        assert stricter <= base


def test_one_block_equals_whole_corpus(spark):
    texts = random_texts(13, 15)
    p = WordParams(max_len=3, min_count=2, min_cohesion=1.0, min_freedom=0.1)
    a = {r.word: r.freq for r in WordDiscovery(corpus(spark, texts), ["doc_id"], p).lexicon.collect()}
    b = {r.word: r.freq for r in WordDiscovery(corpus(spark, texts), ["doc_id"], p.with_(block_bytes=9), whole_corpus=True).lexicon.collect()}
    assert a == b
