"""What the plans must hold to on large corpora: results don't depend on how blocks are dealt, and raw occurrences stay in their task."""

from __future__ import annotations

import re

import pytest

from lexiforge.operators import discovery
from lexiforge.operators.discovery import WordDiscovery
from lexiforge.params import WordParams
from lexiforge.session import tune
from tests.helpers import brute_force_words, corpus
from tests.test_properties import random_texts


@pytest.mark.parametrize("min_cohesion", [1.5, 3.0, 5.0])
@pytest.mark.parametrize("whole", [False, True])
def test_common_ends_are_ruled_out_exactly(spark, min_cohesion, whole):
    # Few characters, so that several are too common to begin or end a word.
    texts = [t + "xyz"[i % 3] + "qrq"[: i % 4] for i, t in enumerate(random_texts(21, 60))]
    p = WordParams(max_len=4, min_count=2, min_cohesion=min_cohesion, min_freedom=0.1)
    want = brute_force_words([re.sub("[, ]", "", t) for t in texts], 4, 2, min_cohesion, 0.1)
    run = WordDiscovery(corpus(spark, texts), ["doc_id"], p.with_(block_bytes=40) if whole else p, whole_corpus=whole)
    assert {r.word: r.freq for r in run.lexicon.collect()} == want and want


@pytest.mark.parametrize("most", [3, 20_000])
def test_more_blocks_than_partitions(spark, monkeypatch, most):
    texts = random_texts(8, 400)
    p = WordParams(max_len=3, min_count=2, min_cohesion=1.0, min_freedom=0.1, block_bytes=12)
    want = {r.word: r.freq for r in WordDiscovery(corpus(spark, texts), ["doc_id"], p).lexicon.collect()}
    monkeypatch.setattr(discovery, "BLOCKS_PER_TASK", 4)
    monkeypatch.setattr(discovery, "MAX_PARTITIONS", most)
    run = WordDiscovery(corpus(spark, texts), ["doc_id"], p)
    assert run.n_blocks > 4 * 8 and run.join_hint == ("merge" if most == 3 else "shuffle_hash")
    assert run.n_partitions == (8 if most == 3 else -(-run.n_blocks // 4))
    assert {r.word: r.freq for r in run.lexicon.collect()} == want


def moved_raw(frame) -> list[str]:
    """Exchanges that cut n-grams pass through before anything has counted them."""
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]
    found = []
    for i, line in enumerate(lines):
        below = None
        for j in range(i + 1, len(lines)) if "Exchange" in line else ():
            if depth[j] <= depth[i]:
                break
            if below is not None and depth[j] > below:
                continue
            below = depth[j] if re.search("HashAggregate|SortAggregate|Exchange", lines[j]) else None
            if "explode(sequence(2" in lines[j]:
                found.append(line)
    return found


def test_no_raw_occurrence_leaves_its_tile(spark):
    tune(spark).conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = WordParams(max_len=4, min_count=2, min_cohesion=1.0, min_freedom=0.2, block_bytes=20)
        run = WordDiscovery(corpus(spark, random_texts(4, 40)), ["doc_id"], p, whole_corpus=True)
        assert moved_raw(run.occurrences().repartition(3, "gram"))  # the check sees such a shuffle
        assert not moved_raw(run.entropies) and not moved_raw(run.frequent)
        one = WordDiscovery(corpus(spark, random_texts(4, 40)), ["doc_id"], p.with_(block_bytes=4_000_000))
        assert {tuple(r) for r in run.lexicon.collect()} == {tuple(r) for r in one.lexicon.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
