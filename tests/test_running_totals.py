"""Running sums over explicit ranges, also where Spark computes the rows once for each use."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexiforge.operators.lexicon import rank_words
from lexiforge.operators.prefix import running_totals, with_ranges


@pytest.fixture(params=["true", "false"])
def reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield request.param
    spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("n_buckets", [1, 2, 7, 40])
def test_like_a_plain_sum(spark, reuse, n_buckets):
    rng = random.Random(n_buckets)
    # A third of the rows share one leading key, and some keys are null.
    keys = sorted({(rng.choice("ab"), rng.choice([None, 0, 0, *range(20)]), rng.random()) for _ in range(500)}, key=lambda k: (k[0], k[1] is not None, k[1] or 0, k[2]))
    rows = [(*key, rng.randint(0, 9)) for key in keys]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "s string, k int, x double, v long").repartition(5)
    got = {(r.s, r.k, r.x): (r.before_v, r.total_v) for r in running_totals(df, ["k", "x"], {"v": F.col("v")}, ["s"], n_buckets).collect()}
    for scope in "ab":
        total, before = sum(r[3] for r in rows if r[0] == scope), 0
        for s, k, x, v in rows:
            if s == scope:
                assert got[s, k, x] == (before, total)
                before += v


def test_ranges_are_ordered_and_even(spark):
    df = spark.range(20_000).select(F.struct((F.col("id") * 7919 % 20_000).alias("k")).alias("key"))
    sizes = with_ranges(df, "key", 10, "range").groupBy("range").agg(F.count("*").alias("n"), F.min("key.k").alias("lo"), F.max("key.k").alias("hi")).orderBy("range").collect()
    assert [r.range for r in sizes] == list(range(10)) and all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
    assert max(r.n for r in sizes) < 2 * 2_000


def test_ranks_without_shared_exchanges(spark, reuse):
    lexicon = spark.createDataFrame([(f"w{i:03d}", i % 7) for i in range(300)], "word string, freq long").repartition(4)
    got = [(r.word, r.freq) for r in rank_words(lexicon).orderBy("rank").collect()]
    assert got == sorted(((f"w{i:03d}", i % 7) for i in range(300)), key=lambda r: (-r[1], r[0]))


def test_empty(spark):
    assert running_totals(spark.createDataFrame([], "k int"), ["k"], {"n": F.lit(1)}).collect() == []
