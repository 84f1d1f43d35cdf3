"""Hand-worked cases of cleaning, blocking and every score."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lexiforge.functions.text import clean_col
from lexiforge.operators.discovery import WordDiscovery
from lexiforge.operators.lexicon import rank_words, top_words
from lexiforge.params import WordParams
from tests.helpers import corpus

# Three records; the first 葡萄 spans the first two on purpose.
GRAPES = ["吃葡", "萄不吐葡萄皮，", "不吃葡萄倒吐葡萄皮！"]
SMALL = WordParams(max_len=3, min_count=2, min_cohesion=4, min_freedom=0.5)


def lexicon(wd):
    return {r.word: r.freq for r in wd.lexicon.collect()}


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("解放J6，车况好!", "解放J6车况好"),
        ("9.6米高栏", "96米高栏"),
        ("8.25-16", "82516"),
        ("万元\\n位置", "万元n位置"),
        ("万元\n位置", "万元位置"),
        ("Été ñ ß", "t"),
        ("ＡＢ１２", ""),
        ("䷿一龥龦\U00020000", "一龥"),
        ("", ""),
        (None, ""),
    ],
)
def test_cleaning(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "t string").select(clean_col("t").alias("c")).collect()[0].c
    assert got == expected


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([("a,b.c 葡萄😀Ｘ",)], "t string").select(clean_col("t").alias("c"))
    once = df.collect()[0].c
    twice = df.select(clean_col("c").alias("c")).collect()[0].c
    assert once == twice == "abc葡萄"


def test_scores_of_one_block(spark):
    wd = WordDiscovery(corpus(spark, GRAPES), ["doc_id"], SMALL, copies_possible=False)
    singles = {r.gram: r.freq for r in wd.frequent.where(F.length("gram") == 1).collect()}
    assert singles == {"葡": 4, "萄": 4, "吃": 2, "吐": 2, "不": 2, "皮": 2}
    scores = {r.gram: r for r in wd.freedom.collect()}
    assert set(scores) == {"葡萄", "吃葡萄", "吃葡", "吐葡", "萄皮", "吐葡萄", "葡萄皮"}
    for r in scores.values():
        assert r.cohesion == pytest.approx(4.25)
    assert scores["葡萄"].left_entropy == pytest.approx(math.log(2))
    assert scores["葡萄"].right_entropy == pytest.approx(1.039721, abs=1e-6)
    assert scores["吃葡萄"].left_entropy == pytest.approx(0.693147, abs=1e-6)
    assert scores["吃葡"].right_entropy == 0.0
    assert lexicon(wd) == {"葡萄": 4, "吃葡萄": 2}


@pytest.mark.parametrize(
    "change,words",
    [
        ({"min_count": 4}, {"葡萄"}),
        ({"min_count": 5}, set()),
        ({"min_cohesion": 4.25}, {"葡萄", "吃葡萄"}),
        ({"min_cohesion": 4.26}, set()),
        ({"min_freedom": 0.0}, {"葡萄", "吃葡萄"}),
    ],
)
def test_threshold_edges(spark, change, words):
    wd = WordDiscovery(corpus(spark, GRAPES), ["doc_id"], SMALL.with_(**change), copies_possible=False)
    assert set(lexicon(wd)) == words


def test_merge_undercounts_and_whole_corpus(spark):
    text = "".join(GRAPES)
    df = corpus(spark, [text, text, "买葡萄了"])
    p = SMALL.with_(block_bytes=len(text.encode()) + 2)
    blocked = WordDiscovery(df, ["doc_id"], p, copies_possible=False)
    assert blocked.pieces.select("block_id").distinct().count() == 3
    assert lexicon(blocked) == {"葡萄": 8, "吃葡萄": 4}
    whole = WordDiscovery(df, ["doc_id"], p, whole_corpus=True, copies_possible=False)
    assert lexicon(whole) == {"葡萄": 9, "吃葡萄": 4}


def test_thinly_spread_words(spark):
    df = corpus(spark, ["吃葡萄不", "吐葡萄皮", "吃葡萄倒", "吐葡萄皮"])
    p = SMALL.with_(block_bytes=13)
    assert lexicon(WordDiscovery(df, ["doc_id"], p)) == {}
    whole = WordDiscovery(df, ["doc_id"], p, whole_corpus=True)
    assert lexicon(whole) == {"葡萄": 4, "吃葡萄": 2}
    coh = {r.gram: r.cohesion for r in whole.cohesion.collect()}
    assert coh["葡萄"] == pytest.approx(4.0) and coh["吃葡萄"] == pytest.approx(4.0)


def test_edges_are_never_padded(spark):
    wd = WordDiscovery(corpus(spark, ["xy"]), ["doc_id"], WordParams(max_len=2, min_count=1), copies_possible=False)
    assert {r.gram: r.freq for r in wd.counts.collect()} == {"x": 1, "y": 1, "xy": 1}


def test_overlaps_count(spark):
    wd = WordDiscovery(corpus(spark, ["急急急急"]), ["doc_id"], WordParams(max_len=3, min_count=1), copies_possible=False)
    assert {r.gram: r.freq for r in wd.counts.collect()} == {"急": 4, "急急": 3, "急急急": 2}


def test_cohesion_plain_ratio(spark):
    # N = 10,000 with 百 4, 姓 2 and 百姓 1 gives 1,250.
    text = "百姓" + "百百百" + "x" + "姓" + "x" * 9993
    wd = WordDiscovery(corpus(spark, [text]), ["doc_id"], WordParams(max_len=2, min_count=1), copies_possible=False)
    coh = {r.gram: r.cohesion for r in wd.cohesion.collect()}
    assert coh["百姓"] == pytest.approx(1250.0)


@pytest.mark.parametrize("texts", [[], ["，。！"], ["a"], [None, ""]])
def test_empty_lexicons(spark, texts):
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    wd = WordDiscovery(df, ["doc_id"], WordParams())
    out = wd.lexicon
    assert out.collect() == []
    assert out.columns == ["word", "freq"]


def test_ranking_ties(spark):
    lex = spark.createDataFrame([("b", 5), ("A", 5), ("c", 9)], "word string, freq long")
    assert [(r.rank, r.word) for r in rank_words(lex).orderBy("rank").collect()] == [(1, "c"), (2, "A"), (3, "b")]
    assert [(r.rank, r.word, r.freq) for r in top_words(lex, 2).collect()] == [(1, "c", 9), (2, "A", 5)]


def test_blocking_rule(spark):
    # Four 9-byte records (8 bytes + 1) with block_bytes 25: total 40, width 20.
    df = corpus(spark, ["abcdefgh"] * 4)
    wd = WordDiscovery(df, ["doc_id"], WordParams(block_bytes=25), copies_possible=False)
    got = sorted((r.doc_id, r.block_id, r.n_blocks) for r in wd.pieces.collect())
    assert got == [(1, 0, 2), (2, 0, 2), (3, 1, 2), (4, 1, 2)]


def test_copies_split_across_blocks(spark):
    # Ten identical rows share one key; each copy is its own record.
    df = spark.createDataFrame([(7, "abcdefgh")] * 10, "doc_id long, text string")
    wd = WordDiscovery(df, ["doc_id"], WordParams(block_bytes=25))
    rows = wd.pieces.select("block_id", "block_copies", "first_copy").orderBy("block_id").collect()
    # total 90 bytes, 4 blocks of width 23: copies start at 0, 9, ..., 81,
    # so blocks 0..3 take copies 0-2, 3-5, 6-7 and 8-9.
    assert [(r.block_id, r.block_copies, r.first_copy) for r in rows] == [(0, 3, 0), (1, 3, 3), (2, 2, 6), (3, 2, 8)]


def test_params_are_checked():
    with pytest.raises(ValueError):
        WordParams(max_len=1)
    with pytest.raises(ValueError):
        WordParams(min_count=0)
    with pytest.raises(ValueError):
        WordParams(block_bytes=0)
