"""Near copies, benchmark leaks, rules, mixes and line labels on small invented rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lexiforge.llm import line_crf
from lexiforge.llm.decontamination import find_leaks
from lexiforge.llm.ngram_join import link_documents
from lexiforge.llm.quality_rules import judge
from lexiforge.llm.source_mix import apportion, mix


def test_near_copies_equal_a_direct_search(spark):
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdef") for _ in range(4)) for _ in range(300)]
    bases = [[pick.choice(words) for _ in range(n)] for n in (3, 5, 6, 40, 150, 500)]
    rows = [(0, None), (1, " "), (2, "A"), (3, "a"), (4, "a b c d e"), (5, "a b c d")]
    for k in range(120):
        text = list(pick.choice(bases))
        for _ in range(int(len(text) * pick.choice([0, 0.01, 0.03, 0.05]))):
            text[pick.randrange(len(text))] = pick.choice(words)
        rows.append((10 + k, " ".join(text + (bases[3] if pick.random() < 0.3 else []))))
    sets, index, root = {}, defaultdict(list), {k: k for k, _ in rows}

    def find(k):
        return k if root[k] == k else find(root[k])

    for key, text in rows:
        split = (text or "").lower().split()
        sets[key] = {tuple(split[k : k + 5]) for k in range(max(1, len(split) - 4))} if split else set()
        for other, n in Counter(o for g in sets[key] for o in index[g]).items():
            if 100 * n >= 75 * len(sets[key] | sets[other]):
                low, high = sorted((find(key), find(other)))
                root[high] = low
        for gram in sets[key]:
            index[gram].append(key)
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), find(k)) for k in sets}


def test_leaks_with_other_numbers(spark):
    item = "A train leaves Boston at 7 with 30 km to go and 30 riders on board, when does it get to Denver?"
    benchmark = spark.createDataFrame([(1, item), (2, "short one"), (3, None)], "item_id long, text string")
    changed = "Intro. A train leaves Berlin at 9 with {} miles to go and {} riders on board, when does it get to Munich?"
    docs = [(1, changed.format(55, 55)), (2, changed.format(55, 56)), (3, None), (4, ""), (5, "so " + item), (6, "nothing here of that kind at all I would say")]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in got} == {(1, 1, True), (5, 1, False)}


def test_leaks_are_judged_by_occurrence(spark):
    """Made-up exercise sheets: versions of one question side by side, and a chance likeness far from a true match."""
    item = "A train leaves Boston at 7 with 30 km to go and 31 riders on board, when does it get to Denver?"
    version = "A train leaves {} at {} with {} miles to go and {} riders on board, when does it get to {}?"
    first, second = version.format("Berlin", 9, 55, 56, "Munich"), version.format("Rome", 8, 12, 13, "Turin")
    longer = version.format("New York", 9, 55, 56, "Munich")
    stray = "They had 80 miles to go and 90 riders on board, when " + "it rained " * 200
    docs = [(1, first + " " + second), (2, stray + first), (3, longer + " " + second)]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.reparameterised) for r in got} == {(1, True), (2, True), (3, True)}
    same = "A train leaves Boston at 7 with 30 km to go and 30 riders on board, when does it get to Denver?"
    got = find_leaks(spark.createDataFrame([(1, first), (2, first + " " + second)], "doc_id long, text string"), spark.createDataFrame([(1, same)], "item_id long, text string"))
    assert got.count() == 0  # 30 became two values within each version


def test_items_without_a_window_are_found_unchanged(spark):
    """Made-up documents around short questions, rows of numbers, and questions in scripts without spaces."""
    items = ["Who wrote the novel War and Peace?", "What is 17 * 24 + 36?", "Add 3 5 8 13 21 34 55 89 144 now", "\u4ece\u5317\u4eac\u5230\u4e0a\u6d77\u6709\u591a\u5c11\u516c\u91cc\uff1f", "\u8c01\u5199\u7684\uff1f", "", "?"]
    docs = [f"Well, so: {item} That was it." for item in items[:3]] + [f"\u8bf7\u95ee{item}\u8c22\u8c22" for item in items[3:5]]
    docs += ["Who wrote the novel War or Peace?", "What is 17 * 24 + 37?", "Add 3 5 8 14 21 34 56 89 144 now", "", "What is 17 * 24", "+ 36?"]
    table = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string").coalesce(1)
    got = find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.reparameterised) for r in got) == [(k, k, False) for k in range(5)]


def test_rule_inputs(spark):
    docs = [(1, None), (2, ""), (3, "a b " * 40), (4, "a\x0bb c\r\nd#\n \nd\nd")]
    got = judge(spark.createDataFrame([(*r, None, "s") for r in docs], "doc_id long, text string, lang string, source string"), F.col("n_words") < 20).collect()
    inputs = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got}
    assert inputs == {1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (80, 80, 0, 0, 80), 4: (6, 7, 1, 1, 0)}
    assert {r.doc_id for r in got if r.kept} <= {3}


def test_notice_on_every_second_line_goes(spark):
    """Made-up texts of sixty lines; in the last, half of the lines are one notice."""
    line = lambda k, n: " ".join(f"w{k}x{n}y{i}" for i in range(7))
    texts = ["\n".join(line(k, n) for n in range(60)) for k in range(60)]
    texts.append("\n".join(line(60, n) if n % 2 else "tonight everyone receives letters quickly" for n in range(60)))
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge(docs, F.col("n_words") < 20).where("not kept").collect()] == [60]


def test_apportionment_gives_the_highest_quotients():
    pick = random.Random(2)
    for _ in range(200):
        votes = np.array([pick.choice([3.0, 5.0, 5.0, 10.0, 17.0]) for _ in range(5)])
        most = np.array([pick.randint(0, 9) for _ in range(5)])
        seats = min(pick.randint(0, 30), int(most.sum()))
        given = [0] * 5
        for _ in range(seats):
            best = max((k for k in range(5) if given[k] < most[k]), key=lambda k: (votes[k] / (2 * given[k] + 1), -k))
            given[best] += 1
        assert list(apportion(votes, seats, most)) == given


def test_mix_is_near_its_targets(spark):
    pick = random.Random(3)
    rows = [(k, pick.choice(["a", "b", "c", None]), pick.randint(0, 400)) for k in range(2000)]
    got = mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), F.col("size")).toPandas()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "max"))
    assert (abs(by.taken - by.target) < 0.02 * by.target).all()
    assert ((got.taken >= 0) & (got.taken <= 2 * got["size"])).all()


def test_small_source_in_a_large_corpus_is_near_its_target(spark):
    small = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("small").alias("source"), F.lit(100).alias("size"))
    large = spark.range(10_000, 11_000).select(F.col("id").alias("doc_id"), F.lit("large").alias("source"), F.lit(5_000_000).alias("size"))
    got = mix(small.union(large), F.col("size")).where("source = 'small'").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).first()
    assert got.target == 2_000_000
    assert abs(got.taken - got.target) < 0.01 * got.target, got


def test_mix_of_many_small_sources_and_of_nothing(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 1500).alias("source"), F.lit(640).alias("size"))
    got = mix(docs, F.col("size")).toPandas().groupby("source").agg(taken=("taken", "sum"), target=("target", "max"))
    assert len(got) == 1500 and (abs(got.taken - got.target) <= 64).all()
    assert mix(docs.limit(0), F.col("size")).count() == 0


def test_line_marginals_equal_all_labellings():
    scores, stay, first = np.array([0.5, -1.0, 2.0, 0.3]), 0.7, np.array([0, 3, 4])
    good, _ = line_crf._marginals(scores, stay, first)
    weight = lambda y: np.exp(sum(s * k for s, k in zip(scores, y)) + stay * sum(a == b for a, b in zip(y, y[1:])))
    ways = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    total = sum(map(weight, ways))
    assert np.allclose(good[:3], [sum(weight(y) for y in ways if y[k]) / total for k in range(3)])
    assert np.isclose(good[3], 1 / (1 + np.exp(-0.3)))


def test_classifier_separates_invented_junk():
    clean, junk = "The cat sat on the mat, and it was warm.\nThen it left.", "BUY!! NOW!! ### $$$ %%%\nWIN!! WIN!! ###"
    model = line_crf.fit(pa.array([clean, junk] * 20), np.array([1, 0] * 20))
    found = line_crf.score(pa.array([clean, junk, None, ""]), model, 0.5)
    assert found[0] > 0.9 > 0.1 > found[1] and list(found[2:]) == [0.5, 0.5]


def test_features_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["One line.\nAnother one!\n\nx", None, "", " \n", "word word 12\n" * 50, "\u4e00\u4e8c ok", "last"])
    whole = line_crf._features(texts)
    for size in (1, 40, 1 << 20):
        monkeypatch.setattr(line_crf, "PIECE_BYTES", size)
        assert all(np.array_equal(a, b) for a, b in zip(whole, line_crf._features_in_pieces(texts), strict=True))
    assert [x.shape for x in line_crf._features_in_pieces(texts[1:4])] == [(0, 1), (0,), (4,)]
