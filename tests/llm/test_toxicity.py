"""Toxicity scores on invented texts; the insults are made up for the test or mild."""

import random

from pyspark.sql import functions as F

from lexiforge.llm import toxicity
from lexiforge.llm.toxicity import ToxicityModel, fold, folded

MODEL = ToxicityModel({fold("idiot"): 7.0, fold("trash"): 6.0, fold("loser"): 6.0}, frozenset({fold("trash can"), fold("the trash")}))


def scores(spark, texts, model=MODEL):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in toxicity.score(docs, model).orderBy("doc_id").collect()]


def test_lookalikes_fold(spark):
    texts = ["1d10t!", "іdіоt", "ＩＤＩＯＴ", "an IDIOT's", "idiot!! no", None, " \n", "Écoute"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(folded(F.col("t")).alias("t"))
    assert [r.t.strip() for r in rows.collect()] == ["idiot", "idiot", "idiot", "an idiot s", "idiot no", "", "", "écoute"]


def test_weight_length_and_exceptions(spark):
    calm, short, long, inflected, disguised, harmless, both, inside = scores(
        spark,
        ["a calm text", "you idiot", "you idiot " + "and so on " * 200, "you idiots", "you 1D10T", "near the trash can.", "the trash can, idiot", "vidiot"],
    )
    assert short == inflected == disguised > long > calm
    assert harmless < short and both > harmless
    assert inside == scores(spark, ["other"])[0]


def test_odd_rows(spark):
    null, empty, blank, huge = scores(spark, [None, "", " \t\n", "word " * 300_000 + "idiot"])
    assert null == empty == blank < 0.5 and 0 <= huge < 0.5
    docs = spark.createDataFrame([(1, "idiot", 9.0, "x")] * 3, "doc_id long, text string, score double, words string")
    got = toxicity.score(docs, MODEL).collect()
    assert len(got) == 3 and {(r.doc_id, r.words) for r in got} == {(1, "x")} and got[0].score < 1
    assert toxicity.score(docs.limit(0), MODEL).collect() == []


def sample(seed, n):
    rng = random.Random(seed)
    plain = ["".join(rng.choice("abdefgmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words, toxic = [rng.choice(plain) for _ in range(rng.randint(15, 60))], i % 5 == 0
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgul", "vexnak"]) + rng.choice(["", "s", "ing"]))
        if i % 7 == 1:
            words[5:5] = ["zorgul", "plant"]  # harmless in this phrase
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_learns_entries_and_exceptions(spark):
    rows = sample(3, 600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    assert any(fold("vexnak").startswith(start) for start in model.lexicon)
    assert fold("zorgul plant") in model.exceptions
    held_out = toxicity.score(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held_out) >= 0.97 * len(held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 0)], [(2, 1)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert not model.lexicon and all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
