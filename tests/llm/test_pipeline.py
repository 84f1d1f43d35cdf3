"""The corpus pipeline from end to end, and what its classifier learns from. All texts are invented."""

import random

import numpy as np
import pytest

import corpus_pipeline
from lexiforge.llm import line_crf


def prose(rng, n=60):
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."


def test_learns_from_the_end_of_long_texts(spark):
    rng = random.Random(1)
    good = "\n".join("A plain line of text, as people write it." for _ in range(500))
    rows = [(i, good + "\n" + ("\n".join("$$ {} ## || %% @@ !!" for _ in range(500)) if i % 2 else good), (i + 1) % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model, usual = line_crf.learn(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in line_crf.classify(docs, model, usual).collect()}
    assert min(scores[i] for i in range(0, 40, 2)) > max(scores[i] for i in range(1, 40, 2))


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, labels, benchmark):
        for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", benchmark, "item_id long, text string"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_decision_takes_effect(spark, folder):
    rng = random.Random(2)
    texts = [prose(rng) for _ in range(40)]
    question = "Which of the seven harbours did the old captain choose for his last voyage home?"
    passage = prose(rng, 30)
    texts += [texts[0], texts[1][:-1] + " end.", texts[2] + "\n" + question, "\n".join([prose(rng), passage]), "\n".join([prose(rng), passage]), None, ""]
    junk = ["$$ ## || " * 60] * 3
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts + junk)]
    labels = [(i, 1, 0) for i in range(30)] + [(len(texts) + i, 0, 0) for i in range(3)]
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder(docs, labels, [(1, question)])).collect()}
    assert set(range(40)) - {2} <= set(kept)  # clean documents stay
    assert not {40, 41, 42} & set(kept)  # a copy, a near copy and a leak
    assert not {len(texts) + i for i in range(3)} & set(kept)
    assert passage in kept[43].text and passage not in kept[44].text
    assert all(0 <= r.taken <= 2 * r.size for r in kept.values()) and np.sum([r.taken for r in kept.values()]) > 0


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).collect() == []
