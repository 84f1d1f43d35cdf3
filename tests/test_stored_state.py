"""Runs don't see each other's intermediate tables, and a stopped commit doesn't block the next."""

from lexiforge.operators.discovery import WordDiscovery
from lexiforge.params import WordParams

LOW = WordParams(max_len=3, min_count=2, min_cohesion=4, min_freedom=0.5)
GRAPES = ["吃葡", "萄不吐葡萄皮，", "不吃葡萄倒吐葡萄皮！"]


def lexicon(spark, path):
    corpus = spark.read.parquet(path)
    return {r.word: r.freq for r in WordDiscovery(corpus, ["doc_id"], LOW).lexicon.collect()}


def test_new_input_files_give_a_new_answer(spark, tmp_path):
    path = str(tmp_path / "corpus")
    rows = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows(GRAPES).write.parquet(path)
    assert lexicon(spark, path) == {"葡萄": 4, "吃葡萄": 2}
    rows([t.replace("葡萄", "苹果") for t in ["", *GRAPES]]).write.mode("overwrite").parquet(path)
    assert "葡萄" not in lexicon(spark, path)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
