"""The stored lexicon: late fetches, restarts and versions. All ad texts are invented."""

from __future__ import annotations

import datetime as dt

from lexiforge.params import WordParams
from lexiforge.plans.incremental import compare_versions, read_lexicon, update_lexicon

LOW = WordParams(max_len=3, min_count=2, min_cohesion=4, min_freedom=0.5)
GRAPES = ["吃葡", "萄不吐葡萄皮，", "不吃葡萄倒吐葡萄皮！"]
FIRST, SECOND, THIRD = (dt.date(2024, 1, day) for day in (1, 2, 3))


def fetches(spark, *batches):
    rows = [(day.day * 100 + i, dt.datetime(day.year, day.month, day.day, 12, i, tzinfo=dt.timezone.utc), t) for day, texts in batches for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id long, fetched_at timestamp, body string")


def words(frame):
    return {r.word: r.freq for r in frame.collect()}


def test_versions_and_late_fetches(spark, tmp_path):
    root = str(tmp_path / "store")
    apples = [t.replace("葡萄", "苹果") for t in ["", *GRAPES]]
    assert words(read_lexicon(spark, root)) == {}
    one = fetches(spark, (FIRST, GRAPES), (SECOND, ["短"]))
    update_lexicon(spark, root, one, LOW, max_batches=1)
    assert set(update_lexicon(spark, root, one, LOW)) == {"2024-01-01", "2024-01-02"}
    first = {"葡萄": 4, "吃葡萄": 2}
    assert words(read_lexicon(spark, root)) == first
    # The second date gets more rows after it was merged, and a third one begins.
    more = fetches(spark, (FIRST, GRAPES), (SECOND, ["短", *GRAPES]), (THIRD, apples))
    state = update_lexicon(spark, root, more, LOW)
    assert update_lexicon(spark, root, more, LOW) == state
    second = words(read_lexicon(spark, root, SECOND))
    assert words(read_lexicon(spark, root, FIRST)) == first and second["葡萄"] == 8
    assert "苹果" not in second and "苹果" in words(read_lexicon(spark, root))
    changes = {r.word: (r.change, r.old_freq, r.new_freq) for r in compare_versions(spark, root, FIRST, THIRD).collect()}
    assert changes["葡萄"] == ("changed", 4, 8) and changes["苹果"][:2] == ("gained", None)
    back = {r.word: (r.change, r.new_freq, r.old_freq) for r in compare_versions(spark, root, THIRD, FIRST).collect()}
    assert back == {w: (c.replace("gained", "lost"), o, n) for w, (c, o, n) in changes.items()}
    assert compare_versions(spark, root, SECOND, SECOND).collect() == []
    assert {r.change for r in compare_versions(spark, root, dt.date(2020, 1, 1), FIRST).collect()} == {"gained"}
