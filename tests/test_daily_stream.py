"""The daily stream over several runs, a repeated batch and empty input. All ads here are invented."""

import datetime as dt

from pyspark.sql import functions as F

from lexiforge.params import WordParams
from lexiforge.streaming.daily_words import DailyWords, day_lexicons, late_condition, run_stream_daily_words

LOW = WordParams(max_len=3, min_count=2, min_cohesion=4, min_freedom=0.5)
KIND = "post_id long, fetched_at timestamp, posted_at timestamp, body string"
START = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)


def fetches(spark, day):
    """Ads of the day, one of the day before and a late one."""
    fetched = START + dt.timedelta(days=day)
    texts = ["吃葡", "萄不吐葡萄皮", "不吃葡萄倒吐葡萄皮"]
    rows = [(day * 10 + i, fetched, fetched - dt.timedelta(hours=1), t) for i, t in enumerate(texts)]
    rows += [(day * 10 + 5, fetched, fetched - dt.timedelta(hours=30), "葡萄吐葡萄"), (day * 10 + 6, fetched, fetched - dt.timedelta(hours=49), "皮皮皮皮")]
    return spark.createDataFrame(rows, KIND).coalesce(1)


def test_days_stay_open_between_runs(spark, tmp_path):
    source, out = str(tmp_path / "fetches"), str(tmp_path / "out")
    run = lambda: {tuple(r) for r in run_stream_daily_words(spark, source, out, str(tmp_path / "checkpoint"), LOW).collect()}
    job = DailyWords(spark, out, LOW, 48, 24)
    for days in (range(4), range(4, 6)):
        for day in days:
            fetches(spark, day).write.mode("append").parquet(source)
        seen = spark.read.parquet(source)
        on_time = seen.where(~late_condition(48)).withColumn("day", F.to_date("posted_at"))
        want = {tuple(r) for r in day_lexicons(on_time, LOW).collect()}
        assert want and run() == want
        # A day is final once no fetch within 48 hours, or up to a day out of order, can be missing.
        last = (START + dt.timedelta(days=days[-1] - 4)).date()
        assert {tuple(r) for r in job.result().collect()} == {r for r in want if r[0] < last}
        assert spark.read.parquet(f"{out}/quarantine").count() == days[-1] + 1
    again = job.state.load({})
    job.process(fetches(spark, 5), again["batch"])
    assert job.state.load({}) == again and spark.read.parquet(f"{out}/quarantine").count() == 6


def test_no_fetches(spark, tmp_path):
    spark.createDataFrame([], KIND).write.parquet(str(tmp_path / "fetches"))
    rows = run_stream_daily_words(spark, str(tmp_path / "fetches"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), LOW)
    assert rows.columns == ["day", "word", "freq"] and rows.count() == 0
