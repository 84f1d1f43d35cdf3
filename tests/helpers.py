"""Shared test helpers: small corpora and result normalisation."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import product

from pyspark.sql import DataFrame, SparkSession


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def brute_force_words(texts: list[str], max_len: int, min_count: int, min_cohesion: float, min_freedom: float) -> dict[str, int]:
    """The word test written out directly on one text."""
    t = "".join(texts)
    n = len(t)
    freq: Counter = Counter(t[i : i + k] for k in range(1, max_len + 1) for i in range(0, n - k + 1))
    words = {}
    for w, f in freq.items():
        if len(w) < 2 or f < min_count:
            continue
        coh = min(f * n / (freq[w[:i]] * freq[w[i:]]) for i in range(1, len(w)))
        if coh < min_cohesion:
            continue
        left: Counter = Counter()
        right: Counter = Counter()
        for i in range(n - len(w) + 1):
            if t[i : i + len(w)] == w:
                left[t[i - 1] if i > 0 else None] += 1
                right[t[i + len(w)] if i + len(w) < n else None] += 1
        h = [sum((m / f) * math.log(f / m) for m in side.values()) for side in (left, right)]
        if min(h) > min_freedom:
            words[w] = f
    return words


def all_strings(alphabet: str, max_len: int):
    for k in range(1, max_len + 1):
        for p in product(alphabet, repeat=k):
            yield "".join(p)
