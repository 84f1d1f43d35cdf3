"""Repeated strings and word windows against direct searches, on small invented texts."""

import hashlib
import random
import re

from lexiforge.llm.substring_dedup import remove_repeated_windows
from lexiforge.llm.suffix_dedup import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    pick = random.Random(1)
    parts = ["a", "b ", "cé ", "\n", "x\xa0 ", "longlonglongword"]
    rows = [(k, "".join(pick.choice(parts) for _ in range(pick.choice([3, 40, 300])))) for k in range(40)]
    return [*rows, (50, None), (51, ""), (52, rows[10][1]), (53, "a " * 90), (54, "  b" * 3)]


def test_strings(spark):
    rows, length = texts(), 12
    seen, want = {}, {}
    for key, text in rows:
        text = (text or "").encode()
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen.setdefault(text[k : k + length], key) < key:
                gone[k : k + length] = b"1" * length
        spans = len(re.findall(b"1+", bytes(gone)))
        want[key] = (len(text), gone.count(b"1"), spans, bytes(b for b, g in zip(text, gone) if not g))
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_removed int")
    got = remove_repeated_strings(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in got} == want


def test_windows(spark):
    rows, window = texts(), 6
    seen, want = set(), {}
    for key, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            found = tuple(words[k : k + window])
            if found in seen:
                gone[k : k + window] = [True] * window
            seen.add(found)
        want[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(empty).count() == 0
    assert remove_repeated_windows(empty).count() == 0
    text = hashlib.sha256(b"x").hexdigest()
    twice = spark.createDataFrame([(None, text), (3, text), (3, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_strings(twice).collect())
    assert got == [(0, 0), (3, 64), (3, 64)]
