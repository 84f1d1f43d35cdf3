"""Remove word sequences that occur earlier in the corpus.

Super-k-mer partitioning: consecutive windows that share a minimiser (the
gram of words with the smallest hash) travel as one packed string to the
minimiser's bucket. There every word gets an exact code, windows become rows
of codes, and sorting those rows finds the equal ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.llm import windows as W
from lexiforge.llm.arrays import SPARE, classes, eights, flat_text, maybe_repeated, mix, ranges, word_bounds, word_hashes

#: Words in a minimiser. Longer ones are rarer, so that no bucket gets a large share.
GRAM = 4

#: Text for each bucket, on average.
BUCKET_BYTES = 3 << 20


def remove_repeated_windows(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each word covered by a window of words that also starts earlier.

    Earlier means in a text with a smaller id, or in the same text at an
    earlier word. Windows are judged on the texts as they come in. Words are
    runs of bytes other than ASCII white space; the words that stay are joined
    by one space. Columns n_words and n_removed are added (or replace columns
    of those names); all others pass through.

    A null text has no words and gives an empty text. A null id counts as the
    smallest. Equal rows are judged alike. Rows with one id but different texts
    share their spans. An empty table gives an empty table.
    """
    texts = W.keyed(docs, id_column, text_column)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    pack = W.deal(lambda batch: _runs(batch, window, buckets), buckets, window, within=True)
    found = W.repeats(lambda *runs: _repeated(*runs, window))
    spans = texts.mapInArrow(pack, W.RUNS).groupBy("bucket").applyInArrow(found, W.SPANS)
    return W.rewritten(docs, spans, id_column, text_column, _cut, ["n_words", "n_removed"])


def _spaced(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, and the offsets of the words there."""
    inside = np.zeros(len(flat) - SPARE + 1, np.int8)
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths + 1, out=offsets[1:])
    out = np.full(offsets[-1], 32, np.uint8)
    to = np.ones(offsets[-1], bool)
    to[offsets[1:] - 1] = False
    inside[starts] += 1
    inside[ends] -= 1
    out[to] = flat[:-SPARE][np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    return out, offsets


def _runs(batch: pa.RecordBatch, window: int, buckets: int) -> W.Dealt:
    flat, offsets = flat_text(batch.column("text"))
    starts, ends, first = word_bounds(flat, offsets)
    hashes = word_hashes(flat, starts, ends)
    gram = min(GRAM, window)
    grams = hashes[: len(hashes) - gram + 1].copy()
    for k in range(1, gram):
        grams = mix(grams) ^ hashes[k : len(hashes) - gram + 1 + k]
    runs = W.anchored_runs(grams := mix(grams), window, gram, first)
    words, at = _spaced(flat, starts, ends)
    words = words.tobytes()
    texts = [words[a:b] for a, b in zip(at[runs.first].tolist(), at[runs.first + runs.windows + window - 1].tolist())]
    text = np.searchsorted(first, runs.first, side="right") - 1
    ids = batch.column("id").to_numpy()[text]
    to = (grams[runs.anchor] % np.uint64(buckets)).astype(np.int64)
    return W.Dealt(ids, runs.first - first[text], runs.windows, texts, to)


def _repeated(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, flat: np.ndarray, window: int) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(flat[:-SPARE] == 32) + 1
    codes, distinct = _codes(flat, np.append(0, ends))
    sizes = counts + window - 1
    places = ranges(np.cumsum(sizes) - sizes, counts)
    ids, starts = np.repeat(ids, counts), ranges(starts, counts)
    bits = max(1, (distinct - 1).bit_length())
    columns, prints = [], np.zeros(len(codes) - window + 1, np.uint64)
    for first in range(0, window, 64 // bits):
        column = np.zeros(len(prints), np.uint64)
        for k in range(first, min(window, first + 64 // bits)):
            column = (column << np.uint64(bits)) | codes[k : k + len(prints)]
        columns.append(column)
        prints = mix(prints ^ column)
    some = np.flatnonzero(maybe_repeated(prints[places]))
    ids, starts, places = ids[some], starts[some], places[some]
    again = W.later(ids, starts, classes([c[places] for c in columns]), within=True)
    return W.merged(ids[again], starts[again], starts[again] + window)


def _codes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for each word, equal for equal words only, and how many there are."""
    lengths = np.diff(offsets).astype(np.uint64)
    short = lengths < 8  # fits into a number together with its length
    unused = np.where(short, np.uint64(64) - np.uint64(8) * lengths, np.uint64(0))
    keys = ((eights(flat)[offsets[:-1]] << unused) >> unused) | (lengths << np.uint64(56))
    long = np.flatnonzero(~short)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
    keys[long] = texts.take(pa.array(long)).dictionary_encode().indices.to_numpy().astype(np.uint64) | np.uint64(255 << 56)
    codes, words = pd.factorize(keys)
    return codes.astype(np.uint64), len(words)


def _cut(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    flat, offsets = flat_text(texts)
    starts, ends, first = word_bounds(flat, offsets)
    gone = W.covered(spans, first)
    kept = np.flatnonzero(~gone)
    words, at = _spaced(flat, starts[kept], ends[kept])
    bounds = at[np.searchsorted(kept, first)]
    stays = np.ones(len(words), bool)
    stays[bounds[1:][np.diff(bounds) > 0] - 1] = False  # no space after a text's last word
    bounds -= np.append(0, np.cumsum(np.diff(bounds) > 0))
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(words[stays]))
    removed = np.append(0, np.cumsum(gone))[first]
    return [joined.cast(pa.string()), pa.array(np.diff(first)), pa.array(np.diff(removed))]
