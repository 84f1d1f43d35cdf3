"""Remove byte strings that also occur in an earlier document.

A distributed suffix sort. Suffixes are dealt by their leading token, the
eight bytes at their anchor: splitters sampled from the corpus cut the sorted
tokens into ranges of about equal size. Each range sorts its suffixes by
multikey quicksort, to the depth that counts, and compares neighbours.
Splitters fall between different tokens, and equal strings have equal leading
tokens, so no class of equal suffixes crosses a boundary between ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.llm import windows as W
from lexiforge.llm.arrays import SPARE, classes, eights, flat_text, maybe_repeated, mix, ranges, scatter, slices

#: Bytes in a leading token.
TOKEN = 8

#: Text for each range of suffixes, on average.
RANGE_BYTES = 3 << 19

#: Text to sample splitters from. Affects how even the ranges are, not the result.
SAMPLE_BYTES = 16 << 20

#: Splitters at most. Beyond that, ranges are divided by a hash of the token.
SPLITTERS = 4096


def remove_repeated_strings(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each byte covered by a string of length bytes that also starts in a text with a smaller id.

    Texts count as UTF-8 bytes, matches never cross texts, and strings are
    judged on the texts as they come in. What stays is in the text column as
    bytes, since a cut can fall inside a character. Columns n_bytes, n_removed
    and n_spans (unbroken removed stretches) are added or replace columns of
    those names; all others pass through.

    A null text counts as empty. A null id counts as the smallest. Equal rows
    are judged alike and don't remove each other. Rows with one id but
    different texts share their spans. An empty table gives an empty table.
    """
    if length < TOKEN:
        raise ValueError(f"length must be {TOKEN} bytes or more")
    texts = W.keyed(docs, id_column, text_column)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // RANGE_BYTES))
    splitters = _splitters(texts, length, min(count, SPLITTERS), min(1.0, SAMPLE_BYTES / max(total, 1)))
    parts = -(-count // (len(splitters) + 1))
    pack = W.deal(lambda batch: _runs(batch, length, splitters, parts), (len(splitters) + 1) * parts, length, within=False)
    found = W.repeats(lambda *runs: _repeated(*runs, length))
    spans = texts.mapInArrow(pack, W.RUNS).groupBy("bucket").applyInArrow(found, W.SPANS)
    return W.rewritten(docs, spans, id_column, text_column, _cut, ["n_bytes", "n_removed", "n_spans"], "binary")


def _anchors(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[W.Runs, np.ndarray]:
    """Runs of suffixes that share an anchor, and their leading tokens as numbers in byte order."""
    runs = W.anchored_runs(scatter(eights(flat)[:-1]), length, TOKEN, offsets)
    return runs, eights(flat)[runs.anchor].byteswap()


def _splitters(texts: DataFrame, length: int, count: int, fraction: float) -> np.ndarray:
    """Leading tokens that cut a sample of the corpus into count even ranges."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", W.PIECE_BYTES):
            flat, offsets = flat_text(batch.column("text"))
            yield pa.record_batch({"token": (_anchors(flat, offsets, length)[1] >> np.uint64(1)).astype(np.int64)})

    sample = texts.sample(fraction, seed=0) if fraction < 1 else texts
    shares = [k / count for k in range(1, count)]
    cuts = sample.mapInArrow(tokens, "token long").agg(F.percentile_approx("token", shares or [0.5], 10 * count)).first()[0]
    return np.unique(np.array(cuts if shares and cuts else [], np.uint64) << np.uint64(1))


def _runs(batch: pa.RecordBatch, length: int, splitters: np.ndarray, parts: int) -> W.Dealt:
    flat, offsets = flat_text(batch.column("text"))
    runs, tokens = _anchors(flat, offsets, length)
    data = flat.tobytes()
    texts = [data[a:b] for a, b in zip(runs.first.tolist(), (runs.first + runs.windows + length - 1).tolist())]
    text = np.searchsorted(offsets, runs.first, side="right") - 1
    ids = batch.column("id").to_numpy()[text]
    to = np.searchsorted(splitters, tokens, side="right") * parts + (mix(tokens) % np.uint64(parts)).astype(np.int64)
    return W.Dealt(ids, runs.first - offsets[text], runs.windows, texts, to)


def _repeated(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, flat: np.ndarray, length: int) -> dict[str, np.ndarray]:
    ends = np.append(0, np.cumsum(counts + length - 1))
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(flat)]).dictionary_encode()
    same = coded.indices.to_numpy()
    again = W.later(ids, starts, same, within=False)
    # Equal runs need one comparison: that of the run in the earliest text.
    order = np.lexsort((ids, same))
    first = order[np.flatnonzero(np.diff(same[order], prepend=-1))]
    flat, offsets = flat_text(coded.dictionary)
    windows = counts[first]
    places = ranges(offsets[:-1], windows)
    run = np.repeat(np.arange(len(first)), windows)
    view = eights(flat)
    prints, span = view[:-1], TOKEN
    while span < length:
        step = min(span, length - span)
        wider = scatter(prints[:-step])
        wider += prints[step:]
        prints, span = wider, span + step
    some = np.flatnonzero(maybe_repeated(mix(prints[places])))
    places, run = places[some], run[some]
    suffixes = [view[places + at].byteswap() for at in [*range(0, length - TOKEN, TOKEN), length - TOKEN]]
    later = W.later(ids[first][run], places, classes(suffixes), within=False)
    # The spans found hold for every row of the run's earliest text.
    found, shift = run[later], places[later] - offsets[run[later]]
    rows = np.flatnonzero(~again)
    rows = rows[np.argsort(same[rows], kind="stable")]
    at = np.searchsorted(same[rows], np.arange(len(first) + 1))
    many = np.diff(at)[found]
    to = rows[ranges(at[found], many)]
    begins = np.concatenate([starts[again], starts[to] + np.repeat(shift, many)])
    ends = np.concatenate([starts[again] + counts[again] + length - 1, starts[to] + np.repeat(shift, many) + length])
    return W.merged(np.concatenate([ids[again], ids[to]]), begins, ends)


def _cut(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    flat, offsets = flat_text(texts)
    gone = W.covered(spans, offsets)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[offsets[:-1][offsets[:-1] < len(gone)]] = gone[offsets[:-1][offsets[:-1] < len(gone)]]
    removed, stretches = (np.append(0, np.cumsum(x))[offsets] for x in (gone, begins))
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets - removed), pa.py_buffer(flat[:-SPARE][~gone])])
    return [kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(stretches))]
