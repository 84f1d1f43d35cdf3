"""Find windows of a text that also occur earlier, over any number of texts.

A window is a fixed number of consecutive units (bytes or words). Every window
picks an anchor: the unit sequence inside it with the smallest hash. Equal
windows pick equal anchors, and neighbouring windows mostly share one, so a
run of windows travels to its anchor's bucket as one packed string. Sending
runs costs about three times the text instead of a whole window per unit.

The operators differ in their units, in how they deal anchors to buckets and
in how they order a bucket; what they share is here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiforge.llm.arrays import SPARE, from_frames, slices, sliding_min, to_frame

#: Text that a task handles at a time, and text whose runs travel together. They bound its memory, not its results.
PIECE_BYTES = 1 << 20
MESSAGE_BYTES = 8 << 20

#: Level at which the runs' bytes are compressed.
LEVEL = 6

#: A null id counts as the smallest.
NO_ID = -(2**63)

_PLACE = np.uint64(0xFFFFFFFF)

RUNS = "bucket int, runs binary, texts binary, spans binary"
SPANS = "id long, begin long, end long"


@dataclass(frozen=True)
class Runs:
    """Runs of windows that share an anchor: first window, number of windows, place of the anchor."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchored_runs(hashes: np.ndarray, window: int, gram: int, offsets: np.ndarray) -> Runs:
    """Group all windows that lie within one text by their anchor.

    hashes has the hash of the gram at each unit; offsets has each text's first unit.
    """
    size = int(offsets[-1])
    if size < window:
        return Runs(*[np.zeros(0, np.int64)] * 3)
    keys = (hashes[: size - gram + 1] & ~_PLACE) | np.arange(size - gram + 1, dtype=np.uint64)
    anchors = (sliding_min(keys, window - gram + 1) & _PLACE).astype(np.int64)
    inside = np.ones(size + 1, bool)
    for back in range(1, window):
        near = offsets[1:] - back
        inside[near[near >= 0]] = False  # too close to its text's end
    places = np.flatnonzero(inside[: len(anchors)])
    anchors = anchors[places]
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    return Runs(places[new], np.diff(new, append=len(places)), anchors[new])


def later(ids: np.ndarray, starts: np.ndarray, same: np.ndarray, within: bool) -> np.ndarray:
    """Rows whose class (same) has a row with a smaller id or, if within, the same id and a smaller start."""
    shared = np.flatnonzero(np.bincount(same)[same] > 1)
    out = np.zeros(len(same), bool)
    ids, starts, same = ids[shared], starts[shared], same[shared]
    order = np.lexsort((starts, ids, same))
    first = np.ones(len(order), bool)
    first[1:] = same[order][1:] != same[order][:-1]
    owner = order[np.flatnonzero(first)][np.cumsum(first) - 1]
    out[shared[order]] = (ids[order] > ids[owner]) | (within & (ids[order] == ids[owner]) & (starts[order] > starts[owner]))
    return out


def merged(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Unite spans of one id that touch or overlap, where all spans of an id come in order of their begin."""
    order = np.lexsort((begins, ids))
    ids, begins, ends = ids[order], begins[order], ends[order]
    if not len(ids):
        return {"id": ids, "begin": begins, "end": ends}
    group = np.cumsum(np.diff(ids, prepend=ids[0]) != 0)
    stride = int(ends.max()) + 1
    reach = np.maximum.accumulate(ends + group * stride) - group * stride
    new = np.ones(len(ids), bool)
    new[1:] = (group[1:] != group[:-1]) | (begins[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return {"id": ids[first], "begin": begins[first], "end": np.maximum.reduceat(reach, first)}


@dataclass(frozen=True)
class Dealt:
    """Runs as they travel: the id of their text, their first window there, the number of windows, their bytes, their bucket."""

    ids: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    texts: list[bytes]
    to: np.ndarray


def deal(cut: Callable[[pa.RecordBatch], Dealt], buckets: int, window: int, within: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that cuts texts into runs and sends each bucket its runs in one message.

    Of equal runs in a message only the earliest travels; the rest are known
    to be repeats at once. So copies by the million reach a bucket as a few rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", MESSAGE_BYTES):
            parts = [cut(piece) for piece in slices(iter([batch]), "text", PIECE_BYTES)]
            ids, starts, windows, to = (np.concatenate([getattr(p, f) for p in parts]) for f in ("ids", "starts", "windows", "to"))
            texts = [t for p in parts for t in p.texts]
            same = pa.array(texts, pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
            again = later(ids, starts, same, within)
            yield _messages(ids[~again], starts[~again], windows[~again], texts, np.flatnonzero(~again), to[~again], buckets)
            spans = merged(ids[again], starts[again], starts[again] + windows[again] + window - 1)
            home, ends = _by(spans["id"] % buckets, buckets)
            full = np.flatnonzero(np.diff(ends))
            known = [to_frame(**{k: v[home[ends[b] : ends[b + 1]]] for k, v in spans.items()}) for b in full]
            yield _rows(full, [None] * len(full), [None] * len(full), known)

    return task


def _by(to: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their bucket, and where each bucket begins."""
    order = np.argsort(to, kind="stable")
    return order, np.searchsorted(to[order], np.arange(buckets + 1))


def _rows(buckets: np.ndarray, *columns: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(buckets, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["bucket", "runs", "texts", "spans"])


def _messages(ids: np.ndarray, starts: np.ndarray, windows: np.ndarray, texts: list[bytes], of: np.ndarray, to: np.ndarray, buckets: int) -> pa.RecordBatch:
    order, ends = _by(to, buckets)
    full, shrink = np.flatnonzero(np.diff(ends)), zstandard.ZstdCompressor(level=LEVEL)
    runs, packed = [], []
    for b in full:
        rows = order[ends[b] : ends[b + 1]]
        steps = np.diff(ids[rows], prepend=0)  # small numbers, as texts come in the order of their ids
        runs.append(to_frame(id=steps, start=starts[rows].astype(np.int32), windows=windows[rows].astype(np.int32)))
        packed.append(shrink.compress(b"".join([texts[k] for k in of[rows].tolist()])))
    return _rows(full, runs, packed, [None] * len(full))


def repeats(found: Callable[..., dict[str, np.ndarray]]) -> Callable[[pa.Table], pa.Table]:
    """A bucket's task: the repeated spans among its runs, and those known before.

    found gets the runs' ids, starts and numbers of windows, and their bytes in a row.
    """

    def search(group: pa.Table) -> pa.Table:
        spans = [from_frames(group["spans"].drop_null())] if group["spans"].null_count < len(group) else []
        if group["runs"].null_count < len(group):
            parts = [pa.ipc.open_stream(m.as_buffer()).read_all() for m in group["runs"].drop_null()]
            ids = np.concatenate([np.cumsum(p["id"].to_numpy()) for p in parts])
            starts, windows = (np.concatenate([p[c].to_numpy() for p in parts]).astype(np.int64) for c in ("start", "windows"))
            texts = [zstandard.decompress(t.as_buffer()) for t in group["texts"].drop_null()]
            flat = np.frombuffer(b"".join([*texts, bytes(SPARE)]), np.uint8)
            spans.append(pa.table(found(ids, starts, windows, flat)))
        return pa.concat_tables(spans)

    return search


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The texts alone, under fixed names."""
    return docs.select(_id(docs, id_column).alias("id"), docs[text_column].cast("string").alias("text"))


def _id(docs: DataFrame, id_column: str) -> Column:
    return F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID))


def rewritten(docs: DataFrame, spans: DataFrame, id_column: str, text_column: str, cut: Callable, counts: list[str], kind: str = "string") -> DataFrame:
    """Give cut each text with its spans; its text and counts replace the columns of those names.

    Other columns pass through, whatever their names.
    """
    others = [docs[c] for c in docs.columns if c.lower() != text_column.lower()]
    whole = docs.select(F.struct(*others).alias("row"), _id(docs, id_column).alias("id"), docs[text_column].cast("string").alias("text"))
    by_text = spans.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    joined = whole.join(by_text, "id", "left").select("row", "text", "spans")
    row = joined.schema["row"].dataType

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PIECE_BYTES):
            columns = cut(batch.column("text"), batch.column("spans"))
            yield pa.record_batch([batch.column("row"), *columns], names=["row", "text", *counts])

    fields = [T.StructField("row", row), T.StructField("text", T.BinaryType() if kind == "binary" else T.StringType()), *(T.StructField(c, T.LongType()) for c in counts)]
    out = joined.mapInArrow(task, T.StructType(fields))
    kept = [out["row"].getField(c).alias(c) for c in row.names if c.lower() not in counts]
    return out.select(*kept, F.col("text").alias(text_column), *counts)


def covered(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Units under any span, for texts that lie one after another at offsets."""
    size = int(offsets[-1])
    change = np.zeros(size + 1, np.int64)
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    if counts.any():
        flat, text = spans.flatten(), np.repeat(np.arange(len(counts)), counts)
        begins, ends = (np.minimum(offsets[text] + flat.field(c).to_numpy(zero_copy_only=False), offsets[text + 1]) for c in ("begin", "end"))
        change += np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:-1] > 0
