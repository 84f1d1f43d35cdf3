"""Texts of Arrow batches as flat numpy arrays, and exact classes of equal rows.

These helpers run inside Spark tasks. Each works on one bounded piece of a
partition at a time, so a task's memory depends on the piece and not on the
partition or the document count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: Zero bytes after the text, so that eight bytes can be read at every position.
SPARE = 8

_MIX_1 = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about max_bytes of text and at most max_rows rows, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes + np.arange(len(lengths)) // max_rows
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row (null: empty) with spare zeros, and the rows' offsets."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.zeros(offsets[-1] - offsets[0] + SPARE, np.uint8)
    if data is not None:
        flat[:-SPARE] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return flat, offsets - offsets[0]


def eights(flat: np.ndarray) -> np.ndarray:
    """View of the eight bytes that start at each position, as little-endian integers."""
    return np.ndarray(len(flat) - SPARE + 1, "<u8", buffer=flat, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    values = values * _MIX_1
    values ^= values >> _HALF
    values *= _MIX_2
    values ^= values >> _HALF
    return values


def scatter(values: np.ndarray) -> np.ndarray:
    """A quicker hash than mix, with its best bits on top."""
    return values * _MIX_1


def word_bounds(flat: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more entry than texts)."""
    inside = np.zeros(len(flat) - SPARE + 2, bool)
    np.logical_not(breaks[flat[:-SPARE]], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]  # a text's last word touches the next text's first
    starts[edges] = ends[edges] = True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    view, lengths = eights(flat), ends - starts
    hashes = mix(lengths.astype(np.uint64))
    left = np.arange(len(starts))
    for at in range(0, int(lengths.max(initial=0)), 8):
        if at:
            left = left[lengths[left] > at]
        unused = np.maximum(0, 8 - (lengths[left] - at)).astype(np.uint64) * np.uint64(8)
        part = (view[starts[left] + at] << unused) + np.uint64(at + 1)
        hashes[left] = mix(hashes[left] ^ part) if at else mix(hashes ^ part)
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each width neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def classes(columns: list[np.ndarray]) -> np.ndarray:
    """Number rows so that two rows share a number if and only if all their columns are equal.

    A multikey quicksort: rows are sorted by the first column, and only rows
    that are still tied are sorted on by the next.
    """
    count = len(columns[0])
    order = np.argsort(columns[0])
    ranked = columns[0][order]
    new = np.ones(count, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    for column in columns[1:]:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        group, rows = np.cumsum(new)[places], order[places]
        values = column[rows]
        by = np.lexsort((values, group))
        order[places], values = rows[by], values[by]
        new[places[1:]] |= (values[1:] != values[:-1]) & (group[1:] == group[:-1])
    out = np.empty(count, np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def maybe_repeated(hashes: np.ndarray) -> np.ndarray:
    """False only where a value certainly occurs once."""
    bits = max(10, int(len(hashes) * 3).bit_length())
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    rows = np.arange(len(slots), dtype=np.int32)
    last = np.zeros(1 << bits, np.int32)
    last[slots] = rows
    again = np.zeros(1 << bits, bool)
    again[slots[last[slots] != rows]] = True
    return again[slots]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of start, start + 1, ... (count values) for each pair, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def to_frame(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns as one compressed Arrow message."""
    batch = pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_frames(frames: pa.ChunkedArray) -> pa.Table:
    """All rows of such messages."""
    return pa.concat_tables([pa.ipc.open_stream(f.as_buffer()).read_all() for f in frames]).combine_chunks()
