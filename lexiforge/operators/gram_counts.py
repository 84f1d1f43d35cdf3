"""N-grams of block texts, counted with their neighbours by sorting positions.

A block's text is bounded by the block size, so one task can sort its
positions.  Sorted by their first ``k`` characters, equal grams of length
``k`` lie side by side.  A gram can be frequent only if it is so without its last
character, so most positions drop out after a few lengths, and no gram is
written out before it is known to be frequent.

A whole corpus has no such bound.  There each position's characters, with one
neighbour on either side, go to the bucket of its first two characters, equal
ones of a tile as one.  A bucket then sees every occurrence of its grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StringType, StructType

from lexiforge.operators.ngrams import SLOT, deal_blocks

#: Stands for the edge of a text.  Cleaned texts have no such character.
EDGE = "\0"

#: Grams that leave a task at a time.
BATCH_ROWS = 1 << 17

#: Slots that a block's grams are marked in at least, so that a few grams are told apart.
LEAST_SLOTS = 1 << 20


def _chars(text: str) -> np.ndarray:
    """The 16-bit characters of a cleaned text."""
    return np.frombuffer(text.encode("utf-16-le"), np.uint16)


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``key``, and the sorted values."""
    shift = len(key).bit_length()
    if len(key) and int(key.max()).bit_length() + shift < 64:
        # Sorting values that end in their own place is several times as fast as sorting places.
        key = np.sort(key << shift | np.arange(len(key)))
        return key & ((1 << shift) - 1), key >> shift
    order = np.argsort(key, kind="stable")
    return order, key[order]


def _runs(key: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each value in the sorted ``key``, and how often the value occurs."""
    new = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=new[1:])
    first = np.flatnonzero(new)
    if times is None:
        return first, np.diff(first, append=len(key))
    return first, np.add.reduceat(times, first) if len(first) else first


def _groups(key: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``key``, the first place of each value in it, and how often the value occurs."""
    order, key = _sorted(key)
    return order, *_runs(key, None if times is None else times[order])


def _ranks(chars: np.ndarray) -> tuple[np.ndarray, int]:
    """Each character's rank among those that occur, 0 for an edge, and the bits that a rank takes."""
    occurs = np.zeros(1 << 16, bool)
    occurs[chars] = occurs[0] = True
    rank = np.cumsum(occurs) - 1
    return rank.astype(np.uint16)[chars], max(1, int(rank[-1]).bit_length())


def _entropy(gram: np.ndarray, met: np.ndarray, freq: np.ndarray) -> np.ndarray:
    """Entropy of the neighbours of each gram, of which one is ``met`` so often beside ``gram``."""
    return np.bincount(gram, met / freq[gram] * np.log(freq[gram] / met), len(freq))


def count_grams(
    chars: np.ndarray, at: np.ndarray, times: np.ndarray | None, max_len: int, min_count: int, min_len: int = 1, neighbours: bool = True, splits: bool = False,
    min_cohesion: float | None = None,
) -> Iterator[dict[str, pa.Array]]:
    """``gram, freq, left_entropy, right_entropy`` of the grams that start at ``at``, length by length.

    Position ``at[i]`` counts ``times[i]`` times (None: once).  Grams with fewer than
    ``min_count`` occurrences are left out; an edge is one neighbour of its own.
    With ``splits``, ``at`` must be every position of one text; then
    ``likeliest_split`` is the greatest product of the frequencies of a gram's two
    parts, over all ways to split it (0 for single characters).  With ``min_cohesion``
    too, only grams of two characters or more that reach it are returned.
    """
    (rank, bits), n_text = _ranks(chars), float(len(at))
    longest = max_len + 1 if neighbours else max_len
    rank = np.append(rank, np.zeros(longest, np.uint16))
    gram, found, starts, ahead = np.zeros(len(at), np.int64), {}, at[:0], 0
    # How often the gram of each length that starts at a position occurs.
    seen = np.zeros((max_len, len(chars)), np.int64 if len(chars) >> 31 else np.int32) if splits else None
    for k in range(1, longest + 1):
        if not ahead:
            # One sort serves several lengths: as many as have room beside the gram and the place.
            room = 63 - len(at).bit_length() - len(gram).bit_length()
            ahead, key = max(1, min(longest + 1 - k, room // bits)), gram
            for i in range(k - 1, k - 1 + ahead):
                key = key << bits | rank[at + i]
            order, key = _sorted(key)
            at, times = at[order], None if times is None else times[order]
        ahead -= 1
        # What follows a gram are its right neighbours, and the last characters of the next longer ones.
        first, freq = _runs(key >> bits * ahead, times)
        if found and neighbours:
            shorter = place[gram[first]]
            met = shorter >= 0
            found["right_entropy"] = _entropy(shorter[met], freq[met], found["freq"])
        if found:
            yield from _spelt(chars, starts, k - 1, found)
        if k > max_len:
            return
        size, often = np.diff(first, append=len(at)), (freq >= min_count) & (rank[at[first] + (k - 1)] != 0)
        if not often.all():
            kept = np.flatnonzero(np.repeat(often, size))
            at, key, times, size, freq = at[kept], key[kept], None if times is None else times[kept], size[often], freq[often]
        if not len(at):
            return
        gram = np.repeat(np.arange(len(freq)), size)
        starts, found = at[np.cumsum(size) - size], {}
        if splits and k < max_len:
            seen[k, at] = np.repeat(freq, size)
        if k < min_len or (min_cohesion is not None and k < 2):
            continue
        wanted = np.ones(len(freq), bool)
        if splits:
            products = (seen[i, starts].astype(np.int64) * seen[k - i, starts + i] for i in range(1, k))
            split = np.max([np.zeros_like(freq), *products], axis=0)
            if min_cohesion is not None:
                wanted = freq.astype(float) * n_text / split >= min_cohesion
            found["likeliest_split"] = split[wanted]
        place = np.where(wanted, np.cumsum(wanted) - 1, -1)
        starts, found["freq"] = starts[wanted], freq[wanted]
        if neighbours:
            kept = np.flatnonzero(np.repeat(wanted, size))
            alone = np.repeat(np.arange(len(starts)), size[wanted])
            order, first, met = _groups(alone << bits | rank[at[kept] - 1], None if times is None else times[kept])
            found["left_entropy"] = _entropy(alone[order[first]], met, found["freq"])
    if found:
        yield from _spelt(chars, starts, max_len, found)


def distinct_grams(chars: np.ndarray, max_len: int) -> list[int]:
    """How many different grams of each length a text has, which stands between two edges.

    Only positions whose gram occurs again are sorted on: each but the first of its kind
    is one gram less than there are positions.
    """
    n, found = len(chars) - 2, []
    at, gram = np.arange(1, n + 1), np.zeros(n, np.int64)
    for k in range(1, min(max_len, n) + 1):
        order, _, freq = _groups(gram << 16 | chars[at + (k - 1)], None)
        at, freq = at[order[np.repeat(freq > 1, freq)]], freq[freq > 1]
        gram = np.repeat(np.arange(len(freq)), freq)
        found.append(n - k + 1 - len(at) + len(freq))
    return found


def roughly_distinct_grams(chars: np.ndarray, max_len: int, rsd: float) -> list[int]:
    """The same as :func:`distinct_grams`, estimated with a relative standard deviation of ``rsd`` at most.

    Each gram marks the slot of its hash, and the share of slots left empty tells how
    many there are.  Nothing is sorted.
    """
    n, found = len(chars) - 2, []
    bits = (max(n, LEAST_SLOTS, int(rsd**-2)) - 1).bit_length()
    hashes = np.zeros(n, np.uint64)
    for k in range(1, min(max_len, n) + 1):
        hashes = (hashes[: n - k + 1] ^ chars[k : n + 1]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        marked = np.zeros(1 << bits, bool)
        marked[(hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)).astype(np.int64)] = True
        found.append(round(-len(marked) * np.log1p(-np.count_nonzero(marked) / len(marked))))
    return found


def _spelt(chars: np.ndarray, starts: np.ndarray, k: int, found: dict[str, np.ndarray]) -> Iterator[dict[str, pa.Array]]:
    for rows in (slice(i, i + BATCH_ROWS) for i in range(0, len(starts), BATCH_ROWS)):
        spelt = chars[starts[rows, None] + np.arange(k)].astype(np.uint32).view(f"<U{k}").ravel()
        yield {"gram": pa.array(spelt, pa.string())} | {name: pa.array(values[rows]) for name, values in found.items()}


def _schema(df: DataFrame, keys: Sequence[str], neighbours: bool, splits: bool = False) -> StructType:
    schema = StructType(list(df.select(*keys).schema.fields)).add("n_text", LongType()).add("gram", StringType()).add("freq", LongType())
    if splits:
        schema = schema.add("likeliest_split", LongType())
    return schema.add("left_entropy", DoubleType()).add("right_entropy", DoubleType()) if neighbours else schema


def _beside(keys: dict[str, pa.Scalar], columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.record_batch({**{name: pa.repeat(value, n) for name, value in keys.items()}, **columns})


def block_chars(pieces: pa.Table) -> np.ndarray:
    """The characters of a block's text, between two edges."""
    pieces = pieces.select(["char_start", "clean", "block_copies"]).sort_by("char_start")
    return _chars("".join([EDGE, *(c * n for c, n in zip(pieces["clean"].to_pylist(), pieces["block_copies"].to_pylist())), EDGE]))


def by_block(
    pieces: DataFrame, scope: Sequence[str], n_partitions: int, schema: Callable[[DataFrame, list[str]], StructType], work: Callable[[np.ndarray], Iterator[dict[str, pa.Array]]]
) -> DataFrame:
    """What ``work`` finds in the characters of each block's text, between two edges, beside the block's columns."""
    part = [*scope, SLOT, "block_id"]
    texts = deal_blocks(pieces.where(F.col("n_chars") > 0), scope, n_partitions).select(*part, "char_start", "clean", "block_copies")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        keys = {name: block[name][0] for name in part}
        for columns in work(block_chars(block)):
            yield _beside(keys, columns)

    return texts.groupBy(*part).applyInArrow(found, schema(texts, part))


def block_grams(
    pieces: DataFrame, scope: Sequence[str], n_partitions: int, max_len: int, min_count: int = 1, neighbours: bool = True, min_cohesion: float | None = None
) -> DataFrame:
    """``scope, _slot, block_id, n_text, gram, freq`` for the grams of each block's own text.

    With ``neighbours``, both entropies and ``likeliest_split`` (see
    :func:`count_grams`) too: all that the word test needs to know of a gram.
    With ``min_cohesion``, grams that don't reach it stay in the task.
    ``pieces`` comes from :func:`lexiforge.operators.blocking.assign_blocks`.
    """

    def count(chars: np.ndarray) -> Iterator[dict[str, pa.Array]]:
        n = len(chars) - 2
        for found in count_grams(chars, np.arange(1, n + 1), None, max_len, min_count, neighbours=neighbours, splits=neighbours, min_cohesion=min_cohesion):
            yield {"n_text": pa.repeat(pa.scalar(n, pa.int64()), len(found["gram"])), **found}

    return by_block(pieces, scope, n_partitions, lambda texts, part: _schema(texts, part, neighbours, neighbours), count)


def block_distinct(pieces: DataFrame, scope: Sequence[str], n_partitions: int, max_len: int, rsd: float | None = None) -> DataFrame:
    """``scope, _slot, block_id, k, n_grams``: how many different grams of each length ``k`` a block's text has.

    They are counted where the block lies, and none becomes a row.  With ``rsd`` the
    numbers are estimates, see :func:`roughly_distinct_grams`.
    """

    def count(chars: np.ndarray) -> Iterator[dict[str, pa.Array]]:
        found = distinct_grams(chars, max_len) if rsd is None else roughly_distinct_grams(chars, max_len, rsd)
        yield {"k": pa.array(range(1, len(found) + 1), pa.int32()), "n_grams": pa.array(found, pa.int64())}

    schema = lambda texts, part: StructType(list(texts.select(*part).schema.fields)).add("k", IntegerType()).add("n_grams", LongType())
    return by_block(pieces, scope, n_partitions, schema, count)


def whole_grams(
    pieces: DataFrame, context: DataFrame, scope: Sequence[str], n_partitions: int, max_len: int, min_count: int = 1, neighbours: bool = True
) -> DataFrame:
    """``scope, n_text, gram, freq`` and, with ``neighbours``, both entropies for the grams of each scope's whole text.

    ``context`` comes from :func:`lexiforge.operators.ngrams.context_pieces`
    with ``span_blocks``.  Single characters have no entropies.
    """
    scope, part = list(scope), [*scope, SLOT, "block_id"]
    # What a position sends: its characters, with one more on either side if neighbours count.
    width, before = (max_len + 2, 1) if neighbours else (max_len, 0)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        keys = {name: tile[name][0] for name in [*scope, "n_text"]}
        tile = tile.select(["char_start", "left", "body", "ctx"]).sort_by("char_start")
        body = _chars("".join(tile["body"].to_pylist()))
        left, right = _chars(tile["left"][0].as_py() or EDGE), _chars(tile["ctx"][-1].as_py() + EDGE * (max_len + 1))
        chars = np.concatenate([left, body, right])[1 - before :]
        columns = [chars[k : k + len(body)] for k in range(width)]
        first_two = columns[before].astype(np.uint64) << np.uint64(16) | columns[before + 1]
        bucket = (first_two * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n_partitions)
        packed = [bucket]
        for k in range(0, width, 4):
            packed.append(sum(c.astype(np.uint64) << np.uint64(16 * i) for i, c in enumerate(columns[k : k + 4])))
        order = np.lexsort(packed[::-1])
        new = np.ones(len(order), bool)
        new[1:] = np.any([p[order[1:]] != p[order[:-1]] for p in packed], axis=0)
        first = np.flatnonzero(new)
        times, order = np.diff(first, append=len(order)).astype(np.int32), order[first]
        ends = np.searchsorted(bucket[order], np.arange(n_partitions + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[b], ends[b + 1])
            sent = b"".join([times[rows].tobytes(), *(c[order[rows]].tobytes() for c in columns)])
            yield _beside(keys, {"bucket": pa.array([b]), "n": pa.array([len(times[rows])]), "sent": pa.array([pa.compress(sent, "zstd", asbytes=True)])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, rows, keys = [], [], {}
        for batch in batches:
            keys = keys or {name: batch[name][0] for name in [*scope, "n_text"]}
            for n, sent in zip(batch["n"].to_pylist(), batch["sent"].to_pylist()):
                sent = pa.decompress(sent, n * (4 + 2 * width), "zstd", asbytes=True)
                times.append(np.frombuffer(sent, np.int32, n))
                rows.append(np.frombuffer(sent, np.uint16, offset=4 * n).reshape(width, n).T)
        chars, times = np.concatenate(rows).ravel(), np.concatenate(times).astype(np.int64)
        at = np.arange(len(times)) * width + before
        for found in count_grams(chars, at, times, max_len, min_count, min_len=2, neighbours=neighbours):
            yield _beside(keys, found)

    keys = [*scope, "n_text"]
    schema = StructType(list(context.select(*keys).schema.fields)).add("bucket", LongType()).add("n", LongType()).add("sent", BinaryType())
    sent = context.select(*part, "n_text", "char_start", "left", "body", "ctx").groupBy(*part).applyInArrow(send, schema)
    sent = sent.repartition(n_partitions, "bucket").groupBy(*keys, "bucket")
    longer = sent.applyInArrow(count, _schema(context, scope, neighbours))
    totals = pieces.groupBy(*scope).agg(F.max("total_chars").alias("n_text"))
    single = block_grams(pieces, scope, n_partitions, 1, neighbours=False).groupBy(*scope, "gram").agg(F.sum("freq").alias("freq"))
    single = single.where(F.col("freq") >= int(min_count)).join(F.broadcast(totals), scope)
    return longer.unionByName(single.select(*keys, "gram", "freq"), allowMissingColumns=True)
