"""Link documents whose sets of word n-grams are alike (Jaccard similarity).

A prefix join. Each set is sorted, rare n-grams first. Two sets that are alike
enough share several n-grams near the start, so only such prefixes are
indexed. Rare n-grams are indexed one by one. Frequent ones would put many
documents under one key; from them the prefix is extended, and pairs of
n-grams are indexed instead. Documents that share keys are then compared.

A group of thousands of edited copies shares most keys. So each document is
first compared with one other, its pivot: the one that meets others most often.
Most links show then. Two documents with the same pivot that aren't connected
yet can be alike only if they also share n-grams that the pivot lacks, their own
edits. Such pairs are found by those n-grams, and all others by the shared keys.
So no link is lost, and no group emits all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiforge.llm.arrays import eights, flat_text, from_frames, mix, ranges, slices, to_frame, word_bounds, word_hashes
from lexiforge.llm.components import components
from lexiforge.llm.windows import NO_ID, keyed
from lexiforge.session import checkpoint_root, stored

#: Text and rows a task handles at a time, and pieces whose keys travel together.
PIECE_BYTES, PIECE_ROWS, PIECES = 1 << 20, 4095, 16

#: Text for each bucket of keys, on average.
BUCKET_BYTES = 16 << 20

#: Counters of n-grams. An n-gram is frequent if its counter has LEAST more than the mean and what chance adds to it.
COUNTERS, LEAST = 1 << 23, 10

_ASCII = np.arange(256)
_LOWERED = np.where((_ASCII >= 65) & (_ASCII <= 90), _ASCII + 32, _ASCII).astype(np.uint8)
_HASH_BITS = np.uint64(51)
_RARITY = np.uint64(1) << _HASH_BITS


@dataclass(frozen=True)
class Alike:
    """What makes two texts alike: share percent of the n-grams of both."""

    n: int
    percent: int


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of words (shorter texts: of all their words), and each text's first."""
    flat, offsets = flat_text(column)
    flat = _LOWERED[flat]
    starts, ends, first = word_bounds(flat, offsets)
    words = word_hashes(flat, starts, ends)
    counts = np.diff(first)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        there = np.zeros(len(words), np.uint64)
        there[: len(words) - k] = words[k:]
        if k:
            last = np.repeat(first[1:], counts) - k
            there[np.arange(len(words)) >= last] = 0  # beyond the text's end
        grams = mix(grams ^ there)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    kept = np.arange(len(words)) < np.repeat(first[:-1] + sizes, counts)
    return grams[kept] >> np.uint64(64 - 51), np.append(0, np.cumsum(sizes))


def sets(column: pa.Array, n: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in order (frequent ones last, marked by a bit), and its first."""
    grams, first = shingles(column, n)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))
    if frequent is not None:
        grams |= frequent[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << _HASH_BITS
    whole = np.sort((text << np.uint64(52)) | grams)
    whole = whole[np.diff(whole, prepend=~whole[:1]) != 0]
    return whole & np.uint64((1 << 52) - 1), np.searchsorted(whole >> np.uint64(52), np.arange(len(column) + 1))


def _frequent(texts: DataFrame, n: int) -> np.ndarray:
    """Counters that hold a frequent n-gram, counted over all texts. Of fixed size."""
    part = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in slices(batches, "text", PIECE_BYTES):
            np.add.at(counts, (shingles(batch.column("text"), n)[0] % np.uint64(COUNTERS)).astype(np.int64), 1)
        if counts.any():
            yield pa.record_batch({"part": np.arange(COUNTERS // part), "counts": pa.array([to_frame(n=c) for c in counts.reshape(-1, part)], pa.binary())})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(part, np.int64)
        for batch in batches:  # one row from each input task: never held together
            of = batch["part"][:1]
            for k in range(len(batch)):
                counts += from_frames(pa.chunked_array([batch["counts"].slice(k, 1)]))["n"].to_numpy()
        yield pa.record_batch({"part": of, "total": [int(counts.sum())], "counts": pa.array([to_frame(n=counts)], pa.binary())})

    summed = texts.mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(total, "part long, total long, counts binary").checkpoint()
    usual = (summed.agg(F.sum("total")).first()[0] or 0) / COUNTERS
    limit = usual + 5 * usual**0.5 + LEAST

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [np.packbits(from_frames(pa.chunked_array([batch["counts"].slice(k, 1)]))["n"].to_numpy() > limit).tobytes() for k in range(len(batch))]
            yield pa.record_batch([batch["part"], pa.array(marks, pa.binary())], names=["part", "marks"])

    out = np.zeros(COUNTERS, bool)
    for row in summed.mapInArrow(mark, "part long, marks binary").collect():
        out[row.part * part : (row.part + 1) * part] = np.unpackbits(np.frombuffer(row.marks, np.uint8))
    return out


def _keys(column: pa.Array, alike: Alike, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Index keys with their text; each text's set size, the keys it must share with a text like it, and 128 bits that stand for its set."""
    grams, first = sets(column, alike.n, frequent)
    size = np.diff(first)
    # Frequent n-grams fall into classes. Sharing more of them than there are classes means sharing two of one class.
    classes = 1 << np.maximum(0, np.log2(np.maximum(size, 1) / 32)).astype(np.int64)
    # A long prefix costs keys, but then texts that only quote the same passage share too few of them.
    shared = np.maximum(2 * classes + 1, size // 6 + 1)
    overlap = -(-size * alike.percent // 100)
    start, extended = size - overlap + 1, np.minimum(size, size - overlap + shared)
    rank = np.arange(len(grams)) - np.repeat(first[:-1], size)
    rare = grams < _RARITY
    rares = np.bincount(np.repeat(np.arange(len(size)), size)[rare], minlength=len(size))
    text = np.repeat(np.arange(len(size)), size)
    near = rank < extended[text]
    single = np.flatnonzero(near & (rare | (size == 1)[text]))  # a lone n-gram has no partner
    keys, of = [mix(grams[single])], [text[single]]
    # A text whose first n-grams are all rare shares a rare one with any text like it.
    rest = np.flatnonzero(near & ~rare & (rares < start)[text])
    group = text[rest] * (1 << 32) + (grams[rest] % classes[text[rest]].astype(np.uint64)).astype(np.int64)
    for wide in range(1 << 32):
        # Classes of a smaller text contain those of a larger one, as their number is a power of two.
        if not wide:
            order = np.lexsort((grams[rest], group))
            rest, group = rest[order], group[order]
            continue
        same = np.flatnonzero(group[:-wide] == group[wide:]) if wide < len(group) else []
        if not len(same):
            break
        keys.append(mix(mix(grams[rest[same]]) ^ grams[rest[same + wide]]))
        of.append(text[rest[same]])
    need = np.where(rares >= extended, np.minimum(shared, overlap), 0)
    sums = [np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(seed)))) for seed in (0, 0x5851F42D4C957F2D)]
    return np.concatenate(keys), np.concatenate(of), size, need, *((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)


def link_documents(docs: DataFrame, n: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's number of distinct n-grams, and the smallest id it reaches over links.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. Two
    documents link when 100 times the n-grams they share is at least percent
    times those of both. A text with fewer than n words has one n-gram of all
    its words. N-grams are told apart by a 51-bit hash.

    A null or blank text has no n-grams and links with nothing. Rows with the
    same id count as linked, since they are one document; the result has one
    row for each input row. A null id counts as the smallest and comes back as
    null. An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    alike, texts = Alike(n, percent), keyed(docs, id_column, text_column)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = _frequent(texts, n)
    sizes, shared = _shared_keys(texts, alike, frequent, max(1, -(-total // BUCKET_BYTES)))

    # Of documents with the same set, the one with the smallest id stands for all.
    # Only sets with copies are looked up, from a stored table, so that Spark can split a set with very many.
    worded = sizes.where("size > 0")
    copied = worded.groupBy("set_1", "set_2").agg(F.min("id").alias("one"), F.count("*").alias("copies")).where("copies > 1")
    twins = worded.join(copied.drop("copies").checkpoint(), ["set_1", "set_2"], "left")
    twins = twins.select("id", F.coalesce("one", "id").alias("one"), "size", "need").distinct().checkpoint()
    singles = twins.where("id = one").groupBy("id").agg(F.max("size").alias("size"), F.min("need").alias("need"))

    # Only documents with enough shared keys can have a link.
    able = shared.groupBy("id").agg(F.sum("keys").alias("met")).join(singles, "id")
    able = able.where(100 * F.col("met") >= percent * F.col("need") - 100)  # a smaller text like it needs fewer
    shared = stored(shared.join(able.select("id", "met"), "id"), "shared-keys")
    able_texts = stored(texts.join(able, "id"), "alike-texts")

    labels = twins.select("id", F.col("id").alias("label")).distinct()
    links = twins.where("id <> one").select(F.col("one").alias("a"), F.col("id").alias("b"))
    compared = stored(_alike(_pivots(shared), able_texts, alike, frequent), "pivots")
    links = links.unionAll(compared.where("linked").select("a", "b"))
    labels = _joined(labels, links).checkpoint()
    # An id with several texts has no single distance to a pivot, and is its own.
    pivots = compared.groupBy("b").agg(F.count("*").alias("texts"), F.first("a").alias("pivot"), F.first("inside").alias("inside")).where("texts = 1")
    about = able.join(labels, "id").join(pivots, F.col("id") == F.col("b"), "left")
    about = about.select("id", "size", "need", "label", F.coalesce("pivot", "id").alias("pivot"), F.coalesce("inside", "size").alias("inside")).checkpoint()
    own = compared.select(F.col("b").alias("id"), F.explode("own").alias("key"))
    pairs = _by_keys(shared, about, percent).unionAll(_by_own(own, about, percent)).distinct()
    labels = _joined(labels, _alike(pairs, able_texts, alike).where("linked").select("a", "b"))
    labels = labels.groupBy("id").agg(F.min("label").alias("label"))
    out = sizes.join(labels, "id", "left").select("id", "size", F.coalesce("label", "id").alias("label"))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return out.select(known("id").alias(id_column), F.col("size").alias("n_shingles"), known("label").alias("component_id"))


def _shared_keys(texts: DataFrame, alike: Alike, frequent: np.ndarray, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Set sizes of all documents; and the index keys that two documents or more have, with their documents."""

    found = ["id", "size", "need", "set_1", "set_2"]

    def message(ids: list, keys: list) -> pa.RecordBatch:
        ids, keys = np.concatenate(ids), np.concatenate(keys)
        to = (keys >> np.uint64(32)).astype(np.int64) % buckets
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(ends))
        rows = [order[ends[b] : ends[b + 1]] for b in full]
        frames = [to_frame(id=np.diff(ids[r], prepend=0), key=keys[r].astype(np.uint32)) for r in rows]
        return pa.record_batch([pa.array(full, pa.int64()), pa.array(frames, pa.binary()), *[pa.nulls(len(full), pa.int64())] * len(found)], names=["bucket", "keys", *found])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = [], []
        for batch in slices(batches, "text", PIECE_BYTES, PIECE_ROWS):
            key, of, *about = _keys(batch.column("text"), alike, frequent)
            order = np.argsort(of, kind="stable")
            ids.append(batch.column("id").to_numpy()[of[order]])
            keys.append(key[order])
            none = len(batch)
            yield pa.record_batch([pa.nulls(none, pa.int64()), pa.nulls(none, pa.binary()), batch.column("id"), *map(pa.array, about)], names=["bucket", "keys", *found])
            if len(ids) == PIECES:
                yield message(ids, keys)
                ids, keys = [], []
        if ids:
            yield message(ids, keys)

    def match(group: pa.Table) -> pa.Table:
        parts = [pa.ipc.open_stream(m.as_buffer()).read_all() for m in group["keys"]]
        ids = np.concatenate([np.cumsum(p["id"].to_numpy()) for p in parts])
        keys = np.concatenate([p["key"].to_numpy() for p in parts])
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        new = np.ones(len(ids), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        ids, keys = ids[new], keys[new]
        begins = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        members = np.diff(begins, append=len(ids))
        begins, members = begins[members > 1], members[members > 1]
        # Near copies share most keys. Keys with the same documents become one, known by those documents.
        names = mix(ids.astype(np.uint64))
        totals = np.append(np.uint64(0), np.cumsum(names))
        groups, one, keys = np.unique(mix(totals[begins + members] - totals[begins]), return_index=True, return_counts=True)
        rows, counts = ranges(begins[one], members[one]), members[one]
        return pa.table({"key": np.repeat(groups, counts).view(np.int64), "id": ids[rows], "keys": np.repeat(keys, counts)})

    dealt = texts.mapInArrow(index, ", ".join(["bucket long, keys binary", *(f"{c} long" for c in found)]))
    dealt = stored(dealt, "index-keys")
    shared = dealt.where("bucket is not null").groupBy("bucket").applyInArrow(match, "key long, id long, keys long")
    shared = shared.groupBy("key", "id").agg(F.sum("keys").alias("keys"))
    return dealt.where("bucket is null").select(*found), stored(shared, "met-keys")


def _pivots(shared: DataFrame) -> DataFrame:
    """For each document b one other, a, to compare with: of those that lead its keys, the one that leads most.

    A key is led by the document that meets others most often. In a group of
    edited copies that is one with few edits of its own, which is like most.
    """
    leaders = shared.groupBy("key").agg(F.max(F.struct("met", "id")).alias("leader"))
    led = shared.join(leaders, "key").where("struct(met, id) < leader").groupBy("id", "leader").agg(F.sum("keys").alias("keys"))
    best = led.groupBy("id").agg(F.max(F.struct("keys", "leader")).alias("best"))
    return best.select(F.col("best.leader.id").alias("a"), F.col("id").alias("b"))


def _sides(placed: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, Column, Column]:
    """Both sides of pairs; which pairs are open, of sizes that can be alike; and where n-grams of one pivot can make them alike."""
    one, other = (placed.select("key", *(F.col(c).alias(f"{s}_{c}") for c in placed.columns if c != "key")) for s in "ab")
    close = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    inside = (100 + percent) * F.least("a_inside", "b_inside") >= percent * (F.col("a_size") + F.col("b_size"))
    return one, other, F.expr("a_label <> b_label and a_id < b_id") & close, inside


def _by_keys(shared: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Pairs that aren't connected yet and share the keys that a link needs."""
    placed = shared.select("key", "id", "keys").join(about, "id")
    open_keys = placed.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("key")
    one, other, able, inside = _sides(placed.join(open_keys, "key", "left_semi"), percent)
    pairs = one.join(other, (one["key"] == other["key"]) & able & ((F.col("a_pivot") != F.col("b_pivot")) | inside))
    # Where one side has rare n-grams only, all that both share are keys.
    need = F.when(F.least("a_need", "b_need") > 0, F.least("a_need", "b_need")).otherwise(1)
    met = pairs.groupBy("a_id", "b_id").agg(F.sum("a_keys").alias("keys"), F.first(need).alias("need"))
    return met.where("keys >= need").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def _by_own(own: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Pairs with the same pivot that aren't connected yet and share an n-gram that it lacks."""
    placed = own.join(about.drop("need"), "id")
    open_keys = placed.groupBy("pivot", "key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("pivot", "key")
    one, other, able, inside = _sides(placed.join(open_keys, ["pivot", "key"], "left_semi"), percent)
    same = (one["key"] == other["key"]) & (F.col("a_pivot") == F.col("b_pivot"))
    return one.join(other, same & able & ~inside).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def _alike(pairs: DataFrame, texts: DataFrame, alike: Alike, frequent: np.ndarray | None = None) -> DataFrame:
    """Compare the whole sets of each pair: a, b, linked, and inside, the n-grams they share.

    With frequent, own has n-grams of b that a lacks, rare ones first: as many
    as it takes to meet every text that is like b but has other n-grams of a.
    """
    one, other = (texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", PIECE_BYTES, PIECE_ROWS):
            whole, sizes = [], []
            for side in ("text_a", "text_b"):
                found, first = sets(batch.column(side), alike.n, frequent)
                sizes.append(np.diff(first))
                whole.append((np.repeat(np.arange(len(batch), dtype=np.uint64), sizes[-1]) << np.uint64(52)) | found)
            met = np.isin(whole[1], whole[0], assume_unique=True)
            row = (whole[1] >> np.uint64(52)).astype(np.int64)
            shared = np.bincount(row[met], minlength=len(batch))
            linked = (shared > 0) & (100 * shared >= alike.percent * (sizes[0] + sizes[1] - shared))
            own = pa.nulls(len(batch), pa.list_(pa.int64()))
            if frequent is not None:
                lacked = sizes[1] - shared
                kept = np.minimum(lacked, lacked + 1 - (-(-sizes[1] * alike.percent // 100) - shared))
                begins = np.cumsum(lacked) - lacked
                values = whole[1][~met][ranges(begins, kept)] & np.uint64((1 << 52) - 1)
                own = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()), pa.array(values.view(np.int64)))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked), pa.array(shared), own], names=["a", "b", "linked", "inside", "own"])

    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long, linked boolean, inside long, own array<long>")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after the links: connected labels become the smallest of them."""
    a, b = (labels.select(F.col("id").alias(s), F.col("label").alias(f"label_{s}")) for s in "ab")
    met = links.join(a, "a").join(b, "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    moved = components(met).toDF("label", "to")
    return labels.join(moved, "label", "left").select("id", F.coalesce("to", "label").alias("label"))
