"""Find benchmark questions in documents, also with other numbers, names or units.

Both sides are brought to templates: numbers, names and units become typed
placeholders (slots). Windows of template words are hash-joined. Where the
slots of a match were changed, each value of the question must have become
one and the same value throughout the occurrence; that tells a question with
new parameters from a chance likeness.

Items too short for a window, or made mostly of slots, are found by their
unchanged words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiforge.llm.arrays import flat_text, mix, scatter, slices, word_bounds, word_hashes
from lexiforge.llm.windows import PIECE_BYTES

#: Template words in a window, and how many of them must be words of the text.
WINDOW = 8
LITERAL = 4

#: Words by which a match may shift within one occurrence, as where a name got longer. Occurrences lie at least a window apart.
SHIFT = WINDOW // 2

#: Bits of the filter that documents' windows pass before the join: 2 MB, whatever the benchmark's size.
FILTER_BITS = 24

#: Words that name a unit when they follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg t lb lbs pound pounds oz ounces ton tons ml l liter liters litre litres gallon gallons "
    "s sec seconds min minute minutes h hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents"
).split()

_ASCII = np.arange(256)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_LOWERED = np.where(_UPPER, _ASCII + 32, _ASCII).astype(np.uint8)
_BREAKS = (_ASCII < 128) & ~_DIGIT & ~_UPPER & ~((_ASCII >= 97) & (_ASCII <= 122))
_SENTENCE_END = np.isin(_ASCII, [ord(c) for c in ".!?:\n"])
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))

#: Blocks of scripts that put no spaces between words: Thai to Myanmar, Khmer, Han with kana, Yi, compatibility forms.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0xA4CF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F))


def _characters() -> np.ndarray:
    """For each character of up to three bytes: 1 if it is a word of its own, the ASCII mark it reads as if it ends a word, or else 0."""
    out = np.zeros(1 << 16, np.uint8)
    for low, high in _UNSPACED:
        out[low : high + 1] = 1
    out[[c for c in range(128, 1 << 16) if unicodedata.category(chr(c))[0] in "PZ"]] = ord(" ")
    out[[ord(c) for c in "\u3002\uff01\uff1f\uff1a\uff0e"]] = ord(".")
    return out


_CHARACTERS = _characters()


def _split(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with ASCII marks for others, and the bounds of characters that are words of their own."""
    lead = np.flatnonzero(flat >= 0xC2)
    if not len(lead):
        return flat, lead
    first, second, third = (flat[lead + k].astype(np.int64) for k in range(3))
    code = np.where(first < 0xE0, (first & 31) << 6 | second & 63, (first & 15) << 12 | (second & 63) << 6 | third & 63)
    width = np.where(first < 0xE0, 2, np.where(first < 0xF0, 3, 4))
    kind = np.where(width < 4, _CHARACTERS[code], (first == 0xF0) & (second >= 0xA0))  # four bytes: rarer Han characters
    flat, marks = flat.copy(), kind > 1
    for k in range(3):
        some = marks & (width > k)
        flat[lead[some] + k] = kind[some]
    alone = kind == 1
    return flat, np.union1d(lead[alone], (lead + width)[alone])


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the values they stand for, which are slots, and each text's first word."""
    flat, offsets = flat_text(column)
    flat, bounds = _split(flat)
    starts, ends, first = word_bounds(flat, offsets, _BREAKS)
    if len(bounds):
        word = np.searchsorted(starts, bounds, side="right") - 1
        bounds = bounds[(word >= 0) & (bounds > starts[word]) & (bounds < ends[word])]
        starts, ends = np.sort(np.append(starts, bounds)), np.sort(np.append(ends, bounds))
        first = np.searchsorted(starts, offsets)
    values = word_hashes(_LOWERED[flat], starts, ends)
    number = _DIGIT[flat[starts]]
    opens = np.ones(len(starts), bool)
    opens[1:] = _SENTENCE_END[flat[ends[:-1]]]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    name = _UPPER[flat[starts]] & ~opens
    unit = np.zeros(len(starts), bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(values[after], _unit_hashes())
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    return template, values, number | unit | name, first


def _unit_hashes() -> np.ndarray:
    flat, offsets = flat_text(pa.array(UNITS))
    return word_hashes(flat, offsets[:-1], offsets[1:])


def _passing(prints: np.ndarray, passes: np.ndarray | None) -> np.ndarray:
    """Which hashes may be in the benchmark."""
    if passes is None:
        return np.ones(len(prints), bool)
    at = prints >> np.uint64(64 - FILTER_BITS)
    return (passes[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def _inside(places: np.ndarray, length: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those places from where so many words lie within one text, and their texts."""
    text = np.searchsorted(first, places, side="right") - 1
    inside = places + length <= first[text + 1]
    return places[inside], text[inside]


def _windows(words: tuple[np.ndarray, ...], passes: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Text, place, template hash and slot values (0: not a slot) of each window that passes."""
    template, values, slot, first = words
    prints, span = template, 1
    while span < WINDOW:
        wider = scatter(prints[:-span])
        wider += prints[span:]
        prints, span = wider, span * 2
    prints = mix(prints)
    literal = np.append(0, np.cumsum(~slot))
    good = literal[WINDOW:] - literal[:-WINDOW] >= LITERAL if len(slot) >= WINDOW else np.zeros(0, bool)
    places, text = _inside(np.flatnonzero(good & _passing(prints, passes)), WINDOW, first)
    slots = np.where(slot, values | np.uint64(1), np.uint64(0)).astype(np.int64)
    return text, places - first[text], prints[places].astype(np.int64), slots[places[:, None] + np.arange(WINDOW)]


def _sequences(words: tuple[np.ndarray, ...], lengths: list[int], passes: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: text, place and hash of the sequences of so many unchanged words that pass."""
    _, values, _, first = words
    prints = values
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            prints = scatter(prints[:-1]) + values[length - 1 :]
        if length in lengths:
            keys = mix(prints ^ np.uint64(length))
            places, text = _inside(np.flatnonzero(_passing(keys, passes)), length, first)
            yield length, text, places - first[text], keys[places].astype(np.int64)


def _item_windows(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Windows of each item, or its unchanged words where it has none: all of them, or WINDOW at a time. length is 0 for windows."""
    words = _words(column)
    found = [(*_windows(words, None), 0)]
    size = np.minimum(np.diff(words[3]), WINDOW)
    size[found[0][0]] = 0
    for length, text, place, key in _sequences(words, sorted(set(size.tolist()) - {0}), None):
        own = size[text] == length
        found.append((text[own], place[own], key[own], np.zeros((own.sum(), WINDOW), np.int64), length))
    return (*(np.concatenate([f[k] for f in found]) for k in range(4)), np.repeat([f[4] for f in found], [len(f[0]) for f in found]))


def _text_windows(column: pa.Array, passes: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, ...]:
    """Windows of each text, and its sequences of unchanged words of these lengths, each once."""
    words = _words(column)
    found = [(*_windows(words, passes), 0)]
    for length, text, place, key in _sequences(words, lengths, passes):
        order = np.lexsort((place, key, text))
        text, place, key = text[order], place[order], key[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
        found.append((text[new], place[new], key[new], np.zeros((new.sum(), WINDOW), np.int64), length))
    return (*(np.concatenate([f[k] for f in found]) for k in range(4)), np.repeat([f[4] for f in found], [len(f[0]) for f in found]))


def template_windows(texts: DataFrame, id_column: str, text_column: str, passes: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """One row for each window: id, place, template, slots, and length (of a sequence of unchanged words; 0 for template windows).

    With a filter, those of texts that pass it; without, those that stand for a benchmark item.
    """
    texts = texts.select(texts[id_column].alias("id"), texts[text_column].cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PIECE_BYTES):
            column = batch.column("text")
            text, place, template, slots, length = _item_windows(column) if passes is None else _text_windows(column, passes, lengths or [])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * WINDOW), pa.array(slots.ravel()))
            columns = [batch.column("id").take(pa.array(text)), pa.array(place), pa.array(template), lists, pa.array(length, pa.int32())]
            yield pa.record_batch(columns, names=["id", "place", "template", "slots", "length"])

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, place long, template long, slots array<long>, length int")


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for every template in the benchmark; of fixed size."""
    at = F.shiftrightunsigned("template", 64 - FILTER_BITS)
    words = windows.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    rows = words.toPandas()
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    A document contains an item if it has at least least_share of the item's
    windows, either unchanged or with slots changed consistently, over the
    whole text or in one occurrence. Gives the ids, n_windows (of the item),
    n_found and n_unchanged (where it was found), and reparameterised (true if
    the match rests on changed slots).

    An item without a window, as it is short or mostly numbers and names, is
    found unchanged only: its words in a row, eight at a time if it has more.
    So an item of one word is in every text with that word. Characters of
    scripts without spaces count as words.

    Null and empty texts match nothing. Repeated rows of either table count once. Rows without an id
    are left out.
    """
    items = template_windows(benchmark.where(benchmark[item_column].isNotNull()), item_column, item_text)
    passes = _filter(items)
    lengths = [r.length for r in items.where("length > 0").select("length").distinct().collect()]
    items = items.select(F.col("id").alias("item"), F.col("place").alias("item_place"), "template", F.col("slots").alias("item_slots")).distinct()
    totals = items.groupBy("item").agg(F.count_distinct("item_place").alias("n_windows"))
    found = template_windows(docs.where(docs[id_column].isNotNull()), id_column, text_column, passes, lengths).drop("length")
    hits = _by_occurrence(found.join(items, "template"))
    pair = ["id", "item", "part"]
    counts = hits.groupBy(*pair, "item_place").agg(F.max("same").alias("same")).groupBy(*pair)
    counts = counts.agg(F.count("*").alias("n_found"), F.count_if("same").alias("n_unchanged"))
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new")), lambda p: p["old"] != 0)
    values = hits.where("not same").select(*pair, F.explode(pairs).alias("p")).groupBy(*pair, "p.old").agg((F.min("p.new") != F.max("p.new")).alias("mixed"))
    mixed = values.groupBy(*pair).agg(F.max("mixed").alias("mixed"))
    judged = counts.join(mixed, pair, "left").join(totals, "item")
    least = F.col("n_windows") * least_share
    exact, consistent = F.col("n_unchanged") >= least, ~F.coalesce("mixed", F.lit(False))
    kept = judged.where((F.col("n_found") >= least) & (exact | consistent))
    best = kept.groupBy("id", "item", "n_windows").agg(F.max(F.struct(exact.alias("exact"), "n_found", "n_unchanged")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "n_windows", "best.n_found", "best.n_unchanged", (~F.col("best.exact")).alias("reparameterised"))


def _by_occurrence(hits: DataFrame) -> DataFrame:
    """Each hit as part of the whole text, of its offset between text and item, and of the run of neighbouring offsets.

    A single offset tells apart the places of an item that repeats itself; a
    run holds an occurrence together whose names have more or fewer words.
    """
    hits = hits.select("id", "item", "item_place", (F.col("place") - F.col("item_place")).alias("offset"), (F.col("slots") == F.col("item_slots")).alias("same"), "slots", "item_slots")
    order = Window.partitionBy("id", "item").orderBy("offset")
    hits = hits.withColumn("opens", F.coalesce(F.col("offset") - F.lag("offset").over(order) > SHIFT, F.lit(False)).cast("long"))
    hits = hits.withColumn("run", F.sum("opens").over(order))
    parts = [F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in (("text", F.lit(0).cast("long")), ("offset", F.col("offset")), ("run", F.col("run")))]
    return hits.select("id", "item", "item_place", "same", "slots", "item_slots", F.explode(F.array(*parts)).alias("part"))
