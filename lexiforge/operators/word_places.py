"""Where the words of a lexicon stand in block texts.

A block's task follows all its positions through the words at once, character by
character.  Most positions begin no word and drop out after a few characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lexiforge.operators.gram_counts import block_chars, by_block
from lexiforge.operators.ngrams import SLOT, deal_blocks


def word_places(chars: np.ndarray, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``chars`` where one of the different ``words`` starts, and which word it is, length by length."""
    lengths = np.array([len(w) for w in words], np.int64)
    longest = int(lengths.max(initial=1))
    spelt = np.array(words, f"<U{longest}").view(np.uint32).reshape(len(words), longest).astype(np.int64)
    # Words and places with the same beginning so far share a number; a character has 21 bits.
    left, word_start = np.arange(len(words)), np.zeros(len(words), np.int64)
    at, start = np.arange(len(chars)), np.zeros(len(chars), np.int64)
    for k in range(longest if len(words) else 0):
        left = left[lengths[left] > k]
        starts, word_start[left] = np.unique(word_start[left] << 21 | spelt[left, k], return_inverse=True)
        inside = at + k < len(chars)
        at, start = at[inside], start[inside]
        key = start << 21 | chars[at + k]
        start = np.minimum(np.searchsorted(starts, key), len(starts) - 1)
        met = starts[start] == key
        at, start = at[met], start[met]
        whole = np.full(len(starts), -1)
        ended = left[lengths[left] == k + 1]
        whole[word_start[ended]] = ended
        word = whole[start]
        yield at[word >= 0], word[word >= 0]


def _first_two(chars: np.ndarray) -> Iterator[dict[str, pa.Array]]:
    """The different pairs of neighbouring characters in a text between two edges."""
    pairs = np.unique(chars[1:-2].astype(np.uint32) << np.uint32(16) | chars[2:-1])
    spelt = np.stack([pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)], 1).astype(np.uint32).view("<U2").ravel()
    yield {"_first": pa.array(spelt, pa.string())}


def find_words(pieces: DataFrame, words: DataFrame, scope: Sequence[str], n_partitions: int, places: bool = True) -> DataFrame:
    """``scope, _slot, block_id``, the columns of ``words`` and ``pos`` (from 1) for every occurrence of a word in a block's text.

    Without ``places``, there is one row for each word of a block, with the number ``n``
    of its occurrences.  ``words`` has a unique ``word`` column, of cleaned words with two
    characters at least.  A block gets only words whose first two characters it holds.
    """
    part, found = [*scope, SLOT, "block_id"], "pos" if places else "n"
    firsts = by_block(pieces, scope, n_partitions, lambda texts, keys: StructType(list(texts.select(*keys).schema.fields)).add("_first", StringType()), _first_two)
    wanted = words.withColumn("_first", F.substring("word", 1, 2)).join(firsts, "_first").select(*part, *words.columns)
    texts = deal_blocks(pieces.where(F.col("n_chars") > 0), scope, n_partitions).select(*part, "char_start", "clean", "block_copies")

    def look(block: pa.Table, words: pa.Table) -> pa.Table:
        if not len(block) or not len(words):
            return words.slice(0, 0).append_column(found, pa.array([], pa.int64()))
        met = list(word_places(block_chars(block)[1:-1], words["word"].to_pylist()))
        word = np.concatenate([w for _, w in met])
        if places:
            return words.take(pa.array(word)).append_column(found, pa.array(np.concatenate([at for at, _ in met]) + 1))
        n = np.bincount(word, minlength=len(words))
        return words.append_column(found, pa.array(n)).filter(pa.array(n > 0))

    schema = StructType(list(wanted.schema.fields)).add(found, LongType())
    return texts.groupBy(*part).cogroup(wanted.groupBy(*part)).applyInArrow(look, schema)
