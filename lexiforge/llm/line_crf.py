"""Score documents by labelling each of their lines good or bad.

A linear-chain conditional random field reads a document as a sequence of
lines. A line's label depends on its own features, on those of the lines next
to it, and on the neighbours' labels. Forward-backward gives each line its
probability of being good; weighted by length, these make up the document's
score.

Training needs labels for documents only: each line starts with its
document's label. The model is a few hundred numbers, fitted on a bounded
sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.llm.arrays import SPACE, SPARE, flat_text, slices, word_bounds, word_hashes

#: Text a task handles at a time.
PIECE_BYTES, PIECE_ROWS = 1 << 18, 1 << 12

#: Labelled documents to learn from, and their text together, at most. Both bound the driver's memory; scoring reads everything.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 24 << 20

_ASCII = np.arange(256)
_CLASSES = np.stack(
    [
        (_ASCII >= 65) & (_ASCII <= 90),  # capitals
        (_ASCII >= 48) & (_ASCII <= 57),  # digits
        np.isin(_ASCII, [ord(c) for c in ".,;:'\"()-"]),  # marks of running text
        np.isin(_ASCII, [ord(c) for c in "!?"]),
        (_ASCII > 32) & (_ASCII < 127) & ~np.isin(_ASCII, [ord(c) for c in ".,;:'\"()-!?"]) & ~((_ASCII >= 48) & (_ASCII <= 57)) & ~((_ASCII | 32) >= 97) | np.isin(_ASCII, [ord(c) for c in "{}|~^_`[]\\@"]),
        _ASCII >= 128,
    ]
)
#: Bounds between the steps of each share and of the mean word length; a line's features say which it passes.
_STEPS = np.array([0.01, 0.03, 0.08, 0.16, 0.3, 0.5])
_LENGTHS = np.array([2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 10.0, 14.0])
_WORDS = np.array([2, 4, 8, 16, 32, 64])


@dataclass(frozen=True)
class Model:
    """Weights of the features for good, and of two good or two bad lines in a row."""

    weights: np.ndarray
    stay: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that has a word, the line's length in bytes, and each text's first line."""
    flat, offsets = flat_text(column)
    starts, ends, first = word_bounds(flat, offsets)
    if not len(starts):
        return np.zeros((0, 1), np.float32), np.zeros(0), np.zeros(len(column) + 1, np.int64)
    breaks = np.append(0, np.cumsum(flat[:-SPARE] == 10))[starts]
    text = np.repeat(np.arange(len(column)), np.diff(first))
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(breaks) != 0) | (np.diff(text) != 0)
    lines = np.flatnonzero(new)
    words = np.diff(lines, append=len(starts)).astype(np.float64)
    begin, end = starts[lines], ends[np.append(lines[1:], len(starts)) - 1]
    size = np.add.reduceat(ends - starts, lines).astype(np.float64)
    shares = []
    for kind in _CLASSES:
        total = np.append(0, np.cumsum(kind[flat[:-SPARE]], dtype=np.int64))
        shares.append((total[end] - total[begin]) / size)
    hashes = word_hashes(flat, starts, ends)
    again = np.append(False, hashes[1:] == hashes[:-1]) & ~new  # the word before, once more
    shares.append(np.add.reduceat(again.astype(np.float64), lines) / words)
    mean = size / words
    parts = [np.ones((len(lines), 1))]
    parts += [(share[:, None] > _STEPS) for share in shares]
    parts += [mean[:, None] > _LENGTHS, words[:, None] > _WORDS]
    own = np.hstack(parts).astype(np.float32)
    around = np.zeros((len(lines), own.shape[1] * 2), np.float32)
    follows = text[lines][1:] == text[lines][:-1]
    around[1:, : own.shape[1]] = own[:-1] * follows[:, None]
    around[:-1, own.shape[1] :] = own[1:] * follows[:, None]
    return np.hstack([own, around]), size, np.searchsorted(text[lines], np.arange(len(column) + 1))


def _features_in_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for many texts, read a piece at a time: what it takes besides the features stays small."""
    pieces = slices(iter([pa.record_batch([texts], names=["text"])]), "text", PIECE_BYTES, PIECE_ROWS)
    found = [_features(piece.column("text")) for piece in pieces]
    lines = np.concatenate([np.zeros(1, np.int64), *(np.diff(first) for _, _, first in found)])
    worded = [(features, size) for features, size, _ in found if len(size)] or [(np.zeros((0, 1), np.float32), np.zeros(0))]
    return np.concatenate([f for f, _ in worded]), np.concatenate([s for _, s in worded]), np.cumsum(lines)


def _marginals(scores: np.ndarray, stay: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it has the label of the line before.

    Forward-backward over all texts side by side, one line of each at a time.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    live = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")
    # Log odds of good against bad, from the lines before and from those after.
    pull = lambda odds: np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)
    ahead, behind = np.zeros(len(scores)), np.zeros(len(scores))
    for k in range(1, steps):
        rows = begin[: live[k]] + k
        ahead[rows] = pull(ahead[rows - 1] + scores[rows - 1])
    for k in range(steps - 2, -1, -1):
        rows = begin[: live[k + 1]] + k
        behind[rows] = pull(behind[rows + 1] + scores[rows + 1])
    good = 1 / (1 + np.exp(-np.clip(ahead + scores + behind, -60, 60)))
    same = np.zeros(len(scores))
    rows = np.setdiff1d(np.arange(len(scores)), first[:-1])
    left, right = (ahead + scores)[rows - 1], (scores + behind)[rows]
    agree = np.logaddexp(left + right, 0) + stay
    same[rows] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - agree, -60, 60)))
    return good, same


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 150, decay: float = 1e-3) -> Model:
    """Maximum likelihood by Adam steps, with every line labelled as its document."""
    features, size, first = _features_in_pieces(texts)
    if not len(size) or len(set(labels.tolist())) < 2:
        return Model(np.zeros(1), 0.0)
    line_label = np.repeat(labels.astype(float), np.diff(first))
    inner = np.ones(len(size), bool)
    inner[first[:-1][first[:-1] < len(size)]] = False
    share = np.sqrt(size) / np.repeat(np.maximum(np.add.reduceat(np.append(np.sqrt(size), 0), np.minimum(first[:-1], len(size))), 1e-9), np.diff(first))
    weights = np.zeros(features.shape[1] + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        good, same = _marginals((features @ weights[:-1].astype(np.float32)).astype(float), weights[-1], first)
        slope = np.append(features.T @ ((line_label - good) * share).astype(np.float32), ((1 - same) * share)[inner].sum()) / len(texts) - decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights[-1] = min(weights[-1], 2.0)  # all lines of a text share their label here; leave them a will of their own
    return Model(weights[:-1], float(weights[-1]))


def score(texts: pa.Array, model: Model, otherwise: float) -> np.ndarray:
    """Length-weighted probability of good lines; otherwise for texts without words."""
    features, size, first = _features(texts)
    out = np.full(len(texts), otherwise)
    if len(size) and len(model.weights) == features.shape[1]:
        good, _ = _marginals(features @ model.weights, model.stay, first)
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[first])
        some = np.diff(first) > 0
        out[some] = np.clip(total(good * size)[some] / total(size)[some], 0, 1)
    return out


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> tuple[Model, float]:
    """Fit a model on labelled documents, and the share of good ones among them.

    Of the labelled documents, those SAMPLE_ROWS with the smallest hash of
    their id are used, in whole, so that reruns agree. One that would take the
    sample beyond SAMPLE_BYTES is passed over. Rows without a label or text don't count.
    """
    labels = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label")).where("label is not null")
    chosen = labels.distinct().orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_ROWS)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).join(F.broadcast(chosen), "id").where("text is not null")
    sizes = rows.select("id", F.octet_length("text").alias("n")).groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.xxhash64("id"), "id").collect()
    used, total = [], 0
    for row in sizes:
        if total + row.n <= SAMPLE_BYTES:
            used, total = [*used, row.id], total + row.n
    table = rows.where(F.col("id").isin(used)).select("id", "label", "text").orderBy("id", "label", "text").toArrow()
    if not len(table):
        return Model(np.zeros(1), 0.0), 0.5
    known = table["label"].to_numpy()
    return fit(table["text"].combine_chunks(), known), float(known.mean())


def classify(docs: DataFrame, model: Model, otherwise: float, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is better) to every document, from its whole text.

    Only the text is read. Null and blank texts get the score given as
    otherwise. All columns pass through; a column named score is replaced.
    """
    docs = docs.drop("score")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PIECE_BYTES, PIECE_ROWS):
            yield pa.record_batch([batch.column("row"), pa.array(score(batch.column("text"), model, otherwise))], names=["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), docs[text_column].cast("string").alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(task, schema).select("row.*", "score")
