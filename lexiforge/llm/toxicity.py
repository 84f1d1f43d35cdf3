"""Score documents for toxicity with a weighted lexicon.

The lexicon's entries are beginnings of words, so that inflected forms count,
each with a weight. Texts are folded first: characters that look alike become
one, whether they are letters of another script, full-width forms or digits and
signs that stand in for letters (1d10t). One pass of an Aho-Corasick automaton
finds all entries in a text, and the exception phrases that make an entry
harmless. The weights of what is left, set against the text's length, give the score.

Lexicon, exceptions and the scale of the score are learnt from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiforge.llm.arrays import slices
from lexiforge.session import stored

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 20000

#: Entries of the lexicon and exception phrases, at most; both travel to every task.
LEXICON_SIZE, EXCEPTIONS = 2000, 2000

#: Letters that an entry has: fewer say too little, and more than the longest are cut off.
SHORTEST, LONGEST = 3, 12

#: Evidence (twice the log likelihood ratio) that a word's beginning must show to enter the lexicon.
LEAST_EVIDENCE = 20.0

#: Clean documents that a phrase needs to become an exception.
LEAST_CLEAN = 3

#: Text a task scores at a time.
PIECE_BYTES = 1 << 20

#: What looks alike, and what it is read as. l, 1 and | are read as i, since none can be told from the others.
LOOKALIKES = {
    "a": "аɑα4@",
    "b": "ЬвβƄ8",
    "c": "сϲⅽ",
    "d": "ԁⅾ",
    "e": "еєε3€",
    "g": "ɡ",
    "h": "һ",
    "i": "іιlӏⅼ1|!¡",
    "j": "јϳ",
    "k": "кκ",
    "m": "мⅿ",
    "n": "ո",
    "o": "оοσ0",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ5$",
    "t": "тτ7+",
    "u": "υս",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ×",
    "y": "уγ",
    "z": "ᴢ2",
}

_ALIKE = {other: letter for letter, others in LOOKALIKES.items() for other in others.lower()}
#: Full-width letters and digits read as plain ones do.
_ALIKE |= {chr(ord(c) + 0xFEE0): _ALIKE.get(c, c) for c in "0123456789abcdefghijklmnopqrstuvwxyz"}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, exception phrases, and the scale of the score.

    With the found weights' sum W and n words, the score is
    1 / (1 + exp(-(base + slope * log(1 + W) - ease * log(1 + n)))).
    """

    lexicon: Mapping[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    base: float = -4.0
    slope: float = 4.0
    ease: float = 0.5


def folded(text: Column) -> Column:
    """Words of a text in lower case with lookalikes folded, each between single spaces; null reads as empty.

    Signs that close a word (idiot!) are punctuation, not letters.
    """
    plain = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    plain = F.regexp_replace(plain, r"[!|+$@€]+(?![\p{L}\p{N}])", " ")
    pairs = sorted(_ALIKE.items())
    plain = F.translate(plain, "".join(other for other, _ in pairs), "".join(letter for _, letter in pairs))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(" "))


def fold(word: str) -> str:
    """The folding of a lexicon entry or phrase, for lexicons that are written by hand."""
    return " ".join("".join(_ALIKE.get(c, c) for c in part) for part in word.lower().split())


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn lexicon, exceptions and scale from labelled documents.

    Of the labelled documents, those SAMPLE_ROWS with the smallest hash of
    their id are used, in whole. Four fifths of them give the lexicon and the
    rest the scale, as weights look too good on the texts they come from. Rows
    without a label or text don't count. Without documents of both kinds the
    lexicon is empty.
    """
    labels = labels.select(labels[id_column].alias("id"), (labels[label_column].cast("int") > 0).alias("toxic")).where("toxic is not null")
    chosen = labels.distinct().orderBy(F.xxhash64("id"), "id", "toxic").limit(SAMPLE_ROWS)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), "id").select("toxic", (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("scale"), folded(F.col("text")).alias("text"))
    sample = stored(sample, "toxicity")
    entries = sample.where("not scale").select("toxic", "text")
    kinds = {row.toxic: row["count"] for row in entries.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, base=0.0 if True in kinds else -4.0)
    lexicon = _lexicon(entries)
    model = ToxicityModel(lexicon, _exceptions(entries, lexicon, kinds[True], kinds[False]))
    return _scaled(sample.where("scale"), model)


def _lexicon(entries: DataFrame) -> dict[str, float]:
    """Beginnings of words that toxic documents have far more often, with their log odds.

    A word counts once for each pair of neighbours it has, not for each
    document, so that passages which many documents share don't pass for evidence.
    """
    edge = F.array(F.lit(""))
    words = F.split(F.trim("text"), " ")
    # Three copies of the words, shifted against each other: each word beside the one before and the one after.
    near = F.arrays_zip(F.concat(edge, edge, words).alias("after"), F.concat(edge, words, edge).alias("word"), F.concat(words, edge, edge).alias("before"))
    uses = entries.select("toxic", F.inline(near)).where(F.length("word") >= SHORTEST)
    uses = uses.select("toxic", F.substring("word", 1, LONGEST).alias("word"), F.xxhash64("before", "word", "after").alias("near")).distinct()
    counts = stored(uses.groupBy("word").agg(F.count(F.when(F.col("toxic"), 1)).alias("a"), F.count(F.when(~F.col("toxic"), 1)).alias("b")), "toxicity-words")
    toxic, clean = (n or 0 for n in counts.agg(F.sum("a"), F.sum("b")).collect()[0])
    if not toxic or not clean:
        return {}
    starts = F.explode(F.transform(F.sequence(F.lit(SHORTEST), F.length("word")), lambda k: F.substring("word", F.lit(1), k)))
    counts = counts.select(starts.alias("start"), "a", "b").groupBy("start").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    part = lambda n, share: F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * share))).otherwise(0.0)
    evidence = 2 * (part(F.col("a"), toxic / (toxic + clean)) + part(F.col("b"), clean / (toxic + clean)))
    weight = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    found = counts.select("start", "a", "b", evidence.alias("evidence"), weight.alias("weight")).where((F.col("weight") > 1) & (F.col("evidence") >= LEAST_EVIDENCE))
    best = found.orderBy(F.desc("evidence"), F.desc(F.length("start")), "start").limit(LEXICON_SIZE).collect()
    kept: dict[str, float] = {}
    for row in best:  # the strongest first: of idio, idiot and idiots, one stands for all
        shorter = [kept[row.start[:k]] for k in range(SHORTEST, len(row.start)) if row.start[:k] in kept]
        longer = any(other.startswith(row.start) for other in kept)
        if not longer and all(row.weight > weight + 1 for weight in shorter):
            kept[row.start] = row.weight
    return kept


def _exceptions(entries: DataFrame, lexicon: Mapping[str, float], toxic: int, clean: int) -> frozenset[str]:
    """Phrases of two words with a lexicon entry that are less than twice as common in toxic documents as in clean ones."""
    if not lexicon:
        return frozenset()
    spots = "(?= (" + "|".join(f"{start}[^ ]* [^ ]+|[^ ]+ {start}[^ ]*" for start in sorted(lexicon)) + ") )"
    phrases = entries.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(spots), 1))).alias("phrase"))
    counts = phrases.groupBy("phrase").agg(F.count(F.when(F.col("toxic"), 1)).alias("a"), F.count(F.when(~F.col("toxic"), 1)).alias("b"))
    harmless = counts.where((F.col("b") >= LEAST_CLEAN) & (2 * F.col("b") * toxic > F.col("a") * clean))
    return frozenset(row.phrase for row in harmless.orderBy(F.desc("b"), "phrase").limit(EXCEPTIONS).collect())


def _scaled(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the score's scale by logistic regression on found weight and length."""
    rows = _found(sample.select("toxic", "text"), model).select("toxic", "weight", "words").toArrow()
    toxic = rows["toxic"].to_numpy(zero_copy_only=False).astype(float)
    if len(set(toxic)) < 2:
        return model
    inputs = np.stack([np.ones(len(toxic)), np.log1p(rows["weight"].to_numpy()), -np.log1p(rows["words"].to_numpy())], axis=1)
    scale = np.array([model.base, model.slope, model.ease])
    start = scale.copy()
    for _ in range(50):  # Newton steps with a pull towards the start, which keeps separable samples finite
        likely = 1 / (1 + np.exp(-np.clip(inputs @ scale, -40, 40)))
        slope = inputs.T @ (toxic - likely) - (scale - start)
        curve = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + np.eye(3)
        scale = scale + np.clip(np.linalg.solve(curve, slope), -1, 1)
    # More weight never lowers a score, and more words never raise it.
    return ToxicityModel(model.lexicon, model.exceptions, float(scale[0]), float(max(scale[1], 0)), float(max(scale[2], 0)))


def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    """Entries match where a word begins, exception phrases where whole words do."""
    found = ahocorasick.Automaton()
    for start, weight in model.lexicon.items():
        found.add_word(f" {start}", (len(start), weight))
    for phrase in model.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
    if len(found):
        found.make_automaton()
    return found


def _weight(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum over words of the heaviest entry that begins there, unless an exception phrase covers the word."""
    if not len(automaton):
        return 0.0
    words: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(text):
        start = end - length + 1
        if weight:
            words[start] = max(words.get(start, 0.0), weight)
        else:
            harmless.append((start, end))
    for start, end in harmless:
        for at in [at for at in words if start <= at < end] if len(words) < end - start else range(start, end):
            words.pop(at, None)
    return math.fsum(words.values())


def _found(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the folded text by the weight found in it and its number of words."""
    rest = [c for c in rows.columns if c != "text"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model)
        for batch in slices(batches, "text", PIECE_BYTES):
            texts = batch.column("text").to_pylist()
            columns = [pa.array([_weight(t, automaton) for t in texts], pa.float64()), pa.array([t.count(" ") - 1 if len(t) > 2 else 0 for t in texts], pa.int64())]
            yield pa.record_batch([*[batch.column(c) for c in rest], *columns], names=[*rest, "weight", "words"])

    schema = rows.select(*rest, F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("words")).schema
    return rows.select(*rest, "text").mapInArrow(task, schema)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is more toxic) to every document, from its whole text.

    Only the text is read. Null, empty and wordless texts have no weight and
    get the model's lowest base score. All columns pass through, repeated rows too;
    a column named score is replaced.
    """
    docs = docs.drop("score")
    rows = docs.select(F.struct("*").alias("row"), folded(docs[text_column]).alias("text"))
    odds = model.base + model.slope * F.log1p("weight") - model.ease * F.log1p("words")
    return _found(rows, model).select("row.*", (1 / (1 + F.exp(-odds))).alias("score"))
