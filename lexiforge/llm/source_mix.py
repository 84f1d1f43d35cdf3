"""Mix sources to target weights.

The mix is dealt in blocks of equal size. Sainte-Laguë apportionment gives
each block to the source, and within it to the shard of documents, with the
highest quotient of its target and the odd number of blocks it would then
have had. That makes whole quotas whose shares are as near to the targets as
whole blocks can be. A seeded selection then picks each shard's blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Words in a block.
BLOCK = 64

#: Words in a source's shard, unless the corpus would have more than SHARDS of them.
SHARD_WORDS = 1 << 18
SHARDS = 1 << 16


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by the highest quotients votes / 1, votes / 3, votes / 5, ..., with at most so many for each.

    Giving seats one by one is the same as rounding votes / divisor for the
    divisor that gives away all of them, which bisection finds.
    """
    seats = min(seats, int(most[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    given = lambda divisor: np.minimum(np.floor(votes / divisor + 0.5), most).astype(np.int64)
    low, high = 0.0, 2.0 * float(votes.max()) + 1.0  # too many seats, too few
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() >= seats else (low, middle)
    out = given(high)
    more = np.flatnonzero((given(low) if low else most) > out)  # equal quotients for the last seats
    out[more[: seats - int(out.sum())]] += 1
    return out


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Share total by weight; a source takes repeats times its size at most, and the others share the rest."""
    out, full = np.zeros(len(sizes)), sizes <= 0
    while not full.all():
        rest = total - out[full].sum()
        share = rest * weights / weights[~full].sum()
        over = ~full & (share > repeats * sizes)
        if not over.any():
            out[~full] = share[~full]
            break
        out[over] = repeats * sizes[over]
        full |= over
    return out


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Say how many words of each document the mix takes.

    Sources in the order of their code points, null last, have the weights in
    turn, over and over. The mix has share times the words of all documents. A
    source is taken repeats times at most, and so is a document.

    Adds size, source_size, target (the source's words in the mix) and taken to
    all columns, or replaces those. taken counts repeats. Reruns agree, for the
    order of documents comes from their id, and for repeated or null ids from
    their size; equal rows may swap their figures. An empty table gives an
    empty table.
    """
    docs = docs.withColumn("size", F.coalesce(size, F.lit(0)).cast("long")).drop("source_size", "target", "taken")
    rows = docs.select(F.struct("*").alias("row"), F.col("size"), docs[source_column].cast("string").alias("source"), F.xxhash64(docs[id_column], F.lit(seed)).alias("place"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("words")).toPandas()
    sources = F.broadcast(rows.sparkSession.createDataFrame(_sources(totals, weights, share, repeats), _SOURCES))
    # A document's shard follows from the hash of its id, so that the hot source is spread like all others.
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("in_source"))).withColumn("shard", F.pmod("place", "shards"))

    def share_out(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("of_shard")
        words = own["words"].to_numpy(float)
        blocks = np.ceil(words / BLOCK).astype(np.int64)
        given, blocks = apportion(words, int(own["quota"].iloc[0]), blocks * repeats), np.maximum(blocks, 1)
        return own[["of_source", "of_shard"]].assign(blocks=blocks, whole=given // blocks, extra=given % blocks)

    shards = rows.groupBy(F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "quota").agg(F.sum("size").alias("words"))
    quotas = shards.groupBy("of_source").applyInPandas(share_out, "of_source string, of_shard long, blocks long, whole long, extra long")

    rows = rows.join(quotas, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")))
    order = Window.partitionBy("of_source", "of_shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(order))
    taken = F.col("whole") * F.col("size") + _selected(F.col("end"), seed) - _selected(F.col("end") - F.col("size"), seed)
    return rows.select("row.*", "source_size", "target", taken.cast("long").alias("taken"))


_SOURCES = "in_source string, shards long, source_size long, target double, quota long"


def _sources(totals: pd.DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> list[tuple]:
    """For each source: its number of shards, its words, its target and its blocks in the mix."""
    found = [(s if isinstance(s, str) else None, int(n)) for s, n in zip(totals["source"], totals["words"])]
    found.sort(key=lambda f: (f[0] is None, f[0] or ""))
    sizes = np.array([n for _, n in found], float)
    total = sum(n for _, n in found)
    wanted = targets(sizes, np.resize(np.array(weights, float), len(found)), share * total, repeats)
    quotas = apportion(wanted, int(round(wanted.sum() / BLOCK)), np.ceil(sizes / BLOCK) * repeats)
    # Shards follow from the source's own words, so that each has many blocks however large the corpus is.
    spread = max(SHARD_WORDS, -(-total // SHARDS))
    return [(name, max(1, -(-n // spread)), n, float(target), int(quota)) for (name, n), target, quota in zip(found, wanted, quotas)]


def _selected(words: Column, seed: int) -> Column:
    """Words of the blocks taken once more that come before a place in the shard.

    Every extra-th part of the shard has one such block, from a seeded start on.
    """
    start = F.pmod(F.xxhash64("of_source", "of_shard", F.lit(seed)), F.col("blocks"))
    before = lambda block: F.floor((start + block) * F.col("extra") / F.col("blocks"))
    block = F.floor(words / BLOCK)
    return (before(block) - before(F.lit(0))) * BLOCK + (words - block * BLOCK) * (before(block + 1) - before(block))
