"""Cleaning, block assignment and the pieces that n-grams are cut from.

A corpus is a DataFrame with a raw ``text`` column, an order given by
``order`` columns and optional ``scope`` columns (a corpus per scope value,
e.g. per category).  The order must be total apart from copies: rows equal
in ``scope + order`` are identical and each copy is a record of its own.

Blocking follows the size rule of the job: each record weighs the UTF-8
length of its raw text plus one; with ``total`` the weight of the corpus,
``n_blocks = total div block_bytes + 1``, ``width = ceil(total / n_blocks)``
and a record starting at byte ``offset`` lies in block ``offset div width``.
Blocks therefore depend only on the data and ``block_bytes``.

Copies are collapsed into one row with a ``copies`` count before anything is
shuffled, so a record repeated a billion times costs one row.  A run of
copies that straddles block edges is split arithmetically into one *piece*
per block, holding the number of its copies in that block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.functions.text import clean_col, clean_whole_col
from lexiforge.operators.prefix import running_totals
from lexiforge.session import stored


def clean_text(corpus: DataFrame, text: str = "text", out: str = "clean") -> DataFrame:
    """Add the cleaned text: only 0-9, A-Z, a-z and U+4E00-U+9FA5 remain."""
    return corpus.withColumn(out, clean_col(text))


def collapse_copies(
    corpus: DataFrame, keys: Sequence[str], text: str = "text", copies_possible: bool = True
) -> DataFrame:
    """One row per distinct record key with its ``copies`` count.

    Rows equal in ``keys`` must be identical.  The aggregation combines
    map-side first, so a hot group of copies never reaches one task whole.
    When keys are known to be unique, ``copies_possible=False`` skips the
    shuffle.
    """
    if not copies_possible:
        return corpus.select(*keys, F.coalesce(F.col(text), F.lit("")).alias(text), F.lit(1).cast("long").alias("copies"))
    return corpus.groupBy(*keys).agg(
        F.max(F.coalesce(F.col(text), F.lit(""))).alias(text),
        F.count(F.lit(1)).alias("copies"),
    )


def record_offsets(
    records: DataFrame,
    order: Sequence[str],
    scope: Sequence[str] = (),
    text: str = "text",
    n_buckets: int | None = None,
) -> DataFrame:
    """Replace the text by ``size`` (raw UTF-8 bytes + 1), ``clean``, ``n_chars`` and
    the byte and character offsets of each record group within its scope.

    ``records`` is the output of :func:`collapse_copies`.  The cleaned records
    are written once, since the offsets and the text itself are read in passes of their own.
    """
    sized = records.select(
        "*",
        (F.octet_length(F.col(text)) + F.lit(1)).cast("long").alias("size"),
        clean_whole_col(text).alias("clean"),
    ).withColumn("n_chars", F.length("clean").cast("long")).drop(text)
    sized = stored(sized, "records")
    # Only the small key columns travel through the range shuffle.
    keys = sized.select(*scope, *order, "copies", "size", "n_chars")
    offs = running_totals(
        keys,
        order=list(order),
        values={
            "bytes": F.col("copies") * F.col("size"),
            "chars": F.col("copies") * F.col("n_chars"),
        },
        scope=scope,
        n_buckets=n_buckets,
    ).select(*scope, *order, "before_bytes", "total_bytes", "before_chars", "total_chars")
    return sized.join(offs, on=[*scope, *order], how="inner")


def split_into_blocks(offsets: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each record group into one piece per block it touches.

    Adds ``block_id``, ``n_blocks``, ``block_copies`` (copies of the record
    in that block), ``first_copy`` and ``char_start`` (offset of the piece's
    first character within the scope's cleaned text).
    """
    bb = int(block_bytes)
    n_blocks = F.expr(f"total_bytes div {bb}") + F.lit(1)
    with_geo = offsets.withColumn("n_blocks", n_blocks).withColumn(
        "width", F.expr("(total_bytes + n_blocks - 1) div n_blocks")
    )
    first = F.expr("before_bytes div width")
    last = F.expr("(before_bytes + (copies - 1) * size) div width")
    exploded = with_geo.withColumn("block_id", F.explode(F.sequence(first, last)))
    lo = F.expr(
        "CASE WHEN block_id * width - before_bytes <= 0 THEN 0L "
        "ELSE (block_id * width - before_bytes + size - 1) div size END"
    )
    hi = F.least(F.col("copies") - 1, F.expr("((block_id + 1) * width - 1 - before_bytes) div size"))
    pieces = (
        exploded.withColumn("first_copy", lo)
        .withColumn("block_copies", hi - F.col("first_copy") + 1)
        .where(F.col("block_copies") > 0)
        .withColumn("char_start", F.col("before_chars") + F.col("first_copy") * F.col("n_chars"))
        .drop("width")
    )
    return pieces


def assign_blocks(
    corpus: DataFrame,
    order: Sequence[str],
    block_bytes: int,
    scope: Sequence[str] = (),
    text: str = "text",
    copies_possible: bool = True,
    n_buckets: int | None = None,
) -> DataFrame:
    """Pieces of the corpus, one row per (record group, block).

    Columns: scope, order, ``clean``, ``n_chars``, ``size``,
    ``copies``, ``block_id``, ``n_blocks``, ``block_copies``,
    ``first_copy``, ``char_start``, plus the byte offsets and totals.
    """
    records = collapse_copies(corpus.select(*scope, *order, text), [*scope, *order], text, copies_possible)
    offs = record_offsets(records, order, scope, text, n_buckets)
    return split_into_blocks(offs, block_bytes)


def block_rows(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Back to one row per corpus row: ``keys`` and ``block_id``, repeated
    once per copy."""
    return pieces.select(*keys, "block_id", F.explode(F.sequence(F.lit(1), F.col("block_copies"))).alias("_c")).drop("_c")


def dense_block_index(corpus: DataFrame, pieces: DataFrame, groups: Sequence[str], block_bytes: int, text: str = "text") -> DataFrame:
    """Add ``block_index``: blocks numbered 0, 1, 2, ... across all groups.

    Each group's block count follows from its weight alone, so a per-group
    aggregation (combined map-side) and a running sum over the groups give
    every group's first index; no pass over the pieces is needed.
    """
    weights = corpus.groupBy(*groups).agg(
        F.sum(F.octet_length(F.coalesce(F.col(text), F.lit(""))) + F.lit(1)).cast("long").alias("_w")
    )
    counts = weights.select(*groups, (F.expr(f"_w div {int(block_bytes)}") + 1).alias("_nb"))
    firsts = running_totals(counts, order=list(groups), values={"blocks": F.col("_nb")}).select(*groups, "before_blocks")
    return pieces.join(firsts, list(groups), "inner").withColumn(
        "block_index", F.col("before_blocks") + F.col("block_id")
    ).drop("before_blocks")
