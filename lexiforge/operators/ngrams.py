"""N-grams in context, cut from pieces of block text.

A block's text is never built as one string.  Each non-empty piece (a
record, or a run of copies of one record) carries the last character of
the piece before it and the first ``max_len`` characters after it, found by
windows over the block's pieces.  Pieces are hash-partitioned by block once;
every later per-block aggregation and join reuses that partitioning, so the
``N x max_len`` occurrences are generated, counted and scored inside the
task that holds the block and never cross the network.

For a whole-corpus text the blocks serve as bounded tiles.  The context of
a tile's first and last pieces comes from neighbouring tiles through
equi-joins on character offsets; empty and short tiles are handled because
the join looks at every tile starting within ``max_len`` characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Internal column that places blocks on partitions; it is constant per block.
SLOT = "_slot"


def context_pieces(
    pieces: DataFrame,
    scope: Sequence[str],
    max_len: int,
    span_blocks: bool = False,
    n_partitions: int | None = None,
) -> DataFrame:
    """Non-empty pieces with ``body``, ``left`` and ``ctx``, partitioned by block.

    ``pieces`` comes from :func:`lexiforge.operators.blocking.assign_blocks`.
    Output columns: scope, ``block_id``, ``char_start``, ``block_start``,
    ``body`` (the piece's cleaned text, copies repeated), ``n_body``,
    ``left`` (character before the piece, NULL at an edge), ``ctx`` (up to
    ``max_len`` characters after it) and ``n_text`` (length of the text the
    piece belongs to: its block, or with ``span_blocks`` its whole scope).  With ``span_blocks`` the only edges
    are the two ends of each scope's text; otherwise every block edge is one.

    The pieces are hash-partitioned by block into ``n_partitions``
    (default ``spark.sql.shuffle.partitions``), a fixed count that adaptive
    execution keeps.  The partition key is the internal ``_slot`` column,
    which deals blocks round-robin so that no task holds two blocks while
    another holds none; it is carried as a scope column.
    """
    L = int(max_len)
    n_parts = n_partitions or default_partitions(pieces)
    part = [*scope, SLOT, "block_id"]
    body = F.when(F.col("block_copies") == 1, F.col("clean")).otherwise(
        F.expr("repeat(clean, CAST(block_copies AS INT))")
    )
    p = deal_blocks(pieces.where(F.col("n_chars") > 0), scope, n_parts).select(
        *part,
        "char_start",
        body.alias("body"),
        (F.col("n_chars") * F.col("block_copies")).alias("n_body"),
        F.col("total_chars").alias("n_text"),
    )
    ordered = Window.partitionBy(*part).orderBy("char_start")
    whole = Window.partitionBy(*part)
    head = F.substring("body", 1, L)
    last = F.expr("substring(body, n_body, 1)")
    p = p.select(
        "*",
        F.lag(last).over(ordered).alias("left"),
        F.substring(F.array_join(F.collect_list(head).over(ordered.rowsBetween(1, L)), ""), 1, L).alias("ctx"),
        F.min("char_start").over(whole).alias("block_start"),
        F.max(F.col("char_start") + F.col("n_body")).over(whole).alias("block_end"),
    )
    if not span_blocks:
        return p.withColumn("n_text", F.col("block_end") - F.col("block_start")).drop("block_end")

    # Tile edges: character just before each tile and max_len characters after it.
    firsts = p.where(F.col("char_start") == F.col("block_start")).select(
        *scope,
        F.col("block_id").alias("_u"),
        F.col("block_start").alias("u_start"),
        F.substring(F.concat("body", "ctx"), 1, L).alias("u_head"),
    )
    lasts = p.where(F.col("char_start") + F.col("n_body") == F.col("block_end")).select(
        *scope, F.col("block_end").alias("u_end"), last.alias("u_last")
    )
    tiles = p.where(F.col("char_start") == F.col("block_start")).select(*part, "block_start", "block_end")
    left_carry = tiles.join(
        lasts, on=[*[tiles[s] == lasts[s] for s in scope], tiles["block_start"] == lasts["u_end"]], how="inner"
    ).select(*[tiles[s] for s in scope], tiles[SLOT], tiles["block_id"], F.col("u_last").alias("tile_left"))
    starts = firsts.withColumn("_bk", F.floor(F.col("u_start") / L))
    wants = tiles.select(
        *part, "block_end", F.explode(F.array(F.floor(F.col("block_end") / L), F.floor(F.col("block_end") / L) + 1)).alias("_bk")
    )
    right_carry = (
        wants.join(starts, on=[*scope, "_bk"], how="inner")
        .where((F.col("u_start") >= F.col("block_end")) & (F.col("u_start") < F.col("block_end") + L))
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(F.struct("u_start", "u_head"))).alias("_heads"))
        .select(*part, F.substring(F.array_join(F.col("_heads.u_head"), ""), 1, L).alias("tile_right"))
    )
    carried = p.join(left_carry, on=part, how="left").join(right_carry, on=part, how="left")
    return carried.select(
        *part,
        "char_start",
        "block_start",
        "body",
        "n_body",
        "n_text",
        F.coalesce("left", "tile_left").alias("left"),
        F.substring(F.concat(F.col("ctx"), F.coalesce(F.col("tile_right"), F.lit(""))), 1, L).alias("ctx"),
    )


def deal_blocks(pieces: DataFrame, scope: Sequence[str], n_partitions: int) -> DataFrame:
    """Add the partition key ``_slot`` and send each block's pieces to its partition."""
    index = "block_index" if "block_index" in pieces.columns else None
    return pieces.withColumn(SLOT, slot_col(scope, n_partitions, pieces.sparkSession, index)).repartition(n_partitions, SLOT)


def default_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


_SLOT_KEYS: dict[tuple[int, int], list[int]] = {}


def slot_keys(spark, n: int) -> list[int]:
    """For each partition r of an ``n``-way hash partitioning, the smallest
    non-negative long whose partition is r (Spark's Murmur3 placement).

    Found by a tiny job over ``64 * n`` integers, once per session.
    """
    key = (id(spark), n)
    if key not in _SLOT_KEYS:
        probe = spark.range(0, 64 * n).select("id", F.expr(f"pmod(hash(id), {n})").alias("r"))
        found = {row.r: row.x for row in probe.groupBy("r").agg(F.min("id").alias("x")).collect()}
        if len(found) < n:
            raise RuntimeError(f"could not place all {n} partitions")
        _SLOT_KEYS[key] = [int(found[r]) for r in range(n)]
    return _SLOT_KEYS[key]


def slot_col(scope: Sequence[str], n: int, spark, index: str | None = None) -> F.Column:
    """Partition key that deals blocks round-robin over ``n`` partitions.

    With ``index`` (a column numbering blocks densely across all scopes),
    block i goes to partition i mod n.  Otherwise block b of a scope goes to
    partition (b + offset) mod n, where the offset is a hash of the scope.
    """
    keys = slot_keys(spark, n)
    if index is not None:
        r = F.pmod(F.col(index), F.lit(n))
    else:
        offset = F.pmod(F.hash(*[F.col(c) for c in scope]), F.lit(n)) if scope else F.lit(0)
        r = F.pmod(F.col("block_id") + offset, F.lit(n))
    return F.get(F.from_json(F.lit(str(keys)), "array<bigint>"), r.cast("int"))


# Positions per chunk when cutting grams: short chunks keep each
# substring cheap (UTF-8 strings are walked from their start).
CHUNK = 32
EDGE = "\u0000"


def gram_starts(ctx_pieces: DataFrame, keep: Sequence[str], max_len: int) -> DataFrame:
    """One row per gram start position, with the chunk holding it.

    Each piece's text, with its left neighbour (or an edge marker) in front
    and its context behind, is cut by one linear regex pass into chunks of
    ``CHUNK`` start positions plus one character before and ``max_len``
    after.  Columns added: ``_chunk``, ``_j`` (chunk index) and ``_q``
    (1-based index in the chunk of the position, from 2).
    """
    L = int(max_len)
    pattern = f"(?s)(?=(.{{1,{CHUNK + L + 1}}})).{{1,{CHUNK}}}"
    ext = F.concat(F.coalesce(F.col("left"), F.lit(EDGE)), F.col("body"), F.col("ctx"))
    x = ctx_pieces.select(
        *keep, "char_start", "block_start", "n_body",
        F.posexplode(F.regexp_extract_all(ext, F.lit(pattern), 1)).alias("_j", "_chunk"),
    ).where(F.col("_j") * CHUNK < F.col("n_body"))
    last_q = F.least(F.lit(CHUNK + 1), F.col("n_body") - F.col("_j") * CHUNK + 1)
    return x.select("*", F.explode(F.sequence(F.lit(2), last_q.cast("int"))).alias("_q"))


def gram_lengths(starts: DataFrame, max_len: int, min_len: int = 1) -> DataFrame:
    """Explode each start into its grams of length ``min_len..max_len``
    (``_k``), stopping at the end of the text."""
    top_k = F.least(F.lit(int(max_len)), F.length("_chunk") - F.col("_q") + 1)
    return starts.where(top_k >= int(min_len)).select(
        "*", F.explode(F.sequence(F.lit(int(min_len)), top_k)).alias("_k")
    )


def _gram() -> F.Column:
    return F.expr("substring(_chunk, _q, _k)")


def ngram_occurrences(
    ctx_pieces: DataFrame,
    scope: Sequence[str],
    max_len: int,
    with_position: bool = True,
    min_len: int = 1,
) -> DataFrame:
    """Every gram of length ``min_len..max_len`` with its neighbours.

    Columns: scope, ``_slot``, ``block_id``, [``pos``], ``gram``,
    ``left_char``, ``right_char``.  ``pos`` is 1-based within the block
    text.  A NULL neighbour is an edge of the text.
    """
    keep = [*scope, SLOT, "block_id"]
    x = gram_lengths(gram_starts(ctx_pieces, keep, max_len), max_len, min_len)
    cols = [*keep]
    if with_position:
        cols.append((F.col("char_start") - F.col("block_start") + F.col("_j") * CHUNK + F.col("_q") - 1).alias("pos"))
    left = F.expr("substring(_chunk, _q - 1, 1)")
    right = F.expr("substring(_chunk, _q + _k, 1)")
    cols += [
        _gram().alias("gram"),
        F.when(left != EDGE, left).alias("left_char"),
        F.when(right != "", right).alias("right_char"),
    ]
    return x.select(*cols)


def record_grams(records: DataFrame, keep: Sequence[str], min_len: int, max_len: int, text: str = "clean") -> DataFrame:
    """Grams of length ``min_len..max_len`` inside each record's own text
    (never across records): ``keep, gram``, one row per occurrence."""
    x = records.where(F.length(text) >= min_len).select(*keep, F.split(text, "").alias("_ch"))
    x = x.select("*", F.explode(F.sequence(F.lit(1), F.size("_ch") - int(min_len) + 1)).alias("_p"))
    x = x.select(
        "*",
        F.explode(F.sequence(F.lit(int(min_len)), F.least(F.lit(int(max_len)), F.size("_ch") - F.col("_p") + 1))).alias("_k"),
    )
    return x.select(*keep, F.array_join(F.slice("_ch", F.col("_p"), F.col("_k")), "").alias("gram"))
