"""One word-discovery run: every stage of the word test as a DataFrame.

``WordDiscovery`` composes the operators for one corpus.  In the blocked
mode every statistic is scoped to a block, so the n-gram work stays inside
the task holding the block and only frequent grams are shuffled.  In the
whole-corpus mode each group's text is one long text; blocks become tiles
whose edges are bridged.  Equal positions of a tile are combined before all
positions that begin alike meet to be counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.operators.blocking import assign_blocks, dense_block_index
from lexiforge.operators.gram_counts import block_distinct, block_grams, whole_grams
from lexiforge.operators.lexicon import merge_lexicons, select_words
from lexiforge.operators.ngrams import SLOT, context_pieces, deal_blocks, default_partitions, ngram_occurrences
from lexiforge.operators.scoring import cohesion_scores, cohesive_candidates, freedom_scores, neighbour_entropies
from lexiforge.operators.word_places import find_words
from lexiforge.params import WordParams
from lexiforge.session import stored

# Blocks that a task may hold tables of in memory at once, and the most
# partitions that blocks are spread over.  Beyond both, joins sort and spill.
BLOCKS_PER_TASK = 16
MAX_PARTITIONS = 20_000

WHOLE_TEXT = "_text"


class WordDiscovery:
    """Word discovery over ``corpus``.

    ``corpus`` has the ``groups`` columns (one independent corpus per
    value), the ``order`` columns (corpus order within a group) and a raw
    ``text`` column.  Rows equal in ``groups + order`` must be identical
    copies; each copy is a record.  ``whole_corpus`` treats each group's
    text as one block.
    """

    def __init__(
        self,
        corpus: DataFrame,
        order: Sequence[str],
        params: WordParams = WordParams(),
        groups: Sequence[str] = (),
        text: str = "text",
        copies_possible: bool = True,
        whole_corpus: bool = False,
        n_buckets: int | None = None,
    ) -> None:
        self.params = params
        self.order = list(order)
        self.whole_corpus = whole_corpus
        self.keys = list(groups)
        groups = list(groups)
        if whole_corpus and not groups:
            corpus = corpus.withColumn(WHOLE_TEXT, F.lit(0))
            groups = [WHOLE_TEXT]
        self.groups = groups
        # Scope of each statistic: a block (with its internal partition slot),
        # or the whole text of a group.
        self.stat_scope = groups if whole_corpus else [*groups, SLOT, "block_id"]
        self.block = [*groups, SLOT, "block_id"]
        self.corpus = corpus
        self.pieces = assign_blocks(
            corpus, self.order, params.block_bytes, scope=groups, text=text,
            copies_possible=copies_possible, n_buckets=n_buckets,
        )
        if self.keys:
            # Number blocks across groups so that they spread evenly over tasks.
            self.pieces = dense_block_index(corpus, self.pieces, groups, params.block_bytes, text)

    # -- text -------------------------------------------------------------
    @cached_property
    def placed(self) -> DataFrame:
        """The pieces, written once: every pass over the text starts here."""
        columns = ["block_id", "char_start", "clean", "n_chars", "block_copies", "total_chars"]
        if "block_index" in self.pieces.columns:
            columns.append("block_index")
        return stored(self.pieces.select(*self.groups, *columns), "pieces")

    @cached_property
    def n_blocks(self) -> int:
        last = self.placed.agg(F.max("block_index" if "block_index" in self.placed.columns else "block_id").alias("b")).collect()[0].b
        return 0 if last is None else int(last) + 1

    @cached_property
    def n_partitions(self) -> int:
        """Partitions that the blocks are dealt over: enough for ``BLOCKS_PER_TASK`` each."""
        return max(default_partitions(self.corpus), min(MAX_PARTITIONS, math.ceil(self.n_blocks / BLOCKS_PER_TASK)))

    @property
    def join_hint(self) -> str:
        """Hash tables while a task's blocks fit in memory, else a join that spills."""
        return "shuffle_hash" if self.n_blocks <= self.n_partitions * BLOCKS_PER_TASK else "merge"

    @property
    def placement(self) -> DataFrame:
        """``partition_id, block_ids, n_blocks, n_chars`` for every partition that :attr:`context` deals blocks to."""
        dealt = deal_blocks(self.placed.drop("clean"), self.groups, self.n_partitions).withColumn("partition_id", F.spark_partition_id())
        blocks = dealt.groupBy("partition_id", *self.groups, "block_id").agg(F.sum(F.col("n_chars") * F.col("block_copies")).alias("n"))
        held = blocks.groupBy("partition_id").agg(
            F.sort_array(F.collect_list("block_id")).alias("block_ids"), F.count(F.lit(1)).alias("n_blocks"), F.sum("n").alias("n_chars")
        )
        every = self.placed.sparkSession.range(self.n_partitions).select(F.col("id").cast("int").alias("partition_id"))
        return every.join(held, "partition_id", "left").select(
            "partition_id", F.coalesce("block_ids", F.array().cast("array<bigint>")).alias("block_ids"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_blocks", "n_chars")],
        )

    @cached_property
    def context(self) -> DataFrame:
        return context_pieces(
            self.placed, self.groups, self.params.max_len, span_blocks=self.whole_corpus, n_partitions=self.n_partitions
        )

    def occurrences(self, with_position: bool = True, min_len: int = 1) -> DataFrame:
        return ngram_occurrences(self.context, self.groups, self.params.max_len, with_position=with_position, min_len=min_len)

    def find(self, words: DataFrame) -> DataFrame:
        """Every occurrence of the given words in the block texts: the block's columns, ``pos`` and the columns of ``words``.

        ``words`` has a unique ``word`` column.  Each word goes to the blocks
        that hold its first two characters, and is looked up there.
        """
        return find_words(self.placed, words, self.groups, self.n_partitions)

    def uses(self, words: DataFrame) -> DataFrame:
        """``word, n``: how often each of the given words occurs in all block texts, for those that do."""
        counted = find_words(self.placed, words.select("word"), self.groups, self.n_partitions, places=False)
        return counted.groupBy("word").agg(F.sum("n").alias("n"))

    # -- counts and scores ------------------------------------------------
    def _grams(self, min_count: int, neighbours: bool, min_cohesion: float | None = None) -> DataFrame:
        if self.whole_corpus:
            n = max(self.n_partitions, self.n_blocks)
            return whole_grams(self.placed, self.context, self.groups, n, self.params.max_len, min_count, neighbours)
        return block_grams(self.placed, self.groups, self.n_partitions, self.params.max_len, min_count, neighbours, min_cohesion)

    @cached_property
    def counts(self) -> DataFrame:
        """``stat_scope, n_text, gram, freq`` for every gram of length 1..max_len."""
        return self._grams(1, neighbours=False)

    def distinct(self, rsd: float | None = None) -> DataFrame:
        """``block, k, n_grams``: how many different grams of each length a block has; with ``rsd`` an estimate."""
        return block_distinct(self.placed, self.groups, self.n_partitions, self.params.max_len, rsd)

    @cached_property
    def _known(self) -> DataFrame:
        """Frequent grams with both neighbour entropies and, in the blocked mode, their likeliest split."""
        return self._keep(self._grams(self.params.min_count, neighbours=True))

    @cached_property
    def frequent(self) -> DataFrame:
        """Frequent grams of all lengths; equals filtering :attr:`counts`."""
        return self._known.drop("left_entropy", "right_entropy", "likeliest_split")

    @cached_property
    def cohesion(self) -> DataFrame:
        """Cohesion of every frequent gram."""
        if not self.whole_corpus:
            return cohesion_scores(self._known, self.stat_scope)
        return self._keep(cohesion_scores(self.frequent, self.stat_scope))

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a small table that several later stages read, so the
        counting behind it runs once.  The table belongs to this run: later
        runs in the session never see it."""
        return stored(df, "discovery")

    @cached_property
    def candidates(self) -> DataFrame:
        """Frequent grams whose cohesion reaches the threshold."""
        if self.whole_corpus or "_known" in vars(self):
            return cohesive_candidates(self.cohesion, self.params.min_cohesion)
        return self._keep(self._cohesive())

    def _cohesive(self) -> DataFrame:
        """The candidates of a blocked run, counted anew: no other gram leaves its block's task."""
        grams = self._grams(self.params.min_count, neighbours=True, min_cohesion=self.params.min_cohesion)
        return cohesive_candidates(cohesion_scores(grams, self.stat_scope), self.params.min_cohesion)

    def entropies_of(self, grams: DataFrame) -> DataFrame:
        """Both entropies of the given frequent ``grams`` (length >= 2)."""
        if "left_entropy" in grams.columns:  # a block's grams keep theirs from the count on
            return grams
        return neighbour_entropies(self._known, grams, self.stat_scope)

    @cached_property
    def entropies(self) -> DataFrame:
        """Both entropies of every candidate."""
        return self.entropies_of(self.candidates)

    @cached_property
    def freedom(self) -> DataFrame:
        return freedom_scores(self.entropies)

    @cached_property
    def block_words(self) -> DataFrame:
        """``stat_scope, word, freq``: the words of each text.

        A block's candidates are judged as they leave the task that counted them,
        and only its words are written.  In a whole corpus, where cohesion needs
        joins, it is worked out only for the few grams that are free.
        """
        if not self.whole_corpus:
            return self._keep(select_words(freedom_scores(self._cohesive()), self.stat_scope, self.params.min_freedom))
        free = freedom_scores(self._known)
        is_free = F.coalesce(F.col("freedom") > F.lit(float(self.params.min_freedom)), F.lit(False))
        scores = cohesion_scores(free, self.stat_scope, wanted=is_free)
        words = freedom_scores(self.entropies_of(cohesive_candidates(scores, self.params.min_cohesion)))
        return self._keep(select_words(words, self.stat_scope, self.params.min_freedom))

    def public(self, df: DataFrame) -> DataFrame:
        """Drop the internal columns from a stage's output."""
        return df.drop(SLOT, WHOLE_TEXT)

    @cached_property
    def lexicon(self) -> DataFrame:
        """``groups, word, freq``: merged over the blocks where each word qualified."""
        return merge_lexicons(self.block_words, self.keys)
