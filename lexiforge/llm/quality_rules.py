"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs fit one kind of text. Here every (language, source) group gets
limits from the quantiles of its own documents. The quantiles come from KLL
sketches, which merge, so a group of any size is summed up in a few kilobytes
per task. Documents are then joined with their group's limits.

Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiforge.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"

#: Words in the windows that count as repeated when a text has them twice.
WINDOW = 8

#: Documents a group needs for limits of its own; smaller ones use those of their language.
MIN_GROUP = 50

#: Width of the fence around the middle half of a group, in interquartile ranges.
FENCE = 4.0

#: Rates a document is judged by: column, the least fence for groups without spread, and whether low values are odd too.
RATES = {"word_length": (1.0, True), "symbols_per_word": (0.05, False), "repeated_line_share": (0.3, False), "repeated_word_share": (0.2, False)}


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the rule inputs of each whole text: n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines, n_repeat_words.

    Columns of those names are replaced. A null text has no words.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rest = F.struct(*[docs[c] for c in docs.columns if c.lower() != text_column.lower()]).alias("row")
    docs = docs.select(rest, text.alias("text"))
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.select("row", words.alias("words"), lines.alias("lines"), F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    docs = docs.select(
        "row",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
        ).alias("windows"),
    )
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _words_in_repeats("windows")).otherwise(0)
    return docs.select("row.*", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", repeated.cast("long").alias("n_repeat_words"))


def _words_in_repeats(windows: str) -> Column:
    """Words under any window whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    both = F.zip_with(placed, F.slice(placed, 2, F.size(windows)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(both, lambda pair: pair.isNotNull()))))
    gaps = F.zip_with(starts, F.slice(starts, 2, F.size(windows)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def limits(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Lowest and highest usual rate of each group, and the group's usual length.

    Sketches are built per group and merged into those of the first group
    column (say, the language), whose limits stand in for small groups.
    """
    sketches = measured.groupBy(*groups).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in [*RATES, "n_words"]])
    wider = sketches.groupBy(groups[0]).agg(*[F.kll_merge_agg_double(c).alias(f"wider_{c}") for c in [*RATES, "n_words"]])
    joined = sketches.join(wider.withColumnRenamed(groups[0], "wider"), F.col(groups[0]).eqNullSafe(F.col("wider")))
    chosen = {c: F.when(F.col("n") >= MIN_GROUP, F.col(c)).otherwise(F.col(f"wider_{c}")) for c in [*RATES, "n_words"]}
    quantile = lambda c, share: F.kll_sketch_get_quantile_double(chosen[c], F.lit(share))
    return joined.select(
        *groups,
        quantile("n_words", 0.5).alias("usual_words"),
        *[quantile(c, share).alias(f"{c}_{name}") for c in RATES for share, name in ((0.25, "low"), (0.75, "high"))],
    )


def judge(docs: DataFrame, base_failed: Column, groups: tuple[str, str] = ("lang", "source"), text_column: str = "text") -> DataFrame:
    """Measure every document and say whether it stays.

    base_failed is an expression over the measured columns; such documents go
    and don't shape the limits. The others stay unless a rate lies outside
    their group's fence. The fence is wider for texts shorter than usual, whose
    rates vary more by chance.

    Null group values form groups of their own. An empty table gives an empty
    table. Columns base_failed and kept are added or replaced; the text column
    is not carried along.
    """
    measured = measure(docs, text_column).drop("base_failed", "kept")
    names = measured.columns
    words = F.greatest("n_words", F.lit(1))
    checkpoint_root(docs.sparkSession)
    # Both the sketches and the final join need the measures. They are a few numbers a document and dear to compute.
    measured = measured.select(
        F.struct(*[measured[c] for c in names]).alias("row"),
        base_failed.alias("base_failed"),
        *[measured[c].alias(f"group_{k}") for k, c in enumerate(groups)],
        measured["n_words"].cast("double").alias("n_words"),
        (F.col("word_chars") / words).alias("word_length"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
    ).checkpoint()
    keys = ["group_0", "group_1"]
    fences = limits(measured.where(~F.col("base_failed")), keys).select(*[F.col(k).alias(f"of_{k}") for k in keys], "usual_words", *[f"{c}_{s}" for c in RATES for s in ("low", "high")])
    joined = measured.join(fences, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys], "left")
    scale = F.sqrt(F.greatest(F.col("usual_words") / F.greatest("n_words", F.lit(1.0)), F.lit(1.0)))
    odd = F.lit(False)
    for rate, (least, both) in RATES.items():
        width = scale * F.greatest(FENCE * (F.col(f"{rate}_high") - F.col(f"{rate}_low")), F.lit(least))
        odd |= F.col(rate) > F.col(f"{rate}_high") + width
        if both:
            odd |= F.col(rate) < F.col(f"{rate}_low") - width
    return joined.select("row.*", "base_failed", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"))
