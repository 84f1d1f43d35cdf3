"""DuckDB statements of what the queries return, used as independent checks.

The word test is restated directly in SQL over whole block texts, one
character per row: n-grams come from ``lead`` windows, counts from GROUP BY,
cohesion from two self-joins and entropy from neighbour counts.  Tables are
registered as views under their own names.  Scores are rounded to 6 places,
as the Spark queries round them.
"""

from __future__ import annotations

from lexiforge.params import DRAFT_PARAMS, WordParams

# Corpus of the ads: every ad_posts row in (post_id, fetched_at) order.
AD_CORPUS_SQL = "SELECT 0 AS grp, post_id AS o1, fetched_at AS o2, body AS text FROM ad_posts"
BOOK_CORPUS_SQL = "SELECT 0 AS grp, book_id AS o1, line_no AS o2, value AS text FROM book_lines"
LATEST_CORPUS_SQL = (
    "SELECT 0 AS grp, post_id AS o1, 0 AS o2, body AS text FROM "
    "(SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS rn FROM ad_posts) WHERE rn = 1"
)
CATEGORY_CORPUS_SQL = (
    "SELECT coalesce(c.parent_id, c.category_id) AS grp, a.post_id AS o1, a.fetched_at AS o2, a.body AS text "
    "FROM ad_posts a JOIN ad_categories c ON a.category_id = c.category_id"
)
MONTH_CORPUS_SQL = (
    "SELECT date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS grp, post_id AS o1, fetched_at AS o2, body AS text FROM ad_posts"
)
BOOK_GROUPS_CORPUS_SQL = "SELECT book_id AS grp, line_no AS o1, 0 AS o2, value AS text FROM book_lines"
FETCH_DATE_CORPUS_SQL = (
    "SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS grp, post_id AS o1, fetched_at AS o2, body AS text FROM ad_posts"
)
ON_TIME_DAY_CORPUS_SQL = (
    "SELECT (posted_at AT TIME ZONE 'UTC')::DATE AS grp, post_id AS o1, fetched_at AS o2, body AS text FROM ad_posts "
    "WHERE fetched_at <= posted_at + INTERVAL 48 HOUR"
)

# The word test over blocked texts.  {corpus} yields grp, o1, o2, text.
# With {whole} = true every group is one block.
WORD_TEST_SQL = """
recs AS (
  SELECT grp, o1, o2, coalesce(text, '') AS raw,
         regexp_replace(coalesce(text, ''), '[^0-9A-Za-z\\x{{4E00}}-\\x{{9FA5}}]', '', 'g') AS clean,
         strlen(coalesce(text, '')) + 1 AS size,
         row_number() OVER (PARTITION BY grp ORDER BY o1, o2) AS rn
  FROM ({corpus})
),
offs AS (
  SELECT *, coalesce(sum(size) OVER (PARTITION BY grp ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
         sum(size) OVER (PARTITION BY grp) AS total
  FROM recs
),
geo AS (SELECT *, total // {bb} + 1 AS n_blocks FROM offs),
recb AS (
  SELECT *, CASE WHEN {whole} THEN 0 ELSE off // ((total + n_blocks - 1) // n_blocks) END AS block_id FROM geo
),
blocks AS (
  SELECT grp, block_id, string_agg(clean, '' ORDER BY rn) AS t, count(*) AS n_records,
         sum(length(clean)) AS n_chars
  FROM recb GROUP BY grp, block_id
),
chars AS (
  SELECT grp, block_id, unnest(string_split(t, '')) AS c, generate_subscripts(string_split(t, ''), 1) AS i
  FROM blocks WHERE t <> ''
),
sizes AS (SELECT grp, block_id, count(*) AS n FROM chars GROUP BY grp, block_id),
win AS (
  SELECT grp, block_id, i, c, lag(c) OVER w AS lft,
         lead(c, 1) OVER w AS c1, lead(c, 2) OVER w AS c2, lead(c, 3) OVER w AS c3, lead(c, 4) OVER w AS c4,
         lead(c, 5) OVER w AS c5, lead(c, 6) OVER w AS c6, lead(c, 7) OVER w AS c7, lead(c, 8) OVER w AS c8
  FROM chars WINDOW w AS (PARTITION BY grp, block_id ORDER BY i)
),
occ0 AS (
  SELECT grp, block_id, i AS pos, lft AS left_char,
         unnest([c, c || c1, c || c1 || c2, c || c1 || c2 || c3, c || c1 || c2 || c3 || c4,
                 c || c1 || c2 || c3 || c4 || c5, c || c1 || c2 || c3 || c4 || c5 || c6,
                 c || c1 || c2 || c3 || c4 || c5 || c6 || c7][1:{L}]) AS gram,
         unnest([c1, c2, c3, c4, c5, c6, c7, c8][1:{L}]) AS right_char
  FROM win
),
occ AS (SELECT * FROM occ0 WHERE gram IS NOT NULL),
counts AS (SELECT grp, block_id, gram, count(*) AS freq FROM occ GROUP BY ALL),
freq AS (SELECT f.*, s.n FROM counts f JOIN sizes s USING (grp, block_id) WHERE f.freq >= {mc}),
splits AS (
  SELECT grp, block_id, gram, freq, n, unnest(range(1, length(gram))) AS i FROM freq WHERE length(gram) >= 2
),
coh AS (
  SELECT sp.grp, sp.block_id, sp.gram, sp.freq, sp.n,
         min((sp.freq::DOUBLE * sp.n::DOUBLE) / (a.freq::DOUBLE * b.freq::DOUBLE)) AS cohesion
  FROM splits sp
  JOIN freq a ON a.grp = sp.grp AND a.block_id = sp.block_id AND a.gram = substring(sp.gram, 1, sp.i)
  JOIN freq b ON b.grp = sp.grp AND b.block_id = sp.block_id AND b.gram = substring(sp.gram, sp.i + 1)
  GROUP BY ALL
),
scored AS (SELECT * FROM coh WHERE cohesion >= {min_scored}),
nb AS (
  SELECT o.grp, o.block_id, o.gram, s.freq, 'L' AS side, o.left_char AS nbc FROM occ o JOIN scored s USING (grp, block_id, gram)
  UNION ALL
  SELECT o.grp, o.block_id, o.gram, s.freq, 'R' AS side, o.right_char AS nbc FROM occ o JOIN scored s USING (grp, block_id, gram)
),
m AS (SELECT grp, block_id, gram, freq, side, nbc, count(*) AS m FROM nb GROUP BY ALL),
ent AS (
  SELECT grp, block_id, gram, freq,
         sum(CASE WHEN side = 'L' THEN (m::DOUBLE / freq) * ln(freq::DOUBLE / m) END) AS left_entropy,
         sum(CASE WHEN side = 'R' THEN (m::DOUBLE / freq) * ln(freq::DOUBLE / m) END) AS right_entropy
  FROM m GROUP BY ALL
),
scores AS (
  SELECT s.grp, s.block_id, s.gram, s.freq, s.cohesion, e.left_entropy, e.right_entropy,
         least(e.left_entropy, e.right_entropy) AS freedom
  FROM scored s JOIN ent e USING (grp, block_id, gram, freq)
),
cand AS (SELECT * FROM scores WHERE cohesion >= {mcoh}),
words AS (SELECT grp, block_id, gram AS word, freq FROM cand WHERE freedom > {mf}),
lex AS (SELECT grp, word, sum(freq)::BIGINT AS freq FROM words GROUP BY grp, word)
"""


def word_test(corpus: str, p: WordParams = WordParams(), whole: bool = False, min_scored: float | None = None) -> str:
    """The CTE chain of the word test (without the leading WITH)."""
    return WORD_TEST_SQL.format(
        corpus=corpus, bb=int(p.block_bytes), whole="true" if whole else "false", L=int(p.max_len),
        mc=int(p.min_count), mcoh=float(p.min_cohesion), mf=float(p.min_freedom),
        min_scored=float(p.min_cohesion if min_scored is None else min_scored),
    )


def _with(chain: str, final: str) -> str:
    return f"WITH {chain}\n{final}"


def _r(c: str) -> str:
    return f"round({c}, 6) AS {c}"


LEXICON_SQL = "SELECT word, freq FROM lex"
RANK_SQL = "SELECT row_number() OVER (ORDER BY freq DESC, word) AS rank, word, freq FROM lex"


def all_sql() -> dict[str, str]:
    d = WordParams()
    ads = word_test(AD_CORPUS_SQL)
    ads_all = word_test(AD_CORPUS_SQL, min_scored=0.0)
    q: dict[str, str] = {}
    q["clean_text"] = (
        "SELECT post_id, fetched_at, regexp_replace(coalesce(body, ''), '[^0-9A-Za-z\\x{4E00}-\\x{9FA5}]', '', 'g') AS clean FROM ad_posts"
    )
    q["assign_blocks"] = _with(ads, "SELECT o1 AS post_id, o2 AS fetched_at, block_id FROM recb")
    q["block_texts"] = _with(ads, "SELECT block_id, n_records, n_chars, md5(t) AS text_md5 FROM blocks")
    q["ngram_occurrences"] = _with(ads, "SELECT block_id, pos, gram, left_char, right_char FROM occ")
    q["ngram_counts"] = _with(ads, "SELECT block_id, gram, freq FROM counts")
    q["frequent_ngrams"] = _with(ads, "SELECT block_id, gram, freq FROM freq")
    q["cohesion_scores"] = _with(ads, f"SELECT block_id, gram, freq, {_r('cohesion')} FROM coh")
    q["cohesive_candidates"] = _with(ads, f"SELECT block_id, gram, freq, {_r('cohesion')} FROM cand")
    q["right_entropy"] = _with(ads, f"SELECT block_id, gram, {_r('right_entropy')} FROM cand")
    q["left_entropy"] = _with(ads, f"SELECT block_id, gram, {_r('left_entropy')} FROM cand")
    q["freedom_scores"] = _with(ads, f"SELECT block_id, gram, {_r('freedom')} FROM cand")
    q["block_words"] = _with(ads, "SELECT block_id, word, freq FROM words")
    q["merge_lexicons"] = _with(ads, LEXICON_SQL)
    q["discover_words"] = _with(ads, LEXICON_SQL)
    q["rank_words"] = _with(ads, RANK_SQL)
    q["top_words"] = _with(ads, RANK_SQL + " QUALIFY rank <= 1000")
    q["ngram_scores"] = _with(
        ads_all,
        f"SELECT block_id, gram, freq, {_r('cohesion')}, {_r('left_entropy')}, {_r('right_entropy')}, {_r('freedom')}, "
        f"(cohesion >= {d.min_cohesion} AND freedom > {d.min_freedom}) AS is_word FROM scores",
    )
    q["block_funnel"] = _with(
        ads,
        "SELECT b.block_id, b.n_records, b.n_chars, "
        "coalesce((SELECT count(*) FROM counts c WHERE c.block_id = b.block_id), 0) AS n_grams, "
        "coalesce((SELECT count(*) FROM freq c WHERE c.block_id = b.block_id), 0) AS n_frequent, "
        "coalesce((SELECT count(*) FROM cand c WHERE c.block_id = b.block_id), 0) AS n_candidates, "
        "coalesce((SELECT count(*) FROM words c WHERE c.block_id = b.block_id), 0) AS n_words FROM blocks b",
    )
    q["lexicon_profile"] = _with(
        ads,
        "SELECT length(word)::INT AS length, CASE WHEN regexp_full_match(word, '[\\x{4E00}-\\x{9FA5}]+') THEN 'han' "
        "WHEN regexp_full_match(word, '[0-9A-Za-z]+') THEN 'ascii' ELSE 'mixed' END AS script, "
        "count(*) AS n_words, sum(freq)::BIGINT AS sum_freq FROM lex GROUP BY ALL",
    )
    glob = word_test(AD_CORPUS_SQL, whole=True)
    q["discover_words_global"] = _with(glob, LEXICON_SQL)
    q["ngram_counts_global"] = _with(glob, "SELECT gram, freq FROM counts")
    q["top_words_global"] = _with(word_test(AD_CORPUS_SQL, DRAFT_PARAMS, whole=True), RANK_SQL + " QUALIFY rank <= 1000")
    q["blocking_loss_report"] = (
        f"WITH b AS (WITH {ads} SELECT word, freq FROM lex), g AS (WITH {glob} SELECT word, freq FROM lex) "
        "SELECT coalesce(b.word, g.word) AS word, b.freq AS blocked_freq, g.freq AS global_freq FROM b FULL OUTER JOIN g ON b.word = g.word"
    )
    q["incremental_lexicon_update"] = _with(word_test(FETCH_DATE_CORPUS_SQL), "SELECT word, sum(freq)::BIGINT AS freq FROM lex GROUP BY word")
    q["stream_daily_words"] = _with(word_test(ON_TIME_DAY_CORPUS_SQL), "SELECT grp AS day, word, freq FROM lex")
    q["write_lexicon_files"] = _with(
        ads, "SELECT row_number() OVER (ORDER BY freq DESC, word) AS line_no, '(' || freq || ',' || word || ')' AS line FROM lex"
    )
    q["char_frequencies"] = (
        "WITH c AS (SELECT unnest(string_split(regexp_replace(coalesce(body, ''), '[^0-9A-Za-z\\x{4E00}-\\x{9FA5}]', '', 'g'), '')) AS ch FROM ad_posts) "
        "SELECT ch AS char, unicode(ch)::INT AS code_point, CASE WHEN ch BETWEEN '0' AND '9' THEN 'digit' "
        "WHEN ch BETWEEN 'A' AND 'Z' THEN 'upper' WHEN ch BETWEEN 'a' AND 'z' THEN 'lower' ELSE 'han' END AS script, "
        "count(*) AS freq FROM c WHERE ch <> '' GROUP BY ch"
    )
    q["removed_characters"] = (
        "WITH c AS (SELECT unnest(string_split(regexp_replace(body, '[0-9A-Za-z\\x{4E00}-\\x{9FA5}]', '', 'g'), '')) AS ch "
        "FROM ad_posts WHERE body IS NOT NULL) "
        "SELECT unicode(ch)::INT AS code_point, ch AS char, count(*) AS freq FROM c WHERE ch <> '' GROUP BY ch"
    )
    q["corpus_quality_report"] = " UNION ALL ".join(
        f"SELECT '{name}' AS source, count(*) AS n_records, count(*) FILTER (WHERE {col} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE regexp_replace(coalesce({col}, ''), '[^0-9A-Za-z\\x{{4E00}}-\\x{{9FA5}}]', '', 'g') = '') AS n_empty_clean, "
        f"coalesce(sum(strlen({col})), 0)::BIGINT AS raw_bytes, "
        f"coalesce(sum(length(regexp_replace(coalesce({col}, ''), '[^0-9A-Za-z\\x{{4E00}}-\\x{{9FA5}}]', '', 'g'))), 0)::BIGINT AS clean_chars, "
        f"((coalesce(sum(strlen({col})), 0) + count(*)) // {d.block_bytes} + 1)::BIGINT AS n_blocks FROM {name}"
        for name, col in (("ad_posts", "body"), ("book_lines", "value"))
    )
    q["discover_words_from_files"] = _with(
        word_test(
            "SELECT 0 AS grp, b.file_name AS o1, l.line_no AS o2, CASE WHEN l.line_no = 1 THEN "
            "regexp_replace(regexp_replace(l.value, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(l.value, '\\r$', '') END AS text "
            "FROM book_lines l JOIN books b USING (book_id)"
        ),
        LEXICON_SQL,
    )
    q["nested_words"] = _with(
        ads,
        "SELECT DISTINCT w.word, i.word AS inner, w.freq AS word_freq, i.freq AS inner_freq FROM lex w JOIN lex i "
        "ON length(i.word) < length(w.word) AND contains(w.word, i.word)",
    )
    q["approx_frequent_ngrams"] = _with(
        glob,
        "SELECT c.gram, length(c.gram)::INT AS k, c.freq AS est_freq FROM counts c JOIN sizes s USING (grp, block_id) "
        "WHERE c.freq >= 0.0001 * (s.n - length(c.gram) + 1)",
    )
    sweep = word_test(AD_CORPUS_SQL, min_scored=40.0)
    q["threshold_sweep"] = _with(
        sweep + ", grid AS (SELECT * FROM (VALUES " + ", ".join(
            f"({c}, {f})" for c in (40.0, 50.0, 60.0) for f in (1.5, 1.9, 2.0, 2.1)
        ) + ") g(min_cohesion, min_freedom)), "
        "pl AS (SELECT g.min_cohesion, g.min_freedom, s.gram AS word, sum(s.freq) AS freq FROM scores s JOIN grid g "
        "ON s.cohesion >= g.min_cohesion AND s.freedom > g.min_freedom GROUP BY ALL)",
        "SELECT g.min_cohesion::DOUBLE AS min_cohesion, g.min_freedom::DOUBLE AS min_freedom, count(pl.word) AS n_words, "
        "coalesce(sum(pl.freq), 0)::BIGINT AS sum_freq FROM grid g LEFT JOIN pl USING (min_cohesion, min_freedom) GROUP BY ALL",
    )
    q["block_size_sweep"] = " UNION ALL ".join(
        f"(WITH {word_test(AD_CORPUS_SQL, WordParams(block_bytes=bb))} "
        f"SELECT {bb}::BIGINT AS block_bytes, (SELECT max(n_blocks) FROM geo)::BIGINT AS n_blocks, "
        "count(*) AS n_words, coalesce(sum(freq), 0)::BIGINT AS sum_freq FROM lex)"
        for bb in (524_288, 1_048_576, 4_444_444, 16_777_216)
    )
    labels = (
        "lab AS (SELECT w AS word, is_word AS label FROM (SELECT regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS w, is_word, "
        "row_number() OVER (PARTITION BY regexp_replace(word, '^\\s+|\\s+$', '', 'g') ORDER BY labeled_at DESC, is_word ASC) AS rn "
        "FROM known_words) WHERE rn = 1)"
    )
    q["evaluate_lexicon"] = _with(
        ads + ", " + labels + ", j AS (SELECT l.word AS lw, k.label FROM lex l FULL OUTER JOIN lab k ON l.word = k.word), "
        "c AS (SELECT count(lw) AS n_lexicon, count(*) FILTER (WHERE lw IS NOT NULL AND label IS NOT NULL) AS n_labeled, "
        "count(*) FILTER (WHERE lw IS NOT NULL AND label = 1) AS tp, count(*) FILTER (WHERE lw IS NOT NULL AND label = 0) AS fp, "
        "count(*) FILTER (WHERE lw IS NULL AND label = 1) AS fn FROM j)",
        "SELECT n_lexicon, n_labeled, tp, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, "
        "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c",
    )
    tune = word_test(AD_CORPUS_SQL, min_scored=20.0)
    q["tune_thresholds"] = _with(
        tune + ", " + labels + ", grid AS (SELECT * FROM (VALUES " + ", ".join(
            f"({c}, {f})" for c in (20.0, 40.0, 50.0, 60.0, 80.0, 100.0) for f in (1.0, 1.5, 1.9, 2.0, 2.1, 2.5)
        ) + ") g(min_cohesion, min_freedom)), "
        "pl AS (SELECT DISTINCT g.min_cohesion, g.min_freedom, s.gram AS word FROM scores s JOIN grid g "
        "ON s.cohesion >= g.min_cohesion AND s.freedom > g.min_freedom), "
        "lg AS (SELECT g.min_cohesion, g.min_freedom, k.word, k.label FROM grid g, lab k), "
        "j AS (SELECT coalesce(pl.min_cohesion, lg.min_cohesion) AS min_cohesion, coalesce(pl.min_freedom, lg.min_freedom) AS min_freedom, "
        "pl.word AS lw, lg.label FROM pl FULL OUTER JOIN lg ON pl.min_cohesion = lg.min_cohesion AND pl.min_freedom = lg.min_freedom "
        "AND pl.word = lg.word), "
        "c AS (SELECT g.min_cohesion, g.min_freedom, count(*) FILTER (WHERE j.lw IS NOT NULL AND j.label = 1) AS tp, "
        "count(*) FILTER (WHERE j.lw IS NOT NULL AND j.label = 0) AS fp, count(*) FILTER (WHERE j.lw IS NULL AND j.label = 1) AS fn "
        "FROM grid g LEFT JOIN j USING (min_cohesion, min_freedom) GROUP BY ALL), "
        "f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c)",
        "SELECT min_cohesion::DOUBLE AS min_cohesion, min_freedom::DOUBLE AS min_freedom, tp, fp, fn, f1, "
        "row_number() OVER (ORDER BY f1 DESC, min_cohesion DESC, min_freedom DESC) = 1 AS chosen FROM f",
    )
    return q
