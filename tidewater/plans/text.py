"""Text jobs over the corpus: tokens, letter rarity and word neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import text as ops
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def _scores(lines: DataFrame):
    return ops.score_map(ops.letter_scores(ops.letter_counts(lines)))


def corpus_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).agg(F.count(F.lit(1)).alias("lines"))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize(_lines(spark, tables_dir))


def letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.letter_counts(_lines(spark, tables_dir))


def letter_counts_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.letter_counts_unicode(_lines(spark, tables_dir))


def letter_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.letter_scores(ops.letter_counts(_lines(spark, tables_dir)))


def word_neighborhood_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return ops.neighbourhood_mean(ops.line_neighbourhoods(lines, _scores(lines)))


def word_neighborhood_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return ops.neighbourhood_median(ops.line_neighbourhoods(lines, _scores(lines)))


def corpus_neighborhood_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return ops.corpus_neighbourhood_mean(lines, _scores(lines))


# Reference SQL (DuckDB) over ``corpus_lines``.
CORPUS_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS lines FROM corpus_lines"

_TOKENS = (
    "tokens AS (SELECT doc_id, line_no, (row_number() OVER (PARTITION BY doc_id, line_no ORDER BY i) - 1)::INTEGER AS pos, "
    "word FROM (SELECT doc_id, line_no, unnest(range(1, len(ws) + 1)) AS i, unnest(ws) AS word FROM ("
    "SELECT doc_id, line_no, string_split(lower(regexp_replace(line, '[^A-Za-z ]', '', 'g')), ' ') AS ws "
    "FROM corpus_lines)) WHERE length(word) > 0)"
)
TOKENIZE_CORPUS_SQL = f"WITH {_TOKENS} SELECT doc_id, line_no, pos, word FROM tokens"

_LETTERS = (
    "letters AS (SELECT ch AS letter, count(*)::BIGINT AS n FROM (SELECT unnest(string_split("
    "lower(regexp_replace(line, '[^A-Za-z]', '', 'g')), '')) AS ch FROM corpus_lines) WHERE length(ch) = 1 GROUP BY ch)"
)
LETTER_COUNTS_SQL = f"WITH {_LETTERS} SELECT letter, n FROM letters"

_SCORES = (
    f"{_LETTERS}, shares AS (SELECT letter, n, n / sum(n) OVER () AS share FROM letters), "
    "scores AS (SELECT letter, n, share, (CASE WHEN share >= 0.10 THEN 0 WHEN share >= 0.08 THEN 1 "
    "WHEN share >= 0.06 THEN 2 WHEN share >= 0.04 THEN 4 WHEN share >= 0.02 THEN 8 WHEN share >= 0.01 THEN 16 "
    "ELSE 32 END)::INTEGER AS score FROM shares)"
)
LETTER_SCORES_SQL = f"WITH {_SCORES} SELECT letter, n, share, score FROM scores"

_WORD_SCORES = (
    f"{_TOKENS}, {_SCORES}, word_scores AS (SELECT word, sum(coalesce(s.score, 0)) AS ws FROM "
    "(SELECT DISTINCT word FROM tokens) w, LATERAL (SELECT unnest(string_split(w.word, '')) AS ch) c "
    "LEFT JOIN scores s ON s.letter = c.ch GROUP BY word), "
    "scored AS (SELECT t.*, ws FROM tokens t JOIN word_scores USING (word))"
)
_LINE_FRAMES = (
    f"{_WORD_SCORES}, frames AS (SELECT word, sum(ws) OVER w - ws AS score, count(*) OVER w AS c FROM scored "
    "WINDOW w AS (PARTITION BY doc_id, line_no ORDER BY pos ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)), "
    "full_frames AS (SELECT word, score FROM frames WHERE c = 5)"
)
WORD_NEIGHBORHOOD_MEAN_SQL = (
    f"WITH {_LINE_FRAMES} SELECT word, avg(score) AS mean_score, count(*)::BIGINT AS positions FROM full_frames GROUP BY word"
)
WORD_NEIGHBORHOOD_MEDIAN_SQL = (
    f"WITH {_LINE_FRAMES} SELECT word, median(score)::DOUBLE AS median_score, count(*)::BIGINT AS positions "
    "FROM full_frames GROUP BY word"
)
CORPUS_NEIGHBORHOOD_MEAN_SQL = (
    f"WITH {_WORD_SCORES}, frames AS (SELECT word, sum(ws) OVER (ORDER BY doc_id, line_no, pos "
    "ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) - ws AS score FROM scored) "
    "SELECT word, avg(score) AS mean_score, count(*)::BIGINT AS positions FROM frames GROUP BY word ORDER BY word"
)
