"""Word queries over a line table of text (``text_lines``), stored documents and
partial count files (``count_lines``).

Every function takes the session and the folder holding the tables, and returns a
lazy DataFrame. Tokens are split at single spaces as described in
``linework.functions.tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregate import merge_counts, repeated_texts, vocabulary_size, word_count
from linework.operators.approx import approx_distinct, approx_frequent_items
from linework.operators.dedup import drop_repeated_rows
from linework.operators.order import by_frequency, rank_all, top_ranked
from linework.operators.parse import parse_counts, with_day
from linework.operators.tokenize import split_lines, tokenize
from linework.session import work_path
from linework.sources.lines import read_line_table, read_table
from linework.sources.tables import write_table

TEXT = "text_lines"
COUNTS = "count_lines"


def text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TEXT)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` over every row of the text table, repeated rows included, by word."""
    return word_count(text_table(spark, tables_dir).select("line")).orderBy("word")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, token_no, word)``: one row per token of every text row."""
    lines = text_table(spark, tables_dir).select("src", "offset", "line")
    return tokenize(lines, "line", keep=["src", "offset"], with_position=True)


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` over the text of stored documents, split into lines first."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return word_count(split_lines(docs, "text"), "line")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, word, cnt)``: word counts kept apart per input file."""
    return word_count(text_table(spark, tables_dir).select("src", "line"), "line", keys=["src"])


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, word, cnt)``: word counts per UTC landing day."""
    lines = with_day(text_table(spark, tables_dir).select("landed", "line")).select("day", "line")
    return word_count(lines, "line", keys=["day"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, word, cnt)``: the ``k`` most frequent words, ties by word."""
    ranked = top_ranked(word_count(text_table(spark, tables_dir).select("line")), by_frequency(), k)
    return ranked.select("rank", "word", "cnt")


def word_frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, word, cnt)``: every word with its position from most to least frequent."""
    counts = word_count(text_table(spark, tables_dir).select("line"))
    return rank_all(counts, by_frequency()).select("rank", "word", "cnt")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, n_places, n_files)``: line texts found at two or more places."""
    return repeated_texts(text_table(spark, tables_dir).select("src", "offset", "line"))


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(n_words, n_tokens)``: vocabulary size and number of tokens."""
    return vocabulary_size(tokenize(text_table(spark, tables_dir).select("line"), "line", keep=[]))


def word_count_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` over the distinct rows of the text table: copies of a file count once."""
    return word_count(drop_repeated_rows(text_table(spark, tables_dir)).select("line"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n_words_est``: estimated vocabulary size, in one pass."""
    toks = tokenize(text_table(spark, tables_dir).select("line"), "line", keep=[])
    return approx_distinct(toks, "word", "n_words_est")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt_est)``: the frequent words (0.5% of all tokens or more) with estimates."""
    toks = tokenize(text_table(spark, tables_dir).select("line"), "line", keep=[])
    return approx_frequent_items(toks, "word")


def merged_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)``: partial counts of earlier runs merged into one total per word."""
    counts = parse_counts(read_line_table(spark, tables_dir, COUNTS).select("line"))
    return merge_counts(counts).orderBy("word")


def word_weights_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, word, cnt, n_files, weight)``: how typical each word is of each file, copies of a file left out.

    ``weight`` is the word's count in the file times the logarithm of all files over those
    that hold the word, so a word found in every file weighs nothing. The counts per file
    are written once; the number of files of each word is joined back to them, and adaptive
    execution splits the join where a word is found in very many files.
    """
    lines = text_table(spark, tables_dir).select("src", "offset", "line").distinct()
    path = work_path(spark, "word-counts-by-file")
    write_table(word_count(lines.select("src", "line"), "line", keys=["src"]), path)
    counts = spark.read.parquet(path)
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    n_files = text_table(spark, tables_dir).select("src").distinct().select(F.count(F.lit(1))).scalar()
    weight = F.col("cnt") * F.ln(n_files / F.col("n_files"))
    return counts.join(holders, "word").select("src", "word", "cnt", "n_files", weight.alias("weight"))


# Reference SQL (DuckDB, tables registered as views under their own names) stating
# what the word queries return; the tests compare each query with it.

TEXT_TOKENS_SQL = """
WITH toks AS (
  SELECT src, "offset", landed, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ts
  FROM text_lines),
words AS (SELECT src, landed, unnest(ts) AS word FROM toks)
"""

WORD_COUNT_SQL = TEXT_TOKENS_SQL + "SELECT word, count(*) AS cnt FROM words GROUP BY word"

TOKENIZE_SQL = TEXT_TOKENS_SQL + """
SELECT src, "offset", CAST(unnest(generate_series(1, len(ts))) AS INTEGER) AS token_no, unnest(ts) AS word
FROM toks
"""

DOCUMENT_WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
toks AS (
  SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ts
  FROM lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(ts) AS word FROM toks) GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = TEXT_TOKENS_SQL + "SELECT src, word, count(*) AS cnt FROM words GROUP BY src, word"

WORD_COUNT_BY_DAY_SQL = TEXT_TOKENS_SQL + """
SELECT timezone('UTC', landed)::DATE AS day, word, count(*) AS cnt FROM words GROUP BY ALL
"""

TOP_WORDS_SQL = TEXT_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
QUALIFY rank <= 100
"""

WORD_FREQUENCY_RANK_SQL = TEXT_TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
"""

REPEATED_LINES_SQL = """
SELECT line, count(*) AS n_places, count(DISTINCT src) AS n_files
FROM (SELECT DISTINCT src, "offset", line FROM text_lines)
GROUP BY line HAVING count(*) >= 2
"""

DISTINCT_WORD_COUNT_SQL = TEXT_TOKENS_SQL + """
SELECT count(DISTINCT word) AS n_words, count(*) AS n_tokens FROM words
"""

WORD_COUNT_DISTINCT_ROWS_SQL = """
WITH toks AS (
  SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ts
  FROM (SELECT DISTINCT * FROM text_lines))
SELECT word, count(*) AS cnt FROM (SELECT unnest(ts) AS word FROM toks) GROUP BY word
"""

MERGE_WORD_COUNTS_SQL = """
WITH f AS (SELECT line, string_split(line, chr(9))[-1] AS count_text FROM count_lines)
SELECT left(line, length(line) - length(count_text) - 1) AS word, CAST(sum(TRY_CAST(count_text AS BIGINT)) AS BIGINT) AS cnt
FROM f GROUP BY 1
"""

READ_LINES_SQL = """
SELECT line FROM (SELECT DISTINCT src, "offset", line FROM text_lines)
"""

WORD_WEIGHTS_BY_FILE_SQL = """
WITH toks AS (
  SELECT src, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END AS ts
  FROM (SELECT DISTINCT src, "offset", line FROM text_lines)),
counts AS (SELECT src, word, count(*) AS cnt FROM (SELECT src, unnest(ts) AS word FROM toks) GROUP BY ALL),
holders AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word)
SELECT src, word, cnt, n_files, cnt * ln(CAST((SELECT count(DISTINCT src) FROM text_lines) AS DOUBLE) / n_files) AS weight
FROM counts JOIN holders USING (word)
"""
