"""The pair table over time: current values, their history, and days with new minimums.

A row's time is when its file was written, or when it landed if that is unknown, so a file
that lands late doesn't replace what was written after it. Lines are parsed strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.history import best_row, new_minimums, value_changes
from linework.operators.parse import parse_pairs, with_day
from linework.plans.pairs import pair_table

#: What decides between rows of one time: the file's name, the place in it, the value.
TIES = ("src", "offset", "v")


def timed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, as_of, k, v)`` of every pair line, with its time."""
    lines = pair_table(spark, tables_dir).select("src", "offset", "line", F.coalesce("written", "landed").alias("as_of"))
    return parse_pairs(lines, keep=["src", "offset", "as_of"])


def latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, v, as_of, src)``: the value of each key that was written last."""
    return best_row(timed_pairs(spark, tables_dir), "k", ["as_of", *TIES], ["v", "as_of", "src"])


def value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, valid_from, valid_to, v)``: which value each key had from when until when.

    A key has one value at a time, so what a hot key brings together grows with the
    number of files, not with its rows.
    """
    return value_changes(best_row(timed_pairs(spark, tables_dir), ["k", "as_of"], TIES, ["v"]), "k", "v", "as_of")


def new_minimums_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, day, min_v, prev_min)``: the UTC landing days on which the smallest value of a key fell."""
    lines = with_day(pair_table(spark, tables_dir).select("landed", "line"))
    return new_minimums(parse_pairs(lines, keep=["day"]), "k", "v", "day")


# Reference SQL (DuckDB, tables registered as views under their own names) stating what
# these queries return; the tests compare each query with it.

TIMED_PAIRS_SQL = """
WITH fields AS (
  SELECT src, "offset", landed, coalesce(written, landed) AS as_of, string_split(line, chr(9)) AS f FROM pair_lines),
kv AS (SELECT src, "offset", landed, as_of, CAST(f[1] AS BIGINT) AS k, CAST(f[2] AS BIGINT) AS v FROM fields)
"""

LATEST_VALUES_SQL = TIMED_PAIRS_SQL + """
SELECT k, v, as_of, src FROM kv
QUALIFY row_number() OVER (PARTITION BY k ORDER BY as_of DESC, src DESC, "offset" DESC, v DESC) = 1
"""

VALUE_HISTORY_SQL = TIMED_PAIRS_SQL + """
, one AS (
  SELECT k, as_of, v FROM kv
  QUALIFY row_number() OVER (PARTITION BY k, as_of ORDER BY src DESC, "offset" DESC, v DESC) = 1),
changes AS (
  SELECT k, as_of, v FROM one
  QUALIFY lag(v) OVER (PARTITION BY k ORDER BY as_of) IS DISTINCT FROM v)
SELECT k, as_of AS valid_from, lead(as_of) OVER (PARTITION BY k ORDER BY as_of) AS valid_to, v FROM changes
"""

NEW_MINIMUMS_SQL = TIMED_PAIRS_SQL + """
, days AS (SELECT k, timezone('UTC', landed)::DATE AS day, min(v) AS min_v FROM kv GROUP BY ALL)
SELECT k, day, min_v, min(min_v) OVER (PARTITION BY k ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
FROM days QUALIFY prev_min IS NULL OR min_v < prev_min
"""
