"""Queries over a line table of ``k TAB v`` lines (``pair_lines``).

Lines are parsed strictly: a line without two valid 64-bit number fields fails the
query. Every function takes the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregate import (
    count_by_key,
    distinct_pairs,
    distinct_values_per_key,
    group_min,
    key_summary,
    sum_by_key,
)
from linework.operators.approx import approx_distinct, approx_distinct_per_key, approx_median_per_key
from linework.operators.dedup import drop_repeated_rows
from linework.operators.order import secondary_sort, sort_by_key, top_ranked
from linework.operators.parse import parse_pairs
from linework.operators.values import largest_values_per_key, ordered_group_values, smallest_values_per_key, value_runs
from linework.sources.lines import read_line_table
from linework.sources.tables import write_table

PAIRS = "pair_lines"


def pair_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, PAIRS)


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, v)`` of every pair line, repeated rows included."""
    return parse_pairs(pair_table(spark, tables_dir).select("line"))


def typed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, k, v)`` of every pair line: the typed pair table."""
    return parse_pairs(pair_table(spark, tables_dir).select("src", "offset", "line"), keep=["src", "offset"])


def key_sorted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair ascending by ``k``; the order within a key is free."""
    return sort_by_key(pairs(spark, tables_dir), "k")


def two_column_sorted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs ascending by ``k`` then ``v``."""
    return secondary_sort(pairs(spark, tables_dir), ["k", "v"])


def two_column_sorted_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair ascending by ``k`` then ``v``, repeated pairs kept."""
    return secondary_sort(pairs(spark, tables_dir), ["k", "v"], distinct=False)


def distinct_pair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``(k, v)`` once."""
    return distinct_pairs(pairs(spark, tables_dir), ["k", "v"])


def min_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, min_v)`` ascending by ``k``."""
    return group_min(pairs(spark, tables_dir), "k", "v").orderBy("k")


def sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, sum_v)`` with exact DECIMAL(38,0) sums."""
    return sum_by_key(pairs(spark, tables_dir), "k", "v")


def count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, n)``: the size of every key's group."""
    return count_by_key(pairs(spark, tables_dir), "k")


def summary_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, n, min_v, max_v, sum_v)``."""
    return key_summary(pairs(spark, tables_dir), "k", "v")


def top_keys_by_count(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, key, n, share)``: the ``k`` keys with the most lines, to find hot keys.

    The total number of lines is a scalar subquery, computed once from the per-key
    counts and used as a constant in ``share``.
    """
    counts = count_by_key(pairs(spark, tables_dir), "k")
    total = counts.select(F.sum("n")).scalar()
    ranked = top_ranked(counts, [F.col("n").desc(), F.col("k").asc()], k)
    return ranked.select("rank", F.col("k").alias("key"), "n", (F.col("n") / total).cast("double").alias("share"))


def ordered_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, vs)``: every value of each key ascending, duplicates repeated."""
    return ordered_group_values(pairs(spark, tables_dir), "k", "v")


def value_runs_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, v, n)``: how often each value occurs with each key, the row form of the ordered
    values of a key, for keys too large for one array (order by ``k, v`` to read them in order)."""
    return value_runs(pairs(spark, tables_dir), "k", "v")


def smallest_values(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """``(k, vs)``: the ``limit`` smallest values of each key, ascending."""
    return smallest_values_per_key(pairs(spark, tables_dir), "k", "v", limit)


def largest_values(spark: SparkSession, tables_dir: str, limit: int = 3) -> DataFrame:
    """``(k, vs)``: the ``limit`` largest values of each key, descending."""
    return largest_values_per_key(pairs(spark, tables_dir), "k", "v", limit)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, n_distinct)``: exact number of distinct values per key."""
    return distinct_values_per_key(pairs(spark, tables_dir), "k", "v")


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n_keys_est``: estimated number of distinct keys."""
    return approx_distinct(pairs(spark, tables_dir), "k", "n_keys_est")


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, n_distinct_est)``: estimated number of distinct values per key."""
    return approx_distinct_per_key(pairs(spark, tables_dir), "k", "v")


def approx_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, n, median_est)``: exact row count and estimated median per key."""
    return approx_median_per_key(pairs(spark, tables_dir), "k", "v")


def distinct_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair line table without the copies of files loaded twice."""
    return drop_repeated_rows(pair_table(spark, tables_dir))


def load_pair_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the typed pair table ``(src, offset, k, v)`` as Parquet.

    The write commits only when every line parsed, so a malformed line leaves no table.
    """
    write_table(typed_pairs(spark, tables_dir), path)


def write_distinct_pair_lines(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the pair line table without the copies of files loaded twice."""
    write_table(distinct_pair_lines(spark, tables_dir), path)


# Reference SQL (DuckDB, tables registered as views under their own names) stating
# what the pair queries return; the tests compare each query with it.

PAIRS_SQL = """
WITH fields AS (SELECT src, "offset", string_split(line, chr(9)) AS f FROM pair_lines),
kv AS (
  SELECT src, "offset",
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS k,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS v
  FROM fields)
"""

ALL_PAIRS_SQL = PAIRS_SQL + "SELECT k, v FROM kv"
TYPED_PAIRS_SQL = PAIRS_SQL + 'SELECT src, "offset", k, v FROM kv'
DISTINCT_PAIRS_SQL = PAIRS_SQL + "SELECT DISTINCT k, v FROM kv"
GROUP_MIN_SQL = PAIRS_SQL + "SELECT k, min(v) AS min_v FROM kv GROUP BY k"
SUM_BY_KEY_SQL = PAIRS_SQL + "SELECT k, CAST(sum(v) AS DECIMAL(38,0)) AS sum_v FROM kv GROUP BY k"
COUNT_BY_KEY_SQL = PAIRS_SQL + "SELECT k, count(*) AS n FROM kv GROUP BY k"
COUNT_AND_SUM_BY_KEY_SQL = PAIRS_SQL + """
SELECT k, count(*) AS n, CAST(sum(v) AS DECIMAL(38,0)) AS sum_v FROM kv GROUP BY k
"""
KEY_SUMMARY_SQL = PAIRS_SQL + """
SELECT k, count(*) AS n, min(v) AS min_v, max(v) AS max_v, CAST(sum(v) AS DECIMAL(38,0)) AS sum_v
FROM kv GROUP BY k
"""
TOP_KEYS_BY_COUNT_SQL = PAIRS_SQL + """
, c AS (SELECT k, count(*) AS n FROM kv GROUP BY k)
SELECT CAST(row_number() OVER (ORDER BY n DESC, k) AS INTEGER) AS rank, k AS key, n,
       CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS share
FROM c QUALIFY rank <= 100
"""
VALUE_RUNS_SQL = PAIRS_SQL + "SELECT k, v, count(*) AS n FROM kv GROUP BY k, v"
ORDERED_VALUES_SQL = PAIRS_SQL + "SELECT k, list(v ORDER BY v) AS vs FROM kv GROUP BY k"
SMALLEST_VALUES_SQL = PAIRS_SQL + "SELECT k, list(v ORDER BY v)[1:5] AS vs FROM kv GROUP BY k"
LARGEST_VALUES_SQL = PAIRS_SQL + "SELECT k, list(v ORDER BY v DESC)[1:3] AS vs FROM kv GROUP BY k"
DISTINCT_VALUES_SQL = PAIRS_SQL + "SELECT k, count(DISTINCT v) AS n_distinct FROM kv GROUP BY k"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM pair_lines"
WRITTEN_PAIRS_SQL = PAIRS_SQL + "SELECT concat(k, chr(9), v) AS line FROM kv"
WRITTEN_VALUES_SQL = PAIRS_SQL + "SELECT CAST(v AS VARCHAR) AS line FROM kv"
