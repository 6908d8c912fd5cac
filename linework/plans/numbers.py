"""Queries over line tables of one number per line: ``long_lines`` (64-bit) and
``int_lines`` (32-bit). Lines are parsed strictly; a malformed line fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregate import global_max, global_min_max, max_by_group, value_counts
from linework.operators.approx import approx_percentiles
from linework.operators.order import exact_percentiles, sort_values, top_k, top_ranked
from linework.operators.parse import parse_ints, parse_longs
from linework.sources.lines import read_line_table
from linework.sources.tables import write_table

LONGS = "long_lines"
INTS = "int_lines"


def longs(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keep..., v BIGINT)`` of every long line, repeated rows included."""
    return parse_longs(read_line_table(spark, tables_dir, LONGS).select(*keep, "line"), keep=list(keep))


def ints(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keep..., v INT)`` of every int line, repeated rows included."""
    return parse_ints(read_line_table(spark, tables_dir, INTS).select(*keep, "line"), keep=list(keep))


def largest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``max_v``: the largest 64-bit value, NULL without lines."""
    return global_max(longs(spark, tables_dir), "v")


def min_max_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(n, min_v, max_v)`` over all 64-bit lines."""
    return global_min_max(longs(spark, tables_dir), "v")


def max_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, n, max_v)`` per input file."""
    return max_by_group(longs(spark, tables_dir, keep=("src",)), "src", "v")


def long_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(v, n)``: how often each 64-bit value occurs (007, +7 and 7 are one value)."""
    return value_counts(longs(spark, tables_dir), "v")


def top_values(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """``(rank, v)``: the ``k`` largest values, duplicates counted separately."""
    vals = longs(spark, tables_dir)
    ranked = top_ranked(vals, [F.col("v").desc()], k)
    return ranked.select("rank", "v")


def largest_values_list(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``v``: the ``k`` largest 64-bit values, descending, duplicates counted separately."""
    return top_k(longs(spark, tables_dir), "v", k)


def sorted_ints(spark: SparkSession, tables_dir: str, descending: bool = False) -> DataFrame:
    """Every 32-bit value in numeric order, duplicates kept."""
    return sort_values(ints(spark, tables_dir), "v", descending=descending)


def sorted_ints_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 32-bit value in descending numeric order, duplicates kept."""
    return sorted_ints(spark, tables_dir, descending=True)


def int_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(p, v)`` for p = 0..100: exact percentiles of the 32-bit values."""
    return exact_percentiles(ints(spark, tables_dir), "v")


def approx_int_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(p, v_est)`` for p = 0..100: percentiles estimated in one pass."""
    return approx_percentiles(ints(spark, tables_dir), "v")


def typed_longs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, v BIGINT)``: the typed 64-bit table."""
    return longs(spark, tables_dir, keep=("src", "offset"))


def typed_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, v INT)``: the typed 32-bit table."""
    return ints(spark, tables_dir, keep=("src", "offset"))


def load_long_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the typed 64-bit table as Parquet; a malformed line leaves no table."""
    write_table(typed_longs(spark, tables_dir), path)


def load_int_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the typed 32-bit table as Parquet; a malformed line leaves no table."""
    write_table(typed_ints(spark, tables_dir), path)


# Reference SQL (DuckDB, tables registered as views under their own names) stating
# what the number queries return; the tests compare each query with it.

LONGS_SQL = """
WITH longs AS (
  SELECT src, "offset", CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS v
  FROM long_lines)
"""
INTS_SQL = """
WITH ints AS (
  SELECT src, "offset", CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS v
  FROM int_lines)
"""

GLOBAL_MAX_SQL = LONGS_SQL + "SELECT max(v) AS max_v FROM longs"
GLOBAL_MIN_MAX_SQL = LONGS_SQL + "SELECT count(*) AS n, min(v) AS min_v, max(v) AS max_v FROM longs"
MAX_BY_FILE_SQL = LONGS_SQL + "SELECT src, count(*) AS n, max(v) AS max_v FROM longs GROUP BY src"
VALUE_COUNTS_SQL = LONGS_SQL + "SELECT v, count(*) AS n FROM longs GROUP BY v"
TOP_K_VALUES_SQL = LONGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v FROM longs QUALIFY rank <= 1000
"""
TOP_100_VALUES_SQL = LONGS_SQL + "SELECT v FROM longs ORDER BY v DESC LIMIT 100"
ALL_LONGS_SQL = LONGS_SQL + "SELECT v FROM longs"
TYPED_LONGS_SQL = LONGS_SQL + 'SELECT src, "offset", v FROM longs'
ALL_INTS_SQL = INTS_SQL + "SELECT v FROM ints"
TYPED_INTS_SQL = INTS_SQL + 'SELECT src, "offset", v FROM ints'
INT_PERCENTILES_SQL = INTS_SQL + """
, s AS (SELECT v, row_number() OVER (ORDER BY v) AS pos, count(*) OVER () AS n FROM ints),
ps AS (SELECT unnest(generate_series(0, 100)) AS p)
SELECT CAST(p AS INTEGER) AS p, v FROM ps JOIN s ON s.pos = greatest(1, (ps.p * s.n + 99) // 100)
"""
