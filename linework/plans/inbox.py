"""Validation and loading of uploaded files (``inbox_lines``).

Files are checked as a whole before anything is loaded: ``validate`` lists malformed
lines, ``status`` decides per file, and the ``load_*`` functions append the rows of
accepted files to typed tables, once per file however often they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.operators.inbox import accepted_numbers, accepted_pairs, file_status, malformed_lines
from linework.sources.lines import read_line_table
from linework.sources.tables import append_new_files, read_loaded, write_table

INBOX = "inbox_lines"


def inbox_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, INBOX)


def validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, kind, line)`` of every malformed uploaded line."""
    return malformed_lines(inbox_table(spark, tables_dir))


def status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, kind, n_lines, n_bad, first_bad, accepted)`` per uploaded file."""
    return file_status(inbox_table(spark, tables_dir))


def accepted_pair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, k, v)`` of every place in an accepted pairs file."""
    return accepted_pairs(inbox_table(spark, tables_dir))


def accepted_number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, offset, kind, v)`` of every place in an accepted longs or ints file."""
    return accepted_numbers(inbox_table(spark, tables_dir))


def write_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str) -> None:
    """Write the malformed lines to a quarantine table."""
    write_table(validate(spark, tables_dir), quarantine_path)


def write_status(spark: SparkSession, tables_dir: str, status_path: str) -> None:
    """Write the per-file status table."""
    write_table(status(spark, tables_dir), status_path)


def load_accepted_pairs(spark: SparkSession, tables_dir: str, pair_table_path: str) -> None:
    """Append the pairs of accepted files to the typed pair table, each file once."""
    append_new_files(accepted_pair_rows(spark, tables_dir), pair_table_path)


def load_accepted_numbers(spark: SparkSession, tables_dir: str, number_table_path: str) -> None:
    """Append the values of accepted longs and ints files to the typed number table."""
    append_new_files(accepted_number_rows(spark, tables_dir), number_table_path)


def read_typed_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows loaded so far into a typed table filled by the ``load_accepted_*`` functions."""
    return read_loaded(spark, path)


# Reference SQL (DuckDB, tables registered as views under their own names) stating
# what the upload queries return; the tests compare each query with it.

INBOX_PLACES_SQL = """
WITH fields AS (
  SELECT src, "offset", line, NULLIF(regexp_extract(src, '/landing/inbox/([^/]+)/', 1), '') AS kind,
         string_split(line, chr(9)) AS f
  FROM inbox_lines),
checked AS (
  SELECT src, "offset", line, kind, NOT CASE kind
    WHEN 'pairs' THEN coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                               AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL,
                               false)
    WHEN 'longs' THEN coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL, false)
    WHEN 'ints' THEN coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)
    ELSE false END AS bad
  FROM fields),
places AS (
  SELECT src, "offset", any_value(kind) AS kind,
         coalesce(min(line) FILTER (WHERE bad), min(line)) AS line, bool_or(bad) AS bad
  FROM checked GROUP BY src, "offset"),
bad_files AS (SELECT DISTINCT src FROM places WHERE bad)
"""

MALFORMED_LINES_SQL = INBOX_PLACES_SQL + 'SELECT DISTINCT src, "offset", kind, line FROM checked WHERE bad'

FILE_STATUS_SQL = INBOX_PLACES_SQL + """
SELECT src, any_value(kind) AS kind, count(*) AS n_lines, count(*) FILTER (WHERE bad) AS n_bad,
       min("offset") FILTER (WHERE bad) AS first_bad, count(*) FILTER (WHERE bad) = 0 AS accepted
FROM places GROUP BY src
"""

ACCEPTED_PAIRS_SQL = INBOX_PLACES_SQL + """
SELECT src, "offset", TRY_CAST(string_split(line, chr(9))[1] AS BIGINT) AS k,
       TRY_CAST(string_split(line, chr(9))[2] AS BIGINT) AS v
FROM places WHERE kind = 'pairs' AND src NOT IN (SELECT src FROM bad_files)
"""

ACCEPTED_NUMBERS_SQL = INBOX_PLACES_SQL + """
SELECT src, "offset", kind, TRY_CAST(line AS BIGINT) AS v
FROM places WHERE kind IN ('longs', 'ints') AND src NOT IN (SELECT src FROM bad_files)
"""
