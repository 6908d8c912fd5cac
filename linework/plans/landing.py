"""Landing quality of line tables: what landed each day, files loaded again and late files.

All group by source file with a partial aggregate before the shuffle, so a very large
file is summarized in every task before its rows meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.parse import utc_date
from linework.operators.spread import ROWS_PER_TASK, tasks_for
from linework.session import checkpoint_dir
from linework.sources.lines import LINE_SCHEMA, read_line_table

LINE_TABLES = ("pair_lines", "text_lines", "long_lines", "int_lines", "count_lines", "inbox_lines")

# Seconds in a day: a file is late when it lands more than this after it was written.
DAY_SECONDS = 86400


def repeated_loads(lines: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(src, n_rows, n_places, n_copies)`` of every file whose rows were loaded more than once.

    ``n_places`` counts distinct offsets; ``n_copies`` is the largest number of rows at one
    place, which is how many times the file was loaded. Each task counts about
    ``rows_per_task`` rows.
    """
    tasks = tasks_for(lines, rows_per_task)
    if tasks > 1:
        lines = lines.repartition(tasks, "src", "offset")
    per_place = lines.groupBy("src", "offset").agg(F.count(F.lit(1)).alias("_lw_rows"))
    per_file = per_place.groupBy("src").agg(
        F.sum("_lw_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_places"),
        F.max("_lw_rows").alias("n_copies"),
    )
    return per_file.where(F.col("n_copies") > 1)


def late_files(lines: DataFrame, late_after_seconds: int = DAY_SECONDS) -> DataFrame:
    """``(src, written, landed, delay_seconds)`` of every file that landed more than
    ``late_after_seconds`` after it was written. Files without a write time are left out."""
    files = lines.where(F.col("written").isNotNull()).groupBy("src").agg(
        F.min("written").alias("written"), F.min("landed").alias("landed")
    )
    delay = F.unix_seconds(F.col("landed")) - F.unix_seconds(F.col("written"))
    return files.where(is_late(late_after_seconds)).select("src", "written", "landed", delay.alias("delay_seconds"))


def is_late(late_after_seconds: int = DAY_SECONDS) -> Column:
    """Whether a row landed more than this after it was written, to the microsecond; NULL without a write time."""
    return F.unix_micros("landed") - F.unix_micros("written") > late_after_seconds * 1_000_000


def daily_loads(lines: DataFrame) -> DataFrame:
    """``(day, table_name, n_files, n_rows, n_bytes, n_copies, n_late_files)`` for each table and UTC day with rows.

    ``n_copies`` counts the rows that equal an earlier one in every column. To find them,
    rows are compared by their texts, long ones by a digest, so long lines are never shuffled.
    """
    size = F.octet_length("line")
    text = F.when(size < 64, F.col("line")).otherwise(F.sha2("line", 256))  # a digest has 64 characters
    rows = lines.select("table_name", utc_date("landed").alias("day"), "src", "offset", "landed", "written", text.alias("text"), (size + 1).cast("bigint").alias("size"))
    different = rows.groupBy("table_name", "day", "src", "offset", "landed", "written", "text").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    files = different.groupBy("table_name", "day", "src").agg(
        F.sum("n").alias("n"), F.sum("size").alias("size"), F.sum(F.col("n") - 1).alias("copies"), F.max(is_late()).alias("late")
    )
    return files.groupBy("day", "table_name").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_rows"), F.sum("size").alias("n_bytes"),
        F.sum("copies").alias("n_copies"), F.count_if("late").alias("n_late_files"),
    )


def landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What landed in each table on every day from the first landing to the last, days without rows included."""
    lines = reduce(DataFrame.unionByName, [read_line_table(spark, tables_dir, name).select(F.lit(name).alias("table_name"), *LINE_SCHEMA.names) for name in LINE_TABLES])
    checkpoint_dir(spark)
    loads = daily_loads(lines).checkpoint()  # a few rows a day, needed twice
    days = loads.select(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return days.select("day", F.explode(F.array(*map(F.lit, LINE_TABLES))).alias("table_name")).join(loads, ["day", "table_name"], "left").na.fill(0)


def repeated_pair_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the pair table loaded more than once."""
    return repeated_loads(read_line_table(spark, tables_dir, "pair_lines").select("src", "offset"))


def late_pair_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the pair table that landed more than a day after they were written."""
    return late_files(read_line_table(spark, tables_dir, "pair_lines").select("src", "landed", "written"))


# Reference SQL (DuckDB, tables registered as views under their own names) stating what
# the landing queries return; the tests compare each query with it.

REPEATED_PAIR_LOADS_SQL = """
WITH per_place AS (SELECT src, "offset", count(*) AS c FROM pair_lines GROUP BY src, "offset")
SELECT src, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_places, max(c) AS n_copies
FROM per_place GROUP BY src HAVING max(c) > 1
"""

LATE_PAIR_FILES_SQL = """
WITH files AS (
  SELECT src, min(written) AS written, min(landed) AS landed FROM pair_lines
  WHERE written IS NOT NULL GROUP BY src)
SELECT src, written, landed, epoch_us(landed) // 1000000 - epoch_us(written) // 1000000 AS delay_seconds
FROM files WHERE epoch_us(landed) - epoch_us(written) > 86400000000
"""

LANDING_REPORT_SQL = """
WITH lines AS (
  SELECT 'pair_lines' AS table_name, * FROM pair_lines UNION ALL BY NAME SELECT 'text_lines' AS table_name, * FROM text_lines
  UNION ALL BY NAME SELECT 'long_lines' AS table_name, * FROM long_lines UNION ALL BY NAME SELECT 'int_lines' AS table_name, * FROM int_lines
  UNION ALL BY NAME SELECT 'count_lines' AS table_name, * FROM count_lines UNION ALL BY NAME SELECT 'inbox_lines' AS table_name, * FROM inbox_lines),
dated AS (SELECT timezone('UTC', landed)::DATE AS day, * FROM lines),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
names AS (SELECT unnest(['pair_lines', 'text_lines', 'long_lines', 'int_lines', 'count_lines', 'inbox_lines']) AS table_name),
loads AS (
  SELECT day, table_name, count(DISTINCT src) AS n_files, count(*) AS n_rows, sum(strlen(line) + 1) AS n_bytes,
         count(DISTINCT src) FILTER (WHERE landed > written + INTERVAL 24 HOURS) AS n_late_files
  FROM dated GROUP BY ALL),
different AS (SELECT day, table_name, count(*) AS n FROM (SELECT DISTINCT * FROM dated) GROUP BY ALL)
SELECT day, table_name, coalesce(n_files, 0) AS n_files, coalesce(n_rows, 0) AS n_rows, CAST(coalesce(n_bytes, 0) AS BIGINT) AS n_bytes,
       coalesce(n_rows - n, 0) AS n_copies, coalesce(n_late_files, 0) AS n_late_files
FROM days CROSS JOIN names LEFT JOIN loads USING (day, table_name) LEFT JOIN different USING (day, table_name)
"""
