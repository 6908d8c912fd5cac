"""A stored word count that says what each landing day changed.

The counts are split into parts by a hash of the word. A run counts the words of all new
days in one pass, rewrites only the parts that hold these words and appends a row for each
day and word to a table of changes, with the count before and after. Who keeps a copy of the
counts applies the changes instead of loading everything again.

A ledger records in one write which days were applied, where each part lies now and which
folder holds the changes. So a run that stops half-way has changed nothing, and a day that
is recorded is skipped. Nothing is overwritten or removed: parts that the ledger no longer
names can go whenever no reader uses them. One writer at a time may update a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.aggregate import word_count
from linework.operators.parse import with_day
from linework.plans.words import TEXT_TOKENS_SQL, text_table
from linework.session import work_path
from linework.sources.tables import append_part, read_parts

LEDGER = "_runs"
#: A row for each day that a run applied, and one for each part of the counts that it wrote.
LEDGER_SCHEMA = "number BIGINT, day DATE, part INT, folder STRING"
COUNTS = "word STRING, cnt BIGINT"
CHANGES = "day DATE, word STRING, cnt_before BIGINT, cnt_after BIGINT"


def runs(spark: SparkSession, store: str) -> DataFrame:
    """``(number, day, part, folder)``: the days that were applied and the parts that were written, by run."""
    ledger = read_parts(spark, f"{store.rstrip('/')}/{LEDGER}", "run")
    return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger


def current_counts(spark: SparkSession, store: str, parts: list[int] | None = None) -> DataFrame:
    """``(word, cnt)`` over all days applied so far, or only of the given ``parts`` of the store."""
    written = runs(spark, store).where("part IS NOT NULL")
    if parts is not None:
        written = written.where(F.col("part").isin(parts))
    # One row for each part: their number is fixed when the store is new.
    latest = written.groupBy("part").agg(F.max_by("folder", "number").alias("folder")).collect()
    folders = [f"{r['folder']}/part={r['part']}" for r in latest]
    return spark.read.schema(COUNTS).parquet(*folders) if folders else spark.createDataFrame([], COUNTS)


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    """``(day, word, cnt_before, cnt_after)`` of every applied day."""
    folders = [r["folder"] for r in runs(spark, store).where("day IS NOT NULL").select("folder").distinct().collect()]
    return spark.read.schema(CHANGES).parquet(*folders) if folders else spark.createDataFrame([], CHANGES)


def apply_new_days(lines: DataFrame, store: str, parts: int = 64) -> int:
    """Count the lines of every UTC landing day that isn't in the store yet; returns the number of days applied.

    ``lines`` has the columns ``landed`` and ``line``. A day must be whole when it is first
    applied and follow the days in the store, as its changes build on theirs. ``parts``
    counts for a new store; an existing one keeps its own.
    """
    spark = lines.sparkSession
    known = runs(spark, store)
    before = known.agg(F.max("number").alias("number"), F.max("day").alias("day"), F.max("part").alias("part")).first()
    number, name = (before["number"] or 0) + 1, uuid.uuid4().hex
    rows = with_day(lines.select("landed", "line")).join(F.broadcast(known.select("day").where("day IS NOT NULL")), "day", "left_anti")
    settled = read_parts(spark, f"{store.rstrip('/')}/{LEDGER}", "layout")
    if settled is None:
        append_part(spark.createDataFrame([(parts,)], "parts INT"), f"{store.rstrip('/')}/{LEDGER}", "layout")
    else:
        parts = settled.first()["parts"]
    counted = word_count(rows, "line", keys=["day"]).withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int"))
    new = spark.read.parquet(append_part(counted, store, "new", f"{number:012d}-{name}"))
    days = [r["day"] for r in new.select("day").distinct().orderBy("day").collect()]
    if not days:
        return 0
    if before["day"] and days[0] < before["day"]:
        raise ValueError(f"{days[0]} comes before {before['day']}, which is applied already; its changes would build on later days")
    touched = [r["part"] for r in new.select("part").distinct().collect()]
    base = current_counts(spark, store, touched)

    so_far = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    grown = new.join(base.withColumnRenamed("cnt", "stored"), "word", "left").withColumn(
        "cnt_before", F.coalesce("stored", F.lit(0)) + F.coalesce(F.sum("cnt").over(so_far), F.lit(0))
    )
    changes = append_part(grown.select("day", "word", "cnt_before", (F.col("cnt_before") + F.col("cnt")).alias("cnt_after")), store, "changes", f"{number:012d}-{name}")

    totals = base.unionByName(new.select("word", "cnt")).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    placed = totals.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int"))
    counts = f"{store.rstrip('/')}/counts-{number:012d}-{name}"
    placed.repartition("part").write.partitionBy("part").parquet(counts)
    ledger = [(number, day, None, changes) for day in days] + [(number, None, part, counts) for part in sorted(touched)]
    append_part(spark.createDataFrame(ledger, LEDGER_SCHEMA).coalesce(1), f"{store.rstrip('/')}/{LEDGER}", "run", f"{number:012d}-{name}")
    return len(days)


def word_count_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """``(day, word, cnt_before, cnt_after)``: what each landing day changed in the stored word count of the text table.

    Without ``store`` a fresh store folder is taken below the session's checkpoint folder.
    """
    store = store or work_path(spark, "word-count-changes")
    apply_new_days(text_table(spark, tables_dir), store)
    return read_changes(spark, store)


# Reference SQL (DuckDB, tables registered as views under their own names) stating what
# the query returns; the tests compare it with this.

WORD_COUNT_CHANGES_SQL = TEXT_TOKENS_SQL + """
, counts AS (SELECT timezone('UTC', landed)::DATE AS day, word, count(*) AS cnt FROM words GROUP BY ALL),
sums AS (SELECT day, word, cnt, CAST(sum(cnt) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS cnt_after FROM counts)
SELECT day, word, cnt_after - cnt AS cnt_before, cnt_after FROM sums
"""
