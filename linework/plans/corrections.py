"""A stored summary per key whose days can be delivered again in corrected form.

Sums could be corrected by subtracting what was wrong, minimums and maximums can't: once
the smallest value turns out to be an error, the next smallest is needed. So the store keeps
what each landing day contributes to each key, and a ledger of the days that says which
delivery of each day counts. A new delivery of a day is written beside the old one and takes
its place in one step, when it is recorded. The summary merges the contributions that
count, one row for each key and day, so its cost follows the keys, not the lines delivered.

Days may arrive in any order. A delivery has a name; one that is recorded already is
skipped. A run that stops half-way has recorded nothing, so its files are never read and the
same delivery can run again. One writer at a time may deliver to a store. Nothing is
overwritten or removed: replaced contributions can go whenever no reader uses them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregate import exact_sum
from linework.operators.parse import parse_pairs, with_day
from linework.sources.tables import append_part, read_parts

LEDGER = "_deliveries"
#: ``number`` rises from delivery to delivery and is stored with each contribution.
LEDGER_SCHEMA = "day DATE, delivery STRING, number BIGINT, part STRING"
CONTRIBUTIONS = "day DATE, k BIGINT, n BIGINT, min_v BIGINT, max_v BIGINT, sum_v DECIMAL(38,0), number BIGINT"


def deliveries(spark: SparkSession, store: str) -> DataFrame:
    """``(day, delivery, number, part)``: a row for each day of every delivery so far."""
    ledger = read_parts(spark, f"{store.rstrip('/')}/{LEDGER}", "delivery")
    return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger


def deliver_pairs(lines: DataFrame, store: str, delivery: str, days: Iterable[dt.date] = ()) -> bool:
    """Store what the pair lines of whole UTC landing days contribute, replacing earlier deliveries of these days.

    The days are those found in ``lines`` (columns ``landed`` and ``line``) and those in
    ``days``; name a day there that has lost all its lines. A malformed line fails the
    delivery and changes nothing. Returns False if ``delivery`` was applied before.
    """
    spark = lines.sparkSession
    before = deliveries(spark, store).agg(F.max("number").alias("last"), F.max(F.col("delivery") == delivery).alias("known")).first()
    if before["known"]:
        return False
    number = (before["last"] or 0) + 1
    name = f"{number:012d}-{uuid.uuid4().hex}"
    rows = parse_pairs(with_day(lines.select("landed", "line")), keep=["day"])
    summaries = rows.groupBy("day", "k").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min_v"), F.max("v").alias("max_v"), exact_sum("v").alias("sum_v")
    )
    # In order of their day, so that readers can pass over the days that no longer count.
    part = append_part(summaries.withColumn("number", F.lit(number).cast("bigint")).sortWithinPartitions("day"), store, "contribution", name)
    covered = {r["day"] for r in spark.read.parquet(part).select("day").distinct().collect()} | set(days)
    # A delivery without any day is recorded too, so that it counts as applied.
    ledger = spark.createDataFrame([(day, delivery, number, part) for day in sorted(covered)] or [(None, delivery, number, part)], LEDGER_SCHEMA)
    append_part(ledger.coalesce(1), f"{store.rstrip('/')}/{LEDGER}", "delivery", name)
    return True


def current_summary(spark: SparkSession, store: str) -> DataFrame:
    """``(k, n, min_v, max_v, sum_v)`` over the latest delivery of every day."""
    counting = deliveries(spark, store).where("day IS NOT NULL").groupBy("day").agg(F.max("number").alias("number"), F.max_by("part", "number").alias("part"))
    parts = [r["part"] for r in counting.select("part").distinct().collect()]  # never more than there are days
    contributions = spark.read.schema(CONTRIBUTIONS).parquet(*sorted(parts)) if parts else spark.createDataFrame([], CONTRIBUTIONS)
    # One row for each day since the first landing.
    rows = contributions.join(F.broadcast(counting.select("day", "number")), ["day", "number"], "left_semi")
    return rows.groupBy("k").agg(
        F.sum("n").alias("n"), F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v"), exact_sum("sum_v").alias("sum_v")
    )
