"""Values of a key over time: the current one, all changes, and how its minimum fell.

All reduce a key's rows in every task before the shuffle, so a key that holds a large
share of all rows is small when its rows meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.spread import ROWS_PER_TASK, tasks_for


def best_row(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], keep: Sequence[str],
             rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(keys..., keep...)`` of each key's row that is largest by the columns ``order``.

    The columns are compared in turn: numbers and times by size, texts by their UTF-8
    bytes, NULL before everything else. ``keep`` names columns of ``order``, so rows that
    tie in all of them give the same result. Nothing is ranked.

    To compare rows that hold texts, Spark sorts them by key first. So many rows are dealt to
    tasks of about ``rows_per_task``, a key's rows to several of them, before their best meet.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = df.select(*keys, F.struct(*order).alias("_lw_best"))
    tasks = tasks_for(df, rows_per_task)
    if tasks > 1:
        part = F.pmod(F.hash("_lw_best"), F.lit(tasks)).alias("_lw_part")
        parts = rows.select("*", part).repartition(tasks, *keys, "_lw_part").groupBy(*keys, "_lw_part")
        rows = parts.agg(F.max("_lw_best").alias("_lw_best")).repartition(tasks, *keys)
    best = rows.groupBy(*keys).agg(F.max("_lw_best").alias("_lw_best"))
    return best.select(*keys, *[F.col(f"_lw_best.{c}").alias(c) for c in keep])


def value_changes(df: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """``(key, valid_from, valid_to, value)``: each change of a key's value, for rows with one value per key and time.

    A time at which the value stays the same is no change; the last change has a NULL
    ``valid_to``.
    """
    in_time = Window.partitionBy(key).orderBy(time)
    changes = df.withColumn("_lw_before", F.lag(F.struct(value)).over(in_time)).where(~F.col("_lw_before").eqNullSafe(F.struct(value)))
    return changes.select(key, F.col(time).alias("valid_from"), F.lead(time).over(in_time).alias("valid_to"), value)


def new_minimums(df: DataFrame, key: str, value: str, period: str) -> DataFrame:
    """``(key, period, min_v, prev_min)``: the periods in which the smallest value of a key fell.

    A key's first period counts, with a NULL ``prev_min``; a period that only equals the
    minimum so far doesn't. Rows are reduced to one for each key and period first, so
    the running minimum of a key walks over its periods, not over its rows.
    """
    earlier = Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    lows = df.groupBy(key, period).agg(F.min(value).alias("min_v")).withColumn("prev_min", F.min("min_v").over(earlier))
    return lows.where(F.col("prev_min").isNull() | (F.col("min_v") < F.col("prev_min")))
