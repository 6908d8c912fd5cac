"""Stored aggregate tables kept up to date as landing days arrive.

A store folder holds snapshots of the table and a ledger of the applied days. A run
reads its input once: the rows of every day not yet applied are aggregated per day and
key, merged into the latest snapshot by one aggregation over both, and written as one
new snapshot. Only then are the days recorded in the ledger, each with that snapshot and
its number, which rises from run to run. The snapshot with the highest number is the
current table, so days may be applied in any order. A day already in the ledger is
skipped, so rerunning changes nothing, and a run that stops half-way leaves the ledger
pointing at the last complete snapshot. Nothing in the store is overwritten or removed;
snapshots that the ledger no longer ends with can go whenever no reader uses them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregate import word_count
from linework.operators.parse import parse_pairs, utc_date
from linework.session import work_path
from linework.sources.lines import read_line_table
from linework.sources.tables import append_part, read_parts

LEDGER = "_applied_days"
DAY = "_lw_day"


def _ledger_path(store: str) -> str:
    return f"{store.rstrip('/')}/{LEDGER}"


def applied_days(spark: SparkSession, store: str) -> DataFrame | None:
    """``(day, snapshot, number)`` of every applied day, or None for a new store."""
    return read_parts(spark, _ledger_path(store), "day")


def _latest(ledger: DataFrame | None) -> tuple[str | None, int]:
    """The snapshot written last and its number."""
    last = ledger.orderBy(F.desc("number")).select("snapshot", "number").first() if ledger is not None else None
    return (last["snapshot"], last["number"]) if last else (None, 0)


def current_table(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest complete snapshot of the store, or None before the first day."""
    snapshot = _latest(applied_days(spark, store))[0]
    return spark.read.parquet(snapshot) if snapshot else None


def apply_days(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    batch_aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    ts_col: str = "landed",
) -> DataFrame:
    """Apply every UTC landing day of ``lines`` not yet in the store. Returns the current table.

    ``batch_aggregate(rows, keys)`` aggregates rows grouped by ``keys`` and its own key;
    it is called with the day as the extra key. ``merge`` combines two tables and must be
    associative and commutative (sums, minimums). All pending days together rewrite the
    stored table once.
    """
    ledger = applied_days(spark, store)
    snapshot, number = _latest(ledger)
    rows = lines.withColumn(DAY, utc_date(ts_col)).where(F.col(DAY).isNotNull())
    if ledger is not None:
        # A row per day: never more than the days since the first landing.
        rows = rows.join(F.broadcast(ledger.select(F.col("day").alias(DAY)).distinct()), DAY, "left_anti")
    name = uuid.uuid4().hex
    staged = spark.read.parquet(append_part(batch_aggregate(rows, [DAY]), store, "staged", name))
    pending: list[dt.date] = [r[DAY] for r in staged.select(DAY).distinct().orderBy(DAY).collect()]
    if pending:
        batch = staged.drop(DAY)
        merged = merge(batch.limit(0) if snapshot is None else spark.read.parquet(snapshot), batch)
        snapshot = append_part(merged, store, "snapshot", f"{number + 1:012d}-{name}")
        entries = spark.createDataFrame([(day, snapshot, number + 1) for day in pending], "day DATE, snapshot STRING, number BIGINT")
        append_part(entries.coalesce(1), _ledger_path(store), "day", f"{number + 1:012d}-{name}")
    return staged.drop(DAY) if snapshot is None else spark.read.parquet(snapshot)


def add_counts(previous: DataFrame, batch: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Merge that adds the counts of equal keys: one aggregation over both tables."""
    both = previous.select(key, value).unionByName(batch.select(key, value))
    return both.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def keep_min(previous: DataFrame, batch: DataFrame, key: str = "k", value: str = "min_v") -> DataFrame:
    """Merge that keeps the smaller value of equal keys: one aggregation over both tables."""
    both = previous.select(key, value).unionByName(batch.select(key, value))
    return both.groupBy(key).agg(F.min(value).alias(value))


def incremental_word_count(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Word counts of the text table kept in a store, brought up to date with all new landing days.

    Without ``store`` a fresh store folder is taken below the session's checkpoint folder.
    """
    store = store or work_path(spark, "word-count-store")
    lines = read_line_table(spark, tables_dir, "text_lines").select("landed", "line")

    def day_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return word_count(rows.select(*keys, "line"), "line", keys=list(keys))

    return apply_days(spark, lines, store, day_counts, add_counts)


def pair_minimums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., k, min_v)`` of strictly parsed pair lines."""
    parsed = parse_pairs(rows.select(*keys, "line"), keep=list(keys))
    return parsed.groupBy(*keys, "k").agg(F.min("v").alias("min_v"))


def incremental_group_min(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per-key minimum of the pair table kept in a store, brought up to date with all new landing days."""
    store = store or work_path(spark, "group-min-store")
    lines = read_line_table(spark, tables_dir, "pair_lines").select("landed", "line")
    return apply_days(spark, lines, store, pair_minimums, keep_min)
