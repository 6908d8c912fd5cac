"""Removing the copies left by files that were loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linework.operators.spread import ROWS_PER_TASK, tasks_for


def drop_repeated_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per distinct row, all columns unchanged; NULL equals NULL.

    Rows that share a place but differ in any column are all kept. Each task compares about
    ``rows_per_task`` rows.
    """
    tasks = tasks_for(df, rows_per_task)
    columns = [f"`{name.replace('`', '``')}`" for name in df.columns]
    return (df.repartition(tasks, *columns) if tasks > 1 else df).distinct()
