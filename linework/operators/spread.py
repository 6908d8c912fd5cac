"""Dealing rows to tasks by their number.

Spark gives each task a number of compressed bytes to read. Short, similar lines compress
so well that these can hold tens of millions of rows, more than a task should sort or keep
in memory at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks the rows of ``df`` need; 1 when one can hold them all.

    The rows are counted, which for a Parquet table reads no columns.
    """
    needed = -(-df.agg(F.count(F.lit(1))).first()[0] // rows_per_task)
    return max(needed, df.sparkSession.sparkContext.defaultParallelism) if needed > 1 else 1
