"""Sorts, top-k and global positions.

Sorting is a range shuffle followed by parallel sorts: Spark samples the sort keys,
cuts them into ranges and sorts each range in its own task, so partition ``i`` holds
only rows that sort before those of partition ``i + 1``. Range cuts cannot split equal
keys; when many rows share a key (a hot key, or one pair repeated many times) a unique
tie-breaker is appended to the sort so that the ranges can split them.

Global positions (ranks, percentiles) come from the same range layout: each row gets
its position within its range, and a tiny table of per-range totals (one row per
partition) is turned into running offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import checkpoint_dir

TIE = "_lw_tie"


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def _desc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last()


def with_tiebreak(df: DataFrame) -> DataFrame:
    """Add a unique BIGINT tie-breaker so that range cuts can split equal sort keys."""
    return df.withColumn(TIE, F.monotonically_increasing_id())


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """All rows ascending by ``key`` (NULLs last); the order within a key is free."""
    return with_tiebreak(df).orderBy(_asc(key), F.col(TIE)).drop(TIE)


def secondary_sort(df: DataFrame, cols: Sequence[str], distinct: bool = True) -> DataFrame:
    """Rows ascending by ``cols`` in turn; repeated rows dropped unless ``distinct=False``."""
    if distinct:
        return df.select(*cols).distinct().orderBy(*[_asc(c) for c in cols])
    return with_tiebreak(df).orderBy(*[_asc(c) for c in cols], F.col(TIE)).drop(TIE)


def sort_values(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """All values in numeric order, duplicates kept."""
    order = _desc(col) if descending else _asc(col)
    return with_tiebreak(df).orderBy(order, F.col(TIE)).drop(TIE)


def sort_values_desc(df: DataFrame, col: str) -> DataFrame:
    """All values in descending numeric order, duplicates kept."""
    return sort_values(df, col, descending=True)


def top_k(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` largest values of ``col``, duplicates counted separately, descending.

    Planned as a per-task bounded top-k followed by one merge of at most
    ``k x tasks`` rows, which keeps only ``k`` in memory.
    """
    return df.select(col).orderBy(_desc(col)).limit(k)


def by_frequency(count_col: str = "cnt", item_col: str = "word") -> list[Column]:
    """Most frequent first, ties by item ascending (UTF-8 byte order for strings): a total order."""
    return [F.col(count_col).desc(), F.col(item_col).asc()]


def top_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based INT position ``rank_name``.

    ``order`` must be a total order on the rows (no ties) for the ranks to be unique.
    The limit keeps at most ``k`` rows per task before they meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _range_offsets(ranged: DataFrame, part: str, weight: str) -> DataFrame:
    """Per range partition: the total weight of the partitions before it, and the grand
    total. One row per partition, so it is small whatever the data size."""
    sizes = ranged.groupBy(part).agg(F.sum(weight).alias("_lw_size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.select(
        part,
        (F.sum("_lw_size").over(before) - F.col("_lw_size")).alias("_lw_offset"),
        F.sum("_lw_size").over(Window.partitionBy()).alias("_lw_total"),
    )


def with_position(df: DataFrame, order: Sequence[Column], weight: Column | None = None,
                  end_name: str = "pos", total_name: str | None = None) -> DataFrame:
    """Attach global positions in the total order ``order``.

    Without ``weight`` each row gets its 1-based position ``end_name``; rows equal in
    ``order`` get distinct positions in an arbitrary order. With ``weight`` (a
    non-negative count per row) the row covers positions ``(end - weight, end]`` and
    ``end_name`` is that running total. ``total_name`` adds the grand total.

    The rows are range partitioned and sorted within each range, and that layout is
    checkpointed once, so the per-range totals and the positions within ranges come
    from the same cut of the data. Without weights the position within a range is read
    off ``monotonically_increasing_id`` (partition number in the high bits, row number
    in the low 33 bits), so no further shuffle is needed; with weights a running sum
    over each range is taken.
    """
    checkpoint_dir(df.sparkSession)
    part = "_lw_part"
    if weight is None:
        ranged = (
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .withColumn(part, F.spark_partition_id())
            .withColumn("_lw_local", (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))) + 1)
            .withColumn("_lw_w", F.lit(1).cast("bigint"))
            .checkpoint(eager=True)
        )
    else:
        ranged = (
            df.withColumn("_lw_w", weight.cast("bigint"))
            .repartitionByRange(*order)
            .withColumn(part, F.spark_partition_id())
            .checkpoint(eager=True)
        )
        within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranged = ranged.withColumn("_lw_local", F.sum("_lw_w").over(within))
    offsets = _range_offsets(ranged, part, "_lw_w")
    out = ranged.join(F.broadcast(offsets), part).withColumn(end_name, F.col("_lw_offset") + F.col("_lw_local"))
    if total_name:
        out = out.withColumn(total_name, F.col("_lw_total"))
    return out.drop(part, "_lw_local", "_lw_offset", "_lw_w", "_lw_total")


def rank_all(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Every row with its 1-based BIGINT position in ``order``."""
    return with_position(df, order, end_name=rank_name)


def exact_percentiles(df: DataFrame, col: str, percents: Sequence[int] = tuple(range(101)),
                      p_name: str = "p", v_name: str = "v") -> DataFrame:
    """Exact percentiles read off the ascending order of ``col``, duplicates kept.

    For each ``p`` the value at 1-based position ``max(1, ceil(p * n / 100))``; no rows
    when there are no values. The values are first reduced to distinct values with
    counts, so only those are sorted; each distinct value covers a run of positions and
    emits the percents whose positions fall in that run.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_lw_c"))
    pos = with_position(counts, [_asc(col)], weight=F.col("_lw_c"), end_name="_lw_end", total_name="_lw_n")
    # Positions (_lw_end - _lw_c) + 1 .. _lw_end hold this value. p is covered when
    # start < max(1, ceil(p*n/100)) <= end, that is when
    # p >= (start == 0 ? 0 : floor(100*start/n) + 1) and p <= floor(100*end/n),
    # computed in exact integer arithmetic.
    lo_i = F.expr(
        "CAST(CASE WHEN _lw_end - _lw_c = 0 THEN 0 ELSE (100 * (_lw_end - _lw_c)) div _lw_n + 1 END AS INT)"
    )
    hi_i = F.expr("CAST(least((100 * _lw_end) div _lw_n, 100) AS INT)")
    covered = pos.where(lo_i <= hi_i).select(
        F.explode(F.sequence(lo_i, hi_i)).alias(p_name), F.col(col).alias(v_name)
    )
    wanted = set(int(p) for p in percents)
    if wanted != set(range(101)):
        covered = covered.where(F.col(p_name).isin(sorted(wanted)))
    return covered
