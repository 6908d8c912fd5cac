"""Ordered values per key: full ordered lists, value runs and the n smallest or largest.

``smallest``/``largest`` use a ``row_number() <= n`` filter over a window; Spark plans it
with a partial group limit before the shuffle, so each task sends at most ``n`` rows per
key and a hot key never reaches one task whole.

The full ordered list of a key is one array, so its size is that of the group. It is
built from value runs ``(k, v, n)``: repeated pairs are counted before the shuffle, and
only the distinct values of a key meet in one task, where each is repeated ``n`` times.
``value_runs`` gives the same information as rows, for groups too large for one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def value_runs(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """``(keys..., value, n)``: how often each value occurs with each key."""
    return df.groupBy(*_keys(key), value).agg(F.count(F.lit(1)).alias("n"))


def ordered_group_values(df: DataFrame, key: str | Sequence[str], value: str, limit: int | None = None,
                         descending: bool = False, name: str = "vs") -> DataFrame:
    """``(key, vs)``: the values of each key in order, duplicates repeated.

    With ``limit`` only the first ``limit`` values in that order are kept.
    """
    if limit is not None:
        return first_values_per_key(df, key, value, limit, descending=descending, name=name)
    runs = value_runs(df, key, value)
    run = F.struct(F.col(value).alias("v"), F.col("n").alias("n"))
    grouped = runs.groupBy(*_keys(key)).agg(F.array_sort(F.collect_list(run)).alias("_lw_runs"))
    expanded = F.flatten(F.transform("_lw_runs", lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))
    if descending:
        expanded = F.reverse(expanded)
    return grouped.select(*_keys(key), expanded.alias(name))


def first_values_per_key(df: DataFrame, key: str | Sequence[str], value: str, limit: int, descending: bool = False,
                         name: str = "vs") -> DataFrame:
    """``(key, vs)``: the ``limit`` smallest (or largest) values of each key, in order,
    duplicates counted separately."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(order)
    # NULL values sort last, so they only take places no value needs, and are dropped
    # after the limit, where the filter reads the already computed column.
    head = (
        df.select(*keys, value, F.row_number().over(w).alias("_lw_rn"))
        .where((F.col("_lw_rn") <= limit) & F.col(value).isNotNull())
    )
    pairs = F.struct(F.col("_lw_rn").alias("rn"), F.col(value).alias("v"))
    return head.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(pairs)), lambda p: p["v"]).alias(name))


def smallest_values_per_key(df: DataFrame, key: str | Sequence[str], value: str, limit: int = 5, name: str = "vs") -> DataFrame:
    return first_values_per_key(df, key, value, limit, descending=False, name=name)


def largest_values_per_key(df: DataFrame, key: str | Sequence[str], value: str, limit: int = 3, name: str = "vs") -> DataFrame:
    return first_values_per_key(df, key, value, limit, descending=True, name=name)
