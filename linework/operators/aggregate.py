"""Aggregations over parsed rows.

All of them are hash aggregates with a partial (map-side) step, so a hot key or a very
frequent word is reduced inside each task before the shuffle and never lands whole in
one task. Counts and sums never wrap: counts are BIGINT and exact sums are
DECIMAL(38,0), which holds any sum of 64-bit values a cluster can produce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.tokenize import tokenize

EXACT_SUM = "decimal(38,0)"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def exact_sum(col: str | Column) -> Column:
    """Sum of 64-bit integers that never wraps, as DECIMAL(38,0); NULL without values."""
    return F.sum((F.col(col) if isinstance(col, str) else col).cast(EXACT_SUM)).cast(EXACT_SUM)


def count_words(tokens: DataFrame, keys: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """``(keys..., word, cnt)``: occurrences of each word, optionally per group."""
    return tokens.groupBy(*keys, word_col).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(lines: DataFrame, col: str = "line", keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., word, cnt)``: occurrences of each space-separated token of ``col``."""
    return count_words(tokenize(lines, col, keep=list(keys)), keys)


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "sum_v",
               exact: bool = True) -> DataFrame:
    """Sum of ``value`` per key; exact (DECIMAL(38,0)) unless ``exact=False``."""
    total = exact_sum(value) if exact else F.sum(value)
    return df.groupBy(*_keys(keys)).agg(total.alias(name))


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def group_min(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "min_v") -> DataFrame:
    """Smallest ``value`` per key."""
    return df.groupBy(*_keys(keys)).agg(F.min(value).alias(name))


def global_max(df: DataFrame, value: str, default: int | None = None, name: str = "max_v") -> DataFrame:
    """Exactly one row: the largest ``value``, NULL (or ``default``) on empty input."""
    m = F.max(value)
    if default is not None:
        m = F.coalesce(m, F.lit(default).cast("bigint"))
    return df.agg(m.alias(name))


def global_min_max(df: DataFrame, value: str) -> DataFrame:
    """Exactly one row ``(n, min_v, max_v)`` in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min_v"),
        F.max(value).alias("max_v"),
    )


def key_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: row count, smallest, largest and exact total value."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min_v"),
        F.max(value).alias("max_v"),
        exact_sum(value).alias("sum_v"),
    )


def distinct_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct combination of ``cols`` once."""
    return df.select(*cols).distinct()


def distinct_values_per_key(df: DataFrame, key: str, value: str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct ``value`` per key.

    Two aggregations: first to distinct ``(key, value)`` pairs, shuffled on both columns
    so a hot key spreads over all tasks, then a partial count per key.
    """
    return df.select(key, value).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, value: str, name: str = "n") -> DataFrame:
    """How often each value occurs."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias(name))


def max_by_group(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per group: row count ``n`` and largest value ``max_v``."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("max_v"))


def merge_counts(counts: DataFrame, word_col: str = "word", cnt_col: str = "cnt") -> DataFrame:
    """Merge partial count tables into one total per word."""
    return counts.groupBy(word_col).agg(F.sum(cnt_col).cast("bigint").alias("cnt"))


def vocabulary_size(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """One row ``(n_words, n_tokens)``: distinct words and all tokens."""
    per_word = count_words(tokens, word_col=word_col)
    return per_word.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def repeated_texts(df: DataFrame, text_col: str = "line", place_cols: Sequence[str] = ("src", "offset"),
                   file_col: str = "src") -> DataFrame:
    """Texts found at two or more places, with the number of places and of files.

    A place is a distinct ``place_cols`` combination, so rows loaded twice count once.
    """
    places = df.select(*place_cols, text_col).distinct()
    return (
        places.groupBy(text_col)
        .agg(F.count(F.lit(1)).alias("n_places"), F.countDistinct(file_col).alias("n_files"))
        .where(F.col("n_places") >= 2)
    )
