"""Parsing line records into typed rows, strictly: a malformed line fails the job.

Each parser keeps the columns named in ``keep`` (for example ``src`` and ``offset``) next
to the parsed ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import strict_count_line, strict_int, strict_long, strict_pair


def parse_pairs(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``k TAB v ...`` lines as ``(keep..., k BIGINT, v BIGINT)``; later fields are ignored."""
    k, v = strict_pair(line_col)
    return lines.select(*keep, k.alias("k"), v.alias("v"))


def parse_longs(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lines holding one 64-bit number each as ``(keep..., v BIGINT)``."""
    return lines.select(*keep, strict_long(line_col).alias("v"))


def parse_ints(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lines holding one 32-bit number each as ``(keep..., v INT)``."""
    return lines.select(*keep, strict_int(line_col).alias("v"))


def parse_counts(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``word TAB count`` lines as ``(keep..., word STRING, cnt BIGINT)``, split at the last tab."""
    word, cnt = strict_count_line(line_col)
    return lines.select(*keep, word.alias("word"), cnt.alias("cnt"))


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def with_day(df: DataFrame, ts_col: str = "landed", name: str = "day") -> DataFrame:
    """Add the UTC calendar date of a timestamp column."""
    return df.withColumn(name, utc_date(ts_col))
