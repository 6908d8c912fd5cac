"""Validation of uploaded files before the jobs read them.

An uploaded file sits below ``/landing/inbox/<kind>/``, where ``kind`` names the job it
is for and the rule its lines must follow:

* ``pairs``: two tab-separated valid 64-bit numbers, later fields ignored;
* ``longs``: the whole line one valid 64-bit number;
* ``ints``:  the whole line one valid 32-bit number.

A place is a distinct ``(src, offset)``, so a file loaded twice counts once. A file is
accepted only when none of its places holds a malformed line; rejected files are left
out whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import int_or_null, long_or_null, pair_or_null

KINDS = ("pairs", "longs", "ints")
INBOX_KIND = r"/landing/inbox/([^/]+)/"


def line_kind(src: Column | str, pattern: str = INBOX_KIND) -> Column:
    """The folder name that follows the inbox folder in the file path."""
    s = F.col(src) if isinstance(src, str) else src
    kind = F.regexp_extract(s, pattern, 1)
    return F.when(kind != "", kind)


def line_is_valid(kind: Column, line: Column) -> Column:
    """True when ``line`` follows the rule of ``kind``; false for an unknown kind."""
    k, v = pair_or_null(line)
    return (
        F.when(kind == "pairs", k.isNotNull() & v.isNotNull())
        .when(kind == "longs", long_or_null(line).isNotNull())
        .when(kind == "ints", int_or_null(line).isNotNull())
        .otherwise(F.lit(False))
    )


def check_lines(inbox: DataFrame) -> DataFrame:
    """One row per place: ``src, offset, kind, line, bad``.

    Rows repeated by a second load collapse into their place. Should two different
    lines share a place, the place is malformed when any of them is, and keeps the
    smallest malformed line (or the smallest line when all are valid).

    Only fixed-width values and small per-place sets are aggregated, so Spark keeps a
    hash aggregate; ``kind`` depends on ``src`` alone and is derived after grouping.
    """
    bad = ~line_is_valid(line_kind("src"), F.col("line"))
    rows = inbox.select("src", "offset", "line", bad.alias("bad"))
    places = rows.groupBy("src", "offset").agg(
        F.max("bad").alias("bad"),
        F.array_min(F.collect_set(F.when(F.col("bad"), F.col("line")))).alias("_lw_bad_line"),
        F.array_min(F.collect_set("line")).alias("_lw_line"),
    )
    return places.select(
        "src", "offset", line_kind("src").alias("kind"),
        F.coalesce("_lw_bad_line", "_lw_line").alias("line"), "bad",
    )


def malformed_lines(inbox: DataFrame) -> DataFrame:
    """``(src, offset, kind, line)`` of every malformed line; different ones at one place each give a row.

    Only malformed lines are shuffled, to drop the copies left by repeated loads.
    """
    bad = inbox.select("src", "offset", "line").where(~line_is_valid(line_kind("src"), F.col("line")))
    return bad.distinct().select("src", "offset", line_kind("src").alias("kind"), "line")


def file_status(inbox: DataFrame) -> DataFrame:
    """Per file: kind, places, malformed places, first malformed offset, accepted."""
    places = check_lines(inbox)
    per_file = places.groupBy("src").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("bad"), 1)).alias("n_bad"),
        F.min(F.when(F.col("bad"), F.col("offset"))).alias("first_bad"),
    )
    return per_file.select(
        "src", line_kind("src").alias("kind"), "n_lines", "n_bad", "first_bad",
        (F.col("n_bad") == 0).alias("accepted"),
    )


def accepted_rows(inbox: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``(src, offset, line)`` of every row in an accepted file of the given kinds.

    A file is accepted when none of its rows is malformed. The accepted files are joined
    back on ``src``; adaptive execution broadcasts that per-file table when its measured
    size is small and splits a very large file's rows across tasks otherwise.
    """
    rows = inbox.where(line_kind("src").isin(list(kinds))).select("src", "offset", "line")
    bad = ~line_is_valid(line_kind("src"), F.col("line"))
    good_files = rows.groupBy("src").agg(F.max(bad).alias("_lw_any_bad")).where(~F.col("_lw_any_bad"))
    return rows.join(good_files.select("src"), "src", "left_semi")


def accepted_places(inbox: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Places of accepted files of the given kinds: ``src, offset, kind, line``."""
    return check_lines(accepted_rows(inbox, kinds)).select("src", "offset", "kind", "line")


def accepted_pairs(inbox: DataFrame) -> DataFrame:
    """``(src, offset, k, v)`` of every place in an accepted pairs file."""
    k, v = pair_or_null("line")
    return accepted_places(inbox, ("pairs",)).select("src", "offset", k.alias("k"), v.alias("v"))


def accepted_numbers(inbox: DataFrame) -> DataFrame:
    """``(src, offset, kind, v)`` of every place in an accepted longs or ints file."""
    return accepted_places(inbox, ("longs", "ints")).select(
        "src", "offset", "kind", long_or_null("line").alias("v")
    )
