"""Splitting text into lines and space-separated tokens, as column expressions.

Tokens of a line: split at every space U+0020, keeping empty tokens at the start and
between adjacent spaces and dropping empty tokens at the end. An empty line gives one
empty token and a line of only spaces gives none. Tabs, no-break spaces and other
characters belong to tokens, and tokens compare by exact code points.

Spark's ``split`` keeps trailing empty tokens, so trailing spaces are removed first;
Spark's one-argument ``rtrim`` removes only U+0020, which is exactly what is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
LF = "\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """ARRAY<STRING> of the space-separated tokens of a line; NULL for a NULL line."""
    ln = _col(line)
    trimmed = F.rtrim(ln)
    only_spaces = (F.length(ln) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE, -1))


def text_lines(text: Column | str) -> Column:
    """ARRAY<STRING> of the lines of a text split at every LF, empty lines kept."""
    return F.split(_col(text), LF, -1)
