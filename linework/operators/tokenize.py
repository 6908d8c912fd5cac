"""Row expansion: text into lines, lines into space-separated tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.tokens import space_tokens, text_lines


def tokenize(df: DataFrame, col: str = "line", keep: Sequence[str] | None = None,
             with_position: bool = False) -> DataFrame:
    """One row per token of ``col``, as column ``word``, next to the ``keep`` columns.

    ``keep`` defaults to every other column. With ``with_position`` an INT column
    ``token_no`` holds the 1-based position of the token in its line. A NULL line gives
    no rows; an empty line gives one empty token; a line of only spaces gives none.
    """
    kept = [c for c in df.columns if c != col] if keep is None else list(keep)
    if with_position:
        exploded = df.select(*kept, F.posexplode(space_tokens(col)).alias("_pos", "word"))
        return exploded.select(*kept, (F.col("_pos") + 1).cast("int").alias("token_no"), "word")
    return df.select(*kept, F.explode(space_tokens(col)).alias("word"))


def split_lines(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (), name: str = "line") -> DataFrame:
    """One row per LF-separated line of ``text_col``, empty lines kept; NULL text gives none."""
    return df.select(*keep, F.explode(text_lines(text_col)).alias(name))
