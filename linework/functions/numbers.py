"""Strict integer parsing as column expressions.

A number field is an optional ``+`` or ``-`` followed by one or more ASCII digits and
nothing else (no spaces, no other digits or signs), within the range of the target type.
Leading zeros and ``-0`` are accepted. Spark's own cast is more lenient (it trims
whitespace), so the text is first matched against a pattern and then cast with
``try_cast``, which yields NULL when the value is out of range.

The ``strict_*`` forms raise an error naming the offending line, which fails the job;
the ``*_or_null`` forms give NULL so that validation queries can report bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unsigned decimal count: optional plus sign, ASCII digits.
COUNT_DIGITS = r"\A\+?[0-9]+\z"

TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_bare(t: Column) -> Column:
    """Whether a text begins with a sign or digit and ends with a digit.

    The cast to an integer takes only an optional sign and ASCII digits, but passes over white
    space and control characters around them. This costs much less than a pattern.
    """
    last = F.substring(t, -1, 1)
    return (t >= "+") & (t < ":") & (last >= "0") & (last < ":")


def long_or_null(text: Column | str) -> Column:
    """The text as a BIGINT, or NULL when it is not a valid 64-bit number field."""
    t = _col(text)
    return F.when(_is_bare(t), t.try_cast("bigint"))


def int_or_null(text: Column | str) -> Column:
    """The text as an INT, or NULL when it is not a valid 32-bit number field."""
    t = _col(text)
    return F.when(_is_bare(t), t.try_cast("int"))


def count_or_null(text: Column | str) -> Column:
    """The text as a non-negative BIGINT count (digits with an optional ``+``), else NULL."""
    t = _col(text)
    return F.when(t.rlike(COUNT_DIGITS), t.try_cast("bigint"))


def fail_unless(value: Column, line: Column | str, what: str) -> Column:
    """``value`` when it is not NULL, otherwise raise an error that names the line."""
    message = F.concat(F.lit(f"malformed {what} line: "), F.coalesce(_col(line), F.lit("<NULL>")))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message))


def strict_long(line: Column | str) -> Column:
    """The whole line as a BIGINT; a malformed line fails the job."""
    return fail_unless(long_or_null(line), line, "long")


def strict_int(line: Column | str) -> Column:
    """The whole line as an INT; a malformed line fails the job."""
    return fail_unless(int_or_null(line), line, "int")


def pair_fields(line: Column | str) -> tuple[Column, Column]:
    """Texts of the first two tab-separated fields of a line (NULL when missing).

    Splitting stops after the second tab, so long trailing fields are never split.
    Dropping trailing empty fields needs no extra step: an empty field is never a
    valid number, so a missing and an empty second field are both rejected.
    """
    parts = F.split(_col(line), TAB, 3)
    return F.get(parts, 0), F.get(parts, 1)


def pair_or_null(line: Column | str) -> tuple[Column, Column]:
    """``(k, v)`` of a ``k TAB v ...`` line as BIGINTs; each NULL when invalid."""
    k_text, v_text = pair_fields(line)
    return long_or_null(k_text), long_or_null(v_text)


def pair_is_valid(line: Column | str) -> Column:
    k, v = pair_or_null(line)
    return k.isNotNull() & v.isNotNull()


def strict_pair(line: Column | str) -> tuple[Column, Column]:
    """``(k, v)`` of a pair line; a line without two valid fields fails the job.

    Each column is ``CASE WHEN k and v are valid THEN value ELSE raise_error``; the
    parsed fields appear in the always-evaluated condition, so code generation
    computes each of them once per row. Both columns carry the check, so a query that
    keeps only one of them still fails on a malformed line.
    """
    k, v = pair_or_null(line)
    ok = k.isNotNull() & v.isNotNull()
    message = F.concat(F.lit("malformed pair line: "), F.coalesce(_col(line), F.lit("<NULL>")))
    return F.when(ok, k).otherwise(F.raise_error(message)), F.when(ok, v).otherwise(F.raise_error(message))


def count_line_fields(line: Column | str) -> tuple[Column, Column]:
    """``(word, count text)`` of a ``word TAB count`` line, split at the last tab.

    The word is everything before the last tab and may be empty or hold tabs.
    Both are NULL when the line has no tab.
    """
    ln = _col(line)
    count_text = F.substring_index(ln, TAB, -1)
    has_tab = F.instr(ln, TAB) > 0
    word = F.when(has_tab, ln.substr(F.lit(1), F.length(ln) - F.length(count_text) - F.lit(1)))
    return word, F.when(has_tab, count_text)


def strict_count_line(line: Column | str) -> tuple[Column, Column]:
    """``(word, cnt)`` of a count line; a line without a valid count fails the job."""
    word, count_text = count_line_fields(line)
    cnt = fail_unless(count_or_null(count_text), line, "count")
    return word, cnt
