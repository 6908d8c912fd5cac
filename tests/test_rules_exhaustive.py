"""Tokenizing and number parsing against plain Python statements of their rules."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from linework.functions.numbers import count_line_fields, count_or_null, int_or_null, long_or_null, pair_or_null
from linework.functions.tokens import space_tokens


def tokens_by_rule(line: str) -> list[str]:
    """Split at every space, keep leading and inner empty tokens, drop trailing ones."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def number_by_rule(text: str | None, bits: int) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def test_tokens_of_every_short_string(spark):
    strings = ["".join(p) for n in range(6) for p in itertools.product("a \t", repeat=n)]
    assert len(strings) == 364
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = {r["line"]: list(r["t"]) for r in df.select("line", space_tokens("line").alias("t")).collect()}
    for s in strings:
        assert got[s] == tokens_by_rule(s), repr(s)


def test_number_fields_match_the_rule(spark):
    rnd = random.Random(17)
    alphabet = "0123456789+- \t.e٣x"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(3000)]
    texts += ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809",
              "2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "-0", "00000000000000000000001"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", long_or_null("t").alias("l"), int_or_null("t").alias("i"),
                     count_or_null("t").alias("c")).collect()
    for r in rows:
        assert r["l"] == number_by_rule(r["t"], 64), repr(r["t"])
        assert r["i"] == number_by_rule(r["t"], 32), repr(r["t"])
        plain = number_by_rule(r["t"], 64) if not r["t"].startswith("-") else None
        assert r["c"] == plain, repr(r["t"])


def test_pair_and_count_fields_match_the_rule(spark):
    rnd = random.Random(23)
    pieces = ["1", "-2", "+3", "007", "x", "", " 4", "9223372036854775808"]
    lines = ["\t".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 4))) for _ in range(2000)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    k, v = pair_or_null("line")
    word, count_text = count_line_fields("line")
    for r in df.select("line", k.alias("k"), v.alias("v"), word.alias("w"), count_text.alias("c")).collect():
        fields = r["line"].split("\t")
        while len(fields) > 1 and fields[-1] == "":
            fields.pop()
        want_k = number_by_rule(fields[0], 64)
        want_v = number_by_rule(fields[1], 64) if len(fields) > 1 else None
        assert (r["k"], r["v"]) == (want_k, want_v), repr(r["line"])
        if "\t" in r["line"]:
            head, _, tail = r["line"].rpartition("\t")
            assert (r["w"], r["c"]) == (head, tail)
        else:
            assert (r["w"], r["c"]) == (None, None)


def test_exact_sum_matches_python_integers(spark):
    from linework.operators.aggregate import exact_sum

    rnd = random.Random(31)
    edges = [0, 1, -1, 2**21 - 1, 2**21, -(2**21), 2**42 - 1, 2**42, -(2**42), 2**63 - 1, -(2**63)]
    rows = []
    for key in range(40):
        n = rnd.randint(1, 60)
        rows += [(key, rnd.choice(edges + [rnd.randint(-(2**63), 2**63 - 1)])) for _ in range(n)]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "k int, v bigint").repartition(5)
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    want = {}
    for k, v in rows:
        if v is not None:
            want[k] = want.get(k, 0) + v
    assert {k: int(v) for k, v in got.items() if v is not None} == want
    assert got[99] is None
