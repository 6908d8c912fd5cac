"""Operators on small rows built here, checked against hand-worked results and brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from linework.functions.numbers import int_or_null, long_or_null
from linework.operators import aggregate, order, values
from linework.operators.approx import approx_percentiles
from linework.operators.parse import parse_counts, parse_ints, parse_longs, parse_pairs
from linework.operators.tokenize import split_lines, tokenize

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def lines_df(spark, lines, partitions=3):
    return spark.createDataFrame([(x,) for x in lines], "line string").repartition(partitions)


def pairs_df(spark, pairs, partitions=3):
    return spark.createDataFrame(pairs, "k bigint, v bigint").repartition(partitions)


def ordered(df, *cols):
    """Rows in the order the DataFrame produces them (partition order, then row order)."""
    return [tuple(r[c] for c in cols) for r in df.collect()]


# Tokens ---------------------------------------------------------------------------------

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x y z​w", ["x y", "z​w"]),
    ("tab at end\t", ["tab", "at", "end\t"]),
]


def test_tokens_split_at_single_spaces(spark):
    df = lines_df(spark, [c for c, _ in TOKEN_CASES], partitions=1).withColumn("id", F.monotonically_increasing_id())
    got = tokenize(df, "line", keep=["id"], with_position=True).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["id"], []).append((r["token_no"], r["word"]))
    ids = [r["id"] for r in df.orderBy("id").collect()]
    for i, (_, want) in zip(ids, TOKEN_CASES):
        toks = [w for _, w in sorted(by_id.get(i, []))]
        assert toks == want
        assert [n for n, _ in sorted(by_id.get(i, []))] == list(range(1, len(want) + 1))


def test_word_count_of_the_token_cases(spark):
    df = lines_df(spark, [c for c, _ in TOKEN_CASES[:8]])
    got = {r["word"]: r["cnt"] for r in aggregate.word_count(df).collect()}
    assert got == {"": 3, "A": 1, "a": 5, "a\tb": 1, "a,": 1, "b": 2}


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("x",)], "line string")
    assert [r["word"] for r in tokenize(df, "line").collect()] == ["x"]


def test_split_lines_keeps_empty_lines(spark):
    df = spark.createDataFrame([("a\n\nb c\n",), (None,)], "text string")
    assert [r["line"] for r in split_lines(df, "text").collect()] == ["a", "", "b c", ""]


# Strict parsing -------------------------------------------------------------------------

def test_pairs_accepted(spark):
    df = lines_df(spark, ["1\t2", "1\t2\tx", "-1\t+2", "007\t-0\t\t", "9223372036854775807\t-9223372036854775808"])
    got = sorted(ordered(parse_pairs(df), "k", "v"))
    assert got == sorted([(1, 2), (1, 2), (-1, 2), (7, 0), (2**63 - 1, -(2**63))])


# Made-up malformed lines for the test.
@pytest.mark.parametrize("bad", ["", "1", "1\t", "\t2", "1\t\t2", "1 2", "1\t 2", "1\t2.0", "1\t٢",
                                 "9223372036854775808\t1", "+\t1", "1\t2 ", "0x1\t2"])
def test_pairs_rejected(spark, bad):
    df = lines_df(spark, ["5\t6", bad], partitions=1)
    with pytest.raises(SPARK_ERRORS, match="malformed pair line"):
        parse_pairs(df).collect()


def test_only_one_parsed_column_still_checks(spark):
    df = lines_df(spark, ["5\t6", "oops"], partitions=1)
    with pytest.raises(SPARK_ERRORS, match="malformed"):
        parse_pairs(df).select("v").collect()


def test_longs_accepted_and_rejected(spark):
    good = {"+7": 7, "007": 7, "-0": 0, "2147483648": 2147483648, "-9223372036854775808": -(2**63)}
    df = lines_df(spark, list(good))
    assert sorted(r["v"] for r in parse_longs(df).collect()) == sorted(good.values())
    # Made-up malformed lines for the test.
    for bad in ["", " 7", "7 ", "7.0", "1e3", "9223372036854775808", "−7", "7 "]:
        with pytest.raises(SPARK_ERRORS, match="malformed long line"):
            parse_longs(lines_df(spark, [bad], 1)).collect()


def test_ints_accepted_and_rejected(spark):
    df = lines_df(spark, ["2147483647", "-2147483648"])
    assert sorted(r["v"] for r in parse_ints(df).collect()) == [-(2**31), 2**31 - 1]
    # Made-up malformed lines for the test.
    for bad in ["2147483648", "-", "+", "-2147483649"]:
        with pytest.raises(SPARK_ERRORS, match="malformed int line"):
            parse_ints(lines_df(spark, [bad], 1)).collect()


def test_nullable_parsers_give_null(spark):
    df = spark.createDataFrame([("12",), (" 12",), ("2147483648",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(long_or_null("t"), int_or_null("t")).collect()]
    assert got == [(12, 12), (None, None), (2147483648, None), (None, None)]


def test_count_lines_split_at_last_tab(spark):
    df = lines_df(spark, ["\t3", "a\tb\t+4", "w x\t2147483648"])
    got = sorted(ordered(parse_counts(df), "word", "cnt"))
    assert got == sorted([("", 3), ("a\tb", 4), ("w x", 2147483648)])
    # Made-up malformed lines for the test.
    for bad in ["no tab", "w\t-1", "w\t", "w\t1.5"]:
        with pytest.raises(SPARK_ERRORS, match="malformed count line"):
            parse_counts(lines_df(spark, [bad], 1)).collect()


# Sorts ----------------------------------------------------------------------------------

F1 = [(3, 3), (3, 2), (3, 1), (2, 2), (2, 1), (1, 1)]
F6 = [(10, 1), (2, 5), (2, 5), (-1, 3), (2, -4)]


def test_key_sort_keeps_every_row(spark):
    got = ordered(order.sort_by_key(pairs_df(spark, F1), "k"), "k", "v")
    assert [k for k, _ in got] == [1, 2, 2, 3, 3, 3]
    assert sorted(got) == sorted(F1)
    assert [k for k, _ in ordered(order.sort_by_key(pairs_df(spark, F6), "k"), "k", "v")] == [-1, 2, 2, 2, 10]


def test_secondary_sort_drops_repeats_unless_asked(spark):
    assert ordered(order.secondary_sort(pairs_df(spark, F1), ["k", "v"]), "k", "v") == sorted(F1)
    assert ordered(order.secondary_sort(pairs_df(spark, F6), ["k", "v"]), "k", "v") == [(-1, 3), (2, -4), (2, 5), (10, 1)]
    assert ordered(order.secondary_sort(pairs_df(spark, F6), ["k", "v"], distinct=False), "k", "v") == sorted(F6)


def test_secondary_sort_uses_true_64_bit_order(spark):
    assert ordered(order.secondary_sort(pairs_df(spark, [(2**32, 9), (0, 1)]), ["k", "v"]), "k", "v") == [(0, 1), (2**32, 9)]
    assert ordered(order.secondary_sort(pairs_df(spark, [(3000000000, 1), (0, 1)]), ["k", "v"]), "k", "v") == [
        (0, 1), (3000000000, 1)]


def test_int_sorts(spark):
    vals = [1, 4, 7, 2, 5, 9, 3, 6, 8]
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(4)
    assert [r["v"] for r in order.sort_values(df, "v").collect()] == sorted(vals)
    assert [r["v"] for r in order.sort_values_desc(df, "v").collect()] == sorted(vals, reverse=True)
    dup = spark.createDataFrame([(v,) for v in [10, 2, -1, 2]], "v int")
    assert [r["v"] for r in order.sort_values(dup, "v").collect()] == [-1, 2, 2, 10]


def test_sort_splits_a_hot_key_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(7, i % 5) for i in range(3000)] + [(k, 1) for k in range(100)]
        sorted_df = order.sort_by_key(pairs_df(spark, rows, 4), "k")
        sizes = sorted_df.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in sizes) < 3000
        assert [k for k, _ in ordered(sorted_df, "k", "v")] == sorted(k for k, _ in rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_top_k_and_global_max(spark):
    cases = [([5, 9, -2, 9], 9, [9, 9]), ([-7, -3], -3, [-3, -7]), ([2**63 - 1], 2**63 - 1, [2**63 - 1]), ([], None, [])]
    for vals, mx, top2 in cases:
        df = spark.createDataFrame([(v,) for v in vals], "v bigint")
        assert aggregate.global_max(df, "v").collect()[0]["max_v"] == mx
        assert [r["v"] for r in order.top_k(df, "v", 2).collect()] == top2
    empty = spark.createDataFrame([], "v bigint")
    assert aggregate.global_max(empty, "v", default=-(2**63)).collect()[0]["max_v"] == -(2**63)
    one = aggregate.global_min_max(empty, "v").collect()
    assert [tuple(r) for r in one] == [(0, None, None)]


def test_positions_match_brute_force(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([rnd.randint(-5, 5), rnd.randint(-10**12, 10**12)]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint").repartition(5)
    pos = order.with_position(df, [F.col("v").asc()], end_name="pos")
    got = sorted((r["pos"], r["v"]) for r in pos.collect())
    assert [p for p, _ in got] == list(range(1, len(vals) + 1))
    assert [v for _, v in got] == sorted(vals)


def brute_percentiles(vals):
    s = sorted(vals)
    n = len(s)
    return {p: s[max(1, math.ceil(p * n / 100)) - 1] for p in range(101)} if n else {}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 99, 100, 101, 1234])
def test_exact_percentiles_match_brute_force(spark, n):
    rnd = random.Random(n)
    vals = [rnd.choice([rnd.randint(-3, 3), rnd.randint(-(2**31), 2**31 - 1)]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(3)
    got = {r["p"]: r["v"] for r in order.exact_percentiles(df, "v").collect()}
    assert got == brute_percentiles(vals)


def test_approx_percentiles_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.randint(-1000, 1000) for _ in range(5000)] + [0] * 2000
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(4)
    s = sorted(vals)
    n = len(s)
    for r in approx_percentiles(df, "v").collect():
        target = max(1, math.ceil(r["p"] * n / 100))
        first = s.index(r["v_est"]) + 1
        last = n - s[::-1].index(r["v_est"])
        assert first - 0.01 * n <= target <= last + 0.01 * n


# Values per key -------------------------------------------------------------------------

def brute_groups(pairs):
    groups = {}
    for k, v in pairs:
        groups.setdefault(k, []).append(v)
    return {k: sorted(vs) for k, vs in groups.items()}


def test_group_aggregates_on_a_small_example(spark):
    df = pairs_df(spark, F1)
    assert sorted(ordered(aggregate.group_min(df, "k", "v"), "k", "min_v")) == [(1, 1), (2, 1), (3, 1)]
    assert dict(ordered(aggregate.sum_by_key(df, "k", "v"), "k", "sum_v")) == {1: 1, 2: 3, 3: 6}
    got = dict(ordered(values.ordered_group_values(df, "k", "v"), "k", "vs"))
    assert got == {1: [1], 2: [1, 2], 3: [1, 2, 3]}
    assert sorted(ordered(aggregate.group_min(pairs_df(spark, F6), "k", "v"), "k", "min_v")) == [(-1, 3), (2, -4), (10, 1)]


def test_values_per_key_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(11)
    rows = [(42, rnd.randint(-50, 50)) for _ in range(3000)]
    rows += [(rnd.randint(-20, 20), rnd.choice([rnd.randint(-3, 3), 2**62, -(2**63)])) for _ in range(800)]
    df = pairs_df(spark, rows, 6)
    groups = brute_groups(rows)
    assert dict(ordered(values.ordered_group_values(df, "k", "v"), "k", "vs")) == groups
    assert dict(ordered(values.smallest_values_per_key(df, "k", "v", 5), "k", "vs")) == {
        k: vs[:5] for k, vs in groups.items()}
    assert dict(ordered(values.largest_values_per_key(df, "k", "v", 3), "k", "vs")) == {
        k: sorted(vs, reverse=True)[:3] for k, vs in groups.items()}
    assert dict(ordered(aggregate.distinct_values_per_key(df, "k", "v"), "k", "n_distinct")) == {
        k: len(set(vs)) for k, vs in groups.items()}
    summary = {r["k"]: (r["n"], r["min_v"], r["max_v"], int(r["sum_v"])) for r in
               aggregate.key_summary(df, "k", "v").collect()}
    assert summary == {k: (len(vs), min(vs), max(vs), sum(vs)) for k, vs in groups.items()}


def test_exact_sum_never_wraps(spark):
    df = pairs_df(spark, [(1, 2**63 - 1)] * 4 + [(2, -(2**63))] * 3)
    got = {r["k"]: int(r["sum_v"]) for r in aggregate.sum_by_key(df, "k", "v").collect()}
    assert got == {1: 4 * (2**63 - 1), 2: -3 * 2**63}


def test_repeated_texts_count_places_once(spark):
    rows = [Row(src="a", offset=0, line="x"), Row(src="a", offset=0, line="x"), Row(src="a", offset=5, line="x"),
            Row(src="b", offset=0, line="x"), Row(src="b", offset=9, line="y"), Row(src="c", offset=1, line="")]
    rows += [Row(src="c", offset=4, line="")]
    df = spark.createDataFrame(rows)
    got = sorted(tuple(r) for r in aggregate.repeated_texts(df).collect())
    assert got == [("", 2, 1), ("x", 3, 2)]


def test_results_do_not_depend_on_input_partitioning(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rnd = random.Random(5)
        words_ = ["a", "b", "", "ab", "B", "é"]
        lines = [" ".join(rnd.choice(words_) for _ in range(rnd.randint(0, 6))) for _ in range(400)]
        pairs = [(rnd.choice([7, 7, 7, rnd.randint(-9, 9)]), rnd.randint(-(2**40), 2**40)) for _ in range(1500)]
        results = []
        for parts in (1, 7):
            text = lines_df(spark, lines, parts)
            kv = pairs_df(spark, pairs, parts)
            results.append((
                sorted(ordered(aggregate.word_count(text), "word", "cnt")),
                ordered(order.secondary_sort(kv, ["k", "v"], distinct=False), "k", "v"),
                sorted(ordered(values.smallest_values_per_key(kv, "k", "v", 5), "k", "vs")),
                sorted((r["rank"], r["word"]) for r in order.rank_all(
                    aggregate.word_count(text), [F.col("cnt").desc(), F.col("word").asc()]).collect()),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_landing_day_is_the_utc_date_in_any_session_time_zone(spark):
    import datetime as dt

    from linework.operators.parse import with_day

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 3, 23, 30, tzinfo=dt.timezone.utc),)], "landed timestamp")
        assert with_day(df).collect()[0]["day"] == dt.date(2026, 3, 3)
        df2 = spark.sql("SELECT TIMESTAMP '2026-03-03 23:30:00 UTC' AS landed")
        assert with_day(df2).collect()[0]["day"] == dt.date(2026, 3, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_approx_percentiles_of_64_bit_values_are_input_values(spark):
    rnd = random.Random(9)
    vals = [rnd.choice([2**62 + rnd.randint(0, 1000), -(2**63) + rnd.randint(0, 5), 2**63 - 1]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint").repartition(3)
    s = sorted(vals)
    n = len(s)
    got = {r["p"]: r["v_est"] for r in approx_percentiles(df, "v").collect()}
    assert sorted(got) == list(range(101))
    for p, v in got.items():
        assert v in vals
        target = max(1, math.ceil(p * n / 100))
        first = s.index(v) + 1
        last = n - s[::-1].index(v)
        assert first - 0.01 * n <= target <= last + 0.01 * n
    empty = spark.createDataFrame([], "v bigint")
    assert approx_percentiles(empty, "v").count() == 0


def test_work_folders_live_below_the_session_checkpoint_folder(spark):
    from linework.session import checkpoint_dir, work_path

    base = checkpoint_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = work_path(spark, "store"), work_path(spark, "store")
    assert first.startswith(base.rstrip("/") + "/store-") and first != second
