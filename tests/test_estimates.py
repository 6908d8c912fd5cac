"""The sketch-based queries stay within their promised error of the exact answers."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from linework.plans import numbers, pairs, words


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_words(spark, folder):
    exact = words.distinct_word_count(spark, folder).collect()[0]["n_words"]
    est = words.approx_distinct_words(spark, folder).collect()[0]["n_words_est"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_keys(spark, folder):
    exact = pairs.count_per_key(spark, folder).count()
    est = pairs.approx_distinct_keys(spark, folder).collect()[0]["n_keys_est"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_values_per_key(spark, folder):
    exact = {r["k"]: r["n_distinct"] for r in pairs.distinct_values(spark, folder).collect()}
    est = {r["k"]: r["n_distinct_est"] for r in pairs.approx_distinct_values(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1, 0.05 * n), k


def test_approx_top_words(spark, folder):
    counts = {r["word"]: r["cnt"] for r in words.word_counts(spark, folder).collect()}
    total = sum(counts.values())
    est = {r["word"]: r["cnt_est"] for r in words.approx_top_words(spark, folder).collect()}
    for w, c in counts.items():
        if c >= 0.005 * total:
            assert w in est, w
    for w, c in est.items():
        assert counts.get(w, 0) >= 0.001 * total, w
        assert abs(c - counts[w]) <= 0.001 * total, w


def _position_range(sorted_vals, v):
    return bisect_left(sorted_vals, v) + 1, bisect_right(sorted_vals, v)


def test_approx_int_percentiles(spark, folder):
    vals = sorted(r["v"] for r in numbers.ints(spark, folder).collect())
    n = len(vals)
    got = {r["p"]: r["v_est"] for r in numbers.approx_int_percentiles(spark, folder).collect()}
    assert sorted(got) == list(range(101))
    for p, v in got.items():
        target = max(1, math.ceil(p * n / 100))
        first, last = _position_range(vals, v)
        assert first <= last, (p, v)
        assert first - 0.01 * n <= target <= last + 0.01 * n, (p, v)


def test_approx_median_per_key(spark, folder):
    groups = {}
    for r in pairs.pairs(spark, folder).collect():
        groups.setdefault(r["k"], []).append(r["v"])
    got = {r["k"]: (r["n"], r["median_est"]) for r in pairs.approx_medians(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, vs in groups.items():
        vs.sort()
        n, med = got[k]
        assert n == len(vs)
        first, last = _position_range(vs, med)
        assert first <= last
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        assert first - slack <= target <= last + slack, k


def test_exact_percentiles_of_the_table_match_brute_force(spark, tables):
    vals = sorted(r["v"] for r in numbers.ints(spark, tables).collect())
    n = len(vals)
    got = {r["p"]: r["v"] for r in numbers.int_percentiles(spark, tables).collect()}
    assert got == {p: vals[max(1, math.ceil(p * n / 100)) - 1] for p in range(101)}


def test_hot_key_share(spark, tables):
    top = pairs.top_keys_by_count(spark, tables).orderBy("rank").collect()
    total = pairs.pairs(spark, tables).count()
    assert top[0]["share"] == pytest.approx(top[0]["n"] / total)
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert pairs.pairs(spark, tables).where(F.col("k") == top[0]["key"]).count() == top[0]["n"]
