"""The physical plans have the shape that keeps the work distributed and JVM-side."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from linework.plans import inbox, numbers, pairs, words

ALL_QUERIES = [
    words.word_counts, words.tokens, words.document_word_count, words.word_count_by_file,
    words.word_count_by_day, words.top_words, words.repeated_lines, words.distinct_word_count,
    words.word_count_distinct_rows, words.approx_distinct_words, words.approx_top_words,
    words.merged_word_counts, pairs.pairs, pairs.key_sorted_pairs, pairs.two_column_sorted_pairs,
    pairs.min_per_key, pairs.sum_per_key, pairs.summary_per_key, pairs.top_keys_by_count,
    pairs.ordered_values, pairs.smallest_values, pairs.largest_values, pairs.distinct_values,
    pairs.approx_distinct_values, pairs.approx_medians, numbers.min_max_count, numbers.top_values,
    numbers.sorted_ints, numbers.approx_int_percentiles, inbox.validate, inbox.status,
    inbox.accepted_pair_rows,
]

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, tables, query):
    assert not PYTHON_NODES.search(plan_of(query(spark, tables)))


def test_word_count_aggregates_before_the_shuffle_and_reads_one_column(spark, tables):
    plan = plan_of(words.word_counts(spark, tables))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")
    assert "ReadSchema: struct<line:string>" in plan


def test_group_min_has_a_partial_min(spark, tables):
    plan = plan_of(pairs.min_per_key(spark, tables))
    assert "partial_min" in plan
    assert "Exchange rangepartitioning" in plan


def test_smallest_values_limit_each_key_before_the_shuffle(spark, tables):
    plan = plan_of(pairs.smallest_values(spark, tables))
    partial = re.search(r"WindowGroupLimit .*Partial", plan)
    assert partial is not None
    assert partial.start() > plan.index("Exchange hashpartitioning")


def test_top_k_is_a_bounded_top_per_task(spark, tables):
    assert "TakeOrderedAndProject" in plan_of(numbers.top_values(spark, tables))
    assert "TakeOrderedAndProject" in plan_of(words.top_words(spark, tables))


def test_sorts_are_range_partitioned(spark, tables):
    for q in (pairs.key_sorted_pairs, pairs.two_column_sorted_all_pairs, numbers.sorted_ints):
        assert "Exchange rangepartitioning" in plan_of(q(spark, tables))


def test_positions_broadcast_only_the_per_partition_offsets(spark, tables):
    plan = plan_of(numbers.int_percentiles(spark, tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_distinct_values_count_pairs_before_keys(spark, tables):
    plan = plan_of(pairs.distinct_values(spark, tables))
    assert plan.count("Exchange hashpartitioning") >= 2


@pytest.mark.parametrize("query", [pairs.summary_per_key, pairs.min_per_key, pairs.smallest_values,
                                   numbers.top_values, numbers.max_per_file, words.top_words],
                         ids=lambda q: q.__name__)
def test_value_queries_read_only_the_line_column(spark, tables, query):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan_of(query(spark, tables)))
    wanted = "struct<src:string,line:string>" if query is numbers.max_per_file else "struct<line:string>"
    assert schemas and all(s == wanted for s in schemas)


def test_landing_queries_read_only_what_they_need(spark, tables):
    from linework.plans import landing

    assert "ReadSchema: struct<src:string,offset:bigint>" in plan_of(landing.repeated_pair_loads(spark, tables))
    late = plan_of(landing.late_pair_files(spark, tables))
    assert "ReadSchema: struct<src:string,landed:timestamp,written:timestamp>" in late
    assert "PushedFilters: [IsNotNull(written)" in late


def test_plain_top_k_is_a_bounded_top_per_task(spark, tables):
    plan = plan_of(numbers.largest_values_list(spark, tables))
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "Exchange rangepartitioning" not in plan
