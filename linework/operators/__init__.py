"""Composable ``DataFrame -> DataFrame`` operators built from Spark's own expressions."""

from linework.operators.aggregate import (
    count_by_key,
    distinct_pairs,
    distinct_values_per_key,
    exact_sum,
    global_max,
    global_min_max,
    group_min,
    key_summary,
    merge_counts,
    repeated_texts,
    sum_by_key,
    value_counts,
    vocabulary_size,
    word_count,
)
from linework.operators.approx import (
    approx_distinct,
    approx_distinct_per_key,
    approx_frequent_items,
    approx_median_per_key,
    approx_percentiles,
)
from linework.operators.dedup import drop_repeated_rows
from linework.operators.order import (
    exact_percentiles,
    rank_all,
    secondary_sort,
    sort_by_key,
    sort_values,
    sort_values_desc,
    top_k,
    top_ranked,
    with_position,
)
from linework.operators.parse import parse_counts, parse_ints, parse_longs, parse_pairs
from linework.operators.tokenize import split_lines, tokenize
from linework.operators.values import (
    largest_values_per_key,
    ordered_group_values,
    smallest_values_per_key,
    value_runs,
)

__all__ = [
    "approx_distinct",
    "approx_distinct_per_key",
    "approx_frequent_items",
    "approx_median_per_key",
    "approx_percentiles",
    "count_by_key",
    "distinct_pairs",
    "distinct_values_per_key",
    "drop_repeated_rows",
    "exact_percentiles",
    "exact_sum",
    "global_max",
    "global_min_max",
    "group_min",
    "key_summary",
    "largest_values_per_key",
    "merge_counts",
    "ordered_group_values",
    "parse_counts",
    "parse_ints",
    "parse_longs",
    "parse_pairs",
    "rank_all",
    "repeated_texts",
    "secondary_sort",
    "smallest_values_per_key",
    "sort_by_key",
    "sort_values",
    "sort_values_desc",
    "split_lines",
    "sum_by_key",
    "tokenize",
    "top_k",
    "top_ranked",
    "value_counts",
    "value_runs",
    "vocabulary_size",
    "with_position",
    "word_count",
]
