"""Every table query against its reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from linework.plans import changes, comparisons, history, inbox, incremental, landing, numbers, pairs, words
from tests.reference import assert_same_rows

CASES = [
    (words.word_counts, words.WORD_COUNT_SQL),
    (words.tokens, words.TOKENIZE_SQL),
    (words.document_word_count, words.DOCUMENT_WORD_COUNT_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.word_count_by_day, words.WORD_COUNT_BY_DAY_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_frequency_rank, words.WORD_FREQUENCY_RANK_SQL),
    (words.repeated_lines, words.REPEATED_LINES_SQL),
    (words.distinct_word_count, words.DISTINCT_WORD_COUNT_SQL),
    (words.word_count_distinct_rows, words.WORD_COUNT_DISTINCT_ROWS_SQL),
    (words.merged_word_counts, words.MERGE_WORD_COUNTS_SQL),
    (pairs.pairs, pairs.ALL_PAIRS_SQL),
    (pairs.typed_pairs, pairs.TYPED_PAIRS_SQL),
    (pairs.key_sorted_pairs, pairs.ALL_PAIRS_SQL),
    (pairs.two_column_sorted_pairs, pairs.DISTINCT_PAIRS_SQL),
    (pairs.two_column_sorted_all_pairs, pairs.ALL_PAIRS_SQL),
    (pairs.distinct_pair_rows, pairs.DISTINCT_PAIRS_SQL),
    (pairs.min_per_key, pairs.GROUP_MIN_SQL),
    (pairs.sum_per_key, pairs.SUM_BY_KEY_SQL),
    (pairs.count_per_key, pairs.COUNT_BY_KEY_SQL),
    (pairs.summary_per_key, pairs.KEY_SUMMARY_SQL),
    (pairs.top_keys_by_count, pairs.TOP_KEYS_BY_COUNT_SQL),
    (pairs.ordered_values, pairs.ORDERED_VALUES_SQL),
    (pairs.value_runs_per_key, pairs.VALUE_RUNS_SQL),
    (pairs.smallest_values, pairs.SMALLEST_VALUES_SQL),
    (pairs.largest_values, pairs.LARGEST_VALUES_SQL),
    (pairs.distinct_values, pairs.DISTINCT_VALUES_SQL),
    (pairs.distinct_pair_lines, pairs.DISTINCT_ROWS_SQL),
    (numbers.largest_value, numbers.GLOBAL_MAX_SQL),
    (numbers.min_max_count, numbers.GLOBAL_MIN_MAX_SQL),
    (numbers.max_per_file, numbers.MAX_BY_FILE_SQL),
    (numbers.long_value_counts, numbers.VALUE_COUNTS_SQL),
    (numbers.top_values, numbers.TOP_K_VALUES_SQL),
    (numbers.largest_values_list, numbers.TOP_100_VALUES_SQL),
    (numbers.longs, numbers.ALL_LONGS_SQL),
    (numbers.ints, numbers.ALL_INTS_SQL),
    (numbers.typed_longs, numbers.TYPED_LONGS_SQL),
    (numbers.typed_ints, numbers.TYPED_INTS_SQL),
    (numbers.sorted_ints, numbers.ALL_INTS_SQL),
    (numbers.sorted_ints_desc, numbers.ALL_INTS_SQL),
    (numbers.int_percentiles, numbers.INT_PERCENTILES_SQL),
    (inbox.validate, inbox.MALFORMED_LINES_SQL),
    (inbox.status, inbox.FILE_STATUS_SQL),
    (inbox.accepted_pair_rows, inbox.ACCEPTED_PAIRS_SQL),
    (inbox.accepted_number_rows, inbox.ACCEPTED_NUMBERS_SQL),
    (incremental.incremental_word_count, words.WORD_COUNT_SQL),
    (incremental.incremental_group_min, pairs.GROUP_MIN_SQL),
    (landing.repeated_pair_loads, landing.REPEATED_PAIR_LOADS_SQL),
    (landing.late_pair_files, landing.LATE_PAIR_FILES_SQL),
    (landing.landing_report, landing.LANDING_REPORT_SQL),
    (history.latest_values, history.LATEST_VALUES_SQL),
    (history.value_history, history.VALUE_HISTORY_SQL),
    (history.new_minimums_by_day, history.NEW_MINIMUMS_SQL),
    (comparisons.compared_word_counts, comparisons.COMPARED_WORD_COUNTS_SQL),
    (comparisons.upload_minimums, comparisons.UPLOAD_MINIMUMS_SQL),
    (words.word_weights_by_file, words.WORD_WEIGHTS_BY_FILE_SQL),
    (changes.word_count_changes, changes.WORD_COUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), odd_tables, sql)
