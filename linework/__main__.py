"""Command line for the queries over line tables.

    python -m linework list
    python -m linework <query> <tables folder> <output folder> [--show N]

Runs one query over the Parquet line tables in ``<tables folder>`` and writes its
result as a Parquet table to ``<output folder>``, which must not exist yet. ``--show N``
prints the first N rows instead of writing. The file-based jobs (word count, sorts,
group minimum, global maximum) have their own command line in ``linework.plans.jobs``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linework.plans import changes, comparisons, history, inbox, incremental, landing, numbers, pairs, words

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "word-count": words.word_counts,
    "tokens": words.tokens,
    "document-word-count": words.document_word_count,
    "word-count-by-file": words.word_count_by_file,
    "word-count-by-day": words.word_count_by_day,
    "top-words": words.top_words,
    "word-frequency-rank": words.word_frequency_rank,
    "repeated-lines": words.repeated_lines,
    "distinct-word-count": words.distinct_word_count,
    "word-count-distinct-rows": words.word_count_distinct_rows,
    "approx-distinct-words": words.approx_distinct_words,
    "approx-top-words": words.approx_top_words,
    "merge-word-counts": words.merged_word_counts,
    "word-weights-by-file": words.word_weights_by_file,
    "compare-word-counts": comparisons.compared_word_counts,
    "incremental-word-count": incremental.incremental_word_count,
    "word-count-changes": changes.word_count_changes,
    "pairs": pairs.typed_pairs,
    "key-sort": pairs.key_sorted_pairs,
    "two-column-sort": pairs.two_column_sorted_pairs,
    "two-column-sort-all": pairs.two_column_sorted_all_pairs,
    "group-min": pairs.min_per_key,
    "sum-by-key": pairs.sum_per_key,
    "count-by-key": pairs.count_per_key,
    "key-summary": pairs.summary_per_key,
    "top-keys-by-count": pairs.top_keys_by_count,
    "ordered-values-per-key": pairs.ordered_values,
    "value-runs-per-key": pairs.value_runs_per_key,
    "smallest-values-per-key": pairs.smallest_values,
    "largest-values-per-key": pairs.largest_values,
    "distinct-values-per-key": pairs.distinct_values,
    "approx-distinct-keys": pairs.approx_distinct_keys,
    "approx-distinct-values-per-key": pairs.approx_distinct_values,
    "approx-median-per-key": pairs.approx_medians,
    "drop-repeated-rows": pairs.distinct_pair_lines,
    "incremental-group-min": incremental.incremental_group_min,
    "latest-value-per-key": history.latest_values,
    "value-history-per-key": history.value_history,
    "new-minimums-by-day": history.new_minimums_by_day,
    "merge-upload-minimums": comparisons.upload_minimums,
    "longs": numbers.typed_longs,
    "ints": numbers.typed_ints,
    "global-max": numbers.largest_value,
    "global-min-max": numbers.min_max_count,
    "max-by-file": numbers.max_per_file,
    "value-counts": numbers.long_value_counts,
    "top-k-values": numbers.top_values,
    "int-sort": numbers.sorted_ints,
    "int-sort-desc": numbers.sorted_ints_desc,
    "int-percentiles": numbers.int_percentiles,
    "approx-int-percentiles": numbers.approx_int_percentiles,
    "validate-inbox": inbox.validate,
    "inbox-file-status": inbox.status,
    "accept-inbox-pairs": inbox.accepted_pair_rows,
    "accept-inbox-numbers": inbox.accepted_number_rows,
    "repeated-loads": landing.repeated_pair_loads,
    "late-files": landing.late_pair_files,
    "landing-report": landing.landing_report,
}

USAGE = "usage: python -m linework list | <query> <tables folder> <output folder> [--show N]"


def describe() -> list[str]:
    """One line per query: its name and the first line of its description."""
    lines = []
    for name, fn in QUERIES.items():
        doc = (fn.__doc__ or "").strip().splitlines()
        lines.append(f"{name:32s} {doc[0].replace('``', '') if doc else ''}")
    return lines


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args[:1] == ["list"]:
        print("\n".join(describe()))
        return 0
    show = None
    if "--show" in args:
        i = args.index("--show")
        show = int(args[i + 1]) if i + 1 < len(args) else 20
        args = args[:i] + args[i + 2 :]
    needed = 2 if show is not None else 3
    if len(args) < needed or args[0] not in QUERIES:
        print(USAGE, file=sys.stderr)
        return 2
    if spark is None:
        from linework.session import build_session

        spark = build_session(f"linework {args[0]}")
    result = QUERIES[args[0]](spark, args[1])
    if show is not None:
        result.show(show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args[2])
    return 0


if __name__ == "__main__":
    sys.exit(main())
