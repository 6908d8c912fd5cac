"""Path-to-path batch jobs: read a folder of text files, compute, write text lines.

Each job reads every text file below its input folder, parses strictly (a malformed
line fails the job before anything is written) and writes tab-separated lines in the
order the job promises. Sorted output is written range-partitioned, so the part files
concatenated in name order are in order; ``single_file=True`` writes one file.

Output folders: the word count and integer sorts fail when the output folder exists
and leave it untouched; the key sort, two-column sorts, group minimum and global
maximum replace it, but refuse when it holds their input.

Command line::

    python -m linework.plans.jobs <job> <input> <output> [--single-file] [--compression CODEC]

where ``<job>`` is one of ``word-count``, ``key-sort``, ``two-column-sort``,
``two-column-sort-all``, ``group-min``, ``global-max``, ``int-sort``,
``int-sort-desc`` or ``merge-word-counts`` (which takes several inputs before the
output). Fewer than two paths is a usage error (exit status 2).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linework.operators.aggregate import global_max, group_min, merge_counts, word_count
from linework.operators.order import secondary_sort, sort_by_key, sort_values
from linework.operators.parse import parse_counts, parse_ints, parse_longs, parse_pairs
from linework.sources.lines import read_lines
from linework.sources.text_sink import ERROR_IF_EXISTS, OVERWRITE, paths_overlap, qualified, write_keys, write_pairs


def _refuse_overlap(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    for p in inputs:
        if paths_overlap(qualified(spark, output), qualified(spark, p)):
            raise ValueError(f"output folder {output} overlaps input folder {p}")


def word_count_job(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False,
                   compression: str | None = None) -> DataFrame:
    """Count each space-separated word; write ``word TAB cnt`` ascending by word."""
    counts = word_count(read_lines(spark, input_path)).orderBy("word")
    write_pairs(counts, output_path, "word", "cnt", mode=ERROR_IF_EXISTS, single_file=single_file,
                compression=compression)
    return counts


def key_sort_job(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False,
                 compression: str | None = None) -> DataFrame:
    """Write every pair as ``k TAB v`` ascending by ``k``, replacing the previous output."""
    _refuse_overlap(spark, [input_path], output_path)
    out = sort_by_key(parse_pairs(read_lines(spark, input_path)), "k")
    write_pairs(out, output_path, "k", "v", mode=OVERWRITE, single_file=single_file,
                compression=compression)
    return out


def two_column_sort_job(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False,
                        distinct: bool = True, compression: str | None = None) -> DataFrame:
    """Write the pairs ascending by ``k`` then ``v``; repeated pairs once unless ``distinct=False``."""
    _refuse_overlap(spark, [input_path], output_path)
    out = secondary_sort(parse_pairs(read_lines(spark, input_path)), ["k", "v"], distinct=distinct)
    write_pairs(out, output_path, "k", "v", mode=OVERWRITE, single_file=single_file,
                compression=compression)
    return out


def two_column_sort_all_job(spark: SparkSession, input_path: str, output_path: str,
                            single_file: bool = False, compression: str | None = None) -> DataFrame:
    """Write every pair ascending by ``k`` then ``v``, repeated pairs kept."""
    return two_column_sort_job(spark, input_path, output_path, single_file=single_file, distinct=False,
                               compression=compression)


def group_min_job(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False,
                  compression: str | None = None) -> DataFrame:
    """Write ``k TAB min_v`` for each key, ascending by key."""
    _refuse_overlap(spark, [input_path], output_path)
    out = group_min(parse_pairs(read_lines(spark, input_path)), "k", "v").orderBy("k")
    write_pairs(out, output_path, "k", "min_v", mode=OVERWRITE, single_file=single_file,
                compression=compression)
    return out


def global_max_job(spark: SparkSession, input_path: str, output_path: str,
                   compression: str | None = None) -> DataFrame:
    """Write the largest 64-bit value as one line; without input lines, no line."""
    _refuse_overlap(spark, [input_path], output_path)
    out = global_max(parse_longs(read_lines(spark, input_path)), "v")
    write_keys(out.where("max_v IS NOT NULL"), output_path, "max_v", mode=OVERWRITE, single_file=True,
               compression=compression)
    return out


def int_sort_job(spark: SparkSession, input_path: str, output_path: str, descending: bool = False,
                 single_file: bool = False, compression: str | None = None) -> DataFrame:
    """Write every 32-bit value, one per line, in numeric order, duplicates kept."""
    out = sort_values(parse_ints(read_lines(spark, input_path)), "v", descending=descending)
    write_keys(out, output_path, "v", mode=ERROR_IF_EXISTS, single_file=single_file,
               compression=compression)
    return out


def int_sort_desc_job(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False,
                      compression: str | None = None) -> DataFrame:
    """As ``int_sort_job``, in descending order."""
    return int_sort_job(spark, input_path, output_path, descending=True, single_file=single_file,
                        compression=compression)


def merge_word_counts_job(spark: SparkSession, input_paths: Sequence[str], output_path: str,
                          single_file: bool = False, compression: str | None = None) -> DataFrame:
    """Merge partial ``word TAB count`` files into one total per word, ascending by word."""
    _refuse_overlap(spark, list(input_paths), output_path)
    out = merge_counts(parse_counts(read_lines(spark, list(input_paths)))).orderBy("word")
    write_pairs(out, output_path, "word", "cnt", mode=ERROR_IF_EXISTS, single_file=single_file,
                compression=compression)
    return out


def read_pair_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``k TAB v`` output lines back as ``(k, v)``."""
    return parse_pairs(read_lines(spark, path))


def read_count_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word TAB cnt`` output lines back as ``(word, cnt)``."""
    return parse_counts(read_lines(spark, path))


JOBS = {
    "word-count": word_count_job,
    "key-sort": key_sort_job,
    "two-column-sort": two_column_sort_job,
    "two-column-sort-all": two_column_sort_all_job,
    "group-min": group_min_job,
    "global-max": global_max_job,
    "int-sort": int_sort_job,
    "int-sort-desc": int_sort_desc_job,
}

USAGE = (
    "usage: python -m linework.plans.jobs <job> <input> <output> [--single-file] [--compression CODEC]\n"
    "  jobs: " + ", ".join([*JOBS, "merge-word-counts (<input>... <output>)"])
)


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    single_file = "--single-file" in args
    args = [a for a in args if a != "--single-file"]
    compression = None
    if "--compression" in args:
        i = args.index("--compression")
        if i + 1 >= len(args):
            print(USAGE, file=sys.stderr)
            return 2
        compression = args[i + 1]
        args = args[:i] + args[i + 2 :]
    if len(args) < 3 or (args[0] not in JOBS and args[0] != "merge-word-counts"):
        print(USAGE, file=sys.stderr)
        return 2
    name, paths = args[0], args[1:]
    from linework.session import build_session

    spark = build_session(f"linework {name}")
    if name == "merge-word-counts":
        merge_word_counts_job(spark, paths[:-1], paths[-1], single_file=single_file, compression=compression)
    elif name == "global-max":
        global_max_job(spark, paths[0], paths[1], compression=compression)
    else:
        JOBS[name](spark, paths[0], paths[1], single_file=single_file, compression=compression)
    return 0


if __name__ == "__main__":
    sys.exit(main())
