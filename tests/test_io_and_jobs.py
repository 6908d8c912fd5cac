"""Text folders in and out: scan edge cases, byte-exact output, output folder rules, jobs."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from linework.operators.parse import parse_pairs
from linework.plans import jobs
from linework.sources import text_sink
from linework.sources.lines import read_lines

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def write_bytes(path, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def part_bytes(folder: str) -> bytes:
    """Part files joined in name order, as a reader of the output folder would."""
    out = b""
    for p in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(p, "rb") as f:
            out += f.read()
    return out


def test_read_lines_edge_cases(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_bytes(os.path.join(folder, "1.txt"), b"\xef\xbb\xbf1\r\n2\r3\n\n4")
    write_bytes(os.path.join(folder, "z.gz"), gzip.compress(b"gz\n"))
    write_bytes(os.path.join(folder, "empty"), b"")
    write_bytes(os.path.join(folder, "_x"), b"hidden\n")
    write_bytes(os.path.join(folder, ".y"), b"hidden\n")
    write_bytes(os.path.join(folder, "day", "deeper.txt"), b"deep\n")
    got = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert got == sorted(["1", "2", "3", "", "4", "gz", "deep"])


def test_read_lines_with_source(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_bytes(os.path.join(folder, "a.txt"), b"x\ny\n")
    rows = read_lines(spark, folder, with_source=True).collect()
    assert sorted(r["line"] for r in rows) == ["x", "y"]
    assert all(r["src"].endswith("a.txt") for r in rows)


def test_pairs_are_written_without_quoting(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([(1, 2), (3, 4)], "k bigint, v bigint").coalesce(1)
    text_sink.write_pairs(df, out, "k", "v")
    assert part_bytes(out) == b"1\t2\n3\t4\n"
    out2 = os.path.join(scratch, "out2")
    words = spark.createDataFrame([("", 3), ('"q"', 1)], "word string, cnt bigint").coalesce(1)
    text_sink.write_pairs(words, out2, "word", "cnt")
    assert part_bytes(out2) == b'\t3\n"q"\t1\n'
    out3 = os.path.join(scratch, "out3")
    text_sink.write_keys(spark.createDataFrame([(1,), (2,)], "v bigint").coalesce(1), out3, "v")
    assert part_bytes(out3) == b"1\n2\n"


def test_null_field_fails_the_write(spark, scratch):
    df = spark.createDataFrame([(1, None)], "k bigint, v bigint")
    with pytest.raises(SPARK_ERRORS, match="NULL field"):
        text_sink.write_pairs(df, os.path.join(scratch, "out"), "k", "v")


def test_existing_folder_fails_and_is_kept(spark, scratch):
    out = os.path.join(scratch, "out")
    old = spark.createDataFrame([(1, 1)], "k bigint, v bigint").coalesce(1)
    text_sink.write_error_if_exists(old, out, ["k", "v"])
    with pytest.raises(SPARK_ERRORS):
        text_sink.write_error_if_exists(spark.createDataFrame([(2, 2)], "k bigint, v bigint"), out, ["k", "v"])
    assert part_bytes(out) == b"1\t1\n"


def test_overwrite_replaces_but_refuses_its_own_input(spark, scratch):
    out = os.path.join(scratch, "out")
    text_sink.write_pairs(spark.createDataFrame([(1, 1)], "k bigint, v bigint").coalesce(1), out, "k", "v")
    text_sink.write_overwrite(spark.createDataFrame([(2, 2)], "k bigint, v bigint").coalesce(1), out, ["k", "v"])
    assert part_bytes(out) == b"2\t2\n"
    own = read_lines(spark, out)
    with pytest.raises(ValueError, match="refusing to overwrite"):
        text_sink.write_overwrite(own, out, ["line"])
    assert part_bytes(out) == b"2\t2\n"


def test_sorted_output_is_ordered_across_part_files(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(i * 7919 % 1000 - 500, i) for i in range(1000)]
        df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(4)
        out = os.path.join(scratch, "many")
        text_sink.write_pairs(df.orderBy("k", "v"), out, "k", "v")
        assert len(glob.glob(os.path.join(out, "part-*"))) > 1
        lines = part_bytes(out).decode().splitlines()
        assert lines == [f"{k}\t{v}" for k, v in sorted(rows)]
        one = os.path.join(scratch, "one")
        text_sink.write_single_file(df.orderBy("k", "v"), one, ["k", "v"])
        assert len(glob.glob(os.path.join(one, "part-*"))) == 1
        assert part_bytes(one).decode().splitlines() == lines
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_folder(scratch, name, lines):
    folder = os.path.join(scratch, name)
    write_bytes(os.path.join(folder, "a.txt"), ("\n".join(lines[: len(lines) // 2]) + "\n").encode())
    write_bytes(os.path.join(folder, "sub", "b.txt"), ("\n".join(lines[len(lines) // 2 :]) + "\n").encode())
    return folder


def test_word_count_job(spark, scratch):
    folder = make_folder(scratch, "text", ["b a", "a  c", "", "   ", "é é"])
    out = os.path.join(scratch, "counts")
    jobs.word_count_job(spark, folder, out)
    lines = part_bytes(out).decode().splitlines()
    assert lines == ["\t2", "a\t2", "b\t1", "c\t1", "é\t1", "é\t1"]
    with pytest.raises(SPARK_ERRORS):
        jobs.word_count_job(spark, folder, out)
    assert part_bytes(out).decode().splitlines() == lines


def test_pair_jobs(spark, scratch):
    folder = make_folder(scratch, "pairs", ["3\t3", "3\t2\tx", "3\t1", "2\t2", "2\t1\t\t", "1\t1", "2\t1"])
    sort_out = os.path.join(scratch, "sorted")
    jobs.key_sort_job(spark, folder, sort_out)
    keys = [int(x.split("\t")[0]) for x in part_bytes(sort_out).decode().splitlines()]
    assert keys == [1, 2, 2, 2, 3, 3, 3]
    jobs.key_sort_job(spark, folder, sort_out)  # replaces the previous output
    assert len(part_bytes(sort_out).decode().splitlines()) == 7
    two = os.path.join(scratch, "two")
    jobs.two_column_sort_job(spark, folder, two)
    assert part_bytes(two).decode().splitlines() == ["1\t1", "2\t1", "2\t2", "3\t1", "3\t2", "3\t3"]
    mins = os.path.join(scratch, "mins")
    jobs.group_min_job(spark, folder, mins)
    assert part_bytes(mins).decode().splitlines() == ["1\t1", "2\t1", "3\t1"]
    with pytest.raises(ValueError):
        jobs.key_sort_job(spark, folder, os.path.join(folder, "out"))


def test_malformed_line_fails_the_job_and_writes_nothing(spark, scratch):
    # "1 2" is a made-up malformed line for the test.
    folder = make_folder(scratch, "bad", ["1\t2", "1 2"])
    out = os.path.join(scratch, "out")
    with pytest.raises(SPARK_ERRORS, match="malformed pair line"):
        jobs.group_min_job(spark, folder, out)
    assert not glob.glob(os.path.join(out, "part-*"))


def test_number_jobs(spark, scratch):
    longs = make_folder(scratch, "longs", ["5", "+9", "-2", "009"])
    mx = os.path.join(scratch, "max")
    jobs.global_max_job(spark, longs, mx)
    assert part_bytes(mx) == b"9\n"
    ints = make_folder(scratch, "ints", ["10", "2", "-1", "2"])
    asc, desc = os.path.join(scratch, "asc"), os.path.join(scratch, "desc")
    jobs.int_sort_job(spark, ints, asc)
    jobs.int_sort_desc_job(spark, ints, desc)
    assert part_bytes(asc) == b"-1\n2\n2\n10\n"
    assert part_bytes(desc) == b"10\n2\n2\n-1\n"


def test_merge_word_counts_job(spark, scratch):
    a = make_folder(scratch, "c1", ["\t3", "a\tb\t2", "x\t4"])
    b = make_folder(scratch, "c2", ["x\t+1", "\t1"])
    out = os.path.join(scratch, "merged")
    jobs.merge_word_counts_job(spark, [a, b], out)
    assert part_bytes(out).decode().splitlines() == ["\t4", "a\tb\t2", "x\t5"]


def test_command_line_needs_two_paths(capsys):
    assert jobs.main(["word-count", "only-one"]) == 2
    assert "usage" in capsys.readouterr().err
    assert jobs.main([]) == 2


def test_query_command_line(spark, tables, scratch, capsys):
    from linework.__main__ import QUERIES, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(QUERIES) and all(line.strip() for line in listed)
    assert main(["no-such-query", tables, scratch]) == 2
    assert main(["key-summary", tables]) == 2
    out = os.path.join(scratch, "summary")
    assert main(["key-summary", tables, out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["k", "n", "min_v", "max_v", "sum_v"]
    assert written.count() > 0
    assert main(["top-words", tables, "--show", "3"], spark=spark) == 0


def test_compressed_output_reads_back(spark, scratch):
    out = os.path.join(scratch, "gz")
    df = spark.createDataFrame([(i, i * i) for i in range(100)], "k bigint, v bigint").orderBy("k")
    text_sink.write_pairs(df, out, "k", "v", compression="gzip")
    assert glob.glob(os.path.join(out, "part-*.gz"))
    back = sorted(r["line"] for r in read_lines(spark, out).collect())
    assert back == sorted(f"{i}\t{i * i}" for i in range(100))


def test_job_command_line_with_compression(spark, scratch):
    folder = make_folder(scratch, "ints_cli", ["3", "1", "2"])
    out = os.path.join(scratch, "sorted_cli")
    assert jobs.main(["int-sort", folder, out, "--compression"]) == 2
    jobs.int_sort_job(spark, folder, out, compression="gzip")
    assert glob.glob(os.path.join(out, "part-*.gz"))
    assert sorted(int(r["line"]) for r in read_lines(spark, out).collect()) == [1, 2, 3]


def test_overlap_check_sees_relative_and_prefixed_paths(spark, scratch):
    full = lambda p: text_sink.qualified(spark, p)
    assert full(scratch) == full("file:" + scratch) == full("file://" + scratch + "/")
    assert text_sink.paths_overlap(full(scratch), full(os.path.join(scratch, "out", "part-0")))
    assert not text_sink.paths_overlap(full(scratch + "/out"), full(scratch + "/outside"))


@pytest.mark.parametrize("name", ["my data", "donn\u00e9es", "100%"])
def test_overwrite_refuses_its_own_input_under_any_name(spark, scratch, name):
    folder = make_folder(scratch, name, ["1\t2", "3\t4"])
    with pytest.raises(ValueError, match="refusing to overwrite"):
        text_sink.write_overwrite(parse_pairs(read_lines(spark, folder)), folder, ["k", "v"])
    assert read_lines(spark, folder).count() == 2


def test_overwrite_refuses_an_input_named_by_a_pattern(spark, scratch):
    folder = make_folder(scratch, "in put", ["1\t2", "3\t4"])
    with pytest.raises(ValueError, match="refusing to overwrite"):
        jobs.key_sort_job(spark, os.path.join(scratch, "in pu*"), folder)
    assert read_lines(spark, folder).count() == 2


def test_tables_may_be_plain_folders(spark, tables, scratch):
    from linework.plans import pairs

    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(tables, "pair_lines.parquet")).write.parquet(os.path.join(folder, "pair_lines"))
    assert pairs.count_per_key(spark, folder).count() == pairs.count_per_key(spark, tables).count()
