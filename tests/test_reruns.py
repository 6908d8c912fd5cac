"""Stored tables and streams survive reruns and restarts without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linework.operators.parse import parse_pairs
from linework.plans import inbox, incremental, pairs, words
from linework.sources.lines import LINE_SCHEMA, read_line_stream, read_line_table
from linework.streaming import jobs as stream
from tests.reference import normalized

RUN_ONCE = {"availableNow": True}


def test_incremental_word_count_rerun_changes_nothing(spark, tables, scratch):
    store = os.path.join(scratch, "store")
    first = normalized(incremental.incremental_word_count(spark, tables, store).collect())
    ledger = incremental.applied_days(spark, store)
    days = ledger.count()
    assert days == ledger.select("day").distinct().count() > 1
    again = normalized(incremental.incremental_word_count(spark, tables, store).collect())
    assert again == first
    assert incremental.applied_days(spark, store).count() == days
    assert first == normalized(words.word_counts(spark, tables).collect())


def test_incremental_group_min_applies_only_new_days(spark, tables, scratch):
    store = os.path.join(scratch, "store")
    lines = read_line_table(spark, tables, "pair_lines").select("landed", "line")
    first_day = lines.select(F.min(F.to_date("landed"))).collect()[0][0]
    early = lines.where(F.to_date("landed") <= F.lit(first_day))
    incremental.apply_days(spark, early, store, incremental.pair_minimums, incremental.keep_min)
    assert incremental.applied_days(spark, store).count() == 1
    final = incremental.apply_days(spark, lines, store, incremental.pair_minimums, incremental.keep_min)
    assert normalized(final.collect()) == normalized(pairs.min_per_key(spark, tables).collect())
    days = incremental.applied_days(spark, store)
    assert days.count() == days.select("day").distinct().count()


def test_loading_accepted_files_twice_adds_no_row_twice(spark, tables, scratch):
    target = os.path.join(scratch, "pairs")
    inbox.load_accepted_pairs(spark, tables, target)
    inbox.load_accepted_pairs(spark, tables, target)
    loaded = inbox.read_typed_table(spark, target)
    assert loaded.count() == loaded.select("src", "offset").distinct().count()
    assert normalized(loaded.collect()) == normalized(inbox.accepted_pair_rows(spark, tables).collect())
    numbers_target = os.path.join(scratch, "numbers")
    inbox.load_accepted_numbers(spark, tables, numbers_target)
    inbox.load_accepted_numbers(spark, tables, numbers_target)
    assert inbox.read_typed_table(spark, numbers_target).count() == inbox.accepted_number_rows(spark, tables).count()


def test_quarantine_and_status_tables_are_written(spark, tables, scratch):
    q, s = os.path.join(scratch, "q"), os.path.join(scratch, "s")
    inbox.write_quarantine(spark, tables, q)
    inbox.write_status(spark, tables, s)
    assert spark.read.parquet(q).count() == inbox.validate(spark, tables).count()
    status = spark.read.parquet(s)
    assert status.where("accepted").count() + status.where("NOT accepted").count() == status.count()


# Streams --------------------------------------------------------------------------------

def land(spark, table_rows, folder, name):
    spark.createDataFrame(table_rows, LINE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(folder, name)
    )


def text_rows(prefix, lines):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    return [(f"/landing/text/{prefix}.txt", i * 10, line, t, None) for i, line in enumerate(lines)]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streaming_word_count_restarts_without_loss_or_double_count(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    batches = [["a b a", "", "   "], ["b  c", "a"], ["c c c", "tab\there"]]
    land(spark, text_rows("f0", batches[0]), landing, "f0")
    run(stream.start_word_count(read_line_stream(spark, landing, 1), out, ckpt, trigger=RUN_ONCE))
    first = dict(normalized(stream.read_word_count(spark, out).collect()))
    assert first == {"a": 2, "b": 1, "": 1}
    land(spark, text_rows("f1", batches[1]), landing, "f1")
    land(spark, text_rows("f2", batches[2]), landing, "f2")
    run(stream.start_word_count(read_line_stream(spark, landing, 1), out, ckpt, trigger=RUN_ONCE))
    final = dict(normalized(stream.read_word_count(spark, out).collect()))
    want = Counter()
    for batch in batches:
        for line in batch:
            toks = [] if line and not line.rstrip(" ") else line.rstrip(" ").split(" ")
            want.update(toks)
    assert final == dict(want)


def test_replayed_batch_is_written_once(spark, scratch):
    out = os.path.join(scratch, "log")
    writer = stream.ChangeLogWriter(out)
    batch = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    writer(batch, 0)
    writer(spark.createDataFrame([("a", 99)], "word string, cnt bigint"), 0)
    writer(spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt bigint"), 1)
    assert dict(normalized(stream.read_change_log(spark, out, ["word"]).collect())) == {"a": 2, "b": 1}


def test_streaming_top_words_and_distinct_pairs(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    lines = ["x y z"] * 3 + ["y z"] * 2 + ["z w"]
    for i in range(3):
        land(spark, text_rows(f"t{i}", lines[i * 2 : i * 2 + 2]), landing, f"t{i}")
    top_out, top_ckpt = os.path.join(scratch, "top"), os.path.join(scratch, "top_ckpt")
    run(stream.start_top_words(read_line_stream(spark, landing, 1), top_out, top_ckpt, k=2, trigger=RUN_ONCE))
    assert sorted(tuple(r) for r in stream.read_top_words(spark, top_out).collect()) == [(1, "z", 6), (2, "y", 5)]

    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    pair_landing = os.path.join(scratch, "pairs")
    os.makedirs(pair_landing)
    land(spark, [("/p/a", 0, "1\t2", t, None), ("/p/a", 4, "1\t2\tx", t, None)], pair_landing, "a")
    land(spark, [("/p/b", 0, "+1\t02", t, None), ("/p/b", 6, "3\t4", t, None)], pair_landing, "b")
    out, ckpt = os.path.join(scratch, "dp"), os.path.join(scratch, "dp_ckpt")
    run(stream.start_distinct_pairs(read_line_stream(spark, pair_landing, 1), out, ckpt, trigger=RUN_ONCE))
    run(stream.start_distinct_pairs(read_line_stream(spark, pair_landing, 1), out, ckpt, trigger=RUN_ONCE))
    assert sorted(tuple(r) for r in stream.read_distinct_pairs(spark, out).collect()) == [(1, 2), (3, 4)]


# Typed table loads ----------------------------------------------------------------------

def made_up_line_table(spark, folder, name, lines):
    """A small line table made up for the test, under a made-up landing path."""
    import datetime as dt

    t = dt.datetime(2026, 3, 5, 8, 0, 0)
    rows = [(f"/landing/x/{name}.txt", i * 10, line, t, None) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_typed_loads_write_all_rows_or_nothing(spark, scratch):
    from linework.plans import numbers

    tables_dir = os.path.join(scratch, "tables")
    made_up_line_table(spark, tables_dir, "pair_lines", ["1\t2", "1\t2", "-3\t+4\tx"])
    made_up_line_table(spark, tables_dir, "long_lines", ["7", "-0"])
    made_up_line_table(spark, tables_dir, "int_lines", ["7", "2147483648"])
    pairs.load_pair_table(spark, tables_dir, os.path.join(scratch, "p"))
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "p")).collect()) == [
        ("/landing/x/pair_lines.txt", 0, 1, 2), ("/landing/x/pair_lines.txt", 10, 1, 2),
        ("/landing/x/pair_lines.txt", 20, -3, 4)]
    numbers.load_long_table(spark, tables_dir, os.path.join(scratch, "l"))
    assert sorted(r["v"] for r in spark.read.parquet(os.path.join(scratch, "l")).collect()) == [0, 7]
    target = os.path.join(scratch, "i")
    try:
        numbers.load_int_table(spark, tables_dir, target)
    except Exception as e:
        assert "malformed int line" in str(e)
    else:
        raise AssertionError("a malformed line must fail the load")
    assert not [f for f in (os.listdir(target) if os.path.exists(target) else []) if f.endswith(".parquet")]


def test_cleaned_table_keeps_one_copy(spark, odd_tables, scratch):
    out = os.path.join(scratch, "clean")
    pairs.write_distinct_pair_lines(spark, odd_tables, out)
    cleaned = spark.read.parquet(out)
    assert cleaned.count() == cleaned.distinct().count() == pairs.pair_table(spark, odd_tables).distinct().count()


def test_streams_read_landing_text_files(spark, scratch):
    from linework.sources.lines import read_text_stream

    landing = os.path.join(scratch, "text")
    os.makedirs(os.path.join(landing, "2026-03-01"))
    os.makedirs(os.path.join(landing, "2026-03-02"))
    with open(os.path.join(landing, "2026-03-01", "a.txt"), "w") as f:
        f.write("a b\n\nb\n")
    with open(os.path.join(landing, "2026-03-02", "b.txt"), "w") as f:
        f.write("b  c\n")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run(stream.start_word_count(read_text_stream(spark, landing, 1), out, ckpt, trigger=RUN_ONCE))
    assert dict(normalized(stream.read_word_count(spark, out).collect())) == {"a": 1, "b": 3, "": 2, "c": 1}


def test_compacted_change_log_reads_the_same(spark, scratch):
    out = os.path.join(scratch, "log")
    writer = stream.ChangeLogWriter(out)
    writer(spark.createDataFrame([("a", 1), ("b", 1)], "word string, cnt bigint"), 0)
    writer(spark.createDataFrame([("a", 3)], "word string, cnt bigint"), 1)
    before = dict(normalized(stream.read_change_log(spark, out, ["word"]).collect()))
    assert stream.compact_change_log(spark, out, ["word"]) is not None
    assert stream.compact_change_log(spark, out, ["word"]) is None
    assert dict(normalized(stream.read_change_log(spark, out, ["word"]).collect())) == before == {"a": 3, "b": 1}
    writer(spark.createDataFrame([("b", 5), ("c", 1)], "word string, cnt bigint"), 2)
    assert dict(normalized(stream.read_change_log(spark, out, ["word"]).collect())) == {"a": 3, "b": 5, "c": 1}
    assert dict(normalized(stream.read_log(spark, out, before=2).drop("batch_id").collect())) == {"a": 3, "b": 1}


def test_malformed_line_stops_the_stream(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    landing = os.path.join(scratch, "pairs")
    os.makedirs(landing)
    # "1 2" is a made-up malformed pair line for the test.
    land(spark, [("/p/a", 0, "1\t2", t, None), ("/p/a", 4, "1 2", t, None)], landing, "a")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = stream.start_group_min(read_line_stream(spark, landing, 1), out, ckpt, trigger=RUN_ONCE)
    try:
        query.awaitTermination()
    except Exception as e:
        assert "malformed pair line" in str(e)
    else:
        assert query.exception() is not None
        assert "malformed pair line" in str(query.exception())


def test_days_may_be_applied_in_any_order(spark, scratch):
    day = lambda n, line: (dt.datetime(2026, 3, n, 12), line)
    lines = lambda *rows: spark.createDataFrame(rows, "landed TIMESTAMP, line STRING")
    first, late = lines(day(1, "1\t5"), day(5, "1\t3"), day(5, "7\t7")), lines(day(3, "1\t2"), day(3, "9\t9"))
    for name, aggregate, merge, key, expected in (
        ("min", incremental.pair_minimums, incremental.keep_min, "min_v", {1: 2, 7: 7, 9: 9}),
        ("sum", lambda rows, keys: parse_pairs(rows, keep=list(keys)).groupBy(*keys, "k").agg(F.count("v").alias("cnt")),
         lambda a, b: incremental.add_counts(a, b, "k"), "cnt", {1: 3, 7: 1, 9: 1}),
    ):
        store = os.path.join(scratch, name)
        incremental.apply_days(spark, first, store, aggregate, merge)
        for table in (
            incremental.apply_days(spark, late, store, aggregate, merge),
            incremental.current_table(spark, store),
            incremental.apply_days(spark, first.union(late), store, aggregate, merge),
        ):
            assert {r["k"]: r[key] for r in table.collect()} == expected
        ledger = incremental.applied_days(spark, store)
        assert ledger.count() == 3 and ledger.select("snapshot").distinct().count() == 2


def test_stream_stopped_before_its_commit_restarts_at_once(spark, scratch):
    t = dt.datetime(2026, 3, 2)
    landing = os.path.join(scratch, "text")
    os.makedirs(landing)
    land(spark, [("/t/a", 0, "a b a", t, None)], landing, "a")
    land(spark, [("/t/b", 0, "b c a", t, None)], landing, "b")
    for name, start, read in (("log", stream.start_word_count, stream.read_word_count), ("top", stream.start_top_words, stream.read_top_words)):
        out, ckpt = os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt")
        run = lambda: start(read_line_stream(spark, landing, 1), out, ckpt, trigger=RUN_ONCE, state_partitions=2).awaitTermination()
        run()
        last = max((f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()), key=int)
        for f in (last, f".{last}.crc"):  # as if the stream had stopped after its write
            os.remove(f"{ckpt}/commits/{f}")
        run()
        assert {r["word"]: r["cnt"] for r in read(spark, out).collect()} == {"a": 3, "b": 2, "c": 1}
        with pytest.raises(ValueError, match="is written by the stream with checkpoint"):
            start(read_line_stream(spark, landing, 1), out, ckpt + "-new", trigger=RUN_ONCE)


def test_streamed_pair_and_number_results_on_worked_rows(spark, scratch):
    t = dt.datetime(2026, 3, 2)

    def result(name, files, start, read):
        landing = os.path.join(scratch, name)
        os.makedirs(landing)
        for i, lines in enumerate(files):
            land(spark, [(f"/landing/inbox/{name}/{i}", 10 * n, line, t, None) for n, line in enumerate(lines)], landing, str(i))
        start(read_line_stream(spark, landing, 1), f"{landing}-out", f"{landing}-ckpt", trigger=RUN_ONCE, state_partitions=2).awaitTermination()
        return sorted(map(tuple, read(spark, f"{landing}-out").collect()))

    pairs_in = [["1\t5", "2\t-1"], ["1\t3\tnote", f"2\t{2**63 - 1}", "2\t7"]]
    assert result("mins", pairs_in, stream.start_group_min, stream.read_group_min) == [(1, 3), (2, -1)]
    assert result("sums", pairs_in, stream.start_sum_by_key, stream.read_sum_by_key) == [(1, 2, 8), (2, 3, 2**63 + 5)]
    summary = result("summary", pairs_in, stream.start_key_summary, stream.read_key_summary)
    assert summary == [(1, 2, 3, 5, 8), (2, 3, -1, 2**63 - 1, 2**63 + 5)]
    assert result("maxima", [["4", "-9"], ["+7"]], stream.start_global_max, stream.read_global_max) == [(7,)]
    assert result("merged", [["a\t2", "b c\t1"], ["a\t40"]], stream.start_merge_word_counts, stream.read_merge_word_counts) == [("a", 42), ("b c", 1)]
    # "3.5" is a made-up malformed number for the test.
    assert result("ints", [["4", "3.5"], ["5"]], stream.start_inbox_validation, stream.read_quarantine) == [("/landing/inbox/ints/0", 10, "ints", "3.5")]


def state_store_of(checkpoint):
    with open(f"{checkpoint}/offsets/0") as f:
        return json.loads(f.read().splitlines()[1])["conf"][stream.STATE_STORE]


def test_seen_pairs_are_kept_on_disk_and_the_session_stays_as_it_was(spark, scratch):
    land(spark, [("/t/a", 0, "1\t2", dt.datetime(2026, 3, 2), None)] * 2, scratch, "in")
    before = {name: spark.conf.get(name, None) for name in (*stream.ROCKSDB, stream.SHUFFLE_PARTITIONS)}
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    stream.start_distinct_pairs(read_line_stream(spark, f"{scratch}/in"), out, ckpt, trigger=RUN_ONCE, state_partitions=2).awaitTermination()
    assert state_store_of(ckpt) == stream.ROCKSDB[stream.STATE_STORE]
    assert before == {name: spark.conf.get(name, None) for name in before}
    assert [tuple(r) for r in stream.read_distinct_pairs(spark, out).collect()] == [(1, 2)]


IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def test_sums_begun_with_state_in_memory_go_on(spark, scratch, monkeypatch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run = lambda: stream.start_sum_by_key(read_line_stream(spark, f"{scratch}/in"), out, ckpt, trigger=RUN_ONCE, state_partitions=2).awaitTermination()
    for number, store in enumerate((IN_MEMORY, stream.ROCKSDB[stream.STATE_STORE])):
        land(spark, [("/t/a", number, f"1\t{number + 2}", dt.datetime(2026, 3, 2), None)], f"{scratch}/in", str(number))
        monkeypatch.setitem(stream.ROCKSDB, stream.STATE_STORE, store)
        run()
    assert state_store_of(ckpt) == IN_MEMORY
    assert [tuple(r) for r in stream.read_sum_by_key(spark, out).collect()] == [(1, 2, 5)]


def test_minimums_use_the_state_store_that_the_session_names(spark, scratch):
    land(spark, [("/t/a", n, f"1\t{n}", dt.datetime(2026, 3, 2), None) for n in (4, 3)], scratch, "in")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    spark.conf.set(stream.STATE_STORE, IN_MEMORY)
    try:
        stream.start_group_min(read_line_stream(spark, f"{scratch}/in"), out, ckpt, trigger=RUN_ONCE, state_partitions=2).awaitTermination()
        assert spark.conf.get(stream.STATE_STORE) == IN_MEMORY
    finally:
        spark.conf.unset(stream.STATE_STORE)
    assert state_store_of(ckpt) == IN_MEMORY
    assert [tuple(r) for r in stream.read_group_min(spark, out).collect()] == [(1, 3)]


def test_totals_per_key_keep_no_state(spark, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for number, lines in enumerate((["1\t5", "2\t-1"], ["1\t3", f"2\t{2**63 - 1}", "2\t7"], ["3\t0", "1\t9"])):
        land(spark, [("/t/a", 10 * number + n, line, dt.datetime(2026, 3, 2), None) for n, line in enumerate(lines)], f"{scratch}/in", str(number))
        run(stream.start_key_summary(read_line_stream(spark, f"{scratch}/in"), out, ckpt, trigger=RUN_ONCE, state_partitions=2))
        if number == 1:
            assert stream.compact_change_log(spark, out, ["k"]) is not None
            assert stream.compact_change_log(spark, out, ["k"]) is None
    assert not os.path.exists(f"{ckpt}/state")
    assert sorted(map(tuple, stream.read_key_summary(spark, out).collect())) == [(1, 3, 3, 9, 17), (2, 3, -1, 2**63 - 1, 2**63 + 5), (3, 1, 0, 0, 0)]


def test_minimums_begun_with_totals_in_the_state_go_on(spark, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, [("/t/a", 0, "1\t4", dt.datetime(2026, 3, 2), None), ("/t/a", 4, "2\t4", dt.datetime(2026, 3, 2), None)], f"{scratch}/in", "0")
    mins = parse_pairs(read_line_stream(spark, f"{scratch}/in")).groupBy("k").agg(F.min("v").alias("min_v"))
    run(stream._start_update(mins, out, ckpt, RUN_ONCE, None, state_partitions=2))
    land(spark, [("/t/b", 0, "1\t7", dt.datetime(2026, 3, 3), None), ("/t/b", 4, "2\t3", dt.datetime(2026, 3, 3), None)], f"{scratch}/in", "1")
    run(stream.start_group_min(read_line_stream(spark, f"{scratch}/in"), out, ckpt, trigger=RUN_ONCE, state_partitions=2))
    assert sorted(map(tuple, stream.read_group_min(spark, out).collect())) == [(1, 4), (2, 3)]
