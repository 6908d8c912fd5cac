"""Stores whose days are replaced or published, and streams that append: reruns, stops and odd orders."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from linework.plans import changes, corrections
from linework.sources.lines import LINE_SCHEMA, read_line_stream
from linework.streaming import hourly
from linework.streaming import jobs as stream
from tests.reference import normalized

RUN_ONCE = {"availableNow": True}
LINES = "landed TIMESTAMP, line STRING"
DAYS = [dt.datetime(2026, 3, d, h) for d, h in ((1, 0), (2, 23), (5, 12), (6, 1))]


class Stopped(Exception):
    """Stands for a run that ends before it has recorded what it did."""


def stop_before(monkeypatch, module, prefix):
    """Make the module's next write of a ``prefix`` folder fail."""
    write = module.append_part

    def once(df, path, kind, name=None):
        if kind == prefix:
            monkeypatch.setattr(module, "append_part", write)
            raise Stopped
        return write(df, path, kind, name)

    monkeypatch.setattr(module, "append_part", once)


# Corrected deliveries -------------------------------------------------------------------

def made_up_pairs(rng, day, count=40):
    return [(day, f"{rng.choice((1, 1, 1, 2, -3))}\t{rng.randint(-9, 9) * 10**18}") for _ in range(count)]


def summary_of(rows):
    groups = {}
    for _, line in rows:
        k, v = map(int, line.split("\t"))
        groups.setdefault(k, []).append(v)
    return sorted((k, len(vs), min(vs), max(vs), sum(vs)) for k, vs in groups.items())


def test_the_last_delivery_of_each_day_counts(spark, scratch, monkeypatch):
    rng = random.Random(7)
    store, lines = os.path.join(scratch, "store"), lambda rows: spark.createDataFrame(rows, LINES)
    current = lambda: normalized(corrections.current_summary(spark, store).collect())
    assert current() == []
    held = {day: made_up_pairs(rng, day) for day in DAYS}
    for day in reversed(DAYS):
        assert corrections.deliver_pairs(lines(held[day]), store, f"raw {day:%d}")
    everything = lambda: summary_of([row for rows in held.values() for row in rows])
    assert current() == everything()
    assert not corrections.deliver_pairs(lines(held[DAYS[0]]), store, "raw 01")

    # The corrected days lose the rows that held a minimum or maximum.
    for day in DAYS[1:3]:
        held[day] = sorted(held[day], key=lambda row: int(row[1].split("\t")[1]))[5:-5]
    fixed = lines(held[DAYS[1]] + held[DAYS[2]])
    before = current()
    stop_before(monkeypatch, corrections, "delivery")
    with pytest.raises(Stopped):
        corrections.deliver_pairs(fixed, store, "fixed")
    assert current() == before
    assert corrections.deliver_pairs(fixed, store, "fixed") and not corrections.deliver_pairs(fixed, store, "fixed")
    assert current() == everything() != before

    # "7 7" is a made-up malformed line for the test.
    with pytest.raises(Exception, match="malformed pair line"):
        corrections.deliver_pairs(lines([(DAYS[0], "7 7")]), store, "broken")
    assert current() == everything()

    held[DAYS[3]] = []
    assert corrections.deliver_pairs(lines([]), store, "emptied", days=[DAYS[3].date()])
    assert current() == everything()
    assert corrections.deliver_pairs(lines([]), store, "nothing") and not corrections.deliver_pairs(lines([]), store, "nothing")
    assert current() == everything()


# Published changes ----------------------------------------------------------------------

def changes_of(rows):
    counts, out = Counter(), []
    for day in sorted({landed.date() for landed, _ in rows}):
        new = Counter(word for landed, line in rows if landed.date() == day for word in line.split(" "))
        out += [(day, word, counts[word], counts[word] + n) for word, n in new.items()]
        counts += new
    return sorted(out), sorted(counts.items())


def test_changes_lead_from_day_to_day(spark, scratch, monkeypatch):
    rng = random.Random(5)
    rows = [(day, " ".join(rng.choices("abcdefgh", k=5))) for day in DAYS for _ in range(20)]
    rows += [(DAYS[3], "once")]
    store, lines = os.path.join(scratch, "store"), lambda days: spark.createDataFrame([r for r in rows if r[0] in days], LINES)
    result = lambda: (normalized(changes.read_changes(spark, store).collect()), normalized(changes.current_counts(spark, store).collect()))
    assert result() == ([], [])
    assert changes.apply_new_days(lines(DAYS[:2]), store, parts=5) == 2
    assert result() == changes_of([r for r in rows if r[0] in DAYS[:2]])
    for kind in ("changes", "run"):
        stop_before(monkeypatch, changes, kind)
        with pytest.raises(Stopped):
            changes.apply_new_days(lines(DAYS[:3]), store)
        assert result() == changes_of([r for r in rows if r[0] in DAYS[:2]])
    assert changes.apply_new_days(lines(DAYS), store, parts=9) == 2
    assert changes.apply_new_days(lines(DAYS), store) == 0
    assert result() == changes_of(rows)
    with pytest.raises(ValueError, match="comes before"):
        changes.apply_new_days(spark.createDataFrame([(dt.datetime(2026, 3, 4), "late")], LINES), store)


def test_a_day_rewrites_only_the_parts_of_its_words(spark, scratch):
    store = os.path.join(scratch, "store")
    changes.apply_new_days(spark.createDataFrame([(DAYS[0], " ".join(map(str, range(200))))], LINES), store)
    changes.apply_new_days(spark.createDataFrame([(DAYS[1], "1 2 1")], LINES), store)
    written = Counter(r["number"] for r in changes.runs(spark, store).where("part IS NOT NULL").collect())
    assert written[1] > 50 and written[2] <= 2
    assert dict(normalized(changes.current_counts(spark, store).collect())) == {str(i): {1: 3, 2: 2}.get(i, 1) for i in range(200)}


# Appending streams ----------------------------------------------------------------------

def land(spark, folder, name, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_different_bad_lines_of_one_place_are_all_reported(spark, scratch, order):
    # "x" and "y" are made-up malformed lines for the test.
    rows = [("/landing/inbox/ints/a", 0, line, DAYS[0], None) for line in ("x", "y")]
    for file, turn in enumerate((*order, *order)):
        land(spark, f"{scratch}/in", str(file), [rows[turn]])
        run(stream.start_inbox_validation(read_line_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt", trigger=RUN_ONCE, state_partitions=2))
    found = sorted(r["line"] for r in stream.read_quarantine(spark, f"{scratch}/out").collect())
    assert found == ["x", "y"]


def test_a_second_checkpoint_cannot_append_to_an_output(spark, scratch):
    start = lambda ckpt: stream.start_distinct_pairs(read_line_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/{ckpt}", trigger=RUN_ONCE, state_partitions=2)
    land(spark, f"{scratch}/in", "a", [("/p/a", 0, "1\t2", DAYS[0], None)])
    run(start("first"))
    land(spark, f"{scratch}/in", "b", [("/p/b", 0, "5\t6", DAYS[0], None)])
    with pytest.raises(ValueError, match="is written by the stream with checkpoint"):
        start("second")
    run(start("first"))
    assert normalized(stream.read_distinct_pairs(spark, f"{scratch}/out").collect()) == [(1, 2), (5, 6)]


def test_hours_are_given_once_when_complete(spark, scratch):
    hour = lambda n: dt.datetime(2026, 3, 1) + dt.timedelta(hours=n)
    files = [
        [(0.2, None, "a b a"), (0.5, 0.1, "b  c")],
        [(3, 2.9, "a"), (20, 0.3, "a"), (23.9, None, "x")],
        [(24.9, 0.95, "late? no"), (24.99, 0.5, "late")],  # 23.95 and 24.49 hours after being written
        [(25, None, "now hour 0 is complete")],
        [(47, 22, "late"), (60, None, "   ")],
    ]
    counts = lambda: sorted((r["hour"], r["word"], r["cnt"]) for r in hourly.read_hourly_word_count(spark, f"{scratch}/out").collect())
    seen = []
    for number, rows in enumerate(files):
        land(spark, f"{scratch}/in", str(number), [(f"/t/{number}", i, line, hour(a), None if w is None else hour(w)) for i, (a, w, line) in enumerate(rows)])
        lines = read_line_stream(spark, f"{scratch}/in", 1)
        run(hourly.start_hourly_word_count(lines, f"{scratch}/out", f"{scratch}/ckpt", trigger=RUN_ONCE, state_partitions=2))
        run(hourly.start_late_lines(lines, f"{scratch}/late", f"{scratch}/late-ckpt", trigger=RUN_ONCE))
        seen.append(counts() if number else [])
        last = max(a for past in files[: number + 1] for a, _, _ in past)
        expected = Counter()
        for a, w, line in (row for past in files[: number + 1] for row in past):
            at = a if w is None else w
            if a - at <= 24 and int(at) + 25 <= last:
                expected.update((hour(int(at)), word) for word in (line.split(" ") if line.strip(" ") else []))
        assert seen[-1] == sorted((h, word, n) for (h, word), n in expected.items())
    assert seen[2] == [] and seen[3] and len(seen[4]) > len(seen[3])
    assert sorted(r["line"] for r in spark.read.parquet(f"{scratch}/late").collect()) == ["late", "late"]
