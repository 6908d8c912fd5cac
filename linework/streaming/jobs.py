"""Streaming versions of the aggregates, kept up to date while new files land.

Input is a stream of line records (``linework.sources.lines.read_line_stream``) or of
lines of landing text files (``read_text_stream``).
Progress and aggregation state live in the checkpoint folder, so a stopped query
restarts where it stopped: no row is lost or counted twice.

Output tables:

* Counts, sums, minimums and maximums per key need no state: each micro-batch adds the
  aggregates of its own rows, as parts of the totals, to a log, and reading the table puts
  the parts of each key together (``read_change_log``). So a batch costs the same however
  many keys there were before.
* Other running aggregates run in ``update`` mode: each micro-batch adds its changed rows,
  and the current table is the latest row of each key. So do logs that were begun this way.
* Each batch's rows go to a new folder ``<output>/batch-<n>-<tag>``. Only folders
  whose write committed are read, and a batch replayed after a restart finds its
  committed folder and is skipped, so the log stays exactly-once. Nothing is ever
  overwritten or deleted.
* The running top words keep one small snapshot per batch: the new top list is the
  top of the previous list together with the words changed in the batch, since counts
  only grow.
* ``compact_change_log`` writes the current table as a snapshot folder; readers then
  read that snapshot and the batches after it, so reading stays cheap on long runs.
* Append-only results (first-seen pairs, quarantined lines) use Spark's file sink,
  whose own log makes each row appear once.

Where state grows with the number of keys, it is kept in RocksDB, on the
executors' disks, and each batch saves only what it changed. A session that names a state
store of its own (``spark.sql.streaming.stateStore.providerClass``) keeps it, and so does a
query whose checkpoint was begun with another one. The ``state_partitions`` argument of the ``start_*`` functions sets how many partitions the
state is split into; it is fixed when a query first starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.functions.tokens import space_tokens
from linework.operators.aggregate import exact_sum, key_summary
from linework.operators.inbox import line_is_valid, line_kind
from linework.operators.order import by_frequency, top_ranked
from linework.operators.parse import parse_counts, parse_longs, parse_pairs
from linework.sources.tables import append_part, committed_parts, read_parts
from linework.sources.text_sink import qualified

BATCH = "batch_id"
PART = "part_of_batch"  # instead of the batch's number where rows are parts of totals
BATCH_PREFIX = "batch"
SNAPSHOT_PREFIX = "snapshot"
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


def _committed_batches(spark: SparkSession, path: str, batch_id: int | None = None) -> dict[int, str]:
    """Committed batch folders below ``path``: batch id to folder (one per batch)."""
    name = "*" if batch_id is None else f"{batch_id:012d}-*"
    found: dict[int, str] = {}
    for folder in committed_parts(spark, path, BATCH_PREFIX, name):
        number = int(folder.rstrip("/").rsplit("/", 1)[-1].split("-")[1])
        found.setdefault(number, folder)
    return found


def write_batch(batch: DataFrame, path: str, batch_id: int, number: str = BATCH) -> None:
    """Write one micro-batch's rows, with the batch's number in the column ``number``, to a new folder, once.

    A batch that already has a committed folder (written before a restart) runs again
    without being written. An unfinished earlier attempt is never read, so it needs no cleanup.
    """
    if _committed_batches(batch.sparkSession, path, batch_id):
        # Spark needs the batch to run, as that also commits its state.
        batch.write.format("noop").mode("overwrite").save()
        return
    rows = batch.withColumn(number, F.lit(batch_id).cast("bigint"))
    append_part(rows, path, BATCH_PREFIX, f"{batch_id:012d}-{uuid.uuid4().hex[:12]}")


class ChangeLogWriter:
    """``foreachBatch`` function that appends each batch's changed rows to a change log."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)


class PartWriter:
    """``foreachBatch`` function that appends the aggregates of each batch's own rows to a log."""

    def __init__(self, path: str, aggregate: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.aggregate = aggregate

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(self.aggregate(batch), self.path, batch_id, PART)


def _committed_snapshots(spark: SparkSession, path: str) -> dict[int, str]:
    found: dict[int, str] = {}
    for folder in committed_parts(spark, path, SNAPSHOT_PREFIX):
        number = int(folder.rstrip("/").rsplit("/", 1)[-1].split("-")[1])
        found.setdefault(number, folder)
    return found


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Committed rows of a change log (optionally of batches before ``before``).

    When the log was compacted, the latest usable snapshot stands for every batch up
    to its own, and only later batches are read next to it.
    """
    def usable(n: int) -> bool:
        return before is None or n < before

    snapshots = {n: f for n, f in _committed_snapshots(spark, path).items() if usable(n)}
    start = max(snapshots) if snapshots else -1
    chosen = [snapshots[start]] if snapshots else []
    chosen += [f for n, f in sorted(_committed_batches(spark, path).items()) if n > start and usable(n)]
    return spark.read.parquet(*chosen) if chosen else None


def _batch_column(log: DataFrame) -> str:
    return PART if PART in log.columns else BATCH


def _totals(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The parts of each key put together, with the number of the last batch that had one."""
    together = {"min_v": F.min, "max_v": F.max, PART: F.max}
    values = [f for f in log.schema if f.name not in keys]
    return log.groupBy(*keys).agg(*[together.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in values])


def _current_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current row of each key, with the number of the last batch that changed it."""
    if PART in log.columns:
        return _totals(log, keys)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    if not keys:
        last = log.select(F.max(BATCH)).scalar()
        return log.where(F.col(BATCH) == last)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_lw_last"))
    return latest.select(*keys, *[F.col(f"_lw_last.{c}").alias(c) for c in (*values, BATCH)])


def read_change_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: the latest row of each key, or the total of its parts.

    With no keys the log holds one row per batch and the latest one is returned.
    """
    log = read_log(spark, path)
    if log is None:
        raise FileNotFoundError(f"no committed batch in {path}")
    return _current_rows(log, keys).drop(_batch_column(log))


def compact_change_log(spark: SparkSession, path: str, keys: Sequence[str]) -> str | None:
    """Write the current table of a change log as a snapshot, so readers skip older batches.

    The snapshot is a new committed folder named after the last batch it covers; older
    folders are left in place (they are no longer read and can be removed by whoever
    owns the storage). Returns the snapshot folder, or None when there is nothing new.
    Safe to run while the stream runs: batches committed later are read next to it.
    """
    log = read_log(spark, path)
    if log is None:
        return None
    number = _batch_column(log)
    last = log.select(F.max(number)).collect()[0][0]
    if last in _committed_snapshots(spark, path):
        return None
    current = _current_rows(log.where(F.col(number) <= last), keys)
    return append_part(current, path, SNAPSHOT_PREFIX, f"{last:012d}-{uuid.uuid4().hex[:12]}")


def claim_output(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Record which checkpoint writes to ``path``; refuse another one.

    Batches are numbered by their checkpoint, so a second one would take its new batches
    for written ones.
    """
    owner = qualified(spark, checkpoint)
    found = read_parts(spark, path, "owner")
    if found is None:
        append_part(spark.createDataFrame([(owner,)], "checkpoint STRING"), path, "owner")
    elif (known := found.first()["checkpoint"]) != owner:
        raise ValueError(f"{path} is written by the stream with checkpoint {known}; start that one, or choose a new output folder")


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # would look up each key once more
}


def _start(writer, spark: SparkSession, state_partitions: int | None, path: str | None = None,
           growing_state: bool = True) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets how many partitions its state has.

    A streaming query fixes its number of state partitions when it first starts (later
    restarts keep it), from the session's shuffle partitions at ``start()``, and its state
    store likewise. These settings are changed only around ``start()`` and restored right after.
    Without ``growing_state`` the session's own store is used, which is in memory by default.
    """
    settings = dict(ROCKSDB) if growing_state and not spark.conf.get(STATE_STORE, None) else {}
    if state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start(path) if path else writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start_log(rows: DataFrame, mode: str, batch_writer: Callable[[DataFrame, int], None], output_path: str, checkpoint_path: str,
               trigger: dict | None, name: str | None, state_partitions: int | None = None) -> StreamingQuery:
    claim_output(rows.sparkSession, output_path, checkpoint_path)
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(batch_writer)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return _start(writer, rows.sparkSession, state_partitions)


def _start_update(agg: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None,
                  name: str | None, state_partitions: int | None = None) -> StreamingQuery:
    return _start_log(agg, "update", ChangeLogWriter(output_path), output_path, checkpoint_path, trigger, name, state_partitions)


def _start_totals(rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame], output_path: str, checkpoint_path: str,
                  trigger: dict | None, name: str | None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep totals per key as a log of parts; a log begun with the totals in the stream's state goes on with them."""
    log = read_log(rows.sparkSession, output_path)
    if log is not None and PART not in log.columns:
        return _start_update(aggregate(rows), output_path, checkpoint_path, trigger, name, state_partitions)
    return _start_log(rows, "append", PartWriter(output_path, aggregate), output_path, checkpoint_path, trigger, name, state_partitions)


def start_append(rows: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None,
                 name: str | None, state_partitions: int | None = None, growing_state: bool = True) -> StreamingQuery:
    """Start a query that appends its rows to a Parquet table, each once.

    The claim lies in a folder that readers of the table pass over.
    """
    claim_output(rows.sparkSession, f"{output_path.rstrip('/')}/_claim", checkpoint_path)
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return _start(writer, rows.sparkSession, state_partitions, output_path, growing_state)


def stream_tokens(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(space_tokens("line")).alias("word"))


def word_totals(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                     name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running ``(word, cnt)`` over every delivered row; read with ``read_word_count``."""
    return _start_totals(stream_tokens(lines), word_totals, output_path, checkpoint_path, trigger, name, state_partitions)


def read_word_count(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, ["word"])


def start_group_min(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                    name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running ``(k, min_v)``; a malformed pair line stops the stream with an error."""
    mins = lambda pairs: pairs.groupBy("k").agg(F.min("v").alias("min_v"))
    return _start_totals(parse_pairs(lines), mins, output_path, checkpoint_path, trigger, name, state_partitions)


def read_group_min(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, ["k"])


def start_global_max(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                     name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running ``max_v`` of all 64-bit values."""
    top = parse_longs(lines).agg(F.max("v").alias("max_v"))
    return _start_update(top, output_path, checkpoint_path, trigger, name, state_partitions)


def read_global_max(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, [])


def start_sum_by_key(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                     name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running ``(k, n, sum_v)`` with exact DECIMAL(38,0) sums."""
    sums = lambda pairs: pairs.groupBy("k").agg(F.count(F.lit(1)).alias("n"), exact_sum("v").alias("sum_v"))
    return _start_totals(parse_pairs(lines), sums, output_path, checkpoint_path, trigger, name, state_partitions)


def read_sum_by_key(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, ["k"])


def start_key_summary(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                      name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running ``(k, n, min_v, max_v, sum_v)``; a malformed pair line stops the stream with an error."""
    summary = lambda pairs: key_summary(pairs, "k", "v")
    return _start_totals(parse_pairs(lines), summary, output_path, checkpoint_path, trigger, name, state_partitions)


def read_key_summary(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, ["k"])


def start_merge_word_counts(lines: DataFrame, output_path: str, checkpoint_path: str,
                            trigger: dict | None = None, name: str | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Running totals ``(word, cnt)`` of partial ``word TAB count`` lines."""
    totals = lambda counts: counts.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return _start_totals(parse_counts(lines), totals, output_path, checkpoint_path, trigger, name, state_partitions)


def read_merge_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, ["word"])


def start_distinct_pairs(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                         name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append each ``(k, v)`` the first time it is seen; the seen pairs live in the state."""
    first_seen = parse_pairs(lines).dropDuplicates(["k", "v"])
    return start_append(first_seen, output_path, checkpoint_path, trigger, name, state_partitions)


def read_distinct_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("k", "v")


def start_inbox_validation(lines: DataFrame, output_path: str, checkpoint_path: str,
                           trigger: dict | None = None, name: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Append each malformed uploaded line to a quarantine table, once however often its file is loaded."""
    kind = line_kind("src")
    bad = (
        lines.select("src", "offset", "line", kind.alias("kind"))
        .where(~line_is_valid(F.col("kind"), F.col("line")))
        .dropDuplicates(["src", "offset", "line"])
        .select("src", "offset", "kind", "line")
    )
    return start_append(bad, output_path, checkpoint_path, trigger, name, state_partitions)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("src", "offset", "kind", "line")


class TopWordsWriter:
    """``foreachBatch`` function keeping a snapshot of the top words after each batch."""

    def __init__(self, path: str, k: int):
        self.path = path
        self.k = k

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = None
        if earlier := _committed_batches(spark, self.path, batch_id - 1):
            previous = spark.read.parquet(earlier[batch_id - 1]).select("word", "cnt")
        elif batch_id:
            raise FileNotFoundError(f"the top words of batch {batch_id - 1} are missing in {self.path}")
        candidates = changed.select("word", "cnt")
        if previous is not None:
            candidates = candidates.unionByName(previous).groupBy("word").agg(F.max("cnt").alias("cnt"))
        top = top_ranked(candidates, by_frequency(), self.k).select("rank", "word", "cnt")
        write_batch(top, self.path, batch_id)


def start_top_words(lines: DataFrame, output_path: str, checkpoint_path: str, k: int = 100,
                    trigger: dict | None = None, name: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Running ``(rank, word, cnt)`` of the ``k`` most frequent words."""
    counts = word_totals(stream_tokens(lines))
    claim_output(counts.sparkSession, output_path, checkpoint_path)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(TopWordsWriter(output_path, k))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return _start(writer, counts.sparkSession, state_partitions)


def read_top_words(spark: SparkSession, output_path: str) -> DataFrame:
    return read_change_log(spark, output_path, []).select("rank", "word", "cnt")
