"""Words per hour in which the text was written, each hour given once, when it is complete.

A line's time is when its file was written, or when it landed if that is unknown (or a
write time that lies after the landing is given). Lines that land more than a day after
their time are late: they are left out of the counts and go to a table of their own. So
an hour is complete once anything lands a day after its end, and no line can change it any
more.

Spark forgets the state of an hour when its watermark passes the hour's end. A watermark
follows the times that it sees, but here the landings must move it, also those of late
lines. So each line puts a mark with its landing time beside its words; the marks move the
watermark and are dropped from the result. Files must be read in the order of their landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.functions.tokens import space_tokens
from linework.streaming.jobs import start_append

LATE_AFTER = "24 hours"


def line_time() -> Column:
    return F.least(F.coalesce("written", "landed"), F.col("landed"))


def is_late() -> Column:
    return F.col("landed") > line_time() + F.expr(f"INTERVAL {LATE_AFTER}")


def start_hourly_word_count(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                            name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append ``(hour, word, cnt)`` for each complete UTC hour; read with ``read_hourly_word_count``."""
    mark = F.array(F.struct(F.col("landed").alias("at"), F.lit(None).cast("string").alias("word")))
    words = F.transform(F.when(~is_late(), space_tokens("line")), lambda w: F.struct(line_time().alias("at"), w.alias("word")))
    rows = lines.select(F.explode(F.concat(mark, F.coalesce(words, F.slice(mark, 1, 0)))).alias("row")).select("row.at", "row.word")
    counts = rows.withWatermark("at", LATE_AFTER).groupBy(F.window("at", "1 hour"), "word").agg(F.count("word").alias("cnt"))
    # Marks have no word to count. A filter on the word itself would move below the watermark and take them from it.
    complete = counts.where("cnt > 0").select(F.col("window.start").alias("hour"), "word", "cnt")
    # Hours are forgotten once given, so the state stays small.
    return start_append(complete, output_path, checkpoint_path, trigger, name, state_partitions, growing_state=False)


def read_hourly_word_count(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("hour", "word", "cnt")


def start_late_lines(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Append the lines that the hourly counts leave out, as they landed."""
    return start_append(lines.where(is_late()), output_path, checkpoint_path, trigger, name)
