"""Readers of text lines: folders of text files and tables of line records.

A line table has one row per line of one landed file:

    src STRING       path of the file
    offset BIGINT    byte offset of the line in its file
    line STRING      the text of the line, without its terminator
    landed TIMESTAMP when the file arrived
    written TIMESTAMP when the file was written at its source, NULL when unknown
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed", T.TimestampType()),
        T.StructField("written", T.TimestampType()),
    ]
)


def read_lines(spark: SparkSession, paths: str | Iterable[str], with_source: bool = False) -> DataFrame:
    """One row per line of every text file below ``paths``, as column ``line``.

    Spark's text source ends lines at LF, CRLF or a lone CR, drops a leading byte-order
    mark, decompresses files by their extension (``.gz`` and others) and skips files and
    folders whose names start with ``_`` or ``.``. Folders are read recursively. With
    ``with_source`` a ``src`` column holds the path of each line's file.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("recursiveFileLookup", "true").text(path_list)
    if with_source:
        return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("src"))
    return df.select(F.col("value").alias("line"))


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of table ``name``: ``<tables_dir>/<name>.parquet`` when present, else the
    folder ``<tables_dir>/<name>``."""
    from linework.sources.tables import table_exists

    with_suffix = os.path.join(tables_dir, f"{name}.parquet")
    return with_suffix if table_exists(spark, with_suffix) else os.path.join(tables_dir, name)


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The line table ``name`` stored as Parquet in ``tables_dir``."""
    return spark.read.parquet(table_path(spark, tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(table_path(spark, tables_dir, name))


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line records from Parquet files landing anywhere below ``path``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(src, line)`` from text files landing anywhere below ``path``.

    Lines are read as by ``read_lines``; ``src`` is the path of each line's file.
    Use it with the streaming jobs that need only the line text.
    """
    reader = spark.readStream.option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("src"), F.col("value").alias("line"))
