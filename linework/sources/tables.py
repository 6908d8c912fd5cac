"""Typed columnar tables: writing, idempotent appends and small ledgers.

Tables are Parquet folders. A Spark write commits its files only when the whole job
succeeds, so a job that fails (for example on a malformed line) writes nothing. Tables
that grow by appends keep one committed folder per append.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def committed_parts(spark: SparkSession, table_path: str, prefix: str, name: str = "*") -> list[str]:
    """Folders ``<table_path>/<prefix>-<name>`` whose write committed (hold ``_SUCCESS``)."""
    pattern = f"{table_path.rstrip('/')}/{prefix}-{name}/_SUCCESS"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().toString() for status in (fs.globStatus(jvm_path) or []))


def append_part(df: DataFrame, table_path: str, prefix: str, name: str | None = None) -> str:
    """Write ``df`` as a new folder ``<table_path>/<prefix>-<name>`` and return it.

    Each append is its own Spark write, which commits whole or not at all; readers take
    committed folders only, so a failed append is invisible and nothing is overwritten.
    """
    folder = f"{table_path.rstrip('/')}/{prefix}-{name or uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_parts(spark: SparkSession, table_path: str, prefix: str) -> DataFrame | None:
    """The committed folders of a table built by ``append_part``, or None when empty."""
    folders = committed_parts(spark, table_path, prefix)
    return spark.read.parquet(*folders) if folders else None


LOAD = "load"


def append_new_files(df: DataFrame, path: str, file_col: str = "src") -> None:
    """Append the rows of ``df`` whose file is not yet in the table at ``path``.

    Loads are by whole files: a file whose rows are already in the table is skipped, so
    running the same load again adds no row twice. Each load is a new committed folder
    (see ``append_part``), so a load that fails half-way leaves no file partly loaded.
    Only the file column of the existing table is read, reduced to distinct names
    before the anti join.
    """
    existing = read_parts(df.sparkSession, path, LOAD)
    new_rows = df
    if existing is not None:
        new_rows = df.join(existing.select(file_col).distinct(), file_col, "left_anti")
    append_part(new_rows, path, LOAD)


def read_loaded(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table filled by ``append_new_files``."""
    return read_parts(spark, path, LOAD)
