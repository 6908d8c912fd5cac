"""Writers of tab-separated text output.

Output lines are ``key TAB value`` (or the key alone) with no header, quoting or
escaping, each ended by LF. A sorted DataFrame is written range-partitioned: its part
files, concatenated in name order, are in sorted order. ``single_file=True`` writes one
part file; the sort still runs in parallel, and only the final copy is one task.

Modes follow Spark: ``errorifexists`` (the default) fails when the folder exists and
leaves it untouched; ``overwrite`` replaces it, but is refused when the folder holds any
file the DataFrame reads, since Spark deletes the target before reading its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import checkpoint_dir

ERROR_IF_EXISTS = "errorifexists"
OVERWRITE = "overwrite"


def qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """``path`` with its file system and in full, as Hadoop names it; ``encoded`` for names that Spark lists."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path)) if encoded else jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/")


def paths_overlap(target: str, other: str) -> bool:
    """True when ``other`` is ``target`` or lies below it, or the reverse; both are qualified paths."""
    a, b = target + "/", other + "/"
    return a.startswith(b) or b.startswith(a)


def guard_overwrite(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder that holds the DataFrame's own input files.

    Uses the file names Spark lists for the DataFrame (metadata only, no rows), once for
    each folder.
    """
    spark = df.sparkSession
    target = qualified(spark, path)
    for name in {f.rsplit("/", 1)[0]: f for f in df.inputFiles()}.values():
        file = qualified(spark, name, encoded=True)
        if paths_overlap(target, file):
            raise ValueError(f"refusing to overwrite {path}: it holds input file {file}")


def _field(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    return F.when(text.isNotNull(), text).otherwise(F.raise_error(F.lit("cannot write a NULL field")))


def format_fields(cols: Sequence[Column | str]) -> Column:
    """One text line of tab-separated fields; a NULL field fails the write."""
    return F.concat_ws("\t", *[_field(c) for c in cols]).alias("value")


def write_lines(df: DataFrame, path: str, cols: Sequence[Column | str], mode: str = ERROR_IF_EXISTS,
                single_file: bool = False, compression: str | None = None) -> None:
    """Write ``cols`` of every row as tab-separated text lines, in the row order of ``df``.

    ``compression`` names a codec of Spark's text writer (``gzip``, ``bzip2``, ``zstd``,
    ...); the reader decompresses such files by their extension.
    """
    if mode not in (ERROR_IF_EXISTS, OVERWRITE):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode == OVERWRITE:
        guard_overwrite(df, path)
    out = df.select(format_fields(cols))
    if single_file:
        # Cut the lineage after the parallel sort; the copy into one file keeps the order.
        checkpoint_dir(df.sparkSession)
        out = out.checkpoint(eager=True).coalesce(1)
    writer = out.write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_pairs(df: DataFrame, path: str, key: str, value: str, mode: str = ERROR_IF_EXISTS,
                single_file: bool = False, compression: str | None = None) -> None:
    """Write ``key TAB value`` lines."""
    write_lines(df, path, [key, value], mode=mode, single_file=single_file, compression=compression)


def write_keys(df: DataFrame, path: str, key: str, mode: str = ERROR_IF_EXISTS,
               single_file: bool = False, compression: str | None = None) -> None:
    """Write the key alone on each line, with no trailing tab."""
    write_lines(df, path, [key], mode=mode, single_file=single_file, compression=compression)


def write_overwrite(df: DataFrame, path: str, cols: Sequence[Column | str], single_file: bool = False) -> None:
    """Replace the previous output in ``path``; refused when ``path`` holds the input."""
    write_lines(df, path, cols, mode=OVERWRITE, single_file=single_file)


def write_error_if_exists(df: DataFrame, path: str, cols: Sequence[Column | str], single_file: bool = False) -> None:
    """Write to ``path``; fails, leaving it untouched, when it already exists."""
    write_lines(df, path, cols, mode=ERROR_IF_EXISTS, single_file=single_file)


def write_single_file(df: DataFrame, path: str, cols: Sequence[Column | str], mode: str = ERROR_IF_EXISTS) -> None:
    """Write one part file in the row order of ``df``."""
    write_lines(df, path, cols, mode=mode, single_file=True)
