"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linework.session import work_path

#: White space that separates words: space and U+0009 to U+000D. ``bytes.split()`` splits at the same bytes.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    The plan that follows starts from files that all executors can read, so the work
    before it runs once and survives lost executors.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_batch(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Iterator[dict[str, list]]]],
              schema: str) -> DataFrame:
    """Apply a function of record batches to ``df``; ``make`` runs once per task.

    The function yields columns by name; they are cast to ``schema``.
    """
    target = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for columns in work(batch):
                yield record_batch(columns, target)

    return df.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: dict[str, list], target: pa.Schema) -> pa.RecordBatch:
    """Columns by name (lists, numpy or Arrow arrays) as a record batch of ``target``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, type=f.type, from_pandas=False) for f in target],
        schema=target,
    )


def texts(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, one value at a time; null counts as empty."""
    for value in batch.column(name).cast(pa.binary()):
        yield value.as_py() or b""


def sent_if_small(df: DataFrame, most: int = 200_000) -> DataFrame:
    """``df`` marked to be sent to all tasks if it has at most ``most`` narrow rows; else Spark deals both sides of a join."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def pieces(texts: pa.BinaryArray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """The longest runs of ``inside`` bytes in the texts: the text that each is from, its place in all texts put together, and the run."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kept = inside[raw]
    first, last = kept.copy(), kept.copy()
    first[1:] &= ~kept[:-1]
    last[:-1] &= ~kept[1:]
    whole = bounds[:-1] < bounds[1:]  # no run goes on from one text to the next
    first[bounds[:-1][whole]] = kept[bounds[:-1][whole]]
    last[bounds[1:][whole] - 1] = kept[bounds[1:][whole] - 1]
    found = np.flatnonzero(first)
    ends = np.zeros(len(found) + 1, np.int32)
    np.cumsum(np.flatnonzero(last) - found + 1, out=ends[1:])
    runs = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(raw[kept])])
    return (np.searchsorted(bounds, found, "right") - 1).astype(np.int32), found, runs


def coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the different values by number."""
    codes = values.dictionary_encode()
    return codes.indices.to_numpy(zero_copy_only=False).astype(np.int64), codes.dictionary


def spread(sizes: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """The places of all list entries of the ``taken`` rows, for lists of these ``sizes`` that lie end to end."""
    many = sizes[taken]
    return np.arange(many.sum()) + np.repeat((np.cumsum(sizes) - sizes)[taken] - (np.cumsum(many) - many), many)
