"""Exact top-k search over vectors by histogram selection.

The queries go to all tasks in blocks of bounded size. Every task scores its vectors
against the block with matrix products and counts the scores of each query in a
histogram. The summed histograms show which bin holds the kth best score of each query;
the next round splits that bin, until few scores are left at or above it. A last pass
returns those, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.common import arrow_schema, record_batch, stored
from linework.session import work_path

BINS = 64
QUERY_BLOCK = 2_048
VECTOR_BLOCK = 2_048
#: Scores beyond this count as equal to it.
LIMIT = 1 << 62


def quantized(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with whole components ``floor(scale * x)``.

    Rows whose id or vector is null, or whose vector is empty or holds a null, NaN or
    infinite component, take no part.
    """
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    fine = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & fine).select(F.col(id_col).cast("bigint").alias("vec_id"), whole.alias("vector"))


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors, rows by rows."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:  # floating point is exact up to here, and fast
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -LIMIT, LIMIT).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of vectors of one length."""
    for batch in batches:
        ids, lists = batch.column("vec_id").to_numpy(), batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        flat, starts = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), VECTOR_BLOCK):
                some = rows[at : at + VECTOR_BLOCK]
                yield ids[some], flat[starts[some][:, None] + np.arange(size)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best scores of each query over ``vec_id, vector``.

    ``is_query`` picks the queries by their ``vec_id``. Only vectors of the query's length
    are compared, never those with its id. Queries with fewer candidates return them all.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = vectors.agg(F.max(norm)).first()[0] or 0.0
    path, number = work_path(spark, "top-k"), 0
    found = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], found).write.parquet(f"{path}/block={number}")
    rows = vectors.where(is_query).toLocalIterator()  # one partition at a time; blocks bound what is sent out
    while block := list(islice(rows, QUERY_BLOCK)):
        number += 1
        _search_block(vectors, block, k, longest).write.parquet(f"{path}/block={number}")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(found).parquet(path).select("query_id", best.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _search_block(vectors: DataFrame, block: list, k: int, longest: float) -> DataFrame:
    spark = vectors.sparkSession
    query_ids = np.array([r["vec_id"] for r in block], np.int64)
    by_size = {n: np.flatnonzero([len(r["vector"]) == n for r in block]) for n in {len(r["vector"]) for r in block}}
    matrices = {n: np.array([block[i]["vector"] for i in rows], np.int64) for n, rows in by_size.items()}
    sent = spark.sparkContext.broadcast((query_ids, by_size, matrices))  # QUERY_BLOCK vectors at most

    bound = np.array([min(float(np.linalg.norm(np.array(r["vector"], float))) * longest * 1.001 + 2, LIMIT) for r in block])
    low = -np.ceil(bound).astype(np.int64)
    width = np.maximum(1, -2 * (low // BINS))
    end = low + BINS * width  # the bins may reach past it, but count only scores below
    above = np.zeros(len(block), np.int64)  # scores from ``end`` on
    open_ = np.ones(len(block), bool)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Query numbers, vector ids, scores and whether they count."""
        ids, rows, parts = sent.value
        for names, matrix in _blocks(batches):
            if (q := rows.get(matrix.shape[1])) is not None:
                yield q, names, scores(parts[matrix.shape[1]], matrix), ids[q][:, None] != names[None, :]

    histogram_schema = arrow_schema(spark, "query int, bins array<bigint>")
    while open_.any():
        at, step, stop, wanted = low.copy(), width.copy(), end.copy(), open_.copy()

        def count(batches: Iterator[pa.RecordBatch], at=at, step=step, stop=stop, wanted=wanted) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(at), BINS), np.int64)
            for q, _, s, counts in scored(batches):
                keep = wanted[q]
                q, s, counts = q[keep], s[keep], counts[keep]
                bins = (s - at[q][:, None]) // step[q][:, None]
                counts &= (bins >= 0) & (bins < BINS) & (s < stop[q][:, None])
                rows = np.broadcast_to(np.arange(len(q))[:, None], s.shape)
                total[q] += np.bincount((rows * BINS + bins)[counts], minlength=len(q) * BINS).reshape(-1, BINS)
            seen = np.flatnonzero(total.any(axis=1))
            yield record_batch({"query": seen, "bins": total[seen].tolist()}, histogram_schema)

        counted = vectors.mapInArrow(count, "query int, bins array<bigint>").groupBy("query")
        sums = counted.agg(*(F.sum(F.col("bins")[i]).alias(f"b{i}") for i in range(BINS))).collect()  # a row per query of the block
        seen = np.zeros((len(block), BINS), np.int64)
        for row in sums:
            seen[row["query"]] = row[1:]
        from_top = above[:, None] + np.cumsum(seen[:, ::-1], axis=1)[:, ::-1]  # scores in this bin or higher
        for i in np.flatnonzero(open_):
            reach = np.flatnonzero(from_top[i] >= k)
            if not len(reach):  # fewer than k candidates: all of them
                open_[i] = False
                continue
            b = reach[-1]
            low[i] += b * width[i]
            if width[i] == 1 or from_top[i, b] <= 4 * k:
                open_[i] = False
            else:
                above[i] = from_top[i, b] - seen[i, b]
                end[i] = min(end[i], low[i] + width[i])
                width[i] = -(-width[i] // BINS)

    result = arrow_schema(spark, "query_id bigint, vec_id bigint, score bigint")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for q, names, s, counts in scored(batches):
            hit = counts & (s >= low[q][:, None])
            for i in np.flatnonzero(hit.any(axis=1)):
                old = best.get(q[i], (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                ids, values = np.concatenate([old[0], names[hit[i]]]), np.concatenate([old[1], s[i][hit[i]]])
                first = np.lexsort((ids, -values))[:k]  # of equal scores, a task needs its smallest ids only
                best[q[i]] = ids[first], values[first]
        for i, (ids, values) in best.items():
            yield record_batch({"query_id": np.full(len(ids), sent.value[0][i]), "vec_id": ids, "score": values}, result)

    return vectors.mapInArrow(pick, "query_id bigint, vec_id bigint, score bigint")
