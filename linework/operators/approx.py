"""Sketch-based estimates: distinct counts, frequent items and percentiles.

Each is one aggregation whose per-group buffer has a fixed size, merged map-side before
the shuffle, so memory stays bounded whatever the data size or skew:

* distinct counts use HyperLogLog++ (``approx_count_distinct``), and per key the
  DataSketches HLL sketch, which is exact and small for keys with few values;
* frequent items use a frequent-items sketch (``approx_top_k``), whose count error is
  at most a small fraction of all items, set by the number of items it tracks;
* percentiles of values that doubles hold exactly (32-bit integers and smaller) use
  Greenwald-Khanna summaries (``percentile_approx``), whose rank error is at most
  ``n / accuracy``;
* percentiles and medians of 64-bit values use KLL sketches of longs, which return
  actual input values (a double-based summary would round values beyond 2^53). With
  ``k = 1000`` the rank error is about 0.3% of ``n`` at 99% confidence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard error of the distinct-count sketches: 1% keeps estimates well
# within a 5% bound (five standard errors).
DISTINCT_RSD = 0.01
# Per-key HLL sketch size: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14
# Percentile summaries keep the rank error below n / 1000.
PERCENTILE_ACCURACY = 1000
# KLL sketch size for 64-bit values: rank error about 0.3% of n at 99% confidence.
KLL_K = 1000


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated number of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str = "n_distinct_est",
                            lg_k: int = HLL_LG_K) -> DataFrame:
    """Per key: estimated number of distinct ``value``.

    Uses DataSketches HLL sketches, which keep small keys as short exact lists and
    grow to ``2^lg_k`` registers only for keys with many values, so millions of small
    keys cost little memory while a hot key gets the full accuracy.
    """
    sketch = F.hll_sketch_agg(value, lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_frequent_items(df: DataFrame, col: str, min_share: float = 0.003,
                          tracked: int = 20000, item_name: str = "word", count_name: str = "cnt_est") -> DataFrame:
    """Items whose estimated count is at least ``min_share`` of all rows, with estimates.

    One pass: the frequent-items sketch tracks ``tracked`` items and estimates each
    count within about ``3.5 / tracked`` of the total. With the defaults an item of
    share 0.5% or more is always reported, one below 0.1% never is, and every estimate
    is within 0.1% of the total. ``min_share`` must exceed the error of an estimate.
    """
    if min_share * tracked <= 3.5:
        raise ValueError(f"{tracked} tracked items can't tell a share of {min_share}")
    # So many items can reach the share, each estimate being too high by the error at most.
    max_items = min(tracked, math.ceil(1 / (min_share - 3.5 / tracked)))
    sketch = df.agg(
        F.expr(f"approx_top_k(`{col}`, {max_items}, {int(tracked)})").alias("_lw_top"),
        F.count(F.lit(1)).alias("_lw_n"),
    )
    items = sketch.select("_lw_n", F.explode("_lw_top").alias("_lw_it"))
    return items.where(F.col("_lw_it.count") >= F.lit(min_share) * F.col("_lw_n")).select(
        F.col("_lw_it.item").alias(item_name), F.col("_lw_it.count").cast("bigint").alias(count_name)
    )


def approx_percentiles(df: DataFrame, col: str, percents: Sequence[int] = tuple(range(101)),
                       accuracy: int = PERCENTILE_ACCURACY, p_name: str = "p", v_name: str = "v_est") -> DataFrame:
    """For each percent ``p``, an input value whose rank is close to ``p%`` of the rows.

    32-bit and smaller integers use a Greenwald-Khanna summary (rank error at most
    ``n / accuracy``); 64-bit values use a KLL sketch of longs, which returns real input
    values. No rows when there are no values.
    """
    ps = [int(p) for p in percents]
    fractions = F.array(*[F.lit(p / 100.0) for p in ps])
    if isinstance(df.schema[col].dataType, T.LongType):
        sketch = df.agg(F.kll_sketch_agg_bigint(col, KLL_K).alias("_lw_kll"), F.count(col).alias("_lw_n"))
        est = sketch.select(
            F.when(F.col("_lw_n") > 0, F.kll_sketch_get_quantile_bigint("_lw_kll", fractions)).alias("_lw_vs")
        )
    else:
        est = df.agg(F.percentile_approx(col, fractions, accuracy).alias("_lw_vs"))
    return est.where(F.col("_lw_vs").isNotNull()).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_lw_vs").alias("v"))).alias("_lw")
    ).select(F.col("_lw.p").cast("int").alias(p_name), F.col("_lw.v").alias(v_name))


def approx_median_per_key(df: DataFrame, key: str, value: str, k: int = KLL_K) -> DataFrame:
    """Per key: exact row count ``n`` and ``median_est``, a value of the key ranked near
    ``ceil(n / 2)``. The KLL sketch of each key is merged map-side, so a hot key is
    summarized in every task before the shuffle."""
    sketched = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), k).alias("_lw_kll"),
    )
    return sketched.select(
        key, "n", F.kll_sketch_get_quantile_bigint("_lw_kll", F.lit(0.5)).alias("median_est")
    )
