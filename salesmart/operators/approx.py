"""Approximate aggregates with stated error bounds, and stratified sampling.

All of them are single-pass and keep a bounded summary per group or per
partition instead of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, rsd: float = 0.01,
                    name: str = "distinct_count") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group (relative std. error ``rsd``).

    Small groups are counted exactly by the sketch's sparse form.
    """
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, values whose rank is within ``n / accuracy`` of each quantile, plus the count n.

    Each group keeps a fixed-size quantile summary, merged across partitions.
    """
    q = F.percentile_approx(col, list(probs), accuracy).alias("_q")
    agg = df.where(F.col(col).isNotNull()).groupBy(*group).agg(q, F.count(F.lit(1)).alias("n"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items holding at least ``support`` of all rows, in one pass, with approximate counts.

    Spark's frequent-items sketch is off by at most 3.5 rows in as many as it
    tracks items, so it tracks enough to keep counts within ``error`` of all
    rows. NULLs count as rows but are not reported.
    """
    tracked = max(1000, math.ceil(4 / error))
    most = math.ceil(1 / support) + 2
    found = df.agg(F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    return found.select("_n", F.inline("_top")).where(
        F.col("item").isNotNull() & (F.col("count") >= F.lit(support) * F.col("_n"))
    ).select(F.col("item").alias(col), F.col("count").alias("approx_rows"))


def sample_per_group(df: DataFrame, group: Sequence[str], k: int, seed: int, unique: Column) -> DataFrame:
    """Up to ``k`` rows per group, drawn uniformly without replacement.

    Each row gets a pseudo-random key from the seed and its unique column;
    the ``k`` smallest keys per group win. The rank filter lets Spark keep
    only ``k`` rows per group in each task before the shuffle, so a huge group
    costs no more than a small one.
    """
    key = F.xxhash64(F.lit(seed), unique)
    w = Window.partitionBy(*group).orderBy(key, unique)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


# Sketches of 2 ** SKETCH_BITS registers: a relative standard error of under 1%.
SKETCH_BITS = 14


def daily_distinct(rows: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """One mergeable sketch of the distinct values per key and day: (*keys, ``day``, ``sketch``). NULLs do not count."""
    # A sketch passes over empty texts, so every value gets a first character.
    marked = F.concat(F.lit("="), F.col(value))
    return rows.where(F.col(value).isNotNull()).groupBy(*keys, day).agg(F.hll_sketch_agg(marked, SKETCH_BITS).alias("sketch"))


def distinct_in_periods(sketches: DataFrame, periods: DataFrame, keys: list[str], day: str, name: str) -> DataFrame:
    """Estimated distinct values of each key within each period, from the daily sketches alone.

    ``periods`` holds ``first_day`` and ``last_day``, both included. Keys without a value in a period are absent.
    """
    first, last = sketches.agg(F.min(day), F.max(day)).first()
    held = periods.distinct().withColumns({
        "lo": F.greatest("first_day", F.lit(first).cast("date")), "hi": F.least("last_day", F.lit(last).cast("date"))}).where("lo <= hi")
    days = held.select("first_day", "last_day", F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias(day))
    merged = sketches.join(days, day).groupBy(*keys, "first_day", "last_day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*keys, "first_day", "last_day", F.hll_sketch_estimate("sketch").alias(name))
