"""Samples to learn from, of a size that does not grow with the table or its number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, size: int, by: str) -> DataFrame:
    """About ``size`` distinct rows of every value of ``by``, those with the smallest hashes, or all if there are fewer.

    Only rows of the sample are shuffled. Repeated rows count once. The values
    of ``by`` must be few, as their counts are sent to every task; rows in which
    it is NULL are left out.
    """
    number = F.xxhash64(*rows.columns)
    counts = rows.groupBy(F.col(by).alias("_by")).agg(F.approx_count_distinct(number, 0.02).alias("_count"))
    place = F.shiftrightunsigned(number, 1) / F.lit(2.0**63)
    chosen = rows.join(F.broadcast(counts), F.col(by) == F.col("_by")).where(place * F.col("_count") <= size)
    return chosen.select(rows.columns).distinct()
