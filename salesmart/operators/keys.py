"""Deterministic surrogate keys and row ids.

Both generators give the same numbers whatever the partitioning or the order
of the input, and neither sorts the whole input in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row ids are delivery_seq * 2**32 + ordinal, so a delivery holds at most 2**32 rows.
ORDINAL_BITS = 32


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Column,
    name: str,
    start: int = 1,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total order ``order``.

    ``bucket`` must never decrease along the order: a truncation of a leading
    timestamp, or a prefix of a leading string. Rows are numbered within each
    bucket in parallel, then shifted by the sizes of all earlier buckets. The
    size table has one row per bucket, so it is bounded by the bucket function
    (hours in the calendar span, or string prefixes) and is broadcast.
    ``order`` must be total (end it with a unique column) for the numbers to be
    reproducible.
    """
    order_cols = _cols(order)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        F.col("_bucket").alias("_ob"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    numbered = tagged.withColumn("_local", local)
    joined = numbered.join(
        F.broadcast(offsets), numbered["_bucket"].eqNullSafe(offsets["_ob"]), "inner"
    )
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long")
    ).drop("_bucket", "_ob", "_offset", "_local")


def string_prefix_bucket(col: Column | str, length: int = 2) -> Column:
    """A bucket for :func:`ordered_ids` ordered by a string: its first characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, length)


def delivery_row_ids(df: DataFrame, seq_col: str, content: Sequence[str], name: str = "id") -> DataFrame:
    """Give every row of a delivery a 64-bit id: ``seq * 2**32 + ordinal``.

    ``seq_col`` holds the position of the delivery's file name in the delivery
    log, so ids of one delivery never depend on other deliveries' rows. The
    ordinal numbers the delivery's rows in the order of their content; identical
    rows are interchangeable, so the ids do not depend on partitioning. Rows that
    share the first content column are numbered together, in parallel for
    all of them, and shifted by the number of rows that come before.

    The table is shuffled once, by the first content column, and comes back
    partitioned so. The shifts travel along as one extra row for each delivery
    and value, which spares a join.
    """
    lead, rest = content[0], content[1:]
    sizes = df.groupBy(seq_col, lead).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(seq_col).orderBy(F.col(lead).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(seq_col, lead, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    shifted = df.withColumn("_shift", F.lit(None).cast("long")).unionByName(shifts, allowMissingColumns=True).repartition(lead)
    # The extra row comes first, so the rows after it count from 2.
    group = Window.partitionBy(lead, seq_col).orderBy(
        F.col("_shift").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest])
    first = F.first("_shift").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordinal = F.col("_first") + F.col("_place") - F.lit(2)
    row_id = F.when(
        ordinal >= F.lit(1 << ORDINAL_BITS), F.raise_error(F.lit("a delivery holds more than 2**32 rows"))
    ).otherwise(F.col(seq_col).cast("long") * F.lit(1 << ORDINAL_BITS) + ordinal)
    numbered = shifted.withColumns({"_first": first, "_place": F.row_number().over(group)}).where(F.col("_shift").isNull())
    return numbered.withColumn(name, row_id.cast("long")).drop("_shift", "_first", "_place")
