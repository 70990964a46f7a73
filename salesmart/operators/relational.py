"""Joins, deduplication and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir, scratch_dir

# Largest dimension that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table by checkpointing it to the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that grows with the data to a fresh shared folder, and return it as stored."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Cache ``df`` and mark it for broadcast only if it has at most ``max_rows`` rows.

    One pass both fills the cache and counts the rows. Above the bound the
    frame is returned unmarked and joins shuffle both sides, with adaptive
    skew splitting. Meant for small derived tables whose inputs are already
    materialized, so a lost cache block is cheap to recompute.
    """
    m = df.cache()
    n = m.count()
    return F.broadcast(m) if n <= max_rows else m


def broadcast_stored(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a table that is stored already for broadcast if it has at most ``max_rows`` rows.

    The planner cannot tell how small a checkpointed table is, and would shuffle what it is joined with.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_sales_channel(sales: DataFrame, channels: DataFrame, on: str = "channel") -> DataFrame:
    """Inner equi-join on the channel text, the key once.

    Case matters, NULL keys never match, unmatched sales drop out, and a key
    listed several times in the lookup multiplies its sales.
    """
    return sales.join(channels, on, "inner")


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (NULLs equal): the smallest whole row among those sharing it.

    Unlike ``dropDuplicates`` the survivor is always the same row. Runs as a
    partial-then-final aggregation, so a hot key is combined map-side.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
