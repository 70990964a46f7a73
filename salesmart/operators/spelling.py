"""Pairs of similar spellings, found without comparing all with all.

Two texts within ``k`` single-character errors share a piece: if one of them is cut
into ``k + 1`` pieces, at least one piece stands unchanged in the other, moved by
``k`` places at most. Pieces are join keys, and only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pieces(length: str, errors: int) -> str:
    """SQL for the pieces of a text of some length: number, start (from 0) and size."""
    cut = lambda k: f"cast(floor({length} * ({k}) / {errors + 1}) as int)"
    return f"transform(sequence(0, {errors}), k -> struct(k as piece, {cut('k')} as start, {cut('k + 1')} - {cut('k')} as size))"


def similar_spellings(left: DataFrame, right: DataFrame, text: str, other: str, errors: int = 2) -> DataFrame:
    """All pairs of ``left.text`` and ``right.other`` that differ by up to ``errors`` characters inserted, deleted or replaced.

    Upper and lower case count as equal. Returns (``text``, ``other``, ``errors``), each
    pair of different rows once. NULL is similar to nothing.
    """
    lower = lambda rows, name, out: rows.select(F.col(name).alias(out), F.lower(name).alias("s")).where("s is not null").distinct()
    indexed = lower(right, other, "b").selectExpr("b", "s as t", "length(s) as size", f"explode({_pieces('length(s)', errors)}) as p").selectExpr(
        "b", "t", "size", "p.piece", "substring(t, p.start + 1, p.size) as part")
    near = f"explode(sequence(greatest(0, length(s) - {errors}), length(s) + {errors})) as size"
    probes = lower(left, text, "a").selectExpr("a", "s", near).selectExpr("a", "s", "size", f"explode({_pieces('size', errors)}) as p").selectExpr(
        "*", f"explode(sequence(greatest(0, p.start - {errors}), greatest(0, p.start + {errors}))) as at").where("at + p.size <= length(s)")
    keys = probes.selectExpr("a", "s", "size", "p.piece", "substring(s, at + 1, p.size) as part").distinct()
    pairs = keys.join(indexed, ["size", "piece", "part"]).select("a", "s", "b", "t").distinct()
    compared = pairs.withColumn("errors", F.levenshtein("s", "t", errors)).where("errors >= 0")
    return compared.select(F.col("a").alias(text), F.col("b").alias(other), "errors")
