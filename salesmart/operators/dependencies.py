"""Which sets of columns determine another column, but for a share of exceptions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.relational import stored

# Groups are counted in slices of these many sixteenths.
_SLICES = ((0, 2), (2, 6), (6, 16))


def smallest_determinants(rows: DataFrame, columns: Sequence[str], tolerance: float = 0.05) -> DataFrame:
    """The smallest sets of ``columns`` that determine another one of them.

    The exceptions of a set are the rows that must go so that rows equal in the
    whole set are equal in the target; NULL is a value like any other. A set
    determines the target if they are at most ``tolerance`` of all rows. Returns ``target``,
    ``determined_by`` (names in the order of ``columns``, joined by commas) and ``exceptions``.

    A larger set never has more exceptions. So sets are tried from both ends, the
    smallest and the largest first, and none that contains a set already found or lies
    within one that failed.
    """
    distinct = stored(rows.groupBy(*columns).agg(F.count("*").alias("n")), "distinct_rows")
    total = distinct.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    coded = _coded(distinct, columns) if total else distinct
    most = tolerance * total
    found: dict[tuple[tuple[str, ...], str], int] = {}
    failed: list[tuple[tuple[str, ...], str]] = []
    for size in sorted(range(1, len(columns) if total else 0), key=lambda s: (min(s, len(columns) - s), s)):
        tried = [
            (by, target) for by in combinations(columns, size) for target in columns
            if target not in by and not any(t == target and set(f) <= set(by) for f, t in found)
            and not any(t == target and set(by) <= set(f) for f, t in failed)]
        exceptions = _exceptions(coded, columns, tried, most)
        found |= {pair: n for pair, n in exceptions.items() if n <= most}
        failed += [pair for pair, n in exceptions.items() if n > most]
    smallest = [
        (target, ",".join(by), n) for (by, target), n in found.items()
        if not any(t == target and set(f) < set(by) for f, t in found)]
    return rows.sparkSession.createDataFrame(smallest, "target string, determined_by string, exceptions long")


def _coded(distinct: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with a number for every value, NULL included: columns ``c0``, ``c1`` and so on, and ``n``."""
    values = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    codes = stored(distinct.select(F.explode(values).alias("v")).select("v.*").distinct().withColumn(
        "code", F.monotonically_increasing_id()), "codes")
    coded = distinct
    for i, c in enumerate(columns):
        of_column = codes.where(F.col("place") == i).select(F.col("value").alias("_value"), F.col("code").alias(f"c{i}"))
        coded = coded.join(of_column, F.col(c).cast("string").eqNullSafe(F.col("_value"))).drop("_value")
    return stored(coded.select(*[f"c{i}" for i in range(len(columns))], "n"), "coded_rows")


def _exceptions(coded: DataFrame, columns: Sequence[str], tried: list[tuple[tuple[str, ...], str]], most: float) -> dict:
    """The number of exceptions of each (set, target): all rows but those with the most frequent target of their group.

    Exceptions of groups add up, so a set is given up, with the number so far, once some slices of its groups have more than ``most``.
    """
    counted = dict.fromkeys(tried, 0)
    for first, end in _SLICES:
        left = [pair for pair, n in counted.items() if n <= most]
        if not left:
            break
        pairs = coded.sparkSession.createDataFrame(
            [(k, [c in by for c in columns], columns.index(target)) for k, (by, target) in enumerate(left)],
            "pair int, held array<boolean>, target int")
        key = [F.when(F.col("held")[i], F.col(f"c{i}")).alias(f"k{i}") for i in range(len(columns))]
        keys = [f"k{i}" for i in range(len(columns))]
        target = F.array(*[f"c{i}" for i in range(len(columns))])[F.col("target")].alias("value")
        each = coded.crossJoin(F.broadcast(pairs)).select("pair", *key, target, "n").where(
            F.pmod(F.xxhash64(*keys), F.lit(16)).between(first, end - 1))
        groups = each.groupBy("pair", *keys, "value").agg(F.sum("n").alias("n")).groupBy("pair", *keys).agg(
            (F.sum("n") - F.max("n")).alias("n"))
        for r in groups.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # one row for each set tried
            counted[left[r.pair]] += r.n
    return counted
