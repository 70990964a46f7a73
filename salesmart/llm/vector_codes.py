"""Compress vectors to short codes with one codebook for each of their parts.

Vectors become whole numbers and are cut into equal parts. A part is stored as
the index of its nearest codebook entry. Codebooks start as the parts of the
vectors with the smallest ids, and every round moves each entry to the mean of
the parts assigned to it. All arithmetic is exact, so results do not depend on
how the rows are dealt out.

Between rounds every part keeps its entry and its exact distance. As long as
that entry stays where it was, only entries that moved can be nearer, and only
those are compared. Parts whose own entry moved are compared with all entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_dir

SCALE = 256
# Components below this keep every squared distance within 64 bits.
LARGEST = 65_536
ROWS_AT_ONCE = 2048
ASSIGNED = "values array<int>, codes array<smallint>, distances array<long>, sums array<long>"


@dataclass
class Codebooks:
    """Entries by part, index and component, and which of them the last round moved."""

    entries: np.ndarray
    moved: np.ndarray

    def updated(self, sums: np.ndarray) -> Codebooks:
        """Entries moved to the mean, rounded down, of their parts; ``sums`` ends with the number of parts."""
        totals, counts = sums[..., :-1], sums[..., -1:]
        entries = np.where(counts > 0, totals // np.maximum(counts, 1), self.entries)
        return replace(self, entries=entries, moved=(entries != self.entries).any(axis=2))


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of parts (rows) to entries (columns)."""
    total = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(parts.shape[1]):
        total += (parts[:, k, None] - entries[None, :, k]) ** 2
    return total


def assign(values: np.ndarray, books: Codebooks, codes: np.ndarray | None = None,
           distances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lowest index on ties, and its squared distance.

    ``values`` is indexed by vector, part and component. ``codes`` and
    ``distances`` are those of the round before, if there was one.
    """
    known = codes is not None
    codes = codes.copy() if known else np.zeros(values.shape[:2], np.int16)
    distances = distances.copy() if known else np.zeros(values.shape[:2], np.int64)
    for p, (entries, moved) in enumerate(zip(books.entries, books.moved)):
        rescan = moved[codes[:, p]] if known else np.ones(len(values), bool)
        rows = np.flatnonzero(rescan)
        if len(rows):
            found = _distances(values[rows, p], entries)
            codes[rows, p] = best = found.argmin(axis=1)
            distances[rows, p] = found[np.arange(len(rows)), best]
        rows, active = np.flatnonzero(~rescan), np.flatnonzero(moved)
        if len(rows) and len(active):
            found = _distances(values[rows, p], entries[active])
            best = found.argmin(axis=1)
            nearest, index = found[np.arange(len(rows)), best], active[best]
            own, code = distances[rows, p], codes[rows, p]
            nearer = (nearest < own) | ((nearest == own) & (index < code))
            distances[rows, p] = np.where(nearer, nearest, own)
            codes[rows, p] = np.where(nearer, index, code)
    return codes, distances


def compress_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors and the codebooks they refer to.

    Every component x counts as ``floor(256 * x)``. Returns the columns ``id`` and
    ``keep`` with ``codes`` (an entry index for each part) and ``error`` (squared
    distance to those entries, in units of 1/256). Vectors take no part if they are NULL, hold NULL or
    non-finite components or any of 65,536 or more, or have another length than
    most vectors that can be cut into ``parts``. With fewer vectors than
    ``entries``, codebooks are as short. Repeated ids and NULL ids, which sort
    first, are rows like any other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "codes")
    fits = lambda x: x.isNotNull() & (F.abs(x) < LARGEST)
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE).try_cast("int"))
    rows = vectors.where(F.forall(F.col(vector).cast("array<double>"), fits)).select(
        F.struct(id, *keep).alias("row"), whole.alias("values"))
    lengths = rows.groupBy(F.size("values").alias("n")).count().where((F.col("n") > 0) & (F.col("n") % parts == 0))
    length = (lengths.orderBy(F.desc("count"), "n").first() or [parts])[0]
    rows = rows.where(F.size("values") == length)

    first = [r["values"] for r in rows.orderBy(f"row.{id}", "values").limit(entries).collect()]
    start = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {ASSIGNED}"
    for k in range(rounds + 1):
        rows.mapInArrow(_assign_rows(books), schema).write.parquet(f"{folder}/{k}")
        stored = spark.read.schema(schema).parquet(f"{folder}/{k}")
        rows = stored.where("sums is null").drop("sums")
        if k < rounds:
            books = books.updated(_total(stored, (*start.shape[:2], length // parts + 1)))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, d: a + d)
    return rows.select("row.*", "codes", error.alias("error")), books


def _total(stored: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sums of all tasks, one number for each component of each entry."""
    numbers = stored.where("sums is not null").select(F.posexplode("sums"))
    found = numbers.groupBy("pos").agg(F.sum("col").alias("total")).collect()  # as many as the codebooks have
    total = np.zeros(int(np.prod(shape)), np.int64)
    for r in found:
        total[r.pos] = r.total
    return total.reshape(shape)


def _assign_rows(books: Codebooks):
    """Assign the parts of all rows; the last row of a task sums its parts by entry."""
    n_parts, n_entries, width = books.entries.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = np.zeros((n_parts, n_entries, width + 1), np.int64), None
        numbers = lambda c, kind: c.flatten().to_numpy().astype(kind).reshape(len(c), n_parts, -1)
        lists = lambda x, kind: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel(), kind), x.size // len(x)).cast(pa.list_(kind))
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                values = numbers(batch.column("values"), np.int64)
                before = ()
                if "codes" in batch.schema.names:
                    before = [numbers(batch.column(c), t)[..., 0] for c, t in (("codes", np.int16), ("distances", np.int64))]
                codes, distances = assign(values, books, *before)
                for p in range(n_parts):
                    np.add.at(sums[p], codes[:, p], np.c_[values[:, p], np.ones(len(values), np.int64)])
                found = pa.record_batch(
                    [batch.column("row"), batch.column("values"), lists(codes, pa.int16()), lists(distances, pa.int64()),
                     pa.nulls(len(batch), pa.list_(pa.int64()))], ["row", "values", "codes", "distances", "sums"])
                schema = found.schema
                yield found
        if schema:
            last = [pa.nulls(1, f.type) for f in schema][:-1] + [pa.array([sums.ravel()], pa.list_(pa.int64()))]
            yield pa.record_batch(last, schema.names)

    return assigned


def restore_vectors(codes: Column | str, books: Codebooks) -> Column:
    """The vectors that codes stand for, as arrays of doubles."""
    entries = books.entries / SCALE

    @F.arrow_udf("array<double>")
    def restored(codes: pa.Array) -> pa.Array:
        return pa.array(
            [None if c is None else np.concatenate([e[k] for e, k in zip(entries, c)]) for c in codes.to_pylist()],
            pa.list_(pa.float64()))

    return restored(codes)
