"""Find and remove documents that repeat passages of a benchmark, by suffix arrays.

Documents are read in shards. Each shard gets an array of its word suffixes in
sorted order, in which every suffix of every benchmark item is searched by
bisection. Equal neighbours in the array are all the places where that part of
the item stands. Suffixes that start with a word no item has, or that reach such
a word before the shortest passage would end, cannot match and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import alphanumeric_words, unused_name
from salesmart.operators.relational import stored

SHARD_WORDS = 1_000_000
# Text of benchmark items that is sent to every task at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16_000_000
FOUND = "struct<n_words: long, hits: array<struct<start: int, end: int>>, items: array<{}>>"


class Passages:
    """The distinct windows of benchmark items, as word numbers, with the items that hold each."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        texts = [(key, alphanumeric_words(text)) for key, text in items]
        self.window = window
        self.words = {w: k for k, w in enumerate(sorted({w for _, t in texts for w in t}), 1)}
        holders: dict[tuple[int, ...], set] = {}
        for key, text in texts:
            numbers = [self.words[w] for w in text]
            size = min(window, len(numbers))
            for at in range(len(numbers) - size + 1) if size else ():
                holders.setdefault(tuple(numbers[at : at + size]), set()).add(key)
        self.holders = list(holders.values())
        self.key_type = pa.array([key for keys in self.holders for key in keys]).type
        self.sizes = np.array([len(w) for w in holders], np.int64)
        self.shortest = min(self.sizes, default=0)
        low, high = np.zeros((2, len(holders), window), np.uint32)
        high[:] = 0xFFFFFFFF
        for k, w in enumerate(holders):
            low[k, : len(w)] = high[k, : len(w)] = w
        self.low, self.high = _keys(low), _keys(high)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Words as their numbers; 0 for words that no item has."""
        return np.fromiter(map(self.words.get, words, repeat(0)), np.uint32, len(words))

    def find(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of every window in a shard: (window index, start), by start."""
        known = np.r_[False, shard != 0, False]
        borders = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        long = borders[borders[:, 1] - borders[:, 0] >= max(self.shortest, 1)]
        if not len(long) or not len(self.holders):
            return np.empty((2, 0), np.int64)
        counts = long[:, 1] - long[:, 0] - self.shortest + 1
        starts = np.repeat(long[:, 0] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        padded = np.r_[shard, np.zeros(self.window, np.uint32)]
        suffixes = _keys(np.lib.stride_tricks.sliding_window_view(padded, self.window)[starts])
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        count = np.searchsorted(suffixes, self.high, "right") - first
        window = np.repeat(np.arange(len(count)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        start = starts[order[place]]
        by_start = np.argsort(start, kind="stable")
        return window[by_start], start[by_start]


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as big-endian byte strings, which sort alike."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = 13,
) -> DataFrame:
    """Longest runs of document words that repeat benchmark items word for word.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but at least one, is one window. Words are runs of digits, letters
    and non-ASCII characters, with A-Z in lower case. Returns one row per
    document: ``id``, ``n_words``, ``hits`` (start and end of every maximal run
    of words that windows cover, end exclusive) and ``items`` (ids of the items
    found, sorted). NULL and empty texts have no words. Rows with NULL or
    repeated ids are judged one by one like any other. Items with a NULL id or
    text take no part, items that share an id count as one. Other columns are
    ignored.
    """
    found, column = _with_passages(documents.select(id, text), benchmark, text, item_id, item_text, window)
    return found.select(id, f"{column}.*")


def _with_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13
) -> tuple[DataFrame, str]:
    """The documents with a column more, which holds what their own text repeats; and that column's name."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).cast("binary").alias("text")).dropna()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES
    column = unused_name(documents, "passages")
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect()
        found = _search([tuple(r) for r in part], window, items.schema["item"].dataType.simpleString())(F.col(text).cast("binary"))
        if k:  # every part of the benchmark is searched in a pass of its own, which adds to what the rows have
            documents, before = stored(documents, "passages"), F.col(column)
            found = F.struct(
                found["n_words"].alias("n_words"), _joined(F.concat(before["hits"], found["hits"])).alias("hits"),
                F.array_sort(F.array_distinct(F.concat(before["items"], found["items"]))).alias("items"))
        documents = documents.withColumn(column, found)
    return documents, column


def _search(items: list[tuple[object, bytes]], window: int, item_type: str):
    @F.arrow_udf(FOUND.format(item_type))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = Passages(items, window)
        for texts in batches:
            found, size, shard = [], 0, []
            for at, text in enumerate(texts, 1):
                shard.append(passages.numbers(alphanumeric_words(text.as_py() or b"")))
                size += len(shard[-1])
                if size >= SHARD_WORDS or at == len(texts):
                    found.append(_found(passages, shard))
                    size, shard = 0, []
            yield pa.concat_arrays(found or [_found(passages, [])])

    return search


def _found(passages: Passages, shard: list[np.ndarray]) -> pa.StructArray:
    """What each document of a shard repeats."""
    sizes = np.array([len(x) for x in shard], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1  # documents stand one unknown word apart
    joined = np.concatenate([np.zeros(0, np.uint32), *(y for x in shard for y in (x, np.zeros(1, np.uint32)))])
    window, start = passages.find(joined)
    cover = np.zeros(len(joined) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + passages.sizes[window], -1)
    covered = np.r_[False, np.cumsum(cover) > 0]
    runs = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    hits: list[list] = [[] for _ in shard]
    for k, (a, b) in zip(np.searchsorted(begins, runs[:, 0], "right") - 1, runs):
        hits[k].append({"start": int(a - begins[k]), "end": int(b - begins[k])})
    items: list[set] = [set() for _ in shard]
    seen = np.unique(np.stack([np.searchsorted(begins, start, "right") - 1, window], 1), axis=0)
    for k, w in seen.tolist():
        items[k] |= passages.holders[w]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(span)), pa.array(map(sorted, items), pa.list_(passages.key_type))],
        ["n_words", "hits", "items"])


def _joined(hits: Column) -> Column:
    """Runs that overlap or touch as one run each."""
    add = lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(F.array_sort(hits), F.slice(hits, 1, 0), add)


def hit_words(hits: Column | str = "hits") -> Column:
    """Number of words in the runs found, as a long."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def is_contaminated(hits: Column | str = "hits", n_words: Column | str = "n_words", percent: int = 5) -> Column:
    """True if passages of the benchmark make up at least ``percent`` in 100 of a document's words."""
    n_words = F.col(n_words) if isinstance(n_words, str) else n_words
    return (hit_words(hits) > 0) & (100 * hit_words(hits) >= percent * n_words)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that are not contaminated by the benchmark.

    Every row is judged by its own text, so ids play no part. Rows without a text stay.
    """
    found, column = _with_passages(documents, benchmark, **options)
    return found.where(~is_contaminated(F.col(column)["hits"], F.col(column)["n_words"])).select(documents.columns)
