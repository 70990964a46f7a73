"""Near-duplicate documents by HyperMinHash registers, banding and an exact check.

The distinct word shingles of a document are hashed into buckets. Each bucket
keeps its smallest hash in 16 bits: the count of leading zeros and the ten bits
after the first one. An empty bucket takes the register of the first filled one
in an order of its own, so that short documents compare as well as long ones.

Documents that agree on all registers of a band meet in a bin. In small bins
every pair becomes a candidate: its similarity is estimated from the registers,
and pairs that can reach the threshold are compared on their full shingle sets.
Large bins hold groups of near copies or passages that many documents share.
Their members are first compared in blocks of bounded size, each document in one
block, with a few members that share most bins standing in every block. That
joins nearly all of a group of near copies. Only members outside the largest
group of their bin are then compared with the whole bin. So the rows compared
grow with the size of a group of near copies; they grow with the square of a
bin only where many of its members are unlike each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.words import shingles, unused_name
from salesmart.session import scratch_dir

BUCKETS = 256
MANTISSA_BITS = 10
BAND = 5  # registers that agree; at a similarity of 0.75, one in a million pairs shares none of the 51 bands
SMALL_BIN = 12
BLOCK = 256
HUBS = 16  # members of a large bin that stand in all of its blocks
# How far an estimate may lie below the threshold: over five standard deviations.
ESTIMATE_MARGIN = 0.15
BROADCAST_IDS = 2_000_000  # 8 bytes each


def _probe_order() -> np.ndarray:
    """For each bucket, the rank of every other bucket in its own order of probing."""
    return np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1).astype(np.int16)


_ORDER = _probe_order()
_FIRST = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted distinct 64-bit hashes, of which there is at least one."""
    at = np.searchsorted(hashes, _FIRST)
    smallest = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (smallest >> np.uint64(56) == np.arange(BUCKETS, dtype=np.uint64))
    rest = smallest << np.uint64(8)
    zeros = np.clip(64 - np.frexp(rest.astype(np.float64))[1], 0, 55).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    found = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype("<u2")
    empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
    found[empty] = found[full[_ORDER[np.ix_(empty, full)].argmin(axis=1)]]
    return found


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the agreement expected by chance.

    Registers of unrelated sets agree when their leading zeros and mantissa
    bits do: in 0.17 of 2 ** MANTISSA_BITS cases for sets of one size, and in
    fewer the more the sizes differ.
    """
    chance = 0.17 / 2**MANTISSA_BITS * 4 * size_a * size_b / (size_a + size_b) ** 2
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` in 100.

    Returns one row per document: ``id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (true for
    one document with that id alone). Ids are integers; they may be NULL, which
    only counts as smallest if a group has no other, or repeated. Other columns
    are ignored. A text with fewer words than a shingle is one shingle. Texts
    that are NULL, empty or without words have none and are linked with nothing.
    Equal shingle sets count once, however many documents have them.
    """
    rows, row = _numbered(documents.select(F.col(id).alias("id"), F.col(text).alias("text")))
    found = _groups(rows, row, "id", "text", shingle_words, percent)
    return found.select(F.col("id").alias(id), "n_shingles", "component_id", "kept")


def drop_near_copies(
    documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """The documents without those that ``near_duplicates`` does not keep, whatever their ids."""
    rows, row = _numbered(documents)
    kept = _groups(rows, row, id, text, shingle_words, percent).where("kept").select(F.col("doc").alias(row))
    return rows.join(kept, row, "left_semi").select(documents.columns)


def _numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, stored so that it stays the same; and the name of its column."""
    row = unused_name(documents, "_row")
    path = f"{scratch_dir(documents.sparkSession, 'numbered')}/documents"
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path), row


def _groups(rows: DataFrame, row: str, id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """(doc, id, n_shingles, component_id, kept) of numbered documents; ``doc`` is their number."""
    spark = rows.sparkSession
    folder = scratch_dir(spark, "near-duplicates")
    texts = rows.select(F.col(row).alias("doc"), F.col(text).cast("binary").alias("text"))
    with_ids = rows.select(F.col(row).alias("doc"), F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(2):
                found = shingles(value.as_py() or b"", shingle_words)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), registers(found).tobytes())
                            if len(found) else (0, None, None))
            size, content, own = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(content, pa.binary()), pa.array(own, pa.binary())],
                ["doc", "id", "size", "content", "registers"])

    with_ids.mapInArrow(sketch, "doc long, id long, size long, content binary, registers binary").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "doc", "size", "registers")).alias("first")
    sketches.where("size > 0").groupBy("content").agg(first).select("content", "first.*") \
        .write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    _bins(distinct).write.parquet(f"{folder}/bins")
    bins = spark.read.parquet(f"{folder}/bins")
    pairs = _likely_pairs(bins, distinct, percent)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    large = bins.where(F.col("members") > SMALL_BIN).select("bin", "members", "doc")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).unionByName(large.select("doc")).distinct()
    needed = F.broadcast(needed) if needed.count() <= BROADCAST_IDS else needed
    texts.join(needed, "doc", "left_semi").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    links = _checked_pairs(pairs, texts, shingle_words, percent) \
        .unionByName(_linked(_blocks_with_hubs(large), texts, shingle_words, percent))
    groups = connected_components(links)
    links = _linked(_blocks_across_groups(large, groups), texts, shingle_words, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))

    own = distinct.select(F.col("doc").alias("node"), F.struct("no_id", "id", "doc").alias("own"))
    least = groups.join(own, "node").groupBy("component").agg(F.min("own").alias("least"))
    groups = groups.join(least, "component").select("node", "least")
    of_content = distinct.join(groups, distinct["doc"] == groups["node"], "left").select(
        "content", F.coalesce("least", F.struct("no_id", "id", "doc")).alias("least"))
    return sketches.join(of_content, "content", "left").select(
        "doc",
        "id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("least").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        F.coalesce(F.col("least.doc") == F.col("doc"), F.lit(True)).alias("kept"),
    )


def _bins(distinct: DataFrame) -> DataFrame:
    """Bands that at least two distinct sets share: (bin, doc, members, earlier).

    ``earlier`` lists the members before this one, in bins of at most SMALL_BIN.
    """
    width = 2 * BAND
    bands = [F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width)) for k in range(BUCKETS // BAND)]
    rows = distinct.select("doc", F.explode(F.array(*bands)).alias("bin"))
    shared = rows.withColumn("members", F.count("*").over(Window.partitionBy("bin"))).where("members > 1")
    before = Window.partitionBy("bin").orderBy("doc").rowsBetween(1 - SMALL_BIN, -1)
    earlier = F.when(F.col("members") <= SMALL_BIN, F.collect_list("doc").over(before))
    return shared.select("bin", "doc", "members", earlier.alias("earlier"))


def _likely_pairs(bins: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of small bins whose registers leave the threshold within reach."""

    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, BUCKETS) for x in (a, b)]
        sizes = [x.to_numpy(zero_copy_only=False).astype(np.float64) for x in (size_a, size_b)]
        return pa.array(estimated_similarity(*rows, *sizes))

    pairs = bins.select(F.explode("earlier").alias("a"), F.col("doc").alias("b")).distinct()
    of = lambda side: distinct.select(
        F.col("doc").alias(side), F.col("size").alias(f"size_{side}"), F.col("registers").alias(f"registers_{side}"))
    sizes = "100 * least(size_a, size_b) >= {0} * greatest(size_a, size_b)".format(percent)
    both = pairs.join(of("a"), "a").join(of("b"), "b").where(sizes)
    likely = estimate("registers_a", "registers_b", "size_a", "size_b") >= percent / 100 - ESTIMATE_MARGIN
    return both.where(likely).select("a", "b")


def _checked_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        shingles_of = lru_cache(64)(lambda text: shingles(text, shingle_words))
        out = []
        for x, y in zip(a, b):
            x, y = shingles_of(x.as_py()), shingles_of(y.as_py())
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    of = lambda side: texts.select(F.col("doc").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    return both.where(linked("text_a", "text_b")).select("a", "b")


def _blocks_with_hubs(large: DataFrame) -> DataFrame:
    """Every member of large bins in one block of its largest bin: (bin, block, far, doc).

    The members of a bin that share the most large bins stand in all of its blocks.
    """
    of_doc = Window.partitionBy("doc")
    members = large.select(
        "bin", "doc", F.ceil(F.col("members") / BLOCK).alias("blocks"), F.count("*").over(of_doc).alias("shared"),
        F.max(F.struct("members", "bin")).over(of_doc)["bin"].alias("largest"))
    own = members.where("bin = largest").select("bin", F.pmod(F.xxhash64("doc"), "blocks").alias("block"), "doc")
    by_shared = Window.partitionBy("bin").orderBy(F.desc("shared"), "doc")
    hubs = members.withColumn("place", F.row_number().over(by_shared)).where(F.col("place") <= HUBS)
    hubs = hubs.select("bin", F.explode(_numbers("blocks")).alias("block"), "doc")
    hubs = hubs.join(own.select("bin", "block").distinct(), ["bin", "block"], "left_semi")
    return own.unionByName(hubs).distinct().withColumn("far", F.lit(0).cast("long"))


def _blocks_across_groups(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members outside the largest group of their bin in blocks with all of its members: (bin, block, far, doc)."""
    members = large.join(groups, large["doc"] == groups["node"], "left").select(
        "bin", "doc", F.coalesce("component", "doc").alias("component"))
    sizes = members.groupBy("bin", "component").agg(F.count("*").alias("size"))
    split = sizes.groupBy("bin").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("members")) \
        .where("main.size < members").select(
            "bin", F.col("main.component").alias("main"), F.ceil(F.col("members") / BLOCK).alias("blocks"),
            F.ceil((F.col("members") - F.col("main.size")) / BLOCK).alias("far_blocks"))
    members = members.join(split, "bin")
    block, far = F.pmod(F.xxhash64("doc"), "blocks"), F.pmod(F.xxhash64("doc"), "far_blocks")
    everyone = members.select("bin", block.alias("block"), F.explode(_numbers("far_blocks")).alias("far"), "doc")
    outside = members.where("component != main").select("bin", F.explode(_numbers("blocks")).alias("block"), far.alias("far"), "doc")
    return everyone.unionByName(outside).distinct()


def _numbers(count: str) -> Column:
    """The numbers from 0 to below a column's value, which is at least 1."""
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _linked(blocks: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that join all documents of a block which reach the threshold, directly or through others."""

    def compare(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_numpy()
        sets = [shingles(t.as_py(), shingle_words) for t in group.column("text")]
        links = spanning_links(sets, percent)
        return pa.table({"a": docs[links[:, 0]], "b": docs[links[:, 1]]})

    grouped = blocks.join(texts, "doc").select("bin", "block", "far", "doc", "text").groupBy("bin", "block", "far")
    return grouped.applyInArrow(compare, "a long, b long")


def spanning_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of positions that join all sets linked by the threshold, fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((count > 1).sum()), 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    left, links = np.ones(len(sets), bool), []
    while left.any():
        front = [int(left.argmax())]
        left[front] = False
        while front:
            at = front.pop()
            near = np.flatnonzero(linked[at] & left)
            left[near] = False
            front += near.tolist()
            links += [(at, x) for x in near.tolist()]
    return np.array(links, np.int64).reshape(-1, 2)
