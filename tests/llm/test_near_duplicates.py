import random

import numpy as np

from pyspark.sql import functions as F

from salesmart.llm import jobs
from salesmart.llm import near_duplicates as near_module
from salesmart.llm.components import connected_components
from salesmart.llm.near_duplicates import (
    drop_near_copies,
    estimated_similarity,
    near_duplicates,
    registers,
    spanning_links,
)


def expected_groups(texts):
    """All pairs compared directly: {id: (shingles, smallest linked id)}."""
    sets = {}
    for key, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def check(frame, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}
    assert got == expected_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in frame.collect())


def test_made_up_groups_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts, passage = {}, [word() for _ in range(60)]
    for k in range(70):  # near copies of one text, some of them linked only through others
        copy = list(passage)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(60)] = word()
        texts[k] = " ".join(copy)
    for k in range(70, 110):  # a shared passage alone makes no link
        texts[k] = " ".join(passage[:40] + [word() for _ in range(30)])
    texts |= {200: None, 201: "", 202: " \n\t", 203: "One two", 204: "one TWO\n", 205: "one two three", 206: "É b", 207: "é b"}
    texts |= {300 + k: "same words every time here again" for k in range(30)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumnRenamed("text", "text")
    check(near_duplicates(frame.selectExpr("*", "1 as size", "2 as content", "3 as component")), texts)


def test_large_groups_are_compared_through_few_members(spark, monkeypatch):
    monkeypatch.setattr(near_module, "BLOCK", 8)
    monkeypatch.setattr(near_module, "HUBS", 2)
    rng = random.Random(8)
    passage = [f"word{k}" for k in range(80)]
    texts = {}
    for k in range(300):  # near copies, up to far ones that are linked only through others or not at all
        copy = list(passage)
        for at in rng.sample(range(80), rng.choice((0, 1, 1, 2, 2, 3, 5))):
            copy[at] = f"other{rng.random()}"
        texts[k] = " ".join(copy)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(near_duplicates(frame), texts)


def test_blocks_grow_with_a_group_and_lose_no_pair_across_groups(spark, monkeypatch):
    monkeypatch.setattr(near_module, "BLOCK", 10)
    one_group = [(bin, 1000, doc) for bin in range(3) for doc in range(1000)]
    large = spark.createDataFrame(one_group, "bin long, members long, doc long")
    assert near_module._blocks_with_hubs(large).count() <= 1000 + 100 * near_module.HUBS
    groups = spark.createDataFrame([(doc, 0) for doc in range(1000)], "node long, component long")
    assert near_module._blocks_across_groups(large, groups).count() == 0
    most = groups.where("node < 960")
    blocks = {}
    for r in near_module._blocks_across_groups(large.where("bin = 0"), most).collect():
        blocks.setdefault((r.block, r.far), set()).add(r.doc)
    met = {(a, b) for docs in blocks.values() for a in docs if a >= 960 for b in docs}
    assert met == {(a, b) for a in range(960, 1000) for b in range(1000)}
    assert max(map(len, blocks.values())) < 60


def test_null_and_repeated_ids(spark):
    near = " ".join(f"word{k}" for k in range(60))
    rows = [(None, "one two three"), (5, "one two three"), (4, "one two three"), (4, "one two three"), (None, near), (9, near + " end"),
            (None, "only without an id"), (None, "only without an id"), (None, "alone here"), (7, "alone there")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()]
    assert sorted(got, key=str) == sorted([
        (None, 4, False), (5, 4, False), (4, 4, True), (4, 4, False), (None, 9, False), (9, 9, True),
        (None, None, True), (None, None, False), (None, None, True), (7, 7, True)], key=str)
    numbered = frame.withColumn("_row", F.lit(7))
    assert {r["_row"] for r in drop_near_copies(numbered).collect()} == {7}
    kept = sorted(r.text for r in drop_near_copies(frame).collect())
    assert kept == sorted(["one two three", near + " end", "only without an id", "alone here", "alone there"])


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_equal_the_comparison_of_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check(jobs.near_duplicate_groups(spark, folder), texts)


def test_estimate_is_close_for_short_and_long_sets():
    rng = np.random.default_rng(2)
    for common, own in ((9, 1), (90, 10), (9000, 1000), (0, 5000)):
        error = []
        for _ in range(40):
            values = rng.integers(0, 2**63, common + 2 * own, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(values[: common + own]), np.sort(np.r_[values[:common], values[common + own :]])
            size = np.array([float(common + own)])
            found = estimated_similarity(registers(a)[None], registers(b)[None], size, size)[0]
            error.append(found - common / (common + 2 * own))
        assert abs(np.mean(error)) < 0.03


def test_spanning_links_join_chains():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base + np.uint64(10), base + np.uint64(20), base + np.uint64(500)]
    assert sorted(map(tuple, spanning_links(sets, 75).tolist())) == [(0, 1), (1, 2)]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(30)] + [(200, 200), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)}
