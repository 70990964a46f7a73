import hashlib
import math
import random
from collections import defaultdict

import pytest

from salesmart.llm import jobs, vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    kept = sorted((key, [math.floor(x * 256) for x in v]) for key, v in rows)
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    vectors = [(key, cut(v)) for key, v in kept]
    books = [[v[p] for _, v in vectors[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min((apart(x, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for _, v in vectors:
                held[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(held[k]) for c in zip(*held[k])) if k in held else e for k, e in enumerate(book)]
    found = {}
    for key, v in vectors:
        near = [nearest(x, book) for x, book in zip(v, books)]
        found[key] = [k for _, k in near], sum(d for d, _ in near)
    return found, books


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_codes_equal_a_full_comparison(spark, rounds):
    rng = random.Random(rounds)
    rows = [(k, [rng.choice([-1.5, -0.3, 0.0, 0.004, 0.7, 2.0]) + rng.choice([0, 0.01]) for _ in range(8)]) for k in range(300)]
    rows += [(k + 1000, v) for k, v in rows[:30]]
    odd = [(-1, None), (-2, [1.0, None] * 4), (-3, [math.nan] * 8), (-4, [math.inf] * 8), (-5, [1.0] * 12), (-6, []), (-7, [1e30] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as codes", "2 as error").repartition(5)
    codes, books = vector_codes.compress_vectors(frame, parts=4, entries=20, rounds=rounds)
    expected, entries = plain_codes(rows, 4, 20, rounds)
    assert books.entries.tolist() == [[list(e) for e in book] for book in entries]
    got = codes.withColumn("restored", vector_codes.restore_vectors("codes", books)).collect()
    assert {r.vec_id: (r.codes, r.error) for r in got} == expected
    whole = {key: [math.floor(x * 256) for x in v] for key, v in rows}
    assert all(sum((a - b * 256) ** 2 for a, b in zip(whole[r.vec_id], r.restored)) == r.error for r in got)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<float>")
    codes, books = vector_codes.compress_vectors(frame, parts=2)
    assert sorted(map(str, codes.collect())) == [
        "Row(vec_id=5, codes=[1, 1], error=0)", "Row(vec_id=5, codes=[1, 1], error=0)", "Row(vec_id=None, codes=[0, 0], error=0)"]
    assert books.entries.shape == (2, 3, 1)
    assert vector_codes.compress_vectors(frame.where("false"))[0].collect() == []


def test_codes_of_all_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in rows], 16, 64, 2)
    by_label = defaultdict(int)
    for r in rows:
        by_label[r.label] += expected[r.vec_id][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    got = jobs.embedding_codes(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(r) for r in got} == {
        (r.vec_id, bytes(expected[r.vec_id][0]).hex(), expected[r.vec_id][1], by_label[r.label], digest) for r in rows}
