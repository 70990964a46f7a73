import datetime

from pyspark.sql import functions as F

from salesmart.operators.keys import delivery_row_ids, ordered_ids, string_prefix_bucket
from salesmart.operators.relational import dedup_by_key
from salesmart.plans.silver import with_row_ids
from salesmart.schemas import SALES_COLUMNS


def test_ordered_ids_are_dense_and_ordered(spark):
    names = ["b", "a", None, "ab", "ba", "c", "aa"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(3)
    out = ordered_ids(df, [F.col("name").asc_nulls_first()], string_prefix_bucket("name", 1), "k").collect()
    got = sorted((r.k, r.name) for r in out)
    expected = list(enumerate([None, "a", "aa", "ab", "b", "ba", "c"], start=1))
    assert got == expected


def test_row_ids_unique_and_stable_under_repartition(spark):
    rows = [(1, "x", 5), (1, "x", 5), (1, "y", None), (2, "x", 5), (2, None, None)] * 3
    df = spark.createDataFrame(rows, "delivery_seq long, a string, b int")
    ids1 = delivery_row_ids(df.repartition(1), "delivery_seq", ["a", "b"])
    ids8 = delivery_row_ids(df.repartition(8), "delivery_seq", ["a", "b"])
    a = sorted((r.id, r.a, r.b) for r in ids1.collect())
    b = sorted((r.id, r.a, r.b) for r in ids8.collect())
    assert a == b
    assert len({r[0] for r in a}) == len(rows)
    assert all(r[0] >> 32 in (1, 2) for r in a)
    per_delivery = {}
    for i, _, _ in a:
        per_delivery.setdefault(i >> 32, []).append(i & 0xFFFFFFFF)
    for ordinals in per_delivery.values():
        assert sorted(ordinals) == list(range(len(ordinals)))


def test_dedup_keeps_smallest_whole_row(spark):
    df = spark.createDataFrame([("K", "G", "T2"), ("K", "G", "T1"), ("K", "H", "T1"), (None, None, "Z"),
                                (None, None, "A")], "c string, g string, t string")
    got = sorted((tuple(r) for r in dedup_by_key(df, ["c", "g"]).collect()), key=str)
    assert got == sorted([("K", "G", "T1"), ("K", "H", "T1"), (None, None, "A")], key=str)


def test_row_ids_take_no_join_and_keep_the_rows_of_a_value_together(spark):
    rows = spark.createDataFrame([(k % 3, f"d{k % 5}", f"x{k % 7}") for k in range(60)], "seq long, day string, code string")
    numbered = delivery_row_ids(rows, "seq", ["day", "code"])
    assert "Join" not in numbered._jdf.queryExecution().executedPlan().toString()
    tasks = numbered.select("day", F.spark_partition_id().alias("task")).distinct().groupBy("day").count()
    assert {r["count"] for r in tasks.collect()} == {1}
    found = sorted((r.id, r.day, r.code) for r in numbered.collect())
    wanted = sorted((k % 3, f"d{k % 5}", f"x{k % 7}") for k in range(60))
    place = {seq: 0 for seq in range(3)}
    for (id, day, code), (seq, *content) in zip(found, wanted):
        assert (id, [day, code]) == ((seq << 32) + place[seq], content)
        place[seq] += 1


def test_clean_texts_are_shuffled_as_one_and_numbered_in_the_order_of_all(spark):
    day, texts = datetime.date(2020, 1, 2), [None, "", "a", "a b", "ab"]
    rows = [(5, day, a, b, *[None] * 9, c) for c in ("", None) for b in reversed(texts) for a in reversed(texts)]
    landed = spark.createDataFrame(rows, "delivery_seq long, sale_date date, " + ", ".join(f"{c} string" for c in SALES_COLUMNS[1:]))
    numbered = with_row_ids(landed)
    node = numbered._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().head()
    assert "brand" not in node.output().mkString(",")
    got = [tuple(r) for r in numbered.orderBy("id").select("id", *SALES_COLUMNS).collect()]
    ordered = sorted((r[1:] for r in rows), key=lambda r: [(t is not None, t or "") for t in r[1:]])
    assert got == [((5 << 32) + k, *r) for k, r in enumerate(ordered)]
