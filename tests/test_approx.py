import math
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators import approx


def test_heavy_hitters_match_brute_force(spark):
    items = ["hot"] * 300 + ["warm"] * 60 + ["mid"] * 49 + [f"c{i}" for i in range(591)] + [None] * 10
    df = spark.createDataFrame([(x,) for x in items], "channel string").repartition(5)
    got = {r.channel: r.approx_rows for r in approx.heavy_hitters(df, "channel", 0.05, 0.005).collect()}
    n = len(items)
    exact = Counter(x for x in items if x is not None)
    for item, count in exact.items():
        if count >= 0.055 * n:
            assert item in got
        if count < 0.045 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.005 * n


def test_sample_per_group_sizes_and_repeatability(spark):
    rows = [(d, i) for d in range(4) for i in range(d * 3)]
    df = spark.createDataFrame(rows, "day int, id long")
    s1 = approx.sample_per_group(df, ["day"], 5, 7, F.col("id")).collect()
    s2 = approx.sample_per_group(df.repartition(3), ["day"], 5, 7, F.col("id")).collect()
    assert sorted(s1) == sorted(s2)
    per = Counter(r.day for r in s1)
    assert per == Counter({1: 3, 2: 5, 3: 5})


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = approx.approx_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    n = len(values)
    for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert abs(got - values[math.ceil(q * n) - 1]) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    df = spark.createDataFrame([("c", f"b{i % 700}") for i in range(5000)], "channel string, brand string")
    est = approx.approx_distinct(df, ["channel"], "brand", 0.01, "d").first().d
    assert math.floor(700 * 0.95) <= est <= math.ceil(700 * 1.05)


def test_distinct_values_of_any_period_from_daily_sketches(spark):
    rows = [("K", k % 50, f"b{k * k % 700}") for k in range(4000)] + [("L", 3, ""), ("L", 3, None), ("L", 9, "b1"), (None, 3, "b1"), ("M", 3, None)]
    sales = spark.createDataFrame(rows, "channel string, n int, brand string").withColumn("day", F.expr("date'2020-01-01' + n"))
    periods = spark.sql("select date'2020-01-01' + a as first_day, date'2020-01-01' + b as last_day from values (0, 49), (-900, 9000), (3, 3), (10, 20), (60, 70), (5, 4) as t(a, b)")
    got = approx.distinct_in_periods(approx.daily_distinct(sales, ["channel"], "day", "brand"), periods, ["channel"], "day", "n").collect()
    exact = sales.where("brand is not null").join(periods, F.expr("day between first_day and last_day")).groupBy(
        "channel", "first_day", "last_day").agg(F.count_distinct("brand").alias("n")).collect()
    want = {r[:3]: r.n for r in exact}
    assert {r[:3] for r in got} == want.keys() and all(abs(r.n - want[r[:3]]) <= 0.05 * want[r[:3]] for r in got)
