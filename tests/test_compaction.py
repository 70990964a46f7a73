import os
import shutil

import pytest
from pyspark.sql import functions as F

from salesmart.sources import layers

DAYS = ["sale_date=2020-01-01", "sale_date=2020-01-02"]


def dataset(spark, path):
    """Four appends of equal and NULL values to one day, one append to the next."""
    rows = spark.range(1000).select((F.col("id") % 7).alias("n"), F.expr("if(id % 3 = 0, null, 'x')").alias("text"), F.lit("2020-01-01").cast("date").alias("sale_date"))
    for _ in range(4):
        layers.append(rows, path, ["sale_date"])
    layers.append(rows.withColumn("sale_date", F.date_add("sale_date", 1)), path, ["sale_date"])
    return contents(spark, path)


def contents(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).groupBy("n", "text", "sale_date").count().collect()), key=str)


def files(path):
    return [sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")) for d in DAYS]


def test_small_files_are_merged_once(spark, workdir):
    path = f"{workdir}/landing"
    before, kept = dataset(spark, path), files(path)
    assert sorted(tuple(r)[1:] for r in layers.compact(spark, path).collect()) == [(1000, 1, 1), (4000, 4, 1)]
    merged = files(path)
    assert contents(spark, path) == before and merged[1] == kept[1] and len(merged[0]) == 1
    layers.compact(spark, path)
    assert files(path) == merged
    layers.compact(spark, path, target_bytes=100)  # far less than a file holds, so that all are right already
    assert files(path) == merged


@pytest.mark.parametrize("lost", [False, True])
def test_stopped_run_loses_and_repeats_no_row(spark, workdir, monkeypatch, lost):
    path = f"{workdir}/landing"
    before = dataset(spark, path)
    monkeypatch.setattr(layers, "_record_compaction", lambda *a: 1 / 0)  # stops before the copy counts
    with pytest.raises(ZeroDivisionError):
        layers.compact(spark, path)
    monkeypatch.undo()
    assert contents(spark, path) == before
    finish, calls = layers.finish_compaction, []
    monkeypatch.setattr(layers, "finish_compaction", lambda *a: calls.append(a) or (len(calls) > 1 and 1 / 0))  # stops after it
    with pytest.raises(ZeroDivisionError):
        layers.compact(spark, path)
    monkeypatch.setattr(layers, "finish_compaction", finish)
    if lost:  # stopped between taking the old files away and putting the new ones in place
        shutil.rmtree(f"{path}/{DAYS[0]}")
    extra = spark.createDataFrame([(9, "late")], "n long, text string").withColumn("sale_date", F.lit("2020-01-01").cast("date"))
    layers.append(extra, path, ["sale_date"])
    assert contents(spark, path) == sorted([*before, (9, "late", before[0][2], 1)], key=str)
