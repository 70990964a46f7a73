from pyspark.sql import functions as F

from salesmart.llm.samples import sample_rows


def test_samples_have_the_size_asked_for_whatever_repeats(spark):
    # Made-up rows: one long group, one short group, one row repeated many times, and rows without a group.
    rows = spark.range(60_000).select(
        F.when(F.col("id") < 40_000, "long").when(F.col("id") < 40_050, "short").when(F.col("id") < 50_000, "same").alias("kind"),
        F.when(F.col("id").between(40_050, 49_999), F.lit(None)).otherwise(F.col("id")).alias("id"))
    got = {r.kind: r["count"] for r in sample_rows(rows, 500, by="kind").groupBy("kind").count().collect()}
    assert 400 < got.pop("long") < 600
    assert got == {"short": 50, "same": 1}
    again = sample_rows(rows.repartition(13), 500, by="kind")
    assert again.exceptAll(sample_rows(rows, 500, by="kind")).count() == 0
    assert sample_rows(rows.where("false"), 500, by="kind").count() == 0
