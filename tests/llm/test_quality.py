from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import jobs, quality


def test_good_texts_score_above_poor_ones_that_were_not_learned_from(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = jobs.document_quality(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = got.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in rows)
    right = [r.predicted == r.quality for r in rows]
    poor = [r.predicted == 0 for r in rows if r.quality == 0]
    assert np.mean(right) > 0.98 and np.mean(poor) > 0.95


def test_weights_minimize_the_loss_of_pairs():
    rng = np.random.default_rng(1)
    good, poor = rng.normal(0.5, 1, (300, 3)), rng.normal(0, 1, (100, 3))
    ranking = quality.fit_ranking(good, poor, 0.25)
    spread = np.r_[good, poor].std(axis=0) + 1e-3

    def loss(weights):
        apart = (good @ weights)[:, None] - (poor @ weights)[None]
        return np.log1p(np.exp(-apart)).mean() + quality.RIDGE / 2 * ((weights * spread) ** 2).sum()

    least = loss(ranking.weights)
    assert all(loss(ranking.weights + step * sign) > least for step in np.eye(3) * 0.2 for sign in (-1, 1))
    below = np.mean(np.r_[good, poor] @ ranking.weights < ranking.border)
    assert abs(below - 0.25) < 0.01


def test_odd_texts_and_labels(spark):
    texts = [(k, f"Word number {k} stands here. And so on.") for k in range(40)] + [(k, "$$ ## " * (k - 30)) for k in range(40, 60)]
    texts += [(60, None), (61, ""), (62, "é" * 300_000), (None, "No id."), (3, "Word number 3 stands here. And so on.")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as label", "2 as features", "3 as id")
    labels = [(k, int(k < 40)) for k in range(60)] + [(5, 1), (6, 0), (7, None), (None, 1), (60, 1), (61, 1), (99, 0)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    ranking = quality.learn_quality(frame, marks)
    scores = {r.text: r.score for r in frame.select("text", quality.quality_score("text", ranking).alias("score")).collect()}
    assert all((scores[t] >= quality.GOOD) == (k < 40) for k, t in texts[:60])
    assert scores[None] == scores[""] and all(0 <= s <= 1 for s in scores.values())
    unlearned = quality.learn_quality(frame, marks.where("quality = 1"))
    assert frame.select(quality.quality_score("text", unlearned)).distinct().collect() == [(0.5,)]


def test_sample_is_bounded(spark, monkeypatch):
    """What is compared at once is bounded, and every labelled text is learned from."""
    monkeypatch.setattr(quality, "fit_ranking", lambda good, poor, share: quality.Ranking(np.array([len(good), len(poor)]), share))
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), (F.col("id") % 4 > 0).cast("int").alias("quality"))
    found = quality.learn_quality(rows.drop("quality"), rows.drop("text"), per_group=200)
    groups = 30
    assert np.allclose(found.weights * groups, [6000, 2 * 2000]) and found.border == 0.25


def test_few_texts_of_a_label_reach_every_group(spark):
    """A label that only three texts in 900 have; the texts are made up for the test."""
    texts = spark.range(900).selectExpr(
        "id as doc_id", "if(id < 3, repeat('$$ ## ', 9), concat('Word number ', id, ' stands here. And so on.')) as text")
    marks = texts.selectExpr("doc_id", "int(doc_id >= 3) as quality")
    ranking = quality.learn_quality(texts, marks, per_group=100)
    right = texts.select((quality.quality_score("text", ranking) >= quality.GOOD).eqNullSafe(F.col("doc_id") >= 3)).distinct().collect()
    assert right == [(True,)]
