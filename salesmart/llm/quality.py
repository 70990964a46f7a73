"""Text quality learned from preference pairs, by the Bradley-Terry model.

A text is described by the shares of its kinds of characters and of their
neighbours, and by how often words and lines repeat. Every pair of a good and a
poor text says that the first is preferred. The chance of that is the logistic
function of the difference of the two texts' scores, and a score is a weighted
sum of a text's features, so the weights come from a logistic loss on feature
differences. The border between good and poor texts is a quantile of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.relational import stored

# Texts of the more frequent label in a group that is compared at once, and the least number of the other.
PER_GROUP = 1000
RARE = 100
RIDGE = 0.01
GOOD = 0.7  # score of a text on the border

_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".?!", b",;:", b"'\"()-", bytes(range(128, 256))]
KINDS = len(_KINDS) + 1
_KIND = bytes(next((k for k, chars in enumerate(_KINDS) if b in chars), KINDS - 1) for b in range(256))
LAGS = (1, 2, 3, 4)
SHORT = 32  # texts of about this size count half as much as long ones


def features(text: bytes) -> np.ndarray:
    """Numbers that describe a whole text; all zero if it is empty."""
    kinds = np.frombuffer(text.translate(_KIND), np.uint8)
    pairs = kinds[:-1].astype(np.int16) * KINDS + kinds[1:]
    counts = np.r_[np.bincount(kinds, minlength=KINDS), np.bincount(pairs, minlength=KINDS * KINDS)]
    words, lines = text.split(), text.split(b"\n")
    repeated = [sum(map(eq, words, words[lag:])) for lag in LAGS]
    per_word = np.array([*repeated, sum(map(bytes.isalpha, words))]) / (len(words) + SHORT / 8)
    same_lines = (len(lines) - len(set(lines))) / (len(lines) + 1)
    return np.r_[np.sqrt(counts / (len(text) + SHORT)), per_word, same_lines].astype(np.float32)


@dataclass
class Ranking:
    """Weights of the features, and the weighted sum of a text on the border; no weights if nothing was learned."""

    weights: np.ndarray | None = None
    border: float = 0.0

    def score(self, text: bytes) -> float:
        """Chance, from 0 to 1, that a text is good; ``GOOD`` on the border."""
        if self.weights is None:
            return 0.5
        above = float(features(text) @ self.weights) - self.border + np.log(GOOD / (1 - GOOD))
        return float(1 / (1 + np.exp(-np.clip(above, -500, 500))))


def fit_ranking(good: np.ndarray, poor: np.ndarray, share_of_poor: float) -> Ranking:
    """Weights under which good texts score above poor ones, and the border that leaves ``share_of_poor`` below it.

    Every good text is compared with every poor one.
    """
    if not len(good) or not len(poor):
        return Ranking()
    both = np.r_[good, poor].astype(np.float64)
    spread = both.std(axis=0) + 1e-3
    above, under = good / spread, poor / spread
    pairs = len(good) * len(poor)
    weights = np.zeros(both.shape[1])
    for _ in range(25):
        missed = 1 / (1 + np.exp(np.clip((above @ weights)[:, None] - under @ weights, -500, 500)))
        slope = (missed.sum(axis=1) @ above - missed.sum(axis=0) @ under) / pairs - RIDGE * weights
        unsure = missed * (1 - missed)
        across = above.T @ unsure @ under
        curve = (above.T * unsure.sum(axis=1)) @ above + (under.T * unsure.sum(axis=0)) @ under - across - across.T
        step = np.linalg.solve(curve / pairs + RIDGE * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights /= spread
    scores = both @ weights
    # Each kind counts by its share among all labelled texts, however many of them are here.
    weight = np.r_[np.full(len(good), (1 - share_of_poor) / len(good)), np.full(len(poor), share_of_poor / len(poor))]
    order = np.argsort(scores)
    below = int(np.searchsorted(np.cumsum(weight[order]), share_of_poor - 1e-9)) + 1
    near = scores[order[[below - 1, min(below, len(order) - 1)]]]
    return Ranking(weights, float(near.mean()))


def learn_quality(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
    per_group: int = PER_GROUP,
) -> Ranking:
    """Learn from all texts with label 1 (good) and 0 (poor).

    The texts are dealt by the hash of their ids into groups with about ``per_group`` texts of the more
    frequent label. Each group gives a ranking from all its pairs, and the result is their mean. Texts of
    a rare label go to several groups, so that each has enough of them. Ids that are NULL, that have both labels, or whose text is
    NULL teach nothing; a repeated id counts once. Without texts of both labels
    every score is 0.5.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(id).alias("id")).agg(
        F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other").drop("_other")

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary())

    # Described before they are joined, since the features are much smaller than the texts.
    texts = documents.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).dropna()
    found = stored(texts.select("id", described("text").alias("features")).join(known, "id").groupBy("id", "label").agg(
        F.min("features").alias("features")), "described_texts")
    counts = {r.label: r["count"] for r in found.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Ranking()
    groups = -(-max(counts.values()) // per_group)
    copies = {kind: min(groups, -(-groups * min(RARE, per_group) // count)) for kind, count in counts.items()}
    share_of_poor, width = counts[0] / sum(counts.values()), len(features(b""))

    def ranked(group: pa.Table) -> pa.Table:
        rows = sorted(zip(*(group.column(c).to_pylist() for c in ("label", "id", "features"))))
        good, poor = (np.frombuffer(b"".join(f for k, _, f in rows if k == kind), np.float32).reshape(-1, width) for kind in (1, 0))
        ranking = fit_ranking(good, poor, share_of_poor)
        numbers = [] if ranking.weights is None else [ranking.border, *ranking.weights]
        return pa.table({"place": pa.array(range(len(numbers)), pa.int32()), "number": pa.array(numbers, pa.float64())})

    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1))
    dealt = found.select("*", copy.alias("copy")).withColumn("group", (F.pmod(F.xxhash64("id"), F.lit(groups)) + F.col("copy")) % groups)
    means = dealt.select("group", "id", "label", "features").groupBy("group").applyInArrow(ranked, "place int, number double").groupBy(
        "place").agg(F.avg("number").alias("number")).orderBy("place").collect()
    border, *weights = (round(r.number, 9) for r in means)  # sums depend on the order of rows in the last digits
    return Ranking(np.array(weights), border)


def quality_score(text: Column | str, ranking: Ranking) -> Column:
    """Score of whole texts, from 0 (poor) to 1 (good). NULL counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([ranking.score(t.as_py() or b"") for t in texts], pa.float64())

    return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))
