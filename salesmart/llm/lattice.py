"""Likelihood of texts under a subword model that sums over all segmentations.

Pieces and their weights are those of an existing subword model. The likelihood
of a text is the sum, over all ways to cut it into pieces and an end, of the
product of their probabilities, found by a forward recursion in log space.
Single bytes are always pieces, so every text has a likelihood above zero.

No piece reaches over the border between two words. The sum for a text is
therefore the product of the sums for its words, and every distinct word is
worked out once.

The vocabulary knows nothing of the words that a corpus repeats, so its
probability of a word is the prior of what the training texts show: as many
words as they hold distinct ones are added to their counts, spread by that prior
(Witten-Bell smoothing). A word that they lack is judged by its pieces alone. A model that adds one
to each count gives a second score to compare with.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import words
from salesmart.session import scratch_dir

# Words that make up at least one in so many tokens are looked up in the tasks.
# There are at most that many of them, however large the corpus is.
FREQUENT = 1_000_000
COUNTED_WORDS = 400_000
LN10 = math.log(10)
END = b""  # the piece that ends a text


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model, its end included, with their log weights; a word starts with a space.

    Scores of a model that was built by merges are ranks. They become weights
    that fall with the rank, as frequencies of words do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in plain}
    pieces = {p: w for p, w in pieces.items() if b" " not in p[1:]} | {END: model.get_score(model.eos_id())}
    if min(pieces.values()) < -1000:  # ranks, not logarithms
        pieces = {p: -math.log(2 - s) for p, s in pieces.items()}
    low = min(pieces.values()) - 1
    return {bytes([b]): low for b in range(256)} | pieces


class Lattice:
    """The segmentations of texts into pieces, whose probabilities sum to 1."""

    def __init__(self, weights: dict[bytes, float]):
        total = math.log(sum(map(math.exp, weights.values())))
        self.pieces: dict[bytes, float | None] = {p[:n]: None for p in weights for n in range(1, len(p))}
        self.pieces |= {p: w - total for p, w in weights.items()}
        self.end = weights[END] - total

    def edges(self, text: bytes) -> Iterator[tuple[int, int, float]]:
        """(start, end, log weight) of every piece that stands in a text, by start."""
        pieces, size = self.pieces, len(text)
        for start in range(size):
            for end in range(start + 1, size + 1):
                weight = pieces.get(text[start:end], 0)
                if weight == 0:
                    break
                if weight is not None:
                    yield start, end, weight

    def log_likelihood(self, text: bytes) -> float:
        """Natural logarithm of the summed probability of all segmentations."""
        reached: list[list[float]] = [[] for _ in range(len(text) + 1)]
        found, done = 0.0, 0  # log probability of the first ``done`` bytes
        for start, end, weight in self.edges(text):
            while done < start:
                done += 1
                found = _log_sum(reached[done])
                reached[done] = []
            reached[end].append(found + weight)
        return _log_sum(reached[-1]) if text else 0.0


def _log_sum(logs: list[float]) -> float:
    if len(logs) == 1:
        return logs[0]
    top = max(logs)
    return top + math.log(sum([math.exp(x - top) for x in logs]))


def score_texts(
    documents: DataFrame, vocabulary: dict[bytes, float], is_training: Column, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probabilities of every whole text under two models.

    Words are counted in the rows where ``is_training`` is true; ``vocabulary`` weights the pieces of words.

    Tokens are runs without white space, with A-Z in lower case, and one end per
    text. Returns ``id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens that
    the training texts hold), ``train_tokens``, ``base_score`` (a model of whole
    words with one added to each count) and ``score`` (the counts with the subword
    model as their prior, over the same tokens). Without training texts ``score`` is the subword model's alone. A NULL
    or empty text is an end alone. ``id`` must be unique; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "lattice")
    rows = documents.select(
        F.col(id).alias("doc"), F.col(text).cast("binary").alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("training"))
    rows.select("text", "training").mapInArrow(_count_words, "word binary, times long") \
        .groupBy("word").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    ends = rows.where("training").count()
    tokens, kinds = counts.where("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)

    counts.mapInArrow(_score_words(vocabulary), "word binary, times long, pieces double").write.parquet(f"{folder}/scores")

    whole = math.log10(tokens + kinds + 1)
    base = lambda times: F.log10(times + 1) - whole
    added = max(kinds, 1)  # words that the prior adds to the counts
    # A word of many bytes has a prior too small for a double, so a word without a count is worked out in logarithms.
    learned = lambda times, prior: F.when(times > 0, F.log10(times + added * F.pow(F.lit(10.0), prior))).otherwise(
        prior + math.log10(added)) - math.log10(tokens + added)
    end_score = learned(F.lit(ends), F.lit(Lattice(vocabulary).end / LN10))
    scores = spark.read.parquet(f"{folder}/scores").select("word", "times", base(F.col("times")).alias("base"), learned(F.col("times"), F.col("pieces")).alias("score"))
    frequent = {bytes(r.word): (r.base, r.score) for r in scores.where(F.col("times") * FREQUENT >= tokens)
                .where("times > 0").select("word", "base", "score").collect()}
    parts = rows.mapInArrow(
        _sum_frequent(frequent),
        f"doc {rows.schema['doc'].dataType.simpleString()}, training boolean, word binary, tokens long, known long, "
        "base double, score double")
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    rare = parts.where("word is not null").select("doc", "word", "tokens").join(scores, "word").select(
        "doc", F.lit(None).cast("boolean").alias("training"), "tokens",
        F.when(F.col("times") > 0, F.col("tokens")).otherwise(0).alias("known"),
        (F.col("tokens") * F.col("base")).alias("base"),
        (F.col("tokens") * F.col("score")).alias("score"))
    summed = parts.where("word is null").drop("word").unionByName(rare).groupBy("doc").agg(
        F.max("training").alias("training"), *[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")])
    end_base = base(F.lit(ends))
    return summed.select(
        F.col("doc").alias(id),
        F.col("training").alias("is_training"),
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + end_score).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their number in training texts, summed as far as memory allows."""
    training, others = Counter(), set()

    def found():
        others.difference_update(training)
        yield _batch(word=(pa.binary(), training), times=(pa.int64(), training.values()))
        yield _batch(word=(pa.binary(), others), times=(pa.int64(), [0] * len(others)))

    for batch in batches:
        for text, is_training in zip(batch.column(0), batch.column(1)):
            (training if is_training.as_py() else others).update(words(text.as_py() or b""))
            if len(training) + len(others) > COUNTED_WORDS:
                yield from found()
                training, others = Counter(), set()
    yield from found()


def _score_words(weights: dict[bytes, float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            found = [lattice.log_likelihood(b" " + word) / LN10 for word in batch.column("word").to_pylist()]
            yield pa.record_batch(
                [batch.column("word"), batch.column("times"), pa.array(found, pa.float64())], ["word", "times", "pieces"])

    return score


def _sum_frequent(frequent: dict[bytes, tuple[float, float]]):
    """Per text, a row that sums its frequent words, and a row for each distinct other word."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, word, tokens, known, base, score = [], [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                found = Counter(words(text.as_py() or b""))
                own = [(n, *frequent[w]) for w, n in found.items() if w in frequent]
                rare = {w: n for w, n in found.items() if w not in frequent}
                n = sum(x[0] for x in own)
                at += [k] * (1 + len(rare))
                word += [None, *rare]
                tokens += [n, *rare.values()]
                known += [n] + [None] * len(rare)
                base += [sum(x[0] * x[1] for x in own)] + [None] * len(rare)
                score += [sum(x[0] * x[2] for x in own)] + [None] * len(rare)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(at, pa.int64())), batch.column(2).take(pa.array(at, pa.int64())), pa.array(word, pa.binary()), pa.array(tokens, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                ["doc", "training", "word", "tokens", "known", "base", "score"])

    return add


def _batch(**columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(values), kind) for kind, values in columns.values()], list(columns))
