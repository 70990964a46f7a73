import math
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs, lattice

WEIGHTS = {bytes([b]): -9.0 for b in range(256)} | {lattice.END: -1.5, b" a": -1.0, b"ab": -2.0, b"b": -3.0, b" ab": -4.0, b"ba": -2.5}


def segmentations(text, pieces):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in pieces:
            yield from ([text[:n], *rest] for rest in segmentations(text[n:], pieces))


def log10_of_all_segmentations(text):
    """Log10 probability of a text and its end, by writing out every way to cut the text."""
    total = sum(map(math.exp, WEIGHTS.values()))
    ways = segmentations(text, WEIGHTS.keys() - {lattice.END})
    return math.log10(sum(math.prod(math.exp(WEIGHTS[p]) / total for p in [*way, lattice.END]) for way in ways))


def log10_learned(text, training):
    """Log10 probability of a text whose words are counted in training texts, with all segmentations as the prior."""
    counts = Counter(w for t in training for w in [*t.split(), None])
    end = log10_of_all_segmentations(b"")
    prior = lambda w: 10 ** (end if w is None else log10_of_all_segmentations(f" {w}".encode()) - end)
    share = lambda w: (counts[w] + len(counts) * prior(w)) / (counts.total() + len(counts))
    return sum(math.log10(share(w)) for w in [*text.split(), None])


def test_scores_sum_over_all_segmentations_of_whole_texts(spark, monkeypatch):
    texts = {1: "abba a", 2: "ab ab aab", 3: "", 4: "b\u00e9 ab", 5: "ba ba", 6: "a b a b a"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for frequent in (lattice.FREQUENT, 1):  # scored where the texts are read, or by a join
        monkeypatch.setattr(lattice, "FREQUENT", frequent)
        got = {r.doc_id: r.score for r in lattice.score_texts(frame, WEIGHTS, F.col("doc_id") < 4).collect()}
        assert got == pytest.approx({k: log10_learned(t, [texts[n] for n in (1, 2, 3)]) for k, t in texts.items()})
        unlearned = {r.doc_id: r.score for r in lattice.score_texts(frame, WEIGHTS, F.lit(False)).collect()}
        assert unlearned == pytest.approx({k: log10_of_all_segmentations("".join(f" {w}" for w in t.split()).encode()) for k, t in texts.items()})


def test_unseen_texts_of_a_known_corpus_are_likely(spark):
    texts = [(k, " ".join(f"zq{(k * j) % 23}xv" for j in range(1, 40))) for k in range(1, 60)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = lattice.score_texts(frame, WEIGHTS, F.col("doc_id") < 50).where("not is_training").collect()
    assert len(got) == 10 and all(r.score > 1.05 * r.base_score for r in got)


def expected_rows(rows, folds=7):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
    texts = {key: lower(text) for key, text in rows}
    held = {key: crc32(str(key).encode()) % folds == 2 for key in texts}
    counts = Counter(w for key, text in texts.items() if not held[key] for w in [*text, "end"])
    n, v = sum(counts.values()), len(counts)
    for key, text in texts.items():
        tokens = [*text, "end"]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        yield key, (held[key], len(tokens), sum(counts[w] > 0 for w in tokens), n), base


@pytest.mark.parametrize("frequent", [lattice.FREQUENT, 50])
def test_word_model_equals_its_formula(spark, data_root, monkeypatch, frequent):
    monkeypatch.setattr(lattice, "FREQUENT", frequent)
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = {r.doc_id: r for r in jobs.document_likelihoods(spark, folder).collect()}
    for key, whole, base in expected_rows(rows):
        r = got.pop(key)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == whole
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert not got


def test_weights_of_the_vocabulary_sum_to_one(data_root):
    weights = lattice.read_vocabulary(jobs._tokenizer_file("piece_bpe_32k.model"))
    model = lattice.Lattice(weights)
    assert sum(math.exp(model.pieces[p]) for p in weights) == pytest.approx(1) and math.exp(model.end) < 0.1
    assert all(b" " not in p[1:] for p in weights)


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "a b a"), (4, "A b"), (5, "z" * 20_000), (6, None), (7, "a b a")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as word", "2 as tokens")
    got = {r.doc_id: r for r in lattice.score_texts(frame, WEIGHTS, F.col("doc_id") == 3).collect()}
    assert {k: (r.n_tokens, r.n_known) for k, r in got.items()} == {
        1: (1, 1), 2: (1, 1), 3: (4, 4), 4: (2, 1), 5: (2, 1), 6: (1, 1), 7: (4, 4)}
    assert got[1].score == got[2].score and got[3].score == got[7].score > got[5].score
    unlearned = lattice.score_texts(frame, WEIGHTS, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in unlearned} == {(0, 0)}
    assert lattice.score_texts(frame.where("false"), WEIGHTS, F.lit(True)).collect() == []
