# The password and the garbled texts in this file are made up for the tests.
import base64
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, workdir):
    prose = "It is {} who writes one more plain sentence about the weather in town {} and then goes home again to sleep"
    item = " ".join(f"question{k}" for k in range(20))
    rows = [(1, prose.format("she", 1)), (2, prose.format("she", 1)), (3, prose.format("he", "two")), (4, "1234 !"), (5, None),
            (6, item.upper()), (7, "my password=hunter22 is out"), (8, "")]
    docs = [(k, t, "en", "made up", len(t or "")) for k, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert sorted(got) == [1, 3, 7]
    definition = bpe.read_definition(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert "".join(bpe.Tokenizer(definition).decode(bytes(got[7].token_ids))) == "my [secret] is out"


def test_stages_keep_the_columns_and_take_no_documents(spark, data_root):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/sf0.001").columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").collect() == []


def test_texts_stay_without_any_label_and_garbled_ones_go_whatever_their_label(spark, workdir):
    rng = random.Random(4)
    words = "the weather in this town is fine and she goes home again after a long day with other people who write letters".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    garbled = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(600)), base64.b64encode(rng.randbytes(600)).decode()]
    rows = [(k, prose(60 + k), "en") for k in range(30)] + [(40, prose(80), None), (41, "12 !", None), (42, "34 !", "en"), (43, None, None)]
    rows += [(50 + k, text, None) for k, text in enumerate(garbled)] + [(60, garbled[0], "en")]
    docs = spark.createDataFrame([(k, t, lang, "made up", len(t or "")) for k, t, lang in rows], SCHEMA)
    kept = lambda frame: {r.doc_id for r in corpus_pipeline.keep_texts_in_a_language(spark, frame, workdir).collect()}
    assert kept(docs.where("doc_id < 60")) == {*range(30), 40}
    assert kept(docs) == {*range(30), 40}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(30), 40, 50, 51, 60}


def test_every_text_is_compared_with_the_languages_once(spark, workdir):
    docs = spark.createDataFrame([(k, f"the weather is fine in town {k}", "en", "made up", 30) for k in range(9)], SCHEMA)
    plan = corpus_pipeline.keep_texts_in_a_language(spark, docs, workdir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
