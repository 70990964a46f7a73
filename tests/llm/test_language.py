from zlib import crc32

from salesmart.llm import jobs
from salesmart.llm.language import identify_language, learn_languages


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert got.keys() == {r.doc_id for r in rows}
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got.values())
    tested = [got[r.doc_id].lang_pred == r.lang for r in rows if r.lang and got[r.doc_id].held_out]
    assert len(tested) > 200 and sum(tested) > 0.97 * len(tested)


def test_odd_texts(spark):
    labelled = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "x", None)]
    schema = "doc_id long, text string, lang string"
    prototypes = learn_languages(spark.createDataFrame(labelled, schema))
    assert list(prototypes) == ["de", "en"]
    texts = [(1, "THE DOG"), (2, None), (3, ""), (4, "12 + 3!"), (5, "und die " * 50_000), (6, "中"), (7, "THE DOG")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'fr' as lang_pred", "1 as score")
    got = {r.doc_id: r.lang_pred for r in identify_language(frame, prototypes).collect()}
    assert got.pop(6) in prototypes
    assert got == {1: "en", 2: "und", 3: "und", 4: "und", 5: "de", 7: "en"}
    assert {r.lang_pred for r in identify_language(frame, {}).collect()} == {"und"}
    assert identify_language(frame.where("false"), prototypes).collect() == []
