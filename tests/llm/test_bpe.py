import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer as Reference

from salesmart.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(PATH)


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(PATH)


def test_tokens_equal_the_library_on_long_and_odd_runs(definition, reference):
    own, rng = bpe.Tokenizer(definition), random.Random(3)
    alphabets = ["ab", "etaoin shrdlu", "  \n\t x", "=-", "0123456789", "日本語テキスト", "aeéü\u2028\x1c"]
    texts = ["", " ", "it's we'LL", "<|endoftext|>a<|endoftext|>", "x" * 5000 + "<|endo"]
    texts += ["".join(rng.choice(a) for _ in range(n)) for a in alphabets for n in (5, 300, 4000)]
    # Vocabulary entries strung together: one run in which merges interact over long distances.
    vocabulary = sorted(t for t in reference.get_vocab() if t.isascii() and t.isalpha())
    texts += ["".join(rng.choice(vocabulary) for _ in range(800)) for _ in range(20)]
    for text in texts:
        ids = own.encode(text)
        assert list(bpe.unpacked(ids)) == reference.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(ids)) == text


def test_lookahead_follows_chains_of_later_merges():
    assert bpe.sufficient_lookahead([(b"b", b"c"), (b"a", b"b"), (b"x", b"ab")]) == 3
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"b", b"c")]) == 1
    assert bpe.sufficient_lookahead([]) == 0


def test_ids_that_split_a_character_decode_to_a_replacement(definition):
    own = bpe.Tokenizer(definition)
    first = bpe.unpacked(own.encode("\u0600"))
    assert len(first) == 2
    assert "".join(own.decode(bpe.packed(first[:1]))) == "\ufffd"


def test_columns_with_null_and_empty_texts(spark, definition):
    rows = spark.createDataFrame([(1, "Hello world"), (2, None), (3, ""), (4, "Hello world")], "id long, text string")
    ids = rows.select("id", bpe.encode("text", definition).alias("ids"))
    out = ids.select("id", bpe.token_count("ids"), bpe.decode("ids", definition)).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, 2, "Hello world"), (2, 0, ""), (3, 0, ""), (4, 2, "Hello world")]
    assert ids.where("false").select(bpe.decode("ids", definition)).collect() == []


def test_digests_of_whole_documents(spark, data_root, reference):
    from salesmart.llm import jobs

    folder = f"{data_root}/sf0.001"
    got = {r.doc_id: r for r in jobs.bpe_round_trip(spark, folder).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (got[key].n_tokens, got[key].ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert got[key].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
