import hashlib
import random
import re

from salesmart.llm import contamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=13):
    """(words, positions hit, items found) by trying every window at every place."""
    own, hit, found = words(text), set(), set()
    for key, item in items:
        item = words(item)
        size = min(window, len(item))
        for at in range(len(item) - size + 1) if size else ():
            for k in range(len(own) - size + 1):
                if own[k : k + size] == item[at : at + size]:
                    hit |= set(range(k, k + size))
                    found.add(key)
    return len(own), hit, sorted(found)


def compare(frame, texts, items):
    got = {r.doc_id: r for r in frame.collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        n, hit, found = expected(text, items)
        r = got[key]
        assert (r.n_words, r["items"]) == (n, found)
        assert [x for h in r.hits for x in range(h.start, h.end)] == sorted(hit)


def made_up(seed=1):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "É", "ü1", "x9"])
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 6, 13, 30])))) for k in range(6, 30)]
    items += [(7, "again a b"), (31, ""), (32, None), (None, "a a a"), (33, items[9][1]), (34, "Never-in_any,text")]
    texts = {k: " ".join(word() for _ in range(rng.choice([0, 3, 40]))) for k in range(20)}
    texts |= {50: None, 51: "", 52: "c " + (items[5][1] + "! c; ") * 3, 53: items[20][1].upper(), 54: "never in any text"}
    return texts, items


def test_hits_equal_a_direct_search(spark, monkeypatch):
    texts, items = made_up()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as n_words")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [(k, t) for k, t in items if k is not None]
    compare(contamination.find_passages(docs, bench), texts, known)
    monkeypatch.setattr(contamination, "BENCHMARK_BYTES", 300)  # several passes
    compare(contamination.find_passages(docs, bench), texts, known)
    kept = contamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns
    bad = {k for k, t in texts.items() for n, hit, _ in [expected(t, known)] if hit and 20 * len(hit) >= n}
    assert {r.doc_id for r in kept.collect()} == texts.keys() - bad


def test_rows_are_judged_by_their_own_text_whatever_their_id(spark, monkeypatch):
    item = " ".join(f"w{k}" for k in range(20))
    rows = [(1, item), (1, "clean"), (None, item), (None, "clean too"), (None, None), (2, f"{item} and more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as _contaminated", "2 as passages", "3 as Passages_")
    bench = spark.createDataFrame([(k, f"{item} {k}") for k in range(9)], "item_id long, text string")
    for limit in (contamination.BENCHMARK_BYTES, 200):  # one pass or several
        monkeypatch.setattr(contamination, "BENCHMARK_BYTES", limit)
        kept = contamination.remove_contaminated(docs, bench)
        assert kept.columns == docs.columns and sorted(str(r.text) for r in kept.collect()) == ["None", "clean", "clean too"]
        assert contamination.find_passages(docs, bench).count() == len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert contamination.find_passages(none, none).collect() == []
    assert [tuple(r) for r in contamination.find_passages(docs, none).collect()] == [(1, 2, [], [])]


def test_digests_of_whole_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert any(r.contaminated for r in got.values())
    for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 4 = 0 or doc_id > 180").collect():
        n, hit, found = expected(r.text, items)
        names = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        bad = bool(hit) and 20 * len(hit) >= n
        assert tuple(got[r.doc_id]) == (r.doc_id, n, len(hit), len(found), names, bad)
