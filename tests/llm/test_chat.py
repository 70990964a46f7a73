# All chat turns in this file are made up for the tests.
import hashlib

from salesmart.llm import chat, jobs


def digests(rows):
    """Expected digests by conversation, from (conversation, turn, role, text) rows."""
    turns = {}
    for key, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(key, []).append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, found in turns.items():
        loss = "".join(t for r, t in found if r == "assistant")
        yield key, (len(found), sha("".join(f"{r}\n{t}\n" for r, t in found)), len(loss), sha(loss))


def check(frame, rows):
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in frame.collect()}
    assert got == dict(digests(rows))


ODD = [
    (1, 0, "user", "Hi"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (2, 0, "user", "Hi"), (2, 1, "assistant", "No"),
    (2, 2, "us\ner\\n", "\n</turn>\n"), (3, 0, "user", "Hi"), (4, None, None, None), (4, 1, "assistant", "x\\"),
    (5, 0, "user", "Hi"), (5, 1, "assistant", "No"), (6, 0, "assistant", "\\\\</turn" * 3), (7, 2, "user", "b"), (7, 2, "user", "a"),
    (7, 2, "user", "a"), (8, 0, "assistant", "é" * 100_000), (9, 0, "user", ""),
]


def test_odd_turns_come_back(spark):
    frame = spark.createDataFrame(ODD, "conv_id long, turn long, role string, text string")
    check(jobs.conversation_digests(frame.selectExpr("*", "1 as turns", "2 as conversation")), ODD)
    assert jobs.conversation_digests(frame.where("false")).collect() == []


def test_shared_turns_stand_once_in_a_pack(spark):
    frame = spark.createDataFrame(ODD[:6] + ODD[8:10], "conv_id long, turn long, role string, text string").coalesce(1)
    packs = chat.pack_conversations(chat.join_turns(frame)).collect()
    if len({r.pack for r in packs}) == 1:
        assert sum(r.text.count("Hi") for r in packs) == 1
    for r in packs:
        assert r.position == sum(a.end - a.start for a in r.ancestors)
        assert all(a.end <= r.start for a in r.ancestors)
    small = chat.pack_conversations(chat.join_turns(frame), pack_chars=60)
    assert small.count() == len(packs) == 4
    back = {r.conversation: r.turns for r in chat.unpack_conversations(small).collect()}
    assert back == {r.conversation: r.turns for r in chat.join_turns(frame).collect()}


def test_all_conversations(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    check(jobs.conversation_digests(table), [(r.conv_id, r.turn, r.role, r.text) for r in table.collect()])
