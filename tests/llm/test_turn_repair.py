import hashlib
import random

import pytest

from salesmart.llm import jobs, turn_repair

# All turns below are made up for the tests.
SPACE = " \t\n\v\f\r"
COST = {"D": 3, "I": 2, "K": 0, "R": 2}


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        body = text.strip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, edits, repaired turns) of the best of all repairs, by trying them all."""
    faults, found = faults_of(turns), []

    def follows(done, initial):
        last = done[-1][0][:1] if done else ""
        return (last + initial) in ("s", "u", "su", "ua", "au")

    def go(k, cost, edits, done, inserted):
        if k == len(turns) and (not done or done[-1][0][:1] == "a"):
            found.append((cost, edits, done))
        for role in ("user", "assistant") if inserted < 2 else ():
            if follows(done, role[0]):
                go(k, cost + 2, edits + "I", done + [(role, "")], inserted + 1)
        if k == len(turns):
            return
        role, text = turns[k]
        go(k + 1, cost + 3, edits + "D", done, 0)
        if faults[k] in ("blank", "duplicate"):
            return
        more = faults[k] == "truncated"
        if role and follows(done, role[0]):
            go(k + 1, cost + more, edits + "K", done + [turns[k]], 0)
        for given in ("user", "assistant"):
            if follows(done, given[0]):
                go(k + 1, cost + 2 + more, edits + "R", done + [(given, text)], 0)

    go(0, 0, "", [], 0)
    return min(found)


def compare(frame, conversations):
    edits = {}
    for r in turn_repair.repair_conversations(frame).orderBy("conv_id", "step").collect():
        edits.setdefault(r.conv_id, []).append(r)
    assert edits.keys() == conversations.keys()
    for key, turns in conversations.items():
        cost, letters, repaired = cheapest(turns)
        got = edits[key]
        assert ("".join(r.edit for r in got), sum(r.cost for r in got)) == (letters, cost)
        assert [(r.new_role, r.text or "") for r in got if r.edit != "D"] == repaired
        assert [r.fault for r in got if r.edit != "I"] == faults_of(turns)


@pytest.mark.parametrize("run_bits", [10, 1])
def test_repairs_are_the_best_of_all(spark, monkeypatch, run_bits):
    monkeypatch.setattr(turn_repair, "RUN_BITS", run_bits)  # conversations in one run, or in runs of two turns
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "no", " ", "Why?", "a. ", "é!", "b.\n\v", ""]
    conversations = {k: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for k in range(150)}
    rows = [(key, turn * 3, *t) for key, turns in conversations.items() for turn, t in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as step", "2 as place")
    compare(frame, conversations)


def test_null_values_and_repeated_rows(spark):
    rows = [(1, None, "user", "Now?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 2, None, None),
            (None, 0, "user", "x"), (None, None, None, "y.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    compare(frame, {
        1: [("user", "Now?"), ("assistant", "Yes."), ("assistant", "Yes."), (" ", " ")], None: [(" ", "y."), ("user", "x")]})
    assert turn_repair.repair_conversations(frame.where("false")).collect() == []


def test_long_conversation_is_repaired_in_runs(spark):
    turns = [("user" if k % 2 == 0 else "assistant", f"{k}.") for k in range(5000)]
    del turns[3001]
    frame = spark.createDataFrame([(7, k, *t) for k, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    r = jobs.conversation_repairs(frame).first()
    assert (r.cost, r.illegal, r.audit) == (2, 1, "K" * 3001 + "I" + "K" * 1998)
    turns.insert(3001, ("assistant", ""))
    assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
