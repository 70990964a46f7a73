"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, the assistant last. Every turn is kept, given
the other role, or deleted, and empty turns may be inserted. Of the cheapest
repairs, the one whose edits spell the first word in ASCII order counts: ``D``
for delete, ``I`` for insert, ``K`` for keep, ``R`` for a new role.

The choice is one of whole numbers. A repair is written as a number whose high
digits are its cost and whose low digits are its letters, from the left, with
zeros after the last one. The smallest number is the repair wanted, so a
shortest-path search over plain integers decides costs and ties alike.

Long conversations are cut into runs of turns. For each run the search gives the
best repair from every state it may start in to every state it may end in; these
are then joined to whole repairs by the same search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_dir

RUN_BITS = 10  # a run has up to 1024 turns
LETTERS = "\0DIKR"  # by their digit
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED = 1  # added for a truncated turn that is not deleted

# The last turn so far: none, system, user or assistant. What may follow each.
STATES = "0sua"
NEXT = {"0": "su", "s": "u", "u": "a", "a": "u"}
OWN_ONLY = "s"  # a role that is kept but never given
ROLES = {"u": "user", "a": "assistant"}

Best = dict[str, int]  # by state, the number of the best repair from there on


def _turn_edits(state: str, initial: str, fault: str) -> Iterator[tuple[int, str, str]]:
    """(cost, letter, next state) of all that can be done with a turn."""
    yield edit_cost("D", fault), "D", state
    if fault not in ("blank", "duplicate"):
        for new in NEXT[state]:
            if new == initial:
                yield edit_cost("K", fault), "K", new
            elif new != OWN_ONLY:
                yield edit_cost("R", fault), "R", new


def edit_cost(letter: str, fault: str | None) -> int:
    return COSTS[letter] + TRUNCATED * (fault == "truncated" and letter != "D")


def _put_before(cost: int, letters: int, size: int, rest: int, width: int) -> int:
    """The number of a repair that starts with ``size`` letters and goes on as ``rest``."""
    high, low = rest >> 3 * width, rest & ((1 << 3 * width) - 1)
    return (cost + high << 3 * width) + (letters << 3 * (width - size)) + (low >> 3 * size)


def _with_inserts(best: Best, width: int) -> Best:
    """The best repairs if turns may be inserted first; two in a row are all that can help."""
    for _ in range(2):
        longer = dict(best)
        for state in STATES:
            for new in NEXT[state]:
                if new != OWN_ONLY and new in best:
                    number = _put_before(COSTS["I"], LETTERS.index("I"), 1, best[new], width)
                    longer[state] = min(number, longer.get(state, number))
        best = longer
    return best


def best_repairs(turns: list[tuple[str, str]], end: str) -> dict[str, tuple[int, str]]:
    """Cost and letters of the best repair of a run of turns, by the state before it, if it ends in ``end``.

    A turn is the first letter of its role and its fault. Turns are inserted before a turn or at the end.
    """
    width = 3 * len(turns) + 2
    best = _with_inserts({end: 0}, width)
    for initial, fault in reversed(turns):
        before: Best = {}
        for state in STATES:
            numbers = [
                _put_before(cost, LETTERS.index(letter), 1, best[new], width)
                for cost, letter, new in _turn_edits(state, initial, fault) if new in best]
            if numbers:
                before[state] = min(numbers)
        best = _with_inserts(before, width)
    return {state: (number >> 3 * width, _spelled(number, width)) for state, number in best.items()}


def _spelled(number: int, width: int) -> str:
    digits = format(number & ((1 << 3 * width) - 1), f"0{width}o")
    return digits.rstrip("0").translate({ord(str(k)): letter for k, letter in enumerate(LETTERS)})


def joined_repair(runs: list[dict[tuple[str, str], tuple[int, str]]]) -> list[tuple[str, str]]:
    """State before each run and its letters, in the best repair of the whole conversation."""
    digits = str.maketrans({letter: str(k) for k, letter in enumerate(LETTERS)})
    width = sum(max(len(letters) for _, letters in run.values()) for run in runs) + 1
    best: Best = {"0": 0, "a": 0}
    chosen = []
    for run in reversed(runs):
        ways: dict[str, list] = {}
        for (start, end), (cost, letters) in run.items():
            if end in best:
                number = _put_before(cost, int(letters.translate(digits) or "0", 8), len(letters), best[end], width)
                ways.setdefault(start, []).append((number, end, letters))
        decided = {start: min(found) for start, found in ways.items()}
        best = {start: number for start, (number, _, _) in decided.items()}
        chosen.append(decided)
    state, path = "0", []
    for decided in reversed(chosen):
        _, end, letters = decided[state]
        path.append((state, letters))
        state = end
    return path


def repair_conversations(
    conversations: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """All edits of the best repair of every conversation, one row each, in the order of ``step``.

    Returns ``id``, ``step``, ``edit`` (``K``, ``R``, ``D`` or ``I``), its ``cost``, ``new_role``
    (NULL if deleted), the ``turn``, ``role`` and ``text`` of the edited turn (NULL for
    inserted ones), ``fault`` and ``follows`` (false if the role cannot stand
    after that of the turn before). Rows that are not deleted make up the
    repaired conversation.

    Turns are taken by number, NULLs first, then role and text. The first fault
    that applies counts: ``blank`` (nothing but white space), ``duplicate`` (role
    and text as in an earlier turn) or ``truncated`` (does not end in a full
    stop, exclamation or question mark). A NULL role or text counts as one space.
    Rows with a NULL id are one conversation. Other columns are ignored.
    """
    spark = conversations.sparkSession
    folder = scratch_dir(spark, "repair")
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    rows = conversations.select(
        F.col(id).alias("id"), F.col(turn).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    # Equal rows may part company at a border between tasks, so any number of them can be dealt out.
    order = ["id", "turn", "role", "text", "any"]
    rows.withColumn("any", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order) \
        .drop("any").withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns")

    turns = read("turns")
    first = turns.groupBy("id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("first"))
    last_sign = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    fault = F.when(last_sign == "", "blank").when(F.col("first").isNull(), "duplicate") \
        .when(~last_sign.isin(".", "!", "?"), "truncated").otherwise("")
    marked = turns.join(first, "place", "left").select(
        "id", "place", F.shiftright("place", RUN_BITS).alias("run"), F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    id_type = marked.schema["id"].dataType.simpleString()
    ways = "array<struct<start: string, end: string, cost: long, letters: string>>"
    marked.repartition("run").sortWithinPartitions("place").mapInArrow(
        _repair_runs, f"id {id_type}, place long, initials array<string>, faults array<string>, ways {ways}"
    ).write.parquet(f"{folder}/runs")
    read("runs").repartition("id").sortWithinPartitions("id", "place").mapInArrow(
        _join_runs, f"id {id_type}, step long, place long, edit string, cost long, new_role string, fault string, follows boolean"
    ).write.parquet(f"{folder}/edits")
    edits = read("edits").join(turns.drop("id"), "place", "left")
    kept_role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    return edits.select(F.col("id").alias(id), "step", "edit", "cost", kept_role.alias("new_role"), "turn", "role", "text", "fault", "follows")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    batch: list[dict] = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch = []
    yield pa.RecordBatch.from_pylist(batch, schema)


def _repair_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in each run: its turns, and the best repair between any two states."""
    first = next(batches, None)
    if first is None:
        return
    way = pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("letters", pa.string())])
    texts = pa.list_(pa.string())
    schema = pa.schema([
        ("id", first.schema.field("id").type), ("place", pa.int64()), ("initials", texts), ("faults", texts), ("ways", pa.list_(way))])

    def found():
        for _, same in groupby(_rows(_chained(first, batches)), key=lambda r: (r["run"], r["id"])):
            turns = list(same)
            pairs = [(t["initial"], t["fault"]) for t in turns]
            ways = [
                {"start": start, "end": end, "cost": cost, "letters": letters}
                for end in STATES for start, (cost, letters) in best_repairs(pairs, end).items()]
            initials, faults = zip(*pairs)
            yield {"id": turns[0]["id"], "place": turns[0]["place"], "initials": initials, "faults": faults, "ways": ways}

    yield from _in_batches(found(), schema)


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of the best repair of each conversation."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([
        ("id", first.schema.field("id").type), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
        ("cost", pa.int64()), ("new_role", pa.string()), ("fault", pa.string()), ("follows", pa.bool_())])

    def edits():
        for key, same in groupby(_rows(_chained(first, batches)), key=lambda r: r["id"]):
            runs = list(same)
            path = joined_repair([{(w["start"], w["end"]): (w["cost"], w["letters"]) for w in r["ways"]} for r in runs])
            step, last = 0, None
            for run, (state, letters) in zip(runs, path):
                turns = iter(zip(range(run["place"], run["place"] + len(run["initials"])), run["initials"], run["faults"]))
                for letter in letters:
                    step += 1
                    edit = {"id": key, "step": step, "edit": letter}
                    if letter != "I":
                        edit["place"], initial, edit["fault"] = next(turns)
                        edit["follows"] = last is None or last + initial in ("su", "ua", "au")
                        last = initial
                    if letter != "D":
                        state = initial if letter == "K" else next(s for s in NEXT[state] if s != OWN_ONLY)
                        edit["new_role"] = ROLES.get(state)
                    edit["cost"] = edit_cost(letter, edit.get("fault"))
                    yield edit

    yield from _in_batches(edits(), schema)
