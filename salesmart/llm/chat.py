"""Conversations as training text: a prefix tree that holds shared turns once.

Conversations are sorted by their turns, so those that share initial turns
follow each other as in a depth-first walk of their prefix tree. Each adds a
branch: the turns that the one before it does not have. Branches follow each
other in packs of bounded length, and a pack starts with whole conversations,
so that it can be trained on alone. A branch knows where its ancestors stand in
the pack, which is all that it may attend to besides itself, and at which
position it continues them. Characters are the unit of all lengths.

A turn is written as ``<turn role``, its text and ``</turn>``, each on lines of
their own. In a text, every ``</turn`` gets one more backslash in front.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "\n</turn>\n"
PACK_CHARS = 1 << 20
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
BRANCH = {
    "pack": pa.string(), "start": pa.int64(), "position": pa.int64(), "text": pa.string(), "ancestors": SPANS,
    "loss": SPANS, "conversation": pa.string(),
}
BRANCH_SCHEMA = (
    "pack string, start long, position long, text string, ancestors array<struct<start: bigint, end: bigint>>, "
    "loss array<struct<start: bigint, end: bigint>>, conversation string")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends in it."""
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    text = re.sub(r"(\\*</turn)", r"\\\1", text)
    start = len(OPEN) + len(role) + 1
    return f"{OPEN}{role}\n{text}{CLOSE}", start, start + len(text)


def unescape(text: str) -> str:
    """A text as it was before it went into the template."""
    return re.sub(r"\\(\\*</turn)", r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of every turn in a formatted conversation."""
    at = 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(CLOSE, line)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + len(OPEN) : line])
        yield role, unescape(formatted[line + 1 : end])
        at = end + len(CLOSE)


def join_turns(
    conversations: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: (``id``, turns, conversation), the last being a digest of its turns.

    Turns stand in the order of ``turn``, NULL first; rows with the same turn by
    role and text. NULL roles and texts are empty ones. Other columns are ignored.
    """
    filled = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = conversations.groupBy(F.col(id).alias("_id")).agg(F.array_sort(F.collect_list(filled)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.select(F.col("_id").alias(id), turns.alias("turns")).withColumn("conversation", F.sha2(F.to_json("turns"), 256))


def pack_conversations(joined: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """The branches of the prefix tree of conversations from ``join_turns``, equal ones once.

    One row per branch: ``pack``, ``start`` (its place in the pack), ``position``
    (position id of its first character, which continues its ancestors), ``text``,
    ``ancestors`` (places in the pack that it attends to), ``loss`` (places of the
    assistant's texts in the branch) and ``conversation`` (the one that ends here).
    """
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path")
    ordered = joined.select("conversation", "turns").dropDuplicates(["conversation"]).select("*", path) \
        .repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, size, before, places = None, 0, [], []
        for batch in batches:
            rows = []
            for name, turns in zip(batch.column("conversation").to_pylist(), batch.column("turns").to_pylist()):
                parts = [format_turn(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(parts), len(before)) and parts[shared][0] == before[shared]:
                    shared += 1
                if pack is None or size + sum(len(p) for p, _, _ in parts[shared:]) > pack_chars:
                    pack, size, shared = name, 0, 0
                places, loss, start = places[:shared], [], size
                for (part, a, b), turn in zip(parts[shared:], turns[shared:]):
                    if turn["role"] == "assistant":
                        loss.append({"start": size + a, "end": size + b})
                    places.append((size, size + len(part)))
                    size += len(part)
                before = [p for p, _, _ in parts]
                rows.append((
                    pack, start, sum(b - a for a, b in places[:shared]), "".join(before[shared:]),
                    _merged(places[:shared]), loss, name))
            columns = zip(*rows) if rows else [()] * len(BRANCH)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, BRANCH.values())], list(BRANCH))

    return ordered.select("conversation", "turns").mapInArrow(branches, BRANCH_SCHEMA)


def _merged(places: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Adjoining places as one each."""
    found: list[dict[str, int]] = []
    for start, end in places:
        if found and found[-1]["end"] == start:
            found[-1]["end"] = end
        else:
            found.append({"start": start, "end": end})
    return found


def unpack_conversations(branches: DataFrame) -> DataFrame:
    """Every conversation read back from its pack: (conversation, turns, loss_text, formatted_chars).

    ``loss_text`` is what the loss mask covers, as it was before it was escaped.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, whole, loss = None, "", []
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["pack"] != pack:
                    pack, whole, loss = row["pack"], "", []
                whole += row["text"]
                loss += [(s["start"], s["end"]) for s in row["loss"]]
                places = [*((s["start"], s["end"]) for s in row["ancestors"]), (row["start"], len(whole))]
                formatted = "".join(whole[a:b] for a, b in places)
                masked = [x for a, b in places for x in loss[bisect_left(loss, (a,)) : bisect_left(loss, (b,))]]
                rows.append((
                    row["conversation"], [{"role": r, "text": t} for r, t in parse_turns(formatted)],
                    "".join(unescape(whole[a:b]) for a, b in masked), len(formatted)))
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.string(), TURNS, pa.string(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["conversation", "turns", "loss_text", "formatted_chars"])

    streams = branches.repartition("pack").sortWithinPartitions("pack", "start")
    return streams.mapInArrow(
        unpack, "conversation string, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
