"""Secrets in texts: fixed patterns, and a conditional random field that finds more.

The patterns name assignments to password-like names, access key ids and long
hexadecimal strings. What they find in a bounded sample of texts trains a
linear-chain conditional random field, which tags tokens as beginning a secret,
inside one or outside. Its features are the shape of a token, the words and
symbols around it and what the file is like, so it also finds secrets that no
pattern describes. The field tags every token, in overlapping windows, and a
token takes its tag from the window in which it stands farther from the edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.samples import sample_rows
from salesmart.operators.relational import stored

ASSIGNED = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
LEAST_ASSIGNED = 6

TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
BEGIN, INSIDE, OUTSIDE = range(3)
FEATURE_BITS = 16  # samples carry features as 16-bit numbers
FEATURES = 1 << FEATURE_BITS
MIXERS = np.random.default_rng(3).integers(1 << 62, 1 << 63, 12, np.uint64) * np.uint64(2) + np.uint64(1)
WINDOW = 64
OVERLAP = 24
CHARS_AT_ONCE = 1_000_000
KEPT_TOKENS = 200_000
GAP = 3  # places without a token between texts, as many as features look back
SAMPLE_DOCUMENTS = 8_000
SAMPLE_WINDOWS = 6_000
SAMPLE_TASKS = 32


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that the patterns find, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


def shape(token: str) -> str:
    """Classes of characters in their order, each run once: A, a, 9 or the symbol itself."""
    return "".join(k for k, _ in groupby("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token))


class TokenCodes(dict):
    """The word, shape and size of every token as one number above 0; keeps those of recent tokens."""

    def __missing__(self, token: str) -> int:
        word = crc32((token.lower() if token.isalpha() or len(token) == 1 else "#").encode())
        outline = "a" if token.isalpha() and token.islower() else shape(token)
        outline = crc32(("mixed" if len(outline) > 4 else outline).encode()) & 0xFFFF
        size = min(len(token), 48).bit_length() if len(token) < 16 else min(16 + len(token) // 8, 127)
        self[token] = code = word << 24 | outline << 8 | size
        return code

    def of(self, text: str) -> np.ndarray:
        """The numbers of all tokens of a text."""
        if len(self) > KEPT_TOKENS:
            self.clear()
        tokens = TOKEN.findall(text)
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


_codes = TokenCodes()


def features(codes: np.ndarray, settings: np.ndarray | bool) -> np.ndarray:
    """Hashed features of every token, eight in a row. A code of 0 stands for no token."""
    padded = np.r_[0, 0, 0, codes, 0].astype(np.uint64)
    word, outline, size = padded >> np.uint64(24), padded >> np.uint64(8) & np.uint64(0xFFFF), padded & np.uint64(0xFF)
    word, outline, size = word * MIXERS[0], outline * MIXERS[1], (size + np.uint64(1)) * MIXERS[2]
    at = lambda values, shift: values[3 + shift : len(values) - 1 + shift]
    own, before, long = at(outline, 0), at(word, -1), at(size, 0)
    rows = (
        own + long, own, long + np.asarray(settings, np.uint64) * MIXERS[3], before + own, at(word, -2) * MIXERS[3] + before,
        at(word, -3) + own, at(word, 1) + own, at(outline, -1) * MIXERS[3] + own)
    found = np.empty((len(rows), len(codes)), np.int32)
    for k, row in enumerate(rows):
        found[k] = (row + np.uint64(k)) * MIXERS[k + 4] >> np.uint64(64 - FEATURE_BITS)
    return found.T


def window_starts(tokens: int) -> np.ndarray:
    """Where the windows over so many tokens start; each overlaps the one before by OVERLAP tokens."""
    return np.arange(0, max(tokens - OVERLAP, 1), WINDOW - OVERLAP)


def is_settings(text: str) -> bool:
    """Whether a text reads like settings or code rather than prose."""
    return text.count("=") + text.count("{") > (1 + text.count("\n")) / 4


class SecretTagger:
    """A linear-chain conditional random field over the three tags."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @staticmethod
    def train(examples: list[tuple[np.ndarray, np.ndarray]], rounds: int = 120, decay: float = 1e-3) -> SecretTagger:
        """Fit to (features, tags) windows by the gradient of their log likelihood."""
        weights, moves = np.zeros((FEATURES + 1, 3)), np.zeros((3, 3))
        moves[OUTSIDE, INSIDE] = -1e3  # inside only follows a beginning
        if not examples:
            weights[:, :2] = -1.0
            return SecretTagger(weights, moves)
        size, n = max(len(t) for _, t in examples), len(examples)
        used, tags = np.full((n, size, 8), FEATURES, np.int32), np.full((n, size), OUTSIDE)
        for k, (found, tag) in enumerate(examples):
            used[k, : len(tag)], tags[k, : len(tag)] = found, tag
        real = (used[:, :, 0] < FEATURES).astype(float)
        columns = [used[:, :, k].ravel() for k in range(8)]
        truth = np.eye(3)[tags]
        true_moves = np.einsum("nta,ntb,nt->ab", truth[:, :-1], truth[:, 1:], real[:, 1:])
        step = [np.zeros_like(weights), np.zeros_like(moves)]
        scale = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
        for _ in range(rounds):
            emit = _emissions(weights, used)
            tag_odds, move_odds = _marginals(emit, moves, real)
            miss = (truth - tag_odds) * real[:, :, None]
            grad = np.stack([sum(np.bincount(u, miss[:, :, s].ravel(), FEATURES + 1) for u in columns) for s in range(3)], 1)
            for k, (value, g) in enumerate(((weights, grad - decay * n * weights * 0.01), (moves, true_moves - move_odds))):
                step[k] = 0.8 * step[k] + 0.2 * g
                scale[k] += g * g
                value += 0.5 * step[k] / np.sqrt(scale[k])
            weights[FEATURES] = 0
            moves[OUTSIDE, INSIDE] = -1e3
        return SecretTagger(weights, moves)

    def tag(self, codes: np.ndarray, settings: np.ndarray | bool) -> np.ndarray:
        """The likeliest tags of all tokens, by the Viterbi recursion in every window."""
        emit = _emissions(self.weights.astype(np.float32), features(codes, settings))
        emit[codes == 0] = (-1e6, -1e6, 0)
        starts = window_starts(len(codes))
        emit = np.r_[emit, np.full((starts[-1] + WINDOW - len(codes), 3), (-1e6, -1e6, 0), np.float32)]
        moves = self.moves.astype(np.float32)
        best = emit[starts] + np.array([0, -1e6, 0], np.float32)
        back = np.empty((WINDOW, len(starts), 3), np.int8)
        for t in range(1, WINDOW):
            options = best[:, :, None] + moves
            back[t] = options.argmax(1)
            best = options.max(1) + emit[starts + t]
        tags = np.empty((len(starts), WINDOW), np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(WINDOW - 1, 0, -1):
            tags[:, t - 1] = back[t, np.arange(len(starts)), tags[:, t]]
        half = OVERLAP // 2
        return np.r_[tags[0, :half], tags[:, half : WINDOW - half].ravel(), tags[-1, WINDOW - half :]][: len(codes)]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of every secret that the field finds in a text."""
        return self.spans_of_all([text])[0]

    def spans_of_all(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """``spans`` of many texts, which is faster than one by one."""
        found, at = [], 0
        while at < len(texts):
            end, chars = at + 1, len(texts[at])
            while end < len(texts) and chars + len(texts[end]) <= CHARS_AT_ONCE:
                chars += len(texts[end])
                end += 1
            some = texts[at:end]
            codes = [_codes.of(text) for text in some]
            sizes = [len(c) + GAP for c in codes]
            gap = np.zeros(GAP, np.int64)
            tags = self.tag(
                np.concatenate([part for c in codes for part in (c, gap)]), np.repeat([is_settings(t) for t in some], sizes))
            found += [_spans(t, own[:-GAP]) for t, own in zip(some, np.split(tags, np.cumsum(sizes)[:-1]))]
            at = end
        return found


def _spans(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of every run of tokens tagged as one secret."""
    if (tags == OUTSIDE).all():
        return []
    found, before = [], OUTSIDE
    for m, tag in zip(TOKEN.finditer(text), tags.tolist()):
        if tag == BEGIN or tag == INSIDE and before == OUTSIDE:
            found.append((m.start(), m.end()))
        elif tag == INSIDE:
            found[-1] = (found[-1][0], m.end())
        before = tag
    return found


def _emissions(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The sums of the weights of every token's features, for each tag."""
    total = np.take(weights, found[..., 0], axis=0)
    for k in range(1, found.shape[-1]):
        total += np.take(weights, found[..., k], axis=0)
    return total


def _marginals(emit: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of every token and expected moves, by forward and backward sums."""
    n, size, _ = emit.shape
    emit = np.exp(emit - emit.max(2, keepdims=True))
    change, forward, backward = np.exp(moves), np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] * (1, 0, 1)
    for t in range(1, size):
        forward[:, t] = forward[:, t - 1] @ change * emit[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    expected = np.zeros((3, 3))
    for t in range(size - 1, 0, -1):
        onward = emit[:, t] * backward[:, t]
        pair = forward[:, t - 1, :, None] * change * onward[:, None]
        expected += (pair * (real[:, t] / pair.sum((1, 2)))[:, None, None]).sum(0)
        # Padding after the end of a window must not weigh on its tags.
        backward[:, t - 1] = np.where(real[:, t, None] > 0, onward @ change.T, 1)
        backward[:, t - 1] /= backward[:, t - 1].sum(1, keepdims=True)
    odds = forward * backward
    return odds / odds.sum(2, keepdims=True), expected


def learn_secrets(
    documents: DataFrame, id: str = "doc_id", text: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS, sample_windows: int = SAMPLE_WINDOWS,
) -> SecretTagger:
    """Train the field on what the patterns find in a sample of texts.

    Takes about ``sample_documents`` texts, those that have the smallest hashes
    with their ids, and of their windows at most ``sample_windows``, those with a
    secret first. Repeated rows count once.
    """
    rows = documents.select(F.lit(0).alias("all"), F.col(id).alias("id"), F.col(text).alias("text"))
    chosen = sample_rows(rows, sample_documents, by="all")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = [x for t in batch.column("text")[at : at + 256] for x in _examples(t.as_py() or "")]
                used, tags = ([f.astype(np.uint16).tobytes() for f, _ in found], [t.tobytes() for _, t in found])
                plain = [bool((t == OUTSIDE).all()) for _, t in found]
                yield pa.record_batch([pa.array(plain, pa.bool_()), pa.array(used, pa.binary()), pa.array(tags, pa.binary())],
                                      ["plain", "used", "tags"])

    # Few bytes but much work, so the texts are dealt over several tasks.
    dealt = chosen.select("text").repartition(SAMPLE_TASKS, F.xxhash64("text"))
    found = dealt.mapInArrow(examples, "plain boolean, used binary, tags binary")
    # Stored first, as collecting them at once would send so many from every task.
    found = stored(found.orderBy("plain", F.xxhash64("used"), "used").limit(sample_windows), "windows")
    return SecretTagger.train([
        (np.frombuffer(r.used, np.uint16).reshape(-1, 8), np.frombuffer(r.tags, np.int8).astype(int))
        for r in found.orderBy("plain", F.xxhash64("used"), "used").collect()])


def _examples(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of a text with the tags that the patterns give.

    Those with an assignment come a second time with letters alone as its value,
    so that the field learns from what stands around a secret, not only from its look.
    """
    yield from _tagged_windows(text)
    spelled = ASSIGNED.sub(_spell, text)
    if spelled != text:
        yield from (x for x in _tagged_windows(spelled) if (x[1] != OUTSIDE).any())


def _spell(assignment: re.Match) -> str:
    """An assignment with a value of 8 to 23 letters, made from its own."""
    value = assignment[2]
    if len(value) < LEAST_ASSIGNED:
        return assignment[0]
    letters = "".join(c if c.isalpha() else chr(ord("a") + ord(c) % 26) for c in value.lower())
    return assignment[0][: -len(value)] + (letters * 4)[: 8 + crc32(value.encode()) % 16]


def _tagged_windows(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of a text with their tags: only the value of an assignment is secret."""
    secret = [(m.start(2), m.end(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    secret += [(a, b) for a, kind, b in pattern_spans(text) if kind]
    codes = _codes.of(text)
    if not len(codes):
        return
    tags = np.full(len(codes), OUTSIDE, np.int8)
    if secret:
        starts, ends = np.array([m.span() for m in TOKEN.finditer(text)]).T
        for a, b in secret:
            inside = np.flatnonzero((a <= starts) & (ends <= b))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
    found = features(codes, is_settings(text))
    for start in window_starts(len(codes)):
        own = tags[start : start + WINDOW].copy()
        if own[0] == INSIDE:
            own[0] = BEGIN
        yield found[start : start + WINDOW], own


def all_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, int]]:
    """What the patterns find, and what the field finds besides, by start and kind."""
    return all_spans_of_all([text], tagger)[0]


def all_spans_of_all(texts: list[str], tagger: SecretTagger) -> list[list[tuple[int, int, int]]]:
    """``all_spans`` of many texts, which is faster than one by one."""
    found = []
    for text, tagged in zip(texts, tagger.spans_of_all(texts)):
        known = pattern_spans(text)
        more = [(a, 3, b) for a, b in tagged if b - a >= LEAST_ASSIGNED and not any(x < b and a < y for x, _, y in known)]
        found.append(sorted(known + more))
    return found


def find_secrets(documents: DataFrame, tagger: SecretTagger, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every whole text: (``id``, ``secrets``), a list of (kind, start, end) by start.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns, and ``model``
    for what the field adds outside of them. Positions count code points, ends
    are exclusive. A NULL or empty text has none. Other columns are ignored.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
                     for spans in all_spans_of_all([t or "" for t in batch.column(1).to_pylist()], tagger)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id)


def mask_secrets(documents: DataFrame, tagger: SecretTagger, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``; all else stays."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        spans = all_spans_of_all([t or "" for t in texts], tagger)
        return pa.array((None if t is None else _masked(t, own, mask) for t, own in zip(texts, spans)), pa.string())

    return documents.withColumn(text, masked(text))


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
