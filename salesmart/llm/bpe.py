"""Byte-level BPE encoding and decoding of whole texts, in bounded memory.

Encoding is a streaming transducer. A merge list only lets text to the right
of a position change the tokens to its left over a bounded distance: a change
moves left by one merge at a time, and each such merge must come later in the
list than the one before it. ``Tokenizer`` computes the longest such chain, the
sufficient lookahead, once per merge list. A run of letters, digits or symbols
is then merged window by window, and every token that ends at least a lookahead
before the window's end is emitted, since nothing further on can change it.

Decoding feeds the bytes of each token to an incremental UTF-8 decoder, so a
character split between two tokens comes out whole.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import sys
from array import array
from collections.abc import Iterator
from itertools import islice, repeat

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs that are merged on their own: contractions, words, numbers, symbols, white space.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A run never continues over this spot, so a text can be cut there.
CUT = regex.compile(r"(?<=\S)\s")
SLICE_CHARS = 1 << 16
CACHED_RUNS = 150_000
KEPT_RUNS = 40_000
CACHED_BYTES = 64
NO_MERGE = 1 << 62


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 bytes stand for themselves; the others, in order, are
    written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Tokenizer:
    """One byte-level BPE vocabulary, from the JSON text of its tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normalizer or prefix space is needed")
        to_byte, vocab = byte_characters(), model["vocab"]
        spell = lambda token: bytes(to_byte[c] for c in token)
        self.token_bytes = {i: spell(t) for t, i in vocab.items()}
        self.byte_ids = [vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], int] = {}  # pair -> rank and merged id in one integer
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        for rank, (a, b) in enumerate(pairs):
            self.merges[vocab[a], vocab[b]] = rank << 32 | vocab[a + b]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that strip or need word borders are not supported")
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        longest = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.specials = regex.compile("|".join(longest)) if longest else None
        self.lookahead = sufficient_lookahead([(spell(a), spell(b)) for a, b in pairs])
        self.window = 2 * self.lookahead + max(map(len, self.token_bytes.values()))
        self.runs = _RunCache(self)

    def merge(self, piece: bytes) -> list[int]:
        """The tokens of one window: the earliest merge of the list first, the leftmost of equals."""
        ids, get = [self.byte_ids[b] for b in piece], self.merges.get
        if len(ids) > 48:
            return self._merge_long(ids)
        ranks = list(map(get, zip(ids, ids[1:]), repeat(NO_MERGE)))
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            ids[at] = best & 0xFFFFFFFF
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = get((ids[at], ids[at + 1]), NO_MERGE)
            if at:
                ranks[at - 1] = get((ids[at - 1], ids[at]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of candidate merges, for long windows."""
        get, end = self.merges.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(m, i) for i, m in enumerate(map(get, zip(ids, ids[1:]))) if m is not None]
        heapq.heapify(heap)
        while heap:
            m, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j == end or get((ids[i], ids[j])) != m:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = m & 0xFFFFFFFF, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
                if (m := get((ids[i], ids[after[i]]))) is not None:
                    heapq.heappush(heap, (m, i))
            if before[i] >= 0 and (m := get((ids[before[i]], ids[i]))) is not None:
                heapq.heappush(heap, (m, before[i]))
        return [x for x in ids if x >= 0]

    def stable_tokens(self, run: bytes) -> Iterator[int]:
        """The tokens of a run, each as soon as nothing after it can change it."""
        start = 0
        while len(run) - start > self.window:
            stable = start + self.window - self.lookahead
            for token in self.merge(run[start : start + self.window]):
                if start + len(self.token_bytes[token]) > stable:
                    break
                start += len(self.token_bytes[token])
                yield token
        yield from self.merge(run[start:])

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed little-endian unsigned 32-bit integers."""
        out, at = bytearray(), 0
        for m in self.specials.finditer(text) if self.specials else ():
            self._encode_plain(text, at, m.start(), out)
            out += packed([self.special[m[0]]])
            at = m.end()
        self._encode_plain(text, at, len(text), out)
        return bytes(out)

    def _encode_plain(self, text: str, start: int, end: int, out: bytearray) -> None:
        if (start, end) != (0, len(text)):
            text = text[start:end]
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + SLICE_CHARS)
            to = cut.start() if cut else len(text)
            out += b"".join(map(self.runs.__getitem__, RUNS.findall(text[at:to] if cut or at else text)))
            at = to

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of packed ids, in parts; bytes that are not UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * SLICE_CHARS):
            part = unpacked(ids[at : at + 4 * SLICE_CHARS])
            yield decoder.decode(b"".join(map(self.token_bytes.__getitem__, part)))
        yield decoder.decode(b"", final=True)


class _RunCache(dict):
    """Packed tokens of short runs. When it is full, those seen first stay: frequent words come early."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, run: str) -> bytes:
        piece = run.encode()
        if len(piece) > CACHED_BYTES:
            return packed(self.tokenizer.stable_tokens(piece))
        if len(self) >= CACHED_RUNS:
            self.trim()
        self[run] = found = packed(self.tokenizer.merge(piece))
        return found

    def trim(self) -> None:
        """Keep KEPT_RUNS runs only."""
        kept = list(islice(self.items(), KEPT_RUNS))
        self.clear()
        self.update(kept)


def packed(ids) -> bytes:
    """Integers as little-endian unsigned 32-bit values."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


def unpacked(ids: bytes) -> array:
    """The inverse of ``packed``."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end beyond which nothing can change the token.

    A merge (u, v) moves the border of what later text can change to the start
    of u. The next merge that moves it further ends in a token that starts with
    u, and stands later in the list. The result is the greatest total length of
    u over such chains.
    """
    reach: dict[bytes, int] = {}  # left part -> longest chain that ends with it so far
    longest = 0
    for u, v in merges:
        chain = len(u) + max((reach.get(v[:n], 0) for n in range(1, len(v) + 1)), default=0)
        if chain > reach.get(u, 0):
            reach[u] = chain
            longest = max(longest, chain)
    return longest


_LOADED: dict[str, Tokenizer] = {}


def _loaded(definition: str) -> Tokenizer:
    """One tokenizer per worker process; a few are kept."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        if len(_LOADED) >= 2:
            _LOADED.clear()
        _LOADED[key] = Tokenizer(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file; it is sent to the tasks, which need no access to the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column | str, definition: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit integers.

    A NULL or empty text gives an empty value. Strings of added tokens inside a
    text become those tokens. No beginning or end token is added.
    """

    @F.arrow_udf("binary")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _loaded(definition)
        for batch in batches:
            yield pa.array((tokenizer.encode(t.as_py() or "") for t in batch), pa.binary())
        tokenizer.runs.trim()  # the worker process lives on and may do other work next

    return tokens(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text of a column of packed token ids; NULL gives an empty text.

    An id outside the vocabulary raises an error. Byte sequences that are not
    UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _loaded(definition)
        for batch in batches:
            yield pa.array(("".join(tokenizer.decode(i.as_py() or b"")) for i in batch), pa.string())

    return text(ids)


def token_count(ids: Column | str) -> Column:
    """Number of tokens in packed ids, as a long."""
    return (F.octet_length(ids) / 4).cast("long")
