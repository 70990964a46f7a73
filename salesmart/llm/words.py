"""Words and word shingles of whole texts, on UTF-8 bytes, and names for columns that operators add."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Separators become spaces as well; what stays are digits, letters and all of non-ASCII.
LOWER_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Runs without white space (space, tab to carriage return), with A-Z in lower case."""
    return text.translate(LOWER).split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of ASCII digits and letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(LOWER_ALPHANUMERIC).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered so that every bit depends on all bits (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(found))
    n = len(found) - size + 1
    joined = np.full(n, size, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return np.unique(mixed(joined))


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name
