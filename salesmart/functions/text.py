"""Text cleaning.

Every value of a feed is scrubbed the same way: characters outside printable
ASCII (U+0020 to U+007E) are deleted, then spaces are trimmed at both ends.
Control characters, byte-order marks, no-break and zero-width spaces go, and so
do accented letters. NULL stays NULL, and a value of only junk becomes the
empty string. Cleaning twice equals cleaning once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything outside printable ASCII, U+0020 to U+007E.
NON_PRINTABLE = r"[^ -~]"


def strip_non_printable(col: Column, keep: str = NON_PRINTABLE) -> Column:
    """Delete every character matched by ``keep`` (a negated class)."""
    return F.regexp_replace(col, keep, "")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing spaces; inner runs stay."""
    return F.trim(col)


def clean(col: Column | str, keep: str = NON_PRINTABLE) -> Column:
    """Strip non-printable characters, then trim spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_spaces(strip_non_printable(c, keep))


def clean_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Clean the given text columns (all string columns by default) in one projection."""
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    return df.withColumns({n: clean(df[n]) for n in names})


_NON_PRINTABLE_RE = re.compile(NON_PRINTABLE)


def repair_names(names: Iterable[str]) -> list[str]:
    """Repair header names: strip non-printable characters and trim spaces.

    A name merely containing ``DATE`` is left alone. Raises ``ValueError`` when
    two repaired names collide, since fields could then not be told apart.
    """
    repaired = [_NON_PRINTABLE_RE.sub("", n).strip(" ") for n in names]
    seen: dict[str, int] = {}
    for i, n in enumerate(repaired):
        if n in seen:
            raise ValueError(f"header names {seen[n] + 1} and {i + 1} both repair to {n!r}")
        seen[n] = i
    return repaired
