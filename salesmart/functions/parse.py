"""Typed readings of cleaned text.

Each parser accepts only the whole value in one exact shape and gives NULL for
anything else, so a sender's unknown number format never raises mid-load. A
strict flag makes bad values raise instead, naming the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Month-first dates: month and day of one or two digits, a four-digit year.
MDY_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# An optional sign followed by digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: sign, point and exponent allowed; no commas, symbols or spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _strict(value: Column, parsed: Column, what: str) -> Column:
    return F.when(
        value.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a valid {what}: "), value)),
    ).otherwise(parsed)


def parse_mdy_date(col: Column, strict: bool = False) -> Column:
    """``M/d/yyyy`` text as a date; NULL unless the whole value is a real day."""
    parsed = F.when(col.rlike(MDY_DATE_TEXT), F.try_to_date(col, "M/d/yyyy"))
    return _strict(col, parsed, "M/d/yyyy date") if strict else parsed


def to_int(col: Column, strict: bool = False) -> Column:
    """Sign-and-digits text as a 32-bit integer, else NULL (so ``7.0`` gives NULL)."""
    parsed = F.when(col.rlike(INTEGER_TEXT), col.try_cast(T.IntegerType()))
    return _strict(col, parsed, "integer") if strict else parsed


def to_amount(col: Column, precision: int = 18, scale: int = 2, strict: bool = False) -> Column:
    """A plain decimal number rounded half up to ``scale`` places, else NULL."""
    parsed = F.when(col.rlike(DECIMAL_TEXT), col.try_cast(T.DecimalType(precision, scale)))
    return _strict(col, parsed, "decimal number") if strict else parsed
