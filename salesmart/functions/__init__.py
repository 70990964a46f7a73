"""Column expressions: cleaning, header repair, date and number parsing."""

from salesmart.functions.parse import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    MDY_DATE_TEXT,
    parse_mdy_date,
    to_amount,
    to_int,
)
from salesmart.functions.text import (
    NON_PRINTABLE,
    clean,
    clean_columns,
    repair_names,
    strip_non_printable,
    trim_spaces,
)

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "MDY_DATE_TEXT",
    "NON_PRINTABLE",
    "clean",
    "clean_columns",
    "parse_mdy_date",
    "repair_names",
    "strip_non_printable",
    "to_amount",
    "to_int",
    "trim_spaces",
]
