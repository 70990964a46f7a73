"""Landing: clean and date-parse delivered rows, and set aside unusable ones.

A delivered sales row is landed when its cleaned ``sale_date`` is a real day in
``M/d/yyyy``; otherwise it is rejected with its raw text so the sender can
correct it. Every row lands or is rejected, never both. Repeated rows are
legitimate sales and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import clean, parse_mdy_date
from salesmart.schemas import CHANNEL_COLUMNS, SALES_COLUMNS
from salesmart.sources.deliveries import current_deliveries, with_name_seq
from salesmart.sources.text_extracts import parse_lines

# Delivery attributes carried along with each delivered row.
DELIVERY_COLUMNS = ("file_id", "file_name", "extract_date", "received_at", "delivery_seq")


def sales_deliveries(files: DataFrame, current_only: bool = True, with_seq: bool = True) -> DataFrame:
    """Sales deliveries, with the position of their file name (``delivery_seq``) when asked.

    The position is that of the name's first delivery in the whole log, so it
    stays when the file is delivered again. Jobs that never make row ids skip it.
    """
    if with_seq:
        seq = with_name_seq(files)
    else:
        seq = files.withColumn("delivery_seq", F.lit(None).cast("long"))
    seq = seq.where(F.col("kind") == "sales")
    if current_only:
        seq = seq.join(current_deliveries(files, kind="sales").select("file_id"), "file_id", "left_semi")
    return seq.select(*DELIVERY_COLUMNS)


def delivered_rows(sales_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw sales rows of both forms, keyed by ``file_id``: those read into a table, and parsed text lines."""
    text = parse_lines(lines, key="file_id")
    return sales_rows.select("file_id", *SALES_COLUMNS).unionByName(text.select("file_id", *SALES_COLUMNS))


def attach_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep the rows of the given deliveries and add their attributes.

    The delivery side is one row per file; the planner broadcasts it while its
    measured size allows and otherwise uses a shuffle join, with adaptive skew
    splitting for very large files.
    """
    return rows.join(deliveries, "file_id", "inner")


def clean_sales(rows: DataFrame) -> DataFrame:
    """Clean the thirteen sales fields and parse the date; other columns pass through.

    The raw date is kept as ``raw_sale_date`` for quarantine.
    """
    cleaned = {c: clean(F.col(c)) for c in SALES_COLUMNS}
    cleaned["sale_date"] = parse_mdy_date(clean(F.col("sale_date")))
    return rows.withColumn("raw_sale_date", F.col("sale_date")).withColumns(cleaned)


def landed_sales(rows: DataFrame) -> DataFrame:
    """Delivered rows (with ``file_name``) whose date parses, cleaned and typed by day."""
    return clean_sales(rows).where(F.col("sale_date").isNotNull()).drop("raw_sale_date")


def rejected_sales(rows: DataFrame) -> DataFrame:
    """Delivered rows whose cleaned date is NULL or not a real ``M/d/yyyy`` day, raw."""
    parsed = parse_mdy_date(clean(F.col("sale_date")))
    return rows.where(parsed.isNull())


def land_sales(files: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Landed rows of the current sales deliveries: file name, date, twelve clean texts."""
    rows = attach_deliveries(sales_rows, sales_deliveries(files, with_seq=False))
    return landed_sales(rows).select("file_name", *SALES_COLUMNS)


def clean_channels(rows: DataFrame) -> DataFrame:
    """Clean the three channel fields; case and inner spaces are kept."""
    return rows.withColumns({c: clean(F.col(c)) for c in CHANNEL_COLUMNS})
