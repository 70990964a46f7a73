"""Silver: typed sales with stable ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import to_amount, to_int
from salesmart.operators.keys import delivery_row_ids
from salesmart.plans.landing import attach_deliveries, landed_sales, sales_deliveries
from salesmart.schemas import INT_COLUMNS, SALES_COLUMNS, SILVER_SALES_COLUMNS


# Clean text has printable characters only, so others can stand for NULL and end a field. NULL sorts first, then empty text.
_NULL, _END = "\x00", "\x01"


def type_sales(landed: DataFrame) -> DataFrame:
    """Cast landed text: integer fields and the amount; NULL when the text does not fit."""
    typed = {c: to_int(F.col(c)) for c in INT_COLUMNS}
    typed["amount"] = to_amount(F.col("amount"))
    return landed.withColumns(typed)


def with_row_ids(landed: DataFrame) -> DataFrame:
    """Add ``id`` to landed rows that carry ``delivery_seq``.

    The id depends only on the delivery and the row's content, so it survives
    repartitioning, reruns, and loads of other files. The clean texts of a row
    travel as one, which takes far less room to shuffle and sort, in the same order.
    """
    texts = SALES_COLUMNS[1:]
    packed = F.concat(*[F.concat(F.coalesce(c, F.lit(_NULL)), F.lit(_END)) for c in texts])
    numbered = delivery_row_ids(landed.withColumn("_texts", packed).drop(*texts), "delivery_seq", ["sale_date", "_texts"], "id")
    fields = numbered.withColumn("_texts", F.split("_texts", _END))
    return fields.withColumns({c: F.nullif(F.col("_texts")[i], F.lit(_NULL)) for i, c in enumerate(texts)}).drop("_texts")


def landed_with_ids(files: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Landed current sales with delivery attributes and row ids, still as text."""
    rows = attach_deliveries(sales_rows, sales_deliveries(files))
    return with_row_ids(landed_sales(rows))


def refine_sales(files: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Typed silver sales of the current deliveries, one per landed row, with ids."""
    return type_sales(landed_with_ids(files, sales_rows)).select(*SILVER_SALES_COLUMNS)


def typed_sales(files: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Silver sales without ids, for reports that never need a row identity."""
    rows = attach_deliveries(sales_rows, sales_deliveries(files, with_seq=False))
    return type_sales(landed_sales(rows)).select(*SALES_COLUMNS)


def cast_loss_report(landed: DataFrame) -> DataFrame:
    """Per typed column: non-NULL landed texts, how many a cast made NULL, and an example.

    One pass: all five columns are counted in a single aggregation, then
    unpivoted.
    """
    typed = type_sales(landed.select(*SALES_COLUMNS).withColumns(
        {f"_raw_{c}": F.col(c) for c in (*INT_COLUMNS, "amount")}
    ))
    aggs = []
    names = ("flavor_code", "amount", "sale_year", "sale_month", "sale_period")
    for c in names:
        raw = F.col(f"_raw_{c}")
        lost = raw.isNotNull() & F.col(c).isNull()
        aggs += [
            F.count(raw).alias(f"{c}__text"),
            F.count(F.when(lost, 1)).alias(f"{c}__lost"),
            F.min(F.when(lost, raw)).alias(f"{c}__example"),
        ]
    one = typed.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__text`, `{c}__lost`, `{c}__example`" for c in names
    )
    return one.selectExpr(
        f"stack({len(names)}, {stacked}) as (column_name, text_rows, lost_rows, example)"
    )
