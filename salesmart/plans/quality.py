"""Data-quality reports on deliveries, landed rows and the star.

They report problems and never repair them: repeated sales are legitimate,
late rows are loaded, unmatched channels stay in the fact with a NULL key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import clean
from salesmart.operators.checks import duplicate_keys, key_text, orphan_summary
from salesmart.operators.keys import ordered_ids
from salesmart.operators.relational import materialize
from salesmart.operators.spelling import similar_spellings
from salesmart.plans.landing import clean_channels, landed_sales
from salesmart.schemas import SALES_COLUMNS, TOTAL_TYPE
from salesmart.sources.deliveries import current_deliveries, with_version_rank
from salesmart.sources.text_extracts import data_lines


def _lag_days():
    return F.datediff(F.to_date("received_at"), F.col("extract_date")).cast("int")


def reconcile_declared_rows(files: DataFrame, sales_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Each current sales delivery's declared row count against the rows it holds.

    Fields-form files count their delivered rows; text files their kept data
    lines. Both counts are one aggregation each, keyed by file.
    """
    cur = current_deliveries(files, kind="sales").select("file_id", "file_name", "form", "declared_rows")
    field_counts = sales_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_nf"))
    line_counts = data_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("_nt"))
    j = cur.join(field_counts, "file_id", "left").join(line_counts, "file_id", "left")
    actual = F.coalesce(
        F.when(F.col("form") == "text", F.col("_nt")).otherwise(F.col("_nf")), F.lit(0)
    ).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.col("actual_rows"), "match")
        .otherwise("mismatch")
    )
    return j.select("file_id", "file_name", "declared_rows", actual.alias("actual_rows")).withColumn(
        "status", status
    )


def duplicate_sales_report(files: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Per current fields-form sales delivery: rows, distinct rows, and exact repeats.

    Rows are compared exactly as delivered, NULLs equal. Equal rows meet in one
    task before they are counted: most differ, and counting them where they
    are read would hold all rows of a part of the file in memory.
    """
    cur = current_deliveries(files, kind="sales", form="fields").select("file_id", "file_name")
    rows = sales_rows.join(cur, "file_id", "left_semi")
    per_row = rows.repartition("file_id", *SALES_COLUMNS).groupBy("file_id", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_row.groupBy("file_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return cur.join(per_file, "file_id", "left").na.fill(0, ["rows", "distinct_rows"]).select(
        "file_name",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def column_profile(current_rows: DataFrame) -> DataFrame:
    """Profile each raw sales column: NULLs, blanks after cleaning, distinct clean values, longest raw value.

    The thirteen columns are unpivoted into (column, clean value) groups and
    counted with one partial-then-final aggregation.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in SALES_COLUMNS)
    long = current_rows.selectExpr(f"stack({len(SALES_COLUMNS)}, {pairs}) as (column_name, raw)")
    per_value = long.groupBy("column_name", clean(F.col("raw")).alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.length("raw")).alias("ml")
    )
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("v") == "", F.col("n"))), F.lit(0)).cast("long").alias("blank_rows"),
        F.count(F.col("v")).cast("long").alias("distinct_values"),
        F.max("ml").cast("int").alias("max_length"),
    )


def late_rows_by_file(files: DataFrame, sales_rows: DataFrame, late_after_days: int = 6) -> DataFrame:
    """Per current fields-form sales delivery: landed rows, rows well before or after its extract date."""
    cur = current_deliveries(files, kind="sales", form="fields").select(
        "file_id", "file_name", "extract_date", "received_at"
    )
    landed = landed_sales(sales_rows.join(cur, "file_id"))
    per = landed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count(F.when(F.datediff("extract_date", "sale_date") > late_after_days, 1)).alias("late_rows"),
        F.count(F.when(F.col("sale_date") > F.col("extract_date"), 1)).alias("future_rows"),
        F.min("sale_date").alias("oldest_sale_date"),
    )
    return cur.join(per, "file_id").select(
        "file_name", "extract_date", "landed_rows", "late_rows", "future_rows", "oldest_sale_date",
        _lag_days().alias("lag_days"),
    )


def touched_days_per_file(landed: DataFrame) -> DataFrame:
    """The sale days each delivery writes, with its row count on each."""
    return landed.groupBy("file_name", "sale_date").agg(F.count(F.lit(1)).alias("rows"))


def calendar_field_consistency(refined: DataFrame) -> DataFrame:
    """Supplied year and month against the sale date: NULL, agreeing and disagreeing rows."""
    aggs = []
    for field, col, part in (("year", "sale_year", F.year), ("month", "sale_month", F.month)):
        v = F.col(col)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"{field}_null"),
            F.count(F.when(v == part("sale_date"), 1)).alias(f"{field}_agree"),
            F.count(F.when(v != part("sale_date"), 1)).alias(f"{field}_disagree"),
        ]
    one = refined.agg(*aggs)
    return one.selectExpr(
        "stack(2, 'year', year_null, year_agree, year_disagree, "
        "'month', month_null, month_agree, month_disagree) "
        "as (field, null_rows, agree_rows, disagree_rows)"
    )


def delivery_lag_report(files: DataFrame) -> DataFrame:
    """Per extract month: sales deliveries, redeliveries, late ones, and the worst delay."""
    sales = files.where(F.col("kind") == "sales")
    w = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    d = sales.withColumn("_order", F.row_number().over(w)).withColumn("lag_days", _lag_days())
    return d.groupBy(F.trunc("extract_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("_order") > 1, 1)).alias("redeliveries"),
        F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_deliveries"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def channel_snapshot_diff(files: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """Channels added, removed or changed by each channel snapshot against the one before.

    A snapshot maps each clean channel to its set of (group, type) pairs; the
    comparison is a full outer join of each snapshot with its predecessor.
    """
    cur = current_deliveries(files, kind="channels").select("file_id", "file_name", "extract_date", "received_at")
    snaps = ordered_ids(
        cur, ["extract_date", "received_at", "file_id"], F.year("extract_date"), "snap"
    ).select("file_id", "file_name", "extract_date", "snap")
    rows = clean_channels(channel_rows.join(cur.select("file_id"), "file_id")).where(
        F.col("channel").isNotNull() & (F.col("channel") != "")
    )
    members = rows.join(snaps.select("file_id", "snap"), "file_id").groupBy("snap", "channel").agg(
        F.to_json(F.array_sort(F.collect_set(F.struct("trade_group", "trade_type")))).alias("pairs")
    )
    now = members.alias("now")
    before = members.select((F.col("snap") + 1).alias("snap"), "channel", F.col("pairs").alias("prev_pairs"))
    last = snaps.agg(F.max("snap")).first()[0] or 0
    j = now.join(before, ["snap", "channel"], "full_outer").where(F.col("snap") <= last)
    change = (
        F.when(F.col("prev_pairs").isNull(), "added")
        .when(F.col("pairs").isNull(), "removed")
        .when(F.col("pairs") != F.col("prev_pairs"), "changed")
    )
    return (
        j.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(snaps, "snap")
        .select("file_name", "extract_date", "channel", "change")
    )


def unmatched_channel_report(refined: DataFrame, channels: DataFrame) -> DataFrame:
    """Sales channel texts matching no dimension channel, with volume and a case-insensitive candidate."""
    dim = channels.select("channel")
    per = refined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    ).join(dim, "channel", "left_anti")
    candidates = dim.groupBy(F.lower("channel").alias("_lc")).agg(F.min("channel").alias("candidate"))
    return per.join(candidates, F.lower(per["channel"]) == candidates["_lc"], "left").select(
        "channel", "sales_rows", "amount", "first_sale_date", "last_sale_date", "candidate"
    )


def channel_spelling_candidates(refined: DataFrame, channels: DataFrame) -> DataFrame:
    """For each sales channel text that is not listed, the listed channels within two typing errors, with its volume."""
    sold = refined.where("channel != ''").groupBy("channel").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    unmatched = materialize(sold.join(channels, "channel", "left_anti"))
    pairs = similar_spellings(unmatched, channels.withColumnRenamed("channel", "candidate"), "channel", "candidate")
    return pairs.join(unmatched, "channel").select("channel", "candidate", "errors", "sales_rows", "amount")


def sales_group_mismatch(refined: DataFrame, channels: DataFrame) -> DataFrame:
    """Sales whose feed channel group differs from the lookup's trade group for that channel."""
    totals = refined.groupBy("channel", "sales_group").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    listed = totals.join(channels.select("channel", "trade_group"), "channel")
    return listed.where(F.col("sales_group") != F.col("trade_group")).select(
        "channel", "sales_group", "trade_group", "sales_rows", "amount")


def check_primary_key(channel_candidates: DataFrame, refined: DataFrame) -> DataFrame:
    """NULL or repeated declared keys of channels, products and sales.

    ``channel_candidates`` are the distinct clean (channel, group, type) rows
    of the current channel deliveries, NULL and empty channels kept.
    """
    products = refined.where(F.col("brand").isNotNull()).select("flavor_code", "brand").distinct()
    return (
        duplicate_keys(channel_candidates, F.col("channel"), "channel")
        .unionByName(duplicate_keys(products, F.col("flavor_code"), "product"))
        .unionByName(duplicate_keys(refined, F.col("id"), "sale"))
    )


def channel_key_candidates(files: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """Distinct clean channel rows of the current channel deliveries."""
    cur = current_deliveries(files, kind="channels").select("file_id")
    return clean_channels(channel_rows.join(cur, "file_id", "left_semi")).select(
        "channel", "trade_group", "trade_type"
    ).distinct()


def check_foreign_key(fact_wide: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose channel, product or package reference finds no dimension row.

    ``fact_wide`` is the fact with the sale's channel and package texts kept.
    """
    no_channel = fact_wide.where(F.col("channel_id").isNull())
    prod = products.select("flavor_code", "brand").withColumn("_hit", F.lit(True))
    matched = fact_wide.join(prod, ["flavor_code", "brand"], "left")
    no_product = matched.where(F.col("_hit").isNull())
    no_package = fact_wide.where(F.col("package_id").isNull())
    return (
        orphan_summary(no_channel, "channel", F.col("channel"))
        .unionByName(orphan_summary(no_product, "product", key_text(F.col("flavor_code"), F.col("brand"))))
        .unionByName(
            orphan_summary(
                no_package,
                "package",
                key_text(F.col("package_code"), F.col("package_category"), F.col("package_name")),
            )
        )
    )


def late_rows_by_day(sales: DataFrame, days: int = 7) -> DataFrame:
    """Per sale day, the sales whose delivery (``received_at``) came more than ``days`` days after it."""
    late = F.date_diff(F.to_date("received_at"), "sale_date") > days
    return sales.groupBy("sale_date").agg(
        F.count("*").alias("sales_rows"), F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col("amount"))).cast(TOTAL_TYPE).alias("late_amount"))


def layer_totals(stored: dict[str, DataFrame]) -> DataFrame:
    """Row count of every layer, and its value where it has a typed amount."""
    def total(name: str, rows: DataFrame) -> DataFrame:
        typed = dict(rows.dtypes).get("amount", "").startswith("decimal")
        amount = F.sum("amount") if typed else F.lit(None)
        return rows.agg(F.count("*").alias("row_count"), amount.cast(TOTAL_TYPE).alias("amount")).select(
            F.lit(name).alias("layer"), "row_count", "amount")

    return reduce(DataFrame.unionByName, [total(name, rows) for name, rows in stored.items()])
