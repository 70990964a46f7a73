"""Reports over the silver sales and their dimensions.

Each report groups the sales before anything else, so a hot channel or brand is
combined before the shuffle; joins with dimensions and windows run only over
the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.relational import materialize
from salesmart.plans.star import SalesTotals, dim_date
from salesmart.schemas import TOTAL_TYPE


def _total(col: str = "amount") -> Column:
    return F.sum(col).cast(TOTAL_TYPE)


def _or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def volume_by_group_brand_year(sales: SalesTotals) -> DataFrame:
    """Sales count and value per trade group, product brand and year."""
    return sales.by("trade_group", "product_brand", "year")


def volume_by_year_period(refined: DataFrame) -> DataFrame:
    """Sales count and value per supplied year and period, as the sender states them."""
    return refined.groupBy("sale_year", "sale_period").agg(F.count("*").alias("sales_rows"), _total().alias("amount"))


def volume_rollup_group_type(sales: SalesTotals) -> DataFrame:
    """Value per (group, type), per group, and in total, told apart by ``level``."""
    r = sales.by("trade_group", "trade_type").rollup("trade_group", "trade_type").agg(
        F.sum("sales_rows").alias("sales_rows"), _total().alias("amount"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "group").otherwise("total")
    return r.select(level.alias("level"), "trade_group", "trade_type", "sales_rows", "amount")


def brand_year_pivot(sales: SalesTotals, years: Sequence[int] = (2019, 2020, 2021)) -> DataFrame:
    """One row per product brand with its sales value in each given year as a column."""
    per = sales.by("product_brand", "year").where("product_brand is not null")
    p = per.groupBy("product_brand").pivot("year", list(years)).agg(_total())
    return p.select("product_brand", *[F.col(str(y)).alias(f"amount_{y}") for y in years])


def monthly_volume_by_channel(sales: SalesTotals) -> DataFrame:
    """Sales count and value per trade channel and calendar month."""
    return sales.by("channel", "month_start")


def channel_share_within_group(sales: SalesTotals) -> DataFrame:
    """Each channel's share of its trade group's sales value."""
    per = sales.by("trade_group", "channel").where("trade_group is not null")
    group_sum = F.sum("amount").over(Window.partitionBy("trade_group"))
    share = F.when(group_sum != 0, F.col("amount").cast("double") / group_sum.cast("double"))
    return per.select("trade_group", "channel", "amount", share.alias("share"))


def package_mix_by_channel(sales: SalesTotals) -> DataFrame:
    """Share of each package category in each channel's number of sales."""
    total = F.sum("sales_rows").over(Window.partitionBy("channel"))
    return sales.by("channel", "package_category").select(
        "channel", "package_category", "sales_rows",
        (F.col("sales_rows") / total).cast("double").alias("row_share"),
    )


def top_brands_per_channel(sales: SalesTotals, k: int = 3) -> DataFrame:
    """The ``k`` brands with the largest sales value in each channel, ranks never shared."""
    per = sales.by("channel", "product_brand").dropna()
    w = Window.partitionBy("channel").orderBy(F.col("amount").desc(), F.col("product_brand").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("channel", F.col("rank").cast("int").alias("rank"), "product_brand", "amount")
    )


def yoy_growth_by_brand(sales: SalesTotals) -> DataFrame:
    """Each brand's value per year, the year before, and the growth between them."""
    year_before = Window.partitionBy("product_brand").orderBy("year").rangeBetween(-1, -1)
    per = sales.by("product_brand", "year").where("product_brand is not null").withColumn(
        "prev_amount", F.first("amount").over(year_before))
    growth = F.when(
        F.col("prev_amount") != 0,
        F.col("amount").cast("double") / F.col("prev_amount").cast("double") - 1.0,
    )
    return per.select("product_brand", "year", "amount", "prev_amount", growth.alias("growth"))


def daily_volume_moving_average(sales: SalesTotals, days: int = 7) -> DataFrame:
    """Daily value over every calendar day from the first to the last sale, with a trailing ``days``-day mean.

    The window runs over one row per calendar day.
    """
    daily = materialize(sales.by("sale_date"))
    every_day = dim_date(daily).select("sale_date").join(daily, "sale_date", "left").withColumn("amount", _or_zero("amount"))
    w = Window.orderBy("sale_date").rowsBetween(-(days - 1), 0)
    return every_day.select("sale_date", "amount", F.avg(F.col("amount").cast("double")).over(w).alias("avg_7d"))


def running_total_by_year(sales: SalesTotals) -> DataFrame:
    """Each sales day's value and the year's cumulative value through that day."""
    daily = sales.by("sale_date").withColumn("amount", _or_zero("amount"))
    w = (
        Window.partitionBy(F.year("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select("sale_date", "amount", F.sum("amount").over(w).cast(TOTAL_TYPE).alias("running_amount"))


def org_unit_ranking(sales: SalesTotals) -> DataFrame:
    """Organisation units ranked by value within each year; ties share a rank, no gaps."""
    per = sales.by("year", "org_unit").where("org_unit is not null").withColumn("amount", _or_zero("amount"))
    w = Window.partitionBy("year").orderBy(F.col("amount").desc())
    return per.select("year", "org_unit", "amount", F.dense_rank().over(w).cast("int").alias("rank"))


def returns_share_by_channel(sales: SalesTotals) -> DataFrame:
    """Per channel: valued sales, returns (negative value), their value and share."""
    per = sales.by("channel", "is_return").where("is_return is not null").groupBy("channel").agg(
        F.sum("sales_rows").alias("valued_rows"),
        F.sum(F.when(F.col("is_return"), F.col("sales_rows")).otherwise(0)).alias("return_rows"),
        _or_zero(F.sum(F.when(F.col("is_return"), F.col("amount")))).alias("return_amount"),
    )
    return per.withColumn("return_share", (F.col("return_rows") / F.col("valued_rows")).cast("double"))


def volume_by_org_unit_month(sales: DataFrame) -> DataFrame:
    """Sales count and value per organisation unit and calendar month of the sale."""
    return sales.groupBy("org_unit", F.trunc("sale_date", "month").alias("month_start")).agg(
        F.count("*").alias("sales_rows"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))


def brand_alias_candidates(sales: DataFrame) -> DataFrame:
    """Flavour codes sold under several brand names, with each name's volume.

    Names that differ only in case are one, shown in its most frequent
    spelling (ties: the smallest).
    """
    spellings = sales.where("flavor_code is not null and brand != ''").groupBy("flavor_code", "brand").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))
    names = spellings.groupBy("flavor_code", F.lower("brand").alias("name")).agg(
        F.min(F.struct(-F.col("n"), "brand"))["brand"].alias("brand"), F.sum("n").alias("sales_rows"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    several = F.count("*").over(Window.partitionBy("flavor_code"))
    return names.withColumn("several", several).where("several > 1").select("flavor_code", "brand", "sales_rows", "amount")
