"""The star schema: product, package, channel and date dimensions, the sales
fact, and the wide star view that reports read.

Dimensions are small by nature (distinct codes, packages, channels and days),
so each is materialized once and broadcast after its size is checked; the fact
and the star are then built without shuffling the sales.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import ordered_ids, string_prefix_bucket
from salesmart.operators.relational import broadcast_if_small, materialize
from salesmart.plans.landing import clean_channels
from salesmart.schemas import TOTAL_TYPE

PACKAGE_KEY = ("package_code", "package_category", "package_name")


def dim_product(refined: DataFrame) -> DataFrame:
    """One row per non-NULL flavour code with its most frequent non-NULL brand.

    Ties go to the smallest brand; a code with no brand gets NULL. Counting is
    per (code, brand), combined map-side, so a hot code is no bottleneck.
    """
    pairs = (
        refined.where(F.col("flavor_code").isNotNull())
        .groupBy("flavor_code", "brand")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(
        F.when(F.col("brand").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("brand")))
    )
    return pairs.groupBy("flavor_code").agg(best.alias("_b")).select(
        "flavor_code", F.col("_b.brand").alias("brand")
    )


def dim_package(refined: DataFrame) -> DataFrame:
    """One keyed row per distinct (code, category, name), NULLs equal.

    Keys number the triples from 1 in code-point order, NULLs first.
    """
    triples = refined.select(*PACKAGE_KEY).distinct()
    keyed = ordered_ids(
        triples,
        [F.col(c).asc_nulls_first() for c in PACKAGE_KEY],
        string_prefix_bucket("package_code"),
        "package_id",
    )
    return keyed.select("package_id", *PACKAGE_KEY)


def channel_members(files: DataFrame, channel_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per clean channel of the current channel deliveries, with its attributes.

    The attributes come from the latest delivery listing the channel (largest
    extract date, then later arrival): the smallest clean (group, type) pair,
    group first, NULLs last. Rows with a NULL or empty channel are skipped.
    ``by`` names columns of both inputs that split them into independent
    versions (for example, what was known at a given time); each version gets
    its own members.
    """
    keys = list(by)
    sel = files.where(F.col("kind") == "channels")
    latest_delivery = sel.groupBy(*keys, "file_name").agg(
        F.max(F.struct("received_at", "file_id")).alias("_l")
    )
    cur = sel.join(
        latest_delivery.select(*keys, F.col("_l.file_id").alias("file_id")), [*keys, "file_id"], "left_semi"
    ).select(*keys, "file_id", "extract_date", "received_at")
    rows = clean_channels(channel_rows.join(cur, [*keys, "file_id"])).where(
        F.col("channel").isNotNull() & (F.col("channel") != "")
    )
    pair = F.struct(
        F.col("trade_group").isNull().alias("g_null"),
        F.col("trade_group"),
        F.col("trade_type").isNull().alias("t_null"),
        F.col("trade_type"),
    )
    per_delivery = rows.groupBy(*keys, "channel", "extract_date", "received_at").agg(F.min(pair).alias("p"))
    latest = per_delivery.groupBy(*keys, "channel").agg(
        F.max(F.struct("extract_date", "received_at", "p")).alias("l")
    )
    return latest.select(
        *keys,
        "channel",
        F.col("l.p.trade_group").alias("trade_group"),
        F.col("l.p.trade_type").alias("trade_type"),
    )


def dim_channel(files: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """The channel dimension, keyed from 1 in code-point order of channel."""
    keyed = ordered_ids(
        channel_members(files, channel_rows),
        [F.col("channel")],
        string_prefix_bucket("channel"),
        "channel_id",
    )
    return keyed.select("channel_id", "channel", "trade_group", "trade_type")


def dim_date(refined: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale, with its calendar parts.

    One row per day of the span, so its size is set by the calendar, not by
    the number of sales.
    """
    span = refined.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_date")
    )
    return days.select(
        "sale_date",
        F.year("sale_date").alias("year"),
        F.quarter("sale_date").alias("quarter"),
        F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
    )


def fact_with_texts(refined: DataFrame, channels: DataFrame, packages: DataFrame) -> DataFrame:
    """Silver sales with their channel and package keys added, texts kept.

    Left joins against dimensions that are unique on their keys, so no sale is
    added or lost; when the dimensions are broadcast the sales never shuffle.
    """
    ch = channels.select(F.col("channel").alias("_ch"), "channel_id")
    pk = packages.select(*[F.col(c).alias(f"_{c}") for c in PACKAGE_KEY], "package_id")
    joined = refined.join(ch, refined["channel"] == ch["_ch"], "left").drop("_ch")
    cond = None
    for c in PACKAGE_KEY:
        e = joined[c].eqNullSafe(pk[f"_{c}"])
        cond = e if cond is None else cond & e
    return joined.join(pk, cond, "left").drop(*[f"_{c}" for c in PACKAGE_KEY])


FACT_COLUMNS = (
    "sale_id",
    "sale_date",
    "org_unit",
    "flavor_code",
    "brand",
    "channel_id",
    "package_id",
    "amount",
    "sale_year",
    "sale_month",
    "sale_period",
)


def fact_sales(refined: DataFrame, channels: DataFrame, packages: DataFrame) -> DataFrame:
    """One fact row per silver sale; channel and package text become dimension keys."""
    wide = fact_with_texts(refined, channels, packages)
    return wide.withColumnRenamed("id", "sale_id").select(*FACT_COLUMNS)


def star_join(
    fact: DataFrame,
    products: DataFrame,
    channels: DataFrame,
    packages: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """One wide row per fact row, following its references to every dimension."""
    p = products.select("flavor_code", F.col("brand").alias("product_brand"))
    d = dates.select("sale_date", "year", "quarter", "month")
    s = (
        fact.join(d, "sale_date", "left")
        .join(p, "flavor_code", "left")
        .join(channels, "channel_id", "left")
        .join(packages, "package_id", "left")
    )
    return s.select(
        "sale_id",
        "sale_date",
        "year",
        "quarter",
        "month",
        "flavor_code",
        "brand",
        "product_brand",
        "org_unit",
        "channel",
        "trade_group",
        "trade_type",
        "package_code",
        "package_category",
        "package_name",
        "amount",
    )


def sales_summary(refined: DataFrame) -> DataFrame:
    """One row per (flavour code, brand, package triple) with its sale count and date span.

    The product, package and date dimensions all derive from this summary, so
    the sales are read once for all three. Its size is set by the product and
    package catalogue, not by the number of sales.
    """
    return refined.groupBy("flavor_code", "brand", *PACKAGE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )


def dim_product_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`dim_product` computed from :func:`sales_summary`."""
    pairs = summary.where(F.col("flavor_code").isNotNull()).groupBy("flavor_code", "brand").agg(
        F.sum("n").alias("n")
    )
    best = F.min(
        F.when(F.col("brand").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("brand")))
    )
    return pairs.groupBy("flavor_code").agg(best.alias("_b")).select(
        "flavor_code", F.col("_b.brand").alias("brand")
    )


def dim_date_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`dim_date` computed from :func:`sales_summary`."""
    return dim_date(
        summary.select(F.col("first_day").alias("sale_date")).unionByName(
            summary.select(F.col("last_day").alias("sale_date"))
        )
    )


class Star:
    """The built star: materialized, size-checked dimensions plus the fact.

    ``refined`` is the typed silver sales; when it carries ``id`` the fact
    keeps it as ``sale_id``, otherwise ``sale_id`` is NULL (reports that never
    need row identity skip computing ids). The three sales-derived dimensions
    come from one pass over the sales, or over ``typed``, the same sales without
    ids, which spares making the ids twice.
    """

    def __init__(self, refined: DataFrame, files: DataFrame, channel_rows: DataFrame, typed: DataFrame | None = None):
        if "id" not in refined.columns:
            refined = refined.withColumn("id", F.lit(None).cast("long"))
        self.refined = refined
        summary = materialize(sales_summary(refined if typed is None else typed))
        self.products = broadcast_if_small(dim_product_from_summary(summary))
        self.packages = broadcast_if_small(dim_package(summary))
        self.channels = broadcast_if_small(dim_channel(files, channel_rows))
        self.dates = broadcast_if_small(dim_date_from_summary(summary))
        self.fact = fact_sales(refined, self.channels, self.packages)

    def star(self) -> DataFrame:
        return star_join(self.fact, self.products, self.channels, self.packages, self.dates)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_product": self.products,
            "dim_package": self.packages,
            "dim_channel": self.channels,
            "dim_date": self.dates,
            "fact_sales": self.fact,
        }


class SalesTotals:
    """Sales rows and value per combination of star columns, without building the star.

    Sales are grouped by their own columns first. Only the groups then meet the
    dimensions, and only those that are asked for, so the sales are read once
    and never shuffled row by row.
    """

    CHANNEL_PARTS = ("channel", "trade_group", "trade_type")
    DERIVED = {"year": "year(sale_date)", "month_start": "trunc(sale_date, 'month')", "is_return": "amount < 0"}

    def __init__(self, sales: DataFrame, files: DataFrame, channel_rows: DataFrame):
        self.sales, self.files, self.channel_rows = sales, files, channel_rows

    def with_channels(self, rows: DataFrame) -> DataFrame:
        """Rows with the attributes of their channel; all NULL, the channel too, if it is not listed."""
        sold = rows.withColumnRenamed("channel", "_sold")
        members = channel_members(self.files, self.channel_rows)
        return sold.join(members, sold["_sold"] == members["channel"], "left").drop("_sold")

    def by(self, *columns: str) -> DataFrame:
        """(*columns, sales_rows, amount): one row per distinct combination, NULLs equal."""
        of_channel = any(c in self.CHANNEL_PARTS for c in columns)
        of_product = "product_brand" in columns
        own = [c for c in columns if c != "product_brand" and c not in self.CHANNEL_PARTS]
        own += ["channel"] * of_channel + ["flavor_code", "brand"] * of_product
        groups = self.sales.groupBy(*[F.expr(self.DERIVED.get(c, c)).alias(c) for c in own]).agg(
            F.count("*").alias("n"), F.sum("amount").alias("amount"))
        if of_product:
            groups = materialize(groups)
            brands = dim_product_from_summary(groups).withColumnRenamed("brand", "product_brand")
            groups = groups.join(brands, "flavor_code", "left")
        if of_channel:
            groups = self.with_channels(groups)
        return groups.groupBy(*columns).agg(
            F.sum("n").alias("sales_rows"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))


def build_star_schema(spark, refined: DataFrame, files: DataFrame, channel_rows: DataFrame,
                      root: str) -> DataFrame:
    """Write silver, the four dimensions and the fact under ``root``; check keys; name views.

    Returns one row per written table with its row count, and the fact's
    amount total. Key-check reports are written beside the tables.
    """
    from salesmart.plans import quality
    from salesmart.sources import layers

    def path(name: str) -> str:
        return os.path.join(root, name)

    layers.overwrite(refined, path("silver_sales"))
    stored = spark.read.parquet(path("silver_sales"))
    built = {
        "dim_product": dim_product(stored),
        "dim_package": dim_package(stored),
        "dim_channel": dim_channel(files, channel_rows),
        "dim_date": dim_date(stored),
    }
    dims = {}
    for name, df in built.items():
        layers.overwrite(df, path(name))
        dims[name] = broadcast_if_small(spark.read.parquet(path(name)))
    fact = fact_sales(stored, dims["dim_channel"], dims["dim_package"])
    fact.hint("rebalance", "sale_date").write.mode("overwrite").partitionBy("sale_date").parquet(path("fact_sales"))
    fact = spark.read.parquet(path("fact_sales"))
    wide = fact_with_texts(stored, dims["dim_channel"], dims["dim_package"])
    layers.overwrite(
        quality.check_primary_key(quality.channel_key_candidates(files, channel_rows), stored),
        path("checks/primary_key"),
    )
    layers.overwrite(quality.check_foreign_key(wide, dims["dim_product"]), path("checks/foreign_key"))
    for name, df in dims.items():
        df.createOrReplaceTempView(name)
    fact.createOrReplaceTempView("fact_sales")
    star_join(fact, dims["dim_product"], dims["dim_channel"], dims["dim_package"], dims["dim_date"]
              ).createOrReplaceTempView("sales_star")
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count", F.lit(None).cast(TOTAL_TYPE).alias("amount_total")
        )
        for n in dims
    ]
    fact_row = fact.agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(TOTAL_TYPE).alias("amount_total")
    ).select(F.lit("fact_sales").alias("table_name"), "row_count", "amount_total")
    out = fact_row
    for c in counts:
        out = out.unionByName(c)
    return out
