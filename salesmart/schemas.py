"""Column names and types of the sales and channel feeds and their layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw header of a sales extract, in file order. Fields bind by position.
SALES_RAW_HEADER = (
    "DATE",
    "CE_BRAND_FLVR",
    "BRAND_NM",
    "Btlr_Org_LVL_C_Desc",
    "CHNL_GROUP",
    "TRADE_CHNL_DESC",
    "PKG_CAT",
    "Pkg_Cat_Desc",
    "TSR_PCKG_NM",
    "$ Volume",
    "YEAR",
    "MONTH",
    "PERIOD",
)

# Readable names of the same thirteen sales fields, in the same order.
SALES_COLUMNS = (
    "sale_date",
    "flavor_code",
    "brand",
    "org_unit",
    "sales_group",
    "channel",
    "package_code",
    "package_category",
    "package_name",
    "amount",
    "sale_year",
    "sale_month",
    "sale_period",
)

# Raw header of a channel lookup file, and its readable names.
CHANNEL_RAW_HEADER = ("TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC")
CHANNEL_COLUMNS = ("channel", "trade_group", "trade_type")

# Silver names of the channel table.
SILVER_CHANNEL_COLUMNS = (
    "trade_channel_description",
    "trade_group_description",
    "trade_type_description",
    "channel_key",
)

# Sales fields that are typed as integers in silver.
INT_COLUMNS = ("flavor_code", "sale_year", "sale_month", "sale_period")
# Text fields carried into silver unchanged.
TEXT_COLUMNS = (
    "brand",
    "org_unit",
    "sales_group",
    "channel",
    "package_code",
    "package_category",
    "package_name",
)
AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(38, 2)

# Typed silver sales, in output order (id first).
SILVER_SALES_COLUMNS = ("id",) + SALES_COLUMNS


def string_schema(names) -> T.StructType:
    """An all-text, nullable schema with the given field names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SALES_RAW_SCHEMA = string_schema(SALES_RAW_HEADER)
CHANNEL_RAW_SCHEMA = string_schema(CHANNEL_RAW_HEADER)

LANDED_SALES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("sale_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS[1:]]
)

SILVER_SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("flavor_code", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("sale_year", T.IntegerType()),
        T.StructField("sale_month", T.IntegerType()),
        T.StructField("sale_period", T.IntegerType()),
    ]
)
