"""Delimited files with a header, read under a declared all-text schema.

Fields bind by position to the declared names; the header line is skipped
whatever it says. By default short rows are padded with NULLs, long rows are
cut, and an empty field is NULL. ``strict=True`` instead fails on any
malformed row and checks the header against the declared names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import clean_columns
from salesmart.schemas import (
    CHANNEL_COLUMNS,
    CHANNEL_RAW_SCHEMA,
    SALES_COLUMNS,
    SALES_RAW_SCHEMA,
)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
    strict: bool = False,
) -> DataFrame:
    """Read delimited text with a header, adding ``file_name`` from each row's file.

    Values keep their spaces (no trimming on read). UTF-16 input needs whole
    files, so it is read one file per task.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("enforceSchema", not strict)
    )
    if encoding.upper().replace("-", "") not in ("UTF8", "USASCII", "ISO88591"):
        reader = reader.option("multiLine", True)
        return reader.csv(path).withColumn("file_name", F.col("_metadata.file_name"))
    df = reader.csv(path).withColumn("file_name", F.col("_metadata.file_name"))
    if sep.strip():
        return df
    # The reader passes over lines of nothing but white space, also where separators make them rows of blank fields.
    lines = spark.read.text(path).where(F.col("value").contains(sep) & F.col("value").rlike(r"^[\x00-\x20]*$"))
    fields = F.from_csv("value", ", ".join(f"`{name}` string" for name in schema.names), {"sep": sep})
    blank = lines.select(fields.alias("f"), F.col("_metadata.file_name").alias("file_name"))
    return df.unionByName(blank.select("f.*", "file_name"))


def read_clean_sales(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8",
                     strict: bool = False) -> DataFrame:
    """Tab-separated sales extracts under the thirteen declared fields, every value cleaned."""
    df = read_delimited(spark, path, SALES_RAW_SCHEMA, sep="\t", encoding=encoding, strict=strict)
    df = df.toDF(*SALES_COLUMNS, "file_name")
    return clean_columns(df, SALES_COLUMNS)


def read_clean_channels(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8",
                        strict: bool = False) -> DataFrame:
    """Comma-separated channel lookups under the three declared fields, every value cleaned."""
    df = read_delimited(spark, path, CHANNEL_RAW_SCHEMA, sep=",", encoding=encoding, strict=strict)
    df = df.toDF(*CHANNEL_COLUMNS, "file_name")
    return clean_columns(df, CHANNEL_COLUMNS)
