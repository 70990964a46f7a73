import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import clean, parse_mdy_date, repair_names, to_amount, to_int


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_strips_non_printable_then_trims(spark):
    # Dirty values below are made up for the test.
    got = _one(spark, [" São\tPaulo  ", "﻿A  B", "\x00", None, "  x​ y "], clean)
    assert got == ["SoPaulo", "A  B", "", None, "x y"]


def test_clean_is_idempotent(spark):
    values = [" São\tPaulo  ", "\x01 CORNER KIOSK ", "  ", None]
    once = _one(spark, values, clean)
    twice = _one(spark, once, clean)
    assert once == twice


def test_parse_mdy_date(spark):
    values = ["1/2/2006", "01/02/2006", "2/30/2006", "13/1/2006", "1/2/06", "2006-01-02", "1/2/2006 x", "", None,
              "2/29/2020"]
    got = _one(spark, values, parse_mdy_date)
    d = datetime.date
    assert got == [d(2006, 1, 2), d(2006, 1, 2), None, None, None, None, None, None, None, d(2020, 2, 29)]


def test_parse_mdy_date_strict_raises(spark):
    df = spark.createDataFrame([("2/30/2006",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_mdy_date(F.col("v"), strict=True)).collect()


def test_to_amount(spark):
    got = _one(spark, ["12.345", "-3", "1e2", "1,234.50", "$5", " 5", "-2.345", ".5", None], to_amount)
    assert got == [Decimal("12.35"), Decimal("-3.00"), Decimal("100.00"), None, None, None,
                   Decimal("-2.35"), Decimal("0.50"), None]


def test_to_int(spark):
    assert _one(spark, ["-3", "7.0", "", " 1234", "N/A", "+12", None], to_int) == [-3, None, None, None, None, 12, None]


def test_repair_names():
    assert repair_names(["﻿DATE", "UPDATED_BY ", " $ Volume"]) == ["DATE", "UPDATED_BY", "$ Volume"]
    with pytest.raises(ValueError):
        repair_names(["DATE", "﻿DATE"])
