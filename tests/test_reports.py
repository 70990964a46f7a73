"""Reports over a few sales made up for these tests, with rows worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from salesmart.plans import reports
from salesmart.plans.star import SalesTotals

DAY = datetime.date(2020, 1, 2)


@pytest.fixture(scope="module")
def sales(spark):
    """Channel K is listed in group G; k (another case) and NULL are not. Flavour 1 is mostly called A."""
    files = spark.createDataFrame(
        [(1, "c", "channels", DAY, datetime.datetime(2020, 1, 3))],
        "file_id long, file_name string, kind string, extract_date date, received_at timestamp")
    lookup = spark.createDataFrame([(1, "K", "G", "T")],
                                   "file_id long, channel string, trade_group string, trade_type string")
    rows = [
        (DAY, 1, "A", "K", "can", "U", 10),
        (DAY, 1, "A", "K", "can", "U", 10),
        (DAY, 1, "B", "K", None, "V", -5),
        (datetime.date(2020, 1, 4), None, "C", "k", "can", "V", 20),
        (datetime.date(2021, 1, 1), 1, "A", None, "can", "U", 30),
        (datetime.date(2023, 1, 1), 1, "A", "K", "can", "U", None),
    ]
    frame = spark.createDataFrame(
        [(*r[:6], None if r[6] is None else Decimal(r[6])) for r in rows],
        "sale_date date, flavor_code int, brand string, channel string, package_category string, "
        "org_unit string, amount decimal(18,2)")
    return SalesTotals(frame, files, lookup)


def _rows(df):
    plain = lambda v: int(v) if isinstance(v, Decimal) else round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=str)


def _same(df, rows):
    assert _rows(df) == sorted(rows, key=str)


def test_volume_keeps_unlisted_channels_and_unknown_brands_as_groups(sales):
    _same(reports.volume_by_group_brand_year(sales), [
        ("G", "A", 2020, 3, 15), (None, None, 2020, 1, 20), (None, "A", 2021, 1, 30), ("G", "A", 2023, 1, None)])


def test_growth_needs_the_year_just_before(sales):
    _same(reports.yoy_growth_by_brand(sales), [
        ("A", 2020, 15, None, None), ("A", 2021, 30, 15, 1.0), ("A", 2023, None, None, None)])


def test_returns_count_only_sales_with_a_value(sales):
    _same(reports.returns_share_by_channel(sales), [("K", 3, 1, -5, round(1 / 3, 6)), (None, 2, 0, 0, 0.0)])


def test_units_are_ranked_within_their_year(sales):
    _same(reports.org_unit_ranking(sales), [
        (2020, "U", 20, 1), (2020, "V", 15, 2), (2021, "U", 30, 1), (2023, "U", 0, 1)])


def test_days_without_sales_count_in_the_average(sales):
    found = reports.daily_volume_moving_average(sales).orderBy("sale_date").limit(3)
    _same(found, [(DAY, 15, 15.0), (datetime.date(2020, 1, 3), 0, 7.5), (datetime.date(2020, 1, 4), 20, round(35 / 3, 6))])


def test_mix_and_rollup(sales):
    _same(reports.package_mix_by_channel(sales), [("K", "can", 3, 0.75), ("K", None, 1, 0.25), (None, "can", 2, 1.0)])
    _same(reports.volume_rollup_group_type(sales), [
        ("pair", "G", "T", 4, 15), ("pair", None, None, 2, 50), ("group", "G", None, 4, 15),
        ("group", None, None, 2, 50), ("total", None, None, 6, 65)])


def test_no_sales_give_no_rows(sales):
    empty = SalesTotals(sales.sales.where("false"), sales.files, sales.channel_rows)
    assert _rows(reports.top_brands_per_channel(empty)) == []
    assert _rows(reports.daily_volume_moving_average(empty)) == []
