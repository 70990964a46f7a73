"""Reports on how deliveries change totals and listings, with expected rows worked out by hand."""

import datetime
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.plans.history import changes_of, channel_listings, monthly_restatements, sales_changes, write_changes
from salesmart.plans.quality import late_rows_by_day, layer_totals
from salesmart.plans.reports import brand_alias_candidates, volume_by_org_unit_month
from salesmart.schemas import SALES_COLUMNS

FILES = "file_id long, file_name string, kind string, form string, extract_date date, received_at timestamp"


def day(month, date):
    return datetime.date(2020, month, date)


def delivery(id, name, month, date, kind="sales"):
    return id, name, kind, "fields", day(month, date), datetime.datetime(2020, month, date, 12)


def same_rows(df, expected):
    return Counter(map(tuple, df.collect())) == Counter(expected)


def test_months_are_restated_by_later_deliveries(spark):
    files = spark.createDataFrame([
        delivery(1, "a", 1, 10), delivery(2, "a", 1, 20), delivery(3, "b", 2, 1), delivery(4, "a", 4, 1),
        delivery(5, "c", 3, 1, "channels")], FILES)
    sales = spark.createDataFrame(
        [(1, day(1, 1), Decimal(99)), (2, day(1, 1), Decimal(5)), (2, day(1, 2), None), (3, day(1, 3), Decimal(1)),
         (3, day(2, 1), None), (4, day(2, 2), Decimal(7))], "file_id long, sale_date date, amount decimal(18,2)")
    assert same_rows(monthly_restatements(files, sales), [
        (day(1, 1), day(1, 1), 2, Decimal(5)), (day(1, 1), day(2, 1), 3, Decimal(6)), (day(1, 1), day(4, 1), 1, Decimal(1)),
        (day(2, 1), day(2, 1), 1, None), (day(2, 1), day(4, 1), 2, Decimal(7))])
    assert same_rows(monthly_restatements(files.limit(0), sales.limit(0)), [])


def test_listing_that_returns_has_two_rows(spark):
    files = spark.createDataFrame([delivery(k, f"c{k}", k, 1, "channels") for k in (1, 2, 3, 4)], FILES)
    listed = spark.createDataFrame(
        [(1, "K ", "G", None), (1, "K", "G", None), (2, "K", "G", None), (4, "K", "G", None), (1, "", "G", "T"), (4, None, "G", "T")],
        "file_id long, channel string, trade_group string, trade_type string")
    assert same_rows(channel_listings(files, listed), [
        ("K", "G", None, day(1, 1), day(3, 1)), ("K", "G", None, day(4, 1), None)])


def test_sales_are_late_after_more_than_a_week(spark):
    sales = spark.createDataFrame(
        [(day(1, 1), datetime.datetime(2020, 1, 8, 23), Decimal(1)), (day(1, 1), datetime.datetime(2020, 1, 9, 0), Decimal(2)),
         (day(1, 2), datetime.datetime(2020, 1, 9, 0), None)], "sale_date date, received_at timestamp, amount decimal(18,2)")
    assert same_rows(late_rows_by_day(sales), [(day(1, 1), 2, 1, Decimal(2)), (day(1, 2), 1, 0, None)])


def test_volumes_by_unit_and_brand_names(spark):
    sales = spark.createDataFrame(
        [("u", day(1, 1), 1, "Ale", Decimal(1)), ("u", day(1, 31), 1, "ALE", Decimal(2)), (None, day(1, 1), 1, "A le", None),
         ("", day(2, 1), 2, "Ale", Decimal(4)), ("", day(2, 1), 2, "ale", Decimal(4)), ("u", day(1, 1), 1, "", Decimal(8))],
        "org_unit string, sale_date date, flavor_code int, brand string, amount decimal(18,2)")
    assert same_rows(volume_by_org_unit_month(sales), [
        ("u", day(1, 1), 3, Decimal(11)), (None, day(1, 1), 1, None), ("", day(2, 1), 2, Decimal(8))])
    assert same_rows(brand_alias_candidates(sales), [(1, "ALE", 2, Decimal(3)), (1, "A le", 1, None)])


def test_layer_totals_show_a_lost_row(spark):
    stored = spark.createDataFrame([(Decimal(1),), (Decimal(2),)], "amount decimal(18,2)")
    raw = stored.selectExpr("string(amount) as amount")
    totals = layer_totals({"input": raw, "landing": stored, "silver": stored.where("amount < 2")})
    assert same_rows(totals, [("input", 2, None), ("landing", 2, Decimal(3)), ("silver", 1, Decimal(1))])


def test_change_feed_sums_to_what_is_held_and_reads_by_delivery(spark, workdir):
    log = [(1, "A", 1), (2, "B", 1), (3, "A", 2), (4, "A", 3)]
    files = spark.createDataFrame([(k, name, "sales", datetime.datetime(2020, 1, date, k)) for k, name, date in log],
                                  "file_id long, file_name string, kind string, received_at timestamp")
    held = {1: ["x", "x", "y"], 2: ["x"], 3: ["x", "x", "y"], 4: ["x", None]}  # the third delivery changes nothing
    typed = spark.createDataFrame([(k, b) for k, brands in held.items() for b in brands], "file_id long, brand string").withColumns(
        {c: F.lit(None).cast("date" if c == "sale_date" else "string") for c in SALES_COLUMNS if c != "brand"})
    write_changes(sales_changes(files, typed), f"{workdir}/feed")
    feed = spark.read.parquet(f"{workdir}/feed")
    by_delivery = {r.file_id: {c.brand: c.change for c in changes_of(feed, r).collect()} for r in files.collect()}
    assert by_delivery == {1: {"x": 2, "y": 1}, 2: {"x": 1}, 3: {}, 4: {"x": -1, "y": -1, None: 1}}


def test_changed_sales_are_shuffled_once(spark):
    files = spark.createDataFrame([delivery(1, "a", 1, 10), delivery(2, "a", 1, 20)], FILES)
    typed = spark.createDataFrame([], "file_id long, " + ", ".join(f"{c} {'date' if c == 'sale_date' else 'string'}" for c in SALES_COLUMNS))
    plan = sales_changes(files, typed.repartition(3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
