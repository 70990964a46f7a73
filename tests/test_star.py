import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from salesmart.plans import quality, star
from salesmart.schemas import SALES_COLUMNS

D = datetime.date(2020, 1, 2)


def _refined(spark, rows):
    cols = ["id", "sale_date", "flavor_code", "brand", "channel", "package_code", "package_category",
            "package_name", "amount", "org_unit", "sales_group", "sale_year", "sale_month", "sale_period"]
    schema = ("id long, sale_date date, flavor_code int, brand string, channel string, package_code string, "
              "package_category string, package_name string, amount decimal(18,2), org_unit string, "
              "sales_group string, sale_year int, sale_month int, sale_period int")
    full = [r[:8] + (None if r[8] is None else Decimal(r[8]),) + (None, None, None, None, None) for r in rows]
    return spark.createDataFrame(full, schema).select(*cols)


def test_fact_keeps_every_sale_and_reports_orphans(spark):
    # Sales on K, k and NULL; the lookup lists K under two groups.
    files = spark.createDataFrame(
        [(1, "c1", "channels", D, datetime.datetime(2020, 1, 3))],
        "file_id long, file_name string, kind string, extract_date date, received_at timestamp")
    lookup = spark.createDataFrame([(1, "K", "G", "T"), (1, "K", "H", "T")],
                                   "file_id long, channel string, trade_group string, trade_type string")
    refined = _refined(spark, [(1, D, 10, "B", "K", "P", "C", "N", 1), (2, D, 10, "B", "k", "P", "C", "N", 2),
                               (3, D, 10, "B2", None, None, "C", "N", None)])
    channels = star.dim_channel(files, lookup)
    dims = channels.collect()
    assert [(r.channel, r.trade_group) for r in dims] == [("K", "G")]
    packages = star.dim_package(refined)
    fact = star.fact_sales(refined, channels, packages)
    assert fact.count() == 3
    assert fact.where(F.col("channel_id").isNull()).count() == 2
    assert fact.where(F.col("package_id").isNull()).count() == 0
    products = star.dim_product(refined)
    assert [(r.flavor_code, r.brand) for r in products.collect()] == [(10, "B")]
    fk = {(r.reference, r.key_value): r.sales_rows
          for r in quality.check_foreign_key(star.fact_with_texts(refined, channels, packages), products).collect()}
    assert fk == {("channel", "k"): 1, ("channel", None): 1, ("product", "10|B2"): 1}


def test_dim_date_has_no_gaps(spark):
    refined = _refined(spark, [(1, datetime.date(2020, 2, 27), 1, "B", "K", "P", "C", "N", 1),
                               (2, datetime.date(2020, 3, 2), 1, "B", "K", "P", "C", "N", 1)])
    days = [r.sale_date for r in star.dim_date(refined).orderBy("sale_date").collect()]
    assert days == [datetime.date(2020, 2, 27) + datetime.timedelta(d) for d in range(5)]


def test_sales_columns_order():
    assert SALES_COLUMNS[0] == "sale_date" and SALES_COLUMNS[9] == "amount"


def test_dimensions_come_from_sales_without_ids(spark):
    files = spark.createDataFrame([], "file_id long, file_name string, kind string, extract_date date, received_at timestamp")
    lookup = spark.createDataFrame([], "file_id long, channel string, trade_group string, trade_type string")
    refined = _refined(spark, [(1, D, 10, "B", "K", "P", "C", "N", 1), (2, D, 11, "B", "K", "P", "C", "M", 2)])
    built = star.Star(refined.where("id > 0"), files, lookup, refined.drop("id"))
    assert sorted(r.flavor_code for r in built.products.collect()) == [10, 11]
    assert sorted((r.sale_id, r.package_id) for r in built.fact.collect()) == [(1, 2), (2, 1)]


def test_repeated_sales_are_counted_where_equal_rows_meet(spark):
    files = spark.createDataFrame(
        [(1, "a", "sales", "fields", D, datetime.datetime(2020, 1, 3))],
        "file_id long, file_name string, kind string, form string, extract_date date, received_at timestamp")
    rows = spark.createDataFrame([(1, *[v] * 13) for v in ("x", "x", None, None, "y")], "file_id long, " + ", ".join(f"{c} string" for c in SALES_COLUMNS))
    report = quality.duplicate_sales_report(files, rows)
    assert "REPARTITION_BY_COL" in report._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in report.collect()] == [("a", 5, 3, 2)]
