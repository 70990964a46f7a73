import datetime
import os

from pyspark.sql import functions as F

from salesmart.plans.warehouse import Inputs, Warehouse, load_warehouse
from salesmart.schemas import SALES_COLUMNS
from salesmart.sources import layers

T0 = datetime.datetime(2020, 1, 5, 6, 0, 0)


def _inputs(spark, deliveries, rows, channel_rows=(), kind="sales"):
    files = spark.createDataFrame(
        [(fid, name, kind, "fields", datetime.date(2020, 1, 4), T0 + datetime.timedelta(hours=h))
         for fid, name, h in deliveries],
        "file_id long, file_name string, kind string, form string, extract_date date, received_at timestamp")
    schema = "file_id long, " + ", ".join(f"`{c}` string" for c in SALES_COLUMNS)
    sales = spark.createDataFrame([(fid, day, "1", "B", "O", "G", ch, "P", "C", "N", amt, "2020", "1", "1")
                                   for fid, day, ch, amt in rows], schema)
    lines = spark.createDataFrame([], "file_id long, line_no int, line string")
    channels = spark.createDataFrame(list(channel_rows), "file_id long, channel string, trade_group string, trade_type string")
    return Inputs(files, sales, lines, channels)


ROWS = [
    (1, "1/1/2020", "K", "1.00"), (1, "1/2/2020", "K", "2.00"), (1, "1/2/2020", "K", "2.00"),
    (2, "1/2/2020", "L", "5.00"), (2, "bad", "L", "9.00"),
    (3, "1/2/2020", "K", "7.00"),  # the redelivery of file A drops its 1/1 rows
]


def _silver(wh):
    return sorted((r.id, str(r.sale_date), r.channel, str(r.amount)) for r in wh.silver().collect())


def test_load_is_rerunnable_and_redelivery_replaces(spark, workdir):
    first = _inputs(spark, [(1, "A", 0), (2, "B", 1)], ROWS)
    wh = Warehouse(spark, workdir)
    wh.load(first)
    before = _silver(wh)
    assert len(before) == 4 and wh.rejects().count() == 1
    assert wh.load(first) == 0 and _silver(wh) == before
    both = _inputs(spark, [(1, "A", 0), (2, "B", 1), (3, "A", 2)], ROWS)
    wh.load(both)
    after = _silver(wh)
    assert sorted(r[2:] for r in after) == [("K", "7.00"), ("L", "5.00")]
    b_ids = [r[0] for r in before if r[2] == "L"]
    assert [r[0] for r in after if r[2] == "L"] == b_ids
    assert wh.landed().where(F.col("sale_date") == datetime.date(2020, 1, 1)).count() == 0


def test_restart_after_partial_write_counts_once(spark, workdir):
    inputs = _inputs(spark, [(1, "A", 0), (2, "B", 1), (3, "A", 2)], ROWS)
    reference = Warehouse(spark, workdir + "/one")
    reference.load(inputs)
    wh = Warehouse(spark, workdir + "/stopped")
    wh.load(inputs, max_deliveries=1)
    partial = wh.pending(inputs.files).orderBy("delivery_seq").limit(1)
    wh.land_only(inputs, partial)
    wh.load(inputs)
    assert _silver(wh) == _silver(reference)


def test_registered_table_sees_new_days(spark, workdir):
    early = _inputs(spark, [(2, "B", 1)], ROWS)
    wh = Warehouse(spark, workdir)
    wh.load(early)
    wh.register("t_sales", "t_channels")
    assert spark.sql("SELECT count(*) FROM t_sales").first()[0] == 1
    wh.load(_inputs(spark, [(1, "A", 0), (2, "B", 1)], ROWS))
    wh.register("t_sales", "t_channels")
    assert spark.sql("SELECT count(*) FROM t_sales").first()[0] == 4


def test_stopped_delivery_that_is_then_replaced_leaves_nothing(spark, workdir):
    inputs = _inputs(spark, [(1, "A", 0), (2, "B", 1)], ROWS)
    wh = Warehouse(spark, workdir)
    wh.land_only(inputs, wh.pending(inputs.files))
    late = _inputs(spark, [(1, "A", 0), (2, "B", 1), (3, "A", 2), (4, "B", 3)], [*ROWS, (4, "1/3/2020", "M", "4.00")])
    wh.load(late)
    assert sorted(r[1:] for r in _silver(wh)) == [("2020-01-02", "K", "7.00"), ("2020-01-03", "M", "4.00")]
    assert wh.rejects().count() == 0 and wh.landed().count() == 2


def test_older_delivery_that_is_logged_late_changes_nothing(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.load(_inputs(spark, [(3, "A", 2)], ROWS))
    before = _silver(wh)
    assert wh.load(_inputs(spark, [(1, "A", 0), (3, "A", 2)], ROWS)) == 1
    assert _silver(wh) == before and before[0][3] == "7.00"


def test_unchanged_redelivery_keeps_ids(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.load(_inputs(spark, [(1, "A", 0), (2, "B", 1)], ROWS))
    before = _silver(wh)
    again = [*ROWS, *[(9, *r[1:]) for r in ROWS if r[0] == 1]]
    assert wh.load(_inputs(spark, [(1, "A", 0), (2, "B", 1), (9, "A", 5)], again)) == 1
    assert _silver(wh) == before


def test_channel_file_delivered_again_without_rows_is_emptied(spark, workdir):
    wh, rows = Warehouse(spark, workdir), [(1, "K", "G", "T"), (2, "L", "G", "T")]
    wh.load(_inputs(spark, [(1, "c", 0), (2, "d", 1)], [], rows, "channels"))
    assert wh.channels().count() == 2
    wh.load(_inputs(spark, [(1, "c", 0), (2, "d", 1), (3, "c", 2)], [], rows, "channels"))
    assert [r.channel for r in wh.landed_channels().collect()] == ["L"] and wh.channels().count() == 1


def test_second_load_under_the_same_table_name_returns_its_own_rows(spark, workdir):
    for fid, name in ((1, "A"), (2, "B")):
        inputs = _inputs(spark, [(fid, name, 0)], ROWS)
        got = load_warehouse(spark, inputs, f"{workdir}/{name}", "same_sales", "same_channels")
        assert {r.channel for r in got.collect()} == {"K" if name == "A" else "L"}


def _files(wh):
    """Names of the silver files, by day."""
    files = wh.silver_sales
    return {day: sorted(os.listdir(f"{files}/{day}")) for day in os.listdir(files) if day.startswith("sale_date=")}


def test_days_without_changes_keep_their_files(spark, workdir):
    rows = [(1, "1/1/2020", "K", "1.00"), (1, "1/2/2020", "K", "2.00"), (1, "1/3/2020", "K", "3.00"), (2, "1/2/2020", "K", "5.00"),
            (3, "1/2/2020", "K", "6.00"), (4, "1/2/2020", "K", "6.00"), (9, "1/1/2020", "L", "4.00")]
    wh, log = Warehouse(spark, workdir), [(1, "A", 0), (9, "B", 0)]
    wh.load(_inputs(spark, log, rows))
    log.append((2, "A", 1))  # drops two days
    wh.load(_inputs(spark, log, rows))
    before = _files(wh)
    log.append((3, "A", 2))  # restates the one day it still has
    wh.load(_inputs(spark, log, rows))
    after = _files(wh)
    assert {day for day in after if after[day] != before[day]} == {"sale_date=2020-01-02"}
    log.append((4, "A", 3))  # unchanged
    assert wh.load(_inputs(spark, log, rows)) == 1 and _files(wh) == after
    assert sorted(r[1:] for r in _silver(wh)) == [("2020-01-01", "L", "4.00"), ("2020-01-02", "K", "6.00")]
    before = sorted(map(str, wh.landed().collect()))
    report = {str(r.sale_date): tuple(r)[1:] for r in wh.compact().collect()}
    assert report["2020-01-02"] == (1, 3, 1) and sorted(map(str, wh.landed().collect())) == before


def test_silver_of_few_loads_is_not_gathered(spark, workdir, monkeypatch):
    replace, gathered = layers.replace_days, []

    def replaced(*args, **options):
        gathered.append(options["gathered"])
        replace(*args, **options)

    monkeypatch.setattr(layers, "replace_days", replaced)
    inputs = _inputs(spark, [(1, "A", 0), (2, "B", 1), (3, "A", 2)], ROWS)
    wh = Warehouse(spark, workdir)
    wh.load(inputs, max_deliveries=2)
    wh.load(inputs)
    assert gathered == [True, True] and sorted(r[2:] for r in _silver(wh)) == [("K", "7.00"), ("L", "5.00")]
