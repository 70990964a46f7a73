"""How sales, totals and channel listings changed from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from salesmart.operators.relational import broadcast_stored, materialize
from salesmart.plans.landing import clean_channels
from salesmart.schemas import SALES_COLUMNS, TOTAL_TYPE
from salesmart.sources.deliveries import current_deliveries


def monthly_restatements(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Totals of every sales month as they were known at the end of each month with deliveries.

    ``typed`` holds the typed sales of all deliveries, replaced ones included,
    with ``file_id``. Each delivery is summed up once. Its sums are added in
    the month it arrived and taken off in the month that replaces it.
    """
    order = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    arrived = F.trunc("received_at", "month")
    deliveries = files.where(F.col("kind") == "sales").select("file_id", "file_name", "received_at", arrived.alias("arrived"))
    spans = deliveries.withColumn("replaced", F.lead("arrived").over(order)).where("replaced is null or replaced > arrived")
    sums = typed.groupBy("file_id", F.trunc("sale_date", "month").alias("month_start")).agg(
        F.count("*").alias("n"), F.count("amount").alias("valued"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    held = sums.join(spans, "file_id")
    added = held.select("month_start", F.col("arrived").alias("month"), "n", "valued", "amount")
    removed = held.where("replaced is not null").select(
        "month_start", F.col("replaced").alias("month"), *[(-F.col(c)).alias(c) for c in ("n", "valued", "amount")])
    changes = added.unionByName(removed).groupBy("month_start", "month").agg(
        *[F.sum(c).alias(c) for c in ("n", "valued", "amount")])

    by_month = Window.partitionBy("month_start").orderBy("month")
    last = deliveries.agg(F.max("arrived")).first()[0]
    known = changes.select(
        "month_start", "month", *[F.sum(c).over(by_month).alias(c) for c in ("n", "valued", "amount")],
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date")).alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("as_of_month")
    amount = F.when(F.col("valued") > 0, F.col("amount")).cast(TOTAL_TYPE).alias("amount")
    return known.where("n > 0").select("month_start", months, F.col("n").alias("sales_rows"), amount).join(
        deliveries.select(F.col("arrived").alias("as_of_month")).distinct(), "as_of_month", "left_semi").select(
        "month_start", "as_of_month", "sales_rows", "amount")


def channel_listings(files: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """From when to when each (channel, group, type) was listed without a break.

    All current channel deliveries of one extract date are one snapshot. A
    listing ends with the first snapshot that lacks it.
    """
    current = current_deliveries(files, kind="channels").select("file_id", "extract_date")
    by_date = Window.orderBy("extract_date")  # one row per snapshot
    snapshots = current.select("extract_date").distinct().select(
        "extract_date", F.row_number().over(by_date).alias("n"), F.lead("extract_date").over(by_date).alias("next"))
    listing = ["channel", "trade_group", "trade_type"]
    held = clean_channels(channel_rows).where("channel != ''").join(current, "file_id").select(
        *listing, "extract_date").distinct().join(snapshots, "extract_date")
    # Within an unbroken run, the snapshot's number and the row's number grow together.
    run = F.col("n") - F.row_number().over(Window.partitionBy(*listing).orderBy("n"))
    return held.withColumn("run", run).groupBy(*listing, "run").agg(
        F.min("extract_date").alias("valid_from"), F.max_by("next", "n").alias("valid_to")).drop("run")


def sales_changes(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Which sales each delivery added and withdrew, against the delivery of the same file before it.

    ``typed`` is as for :func:`monthly_restatements`. Returns one row per
    delivery and distinct sale whose number of copies changed, with ``change``,
    the new number less the old. Every sale is added by its delivery, and taken
    off by the next delivery of the file. The sales are shuffled once: those of one
    month that arrived on one day come back together, so they can be written as they lie.
    """
    order = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    arrival = F.struct("file_id", F.to_date("received_at").alias("received_on"))
    deliveries = broadcast_stored(materialize(files.where(F.col("kind") == "sales").select(
        "file_id", "file_name", "received_at", arrival.alias("this"), F.lead(arrival).over(order).alias("next"))))
    moves = F.array(F.struct("this.*", F.lit(1).alias("copies")), F.struct("next.*", F.lit(-1).alias("copies")))
    moved = typed.join(deliveries.select("file_id", "this", "next"), "file_id").select(F.explode(moves).alias("m"), *SALES_COLUMNS)
    place = ["received_on", "month"]
    changes = moved.where("m.file_id is not null").select("m.*", F.trunc("sale_date", "month").alias("month"), *SALES_COLUMNS).repartition(
        *place).groupBy(*place, "file_id", *SALES_COLUMNS).agg(F.sum("copies").alias("change")).where("change != 0")
    return changes.join(deliveries.select("file_id", "file_name", "received_at"), "file_id").select(
        "file_id", "file_name", "received_at", *SALES_COLUMNS, "change")


def write_changes(changes: DataFrame, path: str) -> None:
    """Write a feed by day of arrival, as :func:`sales_changes` returns it, each file sorted by delivery.

    :func:`changes_of` reads one delivery from the files of its day, and of
    those only the row groups that hold it.
    """
    by_day = changes.withColumn("received_on", F.to_date("received_at"))
    by_day.sortWithinPartitions("received_on", "file_id").write.partitionBy("received_on").parquet(path)


def changes_of(feed: DataFrame, delivery: Row) -> DataFrame:
    """The changes of one delivery, given its row of the delivery log, from a feed as :func:`write_changes` stores it."""
    return feed.where((F.col("received_on") == delivery.received_at.date()) & (F.col("file_id") == delivery.file_id))


def as_listed(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Sales with the trade group and type under which their channel was listed on the day of sale.

    ``listings`` is what :func:`channel_listings` returns. Of several listings
    on that day, one in the sale's own ``sales_group`` comes first, then the
    smallest group and type, NULLs last. Both are NULL for sales of a channel that was not
    listed then. Every sale stays once: it meets one row, with all listings of its channel.
    """
    listing = F.struct("valid_from", "valid_to", "trade_group", "trade_type")
    by_channel = listings.groupBy("channel").agg(F.collect_list(listing).alias("_listings"))
    on_day = F.filter("_listings", lambda x: (x["valid_from"] <= F.col("sale_date")) & (
        x["valid_to"].isNull() | (x["valid_to"] > F.col("sale_date"))))
    ranked = F.transform(on_day, lambda x: F.struct(
        ~F.coalesce(x["trade_group"] == F.col("sales_group"), F.lit(False)), x["trade_group"].isNull(), x["trade_group"].alias("trade_group"),
        x["trade_type"].isNull(), x["trade_type"].alias("trade_type")))
    best = sales.join(by_channel, "channel", "left").withColumn("_best", F.array_min(ranked))
    return best.select(*[F.col(c) for c in sales.columns], "_best.trade_group", "_best.trade_type")
