"""The incremental warehouse load.

Layout under one root folder:

``landing/sales``     landed sales with row ids, partitioned by sale_date
``landing/rejects``   sales rows without a usable date, raw
``landing/channels``  channel rows as delivered, partitioned by file_name
``silver/sales``      typed sales, partitioned by sale_date
``silver/channels``   keyed channel pairs, one flat table
``log``               one row per delivery whose load completed
``begun``             the same for deliveries whose rows were landed, recorded before silver changes

A load takes the deliveries of the log that are not yet completed. For each
file name only its latest delivery is applied. Landing is only ever appended
to: every load marks its rows, and ``log`` says under which mark the rows of a
file stand. Rows of replaced deliveries and of loads that stopped are no longer
referred to, and readers skip them; :meth:`Warehouse.compact` removes them.

Silver is rebuilt only for the days that a file's new rows or the rows they
replace lie on, and for those of loads that stopped. A file that is delivered
again unchanged keeps the rows it has. The log row of a delivery is written
last, so a load that stops part-way is simply redone.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import clean, parse_mdy_date
from salesmart.operators.keys import ordered_ids, string_prefix_bucket
from salesmart.operators.relational import broadcast_stored, materialize, stored
from salesmart.plans.landing import clean_channels, landed_sales, rejected_sales
from salesmart.plans.silver import type_sales, with_row_ids
from salesmart.schemas import (
    CHANNEL_COLUMNS,
    SALES_COLUMNS,
    SILVER_SALES_COLUMNS,
    SILVER_SALES_SCHEMA,
)
from salesmart.sources import layers
from salesmart.sources.text_extracts import parse_lines

_DELIVERY_FIELDS = [
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_seq", T.LongType()),
    T.StructField("name_seq", T.LongType()),
    T.StructField("applied", T.BooleanType()),
]
_PENDING_COLUMNS = [f.name for f in _DELIVERY_FIELDS]
# Sales deliveries also record what they hold, and the delivery and load whose rows stand for them in landing.
LOG_SCHEMA = T.StructType(
    [
        *_DELIVERY_FIELDS,
        T.StructField("landed_rows", T.LongType()),
        T.StructField("landed_days", T.ArrayType(T.DateType())),
        T.StructField("digest", T.StringType()),
        T.StructField("held_id", T.LongType()),
        T.StructField("held_load", T.StringType()),
        T.StructField("load", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("id", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS[1:]]
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("load", T.StringType()),
        T.StructField("sale_date", T.DateType()),
    ]
)
REJECTS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("load", T.StringType())]
)
LANDED_CHANNELS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CHANNEL_COLUMNS]
    + [T.StructField("file_name", T.StringType())]
)
SILVER_CHANNELS_SCHEMA = T.StructType(
    [
        T.StructField("trade_channel_description", T.StringType()),
        T.StructField("trade_group_description", T.StringType()),
        T.StructField("trade_type_description", T.StringType()),
        T.StructField("channel_key", T.LongType()),
    ]
)
_SILVER_DATA_SCHEMA = T.StructType([f for f in SILVER_SALES_SCHEMA.fields if f.name != "sale_date"])
_SILVER_STORED_SCHEMA = T.StructType(_SILVER_DATA_SCHEMA.fields + [T.StructField("sale_date", T.DateType())])

# Silver days whose rows come from at most so many loads are written as they lie in landing, in as many files at most.
FEW_LOADS = 8


@dataclass
class Inputs:
    """What a load reads: the delivery log and the delivered rows, keyed by ``file_id``.

    ``sales_rows`` holds rows of fields-form sales files (thirteen raw texts),
    ``lines`` the numbered raw lines of text-form sales files, and
    ``channel_rows`` rows of channel files (three raw texts).
    """

    files: DataFrame
    sales_rows: DataFrame
    lines: DataFrame
    channel_rows: DataFrame


def latest_by_name(deliveries: DataFrame) -> DataFrame:
    """The latest of the given deliveries of each file name."""
    row = F.struct("received_at", "file_id", *[c for c in deliveries.columns if c not in ("received_at", "file_id")])
    key = F.struct("received_at", "file_id")
    return deliveries.groupBy("file_name").agg(F.max_by(row, key).alias("_row")).select("_row.*").select(*deliveries.columns)


def changed_days(before: DataFrame, after: DataFrame) -> dict[str, list]:
    """Sale days of the files whose landed rows differ between two states of the log.

    ``new`` are the days of the rows in ``after``, ``old`` those of the rows that the same files had in ``before``.
    """
    was = before.select("file_name", *[F.col(c).alias(f"_{c}") for c in ("held_id", "held_load", "landed_days")])
    files = after.join(was, "file_name", "left").where(~(
        F.col("held_id").eqNullSafe(F.col("_held_id")) & F.col("held_load").eqNullSafe(F.col("_held_load"))))
    days = files.select(F.explode(F.array(
        F.struct(F.lit("new").alias("side"), F.col("landed_days").alias("days")),
        F.struct(F.lit("old").alias("side"), F.col("_landed_days").alias("days")))).alias("d"))
    found: dict[str, list] = {"new": [], "old": []}
    for r in days.select("d.side", F.explode("d.days").alias("day")).distinct().collect():
        found[r.side].append(r.day)
    return found


def digest_of_rows(columns: Sequence[str]) -> Column:
    """An aggregate that is equal for equal collections of rows, in any order, repeated rows counted."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")).cast("string") for seed in (0, 1)]
    return F.concat_ws(":", F.count("*").cast("string"), *sums)


class Warehouse:
    """Landing and silver layers under ``root``, loaded incrementally from deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing_sales = os.path.join(root, "landing", "sales")
        self.landing_rejects = os.path.join(root, "landing", "rejects")
        self.landing_channels = os.path.join(root, "landing", "channels")
        self.silver_sales = os.path.join(root, "silver", "sales")
        self.silver_channels = os.path.join(root, "silver", "channels")
        self.log = os.path.join(root, "log")
        self.begun = os.path.join(root, "begun")

    # ----- reading the layers -------------------------------------------------
    def completed(self) -> DataFrame:
        return layers.read_layer(self.spark, self.log, LOG_SCHEMA)

    def held(self) -> DataFrame:
        """The latest applied delivery of each sales file, as the log has it."""
        return latest_by_name(self.completed().where("kind = 'sales' and applied"))

    def landed(self) -> DataFrame:
        return self._standing(layers.read_layer(self.spark, self.landing_sales, LANDING_SCHEMA), self.held())

    def rejects(self) -> DataFrame:
        return self._standing(layers.read_layer(self.spark, self.landing_rejects, REJECTS_SCHEMA), self.held())

    @staticmethod
    def _standing(rows: DataFrame, held: DataFrame) -> DataFrame:
        """Landing rows that stand for the given deliveries."""
        refer = held.select(F.col("held_id").alias("file_id"), F.col("held_load").alias("load"))
        return rows.join(refer, ["file_id", "load"], "left_semi")

    def landed_channels(self) -> DataFrame:
        return layers.read_layer(self.spark, self.landing_channels, LANDED_CHANNELS_SCHEMA).where("file_id is not null")

    def silver(self) -> DataFrame:
        return layers.read_layer(self.spark, self.silver_sales, _SILVER_STORED_SCHEMA).select(
            *SILVER_SALES_COLUMNS
        )

    def channels(self) -> DataFrame:
        return layers.read_layer(self.spark, self.silver_channels, SILVER_CHANNELS_SCHEMA)

    # ----- planning ---------------------------------------------------------------
    def pending(self, files: DataFrame) -> DataFrame:
        """Deliveries of ``files`` not yet completed, with their arrival position.

        Positions continue those of completed deliveries, so ids written by
        earlier loads keep their values. ``name_seq`` is the position at which
        the file name was first delivered; row ids build on it, so an unchanged
        redelivery keeps them. ``applied`` marks the latest delivery of each
        file name, completed ones included; the others are superseded.
        """
        done = self.completed()
        cols = ["file_id", "file_name", "kind", "form", "extract_date", "received_at"]
        new = files.select(*cols).join(done.select("file_id"), "file_id", "left_anti")
        last_seq = done.agg(F.max("delivery_seq")).first()[0] or 0
        seq = ordered_ids(
            new, ["received_at", "file_id"], F.date_trunc("hour", "received_at"), "delivery_seq",
            start=last_seq + 1,
        )
        known = done.groupBy("file_name").agg(F.min("name_seq").alias("_known"))
        first = seq.groupBy("file_name").agg(F.min("delivery_seq").alias("_first"))
        named = seq.join(first, "file_name").join(known, "file_name", "left").withColumn(
            "name_seq", F.coalesce("_known", "_first"))
        return self._mark_applied(named)

    def _mark_applied(self, deliveries: DataFrame) -> DataFrame:
        """Set ``applied`` for the latest delivery of each file name, unless a later one is applied already."""
        arrival = F.struct("received_at", "file_id")
        seen = deliveries.select("file_name", arrival.alias("_at")).unionByName(
            self.completed().where("applied").select("file_name", arrival.alias("_at")))
        latest = seen.groupBy("file_name").agg(F.max("_at").alias("_latest"))
        return deliveries.join(latest, "file_name").withColumn(
            "applied", F.col("file_id") == F.col("_latest.file_id")).select(*_PENDING_COLUMNS)

    def delivered_sales(self, inputs: Inputs, deliveries: DataFrame) -> DataFrame:
        """Raw rows of the given sales deliveries, both forms, with delivery attributes."""
        attrs = broadcast_stored(deliveries.select("file_id", "file_name", F.col("name_seq").alias("delivery_seq")))
        fields = inputs.sales_rows.join(attrs, "file_id")
        text = parse_lines(inputs.lines.join(attrs.select("file_id"), "file_id", "left_semi"),
                           key="file_id").drop("line_no").join(attrs, "file_id")
        return fields.select(*attrs.columns, *SALES_COLUMNS).unionByName(
            text.select(*attrs.columns, *SALES_COLUMNS)
        )

    # ----- loading -------------------------------------------------------------
    def load(self, inputs: Inputs, max_deliveries: int | None = None, kind: str | None = None) -> int:
        """Load every delivery of ``inputs.files`` not yet completed; return how many.

        ``max_deliveries`` loads only the earliest ones, in arrival order, so a
        long backlog can be taken in steps. ``kind`` loads only deliveries of that
        kind; row ids are those of a load of all.
        """
        pending = self.pending(inputs.files)
        if kind is not None:
            pending = pending.where(F.col("kind") == kind)
        if max_deliveries is not None:
            pending = self._mark_applied(pending.orderBy("delivery_seq").limit(max_deliveries))
        pending = materialize(pending)
        kinds = {(r.kind, r.applied): r["count"] for r in pending.groupBy("kind", "applied").count().collect()}
        count = sum(kinds.values())
        if count == 0:
            return 0
        applied = pending.where("applied")
        log = pending
        if kinds.get(("sales", True)):
            landed = self._land(inputs, applied.where(F.col("kind") == "sales"))
            self._refine(landed)
            log = log.join(landed.drop(*_PENDING_COLUMNS[1:]), "file_id", "left")
        if kinds.get(("channels", True)):
            self._load_channels(inputs, applied.where(F.col("kind") == "channels"))
        self._record(log, self.log)
        return count

    def land_only(self, inputs: Inputs, deliveries: DataFrame) -> None:
        """Land sales deliveries without completing them.

        This is the first half of a load; the next :meth:`load` redoes these
        deliveries in full.
        """
        self._land(inputs, deliveries.select(*_PENDING_COLUMNS))

    def _record(self, deliveries: DataFrame, path: str) -> None:
        missing = {f.name: F.lit(None).cast(f.dataType) for f in LOG_SCHEMA.fields if f.name not in deliveries.columns}
        layers.append(deliveries.withColumns(missing).select(*LOG_SCHEMA.fieldNames()).coalesce(1), path)

    def _land(self, inputs: Inputs, deliveries: DataFrame) -> DataFrame:
        """Append the rows of deliveries to landing, but for files that hold what they held before.

        Returns the deliveries with what they hold, as recorded in ``begun``.
        """
        load = layers.next_run(layers.read_layer(self.spark, self.begun, LOG_SCHEMA).agg(F.max("load")).first()[0])
        # Stored, so that the steps below neither join nor parse the source again.
        raw = stored(self.delivered_sales(inputs, deliveries), "delivered")
        day = parse_mdy_date(clean(F.col("sale_date")))
        found = raw.select("file_id", *SALES_COLUMNS, day.alias("day")).groupBy("file_id").agg(
            F.array_sort(F.collect_set("day")).alias("landed_days"), F.count("day").alias("landed_rows"),
            digest_of_rows(SALES_COLUMNS).alias("digest"))
        before = self.held().select("file_name", *[F.col(c).alias(f"_{c}") for c in ("digest", "held_id", "held_load")])
        same = F.coalesce(F.col("digest") == F.col("_digest"), F.lit(False))
        landed = materialize(
            deliveries.join(found, "file_id", "left").join(before, "file_name", "left")
            .withColumns({"landed_rows": F.coalesce("landed_rows", F.lit(0)), "digest": F.coalesce("digest", F.lit("")), "load": F.lit(load)})
            .withColumns({
                "held_id": F.when(same, F.col("_held_id")).otherwise(F.col("file_id")),
                "held_load": F.when(same, F.col("_held_load")).otherwise(F.lit(load))})
            .select(*LOG_SCHEMA.fieldNames()))
        changed = broadcast_stored(landed.where(F.col("held_load") == load).select("file_id"))
        new = raw.join(changed, "file_id", "left_semi").withColumn("load", F.lit(load))
        # What is the same for all rows of a file joins them after they were shuffled.
        names = broadcast_stored(landed.select("file_id", "file_name", "load"))
        numbered = with_row_ids(landed_sales(new).drop("file_name", "load")).join(names, "file_id")
        layers.append(numbered.select(*LANDING_SCHEMA.fieldNames()), self.landing_sales, ["sale_date"], True)
        layers.append(rejected_sales(new).select(*REJECTS_SCHEMA.fieldNames()), self.landing_rejects)
        self._record(landed, self.begun)
        return landed

    def _refine(self, landed: DataFrame) -> None:
        """Rewrite silver for the days on which the rows of files changed.

        These are the days of the new rows, of the rows they replace, and of
        loads that stopped before they were completed. All are bounded by the calendar.
        """
        last = self.completed().agg(F.max("load")).first()[0] or ""
        stopped = layers.read_layer(self.spark, self.begun, LOG_SCHEMA).where((F.col("load") > last) & (F.col("held_load") == F.col("load")))
        held = self.held()
        days = changed_days(held, landed)
        new, old = set(days["new"]), set(days["old"])
        old |= {r.day for r in stopped.select(F.explode("landed_days").alias("day")).distinct().collect()}
        if not new | old:
            return
        standing = broadcast_stored(materialize(
            held.join(landed.select("file_name"), "file_name", "left_anti").unionByName(landed).select("held_id", "held_load")))
        rows = layers.read_layer(self.spark, self.landing_sales, LANDING_SCHEMA).where(F.col("sale_date").isin(sorted(new | old)))
        typed = type_sales(self._standing(rows, standing)).select(*_SILVER_STORED_SCHEMA.fieldNames())
        # Each load leaves the rows of a day in one file, so those of few loads need not be gathered from many.
        few = standing.select("held_load").distinct().limit(FEW_LOADS + 1).count() <= FEW_LOADS
        layers.replace_days(typed, self.silver_sales, _SILVER_DATA_SCHEMA, sorted(old - new), gathered=few)

    def _load_channels(self, inputs: Inputs, deliveries: DataFrame) -> None:
        rows = inputs.channel_rows.join(deliveries.select("file_id", "file_name"), "file_id")
        # A file delivered again without rows blanks what it held before.
        blank = deliveries.select("file_name").join(rows, "file_name", "left_anti")
        rows = rows.select(*LANDED_CHANNELS_SCHEMA.fieldNames()).unionByName(blank, allowMissingColumns=True)
        layers.replace_partitions(rows, self.landing_channels, ["file_name"])
        cleaned = clean_channels(self.landed_channels())
        pairs = cleaned.groupBy("channel", "trade_group").agg(F.min("trade_type").alias("trade_type"))
        keyed = ordered_ids(
            pairs,
            [F.col("channel").asc_nulls_first(), F.col("trade_group").asc_nulls_first()],
            string_prefix_bucket("channel"),
            "channel_key",
        )
        layers.overwrite(
            keyed.select(
                F.col("channel").alias("trade_channel_description"),
                F.col("trade_group").alias("trade_group_description"),
                F.col("trade_type").alias("trade_type_description"),
                "channel_key",
            ),
            self.silver_channels,
        )

    def compact(self) -> DataFrame:
        """Merge the small files of each landed sale day and drop rows that no file refers to any more."""
        held = materialize(self.held().select("held_id", "held_load"))
        return layers.compact(self.spark, self.landing_sales, keep=lambda rows: self._standing(rows, held))

    # ----- the catalog ---------------------------------------------------------
    def register(self, sales_table: str = "silver_sales", channels_table: str = "silver_channels") -> None:
        """Name silver sales (partitioned) and channels (flat) as tables; refresh if named."""
        if layers.exists(self.spark, self.silver_sales):
            layers.register_table(self.spark, sales_table, self.silver_sales, partitioned=True)
        if layers.exists(self.spark, self.silver_channels):
            layers.register_table(self.spark, channels_table, self.silver_channels)


def load_warehouse(spark: SparkSession, inputs: Inputs, root: str,
                   sales_table: str = "silver_sales", channels_table: str = "silver_channels") -> DataFrame:
    """Load all deliveries into ``root``, register both tables, and return silver sales through SQL."""
    wh = Warehouse(spark, root)
    wh.load(inputs)
    wh.register(sales_table, channels_table)
    return spark.sql(f"SELECT {', '.join(SILVER_SALES_COLUMNS)} FROM {sales_table}")
