"""Catalogued jobs over a folder of delivered tables.

Each job takes the session and a folder holding the delivery log
(``extract_files``), the delivered rows (``sales_extract``, ``extract_lines``,
``channel_lookup``) as Parquet, and returns its result as a DataFrame. Jobs
that write layers put them in a fresh folder inside the shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import approx
from salesmart.operators.dependencies import smallest_determinants
from salesmart.operators.relational import materialize
from salesmart.plans import dimensions, history, landing, quality, reports, silver, star
from salesmart.plans.stored_star import StoredStar
from salesmart.plans.warehouse import Inputs, Warehouse, load_warehouse as _load_warehouse
from salesmart.schemas import CHANNEL_COLUMNS, SALES_COLUMNS, SILVER_SALES_COLUMNS, TOTAL_TYPE
from salesmart.functions import clean, to_amount
from salesmart.session import scratch_dir
from salesmart.sources import layers
from salesmart.sources.deliveries import current_deliveries, with_delivery_seq, with_version_rank


class Tables:
    """The delivered tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @property
    def files(self) -> DataFrame:
        return self.read("extract_files")

    @property
    def sales_rows(self) -> DataFrame:
        return self.read("sales_extract")

    @property
    def lines(self) -> DataFrame:
        return self.read("extract_lines")

    @property
    def channel_rows(self) -> DataFrame:
        return self.read("channel_lookup")

    def inputs(self, with_text: bool = True) -> Inputs:
        lines = self.lines
        if not with_text:
            lines = lines.where(F.lit(False))
        return Inputs(files=self.files, sales_rows=self.sales_rows, lines=lines, channel_rows=self.channel_rows)

    def refined(self) -> DataFrame:
        return silver.refine_sales(self.files, self.sales_rows)

    def typed(self) -> DataFrame:
        return silver.typed_sales(self.files, self.sales_rows)

    def all_typed(self) -> DataFrame:
        """Typed current sales of both forms, with their delivery's attributes."""
        rows = landing.delivered_rows(self.sales_rows, self.lines)
        current = landing.sales_deliveries(self.files, with_seq=False)
        return silver.type_sales(landing.landed_sales(landing.attach_deliveries(rows, current)))

    def all_refined(self) -> DataFrame:
        """Silver sales of both forms, with their ids."""
        rows = landing.attach_deliveries(landing.delivered_rows(self.sales_rows, self.lines), landing.sales_deliveries(self.files))
        return silver.type_sales(silver.with_row_ids(landing.landed_sales(rows))).select(*SILVER_SALES_COLUMNS)

    def star(self, with_ids: bool = True) -> star.Star:
        """The star over the current sales; without ids its ``sale_id`` is NULL."""
        typed = self.typed()
        return star.Star(self.refined() if with_ids else typed, self.files, self.channel_rows, typed)


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), gathered: bool = False) -> DataFrame:
    """Write a table to a fresh folder and return it as stored; ``gathered`` is as in :func:`layers.append`."""
    path = os.path.join(scratch_dir(spark, name), name)
    if partition_by:
        layers.replace_partitions(df, path, partition_by, gathered)
    else:
        layers.overwrite(df, path)
    return layers.read_layer(spark, path, df.schema).select(*df.columns)


# ----- landing and silver ----------------------------------------------------------
def _fields_warehouse(spark: SparkSession, t: Tables, name: str) -> Warehouse:
    wh = Warehouse(spark, scratch_dir(spark, name))
    wh.load(t.inputs(with_text=False), kind="sales")
    return wh


def land_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Land each current channel delivery as delivered, grouped by file name."""
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "land_channels"))
    wh.load(Inputs(t.files.where(F.col("kind") == "channels"), t.sales_rows, t.lines, t.channel_rows))
    return wh.landed_channels().select("file_name", *CHANNEL_COLUMNS)


def land_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, date-parse and land current sales by day and file; rejects go aside."""
    wh = _fields_warehouse(spark, Tables(spark, folder), "land_sales")
    return wh.landed().select("file_name", *SALES_COLUMNS)


def quarantine_bad_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows of current deliveries that cannot be landed, raw, by file name."""
    wh = _fields_warehouse(spark, Tables(spark, folder), "quarantine")
    return wh.rejects().select("file_name", *SALES_COLUMNS)


def refine_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Silver channels: one keyed row per clean (channel, group)."""
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "refine_channels"))
    wh.load(Inputs(t.files.where(F.col("kind") == "channels"), t.sales_rows, t.lines, t.channel_rows))
    return wh.channels()


def refine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed silver sales with stable ids, written by day, with a report of values lost by casts beside them."""
    wh = _fields_warehouse(spark, Tables(spark, folder), "refine_sales")
    layers.overwrite(silver.cast_loss_report(wh.landed()), os.path.join(wh.root, "cast_losses"))
    return wh.silver()


def cast_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column: landed texts and how many a cast turned NULL."""
    t = Tables(spark, folder)
    return silver.cast_loss_report(landing.land_sales(t.files, t.sales_rows))


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales joined to the cleaned rows of the latest channel delivery, all text."""
    t = Tables(spark, folder)
    cur_sales = current_deliveries(t.files, kind="sales").select("file_id")
    sales = t.sales_rows.join(cur_sales, "file_id", "left_semi").withColumns(
        {c: clean(F.col(c)) for c in SALES_COLUMNS}
    ).select(*SALES_COLUMNS)
    cur_ch = current_deliveries(t.files, kind="channels")
    latest = cur_ch.agg(F.max(F.struct("extract_date", "received_at", "file_id")).alias("l"))
    latest_id = latest.select(F.col("l.file_id").alias("file_id"))
    channels = landing.clean_channels(t.channel_rows.join(latest_id, "file_id", "left_semi")).select(
        *CHANNEL_COLUMNS
    )
    from salesmart.operators.relational import join_sales_channel

    return join_sales_channel(sales, channels).select(*SALES_COLUMNS, "trade_group", "trade_type")


# ----- the warehouse ------------------------------------------------------------
def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery into landing and silver, register both, return silver through SQL."""
    t = Tables(spark, folder)
    return _load_warehouse(spark, t.inputs(), scratch_dir(spark, "warehouse"),
                           "silver_sales", "silver_channels")


def register_and_query_tables(spark: SparkSession, folder: str,
                              cutoff: str = "2020-07-01 00:00:00") -> DataFrame:
    """Load the deliveries before ``cutoff``, register, load the rest, register again, count per day."""
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "register"))
    early = t.inputs()
    early.files = early.files.where(F.col("received_at") < F.to_timestamp(F.lit(cutoff)))
    wh.load(early)
    wh.register("registered_sales", "registered_channels")
    wh.load(t.inputs())
    wh.register("registered_sales", "registered_channels")
    return spark.sql(
        "SELECT sale_date, count(*) AS row_count FROM registered_sales GROUP BY sale_date"
    )


def restart_load_after_stop(spark: SparkSession, folder: str, first_stop: int = 3,
                            second_stop: int = 6) -> DataFrame:
    """Load deliveries in arrival order, stopping twice (once mid-delivery), then finish.

    The first run applies deliveries one at a time and stops after
    ``first_stop``. The second run continues to ``second_stop`` and stops
    while writing a sales delivery, one that a later delivery replaces if there
    is any: its landing partitions are written but it is not recorded as completed. The last run resumes with everything
    left, redoing the partial delivery, and gives the rows of one
    uninterrupted load.
    """
    t = Tables(spark, folder)
    inputs = t.inputs()
    wh = Warehouse(spark, scratch_dir(spark, "restart"))
    for _ in range(first_stop):
        wh.load(inputs, max_deliveries=1)
    wh.load(inputs, max_deliveries=second_stop - first_stop)
    pending = wh.pending(inputs.files).where(F.col("kind") == "sales")
    partial = pending.orderBy("applied", "delivery_seq").limit(1)
    if partial.count():
        wh.land_only(inputs, partial)
    wh.load(inputs)
    return wh.silver()


def replay_deliveries_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Apply sales deliveries one at a time and report silver's size after each step.

    Sizes come from the load's log, which has one row per delivery.
    """
    t = Tables(spark, folder)
    inputs = t.inputs()
    inputs.files = inputs.files.where(F.col("kind") == "sales")
    wh = Warehouse(spark, scratch_dir(spark, "replay"))
    while wh.load(inputs, max_deliveries=1):
        pass
    log = wh.completed()
    before = Window.partitionBy("file_name").orderBy("delivery_seq")
    added = F.col("landed_rows") - F.coalesce(F.lag("landed_rows").over(before), F.lit(0))
    return log.withColumn("added", added).select(
        F.col("delivery_seq").cast("int").alias("step"), "file_id", "file_name", "received_at", "landed_rows",
        F.sum("added").over(Window.orderBy("delivery_seq")).alias("silver_rows"))


def reload_redelivered_file(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest delivery of each redelivered sales file over its previous one.

    Loads everything but those latest deliveries, records the landed rows of
    the redelivered names per day, loads the rest, and compares.
    """
    t = Tables(spark, folder)
    files = t.files.where((F.col("kind") == "sales") & (F.col("form") == "fields"))
    ranked = with_version_rank(files)
    redelivered = ranked.where(F.col("version_rank") == 2).select("file_name")
    latest_ids = ranked.where(F.col("version_rank") == 1).join(redelivered, "file_name", "left_semi")
    inputs = Inputs(files, t.sales_rows, t.lines.where(F.lit(False)), t.channel_rows)
    wh = Warehouse(spark, scratch_dir(spark, "reload"))
    before_inputs = Inputs(files.join(latest_ids.select("file_id"), "file_id", "left_anti"),
                           t.sales_rows, inputs.lines, t.channel_rows)
    wh.load(before_inputs)

    def per_day(prefix: str) -> DataFrame:
        rows = wh.landed().join(redelivered, "file_name", "left_semi")
        return rows.groupBy("file_name", "sale_date").agg(
            F.count(F.lit(1)).alias(f"rows_{prefix}"),
            F.sum(to_amount(F.col("amount"))).cast(TOTAL_TYPE).alias(f"amount_{prefix}"),
        )

    before = materialize(per_day("before"))
    wh.load(inputs)
    after = per_day("after")
    out = before.join(after, ["file_name", "sale_date"], "full_outer")
    return out.select(
        "file_name", "sale_date",
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"), "amount_before",
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"), "amount_after",
    )


def _landed_all_deliveries(t: Tables) -> DataFrame:
    """Landed rows of every fields-form sales delivery, current or not, with file_id and seq."""
    seq = with_delivery_seq(t.files).where((F.col("kind") == "sales") & (F.col("form") == "fields"))
    rows = t.sales_rows.join(seq.select("file_id", "file_name", "received_at", "delivery_seq"), "file_id")
    return landing.landed_sales(rows)


def replace_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write each file's earliest delivery, then let later deliveries replace their partitions.

    Later deliveries are applied in rounds: round r takes the r-th later
    delivery of every file name at once, since deliveries of different names
    never share a (day, file) partition.
    """
    t = Tables(spark, folder)
    landed = _landed_all_deliveries(t)
    files = t.files.where((F.col("kind") == "sales") & (F.col("form") == "fields"))
    order = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    rounds = files.select("file_id", F.row_number().over(order).alias("round"))
    landed = landed.join(rounds, "file_id")
    path = os.path.join(scratch_dir(spark, "replace_partitions"), "landing")
    cols = ["file_id", *SALES_COLUMNS[1:], "sale_date", "file_name"]
    last = rounds.agg(F.max("round")).first()[0] or 0
    for r in range(1, last + 1):
        layers.replace_partitions(landed.where(F.col("round") == r).select(*cols), path,
                                  ["sale_date", "file_name"])
    schema = T.StructType(
        [T.StructField("file_id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS[1:]]
        + [T.StructField("sale_date", T.DateType()), T.StructField("file_name", T.StringType())]
    )
    return layers.read_layer(spark, path, schema).select("file_id", "file_name", *SALES_COLUMNS)


# Deliveries that one append takes.
DELIVERIES_PER_APPEND = 10_000


def _append_deliveries(spark: SparkSession, folder: str, per_append: int = DELIVERIES_PER_APPEND, apart: bool = False) -> str:
    """Append the landed rows of every delivery, in arrival order, to a day-partitioned dataset.

    The deliveries of one append share their files. With ``apart`` each is written by a task of its
    own and leaves one file on every sale day it holds.
    """
    landed = _landed_all_deliveries(Tables(spark, folder))
    path = os.path.join(scratch_dir(spark, "append_batches"), "landing")
    last = with_delivery_seq(Tables(spark, folder).files).agg(F.max("delivery_seq")).first()[0] or 0
    for start in range(0, last, per_append):
        place = (F.col("delivery_seq") - start - 1).cast("int")
        batch = landed.where(place.between(0, per_append - 1))
        if apart:
            batch = batch.repartitionById(min(per_append, last - start), place)
        layers.append(batch.select(*[f.name for f in APPENDED_SCHEMA.fields]), path, ["sale_date"], gathered=apart)
    return path


APPENDED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS[1:]]
    + [T.StructField("sale_date", T.DateType())]
)


def append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed rows of every delivery, in arrival order, to one day-partitioned dataset."""
    return layers.read_layer(spark, _append_deliveries(spark, folder), APPENDED_SCHEMA).select("file_id", *SALES_COLUMNS)


def compact_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the files that appended deliveries left on each sale day; report rows and files per day."""
    report = layers.compact(spark, _append_deliveries(spark, folder, apart=True))
    return report.select("sale_date", F.col("rows").alias("sales_rows"), "files_before", "files_after")


def upsert_channel_dimension(spark: SparkSession, folder: str, first_batch: int = 2) -> DataFrame:
    """Apply channel deliveries in arrival order to a stored dimension, in two loads."""
    t = Tables(spark, folder)
    seq = with_delivery_seq(t.files.where(F.col("kind") == "channels"))
    path = os.path.join(scratch_dir(spark, "dim_channel_store"), "dim")
    schema = T.StructType(
        [T.StructField("channel_id", T.LongType()), T.StructField("channel", T.StringType()),
         T.StructField("trade_group", T.StringType()), T.StructField("trade_type", T.StringType()),
         T.StructField("first_file_name", T.StringType())]
    )
    for part in (F.col("delivery_seq") <= first_batch, F.col("delivery_seq") > first_batch):
        stored = layers.read_layer(spark, path, schema)
        occ = dimensions.channel_occurrences(t.channel_rows, seq.where(part))
        fresh = dimensions.new_members(stored, occ, ["channel"], "channel_id", ["trade_group", "trade_type"])
        layers.append(materialize(fresh).select(*schema.fieldNames()), path)
    return layers.read_layer(spark, path, schema)


def upsert_package_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Apply sales deliveries in arrival order to a stored package dimension, in two loads."""
    t = Tables(spark, folder)
    landed = _landed_all_deliveries(t)
    path = os.path.join(scratch_dir(spark, "dim_package_store"), "dim")
    schema = T.StructType(
        [T.StructField("package_id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in dimensions.PACKAGE_KEY]
        + [T.StructField("first_file_name", T.StringType())]
    )
    half = (landed.agg(F.max("delivery_seq")).first()[0] or 0) // 2
    for part in (F.col("delivery_seq") <= half, F.col("delivery_seq") > half):
        stored = layers.read_layer(spark, path, schema)
        occ = dimensions.package_occurrences(landed.where(part))
        fresh = dimensions.new_members(stored, occ, list(dimensions.PACKAGE_KEY), "package_id")
        layers.append(materialize(fresh).select(*schema.fieldNames()), path)
    return layers.read_layer(spark, path, schema)


# ----- the star schema -------------------------------------------------------------
def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product dimension."""
    return _stored(spark, star.dim_product(Tables(spark, folder).typed()), "dim_product")


def dim_package(spark: SparkSession, folder: str) -> DataFrame:
    """Write the package dimension."""
    return _stored(spark, star.dim_package(Tables(spark, folder).typed()), "dim_package")


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the channel dimension."""
    t = Tables(spark, folder)
    return _stored(spark, star.dim_channel(t.files, t.channel_rows), "dim_channel")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension."""
    return _stored(spark, star.dim_date(Tables(spark, folder).typed()), "dim_date")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales fact, partitioned by sale day."""
    return _stored(spark, Tables(spark, folder).star().fact, "fact_sales", ("sale_date",), gathered=True)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    s = Tables(spark, folder).star().star()
    s.createOrReplaceTempView("sales_star")
    return spark.table("sales_star")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.check_primary_key(quality.channel_key_candidates(t.files, t.channel_rows), t.refined())


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s = t.star(with_ids=False)
    return quality.check_foreign_key(star.fact_with_texts(s.refined, s.channels, s.packages), s.products)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and check the star; one report row per written table."""
    t = Tables(spark, folder)
    return star.build_star_schema(spark, t.refined(), t.files, t.channel_rows,
                                  scratch_dir(spark, "star"))


def refresh_star_incrementally(spark: SparkSession, folder: str, refreshes: int = 2) -> DataFrame:
    """Apply all deliveries to a stored star that starts empty, in arrival order and several refreshes."""
    inputs = Tables(spark, folder).inputs()
    stored_star = StoredStar(spark, scratch_dir(spark, "stored_star"))
    share = -(-inputs.files.count() // refreshes)
    for _ in range(refreshes):
        stored_star.refresh(inputs, max_deliveries=share)
    return stored_star.fact()


# ----- reports ------------------------------------------------------------------
def _totals(spark: SparkSession, folder: str) -> star.SalesTotals:
    t = Tables(spark, folder)
    return star.SalesTotals(t.typed(), t.files, t.channel_rows)


def volume_by_group_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_by_group_brand_year(_totals(spark, folder))


def volume_by_year_period(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.volume_by_year_period(silver.typed_sales(t.files, t.sales_rows))


def volume_rollup_group_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_rollup_group_type(_totals(spark, folder))


def brand_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_year_pivot(_totals(spark, folder))


def monthly_volume_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_volume_by_channel(_totals(spark, folder))


def channel_share_within_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_share_within_group(_totals(spark, folder))


def package_mix_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.package_mix_by_channel(_totals(spark, folder))


def top_brands_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_brands_per_channel(_totals(spark, folder))


def yoy_growth_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yoy_growth_by_brand(_totals(spark, folder))


def daily_volume_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_volume_moving_average(_totals(spark, folder))


def running_total_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_total_by_year(_totals(spark, folder))


def org_unit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.org_unit_ranking(_totals(spark, folder))


def returns_share_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_share_by_channel(_totals(spark, folder))


# ----- quality -------------------------------------------------------------------
def reconcile_declared_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.reconcile_declared_rows(t.files, t.sales_rows, t.lines)


def duplicate_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.duplicate_sales_report(t.files, t.sales_rows)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = current_deliveries(t.files, kind="sales").select("file_id")
    return quality.column_profile(t.sales_rows.join(cur, "file_id", "left_semi"))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.late_rows_by_file(t.files, t.sales_rows)


def touched_days_per_file(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.touched_days_per_file(landing.land_sales(t.files, t.sales_rows))


def calendar_field_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.calendar_field_consistency(silver.typed_sales(t.files, t.sales_rows))


def delivery_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_lag_report(Tables(spark, folder).files)


def channel_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.channel_snapshot_diff(t.files, t.channel_rows)


def unmatched_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.unmatched_channel_report(
        silver.typed_sales(t.files, t.sales_rows), star.dim_channel(t.files, t.channel_rows)
    )


def channel_spelling_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Listed channels within two typing errors of each channel text that the lookup lacks."""
    t = Tables(spark, folder)
    return quality.channel_spelling_candidates(t.all_typed(), star.dim_channel(t.files, t.channel_rows))


def sales_group_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.sales_group_mismatch(
        silver.typed_sales(t.files, t.sales_rows), star.dim_channel(t.files, t.channel_rows)
    )


def reconcile_layer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load and build all layers, then count each as stored: input, rejects, landing, silver, fact and star."""
    t = Tables(spark, folder)
    cur = current_deliveries(t.files, kind="sales").select("file_id")
    wh = _fields_warehouse(spark, t, "reconcile")
    built = star.Star(wh.silver(), t.files, t.channel_rows)
    built.fact = _stored(spark, built.fact, "fact_sales", ("sale_date",), gathered=True)
    return quality.layer_totals({
        "input": t.sales_rows.join(cur, "file_id", "left_semi"), "rejects": wh.rejects(),
        "landing": silver.type_sales(wh.landed()), "silver": wh.silver(), "fact": built.fact, "star": built.star(),
    })


def late_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day, how many sales arrived more than a week later."""
    return quality.late_rows_by_day(Tables(spark, folder).all_typed())


def volume_by_org_unit_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and value per organisation unit and month."""
    return reports.volume_by_org_unit_month(Tables(spark, folder).all_typed())


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of sales attributes that determine another attribute for at least 95% of all sales."""
    attributes = ("flavor_code", "brand", "org_unit", "sales_group", "channel", "package_code", "package_category", "package_name")
    return smallest_determinants(Tables(spark, folder).all_typed(), attributes)


def brand_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Flavour codes that are sold under several brand names."""
    return reports.brand_alias_candidates(Tables(spark, folder).all_typed())


def monthly_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales month's total as known at the end of each month with deliveries."""
    t = Tables(spark, folder)
    rows = landing.delivered_rows(t.sales_rows, t.lines)
    return history.monthly_restatements(t.files, silver.type_sales(landing.landed_sales(rows)))


def channel_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dated history of every channel's groups and types."""
    t = Tables(spark, folder)
    return _stored(spark, history.channel_listings(t.files, t.channel_rows), "channel_listings")


def sales_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed of sales that each delivery added and withdrew."""
    t = Tables(spark, folder)
    rows = landing.delivered_rows(t.sales_rows, t.lines)
    changes = history.sales_changes(t.files, silver.type_sales(landing.landed_sales(rows)))
    path = os.path.join(scratch_dir(spark, "changes"), "feed")
    history.write_changes(changes, path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def sales_as_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the trade group and type that its channel had on the day of sale."""
    t = Tables(spark, folder)
    listed = history.as_listed(t.all_refined(), history.channel_listings(t.files, t.channel_rows))
    return listed.select(
        "id", "sale_date", "channel", "sales_group", "flavor_code", "brand", "org_unit", "amount", "trade_group", "trade_type")


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` silver sales in a fixed order, NULLs first."""
    t = Tables(spark, folder)
    rows = silver.typed_sales(t.files, t.sales_rows)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in SALES_COLUMNS]).limit(n)


# ----- sketches and samples ------------------------------------------------------------
def approx_distinct_brands_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    totals = _totals(spark, folder)
    rows = totals.with_channels(totals.sales.select("channel", "brand")).where("channel is not null and brand is not null")
    return approx.approx_distinct(rows, ["channel"], "brand", rsd=0.01, name="distinct_brands")


def distinct_brands_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct brands per channel in every month and in the year that ends with it, from stored daily sketches."""
    sales = Tables(spark, folder).all_typed().where("channel is not null")
    daily = _stored(spark, approx.daily_distinct(sales, ["channel"], "sale_date", "brand"), "daily_brands")
    months = daily.select(F.trunc("sale_date", "month").alias("month")).distinct()
    periods = months.select(F.explode(F.array(F.col("month"), F.add_months("month", -11))).alias("first_day"), F.last_day("month").alias("last_day"))
    return approx.distinct_in_periods(daily, periods, ["channel"], "sale_date", "distinct_brands")


def approx_amount_quantiles_by_group(spark: SparkSession, folder: str) -> DataFrame:
    totals = _totals(spark, folder)
    q = approx.approx_quantiles(totals.with_channels(totals.sales.select("channel", "amount")), ["trade_group"], "amount",
                                [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("trade_group", F.col("n").alias("valued_rows"), "p50", "p90", "p99")


def approx_heavy_channels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx.heavy_hitters(silver.typed_sales(t.files, t.sales_rows), "channel",
                                support=0.05, error=0.005)


def sample_sales_by_day(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    rows = Tables(spark, folder).refined()
    return approx.sample_per_group(rows, ["sale_date"], k, seed, F.col("id")).select(*SILVER_SALES_COLUMNS)
