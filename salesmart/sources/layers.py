"""Parquet layers: appends, partition replacement and catalog tables.

Writes replace whole partitions, so a rerun or a retried task never doubles
rows. A partition that a new load empties completely is overwritten with an
empty output, because a partitioned overwrite only touches partitions that
still hold rows.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.relational import materialize

# Characters Spark escapes as %XX in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\{[]^\x7f') | {chr(i) for i in range(1, 0x20)}


def partition_dir(column: str, value) -> str:
    """The directory name Spark gives a partition ``column=value``."""
    text = value.isoformat() if isinstance(value, date) else str(value)
    escaped = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in text)
    return f"{column}={escaped}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored layer under its declared schema; empty when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Append rows, creating the dataset if absent. Rerunning appends them again.

    ``gathered`` says that the rows of a partition lie together already, which spares a shuffle.
    """
    finish_compaction(df.sparkSession, path)
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gathered: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; every other partition is kept.

    Rows are rebalanced on the partition columns first, so each partition is
    written by about one task (few files), while adaptive execution still
    splits a partition that holds far more rows than the rest. Rows that are
    ``gathered`` lie together by partition already and are written as they are.
    """
    (
        (df if gathered else df.hint("rebalance", *partition_by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     partitions: Iterable[dict]) -> None:
    """Overwrite each named partition with no rows.

    ``schema`` is the data schema without partition columns. Used for
    partitions whose every row a new load withdrew.
    """
    empty = spark.createDataFrame([], schema)
    for spec in partitions:
        sub = os.path.join(path, *[partition_dir(k, v) for k, v in spec.items()])
        empty.write.mode("overwrite").parquet(sub)


def replace_days(df: DataFrame, path: str, schema: T.StructType, maybe_empty: Sequence[date], gathered: bool = False) -> None:
    """Replace the ``sale_date`` partitions present in ``df``, and empty those of ``maybe_empty`` that it lacks."""
    replace_partitions(df, path, ["sale_date"], gathered)
    if maybe_empty:
        left = {r.sale_date for r in df.where(F.col("sale_date").isin(maybe_empty)).select("sale_date").distinct().collect()}
        empty_partitions(df.sparkSession, path, schema, [{"sale_date": day} for day in maybe_empty if day not in left])


def next_run(last: str | None) -> str:
    """A mark for the rows of a new run: sorts after that of the last run, and is never used twice."""
    number = int(last.split("-")[0]) + 1 if last else 1
    return f"{number:012d}-{uuid.uuid4().hex}"


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a flat dataset."""
    df.write.mode("overwrite").parquet(path)


# Largest amount of data in one file of a compacted partition.
TARGET_BYTES = 128 * 1024 * 1024
# Where compaction keeps its copies and records, inside the dataset; readers pass over names like this.
_COMPACTION = "_compaction"
_COMPACTION_RUNS = "run string, by string, target long, schema string, state string"


def partition_files(stored: DataFrame, by: str) -> DataFrame:
    """(``by``, ``files``, ``bytes``, ``rows``) of every partition of a dataset as read, from file footers alone."""
    files = stored.groupBy(by, "_metadata.file_path", "_metadata.file_size").count()
    return files.groupBy(by).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes"), F.sum("count").alias("rows"))


def compact(spark: SparkSession, path: str, by: str = "sale_date", target_bytes: int = TARGET_BYTES,
            keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Leave at most one file per started ``target_bytes`` in every partition of a dataset.

    Partitions that are so already stay untouched. The others are copied aside
    in large files first, and replaced from that copy once it is complete and
    recorded. A run that stops before that has changed nothing; one that stops
    later is finished by the next call, and by the next :func:`append` to the
    dataset. The copies stay in a hidden folder of the dataset.

    ``keep`` may drop rows of the partitions that are rewritten; one that would
    lose all its rows stays as it is, and so does the partition of NULL. Returns
    (``by``, ``rows``, ``files_before``, ``files_after``) for every other partition.
    """
    finish_compaction(spark, path)
    rows = spark.read.parquet(path)
    before = materialize(partition_files(rows, by))
    crowded = [r[by] for r in before.where(F.col("files") > F.ceil(F.col("bytes") / target_bytes)).select(by).collect()]
    if crowded:
        run = uuid.uuid4().hex
        copy = os.path.join(path, _COMPACTION, run)
        crowded_rows = rows.where(F.col(by).isin(crowded))
        _in_large_files(keep(crowded_rows) if keep else crowded_rows, before, by, target_bytes).partitionBy(by).parquet(copy)
        _record_compaction(spark, path, run, by, target_bytes, rows.schema.json(), "copied")
        finish_compaction(spark, path)
    after = partition_files(spark.read.parquet(path), by).select(by, "rows", F.col("files").alias("files_after"))
    return before.select(by, F.col("files").alias("files_before")).join(after, by).select(by, "rows", "files_before", "files_after")


def finish_compaction(spark: SparkSession, path: str) -> None:
    """Put the partitions in place that a compaction has copied but may not have replaced."""
    records = os.path.join(path, _COMPACTION, "runs")
    if not exists(spark, records):
        return
    runs = spark.read.schema(_COMPACTION_RUNS).parquet(records)
    done = runs.where("state = 'replaced'").select("run")
    for r in runs.where("state = 'copied'").join(done, "run", "left_anti").collect():  # one at most
        copy = os.path.join(path, _COMPACTION, r.run)
        rows = spark.read.schema(T.StructType.fromJson(json.loads(r.schema))).parquet(copy)
        _in_large_files(rows, partition_files(rows, r.by), r.by, r.target).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(r.by).parquet(path)
        _record_compaction(spark, path, r.run, r.by, r.target, r.schema, "replaced")


def _record_compaction(spark: SparkSession, path: str, *record) -> None:
    spark.createDataFrame([record], _COMPACTION_RUNS).coalesce(1).write.mode("append").parquet(os.path.join(path, _COMPACTION, "runs"))


def _in_large_files(rows: DataFrame, sizes: DataFrame, by: str, target_bytes: int) -> DataFrameWriter:
    """A writer that gives every partition one file per full ``target_bytes``, and one at least."""
    files = F.greatest(F.lit(1), F.floor(F.col("bytes") / target_bytes))
    shared = rows.join(F.broadcast(sizes.select(by, files.alias("_files"))), by)  # one row per partition
    return shared.withColumn("_file", F.monotonically_increasing_id() % F.col("_files")).repartition(by, "_file").select(
        *rows.columns).write


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Name a Parquet directory as an external table, or refresh the existing name.

    A partitioned table recovers its partitions, so days written by later
    loads become visible; a flat table is refreshed. A name that stands for
    another directory is pointed at this one.
    """
    if spark.catalog.tableExists(name) and _location(spark, name) != _qualified(spark, path):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table, not a name for files elsewhere")
        spark.sql(f"DROP TABLE {name}")  # only the name; the files of an external table stay
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    has_partitions = any(c.isPartition for c in spark.catalog.listColumns(name))
    if partitioned and has_partitions:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _qualified(spark: SparkSession, path: str) -> str:
    """A path with the scheme of its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def _location(spark: SparkSession, name: str) -> str:
    """The directory that a table name stands for."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return _qualified(spark, rows[0].data_type) if rows else ""
