"""The delivery log.

Every delivered file has one log row: ``file_id`` (unique), ``file_name``,
``kind`` (``sales`` or ``channels``), ``form`` (``fields`` when its rows were
read into a table, ``text`` when its raw lines were kept), ``extract_date``,
``received_at``, ``encoding`` and ``declared_rows``. A file name can be
delivered again; the latest delivery of a name is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import ordered_ids


def with_delivery_seq(files: DataFrame, name: str = "delivery_seq") -> DataFrame:
    """Add each delivery's 1-based position in arrival order (received_at, file_id).

    Positions never change as later deliveries arrive, so they make stable
    prefixes for row ids. Numbered per hour of arrival in parallel.
    """
    return ordered_ids(
        files,
        [F.col("received_at"), F.col("file_id")],
        F.date_trunc("hour", F.col("received_at")),
        name,
    )


def with_name_seq(files: DataFrame, name: str = "delivery_seq") -> DataFrame:
    """Add the position at which each delivery's file name was first delivered.

    Row ids build on it, so a file that is delivered again unchanged keeps them.
    """
    return with_delivery_seq(files, "_seq").withColumn(
        name, F.min("_seq").over(Window.partitionBy("file_name"))).drop("_seq")


def with_version_rank(files: DataFrame, name: str = "version_rank") -> DataFrame:
    """Rank the deliveries of each file name, 1 for the latest (tie: larger file_id)."""
    w = Window.partitionBy("file_name").orderBy(F.col("received_at").desc(), F.col("file_id").desc())
    return files.withColumn(name, F.row_number().over(w))


def current_deliveries(files: DataFrame, kind: str | None = None, form: str | None = None) -> DataFrame:
    """The delivery that counts for each file name: latest received_at, then larger file_id.

    With ``form``, names whose latest delivery has another form are left out.
    """
    selected = files if kind is None else files.where(F.col("kind") == kind)
    latest = selected.groupBy("file_name").agg(
        F.max(F.struct("received_at", "file_id")).alias("_latest")
    )
    current = selected.join(
        latest.select(F.col("_latest.file_id").alias("file_id")), "file_id", "left_semi"
    )
    return current if form is None else current.where(F.col("form") == form)
