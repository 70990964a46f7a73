"""Raw text sales extracts: read files as numbered lines, repair and check
headers, and parse data lines into the thirteen declared fields.

A file is read whole by one task (``binaryFile``), decoded in its own encoding
(UTF-8, UTF-16 with its byte-order mark, ...), and split into numbered lines.
Large UTF-8 files are read in parts by many tasks instead (``read_large_text``).
Everything after that is per line and runs in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import clean
from salesmart.operators.relational import stored
from salesmart.schemas import SALES_COLUMNS, SALES_RAW_HEADER


def read_text_files(spark: SparkSession, path: str, encodings: DataFrame | None = None,
                    default_encoding: str = "UTF-8") -> DataFrame:
    """Numbered lines ``(file_name, line_no, line)`` of every file under ``path``.

    ``encodings`` maps ``file_name`` to a charset name. Other files are read as
    UTF-16 if they start with its byte-order mark, else as ``default_encoding``.
    """
    raw = spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"
    )
    if encodings is not None:
        raw = raw.join(encodings.select("file_name", "encoding"), "file_name", "left")
    else:
        raw = raw.withColumn("encoding", F.lit(None).cast("string"))
    return number_lines(raw, "file_name", default_encoding)


def number_lines(files: DataFrame, key: str, default_encoding: str = "UTF-8") -> DataFrame:
    """Numbered lines ``(key, line_no, line)`` of files given by ``key``, ``encoding`` and ``content``.

    Line numbers start at 1; the newline is removed, a carriage return before
    it is kept. A final newline does not start an extra line.
    """
    marked = F.when(F.hex(F.substring("content", 1, 2)).isin("FEFF", "FFFE"), "UTF-16")
    text = F.call_function("decode", F.col("content"), F.coalesce("encoding", marked, F.lit(default_encoding)))
    body = F.regexp_replace(text, r"\n\z", "")
    return files.select(key, F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        key, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_large_text(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines ``(file_name, line_no, line)`` of UTF-8 files of any size, each read in parts by several tasks.

    The same lines and numbers as :func:`read_text_files` gives. Lines are
    numbered within their part first; the sizes of the parts before it, one
    number for each part, give the rest. ``spark.sql.files.maxPartitionBytes`` sets the size of parts.
    """
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    parts = spark.read.option("lineSep", "\n").text(path).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("n"), F.col("value").alias("line"))
    # Stored, so that counting and numbering see the same parts, however many cores there are at the time.
    lines = stored(parts, "large_text")
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy("file_name", "part").agg(F.count("*").alias("size"), F.min("n").alias("first"))
    offsets = sizes.select("file_name", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(F.broadcast(offsets), ["file_name", "part"]).select("file_name", (F.col("n") + F.col("offset")).alias("line_no"), "line")


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not the header (line 1), not blank, not a ``#`` comment.

    ``line`` comes back without its trailing carriage return.
    """
    body = lines.where(F.col("line_no") > 1).withColumn("line", strip_carriage_return(F.col("line")))
    return body.where((F.trim(F.col("line")) != "") & ~F.col("line").startswith("#"))


def field_count(line: Column) -> Column:
    """Number of tab-separated fields, a tab inside double quotes not counting."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "Q")
    return F.size(F.split(unquoted, "\t", -1))


def parse_lines(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """Parse kept data lines into the thirteen sales fields, bound by position.

    A field wrapped in double quotes loses them and may hold a tab; missing
    fields are NULL, extra fields are dropped, an empty field is NULL. No other
    cleaning. One row per kept line, with ``key`` and ``line_no``.
    """
    return parse_fields(data_lines(lines), key, SALES_COLUMNS, "\t")


def parse_fields(lines: DataFrame, key: str, columns: Sequence[str], sep: str) -> DataFrame:
    """Split every line into ``columns`` by position, keeping ``key`` and ``line_no``; an empty field is NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    fields = F.from_csv(strip_carriage_return(F.col("line")), schema, {"sep": sep, "quote": '"', "escape": '"'})
    return lines.select(key, "line_no", fields.alias("_f")).select(
        key, "line_no", *[F.nullif(F.col(f"_f.`{c}`"), F.lit("")).alias(c) for c in columns]
    )


def parse_and_count(lines: DataFrame, path: str, key: str = "file_name") -> DataFrame:
    """Write the parsed rows to ``path/rows`` and each file's short and long rows to ``path/line_shapes``.

    Returns the rows as written.
    """
    parse_lines(lines, key).write.parquet(f"{path}/rows")
    line_shapes(lines, key).write.parquet(f"{path}/line_shapes")
    return lines.sparkSession.read.parquet(f"{path}/rows")


def line_shapes(lines: DataFrame, key: str = "file_name", expected: int = len(SALES_COLUMNS)) -> DataFrame:
    """Per file: kept data lines, and how many are short or long against ``expected`` fields."""
    n = field_count(F.col("line"))
    return data_lines(lines).groupBy(key).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(n < expected, 1)).alias("short_rows"),
        F.count(F.when(n > expected, 1)).alias("long_rows"),
    )


def header_names(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """``(key, position, raw_name)`` for line 1 of each file, split on tabs, from 1."""
    head = lines.where(F.col("line_no") == 1).select(key, strip_carriage_return(F.col("line")).alias("h"))
    return head.select(key, F.posexplode(F.split("h", "\t", -1)).alias("p", "raw_name")).select(
        key, (F.col("p") + 1).cast("int").alias("position"), "raw_name"
    )


def _declared_at(position: Column) -> Column:
    declared = F.array(*[F.lit(n) for n in SALES_RAW_HEADER])
    return F.when(position <= len(SALES_RAW_HEADER), F.element_at(declared, position))


def repair_headers(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """Repaired header names per file and whether each equals the declared name there.

    Repair deletes characters outside printable ASCII and trims spaces; nothing
    else changes. Evaluating the result fails if two repaired names of one
    header are equal.
    """
    names = header_names(lines, key).withColumn("repaired_name", clean(F.col("raw_name")))
    same = F.count(F.lit(1)).over(Window.partitionBy(key, "repaired_name"))
    declared = F.coalesce(F.col("repaired_name") == _declared_at(F.col("position")), F.lit(False))
    collision = F.raise_error(
        F.concat(F.lit("header names collide in "), F.col(key).cast("string"),
                 F.lit(": "), F.col("repaired_name"))
    )
    checked = F.when(same > 1, collision.cast("boolean")).otherwise(declared)
    return names.select(key, "position", "raw_name", "repaired_name", checked.alias("declared"))


def scan_strict(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """Per file: does the header match the declared names, and how many rows misfit.

    ``accepted`` is true only when the header is exactly the declared names and
    every kept data line has exactly thirteen fields.
    """
    head = lines.where(F.col("line_no") == 1).select(
        key,
        F.transform(
            F.split(strip_carriage_return(F.col("line")), "\t", -1), lambda n: clean(n)
        ).alias("names"),
    )
    declared = F.array(*[F.lit(n) for n in SALES_RAW_HEADER])
    head = head.select(key, (F.col("names") == declared).alias("header_ok"))
    bad = data_lines(lines).groupBy(key).agg(
        F.count(F.when(field_count(F.col("line")) != len(SALES_COLUMNS), 1)).alias("bad_rows")
    )
    report = head.join(bad, key, "left").withColumn(
        "bad_rows", F.coalesce(F.col("bad_rows"), F.lit(0)).cast(T.LongType())
    )
    return report.withColumn("accepted", F.col("header_ok") & (F.col("bad_rows") == 0))


def load_strict(lines: DataFrame, path: str, key: str = "file_name") -> DataFrame:
    """Write the parsed rows of accepted files to ``path``; fail if any file is rejected.

    A rejected file writes nothing there. The names of all rejected files are written to
    ``path`` with ``_rejected`` added, which the error gives. Returns the scan report when all files
    are accepted.
    """
    report = scan_strict(lines, key)
    accepted = report.where("accepted").select(key)
    parse_lines(lines.join(accepted, key, "left_semi"), key).write.mode("overwrite").partitionBy(key).parquet(path)
    names = f"{path}_rejected"
    report.where(~F.col("accepted")).write.mode("overwrite").parquet(names)
    total, first = lines.sparkSession.read.schema(report.schema).parquet(names).agg(F.count(F.lit(1)), F.min(key)).first()
    if total:
        raise ValueError(f"strict load rejected {total} file(s): {first}{' and others' * (total > 1)}, all listed in {names}")
    return report
