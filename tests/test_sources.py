import os

import pytest
from pyspark.sql import functions as F

from salesmart.schemas import SALES_RAW_HEADER, string_schema
from salesmart.sources import delimited, text_extracts


def _write(path, text, encoding="utf-8"):
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_delimited_binds_by_position_and_pads(spark, workdir):
    path = os.path.join(workdir, "two.csv")
    _write(path, 'B,A\n3\n4,5,6\n,""\n')
    df = delimited.read_delimited(spark, path, string_schema(["A", "B"]))
    rows = sorted([(r.A, r.B) for r in df.collect()], key=str)
    assert rows == sorted([("3", None), ("4", "5"), (None, None)], key=str)
    assert df.select("file_name").distinct().first()[0] == "two.csv"


def test_delimited_strict_rejects_bad_header(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    _write(path, "B,A\n1,2\n")
    with pytest.raises(Exception):
        delimited.read_delimited(spark, path, string_schema(["A", "B"]), strict=True).collect()


def test_read_clean_channels_handles_crlf_and_padding(spark, workdir):
    path = os.path.join(workdir, "channels.csv")
    _write(path, "TRADE_CHNL_DESC,TRADE_GROUP_DESC,TRADE_TYPE_DESC\r\n K ,G,T\r\nCAFÉ BAR,H,T\r\n")
    rows = delimited.read_clean_channels(spark, path).select("channel", "trade_group").collect()
    assert sorted(tuple(r) for r in rows) == [("CAF BAR", "H"), ("K", "G")]


def test_utf16_text_reads_like_utf8(spark, workdir):
    # A small made-up extract with a byte-order mark, a quoted tab, a blank line and a comment.
    lines = ["﻿DATE\tX", '1/2/2020\t"A\tB"', "   ", "# end of extract"]
    text = "\r\n".join(lines) + "\r\n"
    _write(os.path.join(workdir, "a.tsv"), text, "utf-16")
    _write(os.path.join(workdir, "b.tsv"), text, "utf-8")
    enc = spark.createDataFrame([("a.tsv", "UTF-16"), ("b.tsv", "UTF-8")], "file_name string, encoding string")
    got = text_extracts.read_text_files(spark, workdir, enc)
    by_file = {}
    for r in got.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert sorted(by_file["a.tsv"]) == sorted(by_file["b.tsv"])
    parsed = text_extracts.parse_lines(got.where(F.col("file_name") == "a.tsv")).collect()
    assert len(parsed) == 1
    assert parsed[0].sale_date == "1/2/2020" and parsed[0].flavor_code == "A\tB" and parsed[0].brand is None


def test_repair_headers_and_strict_scan(spark):
    header = "\t".join(["﻿DATE "] + list(SALES_RAW_HEADER[1:])) + "\r"
    good = "\t".join(["1/2/2020"] + ["x"] * 12)
    short = "1/2/2020\tx"
    lines = spark.createDataFrame(
        [("f", 1, header), ("f", 2, good), ("f", 3, short), ("g", 1, "DATE\tDATE"), ("g", 2, good)],
        "file_name string, line_no int, line string",
    )
    rep = text_extracts.repair_headers(lines.where(F.col("file_name") == "f")).orderBy("position").collect()
    assert rep[0].repaired_name == "DATE" and rep[0].declared is True
    assert all(r.declared for r in rep)
    with pytest.raises(Exception):
        text_extracts.repair_headers(lines.where(F.col("file_name") == "g")).collect()
    scan = {r.file_name: r for r in text_extracts.scan_strict(lines).collect()}
    assert scan["f"].header_ok and scan["f"].bad_rows == 1 and not scan["f"].accepted
    assert not scan["g"].header_ok
    shapes = {r.file_name: r for r in text_extracts.line_shapes(lines).collect()}
    assert shapes["f"].short_rows == 1 and shapes["f"].long_rows == 0
