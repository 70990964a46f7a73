"""Loads from raw files; the sales and channels here are made up for the tests."""

import os
from datetime import datetime

import pytest
from salesmart.schemas import SALES_RAW_HEADER, string_schema
from salesmart.sources import delimited
from salesmart.sources.text_extracts import read_large_text, read_text_files

HEADER = "\t".join(SALES_RAW_HEADER)


def _sale(day, channel, amount):
    return "\t".join([day, "7", "B", "O", "G", channel, "P", "C", "N", amount, "2020", "1", "1"])


def _put(root, folder, name, lines, encoding="utf-8"):
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    with open(os.path.join(root, folder, name), "w", encoding=encoding, newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_a_row_of_empty_fields_is_a_row(spark, workdir):
    _put(workdir, "", "t.tsv", ["A\tB", "1\t2", "\t", " \t", "", "3\t"])
    got = delimited.read_delimited(spark, workdir + "/t.tsv", string_schema(["A", "$ B"]), sep="\t").collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [
        ("1", "2", "t.tsv"), (None, None, "t.tsv"), (" ", None, "t.tsv"), ("3", None, "t.tsv")]))


def test_files_read_in_parts_give_the_same_lines(spark, workdir):
    lines = ["header", "", "é" * 40, 'a\t"b', 'c"\r', " ", *(f"line {k}" for k in range(60)), "last"]
    for name, end in (("a.tsv", "\n"), ("b.tsv", "")):
        with open(f"{workdir}/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        parts = read_large_text(spark, workdir)
        got = sorted(map(tuple, parts.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(name, k, line) for name in ("a.tsv", "b.tsv") for k, line in enumerate(lines, 1)]
    assert got == sorted(map(tuple, read_text_files(spark, workdir).collect()))


def test_numbering_lines_shuffles_none_of_them(spark, workdir):
    _put(workdir, "", "t.txt", ["a", "b", "c"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = read_large_text(spark, workdir + "/t.txt")
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
