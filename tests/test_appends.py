"""Appended deliveries; the sales are made up for the tests."""

from datetime import date, datetime

import pytest

from salesmart import jobs
from salesmart.schemas import SALES_COLUMNS


@pytest.mark.parametrize("apart, files", [(False, 1), (True, 4)])
def test_deliveries_share_files_unless_kept_apart(spark, workdir, apart, files):
    log = [(k, f"f{k % 3}", "sales", "fields", date(2020, 1, 2), datetime(2020, 1, 3, k)) for k in range(4)]
    spark.createDataFrame(log, "file_id long, file_name string, kind string, form string, extract_date date, received_at timestamp").write.parquet(
        f"{workdir}/extract_files.parquet")
    sales = [(k % 4, *("1/2/2020" if c == "sale_date" else "7" for c in SALES_COLUMNS)) for k in range(12)]
    spark.createDataFrame(sales, f"file_id long, {', '.join(f'{c} string' for c in SALES_COLUMNS)}").write.parquet(f"{workdir}/sales_extract.parquet")
    stored = spark.read.parquet(jobs._append_deliveries(spark, workdir, apart=apart))
    assert sorted(r.file_id for r in stored.select("file_id").collect()) == sorted(3 * [0, 1, 2, 3])
    assert len(stored.inputFiles()) == files
