"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from salesmart import jobs
from salesmart.reference_sql import reference_sql

TABLES = ("extract_files", "sales_extract", "extract_lines", "channel_lookup")
# Jobs that replay deliveries one at a time are checked at the smallest scale only by their own tests.
SLOW = {"replay_deliveries_in_order"}
SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in SLOW))
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    cur = duck.execute(SQL[name])
    assert [d[0] for d in cur.description] == df.columns
    want = collections.Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    assert got == want


# Jobs rerun on the small copy of the tables that holds NULLs, repeated rows and repeated keys.
ODD_JOBS = [
    "enrich_sales", "dim_channel", "dim_product", "dim_package", "channel_snapshot_diff", "column_profile",
    "duplicate_sales_report", "check_primary_key", "unmatched_channel_report", "upsert_channel_dimension",
    "cast_loss_report", "volume_by_group_brand_year", "check_foreign_key", "refine_channels",
    "yoy_growth_by_brand", "returns_share_by_channel", "package_mix_by_channel", "top_brands_per_channel",
]


@pytest.fixture(scope="module")
def odd_duck(data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con
