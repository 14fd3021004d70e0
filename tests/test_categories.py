"""Profit per calendar month and category."""

import os

import duckdb
import pytest

from rollstream.plans import categories
from rollstream.sources.tables import table_path


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, data_dir, which):
    base = os.path.join(data_dir, which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW profit_lines AS SELECT * FROM '{table_path(base, 'profit_lines')}'")
    want = con.execute(categories.MONTHLY_CATEGORY_PROFIT_SQL).fetchall()
    got = categories.monthly_category_profit(spark, base).collect()
    assert {tuple(r) for r in got} == set(want) and len(got) == len(want)


def test_dates_ranks_and_gaps(spark, tmp_path):
    # Sales made up for this test.
    lines = [
        "31-01-2024,x,Tea,p,5", "29/02/2024,x,Tea,p,7", "01-02-2024,x,Nuts,p,7,more", "01-04-2024,x,Tea,p,-1",
        "30-02-2024,x,Tea,p,5", "01-02/2024,x,Tea,p,5", "1-2-2024,x,Tea,p,5", "01-02-2024,x,Tea,p,1.5", "01-02-2024,x,Tea", "",
    ]
    source, out, bad = (str(tmp_path / name) for name in ("lines", "out", "bad"))
    spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string").write.parquet(source)
    categories.write_monthly_category_profit(spark, source, out, bad)
    rows = spark.read.parquet(out).collect()
    assert sorted((str(r.month_start), *r[1:]) for r in rows) == [
        ("2024-01-01", "Tea", 1, 5, 1, None),
        ("2024-02-01", "Nuts", 1, 7, 1, None),
        ("2024-02-01", "Tea", 1, 7, 1, 2),
        ("2024-04-01", "Tea", 1, -1, 1, None),
    ]
    assert sorted(tuple(r) for r in spark.read.parquet(bad).select("seq", "line").collect()) == list(enumerate(lines))[4:]
