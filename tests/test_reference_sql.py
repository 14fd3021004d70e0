"""Each query with reference SQL equals DuckDB's answer over the same tables."""

import os

import duckdb
import pytest

from rollstream.plans import loop, names, numbers, people, quarantine, sales

TABLES = ["name_lines", "person_lines", "location_lines", "profit_lines", "number_lines", "loop_seeds"]

CASES = [
    (names.name_count, names.NAME_COUNT_SQL),
    (names.rolling_name_count, names.ROLLING_NAME_COUNT_SQL),
    (people.id_value_parse, people.ID_VALUE_PARSE_SQL),
    (people.person_location_join, people.PERSON_LOCATION_JOIN_SQL),
    (people.person_location_inner_join, people.PERSON_LOCATION_INNER_JOIN_SQL),
    (people.person_location_left_join, people.PERSON_LOCATION_LEFT_JOIN_SQL),
    (people.person_location_right_join, people.PERSON_LOCATION_RIGHT_JOIN_SQL),
    (people.person_directory, people.PERSON_DIRECTORY_SQL),
    (sales.sales_line_parse, sales.SALES_LINE_PARSE_SQL),
    (sales.monthly_profit_stats, sales.MONTHLY_PROFIT_STATS_SQL),
    (sales.average_profit_per_month, sales.AVERAGE_PROFIT_PER_MONTH_SQL),
    (sales.monthly_profit_reduce, sales.MONTHLY_PROFIT_REDUCE_SQL),
    (sales.monthly_profit_totals, sales.MONTHLY_PROFIT_TOTALS_SQL),
    (numbers.integer_line_parse, numbers.INTEGER_LINE_PARSE_SQL),
    (numbers.odd_even_split, numbers.ODD_EVEN_SPLIT_SQL),
    (loop.count_up_to_ten, loop.COUNT_UP_TO_TEN_SQL),
    (quarantine.rejected_lines, quarantine.REJECTED_LINES_SQL),
]


def duck(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base_dir, t)}.parquet'")
    return con.execute(sql).df()


def same_rows(got, expected):
    cols = list(expected.columns)
    assert list(got.columns) == cols
    a = got[cols].astype(str).sort_values(cols).reset_index(drop=True)
    b = expected[cols].astype(str).sort_values(cols).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.values == b.values).all()


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, which, fn, sql):
    base = os.path.join(data_dir, which)
    same_rows(fn(spark, base).toPandas(), duck(base, sql))
