"""Profit per calendar month and category, from the dates of raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.plans._io import load
from rollstream.plans.records import rejected, tag_dated_sales, valid
from rollstream.sources.tables import PROFIT_LINES, read_lines

# What monthly_category_profit returns, as DuckDB SQL over a view `profit_lines`.
MONTHLY_CATEGORY_PROFIT_SQL = """
WITH parts AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profit_lines
), sold AS (
  SELECT TRY_CAST(f[1][7:10] || '-' || f[1][4:5] || '-' || f[1][1:2] AS DATE) AS day,
    f[3] AS category, TRY_CAST(f[5] AS INTEGER) AS profit
  FROM parts
  WHERE len(f) >= 5
    AND regexp_full_match(f[1], '[0-9]{2}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{4}')
    AND regexp_full_match(f[5], '[+-]?[0-9]+')
), months AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, category,
    count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit_sum
  FROM sold WHERE day IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
)
SELECT m.month_start, m.category, m.sales, m.profit_sum,
  CAST(rank() OVER (PARTITION BY m.month_start ORDER BY m.profit_sum DESC) AS INTEGER) AS rank,
  m.profit_sum - p.profit_sum AS change
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def category_months(sales: DataFrame) -> DataFrame:
    """Report rows from ``(month_start, category, profit)``.

    Returns month_start, category, sales, profit_sum, rank (equal sums share
    one) and change (against the calendar month before; null without sales in
    it).  The windows see one row per month and category.
    """
    totals = sales.groupBy("month_start", "category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("profit").alias("profit_sum")
    )
    best = Window.partitionBy("month_start").orderBy(F.desc("profit_sum"))
    history = Window.partitionBy("category").orderBy("month_start")
    follows = F.lag("month_start").over(history) == F.add_months("month_start", -1)
    return totals.select(
        "month_start", "category", "sales", "profit_sum",
        F.rank().over(best).alias("rank"),
        F.when(follows, F.col("profit_sum") - F.lag("profit_sum").over(history)).alias("change"),
    )


def monthly_category_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report over all stored sales lines that can be parsed."""
    return category_months(valid(tag_dated_sales(load(spark, base_dir, "profit_lines", PROFIT_LINES))))


def write_monthly_category_profit(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """The batch job: the report as a table, bad lines (seq, line, reason) to ``quarantine_path``."""
    tagged = tag_dated_sales(read_lines(spark, input_path, "seq", input_format))
    category_months(valid(tagged)).write.mode("errorifexists").parquet(output_path)
    if quarantine_path:
        rejected(tagged).select("seq", "line", "reason").write.mode("errorifexists").parquet(quarantine_path)
