"""Each product's profit from the start of the month to every day on which it sold.

A sale counts on its date, however late it arrives.  It then changes that day
and the later ones of the month, which are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.plans._io import load_stream, run_started
from rollstream.plans.records import rejected, tag_dated_sales, valid
from rollstream.sources.tables import PROFIT_LINES
from rollstream.streaming.changelog import current_rows, start_quarantine
from rollstream.streaming.kept import KeptTable, changes, publish_batches

DAYS = "product STRING, day DATE, sales BIGINT, profit_sum BIGINT, best STRUCT<profit: INT, before: BIGINT>"
TO_DATE = (
    "product STRING, day DATE, sales BIGINT, profit_sum BIGINT, month_profit BIGINT, best_profit INT, best_seq BIGINT"
)


def _merged(days: DataFrame) -> DataFrame:
    return days.groupBy("product", "day").agg(
        F.sum("sales").alias("sales"), F.sum("profit_sum").alias("profit_sum"), F.max("best").alias("best")
    )


def product_days(lines: DataFrame) -> DataFrame:
    """Sales, profit and best sale of each product and day; of equal sales the first is the best."""
    best = F.struct(F.col("profit"), (-F.col("seq")).alias("before"))
    return valid(tag_dated_sales(lines)).groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("profit").alias("profit_sum"), F.max(best).alias("best")
    )


def month_to_date(days: DataFrame) -> DataFrame:
    """``product_days`` with the month's profit and best sale up to each day."""
    # At most 31 rows each.
    so_far = Window.partitionBy("product", F.trunc("day", "month")).orderBy("day")
    best = F.max("best").over(so_far)
    return days.select(
        "product", "day", "sales", "profit_sum", F.sum("profit_sum").over(so_far).alias("month_profit"),
        best["profit"].alias("best_profit"), (-best["before"]).alias("best_seq"),
    )


def _changed_days(lines: DataFrame, batch_id: int, folder: str) -> DataFrame:
    table = KeptTable(lines.sparkSession, f"{folder}/days", DAYS, _merged)
    earlier = table.before(batch_id)
    new = table.add(product_days(lines), batch_id)
    month = F.trunc("day", "month")
    touched = new.select("product", month.alias("month")).distinct()
    old = earlier.withColumn("month", month).join(touched, ["product", "month"], "left_semi").drop("month")
    return changes(month_to_date(_merged(old)), month_to_date(_merged(old.unionByName(new))), ["product", "day"])


def start_product_month_to_date(
    lines: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the changed days of every micro-batch of sales lines (seq, line)."""
    return publish_batches(lines, _changed_days, changelog, checkpoint, trigger)


def start_dated_quarantine(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines that have no profit or date to count (seq, line, reason)."""
    bad = rejected(tag_dated_sales(lines)).select("seq", "line", "reason")
    return start_quarantine(bad, path, checkpoint, trigger)


def product_month_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month to date of every product of the stored sales lines, read as a stream."""
    lines = load_stream(spark, base_dir, "profit_lines", PROFIT_LINES)
    start = lambda log, checkpoint: start_product_month_to_date(lines, log, checkpoint)
    log = run_started(spark, start, f"{TO_DATE}, withdrawn BOOLEAN", "month-to-date")
    return current_rows(log, ["product", "day"]).select(*[c.split()[0] for c in TO_DATE.split(", ")])
