"""Monthly profit statistics over raw sales lines.

A sales line is ``date,month,category,product,profit``.  After trailing
empty fields are dropped it needs at least five fields and a strict 32-bit
integer profit; the date is dropped unparsed and later fields are ignored.
The month is the key exactly as written (``June``, ``june`` and `` June``
are three months).  Lines are ordered by ``seq``; repeated identical lines
are separate sales.

Per sale (one output row per valid line, running over the month so far):

- ``monthly_stats``: sum, min, max, the month's first category and
  product, and the ``seq`` of the earliest smallest and largest sale.
- ``average_profits``: the running mean as a double.
- ``reduced_profits``: the accumulator of a fold that adds profit and count
  and keeps the month's first category and product.

Per month: ``month_totals`` (count, sum, min, max, mean).

Sums are BIGINT and never wrap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.functions.text import tuple_line
from rollstream.operators import aggregates as agg
from rollstream.operators.routing import stack_lines
from rollstream.plans._io import load, load_stream, run_started, run_to_changelog
from rollstream.plans.records import rejected, tag_sales, valid
from rollstream.sources.tables import PROFIT_LINES, read_lines, stream_table
from rollstream.streaming.changelog import latest_per_key, publish_changelog, start_quarantine
from rollstream.streaming.running import publish_running

# Valid sales rows as DuckDB SQL over a view `profit_lines`.
PARSED_SALES_SQL = """
WITH parts AS (
  SELECT seq, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profit_lines
)
SELECT seq, f[2] AS month, f[3] AS category, f[4] AS product, CAST(f[5] AS INTEGER) AS profit
FROM parts
WHERE len(f) >= 5
  AND regexp_full_match(f[5], '[+-]?[0-9]+')
  AND TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
"""

# What sales_line_parse returns.
SALES_LINE_PARSE_SQL = PARSED_SALES_SQL

# What monthly_profit_stats returns.
MONTHLY_PROFIT_STATS_SQL = f"""
WITH s AS ({PARSED_SALES_SQL})
SELECT seq, month,
  CAST(sum(profit) OVER w AS BIGINT) AS sum_profit,
  min(profit) OVER w AS min_profit,
  max(profit) OVER w AS max_profit,
  first(category) OVER w AS first_category,
  first(product) OVER w AS first_product,
  (min([profit, seq]) OVER w)[2] AS min_by_seq,
  -(max([profit, -seq]) OVER w)[2] AS max_by_seq
FROM s
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# What average_profit_per_month returns.
AVERAGE_PROFIT_PER_MONTH_SQL = f"""
WITH s AS ({PARSED_SALES_SQL})
SELECT seq, month,
  CAST(sum(profit) OVER w AS DOUBLE) / count(*) OVER w AS avg_profit
FROM s
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# What monthly_profit_reduce returns.
MONTHLY_PROFIT_REDUCE_SQL = f"""
WITH s AS ({PARSED_SALES_SQL})
SELECT seq, month,
  first(category) OVER w AS category,
  first(product) OVER w AS product,
  CAST(sum(profit) OVER w AS BIGINT) AS profit_sum,
  count(*) OVER w AS sale_count
FROM s
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# What monthly_profit_totals returns.
MONTHLY_PROFIT_TOTALS_SQL = f"""
WITH s AS ({PARSED_SALES_SQL})
SELECT month, count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit_sum,
  min(profit) AS min_profit, max(profit) AS max_profit,
  CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit
FROM s GROUP BY month
"""

STATS_COLUMNS = [
    "seq", "month", "sum_profit", "min_profit", "max_profit",
    "first_category", "first_product", "min_by_seq", "max_by_seq",
]

STATS_SCHEMA = (
    "seq BIGINT, month STRING, sum_profit BIGINT, min_profit INT, max_profit INT, "
    "first_category STRING, first_product STRING, min_by_seq BIGINT, max_by_seq BIGINT"
)


def parse_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: ``(seq, month, category, product, profit)`` and
    ``(seq, line, reason)``."""
    tagged = tag_sales(lines.select("seq", "line"))
    good = valid(tagged).select("seq", "month", "category", "product", "profit")
    bad = rejected(tagged).select("seq", "line", "reason")
    return good, bad


SALE = ("seq", "category", "product", "profit")


def _stats_aggs(carry: tuple[str, ...] = SALE) -> list[agg.Agg]:
    return [
        agg.sum_of("profit", "sum_profit"),
        agg.min_of("profit", "min_profit"),
        agg.max_of("profit", "max_profit"),
        agg.first(("category", "product"), "first"),
        agg.min_by("profit", carry, "min_by"),
        agg.max_by("profit", carry, "max_by"),
    ]


def _stats_columns(df: DataFrame, with_rows: bool) -> DataFrame:
    cols = [
        "seq", "month", "sum_profit", "min_profit", "max_profit",
        F.col("first_category").alias("first_category"),
        F.col("first_product").alias("first_product"),
        F.col("min_by_seq").alias("min_by_seq"),
        F.col("max_by_seq").alias("max_by_seq"),
    ]
    if with_rows:
        cols += [f"min_by_{c}" for c in SALE[1:]] + [f"max_by_{c}" for c in SALE[1:]]
    return df.select(*cols)


def monthly_stats(
    sales: DataFrame, bucket_width: int = agg.DEFAULT_BUCKET_WIDTH, with_rows: bool = False
) -> DataFrame:
    """Running statistics per sale; ``with_rows`` adds the min/max sales' fields."""
    out = agg.rolling(sales, ["month"], ["seq"], _stats_aggs(SALE if with_rows else SALE[:1]), bucket_width=bucket_width)
    return _stats_columns(out, with_rows)


def average_profits(sales: DataFrame, bucket_width: int = agg.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``(seq, month, avg_profit)``: running mean profit of the month."""
    out = agg.rolling(
        sales, ["month"], ["seq"],
        [agg.sum_of("profit", "s"), agg.count("n")],
        bucket_width=bucket_width,
    )
    return out.select("seq", "month", (F.col("s").cast("double") / F.col("n")).alias("avg_profit"))


def reduced_profits(sales: DataFrame, bucket_width: int = agg.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The running fold ``(acc, sale) -> (acc.text, acc.profit + profit, acc.count + 1)``.

    The fold is associative, so it runs as native running aggregates: the
    text fields are the month's first sale's, profit and count are sums.
    """
    out = agg.rolling(
        sales, ["month"], ["seq"],
        [agg.first(("category", "product"), "first"), agg.sum_of("profit", "profit_sum"), agg.count("sale_count")],
        bucket_width=bucket_width,
    )
    return out.select(
        "seq", "month",
        F.col("first_category").alias("category"),
        F.col("first_product").alias("product"),
        "profit_sum", "sale_count",
    )


def month_totals(sales: DataFrame) -> DataFrame:
    """``(month, sales, profit_sum, min_profit, max_profit, avg_profit)``."""
    t = agg.totals(
        sales, ["month"],
        [agg.count("sales"), agg.sum_of("profit", "profit_sum"),
         agg.min_of("profit", "min_profit"), agg.max_of("profit", "max_profit")],
    )
    return t.select(
        "month", "sales", "profit_sum", "min_profit", "max_profit",
        (F.col("profit_sum").cast("double") / F.col("sales")).alias("avg_profit"),
    )


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_sales(load(spark, base_dir, "profit_lines", PROFIT_LINES))[0]


def sales_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sales(spark, base_dir)


def monthly_profit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_stats(_sales(spark, base_dir))


def average_profit_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_profits(_sales(spark, base_dir))


def monthly_profit_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return reduced_profits(_sales(spark, base_dir))


def monthly_profit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_totals(_sales(spark, base_dir))


# ---------------------------------------------------------------- outputs

def stats_lines(stats: DataFrame) -> DataFrame:
    """Five outputs from one pass: ``(seq, output, line)`` for sum, min, minBy,
    max and maxBy.

    sum/min/max carry the month's first category and product with the running
    value; minBy/maxBy are the chosen sale's own fields.
    """
    def carried(v: str) -> Column:
        return tuple_line("month", "first_category", "first_product", v)

    lines = {
        "sum": carried("sum_profit"),
        "min": carried("min_profit"),
        "minBy": tuple_line("month", "min_by_category", "min_by_product", "min_by_profit"),
        "max": carried("max_profit"),
        "maxBy": tuple_line("month", "max_by_category", "max_by_product", "max_by_profit"),
    }
    return stack_lines(stats, lines, keep=["seq"])


def _write_outputs(stacked: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """One partitioned write: every task writes its rows of each output, in
    ``seq`` order, so no output is funnelled through a single task."""
    stacked.sortWithinPartitions("output", "seq").select(
        "output", F.col("line").alias("value")
    ).write.mode(mode).partitionBy("output").text(output_path)


def write_monthly_profit_stats(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """The batch job: one read of the input, five text outputs under
    ``output_path/output=<name>``, bad lines to ``quarantine_path``.

    ``input_format`` is ``parquet`` (a stored line table) or ``text``."""
    lines = read_lines(spark, input_path, "seq", input_format)
    good, bad = parse_sales(lines)
    _write_outputs(stats_lines(monthly_stats(good, with_rows=True)), output_path)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)


def write_average_profit(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """The batch job: ``(month,avg_profit)`` lines in ``seq`` order per month."""
    good, bad = parse_sales(read_lines(spark, input_path, "seq", input_format))
    avg = average_profits(good)
    avg.select("seq", tuple_line("month", "avg_profit").alias("value")).sortWithinPartitions(
        "seq"
    ).select("value").write.mode("errorifexists").text(output_path)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)


def write_parsed_sales(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """The batch job: valid sales as a table, bad lines to ``quarantine_path``."""
    good, bad = parse_sales(read_lines(spark, input_path, "seq", input_format))
    good.write.mode("errorifexists").parquet(output_path)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)


def write_profit_reduce(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """The batch job: ``(month,category,product,profit_sum,sale_count)`` lines."""
    good, bad = parse_sales(read_lines(spark, input_path, "seq", input_format))
    red = reduced_profits(good)
    red.select(
        tuple_line("month", "category", "product", "profit_sum", "sale_count").alias("value")
    ).write.mode("errorifexists").text(output_path)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)


# ---------------------------------------------------------------- streams

def _publish_stats(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, text_outputs: bool = False
) -> StreamingQuery:
    def finish(df: DataFrame) -> DataFrame:
        stats = _stats_columns(df, with_rows=True)
        return stats_lines(stats) if text_outputs else stats

    good, _ = parse_sales(stream)
    return publish_running(
        good, ["month"], ["seq"], _stats_aggs(), path, checkpoint, trigger, finish=finish, text_outputs=text_outputs
    )


def _publish_averages(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, text_outputs: bool = False
) -> StreamingQuery:
    def finish(df: DataFrame) -> DataFrame:
        means = df.select("seq", "month", (F.col("s").cast("double") / F.col("n")).alias("avg_profit"))
        return stack_lines(means, {"average": tuple_line("month", "avg_profit")}, keep=["seq"]) if text_outputs else means

    good, _ = parse_sales(stream)
    return publish_running(
        good, ["month"], ["seq"], [agg.sum_of("profit", "s"), agg.count("n")],
        path, checkpoint, trigger, finish=finish, text_outputs=text_outputs,
    )


def _totals_stream(stream: DataFrame) -> DataFrame:
    return month_totals(parse_sales(stream)[0])


def start_monthly_profit_stats(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream sales lines; append each sale's running statistics (with the
    min/max sales' fields for the five text outputs) to a changelog."""
    stream = stream_table(spark, source, PROFIT_LINES, max_files_per_trigger)
    return _publish_stats(stream, changelog, checkpoint, trigger)


def start_monthly_profit_outputs(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream sales lines; append the five text outputs of each micro-batch
    under ``output_path/batch_id=<n>/output=sum|min|minBy|max|maxBy``."""
    stream = stream_table(spark, source, PROFIT_LINES, max_files_per_trigger)
    return _publish_stats(stream, output_path, checkpoint, trigger, text_outputs=True)


def start_sales_quarantine(
    spark: SparkSession, source: str, path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream sales lines; append every unparsable line ``(seq, line, reason)``."""
    stream = stream_table(spark, source, PROFIT_LINES, max_files_per_trigger)
    return start_quarantine(parse_sales(stream)[1], path, checkpoint, trigger)


def start_average_profit(
    spark: SparkSession, source: str, changelog: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, text_outputs: bool = False,
) -> StreamingQuery:
    """Stream sales lines; append each sale's running mean.

    With ``text_outputs`` the rows are ``(month,avg_profit)`` lines under
    ``changelog/batch_id=<n>/output=average``."""
    stream = stream_table(spark, source, PROFIT_LINES, max_files_per_trigger)
    return _publish_averages(stream, changelog, checkpoint, trigger, text_outputs)


def start_month_totals(
    spark: SparkSession, source: str, changelog: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream sales lines; after each micro-batch publish every changed month."""
    stream = stream_table(spark, source, PROFIT_LINES, max_files_per_trigger)
    return publish_changelog(_totals_stream(stream), changelog, checkpoint, "update", trigger)


def monthly_profit_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = load_stream(spark, base_dir, "profit_lines", PROFIT_LINES)
    start = lambda log, checkpoint: _publish_stats(stream, log, checkpoint)
    log = run_started(spark, start, STATS_SCHEMA, "monthly-profit-stats")
    return log.select(*STATS_COLUMNS)


def average_profit_per_month_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = load_stream(spark, base_dir, "profit_lines", PROFIT_LINES)
    start = lambda log, checkpoint: _publish_averages(stream, log, checkpoint)
    log = run_started(spark, start, "seq BIGINT, month STRING, avg_profit DOUBLE", "average-profit")
    return log.select("seq", "month", "avg_profit")


def monthly_profit_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = load_stream(spark, base_dir, "profit_lines", PROFIT_LINES)
    log, _ = run_to_changelog(spark, _totals_stream(stream), "month-totals", "update")
    return latest_per_key(log, ["month"]).select(
        "month", "sales", "profit_sum", "min_profit", "max_profit", "avg_profit"
    )
