"""Paying out profit: a category's sales are settled whenever they have earned enough.

Which sale closes a payout depends on where the one before it ended, so each
category is read in order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.operators.fold import fold_in_order
from rollstream.plans._io import load
from rollstream.plans.records import rejected, tag_sales, valid
from rollstream.sources.tables import PROFIT_LINES, read_lines

DUE = 1000
PAYOUTS = "category STRING, payout BIGINT, first_seq BIGINT, last_seq BIGINT, sales BIGINT, profit_sum BIGINT, closed BOOLEAN"


def payouts_of(sales: DataFrame, due: int = DUE) -> DataFrame:
    """Payouts of ``(category, seq, profit)``: the sale that brings the sum to ``due`` is the last of its payout.

    The next sale starts from 0.  A category's last payout may be open.
    """

    def settle(state: tuple[int, int] | None, rows: pd.DataFrame) -> tuple[tuple[int, int], pd.DataFrame]:
        payout, total = state or (1, 0)
        parts, first, sales, earned = [], None, 0, 0
        for seq, profit in zip(rows["seq"].tolist(), rows["profit"].tolist()):
            first = seq if first is None else first
            sales, earned, total = sales + 1, earned + profit, total + profit
            if total >= due:
                parts.append((payout, first, seq, sales, earned, True))
                payout, total, first, sales, earned = payout + 1, 0, None, 0, 0
        if sales:
            parts.append((payout, first, seq, sales, earned, False))
        out = pd.DataFrame(parts, columns=["payout", "first_seq", "last_seq", "sales", "profit_sum", "closed"])
        out.insert(0, "category", rows["category"].iloc[0])
        return (payout, total), out

    # A payout comes in several parts if its sales were not read at once.
    parts = fold_in_order(sales.select("category", "seq", "profit"), ["category"], ["seq"], settle, PAYOUTS)
    return parts.groupBy("category", "payout").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.sum("sales").alias("sales"), F.sum("profit_sum").alias("profit_sum"), F.max("closed").alias("closed"),
    )


def profit_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts of the stored sales lines that can be parsed."""
    return payouts_of(valid(tag_sales(load(spark, base_dir, "profit_lines", PROFIT_LINES))))


def write_profit_payouts(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, input_format: str = "parquet"
) -> None:
    """Write the payouts as a table and bad lines (seq, line, reason) to ``quarantine_path``."""
    tagged = tag_sales(read_lines(spark, input_path, "seq", input_format))
    payouts_of(valid(tagged)).write.mode("errorifexists").parquet(output_path)
    rejected(tagged).select("seq", "line", "reason").write.mode("errorifexists").parquet(quarantine_path)
