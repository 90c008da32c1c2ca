"""Cleaning rules and quality gate configured for order lines, a dataset unrelated to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.operators.cleaning import CleaningRules, count_record_copies
from kerbside.operators.gate import QualityGate
from kerbside.operators.joins import join_lookup

ORDER_LINE_GATE = QualityGate(
    CleaningRules(
        required=("l_quantity", "l_extendedprice", "l_shipdate", "o_orderdate"),
        amount="l_extendedprice",
    ),
    defects={"quantity": "l_quantity < 0", "time": "l_shipdate < o_orderdate"},
    max_negative_rate=0.05,
)


def check_order_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each order line to its order date and run the quality gate checks."""
    order_dates = orders.select(col("o_orderkey").alias("l_orderkey"), "o_orderdate")
    lines_with_dates = join_lookup(order_lines, order_dates, "l_orderkey")
    return ORDER_LINE_GATE.checks(
        count_record_copies(lines_with_dates, ORDER_LINE_GATE.rules)
    )
