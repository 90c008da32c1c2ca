"""Match streaming refunds to their charges, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when

from kerbside.operators.cleaning import is_complete
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import create_empty_df
from kerbside.streaming.job import MicroBatchJob
from kerbside.streaming.stores import TripLog
from kerbside.trips import (
    FARE,
    SOURCE_MONTH,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    TRIP_RULES,
    trip_schema,
)

_MONTH_COLUMNS = ("refund_month", "charge_month")


class RefundMatching(MicroBatchJob):
    """Maintain one row per refunded trip and amount, open until a matching charge arrives.

    All charges are logged, since any of them may be refunded later. Each batch's refunds are looked
    up in the charge log, and its charges in the refund log. One entry is appended when a refund
    arrives and another when a later batch matches it. Entries are merged on read, so batch cost
    doesn't grow with the number of refunds in the months affected by late-arriving rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = _extract_charges_and_refunds(
            create_empty_df(spark, trip_schema())
        ).schema
        self._charges = TripLog(spark, safe_join_path(root, "charges"), schema)
        self._refunds = TripLog(spark, safe_join_path(root, "refunds"), schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions_df = _extract_charges_and_refunds(batch_df)
        refunds_df, charges_df = (
            transactions_df.filter(isnotnull(column)) for column in _MONTH_COLUMNS
        )
        prior_candidates_df = self._charges.candidates(refunds_df, batch_id).union(
            self._refunds.candidates(charges_df, batch_id)
        )
        combined_df = transactions_df.withColumn("is_new", lit(True)).union(
            prior_candidates_df.withColumn("is_new", lit(False))
        )
        refund_updates_df = _aggregate_by_refund_key(
            combined_df, bool_or("is_new").alias("is_new")
        ).filter("is_new")
        self._refunds.add(refund_updates_df, batch_id)
        self._charges.add(charges_df, batch_id)

    def read(self) -> DataFrame:
        is_matched = isnotnull("charge_month").alias("matched")
        return _aggregate_by_refund_key(self._refunds.read()).select(
            *TRIP_KEY, "amount", is_matched, *_MONTH_COLUMNS
        )

    def open_refunds(self) -> DataFrame:
        return self.read().filter(~col("matched"))

    def _logs(self) -> list[TripLog]:
        return [self._charges, self._refunds]


def _extract_charges_and_refunds(raw_df: DataFrame) -> DataFrame:
    """Return charges and refunds, with the source month in ``charge_month`` or ``refund_month``."""
    fare = col(FARE)
    return raw_df.filter(is_complete(raw_df, TRIP_RULES) & (fare != 0)).select(
        *TRIP_KEY,
        F.abs(fare).alias("amount"),
        when(fare < 0, col(SOURCE_MONTH)).alias("refund_month"),
        when(fare > 0, col(SOURCE_MONTH)).alias("charge_month"),
    )


def _aggregate_by_refund_key(
    transactions_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per refunded trip and amount, with its earliest refund and charge months."""
    return (
        transactions_df.groupBy(*TRIP_KEY_BY_TIME, "amount")
        .agg(*(F.min(column).alias(column) for column in _MONTH_COLUMNS), *extra_aggs)
        .filter(isnotnull("refund_month"))
    )
