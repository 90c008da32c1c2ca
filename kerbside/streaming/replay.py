"""Replay stored rows through a streaming job to backfill its tables or test a change to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.frames import collect_distinct_values
from kerbside.sources.scratch import working_folder
from kerbside.streaming.job import StreamJob, read_inbox_stream
from kerbside.trips import SOURCE_MONTH


def replay(
    rows: DataFrame, job: StreamJob, deliveries: int = 3, in_order: bool = True
) -> None:
    """Feed the rows, unchanged, as several batches of files to a job that has not run before.

    The job stops after each batch and resumes from its checkpoint for the next. With ``in_order``,
    the monthly files arrive in publication order. Otherwise rows are bucketed by hash, so every
    source file is split across batches and each batch has late data relative to the previous one.
    """
    spark = rows.sparkSession
    fs = FileSystemClient(rows.sparkSession)
    bucket = (
        _bucket_by_month(rows, deliveries)
        if in_order
        else _bucket_by_hash(rows, deliveries)
    )
    with working_folder(spark, "replay") as temp_dir:
        staging_dir = safe_join_path(temp_dir, "waiting")
        inbox_dir = safe_join_path(temp_dir, "inbox")
        rows.withColumn("lot", bucket).write.partitionBy("lot").parquet(staging_dir)
        fs.make_folder(inbox_dir)
        for bucket_id in range(deliveries):
            if fs.exists(f"{staging_dir}/lot={bucket_id}"):
                fs.move(
                    f"{staging_dir}/lot={bucket_id}",
                    safe_join_path(inbox_dir, f"lot-{bucket_id}"),
                )
            job.catch_up(read_inbox_stream(spark, inbox_dir, rows.schema))


def _bucket_by_month(rows: DataFrame, num_buckets: int) -> Column:
    months = sorted(collect_distinct_values(rows, SOURCE_MONTH))
    boundaries = [
        months[i * len(months) // num_buckets] for i in range(1, num_buckets) if months
    ]
    return sum(
        ((col(SOURCE_MONTH) >= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def _bucket_by_hash(rows: DataFrame, num_buckets: int) -> Column:
    return pmod(xxhash64(*rows.columns), lit(num_buckets))
