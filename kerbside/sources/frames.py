"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame, useful for deriving a transformation's output schema."""
    return create_small_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds the name of each."""
    return union_all(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def collect_distinct_values(df: DataFrame, column_name: str) -> list:
    """Collect the distinct values of a partition column, such as months or dates, unordered.

    The values are collected to the driver, where Spark also keeps a table's partition list. Don't
    use this on a column whose cardinality grows with the row count.
    """
    return [row[0] for row in df.select(column_name).distinct().collect()]
