"""Seeded sampling operators that select the same rows when a task is retried."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    least,
    lit,
    md5,
    pmod,
    rand,
    substring,
    when,
    xxhash64,
)

from kerbside.sources.scratch import checkpoint


def sample_approx_rows(df: DataFrame, target_rows: int, seed: int) -> DataFrame:
    """Return a Bernoulli sample of approximately ``target_rows`` rows.

    Input of at most that size is returned unchanged. The sample depends on how files are split
    into partitions, so apply it directly to a scan.
    """
    row_count = df.count()
    return (
        df
        if row_count <= target_rows
        else df.sample(False, target_rows / row_count, seed)
    )


def sample_by_key_hash(
    df: DataFrame, key: Column, fraction: float, seed: int
) -> DataFrame:
    """Keep the rows whose string key hashes into the lowest ``fraction`` of the hash range.

    Rows with the same key are kept or dropped together, regardless of file layout. The hash is the
    first eight hex digits of the MD5 of ``<seed>:<key>``, so other tools can reproduce it.
    """
    digest = md5(concat(lit(f"{seed}:"), key))
    key_hash = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.filter(key_hash < math.ceil(fraction * 2**32))


def sample_by_values(
    df: DataFrame, columns: list[str], fraction: float, seed: int
) -> DataFrame:
    """Keep each distinct combination of values in ``columns`` with probability ``fraction``.

    Duplicates are kept or dropped together, so sampling before deduplication gives the same rows
    as sampling after it, and only the sample needs to be shuffled.
    """
    row_hash = pmod(xxhash64(*columns, lit(seed)), lit(2**32))
    return df.filter(row_hash < math.ceil(fraction * 2**32))


def sample_stratified(
    df: DataFrame, stratum_col: str, size: int, seed: int, margin: float = 6.0
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly from each stratum, or all rows of a smaller stratum.

    ``stratum_col`` must be a low-cardinality category. Each row is assigned a random number and the
    lowest are selected, with a ``weight`` giving the number of input rows each represents. To avoid
    sorting a whole stratum in one task, the scan is pre-filtered with a threshold expected to yield
    ``size`` rows plus ``margin`` standard deviations. In the rare case that too few rows pass, it
    is retried with a higher threshold. As with ``sample_approx_rows``, apply it directly to a scan.
    """
    stratum_sizes = dict(df.groupBy(stratum_col).count().collect())
    population = lit(None).cast("bigint")
    for name, count in stratum_sizes.items():
        population = when(col(stratum_col).eqNullSafe(name), count).otherwise(
            population
        )

    randomized_df = df.withColumn("_draw", rand(seed))
    expected_rows = size + margin * math.sqrt(size)
    while True:
        candidates_df = checkpoint(
            randomized_df.filter(col("_draw") * population < expected_rows)
        )
        sample_sizes = dict(candidates_df.groupBy(stratum_col).count().collect())
        if all(
            sample_sizes.get(name, 0) >= min(size, count)
            for name, count in stratum_sizes.items()
        ):
            break
        expected_rows *= 2

    row_number = F.row_number().over(Window.partitionBy(stratum_col).orderBy("_draw"))
    weight = population / least(population, lit(size))
    return (
        candidates_df.withColumn("_place", row_number)
        .filter(col("_place") <= size)
        .select(
            stratum_col,
            weight.alias("weight"),
            *(c for c in df.columns if c != stratum_col),
        )
    )
