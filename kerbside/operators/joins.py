"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_SHARE = 0.001
_SALT = "_salt"


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large fact table to a lookup table with a flat schema, on same-named columns.

    The lookup's size is estimated first. A small lookup is broadcast, which avoids shuffling the
    fact table; otherwise both sides are shuffled and the fact table's hot keys are salted. The
    estimate executes the lookup's plan, so checkpoint a lookup that is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join is driven by its facts and cannot be {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return fact_df.join(broadcast(lookup_df), keys, how)
    return _salted_join(fact_df, lookup_df, keys, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a flat table's in-memory size: 8 bytes per value, plus string and binary data."""
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows as many times as there are partitions.

    A single pass with bounded memory finds the hot keys, of which there are at most
    ``1 / HOT_KEY_SHARE``. The salt is a hash of the row and its input partition ID. This also
    spreads exact duplicates, and stays deterministic when a task is retried.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    hot_hashes = (
        fact_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = when(key_hash.isin(hot_hashes), num_partitions).otherwise(1)
    row_hash = xxhash64(spark_partition_id(), *fact_df.columns)
    salted_df = fact_df.withColumn(_SALT, pmod(row_hash, num_salts).cast("int"))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping one column per join key."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
