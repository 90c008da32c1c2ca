"""Bloom filter that prunes rows with no matching join key before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

# 32 MB. The false positive rate is about 1 in 10,000 at this many keys, and 1% at five times that.
MAX_WORDS = 2**22
_BIT_FIELDS = (34, 40, 46, 52, 58)


class KeyBloomFilter:
    """A Bloom filter over ``columns`` of a materialized DataFrame, with 5 bits in one word per key.

    The size is capped at ``MAX_WORDS``. With far more keys the filter saturates and most rows pass,
    leaving the work to the exact join that must follow it. Probe columns must have the same types
    as the key columns.

    The keys are counted unless ``count`` is given. An underestimate raises the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, *columns: Column | str, count: int | None = None
    ) -> None:
        self._size = min(max(keys.count() if count is None else count, 1), MAX_WORDS)
        word_index, mask = self._place(xxhash64(*columns))
        zero_words = keys.sparkSession.range(self._size).select(
            "id", lit(0).cast("bigint")
        )
        self._words = (
            keys.select(word_index.alias("word"), mask.alias("bits"))
            .union(zero_words)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
        )

    def passing(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._tested(rows, columns, True)

    def failing(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Return the complement of ``passing``: rows whose key is definitely not in the filter."""
        return self._tested(rows, columns, False)

    def _tested(self, rows: DataFrame, columns: tuple, keep_matches: bool) -> DataFrame:
        hash_col = "_" * max(map(len, rows.columns)) + "hash"
        word_index, mask = self._place(col(hash_col))
        is_match = (
            get(self._words.scalar(), word_index.cast("int"))
            .bitwiseAND(mask)
            .eqNullSafe(mask)
        )
        # Use explode because the optimizer would inline a plain projection of the hash at every use.
        hashed_df = rows.withColumn(hash_col, explode(array(xxhash64(*columns))))
        return hashed_df.filter(is_match if keep_matches else ~is_match).drop(hash_col)

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        mask = lit(0).cast("bigint")
        one = lit(1).cast("bigint")
        for offset in _BIT_FIELDS:
            shift = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", one, shift))
        return pmod(key_hash, lit(self._size)), mask
