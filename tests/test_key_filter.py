"""Tests for the Bloom filter used to prefilter rows before a join."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, nullif

from kerbside.operators import key_filter
from kerbside.operators.key_filter import KeyBloomFilter
from tests.builders import values


@pytest.mark.parametrize("words, most", [(key_filter.MAX_WORDS, 520), (8, 50_000)])
def test_no_false_negatives_even_when_saturated(spark, monkeypatch, words, most):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(50_000).select(
        "id", nullif("id", lit(0)).cast("string").alias("_hash")
    )
    bloom_filter = KeyBloomFilter(df.filter("id % 100 = 0"), "_hash")
    passing_df = bloom_filter.passing(df, "_hash")
    failing_df = bloom_filter.failing(df, "_hash")
    passing_ids = values(passing_df, "id")
    assert set(range(0, 50_000, 100)) <= set(passing_ids) and len(passing_ids) <= most
    assert sorted(passing_ids + values(failing_df, "id")) == list(range(50_000))
    assert passing_df.columns == failing_df.columns == df.columns


def test_empty_filter_rejects_all_rows(spark):
    assert (
        KeyBloomFilter(spark.range(0), "id").passing(spark.range(100), "id").count()
        == 0
    )


def test_underestimated_key_count_causes_no_false_negatives(spark):
    keys_df = spark.range(100)
    assert KeyBloomFilter(keys_df, "id", count=0).failing(keys_df, "id").count() == 0
