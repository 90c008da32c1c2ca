"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
)

from kerbside.llm import golay
from kerbside.llm.components import to_star_edges, connected_components
from kerbside.llm.texts import map_texts, row_key, run_starts, unique_column_name
from kerbside.operators.key_filter import KeyBloomFilter
from kerbside.sources.scratch import CheckpointWorkspace, checkpoint

SEED = 42
# Maximum fingerprints per block. A task compares one pair of blocks at a time.
BLOCK = 1024
# Buckets up to this size are compared together within their batch, with no further shuffle.
SMALL_BUCKET_SIZE = 32
_SHINGLE_BATCH_SIZE = 2**15 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """The shingle size in words and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 4
    max_distance: int = golay.MAX_DISTANCE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(
                f"shingles need a word, and distances go up to {golay.MAX_DISTANCE}"
            )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the text as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Only A-Z is
    lowercased, and words are split on ASCII whitespace. Repeated shingles count each time. A text
    shorter than ``shingle_words`` is a single shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            _compute_simhash(text.lower().split(), shingle_words) for text in encoded
        ]

    return map_texts(fingerprint_batch, "long", text)


def group_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are connected components, so matches are transitive. Blank texts are matched like any
    others, and duplicate rows are preserved. Rows with a null id are also matched;
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = checkpoint(
        _fingerprint_documents(documents, config, id_column, text_column)
    )
    groups = group_fingerprints(fingerprints, config.max_distance)
    return fingerprints.join(groups, "fingerprint").select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group, unchanged. Null ids sort last.

    Ties are broken by a hash of the text, then by the other columns serialized as JSON. Exactly one
    row is kept even if the tied rows are identical.

    Most rows are kept or dropped without a shuffle, using two Bloom filters: one of the keys with a
    row to drop, and one of the retained keys that pass the first. Only rows that pass both filters
    are shuffled for an exact check.
    """
    key_column = unique_column_name(documents, "key")
    rank_column = unique_column_name(documents, "copy")
    with CheckpointWorkspace(documents.sparkSession) as workspace:
        fingerprints = workspace.store(
            _fingerprint_documents(documents, config, id_column, text_column)
        )
        groups = workspace.store(
            _assign_components(fingerprints, config.max_distance, workspace)
        )
        members = fingerprints.join(groups, "fingerprint").groupBy("root")
        keep_keys = workspace.store(
            members.agg(F.min("key").alias("key")).select("key")
        )
        count_deltas = fingerprints.selectExpr("key", "1 AS rows").union(
            keep_keys.selectExpr("key", "-1")
        )
        drop_keys = workspace.store(
            count_deltas.groupBy("key")
            .agg((F.sum("rows") > 0).alias("loses"))
            .filter("loses")
        )
        matched_keep_keys = KeyBloomFilter(drop_keys, "key").passing(keep_keys, "key")
        flagged_keys = checkpoint(
            drop_keys.union(matched_keep_keys.withColumn("loses", lit(False)))
        )
    ambiguous_keys = flagged_keys.filter("NOT loses").select(
        col("key").alias(key_column)
    )
    drop_filter = KeyBloomFilter(flagged_keys.filter("loses"), "key")
    keep_filter = KeyBloomFilter(ambiguous_keys, key_column)
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    other_columns = [
        documents[i] for i, name in enumerate(documents.columns) if name != text_column
    ]
    dedup_window = Window.partitionBy(key_column).orderBy(
        to_json(struct(*other_columns))
    )
    deduplicated = (
        keep_filter.passing(drop_filter.passing(keyed, key_column), key_column)
        .join(ambiguous_keys, key_column, "left_semi")
        .withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
    )
    return (
        drop_filter.failing(keyed, key_column)
        .drop(key_column)
        .union(deduplicated.drop(key_column, rank_column))
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to its ``component_id``, given materialized (id, fingerprint) rows."""
    with CheckpointWorkspace(fingerprints.sparkSession) as workspace:
        groups = workspace.store(
            _assign_components(fingerprints, max_distance, workspace)
        )
        component_ids = workspace.store(
            groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        return checkpoint(
            groups.join(component_ids, "root").select("fingerprint", "component_id")
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return edges (``high`` > ``low``) connecting distinct fingerprints within ``max_distance``.

    Fingerprints are bucketed by Golay key, then range-partitioned and sorted, which spreads skewed
    keys across tasks. A small bucket contained in one batch is compared locally. All other buckets
    are split into blocks and self-joined on the key to compare every pair of blocks, so no pair is
    missed and no task has to hold a whole bucket. Each task emits only a spanning forest of the
    verified pairs.
    """
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _explode_golay_keys, "key long, fingerprint long"
    )
    scanned = workspace.store(
        keyed.repartitionByRange("key", "fingerprint")
        .sortWithinPartitions("key", "fingerprint")
        .mapInArrow(
            lambda batches: (
                part for batch in batches for part in _scan_buckets(batch, max_distance)
            ),
            "high long, low long, key long, block array<long>",
        )
    )
    blocks = scanned.filter(isnotnull("key"))
    block_pairs = (
        blocks.select("key", col("block").alias("lower"))
        .join(blocks.select("key", col("block").alias("higher")), "key")
        .filter(col("lower")[0] < element_at("higher", -1))
        .hint("rebalance")
    )
    block_edges = block_pairs.mapInArrow(
        lambda batches: (_compare_tiles(batch, max_distance) for batch in batches),
        "high long, low long",
    )
    return scanned.filter(isnull("key")).select("high", "low").union(block_edges)


def _fingerprint_documents(
    documents: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column).alias("key"),
        fingerprint(text_column, config.shingle_words).alias("fingerprint"),
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Deduplicate the fingerprints, then return each with its ``first_id`` and ``root``."""
    distinct = workspace.store(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"))
        .repartition(_width(fingerprints))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, workspace), workspace
    )
    return distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
    )


def _width(rows: DataFrame) -> int:
    """Return the number of shuffle partitions.

    Each row later explodes into about 183, so even a small table must be spread over many files.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_simhash(words: list[bytes], size: int) -> int:
    size = min(size, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(size)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _explode_golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            fingerprints = batch[0][start : start + BLOCK].to_numpy()
            keys, row_indices = golay.fuzzy_keys(fingerprints)
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )


def _scan_buckets(batch: pa.RecordBatch, max_distance: int) -> Iterator[pa.RecordBatch]:
    keys, fingerprints = (column.to_numpy() for column in batch.columns)
    starts = run_starts(keys)
    sizes = np.diff(np.r_[starts, len(keys)])
    # The first and last buckets may continue in other batches or tasks.
    is_deferred = sizes > SMALL_BUCKET_SIZE
    is_deferred[:1] = is_deferred[-1:] = True

    local_rows = np.flatnonzero(np.repeat(~is_deferred & (sizes > 1), sizes))
    pairs = []
    for lag in range(1, sizes[~is_deferred].max(initial=1)):
        lower = local_rows[:-lag]
        higher = local_rows[lag:]
        is_near = (
            np.bitwise_count(
                (fingerprints[lower] ^ fingerprints[higher]).view(np.uint64)
            )
            <= max_distance
        )
        is_match = is_near & (keys[lower] == keys[higher])
        pairs.append(
            (
                keys[lower[is_match]],
                fingerprints[lower[is_match]],
                fingerprints[higher[is_match]],
            )
        )
    high, low = _spanning_edges(pairs)

    block_keys, blocks = [], []
    for start, size in zip(starts[is_deferred], sizes[is_deferred], strict=True):
        blocks += np.split(
            fingerprints[start : start + size], range(BLOCK, size, BLOCK)
        )
        block_keys += [keys[start]] * (len(blocks) - len(block_keys))
    long_type = pa.int64()
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {"high": long_type, "low": long_type, "key": long_type, "block": list_type}
    )
    yield pa.record_batch(
        [high, low, [None] * len(high), [None] * len(high)], schema=schema
    )
    nulls = [None] * len(blocks)
    yield pa.record_batch([nulls, nulls, block_keys, blocks], schema=schema)


def _compare_tiles(block_pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    high = low = np.empty(0, np.int64)
    for key, lower, higher in zip(*block_pairs.columns, strict=True):
        lower = lower.values.to_numpy()
        higher = higher.values.to_numpy()
        is_near = (
            np.bitwise_count((lower[:, None] ^ higher).view(np.uint64)) <= max_distance
        )
        rows, columns = np.nonzero(is_near & (lower[:, None] < higher))
        if len(rows):
            new_high, new_low = _spanning_edges(
                [(key.as_py(), lower[rows], higher[columns])]
            )
            high = np.r_[high, new_high]
            low = np.r_[low, new_low]
        if len(high) > BLOCK**2:
            high, low = to_star_edges(high, low)
    return pa.record_batch(list(to_star_edges(high, low)), names=["high", "low"])


def _spanning_edges(pairs: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Reduce verified ``(key, lower, higher)`` pairs to a spanning forest.

    A pair can share several keys, so it is kept only under its canonical shared key.
    """
    edges = [np.empty((2, 0), np.int64)]
    for key, lower, higher in pairs:
        edges.append(
            np.stack([lower, higher])[
                :, golay.canonical_shared_key(lower, higher) == key
            ]
        )
    return to_star_edges(*np.hstack(edges))
