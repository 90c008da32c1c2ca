"""Relational operators for phrase mining over sorted occurrences, sharded to fit in one task each.

A shard holds complete texts in a single language. Its ``occurrences`` are a compressed table of
``piece`` (a span between punctuation or line breaks), ``position`` and ``slot`` (a shard-local
phrase id), sorted by the first two. Its distinct phrases, or groups, are hash-partitioned by key
into one additional row per ``bucket``, so a shuffle moves only a few bytes per phrase regardless
of how often it occurs in the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, isnotnull, isnull, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.texts import to_binary_array, to_byte_buffers, run_starts, text_chunks

PIECE_ENDS, WORD_ENDS = b".,;:!?\n\v\f\r", b" \t"
SHARD_BYTES = 12 * 1024 * 1024
_KEY_FIELDS = {"shard": pa.int64(), "lang": pa.string(), "bucket": pa.int32()}
_PACKED_FIELDS = dict.fromkeys(["occurrences", "keys", "sizes", "counts"], pa.binary())
_RELATION_SCHEMA = pa.schema(
    _KEY_FIELDS | {"n_occurrences": pa.int64()} | _PACKED_FIELDS
)
_COUNTS_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {
        "ranks": pa.binary(),
        "key": pa.binary(),
        "count": pa.int64(),
        "code": pa.int64(),
    }
)
_ENCODINGS = {
    "piece": "DELTA_BINARY_PACKED",
    "position": "DELTA_BINARY_PACKED",
    "slot": "BYTE_STREAM_SPLIT",
}
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def word_occurrences(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Build the unigram relation from ``lang`` and ``text``, keyed by each word's bytes."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = (
            shard
            for rows in _coalesce_batches(batches)
            for shard in _group_by_language(rows)
        )
        for shard_id, (lang, rows) in enumerate(
            shards, TaskContext.get().partitionId() << 32
        ):
            pieces, words = _split_words(rows["text"])
            occurrences = (
                pieces,
                np.arange(len(pieces), dtype=np.int32),
                words.indices.to_numpy(),
            )
            keys = words.dictionary
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, np.asarray(keys)), np.uint32
            )
            yield from _shard_rows(
                shard_id, lang, occurrences, keys, hashes % n_buckets
            )

    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_RELATION_SCHEMA))


def count_groups(relation: DataFrame, n_buckets: int, min_count: int) -> DataFrame:
    """Sum group counts across shards, one bucket per task, and return two kinds of row.

    Rows with a ``key`` are the frequent groups, with their ``count`` and a ``code`` that is unique
    within their ``lang``. The other rows hold, per shard, the 1-based ``ranks`` of its groups among
    the bucket's frequent groups, or 0 if infrequent. This lets the aggregation and the semi join
    share one shuffle.
    """

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        for lang, rows in (
            _group_by_language(pa.concat_batches(batches)) if batches else ()
        ):
            bucket_rows = rows.to_pylist()
            counts = [_unpack(row["counts"]) for row in bucket_rows]
            keys = pa.concat_arrays(
                [_unpack_keys(row) for row in bucket_rows]
            ).dictionary_encode()
            totals = np.bincount(keys.indices, np.concatenate(counts)).astype(np.int64)
            is_frequent = totals >= min_count
            ranks = np.cumsum(is_frequent) * is_frequent
            ranks_by_shard = np.split(
                ranks.take(keys.indices), np.cumsum(list(map(len, counts)))[:-1]
            )
            rank_rows = [
                r | {"ranks": _pack(shard_ranks)}
                for r, shard_ranks in zip(bucket_rows, ranks_by_shard, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(rank_rows, _COUNTS_SCHEMA)

            codes = ranks[is_frequent] * n_buckets + bucket_rows[0]["bucket"]
            frequent_columns = (
                keys.dictionary.filter(is_frequent),
                totals[is_frequent],
                codes,
            )
            nulls = [None] * len(codes)
            langs = [lang] * len(codes)
            yield pa.record_batch(
                [nulls, langs, nulls, nulls, *frequent_columns], schema=_COUNTS_SCHEMA
            )

    groups_df = relation.where(isnotnull("bucket")).drop("occurrences")
    return groups_df.repartitionById(n_buckets, "bucket").mapInArrow(
        count_bucket, from_arrow_schema(_COUNTS_SCHEMA)
    )


def extended(
    relation: DataFrame, counts_df: DataFrame, n_buckets: int, code_bytes: int
) -> DataFrame:
    """Build the relation of (n+1)-grams whose n-gram prefix and suffix are both frequent.

    Each new key concatenates the prefix and suffix codes as big-endian integers of ``code_bytes``.
    """

    def extend_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            table = pq.ParquetFile(pa.BufferReader(shard["occurrences"])).read(
                use_threads=False
            )
            pieces, positions, phrases, codes = _semi_join(
                table, shard["replies"], n_buckets
            )
            left = _merge_join(pieces, positions)
            pairs, slots = np.unique(
                phrases[left] * len(codes) + phrases[left + 1], return_inverse=True
            )
            code_pairs = codes.take(
                np.column_stack(np.divmod(pairs, len(codes)))
            ).astype(np.uint64)
            key_bytes = (
                code_pairs.astype(">u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, -code_bytes:]
                .flatten()
            )
            keys = to_binary_array(
                key_bytes, np.arange(len(pairs) + 1) * 2 * code_bytes
            )
            occurrences = (pieces[left], positions[left], slots)
            hashes = code_pairs @ _HASH_MULTIPLIERS >> 32
            yield from _shard_rows(
                shard["shard"], shard["lang"], occurrences, keys, hashes % n_buckets
            )

    ranks_df = (
        counts_df.where(isnotnull("ranks"))
        .groupBy("shard")
        .agg(sort_array(collect_list(struct("bucket", "ranks"))).alias("replies"))
    )
    shards_df = relation.where(isnull("bucket")).select("shard", "lang", "occurrences")
    joined_df = shards_df.join(ranks_df.hint("merge"), "shard")
    return joined_df.mapInArrow(extend_phrases, from_arrow_schema(_RELATION_SCHEMA))


def _semi_join(
    occurrences: pa.Table, rank_rows: list[dict], n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return each frequent occurrence's piece, position and phrase index, plus the phrase codes."""
    pieces, positions, slots = map(np.asarray, occurrences.columns)
    slot_codes = np.concatenate(
        [_unpack(r["ranks"]) * n_buckets + r["bucket"] for r in rank_rows]
    )
    codes, slot_to_phrase = np.unique(slot_codes, return_inverse=True)
    is_frequent = (slot_codes >= n_buckets).take(slots)
    return (
        pieces[is_frequent],
        positions[is_frequent],
        slot_to_phrase.take(slots[is_frequent]),
        codes,
    )


def _merge_join(pieces: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the indices of rows that have a match at the next position in the same piece.

    This is a self-join on a sorted relation, so the right cursor is always one row ahead.
    """
    return np.flatnonzero(
        (pieces[1:] == pieces[:-1]) & (positions[1:] == positions[:-1] + 1)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for rows in text_chunks(batch["text"]):
            buffer.append(batch[rows])
            if sum(chunk.nbytes for chunk in buffer) >= SHARD_BYTES:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_language(rows: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for indices in _group_indices_by_value(
        rows["lang"].dictionary_encode().indices.to_numpy()
    ):
        yield rows["lang"][indices[0]].as_py(), rows.take(indices)


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    return [
        order[start:stop]
        for start, stop in pairwise([*run_starts(values[order]), len(order)])
    ]


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize the texts and return each word's piece id and the dictionary-encoded words."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    data = np.insert(data, offsets, PIECE_ENDS[0])
    kind_lookup = bytes(
        2 if byte in PIECE_ENDS else byte in WORD_ENDS for byte in range(256)
    )
    byte_kinds = np.frombuffer(data.tobytes().translate(kind_lookup), np.uint8)
    in_word = byte_kinds == 0
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    pieces = np.searchsorted(np.flatnonzero(byte_kinds == 2), starts).astype(np.int32)
    words = to_binary_array(
        data[in_word], np.cumulative_sum(ends - starts, include_initial=True)
    )
    return pieces, words.dictionary_encode()


def _shard_rows(
    shard_id: int,
    lang: str,
    occurrences: tuple[np.ndarray, ...],
    keys: pa.Array,
    bucket_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Serialize a shard as one row per bucket plus one row of occurrences.

    Slots are renumbered in bucket order, so ranks can be matched to them by position alone.
    """
    if not len(keys):
        return
    pieces, positions, slots = occurrences
    slots_by_bucket = _group_indices_by_value(bucket_ids)
    counts = np.bincount(slots)
    slot_mapping = np.empty(len(keys), np.int32)
    slot_mapping[np.concatenate(slots_by_bucket)] = np.arange(len(keys))
    table = pa.table(
        [pieces, positions, slot_mapping.take(slots)], names=list(_ENCODINGS)
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=_ENCODINGS,
    )
    rows = [
        {
            "bucket": int(bucket_ids[indices[0]]),
            "counts": _pack(counts[indices]),
            **_pack_keys(keys.take(indices)),
        }
        for indices in slots_by_bucket
    ]
    rows.append(
        {"n_occurrences": len(table), "occurrences": sink.getvalue().to_pybytes()}
    )
    yield pa.RecordBatch.from_pylist(
        [r | {"shard": shard_id, "lang": lang} for r in rows], _RELATION_SCHEMA
    )


def _pack(values: np.ndarray) -> bytes:
    """Encode integers as a width byte and zstd data, split into byte planes to compress better."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return planes.T.flatten().view(f"u{packed[0]}").astype(dtype)


def _pack_keys(keys: pa.Array) -> dict[str, bytes]:
    data, offsets = to_byte_buffers(keys)
    sizes = np.diff(offsets)
    return {
        "keys": _pack(data.reshape(-1, _num_byte_planes(sizes)).T.flatten()),
        "sizes": _pack(sizes),
    }


def _unpack_keys(row: dict) -> pa.Array:
    sizes = _unpack(row["sizes"])
    data = (
        _unpack(row["keys"], np.uint8).reshape(_num_byte_planes(sizes), -1).T.flatten()
    )
    return to_binary_array(data, np.cumulative_sum(sizes, include_initial=True))


def _num_byte_planes(sizes: np.ndarray) -> int:
    return sizes[0] if (sizes == sizes[0]).all() else 1
