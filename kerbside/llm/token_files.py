"""Store a tokenized corpus as Huffman-coded blocks with random-access reads.

A token file directory contains:

- ``code``: the code length of each token ID, which fully determines a canonical Huffman code.
- ``blocks``: whole documents sorted by document ID. Each block stores its ``coded`` bytes, their
  CRC-32, document IDs and token counts, and ``checkpoints``: the bit offsets of each document's
  first token and of every ``checkpoint_tokens``-th token after it. Decoding can start at any
  checkpoint and does not depend on other blocks.
- ``shards``: the global token offset of each shard (the blocks written by one task).
- ``_manifest.json``: settings and totals. It is written last and serves as the commit marker.

The first three are Parquet, so Spark commits them and task retries cannot create duplicates.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from kerbside.functions.numbers import sum_as_long
from kerbside.llm.huffman import MAX_CODE_BITS, HuffmanCode, code_lengths
from kerbside.llm.texts import (
    to_binary_array,
    to_byte_buffers,
    expand_ranges,
    text_chunks,
    sanitize_text,
)
from kerbside.llm.vocabularies import Encoding, broadcast_vocabulary
from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.frames import create_small_df
from kerbside.sources.scratch import CheckpointWorkspace

MANIFEST = "_manifest.json"
_SORT_KEY_SCHEMA = "id long, text_hash long, serial long"
_BLOCK_SCHEMA = (
    "shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " checkpoints array<long>, coded binary, crc32 long"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Size settings for token files.

    ``max_bits`` limits the code length, capping the decoding table at ``2**max_bits`` entries.
    A block is closed after the document that brings it to at least ``block_tokens`` tokens.
    """

    max_bits: int = 18
    block_tokens: int = 2**20
    checkpoint_tokens: int = 256

    def __post_init__(self) -> None:
        if min(asdict(self).values()) < 1 or self.max_bits > MAX_CODE_BITS:
            raise ValueError(
                f"sizes must be positive, and codes have at most {MAX_CODE_BITS} bits"
            )

    def runs(self, doc_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offset of each checkpoint and the checkpoint count per document."""
        counts = -(-doc_tokens // self.checkpoint_tokens)
        offsets_in_doc = (
            expand_ranges(np.zeros_like(counts), counts) * self.checkpoint_tokens
        )
        return (
            np.repeat(np.cumsum(doc_tokens) - doc_tokens, counts) + offsets_in_doc,
            counts,
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    encoding: Encoding,
    layout: TokenFileLayout = TokenFileLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Tokenize documents and write them to a new directory in ascending document ID order.

    Each document ends with the end token, so a null or empty text produces only that token. A very
    long text enlarges its block rather than being split. Duplicate rows are kept. Rows with the
    same ID are ordered by text hash, and null IDs sort last. Empty input produces files with no
    documents.

    Each text is tokenized once. The Huffman code is built from global token frequencies, and only
    one count per vocabulary entry is collected to the driver. Documents are sorted after
    compression, so the single shuffle is about the size of the output.
    """
    spark = documents.sparkSession
    fs = FileSystemClient(documents.sparkSession)
    if fs.exists(path):
        raise FileExistsError(path)
    sort_keys = [asc_nulls_last("id"), "text_hash", "serial"]
    with CheckpointWorkspace(spark) as workspace:
        tokenized = workspace.store(
            _tokenize(documents, encoding, id_column, text_column)
        )
        lengths = code_lengths(_count_ids(tokenized), layout.max_bits)
        encoded = workspace.store(
            _encode(tokenized, HuffmanCode(lengths), layout), tokenized
        )
        sorted_df = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = sorted_df.mapInArrow(
            lambda batches: _build_blocks(batches, layout), _BLOCK_SCHEMA
        )
        blocks.write.option("parquet.block.size", 2**25).parquet(
            safe_join_path(path, "blocks")
        )
    code_rows = [
        (token_id, bits) for token_id, bits in enumerate(lengths.tolist()) if bits
    ]
    code_df = create_small_df(spark, code_rows, "token_id long, bits int")
    code_df.coalesce(1).write.parquet(safe_join_path(path, "code"))
    totals = _write_shard_index(spark, path)
    manifest = {"layout": asdict(layout), "end_id": encoding.end_id, **totals}
    fs.create(f"{path}/{MANIFEST}", json.dumps(manifest, indent=2))
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for a committed token file directory. No tokenizer is required.

    ``token_ids`` are returned as little-endian 32-bit integers. A corrupt block fails the job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        fs = FileSystemClient(spark)
        if not fs.exists(f"{path}/{MANIFEST}"):
            raise FileNotFoundError(f"{path} holds no finished token files")
        self.manifest = json.loads(fs.read_text(f"{path}/{MANIFEST}"))
        self.layout = TokenFileLayout(**self.manifest["layout"])
        code_table = spark.read.parquet(safe_join_path(path, "code")).toArrow()
        token_ids, bits = (column.to_numpy() for column in code_table.columns)
        self.code = HuffmanCode(np.bincount(token_ids, bits).astype(np.uint8))
        # There is one shard per write task, so the index is small enough to broadcast.
        shards = spark.read.parquet(safe_join_path(path, "shards")).select(
            "shard", "shard_start"
        )
        self.blocks = (
            spark.read.schema(_BLOCK_SCHEMA)
            .parquet(safe_join_path(path, "blocks"))
            .join(broadcast(shards), "shard")
            .withColumn("start", col("shard_start") + col("first_token"))
        )
        self._shards = shards

    def documents(self) -> DataFrame:
        """Return each document's ID, global ``start`` offset, ``n_tokens`` and ``token_ids``."""
        code, layout = self.code, self.layout

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                sizes = block["doc_tokens"].values
                offsets = np.cumulative_sum(sizes.to_numpy(), include_initial=True)
                ids = _decode(block, code, layout, 0, offsets[-1])
                starts = block["start"].as_py() + offsets[:-1]
                yield pa.record_batch(
                    [
                        block["doc_ids"].values,
                        starts,
                        sizes,
                        to_binary_array(ids, offsets),
                    ],
                    names=["doc_id", "start", "n_tokens", "token_ids"],
                )

        return self.blocks.mapInArrow(
            decode_batches, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the token IDs at offsets ``[start, stop)``, with one row per overlapping block.

        Only the relevant shards are read, and decoding starts at the nearest preceding checkpoint.
        """
        code, layout = self.code, self.layout

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                block_start = block["start"].as_py()
                read_start = max(start, block_start)
                ids = _decode(
                    block, code, layout, read_start - block_start, stop - block_start
                )
                yield pa.record_batch(
                    {"start": [read_start], "token_ids": [ids.tobytes()]}
                )

        first_shard, last_shard = self._shards.agg(
            *(
                F.max(when(col("shard_start") <= pos, col("shard")))
                for pos in (start, stop)
            )
        ).first()
        overlap_end = least(col("start") + col("n_tokens"), lit(stop))
        return (
            self.blocks.filter(col("shard").between(first_shard or 0, last_shard or 0))
            .filter(greatest("start", lit(start)) < overlap_end)
            .mapInArrow(decode_batches, "start long, token_ids binary")
        )


def _tokenize(
    documents: DataFrame, encoding: Encoding, id_column: str, text_column: str
) -> DataFrame:
    """Tokenize documents, packing ``ids`` into the smallest integer type that fits.

    ``serial`` is a tiebreaker that lets the sort split duplicate rows across partitions.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, encoding.vocabulary_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, "text"):
            ids, offsets = encoding.ids(vocabulary.value, chunk["text"])
            ids = np.insert(ids, offsets[1:], encoding.end_id)
            offsets = offsets + np.arange(len(offsets))
            packed_ids = to_binary_array(
                ids.astype(np.min_scalar_type(ids.max())), offsets
            )
            batch = chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield batch.append_column("ids", packed_ids)

    return documents.select(
        col(id_column).cast("long").alias("id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
        monotonically_increasing_id().alias("serial"),
        sanitize_text(text_column).alias("text"),
    ).mapInArrow(tokenize_batches, f"{_SORT_KEY_SCHEMA}, n_tokens long, ids binary")


def _count_ids(tokenized: DataFrame) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for chunk in _chunk_batches(batches, "ids"):
            previous = counts
            counts = np.bincount(_unpack_token_ids(chunk), minlength=len(counts))
            counts[: len(previous)] += previous
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "count": counts[seen_ids]})

    partial_counts = tokenized.select("n_tokens", "ids").mapInArrow(
        count_tokens, "token_id long, count long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("count")).toArrow()
    token_ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    counts[token_ids] = sums
    return counts


def _encode(
    tokenized: DataFrame, code: HuffmanCode, layout: TokenFileLayout
) -> DataFrame:
    """Huffman-encode each document, with ``checkpoints`` as bit offsets into its ``coded`` bytes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, "ids"):
            sizes = chunk["n_tokens"].to_numpy()
            offsets = np.cumulative_sum(sizes, include_initial=True)
            encoded, bit_offsets = code.encode(_unpack_token_ids(chunk), offsets)
            start_bits, (checkpoint_offsets, counts) = bit_offsets[
                offsets[:-1]
            ], layout.runs(sizes)
            checkpoints = pa.ListArray.from_arrays(
                np.cumulative_sum(counts, dtype=np.int32, include_initial=True),
                bit_offsets[checkpoint_offsets] - np.repeat(start_bits, counts),
            )
            yield (
                chunk.drop_columns("ids")
                .append_column("checkpoints", checkpoints)
                .append_column(
                    "coded",
                    to_binary_array(encoded, np.r_[start_bits // 8, len(encoded)]),
                )
            )

    return tokenized.mapInArrow(
        encode_batches,
        f"{_SORT_KEY_SCHEMA}, n_tokens long, checkpoints array<long>, coded binary",
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    first_token = 0
    for docs in _group_into_blocks(batches, layout.block_tokens):
        (encoded, offsets), doc_checkpoints = (
            to_byte_buffers(docs["coded"]),
            docs["checkpoints"],
        )
        start_bits = np.repeat(
            8 * offsets[:-1], doc_checkpoints.value_lengths().to_numpy()
        )
        sizes = docs["n_tokens"].to_numpy()
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "first_token": [first_token],
                "n_tokens": [sizes.sum()],
                "doc_ids": pa.ListArray.from_arrays([0, len(sizes)], docs["id"]),
                "doc_tokens": [sizes],
                "checkpoints": [start_bits + doc_checkpoints.flatten().to_numpy()],
                "coded": [encoded.tobytes()],
                "crc32": [zlib.crc32(encoded)],
            }
        )
        first_token += int(sizes.sum())


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending, remaining_tokens = [], block_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            n_rows = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, batch.num_rows
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_tokens = [], block_tokens
    if pending:
        yield pa.concat_batches(pending)


def _write_shard_index(spark: SparkSession, path: str) -> dict[str, int]:
    """Write each shard's start offset, computed from the stored blocks, and return the totals."""
    shard_sizes = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(safe_join_path(path, "blocks"))
        .groupBy("shard")
        .agg(
            F.sum(F.size("doc_tokens")).alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(
        safe_join_path(path, "shards")
    )
    totals = (sum_as_long(name).alias(name) for name in ("documents", "tokens"))
    return (
        spark.read.parquet(safe_join_path(path, "shards")).agg(*totals).first().asDict()
    )


def _decode(
    block: pa.StructScalar,
    code: HuffmanCode,
    layout: TokenFileLayout,
    start: int,
    stop: int,
) -> np.ndarray:
    """Verify a block's checksum and decode its token IDs at relative offsets ``[start, stop)``."""
    encoded = block["coded"].as_buffer()
    if zlib.crc32(encoded) != block["crc32"].as_py():
        raise OSError(f"the block at position {block['start']} is damaged")
    run_starts, _ = layout.runs(block["doc_tokens"].values.to_numpy())
    run_lengths = np.diff(run_starts, append=block["n_tokens"].as_py())
    runs = slice(
        np.searchsorted(run_starts, start, "right") - 1,
        np.searchsorted(run_starts, stop),
    )
    ids = code.decode(
        encoded, block["checkpoints"].values.to_numpy()[runs], run_lengths[runs]
    )
    return ids[start - run_starts[runs.start] : stop - run_starts[runs.start]]


def _unpack_token_ids(chunk: pa.RecordBatch) -> np.ndarray:
    rows = zip(chunk["ids"].to_pylist(), chunk["n_tokens"].to_pylist(), strict=True)
    return np.concatenate(
        [np.frombuffer(ids, f"u{len(ids) // size}") for ids, size in rows]
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_chunks(batch[column]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
