"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011): among the pieces that fit, the open sequence takes the one whose demand vector
has the largest dot product with its remaining capacity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.llm.texts import chunk_ranges, release_unused_memory, sanitize_text
from kerbside.llm.vocabularies import (
    TOKEN_TYPE,
    Encoding,
    Vocabulary,
    broadcast_vocabulary,
)

PACKING_POOL_SIZE = 2048
# Tokenization uses roughly 20 times the size of the text in memory.
ENCODE_CHUNK_BYTES = 512 * 1024
_PIECE_FIELDS = {
    "id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "loss_tokens": pa.int64(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "token_ids": pa.binary(),
    "loss_mask": pa.binary(),
}


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    An example is split if it exceeds the limits. If ``max_gap`` is set, it is also split to fill a
    sequence that would otherwise have more than ``max_gap`` padding tokens.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_gap: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.max_gap or 0) < 0
        ):
            raise ValueError("limits must be positive")


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of one example's token ids."""

    example: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def demand(self) -> tuple[int, int]:
        return len(self.ids), np.count_nonzero(self.bears_loss)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix within both limits and the remainder."""
        overflow = np.flatnonzero(self.bears_loss[:max_tokens])[max_loss_tokens:]
        split_at = int(overflow[0]) if len(overflow) else min(max_tokens, len(self.ids))
        return (
            replace(
                self, ids=self.ids[:split_at], bears_loss=self.bears_loss[:split_at]
            ),
            replace(
                self,
                start=self.start + split_at,
                ids=self.ids[split_at:],
                bears_loss=self.bears_loss[split_at:],
            ),
        )


def pack_examples(
    examples: DataFrame,
    parts: Column,
    encoding: Encoding,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Pack examples and return one row per piece, with its ``sequence_id`` and ``offset``.

    ``parts`` is an array of ``(text, loss)``, such as a prompt and its response. An example is its
    parts' tokens followed by the end token, which inherits the last part's loss flag. ``start`` is
    the piece's token offset in the example and ``doc_tokens`` is the example's total token count.
    ``token_ids`` holds little-endian 32-bit ids and ``loss_mask`` one byte per token. Every token
    belongs to exactly one piece.

    Null texts are treated as empty and null flags as false; an example without text is just the end
    token. Duplicate rows and rows with a null id are all packed. Ties are broken by lowest id.

    Each task packs its own partition using a pool of ``PACKING_POOL_SIZE`` pieces, so there is no
    shuffle or skew from a hot source, and each task leaves one partially filled sequence. Rows are
    sorted within partitions first, so task retries produce the same sequences. Sequence ids are
    unique but not consecutive.
    """
    vocabulary = broadcast_vocabulary(examples.sparkSession, encoding.vocabulary_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            e for batch in batches for e in _encode(batch, vocabulary.value, encoding)
        )
        sequences = fill_sequences(encoded, limits)
        indexed_sequences = enumerate(sequences, TaskContext.get().partitionId() << 32)
        while chunk := list(islice(indexed_sequences, 256)):
            columns = zip(
                *(row for pair in chunk for row in _piece_rows(*pair)), strict=True
            )
            yield pa.record_batch(list(columns), schema=pa.schema(_PIECE_FIELDS))

    parts = coalesce(parts.cast("array<struct<text string, loss boolean>>"), array())
    input_df = examples.select(
        col(id_column).cast("long").alias("id"),
        transform(parts, lambda part: sanitize_text(part["text"])).alias("texts"),
        transform(parts, lambda part: coalesce(part["loss"], lit(False))).alias("loss"),
    )
    ddl = ", ".join(
        f"{n} {'long' if t == pa.int64() else 'binary'}"
        for n, t in _PIECE_FIELDS.items()
    )
    pieces_df = input_df.sortWithinPartitions(
        "id", xxhash64("texts", "loss")
    ).mapInArrow(pack_partition, ddl)
    return pieces_df.withColumnRenamed("id", id_column)


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack plain texts with ``pack_examples``, including every token in the loss."""
    parts = array(struct(col(text_column), lit(True)))
    return pack_examples(documents, parts, encoding, limits, id_column)


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ids, loss mask and attention ``segment_starts``.

    Sequences are padded to ``limits.tokens``, except those whose length is a power of two, which
    can be batched without padding.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "token_ids", "loss_mask"))).alias(
            "pieces"
        ),
        F.sum("length").alias("length"),
    )
    padded_length = (
        when(bit_count("length") == 1, col("length"))
        .otherwise(limits.tokens)
        .cast("int")
    )

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(
            f"pieces.{name}", lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(concatenated, padded_length * len(pad_bytes), lit(pad_bytes)).alias(
            name
        )

    return grouped_df.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("segment_starts"),
        concat_and_pad("token_ids", np.array([pad_id], TOKEN_TYPE).tobytes()),
        concat_and_pad("loss_mask", b"\0"),
    )


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack a stream of examples, carrying each pool's last sequence over into the next pool."""
    pieces = (
        piece for example in examples for piece in _split_to_limits(example, limits)
    )
    carryover: list[Piece] = []
    while new_pieces := list(islice(pieces, PACKING_POOL_SIZE)):
        *completed, carryover = _pack_pool(carryover + new_pieces, limits)
        yield from completed
    if carryover:
        yield carryover


def _split_to_limits(piece: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    while len(piece.ids):
        head, piece = piece.cut(limits.tokens, limits.loss_tokens)
        yield head


def _pack_pool(pool: list[Piece], limits: SequenceLimits) -> Iterator[list[Piece]]:
    token_counts, loss_counts = np.array([piece.demand() for piece in pool]).T.copy()
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence = []
        tokens_left = limits.tokens
        loss_left = limits.loss_tokens
        while tokens_left and len(sequence) < limits.segments and pending.any():
            # Every piece uses one segment, so that term of the dot product is constant and omitted.
            scores = token_counts * (tokens_left / limits.tokens**2)
            scores += loss_counts * (loss_left / limits.loss_tokens**2)
            fits = pending & (token_counts <= tokens_left) & (loss_counts <= loss_left)
            if fits.any():
                best = (scores * fits).argmax()
                piece, pending[best] = pool[best], False
            elif (
                limits.max_gap is not None
                and tokens_left > limits.max_gap
                and loss_left
            ):
                best = (scores * pending).argmax()
                piece, pool[best] = pool[best].cut(tokens_left, loss_left)
                token_counts[best], loss_counts[best] = pool[best].demand()
            else:
                break
            sequence.append(piece)
            tokens_used, loss_used = piece.demand()
            tokens_left = tokens_left - tokens_used
            loss_left = loss_left - loss_used
        yield sequence


def _encode(
    batch: pa.RecordBatch, vocabulary: Vocabulary, encoding: Encoding
) -> Iterator[Piece]:
    release_unused_memory()
    example_ids, part_lists, flag_lists = batch.columns
    texts = part_lists.flatten()
    flags = flag_lists.flatten().to_pylist()
    part_offsets = np.r_[0, np.cumsum(pc.list_value_length(part_lists).to_numpy())]
    sizes = np.diff(
        np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())][part_offsets]
    )
    end_token = np.array([encoding.end_id], TOKEN_TYPE)
    for low, high in chunk_ranges(sizes, ENCODE_CHUNK_BYTES):
        base = part_offsets[low]
        token_ids, token_offsets = encoding.ids(
            vocabulary, texts[base : part_offsets[high]]
        )
        encoded = [token_ids[start:stop] for start, stop in pairwise(token_offsets)]
        bounds = pairwise(part_offsets[low : high + 1].tolist())
        for example_id, (start, stop) in zip(
            example_ids[low:high].to_pylist(), bounds, strict=True
        ):
            parts = [*encoded[start - base : stop - base], end_token]
            loss_flags = [*flags[start:stop], stop > start and flags[stop - 1]]
            loss_mask = np.repeat(loss_flags, [len(part) for part in parts])
            yield Piece(example_id, len(loss_mask), 0, np.concatenate(parts), loss_mask)


def _piece_rows(sequence_id: int, sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        metadata = (piece.example, piece.start, *piece.demand(), piece.example_tokens)
        yield (
            *metadata,
            sequence_id,
            offset,
            piece.ids.tobytes(),
            piece.bears_loss.tobytes(),
        )
        offset += len(piece.ids)
