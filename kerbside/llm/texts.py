"""Shared helpers for text operators: row keys and chunked processing of texts in Arrow UDFs."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 1024 * 1024
MAX_ID = 2**63 - 1


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that distinguishes rows even when ids are duplicated or null.

    Rows with the same id and text share a key. Keys sort by id, with null ids last.
    """
    return struct(
        coalesce(col(id_column).cast("long"), lit(MAX_ID)).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def chunk_ranges(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Group rows of the given sizes into ranges of about ``chunk_bytes``, never splitting a row."""
    chunk_ids = (np.cumsum(sizes + 64) - sizes) // chunk_bytes
    return pairwise([*run_starts(chunk_ids).tolist(), len(sizes)])


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to tokenize at once."""
    return (
        slice(*bounds) for bounds in chunk_ranges(pc.binary_length(texts).to_numpy())
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    indices = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    indices += np.arange(len(indices))
    return indices


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the items between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def release_unused_memory() -> None:
    """Release unused memory, which a worker reused across tasks would otherwise retain.

    Also switches Arrow to the system allocator that NumPy uses, so each can reuse memory freed by
    the other.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_texts(
    func: Callable[..., list],
    result_ddl: str,
    text: Column | str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` to chunks of whole texts, returning a column of type ``result_ddl``.

    ``func`` receives Arrow arrays, the sanitized (non-null) texts followed by ``extra_columns``,
    and returns one value per row.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        release_unused_memory()
        parts = [
            pa.array(
                func(texts[rows], *(array[rows] for array in extra_arrays)), arrow_type
            )
            for rows in text_chunks(texts)
        ]
        return pa.concat_arrays(parts or [pa.array([], arrow_type)])

    # Nondeterministic so that filtering on the result doesn't make the optimizer run the UDF twice.
    return arrow_udf(apply, result_type).asNondeterministic()(
        sanitize_text(text), *extra_columns
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded as indices into the distinct words."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``. The words of text ``i`` are ``indices[offsets[i]:offsets[i + 1]]``."""
        split = pc.ascii_split_whitespace(texts)
        flat = split.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(is_word).dictionary_encode()
        offsets = np.r_[0, np.cumsum(is_word)][split.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over each text's words."""
        return np.diff(np.r_[0, np.cumsum(word_values[self.indices])][self.offsets])
