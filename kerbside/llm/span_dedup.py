"""Deduplicate passages across a corpus by detecting repeated spans of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, make_valid_utf8, struct

from kerbside.llm.texts import map_texts, row_key, text_chunks, sanitize_text
from kerbside.operators.key_filter import KeyBloomFilter
from kerbside.sources.scratch import CheckpointWorkspace, checkpoint

# A line break, or end punctuation with any closing quotes and brackets, plus trailing whitespace.
SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*\s+)""")
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RANGES_SCHEMA = "array<struct<start long, end long>>"


@dataclass(frozen=True)
class SpanConfig:
    """Size thresholds for the spans that start and end at each sentence.

    A span normally has ``sentences`` sentences. It is extended until it has ``min_words``, because
    short spans like "Yes. No. Thanks." repeat by chance. It ends early once it has
    ``enough_words``, so that a duplicated passage of two long sentences is also detected.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 40

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )

    def spans(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        """Yield each span's 128-bit hash (ignoring case and spacing) and code point range."""
        bounds = [0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)]
        sentences = []
        word_offsets = [0]
        char_offsets = [0]
        for start, end in pairwise(bounds):
            if words := text[start:end].lower().split():
                sentences.append(" ".join(words).encode())
                word_offsets.append(word_offsets[-1] + len(words))
                char_offsets.append(end)
        for first, stop in sorted(set(self._sentence_runs(word_offsets))):
            digest = xxhash.xxh3_128_digest(b" ".join(sentences[first:stop]))
            yield digest, char_offsets[first], char_offsets[stop]

    def _sentence_runs(self, word_offsets: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the sentence ranges of the shortest spans that start and end at each sentence."""
        first = 0
        for stop, end in enumerate(word_offsets):
            while first < stop:
                required_words = (
                    self.min_words
                    if stop - first >= self.sentences
                    else self.enough_words
                )
                if end - word_offsets[first] < required_words:
                    break
                yield first, stop
                first += 1
            if first:
                yield first - 1, stop


def remove_repeated_spans(
    documents: DataFrame,
    config: SpanConfig = SpanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and its text with the sentences covered by repeated spans removed.

    The first occurrence of a span is kept: the earliest one in the document with the minimum id.
    ``removed`` lists the code point ranges removed from the original and ``removed_chars`` is their
    total length. No rows are dropped, so a full duplicate is returned with empty text. Null texts
    stay null, and texts too short for a span are unchanged. Rows that share an id are not
    deduplicated against each other; null ids are treated as a single id that sorts last.

    Only whole sentences are removed, so one that only partly overlaps a repeated passage is kept.

    Only hashes are shuffled to find duplicates, and each task pre-aggregates them to one row per
    span, however frequent the span is. A text is shuffled only if it may contain a span to remove.
    """
    key = row_key(id_column, text_column).alias("key")
    with CheckpointWorkspace(documents.sparkSession) as workspace:
        spans = workspace.store(
            _hash_spans(documents.select(key, sanitize_text(text_column)), config)
        )
        candidates = spans.filter("NOT seen_in_chunk")
        repeated_hashes = workspace.store(
            candidates.groupBy(*_HASH_COLUMNS)
            .agg(F.min("key.id").alias("first_id"), F.max("key.id").alias("last_id"))
            .filter("first_id < last_id")
        )
        duplicate_spans = (
            KeyBloomFilter(repeated_hashes, *_HASH_COLUMNS)
            .passing(candidates, *_HASH_COLUMNS)
            .join(repeated_hashes, _HASH_COLUMNS)
            .filter("key.id > first_id")
        )
        covered = checkpoint(
            spans.filter("seen_in_chunk")
            .unionByName(duplicate_spans.select(*spans.columns))
            .groupBy("key")
            .agg(collect_set(struct("start", "end")).alias("covered"))
        )
    keyed = documents.select(
        key, col(id_column).alias("id"), col(text_column).alias("text")
    )
    covered_filter = KeyBloomFilter(covered, "key")
    result_schema = f"text string, removed {_RANGES_SCHEMA}, removed_chars long"
    deduplicated = (
        covered_filter.passing(keyed, "key")
        .join(covered, "key", "left")
        .withColumn(
            "cut", map_texts(_remove_spans_batch, result_schema, "text", col("covered"))
        )
        .selectExpr(
            "id", "nvl2(text, cut.text, null)", "cut.removed", "cut.removed_chars"
        )
    )
    unchanged = covered_filter.failing(keyed, "key").select(
        "id", make_valid_utf8("text"), array().cast(_RANGES_SCHEMA), lit(0)
    )
    return deduplicated.union(unchanged).toDF(
        id_column, text_column, "removed", "removed_chars"
    )


def _hash_spans(keyed_texts: DataFrame, config: SpanConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            for rows in text_chunks(texts):
                digests, span_fields, first_ids = [], [], {}
                ids = keys[rows].field("id").to_pylist()
                chunk = texts[rows].to_pylist()
                for row in sorted(range(len(ids)), key=ids.__getitem__):
                    seen, doc_id = set(), ids[row]
                    for digest, start, end in config.spans(chunk[row]):
                        is_duplicate = (
                            first_ids.setdefault(digest, doc_id) < doc_id
                            or digest in seen
                        )
                        digests.append(digest)
                        span_fields += row, start, end, is_duplicate
                        seen.add(digest)
                high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                row, start, end, is_duplicate = (
                    np.array(span_fields, np.int32).reshape(-1, 4).T
                )
                yield pa.record_batch(
                    [
                        keys[rows].take(row),
                        high,
                        low,
                        start,
                        end,
                        is_duplicate.astype(bool),
                    ],
                    names=["key", *_HASH_COLUMNS, "start", "end", "seen_in_chunk"],
                )

    return keyed_texts.mapInArrow(
        hash_batches,
        "key struct<id long, text_hash long>, hash_high long, hash_low long,"
        " start int, end int, seen_in_chunk boolean",
    )


def _remove_spans_batch(texts: pa.Array, covered: pa.Array) -> list[tuple]:
    return [
        _remove_spans(
            text, sorted((span["start"], span["end"]) for span in spans or ())
        )
        for text, spans in zip(texts.to_pylist(), covered.to_pylist(), strict=True)
    ]


def _remove_spans(
    text: str, covered: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]], int]:
    merged: list[tuple[int, int]] = []
    for start, end in covered:
        if merged and start <= merged[-1][1]:
            start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end))
    kept_parts, removed, position = [], [], 0
    for start, end in merged:
        # Keep the line break when removing the end of a line, so that two lines don't merge.
        if start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n":
            end -= 1
        kept_parts.append(text[position:start])
        removed.append((start, end))
        position = end
    return (
        "".join([*kept_parts, text[position:]]),
        removed,
        sum(end - start for start, end in removed),
    )
