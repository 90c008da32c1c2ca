"""Count the tokens in each field or section of a document, as the model will see them.

Encoding sections separately produces different tokens from encoding the whole document, so each
document is encoded once and its tokens are attributed to sections by character offset.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct

from kerbside.llm.texts import map_texts, sanitize_text
from kerbside.llm.vocabularies import broadcast_vocabulary

ATTRIBUTION_RULES = ("first", "majority", "fractional")
LINE_BREAKS = re.compile(r"\n+")
_COUNTS_SCHEMA = (
    "array<struct<section int, name string, start long, end long,"
    " tokens double, crossing_tokens long, doc_tokens long>>"
)

Section = tuple[str | None, int, int]


def count_section_tokens(
    documents: DataFrame,
    vocabulary_file: str,
    sections: Column | re.Pattern = LINE_BREAKS,
    rule: str = "majority",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document section, with the number of ``tokens`` attributed to it.

    ``sections`` is either a regex whose matches each end a section, or an array column of ``(name,
    start, end)`` in code points. ``rule`` attributes a token that crosses a boundary: ``first`` to
    the section of its first character, ``majority`` to the section with most of its characters (the
    earlier on a tie), and ``fractional`` proportionally. ``crossing_tokens`` counts the
    boundary-crossing tokens that overlap the section.

    Sections are numbered from 0 by start offset. A section that overlaps an earlier one starts
    where that one ends, out-of-range sections are clipped, and those with a null bound are ignored.
    Text outside all sections gets rows with a null ``section``, so a document's rows always sum to
    ``doc_tokens``. A null or empty text yields zero counts. Duplicate rows and null ids are counted
    like any others. Each document is processed within one task, with no shuffle.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, vocabulary_file, ".json", ".tiktoken"
    )
    pattern = sections if isinstance(sections, re.Pattern) else None

    def count_batch(
        texts: pa.Array, section_arrays: pa.Array | None = None
    ) -> list[list[tuple]]:
        texts = texts.to_pylist()
        if pattern:
            section_lists = [_split_sections(text, pattern) for text in texts]
        else:
            section_lists = [
                [tuple(s.values()) for s in row or () if s]
                for row in section_arrays.to_pylist()
            ]
        return [
            _count_document_tokens(
                vocabulary.value.token_spans(text),
                _fill_section_gaps(doc_sections, len(text)),
                rule,
            )
            for text, doc_sections in zip(texts, section_lists, strict=True)
        ]

    counts = map_texts(
        count_batch, _COUNTS_SCHEMA, text_column, *([] if pattern else [sections])
    )
    counts_df = documents.select(col(id_column).alias("id"), counts.alias("counts"))
    return counts_df.select(col("id").alias(id_column), inline("counts"))


def count_field_tokens(
    records: DataFrame,
    vocabulary_file: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
    id_column: str = "doc_id",
) -> DataFrame:
    """Concatenate ``fields`` into one text and count tokens per field, treating nulls as empty.

    Separators belong to no field, so their tokens measure the formatting overhead. See
    ``count_section_tokens`` for the attribution rules.
    """
    texts = [sanitize_text(field) for field in fields]
    start, sections = lit(0), []
    for name, text in zip(fields, texts, strict=True):
        end = start + F.length(text)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    concatenated = records.select(
        col(id_column).alias("id"),
        concat_ws(separator, *texts).alias("text"),
        array(*sections).alias("fields"),
    )
    counts = count_section_tokens(
        concatenated, vocabulary_file, col("fields"), rule, "id"
    )
    return counts.withColumnRenamed("id", id_column)


def _split_sections(text: str, pattern: re.Pattern) -> list[Section]:
    bounds = [0, *(match.end() for match in pattern.finditer(text)), len(text)]
    return [(None, start, end) for start, end in pairwise(bounds) if end > start]


def _fill_section_gaps(
    sections: list[Section], length: int
) -> list[tuple[int | None, str | None, int, int]]:
    """Return the numbered sections and their gaps as disjoint intervals that cover the text."""
    intervals, position = [], 0
    valid_sections = sorted(
        (s for s in sections if None not in s[1:]), key=lambda s: s[1:]
    )
    for index, (name, start, end) in enumerate(valid_sections):
        start = min(max(start, position), length)
        if start > position:
            intervals.append((None, None, position, start))
        position = min(max(end, start), length)
        intervals.append((index, name, start, position))
    if position < length or not intervals:
        intervals.append((None, None, position, length))
    return intervals


def _count_document_tokens(
    spans: tuple[np.ndarray, np.ndarray], intervals: list[tuple], rule: str
) -> list:
    """Count tokens per interval by joining the sorted token spans to the sorted intervals.

    Only tokens that cross a boundary overlap more than one interval.
    """
    starts, ends = spans
    bounds = np.array([0, *(end for *_, end in intervals)])
    first_interval = np.searchsorted(bounds[1:-1], starts, "right")
    is_crossing = ends > bounds[first_interval + 1]
    token_counts = np.bincount(
        first_interval[~is_crossing], minlength=len(intervals)
    ).astype(float)
    crossing_counts = np.zeros(len(intervals), np.int64)
    for start, end, interval in zip(
        starts[is_crossing], ends[is_crossing], first_interval[is_crossing], strict=True
    ):
        spanned = slice(interval, np.searchsorted(bounds[:-1], end))
        overlaps = np.minimum(bounds[1:][spanned], end) - np.maximum(
            bounds[spanned], start
        )
        crossing_counts[spanned] += overlaps > 0
        if rule == "fractional" and overlaps.any():
            token_counts[spanned] += overlaps / overlaps.sum()
        else:
            token_counts[
                interval + (overlaps.argmax() if rule == "majority" else 0)
            ] += 1
    counts = zip(
        intervals, token_counts.tolist(), crossing_counts.tolist(), strict=True
    )
    return [
        (*interval, n_tokens, n_crossing, len(starts))
        for interval, n_tokens, n_crossing in counts
    ]
