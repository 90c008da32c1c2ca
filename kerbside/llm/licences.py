"""Detect each file's licence from its own notice, falling back to the nearest licence file."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    isnotnull,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from kerbside.llm.licence_matching import UNKNOWN, LicenceMatcher
from kerbside.llm.licence_templates import standard_templates
from kerbside.llm.texts import map_texts
from kerbside.sources.scratch import checkpoint

MIN_SIMILARITY = 0.5
LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([.-](?!(c|h|go|java|js|py|rs|ts)$)[^/]*)?$"
)
_MATCH_SCHEMA = "licences array<string>, similarity double"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    project_column: str = "project",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, project and path with its ``licences``, ``similarity`` and ``origin``.

    The origin is ``own`` if the file contains, anywhere in its text, the wording or declared name
    of a ``(licence, text)`` template. Unmatched terms or declarations are reported as ``UNKNOWN``,
    as is a licence file with no match; neither falls back to a more permissive parent licence. A
    bare reservation of rights counts only if nothing else is found. For other files the origin is
    ``inherited``: they take the licences of all licence files in the project's nearest enclosing
    folder that has any, and ``licence_path`` is the first of those files. If neither case applies,
    these columns are null.

    ``licence`` is a conservative summary: ``UNKNOWN`` if that is listed, otherwise all licences
    joined with AND. ``similarity`` is the minimum cosine similarity among the matches. Null and
    empty texts match nothing, and rows without a project or path inherit nothing. Duplicate rows
    are preserved.

    Matching runs map-side, so only paths and match results are shuffled.
    """
    matcher = LicenceMatcher(
        standard_templates() if templates is None else templates, min_similarity
    )

    def match_licences(texts: pa.Array, licence_file_flags: pa.Array) -> list[tuple]:
        cue_flags = pc.match_substring_regex(
            texts, matcher.cue, ignore_case=True
        ).to_pylist()
        rows = []
        for text, has_cue, is_licence_file in zip(
            texts, cue_flags, licence_file_flags.to_pylist()
        ):
            matches = matcher.find(text.as_py(), is_licence_file) if has_cue else []
            licences = (
                sorted({licence for licence, _ in matches})
                or [UNKNOWN] * is_licence_file
            )
            rows.append(
                (
                    licences,
                    min((cosine for _, cosine in matches if cosine), default=None),
                )
            )
        return rows

    path = col(path_column)
    is_licence_file = coalesce(path.rlike(LICENCE_FILE_PATTERN), lit(False))
    scanned_df = checkpoint(
        files.select(
            col(id_column).alias("id"),
            col(project_column).alias("project"),
            path.alias("path"),
            _parent_folder(path).alias("folder"),
            is_licence_file.alias("is_licence_file"),
            map_texts(
                match_licences, _MATCH_SCHEMA, text_column, is_licence_file
            ).alias("own"),
        )
    )
    # Force a sort-merge join: the folder table grows with the input, but compresses so well that
    # Spark would otherwise broadcast it.
    nearest_df = checkpoint(_nearest_licence_files(scanned_df)).hint("merge")
    has_own_licence = size("own.licences") > 0
    licences = col("held.licences")
    own_match = when(has_own_licence, struct("own.licences", "own.similarity", "path"))
    licence = when(array_contains(licences, UNKNOWN), UNKNOWN)
    return (
        scanned_df.join(nearest_df, ["project", "folder"], "left")
        .withColumn("held", own_match.otherwise(col("above")))
        .select(
            col("id").alias(id_column),
            col("project").alias(project_column),
            col("path").alias(path_column),
            licence.otherwise(array_join(licences, " AND ")).alias("licence"),
            licences.alias("licences"),
            "held.similarity",
            when(has_own_licence, "own")
            .when(isnotnull("above"), "inherited")
            .alias("origin"),
            col("held.path").alias("licence_path"),
        )
    )


def _nearest_licence_files(scanned_df: DataFrame) -> DataFrame:
    """Return, as ``above``, the licences of the nearest licence files in or above each folder.

    Folders are deduplicated first, so the join has one row per (folder, ancestor) pair regardless
    of how many files a project has.
    """
    licences = sort_array(array_distinct(flatten(collect_set("own.licences"))))
    min_aggs = F.min("own.similarity").alias("similarity"), F.min("path").alias("path")
    folder_licences_df = (
        scanned_df.filter("is_licence_file")
        .groupBy("project", col("folder").alias("ancestor"))
        .agg(struct(licences.alias("licences"), *min_aggs).alias("above"))
    )
    segments = F.filter(split("folder", "/"), lambda segment: segment != "")
    ancestors_df = (
        scanned_df.select("project", "folder")
        .distinct()
        .dropna()
        .withColumn("depth", explode(sequence(lit(0), size(segments))))
        .withColumn("ancestor", array_join(F.slice(segments, 1, col("depth")), "/"))
    )
    return (
        ancestors_df.join(folder_licences_df.hint("merge"), ["project", "ancestor"])
        .groupBy("project", "folder")
        .agg(max_by("above", "depth").alias("above"))
    )


def _parent_folder(path: Column) -> Column:
    """Return the parent path without empty or ``.`` segments; the project root is an empty string."""
    segments = split(path, "/")
    parents = F.slice(segments, 1, size(segments) - 1)
    return array_join(F.filter(parents, lambda segment: ~segment.isin("", ".")), "/")
