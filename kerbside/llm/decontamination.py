"""Detect benchmark contamination in training documents, tolerating token substitutions.

A spaced seed hashes the tokens at a mask's 1 positions and skips those at its 0 positions. A small
set of masks guarantees that two windows with few substitutions share a seed, while keeping each
seed selective (Burkhardt and Kärkkäinen, "Better Filtering with Gapped q-Grams",
2003). Only candidate windows around a shared seed are verified: two windows match if they are equal
after masking the same few positions in both. The search uses only built-in Spark functions.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.texts import row_key, unique_column_name, sanitize_text
from kerbside.operators.key_filter import KeyBloomFilter
from kerbside.sources.scratch import CheckpointWorkspace, checkpoint

# A token is a run of letters and digits, or a single character in scripts written without spaces.
_CJK_RANGES = r"぀-ヿ一-鿿"
TOKEN_PATTERN = rf"[a-z0-9\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
_MAX_ITEMS_IN_WARNING = 20


def _mask_positions(mask: str, start: Column | int) -> list:
    return [start + offset for offset, bit in enumerate(mask) if bit == "1"]


def _mask_placements(masks: Sequence[str], size: int) -> list[tuple[str, int]]:
    return [(mask, shift) for mask in masks for shift in range(size - len(mask) + 1)]


class CommonItemsWarning(UserWarning):
    """Some benchmark items occur in too many documents to be evidence of contamination."""


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for approximate matching between documents and benchmark items.

    An overlap matches ``window`` consecutive tokens of an item, or the whole item if it is shorter.
    A full window allows up to ``substitutions`` replaced tokens; shorter windows allow
    proportionally fewer, rounded down. Masks that could miss a full-window overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window < 64:
            raise ValueError(
                "a window has under 64 tokens, and more than its substitutions"
            )
        if uncovered := self._fatal_changes(self.window):
            raise ValueError(f"no mask survives substitutions at {uncovered[0]}")

    def allowed(self, size: int) -> int:
        return self.substitutions * size // self.window

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return ``masks``, or a contiguous mask if they could miss an overlap of this size.

        The fallback spans the longest run of tokens guaranteed to contain no substitution.
        """
        contiguous_mask = "1" * (size // (self.allowed(size) + 1))
        return (contiguous_mask,) if self._fatal_changes(size) else self.masks

    def _fatal_changes(self, size: int) -> list[tuple[int, ...]]:
        placements = [
            set(_mask_positions(mask, shift))
            for mask, shift in _mask_placements(self.masks, size)
        ]
        return [
            substituted
            for substituted in combinations(range(size), self.allowed(size))
            if all(placement.intersection(substituted) for placement in placements)
        ]


@dataclass(frozen=True)
class EvidenceThresholds:
    """Limits on how many distinct texts can contain a passage that still counts as contamination.

    For a single token, the limit is ``word_share`` of the row count. That fraction grows
    geometrically with passage length, reaching 1 for a full window. The limit is never below
    ``min_texts``.
    """

    word_share: float = 0.001
    min_texts: int = 20

    def most_texts(self, size: Column, window: int, row_count: Column) -> Column:
        max_fraction = F.pow(lit(self.word_share), (window - size) / max(window - 1, 1))
        return greatest(max_fraction * row_count, lit(self.min_texts))


class OverlapResult(NamedTuple):
    """Result of ``find_overlaps``. A document overlaps an item if they share an ``item_class``."""

    documents: DataFrame
    members: DataFrame


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> OverlapResult:
    """Return each row's id, ``contaminated`` flag and ``overlaps``, plus the items in each class.

    Items that share a passage form one ``item_class``: a struct of ``first_item``, ``n_items`` and
    a ``digest`` of the item ids. An instruction prefix shared by thousands of items therefore
    produces just one entry per document that contains it. Each entry also holds the ``first_token``
    and ``end_token`` of the document's matching windows, and their minimum ``substitutions``.

    Matching ignores case and punctuation, and tokens past a document boundary count as
    substitutions. Null and empty texts on either side never match. Duplicate rows each get the same
    result, and null ids are treated like any other id.

    The documents are tokenized once and never shuffled, regardless of the benchmark's size.
    """
    items = benchmark.select(
        col(item_column).alias("item_id"), _tokenize(item_text_column)
    )
    with CheckpointWorkspace(documents.sparkSession) as workspace:
        matches, members = _search(
            documents, id_column, text_column, items, config, workspace
        )
        overlap_struct = struct(
            "item_class", "first_token", "end_token", "substitutions"
        )
        overlaps_by_key = checkpoint(
            matches.groupBy("key").agg(
                sort_array(collect_list(overlap_struct)).alias("overlaps")
            )
        )
        members = checkpoint(members)
    document_keys = documents.select(
        row_key(id_column, text_column).alias("key"), col(id_column).alias("id")
    )
    report = document_keys.join(overlaps_by_key, "key", "left").select(
        col("id").alias(id_column),
        isnotnull("overlaps").alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )
    return OverlapResult(report, members)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    evidence: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Return the rows that overlap no benchmark item, unchanged.

    Nulls, empty texts and duplicate rows are handled as in ``find_overlaps``.

    An item such as "the" would remove the entire corpus, so items that exceed the ``evidence``
    thresholds drop no rows and are reported in a ``CommonItemsWarning``. Pass
    ``EvidenceThresholds(word_share=1)`` to accept every item.
    """
    items = benchmark.select(
        col(item_column).alias("item_id"), _tokenize(item_text_column)
    )
    key_column = unique_column_name(documents, "key")
    passage_columns = ["item_class", "size"]
    with CheckpointWorkspace(documents.sparkSession) as workspace:
        matches, members = _search(
            documents, id_column, text_column, items, config, workspace
        )
        matches = workspace.store(matches)
        max_texts = evidence.most_texts(
            col("size"), config.window, lit(documents.count())
        )
        text_counts = matches.groupBy(*passage_columns).agg(
            count_distinct("key.text_hash").alias("texts")
        )
        common_passages = workspace.store(text_counts.filter(col("texts") > max_texts))
        if not common_passages.isEmpty():
            _warn_common_items(members.join(common_passages, "item_class"))
        drop_keys = matches.join(common_passages, passage_columns, "left_anti").select(
            col("key").alias(key_column)
        )
        drop_keys = checkpoint(drop_keys.distinct())
    keyed_df = documents.withColumn(key_column, row_key(id_column, text_column))
    bloom_filter = KeyBloomFilter(drop_keys, key_column)
    false_positives = bloom_filter.passing(keyed_df, key_column).join(
        drop_keys, key_column, "left_anti"
    )
    return (
        bloom_filter.failing(keyed_df, key_column)
        .drop(key_column)
        .union(false_positives.drop(key_column))
    )


def _warn_common_items(items: DataFrame) -> None:
    item_counts = items.groupBy("item_id").agg(F.max("texts").alias("texts"))
    top_items = item_counts.orderBy(desc("texts"), "item_id").take(
        _MAX_ITEMS_IN_WARNING
    )
    summary = ", ".join(
        f"{item_id} (in {n_texts} texts)" for item_id, n_texts in top_items
    )
    message = f"{item_counts.count()} benchmark items are too common to drop documents for: {summary}"
    warnings.warn(message, CommonItemsWarning, stacklevel=3)


def _search(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    items: DataFrame,
    config: OverlapConfig,
    workspace: CheckpointWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Return matches per document ``key``, ``item_class`` and ``size``, and each class's items."""
    item_windows = workspace.store(_item_windows(items, config))
    sizes = sorted(
        row.size for row in item_windows.select("size").distinct().collect()
    ) or [1]
    item_seeds = workspace.store(_window_seeds(item_windows, sizes, config))
    tokenized = documents.select(
        row_key(id_column, text_column).alias("key"), _tokenize(text_column)
    )
    document_windows = workspace.store(
        _windows_around_hits(
            tokenized, KeyBloomFilter(item_seeds, "seed"), sizes, config
        )
    )
    document_seeds = workspace.store(_window_seeds(document_windows, sizes, config))

    def mask_candidates(seeds: DataFrame, other_seeds: DataFrame) -> DataFrame:
        candidates = seeds.join(
            other_seeds.select("seed", "size").distinct(), ["seed", "size"], "left_semi"
        )
        return _mask_windows(candidates, sizes, config)

    item_forms = workspace.store(
        mask_candidates(item_seeds, document_seeds)
        .join(item_windows.drop("size"), "window")
        .select("form", bit_count("blanks").alias("substitutions"), "item_id")
        .distinct()
    )
    item_classes = workspace.store(
        item_forms.groupBy("form", "substitutions").agg(_item_class())
    )
    verified_windows = (
        KeyBloomFilter(item_classes, "form")
        .passing(mask_candidates(document_seeds, item_seeds), "form")
        .join(item_classes, "form")
        .groupBy("window", "item_class")
        .agg(F.min("substitutions").alias("substitutions"))
    )
    matches = (
        document_windows.join(verified_windows, "window")
        .groupBy("key", "item_class", "size")
        .agg(
            F.min("first_token").alias("first_token"),
            F.max("end_token").alias("end_token"),
            F.min("substitutions").alias("substitutions"),
        )
    )
    return (
        matches,
        item_forms.join(item_classes, "form")
        .select("item_class", "item_id")
        .distinct(),
    )


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(
        lower(sanitize_text(text_column)), lit(TOKEN_PATTERN), 0
    ).alias("tokens")


def _item_windows(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's distinct windows as space-joined tokens, with their ``size``."""
    n_tokens, size = F.size("tokens"), col("size")
    return (
        items.withColumn("size", least(n_tokens, lit(config.window)))
        .withColumn(
            "start", explode(when(size > 0, sequence(lit(1), n_tokens - size + 1)))
        )
        .select("item_id", "size", _window_at(col("start")))
        .distinct()
    )


def _window_at(start: Column) -> Column:
    return concat_ws(" ", F.slice("tokens", start, col("size"))).alias("window")


def _window_seeds(
    windows: DataFrame, sizes: Sequence[int], config: OverlapConfig
) -> DataFrame:
    """Return one row per ``seed`` of each distinct window."""
    seeds_by_size = {
        size: array(
            *(
                _seed_hash(*placement)
                for placement in _mask_placements(config.masks_for(size), size)
            )
        )
        for size in sizes
    }
    return _deduplicate_windows(windows).select(
        "window", "size", explode(_lookup_by_size(seeds_by_size)).alias("seed")
    )


def _windows_around_hits(
    tokenized: DataFrame,
    seed_filter: KeyBloomFilter,
    sizes: Sequence[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return the document windows with a seed that passes the Bloom filter, and their token ranges.

    The explode yields one row per mask and position, but those rows exist only within generated
    code, so the token array is not copied for each. Both ends of the text are padded with empty
    tokens.
    """
    masks = sorted({mask for size in sizes for mask in config.masks_for(size)})
    # For each mask, the [window size, offset in window] of every placement that uses it.
    placements_by_mask = [
        [
            [size, shift]
            for size in sizes
            for placed_mask, shift in _mask_placements(config.masks_for(size), size)
            if placed_mask == mask
        ]
        for mask in masks
    ]
    pad_size = config.window
    position = col("position")
    padding = array_repeat(lit(""), pad_size)
    n_tokens = F.size("tokens") - 2 * pad_size
    seeds = (
        tokenized.withColumn("tokens", concat(padding, "tokens", padding))
        .withColumn(
            "position", explode(when(n_tokens > 0, sequence(lit(0), n_tokens - 1)))
        )
        .select(
            "*", posexplode(array(*(_seed_hash(m, position + pad_size) for m in masks)))
        )
    )
    start = position - col("holder")[1]
    return (
        seed_filter.passing(seeds, "col")
        .withColumn("holder", explode(get(lit(placements_by_mask), col("pos"))))
        .withColumn("size", col("holder")[0])
        .select(
            "key",
            "size",
            _window_at(start + pad_size + 1),
            greatest(start, lit(0)).alias("first_token"),
            least(start + col("size"), n_tokens).alias("end_token"),
        )
        .distinct()
    )


def _mask_windows(
    windows: DataFrame, sizes: Sequence[int], config: OverlapConfig
) -> DataFrame:
    """Return each distinct window's masked ``form`` for every allowed ``blanks`` bitmask."""

    def blank_bitmasks(size: int) -> Column:
        blank_counts = range(config.allowed(size) + 1)
        bitmasks = (
            sum(1 << i for i in c)
            for n in blank_counts
            for c in combinations(range(size), n)
        )
        return expr(f"array({', '.join(f'{bits}L' for bits in bitmasks)})")

    masked_tokens = (
        when(getbit("blanks", lit(i)) == 1, "").otherwise(get("tokens", i))
        for i in range(max(sizes))
    )
    return (
        _deduplicate_windows(windows)
        .withColumn(
            "blanks",
            explode(_lookup_by_size({size: blank_bitmasks(size) for size in sizes})),
        )
        .select("window", "blanks", concat_ws(" ", *masked_tokens).alias("form"))
    )


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the distinct windows with their ``tokens``.

    Each window later explodes into many rows, so even a small input is explicitly repartitioned.
    """
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_windows = (
        windows.select("window", "size")
        .distinct()
        .repartition(num_partitions, "window")
    )
    return distinct_windows.withColumn("tokens", split("window", " "))


def _item_class() -> Column:
    return struct(
        F.min("item_id").alias("first_item"),
        count("*").alias("n_items"),
        bit_xor(xxhash64("item_id")).alias("digest"),
    ).alias("item_class")


def _lookup_by_size(values: dict[int, Column]) -> Column:
    return coalesce(
        *(when(col("size") == size, value) for size, value in values.items())
    )


def _seed_hash(mask: str, start: Column | int) -> Column:
    return xxhash64(
        lit(mask), *(get("tokens", i) for i in _mask_positions(mask, start))
    )
