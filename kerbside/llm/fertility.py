"""Filter out documents whose fertility metrics under pretrained tokenizers are outliers.

These vocabularies were trained on ordinary text. Garbage splits into many short tokens or triggers
byte fallback, while spam repeats a few tokens. Typical values depend on language and script, so the
tolerance bands are estimated from the corpus for each combination.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from kerbside.llm.repetition import COUNT_COLUMNS, text_counts
from kerbside.llm.texts import TokenizedTexts, code_points, map_texts
from kerbside.llm.vocabularies import broadcast_vocabulary
from kerbside.sources.scratch import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Entropy is normalised by the maximum possible for the token count, capped at this many bits.
MAX_ENTROPY_BITS = 8
# Metrics are rounded to bins of this width, which bounds the number of histogram rows.
HISTOGRAM_BIN_WIDTH = 0.002
# Prior weight, in documents, for shrinking a language's statistics towards its script's.
SCRIPT_WEIGHT = 20
# Word count at which sampling noise doubles a metric's variance.
NOISY_WORDS = 100
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class ToleranceBand:
    """The accepted range of a metric around its group's median.

    The tolerance is ``deviations`` times the group's spread, and at least ``margin``.
    """

    measure: str
    margin: float
    deviations: float = 4.0
    rejects_low: bool = True
    rejects_high: bool = True


BANDS = (
    ToleranceBand("chars_per_token", margin=0.3),
    ToleranceBand("fallback_share", margin=0.1, rejects_low=False),
    ToleranceBand("entropy_ratio", margin=0.15, rejects_high=False),
)


def measure_fertility(
    documents: DataFrame,
    vocabulary_files: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = "lang",
) -> DataFrame:
    """Return each row's id, ``language``, dominant ``script``, text counts and ``fertility``.

    ``fertility`` has one entry per vocabulary (a ``.model`` or ``.tiktoken`` file). Words are
    encoded individually, so whitespace adds no tokens. A text that is null or has no words gets zero
    counts and no entries, and a text without letters gets an empty script.
    """
    spark = documents.sparkSession
    broadcasts = [
        broadcast_vocabulary(spark, path, ".model", ".tiktoken")
        for path in vocabulary_files
    ]
    script_names, script_lookup = _script_table()

    def measure_batch(texts: pa.Array) -> list[tuple]:
        words, texts = TokenizedTexts.of(texts), texts.to_pylist()
        counts = text_counts(texts, words)
        char_counts = counts[:, COUNT_COLUMNS.index("word_chars")]
        fertility = [
            _compute_fertility(vocabulary.value, words, char_counts)
            for vocabulary in broadcasts
        ]
        return [
            (
                script_names[_dominant_script(text, script_lookup)],
                *row_counts,
                [f[i] for f in fertility if row_counts[0]],
            )
            for i, (text, row_counts) in enumerate(
                zip(texts, counts.tolist(), strict=True)
            )
        ]

    result_schema = (
        f"script string, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, fertility array<struct<"
        "tokens long, chars_per_token double, fallback_share double, entropy_ratio double>>"
    )
    language = col(language_column) if language_column else lit(None)
    metrics_df = documents.select(
        col(id_column).alias("id"),
        language.cast("string").alias("language"),
        map_texts(measure_batch, result_schema, text_column).alias("measured"),
    )
    return metrics_df.select(col("id").alias(id_column), "language", "measured.*")


def compute_baseline_stats(
    metrics_df: DataFrame, bands: Sequence[ToleranceBand] = BANDS
) -> DataFrame:
    """Return the median and robust spread of each metric per script, language and vocabulary.

    Statistics come from exact histograms of all documents that pass the base rules. A language's
    estimates are shrunk towards its script's, more strongly for rarer languages. Rows with a missing
    language form their own group.
    """
    binned_values = (
        metrics_df.filter(~_fails_base_rules())
        .select("script", _language_key().alias("language"), posexplode("fertility"))
        .select("script", "language", col("pos").alias("vocabulary"), "col.*")
        .unpivot(
            ["script", "language", "vocabulary"],
            [b.measure for b in bands],
            "measure",
            "value",
        )
        .withColumn(
            "value", F.round(col("value") / HISTOGRAM_BIN_WIDTH) * HISTOGRAM_BIN_WIDTH
        )
    )
    group_columns = ["script", "vocabulary", "measure"]
    histogram = binned_values.groupBy(*group_columns, "language", "value").count()
    # Also roll each count up to the script level, which is marked by a null language.
    histogram = histogram.withColumn("language", explode(array("language", lit(None))))
    quartiles = histogram.groupBy(*group_columns, "language").agg(
        percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
        F.sum("count").alias("documents"),
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))

    def shrink_to_script(stat: Column) -> Column:
        script_stat = F.max(when(isnull("language"), stat)).over(
            Window.partitionBy(*group_columns)
        )
        n_documents = col("documents")
        return (n_documents * stat + SCRIPT_WEIGHT * script_stat) / (
            n_documents + SCRIPT_WEIGHT
        )

    return quartiles.select(
        *group_columns,
        "language",
        "documents",
        shrink_to_script(median).alias("median"),
        shrink_to_script((q3 - q1) / _NORMAL_IQR).alias("spread"),
    ).filter(isnotnull("language"))


def apply_fertility_rules(
    metrics_df: DataFrame, bands: Sequence[ToleranceBand] = BANDS
) -> DataFrame:
    """Add ``base_failed``, ``broken_bands`` and ``kept`` columns to the fertility metrics.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` of its words are in repeats, so null and empty texts always fail. Bands
    are inclusive and widen for short texts. Duplicate rows are counted individually. Only the small
    metric rows are checkpointed and joined.
    """
    metrics_df = checkpoint(metrics_df)
    baselines = checkpoint(
        compute_baseline_stats(metrics_df, bands)
        .groupBy(struct("script", "language").alias("group"))
        .agg(
            collect_list(struct("vocabulary", "measure", "median", "spread")).alias(
                "usual"
            )
        )
    )
    noise_factor = sqrt(1 + NOISY_WORDS / greatest("n_words", lit(1)))

    def violates_band(baseline: Column) -> Column:
        is_violated = lit(False)
        for band in bands:
            deviation = (
                get("fertility", baseline["vocabulary"])[band.measure]
                - baseline["median"]
            )
            tolerance = (
                greatest(band.deviations * baseline["spread"], lit(band.margin))
                * noise_factor
            )
            is_outlier = ((deviation < -tolerance) & band.rejects_low) | (
                (deviation > tolerance) & band.rejects_high
            )
            is_violated |= (baseline["measure"] == band.measure) & is_outlier
        return is_violated

    violations = transform(
        F.filter("usual", violates_band), lambda baseline: baseline["measure"]
    )
    return (
        metrics_df.withColumn(
            "group", struct("script", _language_key().alias("language"))
        )
        .join(baselines, "group", "left")
        .select(
            *metrics_df.columns,
            _fails_base_rules().alias("base_failed"),
            sort_array(array_distinct(coalesce(violations, array()))).alias(
                "broken_bands"
            ),
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_bands") == 0))
    )


def _language_key() -> Column:
    return coalesce("language", lit(""))


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_fertility(
    vocabulary, words: TokenizedTexts, char_counts: np.ndarray
) -> list[tuple | None]:
    ids, offsets = vocabulary.encode_words(words)
    rows = []
    for (start, end), n_chars in zip(
        pairwise(offsets.tolist()), char_counts.tolist(), strict=True
    ):
        n_tokens = max(end - start, 1)
        unique_ids, counts = np.unique(ids[start:end], return_counts=True)
        entropy = np.log2(n_tokens) - counts @ np.log2(counts) / n_tokens
        max_entropy = min(np.log2(max(n_tokens, 2)), MAX_ENTROPY_BITS)
        fallback_share = counts[vocabulary.is_fallback[unique_ids]].sum() / n_tokens
        rows.append(
            (end - start, n_chars / n_tokens, fallback_share, entropy / max_entropy)
        )
    return rows


def _script_table() -> tuple[list[str], np.ndarray]:
    """Return the script names and a lookup table from code point to script index.

    A letter's script is taken from the first word of its Unicode name.
    """
    name_prefixes = [
        unicodedata.name(character, "").partition(" ")[0] if character.isalpha() else ""
        for character in map(chr, range(2**16))
    ]
    script_names, script_lookup = np.unique(name_prefixes, return_inverse=True)
    return script_names.tolist(), script_lookup.astype(np.uint16)


def _dominant_script(text: str, script_lookup: np.ndarray) -> int:
    letter_counts = np.bincount(
        script_lookup.take(code_points(text), mode="clip"), minlength=1
    )
    letter_counts[0] = 0
    return letter_counts.argmax()
