"""Find collocations per language: phrases whose words co-occur far more often than by chance.

Frequent phrases are mined level by level using relational operations (Houtsma and Swami,
"Set-Oriented Mining for Association Rules in Relational Databases", 1995). The sorted occurrences
of each n-gram length are checkpointed and counted by group. A semi join keeps the frequent groups,
which are then merge-joined on segment and adjacent position to generate the next length.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    get,
    isnotnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from kerbside.functions.numbers import integer_divide, sum_as_long
from kerbside.llm import occurrences
from kerbside.llm.texts import sanitize_text
from kerbside.sources.frames import union_all
from kerbside.sources.scratch import CheckpointWorkspace, checkpoint

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000
# Bytes of input text per bucket. This bounds the number of groups that a single task counts.
BUCKET_BYTES = 16 * 1024 * 1024
# Salt buckets per top-k stage. Ranking within buckets first avoids skew when many phrases tie.
_HEATS = (256, 1)


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have two to ``max_words`` words and occur at least ``min_count`` times. A candidate
    is dropped if a longer one contains it and has at least ``absorbed_percent`` of its count. The
    ``top`` remaining phrases are reported for each language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(astuple(self)) < 1:
            raise ValueError(
                "a phrase has two words or more, and all settings are positive"
            )


def find_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the top phrases per ``lang``, ranked by ``score``, then ``count``, then byte order.

    ASCII letters are lowercased and texts are split into segments at punctuation and line breaks.
    Phrases never span segments, and overlapping occurrences are all counted. A phrase's score is
    the minimum, over its split points, of ``MAX_SCORE * count**2`` divided by the two parts'
    ``left_count * right_count`` and rounded down. Ties go to the earlier split point.
    ``words_in_lang`` is the language's total word count.

    Null text is treated as empty and a null language as ``UNKNOWN_LANGUAGE``. Duplicate rows are
    each counted, texts are never truncated, and languages without candidates produce no rows.

    Words are compared by bytes and phrases by their parts' codes, never by hash, so counts are
    exact. Hot phrases cause no skew: even one found in a third of all texts is one entry per shard.
    """
    texts = documents.select(
        coalesce(make_valid_utf8(language_column), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    num_buckets = (
        texts.agg(sum_as_long(octet_length("text"))).first()[0] // BUCKET_BYTES + 1
    )
    with CheckpointWorkspace(documents.sparkSession) as workspace:
        words = workspace.store(occurrences.word_occurrences(texts, num_buckets))
        word_totals = workspace.store(
            words.groupBy("lang").agg(F.sum("n_occurrences").alias("words_in_lang"))
        )
        _, *levels = _find_frequent_phrases(words, num_buckets, config, workspace)
        pruned_levels = [
            _drop_subsumed_phrases(*pair, config) for pair in pairwise(levels)
        ]
        scored = workspace.store(
            _score_phrases(union_all([*pruned_levels, levels[-1]]))
        )
        top_phrases = _top_k_per_language(scored, config.top, workspace)
        return checkpoint(
            top_phrases.join(word_totals, "lang").select(
                "lang",
                col("rank").cast("long"),
                "phrase",
                "count",
                "left_count",
                "right_count",
                "words_in_lang",
                "score",
            )
        )


def split_point_score(count: Column, left_count: Column, right_count: Column) -> Column:
    """Score a split point, using decimals as the products overflow 64 bits at counts of about 3M."""
    joint, left, right = (
        n.cast("decimal(19,0)") for n in (count, left_count, right_count)
    )
    return integer_divide(joint * joint * MAX_SCORE, left * right)


def _find_frequent_phrases(
    ngrams: DataFrame,
    num_buckets: int,
    config: CollocationConfig,
    workspace: CheckpointWorkspace,
) -> list[DataFrame]:
    """Return the frequent phrases of each length, from unigrams up, with ``_add_phrase_stats``."""
    levels, group_counts = [], None
    while True:
        group_counts = workspace.store(
            occurrences.count_groups(ngrams, num_buckets, config.min_count),
            replacing=group_counts,
        )
        frequent = group_counts.filter(isnotnull("key"))
        code_bytes = -(-(frequent.agg(F.max("code")).first()[0] or 1).bit_length() // 8)
        levels.append(
            workspace.store(
                _add_phrase_stats(frequent, levels[-1] if levels else None, code_bytes)
            )
        )
        if len(levels) == config.max_words:
            workspace.release(ngrams, group_counts)
            return levels
        next_ngrams = occurrences.extended(
            ngrams, group_counts, num_buckets, code_bytes
        )
        if len(levels) + 1 == config.max_words:
            next_ngrams = next_ngrams.drop("occurrences")
        ngrams = workspace.store(next_ngrams, replacing=ngrams)


def _add_phrase_stats(
    frequent: DataFrame, prev_level: DataFrame | None, code_bytes: int
) -> DataFrame:
    """Return each phrase's ``words``, ``count`` and the left and right counts per split point.

    ``head`` is the code of the phrase without its last word, and ``tail`` without its first.
    """
    code = unhex(lpad(F.hex("code"), 2 * code_bytes, "0")).alias("code")
    if prev_level is None:
        empty = array().cast("array<long>")
        words = array(col("key").cast("string")).alias("words")
        return frequent.select(
            code,
            "lang",
            words,
            "count",
            empty.alias("left_counts"),
            empty.alias("right_counts"),
        )
    half_length = shiftright(length("key"), 1)
    heads = prev_level.select(
        col("code").alias("head"),
        "lang",
        "words",
        array_append("left_counts", col("count")).alias("left_counts"),
    )
    tails = prev_level.select(
        col("code").alias("tail"),
        "lang",
        element_at("words", -1).alias("last_word"),
        array_prepend("right_counts", col("count")).alias("right_counts"),
    )
    return (
        frequent.select(
            code,
            "lang",
            "count",
            substring("key", 1, half_length).alias("head"),
            substring("key", half_length + 1, half_length).alias("tail"),
        )
        .join(tails, ["tail", "lang"])
        .join(heads, ["head", "lang"])
        .withColumn("words", array_append("words", col("last_word")))
        .drop("last_word")
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, next_level: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``absorbed_percent`` of their count.

    Checking the next level is enough: any longer phrase contains one of those and is at most as
    frequent.
    """
    superphrase_counts = (
        next_level.select(explode(array("head", "tail")).alias("code"), "lang", "count")
        .groupBy("code", "lang")
        .agg(F.max("count").alias("held"))
    )
    return phrases.join(superphrase_counts, ["code", "lang"], "left").filter(
        100 * coalesce("held", lit(0)) < config.absorbed_percent * col("count")
    )


def _score_phrases(phrases: DataFrame) -> DataFrame:
    def score_split(left: Column, index: Column) -> Column:
        right = get("right_counts", index)
        return struct(
            split_point_score(col("count"), left, right).alias("score"),
            index.alias("place"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    min_split = array_min(transform("left_counts", score_split)).alias("weakest")
    scored = phrases.select(
        "lang", array_join("words", " ").alias("phrase"), "count", min_split
    )
    return scored.select("lang", "phrase", "count", "weakest.*")


def _top_k_per_language(
    phrases: DataFrame, k: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return the top ``k`` phrases per language.

    Scores are bounded, so a score histogram cheaply gives a cutoff that leaves few phrases to rank.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("score"))
    )
    cutoffs = workspace.store(
        phrases.groupBy("lang", "score")
        .count()
        .withColumn("better", cumulative_count - col("count"))
        .filter(col("better") < k)
        .groupBy("lang")
        .agg(F.min("score").alias("bar"))
    )
    phrases = phrases.join(cutoffs, "lang").filter("score >= bar")
    for num_salts in _HEATS:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(num_salts)))
        rank = row_number().over(window.orderBy(desc("score"), desc("count"), "phrase"))
        phrases = phrases.withColumn("rank", rank).filter(col("rank") <= k)
    return phrases
