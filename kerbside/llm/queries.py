"""Text operators with their production settings, applied to the tables in a data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from kerbside.llm import chat, decontamination, fertility, line_quality, packing
from kerbside.llm.collocations import find_collocations
from kerbside.llm.conversation_repair import repair_conversations
from kerbside.llm.repetition import COUNT_COLUMNS
from kerbside.llm.simhash import SimHashConfig, group_near_duplicates
from kerbside.llm.span_dedup import remove_repeated_spans
from kerbside.llm.token_counts import count_section_tokens
from kerbside.llm.token_files import write_token_files
from kerbside.llm.vocabularies import Encoding, vocabulary_path
from kerbside.operators.joins import join_null_safe
from kerbside.sources.frames import read_table
from kerbside.sources.scratch import new_scratch_path

NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=4, max_distance=4)
# Documents can be split at any token, so padding never exceeds 1% of a sequence.
SEQUENCE_LIMITS = packing.SequenceLimits(
    tokens=2048, segments=256, loss_tokens=2048, max_gap=20
)


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the passages that already occur earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def paragraph_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of each document, using a byte-level vocabulary."""
    documents = read_table(spark, sf_dir, "documents")
    return count_section_tokens(
        documents, vocabulary_path("byte_bpe_50k.tiktoken")
    ).drop("name")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    return pack_for_training(read_table(spark, sf_dir, "documents")).drop(
        "token_ids", "loss_mask"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag the holdout set. Null ids are never held out."""
    documents = read_table(spark, sf_dir, "documents")
    return line_quality.score_quality(documents, quality_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "good_share",
        "n_lines",
        size("bad_lines").alias("n_bad_lines"),
    )


def fertility_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check documents against the base rules and two multilingual vocabularies' fertility bands."""
    paths = [
        vocabulary_path("piece_bpe_32k.model"),
        vocabulary_path("byte_bpe_multi_50k.tiktoken"),
    ]
    metrics = fertility.measure_fertility(read_table(spark, sf_dir, "documents"), paths)
    return fertility.apply_fertility_rules(metrics).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        array_join("broken_bands", ",").alias("broken_bands"),
        get("fertility", 0)["chars_per_token"].alias("chars_per_token"),
        get("fertility", 0)["fallback_share"].alias("fallback_share"),
        get("fertility", 0)["entropy_ratio"].alias("entropy_ratio"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching item classes.

    Each class is labeled with its first item, followed by ``+N`` if it has N more items.
    """

    def format_label(item_class: Column) -> Column:
        n_others = item_class["n_items"] - 1
        return concat_ws("+", item_class["first_item"], when(n_others > 0, n_others))

    documents, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(documents, items).documents.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_classes"),
        array_join(transform("overlaps.item_class", format_label), ",").alias("items"),
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents to token files, then read back each one's position and token id CRC-32."""
    documents = read_table(spark, sf_dir, "documents")
    token_files = write_token_files(
        documents, new_scratch_path(spark, "tokens"), _word_encoding(end_id=2)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return token_files.documents().select("doc_id", "start", "n_tokens", checksum)


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts named as in ``a*a / (l*r)``."""
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "words_in_lang": "n",
    }
    return find_collocations(read_table(spark, sf_dir, "documents")).withColumnsRenamed(
        short_names
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations and hash the result per ``conv_id``, even if no turns remain."""
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    repairs = (
        repair_conversations(turns)
        .withColumn("repaired_sha256", sha2(array_join(lines, "\n"), 256))
        .drop("repaired")
    )
    conv_ids = conversations.select("conv_id").distinct()
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return join_null_safe(conv_ids, repairs, ["conv_id"], "left").fillna(
        dict.fromkeys(repairs.columns[1:], 0) | defaults
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    template = chat.ChatTemplate()
    parsed = chat.format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(col("formatted")),
            "loss": chat.extract_loss_text(template),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "escaped_turns",
        "verified",
    )


def quality_model(spark: SparkSession, sf_dir: str) -> line_quality.QualityModel:
    """Train the quality model on the directory's labels, holding out a third for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return line_quality.train_quality_model(
        read_table(spark, sf_dir, "documents"), labels
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece's token ids and their CRC-32."""
    pieces = packing.pack_documents(
        documents, _word_encoding(end_id=1), SEQUENCE_LIMITS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
        "loss_mask",
    )


def _word_encoding(end_id: int) -> Encoding:
    return Encoding(vocabulary_path("word_bpe_49k.json"), end_id, by_word=True)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
