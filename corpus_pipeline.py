"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. Empty input
produces empty output. See each operator for how it handles null ids and duplicate rows.

Stages that send text to Python workers set ``ARROW_MAX_BATCH_BYTES_CONF`` if the session has not
set it. This does not affect results. The setting is not restored, because the returned DataFrame
is evaluated lazily, after the stage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kerbside.llm import queries
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.line_quality import filter_by_quality
from kerbside.llm.secret_scan import redact_secrets
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.texts import CHUNK_BYTES
from kerbside.sources.frames import read_table
from kerbside.sources.scratch import CheckpointWorkspace

ARROW_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including null and blank texts."""
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster: the one with the lowest id.

    Ties on id and text are broken by the sort order of the other columns serialized as JSON.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept.

    Benchmark items too common to indicate contamination, such as a single common word, are
    ignored with a warning.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. Keeps all rows; null text stays null."""
    _limit_arrow_batch_size(spark)
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment with its token ids.

    A null text produces only the EOS token.
    """
    _limit_arrow_batch_size(spark)
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor costs
    only a task retry. Each checkpoint is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with CheckpointWorkspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return workspace.keep(docs)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the operators' chunk size, unless a limit is already configured.

    Spark's default batches can reach 64 MB. An executor holds several off-heap copies of each, and
    its allocator retains that memory across stages.
    """
    if spark.conf.get(ARROW_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
