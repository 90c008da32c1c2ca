from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kerbside.sources.frames import read_table, create_small_df
from kerbside.sources.scratch import checkpoint
from tests.llm.corpus import documents, edge_case_rows, generate_text, words

CONTAMINATED_TEXT = " ".join(words(777, 25))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write labelled high-quality (0-39) and low-quality (40-59) documents, plus special cases."""
    rows = [
        (n, f"{generate_text(n, 3 + n % 20)}\n{generate_text(100 + n, n % 3)}")
        for n in range(60)
    ]
    rows[40:] = [(n, text.upper().replace(" ", "!! ")) for n, text in rows[40:]]
    rows += [
        (60, rows[0][1]),
        (61, generate_text(61, 300)),
        (62, generate_text(61, 300) + " More."),
        (63, f"{generate_text(63, 9)} {CONTAMINATED_TEXT}. {generate_text(64, 9)}"),
        # Fake credential for the redaction stage.
        (
            64,
            f"{generate_text(65, 9)} password = madeupforthetest {generate_text(66, 9)}",
        ),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus_df = documents(spark, rows + edge_case_rows()[:-1])
    tables = {
        "documents": corpus_df.withColumn("n_chars", length("text")),
        "labels": create_small_df(
            spark, [(n, int(n < 40)) for n in range(60)], "doc_id long, quality int"
        ),
        "benchmark": create_small_df(
            spark, [(1, CONTAMINATED_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_expected_rows_and_preserves_schema(
    spark, data_dir
):
    docs_df = read_table(spark, data_dir, "documents")
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = checkpoint(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        dropped_rows = (
            input_df.select("doc_id").exceptAll(docs_df.select("doc_id")).collect()
        )
        dropped_ids.append(sorted(row.doc_id or -1 for row in dropped_rows))
    assert dropped_ids == [[-1, *range(40, 60), 901, 902, 903], [60, 62, 905], [63], []]
    redacted = docs_df.filter("doc_id = 64").first()
    assert "password = [REDACTED] " in redacted.text and redacted.n_chars == len(
        redacted.text
    )


def test_run_packs_remaining_documents_and_removes_intermediate_checkpoints(
    spark, data_dir
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_entries = set(os.listdir(checkpoint_dir))
    pieces_df = corpus_pipeline.run(spark, data_dir)
    packed_ids = {row.doc_id for row in pieces_df.select("doc_id").collect()}
    assert packed_ids == {*range(40), 61, 64, 904, 905, 906, None}
    assert (
        len(
            [
                name
                for name in set(os.listdir(checkpoint_dir)) - existing_entries
                if name.startswith("step")
            ]
        )
        <= 3
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []


@pytest.mark.parametrize("own_limit, most_rows", [(None, 21), ("64m", 100)])
def test_arrow_batch_size_defaults_to_one_chunk_unless_set_on_session(
    spark, own_limit, most_rows
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(corpus_pipeline.ARROW_MAX_BATCH_BYTES_CONF, own_limit)
    docs_df = session.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    redacted_df = corpus_pipeline.redact(session, docs_df, "")
    batch_sizes = [
        row.rows
        for row in redacted_df.mapInArrow(count_batch_rows, "rows long").collect()
    ]
    assert (max(batch_sizes), sum(batch_sizes)) == (most_rows, 100)


def test_arrow_batch_limit_does_not_affect_packing_even_for_oversized_text(spark):
    rows = [(n, generate_text(n, 5 + n)) for n in range(50)] + [
        (50, "long text " * 300_000)
    ]

    def pack_with_batch_limit(max_batch_bytes):
        session = spark.newSession()
        session.conf.set(corpus_pipeline.ARROW_MAX_BATCH_BYTES_CONF, max_batch_bytes)
        docs_df = documents(session, rows).coalesce(1)
        return sorted(corpus_pipeline.pack(session, docs_df, "").collect())

    pieces = pack_with_batch_limit("4k")
    assert sum(piece.length for piece in pieces if piece.doc_id == 50) == 600_001
    assert pieces == pack_with_batch_limit("64m")
