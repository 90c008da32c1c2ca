from __future__ import annotations

import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kerbside.llm import queries
from kerbside.llm.huffman import HuffmanCode, code_lengths
from kerbside.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from kerbside.llm.vocabularies import Encoding, vocabulary_path
from tests.llm.corpus import documents, edge_case_rows, generate_text

WORD_BPE_FILE = "word_bpe_49k.json"
ROWS = [
    (i * 37 % 101 - 20, generate_text(i, i % 9)) for i in range(80)
] + edge_case_rows()
SMALL_LAYOUT = TokenFileLayout(max_bits=10, block_tokens=300, checkpoint_tokens=7)


def reference_token_ids(texts, vocabulary_file=WORD_BPE_FILE):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(vocabulary_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "corpus"
    encoding = Encoding(vocabulary_path(WORD_BPE_FILE), end_id=2, by_word=True)
    write_token_files(
        documents(spark, ROWS, partitions=3), str(path), encoding, SMALL_LAYOUT
    )
    return path


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 1000), max_size=6), st.integers(3, 4)
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts, int), max_bits).tolist()
    nonzero_counts = list(filter(None, counts))
    assert [bool(length) for length in lengths] == [bool(count) for count in counts]
    assert (
        sum(2**-bits for bits in lengths if bits) <= 1
        and max([0, *lengths]) <= max_bits
    )
    assert np.dot(lengths, counts) == min(
        np.dot(candidate_lengths, nonzero_counts)
        for candidate_lengths in product(
            range(1, max_bits + 1), repeat=len(nonzero_counts)
        )
        if sum(2**-bits for bits in candidate_lengths) <= 1
    )


def test_non_binding_length_limit_matches_standard_huffman_code():
    counts = np.random.default_rng(1).integers(1, 10_000, 500)
    heap, total_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        total_bits += merged
    assert code_lengths(counts, 24) @ counts == total_bits
    with pytest.raises(ValueError, match="don't fit"):
        code_lengths(counts, 8)


@pytest.mark.parametrize("kinds, max_bits", [(1, 5), (2, 1), (40, 6), (40, 24)])
def test_token_runs_decode_from_their_bit_offsets(kinds, max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(kinds), max_bits))
    ids = np.random.default_rng(kinds).integers(kinds, size=500)
    encoded, bit_offsets = code.encode(ids, np.array([0, 1, 2, 130, 500]))
    decoded = code.decode(
        encoded, bit_offsets[[140, 0, 1, 5]], np.array([360, 1, 1, 125])
    )
    assert decoded.tolist() == [*ids[140:], *ids[:2], *ids[5:130]]


def test_documents_round_trip_in_doc_id_order(spark, folder):
    token_files = TokenFiles(spark, str(folder))
    actual = sorted(token_files.documents().collect(), key=lambda row: row.start)
    expected = zip(
        [doc_id for doc_id, _ in ROWS], reference_token_ids(text for _, text in ROWS)
    )
    assert sorted(
        ((row.doc_id, unpack_token_ids(row.token_ids)) for row in actual), key=str
    ) == sorted(expected, key=str)
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    *starts, total_tokens = accumulate((row.n_tokens for row in actual), initial=0)
    assert [row.start for row in actual] == starts
    assert (token_files.manifest["documents"], token_files.manifest["tokens"]) == (
        len(ROWS),
        total_tokens,
    )


def test_reference_decoder_reads_documented_file_format(folder):
    entries = sorted(
        (e["bits"], e["token_id"]) for e in pq.read_table(folder / "code").to_pylist()
    )
    codebook, codeword, prev_bits = {}, -1, 0
    for bits, token_id in entries:
        codeword = (codeword + 1) << (bits - prev_bits)
        prev_bits = bits
        codebook[f"{codeword:0{bits}b}"] = token_id
    assert prev_bits == SMALL_LAYOUT.max_bits
    decoded = []
    blocks = pq.read_table(folder / "blocks").to_pylist()
    for block in blocks:
        bitstream = "".join(f"{byte:08b}" for byte in block["coded"])
        checkpoints = iter(block["checkpoints"])
        for num_tokens in block["doc_tokens"]:
            decoded.append([])
            for i in range(num_tokens):
                if i % SMALL_LAYOUT.checkpoint_tokens == 0:
                    pos = next(checkpoints)
                end = next(
                    end
                    for end in range(pos, len(bitstream) + 1)
                    if bitstream[pos:end] in codebook
                )
                decoded[-1].append(codebook[bitstream[pos:end]])
                pos = end
    assert (
        sorted(decoded) == sorted(reference_token_ids(text for _, text in ROWS))
        and len(blocks) > 10
    )
    assert sum(len(block["coded"]) for block in blocks) < sum(map(len, decoded))


def test_read_range_spans_blocks_and_shards(spark, folder):
    token_files = TokenFiles(spark, str(folder))
    sorted_docs = sorted(token_files.documents().select("start", "token_ids").collect())
    all_ids = unpack_token_ids(b"".join(row.token_ids for row in sorted_docs))
    for start, stop in [
        (0, 1),
        (13, 4000),
        (9000, 9003),
        (50, 50),
        (len(all_ids) - 5, 10**9),
    ]:
        parts = sorted(token_files.read_range(start, stop).collect())
        assert (
            unpack_token_ids(b"".join(row.token_ids for row in parts))
            == all_ids[start:stop]
        )


@pytest.mark.parametrize("texts", [[], [None, ""], ["Two  words\n"] * 3], ids=len)
def test_empty_blank_and_duplicate_inputs_round_trip(spark, tmp_path, texts):
    vocabulary_file = "byte_bpe_50k.json"
    docs_df = documents(spark, [(7, text) for text in texts])
    token_files = write_token_files(
        docs_df, str(tmp_path / "new"), Encoding(vocabulary_path(vocabulary_file), 2)
    )
    actual = [
        unpack_token_ids(row.token_ids) for row in token_files.documents().collect()
    ]
    assert actual == reference_token_ids(texts, vocabulary_file)


def test_rejects_existing_incomplete_and_corrupt_directories(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 3))])
    encoding = Encoding(vocabulary_path(WORD_BPE_FILE), 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), encoding)
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path))
    write_token_files(docs_df, str(tmp_path / "new"), encoding)
    # Corrupt the encoded bytes, and delete the .crc files so Hadoop's checksum doesn't fail first.
    for path in (tmp_path / "new" / "blocks").glob("part-*.parquet"):
        blocks = pq.read_table(path)
        rows = [block | {"coded": block["coded"][::-1]} for block in blocks.to_pylist()]
        pq.write_table(pa.Table.from_pylist(rows, blocks.schema), path)
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PythonException, match="damaged"):
        TokenFiles(spark, str(tmp_path / "new")).documents().collect()


def test_stored_token_ids_query_matches_full_text_encoding(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id")
    encoded = reference_token_ids(table["text"].to_pylist())
    starts = accumulate(map(len, encoded), initial=0)
    assert sorted(queries.stored_token_ids(spark, tiny_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(table["doc_id"].to_pylist(), starts, encoded)
    ]
