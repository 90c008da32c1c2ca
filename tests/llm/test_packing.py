from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from kerbside.llm import packing, queries, vocabularies
from kerbside.llm.packing import Encoding, SequenceLimits, Piece
from kerbside.llm.texts import TokenizedTexts
from kerbside.llm.vocabularies import JsonVocabulary, vocabulary_path
from kerbside.llm.word_cache import IdLists, WordCache
from kerbside.sources.frames import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text

WORD_BPE_FILE = "word_bpe_49k.json"


def example(example_id, num_tokens, num_loss_tokens):
    return Piece(
        example_id,
        num_tokens,
        0,
        np.arange(num_tokens),
        np.arange(num_tokens) >= num_tokens - num_loss_tokens,
    )


def test_packing_preserves_token_ids_of_every_document(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 90)
    ] + edge_case_rows()
    pieces = queries.pack_for_training(documents(spark, rows)).collect()
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(WORD_BPE_FILE))
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    for piece in pieces:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert (piece.length, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(piece.token_ids),
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert actual == expected
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
    assert len(sequences) <= 1.01 * actual.total() / 2048 + 2
    assert queries.pack_for_training(documents(spark, [])).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i % 7, generate_text(i, 30)) for i in range(20)]
    forward_df, reversed_df = (
        queries.pack_for_training(documents(spark, r, 1)) for r in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_dot_product_heuristic_balances_loss_tokens_across_sequences():
    examples = [
        example(0, 50, 45),
        example(1, 50, 45),
        example(2, 50, 5),
        example(3, 50, 5),
    ]
    sequences = packing.fill_sequences(
        examples, SequenceLimits(tokens=100, loss_tokens=50)
    )
    assert [[piece.example for piece in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(0, 90)), max_size=40),
    st.builds(SequenceLimits, *[st.integers(1, 40)] * 3, st.none() | st.integers(0, 5)),
)
def test_packing_respects_limits_and_preserves_all_tokens(sizes, limits):
    examples = [example(i, *size) for i, size in enumerate(sizes)]
    sequences = list(packing.fill_sequences(examples, limits))
    for sequence in sequences:
        tokens, loss_tokens = np.sum([piece.demand() for piece in sequence], axis=0)
        assert tokens <= limits.tokens and loss_tokens <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    packed = [
        (p.example, token)
        for sequence in sequences
        for p in sequence
        for token in p.ids
    ]
    assert sorted(packed) == [(e.example, token) for e in examples for token in e.ids]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.tuples(st.integers(1, 64), st.integers(0, 32)), max_size=40),
    st.integers(1, 6),
)
def test_packing_matches_reference_dot_product_packer(sizes, max_segments):
    capacity = (64, max_segments, 32)
    pending = {
        i: (tokens, 1, min(loss, tokens)) for i, (tokens, loss) in enumerate(sizes)
    }
    expected = []
    while pending:
        remaining, sequence = capacity, []
        while scores := {
            example_id: sum(
                Fraction(d * r, c * c) for d, r, c in zip(demand, remaining, capacity)
            )
            for example_id, demand in pending.items()
            if all(d <= r for d, r in zip(demand, remaining))
        }:
            sequence.append(max(scores, key=scores.get))
            remaining = [r - d for r, d in zip(remaining, pending.pop(sequence[-1]))]
        expected.append(sequence)
    examples = [example(i, *size) for i, size in enumerate(sizes)]
    sequences = packing.fill_sequences(examples, SequenceLimits(*capacity))
    assert [[piece.example for piece in sequence] for sequence in sequences] == expected


def test_instruction_data_keeps_loss_mask_and_is_padded_unless_length_is_power_of_two(
    spark,
):
    rows = [(1, "one two", "three"), (2, "one", None), (3, "a b c d e", "f g h i")]
    df = create_small_df(spark, rows, "doc_id long, prompt string, reply string")
    parts = array(
        *(
            struct(col(name).alias("text"), lit(name == "reply"))
            for name in df.columns[1:]
        )
    )
    limits = SequenceLimits(tokens=12, segments=1)
    pieces_df = packing.pack_examples(
        df, parts, Encoding(vocabulary_path(WORD_BPE_FILE), 1), limits
    )
    sequences = packing.assemble_sequences(pieces_df, limits).collect()
    assert sorted((row.length, list(row.loss_mask)) for row in sequences) == [
        (2, [0, 1]),
        (4, [0, 0, 1, 1]),
        (10, [0] * 5 + [1] * 5 + [0] * 2),
    ]
    assert all(len(row.token_ids) == 4 * len(row.loss_mask) for row in sequences)


@pytest.mark.parametrize("slots", [20, 5000])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, slots):
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", slots)
    vocabulary = JsonVocabulary(Path(vocabulary_path(WORD_BPE_FILE)).read_bytes())
    edge_cases = ["<|endoftext|>", "<|ENDOFTEXT|>", "J̌", "a" * 22, "zq" * 11]
    fragments = st.sampled_from([*"abAÉß'sΣİ1.,! \n\t\x00\x01 ́ 漢", *edge_cases])
    alphabetic_texts = st.text(
        st.characters(max_codepoint=0x52F) | st.sampled_from(" .?")
    )

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            st.lists(fragments).map("".join) | alphabetic_texts | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        assert by_word(vocabulary, texts) == [
            ids.tolist() for ids in vocabulary.encode(texts)
        ]

    assert_encodings_match()


def test_per_word_encoding_matches_full_text_encoding_for_each_code_point():
    vocabulary = JsonVocabulary(Path(vocabulary_path(WORD_BPE_FILE)).read_bytes())
    texts = [
        f"{c} {c}. x{c}, {c}{c}x {c}?! x.{c} x'{c}" for c in map(chr, range(0x600))
    ]
    assert by_word(vocabulary, texts) == [
        ids.tolist() for ids in vocabulary.encode(texts)
    ]


def test_rare_words_do_not_evict_frequent_word_from_cache():
    cache = WordCache(slots=16, greatest_id=99)
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return IdLists.of([[len(word)] for word in words.to_pylist()])

    cache.look_up(pa.array(["the"]), encode)
    for chunk in range(50):
        words = ["the", *(f"rare{chunk}x{i}" for i in range(100))]
        assert cache.look_up(pa.array(words), encode).flat().tolist() == list(
            map(len, words)
        )
    assert cache_misses.count("the") == 1


def by_word(vocabulary, texts):
    ids, offsets = vocabulary.encode_words(TokenizedTexts.of(pa.array(texts)))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
