from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from kerbside.llm import golay, simhash
from kerbside.llm.components import connected_components
from kerbside.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from kerbside.operators import key_filter
from kerbside.sources.frames import create_small_df
from kerbside.sources.scratch import CheckpointWorkspace
from tests.builders import to_multiset
from tests.llm.corpus import documents, edge_case_rows, generate_text


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_groups(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component, comparing all pairs."""
    fingerprints = np.array(fingerprints)
    is_near = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    groups = np.arange(len(fingerprints))
    while (
        (next_groups := np.where(is_near, groups, len(fingerprints)).min(axis=1))
        != groups
    ).any():
        groups = next_groups
    return groups.tolist()


def test_golay_decodes_to_unique_codeword_within_distance_three():
    words = np.random.default_rng(1).integers(2**23, size=300)
    generator_rows = [golay.GENERATOR_POLYNOMIAL << shift for shift in range(12)]
    codewords = np.array([0])
    for row in generator_rows:
        codewords = np.r_[codewords, codewords ^ row]
    distances = np.bitwise_count(words[:, None] ^ codewords)
    assert ((distances <= 3).sum(axis=1) == 1).all()
    assert (golay.decode(words) == codewords[distances.argmin(axis=1)] >> 11).all()


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng, pairs = random.Random(1), []
    error_distributions = [
        counts for counts in product(range(5), repeat=3) if 0 < sum(counts) <= 4
    ]
    for errors_per_segment in error_distributions * 60:
        bits = [
            shift + bit
            for num_errors, (shift, width) in zip(
                errors_per_segment, golay.SEGMENTS, strict=True
            )
            for bit in rng.sample(range(width), num_errors)
        ]
        original = rng.getrandbits(64)
        pairs.append(
            sorted(
                [
                    to_signed_int64(original),
                    to_signed_int64(original ^ sum(1 << bit for bit in bits)),
                ]
            )
        )
    lower, higher = np.array(pairs).T
    shared_keys = set(enumerate(golay.canonical_shared_key(lower, higher).tolist()))
    for fingerprints in (lower, higher):
        keys, indices = golay.fuzzy_keys(fingerprints)
        assert shared_keys <= set(zip(indices.tolist(), keys.tolist(), strict=True))


@pytest.mark.parametrize("distance", [2, 4])
def test_grouping_matches_reference_for_skewed_buckets_and_chains(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "BLOCK", 64)
    rng = random.Random(distance)
    cluster_centre, chain_tail = rng.getrandbits(64), rng.getrandbits(64)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [
        flip_random_bits(cluster_centre, rng.randint(1, 7)) for _ in range(700)
    ]
    fingerprints += [
        chain_tail := flip_random_bits(chain_tail, distance) for _ in range(40)
    ]
    fingerprints = [
        to_signed_int64(value)
        for value in fingerprints + [rng.getrandbits(64) for _ in range(100)]
    ]
    df = create_small_df(spark, enumerate(fingerprints), "id long, fingerprint long")
    actual = dict(simhash.group_fingerprints(df, distance).collect())
    assert [actual[value] for value in fingerprints] == reference_groups(
        fingerprints, distance
    )


def test_connected_components_of_shuffled_path_and_clique(spark):
    path = random.Random(1).sample(range(-50, 50), 60)
    edges = [*zip(path, path[1:], strict=False), *combinations(range(100, 108), 2)]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    with CheckpointWorkspace(spark) as workspace:
        roots = dict(connected_components(edges_df, workspace).collect())
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys(range(100, 108), 100)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    original = generate_text(1, 200)
    rows = [
        (1, original),
        (2, original.upper()),
        (3, f"{original} More."),
        (4, "Two Words"),
    ]
    rows += sorted(edge_case_rows(), key=lambda row: row[0] or 999)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    docs_df = documents(spark, rows[::-1])
    assert groups[:4] == [0, 0, 0, 3] and fingerprints[4:7] == [0, 0, 0]
    expected = [
        (row[0], value, rows[g][0])
        for row, value, g in zip(rows, fingerprints, groups, strict=True)
    ]
    assert sorted(
        map(tuple, group_near_duplicates(docs_df).collect()), key=str
    ) == sorted(expected, key=str)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == {
        rows[group]: 1 for group in groups
    }


@pytest.mark.parametrize("sources", ["bac", "cba"])
def test_ties_on_id_and_text_are_broken_by_remaining_columns(spark, sources):
    rows = [(1, generate_text(1, 9), source) for source in sources] + [
        (2, generate_text(2, 9), "z")
    ]
    deduped_df = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id long, text string, source string")
    )
    assert to_multiset(deduped_df, "doc_id", "source") == {(1, "a"): 1, (2, "z"): 1}


def test_saturated_key_filters_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 2)
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 60, 9)) for doc_id in range(120)]
    )
    assert to_multiset(drop_near_duplicates(docs_df), "doc_id") == {
        (doc_id,): 1 for doc_id in range(60)
    }


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_config_rejects_unsupported_max_distance():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=5)
