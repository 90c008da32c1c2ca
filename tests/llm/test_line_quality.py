from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from kerbside.llm import line_quality, queries
from kerbside.llm.crf import ChainModel, ChainLayout, fit_chains
from kerbside.llm.line_quality import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from kerbside.sources.frames import read_table, create_small_df
from tests.llm.corpus import collect_by_id, documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def spam(seed):
    """Generate synthetic spam text."""
    return generate_text(seed, 4).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    good_rows = [
        (n, "\n".join(generate_text(n * 9 + k, 1 + k) for k in range(4)))
        for n in range(60)
    ]
    bad_rows = [
        (
            n,
            "\n".join(
                [
                    generate_text(1000 + n, 1),
                    spam(n),
                    spam(n + 99),
                    generate_text(2000 + n, n % 2),
                ]
            ),
        )
        for n in range(60, 90)
    ]
    labels = [(n, int(n < 60)) for n in range(90)] + [
        (None, 1),
        (5, None),
        (61, 1),
        (901, 1),
    ]
    df = documents(spark, good_rows + bad_rows + edge_case_rows())
    return train_quality_model(df, create_small_df(spark, labels, LABELS_SCHEMA))


def labellings(crf, features):
    """Return all label sequences for one chain and their probabilities under the CRF."""
    paths = np.array(list(product([0, 1], repeat=len(features))))
    scores = paths @ (features @ crf.weights + crf.bias)
    potentials = np.exp(
        scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, potentials / potentials.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 5, 3])
    crf = ChainModel(rng.normal(size=2), 0.3, rng.normal(size=(2, 2)))
    features, expected = rng.normal(size=(9, 2)), []
    for chain in np.split(features, [1, 6]):
        paths, probs = labellings(crf, chain)
        expected += list(probs @ paths)
    assert crf.marginals(features, ChainLayout(lengths)) == pytest.approx(expected)


def test_loss_is_negative_log_likelihood_with_correct_gradient_and_hessian():
    rng = np.random.default_rng(3)
    chains = ChainLayout(np.array([6, 1, 4]))
    theta = rng.normal(size=7)
    features = rng.normal(size=(11, 2))
    labels, loss = rng.integers(2, size=11), 0
    for chain, chain_labels in zip(
        np.split(features, [6, 7]), np.split(labels, [6, 7]), strict=True
    ):
        paths, probs = labellings(ChainModel.of(theta), chain)
        loss -= np.log(probs[(paths == chain_labels).all(axis=1)].sum())

    def objective(parameters):
        return ChainModel.of(parameters).misfit(features, labels, chains)

    finite_diffs = np.array(
        [(objective(theta + h) - objective(theta - h)) / 2e-5 for h in 1e-5 * np.eye(7)]
    )
    assert objective(theta) == pytest.approx(
        [loss, *finite_diffs[:, 0], *finite_diffs[:, 1:8].ravel()], abs=1e-6
    )


def test_distributed_training_matches_local_fit_on_full_chains(spark):
    texts = [
        "\n".join(generate_text(n, 1) for n in range(1000)),
        "\n".join(map(spam, range(300))),
    ]
    labels_df = create_small_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    actual = train_quality_model(
        documents(spark, list(enumerate(texts))), labels_df
    ).lines
    line_features = line_quality.LineFeatures.of(texts, line_quality.character_kinds())
    chains = ChainLayout(line_features.counts)
    features = line_quality.add_neighbour_features(line_features.features, chains)
    expected = fit_chains(features, np.repeat([1, 0], line_features.counts), chains)
    assert actual.transitions == pytest.approx(expected.transitions, rel=1e-5)
    assert actual.weights == pytest.approx(expected.weights, rel=1e-5, abs=1e-6)


def test_score_is_calibrated_expected_fraction_of_characters_in_good_lines(
    spark, model
):
    lines = [
        generate_text(1, 3),
        spam(2),
        "Ok",
        f"{generate_text(3, 2)} {spam(3)[:90]}",
        generate_text(4, 1),
        "BUY!",
    ]
    line_features = line_quality.LineFeatures.of(
        ["\n".join(lines)], line_quality.character_kinds()
    )
    features = line_quality.add_neighbour_features(
        line_features.features, ChainLayout(line_features.counts)
    )
    paths, probs = labellings(model.lines, features)
    good_share = probs @ np.average(paths, axis=1, weights=list(map(len, lines)))
    score = 1 / (
        1 + np.exp(-good_share * model.calibration.weights[0] - model.calibration.bias)
    )
    actual = score_quality(documents(spark, [(1, "\n\n".join(lines))]), model).first()
    assert (actual.good_share, actual.score) == pytest.approx((good_share, score))


def test_scores_very_long_document_without_truncation(spark, model):
    text = "\n".join([generate_text(1, 1), generate_text(2, 1)] * 100_000 + [spam(1)])
    actual = score_quality(documents(spark, [(1, text)]), model).first()
    assert (actual.n_lines, actual.bad_lines) == (
        200_001,
        [200_000],
    ) and actual.score > 0.5


def test_sequence_context_improves_accuracy_on_autocorrelated_labels():
    labels = np.repeat(np.arange(300) % 2, 10)
    features = labels[:, None] + np.random.default_rng(2).normal(size=(3000, 1))

    def accuracy(chains):
        return np.mean(
            (fit_chains(features, labels, chains).marginals(features, chains) > 0.5)
            == labels
        )

    assert (
        accuracy(ChainLayout(np.full(100, 30)))
        > accuracy(ChainLayout(np.ones(3000, int))) + 0.08
    )


def test_lines_are_weighted_by_length(spark, model):
    article = "\n".join(generate_text(500 + k, 6) for k in range(4))
    rows = [
        (1, f"{article}\n\n{spam(1)}"),
        (2, f"{generate_text(3, 1)}\n{spam(2)}\n{spam(3)}\n{generate_text(4, 1)}"),
    ]
    actual = collect_by_id(score_quality(documents(spark, rows), model))
    assert actual[1].score > 0.5 > actual[2].score
    assert (actual[1].bad_lines, actual[2].bad_lines) == ([5], [1, 2])


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    df = documents(spark, edge_case_rows())
    scores = score_quality(df, model).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.score for row in scores if row.doc_id in (901, 902, 903)] == [0, 0, 0]
    filtered_df = filter_by_quality(df.filter("doc_id IS NULL OR doc_id < 909"), model)
    assert filtered_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        904,
        905,
        905,
        906,
        906,
    ]
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(905, 1)]], ids=["none", "one kind"])
def test_keeps_all_rows_when_trained_without_negative_examples(spark, labels):
    df = documents(spark, edge_case_rows()[4:6])
    trained_model = train_quality_model(
        df, create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert filter_by_quality(df, trained_model).count() == 2


def test_per_class_recall_on_held_out_documents(spark, small_dir):
    scores_df = queries.quality_scores(spark, small_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, small_dir, "labels"), "doc_id")
    recall_by_class = (
        labelled_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recall_by_class) == 2 and all(
        recall >= 0.9 for _, recall in recall_by_class
    )
