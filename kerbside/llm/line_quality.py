"""Score document quality by classifying each line as good or bad using its neighbours as context.

A navigation menu should barely lower a good article's score, and a clean footer should not make a
spam page pass. A conditional random field (CRF) therefore labels the lines, weighted by length.
"""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, length, xxhash64

from kerbside.llm.crf import ChainModel, ChainLayout, fit, fit_chains
from kerbside.llm.texts import code_points, map_texts, to_byte_buffers, text_chunks
from kerbside.sources.scratch import staged

MAX_TRAINING_DOCUMENTS = 5000
# Target number of documents per training task, and the maximum number of tasks.
TASK_DOCUMENTS, TRAINING_TASKS = 1000, 256
CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "exclamation",
    "symbol",
)
N_FEATURES = 2 * len(CHARACTER_KINDS) + 10
N_FEATURES_WITH_NEIGHBOURS = 3 * N_FEATURES + 2
_SCORE_SCHEMA = "score double, good_share double, n_lines int, bad_lines array<int>"


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF and a calibration model that maps a document's good share to its score."""

    lines: ChainModel
    calibration: ChainModel

    def judge(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``good_share``, ``n_lines`` and ``bad_lines`` (indices).

        Blank lines are skipped. Null or entirely blank texts score 0. Each text is one chain
        regardless of length, which takes linear time and about 700 bytes of memory per line.
        """
        kind_lookup = character_kinds()
        return map_texts(
            lambda texts: self._verdicts(texts.to_pylist(), kind_lookup),
            _SCORE_SCHEMA,
            text,
        )

    def _verdicts(self, texts: list[str], kind_lookup: np.ndarray) -> list[tuple]:
        results = [(0.0, 0.0, 0, [])] * len(texts)
        lines = LineFeatures.of(texts, kind_lookup)
        if len(lines.sizes):
            chains = ChainLayout(lines.counts[lines.counts > 0])
            good_probs = _predict_line_probabilities(self.lines, lines.features, chains)
            shares = chains.sums(good_probs * lines.sizes) / chains.sums(lines.sizes)
            scores = self.calibration.marginals(
                shares[:, None], _singleton_chains(len(shares))
            )
            for chain, row in enumerate(np.flatnonzero(lines.counts)):
                doc_slice = slice(chains.starts[chain], chains.ends[chain] + 1)
                bad_lines = lines.numbers[doc_slice][
                    good_probs[doc_slice] < 0.5
                ].tolist()
                results[row] = (
                    scores[chain],
                    shares[chain],
                    chains.lengths[chain],
                    bad_lines,
                )
        return results


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on at most ``max_documents`` labelled documents, sampled by id hash.

    Each document is one chain. Line features stay on the executors; the driver collects only
    fixed-size aggregates and one good share per document. Labels are 1 for good and 0 for bad. Null
    labels and ids are ignored, conflicting labels resolve to the lower one, and duplicate ids keep
    the lexicographically smallest text. With no training data, every text scores 0.5. Labels are
    document-level, so a baseline model without neighbour features first pseudo-labels the lines of
    each bad document, and the CRF is trained on those labels.
    """
    sampled_labels_df = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .filter(isnotnull("id") & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    kind_lookup = character_kinds()

    def extract_features(texts: pa.Array) -> list[bytes]:
        lines = LineFeatures.of(texts.to_pylist(), kind_lookup)
        matrix = np.column_stack([lines.sizes, lines.features])
        return [
            part.tobytes() for part in np.split(matrix, np.cumsum(lines.counts)[:-1])
        ]

    features_df = (
        documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
        .join(broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", map_texts(extract_features, "binary", "text").alias("lines"))
        .filter(length("lines") > 0)
    )
    with staged(features_df) as training_df:
        n_tasks = min(-(-training_df.count() // TASK_DOCUMENTS), TRAINING_TASKS)
        if not n_tasks:
            return QualityModel(
                *(
                    ChainModel.of(np.zeros(n + 5))
                    for n in (N_FEATURES_WITH_NEIGHBOURS, 1)
                )
            )
        return _fit(training_df.coalesce(n_tasks))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the ``QualityModel.judge`` fields. Rows are scored independently."""
    scored_df = documents.select(
        col(id_column).alias("id"), model.judge(text_column).alias("judged")
    )
    return scored_df.select(col("id").alias(id_column), "judged.*")


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return documents.filter(model.judge(text_column)["score"] >= min_score)


@dataclass(frozen=True)
class LineFeatures:
    """Non-blank line counts per text, with each line's number, length and feature vector."""

    counts: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str], kind_lookup: np.ndarray) -> LineFeatures:
        counts, lines, line_stats = [], [], []
        for text in texts:
            seen, start = set(), len(lines)
            for number, line in enumerate(text.split("\n")):
                if words := line.split():
                    line = line.strip()
                    n_repeats = sum(map(operator.eq, words, words[1:]))
                    line_stats.append(
                        (
                            number,
                            len(line),
                            len(words),
                            len(set(words)),
                            n_repeats,
                            line in seen,
                        )
                    )
                    lines.append(line)
                    seen.add(line)
            counts.append(len(lines) - start)
        numbers, sizes, n_words, n_distinct, n_repeats, is_duplicate = (
            np.array(line_stats, int).reshape(-1, 6).T
        )
        char_kinds = kind_lookup.take(code_points("".join(lines)), mode="clip")
        bin_indices = (
            np.repeat(np.arange(len(lines)) * len(CHARACTER_KINDS), sizes) + char_kinds
        )
        kind_ratios = np.bincount(
            bin_indices, minlength=len(lines) * len(CHARACTER_KINDS)
        )
        kind_ratios = kind_ratios.reshape(-1, len(CHARACTER_KINDS)) / sizes[:, None]
        ends = np.cumsum(sizes)
        scalar_features = [
            np.log(sizes),
            np.log(n_words),
            np.log(sizes / n_words),
            n_distinct / n_words,
            np.log(n_distinct / n_words),
            n_repeats / n_words,
            np.sqrt(n_repeats / n_words),
            is_duplicate,
            char_kinds[ends - sizes] == CHARACTER_KINDS.index("capital"),
            char_kinds[ends - 1] == CHARACTER_KINDS.index("stop"),
        ]
        features = np.column_stack(
            [kind_ratios, np.sqrt(kind_ratios), *scalar_features]
        )
        return cls(np.array(counts, int), numbers, sizes, features)


def add_neighbour_features(features: np.ndarray, chains: ChainLayout) -> np.ndarray:
    """Append the previous and next lines' features and first/last-line flags to each line."""
    previous = np.roll(features, 1, axis=0)
    following = np.roll(features, -1, axis=0)
    previous[chains.starts], following[chains.ends] = (
        features[chains.starts],
        features[chains.ends],
    )
    boundary_flags = np.zeros((len(features), 2))
    boundary_flags[chains.starts, 0] = boundary_flags[chains.ends, 1] = 1
    return np.hstack([features, previous, following, boundary_flags])


def _predict_line_probabilities(
    crf: ChainModel, features: np.ndarray, chains: ChainLayout
) -> np.ndarray:
    """Return the probability that each line is good.

    The current, previous and next-line weights are applied first to avoid copying the features.
    """
    partial_scores = features @ crf.weights[:-2].reshape(3, -1).T
    unary_scores = (
        add_neighbour_features(partial_scores, chains)
        @ np.r_[np.eye(3).ravel(), crf.weights[-2:]]
    )
    return crf.marginals_of(unary_scores, chains)


def character_kinds() -> np.ndarray:
    """Build a lookup table of character kinds for the Basic Multilingual Plane.

    The last entry, a symbol, is also used for all higher code points.
    """

    def classify(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return "capital" if category == "Lu" else "letter"
        if category[0] == "N":
            return "digit"
        if character.isspace():
            return "space"
        if character in "!?！？":
            return "exclamation"
        is_stop = character in ".,:;'\"。，、" or category in (
            "Pd",
            "Ps",
            "Pe",
            "Pi",
            "Pf",
        )
        return "stop" if is_stop else "symbol"

    return np.array(
        [CHARACTER_KINDS.index(classify(chr(code))) for code in range(2**16)], np.uint8
    )


@dataclass(frozen=True)
class _TrainingBatch:
    """A batch of training documents, with their labels, line lengths and line features."""

    labels: np.ndarray
    chains: ChainLayout
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_TrainingBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_chunks(batch["lines"])
        ):
            data, offsets = to_byte_buffers(chunk["lines"])
            matrix = data.view(float).reshape(-1, 1 + N_FEATURES)
            chains = ChainLayout(np.diff(offsets) // matrix[0].nbytes)
            yield cls(chunk["label"].to_numpy(), chains, matrix[:, 0], matrix[:, 1:])

    def line_by_line(self) -> tuple[np.ndarray, np.ndarray, ChainLayout]:
        """Return each line as an independent example with its document's label."""
        return (
            self.features,
            np.repeat(self.labels, self.chains.lengths),
            _singleton_chains(len(self.sizes)),
        )

    def as_chains(
        self, baseline_model: ChainModel
    ) -> tuple[np.ndarray, np.ndarray, ChainLayout]:
        """Return one chain per document, pseudo-labelling bad documents with the baseline model."""
        (features, doc_labels, singletons), chains = self.line_by_line(), self.chains
        predicted_good = baseline_model.marginals(features, singletons) >= 0.5
        # If no line of a bad document is predicted bad, all its lines keep the document's label.
        has_bad_line = np.repeat(
            chains.sums((~predicted_good).astype(int)) > 0, chains.lengths
        )
        labels = np.where(has_bad_line, doc_labels | predicted_good, doc_labels)
        return add_neighbour_features(features, chains), labels, chains


def _fit(training_df: DataFrame) -> QualityModel:
    baseline_model = _fit_on_executors(
        training_df, _TrainingBatch.line_by_line, N_FEATURES
    )
    crf = _fit_on_executors(
        training_df,
        lambda batch: batch.as_chains(baseline_model),
        N_FEATURES_WITH_NEIGHBOURS,
    )

    def compute_good_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _TrainingBatch.read(batches):
            good_chars = (
                _predict_line_probabilities(crf, batch.features, batch.chains)
                * batch.sizes
            )
            shares = batch.chains.sums(good_chars) / batch.chains.sums(batch.sizes)
            yield pa.record_batch({"share": shares, "label": batch.labels})

    predictions = training_df.mapInArrow(
        compute_good_shares, "share double, label int"
    ).toArrow()
    shares, labels = (column.to_numpy() for column in predictions.columns)
    return QualityModel(
        crf, fit_chains(shares[:, None], labels, _singleton_chains(len(labels)))
    )


def _fit_on_executors(
    training_df: DataFrame,
    to_examples: Callable[[_TrainingBatch], tuple],
    n_features: int,
) -> ChainModel:
    n_params = n_features + 5

    def evaluate(models: Sequence[ChainModel]) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(models), 1 + n_params + n_params**2))
            for examples in map(to_examples, _TrainingBatch.read(batches)):
                sums += [model.misfit(*examples) for model in models]
            yield pa.record_batch({"sums": [sums.tobytes()]})

        partial_sums = training_df.mapInArrow(
            aggregate_partition, "sums binary"
        ).collect()
        return sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
            len(models), -1
        )

    return fit(evaluate, n_features)


def _singleton_chains(n_items: int) -> ChainLayout:
    return ChainLayout(np.ones(n_items, int))
