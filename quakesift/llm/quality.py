"""Text quality scoring by ordinal regression on graded ratings.

A linear model over hashed text features gives each text a latent score, and ordered thresholds map the score to
grades: ``P(grade > k) = sigmoid(score - threshold[k])``. This yields an expected grade for ranking and a tail
probability for filtering.

Reference: McCullagh, "Regression models for ordinal data", JRSS B 42(2), 1980.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakesift.functions.draws import uniform
from quakesift.llm.batches import select_document_fields, apply_text_kernel
from quakesift.llm.frames import bounded_sample
from quakesift.llm.kernels.hashed_text import N_BUCKETS, hashed_features
from quakesift.llm.kernels.linear import SPARSE_FIELDS, SparseRows, descend, sigmoid
from quakesift.llm.tables import select_texts

_BATCH_ROWS = 256
_STEPS = 400
_RATE = 0.2
_SHRINKAGE = 1e-4


def _extract_features(texts: pa.Array) -> list[pa.Array]:
    return hashed_features(texts).to_lists()


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to increasing thresholds."""
    return np.cumsum(np.append(raw_thresholds[0], np.exp(raw_thresholds[1:])))


def nll_gradients(
    scores: np.ndarray, grades: np.ndarray, raw_thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood w.r.t. the scores and the unconstrained thresholds."""
    edges = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    cdf_lower = sigmoid(edges[grades] - scores)
    cdf_upper = sigmoid(edges[grades + 1] - scores)
    # This form avoids dividing by a probability, so a badly mispredicted row cannot cause an overflow.
    gap_term = 1 / np.expm1(np.diff(edges))[grades]
    edge_grad = np.bincount(grades, cdf_lower + gap_term, len(edges))
    edge_grad -= np.bincount(grades + 1, 1 - cdf_upper + gap_term, len(edges))
    threshold_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(raw_thresholds[1:])
    )
    return (1 - cdf_lower - cdf_upper) / len(grades), threshold_grad / len(grades)


def _fit_parameters(examples: pa.Table, initial_parameters: np.ndarray) -> np.ndarray:
    """Fit on pre-shuffled examples and return the feature weights followed by the unconstrained thresholds."""
    n_batches = -(-len(examples) // _BATCH_ROWS)
    bounds = np.linspace(0, len(examples), n_batches + 1).astype(int)

    def gradient(parameters: np.ndarray, step: int) -> np.ndarray:
        batch = examples[bounds[step % n_batches] : bounds[step % n_batches + 1]]
        features = SparseRows.from_table(batch)
        weights = parameters[:N_BUCKETS]
        raw_thresholds = parameters[N_BUCKETS:]
        score_grad, threshold_grad = nll_gradients(
            features.times(weights), batch["grade"].to_numpy(), raw_thresholds
        )
        return np.append(
            features.transposed_times(score_grad, N_BUCKETS) + _SHRINKAGE * weights,
            threshold_grad,
        )

    return (
        descend(initial_parameters, gradient, _STEPS, _RATE)
        if n_batches
        else initial_parameters
    )


def _predict_grades(
    weights: np.ndarray, thresholds: np.ndarray, min_grade: int, texts: pa.Array
) -> list[np.ndarray]:
    features = hashed_features(texts)
    has_words = np.bincount(features.rows, minlength=len(texts)) > 0
    tail_probs = sigmoid(features.times(weights) - thresholds[:, None]) * has_words
    return [tail_probs.sum(axis=0), tail_probs[min_grade - 1]]


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with hashed feature weights and increasing thresholds between consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int,
        max_fit_rows: int = 10_000,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit on ``ratings``, which maps a ``doc_id`` in ``docs`` to a ``grade`` from 0 (worst) to ``n_grades - 1``.

        Training uses at most ``max_fit_rows`` rated documents, sampled by a seeded hash. Null and out-of-range grades
        are ignored, and a document with multiple ratings gets the lowest. If there are no ratings, every text with
        words has a probability of 0.5 of being above grade 0.
        """
        if n_grades < 2:
            raise ValueError("A rating scale needs at least two grades")
        valid_ratings = ratings.where(F.col("grade").isin(*range(n_grades)))
        labels = valid_ratings.groupBy("doc_id").agg(
            F.min(F.col("grade").cast("int")).alias("grade")
        )
        rated = (
            select_texts(docs)
            .join(bounded_sample(labels, max_fit_rows, seed), "doc_id")
            .dropDuplicates(["doc_id"])
        )
        features = apply_text_kernel(_extract_features, SPARSE_FIELDS)
        examples = rated.select(
            uniform(["doc_id"], seed, "order").alias("order"),
            "grade",
            features.alias("features"),
        )
        table = (
            examples.select("order", "grade", "features.*").toArrow().sort_by("order")
        )
        parameters = _fit_parameters(table, np.zeros(N_BUCKETS + n_grades - 1))
        return cls(
            parameters[:N_BUCKETS].astype(np.float32),
            _to_ordered_thresholds(parameters[N_BUCKETS:]),
        )

    def _assessment(self, min_grade: int) -> Column:
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(
                f"The lowest wanted grade must lie between 1 and {len(self.thresholds)}"
            )
        schema = "expected_grade double, tail_probability double"
        return apply_text_kernel(
            partial(_predict_grades, self.weights, self.thresholds, min_grade), schema
        )

    def assess(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Return doc_id, expected_grade, tail_probability and kept for every row, including duplicates and null ids.

        ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least ``min_probability``.
        A text that is null or has no words gets grade 0 with probability 1. Does not trigger a shuffle.
        """
        predictions = select_document_fields(docs, self._assessment(min_grade))
        return predictions.withColumn(
            "kept", F.col("tail_probability") >= min_probability
        )

    def keep_good(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that ``assess`` marks as ``kept``, preserving all columns."""
        return docs.where(
            self._assessment(min_grade)["tail_probability"] >= min_probability
        )
