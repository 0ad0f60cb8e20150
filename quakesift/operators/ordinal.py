"""Ordinal regression (ordered logit): a single linear score, with increasing cut points that separate the classes.

``P(class <= k) = 1 / (1 + exp(weights . features - cuts[k]))``. See McCullagh, "Regression models for ordinal data",
JRSS B 42(2), 1980.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions import ordered_logit
from quakesift.functions.sql_text import (
    MAX_INLINE_TERMS,
    NON_CODEGEN_EMPTY_ARRAY,
    array_literal,
    is_in,
    argmax_class,
    literal,
    quoted,
)
from quakesift.operators.assembly import FEATURES_COLUMN
from quakesift.operators.columns import require_columns
from quakesift.operators.forest import PROBABILITIES
from quakesift.operators.stages import FittedStage, Learner
from quakesift.runtime import materialize

# Serialize the module with the tasks so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(ordered_logit)

MIN_PROBABILITY = 1e-9

_MAX_ITERATIONS = 100
# Relative changes in the loss below this are indistinguishable from rounding error in its sum.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(eq=False)
class OrdinalModel(FittedStage):
    """Adds ``probabilities``, floored at ``MIN_PROBABILITY``, and the most likely class (the earlier one on ties)."""

    weights: list[float]
    cuts: list[float]
    classes: list
    prediction: str = "prediction"

    def _score(self) -> str:
        if len(self.weights) <= MAX_INLINE_TERMS:
            terms = [
                f"{FEATURES_COLUMN}[{index}] * {literal(weight)}"
                for index, weight in enumerate(self.weights)
            ]
            return " + ".join([*terms, f"size({NON_CODEGEN_EMPTY_ARRAY})"])
        products = f"zip_with({FEATURES_COLUMN}, {array_literal(self.weights)}, (value, weight) -> value * weight)"
        return f"aggregate({products}, 0D, (total, product) -> total + product)"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [FEATURES_COLUMN])
        cdf = [
            "0D",
            *(f"1 / (1 + exp(_score - {literal(cut)}))" for cut in self.cuts),
            "1D",
        ]
        probability_exprs = [
            f"greatest({high} - {low}, {literal(MIN_PROBABILITY)})"
            for low, high in zip(cdf, cdf[1:])
        ]
        return (
            dataset.selectExpr("*", f"{self._score()} AS _score")
            .selectExpr(
                "*", f"array({', '.join(probability_exprs)}) AS {PROBABILITIES}"
            )
            .selectExpr(
                "*",
                f"{argmax_class(self.classes, PROBABILITIES)} AS {quoted(self.prediction)}",
            )
            .drop("_score")
        )


@dataclass(eq=False)
class OrdinalRegression(Learner):
    """Minimises the negative log-likelihood summed over all rows, plus ``penalty`` times the squared weights (L2).

    ``classes`` lists the labels in ascending order. Each must occur, and rows with any other label are ignored.
    Newton's method needs about ten passes and no feature scaling. Each pass shuffles one square matrix per task rather
    than the rows, so fitting fails if there are more than ``max_features`` features.
    """

    label: str
    classes: Sequence
    penalty: float = 0.5
    prediction: str = "prediction"
    max_features: int = 4_000

    def _objective(
        self, blocks_df: DataFrame, params: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the penalised loss, its gradient and its Hessian."""
        num_params = len(params)
        compute_terms = partial(
            ordered_logit.task_terms, params, num_params - len(self.classes) + 1
        )
        partial_sums = blocks_df.mapInArrow(compute_terms, "position long, term double")
        terms = (
            partial_sums.groupBy("position")
            .sum("term")
            .toArrow()
            .sort_by("position")[1]
            .to_numpy()
        )
        l2_diagonal = (
            2 * self.penalty * (np.arange(num_params) <= num_params - len(self.classes))
        )
        hessian = terms[1 + num_params :].reshape(num_params, num_params) + np.diag(
            l2_diagonal
        )
        return (
            terms[0] + l2_diagonal @ params**2 / 2,
            terms[1 : 1 + num_params] + l2_diagonal * params,
            hessian,
        )

    def _minimise(
        self, blocks_df: DataFrame, num_features: int, initial_cuts: np.ndarray
    ) -> np.ndarray:
        """Run Newton's method, halving any step that would increase the loss or put the cut points out of order."""
        best_params = np.concatenate([np.zeros(num_features), initial_cuts])
        best_loss = np.inf
        step = 0.0
        for _ in range(_MAX_ITERATIONS):
            while np.any(np.diff((best_params + step)[num_features:]) <= 0):
                step /= 2
            loss, gradient, hessian = self._objective(blocks_df, best_params + step)
            if not np.isfinite(hessian).all():
                raise ValueError("The features of an ordinal regression must be finite")
            if loss > best_loss * (1 + _ROUNDING_TOLERANCE):
                step /= 2
                continue
            best_params = best_params + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
            if -gradient @ step <= _ROUNDING_TOLERANCE * loss:
                return best_params + step
        raise RuntimeError(
            f"The ordinal regression did not converge in {_MAX_ITERATIONS} passes; raise its penalty"
        )

    def _fit(self, dataset: DataFrame) -> OrdinalModel:
        if self.penalty <= 0 or len(self.classes) < 2:
            raise ValueError(
                "An ordinal regression needs a positive penalty and at least two classes"
            )
        require_columns(dataset, [self.label, FEATURES_COLUMN])
        class_index_sql = f"array_position({array_literal(self.classes)}, {quoted(self.label)}) - 1 AS _class"
        labelled_df = dataset.where(is_in(self.label, self.classes)).selectExpr(
            FEATURES_COLUMN, class_index_sql
        )
        # Pack the features into binary blocks: converting them one by one would cost far more than a pass's arithmetic.
        blocks_df = materialize(
            labelled_df.mapInArrow(
                ordered_logit.to_blocks, "block binary, width long, sizes array<long>"
            )
        )
        per_class_df = blocks_df.selectExpr(
            "width", "posexplode(sizes) AS (class_no, size)"
        ).where("size > 0")
        class_stats = (
            per_class_df.groupBy("class_no")
            .agg(F.sum("size"), F.max("width"))
            .collect()
        )
        class_counts = {index: count for index, count, _ in sorted(class_stats)}
        if missing := [
            str(value)
            for index, value in enumerate(self.classes)
            if index not in class_counts
        ]:
            raise ValueError(
                f"Every class must occur, but no row has {self.label} {' or '.join(missing)}"
            )
        num_features = max(width for _, _, width in class_stats)
        if num_features > self.max_features:
            raise ValueError(
                f"Found {num_features:,} features, but max_features is {self.max_features:,}"
            )
        cum_counts = np.cumsum(list(class_counts.values()))
        params = self._minimise(
            blocks_df,
            num_features,
            np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])),
        ).tolist()
        return OrdinalModel(
            params[:num_features],
            params[num_features:],
            list(self.classes),
            self.prediction,
        )
