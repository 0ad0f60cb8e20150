"""Shared utilities for the linear text models: a sparse matrix, the sigmoid function and an Adam optimiser."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quakesift.llm.kernels.arrays import group_into_lists

SPARSE_FIELDS = "columns array<int>, values array<float>"


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "SparseRows":
        """Build the matrix from a table with the ``SPARSE_FIELDS`` columns."""
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
        )
        return cls(
            len(table),
            rows,
            *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values"))
        )

    def to_lists(self) -> list[pa.Array]:
        """Return the ``SPARSE_FIELDS`` columns as Arrow list arrays, with one list per row."""
        entries = self.columns.astype(np.int32), self.values.astype(np.float32)
        return [group_into_lists(values, self.rows, self.n_rows) for values in entries]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def transposed_times(self, row_grads: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector, turning per-row gradients into the weight gradient."""
        return np.bincount(self.columns, row_grads[self.rows] * self.values, n_columns)


def descend(
    initial_params: np.ndarray,
    grad_fn: Callable[[np.ndarray, int], np.ndarray],
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimise with Adam, decaying the learning rate linearly to zero. ``grad_fn`` takes the parameters and step."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = grad_fn(params, step)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return params
