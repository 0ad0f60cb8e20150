"""Negative log-likelihood of an ordered logit model and its derivatives, summed per partition.

The parameter vector holds the weights followed by the cut points. A row whose class lies between the cut points ``low``
and ``high`` has the likelihood ``sigmoid(high - score) * sigmoid(score - low) * (1 - exp(low - high))``. This form
avoids the catastrophic cancellation caused by subtracting two nearly equal probabilities.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quakesift.functions.blocks import (
    lists_to_matrix,
    pack_vectors,
    serialize_block,
    unpack_vectors,
    deserialize_blocks,
)

# Maximum number of feature values processed at once, sized to fit the CPU cache. Exceeded if the Hessian is larger.
_SLICE_VALUES = 2**17


def compute_loss_derivatives(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian concatenated into one vector."""
    n_params = len(parameters)
    width = features.shape[1]
    cut_basis = np.eye(n_params - width)
    loss = 0.0
    gradient = np.zeros(n_params)
    hessian = np.zeros((n_params, n_params))
    scores = features @ parameters[:width]
    score_gradients = 0.0
    curvatures = 0.0
    for sign, cut_indices in ((1, labels), (-1, labels - 1)):
        cut_mask = cut_indices == np.arange(len(cut_basis))[:, None]
        losses = np.logaddexp(
            0, sign * (scores - parameters[width:].take(cut_indices, mode="clip"))
        )
        error_probs = -np.expm1(-losses)
        loss += losses[cut_mask.any(axis=0)].sum()
        score_gradients += cut_mask * (sign * error_probs)
        curvatures += cut_mask * (error_probs * np.exp(-losses))
    scaled = features * np.sqrt(curvatures.sum(axis=0))[:, None]
    gradient[:width], gradient[width:] = score_gradients.sum(
        axis=0
    ) @ features, -score_gradients.sum(axis=1)
    hessian[:width, :width], hessian[width:, width:] = scaled.T @ scaled, np.diag(
        curvatures.sum(axis=1)
    )
    hessian[width:, :width] = -curvatures @ features
    hessian[:width, width:] = hessian[width:, :width].T

    gap_jacobian = np.diff(cut_basis, axis=0)
    interior_counts = np.bincount(labels, minlength=len(cut_basis) + 1)[1:-1]
    gap_factors = -np.expm1(-gap_jacobian @ parameters[width:])
    loss -= interior_counts @ np.log(gap_factors)
    gradient[width:] -= (
        interior_counts * (1 - gap_factors) / gap_factors
    ) @ gap_jacobian
    hessian[width:, width:] += (
        gap_jacobian.T * (interior_counts * (1 - gap_factors) / gap_factors**2)
    ) @ gap_jacobian
    return np.concatenate([[loss], gradient, hessian.ravel()])


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of (features, class index) rows to a ``block`` with its ``width`` and class ``sizes``."""
    for batch in filter(len, batches):
        vectors = lists_to_matrix(batch[0])
        labels = batch[1].to_numpy()
        block = serialize_block(
            pa.table({"packed": pack_vectors(vectors), "class_no": labels})
        )
        yield pa.record_batch(
            {
                "block": [block],
                "width": [vectors.shape[1]],
                "sizes": [np.bincount(labels)],
            }
        )


def task_terms(
    parameters: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum ``compute_loss_derivatives`` over a partition's blocks and yield (``position``, ``term``) rows."""
    total = np.zeros(1 + len(parameters) + len(parameters) ** 2)
    for block in (block for batch in batches for block in batch["block"]):
        for rows in deserialize_blocks([block]).to_batches(
            max(_SLICE_VALUES // width, width)
        ):
            total += compute_loss_derivatives(
                parameters,
                unpack_vectors(rows["packed"], width),
                rows["class_no"].to_numpy(),
            )
    yield pa.record_batch({"position": np.arange(len(total)), "term": total})
