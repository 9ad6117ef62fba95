"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

Chains are stored as a ragged array of feature rows. The emission score of label 1 is the dot
product of a row's features and the weights, and that of label 0 is zero. Each pair of adjacent
labels adds a transition score.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 100.0
_CURVATURE_PAIRS = 10
_TOLERANCE = 1e-5
_SUFFICIENT_DECREASE = 1e-4


class InferenceResult(NamedTuple):
    """Output of the forward-backward algorithm for a set of chains."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature ``weights`` and ``transitions`` indexed by (previous, next) label."""

    weights: np.ndarray
    transitions: np.ndarray


def fit_chain_model(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood."""
    has_transition = ~chain_start_mask(offsets)[1:-1]
    label_pairs = (2 * labels[:-1] + labels[1:])[has_transition]
    observed = np.concatenate(
        [labels @ features, np.bincount(label_pairs, minlength=4)]
    )

    def unpack_params(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        inference = forward_backward(
            features @ model.weights, model.transitions, offsets
        )
        expected = np.append(
            inference.marginals @ features, inference.transition_counts
        )
        loss = inference.log_partition + (l2_penalty / 2 * params - observed) @ params
        return loss, expected - observed + l2_penalty * params

    return unpack_params(
        _minimise_lbfgs(loss_and_gradient, np.zeros(len(observed)), max_iter)
    )


def chain_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a chain, plus a sentinel after the last row."""
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> InferenceResult:
    """Run exact inference on all chains, given each row's emission score for label 1."""
    is_start = chain_start_mask(offsets)
    max_length = int(np.diff(offsets).max(initial=0))
    emission = np.stack(
        [np.ones(len(scores)), np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))]
    )
    # A chain's first row ignores the previous label, which keeps the chains independent.
    potentials = (
        np.where(is_start[:-1], 1.0, np.exp(transitions)[:, :, None]) * emission
    )
    forward = np.full((2, len(scores)), 0.5)
    forward[:, 1:] = _prefix_products(potentials, max_length).sum(axis=0)[:, :-1]
    backward = np.ones((2, len(scores)))
    reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
    backward[:, :-1] = _prefix_products(reversed_potentials, max_length).sum(axis=0)[
        :, ::-1
    ][:, 1:]

    forward_joint = forward[:, None] * potentials
    joint = forward_joint * backward
    joint /= joint.sum(axis=(0, 1))
    log_partition = float(np.log(forward_joint.sum(axis=(0, 1))).sum())
    return InferenceResult(
        joint[:, 1].sum(axis=0), joint @ ~is_start[:-1], log_partition
    )


def _prefix_products(matrices: np.ndarray, min_span: int) -> np.ndarray:
    """Return running products over at least ``min_span`` 2x2 matrices, normalised to sum to 1.

    The span doubles in each pass, so the number of passes is logarithmic in the longest chain.
    """
    products = np.ascontiguousarray(matrices / matrices.sum(axis=(0, 1)))
    span = 1
    while span < min_span:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` from ``x`` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_CURVATURE_PAIRS)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= _TOLERANCE * max(loss, 1.0):
            break
        while (trial := loss_fn(x + step))[0] > loss + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        x, (loss, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
