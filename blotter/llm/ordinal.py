"""Ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector assigns each row a score s. Given thresholds t[1] < t[2] < ..., the row's
grade is at least g with probability sigmoid(s - t[g]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from blotter.errors import ModelFitError
from blotter.llm.sparse import SparseRows

MAX_STEPS = 10_000
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-6


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= g) for each score and grade g. This is always 1 for the lowest grade."""
    return sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def fit_cumulative_link(
    features: Sequence[SparseRows],
    grades: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 penalty on the weights.

    ``features`` holds the rows in consecutive blocks to keep intermediate arrays small.
    ``grades`` must cover at least two consecutive levels, starting at 0 with no gaps. Raises
    ``ModelFitError`` if the fit does not converge within ``MAX_STEPS`` iterations.
    """
    max_grade = int(grades.max())
    block_ends = np.cumsum([len(block) for block in features])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Fit the gaps between thresholds in log space to keep the thresholds ordered.
        return params[:num_features], np.append(
            params[num_features], np.exp(params[num_features + 1 :])
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = np.concatenate([block.times(weights) for block in features])
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        # sigmoid(a) - sigmoid(-b) = sigmoid(a) * sigmoid(b) * (1 - exp(-a - b))
        gap_term = -np.expm1(-np.diff(cutpoints))[grades]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_term)
        ).sum()

        grad_lower, grad_upper = (
            sigmoid(-m) + (1 - gap_term) / gap_term
            for m in (lower_margin, upper_margin)
        )
        grad_weights = penalty * weights
        for block, grad_scores in zip(
            features, np.split(grad_upper - grad_lower, block_ends)
        ):
            block.add_transposed_times(grad_scores, grad_weights)
        grad_cutpoints = (
            np.bincount(grades, grad_lower)[1:] - np.bincount(grades, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(1, gaps[1:])
        return loss + penalty / 2 * weights @ weights, np.append(
            grad_weights, grad_gaps
        )

    weights, gaps = unpack_params(
        _minimize(loss_and_grad, np.zeros(num_features + max_grade))
    )
    return weights, np.cumsum(gaps)


def _minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize the loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_newton_direction(grad, history)
        with np.errstate(all="ignore"):
            new_loss, new_grad = loss_and_grad(params + step)
            while not new_loss <= loss + 1e-4 * (step @ grad) and step.any():
                step /= 4
                new_loss, new_grad = loss_and_grad(params + step)
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        grad = new_grad
        if improvement <= TOLERANCE * loss:
            return params
    raise ModelFitError(
        f"the ordinal regression has not settled after {MAX_STEPS} steps"
    )


def _newton_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
