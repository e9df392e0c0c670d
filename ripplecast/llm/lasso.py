"""Lasso logistic regression using the proximal Newton method (Lee, Sun and Saunders, 2014).

Each pass over the data aggregates the loss, gradient and Hessian. The resulting penalised quadratic is minimised by
coordinate descent without rereading the data, so a fit takes about a dozen Spark jobs instead of hundreds.
"""

from functools import partial

import numpy as np

from ripplecast.operators.shards import Shards, Totals

MAX_PASSES, MAX_COORDINATE_STEPS = 60, 10_000
MIN_GAIN = 1e-8
MIN_COORDINATE_GAIN = 1e-12
MIN_CURVATURE = 1e-12


def fit_lasso(
    examples: Shards, n_features: int, penalty: float, intercept: float = 0.0
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Each example has a feature array of length ``n_features``, a 0/1 label, and a row count used as its sample weight.
    """
    best_params = params = np.append(intercept, np.zeros(n_features))
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        totals = examples.sum_batches(partial(_derivatives, params))
        loss, gradient, hessian = (
            totals[name] / totals["n_rows"] for name in ("loss", "gradient", "hessian")
        )
        objective = loss + penalty * np.abs(params[1:]).sum()
        if abs(objective - best_objective) < MIN_GAIN:
            break
        if objective > best_objective:
            params = (best_params + params) / 2
        else:
            best_params = params
            best_objective = objective
            params = _minimise_quadratic(params, gradient, hessian, penalty)
    return float(best_params[0]), best_params[1:]


def _derivatives(
    params: np.ndarray, inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> Totals:
    design = np.column_stack([np.ones(len(inputs)), inputs])
    log_odds = design @ params
    probabilities = np.exp(-np.logaddexp(0, -log_odds))
    gradient = (counts * (probabilities - labels)) @ design
    design *= np.sqrt(counts * probabilities * (1 - probabilities))[:, None]
    loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
    return {
        "n_rows": counts.sum(),
        "loss": loss,
        "gradient": gradient,
        "hessian": design.T @ design,
    }


def _minimise_quadratic(
    params: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation by greedy coordinate descent.

    Each step updates the weight with the largest gain, so only one of several redundant features is selected.
    The intercept implicitly adjusts to every update, which is equivalent to centring the features.
    """
    means = hessian[0, 1:] / hessian[0, 0]
    weights = params[1:].copy()
    centred_grad = gradient[1:] - gradient[0] * means
    centred_hessian = hessian[1:, 1:] - np.outer(hessian[0, 1:], means)
    curvature = np.maximum(centred_hessian.diagonal(), MIN_CURVATURE)
    for _ in range(MAX_COORDINATE_STEPS):
        linear_term = curvature * weights - centred_grad
        deltas = (
            linear_term - linear_term.clip(-penalty, penalty)
        ) / curvature - weights
        gains = curvature * deltas**2
        if gains[best_index := gains.argmax()] < MIN_COORDINATE_GAIN:
            break
        weights[best_index] += deltas[best_index]
        centred_grad += deltas[best_index] * centred_hessian[best_index]
    return np.append(
        params[0] - gradient[0] / hessian[0, 0] - means @ (weights - params[1:]),
        weights,
    )
