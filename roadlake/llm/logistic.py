"""Logistic regression on the small sparse summaries that the corpus operators collect."""

import numpy as np

_N_STEPS, _FIRST_STEP_SIZE = 600, 0.4
_BIAS_PENALTY = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    coo_entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    targets: np.ndarray,
    penalties: np.ndarray,
    row_weights: np.ndarray | float = 1.0,
    lowest: float = -np.inf,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to targets in [0, 1] using projected Adam, and return the weights and bias.

    ``coo_entries`` holds the row indices, feature indices and values of the nonzero inputs. ``penalties`` are the
    per-feature L2 penalties, and ``lowest`` is the lower bound on the weights.
    """
    rows, features, values = coo_entries
    l2 = np.append(penalties, _BIAS_PENALTY)
    lower_bounds = np.append(np.full(len(penalties), lowest), -np.inf)
    weights, first_moment, second_moment = (np.zeros(len(l2)) for _ in range(3))
    for step in range(1, _N_STEPS + 1):
        log_odds = weights[-1] + np.bincount(
            rows, weights[features] * values, len(targets)
        )
        errors = (sigmoid(log_odds) - targets) * row_weights
        gradient = (
            np.append(
                np.bincount(features, errors[rows] * values, len(penalties)),
                errors.sum(),
            )
            + l2 * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - _FIRST_STEP_SIZE * (1 - step / _N_STEPS) * direction, lower_bounds
        )
    return weights[:-1], float(weights[-1])
