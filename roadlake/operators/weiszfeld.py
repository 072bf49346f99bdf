"""The geometric median of a bounded number of weighted points, computed within a single task."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadlake.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_PRECISION = 1e-4
_MAX_ITERATIONS = 5_000


def _weiszfeld_step(
    points: np.ndarray, weights: np.ndarray, centre: complex
) -> tuple[float, float, complex]:
    """Return the mean distance to ``centre``, a lower bound on the minimum mean distance, and the next centre.

    Uses Weiszfeld's update, with the Vardi and Zhang (2000) correction when the centre coincides with a point.
    ``weights`` must sum to 1.
    """
    offsets = points - centre
    distances = np.abs(offsets)
    mean_distance = float(weights @ distances)
    off_centre = distances > mean_distance * _PRECISION / 10
    if not off_centre.any():
        return mean_distance, mean_distance, centre
    step_weights = weights[off_centre] / distances[off_centre]
    neg_gradient = step_weights @ offsets[off_centre]
    slope = max(abs(neg_gradient) - weights[~off_centre].sum(), 0.0)
    # The median is within twice the mean distance of any centre, and the objective is convex.
    lower_bound = mean_distance * (1 - 2 * slope) - 2 * float(
        weights[~off_centre] @ distances[~off_centre]
    )
    return (
        mean_distance,
        lower_bound,
        centre
        + (
            neg_gradient / abs(neg_gradient) * slope / step_weights.sum()
            if slope
            else 0
        ),
    )


def geometric_median(points: np.ndarray, weights: np.ndarray) -> tuple[complex, float]:
    """Return the geometric median of points in the complex plane and a lower bound on the minimum mean distance."""
    normalized_weights = weights / weights.sum()
    centre = best_centre = 0j
    best_distance, lower_bound = np.inf, 0.0
    for _ in range(_MAX_ITERATIONS):
        # Convergence is slow when the median is one of the input points, so also try the nearest point.
        for candidate in (points[np.abs(points - centre).argmin()], centre):
            mean_distance, candidate_bound, centre = _weiszfeld_step(
                points, normalized_weights, candidate
            )
            lower_bound = max(lower_bound, candidate_bound)
            if mean_distance < best_distance:
                best_centre = candidate
                best_distance = mean_distance
        if best_distance <= lower_bound * (1 + _PRECISION):
            break
    return best_centre, lower_bound


def _solve_group_median(patches: pd.DataFrame) -> pd.DataFrame:
    offsets = patches["east"].to_numpy() + 1j * patches["north"].to_numpy()
    weights = patches["weight"].to_numpy(dtype=float)
    median, lower_bound = geometric_median(offsets, weights)
    mean = np.average(offsets, weights=weights)
    group = patches.head(1).drop(columns=["east", "north", "weight"])
    return group.assign(
        mean_lat=group["centre_lat"] + mean.imag,
        mean_lon=group["centre_lon"] + mean.real,
        centre_lat=group["centre_lat"] + median.imag,
        centre_lon=group["centre_lon"] + median.real,
        lower_bound=lower_bound,
    )


def update_centres_to_medians(patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update each group's ``centre_lat`` and ``centre_lon``, which must be in ``keys``, to its geometric median.

    Each patch has a ``weight`` and ``north`` and ``east`` offsets from the centre. The result also includes the
    weighted mean (``mean_lat``, ``mean_lon``) and the ``lower_bound`` from ``geometric_median``.
    """
    schema = f"{patches.select(*keys).schema.toDDL()}, mean_lat double, mean_lon double, lower_bound double"
    return (
        patches.select(*keys, "east", "north", "weight")
        .groupBy(*keys)
        .applyInPandas(_solve_group_median, schema)
    )
