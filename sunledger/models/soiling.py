"""Decomposition of a single installation's yield into degradation, seasonality and soiling.

Log daily yield is modelled as an intercept, a linear trend, annual harmonics, and a soiling loss
that grows linearly from the last cleaning (after Deceglie, Micheli and Muller, 2018). Cleaning
events are not recorded, so they are estimated jointly with the other parameters.
"""

from operator import itemgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

DAYS_PER_YEAR = 365.25
# Standard deviations of the zero-mean priors on the intercept, annual trend, harmonics, annual
# soiling rate and initial soiling. They keep estimates plausible for short or noisy histories.
_PRIOR_STDDEVS = np.array([100, 0.02, 0.5, 0.5, 0.1, 0.1, 1, 0.2])
_TREND = 1
_WAVES = slice(2, 6)
_DIRT = 6
_FIRST_DIRT = 7
# Initial guesses for the annual soiling rate.
_SOILING_RATES = (-0.08, -0.2, -0.6)
# Number of days compared on each side of a candidate cleaning.
_STEP_DAYS = 12
# Errors within this many days are treated as correlated.
_CORRELATED_DAYS = 60
_MIN_NOISE = 0.002


class AgeingFit(NamedTuple):
    """Annual `trend` and its standard `error`, with daily `fitted`, `season` and `weight`."""

    trend: float
    error: float
    n_cleanings: int
    fitted: np.ndarray
    season: np.ndarray
    weight: np.ndarray


def fit_ageing(
    days: np.ndarray, log_yields: np.ndarray, has_peers: np.ndarray
) -> AgeingFit:
    """Fit log yields on ascending day numbers. Days without peers are not weather-corrected."""
    years = (days - days.mean()) / DAYS_PER_YEAR
    angle = 2 * np.pi * days / DAYS_PER_YEAR
    harmonics = [
        trig_fn(order * angle) for order in (1, 2) for trig_fn in (np.sin, np.cos)
    ]
    base_design = np.column_stack(
        [np.ones(len(days)), years, *harmonics, np.zeros((len(days), 2))]
    )
    _, weights = _robust_fit(base_design, log_yields, has_peers)
    cleanings = _find_cleanings(base_design, days, log_yields, weights)
    design = _add_soiling_features(base_design, days, cleanings)
    coefs, weights = _robust_fit(design, log_yields, has_peers)
    fitted = design @ coefs
    season = design[:, _WAVES] @ coefs[_WAVES]
    error = _trend_error(design, log_yields - fitted, weights, days)
    return AgeingFit(coefs[_TREND], error, len(cleanings), fitted, season, weights)


def _find_cleanings(
    base_design: np.ndarray,
    days: np.ndarray,
    log_yields: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the indices of the best-fitting cleanings, penalising each as an extra parameter.

    Alternates between selecting cleanings and fitting the coefficients. Seasonality and soiling
    can be confounded, so the search starts from several initial guesses for both.
    """
    penalty = 2 * np.log(len(days) + 1)
    candidates = _find_upward_steps(log_yields, weights)

    def evaluate(cleanings: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        design = _add_soiling_features(base_design, days, cleanings)
        coefs = _solve_weighted_ridge(design, log_yields, weights)
        cost = weights @ (log_yields - design @ coefs) ** 2 + penalty * len(cleanings)
        # With a single cleaning, the soiling and degradation slopes are not identifiable.
        is_valid = coefs[_DIRT] <= 0 and len(cleanings) != 1
        return cost if is_valid else np.inf, cleanings, coefs

    def propose_cleanings(
        soiling: np.ndarray, rate: float, full_recovery: bool
    ) -> np.ndarray:
        return _select_cleanings(
            days, soiling, weights, rate, candidates, penalty, full_recovery
        )

    trials = [evaluate(candidates[:0])]
    for soiling in (
        log_yields - np.median(log_yields),
        log_yields - base_design @ trials[0][2],
    ):
        trials += [
            evaluate(propose_cleanings(soiling, rate, full_recovery=False))
            for rate in _SOILING_RATES
        ]
    for _, _, coefs in sorted(trials[1:], key=itemgetter(0))[:2]:
        for full_recovery in (False, True, True):
            trials.append(
                evaluate(
                    propose_cleanings(
                        log_yields - base_design @ coefs, coefs[_DIRT], full_recovery
                    )
                )
            )
            coefs = trials[-1][2]
    return min(trials, key=itemgetter(0))[1]


def _add_soiling_features(
    base_design: np.ndarray, days: np.ndarray, cleanings: np.ndarray
) -> np.ndarray:
    """Add the time since the last cleaning and an indicator for days before the first cleaning."""
    if len(cleanings) == 0:
        return base_design
    segment_ids = cleanings.searchsorted(np.arange(len(days)), "right")
    design = base_design.copy()
    design[:, _DIRT] = (
        days - days[np.append(0, cleanings)[segment_ids]]
    ) / DAYS_PER_YEAR
    design[:, _FIRST_DIRT] = segment_ids == 0
    return design


def _robust_fit(
    design: np.ndarray, values: np.ndarray, has_peers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit least squares with Cauchy reweighting to downweight outages and counter glitches."""
    residuals = values - np.median(values)
    for _ in range(6):
        noise = np.empty(len(values))
        for mask in (has_peers, ~has_peers):
            if mask.any():
                noise[mask] = max(1.48 * np.median(np.abs(residuals[mask])), _MIN_NOISE)
        weights = 1 / (noise**2 + (residuals / 2.4) ** 2)
        coefs = _solve_weighted_ridge(design, values, weights)
        residuals = values - design @ coefs
    return coefs, weights


def _solve_weighted_ridge(
    design: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.linalg.solve(
        _information_matrix(design, weights), design.T @ (weights * values)
    )


def _information_matrix(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return design.T @ (design * weights[:, None]) + np.diag(_PRIOR_STDDEVS**-2.0)


def _find_upward_steps(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return indices of upward mean shifts with the top z-score within three positions each way."""
    splits = np.arange(1, len(values))
    cum_weights, cum_sums = (
        np.append(0, np.cumsum(series)) for series in (weights, weights * values)
    )
    bounds = np.clip([splits - _STEP_DAYS, splits + _STEP_DAYS], 0, len(values))
    window_weights = cum_weights[bounds] - cum_weights[splits]
    mean_before, mean_after = (cum_sums[bounds] - cum_sums[splits]) / window_weights
    z_scores = np.pad(
        (mean_after - mean_before) / np.sqrt((1 / np.abs(window_weights)).sum(axis=0)),
        (4, 3),
    )
    peaks = np.flatnonzero(sliding_window_view(z_scores, 7).argmax(axis=1) == 3)
    return peaks[z_scores[peaks + 3] > 0]


def _select_cleanings(
    days: np.ndarray,
    soiling: np.ndarray,
    weights: np.ndarray,
    rate: float,
    candidates: np.ndarray,
    penalty: float,
    full_recovery: bool,
) -> np.ndarray:
    """Select the changepoints that optimally split `soiling` into segments with slope `rate`.

    With `full_recovery`, every segment after the first starts at 0; otherwise its level is fitted.
    """
    boundaries = np.concatenate([[0], candidates, [len(days)]])
    drift = rate * (days - days[0]) / DAYS_PER_YEAR
    prefix_sums = (
        np.append(0, np.cumsum(weights * (soiling - drift) ** n))[boundaries]
        for n in range(3)
    )
    weight_sums, value_sums, square_sums = (
        prefix[:, None] - prefix[:-1] for prefix in prefix_sums
    )
    level = np.divide(
        value_sums, weight_sums, out=np.zeros(weight_sums.shape), where=weight_sums > 0
    )
    if full_recovery:
        level[:, 1:] = -drift[candidates]
    costs = square_sums - 2 * level * value_sums + level**2 * weight_sums + penalty

    min_costs = np.zeros(len(boundaries))
    backpointers = np.zeros(len(boundaries), int)
    for end in range(1, len(boundaries)):
        backpointers[end] = start = (min_costs[:end] + costs[end, :end]).argmin()
        min_costs[end] = min_costs[start] + costs[end, start]
    selected, boundary_idx = [], backpointers[-1]
    while boundary_idx:
        selected = [boundary_idx, *selected]
        boundary_idx = backpointers[boundary_idx]
    return boundaries[selected]


def _trend_error(
    design: np.ndarray, residuals: np.ndarray, weights: np.ndarray, days: np.ndarray
) -> float:
    """Estimate the trend's standard error with a jackknife over blocks of correlated days."""
    information = _information_matrix(design, weights)
    block_ids = (days - days[0]) // _CORRELATED_DAYS
    variance = np.linalg.inv(information)[_TREND, _TREND]
    for in_block in (block_ids == block_id for block_id in np.unique(block_ids)):
        weighted_block = design[in_block].T * weights[in_block]
        remaining_information = information - weighted_block @ design[in_block]
        variance += (
            np.linalg.solve(
                remaining_information, weighted_block @ residuals[in_block]
            )[_TREND]
            ** 2
        )
    return np.sqrt(variance)
