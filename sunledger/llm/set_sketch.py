"""SetSketch (Ertl, 2021): a MinHash variant that uses two bytes per register.

Each element has an exponentially distributed arrival time at each register, and a register stores
the truncated logarithm of its earliest arrival. The fraction of equal registers approximates the
Jaccard similarity of two sets, and the element-wise maximum is the sketch of their union.
"""

import numpy as np

from sunledger.llm.arrays import GOLDEN_GAMMA, mix64, sequence_indices

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = (1 << 16) - 1
_LIKELIHOOD_STEPS = 64


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of hashed elements. An empty set yields all zeros.

    An element's arrival times are generated in ascending order, with exponential spacings, and
    assigned to random registers. The element is pruned once its time passes the largest register
    minimum of its set, which for most elements happens immediately.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_idx = sequence_indices(offsets)
    last_arrival = np.zeros(len(hashes))
    n_draws = 0
    while len(hashes):
        draws = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)
        bits = mix64(hashes + draws[:, None] * GOLDEN_GAMMA)
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        arrivals = last_arrival - np.log(uniform).cumsum(axis=0)
        register_idx = bits.view(np.int64) & (NUM_REGISTERS - 1)
        np.minimum.at(
            minima.ravel(),
            (set_idx * NUM_REGISTERS + register_idx).ravel(),
            arrivals.ravel(),
        )
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_idx])
        hashes = hashes[active]
        set_idx = set_idx[active]
        last_arrival = arrivals[-1][active]
        n_draws += len(draws)
    values = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE))
    return values.clip(0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false-negative rate of at most `miss_rate`.

    The rate is evaluated for pairs with the given `similarity`. Returns 1 if no width qualifies.
    """
    widths = np.arange(1, NUM_REGISTERS + 1)
    false_negative_rates = (1 - similarity**widths) ** (NUM_REGISTERS // widths)
    return int(widths[false_negative_rates <= miss_rate].max(initial=1))


def bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of `width` registers, seeded by the band index."""
    n_bands = NUM_REGISTERS // width
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(width):
        keys = mix64(keys + registers[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each sketch pair, given the set sizes.

    The estimate uses both the number of equal registers and how often each side is larger.
    """
    n_greater = (left > right).sum(axis=1, keepdims=True)
    n_less = (left < right).sum(axis=1, keepdims=True)
    left_frac = (left_sizes / (left_sizes + right_sizes))[:, None]
    max_similarity = np.minimum(
        left_frac / (1 - left_frac), (1 - left_frac) / left_frac
    )
    grid = max_similarity * (np.arange(_LIKELIHOOD_STEPS) + 0.5) / _LIKELIHOOD_STEPS
    p_greater = _larger_register_probability(left_frac - (1 - left_frac) * grid)
    p_less = _larger_register_probability(1 - left_frac - left_frac * grid)
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + (NUM_REGISTERS - n_greater - n_less) * np.log(1 - p_greater - p_less)
    )
    return grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]


def estimate_tolerance(similarity: float) -> float:
    """Return the error margin of `estimate_similarity`: six standard errors plus one grid step."""
    return (
        6 * np.sqrt(similarity * (1 - similarity) / NUM_REGISTERS)
        + 1 / _LIKELIHOOD_STEPS
    )


def _larger_register_probability(exclusive_frac: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the larger register value.

    `exclusive_frac` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(-exclusive_frac * (BASE - 1) / BASE) / np.log(BASE)
