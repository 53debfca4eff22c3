"""NumPy helpers for ragged arrays, where sequence i is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `unpack_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, end)` for each start and end pair."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def count_true_per_sequence(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.flatnonzero(mask).searchsorted(offsets))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at sequence boundaries."""
    padded = np.pad(mask, 1)
    previous, current = padded[:-1], padded[1:]
    is_boundary = previous != current
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & current), np.flatnonzero(is_boundary & previous)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true within the short windows at `starts`."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Karp-Rabin hashes of arbitrary slices of an array, each computed in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._shift_back = _powers(_INVERSE_BASE, len(values) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._shift_back[starts]
        return mix64(polynomial + (ends - starts).astype(np.uint64) * GOLDEN_GAMMA)

    def sliding(self, width: int) -> np.ndarray:
        """Hash each window of `width` values. Comparable only with same-width `sliding` hashes."""
        return mix64(
            (self._sums[width:] - self._sums[:-width]) * self._shift_back[:-width]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
