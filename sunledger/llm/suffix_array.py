"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one block of bytes.

Suffixes are compared only up to a given depth, with the block treated as zero-padded.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sunledger.llm.arrays import concat_ranges

_INITIAL_STRIDE = 8
_MAX_STRIDE = 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (smaller than their successor) are sorted directly. They fill the tail of
    their first byte's bucket. Each L-type suffix sorts after its successor, so their order is
    induced in a single scan.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(data)
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(len(data), np.int64)
    s_type_slots = concat_ranges(
        bucket_ends - np.bincount(data[is_s_type], minlength=256), bucket_ends
    )
    suffix_array[s_type_slots] = _sort_suffixes_by_prefix(
        data, np.flatnonzero(is_s_type), depth
    )

    bucket_heads = bucket_ends - bucket_sizes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce(suffixes: np.ndarray) -> None:
        induced = suffixes[follows_l_type[suffixes]] - 1
        counts = np.bincount(data[induced], minlength=256)
        suffix_array[concat_ranges(bucket_heads, bucket_heads + counts)] = induced[
            np.argsort(data[induced], kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # A run of identical bytes appends to the bucket currently being scanned.
        while cursor < bucket_heads[byte]:
            start, cursor = cursor, bucket_heads[byte]
            induce(suffix_array[start:cursor])
        induce(suffix_array[cursor : bucket_ends[byte]])
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each adjacent suffix pair, capped at `depth`."""
    left, right = suffix_array[:-1], suffix_array[1:]
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for stride_view in _iter_stride_views(data, depth):
        matches = stride_view[left[active]] == stride_view[right[active]]
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, matches.shape[1], matches.argmin(axis=1))
        active = active[all_match]
    return np.minimum(np.minimum(lengths, depth), len(data) - np.maximum(left, right))


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    Within a run of identical bytes, the type is determined by the first byte after the run.
    """
    run_ends = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    is_ascending = np.append(data[:-1] < data[1:], False)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their leading bytes as an integer key, then break ties stride by stride."""
    first_view, *remaining_views = _iter_stride_views(data, depth)
    keys = first_view[suffixes].view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    positions = np.arange(len(suffixes))
    for stride_view in remaining_views:
        equals_previous = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        tied = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
        if len(tied) == 0:
            break
        positions = positions[tied]
        group_bytes = (
            np.cumsum(~equals_previous[tied])
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        key_bytes = np.hstack([group_bytes, stride_view[suffixes[positions]]])
        keys = key_bytes.view(f"S{key_bytes.shape[1]}").ravel()
        order = np.argsort(keys, kind="stable")
        suffixes[positions], keys = suffixes[positions[order]], keys[order]
    return suffixes


def _iter_stride_views(data: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Yield views whose row i holds the next stride of suffix i, until `depth` is reached."""
    padded = np.pad(data, (0, depth + _MAX_STRIDE))
    offset, stride = 0, _INITIAL_STRIDE
    while offset < depth:
        yield sliding_window_view(padded[offset:], stride)
        offset = offset + stride
        stride = min(2 * stride, _MAX_STRIDE)
