"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from sunledger.llm.arrays import RollingHash, sizes_to_offsets


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A sequence of hashed tokens, with a mask marking those already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of `length` unmarked tokens."""
        marked_cumsum = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._rolling.sliding(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Earlier tiles are at least as long, so any overlapping tile covers one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length `min_match`.

    Tiles never overlap and may occur in any order. Ties in length are broken by the earliest
    position in the pattern, then in the text.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles: list[Tile] = []
    length = min(len(pattern), len(text)) + 1
    while (
        length := _longest_match_length(*sequences, min_match, length - 1)
    ) >= min_match:
        tiles += _mark_matches(*sequences, length)
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a hash.

    Returns a value below `min_length` if there is no match.
    """
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if np.isin(pattern.free_windows(length)[1], text.free_windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, key in zip(
        text_starts[in_pattern].tolist(), text_hashes[in_pattern].tolist(), strict=True
    ):
        starts_by_hash[key].append(start)

    tiles = []
    for start, key in zip(
        pattern_starts.tolist(), pattern_hashes.tolist(), strict=True
    ):
        if key not in starts_by_hash or not pattern.is_free(start, length):
            continue
        candidates = starts_by_hash[key]
        window = pattern.tokens[start : start + length]
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for text_start in candidates:
            if (
                text.is_free(text_start, length)
                and (text.tokens[text_start : text_start + length] == window).all()
            ):
                pattern.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
