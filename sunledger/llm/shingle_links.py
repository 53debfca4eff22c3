"""Shingle sets for a batch of texts, and near-duplicate linking within a task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from sunledger.llm import set_sketch
from sunledger.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    count_true_per_sequence,
    concat_ranges,
    sorted_distinct,
    unpack_binary_array,
)
from sunledger.llm.words import Words, ascii_lower


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `similarity`. `miss_rate` bounds the LSH false-negative rate for pairs
    exactly at the threshold; the rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingles need a word, and similarity must lie in (0, 1]")

    def bands(self, registers: np.ndarray) -> np.ndarray:
        return set_sketch.bands(
            registers, set_sketch.choose_band_width(self.similarity, self.miss_rate)
        )

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )


class ShingleSets:
    """The distinct shingles of each ASCII-lowercased text, and their sketch.

    A text shorter than `shingle_words` has a single shingle made of all its words. Shingle ids are
    exact rather than hash-based, and texts in different `scopes` never share an id.
    """

    def __init__(self, texts: pa.Array, shingle_words: int, scopes: np.ndarray):
        data, offsets = unpack_binary_array(texts)
        words = Words(ascii_lower(data), offsets)
        required_words = np.minimum(np.diff(words.bounds), shingle_words)[words.text]
        starts = np.flatnonzero(words.remaining() >= required_words)
        lengths = required_words[starts]
        text_idx = words.text[starts]
        ids = words.phrase_ids(starts, lengths, scopes[text_idx])
        entries = sorted_distinct(text_idx << 32 | ids)
        self._ids = entries & 0xFFFFFFFF
        self.bounds = entries.searchsorted(np.arange(len(offsets)) << 32)
        self._marked = np.zeros(len(ids), bool)
        self.sizes = np.diff(self.bounds)

        hashes = np.zeros(len(ids), np.uint64)
        hashes[ids] = RollingHash(words.hashes()).between(starts, starts + lengths)
        self.hashes = hashes[self._ids]

    @cached_property
    def registers(self) -> np.ndarray:
        return set_sketch.sketch(self.hashes, self.bounds)

    def shared(self) -> np.ndarray:
        """Count the shingles of each text that also occur in another text."""
        return count_true_per_sequence(
            np.bincount(self._ids)[self._ids] > 1, self.bounds
        )

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's intersection size. All pairs in a scope must have the same `left`."""
        left_shingles = self._members(sorted_distinct(left))
        self._marked[left_shingles] = True
        sizes = count_true_per_sequence(
            self._marked[self._members(right)], sizes_to_offsets(self.sizes[right])
        )
        self._marked[left_shingles] = False
        return sizes

    def _members(self, texts: np.ndarray) -> np.ndarray:
        return self._ids[concat_ranges(self.bounds[texts], self.bounds[texts + 1])]


def link_within_tiles(
    texts: pa.Array, tiles: np.ndarray, components: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Link near-duplicates within each tile and return each text's smallest connected component id.

    The texts of a tile must be contiguous. Each text in turn is the pivot and is compared with the
    later texts not yet connected to it, so a tile of near-duplicates finishes in one iteration.
    Candidate pairs are filtered by an upper bound on their overlap, a shared LSH band and the
    sketch estimate, then verified by exact Jaccard similarity.
    """
    tile_idx = pd.factorize(tiles)[0]
    shingle_sets = ShingleSets(texts, config.shingle_words, tile_idx)
    registers = shingle_sets.registers
    sizes = shingle_sets.sizes
    bands = config.bands(shingle_sets.registers)
    min_estimate = config.similarity - set_sketch.estimate_tolerance(config.similarity)
    shared_counts = shingle_sets.shared()

    def passes_overlap_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(shared_counts[a], shared_counts[b])
        return config.is_reached(max_overlap, sizes[a] + sizes[b] - max_overlap)

    def shares_lsh_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (bands[a] == bands[b]).any(axis=1)

    def passes_sketch_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        estimate = set_sketch.estimate_similarity(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        return estimate >= min_estimate

    def passes_exact_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        intersection = shingle_sets.common(a, b)
        return config.is_reached(intersection, sizes[a] + sizes[b] - intersection)

    cluster_ids = pd.factorize(tile_idx * len(tile_idx) + pd.factorize(components)[0])[
        0
    ]
    tile_offsets = sizes_to_offsets(np.bincount(tile_idx))
    pivots = tile_offsets[:-1]
    while len(pivots):
        ends = tile_offsets[tile_idx[pivots] + 1]
        pairs = np.stack(
            [np.repeat(pivots, ends - pivots - 1), concat_ranges(pivots + 1, ends)]
        )
        pairs = pairs[:, cluster_ids[pairs[0]] != cluster_ids[pairs[1]]]
        pivots = sorted_distinct(pairs[0]) + 1
        for predicate in (
            passes_overlap_bound,
            shares_lsh_band,
            passes_sketch_estimate,
            passes_exact_jaccard,
        ):
            if pairs.size:
                pairs = pairs[:, predicate(*pairs)]
        merged_ids = np.arange(len(cluster_ids))
        merged_ids[cluster_ids[pairs[1]]] = cluster_ids[pairs[0]]
        cluster_ids = merged_ids[cluster_ids]

    min_component = np.full(len(cluster_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_component, cluster_ids, components)
    return min_component[cluster_ids]
