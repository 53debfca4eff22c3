"""Vectorized word splitting and tokenization for batches of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa

from sunledger.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    sequence_indices,
    pack_binary_array,
    find_true_runs,
    unpack_binary_array,
)

# Maps letters and digits in the Basic Multilingual Plane to lowercase, and everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if char.isalnum() else 0
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


def is_capital(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | (is_capital(data).view(np.uint8) << 5)


class Words:
    """Words split on ASCII whitespace and dictionary-encoded, with one id per distinct word."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends = find_true_runs(self.in_word, bounds)
        encoded = pack_binary_array(
            data[self.in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.bounds = starts.searchsorted(bounds)
        self.text = sequence_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike ids, hashes are stable across batches."""
        data, bounds = unpack_binary_array(self._vocabulary)
        return RollingHash(data).between(bounds[:-1], bounds[1:])[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][self.text] - np.arange(len(self.ids))

    def phrase_ids(
        self, starts: np.ndarray, sizes: np.ndarray, scopes: np.ndarray
    ) -> np.ndarray:
        """Return a zero-based id for each phrase, unique to its word sequence and scope."""
        ids, padding_id = scopes, len(self._vocabulary)
        for i in range(sizes.max(initial=0)):
            word_ids = np.where(
                i < sizes, self.ids.take(starts + i, mode="clip"), padding_id
            )
            ids = pd.factorize(ids * (padding_id + 1) + word_ids)[0]
        return ids


class Tokens:
    """Alphanumeric tokens with case-insensitive hashes."""

    def __init__(self, texts: pa.Array):
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        self._joined = "".join(strings)
        self._text_starts = sizes_to_offsets(
            np.array([len(string) for string in strings])
        )
        code_points = np.frombuffer(self._joined.encode("utf-32-le"), np.uint32)
        case_folded = _CASE_FOLD_TABLE.take(code_points, mode="clip")
        self._starts, self._ends = find_true_runs(case_folded > 0, self._text_starts)
        self._rolling = RollingHash(case_folded)
        self.hashes = self._rolling.between(self._starts, self._ends)
        self.bounds = self._starts.searchsorted(self._text_starts)
        self.text = sequence_indices(self.bounds)

    def offsets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given tokens' start and end offsets within their texts, in code points."""
        text_starts = self._text_starts[self.text[indices]]
        return self._starts[indices] - text_starts, self._ends[indices] - text_starts

    def spelling(self, indices: np.ndarray) -> list[str]:
        spans = zip(
            self._starts[indices].tolist(), self._ends[indices].tolist(), strict=True
        )
        return [self._joined[start:end] for start, end in spans]

    def prefix_hashes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first `length` characters of each given token, or return 0 if it is shorter."""
        starts = self._starts[indices]
        ends = self._ends[indices]
        hashes = self._rolling.between(starts, np.minimum(starts + length, ends))
        return np.where(ends - starts >= length, ~hashes, 0)
