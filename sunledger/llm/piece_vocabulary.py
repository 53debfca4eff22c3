"""SentencePiece vocabulary and scores, with the lookup structures used for lattice search."""

import os
from collections.abc import Mapping, Sequence
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from sunledger.llm.arrays import pack_binary_array, unpack_binary_array

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Search penalty for byte fallback pieces, high enough that they are used only as a last resort.
BYTE_PENALTY = 2.0**14
# Byte pieces are reported as scoring this far below the rarest piece, like unknown characters.
_UNKNOWN_PENALTY = 10
# Added to every rank because the earliest BPE merges have roughly equal frequencies.
_RANK_OFFSET = 100
# Scores are quantized to multiples of this so that sums are exact in any order.
_RESOLUTION = 2.0**-16


class Vocabulary:
    """UTF-8 encoded pieces and their log-probabilities, indexed by a trie.

    `pieces` maps a piece's text, with plain spaces, to its id and score. `byte_ids` are the ids of
    the 256 fallback pieces. With `leading_space`, a space is prepended to each non-empty text.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        leading_space: bool = True,
    ):
        self.leading_space = leading_space
        ids = [piece_id for piece_id, _ in pieces.values()]
        bytes_by_id = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        bytes_by_id |= {
            piece_id: text.encode() for text, (piece_id, _) in pieces.items()
        }
        encoded_pieces = [
            bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 1)
        ]
        self._spellings = pa.array(encoded_pieces, pa.large_binary())
        self.id_of = {
            piece_bytes: piece_id for piece_id, piece_bytes in bytes_by_id.items()
        }
        self.lengths = np.array([len(piece_bytes) for piece_bytes in encoded_pieces])
        self._longest = int(self.lengths.max())

        self.scores = np.zeros(len(encoded_pieces))
        self.scores[ids] = [score for _, score in pieces.values()]
        self.scores = np.round(self.scores / _RESOLUTION) * _RESOLUTION
        self.scores[byte_ids] = self.scores.min() - _UNKNOWN_PENALTY
        # The last entry is a sentinel for id -1, which marks non-terminal trie nodes.
        self.search_scores = np.append(self.scores, -np.inf)
        self.search_scores[byte_ids] = -BYTE_PENALTY

        prefixes = sorted(
            {text[:end] for text in self.id_of for end in range(1, len(text) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.array([self.id_of.get(prefix, -1) for prefix in nodes])
        self._pairs = np.zeros(1 << 16, bool)
        self._pairs[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model with byte fallback, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

        Unigram models provide log-probabilities. BPE models only provide ranks, so probabilities
        are estimated with the Zipf-Mandelbrot law. The most likely segmentation then usually, but
        not always, matches the one produced by the BPE merges.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so not every text can be encoded"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / (_RANK_OFFSET + np.arange(len(ids)))
            scores = np.log(weights / weights.sum())
        texts = (piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(ids))
        pieces = dict(zip(texts, zip(ids, scores.tolist(), strict=True), strict=True))
        return cls(pieces, byte_ids, model.normalize("a").startswith(SPACE_MARK))

    def advance(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) if there is no transition."""
        return self._edges.get_indexer(nodes << 8 | data) + 1

    def pieces_ending(self, text: bytes, end: int) -> list[tuple[int, int, float]]:
        """Return (start, id, search score) for each piece that is a suffix of `text[:end]`."""
        return [
            (start, piece, self.search_scores.item(piece))
            for start in range(max(0, end - self._longest), end)
            if (piece := self.id_of.get(text[start:end])) is not None
        ]

    def may_join(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that occur in at least one piece."""
        return self._pairs.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def prepare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes to tokenize and their offsets, adding leading spaces if enabled."""
        data, bounds = unpack_binary_array(texts)
        starts = bounds[:-1][(np.diff(bounds) > 0) & self.leading_space]
        return np.insert(data, starts, ord(" ")), bounds + starts.searchsorted(bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to bytes, skipping control pieces and unknown ids."""
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(self.lengths)))
        data, piece_bounds = unpack_binary_array(
            self._spellings.take(ids[valid_indices])
        )
        bounds = piece_bounds[valid_indices.searchsorted(bounds)]
        starts = bounds[:-1][(np.diff(bounds) > 0) & self.leading_space]
        added_spaces = starts[data[starts] == ord(" ")]
        return pack_binary_array(
            np.delete(data, added_spaces), bounds - added_spaces.searchsorted(bounds)
        )
