"""N-best text segmentation using a forward Viterbi pass and a backward A* search.

A text's lattice splits wherever no piece can span two adjacent bytes, such as before a word. The
resulting segments, called *units*, repeat often, so the forward pass runs once per distinct unit.
"""

from bisect import insort
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa

from sunledger.llm.arrays import unpack_binary_array
from sunledger.llm.piece_vocabulary import BYTE_PENALTY, Vocabulary

# A path scoring this far below the best has used byte fallback for an in-vocabulary character.
MAX_SCORE_LOSS = BYTE_PENALTY / 2
# Units longer than this are too rare to benefit from vectorization.
_LONG_UNIT_THRESHOLD = 128


class Lattice:
    """Segmentation lattices for a batch of units.

    `ids[bounds[u]:bounds[u + 1]]` is the best path through unit u, and `regret[u]` is the score gap
    between its best and second-best paths.
    """

    def __init__(self, vocabulary: Vocabulary, units: pa.Array):
        self._vocabulary = vocabulary
        self._data, self._offsets = unpack_binary_array(units)
        # Top two scores and best final piece of each unit prefix, indexed by its last byte's position.
        self._forward, self._runner_up = np.empty((2, len(self._data)))
        self._last_piece = np.empty(len(self._data), np.int32)
        is_long = np.diff(self._offsets) > _LONG_UNIT_THRESHOLD
        self._forward_together(np.flatnonzero(~is_long))
        for unit in np.flatnonzero(is_long):
            self._forward_alone(unit)
        ends = self._offsets[1:] - 1
        self._totals = self._forward[ends]
        self.regret = self._totals - self._runner_up[ends]
        self.ids, self.bounds = self._trace_back()

    def best_paths(
        self, units: Sequence[int], n: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield up to `n` best paths through a sequence of units as (score loss, ids per unit).

        A partial path extends backward from the end to a node, whose forward score is an exact
        heuristic for the remainder. Complete paths are therefore dequeued in score order with no
        wasted expansions, and the queue can be pruned to the number of paths still needed.
        """
        spans = [slice(*self._offsets[unit : unit + 2]) for unit in units]
        texts = [self._data[span].tobytes() for span in spans]
        forward = [[0.0, *self._forward[span].tolist()] for span in spans]
        prefix_scores = [0.0, *np.cumsum(self._totals[units]).tolist()]
        queue = [(prefix_scores[-1], len(units), 0, 0.0, None)]
        while (
            n and queue and (loss := prefix_scores[-1] - queue[-1][0]) < MAX_SCORE_LOSS
        ):
            _, unit_idx, node, suffix_score, path = queue.pop()
            if node == 0 and unit_idx == 0:
                ids: list[list[int]] = [[] for _ in units]
                while path is not None:
                    unit_idx, piece, path = path
                    ids[unit_idx].append(piece)
                n -= 1
                yield loss, ids
                continue
            if node == 0:
                unit_idx, node = unit_idx - 1, len(texts[unit_idx - 1])
            for start, piece, score in self._vocabulary.pieces_ending(
                texts[unit_idx], node
            ):
                priority = (
                    prefix_scores[unit_idx]
                    + forward[unit_idx][start]
                    + score
                    + suffix_score
                )
                hypothesis = (
                    priority,
                    unit_idx,
                    start,
                    suffix_score + score,
                    (unit_idx, piece, path),
                )
                # Break ties in LIFO order to avoid exploring equal-score paths breadth-first.
                insort(queue, hypothesis, key=itemgetter(0))
            del queue[:-n]

    def _forward_alone(self, unit: int) -> None:
        span = slice(*self._offsets[unit : unit + 2])
        text = self._data[span].tobytes()
        best = [0.0]
        second_best = [-np.inf]
        best_pieces = []
        for end in range(1, len(text) + 1):
            *alternatives, (total, piece, second_total) = sorted(
                (best[start] + score, piece, second_best[start] + score)
                for start, piece, score in self._vocabulary.pieces_ending(text, end)
            )
            best.append(total)
            second_best.append(
                max(second_total, alternatives[-1][0]) if alternatives else second_total
            )
            best_pieces.append(piece)
        self._forward[span], self._runner_up[span] = best[1:], second_best[1:]
        self._last_piece[span] = best_pieces

    def _forward_together(self, units: np.ndarray) -> None:
        """Run the forward pass vectorized across units, tracking partial trie matches per byte."""
        vocabulary = self._vocabulary
        sizes = np.diff(self._offsets)[units]
        longest_first = np.argsort(-sizes, kind="stable")
        starts = self._offsets[units[longest_first]]
        active_counts = (-sizes[longest_first]).searchsorted(
            -np.arange(sizes.max(initial=0))
        )
        best = np.zeros(len(sizes))
        second_best = np.full(len(sizes), -np.inf)
        unit = node = np.zeros(0, np.int64)
        prefix_best = prefix_second_best = np.zeros(0)
        for step, n_active in enumerate(active_counts.tolist()):
            positions = starts[:n_active] + step
            unit = np.append(unit, np.arange(n_active))
            node = np.append(node, np.zeros(n_active, np.int64))
            node = vocabulary.advance(
                node, self._data[positions].take(unit, mode="clip")
            )
            matches = np.flatnonzero((node > 0) & (unit < n_active))
            unit, node = unit[matches], node[matches]
            prefix_best = np.append(prefix_best, best[:n_active])[matches]
            prefix_second_best = np.append(prefix_second_best, second_best[:n_active])[
                matches
            ]

            piece = vocabulary.piece_at[node]
            score = vocabulary.search_scores[piece]
            total = prefix_best + score
            best = _max_per_group(total, unit, n_active)
            best_pieces = _max_per_group(
                np.where(total == best[unit], piece, -1.0), unit, n_active
            )
            alternatives = np.where(
                piece == best_pieces[unit], prefix_second_best + score, total
            )
            second_best = _max_per_group(alternatives, unit, n_active)
            self._forward[positions], self._runner_up[positions] = best, second_best
            self._last_piece[positions] = best_pieces

    def _trace_back(self) -> tuple[np.ndarray, np.ndarray]:
        on_path = np.zeros(len(self._data), bool)
        starts = self._offsets[:-1]
        cursors = self._offsets[1:] - 1
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._vocabulary.lengths[self._last_piece[cursors]]
            starts, cursors = starts[cursors >= starts], cursors[cursors >= starts]
        positions = np.flatnonzero(on_path)
        return self._last_piece[positions], positions.searchsorted(self._offsets)


def _max_per_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    maxima = np.full(n_groups, -np.inf)
    np.maximum.at(maxima, groups, values)
    return maxima
