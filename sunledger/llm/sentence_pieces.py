"""N-best encoding of texts into SentencePiece ids, and decoding of ids back into text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from sunledger.llm.arrays import (
    sizes_to_offsets,
    sequence_indices,
    pack_binary_array,
    concat_ranges,
)
from sunledger.llm.batches import Columns, to_list_array, map_batches
from sunledger.llm.frames import select_keyed_texts
from sunledger.llm.piece_lattice import MAX_SCORE_LOSS, Lattice
from sunledger.llm.piece_vocabulary import Vocabulary

N_BEST = 4
# Each distinct word is encoded once per batch, so larger batches save more work.
_MAX_BATCH_BYTES = 1 << 21
_ENCODED_SCHEMA = """doc_id LONG, n_pieces LONG, score DOUBLE, round_trip BOOLEAN, ids ARRAY<INT>,
              alternatives ARRAY<STRUCT<
                  score: DOUBLE, edits: ARRAY<STRUCT<start: INT, end: INT, ids: ARRAY<INT>>>>>"""

Edit = tuple[int, int, list[int]]


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST) -> DataFrame:
    """Encode each full text as up to `n_best` of its most likely segmentations.

    Returns `doc_id`; the best segmentation's `n_pieces`, log-probability `score` and `ids`;
    `round_trip`, whether those ids decode back to the text; and the remaining segmentations as
    `alternatives`, best first. Alternatives differ from the best in only a few words, so each is
    stored as `edits` that replace `ids[start:end]`; `ranked_segmentations` expands them. Ties are
    broken deterministically.

    Encoding is lossless: texts are not normalised, and out-of-vocabulary characters use byte
    fallback. An empty or null text has no ids, score 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")

    def encode_texts(batch: pa.RecordBatch) -> Columns:
        data, offsets = vocabulary.prepare(batch["data"])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.may_join(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = pack_binary_array(data, boundaries).dictionary_encode()
        lattice = Lattice(vocabulary, dict_encoded.dictionary)
        units = dict_encoded.indices.to_numpy()

        starts = lattice.bounds[units]
        ends = lattice.bounds[units + 1]
        ids = lattice.ids[concat_ranges(starts, ends)]
        unit_id_offsets = sizes_to_offsets(ends - starts)
        text_unit_offsets = boundaries.searchsorted(offsets)
        text_id_offsets = unit_id_offsets[text_unit_offsets]
        scores = np.bincount(
            sequence_indices(text_id_offsets), vocabulary.scores[ids], len(batch)
        )
        alternatives = []
        for score, (start, end) in zip(
            scores.tolist(), pairwise(text_unit_offsets), strict=True
        ):
            paths = _find_alternative_paths(
                lattice, units[start:end], unit_id_offsets[start:], n_best - 1
            )
            alternatives.append([(score - loss, edits) for loss, edits in paths])
        return {
            "doc_id": batch["doc_id"],
            "n_pieces": np.diff(text_id_offsets),
            "score": scores,
            "round_trip": pc.equal(
                vocabulary.decode(ids, text_id_offsets), batch["data"]
            ),
            "ids": to_list_array(text_id_offsets, ids),
            "alternatives": alternatives,
        }

    return map_batches(
        select_keyed_texts(docs).drop("version"),
        encode_texts,
        _ENCODED_SCHEMA,
        _MAX_BATCH_BYTES,
    )


def ranked_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode the output of `encode` into one row per segmentation.

    Returns `doc_id`, a 1-based `rank`, `score` and the full `ids`.
    """
    edited_ids_sql = """aggregate(reverse(other.edits), ids, (so_far, edit) -> concat(
                    slice(so_far, 1, edit.start), edit.ids,
                    slice(so_far, edit.end + 1, size(so_far))))"""
    return encoded.selectExpr(
        "doc_id",
        f"""inline(concat(
                array(named_struct('rank', 1, 'score', score, 'ids', ids)),
                transform(alternatives, (other, i) ->
                    named_struct('rank', i + 2, 'score', other.score, 'ids', {edited_ids_sql}))))""",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids into text.

    Null arrays, null or unknown ids and control pieces decode to the empty string. Invalid UTF-8
    bytes become the replacement character.
    """

    def decode_ids(sequences: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        flat_ids = sequences.flatten().fill_null(-1).to_numpy()
        return vocabulary.decode(flat_ids, offsets).cast(pa.binary())

    return make_valid_utf8(arrow_udf(decode_ids, "binary")(ids).cast("string"))


def _find_alternative_paths(
    lattice: Lattice, units: np.ndarray, unit_id_offsets: np.ndarray, max_paths: int
) -> list[tuple[float, list[Edit]]]:
    """Return the score loss and edits of up to `max_paths` next-best paths through a text's units.

    A path that deviates from the best path in a unit loses at least that unit's regret. Only the
    `max_paths` lowest-regret units need to be searched: deviating in any one of them gives a path
    no worse than deviating in any other unit.
    """
    regret = lattice.regret[units]
    lowest_regret_idx = np.argsort(regret, kind="stable")[:max_paths]
    candidate_idx = np.sort(
        lowest_regret_idx[regret[lowest_regret_idx] < MAX_SCORE_LOSS]
    )
    starts = (unit_id_offsets[candidate_idx] - unit_id_offsets[0]).tolist()
    candidate_units = units[candidate_idx].tolist()
    best_path = [
        lattice.ids[slice(*lattice.bounds[unit : unit + 2])].tolist()
        for unit in candidate_units
    ]
    alternatives = []
    for loss, path in lattice.best_paths(candidate_units, max_paths + 1):
        changes = zip(starts, best_path, path, strict=True)
        if edits := [
            (start, start + len(old), new) for start, old, new in changes if new != old
        ]:
            alternatives.append((loss, edits))
    return alternatives[:max_paths]
