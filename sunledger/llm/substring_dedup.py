"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned by content. A
window's *anchor* (minimizer) is the smallest hash among its shorter substrings, so equal windows
have equal anchors. Consecutive windows with the same anchor form a *segment*. Segments are shuffled
by anchor, and each task builds suffix arrays over small blocks of them. Matching windows always
end up in the same block.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    length,
    lit,
    struct,
)

from sunledger.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    sequence_indices,
    find_true_runs,
    unpack_binary_array,
)
from sunledger.llm.batches import Columns, map_grouped_batches, map_batches
from sunledger.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    disable_broadcast,
    short_lived_shuffles,
)
from sunledger.llm.suffix_array import build_lcp_array, build_suffix_array
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.sources.scratch import materialize

MIN_BYTES = 400
BLOCK_BYTES = 1 << 20
# Small enough for a batch's hash and suffix arrays to stay in the CPU cache.
_MAX_BATCH_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-long substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never span two documents. All occurrences are removed, so duplicate rows both lose their text.
    Texts shorter than `min_bytes` are unchanged. `block_bytes` limits how much one anchor
    contributes to a suffix array and does not affect the result.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, exclusive `end`) and the
    `kept` bytes, which are binary because a span boundary may split a multi-byte character.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = select_keyed_texts(docs)
    anchor_sizes = sorted(
        {max(1, min_bytes // 8), min_bytes - min_bytes // 25, min_bytes}
    )
    with short_lived_shuffles(docs.sparkSession):
        texts_with_counts = texts.withColumn("copies", lit(1).cast("long"))
        spans = _find_repeated_spans(
            texts_with_counts, DOC_KEY, min_bytes, anchor_sizes, block_bytes
        )
        spans_by_doc = spans.groupBy(*DOC_KEY).agg(
            collect_set(array("start", "end")).alias("spans")
        )
        spans_by_doc = disable_broadcast(materialize(spans_by_doc))
    return map_batches(
        join_summary(texts, spans_by_doc, DOC_KEY, "left"),
        _remove_repeated_spans,
        "doc_id LONG, n_bytes LONG, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY",
    )


def _find_repeated_spans(
    texts: DataFrame,
    key_cols: Sequence[str],
    window_size: int,
    anchor_sizes: Sequence[int],
    block_bytes: int,
) -> DataFrame:
    """Return `key_cols`, `start` and `end` of spans that cover exactly the repeated windows.

    An anchor in a very common passage is a skewed key whose segments exceed `block_bytes`. Those
    segments can only match each other, so they are treated as separate texts and recursively
    repartitioned by longer anchors. The longest anchor is the whole window, at which point all
    segments with the same anchor are identical.
    """
    anchor_size, *remaining_sizes = anchor_sizes
    segments = materialize(
        _split_into_segments(texts, key_cols, window_size, anchor_size)
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("n"))
    candidates = materialize(
        join_summary(segments, anchor_counts.filter("n > 1").drop("n"), ["anchor"])
    )
    distinct_segments = materialize(_deduplicate_segments(candidates, texts, key_cols))

    anchor_bytes = distinct_segments.groupBy("anchor").agg(F.sum("size").alias("load"))
    skewed_anchors = broadcast_keys_if_small(
        anchor_bytes.filter(
            lit(bool(remaining_sizes)) & (col("load") > block_bytes)
        ).drop("load")
    )
    spans = _find_repeated_windows(
        distinct_segments.join(skewed_anchors, "anchor", "left_anti"), window_size
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = distinct_segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).select("digest", "copies", "data")
        spans = spans.unionByName(
            _find_repeated_spans(
                skewed_segments, ["digest"], window_size, remaining_sizes, block_bytes
            )
        )
    segment_spans = materialize(spans).toDF("segment", "first", "last")
    return candidates.join(segment_spans, "segment").selectExpr(
        *key_cols, "start + first AS start", "start + stretch + last AS end"
    )


def _split_into_segments(
    texts: DataFrame, key_cols: Sequence[str], window_size: int, anchor_size: int
) -> DataFrame:
    """Split texts into segments and return each segment's location, `anchor` and digest.

    A segment ends at the window that starts with its anchor, so no window repeats within a segment.
    Periodic text therefore yields a run of identical segments. Each run is collapsed into one row,
    where `copies` is the count and `stretch` is the distance from the first start to the last.
    """

    def find_segments(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_array(batch["data"])
        hashes = RollingHash(np.pad(data, (0, window_size))).sliding(anchor_size)
        anchors = _sliding_minimum(hashes, window_size - anchor_size + 1)
        start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
        is_boundary = np.roll(
            (anchors != np.roll(anchors, -1)) | (anchors == hashes[: len(anchors)]), 1
        )
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[text_idx]
        starts, sizes, text_idx = (
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds] + window_size - 1,
            text_idx[in_bounds],
        )

        view = memoryview(data)
        extents = zip(starts.tolist(), sizes.tolist(), strict=True)
        digests = np.array(
            [
                xxhash.xxh3_128_digest(view[start : start + size])
                for start, size in extents
            ],
            object,
        )
        is_run_start = np.ones(len(starts) + 1, bool)
        is_run_start[1:-1] = (digests[1:] != digests[:-1]) | (
            text_idx[1:] != text_idx[:-1]
        )
        first = np.flatnonzero(is_run_start[:-1])
        last = np.flatnonzero(is_run_start[1:])
        return {
            **{name: batch[name].take(text_idx[first]) for name in key_cols},
            "copies": batch["copies"].to_numpy()[text_idx[first]] * (last - first + 1),
            "start": starts[first] - offsets[text_idx[first]],
            "stretch": starts[last] - starts[first],
            "size": sizes[first],
            "anchor": anchors[starts[first]].view(np.int64),
            "segment": digests[first],
        }

    schema = f"""{texts.select(*key_cols).schema.toNullable().toDDL()}, copies LONG, start INT,
                 stretch INT, size INT, anchor LONG, segment BINARY"""
    eligible_texts = texts.filter(length("data") >= window_size)
    return map_batches(eligible_texts, find_segments, schema, _MAX_BATCH_BYTES)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct segment's bytes, read from one occurrence, and its total `copies`."""
    segment_cols = ["segment", "anchor", "size"]
    segments_by_text = (
        segments.groupBy(*segment_cols)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*key_cols, "start")).alias("place"),
        )
        .select(*segment_cols, "copies", "place.*")
        .groupBy(*key_cols)
        .agg(collect_list(struct(*segment_cols, "copies", "start")).alias("wanted"))
    )

    def read_segments(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_array(batch["data"])
        digests, anchors, sizes, copies, relative_starts = (
            batch["wanted"].flatten().flatten()
        )
        starts = (
            np.repeat(offsets[:-1], batch["wanted"].value_lengths())
            + relative_starts.to_numpy()
        )
        extents = zip(starts.tolist(), sizes.to_pylist(), strict=True)
        content = [data[start : start + size].tobytes() for start, size in extents]
        return dict(
            digest=digests, anchor=anchors, size=sizes, copies=copies, data=content
        )

    source_texts = join_summary(
        texts, disable_broadcast(segments_by_text), key_cols
    ).select("data", "wanted")
    schema = "digest BINARY, anchor LONG, size INT, copies LONG, data BINARY"
    # Duplicate input rows emit the same segments, so deduplicate the output.
    return map_batches(source_texts, read_segments, schema).distinct()


def _find_repeated_windows(segments: DataFrame, window_size: int) -> DataFrame:
    """Return `digest`, `start` and `end` for each run of repeated windows in a segment."""

    def match_suffixes(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_array(batch["data"])
        segment_idx = sequence_indices(offsets)
        suffix_array = build_suffix_array(data, window_size)
        windows = suffix_array[
            suffix_array + window_size <= offsets[1:][segment_idx[suffix_array]]
        ]
        differs_from_next = build_lcp_array(data, windows, window_size) < window_size
        substring_ids = sizes_to_offsets(differs_from_next)
        occurrences = np.bincount(
            substring_ids, batch["copies"].to_numpy()[segment_idx[windows]]
        )
        is_repeated = np.zeros(len(data), bool)
        is_repeated[windows] = occurrences[substring_ids] > 1
        starts, ends = find_true_runs(is_repeated, offsets)
        segment_starts = offsets[segment_idx[starts]]
        return {
            "digest": batch["digest"].take(segment_idx[starts]),
            "start": starts - segment_starts,
            "end": ends + window_size - 1 - segment_starts,
        }

    schema = "digest BINARY, start INT, end INT"
    return map_grouped_batches(
        segments.drop("size"), "anchor", match_suffixes, schema, _MAX_BATCH_BYTES
    )


def _remove_repeated_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["data"].to_pylist()
    removed_spans = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "removed": removed_spans,
        "kept": list(map(_bytes_outside_spans, texts, removed_spans)),
    }


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
