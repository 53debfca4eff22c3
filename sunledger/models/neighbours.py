"""Approximate nearest neighbour search over unit vectors, with recall measured on a sample.

The search iteratively refines a k-NN graph. Each pass compares vectors within tiles (consecutive
rows when sorted by a random-projection sign hash) and vectors that share a neighbour, or hub
(NN-descent: Dong, Charikar and Li, 2011). Both kinds of group are bounded in size, so the cost of
a pass is linear in the number of vectors.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_list,
    desc,
    lit,
    row_number,
    struct,
    xxhash64,
)

from sunledger.sources.scratch import materialize

# Number of vectors searched exactly to provide the ground truth for recall.
RECALL_SAMPLE_SIZE = 512
# Number of consecutive vectors, in hash order, that are compared pairwise.
TILE_ROWS = 2048
# Number of neighbours kept per vector in the graph.
GRAPH_DEGREE = 20
MAX_PASSES = 16

_MATCH_SCHEMA = "id BIGINT, neighbour BIGINT, similarity DOUBLE"
_TILES_PER_TASK = 4
_HUB_BATCH_SIZE = 256


def nearest_neighbours(
    vectors: DataFrame, k: int, min_recall: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find the `k` nearest neighbours by dot product for each `id` and unit `vector`.

    Returns `id`, `place` (1-based rank), `neighbour` and their exact `similarity`. Iterates until
    recall is well above `min_recall`, and raises if it is below `min_recall` after `MAX_PASSES`.
    """
    for graph, measured_recall in islice(
        iter_search_passes(vectors, k, tile_rows), MAX_PASSES
    ):
        if measured_recall >= (1 + min_recall) / 2:
            break
    if measured_recall < min_recall:
        raise RuntimeError(
            f"{MAX_PASSES} passes found only {measured_recall:.0%} of the nearest"
        )
    return graph.filter(f"place <= {k}")


def iter_search_passes(
    vectors: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> Iterator[tuple[DataFrame, float]]:
    """Yield the graph and its recall@k on the evaluation sample after each pass.

    A pass scores fewer than `2 * tile_rows + (2 * degree + 1) ** 2` pairs per vector.
    """
    vectors = materialize(vectors.select("id", "vector"))
    n_vectors = vectors.count()
    degree = max(GRAPH_DEGREE, k)

    def match_tiles(seed: int) -> DataFrame:
        return _match_within_tiles(vectors, n_vectors, tile_rows, degree, seed)

    graph = materialize(_keep_top_k(match_tiles(0), degree))
    if n_vectors < 2 * tile_rows:
        yield graph, 1.0
        return
    thresholds = broadcast(_compute_recall_thresholds(vectors, n_vectors, k))
    for seed in count(1):
        sampled_edges = graph.filter(f"place <= {k}").join(thresholds, "id")
        yield graph, sampled_edges.selectExpr(
            "avg(int(similarity >= bar - 1e-9))"
        ).first()[0]
        matches = (
            graph.drop("place")
            .union(match_tiles(seed))
            .union(_match_via_hubs(graph, vectors, degree))
        )
        by_pair = matches.repartition("id").groupBy("id", "neighbour")
        graph = materialize(
            _keep_top_k(by_pair.agg(F.max("similarity").alias("similarity")), degree)
        )


def _compute_recall_thresholds(vectors: DataFrame, n_vectors: int, k: int) -> DataFrame:
    """Return the exact k-th neighbour's similarity as `bar` for up to `RECALL_SAMPLE_SIZE` ids."""
    uniform_hash = xxhash64("id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(uniform_hash * n_vectors <= 2 * RECALL_SAMPLE_SIZE)
        .orderBy(uniform_hash, "id")
        .take(RECALL_SAMPLE_SIZE)
    )
    query_ids = np.array([row.id for row in sample])
    queries = np.array([row.vector for row in sample])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _top_matches(
                query_ids,
                queries,
                batch["id"].to_numpy(),
                _to_matrix(batch["vector"]),
                k,
            )

    exact_neighbours = _keep_top_k(vectors.mapInArrow(search_batches, _MATCH_SCHEMA), k)
    return materialize(
        exact_neighbours.groupBy("id").agg(F.min("similarity").alias("bar"))
    )


def _match_within_tiles(
    vectors: DataFrame, n_vectors: int, tile_rows: int, degree: int, seed: int
) -> DataFrame:
    """Find the top matches within tiles of about `tile_rows` vectors, regardless of hash skew."""

    @arrow_udf("bigint")
    def hash_vectors(column: pa.Array) -> pa.Array:
        matrix = _to_matrix(column)
        hyperplanes = np.random.default_rng(seed).normal(size=(matrix.shape[1], 62))
        return pa.array((matrix @ hyperplanes > 0) @ (1 << np.arange(62)))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            rows = pa.concat_batches(buffered)
            ids = rows["id"].to_numpy()
            matrix = _to_matrix(rows["vector"])
            for tile in np.array_split(
                np.arange(len(ids)), max(1, len(ids) // tile_rows)
            ):
                yield _top_matches(
                    ids[tile], matrix[tile], ids[tile], matrix[tile], degree
                )

    sort_keys = ["signs", xxhash64("id", lit(seed))]
    return (
        vectors.withColumn("signs", hash_vectors("vector"))
        .repartitionByRange(
            max(1, n_vectors // (_TILES_PER_TASK * tile_rows)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(match_partition, _MATCH_SCHEMA)
    )


def _match_via_hubs(graph: DataFrame, vectors: DataFrame, degree: int) -> DataFrame:
    """Find new matches among each vector's neighbours and its closest reverse neighbours."""
    reverse_edges = _keep_top_k(
        graph.selectExpr("neighbour AS id", "id AS neighbour", "similarity"), degree
    )
    hub_members = graph.unionByName(reverse_edges).selectExpr(
        "id AS hub", "neighbour AS id"
    )
    adjacency = graph.groupBy("id").agg(
        F.min("similarity").alias("bar"), collect_list("neighbour").alias("known")
    )
    member = struct("id", "vector", "bar", "known")
    neighbourhoods = (
        hub_members.union(vectors.select("id", "id"))
        .distinct()
        .join(vectors.join(adjacency, "id"), "id")
        .repartition("hub")
        .groupBy("hub")
        .agg(collect_list(member).alias("members"))
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HUB_BATCH_SIZE):
                yield _find_candidate_pairs(
                    batch["members"][start : start + _HUB_BATCH_SIZE]
                )

    return neighbourhoods.mapInArrow(generate_candidates, _MATCH_SCHEMA)


def _find_candidate_pairs(neighbourhoods: pa.ListArray) -> pa.RecordBatch:
    """Return new edges within each neighbourhood that beat the source's weakest current match."""
    ids, vectors, thresholds, neighbour_lists = neighbourhoods.flatten().flatten()
    ids = ids.to_numpy()
    member_idx = _to_padded_indices(neighbourhoods)
    matrix = _to_matrix(vectors)[member_idx]
    is_member = np.diff(member_idx, prepend=-1) > 0
    similarities = matrix @ matrix.swapaxes(1, 2)
    is_better = (
        (similarities > thresholds.to_numpy()[member_idx, None] + 1e-12)
        & is_member[:, None]
        & is_member[:, :, None]
    )
    hub, row, column = is_better.nonzero()
    src = member_idx[hub, row]
    dst = member_idx[hub, column]
    excluded_ids = np.column_stack(
        [ids, neighbour_lists.flatten().to_numpy()[_to_padded_indices(neighbour_lists)]]
    )
    is_new = (excluded_ids[src] != ids[dst, None]).all(axis=1)
    return _build_match_batch(
        ids[src[is_new]], ids[dst[is_new]], similarities[is_better][is_new]
    )


def _to_padded_indices(lists: pa.ListArray) -> np.ndarray:
    """Return one row of flattened-value indices per list, padded by repeating its last index."""
    sizes = lists.value_lengths().to_numpy()[:, None]
    return sizes.cumsum(axis=0) - sizes + np.minimum(np.arange(sizes.max()), sizes - 1)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _top_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    similarities = queries @ candidates.T
    k = min(k + 1, len(candidates))
    top_idx = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(query_ids)), k)
    columns = top_idx.ravel()
    not_self = query_ids[rows] != candidate_ids[columns]
    return _build_match_batch(
        query_ids[rows][not_self],
        candidate_ids[columns][not_self],
        similarities[rows, columns][not_self],
    )


def _build_match_batch(
    ids: np.ndarray, neighbours: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    columns = [ids, neighbours, similarity.clip(-1, 1).round(12)]
    return pa.record_batch(columns, names=["id", "neighbour", "similarity"])


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    return matches.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {k}"
    )
