"""Near-duplicate detection using LSH banding of SetSketch registers and exact verification.

Documents that match on a band of registers share a bucket. Every candidate pair in a bucket is
resolved without materializing pairs as rows: texts are compared in tiles (comparison groups of
bounded size), which emit only the edges needed to build the connected components.

1. Deduplicate exact copies, keeping the smallest id.
2. Assign each document a leader, the smallest id in any of its buckets. Split each leader's
   documents into blocks, and compare each block internally and against the leader. This connects a
   typical near-duplicate group of any size in linear time.
3. If a bucket still has multiple components, compare its minority members (those outside the
   largest component) against its other blocks. This would be quadratic with many minority members,
   so in that case they are compared with each other only within smaller buckets keyed by their
   rarest shingles. No edges are lost.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from sunledger.llm.batches import (
    Columns,
    to_list_array,
    map_grouped_batches,
    map_batches,
)
from sunledger.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    short_lived_shuffles,
    exclude_documents,
)
from sunledger.llm.rare_shingles import assign_rare_shingle_buckets
from sunledger.llm.shingle_links import SimilarityConfig, ShingleSets, link_within_tiles
from sunledger.operators.components import connected_components
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.sources.scratch import materialize

BLOCK_BYTES = 1 << 20
# Minimum size counted per document, which bounds the number of documents in a block.
_MIN_DOCUMENT_BYTES = 1024
# Above this many minority members, rebucketing is cheaper than direct comparison (same result).
_MAX_MINORITY_MEMBERS = 8


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component of similar documents,
    and `kept` is true if that is its own id. Documents with no words or a null id are never matched
    and always kept. Duplicate rows get the same result, and different texts with the same id may
    merge their groups. `block_bytes` bounds per-task memory and does not affect the result.
    """
    return _find_duplicate_groups(docs, likeness, block_bytes).drop("version")


def remove_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` keeps, preserving all columns."""
    return exclude_documents(
        docs, _find_duplicate_groups(docs, likeness, BLOCK_BYTES).filter("NOT kept")
    )


def _find_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with short_lived_shuffles(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, likeness))
        is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        first_doc = F.min(struct(*DOC_KEY, "size", "buckets")).alias("first")
        unique_docs = sketches.filter(is_eligible).groupBy("digest").agg(first_doc)
        unique_docs = materialize(unique_docs.select("digest", "first.*"))
        components = _find_connected_components(
            unique_docs, texts, likeness, block_bytes
        )
    digest_components = unique_docs.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(component, doc_id) AS component"
    )
    component = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return sketches.join(digest_components, "digest", "left").select(
        *DOC_KEY,
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_texts(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(
            batch["data"], likeness.shingle_words, np.zeros(len(batch), np.int64)
        )
        bands = likeness.bands(shingle_sets.registers)
        contents = batch["data"].to_pylist()
        return {
            **{name: batch[name] for name in DOC_KEY},
            "size": [max(len(content), _MIN_DOCUMENT_BYTES) for content in contents],
            "digest": [xxhash.xxh3_128_digest(content) for content in contents],
            "n_shingles": shingle_sets.sizes,
            "buckets": to_list_array(
                np.arange(len(batch) + 1) * bands.shape[1], bands.ravel()
            ),
        }

    schema = """doc_id LONG, version INT, size INT, digest BINARY, n_shingles LONG,
                buckets ARRAY<LONG>"""
    return map_batches(texts, sketch_texts, schema)


def _find_connected_components(
    unique_docs: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return `doc_id` and `component` for each document that shares a bucket with another."""
    entries = unique_docs.select(*DOC_KEY, "size", explode("buckets").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), expr("count(*) n")
    )
    members = materialize(
        entries.join(
            broadcast_keys_if_small(leaders.filter("n > 1").drop("n")), "bucket"
        )
    )
    doc_blocks = broadcast_keys_if_small(_assign_blocks(members, block_bytes))
    candidates = materialize(texts.join(doc_blocks, DOC_KEY).drop("version").distinct())

    tile_leaders = doc_blocks.selectExpr("block AS tile", "leader AS doc_id").distinct()
    tile_leaders = tile_leaders.join(candidates, "doc_id").filter("tile <> block")
    tiles = candidates.selectExpr(
        "block AS tile", "doc_id AS component", "data"
    ).unionByName(tile_leaders.selectExpr("tile", "doc_id AS component", "data"))
    singletons = doc_blocks.selectExpr("doc_id", "block", "doc_id AS component")
    assignments = broadcast_keys_if_small(
        _relabel_components(singletons, _find_component_merges(tiles, likeness))
    )

    components = assignments.select("doc_id", "component").distinct()
    members = members.select("doc_id", "bucket")
    unresolved_blocks = _collect_unresolved_blocks(members.join(assignments, "doc_id"))
    skewed_blocks = unresolved_blocks.filter(f"n_strays > {_MAX_MINORITY_MEMBERS}")
    if not skewed_blocks.isEmpty():
        minority_ids = skewed_blocks.select(
            explode("strays").alias("doc_id")
        ).distinct()
        minority_docs = broadcast_keys_if_small(minority_ids.join(components, "doc_id"))
        shingle_buckets = assign_rare_shingle_buckets(
            candidates.join(minority_docs, "doc_id"), likeness
        )
        rebucketed = members.join(minority_docs, "doc_id", "left_semi").join(
            assignments, "doc_id"
        )
        unresolved_blocks = _mark_covered_blocks(unresolved_blocks, rebucketed)
        unresolved_blocks = unresolved_blocks.unionByName(
            _collect_unresolved_blocks(shingle_buckets.join(assignments, "doc_id"))
        )
    if unresolved_blocks.isEmpty():
        return components
    tile_members = _build_cross_block_tiles(unresolved_blocks)
    tiles = candidates.join(
        broadcast_keys_if_small(tile_members.join(components, "doc_id")), "doc_id"
    )
    return _relabel_components(
        components,
        _find_component_merges(tiles.select("tile", "component", "data"), likeness),
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the `DOC_KEY` columns, `leader` and `block` for each bucket member."""
    doc_leaders = members.groupBy(*DOC_KEY, "size").agg(F.min("leader").alias("leader"))
    block_counts = doc_leaders.groupBy("leader").agg(
        ceil(F.sum("size") / block_bytes).alias("parts")
    )
    block = xxhash64("leader", pmod(xxhash64("doc_id"), col("parts")))
    return join_summary(doc_leaders, block_counts, ["leader"]).select(
        *DOC_KEY, "leader", block.alias("block")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return each `bucket` that spans multiple blocks and multiple components.

    `largest` is its largest component, and `n_strays` counts the members outside that component.
    """
    return broadcast_keys_if_small(
        members.groupBy("bucket", "component")
        .agg(
            count("*").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            max_by("component", "n").alias("largest"),
            expr("sum(n) - max(n)").alias("n_strays"),
            expr("count(*) > 1 AND min(low) < max(high)").alias("open"),
        )
        .filter("open")
        .drop("open")
    )


def _collect_unresolved_blocks(members: DataFrame) -> DataFrame:
    """Return one row per `block` of each unresolved `bucket`, with arrays of its document ids.

    `everyone` lists all members and `strays` lists the minority members. Both are bounded by the
    block size, and even a very large group needs few rows downstream.
    """
    return materialize(
        members.join(_find_unresolved_buckets(members), "bucket")
        .groupBy("bucket", "block", "n_strays")
        .agg(
            collect_set("doc_id").alias("everyone"),
            expr("collect_set(doc_id) FILTER (WHERE component <> largest)").alias(
                "strays"
            ),
        )
        .withColumn("covered", lit(False))
    )


def _mark_covered_blocks(blocks: DataFrame, rebucketed: DataFrame) -> DataFrame:
    """Mark a bucket's block as `covered` if all of its members are in `rebucketed`.

    The rare-shingle buckets resolve every pair of rebucketed documents, so a bucket is retained
    only if it has an uncovered block.
    """
    counts = rebucketed.groupBy("bucket", "block").agg(
        count_distinct("doc_id").alias("n")
    )
    blocks = materialize(
        blocks.join(counts, ["bucket", "block"], "left")
        .withColumn("covered", expr("n <=> size(everyone)"))
        .drop("n")
    )
    return blocks.join(
        broadcast_keys_if_small(
            blocks.filter("NOT covered").select("bucket").distinct()
        ),
        "bucket",
    )


def _build_cross_block_tiles(blocks: DataFrame) -> DataFrame:
    """Return `tile` and `doc_id` rows such that every unresolved pair in a bucket shares a tile.

    An unresolved pair spans two blocks and two components, so it includes at least one minority
    member. Each pair of blocks gets one tile across all buckets, unless both are `covered`.
    """
    minority_blocks = blocks.filter("size(strays) > 0").selectExpr(
        "bucket", "block AS origin", "strays", "covered AS origin_covered"
    )
    return (
        minority_blocks.join(blocks.drop("strays"), "bucket")
        .filter("origin <> block AND NOT (covered AND origin_covered)")
        .groupBy(
            expr("xxhash64(least(origin, block), greatest(origin, block))").alias(
                "tile"
            )
        )
        .agg(collect_list(concat("strays", "everyone")).alias("seats"))
        .select("tile", explode(array_distinct(flatten("seats"))).alias("doc_id"))
    )


def _find_component_merges(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each linked `component` to `merged`, the smallest id in its connected group."""

    def find_edges(batch: pa.RecordBatch) -> Columns:
        components = batch["component"].to_numpy()
        roots = link_within_tiles(
            batch["data"], batch["tile"].to_numpy(), components, likeness
        )
        components, roots = components[roots != components], roots[roots != components]
        return {
            "component": np.append(components, roots),
            "root": np.append(roots, roots),
        }

    edges = materialize(
        map_grouped_batches(tiles, "tile", find_edges, "component LONG, root LONG")
    )
    # Each tile emits star graphs, so only nodes shared by multiple stars need further merging.
    min_roots = broadcast_keys_if_small(
        edges.groupBy("component").agg(F.min("root").alias("node"))
    )
    connected = connected_components(
        edges.join(min_roots, "component").select("root", "node")
    )
    merged = min_roots.join(connected.toDF("node", "smallest"), "node", "left")
    return merged.selectExpr("component", "coalesce(smallest, node) AS merged")


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = join_summary(df, merges, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
