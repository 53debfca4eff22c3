"""Connected components of a graph with long chains and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from sunledger.operators.joins import join_summary
from sunledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component`, the smallest node ID in that component.

    `edges` has two BIGINT columns. Each iteration maps every node to the node with the lowest hash
    within two hops and merges nodes with the same target. A star collapses at once and a chain
    shrinks to a third, so the iteration count is logarithmic in the size of the largest component
    (local contraction: Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    edges = materialize(_symmetrize_edges(edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_find_contraction_targets(edges, seed=len(mappings)))
        mapped = edges.join(mapping, "node").join(
            mapping.toDF("neighbour", "other"), "neighbour"
        )
        edges = materialize(_symmetrize_edges(mapped.select("target", "other")))
        mappings.append(mapping)

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse order so that the small tables are joined first.
    roots = mappings.pop().toDF("node", "home")
    for mapping in reversed(mappings):
        roots = mapping.join(roots.toDF("target", "home"), "target", "left").selectExpr(
            "node", "coalesce(home, target) AS home"
        )
    roots = materialize(roots)
    component_ids = roots.groupBy("home").agg(F.min("node").alias("component"))
    return join_summary(roots, component_ids, ["home"]).drop("home")


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_target = min_by("target", xxhash64(lit(seed), "target")).alias("target")
    candidates = edges.selectExpr(
        "neighbour", "explode(array(neighbour, node)) AS target"
    )
    one_hop_targets = candidates.groupBy("neighbour").agg(min_hash_target)
    return (
        join_summary(edges, one_hop_targets, ["neighbour"])
        .groupBy("node")
        .agg(min_hash_target)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .distinct()
    )
