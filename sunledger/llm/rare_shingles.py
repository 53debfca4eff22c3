"""Rebucket texts that collide in an LSH band without being similar, such as templated pages.

Uses prefix and positional filtering (Xiao et al., 2008). Under a global shingle ordering, the first
shingle shared by two similar texts must appear early in both, because enough shingles must remain
to reach the similarity threshold. Ordering by ascending frequency keeps template shingles out of
the prefixes without missing any similar pair.

Shingle frequencies are computed over all texts, but are pre-aggregated per block before the
shuffle. Template shingles therefore do not become hot keys, however many pages share them.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from sunledger.llm.arrays import sequence_indices
from sunledger.llm.batches import Columns, map_grouped_batches
from sunledger.llm.shingle_links import SimilarityConfig, ShingleSets
from sunledger.operators.joins import broadcast_keys_if_small
from sunledger.sources.scratch import materialize


def assign_rare_shingle_buckets(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `bucket` such that similar texts in different components share a bucket.

    `texts` must have `doc_id`, `component`, `data` and a `block` of bounded size. The block
    assignment does not affect the result. A text with no possible match may get no bucket.
    """
    shingles = materialize(count_shingles_by_block(texts, config.shingle_words))
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(F.sum("n").alias("n"), expr("min(low) < max(high) AS bridges"))
        .where("bridges")
        .drop("bridges")
    )
    frequencies = shingles.select("block", "bucket").join(
        broadcast_keys_if_small(shared_shingles), "bucket"
    )
    prefixes = materialize(_select_prefix_shingles(texts, frequencies, config))
    size_limits = prefixes.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")
    )
    return materialize(
        prefixes.join(
            broadcast_keys_if_small(size_limits.where("smallest <= furthest")), "bucket"
        )
        .where("smallest <= reach AND n_shingles <= furthest")
        .select("doc_id", "bucket")
    )


def count_shingles_by_block(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct shingle in each `block`, with the shingle hash as `bucket`.

    `n` counts the block's texts that contain the shingle, and `low` and `high` are their minimum
    and maximum component ids.
    """

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(
            batch["data"], shingle_words, np.zeros(len(batch), np.int64)
        )
        occurrences = (
            batch.select(["block", "component"])
            .take(sequence_indices(shingle_sets.bounds))
            .to_pandas()
        )
        occurrences["bucket"] = shingle_sets.hashes.view(np.int64)
        grouped = occurrences.groupby(["block", "bucket"], sort=False)["component"]
        return dict(grouped.agg(n="size", low="min", high="max").reset_index())

    schema = "block LONG, bucket LONG, n LONG, low LONG, high LONG"
    return map_grouped_batches(
        texts.select("block", "component", "data"), "block", count_shingles, schema
    )


def _select_prefix_shingles(
    texts: DataFrame, frequencies: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix: the shingles that could be the first shared with a similar text.

    `frequencies` lists each block's shingles that occur in multiple components, with their document
    frequency `n`. `reach` is the largest set size that can still meet the similarity threshold,
    assuming the set shares this shingle and all later ones.
    """
    numerator, denominator = config.threshold.as_integer_ratio()

    def select_prefixes(batch: pa.RecordBatch) -> Columns:
        frequency_rows = batch.filter(batch["bucket"].is_valid())
        buckets = frequency_rows["bucket"].to_numpy()
        counts = frequency_rows["n"].to_numpy()
        rarest_first = pd.unique(buckets[np.lexsort([buckets, counts])])

        text_rows = batch.filter(batch["bucket"].is_null())
        shingle_sets = ShingleSets(
            text_rows["data"], config.shingle_words, np.zeros(len(text_rows), np.int64)
        )
        ranks = pd.Index(rarest_first).get_indexer(shingle_sets.hashes.view(np.int64))
        sorted_keys = np.sort(
            (sequence_indices(shingle_sets.bounds) << 32 | ranks)[ranks >= 0]
        )
        text_idx = sorted_keys >> 32
        rank = sorted_keys & 0xFFFFFFFF
        n_remaining = text_idx.searchsorted(text_idx, "right") - np.arange(
            len(text_idx)
        )
        set_size = shingle_sets.sizes[text_idx]
        in_prefix = config.is_reached(n_remaining, set_size)
        return {
            "doc_id": text_rows["doc_id"].take(text_idx[in_prefix]),
            "bucket": rarest_first[rank[in_prefix]],
            "n_shingles": set_size[in_prefix],
            "reach": ((numerator + denominator) * n_remaining // numerator - set_size)[
                in_prefix
            ],
        }

    combined = texts.select("block", "doc_id", "data").unionByName(
        frequencies.withColumn("data", lit(b"")), allowMissingColumns=True
    )
    schema = "doc_id LONG, bucket LONG, n_shingles LONG, reach LONG"
    return map_grouped_batches(combined, "block", select_prefixes, schema)
