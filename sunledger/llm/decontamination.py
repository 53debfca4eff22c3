"""Detect benchmark items in documents, even when their passages are reordered or non-contiguous.

A *seed* is the hash of a token n-gram, where n is the minimum tile length. A single pass over the
corpus keeps only the tokens covered by candidate benchmark seeds, since tiles cannot occur
elsewhere. Documents are then joined to items on seed, and greedy string tiling runs on each pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from sunledger.functions.binding import let
from sunledger.llm.arrays import RollingHash, covered, pack_binary_array
from sunledger.llm.batches import Columns, to_list_array, map_batches
from sunledger.llm.frames import DOC_KEY, select_keyed_texts, exclude_documents
from sunledger.llm.string_tiling import greedy_string_tiling
from sunledger.llm.words import Tokens
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_ITEM_KEY = ["item_id", "item_version"]
_TOKEN_DTYPE = np.dtype([("hash", "<u8"), ("start", "<i4"), ("end", "<i4")])
_TILES_SCHEMA = "ARRAY<STRUCT<item_token: INT, n_tokens: INT, start: INT, end: INT>>"
# Bounds the seed Bloom filter to between 512 kB and 32 MB. Saturation only adds false positives.
_BLOOM_WORD_LIMITS = (1 << 16, 1 << 22)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag documents that are `contaminated` by an item (`item_id`, `text`) from `benchmark`.

    A document is contaminated if tiles of at least `min_match` tokens cover `min_coverage` of the
    item's tokens. Tokens are case-insensitive runs of letters and digits. Items with fewer than
    `min_match` tokens, including null texts, never match. Duplicate items count once.

    Returns `doc_id`, `contaminated`, the number of matched items (`n_items`), and the `item_id`,
    `coverage` and `tiles` of the item with the highest coverage, breaking ties by smallest id.
    Each tile has its first token index in the item (`item_token`), its length (`n_tokens`), and
    its `start` and exclusive `end` as code point offsets in the document. Clean documents have a
    null item, zero coverage and no tiles.
    """
    fragments_df, matches_df = _find_benchmark_matches(
        docs, benchmark, min_match, min_coverage
    )
    best_match = min_by(
        struct("item_id", "coverage", "tiles"), struct(-col("coverage"), *_ITEM_KEY)
    )
    summary_df = matches_df.groupBy(*DOC_KEY).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return join_summary(
        fragments_df.select(*DOC_KEY), summary_df, DOC_KEY, "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
        "coalesce(best.tiles, array()) AS tiles",
    )


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    _, matches_df = _find_benchmark_matches(docs, benchmark, min_match, min_coverage)
    return exclude_documents(docs, matches_df)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate fragments of every document and the matching (document, item) pairs."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be positive, and min_coverage lie in (0, 1]")
    items_df = materialize(_hash_benchmark_items(benchmark, min_match))
    fragments_df = materialize(
        _extract_candidate_fragments(docs, _SeedBloomFilter(items_df), min_match)
    )
    candidates_df = fragments_df.filter("size(seeds) > 0").distinct()
    pairs_df = (
        candidates_df.select(*DOC_KEY, explode(array_distinct("seeds")).alias("seed"))
        .join(
            broadcast_keys_if_small(
                _select_join_seeds(items_df, min_match, min_coverage)
            ),
            "seed",
        )
        .groupBy(*DOC_KEY, *_ITEM_KEY, "lacking")
        .count()
        .filter(col("count") * min_match >= col("lacking"))
    )
    pairs_df = join_summary(
        pairs_df.select(*DOC_KEY, *_ITEM_KEY), candidates_df.drop("seeds"), DOC_KEY
    )
    pairs_df = join_summary(pairs_df, items_df.drop("seeds"), _ITEM_KEY)

    def tile_pairs(batch: pa.RecordBatch) -> Columns:
        coverage, tiles = [], []
        for pair in batch.select(["tokens", "data"]).to_pylist():
            pattern = np.frombuffer(pair["tokens"], np.uint64)
            text = np.frombuffer(pair["data"], _TOKEN_DTYPE)
            pair_tiles = sorted(greedy_string_tiling(pattern, text["hash"], min_match))
            coverage.append(sum(tile.length for tile in pair_tiles) / len(pattern))
            tiles.append(
                [
                    (i, n, text["start"][pos], text["end"][pos + n - 1])
                    for i, pos, n in pair_tiles
                ]
            )
        return {
            **{name: batch[name] for name in DOC_KEY + _ITEM_KEY},
            "coverage": coverage,
            "tiles": tiles,
        }

    schema = f"""doc_id LONG, version INT, item_id LONG, item_version INT, coverage DOUBLE,
                 tiles {_TILES_SCHEMA}"""
    # Repartition to avoid skew: one item may match much of the corpus, and tiling is expensive.
    tiled_df = map_batches(
        pairs_df.repartition(*DOC_KEY, *_ITEM_KEY), tile_pairs, schema
    )
    return fragments_df, tiled_df.filter(col("coverage") >= min_coverage)


def _hash_seeds(tokens: Tokens, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting token index and hash of every seed."""
    hashes = RollingHash(tokens.hashes).sliding(min_match).view(np.int64)
    starts = np.flatnonzero(tokens.text[: len(hashes)] == tokens.text[min_match - 1 :])
    return starts, hashes[starts]


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_items(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["data"])
        starts, seeds = _hash_seeds(tokens, min_match)
        return {
            "item_id": batch["doc_id"],
            "item_version": batch["version"],
            "tokens": pack_binary_array(
                tokens.hashes, tokens.bounds * tokens.hashes.itemsize
            ),
            "seeds": to_list_array(starts.searchsorted(tokens.bounds), seeds),
        }

    texts_df = select_keyed_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    schema = "item_id LONG, item_version INT, tokens BINARY, seeds ARRAY<LONG>"
    return map_batches(texts_df, hash_items, schema).filter("size(seeds) > 0")


class _SeedBloomFilter:
    """A size-bounded Bloom filter. A seed's low bits select a word, its high bits three bits in it."""

    _SHIFTS = (46, 52, 58)

    def __init__(self, items_df: DataFrame):
        seeds_df = items_df.select(explode("seeds").alias("seed"))
        self._words = np.zeros(
            np.clip(1 << seeds_df.count().bit_length(), *_BLOOM_WORD_LIMITS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in self._SHIFTS
        )
        word_index = expr(f"seed & {len(self._words) - 1}").alias("word")
        word_masks = (
            seeds_df.groupBy(word_index)
            .agg(expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << ((seeds >> shift) & 63) for shift in self._SHIFTS]
        )
        return self._words[seeds & (len(self._words) - 1)] & masks == masks


def _extract_candidate_fragments(
    docs: DataFrame, bloom_filter: _SeedBloomFilter, min_match: int
) -> DataFrame:
    """Return each row's candidate `seeds` and the tokens they cover (`data`). Zero hashes mark gaps."""

    def find_seeds(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["data"])
        starts, seeds = _hash_seeds(tokens, min_match)
        is_candidate = bloom_filter.may_hold(seeds)
        is_covered = covered(starts[is_candidate], min_match, len(tokens.hashes))
        token_indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
        records = np.empty(len(token_indices), _TOKEN_DTYPE)
        records["hash"] = np.where(
            is_covered[token_indices], tokens.hashes[token_indices], 0
        )
        records["start"], records["end"] = tokens.offsets(token_indices)
        bounds = token_indices.searchsorted(tokens.bounds) * _TOKEN_DTYPE.itemsize
        return {
            **{name: batch[name] for name in DOC_KEY},
            "seeds": to_list_array(
                starts[is_candidate].searchsorted(tokens.bounds), seeds[is_candidate]
            ),
            "data": pack_binary_array(records.view(np.uint8), bounds),
        }

    schema = "doc_id LONG, version INT, seeds ARRAY<LONG>, data BINARY"
    return map_batches(select_keyed_texts(docs), find_seeds, schema)


def _select_join_seeds(
    items_df: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the seeds to use as join keys and how many item tokens they must cover (`lacking`).

    A phrase shared by many items would join each of them to every document containing it. To limit
    this fan-out, an item's most frequent seeds are pruned as long as they cannot reach
    `min_coverage` on their own, so any document that does reach it still shares a remaining seed.
    """
    seeds_df = items_df.select(*_ITEM_KEY, posexplode("seeds").alias("at", "seed"))
    seed_counts_df = join_summary(
        seeds_df, seeds_df.groupBy("seed").agg(count("*").alias("n")), ["seed"]
    )
    sorted_seeds = sort_array(collect_list(struct("at", "seed", "n"))).alias("seeds")
    join_seeds_sql = let(
        """transform(filter(seeds, one -> one.n <= cutoff),
                     one -> named_struct('seed', one.seed, 'lacking', lacking))""",
        commonest=f"""transform(sequence(1, size(seeds) + {min_match} - 1), token -> array_max(
            slice(seeds, greatest(1, token - {min_match} + 1), least(token, {min_match})).n))""",
        needed=f"greatest(1, int({min_coverage}D * size(commonest)))",
        cutoff="sort_array(commonest, false)[needed - 1]",
        lacking="needed - size(filter(commonest, n -> n > cutoff))",
    )
    return (
        seed_counts_df.groupBy(*_ITEM_KEY)
        .agg(sorted_seeds)
        .selectExpr(*_ITEM_KEY, f"inline({join_seeds_sql})")
    )
