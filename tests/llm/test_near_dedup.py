import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from sunledger.llm import queries, set_sketch
from sunledger.llm.arrays import sizes_to_offsets, mix64
from sunledger.llm.frames import select_keyed_texts
from sunledger.llm.near_dedup import near_duplicate_groups, remove_near_duplicates
from sunledger.llm.rare_shingles import (
    assign_rare_shingle_buckets,
    count_shingles_by_block,
)
from sunledger.llm.shingle_links import SimilarityConfig
from tests.llm.corpora import (
    collect_sorted_by_id,
    column,
    documents,
    prose,
    generate_words,
)


def find_components_brute_force(
    texts: list[str | None], shingle_size: int
) -> list[tuple[int, int]]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    shingle_sets, component_ids = [extract_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids, strict=True))


def collect_components(df) -> list[tuple[int, int]]:
    rows = collect_sorted_by_id(df)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    return [(row["n_shingles"], row["component_id"]) for row in rows]


def compute_sketches(*sets: range) -> np.ndarray:
    elements = np.concatenate([np.array(members, np.uint64) for members in sets])
    return set_sketch.sketch(
        mix64(elements), sizes_to_offsets(np.array([len(members) for members in sets]))
    )


def test_merged_sketches_equal_sketch_of_union():
    singleton, left, right, union, empty = compute_sketches(
        range(1), range(1, 700), range(400, 9000), range(9000), range(0)
    )
    assert (set_sketch.merge(singleton, set_sketch.merge(left, right)) == union).all()
    assert (set_sketch.merge(empty, left) == left).all()


@pytest.mark.parametrize(
    "size, other_size, shift", [(900, 900, 100), (9, 9, 3), (1000, 800, 0)]
)
def test_jaccard_estimate_is_unbiased_and_within_tolerance(size, other_size, shift):
    starts = range(0, 200 * 2000, 2000)
    left = compute_sketches(*(range(start, start + size) for start in starts))
    right = compute_sketches(
        *(range(start + shift, start + shift + other_size) for start in starts)
    )
    sizes = np.full(len(starts), size), np.full(len(starts), other_size)
    overlap = min(size - shift, other_size)
    exact_jaccard = overlap / (size + other_size - overlap)
    errors = set_sketch.estimate_similarity(left, right, *sizes) - exact_jaccard
    assert abs(errors.mean()) < 0.01 and abs(
        errors
    ).max() < set_sketch.estimate_tolerance(exact_jaccard)
    assert (left == right).mean() == pytest.approx(exact_jaccard, abs=0.01)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join(window)
        for window in (words[:9], words[1:10], words[2:11], words[5:12])
    ]
    result = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert collect_components(result) == [(9, 0), (9, 0), (9, 0), (7, 3)]


def test_handles_case_whitespace_and_short_texts(spark):
    texts = [
        "One Two",
        "one\t\vtwo\n",
        "two one",
        "one",
        "ONE",
        "É",
        "é",
        "a\xa0b",
        " ",
        " ",
        None,
    ]
    expected = [(1, root) for root in (0, 0, 2, 3, 3, 5, 6, 7)] + [
        (0, 8),
        (0, 9),
        (0, 10),
    ]
    assert (
        collect_components(near_duplicate_groups(documents(spark, texts))) == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 8 * 1024])
def test_many_variants_near_threshold_match_brute_force(spark, block_bytes):
    rng, texts = random.Random(5), []
    for i in range(400):
        variant = generate_words(i % 3, 80)
        for position in rng.sample(range(80), rng.randint(2, 5)):
            variant[position] = f"changed{rng.randint(0, 3)}"
        texts.append(" ".join(variant))
    texts += texts[:20] + [prose(i) for i in range(10, 40)]
    rng.shuffle(texts)
    expected = find_components_brute_force(texts, 2)
    assert 40 < len({component for _, component in expected}) < 400
    result = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(2), block_bytes
    )
    assert collect_components(result) == expected


def generate_templated_text(doc_id: int, n_unique_words: int) -> str:
    return " ".join(
        [
            *generate_words("template", 80),
            *(f"own{doc_id}.{i}" for i in range(n_unique_words)),
        ]
    )


def create_bucket_members(spark, texts: list[str], blocks: int):
    keyed_df = select_keyed_texts(documents(spark, texts))
    return keyed_df.selectExpr(
        "*", "doc_id AS component", f"doc_id % {blocks} AS block"
    )


def collect_refined_buckets(
    spark, texts: list[str], config: SimilarityConfig, blocks: int = 4
) -> dict[int, set[int]]:
    buckets = defaultdict(set)
    for row in collect_sorted_by_id(
        assign_rare_shingle_buckets(create_bucket_members(spark, texts, blocks), config)
    ):
        buckets[row["doc_id"]].add(row["bucket"])
    return buckets


def test_shared_shingle_produces_one_row_per_block(spark):
    members_df = create_bucket_members(
        spark, [f"shared own{i}" for i in range(100)], blocks=2
    )
    rows = count_shingles_by_block(members_df, shingle_words=1).collect()
    shared = sorted((row.block, row.n, row.low, row.high) for row in rows if row.n > 1)
    assert shared == [(0, 50, 0, 98), (1, 50, 1, 99)] and len(rows) == 102


def test_refined_buckets_are_independent_of_block_count(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(60)
    ]
    texts.append("nothing shared")
    single_block_buckets, multi_block_buckets = (
        collect_refined_buckets(spark, texts, SimilarityConfig(1), n)
        for n in (1, len(texts))
    )
    assert single_block_buckets == multi_block_buckets != {}


def test_texts_without_shared_shingles_are_not_bucketed(spark):
    assert (
        collect_refined_buckets(spark, ["one", "two", "three"], SimilarityConfig())
        == {}
    )


def test_shared_template_alone_produces_no_candidate_pairs(spark):
    texts = [generate_templated_text(i, 10 + i % 30) for i in range(200)]
    texts.append(f"{texts[25]} more")
    buckets = collect_refined_buckets(spark, texts, SimilarityConfig())
    assert buckets.keys() == {25, 200} and buckets[25] & buckets[200]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_refined_buckets_preserve_all_similar_pairs(spark, percent):
    rng = random.Random(percent)
    word_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(300)
    ]
    buckets = collect_refined_buckets(
        spark,
        [" ".join(words) for words in word_sets],
        SimilarityConfig(1, percent / 100),
    )
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(word_sets)), 2)
        if 100 * len(word_sets[i] & word_sets[j])
        >= percent * len(word_sets[i] | word_sets[j])
    ]
    assert similar_pairs and all(buckets[i] & buckets[j] for i, j in similar_pairs)


def test_finds_near_duplicates_among_templated_documents(spark):
    texts = [generate_templated_text(i, 9 + i % 30) for i in range(300)]
    texts += [f"{text} more" for text in texts[::15]]
    expected = find_components_brute_force(texts, 5)
    assert (
        collect_components(
            near_duplicate_groups(documents(spark, texts), block_bytes=8 * 1024)
        )
        == expected
    )


def test_keeps_smallest_id_per_duplicate_group(spark):
    text = prose(1, 300)
    docs = documents(spark, [(7, text), (-3, f"{text} more"), (5, text), (9, prose(2))])
    assert column(remove_near_duplicates(docs), "doc_id") == [-3, 9]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    texts = column(queries.read_table(spark, sample_dir), "text")
    assert collect_components(
        queries.near_duplicates(spark, sample_dir)
    ) == find_components_brute_force(texts, 2)
