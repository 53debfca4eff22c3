import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import queries
from sunledger.llm.decontamination import find_contamination
from sunledger.llm.string_tiling import greedy_string_tiling
from tests.llm.corpora import (
    collect_sorted_by_id,
    column,
    documents,
    prose,
    generate_words,
)


def find_tiles_brute_force(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def match_at(i: int, j: int) -> tuple[int, int, int]:
        return i, j, next(n for n in range(len(text)) if pattern[i + n] != text[j + n])

    while True:
        matches = (
            match_at(i, j) for i in range(len(pattern)) for j in range(len(text))
        )
        i, j, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        pattern[i : i + length], text[j : j + length] = (
            pattern[-1:] * length,
            text[-1:] * length,
        )
        tiles.append((i, j, length))


def benchmark(spark, texts):
    return documents(spark, texts).selectExpr("doc_id AS item_id", "text")


tokens = st.lists(st.integers(1, 3), max_size=30)


@settings(deadline=None, max_examples=300, database=None)
@given(tokens, tokens, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    tiles = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == find_tiles_brute_force(pattern, text, min_match)


def test_flags_reordered_and_split_items_but_not_short_fragments(spark):
    item = [f"w{i}" for i in range(24)]
    blocks = [" ".join(item[start : start + 6]) for start in range(0, 24, 6)]
    texts = [
        f"é😀 {' '.join(item)} tail",
        f" {prose(1)} ".join(reversed(blocks)),
        ", ".join(item).upper(),
        " ".join(item[:12]),
        " ".join(item[:11] * 5),
        " ".join(reversed(item)),
        "too short",
    ]
    benchmark_df = benchmark(
        spark, [" ".join(item), "too short", None, (0, " ".join(item))]
    )
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark_df)
    )
    assert [row["coverage"] for row in rows] == [1, 1, 1, 0.5, 0, 0, 0]
    assert [row["n_items"] for row in rows] == [1, 1, 1, 1, 0, 0, 0]
    assert [row["contaminated"] for row in rows] == [True] * 4 + [False] * 3
    assert [texts[0][tile["start"] : tile["end"]] for tile in rows[0]["tiles"]] == [
        " ".join(item)
    ]
    assert [
        texts[1][tile["start"] : tile["end"]] for tile in rows[1]["tiles"]
    ] == blocks


def test_items_with_shared_phrases_match_brute_force(spark):
    rng = random.Random(2)
    phrases = [generate_words(i, rng.randint(2, 7)) for i in range(14)]
    items = [
        sum(rng.sample(phrases, 3), generate_words(f"own {n}", n % 6))
        for n in range(20)
    ]
    texts = [sum(rng.choices([*phrases, ["filler"]], k=4), []) for _ in range(60)]
    coverages = [
        [
            sum(tile[2] for tile in find_tiles_brute_force(item, text, 4)) / len(item)
            for item in items
        ]
        for text in texts
    ]
    flagged_coverages = [
        [ratio for ratio in ratios if ratio >= 0.5] for ratios in coverages
    ]
    docs = documents(spark, map(" ".join, texts))
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark(spark, map(" ".join, items)))
    )
    actual = [(row["n_items"], row["coverage"]) for row in rows]
    assert actual == [
        (len(ratios), max(ratios, default=0)) for ratios in flagged_coverages
    ]
    assert any(flagged_coverages) and not all(flagged_coverages)


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(documents(spark, [prose(1)]), benchmark(spark, []))
    assert column(result, "contaminated") == [False]


def test_query_flags_only_documents_with_long_benchmark_overlap(spark, sample_dir):
    def extract_ngrams(text: str, size: int) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return {
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        }

    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    benchmark_ngrams = set().union(*(extract_ngrams(item, 6) for item in items))
    texts = column(queries.read_table(spark, sample_dir), "text")
    flags = column(queries.benchmark_contamination(spark, sample_dir), "contaminated")
    assert any(flags)
    for text, flagged in zip(texts, flags, strict=True):
        assert (
            any(item in text for item in items)
            <= flagged
            <= bool(extract_ngrams(text, 6) & benchmark_ngrams)
        )
