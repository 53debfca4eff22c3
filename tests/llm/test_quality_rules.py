import random
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import quantile_sketch, queries
from sunledger.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    collect_sorted_by_id,
    column,
    documents,
    prose,
    generate_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts_by_brute_force(text: str | None) -> list[int]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "b ",
        "A",
        "é😀",
        "\n",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "\x1c",
        "#|",
        "\0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(100)]
    texts += [None, "x " * 5, "x " * 6, "l\nl\nl\r\n \n \n"]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        *map(counts_by_brute_force, texts)
    ]


def test_base_thresholds_are_exclusive(spark):
    unique_words = [f"w{i}" for i in range(45)]
    texts = [
        unique_words[:9],
        unique_words[:10],
        unique_words[:5] + unique_words,
        unique_words[:5] + unique_words[:44],
    ]
    result = apply_quality_rules(documents(spark, map(" ".join, texts)))
    actual = [(row["base_failed"], row["kept"]) for row in collect_sorted_by_id(result)]
    assert actual == [(True, False), (False, True), (False, True), (True, False)]


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def generate_markup(seed: object) -> str:
        return " ".join(f"<{word}>" for word in generate_words(seed, 80))

    rows = [(n, prose(n, 80), "en", "news") for n in range(400)]
    rows += [(n, generate_markup(n), None, None) for n in range(400, 460)]
    test_groups = [
        ("en", "news"),
        (None, None),
        (None, "rare"),
        ("en", "rare"),
        ("rare", None),
    ]
    rows += [
        (500 + n, generate_markup("probe"), *group)
        for n, group in enumerate(test_groups)
    ]
    result_rows = collect_sorted_by_id(apply_quality_rules(documents(spark, rows)))
    assert [row["kept"] for row in result_rows] == [True] * 460 + [
        False,
        True,
        True,
        False,
        False,
    ]
    assert "symbols" in result_rows[460]["broken_rules"]


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values_df = spark.range(5000).selectExpr(
        "id % 7 AS part", "int(id / 600) * exp(id % 23) AS value"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["part"]), []
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketches(values_df, []).collect()
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(
        values_df.toArrow()["value"], [*probabilities.values()], method="inverted_cdf"
    )
    assert count == 5000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_query_matches_brute_force_counts_and_agrees_with_labels(spark, sample_dir):
    texts = column(queries.read_table(spark, sample_dir), "text")
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sample_dir))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        *map(counts_by_brute_force, texts)
    ]
    label_rows = collect_sorted_by_id(queries.read_table(spark, sample_dir, "labels"))
    assert (
        np.mean([rows[row["doc_id"]]["kept"] == row["quality"] for row in label_rows])
        > 0.95
    )
