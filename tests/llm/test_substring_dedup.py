import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import queries
from sunledger.llm.substring_dedup import remove_repeated_substrings
from sunledger.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import collect_sorted_by_id, column, documents, prose


def deduplicate_substrings_brute_force(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[offset : offset + width] for offset in range(len(data) - width + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded_texts, windows, strict=True):
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                duplicate_mask[offset : offset + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    b
                    for b, masked in zip(data, duplicate_mask, strict=True)
                    if not masked
                ),
            )
        )
    return results


def removed(spark, texts, **options) -> list[tuple[list, bytes]]:
    rows = collect_sorted_by_id(
        remove_repeated_substrings(documents(spark, texts), **options)
    )
    return [(row["removed"], row["kept"]) for row in rows]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"b" * 30]), max_size=25
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    for depth in (3, 20, 1000):
        suffix_array = build_suffix_array(data, depth)
        prefixes = [text[offset : offset + depth] for offset in suffix_array]
        padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
        assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(
            padded
        )
        expected_lcp = [
            len(os.path.commonprefix(prefixes[i : i + 2]))
            for i in range(len(suffix_array) - 1)
        ]
        assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_duplicates_must_meet_min_length_and_not_cross_document_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=400))
    other = passage[::-1]
    texts = [
        f"x{passage}y",
        f"{passage}z",
        f"v{other[:399]}w",
        other,
        other[:200],
        other[200:],
    ]
    deduplicated = column(remove_repeated_substrings(documents(spark, texts)), "kept")
    assert deduplicated == [b"xy", b"z", *(text.encode() for text in texts[2:])]


def test_periodic_and_multibyte_texts_match_brute_force(spark):
    texts = [
        "a" * 400,
        "b" * 401,
        "é" * 5000,
        "xyz" * 134,
        "uvw" * 135,
        prose(1, 90) * 2,
        "",
        None,
    ]
    texts += [
        f"{prose(n, 30)} {prose('shared', 120)[n:]} {prose(-n, 30)}"
        for n in range(2, 12)
    ]
    assert removed(spark, texts) == deduplicate_substrings_brute_force(texts, 400)


@pytest.mark.parametrize("width", [2, 16])
def test_random_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    alphabet = "ab" if width > 2 else [chr(code) for code in range(128)]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 150))) for _ in range(80)]
    assert removed(spark, texts, min_bytes=width) == deduplicate_substrings_brute_force(
        texts, width
    )


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(3)
    common_text = prose("common", 40)
    prefixes = (common_text[: rng.randint(60, 110)] for _ in range(150))
    texts = [
        "".join([*rng.choices("ab", k=30), prefix, *rng.choices("ab", k=9)])
        for prefix in prefixes
    ]
    texts += [texts[0], "c" * 3000, "c" * 150]
    texts += [prose(n, 9) + "one two " * n + prose(-n, 2) for n in range(9, 60)]
    actual = removed(spark, texts, min_bytes=100, block_bytes=300)
    assert actual == deduplicate_substrings_brute_force(texts, 100)


def test_query_matches_brute_force_on_sample(spark, small_corpus_dir):
    texts = column(queries.read_table(spark, small_corpus_dir), "text")
    expected = [
        (
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for text, (spans, deduplicated) in zip(
            texts, deduplicate_substrings_brute_force(texts, 400), strict=True
        )
    ]
    rows = collect_sorted_by_id(queries.repeated_substrings(spark, small_corpus_dir))
    assert [
        (row["n_removed"], row["n_spans"], row["kept_sha256"]) for row in rows
    ] == expected
    assert any(row["n_removed"] for row in rows)


def test_query_reports_input_size_and_measures_min_length_in_bytes(spark, tmp_path):
    # Synthetic 60-word passages of 479 and 299 bytes, respectively.
    long_text = " ".join(f"word{n:03}" for n in range(60))
    short_text = " ".join(f"w{n:03}" for n in range(60))
    texts = [
        f"a{long_text}b",
        f"é{long_text}d",
        f"e{short_text}f",
        f"g{short_text}h",
        prose("alone", 200),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(queries.repeated_substrings(spark, str(tmp_path)))
    assert [row["n_bytes"] for row in rows] == [len(text.encode()) for text in texts]
    assert [(row["n_removed"], row["n_spans"]) for row in rows] == [(479, 1)] * 2 + [
        (0, 0)
    ] * 3
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in ["ab", "éd", *texts[2:]]
    ]
    assert [row["kept_sha256"] for row in rows] == digests


def test_query_flags_documents_with_repeats_regardless_of_size(spark, tmp_path):
    # Synthetic passages of exactly 400 bytes.
    shared, repeated = (
        "".join(random.Random(n).choices("abcdefgh", k=400)) for n in (1, 2)
    )
    with_repeats = [shared, f"{prose('host', 500)} {shared}", f"{repeated} {repeated}"]
    without_repeats = [shared[:399], prose("alone", 1000), "", None]
    documents(spark, with_repeats + without_repeats).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_substrings(spark, str(tmp_path))
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert result_df.dtypes[5:] == [("has_repeats", "boolean")]
    assert column(result_df, "has_repeats") == [True] * len(with_repeats) + [
        False
    ] * len(without_repeats)
