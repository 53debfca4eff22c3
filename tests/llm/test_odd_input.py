"""Test each operator on nulls, duplicates, extreme lengths, column conflicts and empty tables."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunledger.llm import sentence_pieces
from sunledger.llm.compression_quality import CompressionClassifier
from sunledger.llm.decontamination import find_contamination
from sunledger.llm.license_scan import LicenseClassifier
from sunledger.llm.line_dedup import remove_repeated_lines
from sunledger.llm.near_dedup import near_duplicate_groups
from sunledger.llm.piece_vocabulary import Vocabulary
from sunledger.llm.quality_rules import apply_quality_rules
from sunledger.llm.secret_scan import scan_secrets
from sunledger.llm.substring_dedup import remove_repeated_substrings
from sunledger.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    collect_sorted_by_id,
    documents,
    labels,
    with_conflicting_columns,
)


def quality(docs: DataFrame) -> DataFrame:
    classifier = CompressionClassifier.fit(docs, labels(docs.sparkSession, [1, 0] * 5))
    return docs.select(
        "doc_id", classifier.score().between(0, 1).alias("is_probability")
    )


def toxicity(docs: DataFrame) -> DataFrame:
    model = ToxicityModel.fit(docs, labels(docs.sparkSession, [1, 0] * 5))
    return docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def contamination(docs: DataFrame) -> DataFrame:
    benchmark_df = documents(docs.sparkSession, [(None, REPEATED_TEXT), None, ""])
    return find_contamination(docs, benchmark_df.withColumn("item_id", col("doc_id")))


def licenses(docs: DataFrame) -> DataFrame:
    return LicenseClassifier.fit(docs).scan(docs)


def pieces(docs: DataFrame) -> DataFrame:
    return sentence_pieces.encode(docs, Vocabulary.load())


# Each case lists an operator and its expected fields for null or empty text, the duplicated row,
# and that row's copy with a null ID.
CASES: list[tuple[Callable[[DataFrame], DataFrame], dict, dict, dict]] = [
    (
        quality,
        {"is_probability": True},
        {"is_probability": True},
        {"is_probability": True},
    ),
    (scan_secrets, {"secrets": []}, {"secrets": []}, {"secrets": []}),
    (
        apply_quality_rules,
        {"n_words": 0, "kept": False},
        {"kept": True},
        {"kept": True},
    ),
    (
        contamination,
        {"contaminated": False},
        {"n_items": 1},
        {"n_items": 1, "item_id": None},
    ),
    (
        remove_repeated_substrings,
        {"n_bytes": 0, "kept": b""},
        {"kept": b""},
        {"kept": b""},
    ),
    (
        licenses,
        {"family": "unknown", "findings": []},
        {"families": []},
        {"families": []},
    ),
    (
        pieces,
        {"ids": [], "alternatives": []},
        {"round_trip": True},
        {"round_trip": True},
    ),
    (
        near_duplicate_groups,
        {"kept": True},
        {"kept": True},
        {"component_id": None, "kept": True},
    ),
    (
        remove_repeated_lines,
        {"n_lines": 0},
        {"text": REPEATED_TEXT},
        {"text": REPEATED_TEXT},
    ),
    (toxicity, {"score": 0, "spans": []}, {"spans": []}, {"spans": []}),
]
OPERATOR_NAMES = [case[0].__name__ for case in CASES]


@pytest.mark.parametrize(
    "operator, no_text, repeated, no_id", CASES, ids=OPERATOR_NAMES
)
def test_operators_handle_edge_case_rows(spark, operator, no_text, repeated, no_id):
    rows = collect_sorted_by_id(
        operator(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    )
    assert [row["doc_id"] for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert rows[0].items() >= no_text.items() and rows[1].items() >= no_text.items()
    assert rows[4] == rows[5] and rows[4].items() >= repeated.items()
    assert rows[-1].items() >= no_id.items()


@pytest.mark.parametrize("operator", [case[0] for case in CASES], ids=OPERATOR_NAMES)
@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no text"])
def test_operators_preserve_row_count_for_empty_or_null_input(spark, operator, texts):
    assert len(collect_sorted_by_id(operator(documents(spark, texts)))) == len(texts)
