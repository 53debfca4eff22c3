import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from sunledger.llm.sentence_pieces import decode
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    column,
    documents,
    labels,
    prose,
    with_conflicting_columns,
)

HEADER = "first line\nsecond line\nthird line\n"
# "Zorg" is a made-up toxic word.
TEXTS = [
    *(f"{prose(n)} zorg zorg" if n % 5 == 0 else prose(n) for n in range(200)),
    HEADER + prose("first"),
    HEADER + prose("second"),
    prose("copied", 200),
    prose("copied", 200) + " again",
    f"{prose('host')} {prose('item', 20)}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, TEXTS).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": labels(spark, [int("zorg" in text) for text in TEXTS]).toDF(
            "doc_id", "toxic"
        ),
        "benchmark": documents(spark, [prose("item", 20)]).selectExpr(
            "doc_id AS item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, corpus_dir, vocabulary
):
    result = corpus_pipeline.run(spark, corpus_dir).withColumn(
        "text", decode("ids", vocabulary)
    )
    expected = {n: TEXTS[n] for n in range(203) if "zorg" not in TEXTS[n]} | {
        201: prose("second")
    }
    assert {
        row["doc_id"]: row["text"] for row in collect_sorted_by_id(result)
    } == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_pass_through_edge_case_rows_and_empty_tables(
    spark, corpus_dir, name, stage
):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = with_conflicting_columns(docs)
    result = stage(spark, docs, corpus_dir)
    if name == "sentence_pieces":
        assert column(result, "round_trip") == [True] * len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == docs.dtypes
        assert sorted(result.collect(), key=repr) == sorted(docs.collect(), key=repr)
    assert collect_sorted_by_id(stage(spark, docs.limit(0), corpus_dir)) == []
