import random
from itertools import product

import pytest

import corpus_pipeline
from sunledger.llm import queries
from sunledger.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from tests.llm.corpora import collect_sorted_by_id, column, documents, prose


def deduplicate_lines_brute_force(texts: list[str], min_lines: int) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        lines, removed_indices = text.encode().split(b"\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start, length in product(
            range(len(non_blank_indices)), (min_lines, min_lines + 1)
        ):
            if len(indices := non_blank_indices[start : start + length]) < length:
                continue
            run = tuple(lines[i].strip() for i in indices)
            if run in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduplicated.append(
            b"\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            ).decode()
        )
    return deduplicated


def test_removes_entire_duplicate_runs_unless_shorter_than_min_lines(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\n b\r\n\nc\nd\ne\ny\na\nb",
        "k\nk\nk\nk\nk",
        "a\nb\nc\nz\nc\nd\ne",
    ]
    docs = documents(spark, texts)
    assert column(remove_repeated_lines(docs), "text") == [texts[0], "x\ny", "k", "z"]
    rows = collect_sorted_by_id(remove_repeated_lines(docs, min_lines=3, gram_lines=2))
    assert [row["text"] for row in rows] == [texts[0], "x\ny\na\nb", "k", "z"]
    assert [(row["n_lines"], row["n_removed"]) for row in rows] == [
        (5, 0),
        (9, 5),
        (5, 4),
        (7, 6),
    ]
    assert rows[3]["removed"] == [{"first": 0, "last": 2}, {"first": 4, "last": 6}]


def test_query_and_stage_remove_one_and_two_line_duplicates(spark, tmp_path):
    one_line = prose("one", 432)
    two_lines = f"{prose('upper', 30)}\n{prose('lower', 30)}"
    texts = [
        one_line,
        f"{two_lines}\nMenu",
        one_line,
        two_lines,
        f"a\n{one_line}\nb",
        f"c\n{two_lines}\nd",
        "Menu\ne\nf\ne",
    ]
    expected_texts = [*texts[:2], "", "", "a\nb", "c\nd", "e\nf"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    query_result = queries.deduplicated_lines(spark, str(tmp_path))
    stage_rows = collect_sorted_by_id(
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    )
    assert column(query_result, "text") == expected_texts
    assert column(query_result, "n_removed") == [0, 0, 1, 2, 1, 2, 2]
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in stage_rows] == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts) if text
    ]


def test_removes_blank_lines_only_within_duplicate_runs(spark):
    texts = ["a\nb\n\nc", "x\n\na\n\nb\n\ny", "a\n \nb\n\nc\nz", "v\nc\n\na\nw"]
    rows = collect_sorted_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [row["text"] for row in rows] == [texts[0], "x\n\n\ny", "z", "v\n\nw"]
    assert rows[2]["removed"] == [{"first": 0, "last": 4}]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc\n", "a\nb\nc\nd", "", None])
    assert column(without_repeated_lines(docs), "text") == ["a\nb\nc", "d", "", None]


@pytest.mark.parametrize(
    "min_lines, gram_lines", [(1, 1), (3, 1), (3, 2), (3, 3), (6, 2)]
)
def test_winnowing_finds_all_duplicate_runs(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    lines = ["", " a", *"abcdefghijkl"[: 2 + 24 // min_lines**2 * 4]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(60)]
    result = remove_repeated_lines(documents(spark, texts), min_lines, gram_lines)
    assert (
        column(result, "text")
        == deduplicate_lines_brute_force(texts, min_lines)
        != texts
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    texts = column(queries.read_table(spark, sample_dir), "text")
    result = queries.deduplicated_lines(spark, sample_dir)
    assert column(result, "text") == deduplicate_lines_brute_force(texts, 1)
