"""Tests for the quality and toxicity classifiers. The toxic words used here are made up."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from sunledger.llm import queries
from sunledger.llm.chain_crf import ChainCrf, Sequences, training_loss
from sunledger.llm.compression_quality import CompressionClassifier
from sunledger.llm.toxicity import ToxicityModel
from sunledger.llm.training import PlattScaler, sample_labelled_documents, sigmoid
from tests.llm.corpora import (
    collect_sorted_by_id,
    column,
    documents,
    labels,
    prose,
    generate_words,
)

FEATURES = pd.Index([1, 2, 3])
SEQUENCES = Sequences(
    features=np.array([[1, 0], [2, 3], [3, 9]]),
    kinds=np.array([0, 1, 2, 1, 1, 0, 2, 2, 0, 1, 0]),
    bounds=np.array([0, 1, 1, 8, 11]),
)


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(FEATURES, rng.normal(size=3) * 2, rng.normal(size=(2, 2)) * 2)
    emission_scores = np.array([crf.weights[0], crf.weights[1:].sum(), crf.weights[2]])[
        SEQUENCES.kinds
    ]
    expected = []
    for start, end in pairwise(SEQUENCES.bounds):
        tag_sequences = np.array([*product([0, 1], repeat=end - start)])
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise([0, *tags]))
            for tags in tag_sequences
        ]
        weights = np.exp(tag_sequences @ emission_scores[start:end] + transition_scores)
        expected += [*(weights @ tag_sequences / weights.sum())]
    assert crf.marginals(SEQUENCES) == pytest.approx(expected)


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    loss = training_loss(FEATURES, SEQUENCES, rng.integers(2, size=11))
    params = rng.normal(size=7)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-5
        for step in np.eye(7) * 1e-5
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(3)
    raw_scores = rng.normal(5, 0.1, size=(20_000, 1))
    true_probs = sigmoid(30 * (raw_scores[:, 0] - 5.05))
    scaler = PlattScaler.fit(
        raw_scores, (rng.random(len(true_probs)) < true_probs).astype(int)
    )
    assert scaler(raw_scores) == pytest.approx(true_probs, abs=0.02)


def test_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(spark):
    docs = documents(spark, map(prose, range(90)))
    labels_df = labels(spark, [0, 1, None, 7] * 25)
    sample = sorted(sample_labelled_documents(docs, labels_df, 20).collect())
    assert 10 < len(sample) <= 20 and {row.label for row in sample} == {0, 1}
    assert sample == sorted(
        sample_labelled_documents(docs, labels_df.repartition(5), 20).collect()
    )


def test_sample_is_bounded_with_duplicate_ids(spark):
    docs = documents(spark, [(0, prose(i)) for i in range(90)])
    assert sample_labelled_documents(docs, labels(spark, [1]), 20).count() == 20


def test_toxicity_model_learns_stems_and_spans_from_document_labels(spark):
    rng, texts = random.Random(4), []
    for i in range(400):
        words = generate_words(i, 50)
        for _ in range(2 * (i % 8 == 0)):
            words.insert(
                rng.randrange(50), f"zorg{rng.choice('aeiou')}{rng.choice('nrst')}"
            )
        texts.append(" ".join(words))
    # Near duplicates of a toxic document must not cause its benign words to be scored as toxic.
    texts += [f"{texts[0]} copy{i}" for i in range(20)]
    labels_df = labels(spark, [int("zorg" in text) for text in texts])
    model = ToxicityModel.fit(documents(spark, texts), labels_df)

    test_texts = [f"é😀 Zorgix {prose('a')} zorgoz!", prose(0, 50), prose("b", 20_000)]
    test_texts.append(f"{test_texts[-1]} zorgan ba zorget")
    predictions = column(
        documents(spark, test_texts).withColumn("found", model.assess()), "found"
    )
    assert [prediction["score"] >= 0.3 for prediction in predictions] == [
        True,
        False,
        False,
        True,
    ]
    assert [
        test_texts[0][span["start"] : span["end"]] for span in predictions[0]["spans"]
    ] == ["Zorgix", "zorgoz"]


def test_learning_inflected_stem_requires_two_documents(spark):
    texts = [prose(i, 50) for i in range(100)]
    for i in range(10):
        texts[i] += " zorg"
    texts[10] += " blarga ba blargen de blargix fi blargo"
    texts[11] += " blargu go blargyl hu blargst ka blargh"
    texts[12] += "".join(f" quux{suffix} le" for suffix in "abcdefghijklmnop")
    model = ToxicityModel.fit(
        documents(spark, texts), labels(spark, [1] * 13 + [0] * 87)
    )
    test_texts = [
        f"{prose('a')} {stem}zz mi {stem}ww no {stem}vv" for stem in ("blarg", "quux")
    ]
    predictions = column(
        documents(spark, test_texts).withColumn("found", model.assess()), "found"
    )
    assert [prediction["score"] >= 0.3 for prediction in predictions] == [True, False]


def test_toxicity_model_learns_context_dependent_spans_from_token_labels(spark):
    tagged_rows = [
        (["you", "wet", "blarg", ",", "go"], [0, 1, 1, 0, 0]),
        (["a", "wet", "day"], [0] * 3),
    ]
    malformed_rows = [(None, None), (["a"], []), (["a", None], [0, 0])]
    passages = spark.createDataFrame(
        tagged_rows * 30 + malformed_rows, "tokens ARRAY<STRING>, tags ARRAY<INT>"
    )
    docs = documents(spark, ["a wet blarg day", "you wet day"])
    model = ToxicityModel.fit(docs, labels(spark, [1, 0]), passages)
    predictions = column(docs.withColumn("found", model.assess()), "found")
    assert [prediction["spans"] for prediction in predictions] == [
        [{"start": 2, "end": 11}],
        [],
    ]


def test_quality_score_uses_entire_text(spark):
    def generate_low_quality_text(seed: object, count: int = 60) -> str:
        return "!! ".join(generate_words(seed, count)).upper()

    texts = [
        generate_low_quality_text(n) if n % 4 == 0 else prose(n) for n in range(200)
    ]
    labels_df = labels(spark, [int(n % 4 != 0) for n in range(200)])
    classifier = CompressionClassifier.fit(documents(spark, texts), labels_df)
    test_texts = [
        prose("a"),
        prose("b", 20_000),
        generate_low_quality_text("c"),
        prose("d", 2000) + generate_low_quality_text("e", 20_000),
    ]
    scores = column(
        documents(spark, test_texts).withColumn("score", classifier.score()), "score"
    )
    assert min(scores[:2]) > 0.8 and max(scores[2:]) < 0.3


@pytest.mark.parametrize(
    "values, low, high", [([], 0.5, 0.5), ([1] * 40, 0.8, 1), ([0] * 40, 0, 0.2)]
)
def test_scores_follow_observed_labels_when_a_class_is_missing(
    spark, values, low, high
):
    docs = documents(spark, map(prose, range(40)))
    labels_df = labels(spark, values)
    quality = CompressionClassifier.fit(docs, labels_df).score()
    toxicity = ToxicityModel.fit(docs, labels_df).assess()["score"]
    for quality_score, toxicity_score in docs.select(quality, toxicity).collect():
        assert low <= quality_score <= high and (
            toxicity_score > 0.8 if any(values) else toxicity_score == 0
        )


@pytest.mark.parametrize(
    "query, target",
    [
        (queries.quality_scores, queries.QUALITY),
        (queries.toxicity_scores, queries.TOXICITY),
    ],
)
def test_held_out_f1_on_minority_class(spark, large_sample_dir, query, target):
    rows = collect_sorted_by_id(query(spark, large_sample_dir))
    for row in rows:
        fold = zlib.crc32(str(row["doc_id"]).encode()) % target.folds
        assert row["held_out"] == (fold == target.test_fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    label_rows = collect_sorted_by_id(
        queries.read_table(spark, large_sample_dir, "labels")
    )
    held_out_rows = [row for row in label_rows if rows[row["doc_id"]]["held_out"]]
    pairs = np.array(
        [(row[target.label], rows[row["doc_id"]]["predicted"]) for row in held_out_rows]
    )
    is_minority = pairs == (pairs[:, 0].mean() < 0.5)
    assert 2 * is_minority.all(axis=1).sum() / is_minority.sum() >= 0.9


@pytest.mark.parametrize("target", [queries.QUALITY, queries.TOXICITY])
def test_training_labels_exclude_held_out_fold(spark, sample_dir, target):
    training_ids = column(target.training_labels(spark, sample_dir), "doc_id")
    folds = {zlib.crc32(str(doc_id).encode()) % target.folds for doc_id in training_ids}
    assert folds == set(range(target.folds)) - {target.test_fold}
