import os
import random

import pytest
import sentencepiece
from pyspark.sql.functions import col

from sunledger.llm import queries
from sunledger.llm.piece_vocabulary import DEFAULT_MODEL, Vocabulary
from sunledger.llm.sentence_pieces import decode, encode, ranked_segmentations
from tests.llm.corpora import collect_sorted_by_id, column, documents, prose

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
EDGE_CASE_TEXTS = [
    " two  spaces ",
    "tab\tand\r\nline",
    "😀𝔘 日本語 ﬁ",
    "<s></s>\0",
    "a" * 3000,
    " ",
    "x",
]


def find_segmentations_brute_force(
    text: str, pieces: dict
) -> list[tuple[float, list[int]]]:
    if not text:
        return [(0.0, [])]
    return [
        (score + suffix_score, [piece_id, *suffix_ids])
        for piece, (piece_id, score) in pieces.items()
        if text.startswith(piece)
        for suffix_score, suffix_ids in find_segmentations_brute_force(
            text[len(piece) :], pieces
        )
    ]


def collect_n_best_segmentations(
    spark, texts, vocabulary, n_best
) -> list[list[tuple[float, list[int]]]]:
    rows = collect_sorted_by_id(
        ranked_segmentations(encode(documents(spark, texts), vocabulary, n_best))
    )
    segmentations_by_doc = [[] for _ in texts]
    for row in sorted(rows, key=lambda row: row["rank"]):
        segmentations_by_doc[row["doc_id"]].append((row["score"], row["ids"]))
    return segmentations_by_doc


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_matches_brute_force_including_ties(spark, n_best):
    rng = random.Random(n_best)
    piece_texts = [
        "a",
        "b",
        "é",
        " ",
        "ab",
        "ba",
        "aa",
        " a",
        " b",
        "aé",
        "aba",
        " ab",
        "é é",
    ]
    pieces = {
        text: (256 + n, -rng.randint(4, 9) / 2) for n, text in enumerate(piece_texts)
    }
    texts = ["".join(rng.choices("aaabbé  ", k=rng.randint(1, 16))) for _ in range(150)]
    actual = collect_n_best_segmentations(
        spark, texts, Vocabulary(pieces, list(range(256))), n_best
    )
    for text, top_n in zip(texts, actual, strict=True):
        candidates = sorted(
            find_segmentations_brute_force(f" {text}", pieces), reverse=True
        )
        assert [score for score, _ in top_n] == [
            score for score, _ in candidates[:n_best]
        ]
        assert all(
            segmentation in candidates and top_n.count(segmentation) == 1
            for segmentation in top_n
        )


def test_n_best_for_long_word_picks_lowest_cost_alternatives(spark):
    scores = {"a": -3, "b": -3, "c": -3, "ab": -1, "ba": -9, "ac": -5, "ca": -9}
    pieces = {text: (256 + n, score) for n, (text, score) in enumerate(scores.items())}
    vocabulary = Vocabulary(pieces, list(range(256)), leading_space=False)
    (actual,) = collect_n_best_segmentations(
        spark, ["ab" * 400 + "ac" + "ab" * 100], vocabulary, 4
    )
    assert [score for score, _ in actual] == [-505, -506, -510, -510]


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(MODEL_PATH, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type, rng = model.trainer_spec.UNIGRAM, random.Random(1)
    for piece in model.pieces:
        piece.score = -rng.randrange(1 << 12, 1 << 14) / 1024
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["the quick brown fox", "Grüße, señor!", "unknown 𝔘 sign"]
    actual = collect_n_best_segmentations(spark, texts, Vocabulary.load(str(path)), 5)
    expected = [processor.nbest_encode_as_ids(text, 5) for text in texts]
    assert [[ids for _, ids in top_n] for top_n in actual] == expected


def test_segmentations_round_trip_in_spark_and_sentencepiece(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, prose(1, 500), "", "a ▁mark"]
    segmentations_df = ranked_segmentations(encode(documents(spark, texts), vocabulary))
    processor = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
    for row in collect_sorted_by_id(
        segmentations_df.withColumn("text", decode("ids", vocabulary))
    ):
        assert row["text"] == texts[row["doc_id"]] == processor.decode(row["ids"])


def test_special_and_invalid_ids_decode_to_empty_or_replacement_character(
    spark, vocabulary
):
    word_id = vocabulary.id_of[b" the"]
    invalid_byte_id = vocabulary.id_of[b"\xff"]
    arrays_sql = f"array(NULL, array(), array(1, {word_id}, NULL, -5, 99999, {word_id}, 2), array({invalid_byte_id}))"
    ids_df = spark.range(1).selectExpr(f"posexplode({arrays_sql}) AS (doc_id, ids)")
    texts = column(ids_df.withColumn("text", decode(col("ids"), vocabulary)), "text")
    assert texts == ["", "", "the the", "\ufffd"]


def test_piece_encodings_are_lossless_and_no_longer_than_sentencepiece_on_sample(
    spark, sample_dir
):
    texts = column(queries.read_table(spark, sample_dir), "text")
    rows = collect_sorted_by_id(queries.piece_encodings(spark, sample_dir))
    processor = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
    assert processor.decode([row["ids"] for row in rows]) == texts
    assert all(row["round_trip"] for row in rows)
    assert sum(row["n_pieces"] for row in rows) <= sum(
        map(len, processor.encode(texts))
    )
