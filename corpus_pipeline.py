"""Corpus pipeline: remove toxic, duplicate and contaminated text, then encode it as token ids.

Each stage takes the previous stage's output and `sf_dir`, the corpus directory described in
`sunledger.llm.queries`. All but the last preserve their input columns, including extra ones.
Every stage handles empty input, nulls in any column and duplicate rows, which are kept or dropped
together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sunledger.llm import sentence_pieces
from sunledger.llm.decontamination import drop_contaminated_documents
from sunledger.llm.frames import short_lived_shuffles
from sunledger.llm.line_dedup import without_repeated_lines
from sunledger.llm.near_dedup import remove_near_duplicates
from sunledger.llm.piece_vocabulary import Vocabulary
from sunledger.llm.queries import TOXICITY, read_table
from sunledger.llm.toxicity import ToxicityModel
from sunledger.llm.training import DECISION_THRESHOLD
from sunledger.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Empty texts are kept."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir), TOXICITY.training_labels(spark, sf_dir)
    )
    return docs.filter(model.assess()["score"] < DECISION_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty.

    `n_chars` is recomputed. Texts that were already null or empty pass through unchanged.
    """
    return without_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and all rows with no words or no id."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Empty texts are kept."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and verify it by decoding. Null and empty texts produce no tokens."""
    return sentence_pieces.encode(docs, Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
