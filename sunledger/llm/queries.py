"""Queries that apply the operators to the tables in a corpus directory.

`data_dir` contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`),
`labels.parquet` (`doc_id`, `quality`, `toxic`) for some of the documents, and `benchmark.parquet`
(`item_id`, `text`). Every query returns one row per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from sunledger.llm import sentence_pieces
from sunledger.llm.compression_quality import CompressionClassifier
from sunledger.llm.decontamination import find_contamination
from sunledger.llm.license_scan import LicenseClassifier
from sunledger.llm.line_dedup import remove_repeated_lines
from sunledger.llm.near_dedup import near_duplicate_groups
from sunledger.llm.piece_vocabulary import Vocabulary
from sunledger.llm.quality_rules import apply_quality_rules
from sunledger.llm.secret_scan import BASE_RULES, scan_secrets
from sunledger.llm.shingle_links import SimilarityConfig
from sunledger.llm.substring_dedup import remove_repeated_substrings
from sunledger.llm.toxicity import ToxicityModel
from sunledger.llm.training import DECISION_THRESHOLD


@dataclass(frozen=True)
class Target:
    """A label column and the held-out fold used to evaluate its model."""

    label: str
    folds: int
    test_fold: int

    def held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.test_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def report(self, scored: DataFrame, *extra_cols: str) -> DataFrame:
        predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted, *extra_cols
        )


QUALITY = Target("quality", folds=5, test_fold=0)
TOXICITY = Target("toxic", folds=4, test_fold=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using a compression classifier."""
    docs = read_table(spark, data_dir)
    classifier = CompressionClassifier.fit(
        docs, QUALITY.training_labels(spark, data_dir)
    )
    return QUALITY.report(docs.select("doc_id", classifier.score().alias("score")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of `BASE_RULES` matches, and all secret `spans` as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word, symbol and repetition counts, flagging outliers per language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_table(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, in any order, and locate it."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text.

    `n_bytes` is the size before removal, and `has_repeats` is true if anything was removed.
    """
    return remove_repeated_substrings(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(removed) > 0 AS has_repeats",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the matching paragraphs."""
    docs = read_table(spark, data_dir)
    return LicenseClassifier.fit(docs).scan(docs)


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, round-trip checking the best."""
    return sentence_pieces.encode(
        read_table(spark, data_dir), Vocabulary.load(model_path)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% word bigram similarity and flag the one to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines, both single lines and consecutive runs, from each document."""
    return remove_repeated_lines(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic `spans`."""
    docs = read_table(spark, data_dir)
    model = ToxicityModel.fit(docs, TOXICITY.training_labels(spark, data_dir))
    scored = docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )
    return TOXICITY.report(scored, "spans")
