"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sunledger.llm.batches import encode_utf8
from sunledger.operators.joins import broadcast_keys_if_small

# `version` is a hash of the text, so results join to the right text even with duplicate `doc_id`s.
DOC_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and the UTF-8 encoded text as `data`."""
    return docs.select(
        col("doc_id").cast("long"),
        F.hash(encode_utf8()).alias("version"),
        encode_utf8().alias("data"),
    )


def doc_join_condition(docs: DataFrame, results_df: DataFrame) -> Column:
    """Build the condition to join `docs` to `results_df` on `DOC_KEY`, regardless of other columns."""
    same_text = F.hash(encode_utf8(docs["text"])) == results_df["version"]
    return docs["doc_id"].eqNullSafe(results_df["doc_id"]) & same_text


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent `df` from being broadcast.

    Use for rows with position arrays, which compress so well that file size does not bound
    in-memory size.
    """
    return df.hint("merge")


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected_df` on `DOC_KEY`, preserving all columns."""
    keys_df = broadcast_keys_if_small(rejected_df.select(*DOC_KEY))
    return docs.join(keys_df, doc_join_condition(docs, keys_df), "left_anti")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each action finishes instead of waiting for garbage collection.

    Useful for a sequence of steps that each write their result to a table.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
