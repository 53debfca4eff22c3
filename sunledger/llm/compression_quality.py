"""Compression-based quality scoring.

High-quality text compresses better with a dictionary trained on high-quality text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from sunledger.llm.batches import Columns, map_batches, make_text_udf
from sunledger.llm.training import (
    MAX_TRAINING_DOCUMENTS,
    PlattScaler,
    sample_labelled_documents,
)

# Compress in blocks. Otherwise, back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 110 * 1024
MAX_TRAINING_BLOCKS = 16_000
_BLOCKS_PER_DOCUMENT = 16
_LEVEL = 3
# Smoothing prior, in bytes of average text. Stabilizes the noisy ratios of very short texts.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on low-quality (`bad`) and high-quality (`good`) text."""

    bad: bytes
    good: bytes

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Return each text's size in bytes: raw, compressed with `bad` and compressed with `good`."""
        codecs = (
            bytes,
            _build_compressor(self.bad).compress,
            _build_compressor(self.good).compress,
        )

        def measure_sizes(text: bytes) -> list[int]:
            blocks = [
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            ]
            return [sum(map(len, map(codec, blocks))) for codec in codecs]

        return np.array(
            [measure_sizes(text) for text in texts.to_pylist()], np.int64
        ).reshape(-1, 3)


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores text by the difference in compression ratio between the good and bad dictionaries.

    Repetitive text compresses to almost nothing with either dictionary, which masks the
    difference, so calibration also uses the good dictionary's overall savings as a feature.
    """

    dictionaries: CompressionDictionaries
    typical_ratios: np.ndarray
    calibration: PlattScaler

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_blocks: int = MAX_TRAINING_BLOCKS,
    ) -> Self:
        """Train on at most `max_documents` from `labels` (`doc_id`, `label`: 1 good, 0 bad).

        Two thirds of the sample train the dictionaries, with at most `max_blocks` blocks each.
        The remaining third is held out for calibration. With no labels every score is 0.5, and
        with a single class all scores are biased towards that class.
        """
        sample_df = sample_labelled_documents(docs, labels, max_documents)
        is_holdout = pmod(xxhash64("data"), 3) == 0
        bad_dict, good_dict = (
            _train_dictionary(
                sample_df.filter(~is_holdout & (col("label") == label)), max_blocks
            )
            for label in (0, 1)
        )
        dictionaries = CompressionDictionaries(bad_dict, good_dict)

        def compute_sizes(batch: pa.RecordBatch) -> Columns:
            raw_sizes, bad_sizes, good_sizes = dictionaries.sizes(batch["data"]).T
            return {
                "plain": raw_sizes,
                "bad": bad_sizes,
                "good": good_sizes,
                "label": batch["label"],
            }

        schema = "plain LONG, bad LONG, good LONG, label INT"
        rows = map_batches(
            sample_df.filter(is_holdout), compute_sizes, schema
        ).collect()
        sizes, targets = np.hsplit(np.array(rows, np.int64).reshape(-1, 4), [3])
        ratios = (sizes.sum(axis=0) + 1) / (sizes[:, 0].sum() + 1)
        return cls(
            dictionaries,
            ratios,
            PlattScaler.fit(_compression_savings(sizes, ratios), targets[:, 0]),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Empty or null text scores as average."""
        dictionaries = self.dictionaries
        ratios = self.typical_ratios
        scaler = self.calibration

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                scaler(_compression_savings(dictionaries.sizes(texts), ratios))
            )

        return make_text_udf(score_texts, "double")(text)


def _compression_savings(sizes: np.ndarray, typical_ratios: np.ndarray) -> np.ndarray:
    raw_sizes, bad_sizes, good_sizes = (sizes + _PRIOR_BYTES * typical_ratios).T
    return np.column_stack(
        [(bad_sizes - good_sizes) / raw_sizes, (raw_sizes - good_sizes) / raw_sizes]
    )


def _train_dictionary(training_df: DataFrame, max_blocks: int) -> bytes:
    """Train a dictionary on evenly spaced blocks from each text, so long texts do not dominate."""
    stride = f"greatest({BLOCK_BYTES}, int(length(data) / {_BLOCKS_PER_DOCUMENT}) + 1)"
    blocks_df = training_df.filter("length(data) > 0").selectExpr(
        f"""explode(transform(sequence(1, length(data), {stride}),
                              start -> substring(data, start, {BLOCK_BYTES}))) AS block"""
    )
    sampled_rows = blocks_df.orderBy(xxhash64("block")).limit(max_blocks).collect()
    samples = [bytes(row.block) for row in sampled_rows]
    content = b"".join(samples)
    if len(content) <= DICTIONARY_BYTES:
        return content
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, level=_LEVEL
    )
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
