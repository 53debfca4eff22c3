"""Toxic span detection and document scoring with a token-level conditional random field (CRF)."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, xxhash64

from sunledger.llm.arrays import sizes_to_offsets, find_true_runs
from sunledger.llm.batches import to_list_array, make_text_udf
from sunledger.llm.chain_crf import ChainCrf
from sunledger.llm.token_labels import infer_token_labels, build_token_sequences
from sunledger.llm.training import (
    MAX_TRAINING_DOCUMENTS,
    PlattScaler,
    sample_labelled_documents,
)
from sunledger.llm.words import Tokens

MAX_TRAINING_PASSAGES = 8_000
# A token is part of a toxic span if its marginal probability exceeds this threshold.
SPAN_THRESHOLD = 0.5
_NUM_DOCUMENT_FEATURES = 2


def fit_tagger(
    passages: DataFrame, max_passages: int = MAX_TRAINING_PASSAGES
) -> ChainCrf:
    """Train a CRF tagger on at most `max_passages` sentence-length passages.

    `passages` has the array columns `tokens` and `tags` (1 = toxic). Rows whose arrays differ in
    length or contain nulls are ignored.
    """
    is_valid = """size(tokens) = size(tags)
                AND size(array_compact(tokens)) + size(array_compact(tags)) = 2 * size(tags)"""
    valid_df = passages.select("tokens", "tags").filter(is_valid)
    rows = valid_df.orderBy(xxhash64("tokens", "tags")).limit(max_passages).collect()
    # Retokenizing an input token can yield no tokens (a comma) or several ("don't").
    tokens = Tokens(
        pa.array([token for row in rows for token in row.tokens], pa.binary())
    )
    tags = np.array([tag for row in rows for tag in row.tags], np.int64)[tokens.text]
    bounds = tokens.bounds[sizes_to_offsets(np.array([len(row.tags) for row in rows]))]
    return ChainCrf.fit(replace(build_token_sequences(tokens), bounds=bounds), tags)


@dataclass(frozen=True)
class ToxicityModel:
    """A token-level toxicity tagger and a calibrator that maps its marginals to document scores."""

    tagger: ChainCrf
    calibration: PlattScaler

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        passages: DataFrame | None = None,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_passages: int = MAX_TRAINING_PASSAGES,
    ) -> Self:
        """Train the model on at most `max_documents` labelled documents.

        `labels` has the columns `doc_id` and `label` (1 = toxic, 0 = clean). The tagger is trained
        on `passages` (see `fit_tagger`) or, by default, on token labels inferred from the document
        labels. If the sample contains no toxic documents, the model scores every text 0.
        """
        sample_df = sample_labelled_documents(docs, labels, max_documents)
        if passages is None:
            passages = infer_token_labels(sample_df)
        tagger = fit_tagger(passages, max_passages)

        def extract_toxicity_features(texts: pa.Array) -> pa.Array:
            tokens = Tokens(texts)
            features = _document_features(
                tokens, tagger.marginals(build_token_sequences(tokens))
            )
            return to_list_array(
                np.arange(len(texts) + 1) * _NUM_DOCUMENT_FEATURES, features.ravel()
            )

        features = make_text_udf(extract_toxicity_features, "array<double>")("data")
        rows = sample_df.select(
            array_append(features, col("label").cast("double"))
        ).collect()
        examples = np.array(rows).reshape(-1, _NUM_DOCUMENT_FEATURES + 1)
        if not examples[:, -1].any():
            return cls(tagger, PlattScaler(np.zeros(_NUM_DOCUMENT_FEATURES), -np.inf))
        return cls(tagger, PlattScaler.fit(examples[:, :-1], examples[:, -1]))

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column with the toxicity probability (`score`) and the toxic `spans`.

        Each span has a `start` and an exclusive `end` in code points. Texts with no tokens score 0.
        """
        tagger, calibrator = self.tagger, self.calibration

        def tag_toxic_spans(texts: pa.Array) -> pa.Array:
            tokens = Tokens(texts)
            marginals = tagger.marginals(build_token_sequences(tokens))
            scores = calibrator(_document_features(tokens, marginals)) * (
                np.diff(tokens.bounds) > 0
            )
            run_starts, run_ends = find_true_runs(
                marginals > SPAN_THRESHOLD, tokens.bounds
            )
            span_offsets = (
                tokens.offsets(run_starts)[0],
                tokens.offsets(run_ends - 1)[1],
            )
            spans = pa.StructArray.from_arrays(
                np.array(span_offsets, np.int32), ["start", "end"]
            )
            spans = to_list_array(run_starts.searchsorted(tokens.bounds), spans)
            return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])

        return_type = (
            "STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start: INT, end: INT>>>"
        )
        return make_text_udf(tag_toxic_spans, return_type)(text)


def _document_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return each text's maximum marginal and its log-scaled soft count of toxic tokens.

    The soft count sums squared marginals so that small probabilities do not accumulate over a long
    clean text.
    """
    max_marginals = np.zeros(len(tokens.bounds) - 1)
    np.maximum.at(max_marginals, tokens.text, marginals)
    soft_counts = np.bincount(tokens.text, marginals**2, len(max_marginals))
    return np.column_stack([max_marginals, np.log1p(soft_counts)])
