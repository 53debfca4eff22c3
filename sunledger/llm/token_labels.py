"""Weak supervision for a tagger: token labels inferred from document-level labels.

A *cue* is a word or word prefix, so one stem can match all of its inflections.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sunledger.llm.arrays import sizes_to_offsets, concat_ranges, sorted_distinct
from sunledger.llm.batches import Columns, to_list_array, map_batches
from sunledger.llm.chain_crf import Sequences
from sunledger.llm.words import Tokens

PREFIX_LENGTHS = range(3, 9)
MAX_CUES = 100_000
# A candidate cue needs this precision, and this log-likelihood ratio against the base rate.
_MIN_PRECISION = 0.6
_MIN_EVIDENCE = 6.0
# It must also account for this fraction of the evidence in the positive documents containing it.
_MIN_CREDIT = 0.08
_CONTEXT_TOKENS = 8
# Fixed-point scale for document weights, so sums are exact regardless of aggregation order.
_UNIT = 64


def build_token_sequences(tokens: Tokens) -> Sequences:
    """Build token sequences with each token's cues as its features, most specific first."""
    type_ids, type_hashes = pd.factorize(tokens.hashes)
    example_idx = np.zeros(len(type_hashes), np.int64)
    example_idx[type_ids] = np.arange(len(type_ids))
    prefixes = [
        tokens.prefix_hashes(example_idx, length) for length in reversed(PREFIX_LENGTHS)
    ]
    return Sequences(
        np.column_stack([type_hashes, *prefixes]).view(np.int64),
        type_ids,
        tokens.bounds,
    )


def infer_token_labels(sample: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Extract short passages, as `tokens` and `tags`, from documents with `data` and a `label`.

    A token is tagged 1 if it is in a positive document and matches one of at most `max_cues`
    predictive cues. Passages are centred on cue matches in both positive and negative documents,
    and on the midpoint of each negative document.
    """
    cues = _filter_cues_by_attribution(
        sample.where("label = 1"), _find_candidate_cues(sample, max_cues)
    )

    def label_passages(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["data"])
        is_positive = batch["label"].to_numpy() == 1
        sequences = build_token_sequences(tokens)
        has_cue = np.isin(sequences.features, cues).any(axis=1)[sequences.kinds]
        text_starts = tokens.bounds[:-1]
        text_ends = tokens.bounds[1:]
        centres = np.append(
            np.flatnonzero(has_cue),
            ((text_starts + text_ends) // 2)[~is_positive & (text_ends > text_starts)],
        )
        starts = np.maximum(
            centres - _CONTEXT_TOKENS, text_starts[tokens.text[centres]]
        )
        ends = np.minimum(
            centres + _CONTEXT_TOKENS + 1, text_ends[tokens.text[centres]]
        )
        token_idx = concat_ranges(starts, ends)
        offsets = sizes_to_offsets(ends - starts)
        return {
            "tokens": to_list_array(
                offsets, pa.array(tokens.spelling(token_idx), pa.string())
            ),
            "tags": to_list_array(
                offsets,
                (has_cue & is_positive[tokens.text])[token_idx].astype(np.int32),
            ),
        }

    return map_batches(sample, label_passages, "tokens ARRAY<STRING>, tags ARRAY<INT>")


def _find_candidate_cues(sample: DataFrame, max_cues: int) -> pd.DataFrame:
    """Find cues that occur in positive documents far more often than the base rate predicts.

    Returns each cue's positive document count (`marked`) and log-likelihood ratio (`evidence`). A
    document's weight grows logarithmically with the number of its distinct words that match the
    cue. Regardless of weight, a single document is never enough to qualify a cue.
    """

    def count_cues(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["data"])
        sequences = build_token_sequences(tokens)
        cue_codes, cues = pd.factorize(sequences.features.ravel())
        word_text_pairs = sorted_distinct(sequences.kinds << 32 | tokens.text)
        cue_codes = cue_codes.reshape(sequences.features.shape)[word_text_pairs >> 32]
        cue_text_pairs, form_counts = np.unique(
            cue_codes << 32 | word_text_pairs[:, None] & 0xFFFFFFFF, return_counts=True
        )
        cue_idx = cue_text_pairs >> 32
        is_positive = batch["label"].to_numpy()[cue_text_pairs & 0xFFFFFFFF] == 1
        weights = np.rint(_UNIT * (1 + np.log(form_counts)))
        return {
            "cue": cues,
            "weight": np.bincount(cue_idx, weights, len(cues)),
            "hits": np.bincount(cue_idx, weights * is_positive, len(cues)),
            "marked": np.bincount(cue_idx[is_positive], minlength=len(cues)),
        }

    base_rate = sample.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)").first()[
        0
    ]
    evidence_sql = f"""hits * ln(hits / weight / {base_rate}D)
                   + (weight - hits) * coalesce(ln((1 - hits / weight) / {1 - base_rate}D), 0)"""
    candidates = (
        map_batches(
            sample, count_cues, "cue LONG, weight DOUBLE, hits DOUBLE, marked LONG"
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "hits", "marked")))
        .where(
            f"cue <> 0 AND marked > 1 AND hits / weight >= {max(_MIN_PRECISION, base_rate)}D"
        )
        .selectExpr("cue", "marked", f"({evidence_sql}) / {_UNIT} AS evidence")
        .where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    return candidates.to_pandas().set_index("cue")


def _filter_cues_by_attribution(
    positive_docs: DataFrame, candidates: pd.DataFrame
) -> np.ndarray:
    """Keep the candidate cues that explain the positive label rather than merely co-occur with it.

    Every rare word in a heavily duplicated positive document looks predictive. To correct for this,
    each document splits one unit of credit among its tokens' best cues in proportion to their
    evidence, so spurious cues receive little.
    """
    cues = candidates.index
    evidence = np.append(candidates.evidence.to_numpy(), 0)

    def assign_credit(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["data"])
        sequences = build_token_sequences(tokens)
        cue_codes = cues.get_indexer(sequences.features.ravel()).reshape(
            sequences.features.shape
        )
        best_cue_idx = cue_codes[
            np.arange(len(cue_codes)), evidence[cue_codes].argmax(axis=1)
        ][sequences.kinds]
        cue_text_pairs = sorted_distinct(
            (best_cue_idx << 32 | tokens.text)[best_cue_idx >= 0]
        )
        cue_idx = cue_text_pairs >> 32
        text_idx = cue_text_pairs & 0xFFFFFFFF
        credit = evidence[cue_idx] / np.bincount(text_idx, evidence[cue_idx])[text_idx]
        return {"cue": cues.to_numpy()[cue_idx], "credit": credit}

    credits = map_batches(positive_docs, assign_credit, "cue LONG, credit DOUBLE")
    totals = credits.groupBy("cue").agg(F.sum("credit").alias("credit")).toArrow()
    credited_cues = totals["cue"].to_numpy()
    total_credit = totals["credit"].to_numpy()
    return credited_cues[
        total_credit >= _MIN_CREDIT * candidates.marked.loc[credited_cues].to_numpy()
    ]
