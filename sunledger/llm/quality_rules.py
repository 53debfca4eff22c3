"""Quality rules with adaptive thresholds computed per language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from sunledger.llm import quantile_sketch
from sunledger.llm.arrays import count_true_per_sequence, covered, unpack_binary_array
from sunledger.llm.batches import Columns, map_batches, encode_utf8
from sunledger.llm.words import Words, is_capital
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.sources.scratch import materialize

GROUP = ["lang", "source"]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Hard limits on length and repetition, applied regardless of the group's distribution.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MIN_GROUP_DOCUMENTS = 50
IQR_MULTIPLIER = 3.0
_MAX_BROADCAST_GROUPS = 100_000
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()
)


@dataclass(frozen=True)
class QualityRule:
    """A per-group outlier check on a ratio of two counts. Low outliers fail only if `two_sided`.

    Most texts have no symbols or duplicate lines, so the interquartile range (IQR) can be zero.
    `least_spread` sets a minimum IQR so that a single character does not make a text an outlier.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.6, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.06),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the `compute_text_counts` columns plus `base_failed`, `broken_rules` and `kept`.

    A text is kept unless it fails the hard length or repetition limits (`base_failed`, which
    includes empty texts) or violates a group threshold from `compute_adaptive_thresholds`.
    `broken_rules` lists the violated rules by name. Values equal to a threshold pass. `docs` must
    also have `lang` and `source`, where null is treated as a regular grouping value.
    """
    counts = materialize(compute_text_counts(docs))
    thresholds = compute_adaptive_thresholds(counts, rules, spreads, min_documents)
    limits_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    )
    group_limits = thresholds.groupBy(*GROUP).agg(limits_by_rule.alias("fences"))

    def flag_violation(rule: QualityRule) -> Column:
        limits = col("fences")[rule.name]
        too_low = (rule.value < limits["low"]) & lit(rule.two_sided)
        return when(too_low | (rule.value > limits["high"]), rule.name)

    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        join_summary(
            counts,
            broadcast_keys_if_small(group_limits, _MAX_BROADCAST_GROUPS),
            GROUP,
            "left",
        )
        .withColumn("base_failed", expr(base_failed))
        .withColumn("broken_rules", array_compact(array(*map(flag_violation, rules))))
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("fences")
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and these counts, splitting words on ASCII whitespace:

    - `n_words`, `word_chars`: words and the code points they contain;
    - `n_symbols`, `n_capitals`: characters in `SYMBOLS` and uppercase letters A to Z;
    - `n_lines`, `n_dup_lines`: non-blank lines and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the document.
    """
    texts = docs.select("doc_id", *GROUP, encode_utf8().alias("data"))
    passthrough_ddl = texts.drop("data").schema.toNullable().toDDL()
    return map_batches(
        texts,
        _count,
        ", ".join([passthrough_ddl, *(f"{name} LONG" for name in _COUNT_COLUMNS)]),
    )


def compute_adaptive_thresholds(
    counts: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute `low` and `high` thresholds per language, source and `rule`.

    Thresholds lie `spreads` IQRs beyond the quartiles, estimated from sketches of all texts with
    words. Unlike a fixed percentile, this drops nothing from a clean group and all outliers from a
    noisy one. A group with fewer than `min_documents` falls back to the merged sketches of its
    language, then to those of the whole corpus.
    """
    rule_metrics = (
        struct(
            lit(rule.name).alias("rule"),
            lit(float(rule.least_spread)).alias("least_spread"),
            rule.value.alias("value"),
        )
        for rule in rules
    )
    corpus_keys = ["rule", "least_spread"]
    lang_keys = [*corpus_keys, "lang"]
    group_keys = [*corpus_keys, *GROUP]
    metrics = counts.select(*GROUP, inline(array(*rule_metrics)))
    sketches = materialize(quantile_sketch.build_sketches(metrics, group_keys))

    def estimate_quartiles(keys: list[str], name: str) -> DataFrame:
        merged = quantile_sketch.merge(sketches, keys)
        estimates = quantile_sketch.estimate_quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        return estimates.select(*keys, struct("n", "lower", "upper").alias(name))

    levels = join_summary(
        estimate_quartiles(group_keys, "own"),
        estimate_quartiles(lang_keys, "wider"),
        lang_keys,
    )
    levels = join_summary(
        levels, estimate_quartiles(corpus_keys, "widest"), corpus_keys
    )
    quartiles = expr(f"""CASE WHEN own.n >= {min_documents} THEN own
                 WHEN wider.n >= {min_documents} THEN wider ELSE widest END""")
    margin = spreads * greatest(quartiles["upper"] - quartiles["lower"], "least_spread")
    low = quartiles["lower"] - margin
    high = quartiles["upper"] + margin
    return levels.select(*GROUP, "rule", low.alias("low"), high.alias("high"))


def _count(batch: pa.RecordBatch) -> Columns:
    data, bounds = unpack_binary_array(batch["data"])
    words = Words(data, bounds)
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    # Prefilter on bigrams: a repeated window must start with a repeated bigram, and those are rare.
    for ngram_size in (2, REPEAT_WINDOW):
        ngram_ids = words.phrase_ids(
            starts, np.full(len(starts), ngram_size), words.text[starts]
        )
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    lines_per_doc = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in batch["data"].to_pylist()
    ]
    is_char_start = (data & 0xC0) != 0x80
    return {
        **{name: batch[name] for name in ("doc_id", *GROUP)},
        "n_words": np.diff(words.bounds),
        "word_chars": count_true_per_sequence(words.in_word & is_char_start, bounds),
        "n_symbols": count_true_per_sequence(
            np.any([data == symbol for symbol in SYMBOLS], axis=0), bounds
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": count_true_per_sequence(
            covered(starts, REPEAT_WINDOW, len(words.ids)), words.bounds
        ),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_capitals": count_true_per_sequence(is_capital(data), bounds),
    }
