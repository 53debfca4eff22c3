"""Detect license notices with a paragraph classifier and confirm them against templates.

The scan is a single projection of built-in Spark functions with the model inlined as literals. It
requires no shuffle and no Python on the executors.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from sunledger.functions.binding import let
from sunledger.llm.license_model import fit_license_families
from sunledger.llm.license_templates import TEMPLATES, UNKNOWN, LicenseTemplate

MAX_TRAINING_PARAGRAPHS = 3_000
# Minimum fraction of a template's bigrams that a paragraph must contain to confirm a prediction.
MIN_SIMILARITY = 0.7

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPHS_SQL = r"split(coalesce(text, ''), r'\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)\s*')"


@dataclass(frozen=True)
class LicenseClassifier:
    """Logistic regression on the unigrams and bigrams of the license templates.

    `weights` maps each n-gram to one weight per family. `pairs` holds the bigrams of each
    template, grouped by family. The first family is the unknown class.
    """

    families: list[str]
    weights: dict[str, list[float]]
    biases: list[float]
    pairs: list[list[list[str]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        max_paragraphs: int = MAX_TRAINING_PARAGRAPHS,
    ) -> Self:
        """Train on `templates`, adding corpus paragraphs as examples of the unknown class.

        Samples at most `max_paragraphs` from `docs` and discards those that resemble a template.
        """
        texts_sql = _json_literal_sql(
            [template.text for template in templates], "ARRAY<STRING>"
        )
        ngrams_df = docs.sparkSession.range(1).selectExpr(
            f"transform({texts_sql}, t -> {_ngrams_sql('t')})"
        )
        template_ngrams = ngrams_df.first()[0]
        families = [
            UNKNOWN,
            *sorted({template.family for template in templates} - {UNKNOWN}),
        ]
        labels = np.array([families.index(template.family) for template in templates])
        vocabulary = sorted(set().union(*template_ngrams))

        template_matrix = _ngram_presence_matrix(template_ngrams, vocabulary)
        negatives = _ngram_presence_matrix(
            _sample_paragraphs(docs, vocabulary, max_paragraphs), vocabulary
        )
        bigrams = [
            sorted({ngram for ngram in ngrams if " " in ngram}) or ngrams
            for ngrams in template_ngrams
        ]
        bigram_matrix = _ngram_presence_matrix(bigrams, vocabulary)[labels > 0].astype(
            np.float32
        )
        negatives = negatives[
            (
                negatives @ bigram_matrix.T < MIN_SIMILARITY * bigram_matrix.sum(axis=1)
            ).all(axis=1)
        ]
        weights, biases = fit_license_families(template_matrix, labels, negatives)

        # Spark map lookups are linear scans, so put the n-grams most frequent in prose first.
        frequency_order = np.argsort(-negatives.sum(axis=0), kind="stable")
        return cls(
            families,
            {vocabulary[i]: weights[i].round(3).tolist() for i in frequency_order},
            biases.round(3).tolist(),
            [
                [bigrams[i] for i in np.flatnonzero(labels == label)]
                for label in range(len(families))
            ],
        )

    def scan(
        self, docs: DataFrame, min_similarity: float = MIN_SIMILARITY
    ) -> DataFrame:
        """Classify every paragraph of every document.

        Returns `doc_id` and:

        - `findings`: the paragraphs not classified as unknown, each with its zero-based
          `paragraph` index, predicted `family` and `probability`, `similarity` to the family's
          closest template, and whether that reaches `min_similarity` (`confirmed`).
        - `families`: the confirmed families, sorted by name.
        - `family`: the most probable confirmed family, with ties going to the last by name, or
          'unknown' if there is none, as for empty text.
        """
        findings_sql = f"""filter(transform({_PARAGRAPHS_SQL}, (paragraph, number) ->
                           {self._finding(min_similarity)}), finding -> finding IS NOT NULL)"""
        summary_sql = let(
            f"""array(named_struct(
                    'family', coalesce(likeliest.family, '{UNKNOWN}'),
                    'families', sort_array(array_distinct(confirmed.family)),
                    'findings', findings))""",
            findings=findings_sql,
            confirmed="filter(findings, finding -> finding.confirmed)",
            likeliest="array_max(transform(confirmed, one -> struct(one.probability, one.family)))",
        )
        return docs.select("doc_id", "text").selectExpr(
            "doc_id", f"inline({summary_sql})"
        )

    def _finding(self, min_similarity: float) -> str:
        """Build SQL that classifies `paragraph` at index `number`, or yields null if it is unknown."""
        weights_sql = _json_literal_sql(self.weights, "MAP<STRING, ARRAY<DOUBLE>>")
        bigrams_sql = _json_literal_sql(self.pairs, "ARRAY<ARRAY<ARRAY<STRING>>>")
        finding_sql = let(
            f"""named_struct(
                    'paragraph', number,
                    'family', {_json_literal_sql(self.families, "ARRAY<STRING>")}[winner],
                    'probability', 1 / aggregate(logits, 0D, (sum, logit) ->
                                                 sum + exp(logit - logits[winner])),
                    'similarity', similarity,
                    'confirmed', similarity >= {min_similarity}D)""",
            similarity=f"""array_max(transform({bigrams_sql}[winner], wanted ->
                               try_divide(size(array_intersect(wanted, grams)), size(wanted))))""",
        )
        return let(
            f"IF(winner = 0, NULL, {finding_sql})",
            grams=_known_ngrams_sql("paragraph", self.weights),
            logits=f"""aggregate(grams, {_json_literal_sql(self.biases, "ARRAY<DOUBLE>")}, (sums, gram) ->
                           zip_with(sums, {weights_sql}[gram], (sum, weight) -> sum + weight))""",
            winner="int(array_position(logits, array_max(logits))) - 1",
        )


def _ngrams_sql(text: str) -> str:
    """Build SQL that extracts the lowercase unigrams and bigrams of a text."""
    return let(
        """concat(words, transform(slice(words, 2, size(words)),
                                   (word, i) -> concat(words[i], ' ', word)))""",
        words=rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}]+', 0)",
    )


def _known_ngrams_sql(text: str, vocabulary: Iterable[str]) -> str:
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    return f"array_distinct(filter({_ngrams_sql(text)}, gram -> gram IN ({vocabulary_sql})))"


def _json_literal_sql(value: object, data_type: str) -> str:
    escaped = json.dumps(value, separators=(",", ":")).replace("'", r"'")
    return f"from_json(r'{escaped}', '{data_type}')"


def _sample_paragraphs(
    docs: DataFrame, vocabulary: Sequence[str], sample_size: int
) -> list[list[str]]:
    """Return in-vocabulary n-grams for up to `sample_size` paragraphs from about as many documents."""
    n_buckets = max(1, docs.count() // sample_size)
    paragraphs_df = docs.filter(pmod(xxhash64("doc_id"), n_buckets) == 0).selectExpr(
        f"explode({_PARAGRAPHS_SQL}) AS paragraph"
    )
    ngrams_df = paragraphs_df.selectExpr(
        "xxhash64(paragraph) AS draw",
        f"{_known_ngrams_sql('paragraph', vocabulary)} AS grams",
    )
    return [row.grams for row in ngrams_df.orderBy("draw").limit(sample_size).collect()]


def _ngram_presence_matrix(
    paragraphs: Sequence[Sequence[str]], vocabulary: Sequence[str]
) -> np.ndarray:
    ngram_to_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    matrix = np.zeros((len(paragraphs), len(vocabulary)), bool)
    for row, ngrams in enumerate(paragraphs):
        matrix[row, [ngram_to_index[ngram] for ngram in ngrams]] = True
    return matrix
