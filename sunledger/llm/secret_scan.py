"""Secret scanning with a trigram inverted index that limits the texts each regex has to run on.

The index is partitioned by document. Each row is a *segment* holding a bounded number of texts and
their posting lists. Building and searching the index therefore need no shuffle, and even the most
frequent trigram's posting list is bounded by the segment size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.functions.binding import let
from sunledger.llm.arrays import sorted_distinct, unpack_binary_array
from sunledger.llm.batches import Columns, to_list_array, map_batches
from sunledger.llm.frames import select_keyed_texts
from sunledger.llm.trigram_query import (
    ANY_TEXT,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from sunledger.llm.words import ascii_lower


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of `pattern`.

    Matches whose capture `group` is shorter than `min_length` are dropped. Character classes and
    case-insensitivity apply to ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        return [
            (self.kind, *match.span())
            for match in re.finditer(self.pattern, text, re.ASCII)
            if len(match[self.group] or "") >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Index `docs` for these rules and search the index in the same pass; see `search_index`."""
    return search_index(build_trigram_index(docs, rules), rules)


def build_trigram_index(
    docs: DataFrame, rules: Sequence[SecretRule] | None = None
) -> DataFrame:
    """Build index segments of `doc_ids`, `texts` and `postings` (trigram to positions in `texts`).

    Without `rules`, the index is `complete` and can be stored for future rules. With `rules`, it
    holds only the trigrams they need; other rules still find every match, but run more slowly.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules or ()]
    query_trigrams = np.array(sorted(trigrams_in(AllOf(tuple(queries)))), np.int32)

    def index_segment(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_array(batch["data"])
        codes = ascii_lower(data).astype(np.int32)
        codes = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        positions = (
            np.arange(len(codes))
            if rules is None
            else _find_trigram_positions(query_trigrams, codes)
        )
        text_idx = offsets.searchsorted(positions, "right") - 1
        entries = (codes[positions].astype(np.int64) << 32 | text_idx)[
            positions + 3 <= offsets[text_idx + 1]
        ]
        entries = sorted_distinct(entries)
        trigrams = sorted_distinct(entries >> 32) if rules is None else query_trigrams
        posting_offsets = np.append(
            (entries >> 32).searchsorted(trigrams), len(entries)
        )
        postings = to_list_array(posting_offsets, entries.astype(np.int32))
        return {
            "doc_ids": to_list_array([0, len(batch)], batch["doc_id"]),
            "texts": to_list_array([0, len(batch)], batch["data"]),
            "postings": pa.MapArray.from_arrays([0, len(trigrams)], trigrams, postings),
            "complete": [rules is None],
        }

    schema = """doc_ids ARRAY<LONG>, texts ARRAY<BINARY>, postings MAP<INT, ARRAY<INT>>,
                complete BOOLEAN"""
    return map_batches(select_keyed_texts(docs).drop("version"), index_segment, schema)


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and `secrets` for each indexed text.

    Each secret has a `kind` and the `start` and exclusive `end` of the full match, in code points.
    Secrets are sorted by start, then by the order of `rules`. Each rule runs only on texts that
    match its trigram query; a rule with no required trigrams runs on every text.
    """
    positions_sql = ", ".join(
        _matching_positions_sql(build_trigram_query(rule.pattern)) for rule in rules
    )
    candidates_sql = let(
        """transform(texts, (data, position) -> named_struct(
               'doc_id', doc_ids[position], 'data', data,
               'applies', transform(admitted, found -> array_contains(found, position))))""",
        every_text="sequence(0, size(texts) - 1)",
        admitted=f"CAST(array({positions_sql}) AS ARRAY<ARRAY<INT>>)",
    )
    candidates = index.selectExpr(f"inline({candidates_sql})")

    def find_secrets(data: bytes, rule_mask: list[bool]) -> list[tuple[str, int, int]]:
        text = data.decode(errors="surrogateescape")
        spans = (
            span for rule in compress(rules, rule_mask) for span in rule.spans(text)
        )
        return sorted(spans, key=lambda span: span[1])

    def verify_candidates(batch: pa.RecordBatch) -> Columns:
        secrets = map(
            find_secrets, batch["data"].to_pylist(), batch["applies"].to_pylist()
        )
        return {"doc_id": batch["doc_id"], "secrets": list(secrets)}

    schema = "doc_id LONG, secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    return map_batches(candidates, verify_candidates, schema)


def _find_trigram_positions(trigrams: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the positions in `codes` that hold one of `trigrams`.

    A lookup table on the last two bytes filters out most positions before the binary search.
    """
    suffix_table = np.zeros(1 << 16, bool)
    suffix_table[trigrams & 0xFFFF] = True
    positions = np.flatnonzero(suffix_table.take(codes & 0xFFFF))
    return positions[
        trigrams.take(trigrams.searchsorted(codes[positions]), mode="clip")
        == codes[positions]
    ]


def _matching_positions_sql(query: Query) -> str:
    """Build a SQL expression for the positions of a segment's texts that satisfy `query`."""
    if query == ANY_TEXT:
        return "every_text"
    if isinstance(query, int):
        return f"coalesce(postings[{query}], IF(complete, array(), every_text))"
    set_op = "array_intersect" if isinstance(query, AllOf) else "array_union"
    return reduce(
        lambda left, right: f"{set_op}({left}, {right})",
        map(_matching_positions_sql, query.parts),
    )
