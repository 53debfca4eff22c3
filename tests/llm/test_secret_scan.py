"""All keys, tokens and passwords in this module are fake test data."""

import hashlib
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import map_filter

from sunledger.llm import queries
from sunledger.llm.secret_scan import (
    RULES,
    SecretRule,
    scan_secrets,
    search_index,
    build_trigram_index,
)
from sunledger.llm.trigram_query import ANY_TEXT, AllOf, Query, build_trigram_query
from tests.llm.corpora import collect_sorted_by_id, column, documents, prose

SECRET_EXAMPLES = {
    "assign": "API_Key' = \"made.up",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Bearer " + "x" * 20,
    "url_password": "://nobody:madeup@",
}


def matches_query(query: Query, text: str) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def base_spans_by_brute_force(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


patterns = st.recursive(
    st.sampled_from(["abc", "A", "bé", "[ab]", "[^a]", "[a-c]", ".", r"\d", "ca", ""]),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {4} {2,3}".split())
        ),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=7,
)


@settings(
    deadline=None,
    max_examples=200,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(patterns, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    matches = st.from_regex(
        re.compile(pattern, re.ASCII), fullmatch=True, alphabet="abcABCé1"
    )
    assert matches_query(build_trigram_query(pattern), data.draw(matches))


def test_trigram_query_excludes_texts_missing_required_trigrams():
    query = build_trigram_query(r"(pass|api_?key)\W+token\d*")
    texts = [
        "PASS token",
        "apikey:token",
        "api_key token",
        "api key token",
        "pass",
        "token",
    ]
    assert [matches_query(query, text) for text in texts] == [True] * 3 + [False] * 3
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == ANY_TEXT
    ] == ["hex"]


def test_detects_each_secret_kind_with_code_point_offsets(spark):
    docs_df = documents(
        spark, [f"é😀 {secret} end" for secret in SECRET_EXAMPLES.values()]
    )
    expected = [
        [{"kind": kind, "start": 3, "end": 3 + len(secret)}]
        for kind, secret in SECRET_EXAMPLES.items()
    ]
    assert column(scan_secrets(docs_df), "secrets") == expected


def test_near_misses_are_dropped_and_not_rescanned(spark):
    texts = [
        "token=short",
        "AKIA" + "X" * 15,
        "a" * 23,
        "ſecret=abcdefg",
        "token=token:abcdefg",
    ]
    assert column(scan_secrets(documents(spark, texts)), "secrets") == [[]] * len(texts)


@pytest.mark.parametrize("indexed_for", [None, RULES[:1], [SecretRule("any", ".")]])
def test_persisted_index_supports_rules_it_was_not_built_for(spark, out, indexed_for):
    texts = [
        *(f"{prose(secret)} {secret}" for secret in SECRET_EXAMPLES.values()),
        "AK",
        "IA",
        "",
    ]
    build_trigram_index(documents(spark, texts), indexed_for).write.parquet(out)
    actual = column(search_index(spark.read.parquet(out)), "secrets")
    assert [[finding["kind"] for finding in row] for row in actual] == [
        [k] for k in SECRET_EXAMPLES
    ] + [[]] * 3


def test_search_verifies_only_index_candidates(spark):
    index_df = build_trigram_index(
        documents(spark, [f"{SECRET_EXAMPLES['access']} {SECRET_EXAMPLES['hex']}"])
    )
    pruned_df = index_df.withColumn(
        "postings", map_filter("postings", lambda key, _: key < 0)
    )
    assert [
        finding["kind"] for finding in column(search_index(pruned_df), "secrets")[0]
    ] == ["hex"]


def test_secret_findings_query_matches_full_scan_on_sample(spark, large_sample_dir):
    texts = column(queries.read_table(spark, large_sample_dir), "text")
    rows = collect_sorted_by_id(queries.secret_findings(spark, large_sample_dir))
    for row, spans in zip(rows, map(base_spans_by_brute_force, texts), strict=True):
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
