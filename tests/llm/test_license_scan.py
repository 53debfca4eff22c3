import pytest

from sunledger.llm import queries
from sunledger.llm.license_scan import LicenseClassifier
from tests.llm.corpora import collect_sorted_by_id, column, documents, prose

# None of these notices matches a license template verbatim.
LICENSE_NOTICES = {
    "This project is released under the MIT license; see the file COPYING.": "MIT",
    "# SPDX-License-Identifier: Apache-2.0\nimport sys": "Apache",
    "The library is licensed under the GNU General Public License version 2 or later.": "GPL",
    "It is licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "Photo by Nobody, licensed under CC BY 4.0": "CC-BY",
    "Photo by Nobody, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Photo by Nobody, licensed under CC BY-NC 4.0": "CC-BY-NC",
    "Copyright 2020 Nobody. ALL RIGHTS RESERVED": "proprietary",
    " * Redistribution and use in source and binary forms, with or\n * without modification,"
    " are permitted provided that the following\n * conditions are met:": "BSD",
}
NON_LICENSE_TEXTS = [
    "She lost her license and was released under supervision.",
    "The general public has rights, and all tables are reserved.",
    "Licensed under the Example Corporation License.",
    "We ran Apache on a BSD machine at MIT.",
]


@pytest.fixture(scope="module")
def classifier(spark) -> LicenseClassifier:
    return LicenseClassifier.fit(
        documents(spark, [f"{prose(n)} of the." for n in range(100)])
    )


def test_classifies_unseen_notices_and_rejects_non_license_text(spark, classifier):
    result = classifier.scan(documents(spark, [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]))
    assert column(result, "family") == [*LICENSE_NOTICES.values()] + ["unknown"] * len(
        NON_LICENSE_TEXTS
    )


def test_classifies_every_paragraph_of_long_document(spark, classifier):
    paragraphs = [f"{prose(n)}." for n in range(2000)]
    paragraphs[3] = f"{prose(1)} Released under the MIT License. {prose(2)}."
    paragraphs[-1] = "Licensed under the Apache License, Version 2.0."
    (row,) = collect_sorted_by_id(
        classifier.scan(documents(spark, ["\n".join(paragraphs)]))
    )
    assert row["families"] == ["Apache", "MIT"]
    assert [
        (finding["paragraph"], finding["similarity"]) for finding in row["findings"]
    ] == [(3, 1), (1999, 1)]
    assert all(0.9 < finding["probability"] <= 1 for finding in row["findings"])


def test_prediction_without_similar_template_is_unconfirmed(spark, classifier):
    (row,) = collect_sorted_by_id(
        classifier.scan(documents(spark, ["I think the MIT License is short."]))
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("MIT", False)]
    assert row["family"] == "unknown"


def test_query_finds_sample_notices_without_python_udfs_or_shuffle(spark, sample_dir):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "General Public License": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "proprietary",
    }
    texts = column(queries.read_table(spark, sample_dir), "text")
    result = queries.license_findings(spark, sample_dir)
    expected = [
        [family for phrase, family in family_by_phrase.items() if phrase in text]
        for text in texts
    ]
    assert column(result, "families") == expected
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
