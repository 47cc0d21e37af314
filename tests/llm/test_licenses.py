"""Test license detection on handwritten cases, and family phrase matching against a brute-force search."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    split_alphanumeric_words,
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    load_sample_rows,
    deduplicate_texts,
)
from tillbook.llm import queries
from tillbook.llm.license_templates import FAMILY_PHRASES, TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import scan_licenses

CASES = {
    1: ("ALL RIGHTS\n// Reserved; all rights reserved", {"reserved"}),
    2: ("all rights are reserved by cc", set()),
    3: ("Licensed under CC BY-NC 4.0. cc cc by by", {"cc-by", "cc-by-nc"}),
    4: (
        "This work is licensed under the GNU General Public License, version 3.",
        {"gpl", "gpl-3.0"},
    ),
    5: (
        "licensed to you under the terms of the Apache License (version 2.0)",
        {"apache-2.0"},
    ),
    6: ("Licensed under the Apache License, Version 1.1", set()),
    7: ("Er kam mit dem Zug, mit einer license.", set()),
    8: ("reserved", set()),
    9: (f"{random_text(1, 30_000)} Released under the MIT License", {"mit"}),
}
TEMPLATE_DOCUMENTS = [
    (100 + index, f"{random_text(index, 9)} {template.text}")
    for index, template in enumerate(TEMPLATES)
]
ROWS = [
    *((doc_id, text) for doc_id, (text, _) in CASES.items()),
    *TEMPLATE_DOCUMENTS,
    *edge_case_rows(),
]


def find_family_phrase_positions(text: str) -> list[tuple[int, str]]:
    words = split_alphanumeric_words(text)
    phrases = [(template.label, template.text.split()) for template in FAMILY_PHRASES]
    return [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(scan_licenses(documents(spark, ROWS)))


@pytest.mark.parametrize("doc_id", CASES)
def test_detects_expected_license_labels(scanned, doc_id):
    assert {match["label"] for match in scanned[doc_id]["matches"]} == CASES[doc_id][1]


def test_every_template_matches_its_verbatim_text(scanned):
    for index in range(len(TEMPLATES)):
        assert (index, 1.0) in {
            (match["template"], match["score"])
            for match in scanned[100 + index]["matches"]
        }


def test_finds_all_family_phrase_occurrences(scanned):
    assert scanned.keys() == deduplicate_texts(ROWS).keys()
    for doc_id, text in deduplicate_texts(ROWS).items():
        matches = [
            match
            for match in scanned[doc_id]["matches"]
            if match["template"] < len(FAMILY_PHRASES)
        ]
        assert [
            (match["word"], match["label"]) for match in matches
        ] == find_family_phrase_positions(text)
        assert scanned[doc_id]["n_words"] == len(split_alphanumeric_words(text))


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, ROWS[:1]),
            [LicenseTemplate("own", "use it freely", ("at no cost",))],
        )


def test_query_aggregates_family_phrase_matches(spark, larger_sample_dir):
    actual = collect_by_id(queries.license_scan(spark, larger_sample_dir))
    for doc_id, text in deduplicate_texts(load_sample_rows(larger_sample_dir)).items():
        row, expected_matches = actual[doc_id], find_family_phrase_positions(text)
        starts = [start for start, _ in expected_matches]
        assert row["n_base"] == len(starts)
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row["base_labels"] == ",".join(
            sorted({label for _, label in expected_matches})
        )
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert ("mit" in row["labels"].split(",")) == (
            "mit license" in " ".join(split_alphanumeric_words(text))
        )
        assert 0 <= row["score"] <= 1
