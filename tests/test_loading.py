"""Tests for CSV ingestion. All CSV lines are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import random

import pytest

from tests import one_by_one
from tests.support import make_order_item, order

TEXT_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\\",
    " ",
    "#",
    "'",
    "a",
    "é",
    "😀",
    "\t",
    "\0",
    "\ufeff",
    "\uffff",
    "\u2028",
    "null",
]
RAW_VALUES_BY_TYPE = {
    "bigint": [
        "1",
        "-0",
        "007",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "0" * 50 + "1",
        "+1",
        " 1",
        "1.0",
        "١",
    ],
    "int": ["5", "-5", str(2**31 - 1), str(2**31), "-", "1e2"],
    "decimal(12,2)": [
        "1",
        "1.5",
        "-0.00",
        "9999999999.99",
        "0" * 50 + ".25",
        "10000000000",
        "1.230",
        ".5",
        "5.",
    ],
    "decimal(5,4)": ["0", "0.1234", "9.9999", "10", "0.12345", "NaN"],
    "date": [
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2023-02-29",
        "2024-1-05",
        "0000-01-01",
    ],
    "boolean": ["true", "FALSE", "tRuE", "t", "1", "falſe"],
}


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_edge_case_data_covers_every_load_outcome(awkward_dir):
    assert len({outcome for _, _, outcome, _ in one_by_one.load(awkward_dir)[0]}) == 7
