"""Test secret scanning on handwritten cases. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    load_sample_rows,
)
from tillbook.llm import queries
from tillbook.llm.secret_scan import redact, scan_secrets

HEX = "0123456789abcdef" * 2
HIGH_ENTROPY_STRING = "q7Zx2LmV9bKp4TzR8wYc3NfH"
CASES = {
    f'\U0001f600 Token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    "API_KEY':  'abc123 passwd=short": [("assign", "abc123")],
    "token=token:abcdefgh": [],
    "ſecret=abcdefgh toKen=abcdefgh": [],
    f"AKIA{'X' * 15} xAKIA{'X' * 16}": [("access", f"AKIA{'X' * 16}")],
    f"{HEX[:23]} z{HEX[:24]}z": [("hex", HEX[:24])],
    f"bearer {HIGH_ENTROPY_STRING}.": [("random", HIGH_ENTROPY_STRING)],
    f"secret: {HIGH_ENTROPY_STRING}": [("assign", HIGH_ENTROPY_STRING)],
    f"integrity sha256-{HIGH_ENTROPY_STRING}{HIGH_ENTROPY_STRING[:19]}=": [],
    f"{HEX.upper()} 3F2504E0-4F89-11D3-9A0C-0305E82C3301": [],
    "parseHttp2ResponseHeadersV3 MAX_RETRY_COUNT_PER_HOST_V2 usr/lib/x86_64-linux-gnu/libssl 12345678901234567890": [],
    f"{random_text(1, 40_000)} password=lastword": [("assign", "lastword")],
    "a-" * 20_000 + "aB": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(scan_secrets(documents(spark, list(enumerate(CASES)))))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_spans(scanned, number):
    text, expected = list(CASES.items())[number]
    assert [
        (span["kind"], text[span["start"] : span["end"]])
        for span in scanned[number]["spans"]
    ] == expected


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=20 + n % 45))
        for n in range(500)
    ]
    detected_count = (
        scan_secrets(documents(spark, list(enumerate(keys))))
        .where(F.size("spans") > 0)
        .count()
    )
    assert detected_count >= 0.97 * len(keys)


def test_edge_case_rows_are_preserved_without_findings(spark):
    rows = scan_secrets(documents(spark, edge_case_rows())).collect()
    assert sorted(map(repr, (row.doc_id for row in rows))) == sorted(
        repr(doc_id) for doc_id, _ in edge_case_rows()
    )
    assert not any(row.spans for row in rows)


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = documents(
        spark, [(1, f"é token={HEX} and {HIGH_ENTROPY_STRING}!"), (2, "nothing here")]
    ).select("doc_id", "text")
    redacted_df = docs_df.join(scan_secrets(docs_df), "doc_id").select(
        redact(F.col("text"), F.col("spans"), "#")
    )
    assert {text for (text,) in redacted_df.collect()} == {
        "é token=# and #!",
        "nothing here",
    }


def test_query_spans_match_source_text_counts_and_hash(spark, larger_sample_dir):
    result = collect_by_id(queries.secret_scan(spark, larger_sample_dir))
    assert sum(row["n_assign"] for row in result.values()) > 0
    for doc_id, text in load_sample_rows(larger_sample_dir):
        row = result[doc_id]
        spans = [span.split(":") for span in row["spans"].split(",") if span]
        base_spans = ",".join(":".join(span) for span in spans if span[0] != "random")
        assert row["base_sha256"] == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] + row[
            "n_random"
        ] == len(spans)
        assert all(
            set(text[int(start) : int(end)]) <= set(HEX)
            for kind, start, end in spans
            if kind == "hex"
        )


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        f'\U0001f600 Token = "{HEX}"': "assign:2:43,hex:11:43",
        f"AKIA{'X' * 16}TOKEN=abcdef": "access:0:25,assign:20:32",
        "passwd=short api_key: abc123": "assign:13:28",
        None: "",
    }
    documents(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_by_id(queries.secret_scan(spark, str(tmp_path)))
    for doc_id, base_spans in enumerate(expected.values()):
        assert result[doc_id]["spans"] == base_spans
        assert (
            result[doc_id]["base_sha256"]
            == hashlib.sha256(base_spans.encode()).hexdigest()
        )
