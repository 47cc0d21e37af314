"""Test the shared corpus preprocessing steps on synthetic text."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    collect_by_id,
    document_table,
    edge_case_rows,
    random_text,
    deduplicate_texts,
)
from tests.support import executed_plan
from tillbook.llm import corpus

ROWS = [
    *((n, random_text(n, 5)) for n in range(300)),
    *((7, random_text(n, 5)) for n in range(150)),
    *edge_case_rows(),
]


@pytest.fixture
def stored(spark, tmp_path):
    pq.write_table(document_table(ROWS), tmp_path / "documents.parquet")
    return spark.read.parquet(str(tmp_path / "documents.parquet"))


@pytest.mark.parametrize("sieve_rows", [corpus.SIEVE_ROWS, 1])
def test_deduplicate_by_id_keeps_max_text_regardless_of_bitmap_saturation(
    stored, monkeypatch, sieve_rows
):
    monkeypatch.setattr(corpus, "SIEVE_ROWS", sieve_rows)
    deduplicated_df = corpus.deduplicate_by_id(stored)
    assert deduplicated_df.dtypes == stored.dtypes
    assert {
        doc_id: row["text"] or ""
        for doc_id, row in collect_by_id(deduplicated_df).items()
    } == deduplicate_texts(ROWS)


def test_duplicate_ids_do_not_shuffle_corpus_on_every_scan(stored):
    plan = executed_plan(corpus.get_document_texts(stored))
    assert "hashpartitioning(doc_id" not in plan and "max_by" not in plan
