"""Test the pipeline on a corpus seeded with known cases, and every query on empty tables. All text is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    document_table,
    replace_random_words,
    edge_case_rows,
    random_text,
    deduplicate_texts,
)
from tests.support import started_together
from tillbook.llm import queries
from tillbook.llm.corpus import materialize

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
EXPECTED_SCHEMAS = {
    "exact_dedup": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "substring_dedup": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "license_scan": (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double"
    ),
    "html_extraction": "page_id bigint, url string, text string, n_chars bigint",
    "jaccard_join": "doc_id bigint, n_shingles bigint, component_id bigint",
    "decontamination": (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    "packing": PIECES_SCHEMA,
    "lm_scoring": (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double"
    ),
    "secret_scan": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "pipeline": f"{PIECES_SCHEMA}, ids binary",
}

QUESTION = random_text(7000, 20)
TOXIC_IDS = set(range(0, 150, 5))
ROWS = [
    *(
        (
            n,
            random_text(n, 60, vocabulary=300)
            + " snarfle grumblewort" * (n in TOXIC_IDS),
        )
        for n in range(150)
    ),
    (200, random_text(1, 60, vocabulary=300).replace("ka", "KA")),
    (201, replace_random_words(random_text(2, 60, vocabulary=300), 0, 1)),
    (202, f"{random_text(202, 60)} {QUESTION}"),
    (203, f"{random_text(203, 600)} {QUESTION}"),
    *edge_case_rows(),
]
DROPPED_IDS_BY_STAGE = {
    "toxicity": TOXIC_IDS,
    "exact_dedup": {1, 9001, -(2**63)},
    "jaccard_join": {201, 2**63 - 1},
    "decontamination": {202},
}


def write_corpus(folder, rows, labelled_ids=(), questions=()) -> str:
    def to_array(values, dtype=pa.int64()) -> pa.Array:
        return pa.array(list(values), dtype)

    tables = {
        "documents": document_table(rows),
        "labels": pa.table(
            {
                "doc_id": to_array(labelled_ids),
                "toxic": to_array(int(n in TOXIC_IDS) for n in labelled_ids),
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": to_array(range(len(questions))),
                "text": to_array(questions, pa.string()),
            }
        ),
        "pages": pa.table(
            {
                "page_id": to_array([]),
                "url": to_array([], pa.string()),
                "html": to_array([], pa.string()),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    folder = write_corpus(tmp_path, ROWS, range(120), [QUESTION])
    docs_df, expected_ids = queries.read_table(spark, folder, "documents"), set(
        deduplicate_texts(ROWS)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(DROPPED_IDS_BY_STAGE)
    for name, apply_stage in filter_stages:
        filtered_df = materialize(apply_stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, expected_ids = filtered_df, expected_ids - DROPPED_IDS_BY_STAGE[name]
        assert {
            key: row["text"] or "" for key, row in collect_by_id(docs_df).items()
        } == {key: deduplicate_texts(ROWS)[key] for key in expected_ids}
    pieces = sorted(pack(spark, docs_df, folder).collect())
    assert {piece.doc_id for piece in pieces} == expected_ids
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == pieces


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("no_documents"), [])

    def run_query(name: str):
        result_df = (
            corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        )(spark, folder)
        return result_df.dtypes, result_df.collect()

    with started_together(run_query, reversed(EXPECTED_SCHEMAS)) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(on_empty_tables, name):
    dtypes, rows = on_empty_tables[name].result()
    assert ", ".join(map(" ".join, dtypes)).startswith(EXPECTED_SCHEMAS[name])
    assert rows == []
