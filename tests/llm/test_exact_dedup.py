"""Test exact deduplication against plain Python grouping and the reference SQL."""

from __future__ import annotations

from tests.llm.corpora import (
    collect_by_id,
    documents,
    lowercase_ascii,
    edge_case_rows,
    random_text,
    deduplicate_texts,
    run_reference_sql,
)
from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

SHARED_PREFIX = random_text(1, 40)
ROWS = [
    (1, f"{SHARED_PREFIX} ends so"),
    (2, f"{SHARED_PREFIX} ends SO"),
    (3, f"{SHARED_PREFIX} ends no"),
    (4, "Ärger"),
    (5, "ärger"),
    (6, "a length of its very own"),
    *((doc_id, "a third of all rows") for doc_id in range(100, 140)),
    *edge_case_rows(),
]


def test_duplicate_groups_match_full_text_grouping(spark):
    texts = {
        doc_id: lowercase_ascii(text)
        for doc_id, text in deduplicate_texts(ROWS).items()
    }
    actual = collect_by_id(find_exact_duplicates(documents(spark, ROWS)))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        group = [other_id for other_id in texts if texts[other_id] == texts[doc_id]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (
            max(group),
            len(group),
            doc_id == max(group),
        )
    assert [actual[doc_id]["settled_by"] for doc_id in (3, 4, 6)] == [
        "content",
        "prefix",
        "length",
    ]


def test_deduplication_preserves_schema_and_keeps_one_row_per_text(spark):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert set(collect_by_id(deduplicated_df)) == set(
        {
            lowercase_ascii(text): doc_id
            for doc_id, text in deduplicate_texts(ROWS).items()
        }.values()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "exact_dedup"),
    )
