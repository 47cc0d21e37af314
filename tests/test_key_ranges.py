"""Test that key range filters never drop a matching key and let lookups skip the rest of the table."""

from __future__ import annotations

import random

import pytest

from tests.support import assert_same_rows
from tillbook.operators.combine import look_up
from tillbook.operators.key_ranges import in_key_ranges

BOUNDARY_KEYS = [
    sign * 2**power + offset
    for sign in (-1, 1)
    for power in (0, 9, 31, 53, 62)
    for offset in (-1, 0, 1)
]
RANDOM_KEYS = random.Random(0).sample(range(-(10**7), 10**7), 3000)
KEYS = sorted({*BOUNDARY_KEYS, *RANDOM_KEYS, -(2**63), 2**63 - 1})


def make_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "id bigint")


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        [0, 0, None, 5],
        [-(2**63), 2**63 - 1],
        BOUNDARY_KEYS,
        KEYS[::2],
        KEYS[1::2],
    ],
)
def test_lookup_returns_exactly_the_requested_keys(spark, wanted):
    result_df = look_up(
        make_keys_df(spark, [*KEYS, None]), make_keys_df(spark, wanted), "id"
    )
    assert_same_rows(result_df, [(key,) for key in set(KEYS).intersection(wanted)])


def test_rows_scanned_do_not_grow_with_table_size(spark, tmp_path):
    range_filter = in_key_ranges(
        make_keys_df(spark, [17, *range(39_000, 39_500)]), "id"
    )

    def count_scanned_rows(file_count: int) -> int:
        folder = str(tmp_path / str(file_count))
        spark.range(0, file_count * 10_000, numPartitions=file_count).write.parquet(
            folder
        )
        filtered_df = spark.read.parquet(folder).where(range_filter)
        assert len(filtered_df.collect()) == 501
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(40) == count_scanned_rows(4) <= 20_000


def test_lookup_matches_string_keys_exactly(spark):
    def make_emails_df(*values):
        return spark.createDataFrame([(value,) for value in values], "email string")

    # The email addresses are synthetic test data.
    stored_df = make_emails_df("a@shop.example", "A@shop.example", "7", "007", "", None)
    keys_df = make_emails_df("a@shop.example", "007", None)
    assert_same_rows(
        look_up(stored_df, keys_df, "email"), [("a@shop.example",), ("007",)]
    )
