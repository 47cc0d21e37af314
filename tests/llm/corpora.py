"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sql_statements import statement

Rows = list[tuple[int | None, str | None]]

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = "score kept keep_id words length count size row bits part start spans digest toxic component_id".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random nonsense words, deterministically for the given arguments."""
    rng = random.Random(seed)
    syllables = "ka lo mi tü ren sa po vé din ul".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering nulls, empty and very long texts, ties, duplicate rows and ids, and int64 boundary ids."""
    base_text = random_text(900, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, base_text),
        (9004, base_text),
        (9005, "one of two texts"),
        (9005, "the other of two texts"),
        (None, base_text),
        (None, None),
        (9006, random_text(901, 40_000)),
        (9007, "x" * 30_000),
        (9008, "again " * 3000),
        (9009, "ÄÖ İ K \U0001f600 nul\x00byte no\xa0break é"),
        (9010, "äö i k \U0001f600 nul\x00byte no\xa0break é"),
        (-(2**63), base_text.replace("ka", "KA")),
        (2**63 - 1, f"{base_text} and more"),
    ]


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with some null languages and extra columns that collide with internal names."""
    return spark.createDataFrame(document_table(rows)).repartition(num_partitions)


def document_table(rows: Rows) -> pa.Table:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [("en", "de", None)[(doc_id or 0) % 3] for doc_id, _ in rows], pa.string()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["in the way"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        }
    )


def deduplicate_texts(rows: Rows) -> dict[int, str]:
    """Return the maximum text value for each non-null id, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def load_sample_rows(data_dir: str, table_name: str = "documents") -> Rows:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lowercase_ascii(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def split_alphanumeric_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def run_reference_sql(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB to get its expected result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(statement(query_name)).to_arrow_table()
