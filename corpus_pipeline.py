"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the full
output of the previous stage, and every stage except the last preserves the input schema.

In every stage, null text is treated as empty, rows are deduplicated by id (keeping the maximum text value), rows with
a null id are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook import build_session
from tillbook.llm.corpus import materialize
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import (
    list_pieces_with_checksums,
    read_table,
    read_training_labels,
)
from tillbook.llm.toxicity import drop_toxic
from tillbook.sources.scratch import discard


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id for each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces and assign each a position in a 2,048-token sequence."""
    return list_pieces_with_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, writing each result to the shared checkpoint directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
        discard(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
