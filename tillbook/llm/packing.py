"""Pack tokenised documents into training sequences by solving a cutting-stock problem.

Each document first fills as many full sequences as it can. The remainders are counted by length, and ``cutting_stock``
chooses patterns from that histogram alone, whose size depends only on the sequence length. Each pattern is then
allocated ranges of the remainders ranked by length, so a remainder's sequence id can be computed from its rank.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import literal_table, materialize
from tillbook.llm.cutting_stock import SLACK, plan_exact_lengths, waste_fraction
from tillbook.llm.tokenization import ID_TYPE, tokenize
from tillbook.operators.ordered import scan_in_order
from tillbook.session import preferring
from tillbook.sources.scratch import discard

_PIECE_COLUMNS = ("doc_id", "start", "length", "sequence_id", "offset")

# Keep Arrow batches small: transferring a batch to Python holds several copies of it, all off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def pack_documents(
    documents: DataFrame,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    **plan_options,
) -> DataFrame:
    """Tokenise the documents and assign every token to exactly one piece of one sequence.

    Returns the pieces from ``plan_packing``, which receives ``plan_options``, each with its token ``ids`` and its
    document's ``doc_tokens``. Edge cases are handled as in ``tokenize``; even an empty text has one piece, its end id.
    """
    with preferring(documents.sparkSession, _SMALL_BATCH_CONF):
        tokens = materialize(
            tokenize(documents, tokenizer_path=tokenizer_path, end_id=end_id)
        )
    pieces = plan_packing(tokens.select("doc_id", "doc_tokens"), **plan_options)
    doc_pieces = pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_PIECE_COLUMNS[1:])).alias("pieces")
    )

    def with_ids(piece: Column) -> Column:
        id_bytes = ID_TYPE.itemsize
        return piece.withField(
            "ids",
            F.substring(
                "ids", piece["start"] * id_bytes + 1, piece["length"] * id_bytes
            ),
        )

    return tokens.join(doc_pieces, "doc_id").select(
        "doc_id", "doc_tokens", F.inline(F.transform("pieces", with_ids))
    )


def plan_packing(
    lengths: DataFrame,
    *,
    sequence_tokens: int = 2048,
    unit_tokens: int = 8,
    max_waste: float = 0.01,
) -> DataFrame:
    """Split documents, given as unique ``doc_id`` and ``doc_tokens``, into pieces and assign them to sequences.

    Returns ``doc_id``, the piece's ``start`` and ``length`` in its document, and its ``sequence_id`` and ``offset``.
    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``sequence_tokens``.

    Patterns are first planned in multiples of ``unit_tokens``; underfilled ones are replanned at token granularity.
    A pattern whose unused fraction still exceeds ``max_waste`` is dropped, and its remainders are concatenated and
    split at sequence boundaries. With a ``max_waste`` of 1, a document that fits in one sequence is never split.
    Ties in document length are broken by id.
    """
    if sequence_tokens % unit_tokens:
        raise ValueError("sequence_tokens must be a multiple of unit_tokens.")
    remainder = F.col("doc_tokens") % sequence_tokens
    remainders = lengths.where(remainder > 0).select(
        "doc_id",
        (F.col("doc_tokens") - remainder).alias("start"),
        remainder.alias("length"),
        remainder.alias("size"),
    )
    histogram = dict(remainders.groupBy("size").count().collect())
    plan = [
        (pattern, bins)
        for pattern, bins in plan_exact_lengths(
            histogram, sequence_tokens, unit_tokens, min(max_waste, SLACK)
        )
        if waste_fraction(pattern, sequence_tokens) <= max_waste
    ]
    assignments = materialize(_assign_remainders(remainders, histogram, plan))

    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    packed = assignments.dropna().withColumn(
        "offset", F.zeroifnull(F.sum("length").over(preceding_rows))
    )

    # Order full sequences first so that they stay aligned with sequence boundaries.
    full_spans = lengths.select(
        "doc_id",
        F.lit(0).alias("start"),
        (F.col("doc_tokens") - remainder).alias("length"),
    )
    unassigned = assignments.where(F.col("sequence_id").isNull()).select(
        "doc_id", "start", "length"
    )
    spans = (
        full_spans.where("length > 0")
        .withColumn("turn", F.lit(0))
        .union(unassigned.withColumn("turn", F.lit(1)))
    )
    chunked = _concat_and_chunk(
        spans, sequence_tokens, first_sequence=sum(bins for _, bins in plan)
    )

    pieces = materialize(
        packed.select(*_PIECE_COLUMNS).union(chunked.select(*_PIECE_COLUMNS))
    )
    discard(assignments)
    return pieces


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into training sequences.

    Returns one row per ``sequence_id`` with ``n_tokens``, ``doc_ids`` and their ``offsets``, and token ``ids`` as
    packed bytes. A sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    n_tokens = F.col("n_tokens")
    padded_size = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_tokens)
        * ID_TYPE.itemsize
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(
                token_ids,
                padded_size.cast("int"),
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
        )
    )


def _assign_remainders(
    remainders: DataFrame,
    histogram: dict[int, int],
    plan: list[tuple[dict[int, int], int]],
) -> DataFrame:
    """Assign each remainder a ``sequence_id`` by range-joining its rank to the plan, or null if it is unmatched."""
    sizes = sorted(histogram)
    next_rank = Counter(
        dict(zip(sizes, accumulate((histogram[size] for size in sizes), initial=1)))
    )
    ranges, base_id = [], 0
    for pattern, bins in plan:
        for size, count in pattern.items():
            ranges.append(
                {
                    "claimed": size,
                    "first": next_rank[size],
                    "each": count,
                    "bins": bins,
                    "base": base_id,
                }
            )
            next_rank[size] += count * bins
        base_id += bins

    # Safe to broadcast: a few patterns per size and a few sizes per pattern, regardless of the document count.
    schema = "claimed long, first long, each long, bins long, base long"
    ranges = F.broadcast(literal_table(remainders.sparkSession, ranges, schema))
    ranked = scan_in_order(
        remainders, [F.col("size"), F.col("doc_id")], running={"rank": F.lit(1)}
    )
    joined = ranked.join(
        ranges,
        F.expr("size = claimed AND rank >= first AND rank < first + each * bins"),
        "left",
    )
    return joined.select(
        "doc_id",
        "start",
        "length",
        F.expr("base + (rank - first) div each").alias("sequence_id"),
    )


def _concat_and_chunk(
    spans: DataFrame, sequence_tokens: int, first_sequence: int
) -> DataFrame:
    """Concatenate document spans, ordered by ``turn`` and ``doc_id``, and split them at sequence boundaries."""
    positioned = scan_in_order(
        spans, [F.col("turn"), F.col("doc_id")], running={"end": F.col("length")}
    )
    sequence_indices = F.expr(
        f"sequence((end - length) div {sequence_tokens}, (end - 1) div {sequence_tokens})"
    )
    span_start = F.col("end") - F.col("length")
    sequence_start = F.col("sequence") * sequence_tokens
    piece_start = F.greatest(span_start, sequence_start)
    piece_end = F.least("end", sequence_start + sequence_tokens)
    return positioned.withColumn("sequence", F.explode(sequence_indices)).select(
        "doc_id",
        (F.col("start") + piece_start - span_start).alias("start"),
        (piece_end - piece_start).alias("length"),
        (F.col("sequence") + first_sequence).alias("sequence_id"),
        (piece_start - sequence_start).alias("offset"),
    )
