"""Integer encoding of a corpus as a vocabulary table and size-bounded parts containing their documents' word ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_bounds, split_batches, split_words
from tillbook.llm.corpus import materialize, get_document_texts
from tillbook.operators.ordered import scan_in_order
from tillbook.sources.scratch import discard
from tillbook.sources.shipping import ship_package

# Ids for out-of-vocabulary words, start-of-text padding and the most frequent word.
UNKNOWN, START, FIRST_WORD = 0, 1, 2

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END_TOKEN = " "

PART_BYTES = 7_000_000

# Each part dictionary-encodes its words with local codes. An entry in its ``key`` column packs the local code
# into the high bits and the global word id into the low _ID_BITS bits.
_ID_BITS = 35


@dataclass(frozen=True)
class EncodedCorpus:
    """The ``vocabulary`` (word, count, word_id; ids assigned by descending count), ``parts`` and total token count."""

    vocabulary: DataFrame
    parts: DataFrame
    tokens: int


class CorpusPart(NamedTuple):
    """A batch of documents: their ids, token counts, training flags and concatenated word ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    ids: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch) -> CorpusPart:
        """Decode one row of ``EncodedCorpus.parts``."""
        doc_ids, lengths, training, packed_mapping = (
            row[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "lengths", "training", "key")
        )
        codes = np.frombuffer(row["codes"][0].as_buffer(), "<i4")
        word_ids = np.full(codes.max() + 1, UNKNOWN)
        word_ids[packed_mapping >> _ID_BITS] = packed_mapping & (2**_ID_BITS - 1)
        return cls(doc_ids, lengths, training, word_ids.take(codes))

    def grams(self, order: int) -> np.ndarray:
        """Return an n-gram matrix with one column per token: its preceding context, then the token itself."""
        ngrams = np.empty((order, len(self.ids)), np.int64)
        ngrams[-1] = self.ids
        for row in reversed(range(order - 1)):
            ngrams[row, 1:] = ngrams[row + 1, :-1]
            ngrams[row, lengths_to_bounds(self.lengths)[:-1]] = START
        return ngrams


def encode_corpus(
    documents: DataFrame,
    *,
    training: Column | None = None,
    vocabulary: DataFrame | None = None,
) -> EncodedCorpus:
    """Lowercase ASCII letters, split each text on whitespace, append ``END_TOKEN`` and map the tokens to ids.

    ``training`` is a predicate on ``doc_id`` that selects the training documents (all by default). The vocabulary
    is built from those documents, unless an existing model's ``vocabulary`` is provided.

    Null or empty text is encoded as just the end token. Rows are deduplicated by id, and rows with a null id are
    dropped.
    """
    ship_package(documents.sparkSession)
    flagged_texts = get_document_texts(documents).withColumn(
        "training", F.lit(True) if training is None else training.eqNullSafe(True)
    )
    base_schema = "part long, doc_ids array<long>, lengths array<long>, training array<boolean>, codes binary"
    tokenized = materialize(
        flagged_texts.mapInArrow(
            _tokenize_batches, f"{base_schema}, words array<string>, counts array<long>"
        )
    )
    if vocabulary is None:
        vocabulary = _build_vocabulary(tokenized)

    # Join on each part's distinct words to limit skew: even the most frequent word has only one row per part.
    part_words = tokenized.select("part", F.posexplode("words").alias("code", "word"))
    packed_entry = F.col("code") * 2**_ID_BITS + F.coalesce("word_id", F.lit(UNKNOWN))
    id_mappings = materialize(
        part_words.join(vocabulary, "word", "left")
        .groupBy("part")
        .agg(F.collect_list(packed_entry).alias("key"))
    )
    parts = materialize(tokenized.drop("words", "counts").join(id_mappings, "part"))
    discard(tokenized, id_mappings)
    token_count = (
        parts.select(F.explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
    )
    return EncodedCorpus(vocabulary, parts, token_count or 0)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield tokenized parts, each keyed by its first ``doc_id``, with a local vocabulary and training word counts."""
    for batch in split_batches(batches, PART_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        local_vocabulary = pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
        )
        codes = np.insert(
            words.codes, lengths_to_bounds(words.counts)[1:], len(local_vocabulary) - 1
        )
        training_mask = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), words.counts + 1
        )
        yield pa.record_batch(
            {
                "part": batch["doc_id"][:1],
                "doc_ids": _to_list_array(batch["doc_id"]),
                "lengths": _to_list_array(words.counts + 1),
                "training": _to_list_array(batch["training"]),
                "codes": [codes.astype("<i4").tobytes()],
                "words": _to_list_array(local_vocabulary),
                "counts": _to_list_array(
                    np.bincount(codes[training_mask], minlength=len(local_vocabulary))
                ),
            }
        )


def _to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_vocabulary(tokenized: DataFrame) -> DataFrame:
    part_counts = tokenized.select(F.inline(F.arrays_zip("words", "counts"))).where(
        "counts > 0"
    )
    word_counts = materialize(
        part_counts.groupBy(F.col("words").alias("word")).agg(
            F.sum("counts").alias("count")
        )
    )
    ranked = scan_in_order(
        word_counts,
        [-F.col("count"), F.xxhash64("word"), F.hash("word")],
        running={"rank": F.lit(1)},
    )
    vocabulary = materialize(
        ranked.select(
            "word", "count", (F.col("rank") - 1 + FIRST_WORD).alias("word_id")
        )
    )
    discard(word_counts)
    return vocabulary
