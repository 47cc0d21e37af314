"""Detect credentials in text using known patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary has long tokens for common strings such as words, names and paths. A random
string matches none of them and is split into tokens of one or two characters.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import split_batches
from tillbook.llm.corpus import id_and_text
from tillbook.llm.vocabularies import broadcast_vocabulary
from tillbook.sources.shipping import ship_package

# Maps each known kind of secret to (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM_KIND = "random"

# The vocabulary's original pre-tokenizer regex, which splits text before BPE merges are applied.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Random-looking strings that are public by design: algorithm-prefixed checksums, UUIDs, hexadecimal digests
# from MD5 to SHA-512, ULIDs and IPFS content ids.
_ALLOWLIST_PATTERN = re.compile(
    r"""
    (?<![A-Za-z0-9]) (?:
        (?i: (?:md5|sha1|sha224|sha256|sha384|sha512) [-=] [a-z0-9+/_-]+ =*
           | [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12}
           | [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
    ) (?![A-Za-z0-9])
    """,
    re.VERBOSE,
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_IDENTIFIER_PATTERN = re.compile(r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]*(?:[+/_=-]|$))+")

# Minimum mean part length for an identifier such as parseHttp2Response. Random strings split into shorter parts.
_IDENTIFIER_PART_CHARS = 3.5
_MIN_DISTINCT_CHARS = 8

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "chars_per_token": pa.float64(),
    "match_start": pa.int64(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_CHUNK_BYTES = 4_000_000


def scan_secrets(
    documents: DataFrame,
    *,
    vocabulary_path: str | None = None,
    min_chars: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Find the secrets in each row's text.

    Returns ``doc_id`` and ``spans``, sorted by start and then by kind (``SECRET_PATTERNS`` order, then "random").
    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and ``chars_per_token`` computed with
    the tiktoken rank file at ``vocabulary_path``. Spans of the same kind never overlap; spans of different kinds may.
    ``match_start`` is where the full match begins: at the keyword for an assignment, and otherwise at ``start``.

    A run of ``min_chars`` or more base64 characters is flagged as random if it has at most ``max_chars_per_token``,
    unless it is an allowlisted digest or id, looks like an identifier, or is fully covered by known-pattern secrets.

    Rows are scanned independently, so duplicate rows and null ids are preserved. A null text has no spans.
    """
    ship_package(documents.sparkSession)
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, vocabulary_path, "byte_bpe_50k.tiktoken"
    )
    candidate_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}")

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _load_encoding(vocabulary.value)
        for chunk in split_batches(batches, _CHUNK_BYTES):
            spans = [
                _find_secret_spans(
                    text, encoding, candidate_pattern, max_chars_per_token
                )
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            )

    span_schema = (
        "kind string, start long, end long, chars_per_token double, match_start long"
    )
    return documents.select(*id_and_text()).mapInArrow(
        scan_batches, f"doc_id long, spans array<struct<{span_schema}>>"
    )


def redact(text: Column, spans: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace the text covered by ``scan_secrets`` spans with ``replacement``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(
            span["start"] >= acc["end"], F.concat(gap_text, F.lit(replacement))
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], segment).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


@lru_cache(maxsize=1)
def _load_encoding(rank_file: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _find_secret_spans(
    text: str,
    encoding: tiktoken.Encoding,
    candidate_pattern: re.Pattern,
    max_chars_per_token: float,
) -> list[tuple[str, int, int, float, int]]:
    def chars_per_token(secret: str) -> float:
        return len(secret) / len(encoding.encode_ordinary(secret))

    spans, matched_mask = [], bytearray(len(text))
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= min_length:
                spans.append(
                    (kind, start, end, chars_per_token(match[group]), match.start())
                )
                matched_mask[start:end] = b"\x01" * (end - start)

    for candidate in candidate_pattern.finditer(text):
        has_unmatched_chars = matched_mask.find(0, *candidate.span()) >= 0
        if has_unmatched_chars and not all(
            map(
                _is_identifier,
                candidate_pattern.findall(_ALLOWLIST_PATTERN.sub(" ", candidate[0])),
            )
        ):
            efficiency = chars_per_token(candidate[0])
            if efficiency <= max_chars_per_token:
                spans.append(
                    (RANDOM_KIND, *candidate.span(), efficiency, candidate.start())
                )
    return sorted(spans, key=lambda span: span[1])


def _is_identifier(run: str) -> bool:
    """Return whether ``run`` has few distinct characters, or is words and numbers delimited by punctuation or case."""
    if len(set(run)) < _MIN_DISTINCT_CHARS or _IDENTIFIER_PATTERN.fullmatch(run):
        return True
    parts = _IDENTIFIER_PART_PATTERN.findall(run)
    return sum(map(len, parts)) >= _IDENTIFIER_PART_CHARS * len(parts)
