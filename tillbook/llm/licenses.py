"""Licence detection using a positional inverted index of each template's rarest words.

A word at document position p with a posting at template offset o votes for the template starting at p - o. Votes for
about the same start are summed, weighted by inverse document frequency (IDF). A candidate that scores high enough is
then verified against the template's key phrases. The rarest word of the first key phrase is always indexed as the
template's anchor, so a verbatim copy of a template is never missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    WORD_PATTERN,
    literal_table,
    bitmap_semi_join,
    materialize,
    get_document_texts,
    with_words,
)
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.sources.scratch import discard

_POSTINGS_SCHEMA = (
    "word string, template int, offset int, weight double, anchor boolean"
)
_MATCH_CRITERIA_SCHEMA = "template int, label string, length int, phrase_offset int, phrases array<array<string>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    posted_words: int = 8,
    slack: int = 6,
    min_score: float = 0.4,
) -> DataFrame:
    """Find all licence notices in each document.

    Returns one row per ``doc_id`` with ``n_words`` and ``matches`` sorted by position. Each match has ``word`` (the
    zero-based position of the first key phrase), the ``template`` index, its ``label`` and a ``score``: the weighted
    fraction of the template's ``posted_words`` rarest words found within ``slack`` words of their expected position.

    Matching ignores case and punctuation. Null and empty texts have no words and no matches. Rows with the same id
    are treated as one document, and rows with a null id are dropped.
    """
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    present_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    ).alias("present")
    doc_stats = materialize(
        with_words(texts).select(
            "doc_id", F.size("words").cast("long").alias("n_words"), present_words
        )
    )

    idf = _inverse_document_frequencies(doc_stats, vocabulary)
    criteria = [
        _build_match_criteria(template_id, template)
        for template_id, template in enumerate(templates)
    ]
    postings = [
        row
        for entry, template in zip(criteria, templates)
        for row in _build_postings(entry, template, idf, posted_words)
    ]
    anchors = sorted({row["word"] for row in postings if row["anchor"]})
    candidate_docs = doc_stats.where(
        F.exists("present", lambda word: word.isin(anchors))
    )

    votes = _generate_votes(
        with_words(bitmap_semi_join(texts, candidate_docs)), postings, criteria, slack
    )
    verified = _verify_candidates(
        _score_candidates(votes, slack).where(F.col("score") >= min_score),
        literal_table(spark, criteria, _MATCH_CRITERIA_SCHEMA),
    )
    matches = verified.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    result = materialize(
        doc_stats.join(matches, "doc_id", "left").select(
            "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
        )
    )
    discard(doc_stats)
    return result


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _inverse_document_frequencies(
    doc_stats: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute a smoothed, strictly positive IDF for each template word over all documents."""
    n_docs = doc_stats.count()
    doc_freqs = dict(
        doc_stats.select(F.explode("present").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_match_criteria(template_id: int, template: LicenseTemplate) -> dict:
    """Build the criteria used to verify candidate matches of a template."""
    words = _words(template.text)
    phrases = [_words(phrase) for phrase in template.key_phrases] or [words]
    offsets = [
        [
            i
            for i in range(len(words))
            if phrase and words[i : i + len(phrase)] == phrase
        ]
        for phrase in phrases
    ]
    if not all(offsets):
        raise ValueError(
            f"Each key phrase of the template {template.label!r} must be words of its text."
        )
    return {
        "template": template_id,
        "label": template.label,
        "length": len(words),
        "phrase_offset": offsets[0][0],
        "phrases": phrases,
    }


def _build_postings(
    criteria: Mapping,
    template: LicenseTemplate,
    idf: Mapping[str, float],
    posted_words: int,
) -> Iterator[dict]:
    """Yield postings for a template's anchor and for its rarest words with at least half the anchor's IDF."""
    words = _words(template.text)
    by_rarity = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
    anchor = next(
        i
        for i in by_rarity
        if 0 <= i - criteria["phrase_offset"] < len(criteria["phrases"][0])
    )
    indexed_offsets = {
        anchor,
        *(
            i
            for i in by_rarity[:posted_words]
            if 2 * idf[words[i]] >= idf[words[anchor]]
        ),
    }
    total_idf = sum(idf[words[offset]] for offset in indexed_offsets)
    for offset in sorted(indexed_offsets):
        yield {
            "word": words[offset],
            "template": criteria["template"],
            "offset": offset,
            "weight": idf[words[offset]] / total_idf,
            "anchor": offset == anchor,
        }


def _generate_votes(
    documents: DataFrame,
    postings: Sequence[Mapping],
    criteria: Sequence[Mapping],
    slack: int,
) -> DataFrame:
    """Join document words to the index to produce votes. Anchor votes include the surrounding words in ``stretch``."""
    indexed_words = sorted({row["word"] for row in postings})
    # Safe to broadcast: one row per posting, so the size is bounded by the templates.
    index = literal_table(
        documents.sparkSession,
        [{**row, "length": criteria[row["template"]]["length"]} for row in postings],
        f"{_POSTINGS_SCHEMA}, length int",
    )
    positions = F.array_compact(
        F.transform(
            "words", lambda word, position: F.when(word.isin(indexed_words), position)
        )
    )
    span_length = F.col("start") + F.col("length") + slack - F.col("stretch_start")
    return (
        documents.withColumn("place", F.explode(positions))
        .withColumn("word", F.get("words", "place"))
        .join(F.broadcast(index), "word")
        .withColumn("start", F.col("place") - F.col("offset"))
        .withColumn("stretch_start", F.greatest(F.col("start") - slack, F.lit(0)))
        .withColumn(
            "stretch",
            F.when(
                F.col("anchor"),
                F.slice("words", F.col("stretch_start") + 1, span_length),
            ),
        )
        .select(
            "doc_id",
            "template",
            "start",
            "offset",
            "weight",
            "anchor",
            "stretch_start",
            "stretch",
        )
    )


def _score_candidates(votes: DataFrame, slack: int) -> DataFrame:
    """Score each anchor vote by summing the weights of distinct postings that vote within ``slack`` of its start."""
    window = (
        Window.partitionBy("doc_id", "template")
        .orderBy("start")
        .rangeBetween(-slack, slack)
    )
    total_weight = F.aggregate(
        F.sort_array("agreeing"), F.lit(0.0), lambda acc, vote: acc + vote["weight"]
    )
    return (
        votes.withColumn(
            "agreeing", F.collect_set(F.struct("offset", "weight")).over(window)
        )
        .where("anchor")
        .withColumn("score", F.round(total_weight, 6))
    )


def _verify_candidates(candidates: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return a ``match`` for each candidate that contains all key phrases.

    The first phrase must be at its expected position; the others may be anywhere in ``stretch``.
    """

    def join_and_pad(words: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    first_phrase = F.col("phrases")[0]
    position = F.col("start") + F.col("phrase_offset")
    actual_words = F.when(
        position >= 0,
        F.slice("stretch", position - F.col("stretch_start") + 1, F.size(first_phrase)),
    )
    return (
        candidates.join(F.broadcast(criteria), "template")
        .where(actual_words == first_phrase)
        .where(
            F.forall(
                "phrases",
                lambda phrase: join_and_pad(F.col("stretch")).contains(
                    join_and_pad(phrase)
                ),
            )
        )
        .select(
            "doc_id",
            F.struct(
                position.cast("long").alias("word"), "template", "label", "score"
            ).alias("match"),
        )
    )
