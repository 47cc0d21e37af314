"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A matching document
must contain all of them, so the prefix is just the rarest shingle, and that token is the only join key. Its offset in
the window gives the candidate start position, where the words are then compared exactly.

Benchmarks often start every item with the same instructions. To avoid a join fan-out of one row per item at every
occurrence, windows are matched without their item ids, and each document is joined once to each distinct item set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    materialize,
    get_document_texts,
    join_text,
    with_words,
    without,
)
from tillbook.sources.scratch import discard

# Narrow numeric tables are broadcast up to this many rows. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 4,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Find every occurrence of a window of a ``benchmark`` (item_id, text) in the documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns one row per
    ``doc_id`` with ``n_words``, the matched ``passages`` (start, length), the number of words they cover (``n_hit``),
    the sorted distinct ``item_ids`` they come from, and a ``contaminated`` flag. The flag is set when ``n_hit`` is
    positive and at least ``min_hit_percent`` percent of ``n_words``.

    Null and empty texts have no words in either input. Items with a null id count towards ``n_hit`` but are omitted
    from ``item_ids``. Rows that share an item id are treated as one item with all their windows. Documents are
    deduplicated by id, and those with a null id are dropped.
    """
    texts = get_document_texts(documents)
    item_windows = materialize(_item_windows(benchmark, window_words))
    windows = materialize(_distinct_windows(item_windows))
    shingles = materialize(_build_window_shingles(windows, shingle_words))
    shingle_hits = materialize(_find_shingle_hits(texts, shingles))
    prefixes = materialize(_prefix_tokens(shingles, shingle_hits))
    candidates = materialize(_find_candidates(shingle_hits, prefixes))
    matches = materialize(_verify_candidates(join_text(candidates, texts), windows))
    item_sets = materialize(
        item_windows.join(windows, "window").select("item_set", "item_id").distinct()
    )

    n_hit = F.col("n_hit")
    result_df = materialize(
        shingle_hits.where("opens_document")
        .join(matches, "doc_id", "left")
        .join(_get_matched_items(matches, item_sets), "doc_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("passages", "item_ids")}
        )
        .withColumn("n_hit", _count_covered_words(F.col("passages")).cast("long"))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        )
        .select("doc_id", "n_words", "n_hit", "passages", "item_ids", "contaminated")
    )
    discard(
        item_windows,
        windows,
        shingles,
        shingle_hits,
        prefixes,
        candidates,
        matches,
        item_sets,
    )
    return result_df


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, keeping all columns."""
    return without(
        documents, find_contamination(documents, benchmark).where("contaminated")
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with each window's words joined by spaces."""
    items = with_words(benchmark.select("item_id", "text")).where(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _distinct_windows(item_windows: DataFrame) -> DataFrame:
    """Return each distinct ``window`` with ``item_set``, a 128-bit fingerprint of the items that contain it."""
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(part), "item_id")).alias(part)
        for part in ("high", "low")
    ]
    return item_windows.groupBy("window").agg(F.struct(*hash_parts).alias("item_set"))


def _shingle_hashes(width: Column) -> Column:
    """Hash the shingle at each position of ``words``. Shingles that run past the end are truncated."""
    return F.transform(
        "words", lambda _, position: F.xxhash64(F.slice("words", position + 1, width))
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window into its shingles (``token``, ``width``, ``offset``), along with the window's ``length``."""
    words_df = windows.withColumn("words", F.split("window", " "))
    sized_df = words_df.withColumns(
        {
            "length": F.size("words"),
            "width": F.least(F.size("words"), F.lit(shingle_words)),
        }
    )
    tokens = F.posexplode(_shingle_hashes(F.col("width"))).alias("offset", "token")
    return sized_df.select("window", "length", "width", tokens).where(
        "offset + width <= length"
    )


def _find_shingle_hits(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find each corpus position (``place``) that matches a benchmark ``token``, in a single pass over the texts.

    Every document also keeps one row flagged ``opens_document``, so the same pass provides its word count.
    """
    # Items shorter than a shingle add one width per distinct length. All other items share one width.
    widths = [width for (width,) in shingles.select("width").distinct().collect()] or [
        1
    ]
    benchmark_tokens = materialize(shingles.select("token").distinct())
    hashes = F.posexplode_outer(_shingle_hashes(F.col("width"))).alias("place", "hash")
    corpus_shingles = (
        with_words(texts)
        .select(
            "*",
            F.size("words").cast("long").alias("n_words"),
            F.explode(F.lit(widths)).alias("width"),
        )
        .select("doc_id", "n_words", "width", hashes)
        .withColumn(
            "opens_document",
            (F.zeroifnull("place") == 0) & (F.col("width") == widths[0]),
        )
    )
    join_condition = (F.col("hash") == F.col("token")) & (
        F.col("place") + F.col("width") <= F.col("n_words")
    )
    return (
        corpus_shingles.join(
            _broadcast_if_small(benchmark_tokens), join_condition, "left"
        )
        .where(F.col("token").isNotNull() | F.col("opens_document"))
        .select("doc_id", "n_words", "place", "token", "opens_document")
    )


def _prefix_tokens(shingles: DataFrame, shingle_hits: DataFrame) -> DataFrame:
    """Return the distinct (``token``, ``offset``, ``length``) of each window's rarest shingle.

    Deduplicating on these columns keeps the row count per token low, however many items contain it.
    """
    frequencies = shingle_hits.groupBy("token").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(F.zeroifnull("frequency"), "token", "offset", "length")
    rarest = (
        shingles.join(frequencies, "token", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return rarest.select("rarest.token", "rarest.offset", "rarest.length").distinct()


def _find_candidates(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each document's candidate ``passages``: those that match a prefix token and fit within the document."""
    fits_length = F.col("n_words") >= F.col("length")
    start_in_bounds = F.col("place") >= F.col("offset")
    end_in_bounds = F.col("n_words") - F.col("place") >= F.col("length") - F.col(
        "offset"
    )
    passage = F.struct((F.col("place") - F.col("offset")).alias("start"), "length")
    return (
        shingle_hits.join(_broadcast_if_small(prefixes), "token")
        .where(fits_length & start_in_bounds & end_in_bounds)
        .groupBy("doc_id")
        .agg(F.collect_set(passage).alias("passages"))
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's sorted ``passages`` that exactly match a window, and those windows' ``item_sets``."""

    def add_window_text(passage: Column) -> Column:
        words = F.slice("words", passage["start"] + 1, passage["length"])
        return F.struct(
            passage.alias("passage"), F.array_join(words, " ").alias("window")
        )

    return (
        with_words(candidates)
        .select("doc_id", F.inline(F.transform("passages", add_window_text)))
        .join(windows, "window")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("passage")).alias("passages"),
            F.collect_set("item_set").alias("item_sets"),
        )
    )


def _get_matched_items(matches: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Resolve each matched document's item sets to sorted distinct ``item_ids``."""
    matched_items = matches.select(
        "doc_id", F.explode("item_sets").alias("item_set")
    ).join(item_sets, "item_set")
    return matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. Passages must be sorted by start position."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        start = F.greatest(acc["end"], passage["start"])
        end = F.greatest(acc["end"], passage["start"] + passage["length"])
        return F.struct(end.alias("end"), (acc["words"] + end - start).alias("words"))

    return F.aggregate(
        passages,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        merge_passage,
    )["words"]


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
