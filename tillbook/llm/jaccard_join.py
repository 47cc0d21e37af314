"""Find near-duplicate clusters and pairs with an exact Jaccard self-join over count-vector R-trees.

A corpus does not fit in one tree, so prefix filtering partitions the sets into cells such that every similar pair
shares a cell: all documents with a given prefix token go to the cell of the first document that indexes it. Each cell
is joined in tiles of bounded size. Within a tile, an R-tree prunes pairs by an upper bound on their overlap, and the
remaining candidates are verified against their shingle sets.

When only clusters are needed, pairs that are already connected are skipped. A cluster of a million near duplicates
therefore takes about a million comparisons, without missing any edge that would change the clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import split_batches, run_start_mask
from tillbook.llm.corpus import materialize, get_document_texts, join_text, without
from tillbook.llm.count_tree import CountTree, count_vectors
from tillbook.llm.shingles import PART_BYTES, compute_set_signatures, shingle_sets
from tillbook.operators.components import connected_components
from tillbook.sources.scratch import discard
from tillbook.sources.shipping import ship_package

# Fixed load added to each document's shingle count, which limits how many tiny documents end up in one tile.
DOCUMENT_LOAD = 500


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_load: int = 300_000,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and tokenised on whitespace. Returns one row per ``doc_id`` with ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and ``component_size``.
    ``tile_load`` is the approximate number of shingles on each side of a tile, and does not affect the result.

    Texts that are null or contain no words have no shingles and match nothing. Rows with the same id are treated as
    one document, and rows with a null id are dropped.
    """
    texts = get_document_texts(documents)
    min_similarity = _to_fraction(threshold)
    signatures, representatives, members, sets = _partition_into_cells(
        texts, shingle_words, min_similarity, tile_load
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _join_tiles(
            tiles,
            sets,
            partial(_find_spanning_edges, threshold=min_similarity),
            ["a", "b"],
            tile_load,
        )

    components = materialize(
        connected_components(find_edges(_build_initial_tiles(members)))
    )
    components = _merge_components(
        components,
        find_edges(
            _build_remaining_tiles(members.where("slices > 1"), components, tile_load)
        ),
    )

    digest_components = materialize(representatives.join(components, "node", "left"))
    labelled = materialize(
        signatures.join(digest_components, "digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "node", "doc_id").alias("component_id"),
        )
    )
    discard(signatures, representatives, members, sets, digest_components)
    sizes = materialize(
        labelled.groupBy("component_id").agg(F.count("*").alias("component_size"))
    )
    return labelled.join(sizes, "component_id").select(
        *labelled.columns, "component_size"
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns."""
    return without(
        documents, find_near_duplicates(documents).where("doc_id != component_id")
    )


class SimilarPairs(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets are represented by their smallest id.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``representative``. ``pairs`` has one row per pair of
    similar representatives ``a`` < ``b``, with their ``intersection`` and ``union`` sizes and their ``similarity``.
    """

    pairs: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Count the other documents similar to each ``doc_id`` as ``n_links``, including exact duplicates."""
        group_sizes = materialize(
            self.members.groupBy("representative").agg(F.count("*").alias("size"))
        )
        symmetric_pairs = self.pairs.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("own", "representative")
        )
        neighbours = symmetric_pairs.join(group_sizes, "representative").select(
            F.col("own").alias("representative"), "size"
        )
        counts = materialize(
            neighbours.union(group_sizes)
            .groupBy("representative")
            .agg((F.sum("size") - 1).alias("n_links"))
        )
        return self.members.join(counts, "representative").select("doc_id", "n_links")


def find_similar_pairs(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_load: int = 300_000,
) -> SimilarPairs:
    """Return all similar pairs behind ``find_near_duplicates``, with the same parameters and edge case handling.

    Use this to review why documents were clustered. Exact duplicates are never expanded into pairs and task size is
    bounded, but the number of pairs is quadratic in the size of a cluster of distinct, mutually similar texts.
    """
    texts = get_document_texts(documents)
    min_similarity = _to_fraction(threshold)
    signatures, representatives, members, sets = _partition_into_cells(
        texts, shingle_words, min_similarity, tile_load
    )
    output_cols = ["a", "b", "intersection", "union"]
    edges = _join_tiles(
        _build_all_pairs_tiles(members),
        sets,
        partial(_find_all_edges, threshold=min_similarity),
        output_cols,
        tile_load,
    )
    pairs = materialize(
        edges.distinct().withColumn(
            "similarity", F.col("intersection") / F.col("union")
        )
    )
    membership = materialize(
        signatures.join(representatives, "digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("node", "doc_id").alias("representative"),
        )
    )
    discard(signatures, representatives, members, sets, edges)
    return SimilarPairs(pairs, membership)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _partition_into_cells(
    texts: DataFrame, width: int, threshold: Fraction, tile_load: int
) -> tuple[DataFrame, ...]:
    """Materialize the set signatures, the representative ``node`` per ``digest``, the cell members and their sets."""
    ship_package(texts.sparkSession)
    signatures = compute_set_signatures(texts, width, threshold)
    # Deduplicate identical shingle sets before the join, keeping the smallest doc_id.
    representatives = materialize(
        signatures.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    members = _assign_cell_members(
        signatures.join(representatives, F.col("doc_id") == F.col("node"), "left_semi"),
        tile_load,
    )
    return (
        signatures,
        representatives,
        members,
        _build_member_shingle_sets(members, texts, width),
    )


def _assign_cell_members(signatures: DataFrame, tile_load: int) -> DataFrame:
    """Return each ``cell``'s documents with their ``load``, ``indexed`` flag and the cell's number of ``slices``."""
    postings = signatures.select(
        "*", F.posexplode("prefix").alias("place", "token")
    ).select(
        "token",
        "doc_id",
        (F.col("size") + DOCUMENT_LOAD).alias("load"),
        F.expr("place < indexed").alias("indexed"),
    )
    token_cells = materialize(
        postings.where("indexed").groupBy("token").agg(F.min("doc_id").alias("cell"))
    )
    members = materialize(
        postings.join(token_cells, "token")
        .groupBy("cell", "doc_id", "load")
        .agg(F.bool_or("indexed").alias("indexed"))
    )
    n_slices = F.ceil(F.sum("load") / tile_load).alias("slices")
    cell_sizes = materialize(
        members.groupBy("cell")
        .agg(n_slices, F.count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    candidate_members = materialize(members.join(cell_sizes, "cell"))
    discard(token_cells, members, cell_sizes)
    return candidate_members


def _build_member_shingle_sets(
    members: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each document that belongs to at least one cell."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, PART_BYTES):
            sets = [shingles.tobytes() for shingles in shingle_sets([chunk], width)]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": sets})

    member_texts = join_text(members.select("doc_id").distinct(), texts)
    return materialize(
        member_texts.mapInArrow(shingle_batches, "doc_id long, shingles binary")
    )


def _slice(count_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id", F.lit(seed)), F.col(count_col))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build first-pass tiles, which cover all pairs in a small cell and enough in a large one to connect big clusters.

    Each document is hashed to two slices of its cell, so that clusters can connect across slices.
    """
    sliced = members.withColumn(
        "slice",
        F.explode(F.array_distinct(F.array(_slice("slices", 0), _slice("slices", 1)))),
    )
    return sliced.select(
        F.xxhash64("cell", "slice").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("node"),
        "load",
        "indexed",
        F.lit(True).alias("open"),
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, tile_load: int
) -> DataFrame:
    """Build tiles that compare the documents outside a large cell's main component (``open``) with the whole cell."""
    labelled = members.join(
        components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("node", F.coalesce("component", "doc_id"))
    )
    component_loads = labelled.groupBy("cell", "node").agg(F.sum("load").alias("load"))
    cell_stats = component_loads.groupBy("cell").agg(
        F.max(F.struct("load", "node"))["node"].alias("main"),
        F.ceil((F.sum("load") - F.max("load")) / tile_load).alias("open_slices"),
    )
    pending_members = labelled.join(
        materialize(cell_stats.where("open_slices > 0")), "cell"
    )

    def make_tile(open_slice: Column, cell_slice: Column, is_open: bool) -> Column:
        return F.struct(
            F.xxhash64("cell", open_slice, cell_slice).alias("tile"),
            F.lit(is_open).alias("open"),
        )

    def slice_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    target_tiles = F.transform(
        slice_range("open_slices"),
        lambda slice_id: make_tile(slice_id, _slice("slices", 0), False),
    )
    probe_tiles = F.transform(
        slice_range("slices"),
        lambda slice_id: make_tile(_slice("open_slices", 1), slice_id, True),
    )
    tiles = F.when(F.col("node") == F.col("main"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return pending_members.select("doc_id", "node", "load", "indexed", F.inline(tiles))


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per pair of slices in a cell. Any two members differ in ``side`` in exactly one of those tiles."""
    own_slice = _slice("slices", 0)
    other_slice = F.col("other")
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).select(
        F.xxhash64(
            "cell", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
        ).alias("tile"),
        "doc_id",
        "load",
        F.col("doc_id").alias("node"),
        "indexed",
        F.when(own_slice == other_slice, F.col("doc_id"))
        .otherwise(own_slice)
        .alias("side"),
    )


def _join_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    join_tile: Callable[..., Iterator[tuple]],
    output_cols: list[str],
    tile_load: int,
) -> DataFrame:
    """Apply ``join_tile`` to each tile and return its rows as the integer columns ``output_cols``.

    ``join_tile`` receives the tile's sets sorted by size, then the columns of ``tiles`` except tile, load and doc_id.
    """
    sort_cols = ["tile", "load", "doc_id"]
    extra_cols = [name for name in tiles.columns if name not in sort_cols]

    def join_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in sort_cols + extra_cols])
        shingles = [
            np.frombuffer(value.as_buffer(), np.uint64) for value in table["shingles"]
        ]
        args = [shingles, *(table[name].to_numpy() for name in extra_cols)]
        offsets = np.append(
            np.flatnonzero(run_start_mask(table["tile"].to_numpy())), len(table)
        )
        rows = [
            row
            for start, end in pairwise(offsets)
            for row in join_tile(*(arg[start:end] for arg in args))
        ]
        return pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(output_cols)).T),
            names=output_cols,
        )

    tiles = materialize(tiles)
    # Most tiles are tiny, so bucket them to reduce the number of Python UDF calls.
    n_buckets = (tiles.agg(F.sum("load")).first()[0] or 0) // tile_load + 1
    bucketed = tiles.join(sets, "doc_id").withColumn(
        "bundle", F.pmod("tile", F.lit(n_buckets))
    )
    edges = materialize(
        bucketed.groupBy("bundle").applyInArrow(
            join_bucket, ", ".join(f"{name} long" for name in output_cols)
        )
    )
    discard(tiles)
    return edges


def _find_spanning_edges(
    sets: Sequence[np.ndarray],
    nodes: np.ndarray,
    indexed: np.ndarray,
    is_open: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each node in a tile to the smallest node in its component. ``sets`` must be sorted by size."""
    if not indexed.any():
        return
    vectors = count_vectors(sets)
    components = nodes.copy()
    tree = CountTree(vectors, np.flatnonzero(indexed))
    for row in range(1, len(sets)):
        eligible = (components != components[row]) & (is_open | is_open[row])
        eligible[row:] = False
        candidates = tree.search(vectors[row], threshold, eligible)
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if _overlap_if_similar(sets[row], sets[candidate], threshold):
                min_id, max_id = sorted((components[row], components[candidate]))
                components[components == max_id] = min_id
                candidates = candidates[components[candidates] != min_id]
    yield from {
        (node, component)
        for node, component in zip(nodes.tolist(), components.tolist())
        if node != component
    }


def _find_all_edges(
    sets: Sequence[np.ndarray],
    nodes: np.ndarray,
    indexed: np.ndarray,
    sides: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield similar node pairs from different sides of a tile, with their overlap. ``sets`` must be sorted by size."""
    if not indexed.any():
        return
    vectors = count_vectors(sets)
    tree = CountTree(vectors, np.flatnonzero(indexed))
    for row in range(1, len(sets)):
        eligible = sides != sides[row]
        eligible[row:] = False
        for candidate in tree.search(vectors[row], threshold, eligible):
            if overlap := _overlap_if_similar(sets[row], sets[candidate], threshold):
                yield *sorted((nodes[row], nodes[candidate])), *overlap


def _overlap_if_similar(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[int, int] | None:
    """Return the intersection and union sizes of two sets, or None if their Jaccard similarity is below ``threshold``."""
    union = np.count_nonzero(
        run_start_mask(np.sort(np.concatenate([left, right]), kind="stable"))
    )
    intersection = len(left) + len(right) - union
    return (
        (intersection, union)
        if intersection * threshold.denominator >= union * threshold.numerator
        else None
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each ``node``'s ``component`` given new edges between components or previously unassigned nodes."""
    components = components.select("node", "component")
    if edges.isEmpty():
        return components
    merge_mapping = materialize(connected_components(edges).select("node", "component"))
    remapped = components.join(
        merge_mapping.toDF("component", "merged"), "component", "left"
    )
    new_nodes = merge_mapping.join(components, "node", "left_anti")
    return new_nodes.union(remapped.select("node", F.coalesce("merged", "component")))
