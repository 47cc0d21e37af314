"""Build one template per site and map every node of the site's pages to a template slot.

A page's shape is its tree of slots with the text removed, and nodes are identified by their traversal index. Only a
site's distinct shapes are aligned, regardless of how many pages share them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import materialize
from tillbook.llm.tree_matching import Slot, merge_into_template, match_trees
from tillbook.sources.scratch import discard

PLACED = "site string, shape_id long, labels array<string>, parents array<long>, slots array<long>"


def serialize_shape(tree: Slot) -> str:
    """Serialise a tree as a JSON list of (label, child count) pairs in traversal order."""
    return json.dumps(
        [(node.label, len(node.children)) for node in tree.walk()],
        separators=(",", ":"),
    )


def deserialize_shape(shape: str) -> Slot:
    """Rebuild a tree from the output of ``serialize_shape``."""
    entries = json.loads(shape)
    nodes = [Slot(label, []) for label, _ in entries]
    child_iter = iter(nodes[1:])
    for node, (_, num_children) in zip(nodes, entries):
        node.children = list(islice(child_iter, num_children))
    return nodes[0]


def align_shapes_to_templates(
    pages: DataFrame, batch_shapes: int, batch_bytes: int
) -> DataFrame:
    """Return node ``labels``, ``parents`` and ``slots`` for each distinct ``site``, ``shape_id`` and ``shape``.

    Batches of shapes are merged into partial templates, which are merged until each site has one. All shapes are
    then matched against that template, so slot ids are consistent across the site. The result is materialised.
    """

    def group_into_batches(trees: DataFrame) -> DataFrame:
        # Cap each tree's weight at a third of a batch so that every pass reduces the number of trees.
        weight = F.least(
            F.greatest(F.octet_length("shape") / batch_bytes, F.lit(1 / batch_shapes)),
            F.lit(1 / 3),
        )
        with_batch_counts = trees.join(
            materialize_temp(
                trees.groupBy("site").agg(F.ceil(F.sum(weight)).alias("batches"))
            ),
            "site",
        )
        grouped = with_batch_counts.groupBy(
            "site", "batches", F.pmod(F.xxhash64("shape_id"), "batches").alias("batch")
        )
        return grouped.agg(
            F.collect_list(F.struct("shape_id", "shape")).alias("members")
        )

    def materialize_temp(df: DataFrame) -> DataFrame:
        temp_dfs.append(materialize(df))
        return temp_dfs[-1]

    def merge_batches(df: DataFrame) -> DataFrame:
        return materialize_temp(
            df.mapInArrow(
                _merge_shapes, "site string, batches long, shape_id long, shape string"
            )
        )

    temp_dfs: list[DataFrame] = []
    shape_batches = group_into_batches(
        materialize_temp(pages.select("site", "shape_id", "shape").distinct())
    )
    templates = merged = merge_batches(shape_batches)
    while not (partial_templates := merged.where("batches > 1")).isEmpty():
        merged = merge_batches(group_into_batches(partial_templates.drop("batches")))
        templates = templates.union(merged)

    final_templates = templates.where("batches = 1").select(
        "site", F.col("shape").alias("template")
    )
    aligned = materialize(
        shape_batches.join(final_templates, "site").mapInArrow(_place, PLACED)
    )
    discard(*temp_dfs)
    return aligned


def _merge_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = []
        for members in batch["members"]:
            template = Slot("", [])
            for shape in sorted(
                (member["shape"] for member in members.as_py()),
                key=lambda text: (-len(text), text),
            ):
                tree = deserialize_shape(shape)
                merge_into_template(template, tree, match_trees(template, tree))
            templates.append(serialize_shape(template))
        key_columns = batch.select(["site", "batches", "batch"]).rename_columns(
            ["site", "batches", "shape_id"]
        )
        yield key_columns.append_column("shape", pa.array(templates, pa.string()))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for site, members, template_json in zip(
            batch["site"].to_pylist(), batch["members"], batch["template"]
        ):
            template = deserialize_shape(template_json.as_py())
            slot_ids = {slot: slot_id for slot_id, slot in enumerate(template.walk())}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "site": site,
                        "shape_id": member["shape_id"],
                        **_map_nodes_to_slots(member["shape"], template, slot_ids),
                    }
                    for member in members.as_py()
                ]
            )


def _map_nodes_to_slots(
    shape: str, template: Slot, slot_ids: dict[Slot, int]
) -> dict[str, list]:
    """Return each node's label, parent index and template slot id.

    The shape has already been merged into the template, so every node has a match. The root is its own parent.
    """
    tree = deserialize_shape(shape)
    queue = [(tree, 0, template, match_trees(template, tree))]
    for index, (node, _, _, (_, child_matches)) in enumerate(queue):
        queue += [(child, index, *child_matches[child]) for child in node.children]
    nodes, parents, matched_slots, _ = zip(*queue)
    return {
        "labels": [node.label for node in nodes],
        "parents": [*parents],
        "slots": [*map(slot_ids.get, matched_slots)],
    }
