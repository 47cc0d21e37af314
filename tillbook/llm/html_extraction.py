"""Extract the main text of web pages using wrapper induction over all pages from the same host.

Each page's DOM tree is aligned with its host's template by simple tree matching (Yang, 1991). Text that repeats in a
template slot on nearly all pages using that slot is boilerplate. Slots with variable text are content, and the
subtree where that text is concentrated is the article.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import deduplicate_by_id, materialize
from tillbook.llm.dom import parse_page
from tillbook.llm.site_templates import (
    PLACED,
    align_shapes_to_templates,
    serialize_shape,
)
from tillbook.llm.tree_matching import Slot
from tillbook.session import preferring
from tillbook.sources.scratch import discard
from tillbook.sources.shipping import ship_package

# Text belongs to the template if it appears in a slot on at least this fraction of the distinct pages using that slot.
TEMPLATE_TEXT_SHARE = 0.9

# Minimum support for a layout: this many distinct pages are enough, however large the site. On small sites, this
# fraction of the pages is enough, with a lower bound of two pages.
LAYOUT_PAGES = 5
LAYOUT_SHARE = 0.25

# Minimum fraction of its parent's variable text that an element must hold to be selected as the article.
ARTICLE_SHARE = 0.7

# Tags that can wrap an article, and prose tags that must not be dropped as siblings of the selected container.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
PROSE_TAGS = frozenset("blockquote p pre".split())

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"

_PARSED_FIELDS = {
    "shape": pa.string(),
    "headline": pa.string(),
    "blocks": pa.list_(
        pa.struct({"place": pa.int32(), "text": pa.string(), "plain_chars": pa.int32()})
    ),
}


def extract_main_text(
    pages: DataFrame, *, batch_pages: int = 64, batch_bytes: int = 8_000_000
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with site boilerplate removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.

    Each host has one template, and all counts are aggregated per host. A task aligns the trees of about
    ``batch_pages`` pages and parses about ``batch_bytes`` at a time. If a page has no host or is its host's only page,
    extraction relies on its markup and text distribution. Null html yields empty text. Rows with the same id are
    treated as one page, and rows with a null id are dropped.
    """
    ship_package(pages.sparkSession)
    with preferring(
        pages.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)},
    ):
        parsed = materialize(_parse_pages(pages))
        shapes = align_shapes_to_templates(parsed, batch_pages, batch_bytes)
        aligned = parsed.join(
            shapes.select("site", "shape_id", "slots"), ["site", "shape_id"]
        )
        blocks_with_slots = F.transform(
            "outline",
            lambda block: block.withField("slot", F.col("slots")[block["place"]]),
        )
        blocks = materialize(
            aligned.select(
                "site", "shape_id", "page_id", "headline", F.inline(blocks_with_slots)
            )
        )

        distinct_pages = _deduplicate_site_pages(blocks)
        min_pages = F.least(
            F.lit(LAYOUT_PAGES), F.greatest(F.lit(2), LAYOUT_SHARE * F.count("*"))
        )
        min_support = materialize(
            distinct_pages.groupBy("site").agg(min_pages.alias("least"))
        )
        template_texts = _find_template_texts(distinct_pages, min_support)
        content_blocks = blocks.join(
            template_texts, ["site", "slot", "digest"], "left_anti"
        )
        slot_weights = _compute_slot_weights(
            shapes, content_blocks, distinct_pages, min_support
        )

        page_blocks = content_blocks.groupBy("site", "shape_id", "page_id").agg(
            F.collect_list(F.struct("number", "place")).alias("varying"),
            F.max("n_blocks").alias("n_blocks"),
        )
        selected = page_blocks.join(slot_weights, ["site", "shape_id"]).mapInArrow(
            _select_article_blocks, "page_id long, kept array<int>"
        )
        template_only_pages = (
            blocks.where("number = 0")
            .select("page_id")
            .join(content_blocks.select("page_id"), "page_id", "left_anti")
        )
        trimmed_pages = materialize(
            selected.union(
                template_only_pages.withColumn("kept", F.array().cast("array<int>"))
            )
        )
    discard(shapes, blocks, distinct_pages, min_support, template_texts, slot_weights)

    texts = F.coalesce(
        F.transform("kept", lambda block_idx: F.col("texts")[block_idx]), "texts"
    )
    return parsed.join(trimmed_pages, "page_id", "left").select(
        "page_id", "url", F.array_join(texts, " ").alias("text")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its tree shape, its block ``texts`` and an ``outline`` of block metadata for aggregation."""
    columns = [
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce("html", F.lit("")).alias("html"),
    ]
    parsed = deduplicate_by_id(pages.select(*columns), "page_id", "html").mapInArrow(
        _parse_batches,
        "page_id long, url string, shape string, headline string, "
        "blocks array<struct<place int, text string, plain_chars int>>",
    )
    # A page without a host gets its own site key, "/<page_id>". Hosts never contain a slash, so it cannot collide.
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    block_metadata = F.expr(
        "transform(blocks, (block, number) -> struct(number AS number, size(blocks) AS n_blocks, block.place AS place,"
        " xxhash64(block.text) AS digest, length(block.text) AS chars, block.plain_chars AS plain_chars))"
    )
    return parsed.select(
        "page_id",
        "url",
        F.coalesce(host, F.concat(F.lit("/"), F.col("page_id").cast("string"))).alias(
            "site"
        ),
        "shape",
        F.xxhash64("shape").alias("shape_id"),
        F.xxhash64("headline").alias("headline"),
        F.col("blocks.text").alias("texts"),
        block_metadata.alias("outline"),
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        parsed = batch.select(["page_id", "url"])
        for (name, dtype), values in zip(
            _PARSED_FIELDS.items(), zip(*map(_parse_html, batch["html"].to_pylist()))
        ):
            parsed = parsed.append_column(name, pa.array(values, dtype))
        yield parsed


def _parse_html(html: str) -> tuple[str, str, list[tuple[int, str, int]]]:
    page = parse_page(html)
    tree = Slot.of([page.root])
    node_to_idx = {
        node: idx for idx, slot in enumerate(tree.walk()) for node in slot.nodes
    }
    headline = "\n".join(block.text for block in page.blocks if block.node.tag == "h1")
    return (
        serialize_shape(tree),
        headline,
        [
            (node_to_idx[block.node], block.text, block.plain_chars)
            for block in page.blocks
        ],
    )


def _deduplicate_site_pages(blocks: DataFrame) -> DataFrame:
    """Return each site's distinct pages, with the slots and text digests of their blocks in ``fillings``.

    Copies and revisions of an article share far more than the template, so only the first is counted. A page is a
    duplicate if most of its text also appears on earlier pages with the same headline.
    """
    join_keys = ["site", "headline", "slot", "digest"]
    id_ranges = blocks.groupBy(*join_keys).agg(
        F.min("page_id").alias("earliest"), F.max("page_id").alias("latest")
    )
    shared_texts = materialize(id_ranges.where("earliest < latest"))
    novelty = F.when(F.col("earliest") < F.col("page_id"), -F.col("chars")).otherwise(
        F.col("chars")
    )
    slot_values = F.collect_set(
        F.struct("slot", "digest", novelty.alias("novelty"))
    ).alias("fillings")
    pages = (
        blocks.join(shared_texts, join_keys, "left")
        .groupBy("site", "shape_id", "page_id")
        .agg(slot_values)
    )
    distinct_pages = materialize(
        pages.where(
            "aggregate(fillings.novelty, 0L, (total, chars) -> total + chars) >= 0"
        )
    )
    discard(shared_texts)
    return distinct_pages


def _find_template_texts(
    distinct_pages: DataFrame, min_support: DataFrame
) -> DataFrame:
    """Return the ``site``, ``slot`` and ``digest`` of each text that belongs to a site template."""
    page_slots = distinct_pages.select(
        "site", F.explode(F.array_distinct("fillings.slot")).alias("slot")
    )
    slot_counts = (
        page_slots.groupBy("site", "slot")
        .agg(F.count("*").alias("uses"))
        .join(min_support, "site")
    )
    text_counts = (
        distinct_pages.select("site", F.inline("fillings"))
        .groupBy("site", "slot", "digest")
        .count()
        .where("count > 1")
    )
    is_template = F.col("count") >= F.greatest(
        "least", TEMPLATE_TEXT_SHARE * F.col("uses")
    )
    return materialize(
        text_counts.join(slot_counts, ["site", "slot"])
        .where(is_template)
        .select("site", "slot", "digest")
    )


def _compute_slot_weights(
    shapes: DataFrame,
    content_blocks: DataFrame,
    distinct_pages: DataFrame,
    min_support: DataFrame,
) -> DataFrame:
    """Return each shape's nodes (``places``), with the site-wide amount of variable text in their slots as ``weight``.

    A slot's ``share`` is its fraction of its parent's text, computed over the pages that contain the slot. If the slot
    is below minimum support, it is computed over all pages that contain the parent.
    """
    shape_keys = ["site", "shape_id"]
    slot_keys = ["site", "slot"]
    direct_chars = content_blocks.groupBy(*shape_keys, "place").agg(
        F.sum("plain_chars").alias("chars")
    )
    shape_chars = (
        direct_chars.groupBy(*shape_keys)
        .agg(F.collect_list(F.struct("place", "chars")).alias("direct"))
        .join(shapes, shape_keys)
    )
    node_structs = F.expr(
        "transform(parents, (parent, place) -> struct(place AS place, parent AS parent, labels[place] AS label,"
        " slots[place] AS slot, slots[parent] AS above, sums[place] AS inside, sums[parent] AS around))"
    )
    nodes = materialize(
        shape_chars.mapInArrow(
            _sum_subtree_chars, f"{PLACED}, sums array<long>"
        ).select(*shape_keys, F.inline(node_structs))
    )

    by_slot = nodes.join(
        distinct_pages.groupBy(*shape_keys).count(), shape_keys, "left"
    ).groupBy(*slot_keys)
    agg_exprs = [
        F.sum("inside").alias("weight"),
        F.sum("around").alias("nearby"),
        F.sum("count").alias("pages"),
    ]
    slot_totals = materialize(by_slot.agg(*agg_exprs).join(min_support, "site"))
    parent_totals = slot_totals.select(
        "site", F.col("slot").alias("above"), F.col("weight").alias("overall")
    )
    parent_weight = F.when(F.col("pages") >= F.col("least"), F.col("nearby")).otherwise(
        F.col("overall")
    )
    share = F.zeroifnull(F.try_divide("weight", parent_weight)).alias("share")
    weighted_node = F.struct(
        "place",
        "parent",
        F.substring_index("label", ".", 1).alias("tag"),
        "weight",
        share,
    )
    joined = nodes.join(slot_totals, slot_keys).join(parent_totals, ["site", "above"])
    slot_weights = materialize(
        joined.groupBy(*shape_keys).agg(
            F.sort_array(F.collect_list(weighted_node)).alias("places")
        )
    )
    discard(nodes, slot_totals)
    return slot_weights


def _sum_subtree_chars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``sums`` for each shape: the total character count of the subtree rooted at each node."""
    for batch in batches:
        batch_sums = []
        for parents, direct_chars in zip(
            batch["parents"].to_pylist(), batch["direct"].to_pylist()
        ):
            sums = [0] * len(parents)
            for entry in direct_chars:
                sums[entry["place"]] = entry["chars"]
            for idx in range(len(parents) - 1, 0, -1):
                sums[parents[idx]] += sums[idx]
            batch_sums.append(sums)
        shapes = batch.select(["site", "shape_id", "labels", "parents", "slots"])
        yield shapes.append_column("sums", pa.array(batch_sums, pa.list_(pa.int64())))


def _select_article_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the indices of each page's article blocks as ``kept``, omitting pages that keep all their blocks."""
    schema = pa.schema({"page_id": pa.int64(), "kept": pa.list_(pa.int32())})
    for batch in batches:
        trimmed_pages, article_cache = [], {}
        for page, nodes in zip(
            batch.drop_columns("places").to_pylist(), batch["places"]
        ):
            blocks = sorted(
                (block["number"], block["place"]) for block in page["varying"]
            )
            content_indices = list(dict.fromkeys(node_idx for _, node_idx in blocks))
            if (
                key := (page["site"], page["shape_id"], *content_indices)
            ) not in article_cache:
                article_cache[key] = _find_article_nodes(content_indices, nodes.as_py())
            article_blocks = [
                block_idx
                for block_idx, node_idx in blocks
                if node_idx in article_cache[key]
            ]
            if len(article_blocks) < page["n_blocks"]:
                trimmed_pages.append(
                    {"page_id": page["page_id"], "kept": article_blocks}
                )
        yield pa.RecordBatch.from_pylist(trimmed_pages, schema)


def _find_article_nodes(content_indices: list[int], nodes: list[dict]) -> set[int]:
    """Return the indices of the content nodes that belong to the article, searching the tree top-down.

    At each level, descend into a branch that contains an <article> or <main> element. Otherwise, descend into one that
    holds most of its parent's variable text, unless that would drop the headline or sibling prose.
    """
    tags = [node["tag"] for node in nodes]
    paths = [(0,)]
    for node in nodes[1:]:
        paths.append((*paths[node["parent"]], node["place"]))

    def has_any_tag(path: tuple[int, ...], *target_tags: str) -> bool:
        return any(tags[idx] in target_tags for idx in path)

    candidates = [paths[idx] for idx in content_indices]
    for depth in count(1):
        branches: dict[int, list[tuple[int, ...]]] = {}
        for path in candidates:
            if len(path) > depth:
                branches.setdefault(path[depth], []).append(path)
        if not branches or tags[candidates[0][depth - 1]] == "article":
            break
        semantic_branches = [
            path[depth]
            for path in candidates
            if has_any_tag(path[depth:], "article", "main")
        ]
        best_branch = max(
            semantic_branches or branches, key=lambda idx: nodes[idx]["share"]
        )
        if not semantic_branches:
            sibling_paths = [
                path
                for idx, branch_paths in branches.items()
                if idx != best_branch
                for path in branch_paths
            ]
            drops_prose = any(
                tags[path[-1]] == "h1" or tags[path[depth]] in PROSE_TAGS
                for path in sibling_paths
            )
            if (
                tags[best_branch] not in CONTAINER_TAGS
                or nodes[best_branch]["share"] < ARTICLE_SHARE
                or drops_prose
            ):
                break
        candidates = branches[best_branch]

    # Outside an <article>, treat slots that only ever contain links as navigation.
    return {
        path[-1]
        for path in candidates
        if nodes[path[-1]]["weight"]
        or has_any_tag(path, "article")
        or tags[path[-1]] == "h1"
    }
