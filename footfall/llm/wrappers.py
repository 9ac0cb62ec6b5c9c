"""Main-text extraction using wrapper induction over all the pages of each host.

A host's model page is the page with the fewest nodes in its most common layout. Every page of the
host is aligned with it, and Spark aggregates, per model node, the number of exact text matches and
the total text size. Constant nodes form the template. The others are slots, and the subtree that
holds most of their text is the content region. Pages are aligned map-side and only per-node sums
are shuffled, so a host of any size is distributed across all tasks.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
)

from footfall.functions.columns import quoted
from footfall.llm import dom
from footfall.llm.dom import Node
from footfall.llm.tasks import (
    Columns,
    map_chunks,
    materialize_with_cleanup,
    with_computed_columns,
)
from footfall.operators.skew import lookup_join
from footfall.storage.scratch import materialize

_PROSE_TAGS = dom.HEADINGS | {
    dom.TEXT,
    "p",
    "blockquote",
    "pre",
    "ul",
    "ol",
    "dl",
    "figure",
}
_MAIN_CONTENT_SHARE = 2 / 3
# The middle of a longer sibling list is dropped from the model, so it is always treated as a slot.
_MAX_MODEL_SIBLINGS = 64


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a node as part of the template.

    Attributes:
        share: The minimum fraction of the host's pages with the same text at that node.
        pages: The minimum number of such pages. Duplicates of the model page count as one.
        pages_in_article: The minimum within `article` or `main`, since those tags signal content.
    """

    share: float = 0.8
    pages: int = 2
    pages_in_article: int = 5


def induce_wrappers(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Induce one JSON `wrapper` per `host` from the pages' `url` and `html` columns."""

    def build() -> DataFrame:
        host_pages = pages.select(_url_host().alias("host"), "html").dropna()
        schema = "host string, layout long, nodes int, outline string"
        outlines = materialize(
            map_chunks(host_pages, _extract_outlines, schema).where(col("nodes") > 1)
        )
        smallest_outline = F.min(struct("nodes", "outline"))["outline"].alias("model")
        layouts = outlines.groupBy("host", "layout").agg(
            count("*").alias("pages"), smallest_outline
        )
        most_common_model = F.max(struct("pages", "model"))["model"].alias("model")
        models = materialize(layouts.groupBy("host").agg(most_common_model))

        with_models = lookup_join(outlines, models, ["host"], "inner")
        schema = "host string, node int, pages long, same long, size long"
        sums = array(F.sum("pages"), F.sum("same"), F.sum("size")).alias("sums")
        node_stats = (
            map_chunks(with_models, _compute_node_stats, schema)
            .groupBy("host", "node")
            .agg(sums)
        )
        node_stats_list = collect_list(struct("node", "sums")).alias("nodes")
        host_stats = node_stats.groupBy("host").agg(node_stats_list)

        def build_chunk_wrappers(chunk: pa.RecordBatch) -> Columns:
            rows = chunk.to_pylist()
            return chunk["host"], [
                _build_wrapper(row["model"], row["nodes"], thresholds) for row in rows
            ]

        return map_chunks(
            models.join(host_stats, "host"),
            build_chunk_wrappers,
            "host string, wrapper string",
        )

    return materialize_with_cleanup(pages.sparkSession, build)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract each page's main `text` from its full `html`, replacing any existing `text` column.

    The text consists of the non-template blocks in the content region, joined with newlines in
    document order. Character references are decoded, and whitespace within a block is collapsed.
    For a page with no host or wrapper, or with a different layout, the region is inferred from the
    page alone. Ties go to the first region.

    Null or empty HTML yields an empty string. Duplicate rows get the same text, and empty input
    returns no rows.
    """

    def extract(chunk: pa.RecordBatch) -> Columns:
        return [
            list(
                map(
                    _extract_page_text,
                    chunk["html"].to_pylist(),
                    chunk["wrapper"].to_pylist(),
                )
            )
        ]

    input_columns = [name for name in pages.columns if name.lower() != "text"]
    passthrough = struct(*(quoted(name) for name in input_columns if name != "html"))
    keyed = pages.select(passthrough.alias("page"), "html", _url_host().alias("host"))
    with_wrappers = lookup_join(keyed, wrappers, ["host"], "left")
    extracted = with_computed_columns(with_wrappers, extract, "text string").select(
        "page.*", "html", "text"
    )
    return extracted.select(*map(quoted, input_columns), "text")


def _url_host() -> Column:
    host = regexp_extract(trim("url"), r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)
    return nullif(lower(host), lit(""))


def _extract_outlines(chunk: pa.RecordBatch) -> Columns:
    """Return each page's host, layout checksum, node count and outline (its DOM without text)."""
    layouts, node_counts, outlines = [], [], []
    for tree in map(dom.parse, chunk["html"].to_pylist()):
        edges = [
            f"{node.label}>{child.label}"
            for node in tree.walk()
            for child in node.children
        ]
        layouts.append(zlib.crc32(",".join(sorted(set(edges))).encode()))
        node_counts.append(len(edges) + 1)
        outlines.append(json.dumps(_tree_to_outline(tree), separators=(",", ":")))
    return chunk["host"], layouts, node_counts, outlines


def _tree_to_outline(node: Node) -> list:
    return [
        node.label,
        node.digest,
        node.size,
        node.marks,
        *map(_tree_to_outline, node.children),
    ]


def _outline_to_tree(outline: list, max_siblings: int | None = None) -> Node:
    children = outline[4:]
    if max_siblings and len(children) > max_siblings:
        children = children[: max_siblings // 2] + children[-max_siblings // 2 :]
    return Node(
        *outline[:4], [_outline_to_tree(child, max_siblings) for child in children]
    )


@lru_cache(maxsize=256)
def _model_nodes(model: str) -> list[Node]:
    """Return the nodes of a model page; a node's index in this list is its id."""
    return list(_outline_to_tree(json.loads(model), _MAX_MODEL_SIBLINGS).walk())


def _compute_node_stats(chunk: pa.RecordBatch) -> Columns:
    """Compute each model node's page count, exact text match count and total text size."""
    outlines = defaultdict(list)
    for page in chunk.to_pylist():
        outlines[page["host"], page["model"]].append(page["outline"])
    rows = []
    for (host, model), host_outlines in outlines.items():
        nodes = _model_nodes(model)
        stats_by_node = {node: [0, 0, 0] for node in nodes}
        pages = (_outline_to_tree(json.loads(outline)) for outline in host_outlines)
        for page in (page for page in pages if page.digest != nodes[0].digest):
            for model_node, page_node in dom.align_trees(nodes[0], page):
                stats = stats_by_node[model_node]
                stats[0] += 1
                stats[1] += model_node.digest == page_node.digest
                stats[2] += page_node.size
        rows += [
            (host, node_id, *stats)
            for node_id, stats in enumerate(stats_by_node.values())
        ]
    return list(map(list, zip(*rows)))


def _build_wrapper(
    model: str, node_stats: list[dict], thresholds: TemplateThresholds
) -> str:
    """Build a JSON wrapper: the model, its template node ids and its content region's node id."""
    nodes = _model_nodes(model)
    stats_by_node = {nodes[stats["node"]]: stats["sums"] for stats in node_stats}
    total_pages = stats_by_node[nodes[0]][0] + 1
    template, slot_text_sizes = set(), {}

    def mark_template_nodes(node: Node, min_pages: int) -> int:
        """Mark a subtree's template nodes and return their total text size across all pages."""
        _, match_count, size = stats_by_node[node]
        if node.tag in ("article", "main"):
            min_pages = thresholds.pages_in_article
        template_size = sum(
            mark_template_nodes(child, min_pages) for child in node.children
        )
        required_pages = (
            thresholds.pages_in_article if node.marks & dom.ARTICLE else min_pages
        )
        if match_count + 1 >= max(required_pages, thresholds.share * total_pages):
            template.add(node)
            template_size = (match_count + 1) * node.size
        slot_text_sizes[node] = size + node.size - template_size
        return template_size

    mark_template_nodes(nodes[0], max(thresholds.pages, 2))
    region_id = nodes.index(_find_content_region(nodes[0], slot_text_sizes.get))
    return json.dumps(
        [model, [i for i, node in enumerate(nodes) if node in template], region_id]
    )


def _find_content_region(node: Node, weight: Callable[[Node], int]) -> Node:
    """Descend into the only marked article, or else the container that holds most of the text."""
    while node.tag != "article":
        children = [child for child in node.children if weight(child) > 0]
        articles = [child for child in children if child.marks & dom.ARTICLE]
        titled_articles = [child for child in articles if child.marks & dom.HEADLINE]
        containers = (
            titled_articles
            or articles
            or [child for child in children if child.tag not in _PROSE_TAGS]
        )
        if not containers:
            break
        best = max(containers, key=weight)
        has_prose_sibling = any(
            child is not best
            and (child.tag in _PROSE_TAGS or child.marks & dom.HEADLINE)
            for child in children
        )
        is_dominant = (
            weight(best) >= _MAIN_CONTENT_SHARE * weight(node) and not has_prose_sibling
        )
        if not is_dominant and len(titled_articles or articles) != 1:
            break
        node = best
    return node


@lru_cache(maxsize=256)
def _parse_wrapper(wrapper: str) -> tuple[Node, set[Node], Node]:
    model, template_ids, region_id = json.loads(wrapper)
    nodes = _model_nodes(model)
    return nodes[0], {nodes[node_id] for node_id in template_ids}, nodes[region_id]


def _extract_page_text(html: str | None, wrapper: str | None) -> str:
    page, template, region = dom.parse(html or ""), set(), None
    if wrapper:
        model, model_template, model_region = _parse_wrapper(wrapper)
        alignment = dict(dom.align_trees(model, page))
        matched = model_template & alignment.keys()
        template = {alignment[n] for n in matched if n.digest == alignment[n].digest}
        region = alignment.get(model_region)

    def iter_slots(node: Node) -> Iterator[Node]:
        if node not in template:
            if node.text:
                yield node
            for child in node.children:
                yield from iter_slots(child)

    if region is None or region is page or page.marks & ~region.marks & dom.ARTICLE:
        region = _find_content_region(
            page, lambda node: sum(slot.size + 1 for slot in iter_slots(node))
        )
    return "\n".join(slot.text for slot in iter_slots(region))
