"""Main-text extraction with site style trees (Yi, Liu and Li, KDD 2003).

The pages of each host are merged into one tree by counting the child layouts and text blocks of every node. Nodes
whose layout and content barely vary have low entropy and are treated as template. Branches that are far less
important than a page's main content are then pruned from that page.

Entropy cannot distinguish reader comments or rotating ads from an article, and gives no signal for single-page
hosts, so node importance is also weighted by markup heuristics.
"""

from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from roadlake.llm.batches import chunk_batches
from roadlake.llm.html_page import Node, Page
from roadlake.llm.rows import text_or_empty
from roadlake.operators.joins import Lookup, join_salted
from roadlake.workspace import materialize

MIN_IMPORTANCE = 0.35

# A node must appear on at least this many distinct pages of a host to count as evidence of a template.
_MIN_PAGES = 3
# A node with content importance below this threshold is considered constant across its pages.
_VARIABILITY_THRESHOLD = 0.35
# Each additional layout shifts weight from the importance of a node's children to its own entropy.
_ATTENUATION = 0.9
_MIN_TEXT_SHARE = 0.2
_LINK_DENSITY_THRESHOLD = 0.7
_CHUNK_BYTES = 1 << 21
_OBSERVATION_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("path", "value", "n_chars")]
)
_PAGE_KEY = ["host", "html_key"]


class _Importance(NamedTuple):
    """Statistics for a site style tree node. Importance ranges from 0 (same on every page) to 1 (unique per page)."""

    presentation: float
    content: float
    n_layouts: int
    mean_chars: float
    n_pages: int = 1


def _host_hash() -> Column:
    hostname = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _with_page_key(pages: DataFrame, *columns: Column | str) -> DataFrame:
    html = text_or_empty("html")
    return pages.select(
        *columns, _host_hash(), xxhash64(html).alias("html_key"), html.alias("html")
    )


def _extract_observations(batches):
    """For each page, emit one observation per node layout (with ``n_chars`` 0) and per distinct text block."""
    for pages in chunk_batches(batches, "html", _CHUNK_BYTES):
        observations, paths = [], []
        for page in map(Page, pages["html"].to_pylist()):
            features = [(node, " ".join(node.children), 0) for node in page.nodes]
            features += [(node, text, len(text)) for node, text in set(page.blocks)]
            observations.append(
                [
                    (node.path, xxh3_64_intdigest(value.encode()) >> 1, size)
                    for node, value, size in features
                ]
            )
            paths.append([node.path for node in _find_content_candidates(page)])
        outlines = pages.select(_PAGE_KEY).append_column(
            "observed", pa.array(observations, pa.list_(_OBSERVATION_TYPE))
        )
        yield outlines.append_column("paths", pa.array(paths, pa.list_(pa.int64())))


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return one row per ``_PAGE_KEY`` with its observations (``observed``) and content candidate ``paths``."""
    schema = "host long, html_key long, observed array<struct<path long, value long, n_chars long>>, paths array<long>"
    return (
        _with_page_key(pages)
        .where(col("host").isNotNull())
        .mapInArrow(_extract_observations, schema)
        .dropDuplicates(_PAGE_KEY)
    )


def _recurring_nodes(outlines: DataFrame) -> DataFrame:
    observations = outlines.select("host", inline("observed"))
    value_counts = observations.groupBy("host", "path", "value", "n_chars").agg(
        count("*").alias("n")
    )
    n_with_layout = when(col("n_chars") == 0, col("n"))
    block_chars = col("n") * col("n_chars")
    node_stats = value_counts.groupBy("host", "path").agg(
        F.sum(n_with_layout).alias("n_pages"),
        count(n_with_layout).alias("n_layouts"),
        F.sum(n_with_layout * F.log("n")).alias("layout_sameness"),
        F.sum(block_chars).alias("n_chars"),
        F.sum(block_chars * F.log("n")).alias("block_sameness"),
    )
    block_entropy = try_divide("block_sameness", col("n_chars") * F.log("n_pages"))
    return node_stats.where(col("n_pages") >= _MIN_PAGES).select(
        "host",
        "path",
        F.round(
            1 - col("layout_sameness") / (col("n_pages") * F.log("n_pages")), 6
        ).alias("presentation"),
        F.round(1 - coalesce(block_entropy, lit(0)), 6).alias("content"),
        "n_layouts",
        (col("n_chars") / col("n_pages")).alias("mean_chars"),
        "n_pages",
    )


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Return the presentation and content importance of recurring nodes, keyed by ``host`` and ``path``.

    Presentation is the entropy of a node's layouts. Content is one minus the mean entropy of its blocks across
    the ``n_pages`` that contain the node, so a section's score does not depend on host size. Exact duplicates
    count as one page. Map-side partial aggregation prevents large hosts from causing skew.
    """
    return _recurring_nodes(_build_page_outlines(pages))


def _page_trees(pages: DataFrame) -> DataFrame:
    """Return the host's ``tree`` per ``_PAGE_KEY``, limited to that page's nodes so it is bounded by page size."""
    outlines = materialize(_build_page_outlines(pages))
    paths = outlines.select(*_PAGE_KEY, explode("paths").alias("path"))
    nodes = Lookup.of(_recurring_nodes(outlines)).attach(
        paths, ["host", "path"], "inner"
    )
    tree = collect_list(struct("path", *_Importance._fields)).alias("tree")
    return materialize(nodes.groupBy(*_PAGE_KEY).agg(tree))


def _find_content_candidates(page: Page) -> set[Node]:
    """Return the nodes that pass the markup heuristics. Boilerplate-like names are ignored on content wrappers."""
    n_chars = page.branch_totals({node: node.n_chars for node in page.nodes})
    n_titles = page.branch_totals({node: node.has_title for node in page.nodes})
    n_main_nodes = page.branch_totals(
        {
            node: node.is_main or (node.in_article and node.has_title)
            for node in page.nodes
        }
    )
    root, candidates = page.nodes[0], {page.nodes[0]}
    for node in page.nodes[1:]:
        covers_page = (
            n_chars[node] > n_chars[root] / 2
            if n_titles[node]
            else n_chars[node] == n_chars[root]
        )
        is_wrapper = n_main_nodes[node] or (
            covers_page and node.children and not n_main_nodes[root]
        )
        if (
            node.parent in candidates
            and not node.is_furniture
            and (is_wrapper or not node.looks_like_furniture)
        ):
            candidates.add(node)

    landmark_nodes = {node for node in candidates if node.in_landmark}
    has_enough_text = sum(
        node.n_chars for node in landmark_nodes
    ) > _MIN_TEXT_SHARE * sum(node.n_chars for node in candidates)
    if has_enough_text or any(
        node.is_main or node.has_title for node in landmark_nodes
    ):
        candidates = landmark_nodes
    return {node for node in candidates if not _is_link_list(node)}


def _is_link_list(node: Node) -> bool:
    is_article_or_title = (
        node.has_title
        or node.is_main
        or (node.in_article and not node.parent.in_article)
    )
    return (
        node.n_link_chars > _LINK_DENSITY_THRESHOLD * node.n_chars
        and not is_article_or_title
    )


def _branch_importances(
    page: Page, node_stats: dict[Node, _Importance]
) -> dict[Node, float]:
    """Blend each branch's presentation with the length-weighted importance of its own blocks and its children."""
    n_chars = page.branch_totals({node: node.n_chars for node in node_stats})
    scores: dict[Node, float] = {}
    for node in reversed(page.nodes):
        stats = node_stats.get(node, _Importance(0.0, 0.0, 0, 0.0))
        weighted_sum = stats.content * node.n_chars + sum(
            scores[child] * n_chars[child] for child in node.children.values()
        )
        weighted_mean = weighted_sum / n_chars[node] if n_chars[node] else 0.0
        damping = _ATTENUATION**stats.n_layouts
        scores[node] = max(
            weighted_mean, (1 - damping) * stats.presentation + damping * weighted_mean
        )
    return scores


def _path_to_root(node: Node) -> list[Node]:
    """Return the node and its ancestors, ending with the root."""
    nodes = [node]
    while nodes[-1].parent:
        nodes.append(nodes[-1].parent)
    return nodes


def _article_root(
    page: Page, content_nodes: list[Node], node_stats: dict[Node, _Importance]
) -> Node:
    """Return the lowest common ancestor of the titles and longest text that splits no article or same-style siblings.

    Variable content outside this subtree, such as unmarked comments or teasers, is not part of the article.
    """
    titles = [node for node in content_nodes if node.has_title]
    if not titles:
        return page.nodes[0]
    longest = max(content_nodes, key=lambda node: node_stats[node].mean_chars)
    n_targets = page.branch_totals(dict.fromkeys([*titles, longest], 1))
    for node in _path_to_root(longest)[:-1]:
        is_fragment = node.parent.in_article or node.parent.n_alike.get(node.style) != 1
        if n_targets[node] == n_targets[page.nodes[0]] and not is_fragment:
            return node
    return page.nodes[0]


def _is_likely_near_duplicate(
    node_stats: dict[Node, _Importance], large_nodes: list[Node]
) -> bool:
    """Check whether the page looks like a near-duplicate, whose article may vary as little as a template.

    True if no large node varies, or if none that varies has a title while a less frequent, constant node is
    longer or has a title. The latter counts only if no title on the page varies.
    """
    varying_nodes = [
        node
        for node in large_nodes
        if node_stats[node].content >= _VARIABILITY_THRESHOLD
    ]
    if not varying_nodes:
        return True
    longest = max(
        (node_stats[node] for node in varying_nodes), key=lambda stats: stats.mean_chars
    )
    candidates = [
        node
        for node, stats in node_stats.items()
        if stats.content < _VARIABILITY_THRESHOLD and stats.n_pages < longest.n_pages
    ]
    title_varies = any(
        node.has_title and stats.content >= _VARIABILITY_THRESHOLD
        for node, stats in node_stats.items()
    )
    return not any(node.has_title for node in varying_nodes) and any(
        (node.has_title and not title_varies)
        or node_stats[node].mean_chars > longest.mean_chars
        for node in candidates
    )


def _rescale_importances(
    node_stats: dict[Node, _Importance], n_pages: int
) -> dict[Node, _Importance]:
    """Normalize block entropy over at least ``n_pages`` pages, so a duplicated article still counts as rare."""
    return node_stats | {
        node: stats._replace(
            content=1 - (1 - stats.content) * log(stats.n_pages, n_pages)
        )
        for node, stats in node_stats.items()
        if stats.n_pages < n_pages
    }


def main_text(
    page: Page, tree: dict[int, _Importance], min_importance: float = MIN_IMPORTANCE
) -> str:
    """Return the page's text, pruning branches that score below ``min_importance`` times its best large node."""
    candidates = _find_content_candidates(page)
    ordered_nodes = (node for node in page.nodes if node in candidates)
    node_stats = {
        node: tree.get(node.path, _Importance(1.0, 1.0, 1, node.n_chars))
        for node in ordered_nodes
    }
    if not node_stats:
        return ""
    min_chars = _MIN_TEXT_SHARE * max(stats.mean_chars for stats in node_stats.values())
    large_nodes = [
        node for node in node_stats if node_stats[node].mean_chars >= min_chars
    ]
    if _is_likely_near_duplicate(node_stats, large_nodes):
        node_stats = _rescale_importances(
            node_stats, max(node_stats[node].n_pages for node in large_nodes)
        )
    best_node = max(large_nodes, key=lambda node: node_stats[node].content)
    threshold = min_importance * node_stats[best_node].content
    branch_scores = _branch_importances(page, node_stats)
    retained_nodes = set(_path_to_root(best_node))
    for node in page.nodes:
        if node.parent in retained_nodes and branch_scores[node] >= threshold:
            retained_nodes.add(node)
    content_nodes = [
        node
        for node in node_stats
        if node in retained_nodes and node_stats[node].content >= threshold
    ]
    article_nodes = {_article_root(page, content_nodes, node_stats)}
    for node in page.nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    article_nodes.intersection_update(content_nodes)
    return "\n".join(text for node, text in page.blocks if node in article_nodes)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null or empty HTML yields empty text. Pages with no URL, or from hosts with fewer than three distinct pages, are
    scored on markup alone. Importance is relative, so an article is retained even if its host has only copies of it.
    Duplicate pages each produce a row.
    """

    def extract_batches(batches):
        for batch in chunk_batches(batches, "html", _CHUNK_BYTES):
            texts = []
            for html, nodes in zip(
                batch["html"].to_pylist(), batch["tree"], strict=True
            ):
                tree = {
                    node.pop("path"): _Importance(**node)
                    for node in nodes.as_py() or ()
                }
                texts.append(main_text(Page(html), tree, min_importance))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    # Page trees grow with the corpus, so never broadcast them. Salting handles skew from heavily duplicated pages.
    keyed = _with_page_key(pages, col("page_id").cast("long"), "url")
    joined = join_salted(keyed, _page_trees(pages).hint("merge"), _PAGE_KEY)
    extracted = joined.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
