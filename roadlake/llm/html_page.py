"""Parse possibly malformed HTML into text blocks and the tree of styled elements that contain them."""

import re
from collections import Counter
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how text extraction handles them.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    section table tbody td tfoot th thead tr ul""".split()
)
# Tags with optional end tags, mapped to (open tags they implicitly close, tags that limit the scope of that).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Tags, ARIA roles and id/class names that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Not boilerplate: "has-sidebar" describes a layout, and "post-header" is an article header, not the site header.
_LAYOUT_NAMES = frozenset("has no with without".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAX_INDEXED_SIBLINGS = 8

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element with its own style. Nodes that share a ``path`` across a site's pages are one node of the site tree.

    ``is_furniture`` means the tag or role marks it as boilerplate, ``looks_like_furniture`` that heuristics such as
    its name suggest so, and ``in_landmark`` that it is, or is inside, an article or the main element. ``n_chars``
    and ``n_link_chars`` count characters in its own blocks, excluding those of its children.
    """

    def __init__(self, parent: "Node | None", style: str, label: str):
        self.parent, self.style = parent, style
        self.path = xxh3_64_intdigest(label.encode(), parent.path if parent else 0) >> 1
        self.in_article = bool(parent and parent.in_article)
        self.in_landmark = bool(parent and parent.in_landmark)
        self.in_named_article = bool(parent and parent.in_named_article)
        self.is_main = self.is_furniture = self.looks_like_furniture = (
            self.has_title
        ) = False
        self.children: dict[str, Node] = {}
        self.n_alike: dict[str, int] = {}
        self.n_chars = self.n_link_chars = 0


class Page:
    """A parsed page: ``nodes``, parents before children, and ``blocks`` of (node, text) in document order."""

    def __init__(self, html: str):
        self.nodes: list[Node] = [Node(None, "body", "")]
        self.blocks: list[tuple[Node, str]] = []
        self._open: list[tuple[str, Node, bool]] = [("", self.nodes[0], False)]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._in_link = False
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            (slash, tag, attributes), pos = markup.groups(""), markup.end()
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.I).search(html, pos)
                pos = end_tag.start() if end_tag else len(html)
            elif tag:
                self._start(tag, attributes)
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        _, node, is_skipped = self._open[-1]
        if not is_skipped:
            # A numeric character reference with thousands of digits is invalid and exceeds the ``int`` digit limit.
            self._parts.append(
                unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw))
                if "&" in raw
                else raw
            )
            node.n_link_chars += len(self._parts[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            node = self._open[-1][1]
            text = " ".join("".join(self._parts).lstrip("\ufeff").split())
            self._parts = []
            if text:
                self.blocks.append((node, text))
                node.n_chars += len(text)

    def _depth(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths.get(tag)], default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self._open[-1][0]
            if tag in _FLOW_TAGS or tag in _CONTAINER_TAGS:
                self._end_block()
                self._in_link = self._in_link and tag not in _CONTAINER_TAGS
            self._depths[self._open.pop()[0]].pop()

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._end_block()
        self._close_from(self._depth(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,)))

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _FLOW_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in _SKIPPED_TAGS and raw_attributes.endswith("/"))
        ):
            return
        if is_block:
            self._close_from(self._depth(("p",)))
        if tag in _IMPLICIT_CLOSE_RULES and self._depth(
            _IMPLICIT_CLOSE_RULES[tag][0]
        ) > self._depth(_IMPLICIT_CLOSE_RULES[tag][1]):
            self._close_from(self._depth(_IMPLICIT_CLOSE_RULES[tag][0]))

        attributes, names, is_hidden = (
            _parse_attributes(raw_attributes) if raw_attributes else ({}, [], False)
        )
        self._in_link = self._in_link or (tag == "a" and "href" in attributes)
        _, node, is_skipped = self._open[-1]
        if is_block:
            node = self._node_for(node, tag, names, attributes.get("role", ""))
            node.has_title = node.has_title or tag == "h1"
        elif (
            is_hidden
            or tag in _SKIPPED_TAGS
            or (_has_boilerplate_name(names) and not self._depth(("pre",)))
        ):
            is_hidden = True
        elif not self._depths.get(tag):
            return
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node, is_skipped or is_hidden))

    def _node_for(self, parent: Node, tag: str, names: list[str], role: str) -> Node:
        """Get or create a node. Unstyled flow elements, and unstyled containers in an article, reuse the parent."""
        is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        if not (names or role or is_boilerplate or tag in ("article", "form")) and (
            tag in _FLOW_TAGS or parent.in_article
        ):
            return parent
        style = label = f"{tag}.{'.'.join(names)}"
        if tag in _CONTAINER_TAGS:
            parent.n_alike[style] = parent.n_alike.get(style, 0) + 1
            label += f"[{min(parent.n_alike[style], _MAX_INDEXED_SIBLINGS)}]"
        if label not in parent.children:
            node = parent.children[label] = Node(parent, style, label)
            node.is_main, node.is_furniture = "main" in (tag, role), is_boilerplate
            node.in_article |= "article" in (tag, role)
            node.in_landmark |= node.is_main or node.in_article
            node.in_named_article |= node.in_landmark or not _ARTICLE_NAMES.isdisjoint(
                names
            )
            is_site_header = "header" in (tag, *names) and not node.in_named_article
            is_comment = tag == "article" and parent.in_article
            node.looks_like_furniture = (
                tag == "form"
                or is_site_header
                or is_comment
                or _has_boilerplate_name(names)
            )
            self.nodes.append(node)
        return parent.children[label]

    def branch_totals(self, node_values: dict[Node, float]) -> Counter:
        """Sum ``node_values`` over each node's subtree, including the node itself."""
        totals = Counter(node_values)
        for node in reversed(self.nodes[1:]):
            totals[node.parent] += totals[node]
        return totals


def _has_boilerplate_name(names: list[str]) -> bool:
    return not _BOILERPLATE_NAMES.isdisjoint(names) and _LAYOUT_NAMES.isdisjoint(names)


def _parse_attributes(raw_attributes: str) -> tuple[dict[str, str], list[str], bool]:
    """Return an element's attributes, the tokens in its id and classes, and whether it is hidden."""
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }
    names = [
        part.lower()
        for part in _NAME_PART.findall(
            f"{attributes.get('id', '')} {attributes.get('class', '')}"
        )
    ]
    return (
        attributes,
        names,
        "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
    )
