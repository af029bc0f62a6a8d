"""Web pages as trees: block elements, and under them their blocks of running text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

# Comments, elements whose content is no page text, tags, other markup, text. A part cut off by the page's end still counts.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg|select)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search
section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = {"p", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption", "summary"} | HEADINGS
# An element that opens ends these, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"optgroup"}), "body": ({"head"}, {"html"})}
# Words in tags, classes, ids and roles that name what surrounds an article, and what names the article itself.
AROUND = re.compile(r"(?:ads?|nav|menu|toc|form|search|login|signup|share|sharing|legal|skip|modal|popup|alert|dialog|button|aside|"
                    r"fieldset|reply|replies|respond|tags?|tool|toolbar)$|"
                    r"(?:header|footer|sidebar|navbar|navigation|masthead|complementary|contentinfo|advert|banner|sponsor|promo|cookie|"
                    r"consent|notice|notification|newsletter|subscri|social|related|recommend|comment|discussion|disqus|breadcrumb|"
                    r"paginat|pager|copyright|widget|adsby)", re.IGNORECASE)
ARTICLE = re.compile(r"(?:article|main|content|story|post|entry|prose)$", re.IGNORECASE)


@dataclass
class PageTree:
    """Nodes in page order, each after its parent: elements, and blocks of text (``texts`` is None for elements)."""

    parents: list[int] = field(default_factory=lambda: [-1])
    around: list[bool] = field(default_factory=lambda: [False])
    article: list[bool] = field(default_factory=lambda: [False])
    tags: list[str] = field(default_factory=lambda: ["html"])
    texts: list[str | None] = field(default_factory=lambda: [None])
    linked: list[float] = field(default_factory=lambda: [0.0])

    def add(self, parent: int, tag: str, around: bool = False, article: bool = False, text: str | None = None,
            linked: float = 0.0) -> int:
        for column, value in zip((self.parents, self.around, self.article, self.tags, self.texts, self.linked),
                                 (parent, around, article, tag, text, linked), strict=True):
            column.append(value)
        return len(self.parents) - 1


def parse_page(page: str | None) -> PageTree:
    """The tree of ``page``. Character references are decoded and white space inside a block is one space."""
    tree, open_nodes, pieces, links = PageTree(), [(0, "html")], [], 0

    def close_block() -> None:
        if pieces:
            text = " ".join("".join(piece for piece, _ in pieces).split())
            if text:
                linked = sum(len(piece) for piece, link in pieces if link)
                node, tag = open_nodes[-1]
                tree.add(node, tag, text=text, linked=min(1.0, linked / len(text)))
            pieces.clear()

    def close(tags: set[str], within: set[str]) -> None:
        for place in range(len(open_nodes) - 1, 0, -1):
            tag = open_nodes[place][1]
            if tag in tags:
                del open_nodes[place:]
                return
            if tag in within:
                return

    for found in MARKUP.finditer(page or ""):
        if found["text"]:
            pieces.append((html.unescape(found["text"]), links > 0))
            continue
        tag = (found["tag"] or "").lower()
        if tag == "a":
            links = 0 if found["end"] else 1
        elif tag == "br":
            pieces.append((" ", False))
        elif tag in BLOCKS or tag == "hr":
            close_block()
            links = 0
            if found["end"]:
                close({tag}, set() if tag != "p" else BLOCKS - {"p"})
            elif tag not in VOID:
                if tag in ENDS:
                    close(*ENDS[tag])
                else:
                    close({"p"}, BLOCKS - {"p"})
                names = [tag, *WORDS.findall(" ".join("".join(m) for m in NAMED.findall(found["attributes"])))]
                around = any(map(AROUND.match, names))
                open_nodes.append((tree.add(open_nodes[-1][0], tag, around, not around and any(map(ARTICLE.match, names))), tag))
    close_block()
    return tree


FEATURES = ("element", "text", "around", "in_around", "article", "in_article", "length", "linked", "sentence", "heading", "prose")


def node_features(tree: PageTree) -> np.ndarray:
    """One row of ``FEATURES`` for each node; what an element is named also counts for all nodes inside it."""
    rows = np.zeros((len(tree.parents), len(FEATURES)))
    for node, (parent, around, article, tag, text, linked) in enumerate(zip(
            tree.parents, tree.around, tree.article, tree.tags, tree.texts, tree.linked, strict=True)):
        in_around = around or (parent >= 0 and rows[parent, 3] > 0)
        in_article = article or (parent >= 0 and rows[parent, 5] > 0)
        rows[node, :6] = text is None, text is not None, around, in_around, article, in_article
        if text is not None:
            rows[node, 6:] = (min(len(text).bit_length(), 10) / 10, linked, text[-1] in ".!?:;\"'…。»”)", tag in HEADINGS, tag in PROSE)
    return rows


def node_depths(parents: list[int]) -> np.ndarray:
    depths = np.zeros(len(parents), np.int64)
    for node in range(1, len(parents)):
        depths[node] = depths[parents[node]] + 1
    return depths
