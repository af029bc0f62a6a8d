"""The main text of web pages by a tree-structured graphical model.

Every node of a page is content or not. A node's own potential comes from its
features, and a potential for each parent and child ties neighbours together.
Messages passed from the leaves to the root and back (sum-product) give each
node's exact chance of being content, given the whole page. Both potentials are
trained by maximum likelihood on pages whose main text is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import slices
from payrisk.llm.page_trees import FEATURES, PageTree, node_depths, node_features, parse_page

BREAK = "\n\n"
LEARNED_PAGES = 400
LEARNED_NODES = 5000  # pages with more nodes are not learned from


@dataclass
class Forest:
    """The trees of several pages side by side; ``levels`` lists the nodes of each depth."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, parents: list[list[int]], features: list[np.ndarray]) -> "Forest":
        starts = np.cumsum([0, *map(len, parents)])
        depths = np.concatenate([node_depths(p) for p in parents])
        order = np.argsort(depths, kind="stable")
        return cls(np.concatenate([np.array(p) + start for p, start in zip(parents, starts, strict=False)]), np.concatenate(features),
                   np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1))))


@dataclass
class ContentModel:
    """``weights`` of the features for a node being content; ``pairs[p, c]`` for a parent in state p with a child in state c."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each node's chance of being content, and the chances of its parent's and its own states together."""
        count = len(forest.parents)
        up, sent, down = np.zeros((count, 2)), np.zeros((count, 2)), np.zeros((count, 2))
        up[:, 1] = forest.features @ self.weights
        for level in forest.levels[:0:-1]:
            both = up[level][:, None, :] + self.pairs
            sent[level] = np.logaddexp(both[:, :, 0], both[:, :, 1])
            np.add.at(up, forest.parents[level], sent[level])
        joint = np.zeros((count, 2, 2))
        for level in forest.levels[1:]:
            above = forest.parents[level]
            both = (up[above] - sent[level] + down[above])[:, :, None] + self.pairs
            reached = np.logaddexp(both[:, 0], both[:, 1])
            down[level] = reached - reached.max(axis=1, keepdims=True)
            both += up[level][:, None, :]
            both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
            joint[level] = both / both.sum(axis=(1, 2), keepdims=True)
        total = up + down
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), joint


def fit_potentials(forest: Forest, content: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> ContentModel:
    """Maximum likelihood with a penalty on large weights, by gradient steps with momentum (Adam)."""
    model = ContentModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    below = np.concatenate(forest.levels[1:]) if len(forest.levels) > 1 else np.zeros(0, np.int64)
    seen = np.bincount(2 * content[forest.parents[below]] + content[below], minlength=4).reshape(2, 2)
    theta, first, second = np.zeros(len(FEATURES) + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        model = ContentModel(theta[:-4], theta[-4:].reshape(2, 2))
        chances, joint = model.marginals(forest)
        slope = np.append((content - chances) @ forest.features, seen - joint[below].sum(axis=0)) / len(content) - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ContentModel(theta[:-4], theta[-4:].reshape(2, 2))


def content_nodes(tree: PageTree, text: str) -> np.ndarray:
    """Which nodes are content: blocks found in ``text``, and elements that hold nothing else."""
    known, count = set(text.split(BREAK)), len(tree.parents)
    held, found = np.zeros(count, int), np.zeros(count, int)
    for node in range(count - 1, -1, -1):
        block, parent = tree.texts[node], tree.parents[node]
        if block is not None:
            held[node], found[node] = 1, block in known
        if parent >= 0:
            held[parent] += held[node]
            found[parent] += found[node]
    return ((held > 0) & (held == found)).astype(np.int64)


def arrangements(tree: PageTree, content: np.ndarray) -> Iterator[PageTree]:
    """The page as it is, with the article's element unnamed, and with everything around the article moved into it.

    So the model relies neither on the name alone nor on the place alone.
    """
    yield tree
    yield PageTree(tree.parents, tree.around, [False] * len(tree.parents), tree.tags, tree.texts, tree.linked)
    articles = [node for node, named in enumerate(tree.article) if named and content[node]]
    if articles:
        into = articles[0]
        moved = [into if around and node > into and not content[node] and parent < into else parent
                 for node, (parent, around) in enumerate(zip(tree.parents, tree.around, strict=True))]
        early = [node for node in range(1, into) if tree.around[node] and not tree.around[tree.parents[node]]]
        yield with_copies(PageTree(moved, tree.around, tree.article, tree.tags, tree.texts, tree.linked), early, into)


def with_copies(tree: PageTree, roots: list[int], into: int) -> PageTree:
    """``tree`` with the subtrees at ``roots`` repeated as last children of ``into``."""
    columns = [list(c) for c in (tree.parents, tree.around, tree.article, tree.tags, tree.texts, tree.linked)]
    out, place = PageTree(*columns), {}
    for node in range(1, into):
        parent = into if node in roots else place.get(tree.parents[node])
        if parent is not None:
            place[node] = out.add(parent, tree.tags[node], tree.around[node], tree.article[node], tree.texts[node], tree.linked[node])
    return out


def sampled_pages(pages: DataFrame, rows: int = LEARNED_PAGES) -> DataFrame:
    """About ``rows`` rows to learn from, never more than twice as many."""
    return pages.sample(min(1.0, rows / max(pages.count(), 1)), 41).limit(2 * rows)


def fit_main_text(labelled: DataFrame, pages: int = LEARNED_PAGES) -> ContentModel:
    """Fit on a table of ``html`` and its main ``text`` (blocks joined by an empty line).

    A sample of about ``pages`` rows is learned from; of these, pages of more than ``LEARNED_NODES`` nodes are left out.
    Without any, every text block outside elements named as surroundings counts as content.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for page, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tree = parse_page(page)
                if len(tree.parents) <= LEARNED_NODES:
                    for shown in arrangements(tree, content_nodes(tree, text)):
                        rows.append((shown.parents, node_features(shown).ravel(), content_nodes(shown, text)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64())))], names=["parents", "features", "content"])

    known = labelled.where("html IS NOT NULL AND text IS NOT NULL AND text <> ''").select("html", "text")
    shown = sampled_pages(known, pages).mapInArrow(describe, "parents array<long>, features array<double>, content array<long>").toArrow()
    if not shown.num_rows:
        return ContentModel(np.where(np.array(FEATURES) == "in_around", -8.0, 2.0), np.zeros((2, 2)))
    parents, features, content = (column.to_pylist() for column in shown.columns)
    forest = Forest.of(parents, [np.array(f).reshape(-1, len(FEATURES)) for f in features])
    return fit_potentials(forest, np.concatenate(content).astype(np.int64))


def marked_articles(pages: DataFrame) -> DataFrame:
    """``html`` and ``text`` of the pages that mark their article themselves, with an ``article`` or ``main`` element.

    The text is what the first such element holds, less what lies in elements named as surroundings.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for page in batch.column(0).to_pylist():
                tree = parse_page(page)
                inside = np.zeros(len(tree.parents), bool)
                first = next((n for n, tag in enumerate(tree.tags) if tag in ("article", "main") and not tree.around[n]), None)
                for node in range(first or 0, len(tree.parents)):
                    inside[node] = node == first or (tree.parents[node] >= 0 and inside[tree.parents[node]] and not tree.around[node])
                texts.append(BREAK.join(t for t, i in zip(tree.texts, inside, strict=True) if i and t) if first else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["html", "text"])

    return pages.where(F.col("html").rlike("(?i)<(article|main)\\b")).select("html").mapInArrow(marked, "html string, text string")


def extract_main_text(pages: DataFrame, model: ContentModel, html_col: str = "html", name: str = "text") -> DataFrame:
    """All columns of ``pages`` and ``name``: the blocks that are content, in page order, joined by an empty line.

    Character references are decoded; white space inside a block is one space. A null or empty page, or one
    without content, gives an empty text. A column already called ``name`` is replaced.
    """
    schema = T.StructType([*(f for f in pages.schema.fields if f.name != name), T.StructField(name, T.StringType())])
    kept = [f.name for f in schema.fields[:-1]]
    place = kept.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            trees = [parse_page(page) for page in batch.column(place).to_pylist()]
            chances, _ = model.marginals(Forest.of([t.parents for t in trees], [node_features(t) for t in trees]))
            texts = [BREAK.join(text for text, chance in zip(tree.texts, mine, strict=True) if text and chance >= 0.5)
                     for tree, mine in zip(trees, np.split(chances, np.cumsum([len(t.parents) for t in trees])[:-1]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, name])

    return pages.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(extract, schema)
