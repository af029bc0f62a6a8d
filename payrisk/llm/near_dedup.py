"""Near-duplicate documents by a chosen-path similarity join.

Several random trees branch the documents by minwise tokens: at each node a
document goes to the child named by the smallest of its shingles under the
node's hash function, and in many nodes also to children of further functions.
Similar documents mostly choose the same path. A node small enough is compared
exhaustively on sketches of the sets, and what looks similar is confirmed on the
full sets.

Documents with equal sets are one class throughout. Links are looked for twice:
first each document's best partner per node, which ties dense groups together
with few links; then every pair of a node whose documents are still in
different components. A large node that is nearly one component branches no
further. So a large group of near copies costs no more than its size, and no
link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import written
from payrisk.llm.shingles import shingle_signatures
from payrisk.operators.components import connected_components

TREES = 8
LEVELS = 8
FUNCTIONS = 16  # hash functions of each level, used on no other
# Mean children of a document in a large node, from the first level on. They keep 99.5 % of the pairs with
# similarity 0.8 together in some node however deep the trees get; more similar pairs are lost less often.
CHILDREN = (1.25, 2.0, 2.0, 1.25, 1.25, 1.25, 1.25)
NODE_ROWS = 512
SKETCH_MINIMA = 64
SKETCH_SLACK = 0.17  # a sketch of 64 minima underrates a pair at 0.8 by more once in about 1200 pairs


def tree_leaves(classes: DataFrame, link: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame | None]:
    """``node``, ``doc_id`` and ``size`` of every node where a tree ends with more than one document.

    A large node also ends when all but ``NODE_ROWS`` of its documents are one component: a pair inside a component
    needs no further look. ``link`` finds the components (``doc_id``, ``component``) from the large nodes of the first
    level; they are returned too, or None if there is no large node. Nodes that are large on the last level hold
    documents that are alike throughout.
    """
    def children(level: int) -> Column:
        whole, part = divmod(CHILDREN[level - 1], 1)
        count = F.lit(int(whole)) + (F.pmod("node", F.lit(100)) < round(100 * part)).cast("int")
        first = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(FUNCTIONS)).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(
            "node", (first + i) % FUNCTIONS, F.get("minima", (first + i) % FUNCTIONS)))

    rows = classes.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.xxhash64(tree, F.get("lowest", tree)))).alias("node"))
    found, components = None, None
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        placed = written(rows.join(sizes, "node"), f"level{level}")
        large = placed.where(F.col("size") > NODE_ROWS)
        done = level == LEVELS or large.isEmpty()
        if not done:
            if components is None:
                components = link(large)
            outside = with_components(large, components).groupBy("node", "size", "component").agg(
                F.count(F.lit(1)).alias("documents")).groupBy("node").agg(
                (F.max("size") - F.max("documents")).alias("others"))
            mixed = written(large.join(outside.where(F.col("others") > NODE_ROWS), "node", "left_semi"), f"mixed{level}")
            placed = placed.join(mixed.select("node").distinct(), "node", "left_anti")
            done = mixed.isEmpty()
        ended = placed.select("node", "doc_id", "size")
        found = ended if found is None else found.unionByName(ended)
        if done:
            break
        minima = classes.select("doc_id", F.slice("lowest", level * FUNCTIONS + 1, FUNCTIONS).alias("minima"))
        rows = mixed.select("doc_id", "node").join(minima, "doc_id").select("doc_id", F.explode(children(level)).alias("node"))
    return found, components


def with_components(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """``members`` and the ``component`` of each document, itself if it has no link."""
    if components is None:
        return members.withColumn("component", F.col("doc_id"))
    return members.join(components.withColumnRenamed("component", "root"), "doc_id", "left").withColumn(
        "component", F.coalesce("root", "doc_id")).drop("root")


def look_alikes(table: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row pairs of one node whose components differ and whose sketches look similar, and how many minima agree.

    ``table`` is sorted by node: ``node``, ``doc_id``, ``component``, ``n_shingles``, ``sketch``. Pairs come by
    growing distance between their rows, so no more than one distance is held at a time.
    """
    nodes, groups, sizes = (table.column(name).to_numpy() for name in ("node", "component", "n_shingles"))
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
    at, step = np.arange(len(nodes) - 1), 1
    while len(at := at[at + step < len(nodes)]):
        at = at[nodes[at] == nodes[at + step]]  # rows whose node reaches this far
        low, high = np.minimum(sizes[at], sizes[at + step]), np.maximum(sizes[at], sizes[at + step])
        apart = at[(low >= threshold * high) & (groups[at] != groups[at + step])]
        for some in np.array_split(apart, len(apart) // 100_000 + 1):
            same = (sketches[some] == sketches[some + step]).sum(axis=1)
            near = same >= (threshold - SKETCH_SLACK) * sketches.shape[1]
            yield some[near], some[near] + step, same[near]
        step += 1


def by_node(members: DataFrame, visit: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``visit`` to tables of whole nodes, sorted by node and document."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:  # the last node of a batch may go on in the next
            if not batch.num_rows:
                continue
            nodes = batch.column(0).to_numpy()
            begin = int(np.searchsorted(nodes, nodes[-1]))
            if begin:
                yield visit(pa.Table.from_batches([*kept, batch.slice(0, begin)]))
                kept = []
            elif kept and kept[-1].column(0)[-1].as_py() != nodes[0]:
                yield visit(pa.Table.from_batches(kept))
                kept = []
            kept.append(batch.slice(begin))
        if kept:
            yield visit(pa.Table.from_batches(kept))

    return members.select("node", *[c for c in members.columns if c != "node"]).repartition(
        "node").sortWithinPartitions("node", "doc_id").mapInArrow(whole, schema)


def best_partners(members: DataFrame, threshold: float) -> DataFrame:
    """For each document of a node one look-alike: the first that is nearly equal, else the most similar."""
    def visit(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("doc_id").to_numpy()
        best, partner = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        for left, right, same in look_alikes(table, threshold):
            grade = np.minimum(same, int(0.9 * SKETCH_MINIMA))
            better = grade >= best[right]
            best[right[better]], partner[right[better]] = grade[better], left[better]
        linked = np.flatnonzero(partner >= 0)
        return pa.RecordBatch.from_arrays([pa.array(ids[partner[linked]]), pa.array(ids[linked])], ["a", "b"])

    return by_node(members, visit, "a long, b long")


def with_look_alikes(members: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``doc_id``, ``component`` of the documents that look similar to one of another component."""
    def visit(table: pa.Table) -> pa.RecordBatch:
        found = np.zeros(table.num_rows, bool)
        for left, right, _ in look_alikes(table, threshold):
            found[left] = found[right] = True
        names = ["node", "doc_id", "component"]
        return pa.RecordBatch.from_arrays([pa.array(table.column(name).to_numpy()[found]) for name in names], names)

    return by_node(members, visit, "node long, doc_id long, component long")


def linked_components(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of components that a confirmed link joins; ``members`` also have their full ``shingles``."""
    percent = round(100 * threshold)

    def visit(table: pa.Table) -> pa.RecordBatch:
        groups, sizes = table.column("component").to_numpy(), table.column("n_shingles").to_numpy()
        sets = [np.frombuffer(x, "<u4") for x in table.column("shingles").to_pylist()]
        links: set[tuple[int, int]] = set()
        for left, right, _ in look_alikes(table, threshold):
            for i, j in zip(left.tolist(), right.tolist(), strict=True):
                pair = (int(groups[i]), int(groups[j]))
                if pair not in links and similar(sets[i], sets[j], int(sizes[i] + sizes[j]), percent):
                    links.add(pair)
        return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    return by_node(members, visit, "a long, b long")


def similar(a: np.ndarray, b: np.ndarray, sizes: int, percent: int) -> bool:
    """Whether two ascending sets share at least ``percent`` of their union; ``sizes`` is the sum of their sizes."""
    merged = np.concatenate((a, b))
    merged.sort(kind="stable")
    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * both >= percent * (sizes - both)


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The distinct ``pairs`` whose full shingle sets are similar: intersection >= threshold * union."""
    percent = round(100 * threshold)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            linked = pa.array([similar(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), total, percent) for x, y, total in zip(
                batch.column(4).to_pylist(), batch.column(5).to_pylist(), sizes, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(linked), batch.column(1).filter(linked)], ["a", "b"])

    distinct = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("na"), F.col("shingles").alias("sa"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("nb"), F.col("shingles").alias("sb"))
    return distinct.join(first, "a").join(second, "b").select("a", "b", "na", "nb", "sa", "sb").mapInArrow(
        check, "a long, b long")


def in_blocks(members: DataFrame) -> DataFrame:
    """Members of large nodes dealt into blocks of about ``NODE_ROWS``, each a node of its own."""
    blocks = F.ceil(F.col("size") / NODE_ROWS)
    return members.withColumn("node", F.when(blocks > 1, F.xxhash64(
        "node", F.pmod(F.xxhash64("doc_id", "node"), blocks))).otherwise(F.col("node")))


def still_apart(members: DataFrame) -> DataFrame:
    """Nodes with several components, laid out so that every pair across components meets in one block.

    Documents outside a node's largest component are set against all of its documents, block by block.
    """
    nodes = members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("documents")).groupBy("node").agg(
        F.max(F.struct("documents", "component")).alias("largest"), F.count(F.lit(1)).alias("components")).where(
        "components > 1").select("node", F.col("largest.component").alias("largest"))
    rows = members.join(nodes, "node").withColumn("outside", F.col("component") != F.col("largest"))
    outside = rows.where("outside").groupBy("node").agg(F.count(F.lit(1)).alias("others"))
    rows = rows.join(outside, "node").withColumn("across", F.ceil(F.col("size") / NODE_ROWS)).withColumn(
        "down", F.when(F.col("size") <= NODE_ROWS, F.lit(1)).otherwise(F.ceil(F.col("others") / NODE_ROWS)))
    own = F.xxhash64("doc_id", "node")
    cell = F.explode(F.concat(
        F.transform(F.sequence(F.lit(0), F.col("down") - 1),
                    lambda row: F.xxhash64("node", row, F.pmod(own, F.col("across")))),
        F.when(F.col("outside") & (F.col("across") > 1), F.transform(
            F.sequence(F.lit(0), F.col("across") - 1),
            lambda column: F.xxhash64("node", F.pmod(own, F.col("down")), column))).otherwise(F.array())))
    return rows.select("doc_id", "component", "n_shingles", "sketch", cell.alias("node"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``threshold``; ``component_id`` is the smallest id reachable over links, and the
    document of that id is kept. Texts without a word are linked with nothing; texts with fewer words than a
    shingle count as one shingle. Ids are integers; rows that share an id are one document if any of their
    texts are linked, and a row without an id stays by itself. An empty table gives no rows.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(shingle_signatures(source, shingle_words, LEVELS * FUNCTIONS).withColumn(
        "sketch", F.substring("sketch", 1, SKETCH_MINIMA)), "signatures")
    firsts = written(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("first_id")), "classes")
    classes = signed.join(firsts.select("class", F.col("first_id").alias("doc_id")), ["class", "doc_id"]).dropDuplicates(
        ["doc_id"])
    narrow = written(classes.select("doc_id", "n_shingles", "sketch", "lowest"), "narrow")
    sketches = narrow.select("doc_id", "n_shingles", "sketch")
    sets = signed.select("doc_id", "n_shingles", "shingles")

    def link(members: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """``known`` components, grown by each document's best partner among ``members``."""
        seen = in_blocks(with_components(members, known)).drop("size")
        links = confirmed(best_partners(seen, threshold), sets, threshold)
        if known is not None:
            links = links.unionByName(known.select(F.col("doc_id").alias("a"), F.col("component").alias("b")))
        return connected_components(links).withColumnsRenamed({"node": "doc_id", "root": "component"})

    leaves, first = tree_leaves(narrow, lambda large: link(large.join(sketches, "doc_id")))
    members = written(leaves.join(sketches, "doc_id"), "members")
    tied = link(members, first)
    grouped = with_components(members, tied)
    near = with_look_alikes(still_apart(grouped), threshold)
    rest = written(linked_components(near.join(signed.select("doc_id", "n_shingles", "sketch", "shingles"), "doc_id"),
                                     threshold), "other_links")
    roots = connected_components(rest.unionByName(tied.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))))
    named = firsts.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "class", F.coalesce("root", "first_id").alias("component"))
    return signed.select("doc_id", "n_shingles", "class").join(named, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, columns unchanged: one document of each group, and rows without an id."""
    kept = near_duplicates(docs, shingle_words, threshold, id_col, text_col).where("kept AND doc_id IS NOT NULL")
    kept = kept.select(F.col("doc_id").alias(id_col)).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull())).select(*[F.col(f"`{c}`") for c in docs.columns])
