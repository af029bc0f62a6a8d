"""The prefix trie of conversations that are stored as edits of one another.

A conversation may start with the first turns of another one, its base. The
fingerprint of a run of turns is a product: runs are joined by combining their
products, and a run's product follows from those of the two prefixes around it.
So every prefix of a rebuilt conversation gets its fingerprint from its base's
head and its own turns, and no rebuilt text is ever put together.

Equal fingerprints are one node of the trie. Each row keeps a second digest of
its last turn and its parent's fingerprint; a node in which these differ would
be a collision, and all fingerprints are then made again with another factor.

Sums over a subtree need no walk through the tree. A node belongs to its
smallest conversation, so each conversation owns an unbroken run of nodes down
to its end, and a subtree is what its members own, less what its own
conversation owns further up.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import written

MODULUS = (1 << 127) - 1
FACTORS = (0x5A827999_6ED9EBA1_8F1BBCDC_CA62C1D5, 0x3C6EF372_A54FF53A_510E527F_9B05688C)
NOTHING = bytes(16)  # the product of no turns: the root
DEPTHS = 4096  # nodes of one conversation that one window orders
IDS_A_ROW = 4096


@lru_cache(maxsize=1 << 16)
def power(factor: int, turns: int) -> int:
    return pow(factor, turns, MODULUS)


def packed(products: list[int]) -> pa.Array:
    return pa.array([p.to_bytes(16, "little") for p in products], pa.binary())


def unpacked(column: pa.Array) -> list[int]:
    return [int.from_bytes(p or NOTHING, "little") for p in column.to_pylist()]


def turn_products(turns: DataFrame, factor: int) -> DataFrame:
    """Every turn with its place in its conversation and the products before and after it.

    Turns are dealt by ranges, so a conversation may lie in many tasks; what it has in earlier ones is carried on.
    """
    ordered = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"),
                                  256)).alias("digest"), F.octet_length("text").cast("long").alias("bytes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, current, place, product = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            places, before, after, checks = [], [], [], []
            for conv, digest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if conv != current:
                    current, place, product = conv, 0, 0
                before.append(product)
                product = (product * factor + int.from_bytes(digest[:15], "little") + 1) % MODULUS
                place += 1
                after.append(product)
                places.append(place)
                checks.append(int.from_bytes(digest[16:24], "little", signed=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64()), packed(before),
                 packed(after), pa.array(checks, pa.int64()), batch.column(2)],
                names=["conv_id", "part", "place", "before", "after", "turn", "bytes"])

    placed = written(ordered.mapInArrow(
        chain, "conv_id long, part int, place long, before binary, after binary, turn long, bytes long"), "turns")
    # Only the first and the last conversation of a task can reach into another one.
    borders = placed.groupBy("part").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).collect()
    tasks = Counter(conv for row in borders for conv in {row["low"], row["high"]})
    split = [conv for conv, count in tasks.items() if count > 1]
    if not split:
        return placed
    carried, current, place, product = {}, None, 0, 0
    for row in placed.where(F.col("conv_id").isin(split)).groupBy("conv_id", "part").agg(
            F.max("place").alias("place"), F.max_by("after", "place").alias("after")).orderBy("conv_id", "part").collect():
        if row["conv_id"] != current:
            current, place, product = row["conv_id"], 0, 0
        carried[row["conv_id"], row["part"]] = place, product
        product = (product * power(factor, row["place"]) + int.from_bytes(row["after"], "little")) % MODULUS
        place += row["place"]

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            places, before, after = batch.column(2).to_pylist(), unpacked(batch.column(3)), unpacked(batch.column(4))
            for row, key in enumerate(keys):
                earlier, head = carried.get(key, (0, 0))
                if earlier:
                    before[row] = (head * power(factor, places[row] - 1) + before[row]) % MODULUS
                    after[row] = (head * power(factor, places[row]) + after[row]) % MODULUS
                    places[row] += earlier
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(places, pa.int64()), packed(before), packed(after),
                                              *batch.columns[5:]], names=batch.schema.names)

    return written(placed.mapInArrow(carry, placed.schema), "carried_turns")


def rebuilt_conversations(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """How each conversation is put together: ``kept`` turns of ``base_id``, then its own after the first ``head``.

    ``base_end`` and ``own_cut`` are the products up to these two places.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("length"))
    bases = lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length"))
    plan = lengths.join(heads.dropDuplicates(["conv_id"]), "conv_id", "left").withColumn(
        "head", F.coalesce(F.greatest("head", F.lit(0)), F.lit(0)).cast("long")).join(bases, "base_id", "left").withColumn(
        "kept", F.least("head", F.coalesce("base_length", F.lit(0))))
    base_ends = turns.select(F.col("conv_id").alias("base_id"), F.col("place").alias("kept"), F.col("after").alias("base_end"))
    own_cuts = turns.select("conv_id", F.col("place").alias("head"), F.col("after").alias("own_cut"))
    return plan.join(base_ends, ["base_id", "kept"], "left").join(own_cuts, ["conv_id", "head"], "left").select(
        "conv_id", "base_id", "head", "kept", "base_end", "own_cut",
        (F.col("kept") + F.greatest(F.col("length") - F.col("head"), F.lit(0))).alias("turns"))


def rebuilt_prefixes(turns: DataFrame, plan: DataFrame, factor: int) -> DataFrame:
    """One row for each turn of each rebuilt conversation: ``node`` and ``parent`` fingerprints, ``depth``, ``last``."""
    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [place - head for place, head in zip(batch.column(6).to_pylist(), batch.column(7).to_pylist(), strict=True)]
            before, after, ends, cuts = (unpacked(batch.column(i)) for i in (1, 2, 8, 9))
            for row, (count, end, cut) in enumerate(zip(own, ends, cuts, strict=True)):
                if end != cut:  # the head of the base takes the place of the conversation's own
                    before[row] = (before[row] + (end - cut) * power(factor, count - 1)) % MODULUS
                    after[row] = (after[row] + (end - cut) * power(factor, count)) % MODULUS
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(before), packed(after), *batch.columns[3:6], batch.column(10)],
                                             names=["conv_id", "parent", "node", "depth", "turn", "bytes", "last"])

    of_base = turns.withColumnRenamed("conv_id", "base_id").join(plan, "base_id").where("place <= kept").select(
        "conv_id", F.col("before").alias("parent"), F.col("after").alias("node"), F.col("place").alias("depth"), "turn", "bytes",
        (F.col("place") == F.col("turns")).alias("last"))
    depth = F.col("place") - F.col("head") + F.col("kept")
    own = turns.join(plan, "conv_id").where("place > head").select(
        "conv_id", "before", "after", depth.alias("depth"), "turn", "bytes", "place", "head", "base_end", "own_cut",
        (depth == F.col("turns")).alias("last")).mapInArrow(shift, of_base.schema)
    return of_base.unionByName(own)


def listed_digests(members: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id``s in ascending order, joined by commas.

    The ids are joined where ranges of them lie; the task that digests a node reads few long rows, one at a time.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: bytes, ids: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()),
                                               pa.array([",".join(map(str, ids))])], names=["node", "first", "ids"])
        current, ids, ready = None, [], []
        for batch in batches:
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if ids and (node != current or len(ids) == IDS_A_ROW):
                    ready.append(row(current, ids))
                    ids = []
                current = node
                ids.append(conv)
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches() if ready else ()
            ready = []
        if ids:
            yield row(current, ids)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, names = None, None, ["node", "ends_sha256"]
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if node == current:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))],
                                             names=names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=names)

    runs = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        joined, "node binary, first long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digested, "node binary, ends_sha256 string")


def owned_above(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``above``: what ``saved`` sums to over the same conversation's nodes of smaller depth."""
    blocks = nodes.withColumn("block", F.floor(F.col("depth") / DEPTHS))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("conv_id", "block").agg(F.sum("saved").alias("sum")).withColumn(
        "earlier", F.sum("sum").over(before)).where("earlier > 0").drop("sum")
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("within", F.coalesce(F.sum("saved").over(within), F.lit(0))).join(
        earlier, ["conv_id", "block"], "left").withColumn(
        "above", F.col("within") + F.coalesce("earlier", F.lit(0))).drop("within", "earlier", "block")


def prefix_trie(conversations: DataFrame, heads: DataFrame, factors: tuple[int, ...] = FACTORS) -> DataFrame:
    """One row per distinct prefix (node) of the rebuilt conversations, the textless root included.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, other columns are ignored. Turns go by
    ``turn`` (null first), then role and text; a null role or text counts as empty. ``heads`` (``conv_id``,
    ``base_id``, ``head``) says that a conversation starts with the first ``head`` turns of ``base_id`` (all if it
    has fewer, none if it does not exist) and goes on with its own turns after its first ``head``; those not
    listed stay as they are. Rows without a ``conv_id`` belong to no conversation. No conversation, no root.

    ``conv_id``: the smallest conversation that starts with the prefix; with ``depth`` it names the prefix's last
    turn. ``parent_conv_id``: that of the prefix one turn shorter. ``n_convs``: conversations that start with it.
    ``n_children``, and over its subtree ``n_leaves`` and ``saved_tokens``: UTF-8 bytes of turn texts that storing
    each node once saves. ``ends_sha256``: digest of the conversations that end here.
    """
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")}
    source = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text.values())
    for factor in factors:
        turns = turn_products(source, factor)
        plan = written(rebuilt_conversations(turns, heads.select("conv_id", "base_id", "head")), "plan")
        members = written(rebuilt_prefixes(turns, plan, factor), "prefixes")
        nodes = written(members.groupBy("node", "parent", "depth", "turn", "bytes").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "nodes")
        if nodes.groupBy("node").count().where("count > 1").isEmpty():
            return described_nodes(nodes, members, plan)
    raise RuntimeError("prefixes share a fingerprint under every factor")


def described_nodes(nodes: DataFrame, members: DataFrame, plan: DataFrame) -> DataFrame:
    """The trie's rows from its ``nodes``, the prefixes under them and how the conversations are put together."""
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).join(children, "node", "left").na.fill(0, ["n_children"])
    owners = written(own.groupBy("conv_id").agg(
        F.sum("saved").alias("owned"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")), "owners")
    below = members.select("conv_id", "node").join(owners, "conv_id").groupBy("node").agg(
        F.sum("owned").alias("owned"), F.sum("leaves").alias("n_leaves"))

    top = plan.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    first = top["conv_id"]
    root = owners.agg(F.coalesce(F.sum("owned"), F.lit(0)).alias("saved_tokens"),
                      F.greatest(F.coalesce(F.sum("leaves"), F.lit(0)), F.lit(1)).alias("n_leaves")).select(
        F.lit(NOTHING).alias("node"), F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(top["n_convs"]).cast("long").alias("n_convs"),
        F.lit(nodes.where("depth = 1").count()).cast("long").alias("n_children"), "n_leaves", "saved_tokens").where(
        F.lit(first is not None))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    deeper = owned_above(own).join(below, "node")
    named = deeper.where("depth > 1").join(parents, "parent").unionByName(
        deeper.where("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long"))).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("owned") - F.col("above")).alias("saved_tokens"))
    ends = listed_digests(members.where("last").select("node", "conv_id").unionByName(
        plan.where("turns = 0").select(F.lit(NOTHING).alias("node"), "conv_id")))
    return named.unionByName(root).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
