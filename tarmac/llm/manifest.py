"""Merkle manifest of a dataset: a digest for every document, source and the whole table.

Each document is a leaf. Per source the leaves, in the order of their ids, form a tree in
which up to 16 neighbours share a parent; the sources' roots form one more such tree. With
its proof, the digests next to its way up, a document can be checked against the root alone.

The trees are computed by time-forward processing. Nodes are labelled so that a parent comes
after its children; a queue ordered by label carries each digest to its parent, and the node
that is next in line takes what has arrived for it. Afterwards the sweep runs backwards and
the queue carries each node's proof down to its children. A tree is cut into blocks of three
levels. Inside a block the queue is in memory and bounded; between blocks it is a table that
Spark sorts by block, so a tree of any size takes one shuffle for every three levels.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import new_work_dir

WIDTH = 16
LEVELS = 3
BLOCK = WIDTH ** LEVELS


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(text: Column) -> Column:
    """SHA-256 of a document's columns, each with its length in bytes; a null is a dash."""
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    marked = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return F.sha2(F.concat(*(F.coalesce(m, F.lit("-")) for m in marked)), 256)


class Block:
    """The nodes of one block, labelled level by level from its leaves to its root."""

    def __init__(self, leaves: list[str], size: int):
        """``size`` is the number of nodes on the leaves' level of the whole tree."""
        first, count = [0], len(leaves)
        for _ in range(LEVELS):
            if size == 1:
                break
            size, count, first = -(-size // WIDTH), -(-count // WIDTH), [*first, first[-1] + count]
        self.first, self.digests = first, [*leaves]
        self.parent = [up + k // WIDTH for low, up in zip(first, first[1:]) for k in range(up - low)]
        queue = list(zip(self.parent, range(len(leaves)), leaves))  # sorted, so it is a heap
        for label in range(len(leaves), first[-1] + 1):
            children = []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[2])
            self.digests.append(digest(children))
            if label < len(self.parent):
                heapq.heappush(queue, (self.parent[label], label, self.digests[label]))

    def proofs(self, above: list[str]) -> Iterator[tuple[int, list[str]]]:
        """Each leaf with the digests left and right of its way up, two texts a level; ``above`` is the block root's."""
        members: dict[int, list[int]] = {}
        for label, parent in enumerate(self.parent):
            members.setdefault(parent, []).append(label)
        queue = [(-self.first[-1], above)]
        while queue:
            label, proof = heapq.heappop(queue)
            if -label not in members:
                yield -label, proof
                continue
            children = members[-label]
            digests = [self.digests[child] for child in children]
            for place, child in enumerate(children):
                heapq.heappush(queue, (-child, ["".join(digests[:place]), "".join(digests[place + 1:]), *proof]))


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    sides = iter(proof)
    while pair := tuple(islice(sides, 2)):
        leaf = digest([pair[0], leaf, pair[1]])
    return leaf


def numbered(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with each one's ``place`` in its tree by ``order``, and the tree's ``size``.

    Rows are sorted by ranges, so a large tree spreads over many tasks; each task's rows are
    counted by tree, and only these counts are summed up.
    """
    spark = nodes.sparkSession
    (nodes.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order)
     .withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    held = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("place").alias("least"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("tree", "task", F.sum("n").over(tree).alias("size"),
                       (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("least")).alias("shift"))
    return (rows.join(held, ["tree", "task"]).withColumn("place", F.col("place") + F.col("shift"))
            .withColumn("block", F.floor(F.col("place") / BLOCK)).drop("task", "shift"))


def _block_of(rows: pa.Table) -> tuple[pa.Table, Block]:
    rows = rows.sort_by("place")
    return rows, Block(rows["digest"].to_pylist(), rows["size"][0].as_py())


def _block_root(rows: pa.Table) -> pa.Table:
    rows, block = _block_of(rows)
    size = max(1, -(-rows["size"][0].as_py() // BLOCK))
    return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "digest": [block.digests[-1]], "size": [size]})


def rise(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes at the foot of each row of blocks, from the leaves to the trees' roots."""
    spark, rows = nodes.sparkSession, [nodes]
    while not rows[-1].where("size > 1").isEmpty():
        above = (rows[-1].select("tree", "block", "place", "digest", "size").groupBy("tree", "block")
                 .applyInArrow(_block_root, "tree string, place long, digest string, size long"))
        above.write.parquet(f"{folder}/{len(rows)}")
        rows.append(spark.read.parquet(f"{folder}/{len(rows)}").withColumn("block", F.floor(F.col("place") / BLOCK)))
    return rows


def _hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's proof, from that of the node above its block."""
    nodes, block = _block_of(nodes)
    found = dict(block.proofs(above["proof"][0].as_py()))
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "digest": nodes["digest"],
                     "proof": pa.array([found[k] for k in range(nodes.num_rows)], pa.list_(pa.string()))})


def _check_leaves(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's manifest row; ``above`` holds the block root's proof and the digests of both roots."""
    nodes, block = _block_of(nodes)
    found = dict(block.proofs(above["proof"][0].as_py()))
    root, subroot = above["root"][0].as_py(), above["subroot"][0].as_py()
    proofs = [found[k] for k in range(nodes.num_rows)]
    shown = [altered or own for altered, own in zip(nodes["altered"].to_pylist(), nodes["digest"].to_pylist())]
    folded = [fold(leaf, proof) for leaf, proof in zip(shown, proofs)]
    same = lambda value: pa.array([value] * nodes.num_rows, pa.string())
    return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": same(subroot), "root": same(root),
                     "proof_sha256": [digest(proof) for proof in proofs], "folded_root": folded,
                     "verified": [f == root for f in folded]})


def dataset_manifest(docs: DataFrame, presented: str = "text") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every document.

    ``subroot`` is the digest of the document's source, ``root`` that of the table. Each
    document is checked with the text in the column ``presented``: ``folded_root`` is what
    this text and the document's proof lead to, and equals ``root`` only if the text is the
    recorded one. A null source is a source of its own and comes first. Rows that share an id
    are ordered by their digests; rows with a null id come first.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "manifest")
    leaves = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf_digest(F.col("text")).alias("digest"),
        F.when(~F.col(presented).eqNullSafe(F.col("text")), leaf_digest(F.col(presented))).alias("altered"))
    documents = rise(numbered(leaves, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/documents")
    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = rise(numbered(subroots, ["source"], f"{folder}/subroots"), f"{folder}/sources")

    def descend(rows: list[DataFrame], above: DataFrame) -> DataFrame:
        """Proofs of the lowest of these rows of nodes, from those of the trees' roots."""
        for nodes in reversed(rows):
            above = (nodes.select("tree", "block", "place", "digest", "size").groupBy("tree", "block")
                     .cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block"))
                     .applyInArrow(_hand_down, "tree string, place long, digest string, proof array<string>"))
        return above

    top = sources[-1].select("tree", "place", "digest", F.array().cast("array<string>").alias("proof"))
    root = (sources[-1].first() or {"digest": None})["digest"]
    tops = descend(sources[:-1], top).join(sources[0].select("tree", "place", "source"), ["tree", "place"])
    tops = tops.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    blocks = (descend(documents[1:-1], tops.drop("subroot")).join(tops.select("tree", "subroot"), "tree")
              .select("tree", F.col("place").alias("block"), "proof", "subroot", F.lit(root).alias("root")))
    return (documents[0].groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInArrow(_check_leaves, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                         "folded_root string, verified boolean"))

