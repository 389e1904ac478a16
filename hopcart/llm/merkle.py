"""Manifest of a dataset as a Merkle tree, and a version of the tree for every row that changed.

A row's leaf is the SHA-256 digest of its fields.  Within a source, rows stand in order of doc_id and
three neighbours at a time become one parent, until a single subroot is left.  The subroots of all
sources, in order of source, grow into the root the same way.

The tree is persistent: nodes are never overwritten.  A changed leaf makes a new version that copies
only the leaf's ancestors and shares every other node.  Trees are cut into aligned blocks of
3 ** LEVELS leaves.  A task holds one block at a time: it builds the block's nodes and copies the
paths of changed leaves.  The roots of all blocks are the leaves of the next layer of blocks, so a
source of any size is spread over many tasks and few layers lead to its subroot.  What lies between
a block and the root is worked out once per block, and the block's versions continue along it.

A null field differs from an empty one.  Rows without source form a source of their own, before all
others, and rows without doc_id stand first.  Rows that repeat a doc_id have a leaf each, in order of
their digests.  An empty table gives an empty result.  Other columns don't count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopcart.llm.tables import materialise

WIDTH = 3  # children of a node
LEVELS = 7  # levels of the tree that one task works out at a time
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_MANIFEST = "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"

Steps = list[tuple[str, str]]  # nodes left and right of a leaf and of each of its ancestors, as text


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """The nodes above some leaves, level by level, up to a single node or for a number of levels."""

    def __init__(self, leaves: list[str], levels: int | None = None):
        self.nodes = [leaves]
        while len(self.nodes[-1]) > 1 if levels is None else len(self.nodes) <= levels:
            below = self.nodes[-1]
            self.nodes.append([digest("".join(below[i: i + WIDTH])) for i in range(0, len(below), WIDTH)])

    @property
    def root(self) -> str:
        return self.nodes[-1][0]

    def path(self, leaf: int) -> Steps:
        steps = []
        for level in self.nodes[:-1]:
            first = leaf - leaf % WIDTH
            steps.append(("".join(level[first:leaf]), "".join(level[leaf + 1: first + WIDTH])))
            leaf //= WIDTH
        return steps


def copy_path(leaf: str, steps: Steps) -> str:
    """The root of the version in which ``leaf`` is new: its ancestors are copied, all other nodes shared."""
    for left, right in steps:
        leaf = digest(left + leaf + right)
    return leaf


def _as_text(steps: Steps) -> str:
    return "".join(f"{left}.{right}/" for left, right in steps)


def _as_steps(path: str) -> Steps:
    return [tuple(step.split(".")) for step in path.split("/")[:-1]]


def _block_size(levels: int) -> int:
    return WIDTH ** levels


def _by_block(nodes: DataFrame, levels: int, above: DataFrame | None = None) -> DataFrame:
    """Rows of each block together and in order; with ``above``, the block's own row of it comes first."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / _block_size(levels)))
    if above is not None:
        nodes = nodes.unionByName(above.withColumnRenamed("position", "block"), allowMissingColumns=True)
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after another, wherever batches end."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, key=itemgetter("tree", "block")):
        yield list(block)


def _batches(rows: Iterable[dict], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held)


def _grow(rows: list[dict], levels: int) -> Tree:
    """The nodes of a block: all that a small tree has, else as many levels as every block has."""
    return Tree([r["digest"] for r in rows], None if rows[0]["total"] <= _block_size(levels) else levels)


def _layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Leaves (tree, position, total, digest) and the block roots above them, up to one root per tree."""

    def roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches({"tree": rows[0]["tree"], "position": rows[0]["block"],
                             "total": -(-rows[0]["total"] // _block_size(levels)), "digest": _grow(rows, levels).root}
                            for rows in _blocks(batches))

    layers = [leaves]
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while largest > 1 or len(layers) == 1:
        nodes = layers[-1].select("tree", "position", "total", "digest")
        layers.append(materialise(_by_block(nodes, levels).mapInArrow(
            roots, "tree string, position bigint, total bigint, digest string"), "merkle-nodes"))
        largest = -(-largest // _block_size(levels))
    return layers


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The path to the root of every node of a layer, from the paths of its blocks."""

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for head, *block in _blocks(batches):
                tree = _grow(block, levels)
                for i, node in enumerate(block):
                    yield {"tree": node["tree"], "position": node["position"], "subroot": head["subroot"],
                           "path": _as_text(tree.path(i)) + head["path"]}

        yield from _batches(rows())

    return materialise(_by_block(nodes.select("tree", "position", "total", "digest"), levels, above).mapInArrow(
        extend, "tree string, position bigint, subroot string, path string"), "merkle-paths")


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their position in their tree and the number of leaves it has."""
    placed = materialise(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    tree = Window.partitionBy("tree")
    spans = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("total"),
        (F.col("first") - F.sum("n").over(tree.orderBy("part")) + F.col("n")).alias("shift"))
    return placed.join(spans, ["tree", "part"]).withColumn("position", F.col("row") - F.col("shift")).drop(
        "part", "row", "shift")


def _versions(levels: int):
    """Every leaf's proof, and the root of the version that has the received leaf in its place."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for head, *block in _blocks(batches):
                tree, above = _grow(block, levels), _as_steps(head["path"])
                shared = "".join(left + right for left, right in above)
                for i, row in enumerate(block):
                    own = tree.path(i)
                    yield {"doc_id": row["doc_id"], "leaf": row["digest"], "subroot": head["subroot"],
                           "proof_sha256": digest("".join(left + right for left, right in own) + shared),
                           "folded_root": copy_path(copy_path(row["received"] or row["digest"], own), above)}

        yield from _batches(rows())

    return describe


def leaf(fields: dict[str, Column]) -> Column:
    """The digest of a row: each field's length in bytes and value, or a dash for null."""
    values = [fields[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def verify_rows(documents: DataFrame, received: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """Check received rows against the manifest of ``documents``.

    ``received`` names the fields that may have arrived changed, with their values as columns over
    ``documents``.  Returns per row doc_id, its leaf, subroot and the root; proof_sha256, the digest
    of all nodes that its proof needs, lowest first; folded_root, the root that the received row leads
    to; and whether that is the true root.
    """
    fields = {name: documents[name] for name in FIELDS}
    original, arrived = leaf(fields), leaf(fields | (received or {}))
    # a mark before the name keeps an empty source apart from a missing one, which comes first
    leaves = _numbered(documents.select(
        F.coalesce(F.concat(F.lit("="), fields["source"].cast("string")), F.lit("")).alias("tree"),
        fields["doc_id"].cast("bigint").alias("doc_id"), original.alias("digest"),
        F.nullif(arrived, original).alias("received")), "doc_id", "digest")
    layers = _layers(leaves, levels)

    subroots = _numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    upper = _layers(subroots, levels)
    root = upper[-1].first()
    if root is None:
        return documents.sparkSession.createDataFrame([], _MANIFEST).select(
            "doc_id", "leaf", "subroot", F.lit("").alias("root"), "proof_sha256", "folded_root", F.lit(True).alias("verified"))
    above = upper[-1].select("tree", "position", F.lit("").alias("subroot"), F.lit("").alias("path"))
    for nodes in reversed(upper[:-1]):
        above = _paths(nodes, above, levels)

    above = subroots.join(above.select("position", "path"), "position").select(
        F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("position"), F.col("digest").alias("subroot"), "path")
    for nodes in reversed(layers[1:-1]):
        above = _paths(nodes, above, levels)
    return _by_block(leaves, levels, above).mapInArrow(_versions(levels), _MANIFEST).select(
        "doc_id", "leaf", "subroot", F.lit(root["digest"]).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root["digest"]).alias("verified"))
