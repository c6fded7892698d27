"""A Merkle tree over each group of a dataset's rows, with the proof that each row belongs to it.

Rows are appended in order to aligned blocks.  A block keeps the subtrees that still lack siblings, and
each of its rows a witness: the siblings known so far on its way up.  A subtree that completes extends
the witnesses of its open siblings.  The blocks' roots are then appended in the same way, until one is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.session import materialize

FANOUT = 3
HEIGHT = 6  # levels of a block, whose 729 nodes are the work of one call

PROOF = "array<struct<left: string, right: string>>"
PROOF_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def record_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Subtrees:
    """The open subtrees of one block, each with the witnesses of the leaves under it."""

    def __init__(self):
        self.levels: list[list[tuple[str, list]]] = []

    def append(self, digest: str) -> list:
        """Add a leaf; returns its witness, which later calls extend: ``[left, right]`` for each level."""
        witness: list = []
        self._add(0, digest, [witness])
        return witness

    def _add(self, level: int, digest: str, witnesses: list) -> None:
        if level == len(self.levels):
            self.levels.append([])
        siblings = self.levels[level]
        for _, waiting in siblings:
            for witness in waiting:
                witness[level][1] += digest
        left = "".join(d for d, _ in siblings)
        for witness in witnesses:
            witness.append([left, ""])
        siblings.append((digest, witnesses))
        if len(siblings) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        children, self.levels[level] = self.levels[level], []
        self._add(level + 1, joined_digest([d for d, _ in children]), [w for _, under in children for w in under])

    def root(self, height: int | None) -> str:
        """Complete what is open and return the one node left, at ``height`` if more blocks follow or came before."""
        level = 0
        while level != height and (height is not None or sum(map(len, self.levels)) > 1):
            if self.levels[level]:
                self._complete(level)
            level += 1
        (digest, witnesses), = next(nodes for nodes in self.levels if nodes)
        for witness in witnesses:
            witness.pop()  # the node's own level, on which it has met no sibling yet
        return digest


def _prove_block(block: pa.Table, height: int) -> pa.Table:
    """Add ``proof`` and ``root`` to the nodes of one block."""
    block = block.sort_by("place")
    subtrees = Subtrees()
    witnesses = [subtrees.append(digest) for digest in block["digest"].to_pylist()]
    root = subtrees.root(None if block["total"][0].as_py() <= FANOUT ** height else height)
    proofs = [[{"left": left, "right": right} for left, right in witness] for witness in witnesses]
    return block.append_column("proof", pa.array(proofs, PROOF_ARROW)).append_column("root", pa.array([root] * len(proofs)))


def _prove(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` (tree, place, total, digest and others) with ``root``, that of their tree, and ``proof``."""
    size = FANOUT ** height
    block = F.floor(F.col("place") / size)
    schema = T.StructType([*nodes.schema.fields, T.StructField("proof", T.DataType.fromDDL(PROOF)), T.StructField("root", T.StringType())])
    proved = materialize(nodes.groupBy("tree", block.alias("block")).applyInArrow(lambda rows: _prove_block(rows, height), schema), "subtrees")
    if (proved.agg(F.max("total")).first()[0] or 0) <= size:
        return proved
    upper = _prove(proved.where(F.col("place") % size == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("root").alias("digest")
    ), height).select("tree", F.col("place").alias("block"), F.col("proof").alias("upper"), F.col("root").alias("top"))
    return (
        proved.withColumn("block", block).join(upper, ["tree", "block"])
        .withColumns({"proof": F.concat("proof", "upper"), "root": F.col("top")}).drop("block", "upper", "top")
    )


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, rank, digest and others) with ``place``, from 0 by rank and digest, and ``total`` of their tree.

    Ranges of the order are counted and their first places summed up, so that no tree is one task's work.
    """
    order = ["tree", "rank", "digest"]
    rows = materialize(
        nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "leaves"
    ).withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("tree").orderBy("part")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"),
    )
    placed = rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop("row", "part", "rank", "shift")


def prove_rows(docs: DataFrame, leaf_column: str, tree_column: str, order_column: str, height: int = HEIGHT) -> DataFrame:
    """``docs`` with ``subroot``, ``root`` and ``proof``: how each row's leaf digest leads to the root.

    Each value of ``tree_column``, null included, has a tree of its own, whose leaves ascend by
    ``order_column``, nulls first and equal ones by digest.  Every three neighbouring nodes become one,
    the last run of a level having fewer or a single one, until one is left: the subroot.  The subroots,
    null first and then by their bytes, give the root in the same way.  ``proof`` has the digests to the left and to the right
    for each level, so that :func:`folded` gives the root again.  A repeated row is a leaf for each time.
    An empty table stays empty, and input columns that are named like the new ones are replaced.

    Only pass columns that are needed afterwards: they travel with the rows.  ``height`` sets the size of
    a block, ``3 ** height`` nodes, and doesn't change the result.
    """
    nodes = docs.drop("subroot", "root", "proof")
    leaves = nodes.select(
        F.struct(*nodes.columns).alias("kept"), F.struct(F.col(tree_column).alias("of")).alias("tree"),
        F.col(order_column).alias("rank"), F.col(leaf_column).alias("digest"),
    )
    rows = _prove(_placed(leaves), height).select("kept", "tree", F.col("root").alias("subroot"), "proof", "place")
    subroots = rows.where("place = 0").select(
        F.struct(F.lit(0).alias("of")).alias("tree"), F.col("tree").alias("rank"), F.col("subroot").alias("digest"), F.col("tree").alias("under")
    )
    tops = _prove(_placed(subroots), height).select(F.col("under").alias("tree"), "root", F.col("proof").alias("upper"))
    return rows.join(tops, "tree").select("kept.*", "subroot", "root", F.concat("proof", "upper").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")
