"""A Merkle manifest of a dataset: one root that fixes every record, and a witness with which each proves itself.

Records of a group stand in order, and every eight neighbours become one node by hashing their digests together,
level by level, until one is left. The nodes of all groups then become the root in the same way. Leaves are appended
one by one: each open subtree carries the partial witnesses of its leaves, and whenever a run of siblings is complete,
it extends them all. Blocks of 4,096 leaves are appended in parallel, and the roots of blocks are appended like leaves.
Digests are lower-case hex, and are hashed as such.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.llm.storage import stored

#: Nodes that are hashed together.
ARITY = 8
#: Levels that one task builds over a block of leaves.
LEVELS = 4
BLOCK = ARITY**LEVELS

WITNESS = "array<struct<left:string,right:string>>"


class OpenTree:
    """A growing tree whose leaves hold witnesses up to the last complete run above them.

    ``left[k]`` and ``right[k]`` list, for each leaf in order, the digests that stand left and right of its node in
    the run of level ``k``.
    """

    def __init__(self):
        self._open: list[list[tuple[str, int]]] = [[]]
        self.left: list[list[str]] = []
        self.right: list[list[str]] = []

    def append(self, digest: str) -> None:
        self._add(0, digest, 1)

    def _add(self, level: int, digest: str, leaves: int) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, leaves))
        if len(self._open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash a run together, and extend the witnesses of all leaves below it."""
        run, self._open[level] = self._open[level], []
        if level == len(self.left):
            self.left.append([])
            self.right.append([])
        digests = "".join(digest for digest, _ in run)
        at = 0
        for digest, leaves in run:
            self.left[level] += [digests[:at]] * leaves
            at += len(digest)
            self.right[level] += [digests[at:]] * leaves
        self._add(level + 1, hashlib.sha256(digests.encode()).hexdigest(), sum(leaves for _, leaves in run))

    def close(self, levels: int | None = None) -> str:
        """Complete the runs that are still open, and return the root.

        A tree that is part of a larger one rises by a given number of ``levels``, others until one node is left.
        """
        level = 0
        while level < levels if levels is not None else len(self._open) > level + 1 or len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0][0]


def digest_of(*fields: Column) -> Column:
    """The digest of one record. Each field counts with its length in bytes, and a null differs from any value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(witness: Column) -> Column:
    """One digest of all siblings in a witness, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _grown(table: pa.Table) -> OpenTree:
    tree = OpenTree()
    for node in table.sort_by("_place")["_node"].to_pylist():
        tree.append(node)
    return tree


def _levels(table: pa.Table) -> int | None:
    """How far a block rises: until one node is left if it is all of its group."""
    return LEVELS if table["_size"][0].as_py() > BLOCK else None


def _block_root(table: pa.Table) -> pa.Table:
    place, size = table["_place"][0].as_py() // BLOCK, -(-table["_size"][0].as_py() // BLOCK)
    return pa.table({"_group": [table["_group"][0].as_py()], "_place": [place], "_size": [size], "_node": [_grown(table).close(_levels(table))]})


def _extended(names: list[str]):
    """Give each node of a block its witness within the block, followed by the witness of the block's root."""

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, n = nodes.sort_by("_place"), nodes.num_rows
        tree = _grown(nodes)
        if n:
            tree.close(_levels(nodes))
        upper = above["witness"][0].as_py() if n else []
        height, sides = len(tree.left) + len(upper), []
        for name, below in (("left", tree.left), ("right", tree.right)):
            levels = [*below, *([step[name]] * n for step in upper)]
            sides.append(pa.array([digests for leaf in zip(*levels, strict=True) for digests in leaf], pa.string()))
        steps = pa.StructArray.from_arrays(sides, names=["left", "right"])
        witness = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), steps)
        roots = [pa.array([above[name][0].as_py()] * n if n else [], pa.string()) for name in ("subroot", "root")]
        return pa.Table.from_arrays([*(nodes[name] for name in names), *roots, witness], names=[*names, "subroot", "root", "witness"])

    return extend


def _numbered(nodes: DataFrame, order: str) -> DataFrame:
    """Add ``_place``, the place of each node (_group, _node) in its group by ``order``, and the group's ``_size``.

    Ranges of sorted nodes are numbered in parallel, and only the sizes of these ranges are summed up.
    """
    by = ["_group", F.col(order).asc_nulls_first(), "_node"]
    ranged = nodes.repartitionByRange(*by).sortWithinPartitions(*by)
    ranged = stored(ranged.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    ranges = ranged.groupBy("_group", "_range").agg(F.count("*").alias("n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy("_group")
    before = F.sum("n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranges.select("_group", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_offset"), F.sum("n").over(whole).alias("_size"))
    return ranged.join(offsets, ["_group", "_range"]).withColumn("_place", F.col("_at") + F.col("_offset")).drop("_range", "_at", "_offset")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of blocks of those, and so on up to one node for each group."""
    layers, several = [nodes], True
    while several:
        blocks = layers[-1].groupBy("_group", F.expr(f"_place div {BLOCK}"))
        layers.append(stored(blocks.applyInArrow(_block_root, "_group string, _place long, _size long, _node string")))
        several = not layers[-1].where("_size > 1").isEmpty()
    return layers


def _witnessed(layers: list[DataFrame], top: DataFrame) -> DataFrame:
    """Hand the witnesses of the ``top`` nodes (_group, _place, subroot, root, witness) down to the lowest layer."""
    for nodes in layers[-2::-1]:
        schema = StructType([*nodes.schema, *top.select("subroot", "root", "witness").schema])
        blocks = nodes.groupBy("_group", F.expr(f"_place div {BLOCK}"))
        top = blocks.cogroup(top.groupBy("_group", "_place")).applyInArrow(_extended(nodes.columns), schema)
    return top


def with_witnesses(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and witness to every row of ``leaves``, whose column ``leaf`` holds digests.

    Leaves of one ``group`` stand by ``order``, nulls first and equal ones by their digest, and groups by the bytes
    of their name, null first. A row that is there twice counts twice. subroot is the node that is left of a group, and
    root that of the whole table. witness lists, from the leaf to the root, the digests on both sides of its node:
    see :func:`fold`. Earlier columns with these names are replaced. An empty table gives an empty one. Rows travel
    with all their columns, so leave long texts out. Groups may have any size.
    """
    leaves = leaves.drop("subroot", "root", "witness")
    # A null group comes first, as an empty name; others keep their order behind a prefix.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    layers = _layers(_numbered(leaves.withColumns({"_group": name, "_node": F.col(leaf)}), order))
    groups = _layers(_numbered(layers[-1].select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_node"), "_name"))
    node, none = F.col("_node"), F.array().cast(WITNESS).alias("witness")
    top = groups[-1].select("_group", "_place", node.alias("subroot"), node.alias("root"), none)
    top = _witnessed(groups, top).select(F.col("_name").alias("_group"), F.lit(0).cast("long").alias("_place"), node.alias("subroot"), "root", "witness")
    return _witnessed(layers, top).select(*leaves.columns, "subroot", "root", "witness")
