"""A Merkle manifest of a dataset: one root digest, and a witness for every row.

Each source's rows form a tree over their digests; the sources' roots form one
more tree, whose root stands for the dataset.  Three consecutive nodes of a
level make a node of the next; a level's last node may have one or two below it.
A witness lists the siblings on a row's way to the root, so anyone who holds the
root can check a single row without the rest.

Rows are appended to a tree in order, and witnesses grow with it: a new node
starts with the siblings before it, and every sibling completed later extends
the witnesses of the subtrees left open beside it.  The rows of a source are cut
into aligned blocks, so that tasks can build them side by side.  A block's root
is then appended, like a row, to the tree above, until one node is left; on the
way back each block's witness is joined to those of its rows.  A source of any size
therefore takes tasks of at most ``BLOCK_ROWS`` rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqlab.operators.ordering import number_rows
from seqlab.session import checkpoint_dir

BRANCHES = 3
BLOCK_LEVELS = 6
BLOCK_ROWS = BRANCHES ** BLOCK_LEVELS

_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_PATH = "witness array<struct<before: string, after: string>>, subroot string, root string"

Step = dict[str, str]


class _Node:
    """A subtree: its digest, the siblings seen so far, and the node above once that is complete."""

    __slots__ = ("digest", "before", "after", "above", "_witness")

    def __init__(self, digest: str) -> None:
        self.digest = digest
        self.before = self.after = ""
        self.above: _Node | None = None
        self._witness: list[Step] | None = None

    def witness(self) -> list[Step]:
        """The siblings at each level up to the root of the tree."""
        if self._witness is None:
            own = {"before": self.before, "after": self.after}
            self._witness = [own, *self.above.witness()] if self.above else []
        return self._witness


class GrowingTree:
    """A tree that takes digests one by one and keeps the open subtrees of each level."""

    def __init__(self) -> None:
        self._open: list[list[_Node]] = [[]]

    def append(self, digest: str) -> _Node:
        leaf = _Node(digest)
        self._add(leaf, 0)
        return leaf

    def _add(self, node: _Node, level: int) -> None:
        if level == len(self._open):
            self._open.append([])
        for sibling in self._open[level]:
            sibling.after += node.digest
            node.before += sibling.digest
        self._open[level].append(node)
        if len(self._open[level]) == BRANCHES:
            self._complete(level)

    def _complete(self, level: int) -> None:
        below, self._open[level] = self._open[level], []
        above = _Node(sha256("".join(n.digest for n in below).encode()).hexdigest())
        for node in below:
            node.above = above
        self._add(above, level + 1)

    def finish(self, levels: int | None = None) -> str:
        """Complete the open subtrees and return the root: the node at ``levels``, by default the first that is alone."""
        level = 0
        while level < levels if levels is not None else level + 1 < len(self._open) or len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0].digest


def _block(digests: list[str], number: int) -> tuple[list[_Node], str]:
    """Nodes and root of a block; only a tree's first block may be the whole tree."""
    tree = GrowingTree()
    nodes = [tree.append(d) for d in digests]
    return nodes, tree.finish(None if number == 0 and len(digests) < BLOCK_ROWS else BLOCK_LEVELS)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """(_tree, _place, _digest) of every block of the nodes with these columns."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        tree, number = (k.as_py() for k in key)
        _, root = _block(table.sort_by("_place")["_digest"].to_pylist(), number)
        return pa.table({"_tree": [tree], "_place": [number], "_digest": [root]})

    blocks = nodes.select("_tree", "_place", "_digest", F.expr(f"_place div {BLOCK_ROWS}").alias("_block"))
    return blocks.groupBy("_tree", "_block").applyInArrow(build, "_tree string, _place bigint, _digest string")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and, level by level, the roots of their blocks, up to one node for each tree."""
    found = [nodes]
    while True:
        found.append(_block_roots(found[-1]).checkpoint(eager=True))
        if not found[-1].agg(F.max("_place")).first()[0]:
            return found


def _join_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their witnesses: those in their block, then those of the block's root in ``above``."""
    def join(key: tuple, own: pa.Table, block: pa.Table) -> pa.Table:
        own = own.sort_by("_place")
        found, _ = _block(own["_digest"].to_pylist(), key[1].as_py())
        upper = block["witness"][0].as_py()
        out = own.drop_columns(["_block"]).append_column("witness", pa.array([n.witness() + upper for n in found], _STEPS))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.repeat(block[name][0], len(own)))
        return out

    schema = StructType([*nodes.schema, *StructType.fromDDL(_PATH)])
    blocks = nodes.withColumn("_block", F.expr(f"_place div {BLOCK_ROWS}"))
    return blocks.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_place")).applyInArrow(join, schema)


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each as its length in bytes, a colon and the text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(rows: DataFrame) -> DataFrame:
    """Add ``witness``, ``subroot`` (of the row's source) and ``root`` to rows with ``source``, ``doc_id`` and ``leaf``.

    A source's rows are in order of ``doc_id``, null first, and equal ids in
    order of ``leaf``; sources are in order of their bytes, null first.  Repeated
    rows are leaves of their own.  An empty table has no root and gives no rows.
    """
    checkpoint_dir(rows.sparkSession)
    # A null source and an empty one have trees of their own.
    keyed = rows.withColumn("_tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("_digest", F.col("leaf"))
    placed = number_rows(keyed, ["_tree"], ["doc_id", "leaf"], out="_place").withColumn("_place", F.col("_place") - 1)
    sources = _levels(placed)
    subroots = sources[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_source"), "_digest")
    dataset = _levels(number_rows(subroots, ["_tree"], ["_source"], out="_place").withColumn("_place", F.col("_place") - 1))

    paths = dataset[-1].select("_tree", "_place", F.lit(None).cast("string").alias("subroot"), F.col("_digest").alias("root"),
                               F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("witness"))
    for nodes in reversed(dataset[:-1]):
        paths = _join_witnesses(nodes, paths)
    paths = paths.select(F.col("_source").alias("_tree"), F.lit(0).cast("bigint").alias("_place"), "witness",
                         F.col("_digest").alias("subroot"), "root")
    for nodes in reversed(sources[:-1]):
        paths = _join_witnesses(nodes, paths)
    return paths.drop("_tree", "_place", "_digest")


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root that follows from a row's digest and its witness; it equals the dataset's if the row is unchanged."""
    return F.reduce(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings in a witness, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
