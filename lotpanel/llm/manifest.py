"""A Merkle manifest of a table: one root for all rows, and a short proof for each of them.

Rows are leaves of one tree per group, the groups' roots are leaves of a last tree. A task takes
an aligned block of leaves and appends them one by one. A node that still waits for siblings
keeps the unfinished proofs of all leaves below it; once its run is complete, each of these
proofs grows by the siblings. The roots of the blocks are then appended in the same way, as
often as it takes to reach a single root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.llm.staging import stage
from lotpanel.llm.workers import map_batches

FAN = 16
BLOCK_HEIGHT = 3
BLOCK = FAN ** BLOCK_HEIGHT
_ROWS_OUT = 1024

_NODES = "tree string, place long, size long, node string, id long, name string"
_PROOFS = ("tree string, place long, node string, id long, name string, subroot string, root string, "
           "proof array<struct<before: string, after: string>>")
Step = tuple[str, str]  # digests before and after a node in its run, joined


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: every value with its length in bytes, a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with the siblings of ``proof``."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


class OpenTree:
    """A subtree under construction: per level, the nodes whose run is not complete yet."""

    def __init__(self, leaves: int):
        self.height = next(h for h in range(BLOCK_HEIGHT + 1) if FAN ** h >= leaves or h == BLOCK_HEIGHT)
        self.runs: list[list[tuple[str, Sequence[list[Step]]]]] = [[] for _ in range(self.height)]
        self.root = ""

    def append(self, node: str, proofs: Sequence[list[Step]] = (), level: int = 0) -> None:
        """Add the next node of a level; ``proofs`` are those of the leaves below it, and grow in place."""
        if level == self.height:
            self.root = node
            return
        self.runs[level].append((node, proofs))
        if len(self.runs[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for i, (_, proofs) in enumerate(run):
            if proofs:
                step = "".join(nodes[:i]), "".join(nodes[i + 1:])
                for proof in proofs:
                    proof.append(step)
        self.append(sha256("".join(nodes).encode()).hexdigest(), [p for _, proofs in run for p in proofs], level + 1)

    def close(self) -> str:
        """Complete the last run of every level, however short, and return the root."""
        for level in range(self.height):
            if self.runs[level]:
                self._complete(level)
        return self.root


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows (tree, id, name, node) of each tree in the order of id, name and node.

    Rows are sorted over all tasks, so that a tree with most of the rows is spread as well. What
    a tree has in earlier tasks comes from a table with one row per task and tree.
    """
    order = ["tree", "id", "name", "node"]
    held = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row")), "manifest-rows")
    runs = held.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    until = F.sum("n").over(Window.partitionBy("tree").orderBy("part"))
    runs = runs.select(F.col("tree").alias("in_tree"), F.col("part").alias("in_part"),
                       (until - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    at = (held["part"] == runs["in_part"]) & held["tree"].eqNullSafe(runs["in_tree"])
    return held.join(runs, at).select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "node", "id", "name")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    block = F.floor(F.col("place") / BLOCK)
    return nodes.repartition("tree", block).sortWithinPartitions("tree", block, "place")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """One node for every aligned block of nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtree, about = None, ()
        rows: list[tuple] = []
        for batch in batches:
            for tree, place, size, node in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if place % BLOCK == 0:
                    if subtree:
                        rows.append((*about, subtree.close()))
                    subtree, about = OpenTree(size), (tree, place // BLOCK, -(-size // BLOCK))
                subtree.append(node)
            yield _batch(rows, _NODES)
            rows = []
        if subtree:
            yield _batch([(*about, subtree.close())], _NODES)

    return map_batches(_in_blocks(nodes), run, _NODES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64() if field.endswith(" long") else pa.string() for field in schema.split(", ")]
    columns = list(zip(*rows)) + [()] * (0 if rows else len(names))
    columns += [(None,) * len(rows)] * (len(names) - len(columns))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of ``nodes``, from those of their blocks' roots in ``above``.

    The row of a block's root comes just before the nodes of the block, so its long proof
    reaches the task once and not with every node.
    """
    heads = above.select("tree", (F.col("place") * BLOCK).alias("place"), F.lit(-1).cast("long").alias("size"),
                         "node", "id", "name", "subroot", "root", "proof")
    empty = [F.lit(None).cast(heads.schema[c].dataType).alias(c) for c in ("subroot", "root", "proof")]
    block = F.floor(F.col("place") / BLOCK)
    both = (nodes.select("*", *empty).unionByName(heads).repartition("tree", block)
            .sortWithinPartitions("tree", block, "place", "size"))

    def rows_of(head: tuple, subtree: OpenTree, leaves: list[tuple]) -> Iterator[pa.RecordBatch]:
        subtree.close()
        tree, subroot, root, rest = head
        rest = [(step["before"], step["after"]) for step in rest]
        for i in range(0, len(leaves), _ROWS_OUT):
            some = leaves[i:i + _ROWS_OUT]
            steps = [proof + rest for *_, proof in some]
            ends = [0]
            for proof in steps:
                ends.append(ends[-1] + len(proof))
            flat = [step for proof in steps for step in proof]
            before, after = (pa.array([step[side] for step in flat], pa.string()) for side in (0, 1))
            plain = _batch([(tree, place, node, doc, name, subroot, root) for place, node, doc, name, _ in some],
                           _PROOFS.partition(", proof")[0])
            proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.StructArray.from_arrays([before, after], ["before", "after"]))
            yield pa.RecordBatch.from_arrays([*plain.columns, proofs], [*plain.schema.names, "proof"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, subtree, leaves = (), None, []
        for batch in batches:
            for tree, place, size, node, doc, name, subroot, root, rest in zip(*[c.to_pylist() for c in batch.columns]):
                if size < 0:
                    if leaves:
                        yield from rows_of(head, subtree, leaves)
                    head, subtree, leaves = (tree, subroot, root, rest), None, []
                    continue
                subtree = subtree or OpenTree(size)
                proof: list[Step] = []
                subtree.append(node, [proof])
                leaves.append((place, node, doc, name, proof))
        if leaves:
            yield from rows_of(head, subtree, leaves)

    return map_batches(both, run, _PROOFS)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of blocks of these, until each tree is one node."""
    levels = [nodes]
    while True:
        most = levels[-1].agg(F.max("size")).first()[0] or 0
        levels.append(stage(_block_roots(levels[-1]), "manifest-roots"))
        if most <= BLOCK:
            return levels


def prove_rows(docs: DataFrame, digest: Column, group: str = "source", offered: Column | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and the proof of every row.

    ``digest`` is the leaf of a row. Leaves of one ``group`` ascend by doc_id; every ``FAN`` nodes
    in a row become one, until a single one is left (the last run may be shorter, even one
    node). The groups' roots, in the order of the groups, lead to the root in the same way.

    Returns doc_id, leaf, subroot (of the group), root, proof (per level, the siblings before and
    after) and ``offered``: a digest passed through, for instance of another copy of the row,
    to be checked with ``folded``.

    * A null group is a tree of its own and comes first; a null doc_id comes first in its group.
    * Rows that repeat a doc_id are leaves of their own, in the order of their digests.
    * An empty table gives an empty result. Only the columns named are read.
    """
    rows = docs.select(F.col(group).cast("string").alias("tree"), F.col("doc_id").cast("long").alias("id"),
                       (digest if offered is None else offered).alias("name"), digest.alias("node"))
    groups = _levels(_placed(rows))
    last = _levels(_placed(groups[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("id"),
                                             F.col("tree").alias("name"), "node")))
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    top = last[-1].select("tree", "place", "node", "id", "name", F.col("node").alias("subroot"),
                          F.col("node").alias("root"), no_steps.alias("proof"))
    roots = reduce(lambda above, nodes: _proved(nodes, above), reversed(last[:-1]), top)
    above = roots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "node", "id", "name",
                         F.col("node").alias("subroot"), "root", "proof")
    proofs = reduce(lambda above, nodes: _proved(nodes, above), reversed(groups[:-1]), above)
    return proofs.select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof",
                         F.col("name").alias("offered"))
