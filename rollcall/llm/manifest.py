"""A manifest of a dataset: one root hash that proves every row.

Rows are the leaves of a hash tree for each group (such as a language), in the order of
their ids; the roots of the groups are the leaves of a last tree. Every ``RUN``
consecutive nodes are hashed into their parent.

Parents keep a copy of their hash state before each child. To see what root a changed
row would give, the state before its place is taken up again with the new hash and the
siblings to its right, on every level up to the root.

Trees are built in blocks of ``RUN ** LEVELS`` neighbours, so no task holds more of a
group than that. A block's own way up to the root is added when its rows are folded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import stored
from rollcall.operators.join import join_dimension

RUN = 2
LEVELS = 12  # of a tree, built by one task

# One level of a node's way to the root: its siblings to the left and to the right.
Way = list[tuple[str, str]]
_WAY = "array<struct<left:string,right:string>>"


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: for each column ``-`` if NULL, else the length in bytes, a colon and the value as text."""
    texts = (F.col(f"`{c}`").cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Block:
    """The upper levels over some neighbouring nodes, with the hash states of all parents."""

    def __init__(self, nodes: list[str], levels: int, run: int):
        self.run, self.levels = run, []
        for _ in range(levels):
            states, parents = [], []
            for start in range(0, len(nodes), run):
                state = hashlib.sha256()
                for node in nodes[start:start + run]:
                    states.append(state.copy())
                    state.update(node.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, states))
            nodes = parents
        self.nodes = nodes

    def siblings(self, place: int) -> Way:
        """The siblings on each level from a node up."""
        way = []
        for nodes, _ in self.levels:
            start = place - place % self.run
            way.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + self.run])))
            place //= self.run
        return way

    def fold(self, place: int, node: str) -> str:
        """The block's top if ``node`` stood in this place."""
        for nodes, states in self.levels:
            state = states[place].copy()
            state.update(node.encode())
            for sibling in nodes[place + 1:place - place % self.run + self.run]:
                state.update(sibling.encode())
            node, place = state.hexdigest(), place // self.run
        return node


def tree_levels(count: int, run: int, most: int) -> int:
    """How many levels a tree of ``count`` leaves has above them, up to ``most``."""
    levels = 0
    while count > 1 and levels < most:
        count, levels = -(-count // run), levels + 1
    return levels


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, from 0, and the tree's ``count``.

    Rows are dealt to tasks by ranges and numbered there; only one count for each
    tree and task is gathered.
    """
    number = F.monotonically_increasing_id()
    dealt = stored(leaves.repartitionByRange("tree", "order", "node", "row").sortWithinPartitions("tree", "order", "node", "row")
                   .select("*", F.shiftright(number, 33).alias("part"), number.alias("number")), "sorted-leaves")
    counts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), "first",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("count"))
    joined = dealt.join(starts, (F.col("tree") == F.col("_tree")) & (F.col("part") == F.col("_part")))
    return joined.select(*leaves.columns, (F.col("number") - F.col("first") + F.col("before")).alias("place"), "count")


def _block(run: int) -> Column:
    """The number of the block that a node is in."""
    return F.floor(F.col("place") / run ** LEVELS)


def _tops(nodes: DataFrame, run: int) -> DataFrame:
    """The top of each block of ``tree, place, count, node``, as nodes of the next stage."""
    size = run ** LEVELS

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        count, place = block["count"][0].as_py(), block["place"][0].as_py()
        above = Block(block["node"].to_pylist(), tree_levels(count, run, LEVELS), run)
        return pa.table({"tree": block["tree"][:1], "place": pa.array([place // size]),
                         "count": pa.array([-(-count // size)]), "node": pa.array(above.nodes)})

    blocks = nodes.select("tree", "place", "count", "node").groupBy("tree", _block(run))
    return blocks.applyInArrow(lambda key, block: top(block), "tree string, place long, count long, node string")


def _ways(nodes: DataFrame, ways: DataFrame, run: int) -> DataFrame:
    """The way to the root of every node, from that of the block which it is in."""

    def lead(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        own = Block(block["node"].to_pylist(), tree_levels(block["count"][0].as_py(), run, LEVELS), run)
        rest = [(level["left"], level["right"]) for level in above["way"][0].as_py()]
        found = [[{"left": left, "right": right} for left, right in own.siblings(i) + rest] for i in range(block.num_rows)]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": block["tree"], "place": block["place"], "way": pa.array(found, kind)})

    blocks = nodes.select("tree", "place", "count", "node").groupBy("tree", _block(run))
    return blocks.cogroup(ways.groupBy("tree", "place")).applyInArrow(lead, f"tree string, place long, way {_WAY}")


def folded(nodes: list[str], claimed: list[str], count: int, rest: Way, run: int = RUN) -> list[tuple[str, str]]:
    """For each leaf of a block the hash of all its siblings up to the root, and the root
    that its claimed hash leads to. ``rest`` is the way from the block's top."""
    block = Block(nodes, tree_levels(count, run, LEVELS), run)
    before = [(hashlib.sha256(left.encode()), right.encode()) for left, right in rest]
    others = "".join(left + right for left, right in rest)
    found = []
    for place, node in enumerate(claimed):
        siblings = "".join(left + right for left, right in block.siblings(place))
        node = block.fold(place, node)
        for kept, right in before:
            state = kept.copy()
            state.update(node.encode())
            state.update(right)
            node = state.hexdigest()
        found.append((hashlib.sha256((siblings + others).encode()).hexdigest(), node))
    return found


def _trees(leaves: DataFrame, run: int) -> list[DataFrame]:
    """The nodes of every stage, from the leaves to one node for each tree."""
    stages = [leaves]
    while (stages[-1].agg(F.max("count")).first()[0] or 0) > 1:
        stages.append(stored(_tops(stages[-1], run), "tree-nodes"))
    return stages


def prove_rows(docs: DataFrame, leaf: Column, claimed: Column | None = None, group: str = "lang", order: str = "doc_id",
               run: int = RUN) -> DataFrame:
    """The manifest of ``docs``: for every row its ``order`` column, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` is each row's hash as hexadecimal text (see ``row_hash``) and ``claimed`` the one to
    be verified, such as that of another copy of the row; by default it is the same.
    ``subroot`` is the root of the row's group and ``root`` that of the dataset;
    ``proof_sha256`` is a hash of the siblings on the way there. ``folded_root`` is the root
    with the claimed hash in the row's place, and ``verified`` tells whether it is the same.

    Leaves are in the order of ``order`` (NULL first, ties by hash), groups in that of their
    text (NULL first). Repeated rows are a leaf each. An empty table has no root and gives no
    row. Columns that neither hash reads play no part, whatever their names.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(f"`{order}`").alias("order"), leaf.alias("node"),
                                (leaf if claimed is None else claimed).alias("claimed"),
                                F.monotonically_increasing_id().alias("row")), "leaves")
    stages = _trees(stored(_placed(leaves), "placed-leaves"), run)

    # One row for each group from here on: the last tree stands on the groups' roots.
    subroots = stages[-1].select("tree", F.col("node").alias("subroot"))
    groups = _trees(stored(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("count"), F.col("subroot").alias("node"), F.col("tree").alias("of")), "groups"), run)
    top = groups[-1].select("node").first()
    ways = groups[-1].select("tree", "place", F.array().cast(_WAY).alias("way"))
    for stage in reversed(groups[:-1]):
        ways = stored(_ways(stage, ways, run), "ways")
    ways = groups[0].select("place", F.col("of").alias("tree")).join(ways.select("place", "way"), "place").withColumn("place", F.lit(0).cast("long"))
    for stage in reversed(stages[1:-1]):
        ways = stored(_ways(stage, ways, run), "ways")

    def fold(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        rest = [(level["left"], level["right"]) for level in above["way"][0].as_py()]
        proofs, roots = zip(*folded(block["node"].to_pylist(), block["claimed"].to_pylist(), block["count"][0].as_py(), rest, run))
        return pa.table({"row": block["row"], "proof_sha256": pa.array(proofs), "folded_root": pa.array(roots)})

    blocks = stages[0].select("tree", "place", "count", "node", "claimed", "row").groupBy("tree", _block(run))
    proofs = blocks.cogroup(ways.groupBy("tree", "place")).applyInArrow(fold, "row long, proof_sha256 string, folded_root string")
    root = F.lit(top["node"] if top else None).cast("string")
    proven = leaves.join(proofs, "row")
    return join_dimension(proven, subroots.withColumnRenamed("tree", "of"), "tree", "of").select(
        F.col("order").alias(order), F.col("node").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
