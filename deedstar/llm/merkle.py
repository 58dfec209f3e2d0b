"""A dataset manifest: a tree of SHA-256 digests over all rows, with a proof for every row.

Every row is a leaf.  Leaves of one tree are put in order, and runs of ``FANOUT``
consecutive nodes become a parent, the digest of their digests, until one node is
left; the trees' roots are joined in the same way.  Anyone who holds the root can
check a row against it with the row's proof, the siblings on its way up.

Rows are folded in blocks of ``BLOCK_LEVELS`` levels, one block a group, so no task
holds a whole tree.  Blocks become the nodes of the next, much smaller, stage.  On
the way back every block learns the siblings above it.

A parent keeps the state of its digest before each child.  To fold a changed child
in, the state before it is copied and continued with the change and the siblings to
its right; the siblings to its left are not hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstar.operators.keys import dense_keys
from deedstar.session import reliable_checkpoint

FANOUT = 2
BLOCK_LEVELS = 12


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a row: per column the length in bytes, a colon and the value, or a dash for NULL."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


class Block:
    """Consecutive nodes folded up by some levels, with the digest states that their parents keep."""

    def __init__(self, nodes: list[str], levels: int, fanout: int):
        self.fanout = fanout
        self.levels = [[node.encode() for node in nodes]]
        self.before = []
        for _ in range(levels):
            row, before, parents = self.levels[-1], [], []
            for first in range(0, len(row), fanout):
                state = hashlib.sha256()
                for child in row[first : first + fanout]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.before.append(before)
            self.levels.append(parents)

    @property
    def top(self) -> str:
        return self.levels[-1][0].decode()

    def siblings(self, at: int) -> list[str]:
        """For every level from the bottom, the siblings to the left and those to the right, each as one text."""
        path = []
        for row in self.levels[:-1]:
            first = at - at % self.fanout
            path += [b"".join(row[first:at]).decode(), b"".join(row[at + 1 : first + self.fanout]).decode()]
            at //= self.fanout
        return path

    def fold(self, at: int, node: str) -> str:
        """The top if ``node`` stood in place ``at``."""
        digest = node.encode()
        for row, before in zip(self.levels, self.before):
            state = before[at].copy()
            state.update(digest)
            state.update(b"".join(row[at + 1 : at - at % self.fanout + self.fanout]))
            digest, at = state.hexdigest().encode(), at // self.fanout
        return digest.decode()


def fold_above(path: list[str]) -> Callable[[str], str]:
    """Folds nodes up along the siblings above them; the states after the left siblings are computed once."""
    steps = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(path[::2], path[1::2])]

    def fold(node: str) -> str:
        for state, right in steps:
            state = state.copy()
            state.update(node.encode() + right)
            node = state.hexdigest()
        return node

    return fold


def levels_to_fold(nodes: int, fanout: int, most: int) -> int:
    """Levels until one of ``nodes`` is left, but at most ``most``."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def _numbered(nodes: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """``nodes`` with the number of their ``tree`` (one for every value of ``name``), their ``place`` in it from 0, and its ``size``."""
    keyed = dense_keys(nodes, [F.col(name).asc_nulls_first(), *order], "place")
    trees = keyed.groupBy(F.col(name).alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    joined = keyed.join(trees, F.col(name).eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("place", F.col("place") - F.col("tree"))


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / F.lit(fanout**levels)).cast("long"))


def _block_of(table: pa.Table, fanout: int, levels: int) -> tuple[pa.Table, Block]:
    table = table.sort_by("place")
    size = table["size"][0].as_py()
    return table, Block(table["digest"].to_pylist(), levels_to_fold(size, fanout, levels), fanout)


def _stages(nodes: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, stage by stage, down to one node a tree."""

    def tops(table: pa.Table) -> pa.Table:
        table, block = _block_of(table, fanout, levels)
        size = -(-table["size"][0].as_py() // fanout**levels)
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1], "size": [size], "digest": [block.top]})

    stages = [nodes]
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        grouped = _blocks(nodes, fanout, levels).select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
        nodes = reliable_checkpoint(grouped.applyInArrow(tops, "tree long, place long, size long, digest string"))
        stages.append(nodes)
    return stages


def _paths(stages: list[DataFrame], above: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The siblings above every node (``tree``, ``place``, ``path``), taken down from ``above`` through ``stages``."""

    def extend(nodes: pa.Table, parents: pa.Table) -> pa.Table:
        nodes, block = _block_of(nodes, fanout, levels)
        path = parents["path"][0].as_py()
        paths = [block.siblings(i) + path for i in range(len(nodes))]
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": pa.array(paths, pa.list_(pa.string()))})

    for nodes in reversed(stages):
        grouped = _blocks(nodes, fanout, levels).select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
        above = grouped.cogroup(_by_block(above)).applyInArrow(extend, "tree long, place long, path array<string>")
    return above


def _by_block(above: DataFrame):
    return above.select("tree", F.col("place").alias("block"), "path").groupBy("tree", "block")


def prove_rows(leaves: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per leaf with its place in the manifest and its proof.

    ``leaves`` has ``doc_id``, ``tree`` (any value that names the leaf's tree, NULL
    included), ``leaf`` and ``changed``, a digest to be checked in the leaf's place.
    The result has ``doc_id``, ``leaf``, ``subroot`` (of its tree), ``root``, ``proof``
    and ``folded_root``, the root that follows from ``changed`` and the proof.
    ``proof`` alternates between siblings to the left and to the right, from the
    bottom up; levels without siblings have empty texts.

    Leaves are ordered by ``doc_id``, NULL first, then by digest, and trees by name,
    NULL first.  Repeated rows are leaves of their own.  An empty table has no root
    and gives no rows.
    """
    # Equal leaves may fill many partitions: a random last key lets them be split.
    rows = leaves.select("doc_id", F.col("tree").alias("name"), F.col("leaf").alias("digest"),
                         F.coalesce("changed", "leaf").alias("changed"), F.rand(0).alias("any"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("any")]
    numbered = reliable_checkpoint(_numbered(rows, "name", order).drop("any"))
    stages = _stages(numbered, fanout, block_levels)
    subroots = stages[-1].select("tree", F.col("digest").alias("subroot"))
    trees = numbered.where("place = 0").select("tree", "name").join(subroots, "tree")
    trees = trees.select(F.lit(0).alias("all"), "name", F.col("tree").alias("below"), F.col("subroot").alias("digest"))
    trees = reliable_checkpoint(_numbered(trees, "all", [F.col("name").asc_nulls_first()]))
    top_stages = _stages(trees, fanout, block_levels)
    top = top_stages[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")

    no_path = top_stages[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    over_trees = _paths(top_stages[:-1], no_path, fanout, block_levels).join(trees.select("tree", "place", "below"), ["tree", "place"])
    over_trees = over_trees.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    above = _paths(stages[1:-1], over_trees, fanout, block_levels)

    def prove(nodes: pa.Table, parents: pa.Table) -> pa.Table:
        nodes, block = _block_of(nodes, fanout, block_levels)
        path = parents["path"][0].as_py()
        up = fold_above(path)
        return pa.table({
            "doc_id": nodes["doc_id"],
            "tree": nodes["tree"],
            "leaf": nodes["digest"],
            "proof": pa.array([block.siblings(i) + path for i in range(len(nodes))], pa.list_(pa.string())),
            "folded_root": [up(block.fold(i, leaf)) for i, leaf in enumerate(nodes["changed"].to_pylist())],
        })

    columns = ["tree", "block", "place", "size", "digest", "doc_id", "changed"]
    grouped = _blocks(numbered, fanout, block_levels).select(*columns).groupBy("tree", "block")
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, tree long, leaf string, proof array<string>, folded_root string"
    proven = grouped.cogroup(_by_block(above)).applyInArrow(prove, schema).join(subroots, "tree")
    return proven.select("doc_id", "leaf", "subroot", root.alias("root"), "proof", "folded_root")
