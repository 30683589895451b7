"""Merkle manifest of a dataset: one digest that stands for every row, and short
proofs that a row belongs to it.

The digests of a tree's leaves are joined three at a time, level by level.
Builders work on aligned blocks of leaves side by side.  Each appends the nodes
of its block to a log in the order in which they are complete (postorder), so
the place of a node follows from the sizes of the subtrees before it, and the
siblings that prove a leaf are looked up by place.  The last node of each block
is a leaf of the next stage, until one node is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored
from riskharbor.session import ship_package

#: Nodes that are joined to one.
RUN = 3
#: Levels that a builder completes; its block has ``RUN ** LEVELS`` leaves.
LEVELS = 6
PATH = "array<struct<before:string,after:string>>"
#: Fields of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def join_digests(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def postorder(leaves: list[str], levels: int) -> list[str]:
    """Nodes over ``leaves`` in the order in which they are complete, the root last."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == RUN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        append(level + 1, join_digests(run))

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):  # the last run of a level may be short
        if waiting[level]:
            close(level)
    return log


def place(level: int, index: int, leaves: int, levels: int) -> int:
    """Where in the log the node ``index`` of ``level`` stands.

    Once the node's last leaf has come, each level up to its own has as many
    nodes as it needs for the leaves so far; higher levels have those that were
    complete before that leaf."""
    end = min((index + 1) * RUN**level, leaves)
    up_to_own = sum(-(-end // RUN**k) for k in range(level + 1))
    return up_to_own + sum((end - 1) // RUN**k for k in range(level + 1, levels + 1)) - 1


def sibling_texts(log: list[str], leaves: int, levels: int) -> list[list[dict]]:
    """For each level below the root and each of its nodes, the digests ``before`` and ``after`` it in its run."""
    texts = []
    for level in range(levels):
        count = -(-leaves // RUN**level)
        nodes = [log[place(level, i, leaves, levels)] for i in range(count)]
        runs = [nodes[i : i + RUN] for i in range(0, count, RUN)]
        texts.append([{"before": "".join(run[:i]), "after": "".join(run[i + 1 :])} for run in runs for i in range(len(run))])
    return texts


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, each row's place in its ``tree`` by ``order`` (from 0), and ``size``, the tree's rows.

    Rows are sorted in ranges; only a count for each tree and range is added up, so no tree has to fit a task.
    """
    keys = ["tree", *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "leaves"
    )
    part = F.shiftright("at", 33).alias("part")
    ranges = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    shifts = ranges.select(
        "tree",
        "part",
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    joined = placed.withColumn("part", part).join(shifts, ["tree", "part"])
    return joined.withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block_levels(size: int, levels: int) -> int:
    """Levels above the leaves of a block: all of a small tree's, else ``levels``."""
    return min(height(size), levels)


def _builder(levels: int):
    def build(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        size = block["size"][0].as_py()
        return pa.table(
            {
                "tree": pa.array([key[0].as_py()], pa.string()),
                "block": pa.array([key[1].as_py()], pa.int64()),
                "size": pa.array([size], pa.int64()),
                "leaves": pa.array([block.num_rows], pa.int64()),
                "nodes": pa.array([postorder(block["digest"].to_pylist(), _block_levels(size, levels))], pa.list_(pa.string())),
            }
        )

    return build


def _prover(levels: int):
    def prove(members: pa.Table, segment: pa.Table) -> pa.Table:
        leaves, own = segment["leaves"][0].as_py(), _block_levels(segment["size"][0].as_py(), levels)
        texts = sibling_texts(segment["nodes"][0].as_py(), leaves, own)
        above, root = segment["path"][0].as_py(), segment["root"][0].as_py()
        places = [i % RUN**levels for i in members["index"].to_pylist()]
        paths = [[texts[k][i // RUN**k] for k in range(own)] + above for i in places]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return members.append_column("root", pa.array([root] * len(paths), pa.string())).append_column("path", pa.array(paths, kind))

    return prove


@dataclass
class Trees:
    """Trees over ``leaves`` and their log.

    ``leaves`` has ``tree``, ``index``, ``size`` and ``digest``.  The log has a
    table for each stage; a row of it holds the ``nodes`` of a ``block``, which
    has ``levels`` levels above its leaves.
    """

    leaves: DataFrame
    log: list[DataFrame]
    levels: int

    @classmethod
    def build(cls, leaves: DataFrame, levels: int = LEVELS) -> "Trees":
        ship_package(leaves.sparkSession)
        log, nodes, block_size = [], leaves.select("tree", "index", "size", "digest"), RUN**levels
        while True:
            blocks = nodes.groupBy("tree", F.floor(F.col("index") / block_size).alias("block"))
            kind = "tree string, block long, size long, leaves long, nodes array<string>"
            log.append(stored(blocks.applyInArrow(_builder(levels), kind), "manifest-log"))
            nodes = log[-1].filter(F.col("size") > block_size).select(
                "tree",
                F.col("block").alias("index"),
                F.ceil(F.col("size") / block_size).alias("size"),
                F.element_at("nodes", -1).alias("digest"),
            )
            if nodes.isEmpty():
                return cls(leaves, log, levels)

    def roots(self) -> DataFrame:
        """``tree`` and ``root`` of each tree."""
        last = [stage.filter(F.col("size") <= RUN**self.levels).select("tree", F.element_at("nodes", -1).alias("root")) for stage in self.log]
        out = last[0]
        for more in last[1:]:
            out = out.unionByName(more)
        return out

    def proofs(self, above: DataFrame) -> DataFrame:
        """``leaves`` with their ``root`` and ``path``.

        The path has, for each level from the leaf up, the digests ``before``
        and ``after`` the node that leads to the leaf; ``fold`` applies it.
        ``above`` has ``tree``, ``root`` and the ``path`` that continues there.
        """
        upper = None
        for stage in reversed(range(len(self.log))):
            segments = self.log[stage].filter(F.col("size") <= RUN**self.levels).join(above, "tree")
            if upper is not None:
                block = upper.select("tree", F.col("index").alias("block"), "root", "path")
                segments = segments.unionByName(self.log[stage].join(block, ["tree", "block"]))
            members = self.log[stage - 1].filter(F.col("size") > RUN**self.levels).select("tree", F.col("block").alias("index")) if stage else self.leaves
            by_block = members.groupBy("tree", F.floor(F.col("index") / RUN**self.levels))
            kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
            upper = by_block.cogroup(segments.groupBy("tree", "block")).applyInArrow(_prover(self.levels), f"{kind}, root string, path {PATH}")
        return upper


def fold(leaf: F.Column, path: F.Column) -> F.Column:
    """Root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def leaf_digest(document: dict[str, F.Column]) -> F.Column:
    """Digest of a document's fields, each as its length in bytes and its value; a null is ``-``."""
    texts = [document[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def prove_documents(documents: DataFrame, later: F.Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Manifest of ``documents``: a tree for each source and one over all sources.

    Returns for each row ``doc_id``, ``leaf``, ``subroot`` (its source's root),
    ``root`` and ``path``, its proof.  With ``later``, another text of the
    rows, ``later_leaf`` is the leaf that they would have with it.  Leaves are in
    order of ``doc_id``, nulls first; repeated rows are leaves of their own.  A
    null source is a source, before all others.  An empty table gives no rows;
    columns that are no field of the leaf play no part.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaves = documents.select(
        # sorts as the source, nulls first
        F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0")).alias("tree"),
        "doc_id",
        leaf_digest(fields).alias("digest"),
        leaf_digest(fields if later is None else fields | {"text": later}).alias("later_leaf"),
    )
    sources = Trees.build(numbered(leaves, ["doc_id", "digest"]), levels)
    subroots = sources.roots().select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    whole = Trees.build(numbered(subroots, ["source"]), levels)
    top = whole.roots().withColumn("path", F.array().cast(PATH))
    root = top.first()  # a single row, or none
    # the subroot of a source is the leaf of the tree over all sources
    above = whole.proofs(top).select(F.col("source").alias("tree"), F.col("digest").alias("root"), "path")
    return sources.proofs(above).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "later_leaf",
        F.col("root").alias("subroot"),
        F.lit(root and root["root"]).cast("string").alias("root"),
        "path",
    )
