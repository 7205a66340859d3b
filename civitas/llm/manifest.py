"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row is a leaf.  The leaves of a group, in order, are hashed two by two, and
the results again, until one digest is left (a node without a partner is hashed
alone).  The groups' digests are joined in the same way into the root.  A proof
lists what stands beside a row's node on the way up, so one row can be checked
against the root without the others.

The tree is worked on by time-forward processing (Chiang et al., "External-memory
graph algorithms", 1995): nodes are visited in the order of their labels, and what
a node has to tell a later one waits in a priority queue ordered by label.  The
forward sweep sends digests from children to parents.  The reversed sweep sends
the rest of the proof from parents to children.  Inside a block of neighbouring
nodes the queue is a heap.  Between blocks it is Spark's shuffle by label, which
spills to disk, so a tree of any size needs memory for one block.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.session import work_dir

#: A block holds the nodes below one ancestor, so many levels up.
BLOCK_LEVELS = 12
#: Marks of a proof's steps: what stands left or right of the node.
LEFT, RIGHT = "<", ">"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each written as byte count, colon and text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    beside = lambda step: F.substring(step, 2, 64)
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.when(step.startswith(LEFT), F.concat(beside(step), node))
        .when(step.startswith(RIGHT), F.concat(node, beside(step))).otherwise(node), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def sweep_forward(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of every level above some neighbouring leaves, which come first."""
    widths = reduce(lambda found, _: [*found, -(-found[-1] // 2)], range(levels), [len(leaves)])
    nodes: list[list[str]] = [[] for _ in widths]
    queue = [(0, place, leaf) for place, leaf in enumerate(leaves)]  # sorted, hence a heap
    while queue:
        level, place, node = heappop(queue)
        nodes[level].append(node)
        if level < levels and (place % 2 or place == widths[level] - 1):
            heappush(queue, (level + 1, place // 2, digest("".join(nodes[level][place // 2 * 2:]))))
    return nodes


def sweep_back(nodes: list[list[str]], rest: list[str]) -> list[list[str]]:
    """The proof of every leaf; ``rest`` is what follows above the nodes' top."""
    proofs = [rest]
    for level in reversed(nodes[:-1]):
        beside = [LEFT + level[place - 1] if place % 2 else RIGHT + level[place + 1] if place + 1 < len(level) else ""
                  for place in range(len(level))]
        proofs = [[step, *proofs[place // 2]] for place, step in enumerate(beside)]
    return proofs


def _levels(table: pa.Table, most: int) -> int:
    """How far a block's nodes climb: to the block's top, or to the group's only node."""
    return min((table["size"][0].as_py() - 1).bit_length(), most)


def _place(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Number the nodes of each ``tree`` by ``order``: adds ``place`` from 0, and ``size``, the number of nodes.

    Nodes are sorted over range partitions, and the numbers follow from the
    partitions' row counts.
    """
    keys = ["tree", *order]
    (nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row_id", F.monotonically_increasing_id())
     .write.parquet(folder))
    nodes = nodes.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("row_id", 33))
    parts = nodes.groupBy("tree", "part").agg(F.min("row_id").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return nodes.join(parts, ["tree", "part"]).withColumn("place", F.col("row_id") + F.col("shift")).drop("part", "row_id", "shift")


def _climb(nodes: DataFrame, block_levels: int, folder: str) -> list[DataFrame]:
    """The given nodes, then the tops of their blocks, and so on until each tree has one node."""
    def top(table: pa.Table) -> pa.Table:
        levels = _levels(table, block_levels)
        return pa.table({
            "tree": table["tree"][:1], "place": [table["place"][0].as_py() >> block_levels],
            "size": [-(-table["size"][0].as_py() >> block_levels) if levels == block_levels else 1],
            "node": sweep_forward(table.sort_by("place")["node"].to_pylist(), levels)[-1]})

    tiers = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        blocks = tiers[-1].select("tree", "place", "size", "node").groupBy("tree", F.shiftright("place", block_levels))
        blocks.applyInArrow(top, "tree string, place long, size long, node string").write.parquet(f"{folder}/{len(tiers)}")
        tiers.append(nodes.sparkSession.read.parquet(f"{folder}/{len(tiers)}"))
        size = -(-size >> block_levels)
    return tiers


def _descend(tiers: list[DataFrame], block_levels: int, told: DataFrame) -> DataFrame:
    """Pass ``told`` (``tree``, ``place``, ``proof`` and more) from the tops of trees down to the first tier.

    Every node gets its own ``proof`` and a copy of the other columns.
    """
    copied = [f for f in told.schema.fields if f.name not in ("tree", "place", "proof")]
    for tier in reversed(tiers[:-1]):
        schema = T.StructType([*tier.schema.fields, *copied, told.schema["proof"]])

        def pass_on(below: pa.Table, above: pa.Table) -> pa.Table:
            below = below.sort_by("place")
            nodes = sweep_forward(below["node"].to_pylist(), _levels(below, block_levels))
            for field in copied:
                below = below.append_column(field.name, pa.array(above[field.name].to_pylist() * len(below), pa.string()))
            return below.append_column("proof", pa.array(sweep_back(nodes, above["proof"][0].as_py()), pa.list_(pa.string())))

        told = (tier.groupBy("tree", F.shiftright("place", block_levels))
                .cogroup(told.groupBy("tree", "place")).applyInArrow(pass_on, schema))
        if tier is not tiers[0]:
            told = told.select("tree", "place", "proof", *[f.name for f in copied])
    return told


def build_manifest(spark: SparkSession, rows: DataFrame, *, leaf: str = "leaf", group: str = "lang",
                   order: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot`` (the digest of the row's group), ``root`` and ``proof`` to every row.

    ``leaf`` names the column of the rows' digests; carry it and small columns
    only, since rows are sorted.  Groups are ordered as text, null first, and rows
    by ``order``, null first.  Rows that share its value are ordered by digest.
    Each step of a proof is ``<`` and the digest left of the node, ``>`` and the
    digest right of it, or empty for a node without a partner.

    Input columns named like the new ones are replaced.  An empty table gives an
    empty one.
    """
    folder = work_dir(spark, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # The last key only splits rows that are alike over several partitions.
    (rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                 F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
     .withColumn("copy", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    leaves = _place(spark.read.parquet(f"{folder}/rows"), ["key", "node", "copy"], f"{folder}/leaves")
    tiers = _climb(leaves, block_levels, f"{folder}/tiers")
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    upper = _climb(_place(subroots, ["group"], f"{folder}/subroots"), block_levels, f"{folder}/upper")

    root = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.col("node").alias("root"))
    if len(upper) > 1:
        told = _descend(upper, block_levels, root)
    else:
        told = upper[0].withColumn("proof", F.array().cast("array<string>")).withColumn("root", F.col("node"))
    told = told.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root",
                       F.col("node").alias("subroot"))
    if len(tiers) > 1:
        found = _descend(tiers, block_levels, told)
    else:
        found = leaves.join(told.drop("place"), "tree")
    return found.select("row.*", "subroot", "root", "proof")
