"""A hash manifest of a dataset: one root for all rows, and for each row the hashes that prove it.

Every row is a leaf, the digest of its columns. The leaves of each source, in order of
id, are hashed in runs of ``FAN`` until one digest is left, and so are the sources'
digests. A row is proved by its witness: the siblings on its way to the root.

Rows are appended to a tree in order. An append that fills a subtree closes it, and its
siblings are added to the witness of every row below, so witnesses grow with the tree
and nothing is hashed twice. Each task does so for an aligned block of ``BLOCK`` leaves;
the blocks' roots are then appended to trees of their own, until a source has one. The way
back down hands every block the rest of its witness. No source passes through one task.

Rows without an id come first in their source, and those without a source make up the first
source. Repeated rows are leaves as often as they occur. An empty table has no manifest rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.storage import keep

FAN = 16
LEVELS = 3  # of a tree that one task completes
BLOCK = FAN**LEVELS

# A node of a tree; ``key`` and ``note`` carry what its user needs to know it by.
_NODES = "tree string, place long, size long, digest string, key long, note string"
_WITNESS = "witness array<struct<left:string,right:string>>, tops array<string>"
_PROVED = pa.schema(
    [("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string()), ("key", pa.int64()), ("note", pa.string())]
    + [("witness", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))), ("tops", pa.list_(pa.string()))]
)


def leaf(columns: Sequence[str]) -> Column:
    """Digest of a row: each column as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


class OpenTree:
    """A hash tree that grows by appends and extends the witnesses of its leaves as it does."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int, int]]] = [[]]  # by level: digest, first leaf and last leaf + 1
        self.witness: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witness.append([])
        self._add(0, (digest, len(self.witness) - 1, len(self.witness)))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for k, (_, first, last) in enumerate(run):
            siblings = ("".join(digests[:k]), "".join(digests[k + 1 :]))
            for witness in self.witness[first:last]:
                witness.append(siblings)
        self._add(level + 1, (sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def close(self, levels: int) -> str:
        """Complete every open subtree below a level and return the digest left there."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _levels(size: int) -> int:
    """Levels that a block of a tree of ``size`` leaves goes through: all, or until one node is left."""
    return next((n for n in range(LEVELS) if FAN**n >= size), LEVELS)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with each block in one partition, in order of place."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), lambda row: (row["tree"], row["block"]))


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def _parents(nodes: DataFrame) -> DataFrame:
    """The root of every block of nodes, as the nodes of smaller trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name, block), rows in _each_block(batches):
            tree, size = OpenTree(), 0
            for row in rows:
                tree.append(row["digest"])
                size = row["size"]
            root = {"tree": name, "place": block, "size": -(-size // BLOCK), "digest": tree.close(_levels(size))}
            yield pa.RecordBatch.from_pylist([root], pa.schema(list(_PROVED)[:6]))

    return _blocks(nodes.select("tree", "place", "size", "digest", _block())).mapInArrow(run, _NODES)


def _with_witness(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add each node's witness and the digests at the ``tops`` of its trees.

    ``above`` gives both for the root of every block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _each_block(batches):
            root, tree, held = next(rows), OpenTree(), list(rows)
            for row in held:
                tree.append(row["digest"])
            tree.close(_levels(held[0]["size"]))
            for row, own in zip(held, tree.witness, strict=True):
                row["witness"] = [*({"left": left, "right": right} for left, right in own), *root["witness"]]
                row["tops"] = root["tops"]
            yield pa.RecordBatch.from_pylist(held, _PROVED)

    roots = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "witness", "tops")
    rows = nodes.select("*", _block()).unionByName(roots, allowMissingColumns=True)
    return _blocks(rows).mapInArrow(run, f"{_NODES}, {_WITNESS}")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Make rows the nodes of their trees: ``place`` counts from zero in the given order, ``size`` is the tree's."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    # The id rises by one from row to row within a partition, whose number is in its upper bits.
    ordered = keep(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    tree = Window.partitionBy("tree")
    begins = (
        ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(tree.orderBy("part")) - F.col("rows"))
        .withColumn("size", F.sum("rows").over(tree))
    )
    return ordered.join(begins, ["tree", "part"]).select(
        "tree", F.expr("at - first + before").alias("place"), "size", "digest", "key", "note"
    )


def _levels_of(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, and so on until every tree has one node."""
    levels = [nodes, keep(_parents(nodes))]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(keep(_parents(levels[-1])))
    return levels


def manifest(
    docs: DataFrame,
    columns: Sequence[str],
    id_column: str = "doc_id",
    source_column: str = "source",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, its ``leaf``, its source's ``subroot``, the ``root`` and its proof.

    ``witness`` holds the siblings to the left and right of the document's branch, level by
    level, and ``proof_sha256`` is their digest in that order. ``received`` names columns that hold
    what arrived in place of some of ``columns``; ``folded_root`` is the root that follows from
    the received row and the witness, and ``verified`` tells whether it is the true one.
    """
    leaves = docs.select(
        # Rows without a source sort before every named one, the empty name included.
        F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("")).alias("tree"),
        leaf(columns).alias("digest"),
        F.col(id_column).cast("long").alias("key"),
        leaf([(received or {}).get(c, c) for c in columns]).alias("note"),
    )
    trees = _levels_of(_placed(keep(leaves), "key", "digest"))
    subroots = trees.pop().select(F.lit("").alias("tree"), "digest", F.lit(None).cast("long").alias("key"), F.col("tree").alias("note"))
    whole = _levels_of(_placed(subroots, "note"))
    proved = whole.pop().withColumns({"witness": F.expr("cast(array() as array<struct<left:string,right:string>>)"), "tops": F.array("digest")})
    for nodes in reversed(whole):
        proved = _with_witness(nodes, proved)
    proved = proved.select(
        F.col("note").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.array_prepend("tops", F.col("digest")).alias("tops")
    )
    for nodes in reversed(trees):
        proved = _with_witness(nodes, proved)
    folded = F.aggregate("witness", F.col("note"), lambda node, w: F.sha2(F.concat(w.left, node, w.right), 256))
    siblings = F.array_join(F.transform("witness", lambda w: F.concat(w.left, w.right)), "")
    return proved.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"), "witness",
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
