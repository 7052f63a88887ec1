"""Merkle manifest of a dataset: one root digest, and a witness per row that leads to it.

Leaves are appended in order to a tree whose nodes have up to eight children. A witness (the
digests next to the own one, level by level) starts empty and grows as the tree does: once a run
of siblings is complete, what they lack is attached to each of them, and they close under a
parent that is appended one level up. Witnesses share what is attached above them, so a step
costs the same however many rows lie below.

On a cluster, rows are numbered by order and dealt into aligned blocks that one task each appends
to its own tree. The blocks' roots are the next rows to append, until one root per part is left; a
last tree joins the parts. Going back down, each block hands its rows the witness of its root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidecast.llm.corpus import stored

ARITY = 8
BLOCK_LEVELS = 4  # a block holds 8 ** 4 rows
WITNESS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def field_bytes(column: Column) -> Column:
    """One value without ambiguity: its length in bytes, a colon and its text; a NULL is a dash."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, as lower-case hex."""
    return F.sha2(F.concat(*map(field_bytes, columns)), 256)


class Subtree:
    """A complete node: its digest, and once its siblings are complete, its witness step and parent."""

    __slots__ = ("digest", "step", "parent")

    def __init__(self, digest: str):
        self.digest, self.step, self.parent = digest, None, None

    def witness(self, above: list[dict[str, str]]) -> list[dict[str, str]]:
        """Steps from this node to the top of its tree, then those ``above`` it."""
        steps, node = [], self
        while node.parent:
            steps.append(node.step)
            node = node.parent
        return steps + above


class GrowingTree:
    """Nodes appended from left to right, with a witness for each."""

    def __init__(self):
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: str, level: int = 0) -> Subtree:
        node = Subtree(digest)
        self._add(node, level)
        return node

    def _add(self, node: Subtree, level: int) -> None:
        if level == len(self.open):
            self.open.append([])
        if len(self.open[level]) == ARITY:
            self._close(level)
        self.open[level].append(node)

    def _close(self, level: int) -> None:
        """Complete the open siblings: extend their witnesses and append their parent."""
        run, self.open[level] = self.open[level], []
        joined = "".join(node.digest for node in run)
        parent, width = Subtree(hashlib.sha256(joined.encode()).hexdigest()), len(run[0].digest)
        for k, node in enumerate(run):
            node.step = {"before": joined[:k * width], "after": joined[(k + 1) * width:]}
            node.parent = parent
        self._add(parent, level + 1)

    def finish(self, levels: int | None = None) -> str:
        """Close what is open, up to a single node or to exactly ``levels`` levels, and return the root."""
        level = 0
        while level < levels if levels is not None else level + 1 < len(self.open) or len(self.open[level]) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0].digest


def _blocks(nodes: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Nodes (``part``, ``digest`` and more) packed into aligned blocks of ``ARITY ** levels`` in order.

    Rows are sorted over the whole cluster; only the row counts of each task's parts are added up
    to number them, so a part that holds most rows is spread like any other.
    """
    at = stored(nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
                .withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    slices = at.groupBy("part", F.shiftright("at", 33).alias("slice")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("part").orderBy("slice")
    starts = slices.select(F.col("part").alias("of_part"), "slice", "first", F.sum("n").over(Window.partitionBy("part")).alias("total"),
                           (F.sum("n").over(earlier) - F.col("n")).alias("offset"))
    placed = at.join(starts, at["part"].eqNullSafe(F.col("of_part")) & (F.shiftright("at", 33) == F.col("slice")))
    rank = F.col("at") - F.col("first") + F.col("offset")
    size = ARITY ** levels
    return placed.groupBy("part", F.floor(rank / size).cast("long").alias("block")).agg(
        (F.first("total") <= size).alias("alone"),
        F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "digest", "row"))).alias("nodes"))


def _roots(blocks: DataFrame, levels: int) -> DataFrame:
    """Root of each block; a block that is its part's only one ends at its first single node."""
    @F.arrow_udf("string")
    def root(nodes: pa.Array, alone: pa.Array) -> pa.Array:
        found = []
        for digests, is_alone in zip(nodes, alone.to_pylist(), strict=True):
            tree = GrowingTree()
            for digest in digests.as_py():
                tree.append(digest)
            found.append(tree.finish(None if is_alone else levels))
        return pa.array(found, pa.string())

    return blocks.select("part", "block", "alone", root(F.col("nodes.digest"), "alone").alias("digest"))


def _with_witnesses(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Every packed row with its witness: the steps inside its block, then those of the block's root."""
    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # a witness is much longer than its row, so blocks leave one by one
                block = batch.slice(k, 1)
                nodes = block.column("nodes").flatten()
                tree = GrowingTree()
                rows = [tree.append(digest) for digest in pc.struct_field(nodes, "digest").to_pylist()]
                tree.finish(None if block.column("alone")[0].as_py() else levels)
                upper, every = block.column("above")[0].as_py(), pa.array(np.zeros(len(rows), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [block.column("part").take(every), block.column("top").take(every), pc.struct_field(nodes, "row"),
                     pa.array([row.witness(upper) for row in rows], _STEPS)], ["part", "top", "row", "witness"])

    kinds = {"part": blocks.schema["part"].dataType, "row": blocks.schema["nodes"].dataType.elementType["row"].dataType}
    same = blocks["part"].eqNullSafe(above["of_part"]) & (blocks["block"] == above["of_block"])
    return blocks.join(above, same).select("part", "top", "alone", "above", "nodes").mapInArrow(
        attach, StructType([StructField("part", kinds["part"]), StructField("top", StringType()), StructField("row", kinds["row"]),
                            StructField("witness", WITNESS)]))


def _tree(nodes: DataFrame, order: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """The root of every part, and every node's ``row`` with its witness and its part's root (``top``)."""
    blocks = stored(_blocks(nodes, order, levels), "manifest_blocks")
    roots = stored(_roots(blocks, levels), "manifest_roots")
    tops = roots.where("alone").select("part", "digest")
    above = roots.where("alone").select(F.col("part").alias("of_part"), F.col("block").alias("of_block"),
                                        F.col("digest").alias("top"), F.array().cast(WITNESS).alias("above"))
    further = roots.where("not alone").select("part", "digest", F.col("block").alias("place"), F.struct("block").alias("row"))
    if not further.isEmpty():
        more, upper = _tree(further, ["place"], levels)
        tops = tops.unionByName(more)
        above = above.unionByName(upper.select(F.col("part").alias("of_part"), F.col("row.block").alias("of_block"),
                                               "top", F.col("witness").alias("above")))
    return tops, _with_witnesses(blocks, above, levels)


def dataset_manifest(rows: DataFrame, digest_col: str, part_col: str, order_col: str,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Witness of every row in a tree per part, joined to one root.

    Within a part, rows are ordered by ``order_col`` (NULL first), equal ones by digest. Returns
    ``row`` (the input row as a struct, so its column names can't clash; it travels through
    sorts, so pass digests rather than texts), ``subroot`` (the part's root), ``root`` and ``witness``:
    per level the concatenated digests ``before`` and ``after`` the own one. Parts are ordered by
    value, NULL first. Repeated rows are leaves of their own; an empty table gives an empty result.
    """
    # Stored first: sorting reads its input twice, and digests of whole texts are worth keeping.
    nodes = stored(rows.select(F.col(part_col).alias("part"), F.col(order_col).alias("place"), F.col(digest_col).alias("digest"),
                               F.struct("*").alias("row")), "manifest_leaves")
    tops, found = _tree(nodes, ["place", "digest"], block_levels)
    parts = tops.select(F.lit(0).alias("part"), F.col("part").alias("place"), "digest", F.struct("part").alias("row"))
    _, joined = _tree(parts, ["place"], block_levels)
    joined = stored(joined.select(F.col("row.part").alias("of_part"), F.col("top").alias("root"),
                                  F.col("witness").alias("last_steps")), "manifest_parts")
    return found.join(joined, found["part"].eqNullSafe(joined["of_part"])).select(
        "row", F.col("top").alias("subroot"), "root", F.concat("witness", "last_steps").alias("witness"))


def folded(digest: Column, witness: Column) -> Column:
    """The root that a digest leads to with the given witness; any other row's digest leads elsewhere."""
    return F.aggregate(witness, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests of a witness, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
