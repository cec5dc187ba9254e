"""A manifest of a dataset as a hash tree, with a proof for every row.

Rows are leaves. Within each group, every RUN consecutive nodes become one by hashing their joined
digests, until one is left; the groups' last nodes are then folded into one root in the same way. A
row's proof holds the digests beside its path to the root: who trusts the root can check one row
without any other.

Digests travel forward in time: each node has a label that follows those of its children, and a
priority queue ordered by label delivers digests to parents. Spark's shuffle is the outer part of
this queue, which deals out nodes in blocks of BLOCK by group and place; within a block, a heap of a
few runs is enough. A second sweep takes the same nodes in reverse order and hands each proof's end
from parents to children, down to the leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tripdq.llm.arrays import staged

#: Consecutive nodes that become one.
RUN = 16
#: Nodes that one task folds at a time: three levels of the tree.
BLOCK = RUN**3

PROOF = "proof binary, path array<struct<before: int, after: int>>, roots array<string>"


def row_digest(*columns: Column) -> Column:
    """The lowercase SHA-256 of a row: each value is ``-`` if NULL, else its length in UTF-8 bytes, ``:``
    and the value as text, so that joined values stay apart."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by its proof; any other digest than the proven one leads elsewhere."""
    width = 64

    def step(done: Column, level: Column) -> Column:
        before, after = level["before"] * width, level["after"] * width
        run = F.concat(F.substring(proof, done["at"] + 1, before), done["digest"].cast("binary"), F.substring(proof, done["at"] + before + 1, after))
        return F.struct(F.sha2(run, 256).alias("digest"), (done["at"] + before + after).alias("at"))

    return F.aggregate(path, F.struct(leaf.alias("digest"), F.lit(0).alias("at")), step, lambda done: done["digest"])


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, the number of rows before each one in its group by ``order``.

    Rows are range-sorted, so a large group spans many tasks; only the number of rows that each task
    holds of each group is added up.
    """
    at = staged(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("__at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("__at", 33)
    runs = at.groupBy(part.alias("__part"), F.col(group).alias("__group")).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__group").orderBy("__part")) - F.col("__n")
    runs = runs.select("__part", "__group", (before - F.col("__first")).alias("__shift"))
    return at.join(runs, (part == F.col("__part")) & at[group].eqNullSafe(runs["__group"])).select(*rows.columns, (F.col("__at") + F.col("__shift")).alias("place"))


def inner_nodes(leaves: list[bytes], levels: int) -> list[tuple[int, int, list[bytes], bytes]]:
    """All nodes on ``levels`` levels above ``leaves``, each after its children: level, place on the
    level, the children's digests and its own."""
    queue, nodes = [], []

    def send(level: int, place: int, digest: bytes) -> None:
        # A parent's label is the end of the leaves below it, then its level.
        heappush(queue, ((place // RUN + 1) * RUN ** (level + 1), level + 1, place, digest))

    def fold_first() -> None:
        end, level, place, _ = queue[0]
        children = []
        while queue and queue[0][:2] == (end, level):
            children.append(heappop(queue)[3])
        digest = hashlib.sha256(b"".join(children)).hexdigest().encode()
        nodes.append((level, place // RUN, children, digest))
        if level < levels:
            send(level, place // RUN, digest)

    if levels:
        for place, digest in enumerate(leaves):
            while queue and queue[0][0] <= place:
                fold_first()
            send(0, place, digest)
        while queue:
            fold_first()
    return nodes


def levels_of(block: int, size: int) -> int:
    """How many levels a block has: all, unless it is a whole group that needs fewer."""
    return 3 if block else next(n for n in range(4) if RUN**n >= size)


def _blocks(batches):
    """Each block's number, the place, item and digest columns of its nodes, and all of its row."""
    for batch in batches:
        nodes, numbers = batch.column("nodes"), batch.column("block").to_pylist()
        offsets, flat = nodes.offsets.to_pylist(), pa.Table.from_batches([pa.RecordBatch.from_struct_array(nodes.values)])
        for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
            yield numbers[row], flat.slice(a, b - a), batch.slice(row, 1)


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node (``group, place, item, digest``) its proof; ``finish`` gives the last node of each group its own."""
    packed = nodes.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", "item", "digest"))).alias("nodes"))

    def fold(batches):
        for block, own, row in _blocks(batches):
            leaves = [d.encode() for d in own["digest"].to_pylist()]
            inner = inner_nodes(leaves, levels_of(block, len(leaves)))
            yield row.append_column("digest", pa.array([(inner[-1][3] if inner else leaves[0]).decode()]))

    def deliver(batches):
        for block, own, row in _blocks(batches):
            leaves = [d.encode() for d in own["digest"].to_pylist()]
            levels = levels_of(block, len(leaves))
            (proof,), (path,), roots = (row.column(c).to_pylist() for c in ("proof", "path", "roots"))
            ends = {(levels, 0): (proof, [(p["before"], p["after"]) for p in path])}
            for level, place, children, _ in reversed(inner_nodes(leaves, levels)):
                proof, path = ends.pop((level, place))
                run = b"".join(children)
                for i in range(len(children)):
                    ends[level - 1, place * RUN + i] = run[: 64 * i] + run[64 * i + 64 :] + proof, [(i, len(children) - i - 1), *path]
            found = [ends[0, i] for i in range(len(leaves))]
            steps = np.array([step for _, path in found for step in path], np.int32).reshape(-1, 2)
            paths = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(path) for _, path in found)]), pa.int32()), pa.StructArray.from_arrays([steps[:, 0], steps[:, 1]], ["before", "after"]))
            same = pa.array(np.zeros(len(leaves), np.int64))
            columns = [row.column("group").take(same), *(own[c].combine_chunks() for c in ("place", "item", "digest")), pa.array([p for p, _ in found], pa.binary()), paths, pa.array(roots * len(leaves), pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    blocks = staged(packed.mapInArrow(fold, StructType([*packed.schema, *StructType.fromDDL("digest string")])), "tree-blocks")
    tops = blocks.select("group", F.col("block").alias("place"), F.lit(0).alias("item"), "digest")
    above = finish(tops) if blocks.filter("block > 0").isEmpty() else _prove(tops, finish)
    above = above.select(F.col("group").alias("__group"), F.col("place").alias("__place"), "proof", "path", "roots")
    schema = StructType([*nodes.select("group", "place", "item", "digest").schema, *StructType.fromDDL(PROOF)])
    joined = blocks.drop("digest").join(above, blocks["group"].eqNullSafe(above["__group"]) & (F.col("block") == F.col("__place")))
    return joined.select("group", "block", "nodes", "proof", "path", "roots").mapInArrow(deliver, schema)


def prove_rows(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id") -> DataFrame:
    """Build the tree over ``leaves`` and add each row's proof.

    ``leaf_col`` holds hex digests such as ``row_digest`` gives. Within a group, leaves ascend by
    ``order_col``, then by digest; groups are ordered by name as UTF-8 bytes. NULLs come first in both, and
    rows without a group form one. Repeated rows are leaves of their own. An empty table gives no rows.

    Adds (replacing such names) ``subroot`` and ``root``, the last nodes of the group and of all;
    ``proof``, the digests beside the leaf's path as text, from its own run up to the root; and
    ``path``, how many of them stand before and after the node on each level. See ``folded_root``.
    """
    leaves = leaves.drop("subroot", "root", "proof", "path")
    keys = {"group": F.col(group_col).cast("string"), "order": F.col(order_col), "digest": F.col(leaf_col)}
    rows = staged(leaves.select(F.struct(*leaves.columns).alias("item"), *[c.alias(n) for n, c in keys.items()]), "leaves")

    def last(tops: DataFrame) -> DataFrame:
        return tops.select("group", "place", F.lit(b"").alias("proof"), F.from_json(F.lit("[]"), "array<struct<before: int, after: int>>").alias("path"), F.array("digest").alias("roots"))

    def crown(tops: DataFrame) -> DataFrame:
        subroots = placed(tops.select(F.lit("").alias("group"), F.struct(F.col("group").alias("name")).alias("item"), F.col("group").alias("name"), "digest"), "group", "name")
        proven = _prove(subroots.select("group", "place", "item", "digest"), last)
        return proven.select(F.col("item.name").alias("group"), F.lit(0).cast("long").alias("place"), "proof", "path", F.concat(F.array("digest"), "roots").alias("roots"))

    proven = _prove(placed(rows, "group", "order", "digest").select("group", "place", "item", "digest"), crown)
    return proven.select("item.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof", "path")
