"""Shards of equal size for texts that must stay together.

Documents with equal texts form a group. Groups go to shards by
longest-processing-time scheduling: in descending order of size, each to the
shard with the least bytes so far. The heap works on size classes (sizes
rounded down to ten significant bits, so there are at most 512 for each
doubling) and states how many groups of a class each shard takes; the groups
themselves never leave the executors.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import Workspace

SHARDS = 40
ROW_BYTES = 16
_CELLS = 1024


def balanced_counts(classes: list[tuple[int, int]], shards: int) -> list[list[int]]:
    """For (size, groups) in descending order, the groups that each shard takes.

    Large classes are dealt in portions of a 64th of a shard's even part.
    """
    heap = [(0, shard) for shard in range(shards)]
    out = []
    for size, groups in classes:
        taken, portion = [0] * shards, max(1, groups // (64 * shards))
        while groups:
            load, shard = heap[0]
            count = min(portion, groups)
            heapq.heapreplace(heap, (load + count * size, shard))
            taken[shard] += count
            groups -= count
        out.append(taken)
    return out


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each key from 0, without gaps and without one task per key."""
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(_CELLS)))
    before = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(key, "_cell").agg(F.count("*").alias("_n"))
    cells = cells.select(key, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_cell").orderBy(*order))
    placed = rows.withColumn("_within", within).join(cells, [key, "_cell"])
    return placed.withColumn(name, F.col("_before") + F.col("_within") - 1).drop("_cell", "_before", "_within")


def size_class(size: Column) -> Column:
    """A size rounded down to its ten highest bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin(size)) - 10, F.lit(0))).cast("long")
    return size - F.pmod(size, step)


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row of `docs` (doc_id, text) to a shard.

    Returns doc_id, size (UTF-8 bytes and 16 more for each row), text_crc32,
    shard and slot, which numbers the rows of a shard from 0. Equal texts share
    a shard; null counts as the empty text. Repeated rows have slots of their own.
    """
    space = Workspace(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = space.store(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("same"),
        ),
        "rows",
    )
    groups = space.store(rows.groupBy("same").agg(F.sum("size").alias("bytes")).select("same", size_class(F.col("bytes")).alias("class")), "groups")
    classes = [(r["class"], r["n"]) for r in groups.groupBy("class").agg(F.count("*").alias("n")).collect()]
    classes.sort(reverse=True)
    ends = [(size, [sum(taken[: i + 1]) for i in range(shards)]) for (size, _), taken in zip(classes, balanced_counts(classes, shards), strict=True)]
    plan = docs.sparkSession.createDataFrame(ends, "class long, ends array<long>")
    dealt = numbered(groups, "class", ["same"], "rank").join(F.broadcast(plan), "class")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    placed = space.store(rows.join(dealt.select("same", shard.alias("shard")), "same"), "placed")
    return numbered(placed, "shard", ["doc_id", "same"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
