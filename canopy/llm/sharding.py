"""Shards of nearly equal bytes that keep equal texts together, by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.running import running_total
from canopy.session import materialize

BLOCK = 20_000  # partial partitions that one task combines


def difference(sums: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions into one with nearly equal sums.

    Each has the same number of parts.  The two with the largest spread are
    merged again and again, largest part with smallest.  Returns, for each
    input, the final part of each of its parts.
    """
    parts = len(sums[0])
    nodes, heap = [], []  # node: (inputs or None, children with their parts in the node's order)
    for k, own in enumerate(sums):
        order = sorted(range(parts), key=lambda p: -own[p])
        nodes.append((k, order))
        heap.append((own[order[-1]] - own[order[0]], k, [own[p] for p in order]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, one, high = heapq.heappop(heap)
        _, two, low = heapq.heappop(heap)
        both = [a + b for a, b in zip(high, reversed(low), strict=True)]
        order = sorted(range(parts), key=lambda p: -both[p])
        nodes.append(((one, two), order))
        heapq.heappush(heap, (both[order[-1]] - both[order[0]], len(nodes) - 1, [both[p] for p in order]))
    final = [[]] * len(sums)
    below = [(heap[0][1], list(range(parts)))]
    while below:
        node, target = below.pop()  # target: the final part of each place of this node
        held, order = nodes[node]
        placed = [0] * parts
        for place, part in enumerate(order):
            placed[part] = target[place]
        if isinstance(held, int):
            final[held] = placed
        else:
            below += [(held[0], placed), (held[1], placed[::-1])]
    return final


def _combine(table: pa.Table) -> pa.Table:
    table = table.sort_by([("one", "ascending"), ("two", "ascending")])
    parts = pa.array(difference(table.column("sums").to_pylist()), pa.list_(pa.int32()))
    return table.select(["one", "two", "block"]).append_column("parts", parts)


def _differenced(items: DataFrame, count: int) -> tuple[DataFrame, int]:
    blocks = -(-count // BLOCK)
    placed = items.withColumn("block", F.pmod(F.xxhash64("one", "two"), F.lit(blocks)).cast("long"))
    return materialize(
        placed.repartition(min(4 * blocks, 4096), "block").groupBy("block")
        .applyInArrow(_combine, "one long, two long, block long, parts array<int>"), "parts"), blocks


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes; equal texts share a shard.

    Returns one row per input row: ``id_column``, ``size`` (UTF-8 bytes of the
    text plus 1), ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps in
    each shard, in random but repeatable order).  Null counts as the empty text.
    Groups are differenced in blocks of bounded size, and the blocks' partial
    partitions in the same way, until one is left.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two")), "text-sizes")
    groups = rows.groupBy("one", "two").agg(F.sum("size").alias("bytes"))
    zeros = F.array_repeat(F.lit(0).cast("long"), shards - 1)
    items = groups.select("one", "two", F.concat(F.array("bytes"), zeros).alias("sums"))
    placed, blocks = _differenced(items, max(1, groups.count()))
    where = placed.select("one", "two", "block", F.get("parts", F.lit(0)).alias("shard"))
    while blocks > 1:
        sums = (groups.join(where, ["one", "two"]).groupBy("block", "shard").agg(F.sum("bytes").alias("bytes"))
                .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("shard", "bytes"))).alias("m"))
                .select(F.col("block").alias("one"), F.lit(0).cast("long").alias("two"),
                        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.coalesce(F.col("m")[s], F.lit(0).cast("long"))).alias("sums")))
        turned, blocks = _differenced(sums, blocks)
        turned = turned.select(F.col("one").alias("block"), F.col("block").alias("next"), "parts")
        where = where.join(turned, "block").select("one", "two", F.col("next").alias("block"), F.get("parts", "shard").alias("shard"))
    assigned = materialize(rows.join(where.select("one", "two", "shard"), ["one", "two"])
                           .select("id", "size", "text_crc32", "shard", F.xxhash64("id").alias("draw")), "assigned")
    return (running_total(assigned, "shard", "draw", "id", F.lit(1).cast("long"), "upto")
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("upto") - 1).alias("slot")))
