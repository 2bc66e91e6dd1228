"""Exact Jaccard join on word shingles, by size-banded tiles and bitmap signatures.

Two texts link when their shingle sets overlap by at least ``percent`` of their
union.  No link is lost and no group of copies is expanded into all its pairs:

1. Texts with equal shingle sets form a class; one member stands for it.
2. Linked sets must share a minimum number of their smallest shingle hashes, so
   only those are exchanged.  A class that shares too few of them with others
   has no link and leaves the join; the most frequent ones are then left out.
3. A tile holds the classes of one size band (and the band below) that share one
   of these hashes.  First each tile compares its most typical member with the
   others, which joins most copies of a text; after that, tiles whose classes
   are already connected are done, and the others compare what is not connected.
4. Every comparison starts with bitmap signatures: the bits in which they differ
   bound the overlap from above.  Pairs that pass are decided by intersecting
   the sorted shingle arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm import shingles
from canopy.llm.graph import components
from canopy.session import materialize

SIGNATURE_BITS = 1024
TILE_ROWS = 2048  # larger tiles are dealt out as pairs of blocks of about this size
_SHARE = 20  # one in so many shingles is exchanged beyond what a single match needs


def _needed(size, percent: int):
    """Smallest overlap that a set of this size needs for a link."""
    return (percent * size + 99) // 100


def _profiles(percent: int, width: int):
    """One row per text: set size, two set checksums, and the smallest hashes that links must share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, heads = [], [0], []
            for text in shingles.texts(batch.column(1)):
                found = shingles.shingle_set(shingles.word_hashes(text), width)
                size = len(found)
                head = found[: size - _needed(size, percent) + max(1, size // _SHARE)] if size else found
                rows.append((size, found.sum(), shingles.mix(found).sum()))
                heads.append(head)
                lengths.append(lengths[-1] + len(head))
            table = np.array(rows, dtype=np.uint64).reshape(-1, 3).view(np.int64)
            flat = np.concatenate([*heads, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(3)),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat))],
                names=["id", "size", "sum1", "sum2", "head"])
    return run


def _sets(width: int):
    """One row per text: its sorted shingle hashes and their parity bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, sets = [], []
            for text in shingles.texts(batch.column(1)):
                found = shingles.shingle_set(shingles.word_hashes(text), width)
                odd = np.bincount((found % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).tobytes())
                sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits, pa.binary()), pa.array(sets, pa.binary())],
                names=["id", "bits", "shingles"])
    return run


def overlap_bound(size_a, size_b, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """Largest overlap that two sets can have, from the differing bits of their signatures."""
    differing = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    return (size_a + size_b - differing) // 2


def _words(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), SIGNATURE_BITS // 64)


def _may_link(percent: int):
    """Keep the pairs whose signatures leave room for a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b = (batch.column(k).to_numpy() for k in range(4))
            most = overlap_bound(size_a, size_b, _words(batch.column(4)), _words(batch.column(5)))
            keep = 100 * most >= percent * (size_a + size_b - most)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])
    return run


def _links(percent: int):
    """Keep the pairs whose shingle arrays overlap enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = (one, two) if len(one) <= len(two) else (two, one)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int(np.count_nonzero(large[at] == small))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("bits").alias("bits_a"))
    two = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("bits").alias("bits_b"))
    passed = (pairs.join(one, "a").join(two, "b")
              .select("a", "b", "size_a", "size_b", "bits_a", "bits_b")
              .mapInArrow(_may_link(percent), "a long, b long"))
    return (passed.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(_links(percent), "a long, b long"))


def _tile_pairs(percent: int):
    """All unconnected pairs of each tile that may link; rows of a tile arrive one after the other."""
    def pairs(tile: pa.Table) -> pa.RecordBatch:
        ids, size, group, home, block, cross = (tile.column(k).to_numpy() for k in range(2, 8))
        bits, out = _words(tile.column(8)), []
        for k in np.flatnonzero(home):
            near = (group != group[k]) & (~home | (ids > ids[k])) & (~cross | (block != block[k]))
            near &= (100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k]))
            near = np.flatnonzero(near)
            most = overlap_bound(size[near], size[k], bits[near], bits[k])
            near = near[100 * most >= percent * (size[near] + size[k] - most)]
            out.append(np.stack([np.minimum(ids[near], ids[k]), np.maximum(ids[near], ids[k])]))
        found = np.unique(np.concatenate([*out, np.zeros((2, 0), np.int64)], axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            tile, part = (table.column(k).to_numpy() for k in range(2))
            cuts = np.flatnonzero((tile[1:] != tile[:-1]) | (part[1:] != part[:-1])) + 1
            edges = [0, *cuts.tolist()]
            for start, end in zip(edges, edges[1:], strict=False):
                yield pairs(table.slice(start, end - start))
            held = table.slice(edges[-1])
        if held is not None and len(held):
            yield pairs(held)
    return run


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       percent: int = 80, width: int = 5) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union, directly or through others.

    Returns one row per input row: ``id_column``, ``n_shingles`` (set size) and
    ``component_id`` (smallest id in the group).  A text without words, or null,
    has size 0 and links with nothing.  Rows without an id are returned with a
    null group; rows that repeat an id count as one document.  Other columns are
    not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = materialize(
        texts.mapInArrow(_profiles(percent, width), "id long, size long, sum1 long, sum2 long, head array<long>"),
        "profiles")
    key = ["size", "sum1", "sum2"]
    usable = profiles.where("size > 0 AND id IS NOT NULL")
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * percent / 100) / _SHARE))
    by_hash = Window.partitionBy("hash")
    shared = (usable.groupBy(*key).agg(F.min("id").alias("id"), F.first("head").alias("head"))
              .select("id", "size", F.explode("head").alias("hash"))
              .withColumn("df", F.count("*").over(by_hash)).where("df > 1"))
    # what a class shares with others, rarest first, without the most frequent that a link can spare
    kept = materialize(
        shared.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("df", "hash"))).alias("heads"))
        .withColumn("least", least).where("size(heads) >= least")
        .select("id", "size", (F.size("heads") / F.col("size")).alias("typical"),
                F.expr("slice(heads.hash, 1, int(size(heads) - least + 1))").alias("heads")), "sharing")
    sets = materialize(
        texts.join(kept.select("id"), "id", "left_semi").select("id", "text")
        .mapInArrow(_sets(width), "id long, bits binary, shingles binary")
        .withColumn("size", (F.octet_length("shingles") / 8).cast("long")), "sets")

    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9)
    tiles = (kept.withColumn("band", band).select("id", "size", "typical", "heads", F.explode(F.array(
                F.struct(F.col("band").alias("band"), F.lit(True).alias("home")),
                F.struct((F.col("band") + 1).alias("band"), F.lit(False).alias("home")))).alias("t"))
             .select("id", "size", "typical", "t.*", F.explode("heads").alias("hash"))
             .select("id", "size", "typical", "home", F.xxhash64("hash", "band").alias("tile")))
    centre = tiles.groupBy("tile").agg(F.max(F.struct("home", "typical", "id", "size")).alias("c"), F.count("*").alias("n"))
    first = (tiles.join(centre.where("c.home AND n > 1"), "tile").where(
                (F.col("id") != F.col("c.id"))
                & (100 * F.least("size", "c.size") >= percent * F.greatest("size", "c.size")))
             .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct())
    links = materialize(_verified(first, sets, percent), "links")
    groups = materialize(components(links), "groups")

    grouped = tiles.join(groups, tiles.id == groups.node, "left").select(
        "id", "size", "home", "tile", F.coalesce("component", "id").alias("component"))
    open_tiles = (grouped.groupBy("tile").agg(
                      F.count("*").alias("n"), F.max("home").alias("any_home"),
                      F.sum(F.xxhash64("id", "home") % (1 << 40)).alias("members"),
                      F.sum(F.xxhash64("home", "id") % (1 << 40)).alias("checked"),
                      F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("any_home AND low < high")
                  .groupBy("n", "members", "checked").agg(F.min("tile").alias("tile"))  # tiles with the same members need one look
                  .select("tile", F.ceil(F.col("n") / TILE_ROWS).alias("blocks")))
    placed = (grouped.join(open_tiles, "tile").join(sets.select("id", "bits"), "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .select("tile", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("part"),
                      "id", "size", "component", "home", "block", (F.col("block") != F.col("other")).alias("cross"), "bits"))
    rest = (placed.repartition("tile", "part").sortWithinPartitions("tile", "part")
            .mapInArrow(_tile_pairs(percent), "a long, b long").distinct())
    more = _verified(rest, sets, percent)
    final = components(links.unionAll(more))

    classes = usable.groupBy(*key).agg(F.min("id").alias("first_id"))
    named = (classes.join(final, classes.first_id == final.node, "left")
             .select(*key, F.coalesce("component", "first_id").alias("component_id")))
    own = profiles.select("id", *key)
    return (own.join(named, key, "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNull(), None)
                    .when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
