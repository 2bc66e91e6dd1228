"""Removal of every byte that lies in a long string which the corpus has before.

Strings of ``LENGTH`` bytes are compared exactly, at every byte of every text.
Each string picks one of the shorter pieces inside it, the one with the smallest
hash, and neighbouring strings that pick the same piece travel as one stretch of
text.  Equal strings pick equal pieces, so they meet in one group, and stretches
whose piece occurs nowhere else stay at home.  A group's suffixes are sorted into
a Burrows-Wheeler transform.  Backward extension, breadth first, yields the
common prefixes of neighbouring suffixes by increasing length and stops at
``LENGTH``: what is then still undivided are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import bitmaps, shingles
from canopy.session import materialize

LENGTH = 100
PIECE = 32
_CHOICE = LENGTH - PIECE + 1  # pieces in a string
CROWDED = 10_000  # stretches in a group, above which copies are set aside first, and what differs is divided by another piece
_ROUNDS = 6
_LONGEST_STRETCH = 4096  # strings
_CHUNK = 1 << 20  # bytes looked at together
_SORTED = 1 << 18  # bytes sorted together, but for a larger group; more don't fit a processor's cache
_UNCOUNTED = np.uint64(24)  # bits of a piece's hash that are left out where pieces are counted
_BASE, _OTHER_BASE = 0xC2B2AE3D27D4EB4F, 0x9FB21C651E98DF25


def _pieces(data: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the piece at every byte, and for every string the one that it picks."""
    codes = shingles.mix(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed))[data]
    pieces = shingles.run_hashes(codes, np.arange(len(data) - PIECE + 1), PIECE, _BASE)
    return pieces, shingles.sliding(pieces, _CHOICE, np.minimum)


def _codes(data: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of the whole text of every stretch."""
    return shingles.run_hashes(data.astype(np.uint64) + np.uint64(1), at, count + LENGTH - 1, _OTHER_BASE)


def _picked_twice(pieces: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Picked pieces that occur again within reach, so that a string may repeat inside its own stretch."""
    at = np.flatnonzero(shingles.sliding(np.pad(picked, _CHOICE - 1), _CHOICE, np.maximum) == pieces)
    return pieces[at[1:]][(pieces[at[1:]] == pieces[at[:-1]]) & (np.diff(at) <= _CHOICE)]


def stretches(picked: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings that have ``picked`` the same piece: where the first starts, how many they are, and the piece's hash.

    ``ends`` has the ends of the texts; no string crosses one.
    """
    starts = np.arange(len(picked))
    inside = np.ones(len(picked), bool)
    for end in ends[:-1]:
        inside[max(end - LENGTH + 1, 0) : end] = False
    first = inside.copy()
    first[1:] &= (picked[1:] != picked[:-1]) | ~inside[:-1] | (starts[1:] % _LONGEST_STRETCH == 0)
    at = np.flatnonzero(first)
    stop = np.flatnonzero(inside & ~np.append(inside[1:] & ~first[1:], False)) + 1
    return at, stop - at, picked[at]


def _parts(texts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some texts together, the ends of the parts in them, and for each part its text and where it starts there.

    Long texts come in several parts that share ``LENGTH - 1`` bytes.
    """
    held, rows, starts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), _CHUNK):
            part = text[at : at + _CHUNK + LENGTH - 1]
            held.append(part)
            rows.append(row)
            starts.append(at)
            size += len(part)
            if size >= _CHUNK:
                yield np.concatenate(held), np.cumsum([len(x) for x in held]), np.array(rows), np.array(starts)
                held, rows, starts, size = [], [], [], 0
    if held:
        yield np.concatenate(held), np.cumsum([len(x) for x in held]), np.array(rows), np.array(starts)


def _spread(picked: np.ndarray) -> np.ndarray:
    """Hashes of picked pieces, which are small ones, spread evenly over all values, as bitmaps need them."""
    return shingles.mix(picked)


def _piece_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, ends, _, _ in _parts(shingles.texts(batch.column(0))):
            pieces, picked = _pieces(data, 0)
            at, count, key = stretches(picked, ends)
            again = _picked_twice(pieces, picked)
            keys, codes = _spread(np.append(key, again)) >> _UNCOUNTED, np.append(_codes(data, at, count), ~again)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(codes.view(np.int64))], names=["key", "code"])


def _shared_pieces(texts: DataFrame) -> list[np.ndarray]:
    """Bitmaps of the hashes of pieces that more than one stretch picks, of those picked by stretches that differ, and by very many."""
    met = (texts.select("text").mapInArrow(_piece_codes, "key long, code long").groupBy("key")
           .agg(F.count("*").alias("n"), F.min("code").alias("least"), F.max("code").alias("most")).where("n > 1"))
    return bitmaps.bitmaps(met.select(F.shiftleft("key", int(_UNCOUNTED)).alias("key"), F.lit(True).alias("shared"),
                                      (F.col("least") != F.col("most")).alias("differ"), (F.col("n") > CROWDED).alias("crowded")),
                           ["shared", "differ", "crowded"])


def _slices_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Stretches of bytes as an Arrow binary array."""
    offsets = np.cumsum(np.append(0, sizes))
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[index])]).cast(pa.binary())


def _stretch_rows(texts: DataFrame, seed: int, shared: list[np.ndarray] | None) -> DataFrame:
    """(key, code, id, place, size, text) for the stretches of ``texts`` (key, id, place, text) whose piece others ``shared``.

    A place has a text's hash in its upper 32 bits and a byte number in the lower
    ones.  ``code`` is a hash of the stretch; its text only comes along where
    stretches with the same piece differ.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, place = (batch.column(k).to_numpy() for k in (0, 2))
            for data, ends, row, offset in _parts(shingles.texts(batch.column(3))):
                at, count, piece = stretches(_pieces(data, seed)[1], ends)
                differ = np.ones(len(at), bool)
                if shared is not None:
                    met = bitmaps.contains(shared[0], _spread(piece))
                    at, count, piece = at[met], count[met], piece[met]
                    differ = bitmaps.contains(shared[1], _spread(piece))
                part = np.searchsorted(ends, at, "right")
                source, begin, size = row[part], np.append(0, ends)[part], count + LENGTH - 1
                new = shingles.mix(piece ^ key[source].view(np.uint64)).view(np.int64)
                text = _slices_of(data, at[differ], size[differ]).take(pa.array(np.cumsum(differ) - 1, mask=~differ))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new), pa.array(_codes(data, at, count).view(np.int64)), batch.column(1).take(pa.array(source)),
                     pa.array(place[source] + offset[part] + at - begin), pa.array(size), text],
                    names=["key", "code", "id", "place", "size", "text"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("key", "id", "place", "text").mapInArrow(rows, f"key long, code long, id {kind}, place long, size long, text binary")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` start, sorted by their first 112 symbols (0 to 256) at least."""
    rank, span = np.zeros(len(text), np.int64), 7
    padded = np.append(text, np.zeros(span, text.dtype)).astype(np.int64)
    for k in range(span):
        rank = (rank << 9) | padded[k : k + len(text)]
    order = np.argsort(rank).astype(np.int32)
    slots, keys, rank = np.arange(len(text), dtype=np.int32), rank[order], np.zeros(len(text) + 112, np.int64)
    while True:
        # Suffixes that are still equal share a rank, the first slot of theirs; only they are sorted again.
        head = np.append(True, keys[1:] != keys[:-1])
        first = slots[np.flatnonzero(head)][np.cumsum(head) - 1]
        rank[order[slots]] = first + 1
        alone = head & np.append(head[1:], True)
        slots, first = slots[~alone], first[~alone]
        if span >= 112 or not len(slots):
            return order
        keys = (first.astype(np.int64) << 32) | rank[order[slots] + span]
        sort = np.argsort(keys)
        order[slots], keys = order[slots[sort]], keys[sort]
        span *= 2


def common_prefix_ends(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares less than ``length`` symbols with the one before it.

    Intervals of suffixes with a common prefix are extended by each symbol that
    stands before them.  The suffix after an extended interval shares less with
    it than the interval's length; if that was unknown, the interval goes on to
    the next level, one symbol longer.  Symbol 0 ends a text and is never extended.
    """
    before = text[order - 1]  # the Burrows-Wheeler transform
    back = np.empty(len(order), np.int32)
    back[np.argsort(before, kind="stable")] = np.arange(len(order), dtype=np.int32)
    back[before == 0] = -1
    first = text[order]
    new_symbol = np.append(True, first[1:] != first[:-1])
    divided = np.zeros(len(order) + 1, bool)
    divided[[0, -1]] = True
    owner = np.empty(len(order), np.int32)  # of the extended suffixes: the interval they come from
    low, high = np.zeros(1, np.int32), np.full(1, len(order), np.int32)
    for _ in range(length):
        sizes = high - low
        source = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
        image = back[np.arange(len(source), dtype=np.int32) + (low - np.cumsum(sizes, dtype=np.int32) + sizes)[source]]
        known = image >= 0
        image, source = image[known], source[known]
        if not len(image):
            break
        owner[image] = source
        image.sort()
        source = owner[image]
        head = np.flatnonzero(np.append(True, (np.diff(image) != 1) | (source[1:] != source[:-1]) | new_symbol[image[1:]]))
        ends = image[np.append(head[1:], len(image)) - 1] + 1
        fresh = ~divided[ends]
        divided[ends] = True
        low, high = image[head][fresh], ends[fresh]
    return divided[:-1]


def repeats(texts: list[np.ndarray], order: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its strings of ``LENGTH`` bytes also start at an earlier place.

    ``order`` has a number per text; the place of the string at byte k is that number plus k.
    """
    joined = np.zeros(sum(map(len, texts)) + len(texts), np.int16)
    place = np.full(len(joined), np.iinfo(np.int64).max)
    at, spans = 0, []
    for text, start in zip(texts, order, strict=True):
        joined[at : at + len(text)] = text
        joined[at : at + len(text)] += 1
        count = len(text) - LENGTH + 1
        place[at : at + count] = start + np.arange(count)
        spans.append(slice(at, at + count))
        at += len(text) + 1
    suffixes = suffix_order(joined)
    heads = np.flatnonzero(common_prefix_ends(joined, suffixes, LENGTH))
    places = place[suffixes]
    earliest = np.repeat(np.minimum.reduceat(places, heads), np.diff(np.append(heads, len(places))))
    later = np.empty(len(joined), bool)
    later[suffixes] = places > earliest
    return [later[span] for span in spans]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edge[0::2], edge[1::2]


def _repeats_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches sorted by key in; (id, place, size) of the repeated bytes out.

    Copies of an earlier stretch are repeated as a whole; the others are
    compared by their text, whole groups together, some megabytes at a time.
    """
    def found(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        key, code, place, size = (rows[c].to_numpy() for c in ("key", "code", "place", "size"))
        ids = pc.rank(rows["id"].combine_chunks(), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
        _, document = np.unique((ids << 32) + (place >> 32) + (1 << 31), return_inverse=True)
        order = (document << 32) + (place & 0xFFFFFFFF)
        row = np.lexsort((order, code, key))
        head = np.flatnonzero(np.append(True, (np.diff(key[row]) != 0) | (np.diff(code[row]) != 0)))
        later = row[order[row] > np.repeat(order[row[head]], np.diff(np.append(head, len(row))))]
        first = row[head]
        first = first[rows["text"].is_valid().to_numpy()[first]]
        texts = rows["text"].combine_chunks().take(pa.array(first)).cast(pa.large_binary())
        runs = [_runs(x) for x in (repeats(list(shingles.texts(texts)), order[first]) if len(first) else [])]
        source = np.append(later, np.repeat(first, [len(a) for a, _ in runs])).astype(np.int64)
        start, end = (np.concatenate([np.zeros(0, np.int64), *(r[k] for r in runs)]) for k in (0, 1))
        return pa.RecordBatch.from_arrays(
            [rows["id"].combine_chunks().take(pa.array(source)), pa.array(place[source] + np.append(np.zeros(len(later), np.int64), start)),
             pa.array(np.append(size[later], end - start + LENGTH - 1))], names=["id", "place", "size"])

    held, size = [], 0
    for batch in batches:
        key = batch.column(0).to_numpy()
        changes = np.flatnonzero(np.append(held[-1].column(0)[-1].as_py() if held else key[:1], key[:-1]) != key)
        if size + batch.nbytes >= _SORTED and len(changes):
            cut = int(changes[-1])
            yield found(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, size, batch = [], 0, batch.slice(cut)
        if len(batch):
            held.append(batch)
            size += batch.nbytes
    if held:
        yield found(pa.Table.from_batches(held))


def _first_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each different stretch of ``rows`` at its first place if others differ, and where its later copies lie (id, place, size)."""
    rows = materialize(rows, "stretches")
    first = materialize(rows.groupBy("key", "code").agg(F.min(F.struct("id", "place", "size", "text")).alias("first"), F.count("*").alias("n")),
                        "first-stretches")
    copied = first.where("n > 1").select("key", "code", F.struct("first.id", "first.place").alias("first"))
    later = (rows.select("key", "code", "id", "place", "size").join(copied, ["key", "code"])
             .where(~F.struct("id", "place").eqNullSafe(F.col("first"))))
    return first.select("key", "code", "first.*").where("text IS NOT NULL"), later.select("id", "place", "size")


def repeated_bytes(texts: DataFrame) -> DataFrame:
    """Where ``texts`` (id, text_hash, text) repeat ``LENGTH`` bytes or more of an earlier place: (id, place, size).

    Places are compared by id, text hash and byte.  Equal stretches count
    as one, and what only such copies share needs no sorting.  A group travels
    once, to the task that compares it.  Only groups too large for a task are
    written, rid of copies and divided by further pieces that their
    strings pick; equal strings stay together whatever is picked.
    """
    kind = texts.schema["id"].dataType.simpleString()
    texts = texts.select(F.lit(0).cast("long").alias("key"), "id", F.shiftleft(F.col("text_hash").cast("long"), 32).alias("place"),
                         F.col("text").cast("binary").alias("text"))
    shared, differ, many = _shared_pieces(texts)
    settled, found = _stretch_rows(texts, 0, [shared & ~many, differ]), []
    rows = _stretch_rows(texts, 0, [many, differ])
    for seed in range(1, _ROUNDS + 1) if many.any() else ():
        first, later = _first_copies(rows)
        found.append(later)
        crowded = materialize(first.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded-groups")
        if seed == _ROUNDS or crowded.isEmpty():
            settled = settled.unionAll(first)
            break
        settled = settled.unionAll(first.join(crowded, "key", "left_anti").select(first.columns))
        rows = _stretch_rows(first.join(crowded, "key", "left_semi"), seed, None)
    result = (settled.repartition("key").sortWithinPartitions("key")
              .mapInArrow(_repeats_in_groups, f"id {kind}, place long, size long"))
    for part in found:
        result = result.unionAll(part)
    return result


_RANGES = "array<struct<start:long,end:long>>"


def _merged(starts: pa.Array, sizes: pa.Array) -> pa.Array:
    """Lists of ranges without overlaps, in order."""
    found = []
    for start, size in zip(starts, sizes, strict=True):
        start, size = start.values.to_numpy(), size.values.to_numpy()
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + size)[order])
        head = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        found.append([{"start": a, "end": b} for a, b in zip(start[head], end[np.append(head[1:], len(end)) - 1], strict=True)])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The texts without these ranges of bytes; null where there are none."""
    rows = []
    for text, gone in zip(shingles.texts(texts), ranges.to_pylist(), strict=True):
        edges = [0, *(x for r in gone or () for x in (r["start"], r["end"])), len(text)]
        rows.append(None if gone is None else b"".join(text[a:b].tobytes() for a, b in zip(edges[0::2], edges[1::2], strict=True)))
    return pa.array(rows, pa.binary())


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_column``, ``text_column``, ``kept`` and ``removed``.

    A byte goes if some string of ``LENGTH`` bytes over it also starts at an
    earlier place: in a smaller id, or earlier in the same text.  ``kept`` has the
    other bytes as binary, since a cut may part a character; ``removed`` lists
    (start, end) of what is gone.  Null texts have a null ``kept``.  Rows equal
    in id and text are one document and treated alike; different texts under
    one id are ordered by a hash, and a null id comes first.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.hash(text_column).alias("text_hash"))
    found = repeated_bytes(rows.where("text IS NOT NULL"))
    places = found.groupBy("id", F.shiftright("place", 32).cast("int").alias("hash")).agg(
        F.collect_list(F.struct(F.expr("place & 4294967295L").alias("at"), "size")).alias("at"))
    places = materialize(places.select(F.col("id").alias("_id"), "hash", F.arrow_udf(_merged, _RANGES)("at.at", "at.size").alias("removed")),
                         "repeated-bytes")
    kept = F.arrow_udf(_cut, "binary")(F.when(F.col("removed").isNotNull(), F.col("text")), "removed")
    return (rows.join(places, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select(F.col("id").alias(id_column), F.col("text").alias(text_column), F.coalesce(kept, F.col("text").cast("binary")).alias("kept"),
                    F.coalesce("removed", F.array().cast(_RANGES)).alias("removed")))
