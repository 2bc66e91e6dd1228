"""Passages of many words that repeat earlier text, wherever they begin in a line.

Runs of ``RUN`` words are compared.  They begin at words that the text itself
picks, so that copies of a passage have runs in common whatever surrounds them:
of every ``REACH`` neighbouring words the one with the smallest hash (of it and
the next word) is picked, and the first word of every line.  So each repeat of
``RUN + REACH`` words (50) or more is found; at most ``REACH`` words at either end of it may stay.  Words are
compared without regard to the case of A-Z and to the white space between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import bitmaps, shingles
from canopy.session import materialize

RUN = 25
REACH = 25
_CHUNK = 1 << 19  # bytes of short texts hashed together
_BASES = 0x9FB21C651E98DF25, 0xA0761D6478BD642F


def run_starts(words: np.ndarray, ends: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Numbers of the words at which runs begin, in order.

    ``ends`` has, for every word, the number of words up to the end of its text,
    and ``lines`` the numbers of the words that begin a line.
    """
    here = np.arange(len(words))
    picked = np.zeros(len(words), bool)
    picked[lines] = True
    if len(words) >= REACH:
        order = shingles.mix(words + np.append(words[1:], words[:1]) * np.uint64(_BASES[0])) | np.uint64(1)
        least = shingles.sliding(order, REACH, np.minimum)
        least[here[: len(least)] + REACH > ends[: len(least)]] = 0  # reaches into the next text
        picked |= shingles.sliding(np.pad(least, REACH - 1), REACH, np.maximum) == order
    return np.flatnonzero(picked & (here + RUN <= ends))


def _chunks(texts: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _runs(batches: Iterator[pa.RecordBatch], shared: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The runs of texts (id, text_hash, text): only their first hash, or all of those whose first hash is ``shared``."""
    newline = np.full(1, 10, np.uint8)
    for batch in batches:
        done = 0
        for chunk in _chunks(shingles.texts(batch.column(2))):
            data = np.concatenate([x for text in chunk for x in (text, newline)])
            start, _ = shingles.word_bounds(data)
            edge = np.searchsorted(start, np.cumsum([0, *(len(text) + 1 for text in chunk)]))
            if len(start):
                count = np.diff(edge)
                lines = np.searchsorted(start, np.flatnonzero(data == 10))
                words = shingles.word_hashes(data)
                found = run_starts(words, np.repeat(edge[1:], count), np.append(lines[lines < len(start)], 0))
                one = shingles.run_hashes(words, found, RUN, _BASES[0])
                if shared is None:
                    yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64))], names=["key"])
                else:
                    met = bitmaps.contains(shared, one)
                    found, one = found[met], one[met]
                    text = np.repeat(np.arange(len(chunk)), count)[found]
                    two = shingles.run_hashes(words, found, RUN, _BASES[1])
                    row = pa.array(text + done)
                    place = (batch.column(1).take(row).to_numpy().astype(np.int64) << 32) | (found - edge[text])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), pa.array(place), pa.array(one.view(np.int64)),
                         pa.array((two >> np.uint64(48)).astype(np.uint16).view(np.int16))], names=["id", "place", "one", "two"])
            done += len(chunk)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of ``texts`` (id, text_hash, text) that an earlier place has: (id, text_hash, at), ``at`` counting words from 0.

    The place with the smallest (id, text_hash, at) is the earliest.  Runs are
    counted by hash first, so that only those that may repeat are stored and compared.
    """
    kind = texts.schema["id"].dataType.simpleString()
    counts = texts.mapInArrow(_runs, "key long").groupBy("key").count().where("count > 1")
    shared, = bitmaps.bitmaps(counts.select("key", F.lit(True).alias("shared")), ["shared"])
    runs = materialize(texts.mapInArrow(lambda batches: _runs(batches, shared), f"id {kind}, place long, one long, two short"), "word-runs")
    place = F.struct("id", "place")
    # Written before the join, so that Spark can split the places of a common run over several tasks.
    first = materialize(runs.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("one", "two", "first"), "first-word-runs")
    return runs.join(first, ["one", "two"]).where(place != F.col("first")).select(
        "id", F.shiftright("place", 32).cast("int").alias("text_hash"), F.expr("cast(place & 4294967295L as int)").alias("at"))


def cut_text(text: str, lines: list[int], runs: list[int]) -> tuple[str, list[int], list[int]]:
    """A text without these lines and runs, the numbers of lines removed whole, and of those shortened."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    stay = np.ones(len(data), bool)
    if len(runs):
        start, end = shingles.word_bounds(data)
        depth = np.zeros(len(start) + 1, np.int64)
        np.add.at(depth, runs, 1)
        np.add.at(depth, np.asarray(runs) + RUN, -1)
        edge = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
        for a, b in zip(edge[0::2], edge[1::2], strict=True):
            stay[start[a] : start[b] if b < len(start) else end[-1]] = False  # with the white space that follows
        stay |= data == 10
    gone, removed, shortened, kept, at = set(lines), [], [], [], 0
    for k, line in enumerate(raw.split(b"\n")):
        here = stay[at : at + len(line)]
        rest = line if here.all() else data[at : at + len(line)][here].tobytes()
        at += len(line) + 1
        if k in gone or (line.strip() and not rest.strip()):
            removed.append(k)
            continue
        if len(rest) < len(line) and line.strip():
            shortened.append(k)
        kept.append(rest)
    short = b"\n".join(kept)
    return (short if short.strip(b" \n\r\t") else b"").decode(), removed, shortened
