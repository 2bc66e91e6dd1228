"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.token_counts import SPLIT

STRETCH = 1 << 18  # characters handed to the encoder at a time
LONGEST_SPACE = 1 << 16  # characters of white space left to the encoder's pattern matcher, whose stack overflows on a million
_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
_LONG_SPACE = regex.compile(r"\s{%d,}+" % LONGEST_SPACE)


def encoding(ranks: str, pattern: str = SPLIT) -> tiktoken.Encoding:
    """An encoding without special tokens from a file of base64 tokens and their ranks."""
    with open(ranks, "rb") as file:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a long text where white space starts, at which a match of the split pattern always ends."""
    at = 0
    while len(text) - at > size:
        cut = _BOUNDARY.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(encoder: tiktoken.Encoding, text: str) -> array:
    """Ids of a whole text, 4 bytes each."""
    ids = array("I")
    for part in stretches(text):
        at = 0
        for space in _LONG_SPACE.finditer(part):
            end = space.end() - (space.end() < len(part))  # the last one is matched with what follows
            ids.extend(encoder.encode_ordinary(part[at : space.start()]))
            ids.extend(encoder._encode_single_piece(part[space.start() : end]))
            at = end
        ids.extend(encoder.encode_ordinary(part[at:]))
    return ids


def encode_texts(docs: DataFrame, ranks: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` to all rows of ``docs``: ids as little-endian unsigned 32-bit integers, in a binary column.

    With ``decoded``, also add ``decoded``: the bytes that the ids stand for.
    ``ranks`` is a rank file that every worker can read.  Null counts as the
    empty text, which has no ids.  No special tokens are recognised.  Columns
    of these names that the rows have already are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encode(encoder, t.as_py() or "") for t in part.column(1)]
                columns = [part.column(0), pa.array([x.tobytes() for x in ids], pa.binary())]
                if decoded:
                    columns.append(pa.array([encoder.decode_bytes(x) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "token_ids", "decoded"][: len(columns)])

    replaced = ["token_ids"] + ["decoded", text_column] * decoded
    rows = docs.select(F.struct("*").dropFields(*replaced).alias("row"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row {kind}, token_ids binary" + ", decoded binary" * decoded)
    return found.select("row.*", "token_ids", *["decoded"] * decoded)


def decode_ids(rows: DataFrame, ranks: str, ids_column: str = "token_ids") -> DataFrame:
    """Replace ``ids_column`` by ``text``: the decoded bytes, in which broken UTF-8 becomes U+FFFD; null stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            texts = [None if x.as_py() is None else encoder.decode_bytes(array("I", x.as_py())).decode(errors="replace")
                     for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    packed = rows.select(F.struct(*(f"`{c}`" for c in rows.columns if c != ids_column)).alias("row"), ids_column)
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")
