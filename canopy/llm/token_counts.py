"""Token counts under a byte-level BPE vocabulary, without producing the tokens."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED = 300_000  # distinct words remembered by a worker
_LONGEST = 64  # characters of a word worth remembering


def _byte_letters() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of texts for one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letter = _byte_letters()
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(bytes(letter[c] for c in side) for side in pair): k for k, pair in enumerate(merges)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, int] = {}
        self.words = _Words(self)

    def merged(self, piece: bytes) -> int:
        """Symbols left when the adjacent pair of lowest rank is merged until none has a rank.

        The symbols form a linked list; a heap holds the pairs by rank and place.
        """
        ranks, left = self.ranks, len(piece)
        if left < 2:
            return left
        symbol = [piece[k : k + 1] for k in range(left)]
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        heap = [(rank, k, pair) for k, pair in enumerate(zip(symbol, symbol[1:], strict=False))
                if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        end, merges = left, 0
        while heap:
            _, k, (one, two) = heapq.heappop(heap)
            other = after[k]
            if symbol[k] != one or other == end or symbol[other] != two:
                continue  # a neighbour has been merged since
            merged, merges = one + two, merges + 1
            symbol[k], symbol[other] = merged, b""
            after[k] = last = after[other]
            if last < end:
                before[last] = k
                if (rank := ranks.get(pair := (merged, symbol[last]))) is not None:
                    heapq.heappush(heap, (rank, k, pair))
            if (first := before[k]) >= 0 and (rank := ranks.get(pair := (symbol[first], merged))) is not None:
                heapq.heappush(heap, (rank, first, pair))
        return left - merges

    def split_count(self, text: str) -> int:
        """Count a stretch of text by the split pattern."""
        total = 0
        for piece in self.split.findall(text):
            count = self.pieces.get(piece)
            if count is None:
                count = self.merged(piece.encode())
                if len(piece) <= _LONGEST:
                    if len(self.pieces) >= _CACHED:
                        self.pieces.clear()
                    self.pieces[piece] = count
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; strings of special tokens inside it count as one token each."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        return len(self.special.findall(text)) + sum(map(self._plain, self.special.split(text)))

    def _plain(self, text: str) -> int:
        # The pattern never matches across the start of white space after another
        # character, so words between single spaces can be counted one by one.
        first, *words = text.split(" ")
        counts = list(map(self.words.__getitem__, words))
        if None in counts or first[-1:].isspace() or (words and not first):
            return self.split_count(text)
        return self.split_count(first) + sum(counts)


class _Words(dict):
    """Token count of a word after a space; None if white space at its ends joins the space around it."""

    def __init__(self, counter: TokenCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int | None:
        count = None if not word or word[0].isspace() or word[-1].isspace() else self.counter.split_count(" " + word)
        if len(word) <= _LONGEST:
            if len(self) >= _CACHED:
                self.clear()
            self[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Size of every text in bytes and tokens: ``id_column``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``vocabulary`` is a byte-level BPE file that every worker can read.  Null
    counts as the empty text, which has no tokens.  One row per input row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    text = F.col(text_column)
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), text)
            .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
