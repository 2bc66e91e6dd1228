"""Phrases whose words occur together far more often than chance, per language.

Every word starts one window: columns ``w1`` to ``w5`` with the word and those
that follow it in its piece of text, padded with nulls.  Only these longest
windows are counted.  A ROLLUP over the columns then sums them up to each
shorter prefix, so that one pass gives the occurrences of every phrase of one
to five words.

A phrase can't occur more often than a word, a pair or a triple of neighbouring
words in it.  So words and pairs are counted by 64-bit hash first, then the
triples made of common pairs, and windows end where a rare one begins.  The
common ones travel to the tasks as bitmaps of fixed size; where two share a bit,
a window is only longer than it had to be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm import bitmaps, shingles
from canopy.session import materialize

LONGEST = 5
WINDOW = [f"w{k + 1}" for k in range(LONGEST)]
_CHUNK = 1 << 20  # bytes of text counted together
_PLACE = shingles.mix(np.arange(LONGEST, dtype=np.uint64)) | np.uint64(1)

# A-Z become lower case; the marks that end a piece of text become line feeds.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(b".,;:!?\n\v\f\r")] = 10


class _Words:
    """The words of some texts, in order: their hashes, bytes, languages, and which follow in the same piece."""

    def __init__(self, data: np.ndarray, sizes: list[int], langs: np.ndarray):
        self.data = _FOLD[data]
        self.start, self.end = shingles.word_bounds(self.data)
        self.text = np.searchsorted(np.cumsum(sizes), self.start, "right")
        self.lang = langs[self.text]
        self.hash = shingles.word_hashes(self.data)
        piece = np.cumsum(self.data == 10)[self.start]
        self.goes_on = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.zeros(0, bool)

    def word_keys(self) -> np.ndarray:
        return shingles.mix(self.hash ^ self.lang)

    def pair_keys(self) -> np.ndarray:
        """One key per word and the word that follows it; what ``goes_on`` rules out is no pair."""
        return shingles.mix(self.hash * _PLACE[1] + np.append(self.hash[1:], self.hash[:1]) * _PLACE[2] + self.lang)

    def triple_keys(self) -> np.ndarray:
        """One key per word and the two that follow it, whether or not they are in the same piece."""
        return shingles.mix(sum(np.roll(self.hash, -k) * _PLACE[k] for k in range(3)) ^ self.lang)

    def common_pairs(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the bitmap, and which make a pair with the next word that is in it too."""
        known = bitmaps.contains(bits, self.word_keys())
        return known, self.goes_on & bitmaps.contains(bits, self.pair_keys()) & known & np.append(known[1:], False)[: len(known)]

    def strings(self) -> pa.Array:
        ends = np.cumsum(np.append(0, self.end - self.start)).astype(np.int64)
        letters = self.data[(self.data != 32) & ((self.data < 9) | (self.data > 13))]
        return pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(ends), pa.py_buffer(letters))


def _slices(text: np.ndarray) -> Iterator[np.ndarray]:
    """A text in parts that end with a piece, so that only a piece must fit in memory."""
    at = 0
    while len(text) - at > _CHUNK:
        size = _CHUNK
        while not len(marks := np.flatnonzero(_FOLD[text[at : at + size]] == 10)) and at + size < len(text):
            size *= 2
        end = at + int(marks[-1]) + 1 if len(marks) else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[_Words, pa.Array]]:
    """Words of the texts of a batch (lang, text), and the language of each text, some megabytes at a time."""
    langs = batch.column(0).dictionary_encode()
    names = [np.frombuffer(x.as_py().encode(), np.uint8) for x in langs.dictionary]
    codes = np.array([shingles.run_hashes(x.astype(np.uint64) + np.uint64(1), np.zeros(1, np.int64), len(x), 0x9E3779B1)[0]
                      for x in names], np.uint64)[langs.indices.to_numpy()]
    newline = np.full(1, 10, np.uint8)
    parts, sizes, rows, held = [], [], [], 0
    for row, text in enumerate(shingles.texts(batch.column(1))):
        for part in _slices(text):
            parts += [part, newline]
            sizes.append(len(part) + 1)
            rows.append(row)
            held += len(part) + 1
            if held >= _CHUNK:
                yield _Words(np.concatenate(parts), sizes, codes[rows]), batch.column(0).take(pa.array(rows))
                parts, sizes, rows, held = [], [], [], 0
    if parts:
        yield _Words(np.concatenate(parts), sizes, codes[rows]), batch.column(0).take(pa.array(rows))


def _common_bits(texts: DataFrame, min_count: int, keys_of: Callable[[_Words], np.ndarray]) -> np.ndarray:
    """Bitmap of the keys that ``keys_of`` gives ``min_count`` times or more."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in _chunks(batch):
                keys, count = np.unique(keys_of(words), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], names=["key", "n"])

    summed = texts.mapInArrow(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return bitmaps.bitmaps(summed.where(F.col("n") >= min_count).select("key", F.lit(True).alias("common")), ["common"])[0]


def _counted_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, w1 .. w5, n): windows of ``texts`` (lang, text), each counted within some megabytes of text."""
    bits = _common_bits(texts, min_count, lambda words: np.append(words.word_keys(), words.pair_keys()[words.goes_on]))

    def triples(words: _Words) -> np.ndarray:
        pairs = words.common_pairs(bits)[1]
        return words.triple_keys()[pairs & np.roll(pairs, -1)]

    triple_bits = _common_bits(texts, min_count, triples)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _chunks(batch):
                known, joined = words.common_pairs(bits)
                tripled = bitmaps.contains(triple_bits, words.triple_keys())
                size, key, inside = np.zeros(len(known), np.int64), words.lang.copy(), known
                for k in range(LONGEST):
                    size += inside
                    key[inside] += (np.roll(words.hash, -k) * _PLACE[k])[inside]
                    inside = inside & np.roll(joined, -k)
                    if k:
                        inside = inside & np.roll(tripled, 1 - k)
                _, first, count = np.unique(shingles.mix(key), return_index=True, return_counts=True)
                strings = words.strings()
                columns = [strings.take(pa.array(first + k, mask=size[first] <= k)).cast(pa.string()) for k in range(LONGEST)]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(words.text[first])), *columns, pa.array(count)], names=["lang", *WINDOW, "n"])

    return texts.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in WINDOW)}, n long")


def phrase_counts(docs: DataFrame, min_count: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, words, f): phrases of up to five words that occur ``min_count`` times or more, and per language its number of words.

    That number stands in the row whose ``words`` are empty.  Words are compared
    with A-Z in lower case; phrases never cross ``. , ; : ! ?`` or a line end.
    Null texts hold no words, and a null language counts as ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    summed = (_counted_windows(texts, min_count).rollup("lang", *WINDOW)
              .agg(F.sum("n").alias("f"), F.bit_count(F.grouping_id()).alias("left_out")))
    words = F.array_compact(F.array(*WINDOW))
    # A padded window reaches a prefix longer than itself as well; such rows repeat a shorter phrase.
    return (summed.where(F.size(words) == LONGEST - F.col("left_out"))
            .where((F.col("f") >= min_count) | (F.size(words) == 0)).select("lang", words.alias("words"), "f"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, contained_percent: int = 100,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose words belong together most.

    A phrase is cut in two where that lowers its score most:
    floor(1000 * a * n / (l * r)), with the occurrences a of the phrase, l and r of
    its parts, and n of all words.  Phrases that occur less than ``min_count``
    times don't count, nor do those that a longer phrase holds
    ``contained_percent`` of the time or more.  Returns lang, rank (from 1),
    phrase (its words with single spaces), a, l, r, n and score.  Ties go to the
    phrase with more occurrences, then by its bytes.
    """
    counts = materialize(phrase_counts(docs, min_count, text_column, lang_column), "phrase-counts")
    phrase = F.array_join("words", " ")
    known = counts.where("size(words) > 0").select("lang", phrase.alias("phrase"), "f")
    totals = counts.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    found = counts.where("size(words) > 1").select("lang", phrase.alias("phrase"), "words", F.col("f").alias("a"))

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    longer = (found.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))

    cuts = own.select("lang", "phrase", "a", F.explode(F.expr("""transform(sequence(1, size(words) - 1), k -> named_struct(
        'k', k, 'first', array_join(slice(words, 1, k), ' '), 'rest', array_join(slice(words, k + 1, size(words)), ' ')))""")).alias("cut"))
    first = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(cast(a AS decimal(16)) * cast(n AS decimal(16)) * 1000BD) div (cast(l AS decimal(18)) * cast(r AS decimal(18)))")
    scored = (cuts.select("lang", "phrase", "a", "cut.*").join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
