"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's score depends on simple shares of its
characters and words and on those of the lines beside it; a transition weight
ties neighbouring lines.  Forward-backward gives each line's probability of
being good, and the mean over lines, weighted by length, a document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import shingles

SAMPLE = 4000  # labelled documents that a model is fitted on at most
REJECT_BELOW = 0.3
FEATURES = 10


def _classes() -> np.ndarray:
    kinds = np.full(256, 6)  # parts of letters beyond ASCII
    for kind, letters in enumerate([b" \t\r\v\f\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:?'\"()-"]):
        kinds[list(letters)] = kind
    kinds[[b for b in range(33, 127) if kinds[b] == 6]] = 5
    return kinds


_KIND = _classes()


def line_features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of the lines of one text (UTF-8 bytes); an empty text is one empty line."""
    line = np.cumsum(text == 10)
    count = int(line[-1]) + 1 if len(line) else 1
    line -= text == 10
    kinds = np.bincount(line * 7 + _KIND[text], minlength=7 * count).reshape(count, 7).astype(float)
    size = kinds.sum(axis=1)
    solid = np.maximum(size - kinds[:, 0], 1)
    space = _KIND[text] == 0
    starts = line[np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))] if len(text) else line
    words = shingles.word_hashes(text)
    again = np.zeros(len(words), dtype=bool)
    for back in (1, 2, 3):
        again[back:] |= (words[back:] == words[:-back]) & (starts[back:] == starts[:-back])
    amount = np.bincount(starts, minlength=count)
    repeated = np.bincount(starts[again], minlength=count) / np.maximum(amount, 1)
    letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
    own = np.stack([np.ones(count), kinds[:, 2] / letters, kinds[:, 3] / solid, kinds[:, 4] / solid, kinds[:, 5] / solid,
                    (kinds[:, 5] > 0.1 * solid) * 1.0, repeated, np.log1p(size) / 8, np.minimum(solid / np.maximum(amount, 1), 20) / 20,
                    (repeated > 0.5) * 1.0], axis=1)
    beside = np.zeros_like(own)
    beside[1:] += own[:-1] / 2
    beside[:-1] += own[1:] / 2
    return np.concatenate([own, beside], axis=1), size + 1


def _chain(odds: np.ndarray, lengths: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward shares of "good" for all lines of many texts, whose lines follow one another.

    ``odds`` are the lines' own odds of being good, ``tie[a, b]`` the factor of going from a to b.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    last = first + lengths[order] - 1
    alive = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    forward, backward = odds / (1 + odds), np.full(len(odds), 0.5)
    for step, many in enumerate(alive[1:], 1):
        at = first[:many] + step
        before = forward[at - 1]
        good = (before * tie[1, 1] + (1 - before) * tie[0, 1]) * odds[at]
        forward[at] = good / (good + before * tie[1, 0] + (1 - before) * tie[0, 0])
        at = last[:many] - step
        good, bad = backward[at + 1] * odds[at + 1], 1 - backward[at + 1]
        from_good = tie[1, 1] * good + tie[1, 0] * bad
        backward[at] = from_good / (from_good + tie[0, 1] * good + tie[0, 0] * bad)
    return forward, backward


@dataclass
class LineModel:
    weights: np.ndarray  # of the features of a line and of its neighbours
    ties: np.ndarray  # log factors of bad/good to bad/good
    scale: np.ndarray  # slope and offset that turn a document's log odds into a calibrated score

    def documents(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Calibrated probability of being good for each of many texts."""
        odds = np.exp(np.clip(features @ self.weights, -30, 30))
        forward, backward = _chain(odds, lengths, np.exp(self.ties))
        good = forward * backward
        good /= good + (1 - forward) * (1 - backward)
        starts = np.cumsum(lengths) - lengths
        share = np.clip(np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts), 1e-4, 1 - 1e-4)
        return 1 / (1 + np.exp(-self.scale[0] * np.log(share / (1 - share)) - self.scale[1]))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Climb a concave function by steps that adapt to each parameter."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        slope = gradient(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        x += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return x


def fit(features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, quality: np.ndarray, steps: int = 300) -> LineModel:
    """Fit a model to texts of known quality (0 or 1), each of whose lines is taken to share it."""
    width = features.shape[1]
    neutral = LineModel(np.zeros(width), np.zeros((2, 2)), np.array([1.0, 0.0]))
    if len(set(quality.tolist())) < 2:
        return neutral
    label = np.repeat(quality, lengths).astype(float)
    inner = np.ones(len(label), dtype=bool)
    inner[np.cumsum(lengths) - lengths] = False
    at = np.flatnonzero(inner)
    seen = np.bincount((2 * label[at - 1] + label[at]).astype(int), minlength=4).reshape(2, 2)

    def gradient(x):
        tie, odds = np.exp(x[width:].reshape(2, 2)), np.exp(np.clip(features @ x[:width], -30, 30))
        forward, backward = _chain(odds, lengths, tie)
        good = forward * backward
        good /= good + (1 - forward) * (1 - backward)
        before = np.stack([1 - forward[at - 1], forward[at - 1]], axis=1)
        after = np.stack([1 - backward[at], backward[at] * odds[at]], axis=1)
        both = before[:, :, None] * tie * after[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        slope = np.concatenate([features.T @ (label - good), (seen - both.sum(axis=0)).ravel()])
        return slope / len(label) - 1e-5 * x

    best = _ascend(gradient, np.zeros(width + 4), steps)
    model = LineModel(best[:width], best[width:].reshape(2, 2), neutral.scale)
    share = model.documents(features, sizes, lengths)
    known = np.stack([np.log(share / (1 - share)), np.ones(len(share))], axis=1)
    model.scale = _ascend(lambda s: known.T @ (quality - 1 / (1 + np.exp(-known @ s))) / len(share) - 1e-5 * s,
                          neutral.scale, steps)
    return model


def _stacked(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [line_features(text) for text in shingles.texts(column)]
    return (np.concatenate([f for f, _ in found]), np.concatenate([s for _, s in found]), np.array([len(s) for _, s in found]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [line_features(text) for text in shingles.texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f.astype(np.float32).tobytes() for f, _ in rows], pa.binary()),
             pa.array([s.tobytes() for _, s in rows], pa.binary())], names=["quality", "features", "sizes"])


def fit_on(labelled: DataFrame, text_column: str = "text", quality_column: str = "quality", sample: int = SAMPLE) -> LineModel:
    """Fit a model on at most ``sample`` labelled documents, drawn by a hash of the text.

    Rows without a quality of 0 or 1 are passed over.  Without both qualities the model is neutral.
    """
    known = labelled.select(F.col(quality_column).cast("int").alias("quality"), F.coalesce(text_column, F.lit("")).alias("text"))
    drawn = known.where("quality IN (0, 1)").orderBy(F.xxhash64("text"), "quality").limit(sample)
    rows = drawn.mapInArrow(_extract, "quality int, features binary, sizes binary").collect()
    if not rows:
        return fit(np.zeros((0, 2 * FEATURES)), np.zeros(0), np.zeros(0, int), np.zeros(0))
    sizes = [np.frombuffer(r.sizes) for r in rows]
    features = np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, 2 * FEATURES) for r in rows]).astype(float)
    return fit(features, np.concatenate(sizes), np.array([len(s) for s in sizes]), np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: LineModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` to all rows of ``docs``: from 0 to 1, higher for better texts.

    Null counts as the empty text.  A ``score`` that the rows have already is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.documents(*_stacked(part.column(1))))],
                                                 names=["row", "score"])

    rows = docs.select(F.struct("*").dropFields("score").alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")
