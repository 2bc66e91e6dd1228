import itertools
import random

import numpy as np

from canopy.llm import quality

SCHEMA = "doc_id long, text string, quality int, score string"


def made_up(count, seed):
    rng = random.Random(seed)
    words = "the river ran under old stones while people spoke about weather and bread".split()
    rows = []
    for k in range(count):
        lines = [" ".join(rng.choices(words, k=rng.randrange(4, 20))).capitalize() + "." for _ in range(rng.randrange(1, 9))]
        bad = rng.random() < 0.4
        if bad:
            lines = [x.upper().replace(" ", "!! ") if k % 2 else " ".join([x.split()[0]] * 15) for x in lines]
            lines.insert(rng.randrange(len(lines) + 1), "The river ran.")
        rows.append((k, "\n".join(lines), int(not bad)))
    return rows


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths, tie = np.array([1, 5, 3]), np.array([[1.5, 0.4], [0.7, 2.0]])
    odds = rng.uniform(0.2, 4, lengths.sum())
    forward, backward = quality._chain(odds, lengths, tie)
    found = forward * backward / (forward * backward + (1 - forward) * (1 - backward))
    at = 0
    for size in lengths:
        total, good = 0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=int(size)):
            weight = np.prod([odds[at + k] ** y for k, y in enumerate(labels)]) * np.prod([tie[a, b] for a, b in itertools.pairwise(labels)])
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(found[at:at + size], good / total)
        at += size


def test_held_out_accuracy(spark):
    model = quality.fit_on(spark.createDataFrame([(*r, "x") for r in made_up(300, 1)], SCHEMA))
    test = made_up(300, 2) + [(900, None, 1), (901, "", 1), (902, "\n" * 2000, 1), (903, "word " * 50_000, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in test], SCHEMA).withColumnRenamed("score", "extra")
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(found) == len(test) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.3) == y for i, _, y in test[:300]]) >= 0.97
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_neutral_without_labels(spark):
    rows = spark.createDataFrame([(1, "a b", None, "x"), (2, None, 7, "x")], SCHEMA)
    assert [r.score for r in quality.score_quality(rows.drop("score"), quality.fit_on(rows)).collect()] == [0.5, 0.5]
