import itertools
import random
import re

import numpy as np
import pytest

from canopy.llm import shingles
from canopy.llm.graph import components
from canopy.llm.near_duplicates import jaccard_components
from canopy.llm.shingles import shingle_set, word_hashes
from corpus_pipeline import keep_one_of_near_copies

SCHEMA = "doc_id long, text string, size int, band string"


def expected(rows):
    """Every pair compared by plain Python sets."""
    def shingles(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=12))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two three four"), (6, "É é"), (7, "é é"),
            (8, "a b c d e"), (9, "a b c d e"), (10, "x" * 3000), (11, "same " * 4000), (12, "same " * 5)]
    for family in range(14):
        base = rng.choices(words, k=rng.choice([8, 30, 90, 300, 900]))
        for _ in range(rng.choice([2, 5, 14])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 35)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            copy = copy[: len(copy) - rng.randrange(0, 1 + len(copy) // 6)]
            rows.append((100 + len(rows), " ".join(copy) + (" " + passage if family % 3 == 0 else "")))
    return rows


def test_components_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert found == expected(rows)
    assert len({c for _, c in found.values()}) < len(rows) - 20


def test_words_hash_alike_wherever_a_long_text_is_sliced(monkeypatch):
    text = np.frombuffer(" ".join(["short", "x" * 90, "É\tone", "\n"] * 40).encode(), np.uint8)
    whole = word_hashes(text)
    monkeypatch.setattr(shingles, "_SLICE", 50)
    assert len(whole) == 160 and (word_hashes(text) == whole).all()


@pytest.mark.parametrize("letters", ["ab", "abc"])
def test_shingles_of_few_words_differ(letters):
    made = [" ".join(x).encode() for x in itertools.product(letters, repeat=5)]
    hashes = {int(shingle_set(word_hashes(np.frombuffer(x, np.uint8)))[0]) for x in made}
    assert len(hashes) == len(set(made))


def test_missing_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1, None), (4, "a b c d e f", 1, None), (4, "a b c d e f", 1, None),
                                  (9, "A b c d e f", None, None)], SCHEMA)
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()))
    assert found == [(0, 2, None), (4, 2, 4), (4, 2, 4), (9, 2, 4)]
    assert jaccard_components(docs.limit(0)).collect() == []


def test_one_row_of_each_document_stays(spark):
    texts = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "own words"), (3, "others"), (3, "more")]
    docs = spark.createDataFrame([(i, t, 1, None) for i, t in texts], SCHEMA)
    found = keep_one_of_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, "a b c d e f"), (3, "more"), (3, "others")]


@pytest.mark.parametrize("edges,labels", [
    ([(k, k + 1) for k in range(40)], dict.fromkeys(range(41), 0)),
    ([(5, 3), (3, 5), (9, 9), (7, 8), (None, 2)], {3: 3, 5: 3, 9: 9, 7: 7, 8: 7}),
    ([], {}),
])
def test_graph_components(spark, edges, labels):
    found = components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == labels
